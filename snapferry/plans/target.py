"""Set up a target and register its views."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from snapferry.fleet.schema import ASSIGNMENT, COMPANY, TARGET_TABLES, USER
from snapferry.fleet.views import SALT_MATCH_FILTER, VIEWS
from snapferry.operators.references import orphans
from snapferry.operators.salting import salt_join_inputs
from snapferry.runtime import ScratchDir, run_concurrently
from snapferry.session import needs_salting
from snapferry.sources.named_views import refresh_views, register_temp_views
from snapferry.sources.parquet import table_path
from snapferry.sources.store import Manifest, TableStore, Version
from snapferry.spec import TableSpec

MANAGER_KEY_NOTE = "manager_key_enforced"


class Refused(RuntimeError):
    """Raised when a job would violate a target constraint. The target is left unchanged."""


def reset(target: TableStore) -> None:
    """Drop all tables and views and recreate them empty. A failed reset leaves the target unchanged."""
    with target.draft() as draft:
        draft.manifest = Manifest(
            views=dict(VIEWS), view_database=draft.manifest.view_database
        )
        run_concurrently(
            target.spark,
            [
                partial(draft.replace, spec, draft.read_or_empty(spec))
                for spec in TARGET_TABLES
            ],
        )
        draft.publish()


def init_from_parquet(
    target: TableStore,
    folder: str,
    specs: Sequence[TableSpec] = TARGET_TABLES,
    notes: Mapping[str, Any] | None = None,
) -> None:
    """Initialize the target as a copy-on-write clone of the tables in a Parquet folder.

    No data is moved. Jobs write their results to the target, and the folder is never modified.
    """
    with target.draft() as draft:
        for spec in specs:
            draft.link(spec, table_path(folder, spec))
        draft.manifest.views.update(VIEWS)
        draft.publish(notes)


def copy_tables(
    version: Version, specs: Sequence[TableSpec], destination: TableStore
) -> None:
    """Overwrite the given tables in `destination` with their contents in `version`."""
    with destination.draft() as draft:
        for spec in specs:
            draft.replace(spec, version.read_or_empty(spec))
        draft.publish()


def create_scratch_target(
    spark: SparkSession, folder: str, specs: Sequence[TableSpec] = TARGET_TABLES
) -> TableStore:
    """Create a temporary target in the shared scratch directory, initialized with the given tables from `folder`."""
    target = TableStore(spark, ScratchDir(spark, "target").path)
    init_from_parquet(target, folder, specs)
    return target


def get_effective_specs(version: Version) -> dict[str, TableSpec]:
    """Return the table specs by name, parents first, with the manager foreign key enforced if the target enables it."""
    manager_key_enforced = version.manifest.notes.get(MANAGER_KEY_NOTE)
    return {
        spec.name: spec.fully_enforced() if manager_key_enforced else spec
        for spec in TARGET_TABLES
    }


def enforce_manager_key(target: TableStore) -> None:
    """Enable the company manager foreign key, so that deleting a user cascades to the companies they manage."""
    with target.draft() as draft:
        if orphan_count := orphans(
            draft.read(COMPANY), "manager_id", draft.keys(USER), required=False
        ).count():
            raise Refused(
                f"{orphan_count} companies have a manager who is not a user; see company_manager_orphans"
            )
        draft.publish({MANAGER_KEY_NOTE: True})


def read_view(version: Version, name: str) -> DataFrame:
    """Read a target view, salting skewed user and device join keys if the session would not handle the skew itself."""
    spark = version.store.spark
    sql = version.manifest.views[name]
    if f"{{{ASSIGNMENT.name}}}" not in sql or not needs_salting(spark):
        return version.view(name)
    grants_df = version.read(ASSIGNMENT)
    parent_dfs = {}
    for fk in ASSIGNMENT.foreign_keys:
        parent_df = version.table(fk.parent)
        join_keys = {fk.column: fk.column}
        grants_df, parent_dfs[fk.parent] = salt_join_inputs(
            grants_df, parent_df, join_keys, f"{fk.role}_salt", [ASSIGNMENT.key]
        )
    return spark.sql(
        sql + SALT_MATCH_FILTER, **parent_dfs, **{ASSIGNMENT.name: grants_df}
    )


def register_session_views(
    target: TableStore, names: Iterable[str] = tuple(VIEWS)
) -> None:
    """Register the stored views as temp views. They are refreshed by every job this process runs on the target."""
    register_temp_views(target.current(), names, read_view)


def register_catalog_views(target: TableStore, database: str) -> None:
    """Register the views in a catalog database. The manifest records it, so jobs in any process refresh the views."""
    with target.draft() as draft:
        if draft.manifest.view_database == database:
            refresh_views(draft.base)
        else:
            draft.manifest.view_database = database
            draft.publish()
