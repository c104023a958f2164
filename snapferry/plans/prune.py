"""Cascade-delete users and devices without applying any other updates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from snapferry.fleet.schema import (
    CONTROLLER,
    SRC_CONTROLLER,
    SRC_USER,
    TARGET_TABLES,
    USER,
    get_user_id_column,
)
from snapferry.operators.cascade import DeleteResult, cascade_delete_subset
from snapferry.operators.references import filter_valid_refs
from snapferry.operators.relational import union_all
from snapferry.plans.target import get_effective_specs
from snapferry.runtime import ScratchDir, run_concurrently
from snapferry.sources.layouts import PartitionLayout
from snapferry.sources.store import Draft, TableStore, Version
from snapferry.spec import TableSpec


def prune(
    source: Mapping[str, DataFrame],
    target: TableStore,
    now: datetime,
    specs: Sequence[TableSpec] | None = None,
) -> dict[str, DeleteResult]:
    """Cascade-delete the users and devices whose id is missing from `source`, and publish all tables atomically.

    Only the tables present in `source` are compared, and emails are ignored. `specs` lists the tables to
    cascade through, parents first; it defaults to all tables, with the foreign keys that the target enforces.
    For a partitioned table, only the affected partitions are rewritten, and `remaining` holds only their rows.
    """
    with target.draft() as draft:
        stale_keys = {
            target_spec.name: draft.keys(target_spec).join(
                source[source_spec.name], target_spec.key, "left_anti"
            )
            for source_spec, target_spec in (
                (SRC_USER, USER),
                (SRC_CONTROLLER, CONTROLLER),
            )
            if source_spec.name in source
        }
        return _delete_and_publish(draft, stale_keys, now, specs)


def erase_users(
    user_ids: DataFrame, target: TableStore, now: datetime
) -> dict[str, DeleteResult]:
    """Cascade-delete the users in a single-column DataFrame of ids, like `prune`. Ignores duplicate and unknown ids.

    The next sync recreates any of these accounts that still exist in the source, but not their logins.
    """
    with target.draft() as draft:
        return _delete_and_publish(draft, {USER.name: user_ids.distinct()}, now)


def partition_by_user(target: TableStore, num_partitions: int | None = None) -> None:
    """Repartition every table by its user id column into `num_partitions` partitions, by default based on its size.

    Deleting a few users then reads and writes only their partitions. A sync preserves this layout for the login
    tables, but switches to bucketing for the three tables that it rewrites anyway.
    """

    def repartition_table(spec: TableSpec) -> None:
        df = draft.base.read(spec)
        column = get_user_id_column(spec)
        layout = (
            PartitionLayout(column, num_partitions)
            if num_partitions
            else PartitionLayout.for_rows(column, df.count())
        )
        draft.replace(spec, layout.gathered(df), layout)

    with target.draft() as draft:
        run_concurrently(
            target.spark, [partial(repartition_table, spec) for spec in TARGET_TABLES]
        )
        draft.publish()


def _delete_and_publish(
    draft: Draft,
    keys_to_delete: Mapping[str, DataFrame],
    now: datetime,
    specs: Sequence[TableSpec] | None = None,
) -> dict[str, DeleteResult]:
    specs, affected_partitions = specs or list(get_effective_specs(draft).values()), {}

    def read_candidate_rows(
        spec: TableSpec, keys: Mapping[str, DataFrame]
    ) -> DataFrame:
        if not draft.base.partitions(spec):
            return draft.base.read(spec)
        affected_partitions[spec.name] = _find_partitions_with_keys(
            draft.base, spec, keys
        )
        return draft.base.read_partitions(spec, affected_partitions[spec.name])

    def write_remaining_rows(spec: TableSpec) -> None:
        if spec.name in affected_partitions:
            draft.replace_partitions(
                spec, affected_partitions[spec.name], results[spec.name].remaining
            )
        else:
            draft.replace(spec, results[spec.name].remaining)

    results = cascade_delete_subset(
        specs,
        read_candidate_rows,
        keys_to_delete,
        now,
        ScratchDir(draft.store.spark, "prune"),
    )
    run_concurrently(
        draft.store.spark, [partial(write_remaining_rows, spec) for spec in specs]
    )
    draft.publish()
    return results


def _find_partitions_with_keys(
    version: Version, spec: TableSpec, keys: Mapping[str, DataFrame]
) -> set[int]:
    """Return the partitions containing a row where any column in `keys` matches one of that column's keys.

    Keys on the partition column allow partition pruning. Keys on any other column require scanning all partitions.
    """
    layout, matches = version.partitions(spec), []
    for column, keys_df in keys.items():
        if column == layout.column:
            candidates_df = version.read_partitions(
                spec, layout.count_rows(keys_df.toDF(column))
            )
        else:
            candidates_df = (
                version.read_partitions(spec, ())
                if keys_df.isEmpty()
                else version.read(spec)
            )
        matches.append(filter_valid_refs(candidates_df, {column: keys_df}))
    return set(layout.count_rows(union_all(matches))) if matches else set()
