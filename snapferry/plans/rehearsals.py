"""Dry runs that execute a real job against a scratch target and return the result.

`folder` holds a source snapshot and the target's tables as Parquet, and is never modified. `now` defaults
to a fixed timestamp so that dry runs are comparable.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from snapferry.fleet.grants import GRANT_KEY
from snapferry.fleet.schema import (
    ASSIGNMENT,
    COMPANY,
    CONTROLLER,
    IDENTITY,
    MFA_FACTOR,
    SOURCE_TABLES,
    SRC_ASSIGNMENT,
    SRC_CONTROLLER,
    SRC_USER,
    TARGET_TABLES,
    USER,
    get_user_id_column,
)
from snapferry.fleet.users import APPLICATION_COLUMNS
from snapferry.fleet.views import VIEWS
from snapferry.operators.merge import ROW_RETAINED_SQL
from snapferry.operators.quarantine import quarantine_of
from snapferry.operators.references import flag_matching_keys, flag_orphans
from snapferry.operators.relational import (
    union_with_label,
    lookup_join,
    union_all,
    with_child_counts,
)
from snapferry.operators.rules import find_duplicate_values
from snapferry.plans.accounts import merge_accounts
from snapferry.plans.additions import add_grants
from snapferry.plans.backup import back_up, restore
from snapferry.plans.migrate import (
    ASSIGNMENTS,
    COMPANIES,
    CONTROLLERS,
    STEPS,
    USERS,
    Migration,
    Step,
    parent_keys,
)
from snapferry.plans.prune import erase_users, partition_by_user, prune
from snapferry.plans.resume import resume
from snapferry.plans.sync import SyncOutcome, SyncRun, TableOutcome, sync
from snapferry.plans.target import register_session_views, reset, create_scratch_target
from snapferry.runtime import ScratchDir, create_small_table
from snapferry.sources.parquet import read_table
from snapferry.sources.snapshot import open_snapshot
from snapferry.sources.store import TableStore, Version
from snapferry.spec import TableSpec

DRY_RUN_TIME = datetime(2025, 7, 1)

# Child tables that reference a user, as count column name -> (table, foreign key column).
USER_CHILD_COUNTS = {
    "owned_units": (CONTROLLER, "owner_id"),
    "grant_count": (ASSIGNMENT, "user_id"),
    "identity_count": (IDENTITY, "user_id"),
    "factor_count": (MFA_FACTOR, "user_id"),
}


def with_user_child_counts(
    users_df: DataFrame,
    read: Callable[[TableSpec], DataFrame],
    count_names: Sequence[str] = tuple(USER_CHILD_COUNTS),
) -> DataFrame:
    """Add the selected `USER_CHILD_COUNTS` columns to each user, loading the child tables with `read`."""
    children = {
        name: read(spec).select(column)
        for name, (spec, column) in USER_CHILD_COUNTS.items()
        if name in count_names
    }
    return with_child_counts(users_df, "user_id", children)


def reset_target(spark: SparkSession, folder: str) -> DataFrame:
    """Reset a copy of the target and list each table and view with its column count and row counts before and after."""

    def read_tables_and_views(version: Version) -> dict[str, DataFrame]:
        tables = {spec.name: version.read(spec) for spec in TARGET_TABLES}
        return {
            **tables,
            **{name: version.view(name) for name in version.manifest.views},
        }

    target = create_scratch_target(spark, folder)
    before = read_tables_and_views(target.current())
    reset(target)
    after = read_tables_and_views(target.current())
    records = (
        {
            "object_name": name,
            "kind": "view" if name in VIEWS else "table",
            "column_count": len(df.columns),
        }
        for name, df in after.items()
    )
    summary_df = create_small_table(
        spark, records, "object_name string, kind string, column_count int"
    )
    return _with_row_counts(
        summary_df, "object_name", rows_before=before, rows_after=after
    )


def user_full_info(spark: SparkSession, folder: str) -> DataFrame:
    """Return the user view: every account with all columns except the password hash."""
    return _query_view(spark, folder, "user_full_info", USER)


def controller_user_permissions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the permission view: every grant with its user's name and email and its device's identifiers."""
    return _query_view(
        spark, folder, "controller_user_permissions", USER, CONTROLLER, ASSIGNMENT
    )


def user_controllers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the access view: the active devices that each active user can access."""
    return _query_view(spark, folder, "user_controllers", USER, CONTROLLER, ASSIGNMENT)


def migrate_users(
    spark: SparkSession, folder: str, now: datetime = DRY_RUN_TIME
) -> DataFrame:
    """Load users into an empty table and return the candidate rows with a `committed` flag."""
    return _run_load_step(spark, folder, USERS, now)


def migrate_companies(
    spark: SparkSession, folder: str, now: datetime = DRY_RUN_TIME
) -> DataFrame:
    """Load companies into an empty table, using the folder's companies as the manually maintained list."""
    migration = _build_migration(spark, folder, COMPANIES.reads, now)
    outcome = migration.load(COMPANIES)
    return migration.companies().withColumn("committed", lit(outcome.committed))


def migrate_controllers(
    spark: SparkSession, folder: str, now: datetime = DRY_RUN_TIME
) -> DataFrame:
    """Load devices into an empty table and flag orphans against the stored users and companies."""
    return _run_load_step(spark, folder, CONTROLLERS, now, USER, COMPANY)


def migrate_assignments(
    spark: SparkSession, folder: str, now: datetime = DRY_RUN_TIME
) -> DataFrame:
    """Load grants into an empty table, and flag duplicate pairs and orphans against the stored users and devices."""
    grants_df = _run_load_step(spark, folder, ASSIGNMENTS, now, USER, CONTROLLER)
    duplicates_df = find_duplicate_values(
        read_table(spark, folder, SRC_ASSIGNMENT), GRANT_KEY, SRC_ASSIGNMENT.key
    )
    flagged_df = lookup_join(
        grants_df, duplicates_df.select(*GRANT_KEY, "row_count"), GRANT_KEY
    )
    return flagged_df.select(
        *grants_df.columns[:-1],
        col("row_count").isNotNull().alias("pair_repeated"),
        "committed",
    )


def top_up_companies(
    spark: SparkSession, folder: str, now: datetime = DRY_RUN_TIME
) -> DataFrame:
    """Run the company load against the stored companies and return both the existing and the added rows."""
    target = create_scratch_target(spark, folder, [COMPANY])
    migration = Migration(open_snapshot(spark, folder, COMPANIES.reads), target, now)
    before = target.current()
    outcome = migration.load(COMPANIES)
    existing_df = before.read(COMPANY).withColumn("added", lit(False))
    added_df = migration.offered(COMPANIES, before).withColumn("added", lit(True))
    return existing_df.unionByName(added_df).withColumn(
        "committed", lit(outcome.committed)
    )


def migrate_all(
    spark: SparkSession, folder: str, now: datetime = DRY_RUN_TIME
) -> DataFrame:
    """Run the full migration and return one row per step with its status and counts."""
    migration = _build_migration(spark, folder, SOURCE_TABLES, now)
    records = [
        {"step_no": step_no, **asdict(outcome)}
        for step_no, outcome in enumerate(migration.run(), 1)
    ]
    schema = "step_no int, step_name string, status string, rows_offered bigint, orphan_rows bigint, next_id bigint"
    final_version = migration.target.current()
    stored_tables = {step.name: final_version.read(step.table) for step in STEPS}
    steps_df = _with_row_counts(
        create_small_table(spark, records, schema),
        "step_name",
        rows_stored=stored_tables,
    )
    return steps_df.select(
        "step_no",
        "step_name",
        "status",
        "rows_offered",
        "orphan_rows",
        "rows_stored",
        "next_id",
    )


def migrate_resume(
    spark: SparkSession, folder: str, now: datetime = DRY_RUN_TIME
) -> DataFrame:
    """Migrate, resume in a new run, and return the stored and quarantined row counts per step."""
    first_run = _build_migration(spark, folder, SOURCE_TABLES, now)
    needs_resume = {
        outcome.step_name: not outcome.committed for outcome in first_run.run()
    }
    target = TableStore(spark, first_run.target.root)
    outcomes = resume(Migration(first_run.source, target, now, first_run.hand_kept))
    records = [
        {"resumed": needs_resume[outcome.step_name], **asdict(outcome)}
        for outcome in outcomes
    ]
    final_version = target.current()
    return _with_row_counts(
        create_small_table(
            spark, records, "step_name string, resumed boolean, rows_offered bigint"
        ),
        "step_name",
        rows_quarantined={
            step.name: final_version.read_or_empty(quarantine_of(step.table))
            for step in STEPS
        },
        rows_stored={step.name: final_version.read(step.table) for step in STEPS},
    )


def restore_application_data(
    spark: SparkSession, folder: str, now: datetime = DRY_RUN_TIME
) -> DataFrame:
    """Back up, re-migrate and restore; return each user's application columns, `changed` flag and login counts."""
    target = create_scratch_target(spark, folder)
    backup_path = ScratchDir(spark, "backup").path
    back_up(target, backup_path)
    migration = Migration(
        open_snapshot(spark, folder, SOURCE_TABLES),
        target,
        now,
        read_table(spark, folder, COMPANY),
    )
    migration.run()
    resume(migration)
    app_struct = struct(*APPLICATION_COLUMNS)
    migrated_df = (
        target.current().read(USER).select("user_id", app_struct.alias("migrated"))
    )
    restore(backup_path, TableStore(spark, target.root), now)

    final_version = target.current()
    users_df = flag_matching_keys(
        final_version.read(USER),
        "user_id",
        read_table(spark, backup_path, USER).select("user_id"),
        "in_backup",
    )
    is_changed = (~app_struct.eqNullSafe(col("migrated"))).alias("changed")
    users_df = users_df.join(migrated_df, "user_id").select(
        "user_id", "in_backup", is_changed, *APPLICATION_COLUMNS, "updated_at"
    )
    return with_user_child_counts(
        users_df, final_version.read, ("identity_count", "factor_count")
    )


def migrate_then_sync(
    spark: SparkSession, folder: str, now: datetime = DRY_RUN_TIME
) -> DataFrame:
    """Run the cutover (migrate, then sync) and return the user view with each user's device and grant counts."""
    migration = _build_migration(spark, folder, SOURCE_TABLES, now)
    migration.run()
    target = TableStore(spark, migration.target.root)
    sync(migration.source, target, now)
    final_version = target.current()
    return with_user_child_counts(
        final_version.view("user_full_info"),
        final_version.read,
        ("owned_units", "grant_count"),
    )


def sync_users(
    spark: SparkSession, folder: str, now: datetime = DRY_RUN_TIME
) -> DataFrame:
    """Run only the user sync step and return the merged table with a `committed` flag."""
    target = create_scratch_target(spark, folder, [USER])
    source = open_snapshot(spark, folder, [SRC_USER])
    return _run_sync_step(
        source, target, now, USER, SyncRun.sync_users, SyncRun.merged_users
    )


def sync_controllers(
    spark: SparkSession, folder: str, now: datetime = DRY_RUN_TIME
) -> DataFrame:
    """Run only the device sync step and return the merged table with a `committed` flag."""
    target = create_scratch_target(spark, folder, [COMPANY, CONTROLLER])
    source = open_snapshot(spark, folder, [SRC_USER, SRC_CONTROLLER])
    return _run_sync_step(
        source,
        target,
        now,
        CONTROLLER,
        SyncRun.sync_controllers,
        SyncRun.merged_controllers,
    )


def sync_assignments(
    spark: SparkSession, folder: str, now: datetime = DRY_RUN_TIME
) -> DataFrame:
    """Run only the grant sync step and return the merged table. No source row can make this step fail."""
    target = create_scratch_target(spark, folder, [ASSIGNMENT])
    source = open_snapshot(spark, folder, SOURCE_TABLES)
    return _run_sync_step(
        source, target, now, ASSIGNMENT, SyncRun.sync_grants, SyncRun.merged_grants
    ).drop("committed")


def sync_all(
    spark: SparkSession, folder: str, now: datetime = DRY_RUN_TIME
) -> DataFrame:
    """Run a full sync and return each table's row counts before and after, with counts of the attempted changes."""
    target = create_scratch_target(spark, folder)
    before = target.current()
    outcome = sync(open_snapshot(spark, folder, SOURCE_TABLES), target, now)
    after = target.current()
    records = [
        {"table_name": name, **asdict(table_outcome)}
        for name, table_outcome in outcome.tables.items()
    ]
    schema = "table_name string, cascaded bigint, stale bigint, inserted bigint, updated bigint"
    summary_df = _with_row_counts(
        create_small_table(spark, records, schema),
        "table_name",
        rows_before={spec.name: before.read(spec) for spec in TARGET_TABLES},
        rows_after={spec.name: after.read(spec) for spec in TARGET_TABLES},
    )
    count_columns = (
        "rows_before",
        "cascaded",
        "stale",
        "inserted",
        "updated",
        "rows_after",
    )
    return summary_df.select(
        "table_name", *count_columns, lit(outcome.committed).alias("committed")
    )


def sync_with_manager_key(
    spark: SparkSession, folder: str, now: datetime = DRY_RUN_TIME
) -> DataFrame:
    """Run a full sync that cascades manager deletes to companies; return each row's user, company and update time."""
    target = create_scratch_target(spark, folder)
    outcome = sync(
        open_snapshot(spark, folder, SOURCE_TABLES), target, now, manager_key=True
    )
    after = target.current()
    rows_by_table = {
        spec.name: after.read(spec).selectExpr(
            f"string({spec.key}) AS row_key",
            f"{get_user_id_column(spec)} AS user_id",
            "company_id" if "company_id" in spec.columns else "NULL AS company_id",
            f"{spec.stamp or 'NULL'} AS updated_at",
        )
        for spec in TARGET_TABLES
    }
    return union_with_label("table_name", rows_by_table).withColumn(
        "committed", lit(outcome.committed)
    )


def sync_delete_limit(
    spark: SparkSession,
    folder: str,
    now: datetime = DRY_RUN_TIME,
    limit_percents: Sequence[int] = (10, 30),
) -> DataFrame:
    """Attempt the sync under each delete limit in turn; return the outcome and the rows to be deleted per table."""
    source = open_snapshot(spark, folder, SOURCE_TABLES)
    target = create_scratch_target(spark, folder)
    attempts = []
    for percent in limit_percents:
        before = target.current()
        outcome = sync(source, target, now, max_delete_share=percent / 100)
        after = target.current()
        status = (
            "committed"
            if outcome.committed
            else "invalid" if outcome.breaks_rules else "over_limit"
        )
        records = (
            {
                "table_name": name,
                "rows_lost": table_outcome.lost,
                "over_limit": table_outcome.over_limit,
            }
            for name, table_outcome in outcome.tables.items()
        )
        summary_df = _with_row_counts(
            create_small_table(
                spark,
                records,
                "table_name string, rows_lost bigint, over_limit boolean",
            ),
            "table_name",
            rows_before={spec.name: before.read(spec) for spec in TARGET_TABLES},
            rows_after={spec.name: after.read(spec) for spec in TARGET_TABLES},
        )
        attempts.append(
            summary_df.withColumns(
                {"limit_percent": lit(percent), "outcome": lit(status)}
            )
        )
    result_columns = ("rows_before", "rows_lost", "over_limit", "outcome", "rows_after")
    return union_all(attempts).select("limit_percent", "table_name", *result_columns)


def merge_duplicate_accounts(
    spark: SparkSession, folder: str, now: datetime = DRY_RUN_TIME
) -> DataFrame:
    """Merge stored accounts that share an email; return every deleted or reassigned row with the surviving account."""
    return merge_accounts(
        create_scratch_target(spark, folder), read_table(spark, folder, SRC_USER), now
    )


def cascade_deletes(
    spark: SparkSession, folder: str, now: datetime = DRY_RUN_TIME
) -> DataFrame:
    """Prune with the company manager foreign key enforced and return every deleted row with its cause."""
    source = open_snapshot(spark, folder, [SRC_USER, SRC_CONTROLLER])
    results = prune(
        source,
        create_scratch_target(spark, folder),
        now,
        [spec.fully_enforced() for spec in TARGET_TABLES],
    )
    cause_sql = f"CASE deleted_with WHEN '{USER.name}' THEN 'user' WHEN '{CONTROLLER.name}' THEN 'unit' ELSE 'stale' END"
    return union_with_label(
        "table_name",
        {
            spec.name: results[spec.name].deleted.selectExpr(
                f"string({spec.key}) AS row_key", f"{cause_sql} AS cause"
            )
            for spec in TARGET_TABLES
        },
    )


def clear_deleted_references(
    spark: SparkSession, folder: str, now: datetime = DRY_RUN_TIME
) -> DataFrame:
    """Prune users and the companies they manage; return every device with its remaining owner and company ids."""
    specs = [spec.fully_enforced() for spec in (USER, COMPANY, CONTROLLER)]
    results = prune(
        open_snapshot(spark, folder, [SRC_USER]),
        create_scratch_target(spark, folder, specs),
        now,
        specs,
    )
    return results[CONTROLLER.name].remaining.select(
        "unit_id", "owner_id", "company_id", "touched", "date_last_updated"
    )


def erase_departed_users(
    spark: SparkSession, folder: str, now: datetime = DRY_RUN_TIME
) -> DataFrame:
    """Partition by user and erase users missing from the source; return each remaining row's user and update time."""
    target = create_scratch_target(spark, folder)
    partition_by_user(target)
    stale_user_ids = (
        target.current()
        .keys(USER)
        .join(read_table(spark, folder, SRC_USER), "user_id", "left_anti")
    )
    erase_users(stale_user_ids, target, now)
    after = target.current()
    rows_by_table = {
        spec.name: after.read(spec).selectExpr(
            f"string({spec.key}) AS row_key",
            f"{get_user_id_column(spec)} AS user_id",
            f"{spec.stamp or 'NULL'} AS updated_at",
        )
        for spec in TARGET_TABLES
    }
    return union_with_label("table_name", rows_by_table)


def assign_grant_ids(
    spark: SparkSession, folder: str, now: datetime = DRY_RUN_TIME
) -> DataFrame:
    """Insert the source's (user, device) pairs that are missing from the target as new grants with sequential ids."""
    target = create_scratch_target(spark, folder, [USER, CONTROLLER, ASSIGNMENT])
    return add_grants(
        target, read_table(spark, folder, SRC_ASSIGNMENT).select(*GRANT_KEY), now
    )


def _query_view(
    spark: SparkSession, folder: str, name: str, *specs: TableSpec
) -> DataFrame:
    register_session_views(create_scratch_target(spark, folder, specs), [name])
    return spark.table(name)


def _build_migration(
    spark: SparkSession, folder: str, source_specs: Sequence[TableSpec], now: datetime
) -> Migration:
    """Build a migration into a new target, using the folder's companies as the manually maintained list."""
    source = open_snapshot(spark, folder, source_specs)
    return Migration(
        source,
        create_scratch_target(spark, folder, []),
        now,
        read_table(spark, folder, COMPANY),
    )


def _run_load_step(
    spark: SparkSession, folder: str, step: Step, now: datetime, *parents: TableSpec
) -> DataFrame:
    """Run one step against its stored parents; return its rows with an orphan flag per foreign key and `committed`."""
    migration = Migration(
        open_snapshot(spark, folder, step.reads),
        create_scratch_target(spark, folder, parents),
        now,
    )
    committed = migration.load(step).committed
    final_version = migration.target.current()
    spec = step.table
    df = (
        final_version.read(spec)
        if committed
        else migration.offered(step, final_version)
    )
    keys_by_parent = parent_keys(final_version, spec)
    for fk in spec.enforced_keys:
        flag_column = f"{fk.role}_orphan"
        df = flag_orphans(
            df,
            fk.column,
            keys_by_parent[fk.parent],
            flag_column,
            required=spec[fk.column].required,
        )
    return df.withColumn("committed", lit(committed))


def _run_sync_step(
    source: Mapping[str, DataFrame],
    target: TableStore,
    now: datetime,
    spec: TableSpec,
    run_step: Callable[[SyncRun], TableOutcome],
    get_merged: Callable[[SyncRun], DataFrame],
) -> DataFrame:
    """Run one sync step and return the stored table, or the uncommitted merge result if the step was rejected."""
    with target.draft() as draft:
        run = SyncRun(source, draft, now)
        committed = run.conclude(SyncOutcome({spec.name: run_step(run)})).committed
    df = (
        target.current().read(spec)
        if committed
        else get_merged(run).filter(ROW_RETAINED_SQL)
    )
    return df.select(*spec.columns, lit(committed).alias("committed"))


def _with_row_counts(
    summary_df: DataFrame, name_column: str, **tables_by_column: Mapping[str, DataFrame]
) -> DataFrame:
    """Add one column per keyword argument, holding the row count of the table named in each row's `name_column`."""
    children = {
        count_column: union_all(
            df.selectExpr(f"'{name}' AS name") for name, df in tables.items()
        )
        for count_column, tables in tables_by_column.items()
    }
    return with_child_counts(summary_df, name_column, children)
