"""Reports on changes across a series of polls, which a single sync cannot detect."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, lead, when

from snapferry.fleet.controllers import join_manager
from snapferry.fleet.polls import find_polls, deduplicate_poll_rows, find_poll_numbers
from snapferry.fleet.schema import (
    IDENTITY,
    MFA_FACTOR,
    POLL_CONTROLLER,
    POLL_TABLES,
    POLL_USER,
    SRC_CONTROLLER,
)
from snapferry.fleet.users import deduplicate_users
from snapferry.functions.text import has_text
from snapferry.functions.values import empty_to_null
from snapferry.operators.changes import key_turnover, snapshot_changes, unbroken_runs
from snapferry.operators.relational import (
    union_with_label,
    lookup_join,
    with_child_counts,
)
from snapferry.operators.survivors import deduplicate_by_key
from snapferry.runtime import ScratchDir, create_lookup_table, materialize_parquet
from snapferry.sources.parquet import Tables, read_table, read_tables

# A poll triggers the alarm when more than 1/N of the previous poll's keys are missing.
ALARM_RATIO_DENOMINATOR = 10


def controller_owner_history(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each device's manager and company across polls, and write it to `output`."""
    devices, users = read_tables(spark, tables, POLL_CONTROLLER, POLL_USER)
    normalized_devices = devices.withColumn(
        "acc_manager_id", empty_to_null(devices, "acc_manager_id")
    )
    with_manager = join_manager(
        deduplicate_poll_rows(normalized_devices, "unit_id", "acc_manager_id"),
        deduplicate_poll_rows(users.filter("company_id != 0"), "user_id", "company_id"),
        "company_id",
        within=["poll_no"],
    )
    versions = unbroken_runs(
        with_manager,
        "poll_no",
        find_poll_numbers(devices),
        "unit_id",
        ["acc_manager_id", "company_id"],
    )
    history = versions.toDF(
        "unit_id", "version_no", "manager_id", "company_id", "from_poll", "to_poll"
    )
    return materialize_parquet(history, output or ScratchDir(spark, "history").path)


def mass_delete_guard(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count added and removed keys per table and poll, and flag polls that are empty or appear truncated."""
    poll_dfs = read_tables(spark, tables, *POLL_TABLES)
    poll_numbers = find_poll_numbers(*poll_dfs)
    turnover = {
        spec.name: key_turnover(df, "poll_no", poll_numbers, spec.key)
        for spec, df in zip(POLL_TABLES, poll_dfs, strict=True)
    }
    return union_with_label("table_name", turnover).selectExpr(
        "*",
        "try_divide(vanished_keys, previous_keys) AS vanished_share",
        f"key_count = 0 OR {ALARM_RATIO_DENOMINATOR} * vanished_keys > previous_keys AS alarm",
    )


def cursor_missed_changes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return device changes an incremental sync would miss by reading only rows updated since the previous poll."""
    devices = read_table(spark, tables, POLL_CONTROLLER)
    polls = find_polls(devices)
    compare_columns = SRC_CONTROLLER.columns_except("unit_id", "date_last_update")
    snapshots = deduplicate_by_key(devices, ["unit_id", "poll_no"])
    changes = snapshot_changes(
        snapshots,
        "poll_no",
        [poll.number for poll in polls],
        "unit_id",
        compare_columns,
    )
    cursors = create_lookup_table(
        spark,
        [
            {"poll_no": poll.number, "cursor_time": previous.time}
            for previous, poll in pairwise(polls)
        ],
        "poll_no int, cursor_time timestamp_ntz",
    )
    return (
        lookup_join(changes, cursors, "poll_no", "inner")
        .withColumn(
            "date_last_update",
            expr("IF(change_kind = 'delete', NULL, date_last_update)"),
        )
        .filter("(date_last_update > cursor_time) IS NOT TRUE")
        .select("poll_no", "unit_id", "change_kind", "cursor_time", "date_last_update")
    )


def returning_users(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find users who drop out of the sync and reappear. Each gap would delete their identities and MFA factors."""
    users, identities, factors = read_tables(
        spark, tables, POLL_USER, IDENTITY, MFA_FACTOR
    )
    deduped_users = deduplicate_users(users, ["poll_no"]).select("poll_no", "user_id")
    presence_intervals = unbroken_runs(
        deduped_users, "poll_no", find_poll_numbers(users), "user_id"
    )
    return_poll = lead("from_snapshot").over(
        Window.partitionBy("user_id").orderBy("version_no")
    )
    gaps = presence_intervals.select(
        "user_id", col("to_snapshot").alias("left_poll"), return_poll.alias("back_poll")
    )
    reason = when(has_text(col("email")), "duplicate").otherwise("no_email")
    drop_reasons = deduplicate_poll_rows(
        users.withColumn("reason", reason), "user_id", "reason"
    )
    gaps_with_reason = lookup_join(
        gaps.filter("back_poll IS NOT NULL"),
        drop_reasons,
        {"left_poll": "poll_no", "user_id": "user_id"},
    )
    login_refs = {
        "identity_count": identities.select("user_id"),
        "factor_count": factors.select("user_id"),
    }
    return with_child_counts(
        gaps_with_reason.fillna("absent", ["reason"]), "user_id", login_refs
    )
