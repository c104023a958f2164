"""Replay jobs that stream a finished export of polls through a service and return its stored output.

`folder` contains the poll tables and the target tables as Parquet. It is never modified; service state is written
to a scratch directory in the shared folder.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence
from datetime import timedelta
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapferry.fleet.schema import (
    ASSIGNMENT,
    CONTROLLER,
    IDENTITY,
    MFA_FACTOR,
    POLL_TABLES,
    USER,
)
from snapferry.operators.relational import union_all
from snapferry.plans.target import init_from_parquet, reset, create_scratch_target
from snapferry.runtime import ScratchDir
from snapferry.sources.store import TableStore
from snapferry.spec import TableSpec
from snapferry.streaming.deadlines import PollTimeouts
from snapferry.streaming.devices import ControllerQuarantine, LastSeenControllers
from snapferry.streaming.feeds import Feed, GrantChanges, PollViolations, SkippedGrants
from snapferry.streaming.inbox import Inbox
from snapferry.streaming.landing import Landing
from snapferry.streaming.run_log import RunLog
from snapferry.streaming.service import PollConsumer, PollService
from snapferry.streaming.sync import PollSync, into_store

SomeFeed = TypeVar("SomeFeed", bound=Feed)

_ROW_COUNT_EXPRS = {
    USER: ["count(*) AS user_count"],
    CONTROLLER: ["count(*) AS unit_count"],
    ASSIGNMENT: ["count(*) AS grant_count", "max(updated_at) AS grants_updated_at"],
    IDENTITY: ["count(*) AS identity_count"],
    MFA_FACTOR: ["count(*) AS factor_count"],
}
_FLAG_COUNT_EXPRS = {
    USER: [
        "count(*) AS user_count",
        "count_if(activated) AS active_users",
        "count_if(array_contains(roles, 'owner')) AS owner_users",
    ],
    CONTROLLER: ["count(*) AS unit_count", "count_if(activated) AS active_units"],
    ASSIGNMENT: [
        "count(*) AS grant_count",
        "count_if(send_sms_alarm) AS sms_grants",
        "count_if(send_email_alarm) AS email_grants",
    ],
}


def continuous_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all polls in order to a copy of the target, and return the final permissions view."""
    target = create_scratch_target(spark, folder)
    _sync_polls(folder, target)
    return target.current().view("controller_user_permissions")


def sync_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all polls to a new target seeded with the folder's users, and return the log of sync attempts."""
    return _sync_polls(folder, _create_target(spark, folder, [USER])).attempts()


def sync_status(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all polls to an empty target, and return the service health at the start and end of each attempt."""
    return _sync_polls(folder, _create_target(spark, folder, [])).status_history()


def sync_with_stuck_poll(
    spark: SparkSession, folder: str, wait_limit: timedelta = timedelta(seconds=1)
) -> DataFrame:
    """Apply the polls listed in the folder's manifests, skipping any that stay incomplete for `wait_limit`.

    Returns the service health and target row counts after each poll, and while waiting for a poll that times out.
    Each run uses a new service instance, so every wait spans a restart.
    """
    target = create_scratch_target(spark, folder)
    run_log = RunLog(spark, ScratchDir(spark, "run-log").path)
    first_version = target.current().number
    inbox = Inbox(spark, folder)
    with ScratchDir(spark, "state") as state_dir:
        while True:
            consumer = PollSync(into_store(target), run_log, raise_errors=True)
            timeouts = PollTimeouts(spark, f"{state_dir.path}/deadlines", wait_limit)
            PollService(
                inbox, f"{state_dir.path}/landing", [consumer], deadlines=timeouts
            ).run_once()
            if not run_log.status()["held_up"]:
                break
            time.sleep(wait_limit.total_seconds())
    poll_metrics_df = run_log.turns().join(
        _compute_metrics_per_sync(target, first_version, _ROW_COUNT_EXPRS), "sync_count"
    )
    health_columns = (
        "status",
        "rows_missing",
        "last_sync_time",
        "sync_count",
        "last_error_poll",
    )
    metric_columns = (
        "user_count",
        "unit_count",
        "grant_count",
        "identity_count",
        "factor_count",
        "grants_updated_at",
    )
    return poll_metrics_df.select("poll_no", "phase", *health_columns, *metric_columns)


def count_flags_per_poll(folder: str, target: TableStore) -> DataFrame:
    """Apply all polls to `target`, and return each poll's status with the resulting row and true-flag counts.

    Upstream changes to flag data types should not affect these counts, except when `production` is a string.
    """
    first_version = target.current().number
    poll_status_df = _sync_polls(folder, target).turns()
    flag_columns = (
        "active_users",
        "active_units",
        "owner_users",
        "sms_grants",
        "email_grants",
    )
    counts_df = poll_status_df.join(
        _compute_metrics_per_sync(target, first_version, _FLAG_COUNT_EXPRS),
        "sync_count",
    )
    return counts_df.select(
        "poll_no", "status", "user_count", "unit_count", "grant_count", *flag_columns
    )


def stream_poll_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the polls, and return the received and landed row counts for each table and poll."""
    landing = Landing(spark, ScratchDir(spark, "landing").path, POLL_TABLES)
    landing.catch_up(folder)
    counts_df = landing.contents(POLL_TABLES).join(
        landing.received(), ["table_name", "poll_no"]
    )
    return counts_df.select(
        "table_name",
        "poll_no",
        "polled_at",
        "rows_received",
        "rows_landed",
        "min_key",
        "max_key",
    )


def stream_poll_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the constraint violations that roll back each poll's sync."""
    return _replay_into_feed(spark, folder, PollViolations).read()


def stream_skipped_grants(spark: SparkSession, folder: str) -> DataFrame:
    """Return the grants skipped by each poll's sync, with the reason."""
    return _replay_into_feed(spark, folder, SkippedGrants).read()


def stream_grant_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the polled grants as a change feed of inserts, updates and deletes."""
    return _replay_into_feed(spark, folder, GrantChanges).read()


def stream_controller_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest poll's devices, each with its last valid version and its count of invalid versions."""
    return _replay_into_feed(spark, folder, ControllerQuarantine).overview()


def stream_last_seen_controllers(spark: SparkSession, folder: str) -> DataFrame:
    """Return every device ever polled, with its latest values and whether it has disappeared from the source."""
    last_seen = LastSeenControllers(
        TableStore(spark, ScratchDir(spark, "last-seen").path)
    )
    last_seen.catch_up(folder)
    return last_seen.read()


def _compute_metrics_per_sync(
    target: TableStore,
    first_version: int,
    metric_exprs: Mapping[TableSpec, Sequence[str]],
) -> DataFrame:
    """Compute each table's metrics by sync_count. Assumes every version after `first_version` is a sync."""
    versions = map(target.version, range(first_version, target.current().number + 1))
    metrics_df = union_all(
        version.read(spec).selectExpr(f"{sync_count}L AS sync_count", *aggregates)
        for sync_count, version in enumerate(versions)
        for spec, aggregates in metric_exprs.items()
    )
    return metrics_df.groupBy("sync_count").agg(
        *(F.max(name).alias(name) for name in metrics_df.columns[1:])
    )


def _replay(spark: SparkSession, folder: str, consumer: PollConsumer) -> None:
    with ScratchDir(spark, "landing") as landing_dir:
        PollService(
            Inbox(spark, folder, all_arrived=True), landing_dir.path, [consumer]
        ).run_once()


def _replay_into_feed(
    spark: SparkSession, folder: str, kind: type[SomeFeed]
) -> SomeFeed:
    feed = kind(TableStore(spark, ScratchDir(spark, "feed").path))
    _replay(spark, folder, feed)
    return feed


def _create_target(
    spark: SparkSession, folder: str, seed_tables: Sequence[TableSpec]
) -> TableStore:
    target = TableStore(spark, ScratchDir(spark, "target").path)
    reset(target)
    init_from_parquet(target, folder, seed_tables)
    return target


def _sync_polls(folder: str, target: TableStore) -> RunLog:
    run_log = RunLog(target.spark, ScratchDir(target.spark, "run-log").path)
    _replay(
        target.spark, folder, PollSync(into_store(target), run_log, raise_errors=True)
    )
    return run_log
