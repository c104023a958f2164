"""The log of sync attempts and the service health derived from it."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from snapferry.fleet.polls import Poll
from snapferry.fleet.schema import ASSIGNMENT, CONTROLLER, USER
from snapferry.operators.relational import union_with_label
from snapferry.plans.sync import SyncOutcome
from snapferry.runtime import utc_now
from snapferry.sources.files import Journal

RUNNING = "running"
OK = "ok"
FAILED = "failed"
TIMED_OUT = "timed_out"
TERMINAL_STATUSES = (OK, FAILED, TIMED_OUT)
# These statuses do not describe an attempt; they mark when the service becomes blocked and unblocked.
HELD_UP, CLEARED = "held_up", "cleared"

_ATTEMPT_SCHEMA = """
    poll_no int, started_at timestamp_ntz, status string, failed_table string, error_message string,
    users_read bigint, users_kept bigint, users_deleted bigint, controllers_read bigint,
    grants_read bigint, grants_skipped bigint, grants_kept bigint"""
_HEALTH_SCHEMA = """
    status string, rows_missing bigint,
    health struct<poll_no: int, is_running: boolean, last_sync_time: timestamp_ntz, sync_count: bigint,
                  last_error_poll: int, last_error_table: string>"""
_INITIAL_HEALTH = {
    "poll_no": None,
    "is_running": False,
    "last_sync_time": None,
    "last_finished_poll": None,
    "sync_count": 0,
    "last_error_poll": None,
    "last_error_table": None,
    "last_error_message": None,
    "held_up": None,
}


class RunLog:
    """An append-only log with one entry when an attempt starts and one when it ends.

    Each entry includes a snapshot of the service health, so any process can get the current status by
    reading one small file, regardless of the size of the log.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._entries = Journal(spark, folder)
        # Stream states are written from a listener thread, so they cannot share the entries' sequence numbers.
        self._stream_states = Journal(spark, f"{folder}/_stream")

    def status(self) -> dict[str, Any]:
        """Return whether a run is active, when the last one started, the success count and the last error.

        An error stays visible while the next attempt runs, and a success clears it. `held_up` describes the incomplete
        poll or error blocking the service, and since when. `stream` holds the last reported state of the trigger
        stream (alive, stopped or failed), with its cause and timestamp.
        """
        return {
            **self._health(),
            "stream": next(self._stream_states.newest_first(), None),
        }

    def stream_changed(self, state: str, cause: str | None) -> None:
        self._stream_states.append(
            {"state": state, "cause": cause, "as_of": utc_now().isoformat()}
        )

    def held_up(self, causes: Mapping[str, Any]) -> None:
        """Log what is blocking polls from being applied, if it has changed.

        An awaited poll is reported as the latest attempt, and a `landing_error` as the last error.
        """
        health = self._health()
        now = utc_now().isoformat()
        previous_causes = dict(health["held_up"] or {})
        blocked_since = previous_causes.pop("since", now)
        if causes == previous_causes:
            return
        health["held_up"] = {**causes, "since": blocked_since} if causes else None
        entry = {"logged_at": now, "status": HELD_UP if causes else CLEARED}
        if "awaited_poll" in causes:
            health.update(
                poll_no=causes["awaited_poll"], last_sync_time=causes["polled_at"]
            )
            entry["rows_missing"] = sum(causes["missing_rows"].values())
        if "landing_error" in causes:
            health.update(
                last_error_poll=None,
                last_error_table=None,
                last_error_message=causes["landing_error"],
            )
        self._entries.append({**entry, "health": health})

    def started(self, poll: Poll) -> None:
        """Log the start of an attempt, unless the poll is still marked as running from before a restart."""
        health = self._health()
        if not (health["is_running"] and health["poll_no"] == poll.number):
            health.update(
                poll_no=poll.number,
                is_running=True,
                last_sync_time=poll.time.isoformat(),
            )
            self._append(poll, {"status": RUNNING}, health)

    def finished(self, poll: Poll, outcome: SyncOutcome) -> None:
        """Log a sync that was committed or rejected."""
        user_counts, device_counts, grant_counts = (
            outcome.tables[spec.name] for spec in (USER, CONTROLLER, ASSIGNMENT)
        )
        self._ended(
            poll,
            outcome.error,
            outcome.failed_table,
            users_read=user_counts.read,
            users_kept=user_counts.upserted,
            users_deleted=user_counts.deleted if outcome.committed else 0,
            controllers_read=device_counts.read,
            grants_read=grant_counts.read,
            grants_skipped=grant_counts.skipped,
            grants_kept=grant_counts.upserted,
        )

    def broke_off(self, poll: Poll, error: str) -> None:
        """Log an attempt that aborted without an outcome, for example because the source could not be read."""
        self._ended(poll, error, None)

    def timed_out(self, poll: Poll, rows_missing: int) -> None:
        """Log that the awaited poll timed out and was skipped."""
        error = f"the poll still lacked {rows_missing} rows at the waiting limit"
        self._ended(poll, error, None, status=TIMED_OUT, rows_missing=rows_missing)

    def attempts(self) -> DataFrame:
        """Return one row per finished attempt, with its outcome and row counts."""
        return self._entries.read(_ATTEMPT_SCHEMA).filter(
            col("status").isin(*TERMINAL_STATUSES)
        )

    def status_history(self) -> DataFrame:
        """Return the service health at the start and end of each attempt."""
        return (
            self._entries.read(_HEALTH_SCHEMA)
            .filter(col("status").isin(RUNNING, *TERMINAL_STATUSES))
            .select("health.*")
        )

    def turns(self) -> DataFrame:
        """Return the service health by `phase`: 'ended' after each poll, and 'waiting' just before a timeout."""
        health_columns = (
            "health.poll_no",
            "health.last_sync_time",
            "health.sync_count",
            "health.last_error_poll",
        )
        entries_df = self._entries.read(_HEALTH_SCHEMA).select(
            "status", "rows_missing", *health_columns
        )
        timed_out_df = entries_df.filter(col("status") == TIMED_OUT)
        blocked_df = entries_df.filter(col("status") == HELD_UP).join(
            timed_out_df, ["poll_no", "rows_missing"], "left_semi"
        )
        ended_df = entries_df.filter(col("status").isin(*TERMINAL_STATUSES)).fillna(
            0, "rows_missing"
        )
        blocked_groups = blocked_df.groupBy(
            "poll_no", "rows_missing", "last_sync_time", "sync_count"
        )
        waiting_df = blocked_groups.agg(
            F.max("last_error_poll").alias("last_error_poll")
        )
        return union_with_label("phase", {"ended": ended_df, "waiting": waiting_df})

    def _health(self) -> dict[str, Any]:
        return {
            **_INITIAL_HEALTH,
            **next(self._entries.newest_first(), {}).get("health", {}),
        }

    def _ended(
        self,
        poll: Poll,
        error: str | None,
        failed_table: str | None,
        **details: int | str,
    ) -> None:
        health = self._health()
        health.update(
            is_running=False,
            last_finished_poll=poll.number,
            sync_count=health["sync_count"] + (0 if error else 1),
            last_error_poll=poll.number if error else None,
            last_error_table=failed_table,
            last_error_message=error,
        )
        entry = {
            "status": FAILED if error else OK,
            "failed_table": failed_table,
            "error_message": error,
            **details,
        }
        self._append(poll, entry, health)

    def _append(
        self, poll: Poll, entry: dict[str, Any], health: dict[str, Any]
    ) -> None:
        if (health["held_up"] or {}).get("awaited_poll") == poll.number:
            health["held_up"] = None
        timestamps = {
            "started_at": poll.time.isoformat(),
            "logged_at": utc_now().isoformat(),
        }
        self._entries.append(
            {"poll_no": poll.number, **timestamps, **entry, "health": health}
        )
