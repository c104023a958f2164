"""Timeouts for announced polls whose rows have not all arrived."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import UTC, datetime, timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from snapferry.runtime import clone_session, utc_now
from snapferry.sources.files import Journal
from snapferry.streaming.landing import process_available_batches

# The state store holds one row per pending poll, so it needs far fewer shuffle partitions than the tables do.
_SETTINGS = {
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
}


class PollTimeouts:
    """Tracks an event-time timeout for each incomplete poll using keyed streaming state.

    Each service run appends an event with the current time and the incomplete polls. A poll's first event starts
    its timer, and every event advances the watermark, so the timeout fires even if no more rows arrive.
    Timers run concurrently, and a restart restores them from the checkpoint instead of resetting them.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        timeout: timedelta,
        clock: Callable[[], datetime] = utc_now,
    ):
        if timeout < timedelta(0):
            raise ValueError("the waiting limit cannot be negative")
        self._events = Journal(clone_session(spark, _SETTINGS), f"{state_dir}/events")
        self._checkpoint = f"{state_dir}/checkpoint"
        self._limit = timeout
        self._clock = clock

    def watch(
        self, incomplete_polls: Sequence[int], on_timeout: Callable[[int], None]
    ) -> None:
        """Record the currently incomplete polls and call `on_timeout` for each one that has exceeded the timeout.

        The callback runs at least once: a timer is cleared only after it returns, so a crash may repeat the call.
        """
        if not incomplete_polls:
            return

        def handle_timeouts(overdue_df: DataFrame, _batch_id: int) -> None:
            for (poll_no,) in sorted(overdue_df.collect()):
                if poll_no in incomplete_polls:
                    on_timeout(poll_no)

        self._events.append(
            {
                "polls": list(incomplete_polls),
                "seen_at": self._clock().replace(tzinfo=UTC).isoformat(),
            }
        )
        events_df = self._events.stream("polls array<int>, seen_at timestamp")
        poll_events_df = events_df.selectExpr("explode(polls) AS poll_no", "seen_at")
        process_available_batches(
            find_overdue_polls(poll_events_df, self._limit),
            handle_timeouts,
            self._checkpoint,
        )


def find_overdue_polls(events_df: DataFrame, timeout: timedelta) -> DataFrame:
    """From a (poll_no, seen_at) stream, emit each poll_no once the watermark passes its first event plus `timeout`."""
    timeout_ms = timeout // timedelta(milliseconds=1)

    # Nested so that it is pickled by value and executors do not need this package installed.
    def update_state(
        key: tuple[int], batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            yield pd.DataFrame({"poll_no": [key[0]]}, dtype="int32")
        else:
            min_seen_ms = min(int(batch["seen_ms"].min()) for batch in batches)
            first_seen_ms = state.get[0] if state.exists else min_seen_ms
            state.update((first_seen_ms,))
            state.setTimeoutTimestamp(
                max(first_seen_ms + timeout_ms, state.getCurrentWatermarkMs())
            )

    watermarked_df = events_df.selectExpr(
        "*", "unix_millis(seen_at) AS seen_ms"
    ).withWatermark("seen_at", "0 seconds")
    return watermarked_df.groupBy("poll_no").applyInPandasWithState(
        update_state,
        "poll_no int",
        "since_ms bigint",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
