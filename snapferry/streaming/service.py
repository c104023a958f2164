"""Services that run immediately and then at a fixed interval, without overlapping runs."""

from __future__ import annotations

import logging
import re
import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence
from itertools import groupby
from typing import Any

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from snapferry.fleet.polls import Poll, find_polls
from snapferry.fleet.schema import POLL_TABLES
from snapferry.runtime import ScratchDir
from snapferry.sources.parquet import has_table
from snapferry.sources.snapshot import UnreadableSnapshot
from snapferry.spec import TableSpec
from snapferry.streaming.deadlines import PollTimeouts
from snapferry.streaming.inbox import Inbox
from snapferry.streaming.landing import Landing
from snapferry.streaming.notices import PollManifestLog
from snapferry.streaming.waivers import SkipLog
from snapferry.streaming.watch import StreamHealthListener

log = logging.getLogger(__name__)

DEFAULT_INTERVAL = "2 minutes"

# A poll's missing row counts, keyed by table name. Complete tables are omitted.
MissingRowCounts = Mapping[str, int]

_LISTENER_TIMEOUT_SECONDS = 30
_FILE_ERROR_PATTERN = r"\[\w*READ_FILE.*|UnreadableFile: .*"


class Service(ABC):
    """Calls `run_once` on each trigger of a streaming query, which guarantees that runs never overlap."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.stopping = threading.Event()
        self._query: StreamingQuery | None = None
        self._watch: StreamHealthListener | None = None

    @abstractmethod
    def run_once(self) -> None:
        """Process pending work. All progress must be persisted, since in-memory state is lost on restart."""

    @abstractmethod
    def stream_changed(self, state: str, cause: str | None) -> None:
        """Handle a state change of the trigger stream: alive, stopped, or failed with the given cause."""

    def start(self, interval: str = DEFAULT_INTERVAL) -> StreamingQuery:
        """Run immediately, then every `interval`. A failed run is logged and does not prevent the next one."""
        ticks_df = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        self._watch = StreamHealthListener(self.spark, self.stream_changed)
        writer = (
            ticks_df.writeStream.queryName(self._watch.name)
            .foreachBatch(self._tick)
            .trigger(processingTime=interval)
        )
        self._query = writer.option(
            "checkpointLocation", ScratchDir(self.spark, "ticks").path
        ).start()
        return self._query

    def stop(self) -> None:
        """Shut down gracefully, letting the current run finish."""
        self.stopping.set()
        if self._query is None:
            return
        # Stopping a query interrupts its batch, so wait for the current one. Later batches are no-ops.
        last_batch_id = self._last_finished_batch()
        while (
            self._query.status["isTriggerActive"]
            and self._last_finished_batch() == last_batch_id
        ):
            time.sleep(0.05)
        self._query.stop()
        self._watch.ended.wait(_LISTENER_TIMEOUT_SECONDS)

    def _last_finished_batch(self) -> int | None:
        progress = self._query.lastProgress
        return None if progress is None else progress["batchId"]

    def _tick(self, _batch_df: DataFrame, _batch_id: int) -> None:
        try:
            if not self.stopping.is_set():
                self.run_once()
        except Exception:
            log.exception("the run failed; the next one will try again")


class PollConsumer(ABC):
    """Base class for consumers that process complete polls in ascending order and persist their progress.

    `tables` lists the poll tables, projected to the columns the consumer reads.
    """

    tables: Sequence[TableSpec]
    polls_at_once: int

    @abstractmethod
    def last_poll(self) -> int | None:
        """Return the number of the last consumed poll."""

    @abstractmethod
    def consume(self, landing: Landing, polls: Sequence[Poll]) -> None:
        """Process the next batch of at most `polls_at_once` polls."""

    def pass_over(self, poll: Poll) -> None:
        """Called when the next poll is skipped."""
        log.warning("%s passes over %s", type(self).__name__, poll)

    def time_out(self, poll: Poll, missing_counts: MissingRowCounts) -> None:
        """Called when the next poll is skipped because it timed out."""
        self.pass_over(poll)

    def stream_changed(self, state: str, cause: str | None) -> None:
        """Called when the trigger stream changes state. See `Service.stream_changed`."""
        if cause:
            log.error("%s will get no more polls: %s", type(self).__name__, cause)

    def held_up(self, causes: Mapping[str, Any]) -> None:
        """Called at the end of each run with whatever is blocking further polls, if anything."""
        if causes:
            log.warning("%s is held up: %s", type(self).__name__, causes)


def describe_incomplete_poll(
    poll: Poll, missing_counts: MissingRowCounts
) -> dict[str, Any]:
    """Describe an incomplete poll as a blocking cause for `PollConsumer.held_up`."""
    return {
        "awaited_poll": poll.number,
        "polled_at": poll.time.isoformat(),
        "missing_rows": dict(missing_counts),
    }


def _summarize_error(error: Exception) -> str:
    """Summarize an ingestion error in one line. For stream errors, prefer the line naming an unreadable file."""
    file_error_match = isinstance(error, StreamingQueryException) and re.search(
        _FILE_ERROR_PATTERN, str(error)
    )
    return (
        file_error_match[0] if file_error_match else f"{type(error).__name__}: {error}"
    )


def _get_required_specs(consumers: Sequence[PollConsumer]) -> list[TableSpec]:
    """Return the poll table specs, pruned to the columns read by at least one consumer."""
    required_columns = {
        (spec.name, column)
        for consumer in consumers
        for spec in consumer.tables
        for column in spec.columns
    }
    pruned_specs = (
        spec.only(
            *(
                column
                for column in spec.columns
                if (spec.name, column) in required_columns
            )
        )
        for spec in POLL_TABLES
    )
    return [spec for spec in pruned_specs if spec.fields]


class PollService(Service):
    """Ingests files from an inbox and dispatches each poll to the consumers once all of its rows have arrived.

    An incomplete poll blocks later polls, and an unreadable file blocks later rows of its table. Consumers are
    notified in both cases until the problem is fixed or marked as skipped in `waivers`. With `deadlines`, a poll is
    skipped automatically on the first run after its timeout that ingests all files and still finds it incomplete.
    Rows that arrive for it afterwards have no effect.

    With `drop_applied`, the service deletes the data it landed for a poll once every consumer has processed a later one.
    """

    def __init__(
        self,
        inbox: Inbox,
        landing_folder: str,
        consumers: Sequence[PollConsumer],
        *,
        files_per_batch: int | None = None,
        drop_applied: bool = False,
        waivers: SkipLog | None = None,
        deadlines: PollTimeouts | None = None,
    ):
        super().__init__(inbox.spark)
        self.landing = Landing(
            inbox.spark, landing_folder, _get_required_specs(consumers)
        )
        self._inbox = inbox
        self._consumers = consumers
        self._files_per_batch = files_per_batch
        self._drop_applied = drop_applied
        self.waivers = waivers or SkipLog(inbox.spark, f"{landing_folder}/_waivers")
        self._streamed_notices = PollManifestLog(
            inbox.spark, f"{landing_folder}/_notices"
        )
        self._deadlines = deadlines

    def run_once(self) -> None:
        """Ingest new rows and dispatch the complete polls. Any ingestion error is re-raised after dispatching."""
        is_finished_export = self._inbox.is_finished_export()
        landing_error = None
        causes = {}
        try:
            if is_finished_export:
                self._require_whole_export()
            else:
                self._streamed_notices.catch_up(self._inbox.folder)
            self.landing.catch_up(
                self._inbox.folder, self._files_per_batch, self.waivers.files()
            )
        except Exception as error:
            landing_error, causes = error, {"landing_error": _summarize_error(error)}
        missing_by_poll = {} if is_finished_export else self._shortfalls()
        if self._deadlines and not landing_error:
            self._enforce_deadlines(missing_by_poll)
        skipped_polls = self.waivers.polls()
        for consumer in self._consumers:
            if is_finished_export:
                polls = [] if landing_error else self._landed_polls(consumer)
                blocking_poll_info = {}
            else:
                polls, blocking_poll_info = _get_ready_polls(
                    consumer, missing_by_poll, skipped_polls
                )
            self._hand_over(consumer, polls, skipped_polls)
            consumer.held_up({**causes, **blocking_poll_info})
        if landing_error:
            raise landing_error
        if self._drop_applied and None not in (
            consumer_offsets := [consumer.last_poll() for consumer in self._consumers]
        ):
            self.landing.drop_before(min(consumer_offsets))

    def stream_changed(self, state: str, cause: str | None) -> None:
        for consumer in self._consumers:
            consumer.stream_changed(state, cause)

    def _hand_over(
        self, consumer: PollConsumer, polls: Sequence[Poll], skipped_polls: set[int]
    ) -> None:
        for is_skipped, group in groupby(
            polls, lambda poll: poll.number in skipped_polls
        ):
            group = list(group)
            batch_size = 1 if is_skipped else consumer.polls_at_once
            for start in range(0, len(group), batch_size):
                if self.stopping.is_set():
                    return
                if not is_skipped:
                    consumer.consume(self.landing, group[start : start + batch_size])
                elif missing_counts := self.waivers.timed_out().get(
                    group[start].number
                ):
                    consumer.time_out(group[start], missing_counts)
                else:
                    consumer.pass_over(group[start])

    def _require_whole_export(self) -> None:
        folder = self._inbox.folder
        if self.waivers.files():
            raise UnreadableSnapshot(
                f"{folder} has no notices to tell which polls the files given up leave incomplete"
            )
        if missing_tables := [
            spec.name
            for spec in self.landing.tables
            if not has_table(self.spark, folder, spec)
        ]:
            raise UnreadableSnapshot(f"{folder} lacks {', '.join(missing_tables)}")

    def _landed_polls(self, consumer: PollConsumer) -> list[Poll]:
        last_poll_no = consumer.last_poll()
        is_pending = (
            lit(True) if last_poll_no is None else col("poll_no") > last_poll_no
        )
        return find_polls(
            *(self.landing.read(spec).filter(is_pending) for spec in consumer.tables)
        )

    def _shortfalls(self) -> dict[Poll, MissingRowCounts]:
        """Return the missing row counts of each published poll still pending for any consumer, in poll order."""
        consumer_offsets = [consumer.last_poll() for consumer in self._consumers]
        min_offset = None if None in consumer_offsets else min(consumer_offsets)
        manifests = (
            *self._streamed_notices.after(min_offset),
            *self._inbox.announced(min_offset),
        )
        manifests_by_poll = dict(
            sorted({manifest.poll.number: manifest for manifest in manifests}.items())
        )
        if not manifests_by_poll:
            return {}
        stats_df = self.landing.contents(self.landing.tables, list(manifests_by_poll))
        landed_counts = {
            (row.table_name, row.poll_no): row.rows_landed for row in stats_df.collect()
        }
        table_names = [spec.name for spec in self.landing.tables]
        return {
            manifest.poll: {
                name: missing
                for name in table_names
                if (
                    missing := manifest.rows[name]
                    - landed_counts.get((name, poll_no), 0)
                )
                > 0
            }
            for poll_no, manifest in manifests_by_poll.items()
        }

    def _enforce_deadlines(
        self, missing_by_poll: Mapping[Poll, MissingRowCounts]
    ) -> None:
        skipped_polls = self.waivers.polls()
        incomplete_polls = {
            poll.number: counts
            for poll, counts in missing_by_poll.items()
            if counts and poll.number not in skipped_polls
        }
        self._deadlines.watch(
            list(incomplete_polls),
            lambda poll_no: self.waivers.time_out_poll(
                poll_no, incomplete_polls[poll_no]
            ),
        )


def _get_ready_polls(
    consumer: PollConsumer,
    missing_by_poll: Mapping[Poll, MissingRowCounts],
    skipped_polls: Collection[int],
) -> tuple[list[Poll], dict[str, Any]]:
    """Return the consumer's pending polls before the first blocking one, and that poll's missing rows in its tables."""
    last_poll_no = consumer.last_poll()
    ready_polls = []
    for poll, missing_by_table in missing_by_poll.items():
        if last_poll_no is None or poll.number > last_poll_no:
            missing_counts = {
                spec.name: missing_by_table[spec.name]
                for spec in consumer.tables
                if spec.name in missing_by_table
            }
            if missing_counts and poll.number not in skipped_polls:
                return ready_polls, describe_incomplete_poll(poll, missing_counts)
            ready_polls.append(poll)
    return ready_polls, {}
