"""Continuous sync, driven by delivered polls or by direct reads of the source database."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from snapferry.fleet.polls import Poll
from snapferry.fleet.schema import POLL_TABLES, SOURCE_TABLES
from snapferry.plans.database import extract_source, sync_database
from snapferry.plans.sync import SyncOutcome, last_sync, sync
from snapferry.runtime import ScratchDir, utc_now
from snapferry.sources.jdbc import Database
from snapferry.sources.snapshot import validate_primary_keys
from snapferry.sources.store import TableStore
from snapferry.streaming.landing import Landing
from snapferry.streaming.run_log import RunLog
from snapferry.streaming.service import (
    PollConsumer,
    Service,
    MissingRowCounts,
    describe_incomplete_poll,
)

log = logging.getLogger(__name__)

# Applies a poll's source tables, keyed by table name, to a target.
ApplyPoll = Callable[[Mapping[str, DataFrame], Poll], SyncOutcome]


def into_store(
    target: TableStore, max_delete_share: float = 1.0, *, shadow: bool = False
) -> ApplyPoll:
    """Return a function that applies polls to a table store.

    The outcome is stored with the tables, so no poll is applied twice.
    """

    def apply(source: Mapping[str, DataFrame], poll: Poll) -> SyncOutcome:
        last_outcome = last_sync(target.current())
        if last_outcome is not None and last_outcome.poll == str(poll):
            return last_outcome
        return sync(
            source,
            target,
            poll.time,
            max_delete_share=max_delete_share,
            poll=str(poll),
            shadow=shadow,
        )

    return apply


def make_database_applier(
    database: Database, max_delete_share: float = 1.0
) -> ApplyPoll:
    """Return a function that applies polls to a live database. Replaying a poll after a crash is idempotent."""
    return lambda source, poll: sync_database(
        source, database, poll.time, max_delete_share=max_delete_share
    )


def _run_attempt(
    run_log: RunLog,
    poll: Poll,
    run_sync: Callable[[], SyncOutcome],
    *,
    raise_errors: bool = False,
) -> None:
    run_log.started(poll)
    try:
        outcome = run_sync()
    except Exception as error:
        if raise_errors:
            raise
        log.exception("poll %s broke off", poll.number)
        run_log.broke_off(poll, f"{type(error).__name__}: {error}")
    else:
        run_log.finished(poll, outcome)


class PollSync(PollConsumer):
    """A poll consumer that applies each poll as one sync, using the poll's time as the sync timestamp.

    Every poll is a full snapshot, so the next poll catches up after a rejected or failed sync. With
    `raise_errors`, errors other than rejections are raised instead, and the next run retries that poll.
    """

    tables = POLL_TABLES
    polls_at_once = 1

    def __init__(
        self, apply_poll: ApplyPoll, run_log: RunLog, *, raise_errors: bool = False
    ):
        self._apply = apply_poll
        self._run_log = run_log
        self._raise_errors = raise_errors

    def last_poll(self) -> int | None:
        return self._run_log.status()["last_finished_poll"]

    def consume(self, landing: Landing, polls: Sequence[Poll]) -> None:
        (poll,) = polls
        table_pairs = zip(SOURCE_TABLES, POLL_TABLES, strict=True)
        source = {
            source_table.name: landing.read(poll_table, [poll.number])
            for source_table, poll_table in table_pairs
        }
        _run_attempt(
            self._run_log,
            poll,
            lambda: self._apply(source, poll),
            raise_errors=self._raise_errors,
        )

    def pass_over(self, poll: Poll) -> None:
        self._run_log.started(poll)
        self._run_log.broke_off(poll, "the poll was given up")

    def time_out(self, poll: Poll, missing: MissingRowCounts) -> None:
        # A poll that was queued behind another has not been logged as pending yet.
        self._run_log.held_up(describe_incomplete_poll(poll, missing))
        self._run_log.timed_out(poll, sum(missing.values()))

    def held_up(self, causes: Mapping[str, Any]) -> None:
        self._run_log.held_up(causes)

    def stream_changed(self, state: str, cause: str | None) -> None:
        self._run_log.stream_changed(state, cause)


class DatabaseSync(Service):
    """A service that takes a full extract of the source database on every run and applies it as the next poll."""

    def __init__(
        self,
        spark: SparkSession,
        source: Database,
        apply_poll: ApplyPoll,
        run_log: RunLog,
    ):
        super().__init__(spark)
        self._source = source
        self._apply = apply_poll
        self._run_log = run_log

    def run_once(self) -> None:
        poll = Poll((self._run_log.status()["last_finished_poll"] or 0) + 1, utc_now())
        _run_attempt(self._run_log, poll, lambda: self._extract_and_apply(poll))

    def stream_changed(self, state: str, cause: str | None) -> None:
        self._run_log.stream_changed(state, cause)

    def _extract_and_apply(self, poll: Poll) -> SyncOutcome:
        with ScratchDir(self.spark, "poll") as scratch:
            source = extract_source(self.spark, self._source, scratch.path)
            validate_primary_keys(source, SOURCE_TABLES)
            return self._apply(source, poll)
