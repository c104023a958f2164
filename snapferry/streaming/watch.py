"""Monitor the streaming query that drives a service. Once it fails, no further run can report the failure."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

ALIVE, STOPPED, DIED = "alive", "stopped", "died"

_MAX_CAUSE_LENGTH = 1000


class StreamHealthListener(StreamingQueryListener):
    """Reports the state of the query called `name`, including the cause if it fails.

    A heartbeat is sent at startup and after every batch, so a killed process shows up only as missing heartbeats.
    """

    def __init__(
        self, spark: SparkSession, report_state: Callable[[str, str | None], None]
    ):
        self.name = f"snapferry_ticks_{uuid.uuid4().hex}"
        self.ended = threading.Event()
        self._streams = spark.streams
        self._report = report_state
        self._run_id: uuid.UUID | None = None
        self._streams.addListener(self)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self.name:
            self._run_id = event.runId
            self._report(ALIVE, None)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        if event.progress.name == self.name:
            self._report(ALIVE, None)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId != self._run_id:
            return
        try:
            self._report(
                DIED if event.exception else STOPPED,
                event.exception and _strip_stack_frames(event.exception),
            )
        finally:
            self._streams.removeListener(self)
            self.ended.set()


def _strip_stack_frames(trace: str) -> str:
    """Return the messages of a Java or Python stack trace, dropping the indented frame lines."""
    return " ".join(
        line for line in trace.splitlines() if line and not line[0].isspace()
    )[:_MAX_CAUSE_LENGTH]
