"""The input directory to which polls are delivered.

Rows arrive as Parquet files under `<table>.parquet` and may be out of order, late or duplicated, so the data alone
cannot show that a poll is complete. The producer therefore publishes a manifest for each poll, in poll order, with
its distinct row counts: either through `Inbox.announce`, or as one row per slice in the `sync_notice.parquet` table.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from snapferry.fleet.polls import Poll, map_to_poll_rows
from snapferry.fleet.schema import POLL_TABLES, SOURCE_TABLES
from snapferry.runtime import run_concurrently
from snapferry.sources.parquet import table_path
from snapferry.spec import TableSpec
from snapferry.streaming.notices import Notice, PollManifestLog


class Inbox:
    """An inbox directory, used by both the producer and the reader.

    Without manifests, as in a finished export, there is no way to tell which polls are complete. In that case, set
    `all_arrived` to assert that no more rows will arrive for the existing polls. Any manifest table is then ignored.
    """

    def __init__(self, spark: SparkSession, folder: str, *, all_arrived: bool = False):
        self.spark = spark
        self._all_arrived = all_arrived
        self.folder = str(folder).rstrip("/")
        self._notices = PollManifestLog(spark, f"{self.folder}/notices")

    def deliver(
        self, source_tables: Mapping[str, DataFrame], polled_at: datetime
    ) -> Poll:
        """Write a full snapshot of the source tables as the next poll, and publish its manifest.

        The poll number is reserved first. If the write fails partway, its rows never get a manifest and are
        not mixed with those of the next delivery.
        """
        poll = Poll(self._notices.claim(), polled_at)

        def write_table(
            source_spec: TableSpec, poll_spec: TableSpec
        ) -> tuple[str, int]:
            observation = Observation()
            poll_df = map_to_poll_rows(
                source_tables[source_spec.name], poll_spec, poll
            ).observe(observation, count("*").alias("rows"))
            poll_df.write.mode("append").parquet(table_path(self.folder, poll_spec))
            return poll_spec.name, observation.get["rows"]

        write_tasks = (
            partial(write_table, *specs)
            for specs in zip(SOURCE_TABLES, POLL_TABLES, strict=True)
        )
        self.announce(Notice(poll, dict(run_concurrently(self.spark, write_tasks))))
        return poll

    def announce(self, manifest: Notice) -> None:
        """Publish a poll's expected row counts. The rows may arrive before or after the manifest."""
        self._notices.add(manifest)

    def is_finished_export(self) -> bool:
        """Return whether all polls are assumed complete. Manifests take precedence once one is published here."""
        return self._all_arrived and self._notices.last_number() is None

    def announced(self, after: int | None) -> list[Notice]:
        """Return the manifests of the polls after the given poll number, in ascending order."""
        return self._notices.after(after)
