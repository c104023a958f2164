"""Poll manifests, in which the producer declares each poll's distinct row counts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from snapferry.fleet.polls import Poll
from snapferry.fleet.schema import ROW_COUNT_COLUMNS, SYNC_NOTICE
from snapferry.sources.deliveries import UnreadableFileError, stream_table
from snapferry.sources.files import Journal
from snapferry.sources.parquet import has_table
from snapferry.streaming.landing import process_available_batches


@dataclass(frozen=True)
class Notice:
    """A poll and its expected distinct row counts, keyed by table name."""

    poll: Poll
    rows: Mapping[str, int]


class PollManifestLog:
    """A log with one manifest per poll, in poll order."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._records = Journal(spark, folder)

    def last_number(self) -> int | None:
        """Return the latest poll number that has been reserved or published."""
        return next(self._records.newest_first(), {}).get("poll_no")

    def claim(self) -> int:
        """Reserve the next poll number without publishing a manifest."""
        poll_no = (self.last_number() or 0) + 1
        self._records.append({"poll_no": poll_no})
        return poll_no

    def add(self, manifest: Notice) -> None:
        poll = manifest.poll
        self._records.append(
            {
                "poll_no": poll.number,
                "polled_at": poll.time.isoformat(),
                "rows": dict(manifest.rows),
            }
        )

    def after(self, poll_no: int | None) -> list[Notice]:
        """Return the manifests of the polls after `poll_no`, in ascending order."""
        newer_records = takewhile(
            lambda record: poll_no is None or record["poll_no"] > poll_no,
            self._records.newest_first(),
        )
        return [
            Notice(
                Poll(record["poll_no"], datetime.fromisoformat(record["polled_at"])),
                record["rows"],
            )
            for record in reversed(list(newer_records))
            if "rows" in record
        ]

    def catch_up(self, inbox_path: str) -> None:
        """Ingest new polls from the inbox's manifest table, if it exists.

        The table has one row per poll slice. A poll's slices arrive together and polls arrive in order, so rows for
        a poll that is already logged must be duplicates.
        """
        if has_table(self._spark, inbox_path, SYNC_NOTICE):
            process_available_batches(
                stream_table(self._spark, inbox_path, SYNC_NOTICE),
                self._add_slices,
                f"{self._folder}/_checkpoint",
            )

    def _add_slices(self, slices_df: DataFrame, _batch_id: int) -> None:
        totals = [
            F.sum(column).alias(table) for table, column in ROW_COUNT_COLUMNS.items()
        ]
        has_no_nulls = expr(
            f"count(*) = count({', '.join(SYNC_NOTICE.columns)}) AS whole"
        )
        poll_rows = (
            slices_df.distinct()
            .groupBy("poll_no")
            .agg(F.max("polled_at").alias("time"), has_no_nulls, *totals)
            .collect()
        )
        if not all(row.whole for row in poll_rows):
            raise UnreadableFileError(
                f"{SYNC_NOTICE.name} has nulls, which would announce too few rows"
            )
        last_poll_no = self.last_number()
        for row in sorted(poll_rows):
            if last_poll_no is None or row.poll_no > last_poll_no:
                self.add(
                    Notice(
                        Poll(row.poll_no, row.time),
                        {table: row[table] for table in ROW_COUNT_COLUMNS},
                    )
                )
