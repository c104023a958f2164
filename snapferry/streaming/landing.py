"""Ingest streams of late and duplicate rows into one deduplicated partition per table and poll."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, inline, lit

from snapferry.fleet.polls import normalize_flag_types
from snapferry.operators.relational import union_with_label, union_all
from snapferry.operators.survivors import deduplicate_by_key
from snapferry.runtime import run_concurrently
from snapferry.sources.deliveries import read_files, stream_files
from snapferry.sources.files import Folder, UniqueFolder, Journal
from snapferry.sources.parquet import empty_table
from snapferry.spec import TableSpec


def process_available_batches(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint_path: str,
) -> None:
    """Call `batch_handler` on every micro-batch available since the checkpoint, then return."""
    writer = stream_df.writeStream.foreachBatch(batch_handler).option(
        "checkpointLocation", checkpoint_path
    )
    writer.trigger(availableNow=True).start().awaitTermination()


class Landing:
    """Deduplicated poll data, stored under `<root>/<table>/poll_no=<n>/`.

    Each batch writes one `delivery` subpartition directly into every poll partition it touches. These become visible
    once the batch's commit record lists them, so no files are moved and output from a crashed batch is never read.

    Duplicates are removed by anti-joining a batch against the keys already landed for its polls. Unlike state store
    deduplication, this needs no watermark, which would drop late rows, and keeps no state in memory.
    """

    def __init__(self, spark: SparkSession, root: str, tables: Sequence[TableSpec]):
        self.spark = spark
        self.tables = tables
        self._folder = Folder(spark, root)
        self._receipts = {
            spec.name: Journal(spark, f"{self._folder.path}/_receipts/{spec.name}")
            for spec in tables
        }
        self._own_deliveries: dict[int, list[UniqueFolder]] = {}

    def catch_up(
        self,
        inbox_path: str,
        files_per_batch: int | None = None,
        skipped_suffixes: Sequence[str] = (),
    ) -> None:
        """Ingest the files that arrived since the last call, except paths ending in one of `skipped_suffixes`.

        Flag columns may be boolean, numeric or string, and the type may differ between files.
        """

        def ingest_files(spec: TableSpec, files_df: DataFrame, batch_id: int) -> None:
            normalized_dfs = (
                normalize_flag_types(df, spec)
                for df in read_files(self.spark, inbox_path, spec, files_df)
            )
            self.land_batch(
                spec,
                union_all([empty_table(self.spark, spec), *normalized_dfs]),
                batch_id,
            )

        def ingest_table(spec: TableSpec) -> None:
            self._fix_columns(spec)
            files_df = stream_files(self.spark, inbox_path, spec, files_per_batch)
            for suffix in skipped_suffixes:
                files_df = files_df.filter(~col("uri").endswith(suffix))
            process_available_batches(
                files_df,
                partial(ingest_files, spec),
                f"{self._folder.path}/_checkpoints/{spec.name}",
            )

        run_concurrently(
            self.spark, (partial(ingest_table, spec) for spec in self.tables)
        )

    def land_batch(self, spec: TableSpec, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch's new rows to their poll partitions, then write its commit record."""
        if batch_id < self.batch_count(spec):
            return
        received_counts = dict(batch_df.groupBy("poll_no").count().collect())
        key_columns = ["poll_no", spec.key]
        new_rows_df = deduplicate_by_key(batch_df, key_columns).join(
            self.read(spec, list(received_counts)).select(*key_columns),
            key_columns,
            "left_anti",
        )

        table_dir = f"{self._folder.path}/{spec.name}"
        poll_entries = []
        for poll_no, row_count in received_counts.items():
            delivery = UniqueFolder(
                self.spark, f"{table_dir}/poll_no={poll_no}", f"delivery={batch_id}"
            )
            self._own_deliveries.setdefault(poll_no, []).append(delivery)
            self._batches_of(spec, poll_no).append({"batch_id": batch_id})
            poll_entries.append(
                {
                    "poll_no": poll_no,
                    "rows": row_count,
                    "delivery": delivery.name.removeprefix("delivery="),
                }
            )
        if poll_entries:
            delivery_by_poll = create_map(
                *(
                    lit(entry[field])
                    for entry in poll_entries
                    for field in ("poll_no", "delivery")
                )
            )
            output_df = new_rows_df.withColumn(
                "delivery", delivery_by_poll[col("poll_no")]
            )
            output_df.write.partitionBy("poll_no", "delivery").mode("append").parquet(
                table_dir
            )
        self._receipts[spec.name].append({"polls": poll_entries}, after=batch_id)

    def batch_count(self, spec: TableSpec) -> int:
        return self._receipts[spec.name].last_number()

    def drop_before(self, poll_no: int) -> None:
        """Delete the data this instance wrote for polls before `poll_no`. Data written by other runs is kept."""
        for number in [number for number in self._own_deliveries if number < poll_no]:
            for delivery in self._own_deliveries.pop(number):
                delivery.remove()

    def read(
        self, spec: TableSpec, poll_numbers: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the landed rows of the given polls (default: all). The result is empty if they have no rows."""
        if poll_numbers is None:
            return self.read_batches(spec, range(self.batch_count(spec)))
        batch_ids = {
            entry["batch_id"]
            for poll_no in poll_numbers
            for entry in self._batches_of(spec, poll_no).newest_first()
        }
        return self.read_batches(spec, batch_ids, poll_numbers)

    def read_batches(
        self,
        spec: TableSpec,
        batch_ids: Iterable[int],
        poll_numbers: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read the rows these batches added to the given polls (default: all), scanning only their partitions."""
        commit_log = self._receipts[spec.name]
        committed_count = self.batch_count(spec)
        deliveries = [
            f"{spec.name}/poll_no={entry['poll_no']}/delivery={entry['delivery']}"
            for batch_id in batch_ids
            if batch_id < committed_count
            for entry in commit_log.get(batch_id + 1)["polls"]
            if poll_numbers is None or entry["poll_no"] in poll_numbers
        ]
        # A delivery has no directory if all of its rows were duplicates or it has been deleted.
        paths = [
            f"{self._folder.path}/{delivery}"
            for delivery in deliveries
            if self._folder.has(delivery)
        ]
        if not paths:
            return empty_table(self.spark, spec)
        reader = self.spark.read.schema(spec.schema).option(
            "basePath", f"{self._folder.path}/{spec.name}"
        )
        return reader.parquet(*paths).to(spec.schema)

    def contents(
        self, tables: Sequence[TableSpec], poll_numbers: Sequence[int] | None = None
    ) -> DataFrame:
        """Return polled_at, rows_landed, min_key and max_key for each table and poll."""
        keys_by_table = {
            spec.name: self.read(spec, poll_numbers).selectExpr(
                "poll_no", "polled_at", f"{spec.key} AS row_key"
            )
            for spec in tables
        }
        return (
            union_with_label("table_name", keys_by_table)
            .groupBy("table_name", "poll_no")
            .agg(
                F.max("polled_at").alias("polled_at"),
                count("*").alias("rows_landed"),
                F.min("row_key").alias("min_key"),
                F.max("row_key").alias("max_key"),
            )
        )

    def received(self) -> DataFrame:
        """Return rows_received, including duplicates, for each table and poll."""
        schema = "polls array<struct<poll_no: int, rows: bigint>>"
        commits_df = union_with_label(
            "table_name",
            {name: journal.read(schema) for name, journal in self._receipts.items()},
        )
        entries_df = commits_df.select("table_name", inline("polls"))
        return entries_df.groupBy("table_name", "poll_no").agg(
            F.sum("rows").alias("rows_received")
        )

    def _fix_columns(self, spec: TableSpec) -> None:
        """Record the columns on first use and reject changes, as an added column would be null in older polls."""
        record_path = f"_columns/{spec.name}.json"
        if not self._folder.has(record_path):
            self._folder.create_record(record_path, {"columns": spec.columns})
        elif self._folder.read_record(record_path)["columns"] != spec.columns:
            raise ValueError(
                f"{self._folder.path} holds other columns of {spec.name}; use a new landing folder"
            )

    def _batches_of(self, spec: TableSpec, poll_no: int) -> Journal:
        """Return the index of batches that started writing to a poll, so reads load only their commit records."""
        return Journal(
            self.spark, f"{self._folder.path}/_batches/{spec.name}/{poll_no}"
        )
