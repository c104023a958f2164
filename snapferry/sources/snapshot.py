"""Snapshots: full extracts of the source tables, landed so that all downstream steps read the same rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from snapferry.runtime import run_concurrently, write_measured
from snapferry.sources.files import Folder
from snapferry.sources.parquet import table_path
from snapferry.spec import TableSpec

STARTED, COMPLETE = "_STARTED", "_COMPLETE"


class UnreadableSnapshot(RuntimeError):
    """Raised when a snapshot is incomplete or inconsistent, so syncing it would corrupt the target."""


def land_snapshot(
    spark: SparkSession,
    reader: Callable[[TableSpec], DataFrame],
    specs: Sequence[TableSpec],
    snapshot_dir: str,
) -> dict[str, int]:
    """Write one directory per table, mark the snapshot complete, and return the row counts by table."""
    snapshot = Folder(spark, snapshot_dir)
    snapshot.create_record(STARTED, {"tables": [spec.name for spec in specs]})

    def write_table(spec: TableSpec) -> tuple[str, int]:
        return (
            spec.name,
            write_measured(
                reader(spec), table_path(snapshot_dir, spec), rows=count("*")
            )["rows"],
        )

    row_counts = dict(
        run_concurrently(spark, (partial(write_table, spec) for spec in specs))
    )
    snapshot.create_record(COMPLETE, {"rows": row_counts})
    return row_counts


def open_snapshot(
    spark: SparkSession, snapshot_dir: str, specs: Sequence[TableSpec]
) -> dict[str, DataFrame]:
    """Read a snapshot's tables with their declared schemas and return them by name.

    The stored schema is validated first, because an explicit schema would read a missing column as null and an
    empty directory as an empty table. Snapshots written by external tools do not need marker files.
    """
    snapshot = Folder(spark, snapshot_dir)
    if snapshot.has(STARTED) and not snapshot.has(COMPLETE):
        raise UnreadableSnapshot(f"the snapshot in {snapshot_dir} was never completed")

    def open_table(spec: TableSpec) -> tuple[str, DataFrame]:
        stored_schema = spark.read.parquet(table_path(snapshot_dir, spec)).schema
        stored_columns = {column.lower() for column in stored_schema.names}
        if missing := [
            column for column in spec.columns if column.lower() not in stored_columns
        ]:
            raise UnreadableSnapshot(
                f"{spec.name} in {snapshot_dir} lacks the columns {', '.join(missing)}"
            )
        return spec.name, spark.read.schema(spec.schema_for(stored_schema)).parquet(
            table_path(snapshot_dir, spec)
        )

    return dict(run_concurrently(spark, (partial(open_table, spec) for spec in specs)))


def validate_primary_keys(
    tables: Mapping[str, DataFrame], specs: Sequence[TableSpec]
) -> None:
    """Raise if any table has a null or duplicate primary key, which would produce duplicate rows in a merge."""
    for spec in specs:
        key_counts_df = tables[spec.name].groupBy(col(spec.key).alias("key")).count()
        if violation := key_counts_df.filter("count > 1 OR key IS NULL").first():
            raise UnreadableSnapshot(
                f"{spec.name} has {violation['count']} rows with the key {violation.key}"
            )
