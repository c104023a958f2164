"""Bucketed and hash-partitioned table layouts, which let downstream jobs avoid shuffles and full scans."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

ROWS_PER_BUCKET = 500_000
ROWS_PER_PARTITION = 500_000
PARTITION = "partition_no"

_MIN_SPLIT_COUNT = 4
# Spark allows 100,000 buckets. The partition cap is lower because every manifest lists each partition directory.
_MOST_BUCKETS, _MOST_PARTITIONS = 50_000, 4096


@dataclass(frozen=True)
class BucketLayout:
    """Buckets a table by `column` into `count` buckets, so joins on that column do not need to shuffle it."""

    column: str
    count: int

    @classmethod
    def for_rows(
        cls,
        spark: SparkSession,
        column: str,
        num_rows: int,
        current: BucketLayout | None = None,
    ) -> BucketLayout:
        """Return the `current` layout if it still roughly fits `num_rows`, otherwise a new one.

        A new bucket count is a divisor or multiple of `spark.sql.shuffle.partitions`. Data already shuffled by
        `column` can then be written without repartitioning, in at most max(tasks, buckets) files.
        """
        target = min(
            max(math.ceil(num_rows / ROWS_PER_BUCKET), _MIN_SPLIT_COUNT), _MOST_BUCKETS
        )
        if (
            current
            and current.column == column
            and target <= 2 * current.count <= 16 * target
        ):
            return current
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        divisors = (
            count
            for count in range(target, shuffle_partitions)
            if shuffle_partitions % count == 0
        )
        return cls(
            column,
            next(divisors, shuffle_partitions * math.ceil(target / shuffle_partitions)),
        )

    def write(self, df: DataFrame, path: str) -> None:
        with _temporary_table(df.sparkSession) as name:
            df.write.bucketBy(self.count, self.column).sortBy(self.column).saveAsTable(
                name, "parquet", path=path
            )

    def read(self, spark: SparkSession, schema: str, path: str) -> DataFrame:
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        bucket_clause = f"CLUSTERED BY (`{self.column}`) SORTED BY (`{self.column}`) INTO {self.count} BUCKETS"
        with _temporary_table(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({schema}) USING parquet {bucket_clause} LOCATION '{escaped_path}'"
            )
            return spark.table(name)


@dataclass(frozen=True)
class PartitionLayout:
    """Hash-partitions a table into `count` directories by the ID in `column`, colocating each parent's rows."""

    column: str
    count: int

    @classmethod
    def for_rows(cls, column: str, num_rows: int) -> PartitionLayout:
        return cls(
            column,
            min(
                max(math.ceil(num_rows / ROWS_PER_PARTITION), _MIN_SPLIT_COUNT),
                _MOST_PARTITIONS,
            ),
        )

    @property
    def number(self) -> Column:
        return pmod(xxhash64(col(self.column).cast("bigint")), lit(self.count))

    def count_rows(self, df: DataFrame) -> dict[int, int]:
        """Return the row count of each non-empty partition."""
        return dict(df.groupBy(self.number).count().collect())

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by partition before writing. Skewed partitions are split across multiple tasks."""
        return (
            df.withColumn(PARTITION, self.number)
            .hint("rebalance", PARTITION)
            .drop(PARTITION)
        )

    def write(self, df: DataFrame, path: str) -> None:
        df.withColumn(PARTITION, self.number).write.partitionBy(PARTITION).parquet(path)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only for catalog tables. Dropping an external table leaves its files in place.
    """
    name = f"snapferry_buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
