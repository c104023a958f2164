"""Deduplicate rows and select the top N per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, row_number


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first `n` rows per key, sorted by `order_by`, which must break all ties. Null keys form one group.

    Spark applies the limit in each task before the shuffle, so a hot key shuffles at most `n` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(col("_rank") <= n).drop("_rank")


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, assuming duplicates are identical. Like `dropDuplicates`, without rebuilding every row."""
    return top_n_per_key(df, keys, keys[:1])


def latest_per_key(
    df: DataFrame, keys: Sequence[str], sequence_column: str
) -> DataFrame:
    """Return the row with the largest `sequence_column` per key, with the key's row count in `copies`.

    With only numeric and boolean columns, this runs as a hash aggregation and avoids the sort in `top_n_per_key`.
    """
    value_columns = [
        column
        for column in df.columns
        if column != sequence_column and column not in keys
    ]
    return df.groupBy(*keys).agg(
        F.max(sequence_column).alias(sequence_column),
        *(max_by(column, sequence_column).alias(column) for column in value_columns),
        count("*").alias("copies"),
    )
