"""Salt skewed join keys in sessions where adaptive query execution does not handle the skew."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from snapferry.runtime import MAX_BROADCAST_RECORDS, create_lookup_table

# Salt buckets hash to arbitrary tasks, so use many buckets per task's worth of rows to balance the load.
_SALT_BUCKETS_PER_TASK = 32


def find_hot_keys(df: DataFrame, key: Column) -> dict[int, int]:
    """Map each key with more than half an average task's rows to its salt bucket count. `key` must be non-null.

    All rows are counted. The number of hot keys cannot exceed twice the task count, so only that many are collected.
    """
    num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts_df = df.select(key.alias("key")).rollup("key").count().orderBy(desc("count"))
    counts = dict(counts_df.take(min(2 * num_tasks + 1, MAX_BROADCAST_RECORDS)))
    rows_per_task = counts.pop(None, 0) / num_tasks
    hot_keys = {
        value: count
        for value, count in counts.items()
        if count > max(rows_per_task / 2, 1)
    }
    return {
        value: min(math.ceil(_SALT_BUCKETS_PER_TASK * count / rows_per_task), count)
        for value, count in hot_keys.items()
    }


def salt_join_inputs(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Mapping[str, str],
    salt_column: str,
    spread_by: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Add `salt_column` to both join inputs. Including it in the join key balances tasks without changing the result.

    `on` maps the join keys of `df` to those of `lookup_df`. Rows with a hot key are bucketed by a hash of `spread_by`
    (by default, all non-map columns), so salts are deterministic across task retries. Matching lookup rows are
    replicated once per bucket. All other keys get salt 0.
    """

    def hash_key(columns: Iterable[str]) -> Column:
        key_types = (df.schema[column].dataType for column in on)
        return xxhash64(
            *(
                col(column).try_cast(dtype)
                for column, dtype in zip(columns, key_types, strict=True)
            )
        )

    def with_bucket_counts(input_df: DataFrame, columns: Iterable[str]) -> DataFrame:
        return input_df.join(
            hot_keys_df, hash_key(columns) == col("_digest"), "left"
        ).drop("_digest")

    records = [
        {"_digest": key, "_slices": num_buckets}
        for key, num_buckets in find_hot_keys(df, hash_key(on)).items()
    ]
    hot_keys_df = create_lookup_table(
        df.sparkSession, records, "_digest bigint, _slices int"
    )
    num_buckets = coalesce("_slices", lit(1))
    row_hash = F.hash(
        *(
            f"`{name}`"
            for name in spread_by
            or (name for name, dtype in df.dtypes if "map<" not in dtype)
        )
    )
    return (
        with_bucket_counts(df, on)
        .withColumn(salt_column, pmod(row_hash, num_buckets))
        .drop("_slices"),
        with_bucket_counts(lookup_df, on.values())
        .withColumn(salt_column, explode(sequence(lit(0), num_buckets - 1)))
        .drop("_slices"),
    )
