"""Consecutive numbers and generated keys, without passing the rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from snapferry.operators.relational import sort_rows
from snapferry.runtime import checkpoint_rows
from snapferry.spec import GeneratedDefault, TableSpec

# Number of low bits in which `monotonically_increasing_id` stores the row's offset within its partition.
_ROW_OFFSET_BITS = 33


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers starting at `first`. Numbers and output partitions both follow `order_by`.

    Rows are range-sorted and checkpointed so their positions survive executor loss. Each number is the row's
    offset in its partition plus the sizes of all preceding partitions. Only the partition sizes are collected.
    """
    indexed_df = checkpoint_rows(
        sort_rows(df, *order_by).withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", _ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = [first]
    for index in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(index, 0))
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return indexed_df.withColumn(
        output_column, partition_offset + col("_place") % (1 << _ROW_OFFSET_BITS)
    ).drop("_place")


def next_id(key: str) -> Column:
    """Return an aggregate expression for the next serial ID: the maximum plus 1, or 1 for an empty table."""
    return coalesce(F.max(key), lit(0)) + 1


def assign_keys(
    df: DataFrame,
    existing_df: DataFrame,
    spec: TableSpec,
    order_by: Sequence[str],
    first_id: int | None = None,
) -> DataFrame:
    """Assign keys to new rows as `spec` requires: serial IDs after the existing ones in `order_by` order, or UUIDs.

    The keys are materialized before returning, so they are stable across reads. Pass the next available ID as
    `first_id`, if known, to avoid scanning the existing keys.
    """
    if spec.is_serial:
        start_id = (
            existing_df.agg(next_id(spec.key)).first()[0]
            if first_id is None
            else first_id
        )
        return add_row_numbers(df, order_by, spec.key, start_id)
    if spec[spec.key].default is GeneratedDefault.UUID:
        return checkpoint_rows(df.withColumn(spec.key, expr("uuid()")))
    raise ValueError(f"{spec.name} does not generate its keys")
