"""Projections, unions and a skew-tolerant lookup join."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_remove, col, count_if, lit, when

from snapferry.operators.salting import salt_join_inputs
from snapferry.session import needs_salting


def map_columns(df: DataFrame, mapping: Mapping[str, Column | str]) -> DataFrame:
    """Select, rename and compute columns in one projection, so output names never shadow input columns."""
    projection = []
    for name, value in mapping.items():
        if isinstance(value, str):
            projection.append(name if value == name else col(value).alias(name))
        else:
            projection.append(value.alias(name))
    return df.select(*projection)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a column that identifies each row's source."""
    return union_all(
        df.select(lit(label).alias(label_column), "*") for label, df in dfs.items()
    )


def sort_rows(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort globally. Range partitioning reads its input twice, so shuffle first to avoid recomputing it."""
    return df.hint("rebalance").orderBy(*order_by)


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the given order."""
    return array_remove(
        array(
            *(
                when(condition, label).otherwise("")
                for label, condition in conditions.items()
            )
        ),
        "",
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str] | Mapping[str, str],
    how: str = "left",
    *,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to a lookup table with one or a few rows per key.

    `on` names the join keys, or maps those of `df` to those of `lookup_df`. The result has the columns of
    `df`, followed by the non-key columns of `lookup_df`. Null keys never match. List the most selective key
    column first, which makes Spark's sort fastest.

    Adaptive query execution (AQE) splits a skewed partition only if both join inputs come directly from a
    shuffle and no downstream step relies on the join's partitioning. This fails whenever an adjacent step
    groups or joins on the same key. Joining on a computed copy of the key prevents Spark from reusing the
    partitioning, so the join stays splittable. Small lookup tables are still broadcast automatically.
    Spark cannot infer filters across the copied key, so use a plain join when the key of `df` is unique.

    If the session would not split skewed partitions, hot keys are detected first and salted by `spread_by`.
    """
    if not isinstance(on, Mapping):
        on = {column: column for column in ([on] if isinstance(on, str) else on)}
    if needs_salting(df.sparkSession):
        df, lookup_df = salt_join_inputs(df, lookup_df, on, "_lookup_salt", spread_by)
        on = {**on, "_lookup_salt": "_lookup_salt"}
    join_keys = [f"_lookup_key_{position}" for position in range(len(on))]

    def build_key_exprs(columns: Iterable[str]) -> list[str]:
        return [
            f"greatest(`{column}`, `{column}`) AS {alias}"
            for column, alias in zip(columns, join_keys, strict=True)
        ]

    value_columns = [
        f"`{column}`" for column in lookup_df.columns if column not in on.values()
    ]
    if how in ("inner", "left_semi"):
        df = df.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in on))
    left_df = df.selectExpr("*", *build_key_exprs(on))
    right_df = lookup_df.selectExpr(*value_columns, *build_key_exprs(on.values()))
    return left_df.join(right_df, join_keys, how).drop(*join_keys, "_lookup_salt")


def with_child_counts(
    parents_df: DataFrame, key: str, children: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a count column (0 if unreferenced) for each entry of `children`, a single column of parent keys."""
    refs_df = union_with_label(
        "_child", {name: keys_df.toDF(key) for name, keys_df in children.items()}
    )
    counts_df = refs_df.groupBy(key).agg(
        *(count_if(col("_child") == name).alias(name) for name in children)
    )
    return parents_df.join(counts_df, key, "left").fillna(0, list(children))
