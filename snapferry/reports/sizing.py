"""Low-cost estimates of data volume and skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hll_sketch_estimate, hll_union_agg

from snapferry.fleet.schema import (
    POLL_ASSIGNMENT,
    POLL_CONTROLLER,
    POLL_USER,
    SRC_ASSIGNMENT,
    SRC_CONTROLLER,
    SRC_USER,
)
from snapferry.operators.profile import (
    distinct_sketch,
    frequent_values,
    in_lanes,
    quantiles,
)
from snapferry.operators.relational import union_with_label
from snapferry.sources.parquet import Tables, read_table

# Foreign key columns in the source, as (snapshot table, poll table, column).
PARENT_COLUMNS = (
    (SRC_USER, POLL_USER, "company_id"),
    (SRC_CONTROLLER, POLL_CONTROLLER, "acc_manager_id"),
    (SRC_ASSIGNMENT, POLL_ASSIGNMENT, "user_id"),
    (SRC_ASSIGNMENT, POLL_ASSIGNMENT, "unit_id"),
)
FANOUT_QUANTILES_PER_MILLE = (500, 900, 990, 1000)


def approx_poll_cardinality(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate the distinct users, devices and user-device pairs in each grant poll, plus cumulative distinct pairs.

    Only HyperLogLog sketches are shuffled. The cumulative union processes one sketch per poll.
    """
    sketch_columns = ("user", "unit", "pair")
    sketches = (
        in_lanes(
            read_table(spark, tables, POLL_ASSIGNMENT).select(
                "poll_no", "user_id", "unit_id"
            )
        )
        .groupBy("poll_no", "lane")
        .agg(
            count("*").alias("row_count"),
            distinct_sketch("user_id").alias("user"),
            distinct_sketch("unit_id").alias("unit"),
            distinct_sketch("user_id", "unit_id").alias("pair"),
        )
        .groupBy("poll_no")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(hll_union_agg(name).alias(name) for name in sketch_columns),
        )
    )
    cumulative_sketch = hll_union_agg("pair").over(Window.orderBy("poll_no"))
    estimates = (
        hll_sketch_estimate(name).alias(f"{name}_count") for name in sketch_columns
    )
    return sketches.select(
        "poll_no",
        "row_count",
        *estimates,
        hll_sketch_estimate(cumulative_sketch).alias("pairs_so_far"),
    )


def approx_fanout_quantiles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate quantiles of child rows per parent, i.e. how many rows are affected by deleting a parent."""
    fanouts = {
        f"{spec.name}.{column}": read_table(spark, tables, spec)
        .filter(col(column) != 0)
        .groupBy(column)
        .agg(count("*").alias("fanout"))
        .select("fanout")
        for spec, _, column in PARENT_COLUMNS
    }
    fanout_quantiles = quantiles(
        union_with_label("column_name", fanouts),
        "column_name",
        "fanout",
        FANOUT_QUANTILES_PER_MILLE,
    )
    return fanout_quantiles.selectExpr(
        "column_name", "per_mille", "row_count AS parent_count", "fanout"
    )


def hot_reference_keys(
    spark: SparkSession, tables: Tables, share: float = 0.01
) -> DataFrame:
    """Find hot keys: the users, devices and companies referenced by at least `share` of the polled rows."""
    hot_keys = {
        f"{spec.name}.{column}": frequent_values(
            read_table(spark, tables, spec), column, share
        )
        for _, spec, column in PARENT_COLUMNS
    }
    return union_with_label("column_name", hot_keys)
