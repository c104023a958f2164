"""Merge incoming rows into a table. Each operator takes the existing table and returns the updated one."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from snapferry.functions.values import utc_timestamp_literal
from snapferry.spec import Field, GeneratedDefault, TableSpec

INSERT = "insert"
UPDATE = "update"
STALE = "stale"
CASCADE = "cascade"
REINSERT = "reinsert"
ROW_RETAINED_SQL = f"action IN ('{INSERT}', '{UPDATE}', '{REINSERT}')"


def default_value(field: Field, now: datetime) -> Column:
    if field.default is GeneratedDefault.NOW:
        return utc_timestamp_literal(now)
    if isinstance(field.default, GeneratedDefault):
        raise ValueError(
            f"{field.name} is a generated key; give the rows their keys with assign_keys first"
        )
    return lit(
        list(field.default) if isinstance(field.default, tuple) else field.default
    ).cast(field.type)


def apply_defaults(df: DataFrame, spec: TableSpec, now: datetime) -> DataFrame:
    """Select the table's columns in schema order, using defaults for those missing from `df`. Nulls are preserved."""
    input_columns = set(df.columns)
    return df.select(
        *(
            (
                field.name
                if field.name in input_columns
                else default_value(field, now).alias(field.name)
            )
            for field in spec.fields
        )
    )


def find_new_rows(
    existing_df: DataFrame, incoming_df: DataFrame, key: str
) -> DataFrame:
    """Return the incoming rows whose key is not in the existing table."""
    return incoming_df.join(existing_df.select(key), key, "left_anti")


def insert_if_absent(
    existing_df: DataFrame, incoming_df: DataFrame, key: str
) -> DataFrame:
    """Append rows with new keys, leaving existing rows unchanged."""
    return existing_df.unionByName(find_new_rows(existing_df, incoming_df, key))


def merge_snapshot(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    spec: TableSpec,
    now: datetime,
    *,
    overwrite: Sequence[str],
    cascaded: Column | None = None,
) -> DataFrame:
    """Upsert a full snapshot with unique keys and identify stale rows in a single join.

    New keys get the incoming values, with defaults for columns missing from `incoming_df`. For existing keys,
    the `overwrite` columns are updated (even to null), the `spec.stamp` column is set to `now`, and other columns
    are unchanged. Existing rows matching `cascaded` are treated as already removed by a cascading delete, so
    they are reinserted as new rows if their keys appear in the snapshot.

    Returns one row per key from either side, with its `action`: insert, update, reinsert, stale or cascade.
    Rows matching `ROW_RETAINED_SQL` form the new table; the others carry only their key. Columns of
    `incoming_df` that are not in the table schema are passed through.
    """
    input_columns = set(incoming_df.columns)
    defaults = {
        field.name: default_value(field, now)
        for field in spec.fields
        if field.name not in input_columns
    }
    new_df = incoming_df.withColumns({**defaults, "_now": utc_timestamp_literal(now)})
    old_df = existing_df.withColumn(
        "_alive", lit(True) if cascaded is None else ~cascaded
    )

    def build_merge_expr(column: str) -> str:
        if column == spec.key:
            return f"`{column}`"
        if column in overwrite:
            return f"new.`{column}`"
        on_update = "_now" if column == spec.stamp else f"old.`{column}`"
        return f"IF(_alive AND _now IS NOT NULL, {on_update}, new.`{column}`) AS `{column}`"

    action_expr = f"""
        CASE WHEN _alive IS NULL THEN '{INSERT}'
             WHEN _now IS NULL THEN IF(_alive, '{STALE}', '{CASCADE}')
             ELSE IF(_alive, '{UPDATE}', '{REINSERT}') END AS action"""
    passthrough_columns = [
        f"new.`{column}`"
        for column in incoming_df.columns
        if column not in spec.columns
    ]
    joined_df = new_df.alias("new").join(old_df.alias("old"), spec.key, "full")
    return joined_df.selectExpr(
        *map(build_merge_expr, spec.columns), *passthrough_columns, action_expr
    )


def upsert(
    existing_df: DataFrame, incoming_df: DataFrame, spec: TableSpec, now: datetime
) -> DataFrame:
    """Insert new keys and update existing ones with the columns in `incoming_df`. No rows are deleted."""
    overwrite = [
        column
        for column in spec.columns_except(spec.key, spec.stamp)
        if column in incoming_df.columns
    ]
    merged_df = merge_snapshot(
        existing_df, incoming_df, spec, now, overwrite=overwrite
    ).filter(ROW_RETAINED_SQL)
    return insert_if_absent(merged_df.select(*spec.columns), existing_df, spec.key)
