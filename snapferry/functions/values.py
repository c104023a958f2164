"""Column expressions for boolean flags, code mappings, empty values and timestamps.

Flags and empty values are interpreted by column type, so those functions also take the DataFrame to read its schema.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, nullif, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
)

# The only strings that `lenient_flag` treats as true (case-sensitive).
TRUE_STRINGS = ("1", "true")


def strict_flag(rows: DataFrame, column: str) -> Column:
    """Return true only for numeric 1 or boolean true. Nulls and all strings are false."""
    data_type = rows.schema[column].dataType
    if isinstance(data_type, StringType):
        return lit(False)
    return col(column).eqNullSafe(True if isinstance(data_type, BooleanType) else 1)


def lenient_flag(rows: DataFrame, column: str) -> Column:
    """Like `strict_flag`, but also true for `TRUE_STRINGS`."""
    if isinstance(rows.schema[column].dataType, StringType):
        return col(column).isin(*TRUE_STRINGS).eqNullSafe(True)
    return strict_flag(rows, column)


def empty_value(data_type: DataType) -> Any:
    """Return the sentinel that sources use for a missing value of this type: '', 0, False, or None for other types."""
    for type_class, value in ((StringType, ""), (NumericType, 0), (BooleanType, False)):
        if isinstance(data_type, type_class):
            return value
    return None


def empty_to_null(rows: DataFrame, column: str) -> Column:
    """Replace the type's empty value with null. Whitespace-only strings and '0' are not considered empty."""
    return nullif(column, lit(empty_value(rows.schema[column].dataType)))


def empty_to_default(rows: DataFrame, column: str, default: Any) -> Column:
    """Replace null or the type's empty value with the default."""
    return coalesce(empty_to_null(rows, column), lit(default))


def map_codes(
    rows: DataFrame, column: str, codes: Mapping[int, Any], default: Any
) -> Column:
    """Translate integer codes; null and unknown codes give the default.

    Other column types are refused, since all of their values would silently get the default.
    """
    data_type = rows.schema[column].dataType
    if not isinstance(data_type, IntegralType):
        raise TypeError(
            f"{column} must hold integer codes, not {data_type.simpleString()}"
        )
    mapped = lit(default)
    for code, value in codes.items():
        mapped = when(col(column) == code, value).otherwise(mapped)
    return mapped


def utc_timestamp_literal(timestamp: datetime) -> Column:
    """Return a UTC timestamp literal that is independent of the session and system time zones."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def coalesce_timestamps(*columns: str, now: datetime) -> Column:
    """Return the first non-null timestamp, falling back to `now`."""
    return coalesce(*columns, utc_timestamp_literal(now))
