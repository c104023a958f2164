"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snapferry.crosscheck import build_crosscheck_sql
from snapferry.fleet.schema import SOURCE_TABLES, TARGET_TABLES
from snapferry.runtime import create_small_table
from snapferry.spec import TableSpec


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    column_names = StructType.fromDDL(schema).names
    return create_small_table(
        spark, (dict(zip(column_names, row, strict=True)) for row in rows), schema
    )


def _normalize_value(value: Any) -> Any:
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return round(value, 9) if isinstance(value, float) else value


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset for order-insensitive comparison."""
    return Counter(
        map(_normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def collect_by_key(df: DataFrame, key: str | None = None) -> dict[Any, Any]:
    """Collect rows into a dict by key column (the first column by default), asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {row[key or 0]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def _normalize_type_name(type_name: str) -> str:
    """Normalize a Spark or DuckDB type name, ignoring integer width because the engines infer it differently."""
    name = re.sub(r"array<(.*)>", r"\1[]", type_name.lower())
    return (
        re.sub(r"\w*int(eger)?", "integer", name)
        .replace("varchar", "string")
        .replace("_ntz", "")
    )


def assert_result(df: DataFrame, schema: str, expected: Iterable[tuple]) -> None:
    """Assert that column names and types match exactly and that rows match in any order."""
    assert df.schema.simpleString() == StructType.fromDDL(schema).simpleString()
    assert to_multiset(df) == to_multiset(expected)


def assert_matches_sql(
    query: Callable[..., DataFrame], spark: SparkSession, data_dir: str
) -> None:
    expected = connect_duckdb(data_dir).sql(build_crosscheck_sql(query))
    actual = query(spark, data_dir)
    assert actual.columns == expected.columns
    assert [_normalize_type_name(dtype) for _, dtype in actual.dtypes] == [
        _normalize_type_name(str(dtype)) for dtype in expected.types
    ]
    assert to_multiset(actual) == to_multiset(expected.fetchall())


def make_df(
    spark: SparkSession, spec: TableSpec, records: Iterable[dict[str, Any]]
) -> DataFrame:
    """Build a DataFrame with the spec's schema. Columns missing from a record are null."""
    return create_small_table(spark, records, spec.schema.toDDL())


def make_source_tables(
    spark: SparkSession,
    accounts: Iterable = (),
    devices: Iterable = (),
    grants: Iterable = (),
) -> dict:
    specs_with_records = zip(SOURCE_TABLES, (accounts, devices, grants), strict=True)
    return {
        spec.name: make_df(spark, spec, records) for spec, records in specs_with_records
    }


def collect_target_state(
    read: Callable[[TableSpec], DataFrame], *, include_timestamps: bool = True
) -> dict[str, Counter]:
    """Collect the rows of all six target tables, optionally excluding their update timestamps."""
    return {
        spec.name: to_multiset(
            read(spec).select(
                spec.columns if include_timestamps else spec.columns_except(spec.stamp)
            )
        )
        for spec in TARGET_TABLES
    }
