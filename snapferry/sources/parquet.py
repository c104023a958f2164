"""Read tables from a directory that contains one `<table>.parquet` file or subdirectory per table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from snapferry.runtime import run_concurrently, clone_session
from snapferry.sources.files import Folder
from snapferry.spec import TableSpec

# Report input: either a directory of Parquet tables or a mapping of table name to DataFrame.
Tables = str | Mapping[str, DataFrame]


def table_path(base_dir: str, spec: TableSpec) -> str:
    return f"{str(base_dir).rstrip('/')}/{spec.name}.parquet"


def has_table(spark: SparkSession, base_dir: str, spec: TableSpec) -> bool:
    return Folder(spark, base_dir).has(f"{spec.name}.parquet")


def read_table(spark: SparkSession, tables: Tables, spec: TableSpec) -> DataFrame:
    """Read a table with its declared schema, except that flag columns keep their stored types."""
    if not isinstance(tables, Mapping):
        path = table_path(tables, spec)
        has_flags = any(field.is_flag for field in spec.fields)
        schema = (
            spec.schema_for(spark.read.parquet(path).schema)
            if has_flags
            else spec.schema
        )
        return spark.read.schema(schema).parquet(path)
    if spec.name not in tables:
        raise LookupError(
            f"{spec.name} is needed, but the given tables are {sorted(tables)}"
        )
    return tables[spec.name]


def read_tables(
    spark: SparkSession, tables: Tables, *specs: TableSpec
) -> list[DataFrame]:
    return run_concurrently(
        spark, [partial(read_table, spark, tables, spec) for spec in specs]
    )


def empty_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins and unions with it."""
    return spark.read.schema(spec.schema).parquet().limit(0)


def read_statistics(
    spark: SparkSession, schema: str, paths: Sequence[str]
) -> DataFrame:
    """Read Parquet with aggregate pushdown, so min, max and count come from footer statistics without a scan.

    Only the DataSource V2 reader supports this, so the DataFrame belongs to a separate session.
    """
    conf = {
        "spark.sql.sources.useV1SourceList": "",
        "spark.sql.parquet.aggregatePushdown": "true",
    }
    return clone_session(spark, conf).read.schema(schema).parquet(*paths)
