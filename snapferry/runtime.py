"""Helpers for running jobs: shared scratch space, writes with observed metrics and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snapferry.sources.files import UniqueFolder

T = TypeVar("T")

MAX_BROADCAST_RECORDS = 100_000
# When enabled, Spark deletes a query's shuffle files when it ends instead of waiting for garbage collection.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="snapferry-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared directory so its rows, partitioning and order stay stable."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame to a new Parquet directory and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_measured(rows: DataFrame, path: str, /, **metrics: Column) -> dict[str, Any]:
    """Write the DataFrame to a new Parquet directory and compute the named aggregate metrics in the same pass.

    The metrics are collected in the write stage, where Spark counts a retried task only once.
    """
    observation = Observation()
    rows.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    ).write.parquet(path)
    return observation.get


class ScratchDir(UniqueFolder):
    """A unique scratch directory under the shared directory. Data saved here survives executor loss."""

    def __init__(self, spark: SparkSession, purpose: str):
        super().__init__(spark, get_shared_dir(spark), purpose)
        self.spark = spark

    def save(self, rows: DataFrame) -> DataFrame:
        """Write the DataFrame and read it back, which truncates its lineage and gives Spark size statistics."""
        return materialize_parquet(rows, f"{self.path}/{uuid.uuid4().hex}")

    def save_measured(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like `save`, but also return the named aggregate metrics."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        metric_values = write_measured(rows, path, **metrics)
        return self.spark.read.schema(rows.schema).parquet(path), metric_values


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone the session with the given config overrides, so they do not affect queries on other threads."""
    session = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        **overrides,
    }.items() - session.conf.getAll.items():
        try:
            session.conf.set(name, value)
        except AnalysisException as error:
            # A builder that reuses a session leaves its launch options in the conf, even though they have no effect.
            if name in overrides or error.getCondition() != "CANNOT_MODIFY_CONFIG":
                raise
    return session


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query built in this context when it ends, not at a later garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently. Wait for all to finish, then raise the first error, if any."""
    actions = list(actions)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_small_table(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame with known size statistics from a few records, such as a job's counts."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct)), struct
    )


def create_lookup_table(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a narrow lookup table for joins. It is broadcast up to `MAX_BROADCAST_RECORDS` rows, else shuffled."""
    df = create_small_table(spark, records, schema)
    return broadcast(df) if len(records) <= MAX_BROADCAST_RECORDS else df
