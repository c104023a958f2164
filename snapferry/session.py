"""Spark session configuration tuned for these jobs."""

from __future__ import annotations

import warnings
from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.executorEnv.TZ": "UTC",
    # Adaptive query execution splits skewed partitions, so foreign key joins need no extra pass to detect hot keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Skew is measured in compressed bytes, and rows that share a key compress well.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Above 2000 partitions, Spark otherwise reports only the average shuffle block size, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "2",
    # A continuous sync reuses more generated classes on each run than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of each column expression takes longer than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, use the one set by spark-submit."""
    builder = SparkSession.builder.appName("snapferry").config(
        map={**SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def needs_salting(spark: SparkSession) -> bool:
    """Return whether the session lacks the `SETTINGS` needed for adaptive skew join handling, and warn if so."""
    get_conf = spark.conf.get
    aqe_keys = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    block_sizes_averaged = int(get_conf("spark.sql.shuffle.partitions")) > 2000
    skew_hidden = (
        block_sizes_averaged
        and float(get_conf("spark.shuffle.accurateBlockSkewedFactor", "-1")) <= 0
    )
    salting_required = skew_hidden or any(
        get_conf(key).lower() != "true" for key in aqe_keys
    )
    if salting_required:
        message = "joins in this session take another pass to salt hot keys; see snapferry.session.SETTINGS"
        warnings.warn(message, stacklevel=2)
    return salting_required
