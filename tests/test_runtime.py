import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from snapferry.runtime import clone_session


def test_clone_session_inherits_all_but_static_configs(spark):
    # Mirror how SparkSession.builder applies its options to an existing session.
    options = {
        "spark.executor.memory": "3g",
        "spark.sql.shuffle.partitions": "5",
        "fleet.region": "north",
    }
    parent_session = SparkSession(
        spark.sparkContext, spark.newSession()._jsparkSession, options
    )
    assert parent_session.conf.get("spark.executor.memory") == "3g"

    cloned_session = clone_session(
        parent_session, {"spark.sql.parquet.aggregatePushdown": "true"}
    )
    assert cloned_session.conf.get("spark.sql.shuffle.partitions") == "5"
    assert cloned_session.conf.get("fleet.region") == "north"
    assert cloned_session.conf.get("spark.sql.parquet.aggregatePushdown") == "true"
    assert parent_session.conf.get("spark.sql.parquet.aggregatePushdown") == "false"


def test_clone_session_rejects_static_config_override(spark):
    with pytest.raises(AnalysisException, match="CANNOT_MODIFY_CONFIG"):
        clone_session(spark, {"spark.executor.memory": "3g"})
