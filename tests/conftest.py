from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from functools import cache

import pytest
from pyspark.sql import SparkSession

from snapferry.session import build_session
from tests.worlds import DATASET_FACTORIES, write_dataset

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={base_dir / 'derby.log'}",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def dataset(tmp_path_factory: pytest.TempPathFactory) -> Callable[[str], str]:
    """Return a function that resolves the directory of a generated dataset or a scale factor under TEST_DATA_DIR."""

    @cache
    def get_dataset_dir(name: str) -> str:
        if name in DATASET_FACTORIES:
            return write_dataset(
                tmp_path_factory.mktemp(name), DATASET_FACTORIES[name]()
            )
        return os.path.join(os.environ["TEST_DATA_DIR"], name)

    return get_dataset_dir


@pytest.fixture(scope="session")
def uncoalesced(spark: SparkSession) -> SparkSession:
    """Return a session without partition coalescing or automatic broadcasts, so tiny tables behave like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
