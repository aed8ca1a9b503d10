import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from pushback.sources.lake import Lake


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder that holds sf0.001")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
