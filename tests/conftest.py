"""Shared test fixtures. TEST_DATA_DIR must point to the directory containing sf0.001, sf0.01 and sf0.1."""

import os

import pytest

from lotwise import build_session
from lotwise.relational.ordered import MAX_GROUP_ROWS_CONF
from tests.support.awkward import write_edge_case_tables

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.default.parallelism": "3",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    # The tests run many tiny plans, for which the JVM's optimising JIT compiler costs more time than it saves.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    # The default checkpoint file manager spawns several processes for every local file.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("lotwise-tests", "local[*]", SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def tiny_slices(configure):
    """Treat every group of more than 12 rows as too large for one task."""
    configure(MAX_GROUP_ROWS_CONF, "12")


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def out(tmp_path):
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "out")
