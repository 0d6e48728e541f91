"""Shared fixtures."""

import os

import pytest

from galeworks.session import build_session
from tests.building import make_data_folder, make_mixed_history

# The suite has many short tests, so fast JIT warm-up matters more than peak performance.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms1g"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a Spark session in an unusual time zone, since no result may depend on that setting."""
    session = build_session(
        "local[4]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.session.timeZone": "Australia/Adelaide",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def mixed_data(spark, tmp_path_factory):
    return make_data_folder(
        tmp_path_factory.mktemp("mixed"), hourly_history=make_mixed_history()
    )
