import os
from pathlib import Path

import pytest

from tests.support import FORCE_SKEW_HANDLING_CONF, session_settings, write_data_folder
from tradesieve.session import build_session
from tradesieve.sources.store import Store

# Disable the optimising JIT compiler: the suite's thousands of tiny jobs run faster without it.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with daylight saving. Results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "store")


@pytest.fixture
def drop(tmp_path) -> Path:
    landing_dir = tmp_path / "drop"
    landing_dir.mkdir()
    return landing_dir


@pytest.fixture
def run_on(spark, tmp_path_factory):
    """Return a helper that writes records to a new data directory, runs a query on it and collects the rows."""

    def run_query(query, **datasets):
        return query(
            spark, write_data_folder(tmp_path_factory.mktemp("data"), **datasets)
        ).collect()

    return run_query


@pytest.fixture(params=["plain", "spread"])
def either_plan(request, spark):
    """Run a test with default settings, then again with most keys treated as skewed and broadcast joins disabled."""
    with session_settings(
        spark, FORCE_SKEW_HANDLING_CONF if request.param == "spread" else {}
    ):
        yield
