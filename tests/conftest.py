import os
from pathlib import Path

import pytest

from tests.markets import generate_edge_case_tables, write_market_tables
from wickworks.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    # The suite runs many short tests, so the JVM's optimising JIT compiler would cost more time than it saves.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        # Use a non-UTC zone because results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(scratch_dir),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{java_options} -Dderby.system.home={scratch_dir}",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks once to mimic a cluster.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Path to a small market dataset covering edge cases and data quality issues."""
    return write_market_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Path to a market dataset with empty tables."""
    return write_market_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to a realistic market dataset of about forty companies."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request) -> str:
    """Dataset path, parametrized over the two non-empty market datasets."""
    return request.getfixturevalue(request.param)
