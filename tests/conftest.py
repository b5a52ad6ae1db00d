import os
from pathlib import Path

import pytest

from docktide.session import MAX_BROADCAST_BYTES_KEY, MAX_WINDOW_ROWS_KEY, build_session
from tests.helpers import settings
from tests.odd_tables import write_edge_case_tables

# Test jobs are too short to benefit from the optimizing JIT compiler.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in a time zone with DST. Results must not depend on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def tight_limits(spark):
    """Force the large-table code paths on small inputs: non-broadcast joins and sliced windows."""
    with settings(
        spark,
        {
            MAX_BROADCAST_BYTES_KEY: 0,
            MAX_WINDOW_ROWS_KEY: 40,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        yield


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(directory)
    return str(directory)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")
