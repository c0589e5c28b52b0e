import os
from pathlib import Path

import pytest

from sigatlas.session import create_session
from tests.odd_registry import generate_edge_case_tables
from tests.support import write_tables

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        # Allow one retry per task, since a cluster would also retry failed tasks.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "3g",
            # Large memory pages and full JIT compilation slow down our thousands of tiny jobs.
            "spark.buffer.pageSize": "1m",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC -Xmn512m"
            ),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root):
    """Path to the smallest sample registry."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root):
    """Path to a sample registry large enough for model training."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Path to a tiny generated registry with collisions, missing data and conflicting records."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Path to a registry with empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins to simulate cluster-scale tables."""
    spark.conf.set(BROADCAST_THRESHOLD_KEY, "-1")
    yield
    spark.conf.unset(BROADCAST_THRESHOLD_KEY)


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so tests can check the row distribution across tasks."""
    spark.conf.set(COALESCE_PARTITIONS_KEY, "false")
    yield
    spark.conf.unset(COALESCE_PARTITIONS_KEY)
