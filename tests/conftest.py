import os

import pytest

from mailquarry.session import build_session
from tests import awkward
from tests.support import NO_BROADCAST, settings, write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "2g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def tiny_archive() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_archive() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_archive() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_archive(spark, tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("awkward"), **awkward.TABLES)


@pytest.fixture(scope="session")
def empty_archive(spark, tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable broadcast joins and AQE partition coalescing, even for small tables."""
    no_coalescing = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, NO_BROADCAST | no_coalescing):
        yield
