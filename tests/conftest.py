import os

import pytest

from tests import awkward_tables
from wardlake.session import build_session, session_settings
from wardlake.sources.store import TableStore


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        # Use a single class loader so generated code is compiled once instead of twice.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    # Retry failed tasks once to mimic task retries on a cluster.
    session = build_session("wardlake-tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(sample_folder, tmp_path_factory):
    return awkward_tables.write(
        awkward_tables.build_tables(), sample_folder, tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def empty_folder(sample_folder, tmp_path_factory):
    tables = dict.fromkeys(awkward_tables.build_tables(), [])
    return awkward_tables.write(tables, sample_folder, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate tables that are too large to broadcast."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
