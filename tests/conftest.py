import os
import tempfile

import pytest

from respira.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="respira-tests-")
    session = build_session(
        "respira-tests", master="local[8]", shuffle_partitions=8,
        conf={"spark.checkpoint.dir": scratch + "/shared",
              "spark.driver.memory": "8g",
              "spark.sql.streaming.checkpointLocation": scratch + "/streaming"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")
