import os
import tempfile

import pytest

from placeflow.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="placeflow-tests-")
    session = build_session(
        "local[4]", "placeflow-tests",
        {"spark.sql.shuffle.partitions": "8",
         "spark.default.parallelism": "8",
         "spark.checkpoint.dir": os.path.join(work, "checkpoints"),
         "spark.sql.warehouse.dir": os.path.join(work, "warehouse"),
         "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(work, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="placeflow-case-")
