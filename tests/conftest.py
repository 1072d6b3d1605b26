import os
import tempfile

import pytest

from farebox.plans.static_jobs import StaticLoad
from farebox.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="farebox-tests-")
    session = build_session(
        "farebox-tests", master="local[*]", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": checkpoints, "spark.driver.memory": "8g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="module", autouse=True)
def released_timetables():
    """Free the timetables that a module's tests have loaded."""
    yield
    StaticLoad.forget()


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="farebox-case-")
