import os
import tempfile

import pytest

from carlake.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and odd/), from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="carlake-test-")
    session = build_session(
        master="local[*]",
        shuffle_partitions=8,
        extra={"spark.checkpoint.dir": folder, "spark.driver.memory": "8g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_root() + "/sf0.001"


@pytest.fixture(scope="session")
def sf01() -> str:
    return data_root() + "/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return data_root() + "/odd"
