import os
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    """The folder that holds sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    from halyard.session import build_session

    session = build_session("local[4]", app_name="halyard-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small():
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def sf_mid():
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf_odd():
    return f"{data_root()}/odd"
