import os
import tempfile

import pytest

from pickyard.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[4]", app_name="pickyard-tests", shuffle_partitions=8,
        extra={"spark.driver.memory": "4g",
               "spark.checkpoint.dir": tempfile.mkdtemp(prefix="pickyard-test-ckpt-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return data_root()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="pickyard-test-")
