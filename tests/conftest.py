import os

import pytest

from starloom.session import build_session


def data_root() -> str:
    # The folder holding sf0.001, sf0.01, sf0.1 and odd comes from the environment.
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def root():
    return data_root()
