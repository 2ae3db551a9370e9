import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from dexlens.session import local_session

    session = local_session(cores=8, shuffle_partitions=8, app="dexlens-tests")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    # the folder holding sf0.001, sf0.01 and sf0.1; there is deliberately no default
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def tiny(data_dir):
    return f"{data_dir}/sf0.001"
