import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from corpusmill.session import local_session

    s = local_session(8, shuffle_partitions=8, app="corpusmill-tests")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    from compare import data_dir

    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    from compare import data_dir

    return data_dir("sf0.001")
