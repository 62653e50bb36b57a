import os

import pytest

from fundlake.session import local_session
from tests.compare import duck

DATA = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=8, shuffle_partitions=8, app_name="fundlake-tests")


@pytest.fixture(scope="session")
def sf():
    """The folder the SQL comparisons run on."""
    return os.path.join(DATA, "sf0.01")


@pytest.fixture(scope="session")
def odd():
    """A small copy of the tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(DATA, "odd")


@pytest.fixture(scope="session")
def con(sf):
    return duck(sf)


@pytest.fixture(scope="session")
def odd_con(odd):
    return duck(odd)
