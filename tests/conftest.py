import os

import pytest

from storepulse.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("storepulse-tests", cores="*", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
