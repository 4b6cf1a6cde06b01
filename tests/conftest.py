import pytest

from tests.support import start_session


@pytest.fixture(scope="session")
def spark():
    return start_session()
