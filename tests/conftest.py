import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def _session():
    from durableframe.session import build_session
    return build_session("local[4]", 4)


@pytest.fixture(scope="session")
def spark():
    session = _session()
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="durableframe-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def folder(request, data_root):
    """A regular scale and the small copy with nulls, repeated rows and repeated keys."""
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is not available")
    return path


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")
