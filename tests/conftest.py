import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def _session():
    from phonecredit.session import build_session
    return build_session("local[4]", shuffle_partitions=8)


@pytest.fixture(scope="session")
def spark():
    session = _session()
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="phonecredit-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="phonecredit-test-")


@pytest.fixture(scope="session")
def small_base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
