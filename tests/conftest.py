import os
import tempfile

import pytest

from polarity.session import build_session, checkpoint_dir


def pytest_configure(config):
    config.addinivalue_line("markers", "slow: leaderboard-sized checks (deselect with -m 'not slow')")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "polarity-tests", {"spark.sql.shuffle.partitions": "4"})
    s.sparkContext.setLogLevel("ERROR")
    checkpoint_dir(s, tempfile.mkdtemp(prefix="polarity-tests-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="polarity-test-run-")
