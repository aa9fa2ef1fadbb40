import os
import tempfile

import pytest

from croplog.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1; it must be given in TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="croplog-test-")
    session = build_session("local[4]", "croplog-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": checkpoints})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="croplog-run-")
