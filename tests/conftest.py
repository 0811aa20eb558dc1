import os

import pytest

from gridcast.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", shuffle_partitions=8, app="gridcast-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    """The small copy of the tables with nulls, repeats and repeated keys, when present."""
    folder = f"{data_root()}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows copy of the tables next to the scale folders")
    return folder
