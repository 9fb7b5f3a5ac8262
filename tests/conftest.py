import os
import tempfile

import pytest

from chromaflow.session import build_session


def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_dir(), sf)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "chromaflow-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        # Tests run on one machine, so a scratch folder stands in for shared storage.
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="chromaflow-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return sf_dir("sf0.01")
