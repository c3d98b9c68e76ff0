import os
import tempfile

import pytest

from grantflow.session import build_session


def data_dir(scale: str = "sf0.01") -> str:
    """Folder of the landed tables at a scale; TEST_DATA_DIR names the parent folder."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 4, app="grantflow-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="grantflow-tests-"))
    yield session
    session.stop()


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="grantflow-case-")
