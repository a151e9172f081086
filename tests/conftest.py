import os
import tempfile

import pytest

from hierloom.session import build_session


def data_dir(name: str) -> str:
    """One test data set under TEST_DATA_DIR: sf0.001, sf0.01, sf0.1 or odd."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "hierloom-tests", shuffle_partitions=8, extra_conf={
        "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="hierloom-tests-")})
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hierloom-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return data_dir("odd")
