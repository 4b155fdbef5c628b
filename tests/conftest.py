import os
import tempfile

import pytest

from comptide.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="comptide-tests-")
    extra = {}
    # Tests set their own shared work folder only when the environment has none.
    from pyspark.sql import SparkSession
    probe = SparkSession.getActiveSession()
    if probe is None or not probe.conf.get("spark.checkpoint.dir", None):
        extra["spark.checkpoint.dir"] = os.path.join(scratch, "checkpoints")
    session = build_session("local[4]", shuffle_partitions=8, extra=extra)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(data_dir(), "sf0.001")
