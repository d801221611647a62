import os
import tempfile

import pytest

from tillwise.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "local[4]", app_name="tillwise-tests", shuffle_partitions=4,
        **{"spark.tillwise.warehouse": os.path.join(scratch, "warehouse"),
           "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
           "spark.driver.memory": "6g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
