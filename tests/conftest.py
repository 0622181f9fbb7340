import os

import pytest

from reviewscope.session import get_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = get_session("local[8]", 8, app_name="reviewscope-tests",
                    extra={"spark.driver.memory": "8g"})
    s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")
