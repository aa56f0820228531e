import os
from pathlib import Path

import pytest

from pedalcast.runtime import CHECKPOINT_DIR_KEY, build_session
from tests.awkward_tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "2",
        "spark.driver.memory": "4g",
        # The tests run thousands of jobs too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[3]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session", params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
