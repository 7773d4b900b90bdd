import os
import tempfile

import pytest

from changeflow.session import get_session


@pytest.fixture(scope="session")
def spark():
    spark = get_session("changeflow-tests", master="local[4]")
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="changeflow-tests-"))
    spark.sparkContext.setLogLevel("ERROR")
    yield spark


@pytest.fixture()
def table_root(tmp_path):
    return str(tmp_path / "table")


def data_dir(scale: str = "sf0.01") -> str:
    """A folder of the shared test tables; the root comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
