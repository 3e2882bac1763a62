import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_mid(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[8]")
               .appName("marketlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "America/Sao_Paulo"))
    session = builder.getOrCreate()
    if not session.sparkContext.getConf().get("spark.checkpoint.dir"):
        # Only where the cluster names no shared folder: use a fresh local one.
        session.stop()
        scratch = tempfile.mkdtemp(prefix="marketlens-tests-")
        session = builder.config("spark.checkpoint.dir", scratch).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
