import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="geoloom-test-")
    s = (
        SparkSession.builder.master("local[4]")
        .appName("geoloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    if not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(scratch)
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")
