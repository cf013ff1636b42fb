import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("feedforge-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    # tests set a checkpoint folder of their own only when the session has none
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="feedforge-ck-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


def messages(spark, values, start="2026-03-02 10:00:00"):
    """Message rows (msg_id, publish_time, value) built from payload texts."""
    from datetime import datetime, timedelta

    t0 = datetime.fromisoformat(start)
    rows = [(i + 1, t0 + timedelta(seconds=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "msg_id bigint, publish_time timestamp, value string")
