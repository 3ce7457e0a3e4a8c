import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    s = (SparkSession.builder.master("local[4]")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.sql.session.timeZone", "UTC")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    from telemetra.session import prepare_session, work_root

    prepare_session(s)
    work_root(s)
    yield s


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture
def envelope(spark):
    """Build an envelope DataFrame from (payload bytes or None, ...) rows."""
    from datetime import datetime, timezone

    from telemetra.schemas import ENVELOPE

    def make(payloads, stream="plant-x/metrics", partition=0):
        base = datetime(2026, 3, 1, 12, 0, 0, 123456, tzinfo=timezone.utc)
        rows = [(stream, partition, i, base, p) for i, p in enumerate(payloads)]
        return spark.createDataFrame(rows, ENVELOPE)

    return make
