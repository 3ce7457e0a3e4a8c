"""Numbers that become text keep their spelling, and times at the edges of what the stores hold."""

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from telemetra.operators import documents, reports
from telemetra.schemas import ENVELOPE
from telemetra.session import new_run_dir
from telemetra.streaming.jobs import ReportReadingsIngest, TagRowsIngest

NUMBERS = ["5.0", "1e3", "1.50", "-0", "0", "7", "12345678901234567890123", "1E-2", "-0.0"]


def test_reading_times_without_seconds_and_in_year_0(spark):
    texts = {
        "2026-03-01T10:00Z": 10, "2026-03-01T10:00:00+01": 9, "2026-03-01T10:00-0130": 11.5, "2026-03-01T10:00:00.123456789+01:00": 9 + 123 / 3_600_000,
        "2026-03-01T10:00": None, "2026-13-01T10:00Z": None, "0000-03-01T10:00Z": "year 0",
    }
    values = ", ".join(f'{{"MetricId": "m", "MetricValue": "1", "Timestamp": "{text}"}}' for text in texts)
    row = ("s/reports", 0, 0, datetime(2026, 3, 1), f'{{"Id": "r", "MetricValues": [{values}]}}'.encode())
    log = spark.createDataFrame([row], ENVELOPE)
    day = datetime(2026, 3, 1, tzinfo=timezone.utc).timestamp() * 1000
    found = [r["Timestamp"] for r in reports.flatten_reports(log).orderBy("pos").collect()]
    assert found[:6] == [None if hour is None else round(day + hour * 3_600_000) for hour in list(texts.values())[:6]] and found[6] < 0
    bodies = [f'{{"t": "{text}"}}'.encode() for text in texts][:5]
    stored = documents.index_projection(spark.createDataFrame([("s", 0, i, datetime(2026, 3, 1), b) for i, b in enumerate(bodies)], ENVELOPE))
    assert [r["ms"] for r in stored.orderBy("offset").select(F.unix_millis("t").alias("ms")).collect()] == [*found[:4], found[0]]
    run = new_run_dir(spark, "test-readings")
    log.write.parquet(os.path.join(run, "log"))
    job = ReportReadingsIngest(spark, os.path.join(run, "job"), None)
    job.run(os.path.join(run, "log"), start="head")
    assert sorted(r["pos"] for r in job.table().collect()) == [0, 1, 2, 3]
    assert sorted(r["pos"] for r in job.rejects().collect()) == [4, 5, 6]
