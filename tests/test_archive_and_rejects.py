"""The raw archive keeps every byte, and the reject summary agrees with the rejects themselves."""

import os
from collections import Counter

import pytest

from telemetra.plans import points, stores
from telemetra.sources.tables import read_log

COLUMNS = ["stream", "partition", "offset", "ingest_ts", "payload"]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_archive_equals_the_log_byte_for_byte(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    rows = lambda frame: Counter((*r[:4], None if r[4] is None else bytes(r[4])) for r in frame.select(*COLUMNS).collect())
    archived = rows(stores.raw_stream_archive(spark, folder))
    assert archived == rows(read_log(spark, folder, "metric_log")) and archived


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_reject_summary_counts_the_rejects(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    events = Counter((r.stream, r.partition) for r in read_log(spark, folder, "metric_log").select("stream", "partition").collect())
    rejects = Counter((r.stream, r.partition, r.reason) for r in points.points_rejects(spark, folder).collect())
    found = points.reject_summary(spark, folder).collect()
    assert {(r.stream, r.partition, r.reason): r.events for r in found} == rejects and len(found) == len(rejects)
    for r in found:
        assert r.share == pytest.approx(r.events / events[r.stream, r.partition])
