import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from telemetra.operators import documents, points
from telemetra.plans import stores
from telemetra.session import new_run_dir
from telemetra.sinks.bulk import send_bulk_requests
from telemetra.sinks.line_protocol import encode_lines, write_point_batches
from telemetra.sinks.transport import FileTransport
from telemetra.sources.tables import read_log


def _bodies(folder):
    return [open(os.path.join(folder, n), "rb").read() for n in sorted(os.listdir(folder)) if not n.startswith(".")]


def test_point_batches_carry_every_line_once(spark, data_dir):
    log = read_log(spark, os.path.join(data_dir, "sf0.001"), "metric_log").repartition(3)
    lines = encode_lines(points.writable_points(log))
    out = os.path.join(new_run_dir(spark, "test-lp"), "req")
    report = write_point_batches(lines, FileTransport(out), batch_points=100, flush_seconds=60).collect()
    sent = []
    for body in _bodies(out):
        text = gzip.decompress(body).decode("utf-8")
        batch = text.rstrip("\n").split("\n")
        assert len(batch) <= 100
        sent.extend(batch)
    expected = [r["line"] for r in lines.collect()]
    assert sorted(sent) == sorted(expected)
    assert sum(r["points"] for r in report) == len(expected)


def test_failed_requests_are_retried(spark, data_dir):
    log = read_log(spark, os.path.join(data_dir, "sf0.001"), "metric_log").coalesce(1)
    lines = encode_lines(points.writable_points(log))
    out = os.path.join(new_run_dir(spark, "test-retry"), "req")
    report = write_point_batches(lines, FileTransport(out, fail_first=2), batch_points=5000).collect()
    assert report and all(r["attempts"] == 3 for r in report)
    with pytest.raises(Exception):
        write_point_batches(lines, FileTransport(out, fail_first=9), retries=5).collect()


def test_bulk_requests_respect_action_and_byte_limits(spark, data_dir):
    log = read_log(spark, os.path.join(data_dir, "sf0.001"), "doc_log").coalesce(2)
    lines = documents.bulk_index_lines(documents.index_projection(log), "ix")
    out = os.path.join(new_run_dir(spark, "test-bulk"), "req")
    report = send_bulk_requests(lines, FileTransport(out), max_actions=50, max_bytes=20_000).collect()
    n_docs = 0
    for body in _bodies(out):
        rows = body.decode("utf-8").rstrip("\n").split("\n")
        assert len(rows) % 2 == 0 and len(rows) // 2 <= 50
        assert len(body) <= 20_000 or len(rows) == 2
        for action, source in zip(rows[::2], rows[1::2]):
            assert json.loads(action) == {"index": {"_index": "ix"}}
            json.loads(source)
        n_docs += len(rows) // 2
    assert n_docs == lines.count() == sum(r["actions"] for r in report)


def test_route_points_by_sink_name(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = stores.route_points(spark, folder, "documents")
    body = json.loads(docs.first()["body"])
    assert set(body) == {"measurement", "time", "tags", "fields", "flags"}
    assert stores.route_points(spark, folder, "discard").count() == 0
    assert stores.route_points(spark, folder, "points").count() == points.writable_points(
        read_log(spark, folder, "metric_log")).count()
    with pytest.raises(ValueError):
        stores.route_points(spark, folder, "Documents")


def test_echo_hands_over_every_event_of_a_batch(spark):
    import datetime

    from telemetra.schemas import ENVELOPE
    from telemetra.streaming.jobs import PointsIngest

    run = new_run_dir(spark, "test-echo")
    seen = os.path.join(run, "seen")
    os.makedirs(seen)
    rows = [("s/metrics", 0, i, datetime.datetime(2026, 3, 1), b'{"v": %d}' % i) for i in range(100)]
    spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.parquet(os.path.join(run, "log"))

    def note(event):
        open(os.path.join(seen, str(event["offset"])), "w").close()

    PointsIngest(spark, os.path.join(run, "job")).run(os.path.join(run, "log"), echo=note, start="head")
    assert sorted(map(int, os.listdir(seen))) == list(range(100))


def test_echo_leaves_main_output_unchanged(spark, data_dir, capsys):
    from telemetra.streaming.jobs import PointsIngest
    from telemetra.sources.tables import table_path

    folder = os.path.join(data_dir, "sf0.001")
    quiet = PointsIngest(spark, new_run_dir(spark, "test-quiet"))
    quiet.run(table_path(folder, "metric_log"), start="head")
    loud = PointsIngest(spark, new_run_dir(spark, "test-loud"))
    loud.run(table_path(folder, "metric_log"), echo=True, start="head")
    key = lambda df: sorted(tuple(r) for r in df.select("stream", "partition", "offset", "time").collect())
    assert key(quiet.points()) == key(loud.points())


def test_points_job_routes_to_each_sink(spark, data_dir):
    from telemetra.sources.tables import table_path
    from telemetra.streaming.jobs import PointsIngest

    folder = os.path.join(data_dir, "sf0.001")
    log_path = table_path(folder, "metric_log")
    expected = points.writable_points(read_log(spark, folder, "metric_log")).count()
    with pytest.raises(ValueError):
        PointsIngest(spark, new_run_dir(spark, "test-bad-sink"), sink="InfluxDB")
    for sink in ("points", "documents"):
        run = new_run_dir(spark, f"test-sink-{sink}")
        req = os.path.join(run, "bodies")
        job = PointsIngest(spark, os.path.join(run, "job"), sink=sink, transport=FileTransport(req))
        job.run(log_path, start="head")
        assert job.requests().agg(F.sum("points" if sink == "points" else "actions")).first()[0] == expected
        assert _bodies(req)
    quiet = PointsIngest(spark, new_run_dir(spark, "test-discard"), sink="discard")
    quiet.run(log_path, start="head")
    assert quiet.rejects().count() > 0


def test_index_upsert_overwrites_by_id(spark):
    from telemetra.operators.documents import DEFAULT_MAPPING, position_bucket
    from telemetra.sinks.document_index import DocumentIndex

    index = DocumentIndex(spark, os.path.join(new_run_dir(spark, "test-upsert"), "ix"))
    assert index.create_if_absent(DEFAULT_MAPPING) and not index.create_if_absent(DEFAULT_MAPPING)
    cols = "doc_id string, source string, id string, v float"
    first = spark.createDataFrame([("s/0/1", "{}", "a", 1.0), ("s/0/2", "{}", "b", 2.0),
                                   ("s/1/5000000", "{}", "c", 3.0)], cols)
    index.upsert(first, bucket=position_bucket(F.col("doc_id")))
    index.upsert(spark.createDataFrame([("s/0/2", "{}", "b", 9.0)], cols), bucket=position_bucket(F.col("doc_id")))
    got = {r["doc_id"]: r["v"] for r in index.read().collect()}
    assert got == {"s/0/1": 1.0, "s/0/2": 9.0, "s/1/5000000": 3.0}
    with pytest.raises(ValueError):
        index.replace({"id": "keyword", "t": "Float"})
    assert index.read().count() == 3


def test_reading_a_request_report_again_sends_nothing(spark, data_dir):
    log = read_log(spark, os.path.join(data_dir, "sf0.001"), "metric_log").coalesce(2)
    lines = encode_lines(points.writable_points(log))
    out = os.path.join(new_run_dir(spark, "test-once"), "req")
    report = write_point_batches(lines, FileTransport("file://" + out), batch_points=200, flush_seconds=60)
    sent = len(_bodies(out))
    assert report.count() == len(report.collect()) == sent == len(_bodies(out))
