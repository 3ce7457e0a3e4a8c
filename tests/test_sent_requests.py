"""Requests are sent once, also when their batch is repeated after a stop."""

import os

import pytest
from pyspark.sql import functions as F

from telemetra.session import new_run_dir
from telemetra.sinks.bulk import send_bulk_requests
from telemetra.sinks.line_protocol import write_point_batches
from telemetra.sinks.transport import REQUEST_ID, FileTransport, SentRequests


class Stopping(FileTransport):
    """Counts every send in ``folder``/sends and refuses requests that hold a given text."""

    def __init__(self, folder, refused=b""):
        super().__init__(os.path.join(folder, "bodies"))
        self.sends, self.refused = FileTransport(os.path.join(folder, "sends")), refused

    def send(self, body, headers, attempt):
        if self.refused and self.refused in body:
            raise IOError("made-up failure for the test")
        self.sends.send(headers[REQUEST_ID].encode(), {}, attempt)
        super().send(body, headers, attempt)


def contents(folder):
    found = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("req-"):
            with open(os.path.join(folder, name), "rb") as file:
                found.append(file.read())
    return found


@pytest.fixture()
def lines(spark):
    rows = spark.range(1000).select(
        F.lit("made/up").alias("stream"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.format_string("p v=%d", "id").alias("line"))
    return rows.withColumns({"action": F.lit("{}"), "source_line": F.col("line")})


@pytest.mark.parametrize("kind", ["points", "documents"])
def test_a_repeated_batch_sends_only_what_is_missing(spark, lines, kind):
    run = new_run_dir(spark, "test-sent")

    def send(transport, rows, size):
        sent = SentRequests(os.path.join(run, "sent"), 7)
        if kind == "points":
            return write_point_batches(rows, transport, size, retries=0, gzip_body=False, sent=sent)
        return send_bulk_requests(rows, transport, size, retries=0, sent=sent)

    with pytest.raises(Exception):
        send(Stopping(run, refused=b"v=500\n"), lines.repartition(3), 60)
    before = len(contents(os.path.join(run, "sends")))
    assert before > 0
    # Other partitions, order and limits than at first: the cuts stay.
    report = send(Stopping(run), lines.orderBy(F.desc("offset")).coalesce(1), 11)
    sends = contents(os.path.join(run, "sends"))
    assert len(sends) == len(set(sends)) == report.count() > before
    again = send(Stopping(run), lines, 60)
    assert contents(os.path.join(run, "sends")) == sends
    assert sorted(again.collect()) == sorted(report.collect())
    written = b"".join(contents(os.path.join(run, "bodies"))).decode().split("\n")
    assert sorted(x for x in written if x.startswith("p v=")) == sorted(f"p v={at}" for at in range(1000))


def test_another_batch_is_sent_and_an_empty_one_sends_nothing(spark, lines):
    run = new_run_dir(spark, "test-sent")
    for batch, rows in enumerate([lines, lines, lines.limit(0)]):
        send_bulk_requests(rows, Stopping(run), 1000, sent=SentRequests(os.path.join(run, "sent"), batch))
    assert sum(body.count(b"v=") for body in contents(os.path.join(run, "bodies"))) == 2000


def test_a_job_repeating_its_batch_sends_nothing_again(spark, data_dir):
    from telemetra.sources.tables import read_log
    from telemetra.streaming.jobs import DocumentsIngest

    run = new_run_dir(spark, "test-sent-job")
    job = DocumentsIngest(spark, run, transport=Stopping(run), sent_folder=os.path.join(run, "sent"))
    job._prepare_index()
    log = read_log(spark, os.path.join(data_dir, "sf0.001"), "doc_log")
    job._process(log, 0)
    sends, count = contents(os.path.join(run, "sends")), job.documents().count()
    job._process(log, 0)
    assert contents(os.path.join(run, "sends")) == sends and sends
    assert job.requests().agg(F.sum("actions")).first()[0] == job.documents().count() == count


def test_a_load_started_afresh_is_sent_in_full(spark, data_dir):
    from telemetra.sources.tables import table_path
    from telemetra.streaming.jobs import PointsIngest

    run, sent = new_run_dir(spark, "test-sent-fresh"), []
    for name in ("first", "second"):
        job = PointsIngest(spark, os.path.join(run, name), sink="points", transport=Stopping(run), sent_folder=os.path.join(run, "sent"))
        job.run(table_path(os.path.join(data_dir, "sf0.001"), "metric_log"), start="head")
        sent.append(len(contents(os.path.join(run, "sends"))))
    assert sent[1] == 2 * sent[0] > 0
