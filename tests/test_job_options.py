import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from telemetra.operators import points
from telemetra.schemas import ENVELOPE
from telemetra.session import new_run_dir
from telemetra.sources.tables import read_log, table_path
from telemetra.streaming.jobs import DocumentsIngest, TagRowsIngest


def test_clock_fallback_for_events_without_time(spark, envelope):
    df = envelope([b'{"v":1}', b'{"t":5,"v":1}'])
    before = datetime.now(timezone.utc)
    rows = {r["offset"]: r for r in points.classify_points(df, fallback="clock").collect()}
    assert rows[0]["source"] == "clock" and rows[1]["source"] == "t"
    assert abs(rows[0]["time"].replace(tzinfo=timezone.utc).timestamp() - before.timestamp()) < 600
    with pytest.raises(ValueError):
        points.classify_points(df, fallback="wall")


def _stage(spark, run, payloads):
    rows = [("plant-x/tags", 0, i, datetime(2026, 3, 1, tzinfo=timezone.utc), p) for i, p in enumerate(payloads)]
    path = os.path.join(run, "log")
    spark.createDataFrame(rows, ENVELOPE).write.parquet(os.path.join(path, "step=0"))
    return path


def test_rows_job_can_fail_on_a_bad_event_or_keep_fractions(spark):
    run = new_run_dir(spark, "test-rows-options")
    log = _stage(spark, run, [b'{"value":12.9,"timestamp":1999}', b'{"value":"yes"}'])
    strict = TagRowsIngest(spark, os.path.join(run, "strict"), on_error="fail")
    with pytest.raises(Exception, match="plant-x/tags/0/1"):
        strict.run(log, start="head")
    lossless = TagRowsIngest(spark, os.path.join(run, "lossless"), lossless=True)
    lossless.run(log, start="head")
    row = lossless.rows().first()
    assert row["value"] == 12.9 and row["time"].replace(tzinfo=timezone.utc).timestamp() == 1.999
    assert lossless.quarantine().count() == 1


def test_position_ids_make_a_replay_overwrite(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    run = new_run_dir(spark, "test-doc-ids")
    first = DocumentsIngest(spark, run, position_ids=True)
    first.run(table_path(folder, "doc_log"), start="head")
    # a replay after a lost checkpoint: same index, fresh checkpoint
    replay = DocumentsIngest(spark, run, position_ids=True)
    replay.checkpoint = os.path.join(run, "checkpoint-replay")
    replay.run(table_path(folder, "doc_log"), start="head")
    docs = replay.documents()
    accepted = read_log(spark, folder, "doc_log").count() - first.rejects().count()
    assert docs.select("doc_id").distinct().count() == docs.count() == accepted


def test_rows_and_documents_jobs_stop_at_an_end_cut(spark):
    import datetime
    import os

    from telemetra.schemas import ENVELOPE
    from telemetra.session import new_run_dir
    from telemetra.sources.positions import Cut
    from telemetra.streaming.jobs import DocumentsIngest, TagRowsIngest

    run = new_run_dir(spark, "test-end")
    payload = b'{"tagName": "t", "deviceName": "d", "timestamp": 1772323200000, "id": "a", "v": 1}'
    rows = [("s/events", 0, i, datetime.datetime(2026, 3, 1), payload) for i in range(20)]
    log = os.path.join(run, "log")
    spark.createDataFrame(rows, ENVELOPE).write.parquet(log)
    end = Cut({("s/events", 0): 12})
    tags, docs = TagRowsIngest(spark, os.path.join(run, "rows")), DocumentsIngest(spark, os.path.join(run, "docs"))
    tags.run(log, start="head", end=end)
    docs.run(log, start="head", end=end)
    assert tags.rows().count() == 12 and docs.documents().count() == 12


def test_documents_job_replaces_its_index_only_at_a_first_start(spark):
    import datetime
    import os

    import pytest

    from telemetra.schemas import ENVELOPE
    from telemetra.session import new_run_dir
    from telemetra.streaming.jobs import DocumentsIngest

    run = new_run_dir(spark, "test-replace")
    log = os.path.join(run, "log")

    def write(first, count):
        rows = [("s/events", 0, i, datetime.datetime(2026, 3, 1), b'{"id": "a", "v": 1, "timestamp": 1772323200000}') for i in range(first, first + count)]
        spark.createDataFrame(rows, ENVELOPE).write.mode("append").parquet(log)

    write(0, 5)
    DocumentsIngest(spark, run).run(log, start="head")
    assert DocumentsIngest(spark, run).documents().count() == 5
    with pytest.raises(ValueError):
        DocumentsIngest(spark, run, mapping={"v": "no such type"}, replace_index=True)
    assert DocumentsIngest(spark, run).documents().count() == 5
    # The job resumes: what it indexed before stays.
    write(5, 3)
    again = DocumentsIngest(spark, run, replace_index=True)
    again.run(log, start="head")
    assert again.documents().count() == 8
    # A new checkpoint is a first start.
    fresh = DocumentsIngest(spark, run, replace_index=True)
    fresh.checkpoint = os.path.join(run, "checkpoint-2")
    fresh.run(log, start="head")
    assert fresh.documents().count() == 8 and fresh.index._generation() == "gen-1"
