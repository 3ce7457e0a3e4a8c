import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from telemetra.operators import points, store
from telemetra.plans import points as point_plans
from telemetra.sinks.line_protocol import encode_lines
from telemetra.sinks import chunked
from telemetra.sinks.point_store import PointStore
from telemetra.session import new_run_dir


def _brute_merge(rows):
    groups = {}
    for r in rows:
        key = (r["measurement"], tuple(sorted(r["tags"].items())), r["time"])
        groups.setdefault(key, []).append(r)
    out = {}
    for key, items in groups.items():
        items.sort(key=lambda r: (r["ingest_ts"], r["partition"], r["offset"]))
        fields, flags = {}, {}
        for r in items:
            fields.update(r["fields"])
            flags.update(r["flags"])
        out[key] = (fields, flags, len(items))
    return out


def test_merge_equals_brute_force(spark, data_dir):
    pts = point_plans.writable_points_with_order(spark, os.path.join(data_dir, "odd"))
    rows = [r.asDict() for r in pts.collect()]
    exp = _brute_merge(rows)
    got = {(r["measurement"], tuple(sorted(r["tags"].items())), r["time"]): (dict(r["fields"]), dict(r["flags"]), r["writes"])
           for r in store.merge_points(pts).collect()}
    assert got == exp
    assert any(w >= 2 for _, _, w in got.values())


def test_upsert_equals_merge_and_is_idempotent(spark, data_dir):
    pts = point_plans.writable_points_with_order(spark, os.path.join(data_dir, "sf0.001"))
    split = datetime(2026, 3, 8, tzinfo=timezone.utc)
    ps = PointStore(spark, os.path.join(new_run_dir(spark, "test-store"), "s"))
    ps.upsert(pts.where(F.col("ingest_ts") < F.lit(split)))
    ps.upsert(pts.where(F.col("ingest_ts") >= F.lit(split)))
    ps.upsert(pts.where(F.col("ingest_ts") >= F.lit(split)))
    key = lambda r: (r["measurement"], tuple(sorted(r["tags"].items())), r["time"])
    got = {key(r): (dict(r["fields"]), dict(r["flags"]), r["writes"]) for r in ps.read().collect()}
    exp = {key(r): (dict(r["fields"]), dict(r["flags"]), r["writes"]) for r in store.merge_points(pts).collect()}
    assert got == exp


def test_older_batch_after_newer_is_kept(spark, data_dir):
    pts = point_plans.writable_points_with_order(spark, os.path.join(data_dir, "sf0.001"))
    split = datetime(2026, 3, 8, tzinfo=timezone.utc)
    ps = PointStore(spark, os.path.join(new_run_dir(spark, "test-backfill"), "s"))
    ps.upsert(pts.where(F.col("ingest_ts") >= F.lit(split)))
    ps.upsert(pts.where(F.col("ingest_ts") < F.lit(split)))
    rows = lambda df: sorted((r["measurement"], sorted(r["tags"].items()), r["time"], sorted(r["fields"].items()), r["writes"]) for r in df.collect())
    assert rows(ps.read()) == rows(store.merge_points(pts))


def test_unpublished_batch_leaves_the_table_as_it_was(spark, data_dir, monkeypatch):
    pts = point_plans.writable_points_with_order(spark, os.path.join(data_dir, "sf0.001"))
    split = datetime(2026, 3, 8, tzinfo=timezone.utc)
    ps = PointStore(spark, os.path.join(new_run_dir(spark, "test-crash"), "s"))
    ps.upsert(pts.where(F.col("ingest_ts") < F.lit(split)))
    before = ps.read().count()

    def stop(*_):
        raise RuntimeError("stopped before publishing")

    with monkeypatch.context() as patched:
        patched.setattr(ps, "_publish", stop)
        with pytest.raises(RuntimeError):
            ps.upsert(pts.where(F.col("ingest_ts") >= F.lit(split)))
    assert ps.read().count() == before
    ps.upsert(pts.where(F.col("ingest_ts") >= F.lit(split)))
    assert ps.read().count() == store.merge_points(pts).count()


def test_overlapping_batches_count_each_write_once(spark, data_dir):
    pts = point_plans.writable_points_with_order(spark, os.path.join(data_dir, "odd"))
    day = lambda d: F.lit(datetime(2026, 3, d, tzinfo=timezone.utc))
    ps = PointStore(spark, os.path.join(new_run_dir(spark, "test-overlap"), "s"))
    ps.upsert(pts.where(F.col("ingest_ts") < day(9)))
    ps.upsert(pts.where(F.col("ingest_ts") >= day(6)))
    form = lambda df: sorted(repr((r["measurement"], sorted(r["tags"].items()), r["time"], sorted(r["fields"].items()), sorted(r["flags"].items()), r["writes"])) for r in df.collect())
    wanted = form(store.merge_points(pts))
    assert form(ps.read()) == wanted
    late = pts.limit(1).withColumn("offset", F.lit(10**9)).withColumn("ingest_ts", day(20))
    files = set(ps.read().inputFiles())
    ps.upsert(late)
    assert files < set(ps.read().inputFiles())  # one late point adds a file and rewrites none
    ps.compact()
    assert form(ps.read()) == form(store.merge_points(pts.unionByName(late)))


@pytest.mark.parametrize("days", [1, 28])
def test_chunk_size_is_read_from_the_table(spark, days):
    from datetime import timedelta

    path = os.path.join(new_run_dir(spark, "test-chunks"), "t")
    start = datetime(2026, 3, 1, tzinfo=timezone.utc)
    rows = spark.createDataFrame([(start + timedelta(days=d), d) for d in range(10)], "time timestamp, v int")
    chunked.write_chunked(rows, path, 0, timedelta(days=days))
    values = lambda df: sorted(r["v"] for r in df.collect())
    assert values(chunked.read_time_range(spark, path, start + timedelta(days=2), start + timedelta(days=9))) == list(range(2, 9))
    chunked.drop_expired_chunks(spark, path, start + timedelta(days=3))
    assert values(chunked.read_table(spark, path)) == list(range(3, 10))


def _stopped(*_, **__):
    raise RuntimeError("stopped")


@pytest.mark.parametrize("step", ["write", "commit", "_publish"])
def test_stopped_retention_and_merging_keep_exactly_the_live_rows(spark, monkeypatch, step):
    path = os.path.join(new_run_dir(spark, "test-rewrite"), "t")
    start = datetime(2026, 3, 1, tzinfo=timezone.utc)
    rows = lambda days: spark.createDataFrame([(start + timedelta(days=d), d) for d in days], "time timestamp, v int")
    values = lambda: sorted(r["v"] for r in chunked.read_table(spark, path).collect())
    for batch, days in enumerate((range(0, 6), range(6, 10))):
        chunked.write_chunked(rows(days), path, batch)
    for job in (lambda: chunked.compact(spark, path), lambda: chunked.drop_expired_chunks(spark, path, start + timedelta(days=6))):
        with monkeypatch.context() as patched:
            patched.setattr(chunked.Snapshots, step, _stopped)
            with pytest.raises(RuntimeError):
                job()
        assert values() == list(range(10))
    chunked.write_chunked(rows([2, 10]), path, 2)  # a new batch, partly older than the limit
    assert values() == sorted([*range(11), 2])
    chunked.drop_expired_chunks(spark, path, start + timedelta(days=6))
    assert values() == list(range(6, 11))
    chunked.write_chunked(rows([2, 10]), path, 2)  # the batch again: nothing comes back
    chunked.drop_expired_chunks(spark, path, start + timedelta(days=7))
    assert values() == list(range(7, 11))


def test_small_files_are_merged_once(spark):
    path = os.path.join(new_run_dir(spark, "test-compact"), "t")
    start = datetime(2026, 3, 5, tzinfo=timezone.utc)  # a chunk begins here
    for batch in range(4):
        rows = [(start + timedelta(days=d), batch * 100 + d) for d in range(7 if batch == 3 else 9)]
        chunked.write_chunked(spark.createDataFrame(rows, "time timestamp, v int").coalesce(1 if batch else 3), path, batch)
    table = chunked.read_table(spark, path)
    before = sorted(r["v"] for r in table.collect())
    counts = lambda: {r["chunk"].day: r["files"] for r in chunked.file_counts(spark, path).collect()}
    assert counts()[5] > 4 and chunked.compact(spark, path) == 2
    assert counts() == {5: 1, 12: 1}
    files = sorted(chunked.read_table(spark, path).inputFiles())
    assert chunked.compact(spark, path) == 0 and sorted(chunked.read_table(spark, path).inputFiles()) == files
    assert sorted(r["v"] for r in chunked.read_table(spark, path).collect()) == before
    assert sorted(r["v"] for r in table.collect()) == before  # an older reader still has its files
    assert len(chunked.delete_unused(spark, path)) == 7
    assert sorted(r["v"] for r in chunked.read_table(spark, path).collect()) == before


def _parse_line(line):
    """Split a protocol line honouring backslash escapes; return (series parts, fields, time)."""
    parts, cur, i = [], "", 0
    sections = []
    while i < len(line):
        c = line[i]
        if c == "\\" and i + 1 < len(line) and line[i + 1] in ", =":
            cur += line[i + 1]
            i += 2
            continue
        if c == " ":
            parts.append(cur)
            sections.append(parts)
            parts, cur = [], ""
        elif c == ",":
            parts.append(cur)
            cur = ""
        else:
            cur += c
        i += 1
    parts.append(cur)
    sections.append(parts)
    return sections


def test_line_protocol_round_trip(spark, envelope):
    df = envelope([b'{"t":5,"host":"a b","k,x":"v=1","empty":"","v":0.1,"big":12345678901234567890,"ok":false}'],
                  stream="plant x,y/metrics")
    pts, _ = points.split_writable(points.classify_points(df))
    line = encode_lines(pts).collect()[0]
    assert line["series"] == "plant\\ x\\,y/metrics,host=a\\ b,k\\,x=v\\=1"
    series, fields, ts = _parse_line(line["line"])
    assert series == ["plant x,y/metrics", "host=a b", "k,x=v=1"]
    values = dict(f.split("=", 1) for f in fields)
    assert float(values["v"]) == 0.1 and float(values["big"]) == float(12345678901234567890)
    assert values["ok"] == "false" and ts == ["5"] and line["time_ms"] == 5


def test_retention_and_hourly(spark, envelope):
    now = datetime(2026, 3, 15, tzinfo=timezone.utc)
    ms = lambda d: int(d.timestamp() * 1000)
    df = envelope([f'{{"t":{ms(now - timedelta(days=3))},"v":1}}'.encode(),
                   f'{{"t":{ms(now - timedelta(hours=1))},"v":2}}'.encode(),
                   f'{{"t":{ms(now + timedelta(hours=1))},"v":3}}'.encode()])
    kept = store.apply_retention(points.json_to_points(df), now).collect()
    assert sorted(r["fields"]["v"] for r in kept) == [2.0, 3.0]


def test_repeated_positions_count_once_and_field_rows_carry_no_tags(spark):
    from datetime import datetime

    point = ("s", 0, 5, datetime(2026, 3, 1), "m", datetime(2026, 3, 1), {"host": "h", "msg": "long text"}, {"a": 1.0, "b": 2.0}, {})
    later = (*point[:2], 6, *point[3:7], {"a": 3.0}, {"up": True})
    pts = spark.createDataFrame([point, point, later], "stream string, partition int, offset long, ingest_ts timestamp, measurement string, time timestamp, tags map<string,string>, fields map<string,double>, flags map<string,boolean>")
    row, = store.merge_points(pts).collect()
    assert (row["writes"], row["fields"], row["flags"], row["tags"]) == (2, {"a": 3.0, "b": 2.0}, {"up": True}, point[6])
    assert {r["_kind"] for r in store._entries(pts).where("_tags IS NOT NULL").collect()} == {"w"}
