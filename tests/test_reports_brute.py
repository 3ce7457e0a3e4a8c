"""Aggregate reports recomputed in plain Python from their (separately verified) input rows."""

import math
import os
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from telemetra.plans import documents as doc_plans
from telemetra.plans import points as point_plans
from telemetra.plans.common import log
from tests.point_model import parse_object


def _utc(ts):
    return ts if ts is None or ts.tzinfo else ts.replace(tzinfo=timezone.utc)


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_kind_summary_and_conflicts(spark, odd):
    pts = point_plans.json_to_points(spark, odd).collect()
    groups = defaultdict(lambda: [0, 0, set()])
    roles = defaultdict(lambda: [0, 0, 0])
    for p in pts:
        g = groups[(p["measurement"], p["tags"].get("kind"))]
        g[0] += 1
        g[1] += len(p["fields"]) + len(p["flags"])
        if "host" in p["tags"]:
            g[2].add(p["tags"]["host"])
        for i, part in enumerate(("tags", "fields", "flags")):
            for k in p[part]:
                roles[(p["measurement"], k)][i] += 1
    exp = {k: (v[0], v[1], len(v[2])) for k, v in groups.items()}
    got = {(r["measurement"], r["kind"]): (r["points"], r["fields"], r["hosts"])
           for r in point_plans.kind_summary(spark, odd).collect()}
    assert got == exp
    exp_c = {k: tuple(v) for k, v in roles.items() if sum(1 for x in v if x) >= 2}
    got_c = {(r["measurement"], r["key"]): (r["tag_points"], r["field_points"], r["flag_points"])
             for r in point_plans.tag_field_conflicts(spark, odd).collect()}
    assert got_c == exp_c


def test_key_type_census(spark, odd):
    counts = defaultdict(int)
    for r in log(spark, odd, "metric_log").collect():
        obj = parse_object(r["payload"])
        if obj is None:
            continue
        for k, v in obj.items():
            t = ("null" if v is None else "boolean" if isinstance(v, bool) else "number" if isinstance(v, (int, float))
                 else "string" if isinstance(v, str) else "array" if isinstance(v, list) else "object")
            counts[(r["stream"], k, t)] += 1
    got = {(r["stream"], r["key"], r["json_type"]): r["events"] for r in point_plans.key_type_census(spark, odd).collect()}
    assert got == dict(counts)


def test_lateness_reports(spark, odd):
    timed = point_plans.event_time(spark, odd).join(
        log(spark, odd, "metric_log").select("stream", "partition", "offset", "ingest_ts"),
        ["stream", "partition", "offset"]).join(
        point_plans.json_to_points(spark, odd).select("stream", "partition", "offset", "tags"),
        ["stream", "partition", "offset"], "left").collect()
    bands = defaultdict(lambda: [0] * 6 + [None])
    late = {}
    for r in timed:
        if r["source"] == "ingest":
            continue
        d = (_utc(r["ingest_ts"]) - _utc(r["time"])).total_seconds()
        b = bands[(r["stream"], r["partition"])]
        idx = 0 if d < 0 else 1 if d < 1 else 2 if d < 60 else 3 if d < 3600 else 4 if d < 86400 else 5
        b[idx] += 1
        b[6] = d if b[6] is None else max(b[6], d)
        if d > 3600:
            late[(r["stream"], r["partition"], r["offset"])] = ((r["tags"] or {}).get("host"), round(d, 6))
    got = {(r["stream"], r["partition"]): [r["ahead"], r["under_1s"], r["under_1m"], r["under_1h"], r["under_1d"],
                                           r["days"], r["max_delay_s"]]
           for r in point_plans.ingest_delay_profile(spark, odd).collect()}
    assert set(got) == set(bands)
    for k, v in bands.items():
        assert got[k][:6] == v[:6] and _close(got[k][6], v[6])
    got_late = {(r["stream"], r["partition"], r["offset"]): (r["host"], round(r["delay_s"], 6))
                for r in point_plans.late_event_report(spark, odd).collect()}
    assert got_late == late


def test_stale_hosts_and_last_values(spark, odd):
    as_of = datetime(2026, 3, 15, tzinfo=timezone.utc)
    pts = point_plans.writable_points_with_order(spark, odd, point_plans.POINTS_STREAM).collect()
    last = {}
    for p in pts:
        h = p["tags"].get("host")
        t = _utc(p["time"])
        if h is not None and t <= as_of:
            key = (p["measurement"], h)
            last[key] = max(last.get(key, t), t)
    exp = {k: round((as_of - t).total_seconds() / 3600, 9) for k, t in last.items() if t < as_of - timedelta(hours=6)}
    got = {(r["measurement"], r["host"]): round(r["silent_hours"], 9) for r in point_plans.stale_hosts(spark, odd).collect()}
    assert got == exp

    merged = point_plans.merge_points(spark, odd).collect()
    latest, hourly = {}, {}
    for m in merged:
        series = (m["measurement"], tuple(sorted(m["tags"].items())))
        t = _utc(m["time"])
        hour = t.replace(minute=0, second=0, microsecond=0)
        for f, v in m["fields"].items():
            k = (*series, f)
            if k not in latest or t > latest[k][0]:
                latest[k] = (t, v)
            hk = (m["measurement"], m["tags"].get("host"), m["tags"].get("kind"), f, hour)
            h = hourly.setdefault(hk, [0, None, None, 0.0, None])
            h[0] += 1
            h[1] = v if h[1] is None else min(h[1], v)
            h[2] = v if h[2] is None else max(h[2], v)
            h[3] += v
            h[4] = (t, v) if h[4] is None or (t, v) > h[4] else h[4]
    got_last = {(r["measurement"], tuple(sorted(r["tags"].items())), r["field"]): (_utc(r["time"]), r["value"])
                for r in point_plans.series_last_value(spark, odd).collect()}
    assert got_last == latest
    got_h = {(r["measurement"], r["host"], r["kind"], r["field"], _utc(r["hour"])): r
             for r in point_plans.hourly_rollup(spark, odd).collect()}
    assert set(got_h) == set(hourly)
    for k, (n, lo, hi, total, last_tv) in hourly.items():
        g = got_h[k]
        assert (g["samples"], g["min_value"], g["max_value"]) == (n, lo, hi)
        assert _close(g["mean_value"], total / n) and g["last_value"] == last_tv[1]


def test_document_daily_stats(spark, odd):
    docs = doc_plans.index_projection(spark, odd).collect()
    stats = defaultdict(lambda: [0, []])
    for d in docs:
        day = _utc(d["t"]).date() if d["t"] is not None else None
        s = stats[(d["id"], day)]
        s[0] += 1
        if d["v"] is not None:
            s[1].append(float(d["v"]))
    got = {(r["id"], r["day"]): r for r in doc_plans.document_daily_stats(spark, odd).collect()}
    assert set(got) == set(stats)
    for k, (n, vs) in stats.items():
        g = got[k]
        assert g["docs"] == n and g["with_v"] == len(vs)
        assert _close(g["mean_v"], sum(vs) / len(vs) if vs else None)
        assert g["min_v"] == (min(vs) if vs else None) and g["max_v"] == (max(vs) if vs else None)


def test_component_health_latest(spark, odd):
    from telemetra.operators import reports
    from telemetra.operators.components import HEALTH_METRICS
    from telemetra.plans import reports as report_plans
    from telemetra.plans.common import table

    flat = reports.flatten_reports(log(spark, odd, "report_log"), table(spark, odd, "racks")).collect()
    best = {}
    for r in flat:
        if r["MetricId"] in HEALTH_METRICS and r["NonNumericValue"] is not None and r["Timestamp"] is not None:
            k = (r["RemoteAddr"], r["ContextID"], r["MetricId"])
            order = (r["Timestamp"], _utc(r["ingest_ts"]), r["partition"], r["offset"], r["pos"])
            if k not in best or order > best[k][0]:
                best[k] = (order, (r["NonNumericValue"], r["Timestamp"], r["RackLabel"]))
    got = {(r["remote_addr"], r["context_id"], r["metric_id"]):
           (r["status"], int(_utc(r["time"]).timestamp() * 1000 + 0.5), r["rack_label"])
           for r in report_plans.component_health_latest(spark, odd).collect()}
    assert got == {k: v[1] for k, v in best.items()}


def test_series_cardinality_and_gapfill(spark, odd):
    pts = point_plans.writable_points_with_order(spark, odd, point_plans.POINTS_STREAM).collect()
    card = defaultdict(lambda: [set(), 0, set()])
    for p in pts:
        c = card[(p["measurement"], _utc(p["time"]).date())]
        c[0].add(tuple(sorted(p["tags"].items())))
        c[1] += 1
        if "host" in p["tags"]:
            c[2].add(p["tags"]["host"])
    got = {(r["measurement"], r["day"]): (r["series"], r["points"], r["hosts"])
           for r in point_plans.series_cardinality(spark, odd).collect()}
    assert got == {k: (len(v[0]), v[1], len(v[2])) for k, v in card.items()}

    start, end_hour = datetime(2026, 3, 1, tzinfo=timezone.utc), datetime(2026, 3, 14, 23, tzinfo=timezone.utc)
    per_hour = {}
    for m in point_plans.merge_points(spark, odd).collect():
        t = _utc(m["time"])
        host, kind = m["tags"].get("host"), m["tags"].get("kind")
        if host is None or kind is None or not (start <= t < end_hour + timedelta(hours=1)):
            continue
        hour = t.replace(minute=0, second=0, microsecond=0)
        for f, v in m["fields"].items():
            k = (m["measurement"], host, kind, f)
            cur = per_hour.setdefault(k, {}).get(hour)
            if cur is None or (t, v) > cur:
                per_hour[k][hour] = (t, v)
    exp = {}
    for k, hours in per_hour.items():
        h, value = min(hours), None
        while h <= end_hour:
            filled = h not in hours
            value = value if filled else hours[h][1]
            exp[(*k, h)] = (value, filled)
            h += timedelta(hours=1)
    got_g = {(r["measurement"], r["host"], r["kind"], r["field"], _utc(r["hour"])): (r["value"], r["filled"])
             for r in point_plans.gapfill_hourly(spark, odd).collect()}
    assert got_g == exp


def test_points_to_documents_round_trip(spark, odd):
    import json

    pts = {(p["stream"], p["partition"], p["offset"]): p for p in point_plans.json_to_points(spark, odd).collect()}
    docs = point_plans.points_to_documents(spark, odd).collect()
    assert len(docs) == len(pts)
    for d in docs:
        p = pts[(d["stream"], d["partition"], d["offset"])]
        doc = json.loads(d["doc"])
        assert doc["measurement"] == p["measurement"] and doc["tags"] == p["tags"]
        assert doc["time"] == int(round(_utc(p["time"]).timestamp() * 1000))
        assert {k: float(v) for k, v in doc["fields"].items()} == p["fields"] and doc["flags"] == p["flags"]


def test_replace_and_append_loads(spark, odd):
    from telemetra.plans import stores

    split = datetime(2026, 3, 8, tzinfo=timezone.utc)
    docs = log(spark, odd, "doc_log").select("stream", "partition", "offset", "ingest_ts").join(
        doc_plans.index_projection(spark, odd), ["stream", "partition", "offset"]).collect()
    second = {(d["stream"], d["partition"], d["offset"]) for d in docs if _utc(d["ingest_ts"]) >= split}
    out = defaultdict(set)
    for r in stores.replace_index(spark, odd).collect():
        out[r["mode"]].add((r["stream"], r["partition"], r["offset"]))
    assert out["append"] == {(d["stream"], d["partition"], d["offset"]) for d in docs}
    assert out["replace"] == second


def test_report_job_table_reads_back_as_the_projection(spark, data_dir):
    from telemetra.plans import reports as report_plans
    from telemetra.plans import stores

    folder = os.path.join(data_dir, "sf0.001")
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    expected = {}
    for r in report_plans.readings_to_rows(spark, folder).collect():
        t = _utc(r["time"])
        chunk = epoch + timedelta(days=((t - epoch).days // 7) * 7)
        expected[(r["stream"], r["partition"], r["offset"], r["pos"])] = (t, r["value"], r["metric_id"], r["id"], chunk)
    got = {(r["stream"], r["partition"], r["offset"], r["pos"]):
           (_utc(r["time"]), r["value"], r["metric_id"], r["id"], _utc(r["chunk"]))
           for r in stores.report_readings_ingest(spark, folder).collect()}
    assert got == expected


def test_report_rejects_cover_what_the_projection_drops(spark, odd):
    from telemetra.plans import reports as report_plans

    flat = report_plans.flatten_reports(spark, odd).count()
    rows = report_plans.readings_to_rows(spark, odd).count()
    rejects = report_plans.report_rejects(spark, odd)
    assert rejects.where("reason = 'bad_time'").count() == flat - rows
    n_reports = log(spark, odd, "report_log").count()
    accepted = sum(1 for r in log(spark, odd, "report_log").collect() if parse_object(r["payload"]) is not None)
    assert rejects.where("pos IS NULL").count() == n_reports - accepted


def test_points_job_over_all_streams_equals_writable_points(spark, data_dir):
    from telemetra.plans import stores

    folder = os.path.join(data_dir, "sf0.001")
    key = lambda df: sorted(tuple(r) for r in df.select("stream", "partition", "offset", "measurement").collect())
    assert key(stores.points_ingest_all_streams(spark, folder)) == key(
        point_plans.writable_points_with_order(spark, folder))
