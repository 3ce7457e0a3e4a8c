import math
import os

from pyspark.sql import functions as F

from telemetra.plans import points as point_plans


def test_approximate_reports_within_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    w = point_plans.writable_points_with_order(spark, folder, point_plans.POINTS_STREAM).cache()
    exact = {(r[0], r[1]): r[2] for r in w.where(F.col("tags")["host"].isNotNull())
             .groupBy("measurement", F.col("tags")["host"]).count().collect()}
    total = {}
    for (m, _), c in exact.items():
        total[m] = total.get(m, 0) + c
    heavy = {(r["measurement"], r["host"]): r["approx_points"]
             for r in point_plans.heavy_hosts_approx(spark, folder).collect()}
    assert {k for k, c in exact.items() if c >= 0.02 * total[k[0]]} <= set(heavy)
    assert not {k for k, c in exact.items() if c < 0.01 * total[k[0]]} & set(heavy)
    assert all(abs(v - exact[k]) <= 0.005 * total[k[0]] for k, v in heavy.items())

    ex = {(r[0], r[1]): r for r in point_plans.series_cardinality(spark, folder).collect()}
    ap = {(r[0], r[1]): r for r in point_plans.series_cardinality_approx(spark, folder).collect()}
    assert set(ex) == set(ap)
    for k, r in ex.items():
        assert abs(ap[k]["approx_series"] - r["series"]) <= 0.05 * r["series"]
        assert abs(ap[k]["approx_hosts"] - r["hosts"]) <= 0.05 * max(r["hosts"], 1)
        assert ap[k]["points"] == r["points"]

    values = {}
    for r in w.select("measurement", F.col("tags")["kind"], F.explode("fields")).collect():
        values.setdefault((r[0], r[1], r[2]), []).append(r[3])
    for r in point_plans.field_quantiles_approx(spark, folder).collect():
        v = sorted(values[(r["measurement"], r["kind"], r["field"])])
        n = len(v)
        assert n == r["n"]
        for q, got in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n
    w.unpersist()


def test_busiest_hosts_brute_force(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    pts = point_plans.writable_points_with_order(spark, folder, point_plans.POINTS_STREAM).select(
        "measurement", "tags").collect()
    counts, totals = {}, {}
    for r in pts:
        totals[r[0]] = totals.get(r[0], 0) + 1
        h = r[1].get("host")
        if h is not None:
            counts.setdefault(r[0], {}).setdefault(h, 0)
            counts[r[0]][h] += 1
    exp = set()
    for m, hosts in counts.items():
        ranked = sorted(hosts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
        for i, (h, c) in enumerate(ranked, 1):
            exp.add((m, i, h, c, round(c / totals[m], 12)))
    got = {(r[0], r[1], r[2], r[3], round(r[4], 12)) for r in point_plans.busiest_hosts(spark, folder).collect()}
    assert got == exp


def test_state_changes_brute_force(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    from telemetra.operators import reports
    from telemetra.operators.components import STATE_METRICS
    from telemetra.plans import reports as report_plans
    from telemetra.plans.common import log, table

    readings = reports.flatten_reports(log(spark, folder, "report_log"), table(spark, folder, "racks")).collect()
    per = {}
    for r in readings:
        if r["MetricId"] in STATE_METRICS and r["NonNumericValue"] is not None and r["Timestamp"] is not None:
            per.setdefault((r["RemoteAddr"], r["ContextID"], r["MetricId"]), []).append(r)
    exp = set()
    for items in per.values():
        items.sort(key=lambda r: (r["Timestamp"], r["ingest_ts"], r["partition"], r["offset"], r["pos"]))
        for prev, cur in zip(items, items[1:]):
            if prev["NonNumericValue"] != cur["NonNumericValue"]:
                exp.add((cur["stream"], cur["partition"], cur["offset"], cur["pos"], prev["NonNumericValue"],
                         cur["NonNumericValue"]))
    got = {(r["stream"], r["partition"], r["offset"], r["pos"], r["previous"], r["status"])
           for r in report_plans.component_state_changes(spark, folder).collect()}
    assert got == exp and got


def test_sequence_gaps_brute_force(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    from telemetra.operators import reports
    from telemetra.plans import reports as report_plans
    from telemetra.plans.common import log

    seqs = {}
    for r in reports.parse_reports(log(spark, folder, "report_log")).collect():
        if r["RemoteAddr"] is not None and r["Id"] is not None and r["ReportSequence"] is not None:
            seqs.setdefault((r["RemoteAddr"], r["Id"]), set()).add(r["ReportSequence"])
    exp = set()
    for (addr, rid), s in seqs.items():
        ordered = sorted(s)
        for a, b in zip(ordered, ordered[1:]):
            if b - a > 1:
                exp.add((addr, rid, a, b, b - a - 1))
    got = {tuple(r) for r in report_plans.report_sequence_gaps(spark, folder).collect()}
    assert got == exp and got
