"""Document typing and report flattening checked row by row against short Python statements of
their rules, over the odd logs."""

import math
import os
import re
from datetime import datetime, timezone

from telemetra.operators import documents, reports
from telemetra.sources.tables import read_log, read_table
from tests.point_model import parse_object

ISO_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")
ISO_DT = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$")
MIN_MS, MAX_MS = -62135596800000, 253402300799999


def _iso(s):
    if ISO_DATE.match(s):
        return datetime.fromisoformat(s).replace(tzinfo=timezone.utc)
    if not ISO_DT.match(s):
        return None
    text = s.replace("Z", "+00:00")
    m = re.match(r"^(.*\.)(\d+)(.*)$", text)
    if m:
        text = m.group(1) + m.group(2)[:6].ljust(6, "0") + m.group(3)
    try:
        dt = datetime.fromisoformat(text)
    except ValueError:
        return None
    return dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def _epoch(ts):
    """Seconds since the epoch of a timestamp read back from Spark (session time zone UTC)."""
    return (ts if ts.tzinfo else ts.replace(tzinfo=timezone.utc)).timestamp()


def doc_model(payload):
    obj = parse_object(payload)
    if obj is None:
        return None
    out = {}
    i = obj.get("id")
    if isinstance(i, (dict, list)):
        return None
    out["id"] = None if i is None else (i if isinstance(i, str) else ("true" if i is True else "false" if i is False else str(i)))
    t = obj.get("t")
    if t is None:
        out["t"] = None
    elif isinstance(t, bool) or isinstance(t, (dict, list)):
        return None
    elif isinstance(t, (int, float)):
        ms = int(t) if isinstance(t, int) else math.trunc(t)
        if not MIN_MS <= ms <= MAX_MS:
            return None
        out["t"] = ms / 1000.0
    else:
        if t.isdigit() and t.isascii():
            out["t"] = int(t) / 1000.0
        else:
            dt = _iso(t)
            if dt is None:
                return None
            out["t"] = dt.timestamp()
    v = obj.get("v")
    if v is None:
        out["v"] = None
    elif isinstance(v, bool) or isinstance(v, (dict, list)):
        return None
    elif isinstance(v, (int, float)):
        out["v"] = float(v)
    elif re.match(r"^-?\d+(\.\d+)?([eE][+-]?\d+)?$", v):
        out["v"] = float(v)
    else:
        return None
    return out


def test_index_projection_matches_model(spark, data_dir):
    log = read_log(spark, os.path.join(data_dir, "odd"), "doc_log")
    got = {(r["stream"], r["partition"], r["offset"]): r for r in documents.index_projection(log).collect()}
    n = 0
    for r in log.collect():
        key = (r["stream"], r["partition"], r["offset"])
        exp = doc_model(r["payload"])
        if exp is None:
            assert key not in got, key
            continue
        g = got[key]
        n += 1
        assert g["source"] == bytes(r["payload"]).decode("utf-8", "replace")
        assert g["id"] == exp["id"], (key, g["id"], exp["id"])
        assert (g["t"] is None) == (exp["t"] is None), key
        if exp["t"] is not None:
            assert abs(_epoch(g["t"]) - exp["t"]) < 1e-3, key
        if exp["v"] is None:
            assert g["v"] is None
        else:
            assert math.isclose(g["v"], exp["v"], rel_tol=1e-6), key
    assert n == len(got)


PLAIN = re.compile(r"^-?[0-9]+(\.[0-9]+)?$")
ZONED = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})$")


def reading_model(e):
    e = e if isinstance(e, dict) else {}
    text = lambda x: x if isinstance(x, str) else None
    value = text(e.get("MetricValue"))
    ts = text(e.get("Timestamp"))
    ms = None
    if ts is not None and ZONED.match(ts):
        dt = _iso(ts)
        if dt is not None:
            ms = math.floor(dt.timestamp() * 1000 + 1e-6) if dt.timestamp() >= 0 else None
    oem = e.get("Oem") if isinstance(e.get("Oem"), dict) else None
    vendor = None
    if oem:
        first = oem[sorted(oem)[0]]
        vendor = first if isinstance(first, dict) else None
    return {
        "MetricId": text(e.get("MetricId")),
        "MetricValue": float(value) if value is not None and PLAIN.match(value) else None,
        "NonNumericValue": value if value is not None and not PLAIN.match(value) else None,
        "Timestamp": ms,
        "ContextID": text(vendor.get("ContextId")) if vendor else None,
        "Label": text(vendor.get("DisplayName")) if vendor else None,
    }


def test_flatten_reports_matches_model(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    log = read_log(spark, folder, "report_log")
    racks = {}
    for r in read_table(spark, folder, "racks").collect():
        key = r["remote_addr"].strip()
        if key not in racks or r["updated_at"] > racks[key][1]:
            racks[key] = (r["rack_label"].strip() if r["rack_label"] is not None else None, r["updated_at"])
    got = {(r["stream"], r["partition"], r["offset"], r["pos"]): r
           for r in reports.flatten_reports(log, read_table(spark, folder, "racks")).collect()}
    expected = 0
    for r in log.collect():
        obj = parse_object(r["payload"])
        if obj is None or not isinstance(obj.get("MetricValues"), list):
            continue
        addr = obj.get("remote_addr") if isinstance(obj.get("remote_addr"), str) else None
        for pos, e in enumerate(obj["MetricValues"]):
            expected += 1
            g = got[(r["stream"], r["partition"], r["offset"], pos)]
            exp = reading_model(e)
            for k, v in exp.items():
                assert g[k] == v, (k, r["offset"], pos, g[k], v)
            assert g["RemoteAddr"] == addr
            assert g["RackLabel"] == (racks.get(addr, (None,))[0] if addr is not None else None)
    assert expected == len(got)
