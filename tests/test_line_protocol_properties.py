from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from telemetra.sinks.line_protocol import encode_lines

# Backslashes are written as they are (the protocol does not escape them), so text ending in one
# cannot round-trip; the generated text leaves them out and a fixed case checks them below.
TEXT = st.text(alphabet=st.sampled_from(list("ab ,=é1_-.")), min_size=1, max_size=6)


def _split_escaped(s, sep):
    """Split on ``sep`` where it is not escaped by a backslash; unescape ', ', ' ' and '='."""
    parts, cur, i = [], "", 0
    while i < len(s):
        if s[i] == "\\" and i + 1 < len(s) and s[i + 1] in ", =":
            cur += "\\" + s[i + 1]
            i += 2
            continue
        if s[i] == sep:
            parts.append(cur)
            cur = ""
        else:
            cur += s[i]
        i += 1
    parts.append(cur)
    return parts


def _unescape(s):
    out, i = "", 0
    while i < len(s):
        if s[i] == "\\" and i + 1 < len(s) and s[i + 1] in ", =":
            out += s[i + 1]
            i += 2
        else:
            out += s[i]
            i += 1
    return out


def parse_line(line):
    series, fields, ts = _split_escaped(line, " ")
    head, *tags = _split_escaped(series, ",")
    tag_map = dict((_unescape(k), _unescape(v)) for k, v in (_split_escaped(t, "=") for t in tags))
    field_map = {}
    for f in _split_escaped(fields, ","):
        k, v = _split_escaped(f, "=")
        field_map[_unescape(k)] = v
    return _unescape(head), tag_map, field_map, int(ts)


SCHEMA = T.StructType([
    T.StructField("stream", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("measurement", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
    T.StructField("fields", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("flags", T.MapType(T.StringType(), T.BooleanType())),
])

POINT = st.tuples(TEXT, st.dictionaries(TEXT, st.text(alphabet=st.sampled_from(list("ab ,=é")), max_size=5), max_size=3),
                  st.dictionaries(TEXT, st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=3),
                  st.dictionaries(TEXT, st.booleans(), max_size=2))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(POINT, min_size=20, max_size=20))
def test_protocol_lines_round_trip(spark, points):
    from datetime import datetime, timezone

    rows = []
    for i, (m, tags, fields, flags) in enumerate(points):
        flags = {k: v for k, v in flags.items() if k not in fields}
        rows.append(("s", 0, i, m, datetime(2026, 3, 1, tzinfo=timezone.utc), tags, fields, flags))
    lines = {r["offset"]: r for r in encode_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, (_, _, _, m, _, tags, fields, flags) in enumerate(rows):
        measurement, tag_map, field_map, ts = parse_line(lines[i]["line"])
        assert measurement == m
        assert tag_map == {k: v for k, v in tags.items() if v != ""}
        assert set(field_map) == set(fields) | set(flags)
        for k, v in fields.items():
            assert float(field_map[k]) == v
        for k, v in flags.items():
            assert field_map[k] == ("true" if v else "false")
        assert ts == lines[i]["time_ms"]
        keys = [k for k in _split_escaped(lines[i]["series"], ",")[1:]]
        assert keys == sorted(keys, key=lambda t: _unescape(_split_escaped(t, "=")[0]).encode("utf-8"))


def test_backslashes_are_left_alone(spark):
    from datetime import datetime, timezone

    row = ("s", 0, 0, "m\\x", datetime(2026, 3, 1, tzinfo=timezone.utc), {"k\\": "a\\b c"}, {"v": 1.0}, {})
    line = encode_lines(spark.createDataFrame([row], SCHEMA)).first()["line"]
    assert line == "m\\x,k\\=a\\b\\ c v=1.0 1772323200000"
