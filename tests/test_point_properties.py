import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from telemetra.operators import points
from tests.point_model import classify

KEYS = st.sampled_from(["timestamp", "t", "Timestamp", "TIMESTAMP", "time", "host", "v", "k.e@y", "x y", "é"])
SCALARS = st.one_of(
    st.none(), st.booleans(),
    st.integers(min_value=-(2 ** 70), max_value=2 ** 70),
    st.integers(min_value=-10 ** 14, max_value=10 ** 14),
    st.floats(allow_nan=False, allow_infinity=False, width=64),
    st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=8),
)
VALUES = st.one_of(SCALARS, st.lists(SCALARS, max_size=2), st.dictionaries(st.text(max_size=3), SCALARS, max_size=2))
PAIRS = st.lists(st.tuples(KEYS, VALUES), max_size=6)
TAILS = st.sampled_from(["", " junk", "}", "\n", "{\"a\":1}"])
LEADS = st.sampled_from(["", " ", "\n\t "])


def render(pairs, lead, tail):
    body = ",".join(json.dumps(k) + ":" + json.dumps(v) for k, v in pairs)
    return (lead + "{" + body + "}" + tail).encode("utf-8")


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(PAIRS, LEADS, TAILS), min_size=40, max_size=40))
def test_random_objects_follow_the_point_rules(spark, envelope, cases):
    payloads = [render(p, lead, tail) for p, lead, tail in cases]
    df = envelope(payloads)
    got = {r["offset"]: r for r in points.classify_points(df).select(
        "offset", "reason", F.unix_millis("time").alias("ms"), "tags", "fields", "flags").collect()}
    ingest_ms = df.select(F.unix_millis("ingest_ts")).first()[0]
    for i, payload in enumerate(payloads):
        reason, point = classify(payload, ingest_ms)
        g = got[i]
        assert g["reason"] == reason, (payload, g["reason"], reason)
        if point is None:
            continue
        ms, tags, fields, flags = point
        assert g["ms"] == ms, payload
        assert dict(g["tags"]) == tags and dict(g["flags"]) == flags, payload
        assert set(g["fields"]) == set(fields), payload
        for k, v in fields.items():
            assert g["fields"][k] == v or math.isclose(g["fields"][k], v, rel_tol=1e-15), (payload, k)
