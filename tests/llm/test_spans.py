"""Certain secrets and personal data against a plain search, and spans of very long texts."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from telemetra.llm import credentials, personal, spans

SECRETS = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+",
}
PERSONAL = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + at % 2) for at, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def valid(kind, match):
    value, digits = match[0], re.sub("[^0-9]", "", match[0])
    return {
        "assign": lambda: len(match[2]) >= 6, "access": lambda: len(value) >= 20, "hex": lambda: len(value) >= 24, "email": lambda: True,
        "ip": lambda: all(int(part) <= 255 for part in value.split(".")), "card": lambda: 13 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 9 <= len(digits) <= 15,
    }[kind]()


def found_by_search(text, patterns):
    return [(kind, m.start(), m.end()) for kind, pattern in patterns.items() for m in re.finditer(pattern, text or "") if valid(kind, m)]


@pytest.fixture(scope="module")
def rows():
    # Made-up fragments of secrets and personal data in random order.
    pick = random.Random(9)
    parts = ["password", "API_key", "token", "='", ": ", "=", "abc12", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "é", "🙂", " ", "\n", "a.b", "@", "mail", ".de", "10.0.0.1", "256", ".", "4111 1111 1111 1111", "-", "5500", "+", "49 (0)", "30 1234", "(", ")", "7"]
    return [(i, "".join(pick.choice(parts) for _ in range(pick.randint(0, 40)))) for i in range(1500)] + [(1500, None), (1501, "")]


def test_certain_secrets_equal_a_plain_search(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    done = {r.doc_id: [(s.kind, s.start, s.end) for s in r.base] for r in credentials.scan(frame).collect()}
    order = list(SECRETS)
    assert done == {i: sorted(found_by_search(text, SECRETS), key=lambda s: (s[1], order.index(s[0]))) for i, text in rows}


def test_certain_personal_data_equals_a_plain_search(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    done = {r.doc_id: [(s.kind, s.start, s.end) for s in r.base] for r in personal.scan(frame).collect()}
    assert done == {i: found_by_search(text, PERSONAL) for i, text in rows}


def test_time_grows_with_the_number_of_matches(spark):
    def seconds(count):
        frame = spark.createDataFrame([(1, "ab 10.0.0.1 é " * count)], "doc_id long, text string")
        found = spans.find(F.col("text"), "ip", personal.IP)
        start = time.monotonic()
        row = frame.select(F.size(found).alias("n"), spans.replace(F.col("text"), found, "X").alias("text")).first()
        assert row.n == count and row.text == "ab X é " * count
        return time.monotonic() - start

    seconds(10)
    assert seconds(64_000) < 4 * seconds(16_000) + 5


def test_spans_apart_from_others(spark):
    pick = random.Random(4)
    draw = lambda count: [("k", at, at + pick.randint(1, 6), "") for at in sorted(pick.sample(range(120), count))]
    rows = [(i, draw(pick.randint(0, 9)), draw(pick.randint(0, 9))) for i in range(300)]
    frame = spark.createDataFrame(rows, f"id long, found {spans.SPAN}, others {spans.SPAN}")
    for row in frame.withColumn("left", spans.apart(F.col("found"), F.col("others"))).collect():
        assert row.left == [a for a in row.found if not any(a.start < b.end and b.start < a.end for b in row.others)]
