import os

from pyspark.sql import functions as F

from telemetra.functions.text import decode_utf8

# Ill-formed UTF-8 made up for the test: truncated, overlong, surrogate and out-of-range sequences.
CASES = [b"\xff", b"\xfe\xff", b"\xe2\x82", b"a\xe2\x82b", b"\xf0\x80\x80", b"\xf0\x9f\x98", b"\xc0\xaf",
         b"\xed\xa0\x80", b"\xf4\x90\x80\x80", b"\xe0\x80\xaf", b"\x80\x80", b"\xc3", b"\xc3(",
         b"\xf0\x9f\x98\x80", b"\x00a\n", b"\xe1\x80\xe2\xf0\x91\x92\xf1\xbf\x41", b"", None]


def test_replacement_per_maximal_subpart(spark):
    df = spark.createDataFrame(list(enumerate(CASES)), "i int, b binary")
    got = {r["i"]: r["t"] for r in df.select("i", decode_utf8(F.col("b")).alias("t")).collect()}
    for i, c in enumerate(CASES):
        assert got[i] == (None if c is None else c.decode("utf-8", "replace")), c


def test_decoding_matches_python_on_odd_log(spark, data_dir):
    df = spark.read.parquet(os.path.join(data_dir, "odd", "metric_log.parquet"))
    for r in df.select("payload", decode_utf8(F.col("payload")).alias("t")).collect():
        assert r["t"] == (None if r["payload"] is None else bytes(r["payload"]).decode("utf-8", "replace"))
