"""Secret scan: certain patterns, and credentials recognised by parts that stand near each other.

A bare 40-character key or an account name proves nothing alone.  Such a weak part is reported only when a
complementary part lies within reach in the same document: a key next to an identifier or endpoint, an
identifier next to a key.  Parts are linked by an interval join on cells as wide as the reach.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm import spans
from telemetra.session import materialize

KINDS = ["assign", "access", "hex"]
LINKED = ["weak_key", "weak_id"]
_VALUE = "[A-Za-z0-9+/_.=-]+"
ASSIGN = rf"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?{_VALUE}"""
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
WEAK_KEY = r"(?<![A-Za-z0-9+/=_.-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_.-])"
WEAK_ID = r"""(?<![A-Za-z0-9])(?:A(?:SIA|ROA|IDA)[A-Z0-9]{16}|(?i:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,})"""
ENDPOINT = r"(?<![A-Za-z])[a-z][a-z0-9+]{1,15}://[^\s\"'<>]+"


def base_spans(text: Column) -> Column:
    """Spans of the three certain kinds, by start, then kind."""
    long_value = lambda s: F.length(F.regexp_extract(s["value"], rf"""[:=]\x20*["']?({_VALUE})$""", 1)) >= 6
    assign = F.filter(spans.find(text, "assign", ASSIGN), long_value)
    found = F.concat(assign, spans.find(text, "access", ACCESS, F.contains(text, F.lit("AKIA"))), spans.find(text, "hex", HEX))
    return F.when(F.size(found) > 0, spans.ordered(found, KINDS, True)).otherwise(found)


def link(parts: DataFrame, reach: int) -> DataFrame:
    """Weak parts with a complement within ``reach`` code points between their starts.

    ``parts`` has one row per part: key (of the document), role (id, key or endpoint), weak and span.  Parts
    that can complement others are reduced to the first and last start per cell before the join, so a
    document full of them yields no pairs.
    """
    start = F.col("span.start")
    cell = F.floor(start / reach)
    complement = F.explode(F.when(F.col("role") == "id", F.array(F.lit("key"))).when(F.col("role") == "key", F.array(F.lit("id"))).otherwise(F.array(F.lit("key"))))
    near = parts.select("key", cell.alias("cell"), start.alias("start"), complement.alias("role")).groupBy("key", "cell", "role").agg(F.min("start").alias("first"), F.max("start").alias("last"))
    weak = parts.where("weak").select("key", "role", "span", F.explode(F.array(cell - 1, cell, cell + 1)).alias("cell"))
    touching = (F.col("last") >= F.col("span.start") - reach) & (F.col("first") <= F.col("span.start") + reach)
    return weak.join(near, ["key", "cell", "role"]).where(touching).select("key", "span").distinct()


def scan(docs: DataFrame, reach: int = 300) -> DataFrame:
    """Every document's key, doc_id, ``base`` spans and all ``found`` spans.

    ``key`` tells documents apart that share an id; equal rows give equal results.  A null text is empty.
    """
    text = F.coalesce("text", F.lit(""))
    cased = F.regexp_like(F.col("text"), F.lit("[A-Za-z0-9+/]{40}"))
    mixed = lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[a-z]") & s["value"].rlike("[A-Z]")
    read = docs.select("doc_id", text.alias("text")).select(
        F.xxhash64("doc_id", "text").alias("key"), "doc_id", base_spans(F.col("text")).alias("base"),
        F.filter(spans.find(F.col("text"), "weak_key", WEAK_KEY, cased), mixed).alias("keys"),
        spans.find(F.col("text"), "weak_id", WEAK_ID).alias("ids"),
        spans.find(F.col("text"), "endpoint", ENDPOINT, F.contains("text", F.lit("://"))).alias("endpoints"),
    )
    read = materialize(read)
    part = lambda column, role, weak: F.transform(column, lambda s: F.struct(F.lit(role).alias("role"), F.lit(weak).alias("weak"), s.alias("span")))
    certain = F.transform("base", lambda s: F.struct(F.when(s["kind"] == "access", "id").otherwise("key").alias("role"), F.lit(False).alias("weak"), s.alias("span")))
    parts = read.where(F.size("keys") + F.size("ids") > 0).select("key", F.inline(F.concat(certain, part("keys", "key", True), part("ids", "id", True), part("endpoints", "endpoint", False))))
    linked = link(parts, reach).groupBy("key").agg(F.collect_list("span").alias("linked"))
    found = F.when(F.col("linked").isNull(), F.col("base")).otherwise(spans.ordered(F.concat("base", "linked"), KINDS + LINKED, True))
    return read.join(linked, "key", "left").select("key", "doc_id", "base", found.alias("found"))


def redact(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """Replace every reported span in ``text``; other columns stay as they are."""
    found = scan(docs).where(F.size("found") > 0).select("key", "found").dropDuplicates(["key"])
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).alias("key"))
    text = F.when(F.col("found").isNull(), F.col("row.text")).otherwise(spans.replace(F.col("row.text"), F.col("found"), mark))
    return keyed.join(found, "key", "left").select(*(text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns))
