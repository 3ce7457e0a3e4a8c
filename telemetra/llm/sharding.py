"""Even shards by sampled splitters: rows stay in key order, and shards differ by less than one record.

A size-weighted sample of the keys gives quantile boundaries.  Rows fall into the ranges between them;
ranges that turn out overfull are cut again along a hash, so one frequent key spreads over several tasks.
Exact sums per range then place every record on the line of all bytes, which the shards divide evenly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.session import materialize


def _range_of(key: Column, splitters: list, low: int = 0) -> Column:
    """Number of splitters at or below the key, by binary search; null keys come first."""
    if not splitters:
        return F.lit(low)
    at = len(splitters) // 2
    return F.when(key >= F.lit(splitters[at]), _range_of(key, splitters[at + 1:], low + at + 1)).otherwise(_range_of(key, splitters[:at], low))


def sample_splitters(rows: DataFrame, ranges: int, per_range: int = 100) -> list:
    """Quantile boundaries of a sample in which a row's chance grows with its ``size``.

    The sample is chosen by hash, so the boundaries are the same on every run.
    """
    total = rows.agg(F.sum("size")).first()[0] or 1
    chance = F.col("size") * (ranges * per_range / total)
    drawn = (F.pmod("tie", F.lit(1 << 30)) / F.lit(1 << 30)) < chance
    quantiles = [i / ranges for i in range(1, ranges)]
    found = rows.where(drawn & F.col("key").isNotNull()).agg(F.percentile_approx("key", quantiles, 10_000)).first()[0]
    return sorted(set(found or []))


def shard(rows: DataFrame, shards: int, ranges: int = 256) -> DataFrame:
    """Give each row (numeric ``key``, ``size`` > 0, ``tie``: a long hash that differs between rows) a shard.

    Adds ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).  Keys may be null, equal or hold
    most rows.  An empty table stays empty.  Rows should hold no wide columns: they are shuffled once.
    """
    spread = F.pmod(F.col("tie"), F.lit(1 << 20))
    placed = rows.withColumn("range", _range_of(F.col("key"), sample_splitters(rows, ranges)))
    sums = lambda frame, *by: frame.groupBy(*by).agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    totals = sums(placed, "range").toPandas()
    fair = max(1, int(totals["bytes"].sum()) // ranges)
    cuts = {int(r): -(-int(b) // fair) for r, b in zip(totals["range"], totals["bytes"]) if b >= 2 * fair}
    parts = F.lit(1)
    for at, count in cuts.items():
        parts = F.when(F.col("range") == at, count).otherwise(parts)
    placed = placed.withColumn("part", F.floor(spread * parts / F.lit(1 << 20)).cast("int"))

    cells = sums(placed, "range", "part")
    order = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    before = cells.select("range", "part", F.coalesce(F.sum("bytes").over(order), F.lit(0)).alias("bytes_before"), F.coalesce(F.sum("n").over(order), F.lit(0)).alias("rows_before"))
    inside = Window.partitionBy("range", "part").orderBy("key", "tie")
    total = max(1, int(totals["bytes"].sum()))
    lined = (
        placed.join(F.broadcast(before), ["range", "part"])
        .withColumn("at", F.col("bytes_before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .withColumn("nth", F.col("rows_before") + F.row_number().over(inside) - 1)
        .withColumn("shard", F.floor((F.col("at") + F.col("size") / 2) * shards / F.lit(total)).cast("int"))
        .drop("range", "part", "bytes_before", "rows_before", "at")
    )
    lined = materialize(lined)
    first = lined.groupBy("shard").agg(F.min("nth").alias("first"))
    return lined.join(F.broadcast(first), "shard").withColumn("slot", F.col("nth") - F.col("first")).drop("nth", "first")


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Put documents into shards of nearly equal bytes, neighbours in ``doc_id`` together.

    A document's size is its text's UTF-8 bytes plus 8 for the length prefix; a null text has none.
    """
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    crc = F.crc32(data)
    rows = docs.select("doc_id", F.col("doc_id").cast("double").alias("key"), (F.length(data) + 8).cast("long").alias("size"), crc.alias("text_crc32"))
    rows = materialize(rows.withColumn("tie", F.xxhash64("doc_id", "text_crc32", F.monotonically_increasing_id())))
    return shard(rows, shards).drop("key", "tie")
