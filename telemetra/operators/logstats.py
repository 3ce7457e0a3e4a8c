"""Health of the logs themselves: load per partition, envelope checks, retries, consumer lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.functions.text import byte_length

# Offsets per block when a per-partition running computation is split into bounded pieces.
OFFSET_BLOCK = 1 << 20


def partition_load(log: DataFrame) -> DataFrame:
    """Events, payload bytes, share of the stream and largest payload per partition."""
    per = (log.groupBy("stream", "partition")
           .agg(F.count(F.lit(1)).alias("events"),
                F.sum(byte_length(F.col("payload"))).cast("long").alias("bytes"),
                F.max(byte_length(F.col("payload"))).cast("long").alias("max_payload")))
    # One row per partition remains, so the per-stream window is small.
    total = F.sum("events").over(Window.partitionBy("stream"))
    return per.select("stream", "partition", "events", "bytes",
                      (F.col("events") / total).alias("share"), "max_payload")


def envelope_validation(log: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Per stream partition: events, repeated positions, ingest-time regressions, null and empty
    payloads.

    A row is out of order when its ingest_ts is earlier than the largest ingest_ts among rows with
    a smaller offset.  That running maximum is computed per block of offsets (bounded window
    partitions, so one hot partition never lands in a single task) and carried across blocks from
    a small per-block summary.
    """
    keyed = log.select("stream", "partition", "offset", "ingest_ts", F.col("payload").isNull().alias("_none"),
                       (F.octet_length("payload") == 0).alias("_blank"),
                       F.floor(F.col("offset") / block).alias("_blk"))
    blk_max = keyed.groupBy("stream", "partition", "_blk").agg(F.max("ingest_ts").alias("_bmax"))
    wb = (Window.partitionBy("stream", "partition").orderBy("_blk")
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = blk_max.select("stream", "partition", "_blk", F.max("_bmax").over(wb).alias("_carry"))
    wr = (Window.partitionBy("stream", "partition", "_blk").orderBy("offset")
          .rangeBetween(Window.unboundedPreceding, -1))
    within = keyed.withColumn("_prev", F.max("ingest_ts").over(wr))
    cond = [within["stream"].eqNullSafe(carry["stream"]),
            within["partition"].eqNullSafe(carry["partition"]),
            within["_blk"].eqNullSafe(carry["_blk"])]
    rows = (within.join(carry, cond, "left")
            .select(within["stream"], within["partition"], "offset", "ingest_ts", "_none", "_blank",
                    F.greatest("_prev", "_carry").alias("_before")))
    late = F.when(F.col("ingest_ts") < F.col("_before"), 1).otherwise(0)
    per_offset = (rows.groupBy("stream", "partition", "offset")
                  .agg(F.count(F.lit(1)).alias("_c"), F.sum(late).alias("_late"),
                       F.sum(F.when(F.col("_none"), 1).otherwise(0)).alias("_null"),
                       F.sum(F.when(F.col("_blank"), 1).otherwise(0)).alias("_empty")))
    return (per_offset.groupBy("stream", "partition")
            .agg(F.sum("_c").cast("long").alias("events"),
                 F.sum(F.col("_c") - 1).cast("long").alias("duplicate_positions"),
                 F.sum("_late").cast("long").alias("out_of_order"),
                 F.sum("_null").cast("long").alias("null_payloads"),
                 F.sum("_empty").cast("long").alias("empty_payloads")))


def replayed_payloads(log: DataFrame) -> DataFrame:
    """Payloads written at two or more offsets of one partition (producer retries).

    Payloads are grouped by a SHA-256 digest plus length, so the shuffle carries 40 bytes per
    event instead of the payload itself.
    """
    rows = log.where(F.col("payload").isNotNull()).select(
        "stream", "partition", "offset", "ingest_ts",
        F.sha2(F.col("payload"), 256).alias("_h"), F.octet_length("payload").alias("_len"))
    g = (rows.groupBy("stream", "partition", "_h", "_len")
         .agg(F.count_distinct("offset").alias("copies"),
              F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
              F.min_by("ingest_ts", "offset").alias("first_ingest"),
              F.max_by("ingest_ts", "offset").alias("last_ingest")))
    return (g.where(F.col("copies") >= 2)
            .select("stream", "partition", "first_offset", "last_offset",
                    F.col("copies").cast("long").alias("copies"), "first_ingest", "last_ingest"))


def consumer_lag(log: DataFrame, positions: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """For each consumer group and every partition of the streams it reads: saved position, tail,
    events still pending and whether the position lies beyond the tail.

    The log is summed up once per block of offsets.  Blocks after a saved position count as a whole; only the
    block that holds the position is counted event by event.
    """
    saved = (positions.groupBy("reader_group", "stream", "partition")
             .agg(F.max("position").alias("position")))
    block_of = lambda c: F.floor(F.col(c) / block)
    offsets = log.select("stream", "partition", "offset", block_of("offset").alias("_blk"))
    blocks = offsets.groupBy("stream", "partition", "_blk").agg(F.count(F.lit(1)).alias("_c"), F.max("offset").alias("_last"))
    bounds = blocks.groupBy("stream", "partition").agg((F.max("_last") + 1).alias("tail"), F.sum("_c").alias("_all"))
    cut = saved.where(F.col("position").isNotNull()).withColumn("_at", block_of("position"))
    group = ["reader_group", "stream", "partition"]
    later = cut.join(blocks, ["stream", "partition"]).where(F.col("_blk") > F.col("_at")).select(*group, "_c")
    within = (cut.withColumnRenamed("_at", "_blk").join(offsets, ["stream", "partition", "_blk"])
              .where(F.col("offset") >= F.col("position")).select(*group, F.lit(1).cast("long").alias("_c")))
    ahead = later.union(within).groupBy(*group).agg(F.sum("_c").alias("_p"))
    out = (saved.select("reader_group", "stream").distinct().join(bounds, "stream")
           .join(saved, group, "left").join(ahead, group, "left"))
    pending = F.when(F.col("position").isNull(), F.col("_all")).otherwise(F.coalesce("_p", F.lit(0)))
    return out.select(*group, "position", "tail", pending.cast("long").alias("pending"),
                      F.coalesce(F.col("position") > F.col("tail"), F.lit(False)).alias("beyond_tail"))
