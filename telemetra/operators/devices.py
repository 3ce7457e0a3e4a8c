"""Reports over device-tag SQL rows: daily summaries, outages, current state, keyed upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.functions.timecols import MICROS_PER_HOUR, utc_date
from telemetra.operators.running import prefix_max_before

_ORDER = ["ingest_ts", "partition", "offset"]


def device_daily_summary(rows: DataFrame) -> DataFrame:
    """Rows, successes, distinct tags and value range per device and UTC day."""
    return (rows.groupBy("deviceid", utc_date(F.col("time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(F.when(F.col("success"), 1).otherwise(0)).cast("long").alias("successes"),
                 F.count_distinct("tagname").alias("tags"),
                 F.sum("value").alias("value_sum"),
                 F.min("value").alias("value_min"),
                 F.max("value").alias("value_max")))


def device_outage_intervals(rows: DataFrame, block_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Maximal runs of consecutive failed readings per device.

    Rows are ordered by (time, ingest_ts, partition, offset).  A failed row belongs to the run
    opened after the latest successful row before it, so runs are grouped by that success's
    order key, found as a blocked prefix maximum (bounded window partitions per device and hour,
    so one busy device never becomes one task).
    """
    r = (rows.where(F.col("deviceid").isNotNull())
         .withColumn("_failed", ~F.coalesce(F.col("success"), F.lit(False)))
         .withColumn("_o", F.struct("time", *_ORDER)))
    block = F.coalesce(F.floor(F.unix_micros("time") / F.lit(block_micros)), F.lit(-(2 ** 62)).cast("long"))
    r = prefix_max_before(r, ["deviceid"], block, "_o", F.when(~F.col("_failed"), F.col("_o")), "_island",
                          materialize=True)
    failed = r.where(F.col("_failed"))
    return (failed.groupBy("deviceid", "_island")
            .agg(F.min("_o").alias("_s"), F.max("_o").alias("_e"), F.count(F.lit(1)).alias("failures"))
            .select("deviceid", F.col("_s.partition").alias("start_partition"),
                    F.col("_s.offset").alias("start_offset"), F.col("_s.time").alias("start_time"),
                    F.col("_e.time").alias("end_time"), "failures"))


def device_last_state(rows: DataFrame) -> DataFrame:
    """Latest reading of every (deviceid, tagname); the greatest (time, ingest_ts, partition, offset)."""
    order = F.struct("time", *_ORDER)
    last = (rows.groupBy("deviceid", "tagname")
            .agg(F.max_by(F.struct("time", "value", "success"), order).alias("_l")))
    return last.select("deviceid", "tagname", "_l.time", "_l.value", "_l.success")


def latest_per_key(rows: DataFrame) -> DataFrame:
    """One row per (deviceid, tagname, time), null equal to null, from the latest event."""
    order = F.struct(*_ORDER)
    last = (rows.groupBy("deviceid", "tagname", "time")
            .agg(F.max_by(F.struct("devicename", "value", "success"), order).alias("_l"),
                 F.max(order).alias("_order")))
    return last.select("deviceid", "tagname", "time", "_l.devicename", "_l.value", "_l.success", "_order")
