"""Reports over points and parsed metric events: cardinality, hosts, quantiles, lateness."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.functions.timecols import seconds_between, utc_date
from telemetra.operators.store import series_digest, series_key
from telemetra.schemas import POSITION



def _tag(name: str):
    return F.col("tags")[name]


def series_cardinality(points: DataFrame) -> DataFrame:
    """Exact distinct tag sets, points and hosts per measurement and UTC day."""
    return (points.groupBy("measurement", utc_date(F.col("time")).alias("day"))
            .agg(F.count_distinct(series_digest(F.col("tags"))).alias("series"),
                 F.count(F.lit(1)).alias("points"),
                 F.count_distinct(_tag("host")).alias("hosts")))


def series_cardinality_approx(points: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of the same counts; one pass, fixed memory per group."""
    return (points.groupBy("measurement", utc_date(F.col("time")).alias("day"))
            .agg(F.approx_count_distinct(F.xxhash64(series_key(F.col("tags"))), rsd)
                 .cast("double").alias("approx_series"),
                 F.approx_count_distinct(_tag("host"), rsd).cast("double").alias("approx_hosts"),
                 F.count(F.lit(1)).alias("points")))


def field_quantiles_approx(points: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95, p99 of every field per measurement and kind (rank error ~1/accuracy)."""
    rows = points.select("measurement", _tag("kind").alias("kind"), F.explode("fields").alias("field", "value"))
    q = F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy)
    out = (rows.groupBy("measurement", "kind", "field")
           .agg(F.count(F.lit(1)).alias("n"), q.alias("_q")))
    return out.select("measurement", "kind", "field", "n", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))


def stale_hosts(points: DataFrame, as_of: datetime, silence: timedelta = timedelta(hours=6)) -> DataFrame:
    """Hosts whose latest point at or before ``as_of`` is older than ``as_of - silence``."""
    last = (points.where(_tag("host").isNotNull() & (F.col("time") <= F.lit(as_of)))
            .groupBy("measurement", _tag("host").alias("host")).agg(F.max("time").alias("last_time")))
    return (last.where(F.col("last_time") < F.lit(as_of - silence))
            .withColumn("silent_hours", seconds_between(F.lit(as_of), F.col("last_time")) / 3600.0))


def busiest_hosts(points: DataFrame, top: int = 10) -> DataFrame:
    """Top hosts by point count per measurement (ties by host text), with their share."""
    per_host = points.groupBy("measurement", _tag("host").alias("host")).agg(F.count(F.lit(1)).alias("points"))
    totals = per_host.groupBy("measurement").agg(F.sum("points").alias("_total"))
    # Points without a host rank after every host, so they never take a top place; filtering them
    # out only after ranking keeps both branches on the same aggregated input.
    w = Window.partitionBy("measurement").orderBy(F.col("host").isNull(), F.col("points").desc(),
                                                  F.col("host").asc())
    ranked = (per_host.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
              .where(F.col("host").isNotNull()))
    return (ranked.join(totals, "measurement")
            .select("measurement", F.col("rank").cast("int").alias("rank"), "host", "points",
                    (F.col("points") / F.col("_total")).alias("share")))


def heavy_hosts_approx(points: DataFrame, report_share: float = 0.015, k: int = 200,
                       tracked: int = 20000) -> DataFrame:
    """Heavy hitters from a frequent-items sketch (bounded memory, one pass).

    The sketch tracks ``tracked`` items, so counts are within a small fraction of N; hosts whose
    estimate reaches ``report_share`` of N are reported.
    """
    hosts = points.where(_tag("host").isNotNull()).select("measurement", _tag("host").alias("host"))
    sk = (hosts.groupBy("measurement")
          .agg(F.count(F.lit(1)).alias("_n"),
               F.expr(f"approx_top_k(host, {k}, {tracked})").alias("_top")))
    items = sk.select("measurement", "_n", F.explode("_top").alias("_it"))
    out = items.select("measurement", F.col("_it.item").alias("host"),
                       F.col("_it.count").cast("double").alias("approx_points"),
                       (F.col("_it.count") / F.col("_n")).alias("approx_share"))
    return out.where(F.col("approx_share") >= report_share)


def ingest_delay_profile(timed: DataFrame) -> DataFrame:
    """Counts by delay band (ingest_ts - event time) per stream partition, event-keyed times only."""
    d = seconds_between(F.col("ingest_ts"), F.col("time"))
    rows = timed.where(F.col("source") != "ingest").withColumn("_d", d)
    band = lambda cond: F.sum(F.when(cond, 1).otherwise(0)).cast("long")
    return (rows.groupBy("stream", "partition")
            .agg(band(F.col("_d") < 0).alias("ahead"),
                 band((F.col("_d") >= 0) & (F.col("_d") < 1)).alias("under_1s"),
                 band((F.col("_d") >= 1) & (F.col("_d") < 60)).alias("under_1m"),
                 band((F.col("_d") >= 60) & (F.col("_d") < 3600)).alias("under_1h"),
                 band((F.col("_d") >= 3600) & (F.col("_d") < 86400)).alias("under_1d"),
                 band(F.col("_d") >= 86400).alias("days"),
                 F.max("_d").alias("max_delay_s")))


def late_event_report(timed: DataFrame, threshold: timedelta = timedelta(hours=1)) -> DataFrame:
    """Events ingested more than ``threshold`` after their own event time."""
    d = seconds_between(F.col("ingest_ts"), F.col("time"))
    return (timed.where((F.col("source") != "ingest") & (d > threshold.total_seconds()))
            .select(*POSITION, _tag("host").alias("host"), "time", "ingest_ts", d.alias("delay_s")))


def tag_field_conflicts(points: DataFrame) -> DataFrame:
    """Keys that are a tag in some points and a field or flag in others of one measurement."""
    roles = points.select("measurement", F.concat(
        F.transform(F.map_keys("tags"), lambda k: F.struct(k.alias("key"), F.lit("tag").alias("role"))),
        F.transform(F.map_keys("fields"), lambda k: F.struct(k.alias("key"), F.lit("field").alias("role"))),
        F.transform(F.map_keys("flags"), lambda k: F.struct(k.alias("key"), F.lit("flag").alias("role"))),
    ).alias("_r")).select("measurement", F.inline("_r"))
    cnt = lambda r: F.sum(F.when(F.col("role") == r, 1).otherwise(0)).cast("long")
    agg = (roles.groupBy("measurement", "key")
           .agg(cnt("tag").alias("tag_points"), cnt("field").alias("field_points"),
                cnt("flag").alias("flag_points")))
    nz = lambda c: F.when(F.col(c) > 0, 1).otherwise(0)
    return agg.where(nz("tag_points") + nz("field_points") + nz("flag_points") >= 2)


def kind_summary(points: DataFrame) -> DataFrame:
    """Points, field-plus-flag entries and distinct hosts per measurement and kind tag."""
    return (points.groupBy("measurement", _tag("kind").alias("kind"))
            .agg(F.count(F.lit(1)).alias("points"),
                 F.sum(F.size("fields") + F.size("flags")).cast("long").alias("fields"),
                 F.count_distinct(_tag("host")).alias("hosts")))
