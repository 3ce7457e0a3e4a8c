"""Named jobs of the points family: parsing, points and reports over points."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.functions.text import decode_utf8
from telemetra.operators import analytics, parsing, points, store
from telemetra.plans.common import log
from telemetra.schemas import POSITION
from telemetra.sinks import line_protocol
from telemetra.sources.tables import in_small_parts

METRICS = "metric_log"

# The stream the points job ingests; reports over the point store read that job's points.
POINTS_STREAM = "plant-a/metrics"


def _classified(spark, folder) -> DataFrame:
    return points.classify_points(log(spark, folder, METRICS))


def writable_points_with_order(spark: SparkSession, folder: str, stream: str | None = None) -> DataFrame:
    """Writable points of the metric log (of one stream when given), with ingest_ts for write
    ordering: the rows the points job stores."""
    metrics = log(spark, folder, METRICS, spread_out=False)
    if stream is not None:
        metrics = metrics.where(F.col("stream") == F.lit(stream))
    metrics = in_small_parts(metrics)
    c = points.classify_points(metrics)
    return (c.where(F.col("reason").isNull() & F.col("write_reason").isNull())
            .select(*points.POINT_OUTPUT, "ingest_ts"))


def decode_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every metric event's payload as UTF-8 text, invalid bytes replaced."""
    return log(spark, folder, METRICS).select(*POSITION, decode_utf8(F.col("payload")).alias("text"))


def parse_json_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Metric events accepted as JSON objects, with their top-level keys in document order."""
    return parsing.parse_json_lenient(log(spark, folder, METRICS))


def json_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Metric events that yield no point, with the reason and the raw payload."""
    return points.json_rejects(log(spark, folder, METRICS))


def key_type_census(spark: SparkSession, folder: str) -> DataFrame:
    """Schema drift: how often each top-level key of the metric events carries each JSON type."""
    return parsing.key_type_census(log(spark, folder, METRICS))


def event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Event time of each accepted metric event and the key it came from ('ingest' when none)."""
    return points.event_time(log(spark, folder, METRICS))


def json_to_points(spark: SparkSession, folder: str) -> DataFrame:
    """One time-series point per accepted metric event (points without fields included)."""
    return points.json_to_points(log(spark, folder, METRICS))


def extract_tags(spark: SparkSession, folder: str) -> DataFrame:
    """The tag map of every point: top-level string values."""
    return json_to_points(spark, folder).select(*POSITION, "tags")


def extract_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The numeric fields and boolean flags of every point."""
    return json_to_points(spark, folder).select(*POSITION, "fields", "flags")


def points_to_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every point as one JSON document (measurement, epoch-ms time, tags, fields, flags)."""
    return points.points_to_documents(json_to_points(spark, folder))


def kind_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Points, field entries and distinct hosts per measurement and kind tag."""
    return analytics.kind_summary(json_to_points(spark, folder))


def tag_field_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keys used as a tag in some points and as a field or flag in others of a measurement."""
    return analytics.tag_field_conflicts(json_to_points(spark, folder))


def _writable(spark, folder, stream: str = POINTS_STREAM) -> DataFrame:
    return writable_points_with_order(spark, folder, stream)


def series_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct series (tag sets), points and hosts per measurement and UTC day."""
    return analytics.series_cardinality(_writable(spark, folder))


def series_cardinality_approx(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimates of distinct series and hosts per measurement and UTC day."""
    return analytics.series_cardinality_approx(_writable(spark, folder))


def field_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of every field per measurement and kind."""
    return analytics.field_quantiles_approx(_writable(spark, folder))


def stale_hosts(spark: SparkSession, folder: str,
                as_of: datetime = datetime(2026, 3, 15, tzinfo=timezone.utc)) -> DataFrame:
    """Hosts whose latest point at or before a moment is more than six hours older than it."""
    return analytics.stale_hosts(_writable(spark, folder), as_of)


def busiest_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten hosts by point count per measurement, with their share of all points."""
    return analytics.busiest_hosts(_writable(spark, folder))


def heavy_hosts_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts sending a large share of a measurement's points, from a bounded-memory frequent-items sketch."""
    return analytics.heavy_hosts_approx(_writable(spark, folder))


def _timed(spark, folder) -> DataFrame:
    c = points.with_event_time(parsing.parse_events(log(spark, folder, METRICS), typed=True))
    return (c.where(F.col("reason").isNull() & F.col("time_ok"))
            .select(*POSITION, "ingest_ts", "time", "source", points.tags_of(F.col("ent")).alias("tags")))


def ingest_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of event-timed metric events by ingest-delay band per stream partition."""
    return analytics.ingest_delay_profile(_timed(spark, folder))


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Metric events ingested more than an hour after their own event time."""
    return analytics.late_event_report(_timed(spark, folder))


def merge_points(spark: SparkSession, folder: str) -> DataFrame:
    """Points merged by the store's overwrite rule: one row per measurement, tag set and time, latest write per field."""
    return store.merge_points(_writable(spark, folder))


def apply_retention(spark: SparkSession, folder: str,
                    now: datetime = datetime(2026, 3, 15, tzinfo=timezone.utc)) -> DataFrame:
    """Writable points no older than two days before a moment; future points kept."""
    return store.apply_retention(_writable(spark, folder).select(*points.POINT_OUTPUT), now)


def hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly count, min, max, mean and last value per measurement, host, kind and field of merged points."""
    return store.hourly_rollup(merge_points(spark, folder))


def gapfill_hourly(spark: SparkSession, folder: str,
                   start: datetime = datetime(2026, 3, 1, tzinfo=timezone.utc),
                   end_hour: datetime = datetime(2026, 3, 14, 23, tzinfo=timezone.utc)) -> DataFrame:
    """One value per series and hour over a window, empty hours filled with the previous value."""
    return store.gapfill_hourly(merge_points(spark, folder), start, end_hour)


def series_last_value(spark: SparkSession, folder: str) -> DataFrame:
    """Latest value of every field of every series."""
    return store.series_last_value(merge_points(spark, folder))


def line_protocol_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Every writable point as one escaped line of the time-series text protocol."""
    return line_protocol.encode_lines(_writable(spark, folder))


def points_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every metric event the points job does not write, with position, reason (parse, bad_time, no_field, invalid) and payload."""
    return points.split_writable(_classified(spark, folder))[1]


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected metric events per stream, partition and reason, with the share of the partition's events."""
    c = _classified(spark, folder).select(
        "stream", "partition", F.coalesce("reason", "write_reason").alias("reason"))
    total = F.sum("events").over(Window.partitionBy("stream", "partition"))
    per = c.groupBy("stream", "partition", "reason").agg(F.count(F.lit(1)).alias("events"))
    return (per.withColumn("share", F.col("events") / total)
            .where(F.col("reason").isNotNull()))
