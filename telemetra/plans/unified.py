"""Numeric readings of all four logs in one long form, so that dashboards and models read every source alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.plans import documents, points, reports, rows
from telemetra.schemas import POSITION


def _reading(frame: DataFrame, source: str, metric: Column, entity: Column, time: Column, value: Column,
             item: Column | None = None, component: Column | None = None) -> DataFrame:
    return frame.select(F.lit(source).alias("source"), *POSITION, (F.lit(0) if item is None else item).cast("int").alias("item"), metric.alias("metric"), entity.alias("entity"),
                        (F.lit(None) if component is None else component).cast("string").alias("component"), time.alias("time"), value.cast("double").alias("value"))


def numeric_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per numeric value of a writable point, device-tag row, report reading or document; nothing is merged."""
    fields = points.writable_points_with_order(spark, folder).select(*POSITION, "time", F.col("tags")["host"].alias("host"), F.explode("fields").alias("field", "number"))
    values = reports.flatten_reports(spark, folder).where(F.col("MetricValue").isNotNull() & F.col("Timestamp").isNotNull())
    docs = documents.index_projection(spark, folder).where(F.col("t").isNotNull() & F.col("v").isNotNull())
    found = _reading(fields, "metrics", F.col("field"), F.col("host"), F.col("time"), F.col("number"))
    for more in (
        _reading(rows.tags_to_rows(spark, folder), "tags", F.col("tagname"), F.col("deviceid"), F.col("time"), F.col("value")),
        _reading(values, "reports", F.col("MetricId"), F.col("RemoteAddr"), F.timestamp_millis("Timestamp"), F.col("MetricValue"), F.col("pos"), F.col("ContextID")),
        _reading(docs, "documents", F.lit("v"), F.col("id"), F.col("t"), F.col("v")),
    ):
        found = found.unionByName(more)
    return found
