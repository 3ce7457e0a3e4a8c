"""Named jobs of the hardware report family."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetra.operators import components, reports
from telemetra.plans.common import log, table
from telemetra.schemas import POSITION

REPORTS = "report_log"


def _readings(spark, folder) -> DataFrame:
    return reports.flatten_reports(log(spark, folder, REPORTS), table(spark, folder, "racks"))


def flatten_reports(spark: SparkSession, folder: str) -> DataFrame:
    """One flat reading per MetricValues entry of each hardware report, with header and rack label."""
    return _readings(spark, folder).select(*POSITION, "pos", *[c for c in reports.READING_COLUMNS])


def split_metric_value(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading's value text split into a numeric column or a text column."""
    r = reports.flatten_reports(log(spark, folder, REPORTS), None)
    return r.select(*POSITION, "pos", "text", "MetricValue", "NonNumericValue")


def readings_to_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with a valid time as rows of the seven-column time-series table."""
    return reports.readings_to_rows(_readings(spark, folder))


def readings_to_points(spark: SparkSession, folder: str) -> DataFrame:
    """Report readings encoded as JSON and turned into points by the point rules."""
    return reports.readings_to_points(_readings(spark, folder))


def component_health_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest status text per server, component and status metric."""
    return components.component_health_latest(_readings(spark, folder))


def component_state_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of a component's status text, with the previous and new text."""
    return components.component_state_changes(_readings(spark, folder))


def rack_power_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly power-supply output per rack: servers, readings, mean and peak watts."""
    return components.rack_power_hourly(_readings(spark, folder))


def rack_power_headroom(spark: SparkSession, folder: str) -> DataFrame:
    """Capacity, peak output and headroom of each rack's power supplies, for deciding where new servers fit."""
    return components.rack_power_headroom(_readings(spark, folder))


def reading_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor readings more than three standard deviations from their component's mean."""
    return components.reading_outliers(_readings(spark, folder))


def report_sequence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps in each server's report sequence numbers per report type (lost reports)."""
    return components.report_sequence_gaps(reports.parse_reports(log(spark, folder, REPORTS)))


def report_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """What the report job sets aside: reports that are not JSON objects (pos null) and readings
    without a valid time (reason bad_time), with their positions."""
    from pyspark.sql import functions as F

    from telemetra.operators.parsing import parse_events

    parsed = parse_events(log(spark, folder, REPORTS))
    bad_reports = parsed.where(F.col("reason").isNotNull()).select(
        *POSITION, F.lit(None).cast("int").alias("pos"), "reason")
    readings = reports.flatten(reports.reports_from_parsed(parsed), None)
    no_time = readings.where(~reports.has_time()).select(
        *POSITION, "pos", F.lit("bad_time").alias("reason"))
    return bad_reports.unionByName(no_time)
