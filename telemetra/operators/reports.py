"""Nested hardware metric reports -> one flat reading per array entry -> time-series rows.

A report carries a header (``Id``, ``Name``, ``remote_addr``, ``ReportSequence``) and an array
``MetricValues`` of readings ``{MetricId, MetricValue (text), Timestamp (ISO text), Oem: {<vendor>:
{ContextId, DisplayName}}}``.  Reports parse like any other event (line breaks allowed); one that is
not a JSON object is rejected whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.functions.jsonv import OBJECT_MAP_TYPE, as_string, is_json_string, variant_type
from telemetra.functions.timecols import ms_in_range, zoned_timestamp
from telemetra.operators.parsing import parse_events
from telemetra.schemas import POSITION

# A plain decimal number: optional minus, digits, optional fraction.  No spaces, '+', exponent,
# separators, NaN or Infinity.
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"

READING_COLUMNS = ["Id", "Name", "RemoteAddr", "Timestamp", "MetricId", "MetricValue",
                   "NonNumericValue", "ContextID", "Label", "RackLabel"]


def _text_of(x: Column) -> Column:
    return F.when(is_json_string(x), as_string(x))


def iso_to_epoch_ms(text: Column) -> Column:
    """Zoned ISO-8601 text to epoch ms, digits beyond the millisecond dropped; null if invalid."""
    return F.unix_millis(zoned_timestamp(text))


def split_value(text: Column):
    """(MetricValue, NonNumericValue) of a reading's value text."""
    numeric = text.rlike(PLAIN_NUMBER)
    return (F.when(numeric, text.cast("double")),
            F.when(~numeric, text))


def clean_racks(racks: DataFrame) -> DataFrame:
    """One row per trimmed address with the trimmed label of the latest inventory change."""
    return (racks.select(F.trim("remote_addr").alias("_addr"), F.trim("rack_label").alias("_label"),
                         "updated_at")
            .groupBy("_addr")
            .agg(F.max_by("_label", "updated_at").alias("RackLabel")))


def parse_reports(log: DataFrame) -> DataFrame:
    """Accepted reports with header columns and the reading array (variants)."""
    return reports_from_parsed(parse_events(log))


def reports_from_parsed(parsed: DataFrame) -> DataFrame:


    """Header columns and reading array of the accepted reports of ``parse_events`` output."""
    parsed = parsed.where(F.col("reason").isNull())
    obj = F.col("obj")
    seq = F.try_element_at(obj, F.lit("ReportSequence"))
    return parsed.select(
        *POSITION, "ingest_ts",
        _text_of(F.try_element_at(obj, F.lit("Id"))).alias("Id"),
        _text_of(F.try_element_at(obj, F.lit("Name"))).alias("Name"),
        _text_of(F.try_element_at(obj, F.lit("remote_addr"))).alias("RemoteAddr"),
        F.when(variant_type(seq) == "BIGINT", F.variant_get(seq, "$", "bigint")).alias("ReportSequence"),
        F.try_element_at(obj, F.lit("MetricValues")).try_cast("array<variant>").alias("_values"))


def flatten(reports: DataFrame, racks: DataFrame | None) -> DataFrame:
    """One row per MetricValues element (``pos`` 0-based), header repeated, rack label added."""
    rows = reports.select(*POSITION, "ingest_ts", "Id", "Name", "RemoteAddr",
                          F.posexplode("_values").alias("pos", "_e"))
    e = F.col("_e").try_cast(OBJECT_MAP_TYPE)
    oem = F.try_element_at(e, F.lit("Oem")).try_cast(OBJECT_MAP_TYPE)
    vendor = F.try_element_at(F.map_values(oem), F.lit(1)).try_cast(OBJECT_MAP_TYPE)
    text = _text_of(F.try_element_at(e, F.lit("MetricValue")))
    numeric, non_numeric = split_value(text)
    flat = rows.select(
        *POSITION, "ingest_ts", F.col("pos").cast("int").alias("pos"), "Id", "Name", "RemoteAddr",
        iso_to_epoch_ms(_text_of(F.try_element_at(e, F.lit("Timestamp")))).alias("Timestamp"),
        _text_of(F.try_element_at(e, F.lit("MetricId"))).alias("MetricId"),
        text.alias("text"),
        numeric.alias("MetricValue"), non_numeric.alias("NonNumericValue"),
        _text_of(F.try_element_at(vendor, F.lit("ContextId"))).alias("ContextID"),
        _text_of(F.try_element_at(vendor, F.lit("DisplayName"))).alias("Label"))
    if racks is None:
        return flat.withColumn("RackLabel", F.lit(None).cast("string"))
    lookup = clean_racks(racks)
    return (flat.join(lookup, flat["RemoteAddr"] == lookup["_addr"], "left").drop("_addr"))


def flatten_reports(log: DataFrame, racks: DataFrame | None = None) -> DataFrame:


    """Flat readings of a report log, rack labels looked up in ``racks`` when given."""
    return flatten(parse_reports(log), racks)


def has_time() -> Column:
    """Whether a reading has a time that the time-series table accepts (years 1 to 9999)."""
    return F.coalesce(ms_in_range(F.col("Timestamp")), F.lit(False))


def readings_to_rows(readings: DataFrame) -> DataFrame:
    """Seven-column time-series rows (plus reading position); readings without such a time are dropped."""
    return (readings.where(has_time())
            .select(*POSITION, "pos",
                    F.timestamp_millis("Timestamp").alias("time"),
                    F.col("RemoteAddr").alias("remote_addr"),
                    F.when(F.col("MetricValue").isNotNull(),
                           F.col("text").try_cast("decimal(38,9)")).alias("value"),
                    F.col("MetricId").alias("metric_id"),
                    F.col("RackLabel").alias("rack_label"),
                    F.col("ContextID").alias("context_id"),
                    F.col("Id").alias("id")))


def readings_as_json(readings: DataFrame) -> DataFrame:
    """Each reading encoded as a flat JSON event in the envelope (nulls omitted, vendor struct
    dropped), ready for the point rules."""
    body = F.to_json(F.struct(*[F.col(c) for c in READING_COLUMNS]))
    return readings.select(*POSITION, "pos", "ingest_ts", body.cast("binary").alias("payload"))


def readings_to_points(readings: DataFrame) -> DataFrame:
    """Report readings through the point rules: texts become tags, the numeric value a field and
    the reading's Timestamp (epoch ms) the time, else the report's ingest time."""
    from telemetra.operators.points import classify_points

    encoded = readings_as_json(readings)
    classified = classify_points(encoded, keep=("pos",))
    return (classified.where(F.col("reason").isNull())
            .select(*POSITION, "pos", "measurement", "time", "tags",
                    "fields", "flags"))
