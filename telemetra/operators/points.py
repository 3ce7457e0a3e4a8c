"""Flat JSON metric events -> time-series points.

Top-level keys decide the point's parts by their JSON type:

* ``timestamp``, ``t`` or ``Timestamp`` holding a number sets the time (epoch milliseconds, fraction
  dropped toward zero); with several, the last in document order wins.  Without one, the time is
  the ingest time cut to the millisecond.  Such keys are never also fields.
* any key holding a boolean becomes a flag;
* any other key holding a number becomes a double field;
* any key holding a string becomes a tag (also numeric-looking text and ISO times);
* null, arrays and objects are skipped without recursion.

The measurement is the stream name.  A point whose time falls outside years 1..9999 is rejected
as ``bad_time``.  A point the store cannot hold (no field or flag, a key named ``time``, a line
break in a key, tag value or measurement) is kept by :func:`json_to_points` and set aside by the
ingest job as ``no_field`` or ``invalid``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.functions.jsonv import (
    as_boolean, as_double, as_string, is_number_type, keys_in_document_order,
    number_truncated_to_long,
)
from telemetra.functions.timecols import ms_in_range, truncate_to_ms
from telemetra.operators.parsing import computed_once, parse_events
from telemetra.schemas import POINT_COLUMNS, POSITION

# Top-level keys read as the event time when they hold a number (case-sensitive).
TIME_KEYS = ["timestamp", "t", "Timestamp"]

POINT_OUTPUT = [*POSITION, *POINT_COLUMNS]


def _time_key(ent: Column, text: Column, time_keys=TIME_KEYS) -> Column:
    """Winning numeric time key: the only one, or the last in document order among several."""
    names = F.transform(F.filter(ent, lambda e: e["k"].isin(list(time_keys)) & is_number_type(e["t"])),
                        lambda e: e["k"])
    last_in_doc = F.try_element_at(
        F.filter(keys_in_document_order(text), lambda k: F.array_contains(names, k)), F.lit(-1))
    return (F.when(F.size(names) == 1, F.element_at(names, 1))
            .when(F.size(names) > 1, last_in_doc))


def with_event_time(parsed: DataFrame, fallback: str = "ingest", time_keys=TIME_KEYS) -> DataFrame:
    """Add ``time``, ``source`` (winning key, or the fallback's name) and ``time_ok`` to accepted
    events.  Without a numeric time key the time is the ingest time cut to the millisecond
    (``fallback="ingest"``, stable across replays) or the processing clock (``"clock"``).

    ``parsed`` comes from ``parse_events(..., typed=True)``.
    """
    if fallback not in ("ingest", "clock"):
        raise ValueError("fallback must be 'ingest' or 'clock'")
    default_time = truncate_to_ms(F.col("ingest_ts") if fallback == "ingest" else F.current_timestamp())
    # Both are costly, and filters on the time would otherwise evaluate them once per mention.
    out = computed_once(parsed, parsed.columns, {"source": _time_key(F.col("ent"), F.col("text"), time_keys)})
    chosen = F.try_element_at(F.filter("ent", lambda e: e["k"] == F.col("source")), F.lit(1))
    out = computed_once(out, out.columns, {"_ms": F.when(F.col("source").isNotNull(), number_truncated_to_long(chosen["v"], chosen["t"]))})
    ok = F.col("source").isNull() | (F.col("_ms").isNotNull() & ms_in_range(F.col("_ms")))
    time = (F.when(F.col("source").isNull(), default_time)
            .when(ok, F.timestamp_millis(F.col("_ms"))))
    return (out.withColumn("time_ok", ok).withColumn("time", time)
            .withColumn("source", F.coalesce(F.col("source"), F.lit(fallback))).drop("_ms"))


def _pick(ent: Column, keep, value) -> Column:
    return F.map_from_entries(F.transform(F.filter(ent, keep), lambda e: F.struct(e["k"], value(e["v"]))))


def tags_of(ent: Column) -> Column:
    return _pick(ent, lambda e: e["t"] == "STRING", as_string)


def fields_of(ent: Column, time_keys=TIME_KEYS) -> Column:
    return _pick(ent, lambda e: is_number_type(e["t"]) & ~e["k"].isin(list(time_keys)), as_double)


def flags_of(ent: Column) -> Column:
    return _pick(ent, lambda e: e["t"] == "BOOLEAN", as_boolean)


def unwritable_reason(measurement: Column, tags: Column, fields: Column, flags: Column) -> Column:
    """Why the time-series store cannot hold a point: ``no_field`` or ``invalid``; else null."""
    keys = F.concat(F.map_keys(tags), F.map_keys(fields), F.map_keys(flags))
    has_time_key = F.array_contains(keys, "time")
    newline = (measurement.contains("\n")
               | F.exists(keys, lambda k: k.contains("\n"))
               | F.exists(F.map_values(tags), lambda v: v.contains("\n")))
    no_field = (F.size(fields) + F.size(flags)) == 0
    return F.when(no_field, F.lit("no_field")).when(has_time_key | newline, F.lit("invalid"))


def classify_points(log: DataFrame, keep=(), fallback: str = "ingest", time_keys=TIME_KEYS,
                    measurement: str | None = None) -> DataFrame:
    """Every log row with its point columns (null when rejected), ``reason`` (parse or bad_time
    rejects) and ``write_reason`` (why an accepted point is not writable).  Columns named in
    ``keep`` are carried through.  ``time_keys`` names the keys read as event time, ``fallback``
    the time of events without one, ``measurement`` a fixed measurement instead of the stream
    name."""
    parsed = with_event_time(parse_events(log, typed=True), fallback, time_keys)
    accepted = F.col("reason").isNull()
    out = computed_once(parsed, [*POSITION, *keep, "ingest_ts", "payload"], {
        "reason": F.coalesce(F.col("reason"), F.when(~F.col("time_ok"), F.lit("bad_time"))),
        "measurement": F.col("stream") if measurement is None else F.lit(measurement),
        "time": F.when(accepted, F.col("time")),
        "source": F.when(accepted, F.col("source")),
        "tags": F.when(accepted, tags_of(F.col("ent"))),
        "fields": F.when(accepted, fields_of(F.col("ent"), time_keys)),
        "flags": F.when(accepted, flags_of(F.col("ent"))),
    })
    return out.withColumn(
        "write_reason",
        F.when(F.col("reason").isNull(),
               unwritable_reason(F.col("measurement"), F.col("tags"), F.col("fields"),
                                 F.col("flags"))))


def json_to_points(log: DataFrame, measurement: str | None = None, time_keys=TIME_KEYS) -> DataFrame:
    """Zero or one point per event (points without fields included)."""
    c = classify_points(log, time_keys=time_keys, measurement=measurement)
    return c.where(F.col("reason").isNull()).select(*POINT_OUTPUT)


def json_rejects(log: DataFrame) -> DataFrame:
    """Events that yield no point: null, empty, malformed, not_object or bad_time."""
    return (classify_points(log).where(F.col("reason").isNotNull())
            .select(*POSITION, "reason", "payload"))


def event_time(log: DataFrame) -> DataFrame:
    """Event time and its source key for every accepted event with an in-range time."""
    parsed = with_event_time(parse_events(log, typed=True))
    return (parsed.where(F.col("reason").isNull() & F.col("time_ok"))
            .select(*POSITION, "time", "source"))


def split_writable(classified: DataFrame, keep=()) -> tuple[DataFrame, DataFrame]:
    """(writable points, rejects) of a classified log; rejects also carry the columns in ``keep``."""
    good = (F.col("reason").isNull() & F.col("write_reason").isNull())
    points = classified.where(good).select(*POINT_OUTPUT)
    rejects = (classified.where(~good)
               .select(*POSITION, *keep, F.coalesce("reason", "write_reason").alias("reason"), "payload"))
    return points, rejects


def writable_points(log: DataFrame) -> DataFrame:


    """The points the time-series store can hold (see :func:`unwritable_reason`)."""
    return split_writable(classify_points(log))[0]


def points_to_documents(points: DataFrame) -> DataFrame:
    """Each point as one JSON document: measurement, time (epoch ms), tags, fields, flags."""
    doc = F.to_json(F.struct(
        F.col("measurement").alias("measurement"),
        F.unix_millis("time").alias("time"),
        F.col("tags").alias("tags"),
        F.col("fields").alias("fields"),
        F.col("flags").alias("flags")))
    return points.select(*POSITION, doc.alias("doc"))
