"""Time-series store behaviour as Spark jobs: the overwrite (merge) rule, upserts, retention and
downsampling.

Points with equal measurement, tag set and time (to the millisecond) are one stored point; per
field and per flag the latest write wins, latest meaning the greatest (ingest_ts, partition,
offset).  Tag sets are keyed on their sorted entries, so key order never matters.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.functions.timecols import utc_hour

MERGED_COLUMNS = ["measurement", "tags", "time", "fields", "flags", "writes"]


def series_key(tags: Column) -> Column:
    """A groupable, order-independent form of a tag map."""
    return F.sort_array(F.map_entries(tags))


def write_order() -> Column:
    return F.struct(F.col("ingest_ts"), F.col("partition"), F.col("offset"))


_ORDER = "struct<ingest_ts:timestamp,partition:int,offset:bigint>"
_TAGS = "array<struct<key:string,value:string>>"
_ENTRY = f"struct<_order:{_ORDER},_kind:string,_key:string,_d:double,_b:boolean,_n:bigint,_tags:{_TAGS}>"


def series_digest(tags: Column) -> Column:
    """32 bytes that stand for a tag set, whatever the order of its keys."""
    return F.unhex(F.sha2(F.to_json(series_key(tags), {"ignoreNullFields": "false"}), 256))


def _entry(order: Column, kind: str, key=None, number=None, flag=None, writes=0, tags=None) -> Column:
    return F.struct(*(c if isinstance(c, Column) else F.lit(c) for c in (order, kind, key, number, flag, writes, tags)))


def _long_form(points: DataFrame, field_order, flag_order, write: Column) -> DataFrame:
    """One row per field and per flag, and one for the write, which alone carries the tags."""
    fields = F.transform(F.map_entries("fields"), lambda e: _entry(field_order(e["key"]), "f", e["key"], number=e["value"]))
    flags = F.transform(F.map_entries("flags"), lambda e: _entry(flag_order(e["key"]), "b", e["key"], flag=e["value"]))
    entries = F.concat(*(part.cast(f"array<{_ENTRY}>") for part in (fields, flags, F.array(write))))
    # The digest is made before the rows multiply.
    keyed = points.select("measurement", series_digest(F.col("tags")).alias("_series"), "time", entries.alias("_entries"))
    return keyed.select("measurement", "_series", "time", F.inline("_entries"))


def _entries(points: DataFrame) -> DataFrame:
    """New points in long form; a write is named by its position, so a position logged twice counts once."""
    position = F.to_json(F.struct("stream", "partition", "offset")) if "stream" in points.columns else F.to_json(F.struct("partition", "offset"))
    order = write_order()
    return _long_form(points, lambda _: order, lambda _: order, _entry(order, "w", position, writes=1, tags=series_key(F.col("tags"))))


def merge_entries(entries: DataFrame) -> DataFrame:
    """Collapse long-form entries into merged rows.

    Both aggregations are partial (map-side) aggregations, so a group with very many writes never
    gathers its rows in one task.
    """
    per_key = (entries.groupBy("measurement", "_series", "time", "_kind", "_key")
               .agg(F.max_by(F.struct("_d", "_b"), F.col("_order")).alias("_v"),
                    F.max("_order").alias("_order"),
                    F.max("_n").alias("_n"),
                    F.first("_tags", ignorenulls=True).alias("_tags")))
    field_e = F.when(F.col("_kind") == "f", F.struct(F.col("_key"), F.col("_v._d")))
    flag_e = F.when(F.col("_kind") == "b", F.struct(F.col("_key"), F.col("_v._b")))
    field_o = F.when(F.col("_kind") == "f", F.struct(F.col("_key"), F.col("_order")))
    flag_o = F.when(F.col("_kind") == "b", F.struct(F.col("_key"), F.col("_order")))
    grouped = (per_key.groupBy("measurement", "_series", "time")
               .agg(F.map_from_entries(F.collect_list(field_e)).alias("fields"),
                    F.map_from_entries(F.collect_list(flag_e)).alias("flags"),
                    F.map_from_entries(F.collect_list(field_o)).alias("_field_order"),
                    F.map_from_entries(F.collect_list(flag_o)).alias("_flag_order"),
                    F.sum(F.when(F.col("_kind") == "w", F.col("_n"))).alias("writes"),
                    F.first("_tags", ignorenulls=True).alias("_tags")))
    return grouped.withColumn("tags", F.map_from_entries("_tags"))


def merge_points(points: DataFrame, keep_order: bool = False) -> DataFrame:
    """Apply the overwrite rule to points carrying ingest_ts and their position.

    ``writes`` counts the distinct event positions merged into the row, so producer retries collapse
    into one row with writes 2 or more.  With ``keep_order`` the per-key winning write order is kept in
    ``_field_order`` / ``_flag_order`` for later upserts.
    """
    merged = merge_entries(_entries(points))
    cols = MERGED_COLUMNS + (["_field_order", "_flag_order"] if keep_order else [])
    return merged.select(*cols)


def merged_as_entries(merged: DataFrame) -> DataFrame:
    """Stored merged rows (with their per-key order) back into long form.

    Rows of one point that stem from separate merges are told apart by ``load``, where the rows have it.
    """
    load = F.col("load") if "load" in merged.columns else None
    write = _entry(F.lit(None), "w", load, writes=F.col("writes"), tags=series_key(F.col("tags")))
    return _long_form(merged, lambda key: F.col("_field_order")[key], lambda key: F.col("_flag_order")[key], write)


def upsert_merged(stored: DataFrame, batch_points: DataFrame) -> DataFrame:
    """Merged rows equal to merging everything in ``stored`` plus the new points.

    ``stored`` must carry the per-key order columns (see ``merge_points(keep_order=True)``).
    Only groups the batch touches need rewriting; callers restrict ``stored`` accordingly.
    """
    entries = merged_as_entries(stored).unionByName(_entries(batch_points))
    return merge_entries(entries).select(*MERGED_COLUMNS, "_field_order", "_flag_order")


def merge_stored(merged: DataFrame) -> DataFrame:
    """One row per point from rows merged separately (``load`` names each merge) over disjoint sets of events."""
    return merge_entries(merged_as_entries(merged)).select(*MERGED_COLUMNS, "_field_order", "_flag_order")


def apply_retention(points: DataFrame, now: datetime, duration: timedelta = timedelta(days=2)) -> DataFrame:
    """Points whose time is at or after ``now - duration``; future points are kept."""
    return points.where(F.col("time") >= F.lit(now - duration))


def _field_rows(merged: DataFrame) -> DataFrame:
    return merged.select("measurement", F.col("tags")["host"].alias("host"),
                         F.col("tags")["kind"].alias("kind"), "tags", "time",
                         F.explode("fields").alias("field", "value"))


def hourly_rollup(merged: DataFrame) -> DataFrame:
    """Hourly min, max, mean, count and last value per measurement, host, kind and field."""
    rows = _field_rows(merged).withColumn("hour", utc_hour(F.col("time")))
    return (rows.groupBy("measurement", "host", "kind", "field", "hour")
            .agg(F.count(F.lit(1)).alias("samples"),
                 F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"),
                 F.avg("value").alias("mean_value"),
                 F.max_by("value", F.struct("time", "value")).alias("last_value")))


def gapfill_hourly(merged: DataFrame, start: datetime, end_hour: datetime) -> DataFrame:
    """One value per series (measurement, host, kind, field) and hour, from the series' first hour
    with a value through ``end_hour``; empty hours carry the previous value (``filled``).

    Each hour that has a value expands into itself plus the empty hours up to the next hour with
    a value (or ``end_hour``), so no grid is built and joined.
    """
    end_excl = end_hour + timedelta(hours=1)
    rows = (_field_rows(merged)
            .where((F.col("time") >= F.lit(start)) & (F.col("time") < F.lit(end_excl))
                   & F.col("host").isNotNull() & F.col("kind").isNotNull())
            .withColumn("hour", utc_hour(F.col("time"))))
    series = ["measurement", "host", "kind", "field"]
    hourly = (rows.groupBy(*series, "hour")
              .agg(F.max_by("value", F.struct("time", "value")).alias("value")))
    w = Window.partitionBy(*series).orderBy("hour")
    one_hour = F.expr("INTERVAL 1 HOUR")
    upto = F.coalesce(F.lead("hour").over(w) - one_hour, F.lit(end_hour))
    spans = hourly.select(*series, F.col("hour").alias("_h"), "value", upto.alias("_upto"))
    out = spans.select(*series, "value", "_h",
                       F.explode(F.sequence(F.col("_h"), F.col("_upto"), one_hour)).alias("hour"))
    return out.select(*series, "hour", "value", (F.col("hour") != F.col("_h")).alias("filled"))


def series_last_value(merged: DataFrame) -> DataFrame:
    """Latest value of every field of every series."""
    rows = merged.select("measurement", series_key(F.col("tags")).alias("_series"), "time",
                         F.explode("fields").alias("field", "value"))
    last = (rows.groupBy("measurement", "_series", "field")
            .agg(F.max_by(F.struct("time", "value"), F.col("time")).alias("_l")))
    return last.select("measurement", F.map_from_entries("_series").alias("tags"), "field",
                       F.col("_l.time").alias("time"), F.col("_l.value").alias("value"))
