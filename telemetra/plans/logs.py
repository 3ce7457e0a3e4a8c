"""Named jobs over the raw logs: scans, cuts, bounds, load, validation, retries, lag."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from telemetra.operators import logstats
from telemetra.plans.common import log, table
from telemetra.sources import positions as pos
from telemetra.sources.tables import read_all_logs

METRIC_STREAMS = ("plant-a/metrics", "plant-b/metrics")


def all_logs(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    """The union of the four logs, each scan pruned to ``columns``."""
    return read_all_logs(spark, folder, columns)


def stream_scan(spark: SparkSession, folder: str, stream: str = "plant-b/metrics",
                streaming: bool = False) -> DataFrame:
    """Every event of one stream, envelope unchanged; an unknown stream name reads as empty.
    With ``streaming`` the same scan is returned as a streaming DataFrame."""
    if streaming:
        from telemetra.sources.tables import table_path
        from telemetra.streaming.runner import read_log_stream

        return pos.stream_scan(read_log_stream(spark, table_path(folder, "metric_log")), stream)
    return pos.stream_scan(log(spark, folder, "metric_log", spread_out=False), stream)


def stream_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Per stream partition of all logs: head, tail (next offset to write), events and ingest-time span."""
    return pos.stream_bounds(all_logs(spark, folder, ["stream", "partition", "offset", "ingest_ts"]))


def read_from_position(spark: SparkSession, folder: str, reader_group: str = "points-writer",
                       streams=METRIC_STREAMS) -> DataFrame:
    """Events of the given streams from a consumer group's saved start cut onward; partitions without a saved position from the head."""
    cut = pos.Cut.from_table(table(spark, folder, "reader_positions"), reader_group, streams)
    return pos.read_from_cut(log(spark, folder, "metric_log", spread_out=False), streams, cut)


def bounded_replay(spark: SparkSession, folder: str, start_group: str = "audit-replay",
                   end_group: str = "points-writer", streams=METRIC_STREAMS) -> DataFrame:
    """Events between one group's saved positions (start, inclusive) and another's (end, exclusive); partitions without an end are skipped."""
    positions = table(spark, folder, "reader_positions")
    start = pos.Cut.from_table(positions, start_group, streams)
    end = pos.Cut.from_table(positions, end_group, streams)
    return pos.read_between_cuts(log(spark, folder, "metric_log", spread_out=False), streams, start, end)


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per consumer group and partition of the streams it reads: saved position, tail, pending events, position beyond tail."""
    return logstats.consumer_lag(all_logs(spark, folder, ["stream", "partition", "offset"]),
                                 table(spark, folder, "reader_positions"))


def partition_load(spark: SparkSession, folder: str) -> DataFrame:
    """Events, payload bytes, share of the stream and largest payload per partition, to spot hot partitions."""
    return logstats.partition_load(all_logs(spark, folder, ["stream", "partition", "payload"]))


def envelope_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Envelope checks per partition: repeated positions, ingest-time regressions, null and empty payloads."""
    return logstats.envelope_validation(all_logs(spark, folder))


def replayed_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads written at two or more offsets of one partition (producer retries)."""
    return logstats.replayed_payloads(all_logs(spark, folder))


def time_to_position(spark: SparkSession, folder: str,
                     at: datetime = datetime(2026, 3, 10, tzinfo=timezone.utc)) -> DataFrame:
    """A start cut for a wall-clock moment: per partition the first offset ingested at or after it, else the tail."""
    return pos.time_to_position(all_logs(spark, folder, ["stream", "partition", "offset", "ingest_ts"]), at)


# Expected-result SQL (DuckDB) for the log jobs, over views named like the tables.
STREAM_SCAN_SQL = """
SELECT stream, "partition", "offset", ingest_ts, payload FROM metric_log WHERE stream = 'plant-b/metrics'
"""

_ALL_LOGS = """(SELECT * FROM metric_log UNION ALL SELECT * FROM tag_log
  UNION ALL SELECT * FROM report_log UNION ALL SELECT * FROM doc_log)"""

STREAM_BOUNDS_SQL = f"""
SELECT stream, "partition", min("offset") AS head, max("offset") + 1 AS tail, count(*) AS events,
       min(ingest_ts) AS first_ingest, max(ingest_ts) AS last_ingest
FROM {_ALL_LOGS} GROUP BY stream, "partition"
"""

READ_FROM_POSITION_SQL = """
SELECT m.stream, m."partition", m."offset", m.ingest_ts, m.payload
FROM metric_log m
LEFT JOIN (SELECT DISTINCT stream, "partition", position FROM reader_positions
           WHERE reader_group = 'points-writer') c
  ON c.stream = m.stream AND c."partition" = m."partition"
WHERE m.stream IN ('plant-a/metrics', 'plant-b/metrics')
  AND (c.position IS NULL OR m."offset" >= c.position)
"""

BOUNDED_REPLAY_SQL = """
SELECT m.stream, m."partition", m."offset", m.ingest_ts, m.payload
FROM metric_log m
JOIN (SELECT DISTINCT stream, "partition", position FROM reader_positions
      WHERE reader_group = 'points-writer' AND position IS NOT NULL) e
  ON e.stream = m.stream AND e."partition" = m."partition"
LEFT JOIN (SELECT DISTINCT stream, "partition", position FROM reader_positions
           WHERE reader_group = 'audit-replay') s
  ON s.stream = m.stream AND s."partition" = m."partition"
WHERE m.stream IN ('plant-a/metrics', 'plant-b/metrics')
  AND m."offset" < e.position AND (s.position IS NULL OR m."offset" >= s.position)
"""

CONSUMER_LAG_SQL = f"""
WITH logs AS {_ALL_LOGS},
bounds AS (SELECT stream, "partition", max("offset") + 1 AS tail FROM logs GROUP BY ALL),
saved AS (SELECT reader_group, stream, "partition", max(position) AS position
          FROM reader_positions GROUP BY ALL),
frame AS (SELECT g.reader_group, b.stream, b."partition", s.position, b.tail
          FROM (SELECT DISTINCT reader_group, stream FROM saved) g
          JOIN bounds b ON b.stream = g.stream
          LEFT JOIN saved s ON s.reader_group = g.reader_group AND s.stream = b.stream
                           AND s."partition" = b."partition")
SELECT f.reader_group, f.stream, f."partition", f.position, f.tail,
       (SELECT count(*) FROM logs l WHERE l.stream = f.stream AND l."partition" = f."partition"
          AND (f.position IS NULL OR l."offset" >= f.position)) AS pending,
       coalesce(f.position > f.tail, false) AS beyond_tail
FROM frame f
"""

PARTITION_LOAD_SQL = f"""
WITH per AS (
  SELECT stream, "partition", count(*) AS events, sum(coalesce(octet_length(payload), 0)) AS bytes,
         max(coalesce(octet_length(payload), 0)) AS max_payload
  FROM {_ALL_LOGS} GROUP BY ALL)
SELECT stream, "partition", events, bytes, events / sum(events) OVER (PARTITION BY stream) AS share,
       max_payload
FROM per
"""

TIME_TO_POSITION_SQL = f"""
SELECT stream, "partition",
       coalesce(min("offset") FILTER (WHERE ingest_ts >= TIMESTAMPTZ '2026-03-10 00:00:00+00'),
                max("offset") + 1) AS position,
       min("offset") FILTER (WHERE ingest_ts >= TIMESTAMPTZ '2026-03-10 00:00:00+00') IS NULL AS at_tail
FROM {_ALL_LOGS} GROUP BY ALL
"""

REPLAYED_PAYLOADS_SQL = f"""
SELECT stream, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "offset") AS copies, arg_min(ingest_ts, "offset") AS first_ingest,
       arg_max(ingest_ts, "offset") AS last_ingest
FROM {_ALL_LOGS} WHERE payload IS NOT NULL
GROUP BY stream, "partition", payload HAVING count(DISTINCT "offset") >= 2
"""

ENVELOPE_VALIDATION_SQL = f"""
WITH l AS {_ALL_LOGS},
w AS (SELECT *, max(ingest_ts) OVER (PARTITION BY stream, "partition" ORDER BY "offset"
                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM l)
SELECT stream, "partition", count(*) AS events,
       count(*) - count(DISTINCT "offset") AS duplicate_positions,
       count(*) FILTER (WHERE ingest_ts < before) AS out_of_order,
       count(*) FILTER (WHERE payload IS NULL) AS null_payloads,
       count(*) FILTER (WHERE octet_length(payload) = 0) AS empty_payloads
FROM w GROUP BY stream, "partition"
"""

RAW_STREAM_ARCHIVE_SQL = """
SELECT stream, "partition", "offset", ingest_ts, payload FROM metric_log
"""
