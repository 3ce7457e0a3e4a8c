"""Time-series store text protocol: one line per point, sent in gzipped batches.

A line is ``measurement[,tag=value...] field=value[,...] time_ms``.  Tags with empty values are
omitted; tags and fields are sorted by key (code point order); comma and space are escaped in the
measurement, and comma, space and '=' in keys and tag values.  Numbers are written in a form that
reads back as the same double; booleans as true/false; time in epoch milliseconds.
"""

from __future__ import annotations

import gzip
import math
import time

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetra.schemas import POSITION
from telemetra.session import stored
from telemetra.sinks.transport import SentRequests, send_with_retries

BATCH_POINTS = 5000
FLUSH_SECONDS = 0.5


def _escape(col: Column, chars: str) -> Column:
    return F.regexp_replace(col, f"([{chars}])", r"\\$1")


def escape_measurement(col: Column) -> Column:
    return _escape(col, ", ")


def escape_key(col: Column) -> Column:
    return _escape(col, ", =")


def series_text(measurement: Column, tags: Column) -> Column:
    entries = F.filter(F.sort_array(F.map_entries(tags)), lambda e: e["value"] != "")
    parts = F.transform(entries, lambda e: F.concat(F.lit(","), escape_key(e["key"]), F.lit("="),
                                                    escape_key(e["value"])))
    return F.concat(escape_measurement(measurement), F.array_join(parts, ""))


def field_text(fields: Column, flags: Column) -> Column:
    num = F.transform(F.map_entries(fields), lambda e: F.struct(e["key"].alias("k"), e["value"].cast("string").alias("v")))
    bools = F.transform(F.map_entries(flags), lambda e: F.struct(e["key"].alias("k"), e["value"].cast("string").alias("v")))
    items = F.sort_array(F.concat(num, bools))
    return F.array_join(F.transform(items, lambda e: F.concat(escape_key(e["k"]), F.lit("="), e["v"])), ",")


def encode_lines(points: DataFrame) -> DataFrame:
    """Protocol line per point: position, series text, full line and epoch-ms time."""
    time_ms = F.unix_millis(F.col("time"))
    series = series_text(F.col("measurement"), F.col("tags"))
    out = points.select(*POSITION, series.alias("series"), field_text(F.col("fields"), F.col("flags")).alias("_f"),
                        time_ms.alias("time_ms"))
    line = F.concat_ws(" ", F.col("series"), F.col("_f"), F.col("time_ms").cast("string"))
    return out.select(*POSITION, "series", line.alias("line"), "time_ms")


BATCH_REPORT = T.StructType([
    T.StructField("task_batch", T.LongType()),
    T.StructField("points", T.LongType()),
    T.StructField("raw_bytes", T.LongType()),
    T.StructField("gzip_bytes", T.LongType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("first_stream", T.StringType()),
    T.StructField("first_partition", T.IntegerType()),
    T.StructField("first_offset", T.LongType()),
])


def _batch_writer(transport, batch_points: int, flush_s: float, retries: int, precision: str,
                  compress: bool, sent: SentRequests | None):
    headers = {"Content-Type": "text/plain; charset=utf-8", "X-Precision": precision}
    if compress:
        headers["Content-Encoding"] = "gzip"

    def run(frames):
        seq = 0
        pending, first, started = [], None, None

        def flush():
            nonlocal seq, pending, first, started
            body = ("\n".join(pending) + "\n").encode("utf-8")
            gz = gzip.compress(body) if compress else body

            def send(headers):
                return seq, len(pending), len(body), len(gz), send_with_retries(transport, gz, headers, retries), *first

            out = sent.send(seq, headers, send) if sent else send(headers)
            seq += 1
            pending, first, started = [], None, None
            return out

        for pdf in frames:
            rows = []
            for stream, part, off, line in zip(pdf["stream"], pdf["partition"], pdf["offset"], pdf["line"]):
                if not pending:
                    first, started = (stream, int(part), int(off)), time.monotonic()
                pending.append(line)
                if len(pending) >= batch_points or time.monotonic() - started >= flush_s:
                    rows.append(flush())
            if rows:
                yield pd.DataFrame(rows, columns=BATCH_REPORT.fieldNames())
        if pending:
            yield pd.DataFrame([flush()], columns=BATCH_REPORT.fieldNames())

    return run


def write_point_batches(lines: DataFrame, transport, batch_points: int = BATCH_POINTS,
                        flush_seconds: float = FLUSH_SECONDS, retries: int = 5,
                        gzip_body: bool = True, sent: SentRequests | None = None) -> DataFrame:
    """Send protocol lines in requests of at most ``batch_points`` lines (gzipped unless
    ``gzip_body`` is false), flushing a partial request once ``flush_seconds`` passed since its
    first line.  Each task sends its own partition's lines.  The requests are sent by this call; the
    result is the stored report, one row per request, and reading it sends nothing again.  With ``sent``,
    neither does a repeated call for the same batch; requests are then cut by size alone, not by time."""
    lines = lines.select(*POSITION, "line")
    if sent:
        lines, batch_points, _ = sent.deal(lines, batch_points)
        flush_seconds = math.inf
    return stored(lines.mapInPandas(
        _batch_writer(transport, batch_points, flush_seconds, retries, "ms", gzip_body, sent), BATCH_REPORT), "requests")
