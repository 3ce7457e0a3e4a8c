"""Bulk index requests cut on executors: at most N actions or B bytes per request, and a partial
request is flushed once its first line has waited T seconds."""

from __future__ import annotations

import math
import time

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from telemetra.session import stored
from telemetra.sinks.transport import SentRequests, send_with_retries

MAX_ACTIONS = 20_000
MAX_BYTES = 50 * 1024 * 1024
FLUSH_SECONDS = 3.0

REQUEST_REPORT = T.StructType([
    T.StructField("task_request", T.LongType()),
    T.StructField("actions", T.LongType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("first_stream", T.StringType()),
    T.StructField("first_partition", T.IntegerType()),
    T.StructField("first_offset", T.LongType()),
])


def _request_writer(transport, max_actions, max_bytes, flush_s, retries, sent):
    headers = {"Content-Type": "application/x-ndjson"}

    def run(frames):
        seq = 0
        parts, size, first, started = [], 0, None, None

        def flush():
            nonlocal seq, parts, size, first, started
            body = b"".join(parts)

            def send(headers):
                return seq, len(parts), len(body), send_with_retries(transport, body, headers, retries), *first

            out = sent.send(seq, headers, send) if sent else send(headers)
            seq += 1
            parts, size, first, started = [], 0, None, None
            return out

        for pdf in frames:
            rows = []
            for s, p, o, action, line in zip(pdf["stream"], pdf["partition"], pdf["offset"],
                                             pdf["action"], pdf["source_line"]):
                item = (action + "\n" + line + "\n").encode("utf-8")
                if parts and size + len(item) > max_bytes:
                    rows.append(flush())
                if not parts:
                    first, started = (s, int(p), int(o)), time.monotonic()
                parts.append(item)
                size += len(item)
                if len(parts) >= max_actions or time.monotonic() - started >= flush_s:
                    rows.append(flush())
            if rows:
                yield pd.DataFrame(rows, columns=REQUEST_REPORT.fieldNames())
        if parts:
            yield pd.DataFrame([flush()], columns=REQUEST_REPORT.fieldNames())

    return run


def send_bulk_requests(lines: DataFrame, transport, max_actions: int = MAX_ACTIONS,
                       max_bytes: int = MAX_BYTES, flush_seconds: float = FLUSH_SECONDS,
                       retries: int = 3, sent: SentRequests | None = None) -> DataFrame:
    """Send bulk lines (action + source per document) as requests; one stored report row per request.

    The requests are sent by this call; reading the report sends nothing again.  With ``sent``, neither does a
    repeated call for the same batch; requests are then cut by size alone, not by time.
    """
    lines = lines.select("stream", "partition", "offset", "action", "source_line")
    if sent:
        lines, max_actions, max_bytes = sent.deal(lines, max_actions, max_bytes)
        flush_seconds = math.inf
    return stored(lines.mapInPandas(
        _request_writer(transport, max_actions, max_bytes, flush_seconds, retries, sent), REQUEST_REPORT), "requests")
