"""Time-series rows stored in fixed time chunks (seven days by default, aligned to the epoch).

Every load writes one folder per chunk, ``chunk_day=<epoch day of the chunk's start>``, so that time-range reads,
retention and merging touch only the chunks they need.  The table's commits say which folders are live: a job that
stops part-way leaves the table as it was, and readers never change it.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.timecols import MICROS_PER_DAY, floor_micros
from telemetra.sinks.snapshots import Snapshots

DEFAULT_CHUNK = timedelta(days=7)
FILE_BYTES = 128 << 20
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _chunk_days(chunk: timedelta) -> int:
    days = chunk.total_seconds() / 86400
    if days != int(days) or days < 1:
        raise ValueError("chunk must be a whole number of days")
    return int(days)


def with_chunk(df: DataFrame, chunk: timedelta = DEFAULT_CHUNK) -> DataFrame:
    """Add ``chunk``: start of the epoch-aligned interval holding ``time``."""
    return df.withColumn("chunk", floor_micros(F.col("time"), _chunk_days(chunk) * MICROS_PER_DAY))


def _stage(table: Snapshots, rows: DataFrame, days: int) -> dict:
    start = floor_micros(F.col("time"), days * MICROS_PER_DAY)
    return table.write(rows.withColumn("chunk_day", (F.unix_micros(start) / F.lit(MICROS_PER_DAY)).cast("long")), by="chunk_day")


def write_chunked(df: DataFrame, path: str, batch_id: int, chunk: timedelta = DEFAULT_CHUNK, writer: str = "") -> None:
    """Add one micro-batch; a batch of the same ``writer`` that is in the table already changes nothing."""
    table, days = Snapshots(df.sparkSession, path), _chunk_days(chunk)
    if table.state["about"].get("chunk_days", days) != days:
        raise ValueError(f"{path} is stored in chunks of {table.state['about']['chunk_days']} days")
    if not table.holds(writer, batch_id):
        table.commit(_stage(table, df, days), batch=(writer, batch_id), about={"chunk_days": days})


def _open(spark: SparkSession, path: str) -> tuple[Snapshots, int]:
    """A table and the days in its chunks."""
    table = Snapshots(spark, path)
    if "chunk_days" not in table.state["about"]:
        raise ValueError(f"{path} is not a chunked table written by this library")
    return table, table.state["about"]["chunk_days"]


def stored_chunk(spark: SparkSession, path: str) -> timedelta:
    """The chunk size a table was written with."""
    return timedelta(days=_open(spark, path)[1])


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """All stored rows with their ``chunk`` start."""
    table, days = _open(spark, path)
    return with_chunk(table.read(), timedelta(days=days))


def read_time_range(spark: SparkSession, path: str, start: datetime, end: datetime) -> DataFrame:
    """Rows with start <= time < end, opening only chunks that overlap the range."""
    table, days = _open(spark, path)
    overlapping = [f for f, part in table.live().items() if _EPOCH + timedelta(int(part)) < end and _EPOCH + timedelta(int(part) + days) > start]
    rows = table.read(folders=overlapping).where((F.col("time") >= F.lit(start)) & (F.col("time") < F.lit(end)))
    return with_chunk(rows, timedelta(days=days))


def drop_expired_chunks(spark: SparkSession, path: str, cutoff: datetime) -> dict:
    """Retention: chunks that end at or before ``cutoff`` go whole, the chunk holding it keeps its rows from there on.

    Both happen in one commit.  Returns the epoch days of the chunks dropped and rewritten.  Files that this
    process wrote are deleted, others are left to the table's owner.
    """
    table, days = _open(spark, path)
    live = table.live()
    starts = {folder: _EPOCH + timedelta(int(part)) for folder, part in live.items()}
    dropped = [f for f, start in starts.items() if start + timedelta(days) <= cutoff]
    boundary = [f for f, start in starts.items() if start < cutoff < start + timedelta(days)]
    rows = table.read(folders=boundary) if boundary else None
    changes = []
    if rows is not None and not rows.where(F.col("time") < F.lit(cutoff)).isEmpty():
        changes.append(_stage(table, rows.where(F.col("time") >= F.lit(cutoff)), days))
    else:
        boundary = []
    if dropped or boundary:
        table.commit(*changes, remove=dropped + boundary)
        table.delete_unused()
    of = lambda folders: sorted({int(live[f]) for f in folders})
    return {"dropped": of(dropped), "rewritten": of(boundary)}


def file_counts(spark: SparkSession, path: str) -> DataFrame:
    """Number of data files of each ``chunk``."""
    table, _ = _open(spark, path)
    start = F.timestamp_micros(F.col("part").cast("long") * MICROS_PER_DAY)
    return table.files().groupBy(start.alias("chunk")).agg(F.count("*").alias("files"))


def compact(spark: SparkSession, path: str, file_bytes: int = FILE_BYTES) -> int:
    """Merge small files of each chunk into files of about ``file_bytes``; returns the number of merges.

    Only folders whose files are less than half full on average are rewritten, chunk by chunk, each in one commit.
    Merged files may turn out smaller than their parts together, so merging goes on until it would save no file.
    A second run therefore changes nothing.
    """
    table, days = _open(spark, path)
    merges = 0
    while True:
        folders = table.files().groupBy("part", "folder").agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
        small = folders.where(F.col("bytes") < F.col("files") * (file_bytes / 2))
        chunks = small.groupBy("part").agg(F.sum("files").alias("files"), F.sum("bytes").alias("bytes"), F.collect_list("folder").alias("folders"))
        todo = [(c, math.ceil(c["bytes"] / file_bytes)) for c in chunks.where(F.col("files") > F.ceil(F.col("bytes") / file_bytes)).collect()]
        if not todo:
            return merges
        for chunk, files in todo:
            table.commit(_stage(table, table.read(folders=chunk["folders"]).coalesce(files), days), remove=chunk["folders"])
            merges += 1


def delete_unused(spark: SparkSession, path: str) -> list[str]:
    """Delete files of this process's own loads that merging or retention took out of the table."""
    return Snapshots(spark, path).delete_unused()
