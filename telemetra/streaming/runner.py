"""Resumable reading of an envelope log as a stream.

Read progress lives in the checkpoint folder; a restart with the same checkpoint continues where
the previous run stopped.  A start cut (``"head"``, ``"tail"`` or a :class:`Cut`) is resolved once,
at first launch, and saved beside the checkpoint, so a restart never recomputes it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.text import decode_utf8
from telemetra.schemas import ENVELOPE, POSITION
from telemetra.session import prepare_session
from telemetra.sinks import fs
from telemetra.sources.positions import Cut, end_condition, start_condition, tail_cut
from telemetra.sources.tables import as_envelope


def stream_source_path(spark: SparkSession, path: str) -> str:
    """Streaming file sources need a folder or a glob; a single file, in whatever store, is matched by a glob."""
    if path.endswith(".parquet") and fs.is_file(spark, path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A log folder as a stream of envelope rows.  A log that does not exist yet is created
    empty, so a job can start before the first event arrives."""
    if not fs.exists(spark, path):
        fs.mkdirs(spark, path)
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return as_envelope(reader.parquet(stream_source_path(spark, path)))


def _cut_file(checkpoint: str) -> str:
    return checkpoint.rstrip("/") + ".start-cut.json"


def resolve_start(spark: SparkSession, log_path: str, checkpoint: str, start, streams=None) -> Cut | None:
    """The start cut of a job, computed at first launch and read back on every restart."""
    path = _cut_file(checkpoint)
    if fs.exists(spark, path):
        saved = fs.read_json(spark, path)
        return Cut({(s, int(p)): o for s, p, o in saved["offsets"]}) if saved["offsets"] is not None else None
    if start == "head" or start is None:
        cut = None
    elif start == "tail":
        log = as_envelope(spark.read.schema(ENVELOPE).parquet(log_path))
        if streams:
            log = log.where(F.col("stream").isin(list(streams)))
        cut = tail_cut(log)
    elif isinstance(start, Cut):
        cut = start
    else:
        raise ValueError("start must be 'head', 'tail' or a Cut")
    offsets = None if cut is None else [[s, p, o] for (s, p), o in sorted(cut.offsets.items())]
    fs.write_json(spark, path, {"offsets": offsets})
    return cut


# Files per micro-batch.  A backfill over a large log runs as many bounded micro-batches (each
# checkpointed) instead of one batch holding the whole log.
MAX_FILES_PER_BATCH = 1000


def run_log_job(spark: SparkSession, log_path: str, checkpoint: str, process_batch,
                streams=None, start="tail", echo: bool | Callable[[Row], None] = False, trigger_seconds: float | None = None,
                max_files_per_batch: int = MAX_FILES_PER_BATCH, end: Cut | None = None):
    """Run ``process_batch(batch_df, batch_id)`` over the log from its saved progress.

    ``start`` is where a first launch begins: ``"tail"`` (the default: only events written from
    now on), ``"head"`` (all history) or a saved :class:`Cut`; later launches resume from the
    checkpoint and the start cut saved beside it.

    With ``trigger_seconds`` the job runs continuously on that interval and the handle is
    returned; otherwise it processes everything available now and returns after it stops.
    ``echo`` starts a side query in which the tasks print every raw event's text, or hand it to a given
    function; it does not touch what the main flow writes.  ``end`` bounds the read at an end cut (exclusive; partitions
    without an end position are skipped), so a replay between two cuts stops by itself.
    """
    prepare_session(spark)
    src = read_log_stream(spark, log_path, max_files_per_batch)
    cut = resolve_start(spark, log_path, checkpoint, start, streams)
    if streams:
        src = src.where(F.col("stream").isin(list(streams)))
    if cut is not None:
        src = src.where(start_condition(cut))
    if end is not None:
        src = src.where(end_condition(end))
    writer = src.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process_batch)
    writer = (writer.trigger(processingTime=f"{trigger_seconds} seconds") if trigger_seconds
              else writer.trigger(availableNow=True))
    query = writer.start()
    tap = None
    if echo:
        tap = tap_frame(src).writeStream.option("checkpointLocation", checkpoint.rstrip("/") + ".tap").foreach(echo if callable(echo) else print_event)
        tap = (tap if trigger_seconds else tap.trigger(availableNow=True)).start()
    if trigger_seconds:
        return query
    query.awaitTermination()
    if tap is not None:
        tap.awaitTermination()
    return query


def print_event(event: Row) -> None:
    """Write one event to the log of the task that read it."""
    print(event["stream"], event["partition"], event["offset"], event["text"], flush=True)


def tap_frame(log: DataFrame) -> DataFrame:
    """Raw events as text for inspection: position and decoded payload (null stays null)."""
    return log.select(*POSITION, decode_utf8(F.col("payload")).alias("text"))
