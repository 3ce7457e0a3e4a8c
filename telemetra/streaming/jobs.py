"""The ingest jobs.  Each writes into a job folder holding its stores; every store write is keyed
by the micro-batch id, so replaying a batch after a failure never duplicates."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetra.operators import documents, points, recovery, reports, tags
from telemetra.schemas import POINT, POSITION, REJECT, TAG_ROW
from telemetra.session import materialize
from telemetra.sinks import bulk, chunked, fs, jdbc, line_protocol
from telemetra.sinks.document_index import DocumentIndex
from telemetra.sinks.snapshots import Snapshots
from telemetra.sinks.transport import SentRequests
from telemetra.sources.tables import in_small_parts
from telemetra.streaming.runner import read_log_stream, run_log_job


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch", F.lit(int(batch_id))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))


def read_store(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A store written batch by batch, without its batch column; empty when nothing was written."""
    if not fs.exists(spark, path) or not any(
            name.startswith("batch=") for name in fs.list_dirs(spark, path)):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop("batch").select(*schema.fieldNames())


def _sent_requests(spark: SparkSession, folder: str | None, checkpoint: str, batch_id: int) -> SentRequests | None:
    """The record of a micro-batch's requests; a new checkpoint numbers its batches anew and has its own."""
    if folder is None:
        return None
    metadata = os.path.join(checkpoint, "metadata")
    load = fs.read_json(spark, metadata)["id"] if fs.exists(spark, metadata) else "load"
    return SentRequests(folder, batch_id, load)


POINT_SINKS = ("table", "points", "documents", "discard")

# Stored rejects of the points job keep the ingest time, which a point without a time of its own needs.
_QUARANTINE = T.StructType([*REJECT.fields[:3], T.StructField("ingest_ts", T.TimestampType()), *REJECT.fields[3:]])

READING_REJECT = T.StructType([*REJECT.fields[:3], T.StructField("pos", T.IntegerType()), *REJECT.fields[3:]])


class PointsIngest:
    """Metric stream -> time-series points, with rejects set aside and resumable progress.

    ``sink`` chooses where accepted points go: ``"table"`` (a Parquet point table in the job
    folder), ``"points"`` (protocol lines in gzipped batches through ``transport``),
    ``"documents"`` (one JSON document per point, bulk-indexed through ``transport``) or
    ``"discard"``.  Any other name fails before an event is read.

    ``sent_folder``, a path or URI that all executors can write, keeps a record of sent requests, so that a
    micro-batch repeated after a stop sends only those that are missing.
    """

    def __init__(self, spark: SparkSession, job_dir: str, sink: str = "table", transport=None,
                 index: str = "points", time_fallback: str = "ingest", sent_folder: str | None = None):
        if sink not in POINT_SINKS:
            raise ValueError(f"unknown sink {sink!r}; expected one of {POINT_SINKS}")
        if sink in ("points", "documents") and transport is None:
            raise ValueError(f"sink {sink!r} needs a transport")
        self.spark = spark
        self.sink, self.transport, self.index = sink, transport, index
        self.time_fallback, self.sent_folder = time_fallback, sent_folder
        # Points and rejects change together.
        self.store = Snapshots(spark, os.path.join(job_dir, "store"))
        self.requests_path = os.path.join(job_dir, "requests")
        self.checkpoint = os.path.join(job_dir, "checkpoint")

    def _deliver(self, good: DataFrame, batch_id: int) -> list[dict]:
        """Send points to their sink; those for the point table are returned as a change of the store."""
        if self.sink == "table":
            return [self.store.write(good, "points")]
        sent = _sent_requests(self.spark, self.sent_folder, self.checkpoint, batch_id)
        if self.sink == "points":
            report = line_protocol.write_point_batches(line_protocol.encode_lines(good), self.transport, sent=sent)
            _write_batch(report, self.requests_path, batch_id)
        elif self.sink == "documents":
            docs = points.points_to_documents(good).withColumnRenamed("doc", "source")
            lines = documents.bulk_index_lines(docs, self.index)
            _write_batch(bulk.send_bulk_requests(lines, self.transport, sent=sent), self.requests_path, batch_id)
        return []

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        if self.store.holds(self.checkpoint, batch_id):
            return
        classified = points.classify_points(in_small_parts(batch), fallback=self.time_fallback).persist()
        good, bad = points.split_writable(classified, keep=["ingest_ts"])
        self.store.commit(*self._deliver(good, batch_id), self.store.write(bad, "rejects"), batch=(self.checkpoint, batch_id))
        classified.unpersist()

    def redrive(self) -> DataFrame:
        """Read quarantined malformed events once more, tolerantly, and return the points gained.

        They join the point table and their events leave the quarantine in one step; all other rejects stay.
        Running it again gains nothing.
        """
        if self.sink != "table":
            raise ValueError("only a job that keeps a point table can recover points into it")
        folders = self.store.live("rejects")
        held = self.store.read("rejects", folders, _QUARANTINE)
        again = recovery.recovered_points(in_small_parts(held.where(F.col("reason") == "malformed")))
        gained = materialize(points.split_writable(again)[0])
        if gained.isEmpty():
            return gained
        change = self.store.write(gained, "points")
        kept = self.store.write(held.join(gained, POSITION, "left_anti"), "rejects")
        self.store.commit(change, kept, remove=folders)
        return self.store.read("points", change["add"])

    def run(self, log_path: str, streams=None, start="tail", echo=False, trigger_seconds=None,
            max_files_per_batch: int = 1000, end=None):
        """Process the log at ``log_path`` from the saved progress (see ``run_log_job``)."""
        return run_log_job(self.spark, log_path, self.checkpoint, self._process, streams, start,
                           echo, trigger_seconds, max_files_per_batch, end)

    def points(self) -> DataFrame:
        return self.store.read("points", schema=POINT)

    def requests(self) -> DataFrame:
        """One row per request sent by the ``points`` or ``documents`` sink."""
        schema = line_protocol.BATCH_REPORT if self.sink == "points" else bulk.REQUEST_REPORT
        return read_store(self.spark, self.requests_path, schema)

    def rejects(self) -> DataFrame:
        return self.store.read("rejects", schema=_QUARANTINE).select(*REJECT.fieldNames())


class TagRowsIngest:
    """Device-tag stream -> six-column SQL rows (kept with positions in a row table, optionally
    also appended over JDBC).

    ``on_error="quarantine"`` sets undecodable events aside with a reason; ``"fail"`` stops the
    job at the first one, naming its position.  ``lossless=True`` keeps milliseconds and
    fractional values instead of whole seconds and truncated values.
    """

    def __init__(self, spark: SparkSession, job_dir: str, jdbc_url: str | None = None,
                 jdbc_table: str | None = None, on_error: str = "quarantine", lossless: bool = False):
        if on_error not in ("quarantine", "fail"):
            raise ValueError("on_error must be 'quarantine' or 'fail'")
        self.spark = spark
        self.on_error, self.lossless = on_error, lossless
        self.rows_path = os.path.join(job_dir, "rows")
        self.quarantine_path = os.path.join(job_dir, "quarantine")
        self.checkpoint = os.path.join(job_dir, "checkpoint")
        self.jdbc_url, self.jdbc_table = jdbc_url, jdbc_table

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        c = tags.set_aside_bad_times(tags.classify_tags(in_small_parts(batch)))
        if self.on_error == "fail":
            c = tags.fail_on_error(c)
        c = c.persist()
        good = c.where(F.col("error").isNull())
        rows = tags.to_lossless_rows(good) if self.lossless else tags.to_rows(good)
        _write_batch(rows, self.rows_path, batch_id)
        _write_batch(c.where(F.col("error").isNotNull())
                     .select(*POSITION, F.col("error").alias("reason"), "payload"),
                     self.quarantine_path, batch_id)
        if self.jdbc_url:
            jdbc.append_rows(rows.drop(*POSITION), self.jdbc_url, self.jdbc_table)
        c.unpersist()

    def run(self, log_path: str, streams=None, start="tail", trigger_seconds=None, end=None):
        """Process the log at ``log_path`` from the saved progress (see ``run_log_job``)."""
        return run_log_job(self.spark, log_path, self.checkpoint, self._process, streams, start,
                           False, trigger_seconds, end=end)

    def rows(self) -> DataFrame:
        return read_store(self.spark, self.rows_path, TAG_ROW)

    def quarantine(self) -> DataFrame:
        return read_store(self.spark, self.quarantine_path, REJECT)


class DocumentsIngest:
    """Event stream -> documents in the index (created with its mapping if absent).

    With a ``transport``, accepted documents are also sent as bulk index requests to a search
    service named ``index_name``.  By default documents carry no id, so a producer retry or a
    replay becomes a separate document; with ``position_ids`` each document's id is
    'stream/partition/offset' and a replay overwrites it.  With ``replace_index`` a first start
    drops what the index holds and recreates it with the mapping; a job that resumes from its
    checkpoint always keeps the index, also when it was stopped between replacing and loading.
    ``sent_folder`` records sent requests, as for the points job.
    """

    def __init__(self, spark: SparkSession, job_dir: str, mapping: dict = documents.DEFAULT_MAPPING,
                 transport=None, index_name: str = "events", position_ids: bool = False,
                 replace_index: bool = False, sent_folder: str | None = None):
        self.spark = spark
        self.index = DocumentIndex(spark, os.path.join(job_dir, "index"))
        self.rejects_path = os.path.join(job_dir, "rejects")
        self.requests_path = os.path.join(job_dir, "requests")
        self.checkpoint = os.path.join(job_dir, "checkpoint")
        self.mapping = documents.validate_mapping(mapping)
        self.transport, self.index_name = transport, index_name
        self.position_ids = position_ids
        self.replace_index, self.sent_folder = replace_index, sent_folder

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        c = documents.classify_documents(in_small_parts(batch), self.mapping).persist()
        ok = c.where(F.col("reason").isNull()).select(*POSITION, "source", *self.mapping.keys())
        if self.position_ids:
            keyed = ok.withColumn("doc_id", documents.position_id())
            self.index.upsert(keyed, bucket=documents.position_bucket(F.col("doc_id")))
        else:
            self.index.append(ok, batch_id, self.checkpoint)
        if self.transport is not None:
            lines = documents.bulk_index_lines(ok, self.index_name, with_id=self.position_ids)
            sent = _sent_requests(self.spark, self.sent_folder, self.checkpoint, batch_id)
            _write_batch(bulk.send_bulk_requests(lines, self.transport, sent=sent), self.requests_path, batch_id)
        _write_batch(c.where(F.col("reason").isNotNull()).select(*POSITION, "reason", "payload"),
                     self.rejects_path, batch_id)
        c.unpersist()

    def _prepare_index(self) -> None:
        """Create the index, or replace it exactly once for this checkpoint.

        A token saved beside the checkpoint before anything is dropped names this load.  The index remembers for
        which load it was replaced, so a stop at any point neither skips the replacement nor repeats it.
        """
        token_file, done_file = self.checkpoint + ".index-token.json", self.checkpoint + ".index-replaced.json"
        started = fs.exists(self.spark, token_file)
        if not self.replace_index or fs.exists(self.spark, done_file) or (not started and fs.exists(self.spark, os.path.join(self.checkpoint, "metadata"))):
            self.index.create_if_absent(self.mapping)
            return
        if not started:
            fs.write_json(self.spark, token_file, uuid.uuid4().hex)
        self.index.replace(self.mapping, fs.read_json(self.spark, token_file))
        fs.write_json(self.spark, done_file, True)

    def run(self, log_path: str, streams=None, start="tail", trigger_seconds=None, end=None, max_files_per_batch: int = 1000):
        """Process the log at ``log_path`` from the saved progress (see ``run_log_job``)."""
        self._prepare_index()
        return run_log_job(self.spark, log_path, self.checkpoint, self._process, streams, start,
                           False, trigger_seconds, max_files_per_batch, end)

    def documents(self) -> DataFrame:
        docs = self.index.read()
        return docs if docs is not None else self.spark.createDataFrame([], documents.DOCUMENT)

    def requests(self) -> DataFrame:
        """One row per bulk request sent (with a transport)."""
        return read_store(self.spark, self.requests_path, bulk.REQUEST_REPORT)

    def rejects(self) -> DataFrame:
        return read_store(self.spark, self.rejects_path, REJECT)


class ReportReadingsIngest:
    """Report stream -> flat readings -> seven-column rows in seven-day chunks."""

    def __init__(self, spark: SparkSession, job_dir: str, racks: DataFrame | None):
        self.spark = spark
        self.racks = racks
        self.table_path = os.path.join(job_dir, "table")
        self.rejects_path = os.path.join(job_dir, "rejects")
        self.checkpoint = os.path.join(job_dir, "checkpoint")

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        from telemetra.operators.parsing import parse_events

        parsed = parse_events(in_small_parts(batch)).persist()
        bad_reports = parsed.where(F.col("reason").isNotNull()).select(
            *POSITION, F.lit(None).cast("int").alias("pos"), "reason", "payload")
        readings = reports.flatten(reports.reports_from_parsed(parsed), self.racks).persist()
        rows = reports.readings_to_rows(readings)
        no_time = readings.where(~reports.has_time()).select(
            *POSITION, "pos", F.lit("bad_time").alias("reason"), F.lit(None).cast("binary").alias("payload"))
        chunked.write_chunked(rows, self.table_path, batch_id, writer=self.checkpoint)
        _write_batch(bad_reports.unionByName(no_time), self.rejects_path, batch_id)
        readings.unpersist()
        parsed.unpersist()

    def run(self, log_path: str, streams=None, start="tail", trigger_seconds=None, end=None, max_files_per_batch: int = 1000):
        """Process the log at ``log_path`` from the saved progress (see ``run_log_job``)."""
        return run_log_job(self.spark, log_path, self.checkpoint, self._process, streams, start,
                           False, trigger_seconds, max_files_per_batch, end)

    def table(self) -> DataFrame:
        return chunked.read_table(self.spark, self.table_path)

    def rejects(self) -> DataFrame:
        return read_store(self.spark, self.rejects_path, READING_REJECT)


def archive_raw(spark: SparkSession, log_path: str, archive_path: str, checkpoint: str) -> None:
    """Copy a log byte for byte into a folder of Parquet files; the file sink's own commit log
    makes a restart add no file twice."""
    q = (read_log_stream(spark, log_path).writeStream.format("parquet")
         .option("checkpointLocation", checkpoint).option("path", archive_path)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def reject_monitor(spark: SparkSession, log_path: str, out_path: str, checkpoint: str,
                   max_files_per_batch: int = 1000) -> None:
    """Running count of rejected metric events per stream, partition and reason.

    The counts are streaming state kept in the checkpoint; each micro-batch rewrites the snapshot
    table with the complete current counts.
    """
    from telemetra.session import prepare_session

    prepare_session(spark)
    rejects = points.json_rejects(read_log_stream(spark, log_path, max_files_per_batch))
    counts = (rejects.groupBy("stream", "partition", "reason")
              .agg(F.count(F.lit(1)).alias("rejects"), F.max("offset").alias("last_offset")))

    def snapshot(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(out_path)

    q = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(snapshot).trigger(availableNow=True).start())
    q.awaitTermination()
