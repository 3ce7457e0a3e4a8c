"""Named jobs that run the ingest streams and stores; each works in a fresh folder below the
session's shared work folder and returns what it reads back from the store."""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.timecols import utc_date
from telemetra.operators import documents as doc_ops
from telemetra.operators import points as point_ops
from telemetra.operators import reports as report_ops
from telemetra.operators import tags as tag_ops
from telemetra.plans import documents as doc_plans
from telemetra.plans import points as point_plans
from telemetra.plans.common import log, table
from telemetra.plans.unified import numeric_readings
from telemetra.schemas import POSITION
from telemetra.session import materialize, new_run_dir
from telemetra.sinks import bulk, chunked, fs, jdbc, line_protocol
from telemetra.sinks.document_index import DocumentIndex
from telemetra.sinks.keyed import KeyedTable
from telemetra.sinks.point_store import PointStore
from telemetra.sinks.transport import FileTransport
from telemetra.sources.tables import table_path
from telemetra.streaming import jobs
from telemetra.streaming.merge import LatenessMerge
from telemetra.streaming.runner import tap_frame

SPLIT_AT = datetime(2026, 3, 8, tzinfo=timezone.utc)


def points_ingest(spark: SparkSession, folder: str, stream: str = "plant-a/metrics") -> DataFrame:
    """Whole points job over one metric stream, from the head; returns the point table."""
    job = jobs.PointsIngest(spark, new_run_dir(spark, "points-ingest"))
    job.run(table_path(folder, "metric_log"), streams=[stream], start="head")
    return job.points().select(*point_ops.POINT_OUTPUT)


def points_redrive(spark: SparkSession, folder: str) -> DataFrame:
    """Points gained from quarantined malformed metric events by a more tolerant reading, moved into the point table."""
    job = jobs.PointsIngest(spark, new_run_dir(spark, "points-redrive"))
    job.run(table_path(folder, "metric_log"), start="head")
    return job.redrive().select(*point_ops.POINT_OUTPUT)


def _derby_tag_table(spark: SparkSession) -> str:
    """An empty SQL row table in an in-process Derby database (stand-in for the production
    server, which is reached with the same JDBC writer); returns its URL."""
    url = f"jdbc:derby:memory:telemetra_{uuid.uuid4().hex[:10]};create=true"
    ddl = ('CREATE TABLE tag_rows ("time" TIMESTAMP, "tagname" CLOB, '
           '"devicename" CLOB, "deviceid" CLOB, "value" DOUBLE, "success" BOOLEAN)')
    conn = spark.sparkContext._jvm.java.sql.DriverManager.getConnection(url)
    try:
        conn.createStatement().execute(ddl)
    finally:
        conn.close()
    return url


def points_ingest_all_streams(spark: SparkSession, folder: str) -> DataFrame:
    """The points job over every stream of the metric log in one run, one measurement per stream."""
    job = jobs.PointsIngest(spark, new_run_dir(spark, "points-ingest-all"))
    job.run(table_path(folder, "metric_log"), start="head")
    return job.points().select(*point_ops.POINT_OUTPUT)


def tag_rows_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The rows job run as a stream: SQL rows stored, undecodable events quarantined."""
    job = jobs.TagRowsIngest(spark, new_run_dir(spark, "tag-rows-ingest"),
                             jdbc_url=_derby_tag_table(spark), jdbc_table="tag_rows")
    job.run(table_path(folder, "tag_log"), start="head")
    return job.rows().select(*POSITION, "time", "tagname", "devicename", "deviceid", "value", "success")


def documents_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The documents job run as a stream: index created if absent, every accepted event indexed."""
    run = new_run_dir(spark, "documents-ingest")
    job = jobs.DocumentsIngest(spark, run, transport=FileTransport(os.path.join(run, "bodies")),
                               index_name="plant-a-events")
    job.run(table_path(folder, "doc_log"), start="head")
    return job.documents().select(*POSITION, "source", "id", "t", "v")


def report_readings_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The report job run as a stream: readings stored as rows in seven-day chunks."""
    job = jobs.ReportReadingsIngest(spark, new_run_dir(spark, "report-readings-ingest"),
                                    table(spark, folder, "racks"))
    job.run(table_path(folder, "report_log"), start="head")
    return job.table()


def raw_stream_archive(spark: SparkSession, folder: str) -> DataFrame:
    """A byte-exact streaming copy of the metric log into an archive folder, read back."""
    run = new_run_dir(spark, "raw-archive")
    archive = os.path.join(run, "archive")
    jobs.archive_raw(spark, table_path(folder, "metric_log"), archive, os.path.join(run, "checkpoint"))
    return spark.read.parquet(archive)


def streaming_reject_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Running reject counts per partition and reason, kept as streaming state."""
    run = new_run_dir(spark, "reject-monitor")
    out = os.path.join(run, "counts")
    jobs.reject_monitor(spark, table_path(folder, "metric_log"), out, os.path.join(run, "checkpoint"))
    return spark.read.parquet(out)


def debug_tap(spark: SparkSession, folder: str) -> DataFrame:
    """The tap's view of the metric log: position and text of every raw event."""
    return tap_frame(log(spark, folder, "metric_log", spread_out=False))


def _chunked_table(spark: SparkSession, folder: str) -> str:
    run = new_run_dir(spark, "chunked")
    path = os.path.join(run, "table")
    rows = report_ops.readings_to_rows(
        report_ops.flatten_reports(log(spark, folder, "report_log"), table(spark, folder, "racks")))
    chunked.write_chunked(rows, path, batch_id=0)
    return path


def write_time_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Time-series rows stored in seven-day chunks (a repeated batch rewritten in place), read back."""
    return chunked.read_table(spark, _chunked_table(spark, folder))


def read_time_range_chunks(spark: SparkSession, folder: str,
                           start: datetime = datetime(2026, 3, 5, tzinfo=timezone.utc),
                           end: datetime = datetime(2026, 3, 8, tzinfo=timezone.utc)) -> DataFrame:
    """A time range read from the chunked table, opening only overlapping chunks."""
    return chunked.read_time_range(spark, _chunked_table(spark, folder), start, end)


def drop_expired_chunks(spark: SparkSession, folder: str,
                        now: datetime = datetime(2026, 3, 15, tzinfo=timezone.utc),
                        retention: timedelta = timedelta(days=2)) -> DataFrame:
    """The chunked table after two-day retention: expired chunks deleted, the boundary chunk rewritten."""
    path = _chunked_table(spark, folder)
    chunked.drop_expired_chunks(spark, path, now - retention)
    return chunked.read_table(spark, path)


def compact_readings(spark: SparkSession, path: str) -> DataFrame:
    """Merge the small files of a chunked table; per chunk its readings, their time span and the files before and after."""
    before = materialize(chunked.file_counts(spark, path).withColumnRenamed("files", "files_before"))
    chunked.compact(spark, path)
    chunked.delete_unused(spark, path)
    after = chunked.file_counts(spark, path).withColumnRenamed("files", "files_after")
    rows = chunked.read_table(spark, path).groupBy("chunk").agg(
        F.count("*").alias("rows"), F.min("time").alias("first_time"), F.max("time").alias("last_time"))
    return rows.join(before, "chunk").join(after, "chunk")


def _projected_docs(spark, folder) -> DataFrame:
    c = doc_ops.classify_documents(log(spark, folder, "doc_log"))
    return c.where(F.col("reason").isNull()).select(*POSITION, "ingest_ts", "source", "id", "t", "v")


def replace_index(spark: SparkSession, folder: str, split_at: datetime = SPLIT_AT) -> DataFrame:
    """A second load into an index in append mode and in replace mode, both indexes returned."""
    docs = _projected_docs(spark, folder)
    first = docs.where(F.col("ingest_ts") < F.lit(split_at)).drop("ingest_ts")
    second = docs.where(F.col("ingest_ts") >= F.lit(split_at)).drop("ingest_ts")
    out = []
    for mode in ("append", "replace"):
        index = DocumentIndex(spark, os.path.join(new_run_dir(spark, f"index-{mode}"), "index"))
        index.create_if_absent(doc_ops.DEFAULT_MAPPING)
        index.append(first, 0)
        if mode == "replace":
            index.replace(doc_ops.DEFAULT_MAPPING)
        index.append(second, 1)
        out.append(index.read().select(F.lit(mode).alias("mode"), *POSITION, "source", "id", "t", "v"))
    return out[0].unionByName(out[1])


def document_id_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Documents indexed twice under position-derived ids; the replay overwrites."""
    docs = _projected_docs(spark, folder).select(
        doc_ops.position_id().alias("doc_id"), "source", "id", "t", "v")
    index = DocumentIndex(spark, os.path.join(new_run_dir(spark, "index-upsert"), "index"))
    index.create_if_absent(doc_ops.DEFAULT_MAPPING)
    bucket = doc_ops.position_bucket(F.col("doc_id"))
    index.upsert(docs, bucket=bucket)
    index.upsert(docs, bucket=bucket)  # a replay after a lost checkpoint overwrites
    return index.read().select("doc_id", "source", "id", "t", "v")


def bulk_request_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk index requests cut per partition by action count, bytes and age; one row per request sent."""
    lines = doc_plans.bulk_index_lines(spark, folder)
    transport = FileTransport(os.path.join(new_run_dir(spark, "bulk"), "requests"))
    return bulk.send_bulk_requests(lines, transport)


def point_write_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Protocol lines sent in gzipped batches of up to 5,000 points; one row per request sent."""
    lines = point_plans.line_protocol_encode(spark, folder)
    transport = FileTransport(os.path.join(new_run_dir(spark, "line-protocol"), "requests"))
    return line_protocol.write_point_batches(lines, transport)


def route_points(spark: SparkSession, folder: str, sink: str = "documents") -> DataFrame:
    """Points routed by sink name: 'points', 'documents' or 'discard'; anything else fails."""
    if sink not in ("points", "documents", "discard"):
        raise ValueError(f"unknown sink {sink!r}")
    if sink == "documents":
        return point_plans.points_to_documents(spark, folder).withColumnRenamed("doc", "body")
    lines = line_protocol.encode_lines(point_plans.writable_points_with_order(spark, folder))
    if sink == "points":
        return lines.select(*POSITION, F.col("line").alias("body"))
    return lines.select(*POSITION, F.col("line").alias("body")).where(F.lit(False))


def jdbc_append(spark: SparkSession, folder: str) -> DataFrame:
    """SQL rows appended to a relational table (an in-process Derby database stands in for the
    production server) and read back."""
    url = _derby_tag_table(spark)
    rows = tag_ops.tags_to_rows(log(spark, folder, "tag_log")).drop(*POSITION)
    jdbc.append_rows(rows, url, "tag_rows")
    return jdbc.read_rows(spark, url, "tag_rows")


def tag_rows_upsert(spark: SparkSession, folder: str, split_at: datetime = SPLIT_AT) -> DataFrame:
    """SQL rows kept once per device, tag and second, the latest event winning, loaded in two halves."""
    rows = tag_ops.tags_to_rows(log(spark, folder, "tag_log"), keep=("ingest_ts",))
    rows = rows.select("deviceid", "tagname", "time", "devicename", "value", "success",
                       F.struct("ingest_ts", "partition", "offset").alias("_order"))
    t = KeyedTable(spark, os.path.join(new_run_dir(spark, "tag-rows-upsert"), "table"),
                   key=["deviceid", "tagname", "time"], order="_order")
    t.upsert(rows.where(F.col("_order.ingest_ts") < F.lit(split_at)))
    t.upsert(rows.where(F.col("_order.ingest_ts") >= F.lit(split_at)))
    return t.read().select("deviceid", "tagname", "time", "devicename", "value", "success")


def point_store_upsert(spark: SparkSession, folder: str, split_at: datetime = SPLIT_AT) -> DataFrame:
    """A merged point table updated in place by a later batch (applied twice), read back."""
    pts = point_plans.writable_points_with_order(spark, folder, point_plans.POINTS_STREAM)
    store = PointStore(spark, os.path.join(new_run_dir(spark, "point-store"), "store"))
    store.upsert(pts.where(F.col("ingest_ts") < F.lit(split_at)))
    later = pts.where(F.col("ingest_ts") >= F.lit(split_at))
    store.upsert(later)
    store.upsert(later)  # the same batch again changes nothing
    return store.read()


def late_point_merge(spark: SparkSession, folder: str, lateness: timedelta = timedelta(seconds=1)) -> DataFrame:
    """Points of the metric log merged by a stream that drops points later than ``lateness``."""
    job = LatenessMerge(spark, new_run_dir(spark, "late-merge"), lateness)
    job.run(table_path(folder, "metric_log"))
    return job.points()


def late_point_merge_by_day(spark: SparkSession, folder: str, lateness: timedelta = timedelta(seconds=1)) -> DataFrame:
    """The same merge fed one micro-batch per UTC day of ingest, so that which late points are dropped is fixed."""
    run = new_run_dir(spark, "late-merge-by-day")
    days, feed = os.path.join(run, "days"), os.path.join(run, "feed")
    metrics = log(spark, folder, "metric_log", spread_out=False)
    metrics.withColumn("ingest_day", utc_date(F.col("ingest_ts"))).write.partitionBy("ingest_day").parquet(days)
    fs.mkdirs(spark, feed)
    job = LatenessMerge(spark, os.path.join(run, "job"), lateness)
    for day in sorted(fs.list_dirs(spark, days)):
        fs.rename(spark, os.path.join(days, day), os.path.join(feed, day))
        job.run(feed, max_files_per_batch=0)
    return job.points()


def unified_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric readings of all four logs in one table divided by day, read back; a repeated load replaces itself."""
    path = os.path.join(new_run_dir(spark, "unified-readings"), "table")
    chunked.write_chunked(numeric_readings(spark, folder), path, batch_id=0, chunk=timedelta(days=1))
    return chunked.read_table(spark, path).withColumn("day", utc_date(F.col("time"))).drop("chunk")
