"""Merge a metric stream into points while holding state only for a bounded lateness.

After each micro-batch a limit is set: the newest point time seen so far minus the allowed lateness.  Merged points
at or before it are settled and never read again; newer ones stay open and take part in the next batch.  A point
that arrives at or before the limit of the batches before its own is dropped.  Points of one batch never make each
other late, so the order within a batch doesn't matter.
"""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators.points import POINT_OUTPUT, classify_points
from telemetra.operators.store import MERGED_COLUMNS, merge_points, upsert_merged
from telemetra.sinks import fs
from telemetra.sources.tables import in_small_parts
from telemetra.streaming.runner import run_log_job

_MERGED = ("measurement string, tags map<string,string>, time timestamp, fields map<string,double>, flags map<string,boolean>, writes long, "
           "_field_order map<string,struct<ingest_ts:timestamp,partition:int,offset:long>>, "
           "_flag_order map<string,struct<ingest_ts:timestamp,partition:int,offset:long>>")


class LatenessMerge:
    """Metric stream -> merged points; each batch's result replaces itself when the batch is repeated."""

    def __init__(self, spark: SparkSession, job_dir: str, lateness: timedelta = timedelta(seconds=1)):
        self.spark = spark
        self.lateness = lateness // timedelta(microseconds=1)
        self.merged = os.path.join(job_dir, "merged")
        self.newest = os.path.join(job_dir, "newest")
        self.checkpoint = os.path.join(job_dir, "checkpoint")

    def _newest(self, batch_id: int) -> int | None:
        """Newest point time (epoch microseconds) up to a batch."""
        return fs.read_json(self.spark, os.path.join(self.newest, f"{batch_id}.json")) if batch_id >= 0 else None

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        classified = classify_points(in_small_parts(batch))
        points = classified.where(F.col("reason").isNull() & F.col("write_reason").isNull()).select(*POINT_OUTPUT, "ingest_ts").persist()
        before = self._newest(batch_id - 1)
        seen = [t for t in (before, points.agg(F.max(F.unix_micros("time"))).first()[0]) if t is not None]
        in_time = points if before is None else points.where(F.unix_micros("time") > before - self.lateness)
        if batch_id:
            still_open = self.spark.read.schema(_MERGED).parquet(os.path.join(self.merged, f"batch={batch_id - 1}", "open=1"))
            merged = upsert_merged(still_open, in_time)
        else:
            merged = merge_points(in_time, keep_order=True)
        newest = max(seen, default=None)
        is_open = F.lit(True) if newest is None else F.unix_micros("time") > newest - self.lateness
        folder = os.path.join(self.merged, f"batch={batch_id}")
        merged.withColumn("open", is_open.cast("int")).write.mode("overwrite").partitionBy("open").parquet(folder)
        fs.mkdirs(self.spark, os.path.join(folder, "open=1"))  # a batch without points leaves none open
        fs.write_json(self.spark, os.path.join(self.newest, f"{batch_id}.json"), newest)
        points.unpersist()

    def run(self, log_path: str, streams=None, start="head", max_files_per_batch: int = 1000) -> None:
        """Merge what the log holds beyond the saved progress; 0 files per batch means all in one batch."""
        run_log_job(self.spark, log_path, self.checkpoint, self._process, streams, start, max_files_per_batch=max_files_per_batch)

    def points(self) -> DataFrame:
        """Settled points, and those that the last batch left open."""
        done = [int(name.split(".")[0]) for name in fs.list_files(self.spark, self.newest) if name.endswith(".json")]
        if not done:
            return self.spark.createDataFrame([], _MERGED).select(*MERGED_COLUMNS)
        stored = self.spark.read.schema(f"{_MERGED}, batch long, open int").parquet(self.merged)
        last = max(done)
        return stored.where((F.col("batch") <= last) & ((F.col("open") == 0) | (F.col("batch") == last))).select(*MERGED_COLUMNS)
