"""A merged point table updated by batches of new points, in any order of their positions.

An upsert merges its own points and adds them as small folders, one per UTC day of the point time; it never reads
or rewrites stored points.  Readers merge the days that several upserts touched, and :meth:`PointStore.compact`
does so for good.  Rows keep, per field and flag, the order of the write that won, so the result equals one merge
over everything ever written.  The positions of all merged events are stored too: an event counts once, however
batches overlap.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators.store import MERGED_COLUMNS, merge_points, merge_stored
from telemetra.schemas import POSITION
from telemetra.session import materialize
from telemetra.sinks.keyed import epoch_day, shared_days
from telemetra.sinks.snapshots import Snapshots


class PointStore:
    def __init__(self, spark: SparkSession, path: str):
        self.table = Snapshots(spark, path)

    def _publish(self, *changes: dict, **options) -> None:
        self.table.commit(*changes, **options)

    def _write(self, merged: DataFrame) -> dict:
        # The load tells rows of one point apart that stem from different upserts.
        return self.table.write(merged.withColumn("load", F.lit(uuid.uuid4().hex)).withColumn("day", epoch_day("time")), "points", by="day")

    def upsert(self, points: DataFrame) -> None:
        """Merge new points (with ingest_ts and position) into the table; events it holds already are left out."""
        batch = materialize(points)
        if self.table.live("positions"):
            first, last = batch.agg(F.min("offset"), F.max("offset")).first()
            known = self.table.read("positions").where(F.col("offset").between(first, last))
            batch = materialize(batch.join(known, POSITION, "left_anti"))
        merged = self._write(merge_points(batch, keep_order=True))
        if merged["add"]:
            self._publish(merged, self.table.write(batch.select(*POSITION).distinct(), "positions"))

    def compact(self) -> None:
        """Merge the days that several upserts touched into one folder each."""
        several = shared_days(self.table.live("points"))[1]
        if several:
            self._publish(self._write(merge_stored(self.table.read("points", several))), remove=several)

    def read(self) -> DataFrame:
        """The merged points as published."""
        once, several = shared_days(self.table.live("points"))
        if not once and not several:
            raise ValueError(f"{self.table.root} holds no points yet")
        rows = self.table.read("points", once).select(*MERGED_COLUMNS)
        return rows.unionByName(merge_stored(self.table.read("points", several)).select(*MERGED_COLUMNS)) if several else rows
