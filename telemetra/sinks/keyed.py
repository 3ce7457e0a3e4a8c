"""A table keeping one row per key, the latest write winning.

An upsert adds only its own rows, divided by UTC day.  Readers settle which write is the latest, in the days that
more than one upsert has touched; :meth:`KeyedTable.compact` settles it for good.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.timecols import MICROS_PER_DAY
from telemetra.sinks.snapshots import Snapshots


def epoch_day(col: str) -> Column:
    """Days since 1970 (UTC) of a time; null has a day of its own."""
    us = F.unix_micros(F.col(col))
    return F.coalesce(((us - F.pmod(us, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("long"),
                      F.lit(-1_000_000_000).cast("long"))


def shared_days(live: dict[str, str]) -> tuple[list[str], list[str]]:
    """Folders of days that have one folder, and those of days that have several."""
    count = Counter(live.values())
    return [f for f, day in live.items() if count[day] == 1], [f for f, day in live.items() if count[day] > 1]


class KeyedTable:
    """``key`` columns (null equals null), an ``order`` struct column deciding the latest write and
    a ``time_col`` used to place rows in day folders; the time must be part of the key."""

    def __init__(self, spark: SparkSession, path: str, key, order: str, time_col: str = "time"):
        if time_col not in key:
            raise ValueError(f"{time_col} must be part of the key")
        self.table, self.key, self.order, self.time_col = Snapshots(spark, path), list(key), order, time_col

    def _latest(self, rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in self.key and c != self.order]
        g = (rows.groupBy(*self.key)
             .agg(F.max_by(F.struct(*others), F.col(self.order)).alias("_v"),
                  F.max(self.order).alias(self.order)))
        return g.select(*self.key, "_v.*", self.order)

    def _write(self, rows: DataFrame) -> dict:
        return self.table.write(self._latest(rows).withColumn("day", epoch_day(self.time_col)), by="day")

    def upsert(self, rows: DataFrame) -> None:
        """Add rows; for each key the latest ``order`` wins over all upserts."""
        self.table.commit(self._write(rows))

    def compact(self) -> None:
        """Keep only the latest row of each key in the days that several upserts touched."""
        several = shared_days(self.table.live())[1]
        if several:
            self.table.commit(self._write(self.table.read(folders=several)), remove=several)

    def read(self) -> DataFrame:
        """The latest row of every key, without the order column."""
        once, several = shared_days(self.table.live())
        rows = self.table.read(folders=once)
        if several:
            rows = rows.unionByName(self._latest(self.table.read(folders=several)))
        return rows.drop(self.order)
