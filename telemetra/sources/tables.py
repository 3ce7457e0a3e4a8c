"""Load the tables of one data folder (one Parquet file or folder per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.schemas import ENVELOPE

LOG_TABLES = ("metric_log", "tag_log", "report_log", "doc_log")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:


    """One table of a data folder."""
    return spark.read.parquet(table_path(folder, name))


def as_envelope(df: DataFrame) -> DataFrame:
    """Project any DataFrame carrying the five envelope columns onto the envelope schema."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ENVELOPE.fields])


def read_log(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One log table as envelope rows (stream, partition, offset, ingest_ts, payload)."""
    return as_envelope(read_table(spark, folder, name))


def read_all_logs(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    """Union of the four logs; ``columns`` prunes before the union so each scan reads only those."""
    frames = []
    for name in LOG_TABLES:
        df = read_log(spark, folder, name)
        frames.append(df.select(*columns) if columns else df)
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan over the cluster's cores when it yields fewer splits than cores.

    Parsing is CPU-bound; a log stored as one small unsplittable file would otherwise be parsed by
    one task.  Large inputs already have more splits than cores and pass through unchanged.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    # Hash on the event position when present: deterministic like round-robin, but without the
    # local sort Spark adds before a round-robin repartition.
    position = [c for c in ("stream", "partition", "offset") if c in df.columns]
    return df.repartition(target, *position) if position else df.repartition(target)


# A split of a scan holds up to 128 MB of compressed log, which is far more once it is read.
PARTS_PER_SPLIT = 8
MOST_SPLITS = 2500


def in_small_parts(df: DataFrame) -> DataFrame:
    """Spread a log so that tasks that keep or sort all their rows hold few at a time, however large the log is.

    The number of parts grows with the scan's splits.  Beyond ``MOST_SPLITS`` the splits, bounded themselves, stay as
    they are: a shuffle between that many parts would cost more than it saves.
    """
    splits = df.rdd.getNumPartitions()
    if splits > MOST_SPLITS:
        return df
    return spread(df, max(df.sparkSession.sparkContext.defaultParallelism, PARTS_PER_SPLIT * splits))
