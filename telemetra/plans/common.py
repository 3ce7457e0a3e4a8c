"""Shared readers for the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetra.session import prepare_session
from telemetra.sources.tables import read_log, read_table, spread


def log(spark: SparkSession, folder: str, name: str, spread_out: bool = True) -> DataFrame:
    """One log table of ``folder`` as envelope rows, spread over the cores when it is small."""
    prepare_session(spark)
    df = read_log(spark, folder, name)
    return spread(df) if spread_out else df


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A lookup table (racks, reader_positions) of ``folder``."""
    return read_table(spark, folder, name)
