"""Named jobs of the document index family."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.timecols import utc_date
from telemetra.operators import documents
from telemetra.plans.common import log

DOCS = "doc_log"
INDEX = "plant-a-events"


def index_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Indexable documents: the source text plus typed id (keyword), t (date) and v (float)."""
    return documents.index_projection(log(spark, folder, DOCS))


def bulk_index_lines(spark: SparkSession, folder: str, index: str = INDEX) -> DataFrame:
    """The action line and single-line source of a bulk index request per document."""
    return documents.bulk_index_lines(index_projection(spark, folder), index)


def document_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and value statistics per asset id and UTC day."""
    d = index_projection(spark, folder)
    v = F.col("v").cast("double")
    return (d.groupBy("id", utc_date(F.col("t")).alias("day"))
            .agg(F.count(F.lit(1)).alias("docs"), F.count(v).alias("with_v"),
                 F.avg(v).alias("mean_v"), F.min(v).alias("min_v"), F.max(v).alias("max_v")))


def document_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Events the document index refuses, with position, reason (parse reason or bad_id, bad_t, bad_v) and raw payload."""
    return documents.document_rejects(log(spark, folder, DOCS))
