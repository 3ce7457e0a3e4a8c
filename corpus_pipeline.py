"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, tables) and works on all that the stage before it kept; every stage but the last
returns the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm import credentials, near_duplicates, packing, quality, substrings
from telemetra.session import new_run_dir


def sized(docs: DataFrame) -> DataFrame:
    """Set ``n_chars``, where the table has it, to the length of the text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def unpacked(frame: DataFrame, columns: list[str]) -> list:
    """The columns of ``row`` in order, with the frame's own text."""
    return [F.col("text") if c == "text" and "text" in frame.columns else F.col("row").getField(c).alias(c) for c in columns]


def filter_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that fail the counting rules or read unlike trusted text."""
    model = quality.fit(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    judged = quality.judge(docs, model, docs.columns).where("kept")
    return judged.select(*unpacked(judged, docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates, which share at least 80 % of their shingles."""
    kept = near_duplicates.group(docs, percent=80).where("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def cut_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document holds."""
    cut = substrings.remove_repeats(docs, 50, docs.columns)
    return sized(cut.select(*unpacked(cut, docs.columns)))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace credentials in the text by a mark."""
    return sized(credentials.redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pieces of the documents in training sequences of 2048 tokens; TOKENIZER_DIR names the tokenizers' folder."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("passages", cut_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table, keeping each stage's result as Parquet."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
