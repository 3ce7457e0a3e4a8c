"""The corpus operators applied to whole tables, with their results in digest form.

Each job takes a session and the folder that holds the tables, and returns one row per document unless its
docstring says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm import (
    bpe, credentials, infilling, near_duplicates, neighbours, packing, personal, quality, sharding, spans, substrings, suffixes, urls,
)

# Sites and sections to keep or to leave out; the closest entry decides.
SITE_LIST = [
    ("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"),
]


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Counting rules, score against trusted text and verdict of every document."""
    docs = _table(spark, tables, "documents")
    return quality.judge(docs, quality.fit(docs, _table(spark, tables, "labels")), ["doc_id"]).select("row.*", "*").drop("row")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    sharded = sharding.shard_documents(_table(spark, tables, "documents"), 24)
    return sharded.withColumn("law", F.lit("bytes")).withColumn("grown_shard", F.lit(None).cast("int"))


def _count(found: str, kind: str) -> Column:
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Certain and linked secrets of every document."""
    found = credentials.scan(_table(spark, tables, "documents"))
    return found.select("doc_id", *(_count("base", k) for k in credentials.KINDS), spans.sha256(spans.written(F.col("base"))).alias("base_sha256"), spans.written(F.col("found")).alias("spans"))


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Certain and classified personal data of every document."""
    found = personal.scan(_table(spark, tables, "documents"))
    return found.select("doc_id", *(_count("base", k) for k in personal.KINDS), spans.sha256(spans.written(F.col("base"))).alias("base_sha256"), spans.written(F.col("found")).alias("spans"))


def passages_removed(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document, and how many lie in 50-word passages that an earlier document holds."""
    return substrings.remove_repeats(_table(spark, tables, "documents"), 50, ["doc_id"]).select("row.doc_id", "n_words", "n_removed", "kept_sha256")


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Number and digests of every document's tokens, and of the text decoded from them."""
    done = bpe.round_trip(_table(spark, tables, "documents"), _tokenizer())
    written = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return done.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(written, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Pieces of all documents in training sequences of 2048 tokens; one row per piece."""
    pieces = packing.pack(_table(spark, tables, "documents"), _tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector; one row per query and rank."""
    vectors = _table(spark, tables, "embeddings")
    return neighbours.search(vectors, vectors.where("vec_id % 100 = 0"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Component of every document under links of at least 85 % shared five-word shingles."""
    return near_duplicates.group(_table(spark, tables, "documents"))


def long_repeats_removed(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes of every document, and how many lie in 400-byte strings that occur anywhere else."""
    return suffixes.remove_repeats(_table(spark, tables, "documents")).drop("kept")


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Host, path, deciding list entry and verdict of every page's address."""
    return urls.judge(_table(spark, tables, "pages"), SITE_LIST, ["page_id"]).select("row.page_id", "host", "path", "rule", "verdict")


def infilling_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document rearranged for filling in the middle, with digests of the result and of the text rebuilt from it."""
    done = infilling.rearrange(_table(spark, tables, "documents"), ["doc_id"])
    restored = infilling.restored(F.col("output"), F.col("form"))
    return done.select("row.doc_id", "n", "form", "prefix_chars", "middle_chars", spans.sha256(F.col("output")).alias("output_sha256"), spans.sha256(restored).alias("restored_sha256"))
