"""Deal documents to groups of bounded size so that related documents meet.

Words that enough of the documents share get a random rank in which rare words tend to come first.  The first
word of a document in that rank is its key: two documents agree in it the more often, the more weight of words they
share, however many documents there are.  Keys with much text are divided by the key of a second rank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.blocks import Texts, mix, slices
from telemetra.session import materialize

# A word counts as shared if one in so many documents holds it.  Rarer ones bring too few documents together to
# fill a group, and the number of words that are left has a bound, however many documents there are.
RAREST = 20_000


def numbered_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's place among the sorted hashes of the distinct words, the index of each text's first word, and these hashes."""
    numbers, first, distinct = Texts(texts).distinct
    hashes, place = np.unique(Texts([distinct], fold_case=True).words, return_inverse=True)
    return place[numbers], first, hashes


def shared_words(docs: DataFrame, least: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the words that at least ``least`` of ``docs`` hold, and how many hold them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in slices(batches):
            numbers, first, words = numbered_words(texts)
            counts = np.zeros(len(words), np.int64)
            for low, high in zip(first, first[1:]):
                counts[numbers[low:high]] += 1  # once per word, however often the text holds it
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    found = docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least).toPandas()
    words, counts = found["word"].to_numpy(np.int64).view(np.uint64), found["n"].to_numpy(np.int64)
    by_word = np.argsort(words)
    return words[by_word], counts[by_word]


def ranks(words: np.ndarray, counts: np.ndarray, seed: int) -> np.ndarray:
    """A random order of the words in which one comes first with a chance that grows with its rarity."""
    drawn = ((mix(words + np.uint64(seed)) >> np.uint64(11)).astype(float) + 0.5) / 2**53
    clock = -np.log(drawn) / np.log((counts.max(initial=1) + 1) / counts)
    result = np.empty(len(words), np.int64)
    result[np.argsort(clock, kind="stable")] = np.arange(len(words))
    return result


def first_words(texts: list[bytes], words: np.ndarray, *orders: np.ndarray) -> list[np.ndarray]:
    """The least rank of each text's words in every order; their number where it has none of them."""
    numbers, first, hashes = numbered_words(texts)
    at = np.searchsorted(words, hashes)
    known = np.append(words, np.uint64(0))[at] == hashes
    known &= at < len(words)
    full = np.flatnonzero(np.diff(first))
    result = []
    for order in orders:
        least = np.full(len(texts), len(words), np.int64)
        if len(full):
            rank = np.where(known, np.append(order, 0)[at], len(words))
            least[full] = np.minimum.reduceat(rank[numbers], first[full])
        result.append(least)
    return result


def deal(docs: DataFrame, group_bytes: int) -> DataFrame:
    """Add ``shard`` to documents (doc_id long, text): related texts together, about ``group_bytes`` in each shard."""
    spark = docs.sparkSession
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    total, rows = docs.agg(F.coalesce(F.sum(size), F.lit(0)), F.count("*")).first()
    if total <= group_bytes:
        return docs.withColumn("shard", F.lit(0).cast("long"))
    tie = F.pmod(F.xxhash64("doc_id", size), F.lit(1 << 20)) / F.lit(1 << 20)
    words, counts = shared_words(docs, max(2, rows // RAREST))
    known = spark.sparkContext.broadcast((words, ranks(words, counts, 1), ranks(words, counts, 2)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            keys = first_words(texts, *known.value)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), *map(pa.array, keys)], ["doc_id", "text", "first", "second"])

    keyed = materialize(docs.select("doc_id", "text").mapInArrow(run, "doc_id long, text string, first long, second long"))
    line = keyed.groupBy("first").agg(F.sum(size).alias("bytes")).toPandas().sort_values("first")
    line["begin"] = line["bytes"].cumsum() - line["bytes"]
    line["spread"] = line["bytes"].where(line["bytes"] * 4 > group_bytes, 0)
    place = F.col("begin") + F.col("spread") * F.pmod(F.xxhash64("second"), F.lit(1 << 20)) / F.lit(1 << 20)
    table = lambda frame: F.broadcast(spark.createDataFrame(frame.astype("int64")))
    placed = keyed.join(table(line[["first", "begin", "spread"]]), "first").select("doc_id", "text", F.floor(place / group_bytes).alias("place"))
    # Texts that agree in both keys can still be too many for one shard.
    full = placed.groupBy("place").agg(F.sum(size).alias("bytes")).toPandas().sort_values("place")
    parts = np.maximum(1, full["bytes"].to_numpy(np.int64) // group_bytes)
    full = pd.DataFrame({"place": full["place"], "begin": np.cumsum(parts) - parts, "parts": parts})
    return placed.join(table(full), "place").select("doc_id", "text", (F.col("begin") + F.floor(tie * F.col("parts"))).cast("long").alias("shard"))
