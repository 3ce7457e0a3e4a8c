"""Quality filter: counting rules, and a log-likelihood ratio of hashed word n-grams against trusted text.

Two multinomials over hashed buckets of single words and word pairs are counted: one on trusted documents,
one on the whole corpus.  A document's score is the mean log ratio of its n-grams, so long and short
documents compare.  The threshold comes from labelled documents that took no part in the trusted counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from telemetra.llm.blocks import IN_WORD, RangeHasher, Texts, mix, slices, windows
from telemetra.session import materialize

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
BUCKET_BITS = 16
# Ranges of scores per unit, between which the threshold is set.
STEPS = 1 << 14
STATS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, score double"


def _repeats(block: Texts) -> np.ndarray:
    """Words per text that lie in a three-word window which the text holds at least twice."""
    starts, text = windows(block.words, block.first_words, 3)
    keys = mix(RangeHasher(block.words)(starts, starts + 3) + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    covered = np.zeros(len(block.words), bool)
    again = starts[counts[which] > 1]
    for shift in range(3):
        covered[again + shift] = True
    sums = np.concatenate([[0], np.cumsum(covered)])
    return sums[block.first_words[1:]] - sums[block.first_words[:-1]]


def _repeated_lines(block: Texts) -> np.ndarray:
    """Lines per text that hold a word and equal an earlier line of the text."""
    ends = np.flatnonzero(block.data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    text = np.searchsorted(block.doc_starts, starts, "right") - 1
    words = block.word_edges[0]
    filled = np.searchsorted(words, ends) > np.searchsorted(words, starts)
    text, keys = text[filled], block.hash_bytes(starts[filled], ends[filled])
    _, first = np.unique(mix(keys + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    count = lambda x: np.bincount(x, minlength=len(block.texts))
    return count(text) - count(text[first])


def _ngrams(block: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text number of every word and every pair of neighbouring words."""
    shift = np.uint64(64 - BUCKET_BITS)
    single = np.repeat(np.arange(len(block.texts)), np.diff(block.first_words))
    starts, pair = windows(block.words, block.first_words, 2)
    hashed = mix(block.words[starts] * np.uint64(3) + block.words[starts + 1]) if len(starts) else np.zeros(0, np.uint64)
    return np.concatenate([block.words >> shift, hashed >> shift]).astype(np.int64), np.concatenate([single, pair])


def ngram_counts(docs: DataFrame) -> np.ndarray:
    """Occurrences of each n-gram bucket over all of ``docs``.

    Each task adds up its own texts first; one row per bucket reaches the driver, whatever the input.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for _, texts in slices(batches):
            total += np.bincount(_ngrams(Texts(texts))[0], minlength=1 << BUCKET_BITS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(1 << BUCKET_BITS, np.int64)
    total[rows["bucket"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return total


@dataclass
class QualityModel:
    """Log ratio per bucket, and the score below which a document is rejected."""

    ratio: np.ndarray
    threshold: float = -np.inf


def fit(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on all of ``docs`` as the raw corpus and on all labelled documents (doc_id, quality, toxic).

    Documents of good quality and not toxic are trusted; half of them are counted, the others and the bad ones set the
    threshold.  Without both kinds, every document passes.
    """
    good = (F.coalesce("quality", F.lit(0)) == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    bad = F.col("quality") == 0
    in_counted_half = F.xxhash64("doc_id") % 2 == 0
    chosen = materialize(
        labels.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
        .where((good | bad) & F.col("doc_id").isNotNull())
        .select("doc_id", good.alias("good"), in_counted_half.alias("counted"))
        .dropDuplicates(["doc_id"])
    )
    # Only this half of the texts meets the labels; the others are scored where they are, and their scores do.
    counted = docs.select("doc_id", "text").where(in_counted_half).join(chosen.where("good and counted").hint("merge"), "doc_id", "left_semi")
    trusted, raw = ngram_counts(counted), ngram_counts(docs)
    if not trusted.any():
        return QualityModel(np.zeros(1 << BUCKET_BITS))
    share = lambda counts: (counts + 1) / (counts.sum() + len(counts))
    model = QualityModel(np.log(share(trusted) / share(raw)))
    held_out = scores(docs, model).join(chosen.where("not good or not counted"), "doc_id")
    # One row per narrow range of scores reaches the driver, whatever the number of labelled documents.
    step = held_out.groupBy(F.floor(F.col("score") * STEPS).alias("step")).agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).orderBy("step").toPandas()
    model.threshold = choose_threshold(*(step[name].to_numpy(np.int64) for name in ("step", "good", "bad")))
    return model


def choose_threshold(steps: np.ndarray, good: np.ndarray, bad: np.ndarray, cost: float = 20.0) -> float:
    """The score that rejects most bad documents, a good one lost counting ``cost`` bad ones kept.

    ``good`` and ``bad`` count the documents in ascending ranges of scores, each ``1 / STEPS`` wide.
    """
    if not good.sum() or not bad.sum():
        return -np.inf
    gain = np.cumsum(bad - cost * bad.sum() / good.sum() * good)
    at = int(np.argmax(gain))
    if gain[at] <= 0:
        return -np.inf
    above = steps[at + 1] if at + 1 < len(steps) else steps[at] + 1
    return float(steps[at] + 1 + above) / 2 / STEPS


def _scores(block: Texts, ratio: np.ndarray) -> np.ndarray:
    """Mean log ratio of each text's n-grams; 0 without words."""
    bucket, text = _ngrams(block)
    count = len(block.texts)
    return np.bincount(text, ratio[bucket], count) / np.maximum(np.bincount(text, minlength=count), 1)


def scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every document that has words."""
    ratio = model.ratio

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            block = Texts(texts)
            filled = pa.array(np.diff(block.first_words) > 0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_scores(block, ratio))], ["doc_id", "score"]).filter(filled)

    return docs.select("doc_id", "text").mapInArrow(run, StructType([docs.schema["doc_id"], *StructType.fromDDL("score double")]))


def measure(docs: DataFrame, model: QualityModel, keep: list[str]) -> DataFrame:
    """The counts of the rules and the score of every document, and ``row``, a struct of the columns in ``keep``.

    A null or empty text has no words and score 0.
    """
    ratio = model.ratio

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            block = Texts(texts)
            leading = (block.data & 0xC0) != 0x80
            values = [
                np.diff(block.first_words), block.per_text(IN_WORD[block.data] & leading), block.per_text(_SYMBOL[block.data]),
                _repeated_lines(block), _repeats(block), _scores(block, ratio),
            ]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, values)], schema.names)

    own = docs.select(F.struct(*keep).alias("row"), "text")
    schema = StructType([own.schema["row"], *StructType.fromDDL(STATS)])
    return own.mapInArrow(run, schema)


def judge(docs: DataFrame, model: QualityModel, keep: list[str]) -> DataFrame:
    """Add ``base_failed`` (too short, or mostly repeated word triples) and ``kept`` to the measures."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measure(docs, model, keep).withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= F.lit(model.threshold)))
