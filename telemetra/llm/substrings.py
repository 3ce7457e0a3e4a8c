"""Remove passages that an earlier document holds already.

Every window of consecutive words gets a Rabin-Karp hash.  Windows are counted in buckets chosen by the least
hashed word group within the window: equal windows meet in one bucket, and neighbouring windows mostly share it,
so they travel as runs.  Tasks first settle repeats among their own documents and send a window at most once for
its first document, so a passage that a third of all documents share stays small.  Repeated windows merge into
maximal intervals, which are cut from the text.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from telemetra.llm.blocks import RangeHasher, Texts, mix, slices, windows

_GROUP = 5
_PACKET = "bucket int, settled boolean, docs binary, starts binary, counts binary, hashes binary"
_NO_ID = -(2**63)
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every ``width`` neighbours."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    grid = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid, 1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], 1)[:, ::-1].ravel()
    count = max(0, len(values) - width + 1)
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def _repeated(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which windows also start in a document with a smaller id."""
    if not len(hashes):
        return np.zeros(0, bool)
    by_hash = np.argsort(hashes, kind="stable")
    ordered = hashes[by_hash]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    least = np.minimum.reduceat(docs[by_hash], first)
    result = np.empty(len(hashes), bool)
    result[by_hash] = docs[by_hash] > np.repeat(least, np.diff(np.append(first, len(hashes))))
    return result


def _runs(docs: np.ndarray, starts: np.ndarray, *also: np.ndarray) -> np.ndarray:
    """Where windows stop following one another in one document."""
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (starts[1:] != starts[:-1] + 1)
    for values in also:
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def _packets(hashes: np.ndarray, docs: np.ndarray, starts: np.ndarray, bucket: np.ndarray, settled: bool) -> Iterator[tuple]:
    order = np.argsort(bucket, kind="stable")
    hashes, docs, starts, bucket = hashes[order], docs[order], starts[order], bucket[order]
    run = _runs(docs, starts, bucket)
    counts = np.diff(np.append(run, len(docs))).astype("<i4")
    edge = np.flatnonzero(np.concatenate([[True], bucket[run][1:] != bucket[run][:-1]])) if len(run) else run
    for low, high in zip(edge, np.append(edge[1:], len(run))):
        own = slice(run[low], run[high] if high < len(run) else len(docs))
        sent = b"" if settled else hashes[own].astype("<u8").tobytes()
        yield int(bucket[run[low]]), settled, docs[run[low:high]].astype("<i8").tobytes(), starts[run[low:high]].astype("<i4").tobytes(), counts[low:high].tobytes(), sent


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.bool_(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array([r[at] for r in rows], kind) for at, kind in enumerate(kinds)], [c.split()[0] for c in _PACKET.split(", ")])


def repeated_intervals(docs: DataFrame, window: int, batch_windows: int = 1 << 20) -> DataFrame:
    """Runs of words (id, start, end) of ``docs`` (id, text) covered by windows that an earlier id holds."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = math.ceil(size / min(max(size // 128, 8 << 20), 256 << 20)) or 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        count = sent = 0

        def flush() -> pa.RecordBatch:
            hashes, ids, starts, bucket = (np.concatenate(column) for column in zip(*held))
            known = _repeated(hashes, ids)
            open_ = ~known
            # What is settled needs no meeting place; it goes round the buckets in turn.
            turn = np.full(known.sum(), sent % buckets, np.int32)
            return _batch([*_packets(hashes[open_], ids[open_], starts[open_], bucket[open_], False), *_packets(hashes[known], ids[known], starts[known], turn, True)])

        for batch, texts in slices(batches):
            block = Texts(texts)
            first, text = windows(block.words, block.first_words, window)
            if len(first):
                hasher = RangeHasher(block.words)
                groups = np.arange(len(block.words) - _GROUP + 1)
                anchors = sliding_min(hasher(groups, groups + _GROUP), window - _GROUP + 1)
                bucket = (mix(anchors[first]) % np.uint64(buckets)).astype(np.int32)
                ids = batch.column("id").to_numpy(zero_copy_only=False)
                held.append((hasher(first, first + window), ids[text], (first - block.first_words[text]).astype(np.int32), bucket))
                count += len(first)
            if count >= batch_windows:
                yield flush()
                held, count, sent = [], 0, sent + 1
        if held:
            yield flush()

    def settle(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        column = lambda rows, name, kind: np.frombuffer(b"".join(rows[name].to_pylist()), kind)
        parts = []
        for settled in (False, True):
            rows = table.filter(pc.equal(table["settled"], settled))
            counts = column(rows, "counts", "<i4")
            ids, starts = np.repeat(column(rows, "docs", "<i8"), counts), np.repeat(column(rows, "starts", "<i4"), counts)
            starts = starts + np.arange(len(starts)) - np.repeat(np.cumsum(counts) - counts, counts)
            if not settled:
                again = _repeated(column(rows, "hashes", "<u8"), ids)
                ids, starts = ids[again], starts[again]
            parts.append((ids, starts))
        ids, starts = (np.concatenate(x) for x in zip(*parts))
        run = _runs(ids, starts)
        last = np.append(run[1:], len(ids)) - 1 if len(run) else run
        return pa.table({"id": ids[run], "start": starts[run].astype(np.int64), "end": starts[last].astype(np.int64) + window})

    return docs.mapInArrow(send, _PACKET).groupBy("bucket").applyInArrow(settle, "id long, start long, end long")


def covered(count: int, intervals: list[dict]) -> np.ndarray:
    """Flags of the positions that lie in any interval; parts beyond ``count`` are ignored."""
    steps = np.zeros(count + 1, np.int64)
    for interval in intervals:
        if interval["start"] < count:
            steps[interval["start"]] += 1
            steps[min(interval["end"], count)] -= 1
    return np.cumsum(steps[:-1]) > 0


def without(text: bytes, gone: np.ndarray) -> bytes:
    """A text without the words flagged as gone and the white space between them; all else stays as it is."""
    edges = np.array([word.span() for word in _WORD.finditer(text)])
    first, last = np.diff(gone, prepend=False), np.diff(gone, append=False)
    inner = zip(edges[first & gone, 0].tolist(), edges[last & gone, 1].tolist())
    kept, at = [], 0
    for start, end in inner:
        kept.append(text[at:start])
        at = end
    return b"".join([*kept, text[at:]])


def remove_repeats(docs: DataFrame, window: int, keep: list[str]) -> DataFrame:
    """Cut repeated passages of at least ``window`` words.

    Returns ``row`` (a struct of the columns in ``keep``), ``text`` without the repeated passages (line breaks and
    spaces around them stay), ``n_words``, ``n_removed`` and ``kept_sha256`` (of the kept words joined by
    single spaces).  A null text has no words and stays null.  Rows that share a doc_id count as one document:
    what repeats in one is cut in all.  A null doc_id comes before all others.
    """
    identity = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id")
    found = repeated_intervals(docs.select(identity, "text"), window).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("cut"))
    own = docs.select(F.struct(*keep).alias("row"), "text", identity)
    schema = StructType([own.schema["row"], *StructType.fromDDL("text string, n_words long, n_removed long, kept_sha256 string")])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            rows = []
            for text, intervals in zip(texts, batch.column("cut").to_pylist()):
                words = text.split()
                gone = covered(len(words), intervals or [])
                left = [w for w, cut_out in zip(words, gone.tolist()) if not cut_out] if gone.any() else words
                rows.append((without(text, gone) if gone.any() else text, len(words), len(words) - len(left), hashlib.sha256(b" ".join(left)).hexdigest()))
            text = pc.if_else(batch.column("text").is_valid(), pa.array([r[0].decode() for r in rows], pa.string()), None)
            rest = [pa.array([r[at] for r in rows], kind) for at, kind in ((1, pa.int64()), (2, pa.int64()), (3, pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column("row"), text, *rest], schema.names)

    return own.join(found, "id", "left").select("row", "text", "cut").mapInArrow(cut, schema)
