"""Remove every byte that lies in a long string which also starts anywhere else.

Strings of the minimum length are told apart by their least hashed byte group: equal strings share it, and
neighbouring strings mostly do, so a text falls into runs.  Runs with equal bytes are settled by counting their
digests.  What remains are runs that share the group but differ somewhere, such as the edges of a copied passage;
their bytes meet in one block, where a Burrows-Wheeler transform is built.  Breadth-first backward extension of its
intervals yields the common prefixes of neighbouring suffixes by increasing length and stops at the minimum length:
neighbours without a value by then share a string that long.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.blocks import Texts, slices
from telemetra.llm.substrings import covered, sliding_min
from telemetra.session import materialize

GROUP = 48
_NO_ID = -(2**63)
_RUNS = "id long, anchor long, digest long, start int, n int, own boolean"


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by prefix doubling."""
    size = len(symbols)
    bits = max(8, int(symbols.max()).bit_length() + 1)
    step = 63 // bits
    key = np.zeros(size, np.int64)
    for at in range(step):  # the first few symbols fit one value
        key <<= bits
        key[:max(0, size - at)] |= symbols[at:] + 1
    order = np.argsort(key)
    key = key[order]
    rank = np.full(size + 1, -1)
    tied = np.arange(size)  # places in the order that are not settled yet
    while True:
        new = np.ones(len(tied) + 1, bool)
        new[1:-1] = key[1:] != key[:-1]
        first = np.flatnonzero(new)
        rank[order[tied]] = np.repeat(tied[first[:-1]], np.diff(first))
        tied = tied[~(new[:-1] & new[1:])]
        if not len(tied):
            return order
        suffix = order[tied]
        key = rank[suffix] * (size + 1) + rank[np.minimum(suffix + step, size)] + 1
        by_key = np.argsort(key)
        order[tied], key = suffix[by_key], key[by_key]
        step *= 2


def shares_prefix(symbols: np.ndarray, order: np.ndarray, least: int) -> np.ndarray:
    """For each suffix in order, whether it shares at least ``least`` symbols with the one before it.

    Symbols must end in one that occurs only there.
    """
    size = len(symbols)
    last = symbols[order - 1]
    by_symbol = np.argsort(last, kind="stable")
    follow = np.empty(size, np.int64)
    follow[by_symbol] = np.arange(size)
    before = symbols[order]
    bits = size.bit_length()
    unset = np.ones(size + 1, bool)
    unset[[0, size]] = False
    low, high = np.array([0]), np.array([size])
    for _ in range(least):
        if not len(low):
            break
        # Rows of all intervals; those with equal symbols before them are neighbours again after the extension.
        spread = high - low
        interval = np.repeat(np.arange(len(low)), spread)
        rows = np.arange(spread.sum()) - np.repeat(np.cumsum(spread) - spread, spread) + low[interval]
        moved = follow[rows]
        if spread.max() > 1:
            together = np.sort(interval << bits | moved)
            interval, moved = together >> bits, together & (1 << bits) - 1
            symbol = before[moved]
            new = np.ones(len(moved), bool)
            new[1:] = (interval[1:] != interval[:-1]) | (symbol[1:] != symbol[:-1])
            first = np.flatnonzero(new)
            low, high = moved[first], moved[np.append(first[1:], len(moved)) - 1] + 1
        else:
            low, high = moved, moved + 1
        # Intervals of one length never overlap, so each end occurs once.
        fresh = unset[high]
        low, high = low[fresh], high[fresh]
        unset[high] = False
    return unset[:-1]


def runs(docs: DataFrame, least: int) -> DataFrame:
    """Runs of strings with one anchor: where they start, how many, the digest of their bytes, and whether the
    anchor occurs in them twice (``own``), so that a run may repeat itself."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = least - GROUP + 1
        for batch, texts in slices(batches):
            block = Texts(texts)
            size = len(block.data)
            if size <= least:
                continue
            at = np.arange(size - GROUP + 1)
            groups = block.hash_bytes(at, at + GROUP)
            least_group = sliding_min(groups, width)
            text = np.repeat(np.arange(len(texts)), np.diff(block.doc_starts))[:len(least_group)]
            inside = np.arange(len(least_group)) + least < block.doc_starts[text + 1]
            new = np.ones(len(least_group), bool)
            new[1:] = (least_group[1:] != least_group[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
            start = np.flatnonzero(new)
            count = np.diff(np.append(start, len(new)))
            start, count = start[inside[start]], count[inside[start]]
            if not len(start):
                continue
            # Places of anchors: a group that is the least of some string around it.
            above = np.concatenate([np.zeros(width - 1, np.uint64), least_group, np.zeros(len(groups) - len(least_group), np.uint64)])
            anchor_at = np.flatnonzero(~sliding_min(~above, width)[:len(groups)] == groups)
            twice = np.concatenate([[0, 0], np.cumsum(groups[anchor_at][1:] == groups[anchor_at][:-1])])
            from_, upto = np.searchsorted(anchor_at, start), np.searchsorted(anchor_at, start + count + width - 1)
            own = twice[upto] > twice[np.minimum(from_ + 1, len(twice) - 1)]
            digest = block.hash_bytes(start, start + count + least - 1)
            text = text[start]
            columns = [batch.column("id").take(pa.array(text)), *(pa.array(x.view(np.int64)) for x in (least_group[start], digest)), *(pa.array(x.astype(np.int32)) for x in (start - block.doc_starts[text], count)), pa.array(own)]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _RUNS.split(", ")])

    return docs.mapInArrow(run, _RUNS)


def repeated_spans(docs: DataFrame, least: int, parts: int) -> DataFrame:
    """Spans of bytes (id, start, end) of ``docs`` (id, text) covered by repeated strings of ``least`` bytes."""
    found = materialize(runs(docs, least))
    equal = found.groupBy("anchor", "digest", "n").agg(F.count("*").alias("copies"), F.min(F.struct("id", "start")).alias("first"), F.max("own").alias("own"))
    shared = equal.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("copies").alias("all"), F.max("own").alias("any_own"), F.min("copies").alias("fewest")).where("all > 1 or any_own")
    # Only anchors with a repeat go on: copied runs are settled, the others are compared with one of each kind.
    kept = materialize(found.join(shared, "anchor").join(equal.where("copies > 1").select("anchor", "digest", "n", "copies", "first"), ["anchor", "digest", "n"], "left"))
    end = (F.col("start") + F.col("n") + least - 1).alias("end")
    settled = kept.where("copies > 1").select("id", "start", end)
    open_ = (F.col("fewest") == 1) & (F.col("kinds") > 1) | F.col("own")
    asked = kept.where(open_ & (F.col("copies").isNull() | (F.struct("id", "start") == F.col("first"))))
    regions = asked.groupBy("id").agg(F.collect_list(F.struct("anchor", "start", "n", F.col("copies").isNull().alias("open"))).alias("asked"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            rows = [(i, a["anchor"] % parts, a["start"], a["open"], t[a["start"]:a["start"] + a["n"] + least - 1]) for i, t, wanted in zip(batch.column("id").to_pylist(), texts, batch.column("asked").to_pylist()) for a in wanted]
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([r[at] for r in rows], kind) for at, kind in enumerate(kinds)], ["id", "part", "start", "open", "data"])

    def compare(table: pa.Table) -> pa.Table:
        data = table["data"].to_pylist()
        lengths = np.array([len(d) + 1 for d in data])
        ends = np.cumsum(lengths) - 1
        symbols = np.frombuffer(b"\0".join([*data, b""]), np.uint8).astype(np.int64) + len(data)
        symbols[ends] = np.arange(len(data))[::-1]  # ends differ, so no string runs across one
        order = suffix_order(symbols)
        shares = shares_prefix(symbols, order, least)
        again = np.zeros(len(symbols), bool)
        again[order[shares]] = True
        again[order[np.flatnonzero(shares) - 1]] = True
        again &= np.repeat(table["open"].to_numpy(), lengths)
        change = np.flatnonzero(np.diff(np.concatenate([[False], again, [False]]).astype(np.int8)))
        first, last = change[::2], change[1::2] - 1
        region = np.searchsorted(ends, first)
        shift = table["start"].to_numpy()[region] - (ends - lengths + 1)[region]
        return pa.table({"id": table["id"].to_numpy()[region], "start": (first + shift).astype(np.int32), "end": (last + shift + least).astype(np.int32)})

    texts = docs.join(regions, "id").mapInArrow(extract, "id long, part long, start int, open boolean, data binary")
    return settled.union(texts.groupBy("part").applyInArrow(compare, "id long, start int, end int"))


def remove_repeats(docs: DataFrame, least: int = 400, block_bytes: int = 1 << 20) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and ``kept`` (the remaining bytes) of every document.

    Repeats count within and across documents, and every copy is removed.  A null text is empty.  Rows that share
    a doc_id must hold the same text; they count as copies of each other.
    """
    own = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    size = own.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    spans = repeated_spans(own, least, max(1, size // block_bytes)).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            rows = []
            for text, found in zip(texts, batch.column("spans").to_pylist()):
                gone = covered(len(text), found or [])
                left = np.frombuffer(text, np.uint8)[~gone].tobytes() if found else text
                edges = int(np.count_nonzero(np.diff(np.concatenate([[False], gone]).astype(np.int8)) == 1))
                rows.append((len(text), len(text) - len(left), edges, hashlib.sha256(left).hexdigest(), left))
            ids = pc.if_else(pc.equal(batch.column("id"), _NO_ID), None, batch.column("id"))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([ids, *(pa.array([r[at] for r in rows], kind) for at, kind in enumerate(kinds))], [c.split()[0] for c in schema.split(", ")])

    return own.join(spans, "id", "left").select("id", "text", "spans").mapInArrow(cut, schema)
