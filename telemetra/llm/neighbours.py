"""Nearest vectors by collision counting on sorted projections.

Vectors are dealt to blocks.  Each block sorts its vectors along many random lines.  A query opens a window around
its own place on every line and widens all windows together; vectors that lie in enough windows are measured
exactly.  It stops when the windows are so wide, against the worst distance among the best found, that a nearer
vector would have been counted often enough.  Every vector of every block can be reached; nothing is capped.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINES = 96
#: Share of the lines on which a vector must lie in the query's window.
NEEDED = 0.5
#: Half-width of a window, as a multiple of the distance, that gives a vector at that distance a share of
#: 0.63 of the lines: with 96 lines, 0.5 of them are then missed in under one case of 200.
REACH = 0.9
WIDEN = 1.5


class Block:
    """Vectors of one block, sorted along random lines."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.lines = np.random.Generator(np.random.PCG64(7)).standard_normal((vectors.shape[1], LINES))
        places = (vectors @ self.lines).T
        order = np.argsort(places, 1)
        # All lines end to end, each moved beyond the one before it, so that one search serves them all.
        self.low, self.high = float(places.min()), float(places.max())
        self.shift = np.arange(LINES) * 2 * (self.high - self.low + 1)
        self.order = order.ravel().astype(np.int32)
        self.places = (np.take_along_axis(places, order, 1) + self.shift[:, None]).ravel()

    def window(self, centre: np.ndarray, half: float) -> tuple[np.ndarray, np.ndarray]:
        """Begin and end of the query's window on every line."""
        first = np.clip(centre - half, self.low - 0.25, self.high + 0.25) + self.shift
        last = np.clip(centre + half, self.low - 0.25, self.high + 0.25) + self.shift
        return np.searchsorted(self.places, first), np.searchsorted(self.places, last, "right")

    def nearest(self, query_id: int, query: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the nearest vectors, ties to the smaller id."""
        size = len(self.ids)
        centre = query @ self.lines
        low = high = self.window(centre, 0.0)[0]
        hits = np.zeros(size, np.int64)
        measured = self.ids == query_id
        found, distances = np.zeros(0, np.int64), np.zeros(0)
        half = max(1e-12, float(np.median(np.maximum(centre - self.low, self.high - centre))) / 8)
        while True:
            new_low, new_high = self.window(centre, half)
            new_low, new_high = np.minimum(new_low, low), np.maximum(new_high, high)
            edges = zip([*new_low.tolist(), *high.tolist()], [*low.tolist(), *new_high.tolist()])
            hits += np.bincount(np.concatenate([self.order[a:b] for a, b in edges]), minlength=size)
            low, high = new_low, new_high
            candidates = np.flatnonzero((hits >= NEEDED * LINES) & ~measured)
            if len(candidates):
                measured[candidates] = True
                found = np.concatenate([found, candidates])
                distances = np.concatenate([distances, np.sqrt(((self.vectors[candidates] - query) ** 2).sum(1))])
                best = np.lexsort([self.ids[found], distances])[:count]
                found, distances = found[best], distances[best]
            if len(found) == count and half >= REACH * distances[-1] or measured.all():
                return self.ids[found], distances
            # No further than the worst distance found asks for.
            half = min(half * WIDEN, max(REACH * distances[-1], half * 1.01)) if len(found) == count else half * WIDEN


def search(vectors: DataFrame, queries: DataFrame, count: int = 10, block_rows: int = 4096, query_rows: int = 1024) -> DataFrame:
    """The ``count`` nearest of ``vectors`` for each of ``queries`` (both: vec_id, embedding), nearest first.

    Returns query_id, rank (from 1), vec_id and score (Euclidean distance in double precision).  A query's own id
    is no candidate.  Null ids, and vectors that are null, zero or hold null or non-finite numbers, take no part;
    vectors of different length are never compared.  Each task holds one block of vectors and one of queries.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = F.col("vec_id").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    double = F.col("embedding").cast("array<double>").alias("embedding")
    valid = lambda frame: frame.where(usable).select("vec_id", double, F.size("embedding").alias("width"))
    blocks, query_blocks = math.ceil(vectors.count() / block_rows) or 1, math.ceil(queries.count() / query_rows) or 1
    deal = lambda parts, name: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias(name)
    every = lambda parts, name: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias(name)
    left = valid(vectors).select("*", deal(blocks, "block"), every(query_blocks, "query_block"))
    right = valid(queries).dropDuplicates(["vec_id"]).select("*", every(blocks, "block"), deal(query_blocks, "query_block"))
    key = ["width", "block", "query_block"]

    def run(data: pa.Table, asked: pa.Table) -> pa.Table:
        rows: list[tuple] = []
        if len(data) and len(asked):
            matrix = lambda table: table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
            block = Block(data["vec_id"].to_numpy(), matrix(data))
            for query_id, query in zip(asked["vec_id"].to_pylist(), matrix(asked)):
                rows += ((query_id, i, d) for i, d in zip(*(x.tolist() for x in block.nearest(query_id, query, count))))
        return pa.table([pa.array([r[at] for r in rows], kind) for at, kind in enumerate([pa.int64(), pa.int64(), pa.float64()])], ["query_id", "vec_id", "score"])

    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(run, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
