"""Texts of an Arrow batch as flat NumPy arrays: words, lines and their 64-bit hashes.

A word is a run of bytes other than space and \\t..\\r.  These separators are single bytes in UTF-8, so
whole batches are split and hashed without decoding.  Hashes are polynomials over random byte values
with wrap-around arithmetic, finished by a bit mixer; they are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_random = np.random.Generator(np.random.PCG64(20240229))
_VALUE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _VALUE.copy()
_FOLDED[65:91] = _VALUE[97:123]
IN_WORD = np.ones(256, bool)
IN_WORD[[32, *range(9, 14)]] = False
_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count-1) modulo 2**64; tables up to a slice's length are kept."""
    table = _powers.get(base)
    if table is None or len(table) < count:
        factors = np.full(max(count, 1 << 16) * 5 // 4, base % 2**64, np.uint64)
        factors[0] = 1
        table = np.multiply.accumulate(factors)
        if count <= 2 * SLICE_BYTES:
            _powers[base] = table
    return table[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection that spreads every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class RangeHasher:
    """Rabin-Karp sums: the hash of any range of a sequence in constant time."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(_BASE, len(values)), out=self.sums[1:])
        self.inverse = powers(pow(_BASE, -1, 2**64), len(values) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


@dataclass
class Texts:
    """Texts laid end to end, each followed by a line feed."""

    texts: list[bytes]
    fold_case: bool = False

    @cached_property
    def data(self) -> np.ndarray:
        return np.frombuffer(b"\n".join([*self.texts, b""]), np.uint8)

    @cached_property
    def doc_starts(self) -> np.ndarray:
        """Where each text begins, and the end of the last."""
        return np.cumsum([0, *(len(t) + 1 for t in self.texts)])

    @cached_property
    def in_word(self) -> np.ndarray:
        return IN_WORD[self.data]

    @cached_property
    def hash_bytes(self) -> RangeHasher:
        return RangeHasher((_FOLDED if self.fold_case else _VALUE)[self.data])

    @cached_property
    def word_edges(self) -> tuple[np.ndarray, np.ndarray]:
        """First byte of each word, and the byte after its last."""
        change = np.flatnonzero(self.in_word[1:] != self.in_word[:-1]) + 1
        if len(self.in_word) and self.in_word[0]:
            change = np.concatenate([[0], change])
        return change[::2], change[1::2]

    @cached_property
    def words(self) -> np.ndarray:
        return self.hash_bytes(*self.word_edges)

    @cached_property
    def first_words(self) -> np.ndarray:
        """Index of each text's first word, and the number of words."""
        return np.searchsorted(self.word_edges[0], self.doc_starts)

    @cached_property
    def distinct(self) -> tuple[np.ndarray, np.ndarray, bytes]:
        """The number of each word among the distinct ones, :attr:`first_words`, and the distinct words, a line feed after each.

        Words are told apart by their bytes, also where case is folded.  What is then done once per distinct word is
        much cheaper than once per word.
        """
        # Whole shards pass here, so nothing but the result is kept.
        data = np.frombuffer(b"\n".join([*self.texts, b""]), np.uint8)
        in_word = IN_WORD[data]
        kept = in_word.copy()
        kept[1:] |= in_word[:-1]
        first = np.searchsorted(np.flatnonzero(kept > in_word), self.doc_starts)
        lines = data[kept]
        lines[~in_word[kept]] = 10
        del data, in_word, kept
        edges = np.append(0, np.flatnonzero(lines == 10) + 1)
        words = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(lines)]).dictionary_encode()
        distinct = words.dictionary.buffers()[2]
        return words.indices.to_numpy(), first, distinct.to_pybytes() if distinct else b""

    def distinct_slices(self, limit: int = SLICE_BYTES) -> Iterator[bytes]:
        """The distinct words in pieces of about ``limit`` bytes, for work that takes many bytes of memory per byte of text."""
        lines, low = self.distinct[2], 0
        while low < len(lines):
            high = lines.find(b"\n", low + limit) + 1 or len(lines)
            yield lines[low:high]
            low = high

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        if not self.texts:
            return np.zeros(0, np.int64)
        return np.add.reduceat(flags, self.doc_starts[:-1], dtype=np.int64)


def windows(words: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start index and text number of every window of ``length`` words that lies in one text."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    starts = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + first[text]
    return starts, text


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut batches so that the texts of one piece hold at most ``limit`` bytes (a longer text stands alone).

    A null text counts as empty.
    """
    for batch in batches:
        column = pc.fill_null(batch.column(text).cast(pa.large_binary()), b"")
        ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
        at = 0
        while at < len(batch):
            before = ends[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(at, upto - at), column.slice(at, upto - at).to_pylist()
            at = upto
