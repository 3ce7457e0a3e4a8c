"""Rearrange documents so that a model learns to fill in the middle.

A text is cut into prefix, middle and suffix at ends of words.  The places where words end are kept as a compressed
set of integers in the Roaring manner: 65,536 places share a container, which is a sorted array, a bitmap or a list
of runs, whichever is smallest, and running totals tell which container holds the k-th place.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from telemetra.llm.blocks import Texts, slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_SPAN = 1 << 16
_ONES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(1)


class ArrayContainer:
    def __init__(self, values: np.ndarray):
        self.values = values.astype(np.uint16)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self.values[ranks].astype(np.int64)


class RunContainer:
    def __init__(self, starts: np.ndarray, lengths: np.ndarray):
        self.starts, self.ends = starts.astype(np.uint16), np.cumsum(lengths)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.ends, ranks, "right")
        before = np.where(run > 0, self.ends[run - 1], 0)
        return self.starts[run] + ranks - before


class BitmapContainer:
    def __init__(self, values: np.ndarray):
        bits = np.zeros(_SPAN, bool)
        bits[values] = True
        self.bytes = np.packbits(bits)
        self.ends = np.cumsum(_ONES[self.bytes])

    def select(self, ranks: np.ndarray) -> np.ndarray:
        byte = np.searchsorted(self.ends, ranks, "right")
        rest = ranks - np.where(byte > 0, self.ends[byte - 1], 0)
        inside = np.cumsum(np.unpackbits(self.bytes[byte][:, None], axis=1), 1) == rest[:, None] + 1
        return byte * 8 + inside.argmax(1)


def container(values: np.ndarray) -> ArrayContainer | RunContainer | BitmapContainer:
    """The smallest container for ascending values under 65,536."""
    first = np.flatnonzero(np.diff(values, prepend=-2) != 1)
    if 4 * len(first) < min(2 * len(values), _SPAN // 8):
        return RunContainer(values[first], np.diff(np.append(first, len(values))))
    return ArrayContainer(values) if 2 * len(values) <= _SPAN // 8 else BitmapContainer(values)


class BoundarySet:
    """A set of integers, given in ascending order, that finds its k-th member without a scan."""

    def __init__(self, places: np.ndarray):
        self.keys, first = np.unique(places // _SPAN, return_index=True)
        self.containers = [container(part % _SPAN) for part in np.split(places, first[1:]) if len(part)]
        self.ends = np.append(first[1:], len(places))

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The members with these ranks, counted from 0."""
        result = np.zeros(len(ranks), np.int64)
        holder = np.searchsorted(self.ends, ranks, "right")
        for at in np.unique(holder):
            own = holder == at
            before = self.ends[at - 1] if at else 0
            result[own] = self.keys[at] * _SPAN + self.containers[at].select(ranks[own] - before)
        return result


def draws(seed: int, doc_id: int | None) -> tuple[int, ...]:
    """Four random numbers under 2**32 that depend on nothing but the seed and the document's id."""
    return struct.unpack(">4I", hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()[:16])


def cuts(texts: list[bytes], drawn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of units of each text, and the bytes before its two cuts.

    A unit is a word with the white space before it; white space at the end of a text is a unit of its own.
    """
    block = Texts(texts)
    starts, words = block.doc_starts[:-1], block.first_words
    ends, stop = block.word_edges[1], block.doc_starts[1:] - 1
    last = np.where(np.diff(words) > 0, np.append(ends, 0)[words[1:] - 1], starts)
    trailing = last < stop
    places = BoundarySet(np.sort(np.concatenate([ends, stop[trailing]])))
    counts = np.diff(words) + trailing
    before = np.cumsum(counts) - counts
    units = np.sort(drawn[:, :2] % (counts + 1)[:, None], axis=1)
    found = np.zeros_like(units)
    taken = units > 0
    found[taken] = places.select((before[:, None] + units - 1)[taken]) - np.repeat(starts[:, None], 2, 1)[taken]
    return counts, found[:, 0], found[:, 1]


def rearrange(docs: DataFrame, keep: list[str], seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """Rearrange ``percent`` % of the documents, ``suffix_first`` % of these with the suffix in front.

    Returns ``row`` (a struct of the columns in ``keep``), ``n`` units, ``form`` (``plain``, ``psm`` or ``spm``),
    ``prefix_chars``, ``middle_chars`` (null if plain) and ``output``.  A text that is empty or holds one of the
    marks stays plain; a null text counts as empty.  Documents with equal ids are cut by the same random numbers.
    """
    own = docs.select(F.struct(*keep).alias("row"), F.col("doc_id").alias("id"), "text")
    schema = StructType([own.schema["row"], *StructType.fromDDL("n long, form string, prefix_chars long, middle_chars long, output string")])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            drawn = np.array([draws(seed, i) for i in batch.column("id").to_pylist()], np.int64).reshape(-1, 4)
            counts, first, second = cuts(texts, drawn)
            rows = []
            for text, n, low, high, numbers in zip(texts, counts.tolist(), first.tolist(), second.tolist(), drawn.tolist()):
                if not text or numbers[2] % 100 >= percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
                    rows.append((n, "plain", None, None, text))
                    continue
                prefix, middle, suffix = text[:low], text[low:high], text[high:]
                form = "spm" if numbers[3] % 100 < suffix_first else "psm"
                head = [SUFFIX, suffix, PREFIX, prefix] if form == "spm" else [PREFIX, prefix, SUFFIX, suffix]
                rows.append((n, form, len(prefix.decode()), len(middle.decode()), b"".join([*head, MIDDLE, middle])))
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
            columns = [pa.array([r[at] for r in rows], kind) for at, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *columns[:-1], columns[-1].cast(pa.string())], schema.names)

    return own.mapInArrow(cut, schema)


def restored(output: Column, form: Column) -> Column:
    """The original text of a rearranged document."""
    part = F.split(output, "<[PSM]>", -1)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))
