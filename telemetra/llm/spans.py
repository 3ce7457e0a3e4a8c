"""Find and replace spans of text with SQL functions only.

A span is a struct of kind, start, end (code points, end exclusive) and value.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<kind:string,start:int,end:int,value:string>>"
_FAR = 2**31 - 1
_BLOCK = 1024


def running(values: Column, combine: Callable[[Column, Column], Column], empty: int) -> Column:
    """Running totals of an integer array: element i combines the first i + 1 values.

    Every step combines each element with the one twice as far back as the step before, so the work grows with
    n log n; appending to an array or text one by one would grow with the square.
    """
    steps = F.expr("cast(array() as array<int>)")
    steps = F.when(F.size(values) > 1, F.sequence(F.lit(0), F.ceil(F.log2(F.size(values))).cast("int") - 1)).otherwise(steps)

    def double(state: Column, step: Column) -> Column:
        back = F.least(F.call_function("shiftleft", F.lit(1), step), F.size(state))
        shifted = F.concat(F.array_repeat(F.lit(empty), back), F.slice(state, F.lit(1), F.size(state) - back))
        return F.zip_with(state, shifted, lambda a, b: combine(a, b))

    return F.aggregate(steps, values, double)


def find(text: Column, kind: str, pattern: str, hint: Column | None = None) -> Column:
    """All leftmost non-overlapping matches; ``hint`` may rule texts out cheaply.

    The places follow from the lengths of the matches and of the pieces between them.
    """
    none = F.expr(f"cast(array() as {SPAN})")
    pieces, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), 0)
    sized = F.zip_with(F.slice(pieces, F.lit(1), F.size(hits)), hits, lambda piece, hit: F.struct((F.length(piece) + F.length(hit)).alias("step"), hit.alias("value")))

    def place(item: Column, end: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), (end - F.length(item["value"])).alias("start"), end.alias("end"), item["value"].alias("value"))

    # The array of matches is made once and then used in several places.
    found = F.transform(F.array(sized), lambda items: F.zip_with(items, running(items["step"], lambda a, b: a + b, 0), place))[0]
    present = F.regexp_like(text, F.lit(pattern))
    return F.when(present if hint is None else hint & present, found).otherwise(none)


def blocks(text: Column) -> Column:
    """The text in blocks of 1,024 code points, so that :func:`part` needn't count from the start of a long text."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK}}}"), 0)


def part(blocks: Column, start: Column, length: Column) -> Column:
    """``length`` code points from ``start`` (counted from 0)."""
    first = F.floor(start / _BLOCK).cast("int")
    near = F.slice(blocks, first + 1, F.floor((start + length) / _BLOCK).cast("int") - first + 1)
    return F.substring(F.array_join(near, ""), start - first * _BLOCK + 1, length)


def apart(found: Column, others: Column) -> Column:
    """The spans of ``found`` that overlap none of ``others``, by start."""
    row = lambda span, own: F.struct(span["start"].alias("start"), span["end"].alias("end"), F.lit(own).alias("own"), span.alias("span"))
    both = F.array_sort(F.concat(F.transform(others, lambda s: row(s, False)), F.transform(found, lambda s: row(s, True))))

    def keep(rows: Column) -> Column:
        reached = running(F.transform(rows, lambda r: F.when(r["own"], 0).otherwise(r["end"])), F.greatest, 0)
        ahead = F.reverse(running(F.reverse(F.transform(rows, lambda r: F.when(r["own"], _FAR).otherwise(r["start"]))), F.least, _FAR))
        free = F.zip_with(F.arrays_zip(reached.alias("reached"), ahead.alias("ahead")), rows, lambda near, r: F.when(
            r["own"] & (near["reached"] <= r["start"]) & (near["ahead"] >= r["end"]), r["span"]))
        return F.filter(free, lambda span: span.isNotNull())

    return F.when((F.size(found) > 0) & (F.size(others) > 0), F.transform(F.array(both), keep)[0]).otherwise(found)


def written(spans: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def ordered(spans: Column, kinds: list[str], by_start: bool) -> Column:
    """Sort by start, then kind as listed; or by kind first."""
    rank = lambda s: F.array_position(F.lit(kinds), s["kind"]).cast("int")
    keyed = F.transform(spans, lambda s: F.struct(*([s["start"].alias("a"), rank(s).alias("b")] if by_start else [rank(s).alias("a"), s["start"].alias("b")]), s["end"].alias("c"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda k: k["span"])


def replace(text: Column, spans: Column, mark: str) -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mark``."""
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))

    def cut(bound: Column) -> Column:
        own, pieces_of = bound["own"], bound["blocks"]
        reached = running(own["end"], F.greatest, 0)
        before = F.concat(F.array(F.lit(0)), F.slice(reached, F.lit(1), F.size(reached) - 1))
        pieces = F.zip_with(own, before, lambda s, at: F.when(s["start"] >= at, F.concat(part(pieces_of, at, s["start"] - at), F.lit(mark))))
        rest = F.substring(text, F.element_at(reached, -1) + 1, F.length(text))
        return F.concat(F.array_join(pieces, ""), rest)

    bound = F.array(F.struct(by_start.alias("own"), blocks(text).alias("blocks")))
    return F.when(F.size(spans) > 0, F.transform(bound, cut)[0]).otherwise(text)


def sha256(text: Column) -> Column:
    """Lowercase hex digest of the UTF-8 bytes."""
    return F.when(text == "", F.lit(hashlib.sha256(b"").hexdigest())).otherwise(F.sha2(text, 256))
