"""Stream positions: bounds of each partition, saved cuts, and range reads between cuts.

A cut maps (stream, partition) to an offset.  Start cuts are inclusive, end cuts exclusive.
Cuts are small control tables (one row per partition of a stream), so they are collected and
turned into plain offset comparisons that the Parquet reader can push down; the event log itself
is never collected.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A cut larger than this is not a per-partition control table; refuse to inline it.
MAX_CUT_ENTRIES = 100_000
# Up to so many partitions of a stream, each has its own comparison in the scan.
PUSHED_PARTITIONS = 64
NO_POSITION = -(2**63)


@dataclass(frozen=True)
class Cut:
    """Offsets per (stream, partition).  ``None`` as an offset means "no position saved"."""

    offsets: dict

    @staticmethod
    def from_table(positions: DataFrame, reader_group: str, streams=None) -> "Cut":
        """The saved positions of one consumer group (table reader_positions)."""
        rows = positions.where(F.col("reader_group") == reader_group)
        if streams is not None:
            rows = rows.where(F.col("stream").isin(list(streams)))
        rows = (rows.groupBy("stream", "partition")
                .agg(F.max("position").alias("position"))
                .limit(MAX_CUT_ENTRIES + 1)
                .collect())
        if len(rows) > MAX_CUT_ENTRIES:
            raise ValueError("cut has more entries than partitions could plausibly have")
        return Cut({(r["stream"], r["partition"]): r["position"] for r in rows})


def _position(found: dict[int, int]) -> Column:
    """The position saved for a row's partition, below every offset where there is none.

    Positions are one constant array, so a cut over thousands of partitions stays one short expression.
    """
    low, high = min(found), max(found)
    numbers = lambda values: F.split(F.lit(",".join(map(str, values))), ",")
    if high - low < 64 * len(found) + 1024:
        saved = F.get(numbers(found.get(p, NO_POSITION) for p in range(low, high + 1)).cast("array<bigint>"), F.col("partition") - low)
    else:
        saved = F.map_from_arrays(numbers(found).cast("array<int>"), numbers(found.values()).cast("array<bigint>"))[F.col("partition")]
    return F.coalesce(saved, F.lit(NO_POSITION))


def _by_stream(cut: Cut) -> list[tuple[Column, dict[int, int]]]:
    """For each stream of the cut: its test, and the positions saved for its partitions."""
    streams: dict[str, dict] = {}
    for (stream, partition), position in sorted(cut.offsets.items()):
        if position is not None:
            streams.setdefault(stream, {})[partition] = position
    return [(F.col("stream") == F.lit(stream), found) for stream, found in streams.items()]


def _each(found: dict[int, int]) -> list[tuple[Column, int]]:
    return [(F.col("partition") == F.lit(p), position) for p, position in found.items()]


def start_condition(cut: Cut) -> Column:
    """Rows at or after the start cut; partitions without a saved position read from the head."""
    offset, conditions = F.col("offset"), []
    for stream, found in _by_stream(cut):
        if len(found) <= PUSHED_PARTITIONS:
            conditions += [~(stream & partition) | (offset >= position) for partition, position in _each(found)]
        else:
            # The first part reaches the scan: no partition of the stream is read before its least position.
            outside = ~stream | (F.col("partition") < min(found)) | (F.col("partition") > max(found))
            whole = len(found) == max(found) - min(found) + 1
            conditions += [outside | (offset >= min(found.values()))] if whole else []
            conditions.append(~stream | (offset >= _position(found)))
    return reduce(and_, conditions, F.lit(True))


def end_condition(cut: Cut) -> Column:
    """Rows strictly before the end cut; partitions without an end position are skipped."""
    offset, conditions = F.col("offset"), []
    for stream, found in _by_stream(cut):
        if len(found) <= PUSHED_PARTITIONS:
            conditions += [stream & partition & (offset < position) for partition, position in _each(found)]
        else:
            conditions.append(stream & (offset < max(found.values())) & (offset < _position(found)))
    return reduce(or_, conditions, F.lit(False))


def stream_scan(log: DataFrame, stream: str) -> DataFrame:
    """Every event of one stream, exact case-sensitive name; an unknown stream reads as empty."""
    return log.where(F.col("stream") == F.lit(stream))


def read_from_cut(log: DataFrame, streams, start: Cut) -> DataFrame:
    """Events of ``streams`` at or after the start cut (inclusive)."""
    return log.where(F.col("stream").isin(list(streams)) & start_condition(start))


def read_between_cuts(log: DataFrame, streams, start: Cut, end: Cut) -> DataFrame:
    """Events of ``streams`` from the start cut (inclusive) to the end cut (exclusive)."""
    return log.where(F.col("stream").isin(list(streams)) & start_condition(start)
                     & end_condition(end))


def stream_bounds(log: DataFrame) -> DataFrame:
    """Per stream partition: head (first offset), tail (next offset to write), events and ingest span."""
    return (log.groupBy("stream", "partition")
            .agg(F.min("offset").alias("head"),
                 (F.max("offset") + 1).alias("tail"),
                 F.count(F.lit(1)).alias("events"),
                 F.min("ingest_ts").alias("first_ingest"),
                 F.max("ingest_ts").alias("last_ingest")))


def time_to_position(log: DataFrame, at: datetime) -> DataFrame:
    """Cut for a wall-clock moment: per partition the first offset ingested at or after ``at``,
    else the tail (flagged ``at_tail``)."""
    first = F.min(F.when(F.col("ingest_ts") >= F.lit(at), F.col("offset")))
    out = (log.groupBy("stream", "partition")
           .agg(first.alias("first"), (F.max("offset") + 1).alias("tail")))
    return out.select("stream", "partition",
                      F.coalesce("first", "tail").alias("position"),
                      F.col("first").isNull().alias("at_tail"))


def time_cut(log: DataFrame, at: datetime) -> Cut:
    """The positions of :func:`time_to_position` as a cut (aggregated on executors)."""
    rows = time_to_position(log, at).limit(MAX_CUT_ENTRIES + 1).collect()
    if len(rows) > MAX_CUT_ENTRIES:
        raise ValueError("too many partitions for a cut")
    return Cut({(r["stream"], r["partition"]): r["position"] for r in rows})


def tail_cut(log: DataFrame) -> Cut:
    """The tail of every partition right now, as a start cut (aggregated on executors)."""
    rows = (log.groupBy("stream", "partition").agg((F.max("offset") + 1).alias("tail"))
            .limit(MAX_CUT_ENTRIES + 1).collect())
    if len(rows) > MAX_CUT_ENTRIES:
        raise ValueError("too many partitions for a cut")
    return Cut({(r["stream"], r["partition"]): r["tail"] for r in rows})
