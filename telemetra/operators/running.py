"""Running (prefix) maxima over ordered rows without one window partition per key.

Rows of a key are cut into blocks (for example by hour); a window computes the prefix maximum
inside each block and a small per-block summary carries the maximum of all earlier blocks.  Window
partitions are therefore bounded by a block's rows, however many rows one key holds.

The input is shuffled once: the per-block maxima come from the windowed rows, which are already
partitioned by (key, block), and the final join reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def prefix_max_before(df: DataFrame, keys, block: Column, order: str, value: Column, out: str,
                      materialize: bool = False) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over rows of the same ``keys`` (null equal to null)
    that come strictly earlier in ``order``.  ``block`` must not decrease as ``order`` increases.

    The input feeds two branches; with ``materialize`` it is computed once and written to the
    session's checkpoint folder (reliable, so it also survives executor loss) instead of being
    recomputed for the second branch.
    """
    d = df.withColumn("_k", F.struct(*keys)).withColumn("_blk", block).withColumn("_val", value)
    if materialize:
        from telemetra.session import work_root

        work_root(d.sparkSession)
        d = d.checkpoint(eager=True)
    in_block = Window.partitionBy("_k", "_blk")
    within = (d.withColumn("_within", F.max("_val").over(
                  in_block.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("_bmax", F.max("_val").over(in_block)))
    per_block = within.groupBy("_k", "_blk").agg(F.max("_bmax").alias("_bmax"))
    earlier = Window.partitionBy("_k").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select("_k", "_blk", F.max("_bmax").over(earlier).alias("_carry"))
    joined = within.drop("_bmax").join(carry, ["_k", "_blk"], "left")
    return (joined.withColumn(out, F.greatest("_within", "_carry"))
            .drop("_k", "_blk", "_val", "_within", "_carry"))
