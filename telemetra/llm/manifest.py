"""A Merkle manifest of a dataset: one tree of hashes per group of records, and one over the groups.

Records are numbered in their group once; from then on every place in the trees follows by arithmetic.  On each
level, lag and lead columns at fixed offsets, masked by a node's slot and its run's length, bring the siblings of
a node onto its row, and the first row of a run hashes the parent.  Runs hold at most 16 nodes, so no task ever
needs a whole group, however many records it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.session import materialize

FAN = 16
_NO_STEPS = "cast(array() as array<struct<left:string,right:string>>)"


def digest(*fields: Column | str) -> Column:
    """SHA-256 of a record's fields in order, each written as its byte count, ``:`` and value, or ``-`` if null."""
    values = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    written = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*written), 256)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add each row's place ``at`` (from 0) in its ``group`` by ``order``, and the group's size ``n``.

    Rows are sorted by range over all tasks, so a large group spreads; only counts per task and group meet.
    """
    by = ["group", *order]
    lined = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("line", F.monotonically_increasing_id())
    lined = materialize(lined.withColumn("task", F.shiftright("line", 33)))
    parts = lined.groupBy("group", "task").agg(F.min("line").alias("first"), F.count("*").alias("rows"))
    group = Window.partitionBy("group")
    earlier = F.sum("rows").over(group.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("group", "task", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(group).alias("n"))
    return lined.join(parts, ["group", "task"]).withColumn("at", F.col("line") + F.col("shift")).drop("line", "task", "shift")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add each node's ``run`` and the joined hashes of the run's other nodes, ``left`` and ``right`` of it."""
    run = "PARTITION BY `group`, run ORDER BY at"
    before = [f"CASE WHEN slot >= {k} THEN lag(hash, {k}) OVER ({run}) END" for k in range(FAN - 1, 0, -1)]
    after = [f"CASE WHEN slot + {k} < length THEN lead(hash, {k}) OVER ({run}) END" for k in range(1, FAN)]
    placed = nodes.selectExpr("*", f"at div {FAN} AS run", f"at % {FAN} AS slot", f"least({FAN}, n - at div {FAN} * {FAN}) AS length")
    return placed.selectExpr("*", f"concat_ws('', {', '.join(before)}) AS `left`", f"concat_ws('', {', '.join(after)}) AS `right`")


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """The nodes of all levels, from the given ones up to one node per group.  A single node is its own parent."""
    levels, size = [nodes], nodes.agg(F.max("n")).first()[0] or 0
    while size > 1:
        first = _with_siblings(levels[-1]).where("slot = 0")
        parent = F.when(F.col("n") > 1, F.sha2(F.concat("hash", "right"), 256)).otherwise(F.col("hash"))
        levels.append(materialize(first.select("group", F.col("run").alias("at"), F.ceil(F.col("n") / FAN).alias("n"), parent.alias("hash"))))
        size = -(-size // FAN)
    return levels


def _descend(levels: list[DataFrame], top: DataFrame) -> DataFrame:
    """Carry the columns of ``top`` (one row per group) down to the lowest level, with the way up in ``path``."""
    above = top.withColumn("run", F.lit(0).cast("long"))
    for nodes in reversed(levels):
        step = F.when(F.col("n") > 1, F.array(F.struct("left", "right"))).otherwise(F.expr(_NO_STEPS))
        joined = _with_siblings(nodes).join(above.withColumnRenamed("path", "rest"), ["group", "run"])
        below = joined.withColumn("path", F.concat(step, "rest")).drop("left", "right", "rest", "run", "slot", "length")
        above = below.drop("n", "hash").withColumnRenamed("at", "run")
    return below


def build(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """The manifest of records given by their hashes: one row per record, able to prove that it belongs.

    ``leaves`` holds ``leaf`` (see :func:`digest`), the ``group`` column, the ``order`` column and any others, all
    of which are returned in ``row``.  Records ascend by ``order`` in their group, groups ascend by name; nulls
    come first and equal records may swap places.  ``subroot`` is the group's hash, ``root`` that of the dataset,
    and ``path`` lists, level by level, the hashes left and right of the record's branch.  No records give no rows.
    """
    # A null group sorts before every name, the empty one included.
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = leaves.select(named.alias("group"), F.col(order).alias("key"), F.col("leaf").alias("hash"), F.monotonically_increasing_id().alias("tie"), F.struct("*").alias("row"))
    trees = _levels(numbered(materialize(rows), "key", "hash", "tie").select("group", "at", "n", "hash", "row"))
    subroots = trees[-1].select(F.lit("").alias("group"), F.col("group").alias("name"), "hash")
    joint = _levels(numbered(subroots, "name"))
    root = joint[-1].select("group", F.col("hash").alias("root"), F.expr(_NO_STEPS).alias("path"))
    groups = _descend(joint, root).select(F.col("name").alias("group"), F.col("hash").alias("subroot"), "root", "path")
    return _descend(trees, groups).select("row", "subroot", "root", "path")


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a record's hash and its path; it equals ``root`` unless the record has changed."""
    return F.aggregate(path, leaf, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def siblings(path: Column) -> Column:
    """All hashes of a path as one text, level by level and from left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")
