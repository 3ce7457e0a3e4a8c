"""The dataset manifest against trees built one by one, on small made-up rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from telemetra.llm import manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(record):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in record))


def tree(hashes):
    """Root, and for each hash the hashes left and right of its branch."""
    paths, nodes = [[] for _ in hashes], [(h, [at]) for at, h in enumerate(hashes)]
    while len(nodes) > 1:
        parents = []
        for low in range(0, len(nodes), 16):
            run = nodes[low:low + 16]
            for at, (_, below) in enumerate(run):
                for i in below:
                    paths[i].append(("".join(h for h, _ in run[:at]), "".join(h for h, _ in run[at + 1:])))
            parents.append((sha(*(h for h, _ in run)), [i for _, below in run for i in below]))
        nodes = parents
    return nodes[0][0], paths


@pytest.mark.parametrize("sizes", [{"a": 300, None: 17, "é": 16, "": 1, "b": 33}, {"a": 1}, {None: 2}, {f"s{at}": 1 for at in range(20)}])
def test_records_prove_that_they_belong(spark, sizes):
    rows = [(1000 * at + i, source, None if i % 7 == 3 else "text é" * (i % 3)) for at, (source, n) in enumerate(sizes.items()) for i in range(n)]
    names = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf(r) for r in rows if r[1] == name]) for name in names]
    root, tops = tree([subroot for subroot, _ in trees])
    wanted = {}
    for name, (subroot, paths), top in zip(names, trees, tops):
        for record, path in zip([r for r in rows if r[1] == name], paths):
            wanted[record[0]] = (leaf(record), subroot, root, path + top)
    frame = spark.createDataFrame(rows[::-1], "doc_id long, source string, text string")
    leaves = frame.select("*", manifest.digest("doc_id", "source", "text").alias("leaf"), F.lit(1).alias("hash"), F.lit(2).alias("root"))
    changed = F.when(F.col("row.doc_id") % 2 == 0, F.sha2(F.lit("changed"), 256)).otherwise(F.col("row.leaf"))
    found = manifest.build(leaves, "source", "doc_id").withColumn("folded", manifest.fold(changed, F.col("path"))).withColumn("proof", manifest.siblings(F.col("path"))).collect()
    assert {r.row.doc_id: (r.row.leaf, r.subroot, r.root, [tuple(step) for step in r.path]) for r in found} == wanted
    assert all((r.folded == r.root) == (r.row.doc_id % 2 == 1) for r in found)
    assert all(r.proof == "".join(a + b for a, b in r.path) for r in found)


def test_repeated_records_and_empty_tables(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, None), (None, None)]
    leaves = spark.createDataFrame(rows, "doc_id long, source string").withColumn("leaf", manifest.digest("doc_id", "source"))
    found = manifest.build(leaves, "source", "doc_id").withColumn("folded", manifest.fold(F.col("row.leaf"), F.col("path"))).collect()
    assert len(found) == 5 and len({r.root for r in found}) == 1 and all(r.folded == r.root for r in found)
    assert manifest.build(leaves.limit(0), "source", "doc_id").count() == 0
