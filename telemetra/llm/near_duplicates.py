"""Groups of near-duplicate documents: MinHash bands, exact confirmation, connected components.

Documents with equal shingle sets form one class, and only one member of a class is compared.  Each class has many
universal hash minima; classes that agree in a band of minima share a bucket.  A bucket proposes the links of a
maximum spanning tree by estimated similarity, which connects what any similarity threshold connects, and the links
to its most typical member, rather than all pairs.  Links are confirmed on the full shingle sets, and alternating
large-star and small-star steps join them into components.  Where a proposed link is refused, others of its bucket
may still hold: members that remain in different components are then compared pair by pair on their full sets.
Large buckets are proposed from in blocks first; every two blocks that hold different components then meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.blocks import RangeHasher, Texts, mix, slices
from telemetra.session import materialize

BANDS, ROWS = 24, 5
#: Shingles that a task holds at once when it compares pair by pair.
HELD = 2 << 20
#: Members of a bucket that are compared in one task; larger buckets are dealt into blocks.
BLOCK = 4096
_random = np.random.Generator(np.random.PCG64(11))
_FACTORS = _random.integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64)
_SKETCH = "id long, n_shingles long, low long, high long, signature binary, bands array<long>"
_NO_ID = -(2**63)


def shingle_sets(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, laid end to end, and where each text's begin.

    A text with fewer words than a shingle has its whole word sequence as its only one.
    """
    block = Texts(texts, fold_case=True)
    counts = np.diff(block.first_words)
    own = np.where(counts > 0, np.maximum(counts - length + 1, 1), 0)
    text = np.repeat(np.arange(len(texts)), own)
    starts = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own) + block.first_words[text]
    hashes = RangeHasher(block.words)(starts, np.minimum(starts + length, block.first_words[text + 1]))
    order = np.lexsort([hashes, text])
    hashes, text = hashes[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def sketch(docs: DataFrame, length: int) -> DataFrame:
    """Set size, 128-bit set digest, one byte per minimum, and band keys of every document (id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            hashes, first = shingle_sets(texts, length)
            sizes = np.diff(first)
            full = np.flatnonzero(sizes)
            digest = np.zeros((2, len(texts)), np.uint64)
            minima = np.zeros((BANDS * ROWS, len(texts)), np.uint64)
            if len(full):
                at = first[full]
                for row in (0, 1):
                    digest[row, full] = np.add.reduceat(mix(hashes + np.uint64(row + 1)), at)
                for row, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
                    minima[row, full] = np.minimum.reduceat(hashes * factor + shift, at)
            keys = np.empty((len(texts), BANDS), np.uint64)
            for band in range(BANDS):
                total = np.full(len(texts), band + 1, np.uint64)
                for row in minima[band * ROWS:(band + 1) * ROWS]:
                    total = mix(total ^ row)
                keys[:, band] = total
            signature = np.ascontiguousarray((mix(minima) >> np.uint64(56)).astype(np.uint8).T)
            bands = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * BANDS, pa.int32()), pa.array(keys.ravel().view(np.int64)))
            columns = [batch.column("id"), pa.array(sizes.astype(np.int64)), *(pa.array(d.view(np.int64)) for d in digest), pa.array([row.tobytes() for row in signature], pa.binary()), bands]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _SKETCH.split(", ")])

    return docs.mapInArrow(run, _SKETCH)


def tree_links(signatures: np.ndarray, least: float) -> set[tuple[int, int]]:
    """Links of a maximum spanning tree and of the most typical member, where the estimate reaches ``least``."""
    size = len(signatures)
    typical = np.array([np.bincount(column, minlength=256).argmax() for column in signatures.T], np.uint8) if size > 2 else signatures[0]
    centre = int((signatures == typical).mean(1).argmax())
    to_centre = (signatures == signatures[centre]).mean(1)
    links = {(min(centre, m), max(centre, m)) for m in np.flatnonzero(to_centre >= least).tolist() if m != centre}
    best, parent, open_ = to_centre.copy(), np.full(size, centre), np.ones(size, bool)
    open_[centre] = False
    for _ in range(size - 1):
        member = int(np.where(open_, best, -1.0).argmax())
        open_[member] = False
        if best[member] >= least:
            links.add((min(member, int(parent[member])), max(member, int(parent[member]))))
        near = (signatures == signatures[member]).mean(1)
        closer = open_ & (near > best)
        best[closer], parent[closer] = near[closer], member
    return links


def candidate_links(classes: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of class ids that some bucket proposes, and (a, a) for each member of a bucket dealt into blocks."""
    keys = classes.select("id", F.explode("bands").alias("band"))
    busy = keys.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    salt = F.pmod(F.xxhash64("id", "band"), F.ceil(F.col("members") / BLOCK))
    shared = keys.join(busy, "band").select("id", "band", salt.alias("salt"), (F.col("members") > BLOCK).alias("dealt")).join(classes.select("id", "signature"), "id")
    parts = max(1, classes.sparkSession.sparkContext.defaultParallelism * 16)

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("band", "ascending"), ("salt", "ascending"), ("id", "ascending")])
        band, salt, ids = (table[c].to_numpy() for c in ("band", "salt", "id"))
        signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(len(ids), -1)
        edge = np.flatnonzero(np.concatenate([[True], (band[1:] != band[:-1]) | (salt[1:] != salt[:-1])]))
        links = {(own, own) for own in ids[table["dealt"].to_numpy()].tolist()}
        for low, high in zip(edge.tolist(), [*edge[1:].tolist(), len(ids)]):
            if high - low == 2:
                if (signatures[low] == signatures[low + 1]).mean() >= least:
                    links.add((int(ids[low]), int(ids[low + 1])))
            elif high - low > 2:
                links.update((int(ids[low + a]), int(ids[low + b])) for a, b in tree_links(signatures[low:high], least))
        return pa.table([pa.array([link[at] for link in links], pa.int64()) for at in (0, 1)], ["a", "b"])

    group = F.pmod(F.xxhash64("band", "salt"), F.lit(parts))
    return shared.groupBy(group.alias("part")).applyInArrow(lambda table: run(table), "a long, b long").distinct()


def confirm(links: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """Keep links whose full shingle sets share at least ``percent`` of their union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, left in slices(batches, "left"):
            a, first_a = shingle_sets(left, length)
            b, first_b = shingle_sets([t.encode() for t in batch.column("right").to_pylist()], length)
            good = []
            for row in range(len(left)):
                one, two = a[first_a[row]:first_a[row + 1]], b[first_b[row]:first_b[row + 1]]
                both = len(np.intersect1d(one, two, assume_unique=True))
                good.append(100 * both >= percent * (len(one) + len(two) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(good, pa.bool_()))

    named = lambda end, text: texts.select(F.col("id").alias(end), F.col("text").alias(text))
    return links.join(named("a", "left"), "a").join(named("b", "right"), "b").select("a", "b", "left", "right").mapInArrow(run, "a long, b long")


def links_across(hashes: np.ndarray, first: np.ndarray, roots: np.ndarray, comparable: Callable[[int], np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between members of different ``roots`` that join all whose sets share ``percent`` of their union.

    ``comparable`` tells for a member which of those after it may link with it.
    """
    values, codes = np.unique(hashes, return_inverse=True)
    sizes, roots, own, links = np.diff(first), roots.copy(), np.zeros(len(values), bool), []
    for member in np.flatnonzero(sizes):
        others = member + 1 + np.flatnonzero((roots[member + 1:] != roots[member]) & (sizes[member + 1:] > 0) & comparable(member))
        if not len(others):
            continue
        mine = codes[first[member]:first[member + 1]]
        own[mine] = True
        ends = np.cumsum(sizes[others])
        at = np.arange(ends[-1]) + np.repeat(first[others] - ends + sizes[others], sizes[others])
        both = np.add.reduceat(own[codes[at]], ends - sizes[others], dtype=np.int64)
        own[mine] = False
        alike = others[100 * both >= percent * (sizes[member] + sizes[others] - both)]
        links += [(int(member), int(other)) for other in alike]
        roots[np.isin(roots, roots[alike])] = roots[member]
    return links


def meetings(keys: DataFrame) -> DataFrame:
    """Deal the members of each band's bucket into blocks of bounded size and have every two blocks meet in a cell.

    Adds ``cell`` and ``side``: 1 and 2 for the two blocks of a cell, 0 in a cell of one block.  A component that
    fills blocks has them to itself, and these don't meet each other.
    """
    weight = F.greatest(F.count("*") / F.lit(BLOCK), F.sum("n_shingles") / F.lit(HELD // 2))
    groups = keys.groupBy("band", "root").agg(weight.alias("weight"))
    shared = groups.where("weight < 1").groupBy("band").agg(F.ceil(F.sum("weight")).alias("shared"))
    alone = F.col("weight") >= 1
    number = F.when(alone, F.pmod(F.xxhash64("id"), F.ceil("weight"))).otherwise(F.pmod(F.xxhash64("root", "band"), F.col("shared")))
    block = F.struct(alone.alias("alone"), F.when(alone, F.col("root")).otherwise(0).alias("owner"), number.alias("number"))
    dealt = materialize(keys.join(groups, ["band", "root"]).join(shared, "band", "left").select(*keys.columns, block.alias("block")))
    blocks = dealt.select("band", "block").distinct()
    pairs = blocks.withColumnRenamed("block", "one").join(blocks.withColumnRenamed("block", "two"), "band")
    pairs = pairs.where("one <= two and not (one.alone and two.alone and one.owner = two.owner)").withColumn("cell", F.xxhash64("band", "one", "two"))
    ends = pairs.where("one = two").select("band", "cell", F.col("one").alias("block"), F.lit(0).alias("side"))
    for side, end in ((1, "one"), (2, "two")):
        ends = ends.union(pairs.where("one < two").select("band", "cell", F.col(end).alias("block"), F.lit(side).alias("side")))
    return dealt.join(ends, ["band", "block"]).drop("block")


def missed_links(classes: DataFrame, links: DataFrame, roots: DataFrame, texts: DataFrame, least: float, length: int, percent: int) -> DataFrame | None:
    """Confirmed links between components that the proposed ``links`` left apart, or None where nothing is open.

    The pairs of a bucket are connected by its proposed links, so only components with a refused link can miss one,
    and those with a member in a bucket that was dealt into blocks.
    """
    rooted = lambda frame, end: frame.join(roots.select(F.col("id").alias(end), F.col("root").alias(f"root_{end}")), end, "left").withColumn(f"root_{end}", F.coalesce(f"root_{end}", end))
    apart = rooted(rooted(links, "a"), "b").where("root_a <> root_b or a = b")
    apart = apart.select(F.col("root_a").alias("root")).union(apart.select("root_b")).distinct()
    members = classes.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id")).join(apart, "root", "left_semi")
    keys = materialize(members.select("id", "root", "n_shingles", F.posexplode("bands").alias("at", "band")))
    buckets = keys.groupBy("band").agg(F.count("*").alias("members"), F.min("id").alias("a"), F.max("id").alias("b"), F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    # A pair alone in its bucket is settled if it was proposed.
    tried = links.select("a", "b", F.lit(True).alias("tried"))
    buckets = buckets.join(tried, ["a", "b"], "left").where("members > 2 or tried is null").select("band")
    cells = materialize(meetings(keys.join(buckets, "band")))
    held = cells.agg(F.sum("n_shingles")).first()[0]
    if not held:
        return None
    parts = max(classes.sparkSession.sparkContext.defaultParallelism, -(-held // HELD))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cell", "ascending"), ("id", "ascending")])
        at, cell, ids, roots, side = (table[c].to_numpy() for c in ("at", "cell", "id", "root", "side"))
        signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(len(ids), -1)
        bands = table["bands"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        edge = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
        found: list[tuple[int, int]] = []
        for low, high in zip(edge.tolist(), [*edge[1:].tolist(), len(ids)]):
            sets = [shingle_sets(own, length) for _, own in slices(table.slice(low, high - low).select(["text"]).to_batches())]
            first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(f) for _, f in sets]))])
            signature, keys, sides, earlier = signatures[low:high], bands[low:high], side[low:high], int(at[low])

            def comparable(member: int) -> np.ndarray:
                """Alike by estimate, from both blocks if there are two, and not together in an earlier band's bucket."""
                near = (signature[member + 1:] == signature[member]).mean(1) >= least
                near &= (sides[member + 1:] != sides[member]) | (sides[member] == 0)
                return near & ~(keys[member + 1:, :earlier] == keys[member, :earlier]).any(1)

            found += [(int(ids[low + a]), int(ids[low + b])) for a, b in links_across(np.concatenate([h for h, _ in sets]), first, roots[low:high], comparable, percent)]
        return pa.table([pa.array([link[end] for link in found], pa.int64()) for end in (0, 1)], ["a", "b"])

    full = cells.join(classes.select("id", "signature", "bands"), "id").join(texts, "id")
    return full.groupBy(F.pmod(F.xxhash64("cell"), F.lit(parts)).alias("part")).applyInArrow(lambda table: run(table), "a long, b long").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable (``root``) of every id in ``links`` (a, b), by large-star and small-star steps."""
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("root"))
        state = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        small = small.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct()
        links = materialize(small)


def group(docs: DataFrame, percent: int = 85, length: int = 5) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest doc_id reachable) and kept of every document.

    Texts without words link with nothing.  Rows that share a doc_id are one document with several texts; a null
    doc_id counts as the smallest.
    """
    own = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    sketches = materialize(sketch(own, length))
    classes = sketches.where("n_shingles > 0").groupBy("low", "high").agg(F.min_by(F.struct("id", "n_shingles", "signature", "bands"), "id").alias("first")).select("low", "high", "first.*")
    classes = materialize(classes)
    least = percent / 100 - 0.15
    links = materialize(candidate_links(classes, least))
    proposed = links.where("a <> b")
    ends = proposed.select(F.col("a").alias("id")).union(proposed.select("b")).distinct()
    roots = components(confirm(proposed, own.join(ends, "id", "left_semi"), length, percent))
    missed = missed_links(classes, links, roots, own, least, length, percent)
    if missed is not None:
        roots = components(roots.select(F.col("id").alias("a"), F.col("root").alias("b")).union(missed))
    reached = classes.join(roots, "id", "left").select("low", "high", F.coalesce("root", "id").alias("root"))
    component = F.coalesce("root", "id")
    done = sketches.join(reached, ["low", "high"], "left").select("id", "n_shingles", F.when(F.col("n_shingles") > 0, component).otherwise(F.col("id")).alias("component_id"))
    real = lambda c: F.when(F.col(c) != _NO_ID, F.col(c))
    return done.select(real("id").alias("doc_id"), "n_shingles", real("component_id").alias("component_id"), (F.col("id") == F.col("component_id")).alias("kept"))
