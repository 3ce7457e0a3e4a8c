"""A document index kept as Parquet, with the behaviour of a search index the jobs load into.

The index has a mapping (key -> type) and holds documents that were appended without ids, or upserted under ids,
in which case each bucket of ids holds one document per id.  Replacing the index takes all documents out and sets
the mapping in one commit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators.documents import validate_mapping
from telemetra.sinks.snapshots import Snapshots


class DocumentIndex:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.table = Snapshots(spark, root)

    # -- metadata -------------------------------------------------------------------------
    def exists(self) -> bool:
        return "mapping" in self.table.state["about"]

    def mapping(self) -> dict:
        return self.table.state["about"]["mapping"]

    def _generation(self) -> str:
        return f"gen-{self.table.state['about']['generation']}"

    def create_if_absent(self, mapping: dict) -> bool:
        """Create the index with ``mapping`` unless it exists; an existing index is kept."""
        mapping = validate_mapping(mapping)
        if self.exists():
            return False
        return self.table.commit(about={"mapping": mapping, "generation": 0})

    def replace(self, mapping: dict, token: str | None = None) -> bool:
        """Drop all documents and recreate the index; the mapping is validated first.

        ``token`` names the load that the index is replaced for: if it was replaced for that load already, the
        index is kept and False returned.
        """
        mapping, about = validate_mapping(mapping), self.table.state["about"]
        if token is not None and about.get("token") == token:
            return False
        generation = about["generation"] + 1 if self.exists() else 0
        return self.table.commit(clear=True, about={"mapping": mapping, "generation": generation, "token": token})

    # -- data -----------------------------------------------------------------------------
    def append(self, docs: DataFrame, batch_id: int, writer: str = "") -> None:
        """Index documents without ids; a batch of the same ``writer`` that is indexed already changes nothing."""
        writer = f"{self._generation()}/{writer}"
        if not self.table.holds(writer, batch_id):
            self.table.commit(self.table.write(docs), batch=(writer, batch_id))

    def upsert(self, docs: DataFrame, id_column: str = "doc_id", bucket: Column | None = None) -> None:
        """Index documents under explicit ids: a document with a known id overwrites it.

        ``bucket`` is a column expression over the documents; by default a hash of the id.  An upsert rewrites only
        the buckets its documents fall in, so with position-derived ids a new micro-batch touches only the newest.
        """
        bucket = F.pmod(F.xxhash64(F.col(id_column)), F.lit(256)) if bucket is None else bucket
        new = docs.withColumn("bucket", bucket.cast("string")).withColumn("_rank", F.lit(1))
        touched = {r[0] for r in new.select("bucket").distinct().collect()}
        known = [folder for folder, part in self.table.live().items() if part in touched]
        merged = new
        if known:
            current = self.table.read(folders=known)
            merged = current.withColumn("bucket", bucket.cast("string")).withColumn("_rank", F.lit(0)).unionByName(new, allowMissingColumns=True)
        others = [c for c in new.columns if c not in (id_column, "_rank")]
        latest = (merged.groupBy(id_column)
                  .agg(F.max_by(F.struct(*others), F.col("_rank")).alias("_d"))
                  .select(id_column, "_d.*"))
        self.table.commit(self.table.write(latest, by="bucket"), remove=known)

    def read(self) -> DataFrame | None:
        """The indexed documents, or None before the first write."""
        return self.table.read() if self.table.state["schemas"] else None
