"""Allow and block lists for web addresses, looked up in a trie of host labels and path segments.

Hosts are walked from their last label, so that an entry for a domain holds for all of its subdomains; below each
host the trie goes on with path segments.  The trie is broadcast.  The entry that fits most closely decides.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# A list of entries is sent to every executor; larger ones are refused.
MAX_LIST_BYTES = 256 << 20


class Paths:
    """Path beginnings below one host: whole segments lead on, an entry's last segment may go on in the path."""

    def __init__(self) -> None:
        self.next: dict[str, Paths] = {}
        self.endings: dict[str, tuple[str, str]] = {}
        self.lengths: list[int] = []

    def add(self, path: str, entry: tuple[str, str]) -> None:
        *whole, ending = path.split("/")
        node = self
        for segment in whole:
            node = node.next.setdefault(segment, Paths())
        node.endings[ending] = entry
        node.lengths = sorted({len(e) for e in node.endings}, reverse=True)

    def find(self, segments: list[str]) -> tuple[str, str] | None:
        """The longest entry with which the path begins."""
        node, best = self, None
        for segment in segments:
            best = next((node.endings[segment[:n]] for n in node.lengths if len(segment) >= n and segment[:n] in node.endings), best)
            node = node.next.get(segment)
            if node is None:
                break
        return best


class Trie:
    """Entries ``(verdict, "host/path")``; of two entries for the same place the later one holds."""

    def __init__(self, entries: Sequence[tuple[str, str]] = ()) -> None:
        self.next: dict[str, Trie] = {}
        self.paths: Paths | None = None
        for verdict, rule in entries:
            if verdict not in ("allow", "block"):
                raise ValueError(f"unknown verdict {verdict!r} for {rule!r}")
            host, slash, path = rule.partition("/")
            node = self
            for label in reversed(host.lower().split(".") if host else []):
                node = node.next.setdefault(label, Trie())
            node.paths = node.paths or Paths()
            node.paths.add(slash + path, (rule, verdict))

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        """Rule and verdict of the closest entry: the longest host counts first, then the longest path."""
        node, segments = self, path.split("/")
        best = node.paths and node.paths.find(segments)
        for label in reversed(host.split(".")):
            node = node.next.get(label)
            if node is None:
                break
            best = node.paths and node.paths.find(segments) or best
        return best


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both are empty without ``://`` or for null."""
    part = lambda at: F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", at), F.lit(""))
    return F.translate(part(1), ascii_uppercase, ascii_lowercase), part(2)


def judge(pages: DataFrame, entries: Sequence[tuple[str, str]], keep: list[str], default: str = "allow") -> DataFrame:
    """Verdict of every page's ``url``.

    Returns ``row`` (a struct of the columns in ``keep``), ``host``, ``path``, ``rule`` (the entry that decided, or
    null) and ``verdict``, which is ``default`` where no entry fits, also for a null or broken address.
    """
    if sum(len(rule) for _, rule in entries) > MAX_LIST_BYTES:
        raise ValueError(f"the list holds more than {MAX_LIST_BYTES} characters; apply it in parts")
    trie = pages.sparkSession.sparkContext.broadcast(Trie(entries))
    host, path = host_and_path(F.col("url"))
    split = pages.select(F.struct(*keep).alias("row"), host.alias("host"), path.alias("path"))
    schema = StructType([*split.schema.fields, *StructType.fromDDL("rule string, verdict string")])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("host").to_pylist(), batch.column("path").to_pylist())
            found = [trie.value.find(*pair) or (None, default) for pair in pairs]
            columns = [pa.array([f[at] for f in found], pa.string()) for at in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], schema.names)

    return split.mapInArrow(look_up, schema)
