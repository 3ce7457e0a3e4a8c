"""Pack documents into fixed windows of tokens, related documents next to each other.

Documents are dealt to index shards of bounded size, related ones to the same.  In each shard a BM25 inverted index over words returns the
unused documents nearest to the window's first document, best first, and these fill the window.  A document that
crosses the window's end goes on in the next one, whose seed it becomes; only a shard's last window is padded.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from telemetra.llm.blocks import SLICE_BYTES, Texts
from telemetra.llm.bpe import Transducer
from telemetra.llm.related import deal

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
K1, B = 1.2, 0.75
# Words whose ids are remembered, about 200 bytes each.
MAX_CACHED = 350_000
# A pattern whose words are runs of one kind of character, single numerals and a few contractions.
RUNS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SPACE, NUMERAL, LETTER, OTHER = 1, 2, 3, 4
KINDS = [(SPACE, regex.compile(r"\s")), (NUMERAL, regex.compile(r"\p{N}")), (LETTER, regex.compile(r"\p{L}")), (OTHER, regex.compile(r"(?s)."))]
NO_IDS = dict.fromkeys(KINDS[0][1].findall("".join(map(chr, range(0x3001)))), b"")


class LibraryEncoder(Transducer):
    """Splits texts like the transducer, and has the tokenizers library merge the words that are new."""

    def __init__(self, content: str):
        super().__init__(content)
        self.model = Tokenizer.from_str(content).model
        self.bare = Tokenizer(self.model)
        self.parts = regex.compile(self.words.pattern + r"|\n")
        self.written = np.array([ord(symbol) for symbol in self.bytes], "<u2")
        self.written[10] = 10
        self.kinds = np.zeros(0x110000, np.uint8)
        suffix = (json.loads(content)["model"].get("end_of_word_suffix") or "").encode()
        self.ends_word = np.array([name.endswith(suffix) for name in self.names]) if suffix else None
        # The tables for merging take over 100 MB and aren't needed here.
        self.ids, self.rank = {}, {}

    def word_ids(self, word: str) -> list[int]:
        return [token.id for token in self.model.tokenize(word)]

    def cut(self, text: str) -> pa.Array:
        """The words of a normalised text that ends in a line feed, and its line feeds; other white space may be among them."""
        if self.words.pattern != RUNS:
            return pa.array(self.parts.findall(text), pa.large_string())
        signs = np.frombuffer(text.encode("utf-32-le"), "<u4")
        kinds = self.kinds[signs]
        if not kinds.all():
            for sign in np.unique(signs[kinds == 0]).tolist():
                self.kinds[sign] = next(kind for kind, pattern in KINDS if pattern.match(chr(sign)))
            kinds = self.kinds[signs]
        begins = np.ones(len(signs) + 1, bool)
        begins[1:-1] = (kinds[1:] != kinds[:-1]) | (kinds[1:] <= NUMERAL)
        # An apostrophe that begins a word takes the letters of a contraction with it.
        marks = np.flatnonzero((signs == ord("'")) & begins[:-1])
        for letters in ("s", "t", "re", "ve", "m", "ll", "d"):
            own = marks[marks + len(letters) < len(signs)]
            for at, letter in enumerate(letters, 1):
                own = own[signs[own + at] == ord(letter)]
            begins[own + 1] = False
            begins[own + 1 + len(letters)] = True
        edges = np.flatnonzero(begins)
        for limit in () if text.isascii() else (0x80, 0x800, 0x10000):  # longer in UTF-8 by one byte from here on
            edges += np.searchsorted(np.flatnonzero(signs >= limit), np.flatnonzero(begins))
        return pa.Array.from_buffers(pa.large_string(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(text.encode())])

    def merged(self, words: list[str]) -> list[bytes]:
        """Ids of normalised words; one call for all of them is much cheaper than one for each."""
        if not words:
            return []
        symbols = self.written[np.frombuffer("\n".join(words).encode(), np.uint8)].tobytes().decode("utf-16-le")
        if self.ends_word is None:
            done = self.bare.encode(symbols.split("\n"), is_pretokenized=True, add_special_tokens=False)
            ids, ends = np.array(done.ids, "<u4"), np.searchsorted(done.word_ids, np.arange(1, len(words) + 1))
        else:
            done, = self.bare.encode_batch_fast([symbols.split("\n")], is_pretokenized=True, add_special_tokens=False)
            ids = np.array(done.ids, "<u4")
            ends = np.flatnonzero(self.ends_word[ids]) + 1
        ends = (4 * ends).tolist()
        ids = ids.tobytes()
        return [ids[low:high] for low, high in zip([0, *ends], ends)]

    def learn(self, words: list[str]) -> pa.Array:
        """Ids of distinct normalised words, from memory where they are known."""
        self.cache.update(NO_IDS)
        new = [word for word in words if word not in self.cache]
        self.cache.update(zip(new, self.merged(new), strict=True))
        found = [*map(self.cache.__getitem__, words)]
        if len(self.cache) > MAX_CACHED:
            self.cache = dict(zip(words, found)) if len(words) < MAX_CACHED else {}
        return pa.array(found, pa.large_binary())

    def encode_lines(self, lines: str) -> pa.Array:
        """Ids of texts without white space, each of which a line feed follows."""
        plain = unicodedata.normalize("NFC", lines).replace("Σ", "σ").lower()
        parts = self.cut(plain).dictionary_encode()
        words = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        ends, ids = joined(self.learn(words), parts.indices)
        feeds = np.flatnonzero(parts.indices.to_numpy() == words.index("\n"))
        found = pa.Array.from_buffers(pa.large_binary(), len(feeds), [None, pa.py_buffer(np.append(0, ends[feeds])), ids])
        if self.specials and "<" in lines and self.specials.search(lines):
            own = [self._encode_piece(line) if self.specials.search(line) else None for line in lines.split("\n")[:-1]]
            found = pc.coalesce(pa.array(own, pa.large_binary()), found)
        return found

    def encode_texts(self, block: Texts) -> list[np.ndarray]:
        """Ids of each text, as :meth:`encode` gives them; a word that occurs often is encoded once."""
        numbers, first, _ = block.distinct
        encoded = [self.encode_lines(lines.decode()) for lines in block.distinct_slices(SLICE_BYTES)]
        ends, ids = joined(pa.concat_arrays([pa.array([], pa.large_binary()), *encoded]), pa.array(numbers))
        edges = np.append(0, ends)[first] // 4
        ids = np.frombuffer(ids, "<u4")
        return [ids[low:high] for low, high in zip(edges, edges[1:])]

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, as :meth:`encode` gives them."""
        return self.encode_texts(Texts([text.encode() for text in texts]))


def joined(values: pa.Array, numbers: pa.Array) -> tuple[np.ndarray, pa.Buffer]:
    """The binary values with these numbers laid end to end, and where each ends."""
    _, edges, data = values.take(numbers).buffers()
    return np.frombuffer(edges, np.int64)[1:len(numbers) + 1], data or pa.py_buffer(b"")


@lru_cache(1)
def encoder(content: str) -> LibraryEncoder:
    """One encoder per process, with its remembered words."""
    return LibraryEncoder(content)


def hashed_words(texts: list[bytes] | Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each text.

    Only distinct words are hashed.
    """
    block = texts if isinstance(texts, Texts) else Texts(texts)
    numbers, first, _ = block.distinct
    hashes = [Texts([lines], fold_case=True).words for lines in block.distinct_slices(SLICE_BYTES)]
    return np.concatenate([np.zeros(0, np.uint64), *hashes])[numbers], np.diff(first)


class Index:
    """BM25 postings of one shard; all words of a seed make its query."""

    def __init__(self, texts: list[bytes] | Texts):
        words, length = hashed_words(texts)
        size = len(length)
        # Word hash and document number in one sortable value, in place: this is the largest array of a shard.
        bits = np.uint64(max(1, size.bit_length()))
        words >>= bits
        words <<= bits
        words |= np.repeat(np.arange(size, dtype=np.uint64), length)
        words.sort()
        new = np.ones(len(words), bool)
        np.not_equal(words[1:], words[:-1], out=new[1:])
        at = np.flatnonzero(new)
        often = np.diff(np.append(at, len(words)))
        pairs = words[at]
        del words, new, at
        self.doc = (pairs & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        words = pairs
        words >>= bits
        new = np.ones(len(words), bool)
        new[1:] = words[1:] != words[:-1]
        self.first = np.append(np.flatnonzero(new), len(words))
        del words, pairs
        term = np.cumsum(new)
        term -= 1
        spread = np.diff(self.first)
        idf = np.log1p((size - spread + 0.5) / (spread + 0.5))
        norm = K1 * (1 - B + B * length / max(1.0, length.mean() if len(length) else 1.0))
        self.weight = idf[term] * often * (K1 + 1) / (often + norm[self.doc])
        # Words that more than an eighth of the documents hold are kept as rows of weights: adding rows is much
        # cheaper than gathering long lists of postings.
        often = np.flatnonzero(spread * 8 > size)
        self.row = np.full(len(spread), -1)
        self.row[often] = np.arange(len(often))
        self.rows = np.zeros((len(often), size), np.float32)
        common = self.row[term] >= 0
        self.rows[self.row[term[common]], self.doc[common]] = self.weight[common]
        # Words of each document that others share.
        shared = np.flatnonzero(spread[term] > 1)
        shared = shared[np.argsort(self.doc[shared], kind="stable")]
        self.terms = term[shared]
        self.doc_first = np.searchsorted(self.doc[shared], np.arange(size + 1))
        self.size = size

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share a word with the seed, best first, ties by position."""
        return np.array([*self.best_first(seed, unused)], np.int64)

    def best_first(self, seed: int, unused: np.ndarray) -> Iterator[int]:
        """The same one by one; few are needed as a rule, so only the best are sorted at first."""
        terms = self.terms[self.doc_first[seed]:self.doc_first[seed + 1]]
        rows = self.row[terms]
        wanted = np.zeros(len(self.rows), np.float32)
        wanted[rows[rows >= 0]] = 1
        score = (wanted @ self.rows).astype(float)
        terms = terms[rows < 0]
        counts = self.first[terms + 1] - self.first[terms]
        ends = np.cumsum(counts)
        postings = np.arange(counts.sum()) + np.repeat(self.first[terms] - ends + counts, counts)
        score += np.bincount(self.doc[postings], self.weight[postings], self.size)
        docs = np.flatnonzero((score > 0) & unused)
        score = score[docs]
        limit = np.partition(score, -32)[-32] if len(docs) > 32 else 0
        for part in (score >= limit, score < limit):
            yield from docs[part][np.argsort(-score[part], kind="stable")].tolist()


def order(index: Index, lengths: np.ndarray, window: int) -> list[int]:
    """The documents in packing order."""
    unused = np.ones(len(lengths), bool)
    result: list[int] = []
    seed, filled, following = -1, 0, 0
    while len(result) < len(lengths):
        if seed < 0:
            while not unused[following]:
                following += 1
            seed = following
            unused[seed] = False
            result.append(seed)
            filled += int(lengths[seed])
            if filled >= window:
                filled %= window
                if not filled:
                    seed = -1
                continue
        for doc in index.best_first(seed, unused):
            unused[doc] = False
            result.append(doc)
            filled += int(lengths[doc])
            if filled >= window:
                filled %= window
                seed = doc if filled else -1
                break
        else:
            seed = -1
    return result


def pack(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1, shard_bytes: int = 8 << 20) -> DataFrame:
    """Pieces of documents with their token ids and their place in sequences of ``window`` tokens.

    ``ids`` holds four bytes per token, the lowest first.

    ``tokenizer`` is the path of a tokenizer file, read where this is called.  Each document is followed by
    ``end_id``; an empty or null text is that id alone.  Shards hold about ``shard_bytes`` of text, at least one
    document.  ``doc_id`` may be null or repeated: each row is packed once.
    """
    with open(tokenizer, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")  # a task that runs again packs alike
        texts = Texts([t or b"" for t in table["text"].cast(pa.large_binary()).to_pylist()])
        table = table.drop_columns("text")
        ids = [np.append(own, np.uint32(end_id)).astype("<u4") for own in encoder(content.value).encode_texts(texts)]
        lengths = np.array([len(i) for i in ids])
        pa.default_memory_pool().release_unused()  # the index takes most of a shard's memory
        rank = order(Index(texts), lengths, window)
        begins = np.zeros(len(ids), np.int64)
        begins[rank] = np.cumsum(lengths[rank]) - lengths[rank]
        first_sequence = table["shard"][0].as_py() << 40
        rows: list[tuple] = []
        for doc_id, own, begin in zip(table["doc_id"].to_pylist(), ids, begins.tolist()):
            at = 0
            while at < len(own):
                sequence, offset = divmod(begin + at, window)
                length = min(window - offset, len(own) - at)
                rows.append((doc_id, at, length, own[at:at + length].tobytes(), len(own), first_sequence + sequence, offset))
                at += length
        names = [c.split()[0] for c in PIECES.split(", ")]
        return pa.table([pa.array(column, pa.binary() if name == "ids" else pa.int64()) for name, column in zip(names, zip(*rows))], names)

    return deal(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), shard_bytes).groupBy("shard").applyInArrow(run, PIECES)
