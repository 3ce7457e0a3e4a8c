"""Byte-pair encoding as a streaming transducer, for tokenizer files with word-end symbols.

Encoding runs from left to right.  The encoding of a prefix ends in exactly one token: the one that byte-pair
merging keeps apart from the last token before it.  No token is longer than the longest in the merge list, so
that length is all the lookahead there is to keep: once every prefix end within it goes back to the same token
boundary, the tokens before that boundary are final and leave the buffer.

Texts pass through in pieces, and so do ids on their way back: the decoder is a state machine over bytes that
holds no more than the begun character between two calls.
"""

from __future__ import annotations

import codecs
import json
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.blocks import slices

MAX_CACHED = 500_000
# Longer stretches without white space are encoded anew each time.
LONGEST_CACHED = 64
# Characters of text, or ids, that are handled at a time.
PIECE = 1 << 16
# Space in the tokenizer's sense; Python's own splitting adds four control characters.
_SPACE = re.compile(r"[^\S\x1c-\x1f]+")
_CONTROL = re.compile(r"[\x1c-\x1f]")
_TO_LAST_SPACE = re.compile(r".*[^\S\x1c-\x1f]", re.DOTALL)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself, or the next free one from U+0100 on."""
    kept = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in kept else next(others)) for b in range(256)]


class Decoder:
    """Turns ids into text as they arrive.

    ``pieces`` holds the bytes of every id, and ``joint`` the bytes between two of them.  A character whose bytes
    are spread over several ids comes out with its last byte; bytes that are no UTF-8 become U+FFFD.
    """

    def __init__(self, pieces: list[bytes], joint: bytes = b""):
        self.pieces, self.joint = pieces, joint
        self.state = codecs.getincrementaldecoder("utf-8")("replace")
        self.begun = False

    def feed(self, ids: Iterable[int]) -> str:
        """The text that these ids complete."""
        data = self.joint.join(map(self.pieces.__getitem__, ids))
        if data and self.begun:
            data = self.joint + data
        self.begun = self.begun or bool(data)
        return self.state.decode(data)

    def finish(self) -> str:
        """What a broken last character leaves; the decoder can then start a new text."""
        self.begun = False
        rest = self.state.decode(b"", final=True)
        self.state.reset()
        return rest


class Transducer:
    """Encodes text to ids and back, given the content of a tokenizer file."""

    def __init__(self, content: str):
        settings = json.loads(content)
        model = settings["model"]
        suffix = model.get("end_of_word_suffix") or ""
        self.end = "\n" if suffix else ""  # one character that stands for no byte
        own = lambda token: token[: -len(suffix)] + self.end if suffix and token.endswith(suffix) else token
        self.ids = {own(token): at for token, at in model["vocab"].items()}
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.rank = {(own(left), own(right)): at for at, (left, right) in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        names = [""] * (max([*self.ids.values(), *self.special.values()]) + 1)
        for name, at in [*model["vocab"].items(), *self.special.items()]:
            names[at] = name
        self.names = [name.encode() for name in names]
        self.words = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.bytes = byte_symbols()
        self.lookahead = max(map(self._length, self.ids))
        self.grown: dict[str, tuple[list, list] | None] = {}
        self.apart: dict[tuple[str, str], bool] = {}
        self.cache: dict[str, bytes] = {}
        self.plain: list[bytes] | None = None

    def symbols(self, token: str) -> list[str]:
        """A token as single characters, the last one joined with the word end."""
        if self.end and token.endswith(self.end):
            token = token[: -len(self.end)]
            return [*token[:-1], token[-1:] + self.end]
        return list(token)

    def _growth(self, token: str) -> tuple[list, list] | None:
        """The parts at a token's left and right end while merging builds it, each with the rank of the merge that
        takes it up; None for a token that merging doesn't build."""
        if token in self.grown:
            return self.grown[token]
        never, parts, left, right = len(self.rank), self.symbols(token), [], []
        while len(parts) > 1:
            ranks = [self.rank.get(pair, never) for pair in zip(parts, parts[1:])]
            best = min(ranks)
            if best == never:
                self.grown[token] = None
                return None
            at = ranks.index(best)
            if at == 0:
                left.append((parts[0], best))
            if at == len(ranks) - 1:
                right.append((parts[-1], best))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        self.grown[token] = [*left, (token, never)], [*right, (token, never)]
        return self.grown[token]

    def _stay_apart(self, last: str, token: str) -> bool:
        grown = self._growth(token)
        if grown is None or not last:
            return grown is not None
        # Follow the two parts that touch, in the order of the merges, until one merge would join them.
        ends, starts = iter(self._growth(last)[1]), iter(grown[0])
        (end, end_rank), (start, start_rank) = next(ends), next(starts)
        while True:
            joined = self.rank.get((end, start), len(self.rank))
            if joined < end_rank and joined <= start_rank:
                return False
            if end_rank == start_rank == len(self.rank):
                return True
            if end_rank <= start_rank:
                end, end_rank = next(ends)
            else:
                start, start_rank = next(starts)

    def follows(self, last: str, token: str) -> bool:
        """Whether merging keeps these two tokens as they are; ``last`` is empty at the start of a word."""
        known = self.apart.get((last, token))
        if known is None:
            if len(self.apart) >= 2 * MAX_CACHED:
                self.apart.clear()
            known = self.apart[last, token] = self._stay_apart(last, token)
        return known

    def tokens(self, symbols: Iterable[str]) -> Iterator[str]:
        """Tokens of one word, each given out as soon as no later symbol can change it."""
        ids, apart = self.ids, self.apart.get
        # ``last[n]`` is the last token of the encoding of the first n symbols in the buffer.
        buffer, last = "", [""]
        for symbol in symbols:
            buffer += symbol
            size = len(last)
            for start in range(size - 1, max(-1, size - 1 - self.lookahead), -1):
                tail = buffer[start:]
                if tail in ids:
                    known = apart((last[start], tail))
                    if known or known is None and self.follows(last[start], tail):
                        last.append(tail)
                        break
            else:
                raise ValueError(f"no token ends in {symbol!r}")
            if size >= 8 * self.lookahead:
                stable = self._stable(last)
                yield from self._path(last, stable)
                # Ends before the boundary are gone; only its own last token matters from now on.
                buffer, last = buffer[stable:], last[stable:]
        yield from self._path(last, len(last) - 1)

    def _length(self, token: str) -> int:
        return len(token) - len(self.end) if self.end and token.endswith(self.end) else len(token)

    def _stable(self, last: list[str]) -> int:
        """The last boundary that the encodings of all recent prefixes share."""
        ends = set(range(max(1, len(last) - self.lookahead), len(last)))
        while len(ends) > 1:
            latest = max(ends)
            ends.remove(latest)
            ends.add(max(0, latest - self._length(last[latest])))
        return ends.pop()

    def _path(self, last: list[str], end: int) -> list[str]:
        path = []
        while end > 0:
            path.append(last[end])
            end -= self._length(last[end])
        return path[::-1]

    def word_ids(self, word: str) -> list[int]:
        """Ids of one word, written in byte symbols."""
        return [self.ids[t] for t in self.tokens(chain(word[:-1], [word[-1] + self.end]))]

    def _encode_chunk(self, chunk: str) -> bytes:
        """Ids of a text without white space."""
        plain = chunk.lower() if chunk.isascii() else unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        found: list[bytes] = []
        for word in self.words.findall(plain):
            if word != chunk and (known := self.cache.get(word)):
                found.append(known)
                continue
            written = word if word.isascii() and word.isprintable() else "".join([self.bytes[b] for b in word.encode()])
            found.append(array("I", self.word_ids(written)).tobytes())
            if len(word) <= LONGEST_CACHED:
                self.cache[word] = found[-1]
        return b"".join(found)

    def needs_care(self, text: str) -> bool:
        """Whether a text holds special tokens or control characters that Python takes for white space."""
        return bool("<" in text and self.specials and self.specials.search(text) or _CONTROL.search(text))

    def _encode_piece(self, text: str) -> bytes:
        """Ids of a text that begins and ends between two stretches without white space."""
        if "<" in text and self.specials and self.specials.search(text):
            parts = self.specials.split(text)
            return b"".join(array("I", [self.special[p]]).tobytes() if at % 2 else self._encode_piece(p) for at, p in enumerate(parts))
        chunks = [c for c in _SPACE.split(text) if c] if _CONTROL.search(text) else text.split()
        if len(self.cache) > MAX_CACHED:
            self.cache = {}
        cache = self.cache
        new = set(chunks).difference(cache)
        for chunk in new:
            cache[chunk] = self._encode_chunk(chunk)
        found = b"".join(map(cache.__getitem__, chunks))
        for chunk in new:
            if len(chunk) > LONGEST_CACHED:
                del cache[chunk]
        return found

    def stream(self, pieces: Iterable[str]) -> Iterator[bytes]:
        """Ids of a text that arrives in pieces, cut anywhere, as unsigned 32-bit numbers.

        Between two pieces only the stretch since the last white space is held.
        """
        held: list[str] = []
        for piece in pieces:
            whole = _TO_LAST_SPACE.match(piece)
            if whole:
                yield self._encode_piece("".join([*held, whole[0]]))
                held = []
            held.append(piece[whole.end() if whole else 0 :])
        yield self._encode_piece("".join(held))

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text, special tokens written out in it included."""
        if len(text) <= PIECE:
            return np.frombuffer(self._encode_piece(text), "<u4")
        return np.frombuffer(b"".join(self.stream(text[at : at + PIECE] for at in range(0, len(text), PIECE))), "<u4")

    def decoder(self) -> Decoder:
        """A decoder that gives the token strings joined by a space, as for a tokenizer file without a decoder."""
        return Decoder(self.names, b" ")

    def reader(self) -> Decoder:
        """A decoder that gives readable text: bytes for their symbols, and a space after each word."""
        if self.plain is None:
            value = {symbol: at for at, symbol in enumerate(self.bytes)} | ({self.end: 32} if self.end else {})
            self.plain = list(self.names)
            for token, at in self.ids.items():
                self.plain[at] = bytes(map(value.__getitem__, token))
        return Decoder(self.plain)

    def decode(self, ids: np.ndarray | list[int]) -> str:
        """The text of :meth:`decoder` for all ids."""
        decoder = self.decoder()
        return "".join([*(decoder.feed(ids[at : at + PIECE]) for at in range(0, len(ids), PIECE)), decoder.finish()])


@lru_cache(2)
def transducer(content: str) -> Transducer:
    """One transducer per process and tokenizer, with its caches."""
    return Transducer(content)


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode every text and decode it again: doc_id, ids, decoded.

    ``tokenizer`` is the path of a tokenizer file, read where this is called.  A null text is empty.
    """
    with open(tokenizer, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = transducer(content.value)
        for batch, texts in slices(batches):
            encoded = [own.encode(text.decode()) for text in texts]
            ends = np.cumsum([0, *map(len, encoded)])
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(encoded).astype(np.int32)))
            decoded = pa.array([own.decode(ids.tolist()) for ids in encoded], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, decoded], ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")
