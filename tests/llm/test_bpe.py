"""The tokenizer as a stream: texts and ids may be cut anywhere."""

import os
import random

import pytest

from telemetra.llm import bpe

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer files")


@pytest.fixture(scope="module")
def encoder():
    with open(TOKENIZER, encoding="utf-8") as file:
        return bpe.Transducer(file.read())


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(TOKENIZER)


def cut(value, pick):
    """Random consecutive pieces, some of them empty."""
    at, pieces = 0, []
    while at < len(value):
        size = pick.randint(0, 9)
        pieces.append(value[at : at + size])
        at += size
    return pieces


def test_pieces_of_a_text_give_the_ids_of_the_whole(encoder, library):
    pick = random.Random(5)
    letters = "abcΣσς  éñß\t\n\x1c\xa0'sdtrevmlAB09٣½<|>🙂漢ﬁ~_,!?"
    texts = ["", " ", "<|endoftext|> hi<|startoftext|>there", "été x́"]
    texts += ["".join(pick.choice(letters) for _ in range(pick.randint(0, 80))) for _ in range(500)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert b"".join(encoder.stream(cut(text, pick))) == b"".join(i.to_bytes(4, "little") for i in ids)


def test_repeated_letters_merge_from_the_left(encoder, library):
    for unit in ("a", "!", "ha", "=", "-", "ss", "ana", "xo", ".", "é", "漢"):
        for count in range(1, 70):
            assert encoder.encode(unit * count).tolist() == library.encode(unit * count, add_special_tokens=False).ids


def test_texts_longer_than_a_piece(encoder, library, monkeypatch):
    monkeypatch.setattr(bpe, "PIECE", 50)
    pick = random.Random(6)
    text = " ".join("".join(pick.choices("etaoinshr", k=pick.randint(1, 200))) for _ in range(60))
    ids = library.encode(text, add_special_tokens=False).ids
    assert encoder.encode(text).tolist() == ids
    assert encoder.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_a_long_word_gives_out_tokens_before_it_ends(encoder):
    read = []

    def letters():
        for at in range(20_000):
            read.append(at)
            yield "abcde"[at * at % 5]

    tokens = encoder.tokens(letters())
    next(tokens)
    assert len(read) < 20 * encoder.lookahead
    assert sum(map(len, tokens)) > 19_000


def test_remembered_words_stay_bounded(encoder, monkeypatch):
    monkeypatch.setattr(bpe, "MAX_CACHED", 100)
    words = [f"w{chr(97 + at % 26)}{chr(97 + at // 26)}" for at in range(600)]
    first = encoder.encode(" ".join(words)).tolist()
    assert encoder.encode(" ".join(words)).tolist() == first
    encoder.encode("short " + "x" * 5000)
    assert set(encoder.cache) == {"short"}


def test_ids_may_arrive_one_by_one(encoder, library):
    text = "Crème brûlée, 漢字 🙂🙂 und ½ Straße!"
    ids = encoder.encode(text).tolist()
    named, readable = encoder.decoder(), encoder.reader()
    assert "".join([*(named.feed([i]) for i in ids), named.finish()]) == library.decode(ids, skip_special_tokens=False)
    parts = [readable.feed([i]) for i in ids]
    assert "".join(parts) == "crème brûlée , 漢字 🙂🙂 und ½ straße ! "
    assert readable.finish() == ""


def test_a_broken_character_is_marked_and_forgotten():
    decoder = bpe.Decoder([b"a", b"\xf0\x9f", b"\x99\x82", b"\xff"])
    assert [decoder.feed([at]) for at in (0, 1, 2, 3, 1)] == ["a", "", "🙂", "�", ""]
    assert decoder.finish() == "�"
    assert decoder.feed([0]) == "a" and decoder.finish() == ""
