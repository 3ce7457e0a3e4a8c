"""Each corpus operator against a plain statement of its rule, on small made-up rows with nulls, ties and copies."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from telemetra.llm import bpe, credentials, near_duplicates, neighbours, packing, personal, quality, related, sharding, spans, substrings, suffixes
from telemetra.llm.blocks import Texts

SCHEMA = "doc_id long, text string, score int, row int"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pick = random.Random(5)
WORDS = ["".join(pick.choice("aeioustrn") for _ in range(pick.randint(1, 7))) for _ in range(300)]


def prose(count):
    return " ".join(pick.choice(WORDS) for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    passage, long = prose(120), prose(400)
    near = long.split()
    near[200] = "changed"
    rows = [prose(80) + " " + passage, passage + "\n" + prose(60), long, " ".join(near), long, "", None, "one two", "One two", "ab" * 600, prose(3) + " \t" + passage, "é" * 450]
    return [(i, t, 0, 1) for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_passages_of_earlier_documents_are_cut(docs, texts):
    first = {}
    for i, text, *_ in texts:
        own = words(text)
        for at in range(len(own) - 49):
            first.setdefault(tuple(own[at:at + 50]), i)
    for row in substrings.remove_repeats(docs, 50, docs.columns).collect():
        own, gone = words(texts[row.row.doc_id][1]), set()
        for at in range(len(own) - 49):
            if first[tuple(own[at:at + 50])] < row.row.doc_id:
                gone.update(range(at, at + 50))
        kept = " ".join(w for at, w in enumerate(own) if at not in gone)
        assert (row.n_words, row.n_removed, row.kept_sha256) == (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())


def test_windows_are_sent_with_their_whole_hash():
    hashes = np.array([5, 5 + (1 << 60)], np.uint64)
    packet, = substrings._packets(hashes, np.array([1, 2]), np.array([0, 0]), np.array([0, 0]), False)
    assert np.frombuffer(packet[-1], "<u8").tolist() == hashes.tolist()


def test_bytes_of_repeated_strings_are_cut(docs, texts):
    data = [(text or "").encode() for _, text, *_ in texts]
    often = Counter(d[at:at + 400] for d in data for at in range(len(d) - 399))
    for row in suffixes.remove_repeats(docs).collect():
        own, gone = data[row.doc_id], set()
        for at in range(len(own) - 399):
            if often[own[at:at + 400]] > 1:
                gone.update(range(at, at + 400))
        assert (row.n_bytes, row.n_removed) == (len(own), len(gone))
        assert row.kept == bytes(b for at, b in enumerate(own) if at not in gone)


def test_near_duplicates_form_components(docs):
    found = {r.doc_id: (r.component_id, r.kept) for r in near_duplicates.group(docs).collect()}
    assert found[3] == (2, False) and found[4] == (2, False) and found[2] == (2, True)
    assert found[8] == (7, False) and found[5] == (5, True) and found[6] == (6, True)


def test_pipeline_drops_copies_that_share_four_fifths(spark):
    first = prose(105).split()
    second = list(first)
    second[30] = second[70] = "changed"  # 91 of 111 shingles in common
    docs = spark.createDataFrame([(1, " ".join(first)), (2, " ".join(second)), (3, prose(105))], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [1, 3]


def family(size, pairs):
    """Texts on one template, about 0.83 alike, and after each of the first ``pairs`` a copy that is about 0.855 alike."""
    template, rows = prose(1600).split(), []
    for number in range(size):
        own = list(template)
        for at in pick.sample(range(0, 1600, 5), 15):
            own[at] = f"own{number}x{at}"
        rows.append(own)
        if number < pairs:
            near = list(own)
            for at in pick.sample([a for a in range(0, 1600, 5) if own[a] == template[a]], 25):
                near[at] = f"near{number}x{at}"
            rows.append(near)
    return [(at, " ".join(row)) for at, row in enumerate(rows)]


def linked_by_brute_force(rows, percent):
    sets = [{tuple(text.split()[at:at + 5]) for at in range(len(text.split()) - 4)} for _, text in rows]
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return dict(enumerate(root))


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 4])
def test_pairs_in_a_family_under_the_threshold_are_found(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rows = family(60, 60)
    wanted = linked_by_brute_force(rows, 85)
    assert {r.doc_id: r.component_id for r in near_duplicates.group(spark.createDataFrame(rows, "doc_id long, text string")).collect()} == wanted


def test_stars_find_the_smallest_id_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 90), (90, 95), (7, 7)], "a long, b long")
    roots = {r.id: r.root for r in near_duplicates.components(links).collect()}
    assert roots == {i: 1 for i in range(2, 41)} | {100: 90, 95: 90}


def test_shards_hold_equal_bytes_and_gapless_slots(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 50 > 0, F.col("id") % 40).alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 90).cast("int")).alias("text"))
    done = sharding.shard_documents(rows, 24).toPandas()
    assert len(done) == 3000
    sizes = done.groupby("shard")["size"].sum()
    assert len(sizes) == 24 and sizes.max() - sizes.min() <= 2 * 98
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in done.groupby("shard")["slot"])
    assert sharding.shard_documents(rows.limit(0), 24).count() == 0


def test_weak_parts_count_only_together(spark):
    # Made-up credentials.
    key = "aB3" + "x" * 37
    rows = [(1, f"{key} user=bob", 0, 0), (2, key, 0, 0), (3, f"user=bob {'word ' * 200} {key}", 0, 0), (4, "token=token = abcdefg secret: abcdef", 0, 0), (5, None, 0, 0)]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r.s for r in credentials.scan(frame).select("doc_id", spans.written(F.col("found")).alias("s")).collect()}
    assert found == {1: "weak_key:0:40,weak_id:41:49", 2: "", 3: "", 4: "assign:22:36", 5: ""}
    clean = {r.doc_id: r.text for r in credentials.redact(frame).collect()}
    assert clean[1] == "[SECRET] [SECRET]" and clean[2] == key and clean[5] is None


def test_doubtful_personal_data_needs_support(spark):
    # Made-up people and numbers.
    rows = [(1, "Call (212) 555-7788 or mail a@b.com_x@c.de", 0, 0), (2, "Part 123-456-7890", 0, 0), (3, "10.0.0.1 999.1.1.1 " + "1 " * 9000, 0, 0), (4, None, 0, 0)]
    found = {r.doc_id: r.s for r in personal.scan(spark.createDataFrame(rows, SCHEMA)).select("doc_id", spans.written(F.col("found")).alias("s")).collect()}
    assert found == {1: "email:28:35,email:35:42,local_phone:5:19", 2: "", 3: "ip:0:8", 4: ""}


def test_quality_separates_held_out_documents(spark):
    junk = lambda: " ".join(pick.choice(WORDS) + pick.choice(["%%%", "***"]) for _ in range(90))
    rows = [(i, prose(90) if i % 3 else junk(), 0, 0) for i in range(240)] + [(240, None, 0, 0), (241, "word " * 80, 0, 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.range(120).select(F.col("id").alias("doc_id"), (F.col("id") % 3 > 0).cast("int").alias("quality"), F.lit(0).alias("toxic"))
    kept = {r.row.doc_id: r.kept for r in quality.judge(docs, quality.fit(docs, labels), docs.columns).collect()}
    assert all(kept[i] == (i % 3 > 0) for i in range(240)) and not kept[240] and not kept[241]
    assert quality.judge(docs.limit(0), quality.fit(docs.limit(0), labels), ["doc_id"]).count() == 0


def test_nearest_vectors_match_brute_force(spark):
    points = np.random.default_rng(3).standard_normal((700, 12))
    points[50:60] = points[50]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.search(vectors, vectors.where("vec_id % 50 = 0"), 10, 200, 5).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        distance = np.sqrt(((points - points[query]) ** 2).sum(1))
        distance[query] = np.inf
        hits += len(set(np.lexsort([np.arange(700), distance])[:10]) & set(own["vec_id"]))
    assert len(found) == 140 and hits >= 0.9 * 140


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer files")
def test_tokens_equal_the_library_s():
    from tokenizers import Tokenizer

    library, own = Tokenizer.from_file(TOKENIZER), bpe.Transducer(open(TOKENIZER, encoding="utf-8").read())
    letters = "abcΣσςİ éñß\t\n\x1c\xa0'sdtrevmlAB09٣½<|>🙂漢ﬁ~_,!?"
    samples = ["", "<|endoftext|> hi<|startoftext|>", "don't we'll", "a" * 5000, "theing" * 900] + ["".join(pick.choice(letters) for _ in range(pick.randint(0, 30))) for _ in range(1500)]
    for text in samples:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer files")
def test_round_trip_returns_ids_and_text(docs, texts):
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = bpe.Transducer(file.read())
    for row in bpe.round_trip(docs, TOKENIZER).collect():
        ids = encoder.encode(texts[row.doc_id][1] or "").tolist()
        assert row.ids == ids and row.decoded == encoder.decode(ids)


def test_packed_pieces_cover_every_document_once(docs, texts):
    pieces = packing.pack(docs, TOKENIZER, 256).toPandas()
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = bpe.Transducer(file.read())
    for _, own in pieces.sort_values("start").groupby("doc_id"):
        assert own["length"].sum() == own["doc_tokens"].iloc[0] and (own["start"] == own["length"].cumsum() - own["length"]).all()
        ids = np.frombuffer(b"".join(own.sort_values("start")["ids"]), "<u4")
        assert ids.tolist() == [*encoder.encode(texts[own["doc_id"].iloc[0]][1] or "").tolist(), 1]
    assert pieces["doc_id"].nunique() == len(texts)
    filled = pieces.groupby("sequence_id")["length"].sum()
    assert filled.max() <= 256 and (filled < 256).sum() == 1


def test_related_documents_are_dealt_to_one_shard(spark):
    rows = []
    for topic in range(40):
        own = [f"topic{topic}word{at}" for at in range(30)]
        rows += [(topic * 10 + at, " ".join(pick.sample(own, 25) + pick.sample(WORDS, 10))) for at in range(10)]
    size = sum(len(text) for _, text in rows)
    dealt = related.deal(spark.createDataFrame([*rows, (400, None), (401, "")], "doc_id long, text string"), size // 20).toPandas()
    assert sorted(dealt["doc_id"]) == list(range(402))
    assert dealt.groupby("shard")["text"].apply(lambda own: own.fillna("").str.len().sum()).max() < size // 5
    shard = dealt.set_index("doc_id")["shard"]
    together = sum(shard[a] == shard[b] for topic in range(40) for a in range(topic * 10, topic * 10 + 10) for b in range(topic * 10, a))
    assert together > 40 * 45 / 3  # a twentieth by chance


def test_neighbours_are_ranked_by_all_words_of_the_seed():
    often = [f"topic{at}" for at in range(40)]
    rare = [f"rare{at}" for at in range(12)]
    texts = [" ".join(often + rare), " ".join(often), " ".join(rare[:1] + WORDS[:39]), " ".join(often[:30] + WORDS[40:50]), *(" ".join([word, *WORDS[60:99]]) for word in rare[1:])]
    index = packing.Index([t.encode() for t in texts])
    unused = np.ones(len(texts), bool)
    unused[0] = False
    assert index.neighbours(0, unused)[:2].tolist() == [1, 3]


def test_words_hashed_by_slices_equal_those_of_one_block():
    texts = [b"", b"One two  three", b"x " * 700_000, b" ", b"four five\n" * 200_000, b"six", b""]
    words, counts = packing.hashed_words(texts)
    block = Texts(texts, fold_case=True)
    assert (words == block.words).all() and (counts == np.diff(block.first_words)).all()


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer files")
def test_texts_encoded_together_get_the_library_s_ids(monkeypatch):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    monkeypatch.setattr(packing, "SLICE_BYTES", 2000)
    monkeypatch.setattr(packing, "MAX_CACHED", 300)
    with open(TOKENIZER, encoding="utf-8") as file:
        own = packing.LibraryEncoder(file.read())
    letters = "abcdeΣσςİ éñß\t\n\x1c\xa0'sdtrevmlABCD09٣½<|>🙂漢ﬁ~_,!?    "
    texts = ["", " ", "<|endoftext|> Hi<|startoftext|>", "Don't WE'LL", "a\x1cb", *("".join(pick.choice(letters) for _ in range(pick.randint(0, 90))) for _ in range(600)), prose(900).title()]
    assert [ids.tolist() for ids in own.encode_all(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert own.encode_all([]) == []


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer files")
def test_new_words_of_every_kind_are_encoded_together(monkeypatch):
    with open(TOKENIZER, encoding="utf-8") as file:
        own = packing.LibraryEncoder(file.read())
    text = "Ähnlich, naïve words$$$ and 42 mails."
    expected = own.encode(text).tolist()
    own.cache = {}
    monkeypatch.setattr(own, "word_ids", lambda word: pytest.fail(f"{word} was encoded alone"))
    assert [ids.tolist() for ids in own.encode_all([text])] == [expected]


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer files")
def test_words_are_cut_as_the_pattern_cuts_them():
    with open(TOKENIZER, encoding="utf-8") as file:
        own = packing.LibraryEncoder(file.read())
    assert own.words.pattern == packing.RUNS
    for _ in range(300):
        text = "".join(pick.choice("'''sstrevmlda \xa0\u2003\x1c09٣½<é漢🙂\u0301_\n") for _ in range(pick.randint(0, 60))) + "\n"
        assert [word for word in own.cut(text).to_pylist() if word == "\n" or word not in packing.NO_IDS] == own.parts.findall(text)
    assert own.cut("").to_pylist() == []


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer files")
def test_known_words_are_not_merged_again(monkeypatch):
    merged = []
    with open(TOKENIZER, encoding="utf-8") as file:
        own = packing.LibraryEncoder(file.read())
    merge = own.merged
    monkeypatch.setattr(own, "merged", lambda words: merged.extend(words) or merge(words))
    own.encode_all(["One two, two", "(two) one"])
    own.encode_all(["ONE; two three"])
    assert sorted(merged) == sorted(["one", "two", ",", "(", ")", ";", "three"])


def test_distinct_words_give_back_all_words():
    texts = [b"", b"b A\tb ", b" ", b"a\n\nb", b"A"]
    numbers, first, distinct = Texts(texts).distinct
    words = distinct.split(b"\n")[:-1]
    assert sorted(words) == [b"A", b"a", b"b"] and first.tolist() == [0, 0, 3, 3, 5, 6]
    assert [words[at] for at in numbers] == b" ".join(texts).split()


def test_every_document_counts_for_shared_words(spark, monkeypatch):
    counted = []

    def recorded(docs, *least):
        counted.append(docs.count())
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)

    monkeypatch.setattr(related, "shared_words", recorded)
    docs = spark.range(1000).selectExpr("id AS doc_id", "repeat('word ', 14000) AS text")
    assert related.deal(docs, 8 << 20).count() == 1000 and counted == [1000]


def test_every_labelled_document_counts_for_the_quality_model(spark, monkeypatch):
    counted = []
    counts = quality.ngram_counts
    monkeypatch.setattr(quality, "ngram_counts", lambda docs: counted.append(docs.count()) or counts(docs))
    docs = spark.range(50_000).selectExpr("id AS doc_id", "concat('word ', id % 7) AS text")
    quality.fit(docs, docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic"))
    assert counted[0] == docs.where("xxhash64(doc_id) % 2 = 0").count()


def test_labelled_texts_are_not_stored_for_the_quality_model(spark, monkeypatch):
    stored = []
    materialize = quality.materialize
    monkeypatch.setattr(quality, "materialize", lambda frame: stored.extend(frame.columns) or materialize(frame))
    docs = spark.range(400).selectExpr("id AS doc_id", "IF(id % 4 = 0, 'buy now cheap', 'a calm and plain text') AS text")
    model = quality.fit(docs, docs.selectExpr("doc_id", "IF(doc_id % 4 = 0, 0, 1) AS quality", "0 AS toxic"))
    assert "text" not in stored
    assert {row.score >= model.threshold for row in quality.scores(docs.where("doc_id % 4 = 0"), model).collect()} == {False}
    assert {row.score >= model.threshold for row in quality.scores(docs.where("doc_id % 4 > 0"), model).collect()} == {True}
