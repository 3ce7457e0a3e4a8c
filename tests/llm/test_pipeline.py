"""The stages of the corpus pipeline and the pipeline as a whole, on small made-up documents."""

import os
import random

import numpy as np
import pytest

import corpus_pipeline

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
pick = random.Random(8)
WORDS = ["".join(pick.choice("aeioustrn") for _ in range(pick.randint(2, 7))) for _ in range(400)]


def prose(count):
    return " ".join(pick.choice(WORDS) for _ in range(count))


def test_a_cut_passage_leaves_all_other_characters(spark):
    passage = prose(60).replace(" ", "\n  ", 5)
    around = [f"# Title\n\n\tcode  = 1;\n{passage}\n\n- item é\n- item\r\n", f"{passage}  end\n", f"\nstart {passage}", f"a {passage} b\n{passage}\n\n c"]
    docs = spark.createDataFrame([(0, passage, 5), *((at, text, 5) for at, text in enumerate(around, 1)), (9, None, None)], "doc_id long, text string, n_chars int")
    kept = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.cut_passages(spark, docs, "").collect()}
    wanted = {0: passage, 9: None} | {at: text.replace(passage, "") for at, text in enumerate(around, 1)}
    assert kept == {at: (text, None if text is None else len(text)) for at, text in wanted.items()}


@pytest.mark.skipif(not TOKENIZERS, reason="needs the tokenizer files")
def test_the_pipeline_packs_what_its_stages_keep(spark, tmp_path):
    shared, good = prose(70), [prose(150) for _ in range(60)]
    texts = [*good, good[0], good[1] + " more", *("%%% ### " * 40 for _ in range(20)), prose(90) + "\n" + shared, shared + "\n" + prose(90), prose(120) + " password=abcdef123456", "", None]
    docs = spark.createDataFrame([(i, t, "en", "src", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, int(i < 60), 0) for i in [*range(0, 60, 2), *range(62, 82, 2)]], "doc_id long, quality int, toxic int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    kept = set(pieces["doc_id"])
    assert kept == {*range(60), 82, 83, 84}  # without copies, junk and empty texts
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(TOKENIZERS, "word_bpe_49k.json"))
    packed = {i: np.frombuffer(b"".join(own.sort_values("start")["ids"]), "<u4").tolist() for i, own in pieces.groupby("doc_id")}
    wanted = {82: texts[82], 83: texts[83].replace(shared, ""), 84: texts[84].replace("password=abcdef123456", "[SECRET]"), 5: good[5]}
    for i, text in wanted.items():
        assert packed[i] == [*library.encode(text, add_special_tokens=False).ids, 1]
