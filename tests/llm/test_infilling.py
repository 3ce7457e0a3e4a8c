"""Cuts for filling in the middle against the rule stated as a pattern, and the set of boundaries against a list."""

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from telemetra.llm import infilling


def test_members_are_found_by_rank():
    draw = np.random.default_rng(1)
    sparse = np.sort(draw.choice(5 << 16, 9000, replace=False))
    dense = np.sort(draw.choice(1 << 16, 30000, replace=False)) + (7 << 16)
    places = np.concatenate([sparse, dense, np.arange(9 << 16, (10 << 16) + 500), [2**40]])
    own = infilling.BoundarySet(places)
    assert {type(c).__name__ for c in own.containers} == {"ArrayContainer", "BitmapContainer", "RunContainer"}
    ranks = draw.permutation(len(places))
    assert (own.select(ranks) == places[ranks]).all()


def test_documents_are_cut_at_words_and_can_be_restored(spark):
    texts = ["", None, "one", " two  words ", "\n\t ", "é ü\n", "has <P> in it now", "a<S", "< S> <", "long word " * 30000, "x" * 200000, *(f"{'w ' * (at % 9)}end{' ' * (at % 3)}" for at in range(150))]
    rows = [(at if at != 3 else None, text, "x") for at, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    found = infilling.rearrange(docs, ["doc_id", "output"], percent=90)
    done = found.withColumn("restored", infilling.restored(F.col("output"), F.col("form"))).collect()
    seen = set()
    for row, (doc_id, text, _) in zip(sorted(done, key=lambda r: 3 if r.row.doc_id is None else r.row.doc_id), rows):
        text = text or ""
        units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
        drawn = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        h = [int(drawn[at:at + 8], 16) for at in range(0, 32, 8)]
        low, high = sorted(number % (len(units) + 1) for number in h[:2])
        prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
        wanted = (len(units), "plain", None, None, text)
        if text and h[2] % 100 < 90 and not re.search("<[PSM]>", text):
            form = "spm" if h[3] % 100 < 80 else "psm"
            head = f"<S>{suffix}<P>{prefix}" if form == "spm" else f"<P>{prefix}<S>{suffix}"
            wanted = (len(units), form, len(prefix), len(middle), f"{head}<M>{middle}")
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == wanted
        assert row.restored == text
        seen.add(row.form)
    assert seen == {"plain", "psm", "spm"}
    assert infilling.rearrange(docs.limit(0), ["doc_id"]).count() == 0
