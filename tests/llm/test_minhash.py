"""MinHash near-duplicates against comparing every two sets."""

import os
import random

import numpy as np
import pytest

from mailflow.llm import jobs, minhash
from tests.llm.odd_rows import documents, odd_documents
from tests.llm.test_jaccard import plain


def found(df):
    rows = df.collect()
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    return sorted((tuple(r)[:3] for r in rows), key=repr)


@pytest.mark.parametrize("slice_sets", [2048, 5])
def test_same_as_comparing_all(spark, monkeypatch, slice_sets):
    monkeypatch.setattr(minhash, "SLICE_SETS", slice_sets)
    rng = random.Random(3)
    texts = []
    for n in (4, 7, 12, 25, 60, 200):
        for _ in range(3):
            base = [f"w{rng.randrange(50)}" for _ in range(n)]
            for _ in range(25):
                words = list(base)
                for _ in range(rng.randint(0, 1 + n // 12)):
                    words[rng.randrange(n)] = f"new{rng.randrange(9)}"
                texts.append(" ".join(words))
    texts += ["", None, " \t", "Two words", "two WORDS", "one"]
    docs = documents(spark, texts, extra="label").repartition(5)
    assert found(minhash.link_similar(docs, words=2)) == plain(list(enumerate(texts)), 80, 2)


def test_odd_rows(spark):
    docs = odd_documents(spark, "These words stand here more than once.", extra="digest")
    assert found(minhash.link_similar(docs, words=2)) == plain([(r.doc_id, r.text) for r in docs.collect()], 80, 2)
    assert minhash.link_similar(docs.limit(0)).count() == 0


def test_similar_sets_are_hardly_ever_given_up():
    rng = np.random.default_rng(5)
    sets = []
    for _ in range(400):
        common = rng.integers(0, 2**63, 90).astype(np.uint64)
        sets += [np.sort(common[:85]), np.sort(common[5:])]  # 80 of 90
    core = np.arange(len(sets)) % 2 == 0
    links = minhash.link_across(sets, core, np.arange(len(sets)), 80)
    assert sorted(links) == [(i, i + 1) for i in range(0, len(sets), 2)]
    keys = minhash.band_keys(minhash.signatures(sets))
    assert (keys[::2] == keys[1::2]).any(1).all()


def test_all_given_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    assert found(jobs.near_duplicates(spark, root)) == plain(rows, 80, 2)
