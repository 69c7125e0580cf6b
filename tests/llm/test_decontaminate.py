"""Benchmark items in texts against a plain comparison of word runs."""

import os
import pickle
import random
import re

import pyarrow as pa

from mailflow.llm import decontaminate, jobs
from mailflow.llm import textbytes as tb
from mailflow.llm.decontaminate import drop_leaks, find_leaks
from tests.llm.odd_rows import documents, odd_documents

ITEM = "which river runs through the old town and past the mill before it meets the sea near the harbour"


def runs(text, k=5):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    return {tuple(words[i : i + k]) for i in range(len(words) - k + 1)}


def made_up(rng, n, words=400):
    return " ".join(f"w{int(rng.paretovariate(0.6)) % words}" for _ in range(n))


def test_nothing_is_lost_against_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "PASS_POSTINGS", 2000)
    rng = random.Random(5)
    items = [(i, made_up(rng, rng.randint(6, 70))) for i in range(150)]
    texts = []
    for i in range(300):
        words = made_up(rng, rng.randint(0, 400)).split()
        if i % 3 == 0:
            copy = items[i // 2][1].split()
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "changed"
            at = rng.randint(0, len(words))
            words[at:at] = copy
        texts.append(" ".join(words))
    got = {(r.doc_id, r.item_id) for r in find_leaks(
        documents(spark, texts), spark.createDataFrame(items, "item_id long, question string")).collect()}
    # Runs of a frequent item may also lie far apart in a long text; a passage is at most twice the longest item.
    want = {(d, i) for d, t in enumerate(texts) for i, q in items if len(runs(q) & runs(t)) >= 0.8 * len(runs(q))}
    assert got == want and len(want) > 50


def test_index_grows_with_its_postings():
    rng = random.Random(6)
    # Few words are common to these made-up items, so a table of all words by all items would be nearly empty.
    texts = [" ".join(f"w{rng.randrange(40_000)}" for _ in range(rng.randint(20, 60))) for _ in range(3000)]
    index = decontaminate.ItemIndex(list(range(3000)), texts, [None] * 3000, 0.8)
    assert len(pickle.dumps(index)) < 40_000_000
    block = next(tb.text_blocks(pa.array([f"before {texts[7]} after", texts[2900], "w1 w2 w3"])))
    found = index.search(tb.words(block, tb.ALNUM))
    assert {(text, int(index.ids[item])) for text, item in found} == {(0, 7), (1, 2900)}


def test_answers_and_odd_items(spark):
    items = spark.createDataFrame([(1, ITEM, "the Avon"), (2, ITEM, "the Severn"), (3, None, "x"), (4, "too short", None),
                                   (None, ITEM, None), (1, ITEM, "the Avon"), (5, ITEM, ""), (6, "", "")],
                                  "item_id long, question string, answer string")
    docs = documents(spark, [f"Quiz. {ITEM.title()}? The Avon!", ITEM, None, "", "the avon"], extra="item_id")
    got = {(r.doc_id, r.item_id, r.question_overlap, r.answer_overlap) for r in find_leaks(docs, items).collect()}
    assert got == {(0, 1, 1.0, 1.0), (0, 5, 1.0, None), (1, 5, 1.0, None)}
    left = drop_leaks(docs, items)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {2, 3, 4}


def test_odd_rows_and_empty_tables(spark):
    items = spark.createDataFrame([(1, ITEM)], "item_id long, question string")
    docs = odd_documents(spark, ITEM)
    assert sorted((r.doc_id for r in find_leaks(docs, items).collect()), key=repr) == [4, 4, 5, None]
    assert find_leaks(docs.limit(0), items).count() == 0 and find_leaks(docs, items.limit(0)).count() == 0


def test_planted_items_are_found(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    items = {r.item_id: runs(r.text) for r in spark.read.parquet(f"{root}/benchmark.parquet").collect()}
    docs = {r.doc_id: runs(r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    want = {(d, i) for d, t in docs.items() for i, q in items.items() if len(q & t) >= 0.8 * len(q)}
    assert {(r.doc_id, r.item_id) for r in jobs.benchmark_leaks(spark, root).collect()} == want and want
