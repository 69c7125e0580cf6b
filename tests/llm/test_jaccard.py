"""The Jaccard join against comparing every two sets."""

import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from mailflow.llm import jaccard, jobs
from mailflow.llm.components import components
from tests.llm.odd_rows import documents, odd_documents


def shingles(text, k=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + k]) for i in range(len(words) - k + 1)} or ({tuple(words)} if words else set())


def plain(rows, percent=90, k=3):
    """Rows of the join by comparing all sets that have an element in common."""
    sets, root, owners = [shingles(t, k) for _, t in rows], list(range(len(rows))), {}
    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, s in enumerate(sets):
        for j in {j for e in s for j in owners.get(e, ())}:
            if find(i) != find(j) and 100 * len(s & sets[j]) >= percent * len(s | sets[j]):
                root[find(i)] = find(j)
        for e in s:
            owners.setdefault(e, []).append(i)
    least = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            least[find(i)] = min(doc, least.get(find(i), doc))
    return sorted(((d, len(s), least.get(find(i))) for i, ((d, _), s) in enumerate(zip(rows, sets))), key=repr)


def joined(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("slice_sets", [8192, 7])
def test_same_as_comparing_all(spark, monkeypatch, slice_sets):
    monkeypatch.setattr(jaccard, "SLICE_SETS", slice_sets)
    rng = random.Random(2)
    bases = [[f"w{rng.randrange(60)}" for _ in range(n)] for n in (3, 9, 12, 15, 25, 40, 80, 150, 300) for _ in range(3)]
    texts = []
    for base in bases:
        for _ in range(14):
            words = list(base)
            for _ in range(rng.randint(0, 1 + len(words) // 40)):
                at = rng.randrange(len(words))
                words[at : at + rng.randint(0, 2)] = [f"new{rng.randrange(9)}"] * rng.randint(0, 2)
            texts.append(" ".join(words))
    texts += ["", None, " \t", "Two words", "two WORDS", "one"]
    docs = documents(spark, texts, extra="root").repartition(5)
    assert joined(jaccard.link_texts(docs)) == plain(list(enumerate(texts)))


def test_odd_rows(spark):
    docs = odd_documents(spark, "These words stand here more than once.", extra="digest")
    assert joined(jaccard.link_texts(docs)) == plain([(r.doc_id, r.text) for r in docs.collect()])
    assert jaccard.link_texts(docs.limit(0)).count() == 0


def test_linked_sets_share_a_part():
    rng = np.random.default_rng(4)
    for n in list(range(1, 60)) + [200, 977, 3000]:
        for _ in range(6):
            a = np.unique(rng.integers(0, 2**63, n).astype(np.uint64))
            out = rng.integers(0, len(a) // 10 + 1)
            b = np.unique(np.r_[a[out:], rng.integers(0, 2**63, rng.integers(0, max(1, len(a) // 10 - out + 1))).astype(np.uint64)])
            common = len(np.intersect1d(a, b))
            if 100 * common >= 90 * (len(a) + len(b) - common) and common < max(len(a), len(b)):
                for common in (a[:0], np.union1d(a, b)[::2], np.union1d(a, b)):
                    keys = [jaccard.part_keys(x, 90, common) for x in (a, b)]
                    assert len(np.intersect1d(*keys)), (len(a), len(b), len(common))


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(200)] + [(500, 501), (501, 500), (7, 7), (900, 901)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(201)} | {500: 500, 501: 500, 900: 900, 901: 900}


def test_all_given_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    assert joined(jobs.similar_documents(spark, root)) == plain(rows)


def test_linked_sets_share_a_key_at_low_percentages():
    rng = np.random.default_rng(4)
    for percent in (30, 50, 70, 79, 90):
        for n in (20, 100, 777):
            large = np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64))
            small = np.sort(rng.permutation(large)[: -(-n * percent // 100)])
            assert np.isin(jaccard.part_keys(small, percent), jaccard.part_keys(large, percent)).any()


def test_common_runs_are_counted_over_all_texts(spark):
    # Made-up texts: far more than the few that stand at the start, with a notice in the last hundred only.
    texts = [f"a{i} b{i} c{i} d{i}" for i in range(7000)] + [f"all rights reserved e{i}" for i in range(100)] + ["one text many times"] * 50
    docs = documents(spark, texts).coalesce(1)
    found = jaccard.common_runs(docs, 3, 2 * len(texts))
    assert found.tolist() == jaccard.shingle_sets(next(jaccard.tb.text_blocks(pa.array(["all rights reserved"]))), 3)[0].tolist()


def test_texts_unlike_all_others_are_not_moved(spark):
    docs = spark.range(3000).selectExpr("nullif(id, 7) AS doc_id", "id * 31 AS text_hash")
    rows = docs.where("text_hash % 10 = 0")
    marked = jaccard.mark_candidates(docs, rows, ["doc_id", "text_hash"], "near").where("near")
    assert marked.join(rows, "text_hash").count() == rows.count() == 300
    assert marked.count() < 600
    assert jaccard.mark_candidates(docs, rows.limit(0), ["doc_id", "text_hash"], "near").where("near").count() == 0


def test_rare_runs_are_common_too_while_there_is_room(spark):
    docs = documents(spark, [f"all rights reserved e{i}" for i in range(5)]).coalesce(1)
    assert len(jaccard.common_runs(docs, 3, 100 * jaccard.COMMON_RUNS)) == 1


def test_sets_of_common_runs_meet_only_their_like():
    one, other = (np.unique(np.random.default_rng(seed).integers(0, 1 << 63, 300).astype(np.uint64)) for seed in (1, 2))
    common = np.union1d(one, other)
    for percent in (80, 90):
        keys = [jaccard.part_keys(x, percent, common) for x in (one, one[3:], other)]
        assert len(np.intersect1d(keys[0], keys[1])) and not len(np.intersect1d(keys[0], keys[2]))


def test_memory_of_a_comparison_follows_its_elements():
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 1 << 63, 400).astype(np.uint64)) for _ in range(3000)]
    tracemalloc.start()
    labels = jaccard.link_sets(sets, None, 80)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(set(labels.tolist())) == len(sets) and peak < 40 * sum(map(len, sets))
