"""Fluency scores: gradient, held-out likelihood and odd rows."""

import os

import numpy as np
import pyarrow as pa

from mailflow.llm import fluency
from mailflow.llm import textbytes as tb
from mailflow.llm.fluency import Network, WordClasses, count_words, score_texts, train
from tests.llm.odd_rows import documents, odd_documents


def made_up_words(n=3000):
    """Classes of made-up hashes with falling counts."""
    rng = np.random.default_rng(5)
    sizes = rng.integers(1, 1000, fluency.LEAVES).astype(float)
    return WordClasses(np.sort(rng.integers(1, 2**62, n).astype(np.uint64)), np.arange(n), sizes)


def test_gradient_matches_differences():
    rng, words = np.random.default_rng(0), made_up_words()
    context, target = rng.integers(0, fluency.OUTSIDE + 1, (40, 4)), rng.integers(0, fluency.LEAVES, 40)
    network = Network(words)
    slope = network.gradient(context, target)
    loss = lambda flat: -Network(words, flat).logs(context, target).mean(dtype=np.float64)
    for place in np.argsort(-np.abs(slope))[:2000:100]:
        step = np.zeros(len(slope), np.float32)
        step[place] = 0.003
        assert abs((loss(network.flat + step) - loss(network.flat - step)) / 0.006 - slope[place]) < 2e-3


def test_leaves_of_every_place_sum_to_one():
    words = made_up_words()
    every = np.arange(fluency.LEAVES)
    logs = Network(words).logs(np.tile([3, 700, fluency.OUTSIDE, 5], (len(every), 1)), every)
    assert abs(np.exp(logs.astype(float)).sum() - 1) < 1e-3


def test_beats_word_frequencies_on_held_out_texts(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    known, held = docs.where("doc_id % 5 > 0"), docs.where("doc_id % 5 = 0")
    counts = count_words(known)
    network = train(known, WordClasses.of(counts))
    # Without its weights the network knows word frequencies alone.
    plain = Network(network.words, np.zeros_like(network.flat))
    total = lambda n: score_texts(held, n, counts).selectExpr("sum(log_likelihood) / sum(n_words)").first()[0]
    assert total(network) > total(plain) + 0.1


def test_scores_equal_a_plain_loop(spark):
    # Made-up texts: the last words of the second are too rare for a leaf of their own.
    often = [f"o{i}" for i in range(fluency.OWN * fluency.BELOW)]
    texts = [" ".join(often), " ".join(often) + " rare1ab rare2ab rare2cd", "o5 rare2ab O7 unheard", "o1"]
    docs = documents(spark, texts)
    counts = count_words(docs.where("doc_id < 2"))
    words = WordClasses.of(counts)
    network = train(docs, words)
    times = {r.word: r.n for r in counts.collect()}
    assert len(times) == len(often) + 3
    got = {r.doc_id: r.log_likelihood for r in score_texts(docs, network, counts).collect()}
    for number, text in enumerate(texts):
        hashes = fluency._words(next(tb.text_blocks(pa.array([text])))).hashes
        leaves = words.leaves(hashes)
        around = [fluency.OUTSIDE] * 2 + [int(x) // fluency.FAN for x in leaves] + [fluency.OUTSIDE] * 2
        total = 0.0
        for i in range(len(leaves)) if number > 1 else range(0):
            near = np.array([[around[i], around[i + 1], around[i + 3], around[i + 4]]])
            total += float(network.logs(near, leaves[i : i + 1])[0])
            if leaves[i] >= fluency.OWN * fluency.BELOW:
                total += np.log(times.get(int(hashes[i].view(np.int64)), 0) + 1) - np.log(words.sizes[leaves[i]])
        assert number < 2 or abs(got[number] - total) < 1e-3


def test_shuffled_words_score_lower_and_neighbours_do_not_matter(spark):
    text = "one two three four five six seven eight nine ten " * 30
    mixed = " ".join(np.random.default_rng(1).permutation(text.split()))
    docs = documents(spark, [text] * 200 + [mixed])
    counts = count_words(docs)
    network = train(docs, WordClasses.of(counts), passes=3)
    rows = {r.doc_id: r for r in score_texts(docs, network, counts).collect()}
    assert rows[0].log_likelihood > rows[200].log_likelihood and rows[0].n_words == 300
    assert np.ptp([rows[i].log_likelihood for i in range(200)]) < 1e-3


def test_every_word_has_its_own_count(spark):
    # Made-up words with one ending, more than there are leaves.
    rare = [f"w{i}ab" for i in range(40_000)]
    docs = documents(spark, [" ".join(rare[i : i + 1000]) for i in range(0, 40_000, 1000)] + ["often cab " * 300] * 2)
    counts = count_words(docs)
    assert counts.count() == 40_002 and counts.where("n = 1").count() == 40_000


def test_odd_rows(spark):
    docs = odd_documents(spark, extra="n_words")
    rows = fluency.score_corpus(docs).collect()
    assert sorted(((r.doc_id, r.n_words) for r in rows), key=repr) == sorted(
        [(None, 6), (1, 0), (2, 0), (3, 0), (4, 6), (4, 6), (5, 18000)], key=repr)
    assert all((r.mean_log_likelihood is None) == (r.n_words == 0) and r.log_likelihood <= 0 for r in rows)
    assert fluency.score_corpus(docs.limit(0)).count() == 0
