"""Substring deduplication against a plain search for every string of 50 bytes."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa

from mailflow.llm import jobs
from mailflow.llm.substrings import LENGTH, SEED_BITS, multikey_sort, pack, remove_repeats, unpack
from tests.llm.odd_rows import documents, odd_documents


def plain(rows):
    """Counts and rest of each text by looking up all its strings."""
    first = {}
    order = lambda doc: float("inf") if doc is None else doc
    for doc, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - LENGTH + 1):
            s = data[i : i + LENGTH]
            first[s] = min(first.get(s, order(doc)), order(doc))
    out = []
    for doc, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 2, bool)
        for i in range(len(data) - LENGTH + 1):
            if first[data[i : i + LENGTH]] < order(doc):
                gone[i + 1 : i + 1 + LENGTH] = True
        kept = bytes(b for b, g in zip(data, gone[1:-1]) if not g)
        out.append((doc, len(data), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=repr)


def digests(df):
    return sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in df.collect()), key=repr)


def test_same_as_looking_up_all_strings(spark):
    rng = random.Random(8)
    word = lambda: rng.choice(["the", "of", "été", "ab", "x", "stone", "ñandú", "and"])
    passages = [" ".join(word() for _ in range(rng.randint(8, 60))) for _ in range(12)]
    texts = ["".join(rng.choice([rng.choice(passages), " ".join(word() for _ in range(20)), "-" * rng.randint(30, 130)])
                     for _ in range(rng.randint(0, 6))) for _ in range(150)]
    texts += [texts[3], texts[3], "y" * 49, "y" * 50, "y" * 51, "z" * 49, "z" * 49, None]
    docs = documents(spark, texts, extra="doc").repartition(4)
    assert digests(remove_repeats(docs)) == plain(list(enumerate(texts)))


def test_odd_rows(spark):
    text = "This sentence is repeated and it is longer than fifty bytes."
    docs = odd_documents(spark, text, extra="spans")
    other = spark.createDataFrame([(4, "Other words for the same id. " + text)], "doc_id long, text string")
    both = docs.select("doc_id", "text").union(other)
    for df in (docs, both):
        assert digests(remove_repeats(df)) == plain([(r.doc_id, r.text) for r in df.collect()])
    assert remove_repeats(docs.limit(0)).count() == 0


def test_multikey_sort():
    rows = np.random.default_rng(0).integers(0, 3, (500, 6)).astype(np.uint64)
    order, group = multikey_sort(rows)
    assert rows[order].tolist() == sorted(rows.tolist())
    assert len(set(group)) == len(np.unique(rows, axis=0)) and (np.diff(group) >= 0).all()


def test_packed_rows_are_small_and_whole():
    rng = np.random.default_rng(0)
    seeds, docs = rng.integers(0, 1 << SEED_BITS, 200_000), rng.integers(0, 5_000, 200_000)
    strings = pa.array([b"%d" % doc for doc in docs], pa.binary())
    splitters = np.arange(1, 100, dtype=np.uint64) * np.uint64((1 << SEED_BITS) // 100)
    rows = pa.Table.from_batches([pack(seeds.astype(np.uint64), np.stack([seeds, docs]), strings, splitters)])
    assert rows["bucket"].to_pylist() == list(range(100))
    # A seed and its text have 16 bytes.
    assert sum(map(len, rows["numbers"].to_pylist())) < 6.5 * len(seeds)
    order = np.argsort(seeds, kind="stable")
    numbers, data = unpack(rows, 2)
    assert (numbers == np.stack([seeds, docs])[:, order]).all() and data.tobytes() == b"".join(strings.take(order).to_pylist())
    assert pack(np.zeros(0, np.uint64), np.zeros((2, 0), np.int64), strings[:0], splitters).num_rows == 0


def test_all_given_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    assert sorted(map(tuple, jobs.repeated_substrings(spark, root).collect()), key=repr) == plain(rows)
