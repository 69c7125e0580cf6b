"""KD-tree search against scores of all vectors."""

import os

import numpy as np

from mailflow.llm import jobs, nearest


def plain(vectors, queries, k):
    """Best rows by comparing every query with every vector."""
    out = []
    for own, query in queries:
        scored = sorted((-sum(int(a) * int(b) for a, b in zip(query, v)), i) for i, v in vectors
                        if i != own and len(v) == len(query))
        out += [(own, rank + 1, i, -score) for rank, (score, i) in enumerate(scored[:k])]
    return sorted(out)


def test_same_as_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 9)
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-300, 300, 6).tolist()) for i in range(900)]
    rows += [(1000 + i, [7, 7, 7, 7, 7, 7]) for i in range(600)] + [(5000, [2**31 - 1] * 3), (5001, [-5, 2**30, 1]), (5002, [4])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<int>").repartition(3)
    queries = [r for r in rows if r[0] % 50 == 0 or r[0] > 4000]
    asked = spark.createDataFrame(queries, df.schema)
    got = nearest.search_trees(nearest.build_trees(df), asked, 5)
    assert sorted(map(tuple, got.collect())) == plain(rows, queries, 5)
    assert nearest.search_trees(nearest.build_trees(df.limit(0)), asked, 5).count() == 0
    assert nearest.search_trees(nearest.build_trees(df), asked.limit(0), 5).count() == 0


def test_tree_has_tight_boxes_and_all_vectors():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-99, 99, (3000, 4)).astype(np.int32)
    tree = nearest.Tree.build(np.arange(3000), vectors)
    assert sorted(tree.ids) == list(range(3000)) and (vectors[tree.ids] == tree.vectors).all()
    for i, (a, b) in enumerate(zip(tree.first, tree.last)):
        assert (tree.vectors[a:b].min(0) == tree.low[i]).all() and (tree.vectors[a:b].max(0) == tree.high[i]).all()


def test_query_takes_odd_vectors(spark, tmp_path):
    rows = [(0, [0.5, -0.001], "a"), (1, [1.0, 1.0], "b"), (2, None, "c"), (3, [float("nan"), 1.0], "d"), (4, [None, 1.0], "e"),
            (5, [float("inf"), 0.0], "f"), (50, [1e30, 0.0], "g"), (None, [1.0, 1.0], "h"), (7, [], "i"), (8, [1e7, 0.0], "j"), (1, [1.0, 1.0], "b")]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = sorted(map(tuple, jobs.nearest_vectors(spark, str(tmp_path)).collect()))
    most = 2**62 - 1
    assert got == [(0, 1, 50, most), (0, 2, 8, 128 * 2_560_000_000), (0, 3, 1, 128 * 256 - 256), (0, 4, 1, 128 * 256 - 256),
                   (50, 1, 0, most), (50, 2, 1, most), (50, 3, 1, most), (50, 4, 8, most)]


def test_all_given_vectors(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = [(r.vec_id, np.floor(np.array(r.embedding, float) * 256).astype(int))
            for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()]
    got = sorted(map(tuple, jobs.nearest_vectors(spark, root).collect()))
    assert got == plain(rows, [r for r in rows if r[0] % 50 == 0], 5)
