"""The conversation trie on made-up turns, and its list ranking on shuffled lists."""

import hashlib
import random

import pytest

from mailflow.llm import tries

TURNS = "conv_id long, turn long, role string, text string, node string, slice long"


def digest(*ids):
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def trie(spark, rows, ids=None):
    turns = spark.createDataFrame([(*r, "clash", 7) for r in rows], TURNS)
    more = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return [tuple(r) for r in tries.build_trie(turns, more).orderBy("position").collect()]


def test_shared_first_turns(spark):
    # Made-up turns; 'é' has two bytes.
    rows = [(3, 1, "user", "hé"), (3, 2, "bot", "yes"), (5, 1, "user", "hé"), (5, 2, "bot", "no"), (8, 9, "user", "hé"),
            (9, None, None, None), (9, 1, "user", "hé"), (None, 1, "user", "hé")]
    assert trie(spark, rows, [1, 3, None]) == [
        (1, 0, None, 5, 2, 3, 6, digest(1), 1), (3, 1, 1, 3, 2, 2, 6, digest(8), 2), (3, 2, 3, 1, 0, 1, 0, digest(3), 3),
        (5, 2, 3, 1, 0, 1, 0, digest(5), 4), (9, 1, 1, 1, 1, 1, 0, digest(), 5), (9, 2, 9, 1, 0, 1, 0, digest(9), 6)]


def test_no_turns_at_all(spark):
    assert trie(spark, []) == []
    assert trie(spark, [], [4]) == [(4, 0, None, 1, 0, 1, 0, digest(4), 1)]


def test_long_and_repeated_conversations(spark, monkeypatch):
    monkeypatch.setattr(tries, "ID_SPAN", 4)
    rows = [(c, t, "user", f"turn {t}") for c in range(30) for t in range(40)]
    found = trie(spark, rows)
    assert [r[1] for r in found] == list(range(41)) and {r[3] for r in found} == {30}
    assert found[-1][7] == digest(*range(30)) and {r[7] for r in found[:-1]} == {digest()}


@pytest.mark.parametrize("last", [1 << 16, 20])
def test_ranks_of_a_shuffled_list(spark, monkeypatch, last):
    monkeypatch.setattr(tries, "LAST_ARCS", last)
    arcs = random.Random(1).sample(range(10**6), 700)
    links = [(a, b, 1, a % 7, a % 3) for a, b in zip(arcs, [*arcs[1:], -5])]
    got = tries.rank_list(spark.createDataFrame(links, "arc long, following long, steps long, leaves long, saved long")).collect()
    leaves, saved, want = 0, 0, []
    for i, a in enumerate(arcs, 1):
        leaves, saved = leaves + a % 7, saved + a % 3
        want.append((a, i, leaves, saved))
    assert sorted(map(tuple, got)) == sorted(want)
