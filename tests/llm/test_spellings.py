"""Spelling variants against comparing every two words."""

import random

import pytest

from mailflow.llm import spellings
from tests.llm.odd_rows import documents


def near(a, b):
    """One inserted, deleted or replaced letter apart."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at:] == b[at + 1 :] or (len(a) == len(b) and a[at + 1 :] == b[at + 1 :])


def plain(counts, ratio=5):
    """Rows of the grouping by comparing all words."""
    close = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {}
    for w, others in close.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= ratio * counts[w] else None
    rows = []
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, counts[w], len(close[w]), counts.get(form[w])))
    return sorted(rows, key=repr)


def made_up_words(rng, letters, n):
    words = {"".join(rng.choices(letters, k=rng.randint(6, 11))) for _ in range(n)}
    for w in sorted(words)[: n // 2]:
        at = rng.randrange(len(w))
        words |= {w[:at] + rng.choice(["", "ü", w[at] + "b"]) + w[at + 1 :], w + "a", "b" + w}
    return sorted(w for w in words if len(w) >= 6)


@pytest.mark.parametrize("part", [4096, 20])
def test_same_as_comparing_all(spark, monkeypatch, part):
    monkeypatch.setattr(spellings, "LIST_PART", part)
    rng = random.Random(6)
    counts = {w: rng.choice([5, 7, 25, 26, 130, 700, 4000]) for letters, n in (("abé", 150), ("abcdefghijklm", 300), ("ab", 60))
              for w in made_up_words(rng, letters, n)}
    counts |= {"a" * 3000: 9, "a" * 3001: 50}
    words = spark.createDataFrame([(w, n, "own") for w, n in counts.items()], "word string, n long, gram string").repartition(4)
    assert sorted(map(tuple, spellings.group_variants(words).collect()), key=repr) == plain(counts)


def test_a_near_word_has_one_of_the_rarest_grams():
    rng = random.Random(7)
    words = made_up_words(rng, "abcd", 200)
    grams = {w[i : i + k] for w in words for k in range(2, 6) for i in range(len(w) - k + 1)}
    for frequent in ({}, dict.fromkeys(sorted(grams)[::2], 3), dict.fromkeys(grams, 1)):
        rarest = {w: {gram for _, gram in spellings.rarest_grams(w, frequent)} for w in words}
        assert all(rarest[a] & rarest[b] for a in words for b in words if near(a, b))


def test_masks_of_near_words_are_close():
    words = made_up_words(random.Random(8), "abcdéz", 200)
    for a in words:
        for b in words:
            if near(a, b):
                letters, pairs = (x ^ y for x, y in zip(spellings.masks(a), spellings.masks(b)))
                assert letters.bit_count() <= 2 and pairs.bit_count() <= 4


def test_words_of_odd_texts(spark):
    texts = [None, "", "Straße straße STRASSE", "Ünïcode×÷ünïcode Ünïcode", "plainer " * 20_000, "short a b", "naïveté1naïveté"]
    counted = spellings.count_words(documents(spark, texts, extra="word"), min_count=1)
    # ß and é lie in the range of letters; Ü is not lower-cased.
    assert sorted(map(tuple, counted.collect())) == sorted(
        {"straße": 2, "strasse": 1, "Ünïcode×÷ünïcode": 1, "Ünïcode": 1, "plainer": 20_000, "naïveté": 2}.items())
    assert spellings.group_variants(counted.limit(0)).count() == 0
