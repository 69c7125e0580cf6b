"""Spelling variants: words that differ in one letter, found by an index of variable-length grams.

A gram of two letters that very many words have says little, so it grows letter by letter until few words have
it or it is ``LONGEST`` long.  Each word has one gram for each of its letters, and a single edit can only change
those that reach over its place.  The most that can be at one place bounds how many grams two close words may
not share; hence it is enough to merge the lists of that many and one more of each word's rarest grams, and
to compare the words that meet there.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailflow.session import reliable_checkpoint

SHORTEST, LONGEST = 2, 5
#: A gram is frequent if more than this share of all places of grams are its own, so there are never more than 50,000 of them.
FREQUENT = 1 / 50_000
#: Words of a gram's list that a task compares with the whole list.
LIST_PART = 4_096
#: Pairs whose masks are compared at a time.
PAIRS = 1 << 20
#: Different words that a task counts before it passes the counts on.
HELD_WORDS = 500_000
END = "$"

#: Runs of A-Z, a-z and U+00C0 to U+00FF in UTF-8, once A-Z are lower-cased.
_RUN = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")


def runs(text: bytes) -> list[bytes]:
    """The words of a text in order, with A-Z as a-z."""
    return _RUN.findall(text.lower())


def count_words(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n`` for each word of the column ``text`` that has ``min_length`` letters and stands there ``min_count`` times.

    A word is a longest run of letters from A-Z, a-z and U+00C0 to U+00FF, with A-Z lower-cased.  A null text has none.
    """
    def rows(counts):
        words = {w: n for w, n in counts.items() if len(w) >= min_length}
        return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])

    def count(batches):
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column("text").cast(pa.large_binary()):
                counts.update(runs(text.as_py() or b""))
                if len(counts) >= HELD_WORDS:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    counted = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.where((F.length("word") >= min_length) & (F.col("n") >= min_count))


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """The frequent grams of ``words`` with the number of their places, which has a bound whatever the number of words."""
    ended = F.concat("word", F.lit(END))
    grams = words.select(F.explode(F.flatten(F.array(*[
        F.transform(F.sequence(F.lit(1), F.greatest(F.length(ended) - (size - 1), F.lit(1))), lambda i, size=size: F.substr(ended, i, F.lit(size)))
        for size in range(SHORTEST, LONGEST + 1)]))).alias("gram")).groupBy("gram").agg(F.count("*").alias("places"))
    grams = reliable_checkpoint(grams)
    total = grams.agg(F.sum("places")).first()[0] or 0
    return {r.gram: r.places for r in grams.where(F.col("places") > total * FREQUENT).collect()}


def rarest_grams(word: str, frequent: dict[str, int]) -> list[tuple[int, str]]:
    """So many of the word's grams, rarest first, that any word one edit away has one of them among its own.

    Each comes with the number of its places if it is frequent, else 0.  Grams that a word has several times are numbered.
    """
    ended = word + END
    reaches, found, seen = [0] * (len(ended) + 1), [], Counter()
    for at in range(len(ended) - SHORTEST + 1):
        size = SHORTEST
        while size < LONGEST and at + size < len(ended) and ended[at : at + size] in frequent:
            size += 1
        gram = ended[at : at + size]
        reaches[at] += 1
        reaches[at + size] -= 1
        seen[gram] += 1
        found.append((frequent.get(gram, 0), gram, seen[gram]))
    affected = most = 0
    for change in reaches:
        affected += change
        most = max(most, affected)
    return [(places, f"{gram}{count}") for places, gram, count in sorted(found)[: most + 1]]


def masks(word: str) -> tuple[int, int]:
    """64 bits for the letters, and 64 for the pairs of letters, that stand an odd number of times in ``word``.

    One edit flips at most two of the first and four of the second.
    """
    letters = pairs = before = 0
    for letter in map(ord, word):
        letters ^= 1 << (letter & 63)
        pairs ^= 1 << ((before * 37 + letter) % 61)
        before = letter
    return letters, pairs


def _close_pairs(lists: pa.Table):
    """Pairs of words, the earlier one first, that stand in one list and whose masks are close.  The lists come one after the other."""
    letters, letter_pairs = lists["letters"].to_numpy(), lists["pairs"].to_numpy()
    own = lists["own"].to_numpy(zero_copy_only=False)
    keys = np.stack([lists["gram"].to_numpy(), lists["part"].to_numpy()])
    cuts = np.r_[0, np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1, lists.num_rows]
    words, places = lists["word"].combine_chunks(), lists["n"].combine_chunks()
    found, held = [], 0

    def rows():
        left, right = (np.concatenate(side) for side in zip(*found))
        return pa.RecordBatch.from_arrays([words.take(left), places.take(left), words.take(right), places.take(right)],
                                          ["word", "n", "near", "near_n"])

    for start, end in zip(cuts[:-1], cuts[1:]):
        some = start + np.flatnonzero(own[start:end]) if end - start > 1 else []
        step = max(1, PAIRS // (end - start))
        for at in range(0, len(some), step):
            i, j = np.nonzero(np.bitwise_count(letters[some[at : at + step], None] ^ letters[start:end]) <= 2)
            i, j = some[at + i], start + j
            i, j = i[i < j], j[i < j]
            close = np.bitwise_count(letter_pairs[i] ^ letter_pairs[j]) <= 4
            found.append((i[close], j[close]))
            held += len(found[-1][0])
            if held > PAIRS // 8:
                yield rows()
                found, held = [], 0
    if held:
        yield rows()


def _merge(batches):
    """``_close_pairs`` of whole lists, of about a batch at a time."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table]).combine_chunks()
        gram, part = held["gram"].to_numpy(), held["part"].to_numpy()
        # The last list may go on in the next batch.
        last = int(np.argmax((gram == gram[-1]) & (part == part[-1]))) if len(gram) else 0
        if last:
            yield from _close_pairs(held[:last])
            held = held[last:]
    if held is not None:
        yield from _close_pairs(held)


def near_words(words: DataFrame) -> DataFrame:
    """Each two words of ``words`` (``word``, ``n``) that are one inserted, deleted or replaced letter apart, both ways round.

    Columns: ``word``, ``n``, ``near`` and ``near_n``.  Words need at least ``LONGEST`` + 1 letters.
    """
    frequent = frequent_grams(words)

    def index(batches):
        for batch in batches:
            words = batch.column("word").to_pylist()
            found = [rarest_grams(w, frequent) for w in words]
            rows = pa.array(np.repeat(np.arange(len(words)), [len(f) for f in found]))
            letters, pairs = np.array([masks(w) for w in words], np.uint64).reshape(-1, 2).T.view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([gram for f in found for _, gram in f], pa.string()),
                 pa.array([-(-places // LIST_PART) or 1 for f in found for places, _ in f], pa.int64()),
                 *(column.take(rows) for column in (batch.column("word"), batch.column("n"), pa.array(letters), pa.array(pairs)))],
                ["gram", "parts", "word", "n", "letters", "pairs"])

    indexed = words.select("word", "n").mapInArrow(index, "gram string, parts long, word string, n long, letters long, pairs long")
    # A long list is dealt into parts, and each part meets the whole list.
    lists = indexed.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).select(
        F.xxhash64("gram").alias("gram"), "part", "word", "n", "letters", "pairs", (F.pmod(F.xxhash64("word"), F.col("parts")) == F.col("part")).alias("own"))
    pairs = (lists.repartition("gram", "part").sortWithinPartitions("gram", "part", "word").mapInArrow(_merge, "word string, n long, near string, near_n long")
             .where(F.levenshtein("word", "near", 1) == 1).distinct())
    return pairs.select(F.inline(F.array(F.struct("word", "n", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))))


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """The common form of each word of ``words`` (``word``, ``n``; each word once and with six letters or more).

    A word's ``form`` is the most frequent of its near words (ties: the first in code-point order) if it is at least ``ratio`` times
    as frequent.  ``root`` is where the forms lead to, or the word itself.  Also gives ``n``, ``n_near`` (the number of near words)
    and ``form_n``.  An empty table gives no rows; other columns are ignored.
    """
    words = reliable_checkpoint(words.select("word", "n"))
    best = near_words(words).groupBy(F.col("word").alias("of")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    known = words.join(best, F.col("word") == F.col("of"), "left").withColumn("form_n", -F.col("best.rank"))
    accepted = F.col("form_n") >= ratio * F.col("n")
    known = reliable_checkpoint(known.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                             F.when(accepted, F.col("best.near")).alias("form"), F.when(accepted, F.col("form_n")).alias("form_n")))
    # Each step doubles the way, and every form is far more frequent than the word before it, so a few steps reach all roots.
    steps = reliable_checkpoint(known.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("word").alias("at"), F.col("root").alias("onward"))
        steps = reliable_checkpoint(steps.join(further, F.col("root") == F.col("at"), "left").select(
            "word", F.coalesce("onward", "root").alias("root"), F.col("onward").isNotNull().alias("moved")))
        if steps.where("moved").isEmpty():
            break
    roots = steps.select(F.col("word").alias("at"), "root")
    return known.join(roots, F.col("word") == F.col("at"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
