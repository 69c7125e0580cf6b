"""Benchmark decontamination: find test items that stand in training texts.

The items form an inverted index with BM25 weights.  Every passage of every text is a query against it, answered by
block-max WAND: items of similar length are kept in blocks, and the posting list of a word names the blocks that have it,
with its highest weight in each.  A passage walks through the lists of its own words alone and goes from pivot to pivot,
the next block that those words could lift to a threshold.  Only blocks whose own highest weights reach it are scored item
by item.  An item's threshold is the least that a passage can score that holds the wanted share of its question, so
retrieval loses nothing.  What is retrieved is verified on runs of five words of question and answer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailflow.llm import textbytes as tb

RUN = 5
BLOCK_ITEMS = 16
#: Ratio of the longest to the shortest items that share passages.
SPREAD = 1.15
#: Postings of the index that one pass over the texts uses.
PASS_POSTINGS = 1_000_000
#: Words of passages that are looked up at once.
STEP_WORDS = 250_000
#: The table of words has at most two to the power of this many slots.
SLOT_BITS = 22
K1, B = 1.2, 0.75

MATCH = "struct<item_id:long,score:double,question_overlap:double,answer_overlap:double>"


def _words(texts: list[str | None]) -> list[np.ndarray]:
    """Hashes of the words of each text."""
    out = []
    for block in tb.text_blocks(pa.array(texts, pa.string())):
        found = tb.words(block, tb.ALNUM)
        out += np.split(found.hashes, found.offsets[1:-1])
    return out


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count, end to end."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


class Postings:
    """Posting lists of items of similar length, whose blocks are numbered in the order of the items.

    Place k of the lists has the key word * blocks + block, the word's highest weight in that block and the first of its
    items' postings.  The list of word t starts at ``starts[t]``; a word after the last one has an empty list.
    """

    def __init__(self, first: int, thresholds: np.ndarray, longest: int, n_words: int, item: np.ndarray, word: np.ndarray,
                 weight: np.ndarray):
        self.first, self.thresholds, self.longest = first, thresholds, longest
        self.lowest = np.minimum.reduceat(thresholds, np.arange(0, len(thresholds), BLOCK_ITEMS))
        order = np.argsort(word, kind="stable")
        self.items, self.weights = (item[order] - first).astype(np.int32), weight[order].astype(np.float32)
        keys = word[order] * len(self.lowest) + self.items // BLOCK_ITEMS
        heads = np.flatnonzero(np.r_[True, np.diff(keys) != 0])
        self.keys, self.heads = keys[heads], np.r_[heads, len(keys)]
        self.ceilings = np.maximum.reduceat(self.weights, heads)
        self.starts = np.searchsorted(self.keys, np.arange(n_words + 2) * len(self.lowest))
        self.tops = np.zeros(n_words + 1, np.float32)
        listed = np.flatnonzero(np.diff(self.starts))
        self.tops[listed] = np.maximum.reduceat(self.ceilings, self.starts[listed])

    def retrieve(self, term: np.ndarray, first: np.ndarray, last: np.ndarray):
        """Passages ``term[first:last]`` and items that score their threshold, with the scores, in batches."""
        bound, least = np.r_[0, np.cumsum(self.tops[term], dtype=np.float64)], self.lowest.min()
        hopeful = np.flatnonzero(bound[last] - bound[first] >= least)
        step = max(1, STEP_WORDS // (2 * self.longest))
        for at in range(0, len(hopeful), step):
            some = hopeful[at : at + step]
            for row, item, score in self._walk(term, first[some], last[some], least):
                yield some[row], item, score

    def _walk(self, term: np.ndarray, first: np.ndarray, last: np.ndarray, least: float):
        blocks = len(self.lowest)
        row, word = np.repeat(np.arange(len(first)), last - first), term[_ranges(first, last - first)]
        cursor = self.starts[word]
        left = cursor < self.starts[word + 1]
        while left.any():
            row, word, cursor = row[left], word[left], cursor[left]
            block = self.keys[cursor] - word * blocks
            order = np.argsort(row * blocks + block, kind="stable")
            row, word, cursor, block = row[order], word[order], cursor[order], block[order]
            # The pivot is the first block up to which the highest weights of the lists add up to a threshold.
            total = np.r_[0, np.cumsum(self.tops[word], dtype=np.float64)]
            reached = np.flatnonzero(total[1:] - total[np.searchsorted(row, row)] >= least)
            rows, place = np.unique(row[reached], return_index=True)
            pivots = np.full(len(first), -1)
            pivots[rows] = block[reached[place]]
            pivot = pivots[row]
            behind = np.flatnonzero(block < pivot)
            cursor[behind] = np.searchsorted(self.keys, word[behind] * blocks + pivot[behind])
            here = np.flatnonzero(self.keys[np.minimum(cursor, len(self.keys) - 1)] == word * blocks + pivot)
            ceiling = np.bincount(row[here], self.ceilings[cursor[here]], minlength=len(first))
            good = here[(ceiling >= self.lowest[pivots])[row[here]]]
            if len(good):
                yield self._scores(row[good], cursor[good], pivots)
            cursor[here] += 1
            left = (cursor < self.starts[word + 1]) & (pivot >= 0)

    def _scores(self, row: np.ndarray, cursor: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows, items and scores of the items of each row's pivot that reach their own threshold."""
        rows, own = np.unique(row, return_inverse=True)
        counts = self.heads[cursor + 1] - self.heads[cursor]
        place = _ranges(self.heads[cursor], counts)
        scores = np.bincount(np.repeat(own, counts) * BLOCK_ITEMS + self.items[place] % BLOCK_ITEMS, self.weights[place],
                             minlength=len(rows) * BLOCK_ITEMS)
        met = np.flatnonzero(scores)
        item = pivots[rows[met // BLOCK_ITEMS]] * BLOCK_ITEMS + met % BLOCK_ITEMS
        enough = scores[met] >= self.thresholds[item]
        return rows[met // BLOCK_ITEMS][enough], self.first + item[enough], scores[met][enough]


class ItemIndex:
    """BM25 index of test items, given as ids, questions and answers (null or empty: none)."""

    def __init__(self, ids: list[int], questions: list[str | None], answers: list[str | None], min_overlap: float):
        asked, answered = _words(questions), _words(answers)
        # A question shorter than one run can't be told from ordinary text.
        keep = [i for i, q in enumerate(asked) if len(q) >= RUN and ids[i] is not None]
        keep.sort(key=lambda i: len(asked[i]) + len(answered[i]))
        self.ids = np.array([ids[i] for i in keep], np.int64)
        self.answers = [answered[i] for i in keep]
        self.min_overlap = min_overlap
        asked = [asked[i] for i in keep]
        texts = [np.r_[q, a] for q, a in zip(asked, self.answers)]
        self.words = np.unique(np.concatenate(texts)) if texts else np.zeros(0, np.uint64)
        self.padded = np.r_[self.words, np.uint64(0)]
        self.slots = np.full(1 << min(SLOT_BITS, max(10, 6 + len(self.words).bit_length())), len(self.words), np.int32)
        self.slots[(self.words & np.uint64(len(self.slots) - 1)).astype(np.int64)] = np.arange(len(self.words))
        runs = [np.unique(tb.run_hashes(q, RUN)) for q in asked]
        self.run_counts = np.array([len(r) for r in runs], np.int64)
        owner = np.repeat(np.arange(len(runs)), self.run_counts)
        flat = np.concatenate(runs) if runs else np.zeros(0, np.uint64)
        order = np.argsort(flat, kind="stable")
        self.runs, self.run_items = flat[order], owner[order]

        self.postings = []
        if not texts:
            return
        size, n_words = np.array([len(t) for t in texts], np.int64), len(self.words)
        pairs, times = np.unique(np.repeat(np.arange(len(texts)), size) * n_words + np.searchsorted(self.words, np.concatenate(texts)),
                                 return_counts=True)
        item, word = pairs // n_words, pairs % n_words
        seen = np.bincount(word, minlength=n_words)
        rarity = np.log1p((len(texts) - seen + 0.5) / (seen + 0.5))
        weight = rarity[word] * times * (K1 + 1) / (times + K1 * (1 - B + B * size[item] / size.mean()))
        thresholds = np.zeros(len(texts))
        for i, question in enumerate(asked):
            each = np.sort(weight[np.searchsorted(pairs, i * n_words + np.searchsorted(self.words, question))])
            thresholds[i] = each[: int(np.ceil(min_overlap * self.run_counts[i]))].sum() * (1 - 1e-4)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(size, size[first] * SPREAD, "right"))
            part = slice(*np.searchsorted(item, (first, last)))
            self.postings.append(Postings(first, thresholds[first:last], int(size[last - 1]), n_words, item[part], word[part], weight[part]))
            first = last

    def search(self, found: tb.Words) -> dict[tuple[int, int], tuple[float, float, float | None]]:
        """Score and overlaps of the items that stand in the texts, by text and item."""
        out: dict[tuple[int, int], tuple[float, float, float | None]] = {}
        if not len(self.words) or not len(found.hashes):
            return out
        term = self._terms(found.hashes)
        runs = np.zeros(len(term), np.uint64)
        hashes, starts = tb.sequence_hashes(found, RUN)
        runs[starts] = hashes
        for part in self.postings:
            # Passages overlap by half, so that every item stands in one of them as a whole.
            counts = -(-found.counts() // part.longest)
            text = np.repeat(np.arange(len(counts)), counts)
            first = found.offsets[text] + _ranges(np.zeros(len(counts), np.int64), counts) * part.longest
            last = np.minimum(first + 2 * part.longest, found.offsets[text + 1])
            for passages, items, scores in part.retrieve(term, first, last):
                kept, own = np.unique(passages, return_inverse=True)
                spots = first[kept, None] + np.arange(2 * part.longest + 1 - RUN)
                inside = spots < last[kept, None] + 1 - RUN
                overlaps = self._overlaps(np.where(inside, runs[np.minimum(spots, len(runs) - 1)], 0), own, items)
                for passage, item, score, share in zip(passages, items, scores, overlaps):
                    key = int(text[passage]), int(item)
                    if share >= self.min_overlap and share > out.get(key, (0, 0))[1]:
                        answered = self._answered(found.hashes[first[passage] : last[passage]], item)
                        if answered is None or answered >= self.min_overlap:
                            out[key] = float(score), float(share), answered
        return out

    def _terms(self, hashes: np.ndarray) -> np.ndarray:
        """Row of each word in the index, or the row after the last for a word that no item has."""
        term = self.slots[(hashes & np.uint64(len(self.slots) - 1)).astype(np.int64)]
        # Words that share a slot with another one are looked up in the sorted list.
        unsure = np.flatnonzero((term < len(self.words)) & (self.padded[term] != hashes))
        place = np.searchsorted(self.words, hashes[unsure])
        term[unsure] = np.where(self.padded[place] == hashes[unsure], place, len(self.words))
        return term

    def _overlaps(self, runs: np.ndarray, rows: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Share of an item's question runs among the runs of a passage, for each pair of row and item."""
        low, high = (np.searchsorted(self.runs, runs.ravel(), side) for side in ("left", "right"))
        hits = np.flatnonzero(high > low)
        times = (high - low)[hits]
        place = np.repeat(low[hits], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        # A place in the index is one run of one item; a passage counts it once.
        met = np.unique(np.repeat(hits // runs.shape[1], times) * len(self.runs) + place)
        pairs = np.sort(met // len(self.runs) * len(self.ids) + self.run_items[met % len(self.runs)])
        wanted = rows * len(self.ids) + items
        return (np.searchsorted(pairs, wanted, "right") - np.searchsorted(pairs, wanted, "left")) / self.run_counts[items]

    def _answered(self, passage: np.ndarray, item: int) -> float | None:
        """Share of the runs of the item's answer that the passage has; None without an answer."""
        answer = self.answers[item]
        k = min(RUN, len(answer))
        return float(np.isin(np.unique(tb.run_hashes(answer, k)), tb.run_hashes(passage, k)).mean()) if k else None


def _matches(index: ItemIndex) -> Column:
    """The items of the index that stand in ``text``, as an array."""

    @F.arrow_udf(f"array<{MATCH}>")
    def match(texts: pa.Array) -> pa.Array:
        out: list[list[dict]] = []
        for block in tb.text_blocks(texts):
            lists: list[list[dict]] = [[] for _ in range(len(block))]
            for (text, item), (score, question, answer) in index.search(tb.words(block, tb.ALNUM)).items():
                lists[text].append({"item_id": int(index.ids[item]), "score": score, "question_overlap": question,
                                    "answer_overlap": answer})
            out += lists
        kind = pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("question_overlap", pa.float64()),
                          ("answer_overlap", pa.float64())])
        return pa.array(out, pa.list_(kind))

    return match("text")


def _indexes(items: DataFrame, min_overlap: float):
    """Indexes over parts of the items, each small enough to send to every task."""
    answer = F.col("answer") if "answer" in items.columns else F.lit(None).cast("string")
    items = items.select("item_id", "question", answer.alias("answer"))
    # An item has a posting for each of its words at most.
    words = items.agg(F.sum(F.size(F.split(F.concat_ws(" ", "question", "answer"), r"[\x00-/:-@\[-`{-\x7f]+")))).first()[0] or 0
    parts = 1 + words // PASS_POSTINGS
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(parts)) == part).orderBy("item_id", "question").toArrow()
        yield ItemIndex(*(rows[c].to_pylist() for c in ("item_id", "question", "answer")), min_overlap)


def find_leaks(docs: DataFrame, items: DataFrame, min_overlap: float = 0.8) -> DataFrame:
    """Test items that stand in texts: ``doc_id``, ``item_id``, ``score``, ``question_overlap``, ``answer_overlap``.

    ``docs`` has ``doc_id`` and ``text``; ``items`` has ``item_id`` (long), ``question`` and, if there are any,
    ``answer``.  An item is found where one passage holds at least ``min_overlap`` of its question's runs of
    five words and as much of its answer, if it has one.  Questions of fewer than five words and items
    without an id are not looked for.  Texts that are null or empty hold nothing; repeated rows of ``docs`` are
    reported each.  Other columns are ignored.
    """
    found = None
    for index in _indexes(items, min_overlap):
        part = docs.select("doc_id", F.explode(_matches(index)).alias("leak")).select("doc_id", "leak.*")
        found = part if found is None else found.union(part)
    return found


def drop_leaks(docs: DataFrame, items: DataFrame, min_overlap: float = 0.8) -> DataFrame:
    """``docs`` without the rows whose text holds an item, by the rules of ``find_leaks``."""
    for index in _indexes(items, min_overlap):
        docs = docs.where(F.size(_matches(index)) == 0)
    return docs
