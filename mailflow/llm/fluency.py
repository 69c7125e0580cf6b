"""Fluency score of texts: masked pseudo-likelihood of a small bidirectional network.

The network predicts every word from the two words on each side of it, down a tree: each of three
steps chooses one of 32 branches.  The most frequent words have a leaf of the tree each.  The
others share leaves by their ending and hash; there a word's probability is also multiplied by its share of
the leaf, for which the words of all texts are counted in a table that grows with them.  The
network is trained in numpy on every word of all texts: in every round each task goes on from the
same weights over its own texts, and the results are averaged by the number of examples.  A text's
score is the sum of the logarithms over all its words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailflow.llm import textbytes as tb
from mailflow.session import reliable_checkpoint

REACH = 2
#: Branches of every node, and leaves below one branch of the root.
FAN = 32
BELOW = FAN * FAN
#: Branches of the root for words with a leaf of their own, and for words that share leaves.
OWN, ENDINGS = 24, 8
LEAVES = FAN * BELOW
#: A neighbour counts by the node above its leaf; this one stands beyond the text.
OUTSIDE = LEAVES // FAN
HIDDEN = 16
BATCH = 4_096
#: Distinct words that a task gathers from its blocks before it sends their counts.
COUNTED_WORDS = 1_000_000
#: Words of all texts for each group that looks counts up.
GROUP_WORDS = 1 << 23
#: Fewest of these groups.
MIN_GROUPS = 32


def _words(block: tb.Block) -> tb.Words:
    """Words of the block; the low 13 bits of each hash are the shared leaf of its word: ending, then hash."""
    found = tb.words(block, tb.SPACED)
    data = tb.LOWER[block.data]
    last, before = data[found.ends - 1].astype(np.uint64), data[np.maximum(found.ends - 2, found.starts)].astype(np.uint64)
    ending = (last * np.uint64(31) + before) % np.uint64(ENDINGS)
    found.hashes = (found.hashes & ~np.uint64((ENDINGS - 1) * BELOW)) | (ending * np.uint64(BELOW))
    return found


@dataclass
class WordClasses:
    """Sorted hashes of the frequent words with the leaf of each, and how many words every leaf has in all texts."""

    frequent: np.ndarray
    own: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame) -> WordClasses:
        top = counts.orderBy(F.desc("n"), "word").limit(OWN * BELOW).toArrow()
        frequent, times = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
        # The most frequent words lie below different nodes, so neighbours tell them apart.
        high, nodes = np.divmod(np.arange(len(frequent)), OWN * FAN)
        own, sizes = nodes % OWN * BELOW + nodes // OWN * FAN + high, np.ones(LEAVES)
        sizes[own] = times
        # One more of each, and one for words that were not counted, so that every word has a share.
        shared = F.col("word").bitwiseAND(F.lit(ENDINGS * BELOW - 1))
        for leaf, total in counts.groupBy(shared).agg(F.sum(F.col("n") + 1)).collect():
            sizes[OWN * BELOW + leaf] += total
        np.subtract.at(sizes, cls.shared(frequent), times + 1)
        order = np.argsort(frequent)
        return cls(frequent[order], own[order], sizes)

    @staticmethod
    def shared(hashes: np.ndarray) -> np.ndarray:
        return OWN * BELOW + (hashes & np.uint64(ENDINGS * BELOW - 1)).astype(np.int64)

    def leaves(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.frequent):
            return self.shared(hashes)
        place = np.minimum(np.searchsorted(self.frequent, hashes), len(self.frequent) - 1)
        return np.where(self.frequent[place] == hashes, self.own[place], self.shared(hashes))

    def shares(self) -> list[np.ndarray]:
        """For each step, the logarithm of every branch's share of the words at its node."""
        sizes = [self.sizes.reshape(-1, FAN ** (2 - step)).sum(1).reshape(-1, FAN) for step in range(3)]
        return [np.log(n / n.sum(1, keepdims=True)).astype(np.float32) for n in sizes]


def _softmax(logits: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Turn logits into probabilities in place, and return the logarithm of the target's one."""
    logits -= logits.max(1, keepdims=True)
    chosen = logits[np.arange(len(target)), target]
    np.exp(logits, out=logits)
    total = logits.sum(1, keepdims=True)
    logits /= total
    return chosen - np.log(total[:, 0])


def _add_rows(total: np.ndarray, places: np.ndarray, rows: np.ndarray) -> None:
    """Add each row to its place in the total."""
    if len(total) <= FAN:
        total += (places == np.arange(len(total))[:, None]).astype(np.float32) @ rows
        return
    order = np.argsort(places.astype(np.int16), kind="stable")
    places = places[order]
    first = np.flatnonzero(np.r_[True, places[1:] != places[:-1]])
    total[places[first]] += np.add.reduceat(rows[order], first, axis=0)


class Network:
    """What neighbours and the node reached so far add to the hidden layer, and weights from there to the branches.

    Branches start from their shares of all words, which the context then shifts.
    """

    shapes = ((2 * REACH, OUTSIDE + 1, HIDDEN), (1, HIDDEN), (FAN, HIDDEN), (FAN * FAN, HIDDEN), (3, HIDDEN, FAN))

    def __init__(self, words: WordClasses, flat: np.ndarray | None = None):
        if flat is None:
            flat = np.random.default_rng(11).normal(0, 0.1, sum(map(np.prod, self.shapes)))
        self.words, self.flat, self.shares = words, flat.astype(np.float32), words.shares()
        self.near, *self.nodes, self.branches = self._parts(self.flat)

    def _parts(self, flat: np.ndarray) -> list[np.ndarray]:
        cuts = np.cumsum([np.prod(s) for s in self.shapes])[:-1]
        return [part.reshape(s) for part, s in zip(np.split(flat, cuts), self.shapes)]

    def _steps(self, context: np.ndarray, target: np.ndarray):
        """For each step: node, branch taken, hidden layer, probabilities of the branches, logarithm of the one taken."""
        around = sum(self.near[j].take(context[:, j], 0) for j in range(2 * REACH))
        for step in range(3):
            node, branch = np.divmod(target // FAN ** (2 - step), FAN)
            hidden = np.maximum(around + self.nodes[step].take(node, 0), 0)
            chances = hidden @ self.branches[step]
            chances += self.shares[step].take(node, 0)
            logs = _softmax(chances, branch)
            yield node, branch, hidden, chances, logs

    def logs(self, context: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Logarithm of the probability of each target leaf between its neighbours."""
        return sum(logs for *_, logs in self._steps(context, target))

    def gradient(self, context: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Slope of the mean of the negative logarithms."""
        slope = np.zeros_like(self.flat)
        near, *nodes, branches = self._parts(slope)
        back = np.zeros((len(target), HIDDEN), np.float32)
        for step, (node, branch, hidden, error, _) in enumerate(self._steps(context, target)):
            error[np.arange(len(target)), branch] -= 1
            error /= len(target)
            branches[step] = hidden.T @ error
            own = (error @ self.branches[step].T) * (hidden > 0)
            _add_rows(nodes[step], node, own)
            back += own
        for j in range(2 * REACH):
            _add_rows(near[j], context[:, j], back)
        return slope


def _examples(block: tb.Block, words: WordClasses) -> tuple[tb.Words, np.ndarray, np.ndarray]:
    """Words, neighbouring nodes and own leaf of each word."""
    found = _words(block)
    leaves = words.leaves(found.hashes)
    text = np.repeat(np.arange(len(block)), found.counts())
    at = np.arange(len(leaves)) + REACH * (text + 1)
    padded = np.full(len(leaves) + REACH * (len(block) + 1), OUTSIDE)
    padded[at] = leaves // FAN
    context = np.stack([padded[at + j] for j in range(-REACH, REACH + 1) if j], axis=1) if len(at) else np.zeros((0, 2 * REACH), int)
    return found, context, leaves


def count_words(docs: DataFrame) -> DataFrame:
    """Hash of every distinct word of all texts, and how often it stands there: ``word``, ``n``."""
    def merged(waiting):
        words, place = np.unique(np.concatenate([w for w, _ in waiting]), return_inverse=True)
        times = np.bincount(place, np.concatenate([n for _, n in waiting]), len(words)).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(times)], ["word", "n"])

    def count(batches):
        waiting = []
        for batch in batches:
            for block in tb.text_blocks(batch.column("text")):
                waiting.append(np.unique(_words(block).hashes, return_counts=True))
                if sum(len(w) for w, _ in waiting) >= COUNTED_WORDS:
                    yield merged(waiting)
                    waiting = []
        if waiting:
            yield merged(waiting)

    found = docs.select("text").mapInArrow(count, "word long, n long")
    return reliable_checkpoint(found.groupBy("word").agg(F.sum("n").alias("n")))


def train(docs: DataFrame, words: WordClasses, rounds: int = 1, passes: int = 1, rate: float = 0.01) -> Network:
    """Train on every word of all texts ``passes`` times; each pass deals the words to ``rounds`` rounds in turn."""
    network = Network(words)
    for number in range(rounds * passes):
        def step(batches, start=network.flat, number=number):
            own, examples = Network(words, start.copy()), 0
            mean, spread, steps = np.zeros_like(own.flat), np.zeros_like(own.flat), 0
            for batch in batches:
                for block in tb.text_blocks(batch.column("text")):
                    _, context, target = _examples(block, words)
                    context, target = context[number % rounds :: rounds], target[number % rounds :: rounds]
                    for at in range(0, len(target), BATCH):
                        slope = own.gradient(context[at : at + BATCH], target[at : at + BATCH])
                        steps, examples = steps + 1, examples + len(target[at : at + BATCH])
                        mean += 0.1 * (slope - mean)
                        spread += 0.001 * (slope**2 - spread)
                        own.flat -= rate * (mean / (1 - 0.9**steps)) / (np.sqrt(spread / (1 - 0.999**steps)) + 1e-8)
            if examples:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(own.flat), dtype=np.int32)),
                                                  pa.array(own.flat.astype(np.float64) * examples),
                                                  pa.array(np.full(len(own.flat), examples))], ["place", "value", "n"])

        found = (docs.select("text").mapInArrow(step, "place int, value double, n long")
                 .groupBy("place").agg((F.sum("value") / F.sum("n")).alias("value")).toArrow())
        if found.num_rows:
            flat = np.zeros(len(network.flat))
            flat[found["place"].to_numpy()] = found["value"].to_numpy()
            network = Network(words, flat)
    return network


def _look_up(asked: pa.Table, counts: pa.Table) -> pa.Table:
    """Turn the hashes of each row into the logarithms of their counts and one more."""
    order = np.argsort(known := counts["word"].to_numpy().view(np.uint64))
    known, logs = np.r_[known[order], np.uint64(0)], np.r_[np.log1p(counts["n"].to_numpy()[order]), 0]

    def found(data: bytes) -> bytes:
        hashes = np.frombuffer(data, np.uint64)
        place = np.searchsorted(known[:-1], hashes)
        return np.where(known[place] == hashes, logs[place], 0).astype(np.float32).tobytes()

    values = pa.array([None if x is None else found(x) for x in asked["words"].to_pylist()], pa.binary())
    return asked.set_column(asked.column_names.index("words"), "words", values).drop_columns("bucket_key")


def _finish(rows: pa.Table) -> pa.Table:
    """Add the logarithms of the words' counts to the texts of one block."""
    head = rows.filter(rows["texts"].is_valid())
    doc_id, n_words, base = head["texts"].combine_chunks().flatten().flatten()
    parts = rows.filter(rows["words"].is_valid()).sort_by("bucket")
    logs = np.frombuffer(b"".join(parts["words"].to_pylist()), np.float32)
    owners = np.frombuffer(head["owners"][0].as_py(), np.int32)
    sums, sizes = base.to_numpy() + np.bincount(owners, logs, len(base)), n_words.to_numpy()
    return pa.table({"doc_id": doc_id, "n_words": n_words, "log_likelihood": sums,
                     "mean_log_likelihood": pa.array(sums / np.maximum(sizes, 1), mask=sizes == 0)})


def score_texts(docs: DataFrame, network: Network, counts: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_likelihood`` and ``mean_log_likelihood`` of every text, a row for each input row.

    ``counts`` are those of ``count_words`` that the network's words were made of.  A text that is null or has no words
    scores 0 in sum and null in the mean.  Other columns are ignored.

    Words that share a leaf look their counts up in groups by hash.  A block of texts sends each group one row with all its
    words there, and gets one back.
    """
    words, weights, kind = network.words, network.flat, docs.schema["doc_id"].dataType.simpleString()
    groups = max(MIN_GROUPS, int(words.sizes.sum()) // GROUP_WORDS)
    group_of = lambda hashes: (hashes >> np.uint64(13)) % np.uint64(groups)

    def score(batches):
        """A row for each group that a block asks, and one with the block's texts."""
        own = Network(words, weights)
        for batch in batches:
            for block in tb.text_blocks(batch.column("text")):
                found, context, target = _examples(block, words)
                logs = np.zeros(len(target) + 1)
                for at in range(0, len(target), BATCH):
                    part = slice(at, at + BATCH)
                    logs[1:][part] = own.logs(context[part], target[part])
                shared = np.flatnonzero(target >= OWN * BELOW)
                logs[1 + shared] -= np.log(words.sizes[target[shared]])
                total = np.cumsum(logs)
                bucket = group_of(found.hashes[shared]).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                shared, (asked, first) = shared[order], np.unique(bucket[order], return_index=True)
                ends = np.r_[first[1:], len(shared)]
                hashes = found.hashes[shared]
                owners = (np.searchsorted(found.offsets, shared, "right") - 1).astype(np.int32)
                number = batch.column("row")[block.rows.start].as_py()
                texts = pa.StructArray.from_arrays(
                    [batch.column("doc_id")[block.rows], pa.array(found.counts().astype(np.int64)),
                     pa.array(total[found.offsets[1:]] - total[found.offsets[:-1]])], ["doc_id", "n_words", "base"])
                texts = pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(asked) + 1, number)), pa.array(np.r_[asked, number % groups]),
                     pa.array([*(hashes[a:b].tobytes() for a, b in zip(first, ends)), None], pa.binary()),
                     pa.concat_arrays([pa.nulls(len(asked), texts.type), texts]),
                     pa.array([None] * len(asked) + [owners.tobytes()], pa.binary())],
                    ["block", "bucket", "words", "texts", "owners"])

    columns = f"block long, bucket long, words binary, texts array<struct<doc_id:{kind},n_words:long,base:double>>, owners binary"
    asked = (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(score, columns)
             .withColumn("bucket_key", F.col("bucket")))
    known = counts.withColumn("bucket_key", F.shiftrightunsigned("word", 13) % groups)
    return (asked.groupBy("bucket_key").cogroup(known.groupBy("bucket_key"))
            .applyInArrow(lambda a, b: _look_up(a, b) if len(a) else a.drop_columns("bucket_key"), columns)
            .groupBy("block").applyInArrow(
                _finish, f"doc_id {kind}, n_words long, log_likelihood double, mean_log_likelihood double"))


def score_corpus(docs: DataFrame) -> DataFrame:
    """Count the words of ``docs``, train on them and score them, as ``score_texts`` returns it."""
    counts = count_words(docs)
    return score_texts(docs, train(docs, WordClasses.of(counts)), counts)
