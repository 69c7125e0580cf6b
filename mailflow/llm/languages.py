"""Language identification with error-correcting output codes.

Every language gets a codeword.  For each bit a binary classifier over hashed letter
n-grams tells apart the languages whose bit is set from the others.  A text is given
the language whose codeword costs the least when each bit's margin is charged with the
logistic loss, so a few wrong bits do not change the answer.  Texts whose two nearest
codewords cost nearly the same are flagged as ambiguous.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailflow.llm import textbytes as tb
from mailflow.llm.columns import unused_name

UNKNOWN = "und"
BUCKET_BITS = 15
#: A text's evidence stops growing at this many letters.
FULL_EVIDENCE = 40
BLOCK_BYTES = 1 << 18

#: Small letters and non-ASCII bytes as they are, A-Z as a-z, all else a space.
LETTERS = tb.LOWER.copy()
LETTERS[:97] = np.where((np.arange(97) >= 65) & (np.arange(97) < 91), LETTERS[:97], 32)
LETTERS[123:128] = 32


def codewords(count: int, seed: int = 7) -> np.ndarray:
    """One row of +1 and -1 for each of ``count`` classes, with rows far apart.

    Up to four classes use every way to split them in two; more classes use the widest
    apart of a number of seeded random codes.
    """
    if count <= 4:
        splits = [s for s in itertools.product([1, -1], repeat=count) if s[:1] == (1,) and -1 in s]
        return np.array(splits, np.int8).reshape(len(splits), count).T
    rng, best, far = np.random.default_rng(seed), None, -1
    bits = 8 * int(np.ceil(np.log2(count)))
    for _ in range(200):
        code = np.where(rng.permuted(np.tile(np.arange(count) % 2, (bits, 1)), axis=1).T, 1, -1)
        apart = ((bits - code @ code.T) // 2)[np.triu_indices(count, 1)].min()
        if apart > far:
            best, far = code.astype(np.int8), apart
    return best


def _ngrams(letters: np.ndarray):
    """Bucket of every run of 2, 3 and 4 bytes, with the length of the run."""
    wide, window = letters.astype(np.uint32), np.zeros(len(letters), np.uint32)
    window[:] = wide
    for n in (2, 3, 4):
        window = (window[:-1] << np.uint32(8)) | wide[n - 1 :]
        yield n, ((window + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)


def _per_text(values: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """Sum of values over each text, where value i belongs to the n bytes from i on."""
    total = np.zeros(len(values) + 1)
    np.cumsum(values, out=total[1:])
    first = np.minimum(offsets[:-1], len(values))
    return total[np.maximum(np.minimum(offsets[1:] - n + 1, len(values)), first)] - total[first]


@dataclass
class LanguageModel:
    """What was learned: the languages, their codewords and the n-gram weights of each bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def decide(self, block: tb.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nearest language, its share of the belief and the margin to the next one, for each text."""
        letters = LETTERS[block.data]
        amount = _per_text(letters != 32, block.offsets, 1)
        margins = np.zeros((len(self.weights), len(block)))
        if len(letters) >= 4:
            for n, buckets in _ngrams(letters):
                for bit, weights in enumerate(self.weights):
                    margins[bit] += _per_text(weights[buckets], block.offsets, n)
        margins *= np.minimum(amount, FULL_EVIDENCE) / np.maximum(amount, 1) / 3
        loss = np.logaddexp(0, -self.codes[:, :, None] * margins[None]).sum(1)
        belief = np.exp(loss.min(0) - loss)
        belief /= belief.sum(0)
        order = np.sort(belief, axis=0)
        return loss.argmin(0), order[-1], order[-1] - (order[-2] if len(order) > 1 else 0)


def _count(batches):
    """For each language the n-gram buckets of its texts and how often each occurs."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for block in tb.text_blocks(batch.column("text"), BLOCK_BYTES):
            letters, own = LETTERS[block.data], np.repeat(langs[block.rows], np.diff(block.offsets))
            for lang in set(langs[block.rows]):
                part = letters[own == lang]
                if len(part) >= 4:
                    mine = counts.setdefault(lang, np.zeros(1 << BUCKET_BITS, np.int64))
                    for _, buckets in _ngrams(part):
                        mine += np.bincount(buckets, minlength=len(mine))
    for lang, mine in counts.items():
        seen = np.flatnonzero(mine)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen)), pa.array(seen.astype(np.int32)),
                                          pa.array(mine[seen])], ["lang", "bucket", "n"])


#: Rows that are learned from in each language, if it has as many.
LEAST_ROWS = 100


def learn_languages(labelled: DataFrame, max_rows: int = 20_000) -> LanguageModel:
    """Learn from rows with ``text`` and ``lang``; rows that lack either are left out.

    About ``max_rows`` rows are used, chosen by a hash of the text, the same in every run.  Languages share them evenly, and
    one with fewer rows than its part is used whole; a part is never under ``LEAST_ROWS``.  All languages weigh the same,
    however many texts each has.
    """
    labelled = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = sorted((n, lang) for lang, n in labelled.groupBy("lang").count().collect())
    limits, left = [], max_rows
    for i, (n, lang) in enumerate(sizes):
        part = max(LEAST_ROWS, left // (len(sizes) - i))
        limits.append((lang, int(np.ceil(min(1.0, part / n) * 1_000_000))))
        left -= min(n, part)
    limits = labelled.sparkSession.createDataFrame(limits, "lang string, below int")
    sample = (labelled.join(F.broadcast(limits), "lang")
              .where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("below")).select("text", "lang"))
    counts = sample.mapInArrow(_count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counts.toArrow()
    languages = sorted(set(table["lang"].to_pylist()))
    shares = np.zeros((len(languages), 1 << BUCKET_BITS))
    row = {lang: i for i, lang in enumerate(languages)}
    shares[[row[x] for x in table["lang"].to_pylist()], table["bucket"].to_numpy()] = table["n"].to_numpy()
    shares /= np.maximum(shares.sum(1, keepdims=True), 1)
    codes, floor = codewords(len(languages)), 1e-6
    side = lambda sign: (codes.T == sign).astype(float) @ shares / np.maximum((codes.T == sign).sum(1, keepdims=True), 1)
    weights = np.log(side(1) + floor) - np.log(side(-1) + floor)
    return LanguageModel(languages, codes, weights.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, min_margin: float = 0.1) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_ambiguous``; every other column stays.

    Only the column ``text`` is looked at.  A null text, one without letters, or a model that learned
    nothing gives 'und', score 0 and not ambiguous.  A text is ambiguous when its two likeliest
    languages are less than ``min_margin`` apart.  Columns of ``docs`` with one of the three names are replaced.
    """
    @F.arrow_udf("struct<lang:string,score:double,ambiguous:boolean>")
    def decide(texts: pa.Array) -> pa.Array:
        parts = [model.decide(block) for block in tb.text_blocks(texts, BLOCK_BYTES)]
        best, score, margin = map(np.concatenate, zip(*parts)) if parts else (np.zeros(0, int),) * 3
        return pa.StructArray.from_arrays(
            [pa.array(np.array(model.languages)[best], pa.string()), pa.array(score, pa.float64()),
             pa.array(margin < min_margin)], ["lang", "score", "ambiguous"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(model.languages))
    pred = F.when(lettered, decide("text")) if model.languages else F.lit(None).cast(decide.returnType)
    name = unused_name(docs, "prediction")
    return (docs.withColumn(name, pred)
            .withColumns({"lang_pred": F.coalesce(F.col(name)["lang"], F.lit(UNKNOWN)),
                          "lang_score": F.coalesce(F.col(name)["score"], F.lit(0.0)),
                          "lang_ambiguous": F.coalesce(F.col(name)["ambiguous"], F.lit(False))})
            .drop(name))
