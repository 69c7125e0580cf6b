"""Near-duplicate texts by MinHash, with sequential Bayesian verification.

Each set of word runs gets a signature of least hashes; sets that agree on a whole band of it are candidates.  Their signatures
are compared batch by batch, and a pair is given up as soon as the posterior probability that it
is similar enough falls below ``MISS``.  The full sets of those that remain are then compared.

Copies of one text make bands that very many sets share.  So each set first meets only the smallest one of each of
its bands, which links most copies.  Afterwards only bands whose sets are still in several components
are looked at again, and in them only pairs across components.
"""

from __future__ import annotations

from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailflow.llm import textbytes as tb
from mailflow.llm.components import components
from mailflow.llm.jaccard import shingle_sets
from mailflow.session import reliable_checkpoint

#: 32 bands of 5 hashes miss 3 of a million pairs that have four fifths in common.
BANDS, ROWS = 32, 5
#: Hashes that are compared at a time, and the chance of giving up a pair that is similar enough.
BATCH, MISS = 32, 1e-6
#: Sets and elements of one slice of a group; a task compares two slices.
SLICE_SETS, SLICE_ELEMENTS = 2_048, 1_000_000

_FACTORS = tb.mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row for each set: under each hash function the least value of its elements."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    elements, cuts = np.concatenate(sets), np.cumsum(sizes) - sizes
    out = np.empty((len(_FACTORS), len(sets)), np.uint32)
    # A few texts at a time, so that their elements stay in the processor's cache.
    first = 0
    while first < len(sets):
        last = max(first + 1, int(np.searchsorted(cuts, cuts[first] + (1 << 15))))
        part = elements[cuts[first] : cuts[last] if last < len(sets) else None]
        for row, factor in zip(out, _FACTORS):
            row[first:last] = np.minimum.reduceat(part * factor, cuts[first:last] - cuts[first]) >> np.uint64(32)
        first = last
    return np.ascontiguousarray(out.T)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """A hash for each band of each signature."""
    total = np.arange(1, BANDS + 1, dtype=np.uint64) + np.zeros((len(signature), 1), np.uint64)
    for row in range(ROWS):
        total = tb.mix(total + signature[:, row::ROWS])
    return total


@cache
def least_matches(percent: int) -> list[int]:
    """How many hashes must agree after each batch for a pair to remain.

    With an even prior, the similarity is at least s after m of n hashes agreed with the probability of at most m
    successes in n + 1 trials of chance s.
    """
    out = []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        s, total, m = percent / 100, 0.0, -1
        while total < MISS:
            m += 1
            total += comb(n + 1, m) * s**m * (1 - s) ** (n + 1 - m)
        out.append(m)
    return out


def link_across(sets: list[np.ndarray], core: np.ndarray, labels: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect sets with different labels; of each two sets at least one is of the core."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    known, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    numbers = np.split(numbers, np.cumsum(sizes)[:-1])
    signature, flags, labels, links = signatures(sets), np.zeros(len(known), bool), labels.copy(), []
    for own in np.flatnonzero(core):
        others = labels != labels[own]
        others[:own] &= ~core[:own]
        others &= np.minimum(sizes, sizes[own]) * 100 >= np.maximum(sizes, sizes[own]) * percent
        others = np.flatnonzero(others)
        agreed = np.zeros(len(others), np.int64)
        for batch, least in enumerate(least_matches(percent)):
            part = slice(batch * BATCH, (batch + 1) * BATCH)
            agreed += (signature[others, part] == signature[own, part]).sum(1)
            others, agreed = others[agreed >= least], agreed[agreed >= least]
        if len(others):
            flags[numbers[own]] = True
            common = np.add.reduceat(flags[np.concatenate([numbers[i] for i in others])], np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
            flags[numbers[own]] = False
            linked = others[common * 100 >= (sizes[own] + sizes[others] - common) * percent]
            joined, first = np.unique(labels[linked], return_index=True)
            links += [(own, i) for i in linked[first]]
            labels[np.isin(labels, joined)] = labels[own]
    return links


def _digest(elements: np.ndarray) -> int:
    return int(tb.mix(elements).sum(dtype=np.uint64).view(np.int64))


def _signed(k: int):
    """For each row its id, text hash, size of the set, digest, and band keys the first time that a task meets the set."""
    def signed(batches):
        met: set[int] = set()
        for batch in batches:
            for block in tb.text_blocks(batch.column("text")):
                sets = shingle_sets(block, k)
                digests = [_digest(s) if len(s) else None for s in sets]
                new = {d: i for i, d in enumerate(digests) if d is not None and d not in met}
                met.update(new)
                keys = [None] * len(sets)
                if new:
                    for i, found in zip(new.values(), band_keys(signatures([sets[i] for i in new.values()])).view(np.int64)):
                        keys[i] = found
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[block.rows], batch.column("text_hash")[block.rows], pa.array(map(len, sets), pa.int64()),
                     pa.array(digests, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                    ["doc_id", "text_hash", "n_shingles", "digest", "keys"])
    return signed


def _compare(k: int, percent: int):
    def compare(group: pa.Table) -> pa.Table:
        sets = [s for batch in group.combine_chunks().to_batches() for block in tb.text_blocks(batch.column("text"))
                for s in shingle_sets(block, k)]
        digests, core = group["digest"].to_numpy(), group["core"].to_numpy()
        links = link_across(sets, core, group["label"].to_numpy(), percent) if core.any() else []
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": digests[a], "b": digests[b]})
    return compare


def _links(meetings: DataFrame, texts: DataFrame, k: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` found in groups of ``meetings`` (``meet``, ``digest``, ``core``, ``label``).

    In a group, the core's sets are compared with each other and with all others.  Large groups are cut into slices: those of
    the core meet each other and all slices of the rest.
    """
    sized = meetings.join(texts.select(F.col("digest").alias("of"), "n", "text"), F.col("digest") == F.col("of")).drop("of")
    slices = lambda core: F.ceil(F.greatest(F.count(F.when(core, 1)) / SLICE_SETS, F.coalesce(F.sum(F.when(core, F.col("n"))), F.lit(0)) / SLICE_ELEMENTS))
    counted = (meetings.join(texts.select(F.col("digest").alias("of"), "n"), F.col("digest") == F.col("of")).groupBy(F.col("meet").alias("at"))
               .agg(slices(F.col("core")).alias("inner"), slices(~F.col("core")).alias("outer")))
    own = F.when(F.col("core"), F.pmod(F.xxhash64("digest"), F.col("inner"))).otherwise(F.col("inner") + F.pmod(F.xxhash64("digest"), F.col("outer")))
    # A slice meets all of the core, and one of the core also all of the rest.
    partners = F.sequence(F.lit(0).cast("long"), F.when(F.col("core"), F.col("inner") + F.col("outer")).otherwise(F.col("inner")) - 1)
    return (sized.join(counted, F.col("meet") == F.col("at")).withColumn("own", own).withColumn("other", F.explode(partners))
            .select("meet", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "digest", "core", "label", "text")
            .groupBy("meet", "i", "j").applyInArrow(_compare(k, percent), "a long, b long"))


def link_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Components of texts (``doc_id``, ``text``) that are near-duplicates.

    Two texts are linked when the intersection of their sets of runs of ``words`` words is at least ``percent`` hundredths of the
    union; pairs far below four fifths may be missed.  A text with fewer words is one run.  Gives one row for each input
    row: ``doc_id``, ``n_shingles`` (the size of its set), ``component_id`` (the smallest id that links lead to) and ``kept`` (it is
    the row's own).  Null, empty and blank texts have an empty set, link with nothing and are kept.  Repeated rows link with
    each other and are all kept or not.  A null id never names a component unless no other id is in it.
    Other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    signed = reliable_checkpoint(docs.mapInArrow(_signed(words), f"doc_id {kind}, text_hash long, n_shingles long, digest long, keys array<long>"))

    keys = signed.where("keys IS NOT NULL").select("digest", F.explode("keys").alias("key"))
    several = keys.groupBy("key").agg(F.min("digest").alias("least"), F.max("digest").alias("most")).where("least < most")
    shared = reliable_checkpoint(keys.join(several.select(F.col("key").alias("at"), "least"), F.col("key") == F.col("at"))
                                 .select("key", "digest", "least").distinct())
    one = (signed.join(shared.select(F.col("digest").alias("of")).distinct(), F.col("digest") == F.col("of"), "left_semi").groupBy("digest")
           .agg(F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash")).alias("one"), F.first("n_shingles").alias("n"))
           .select("digest", "n", F.col("one.doc_id").alias("member_id"), F.col("one.text_hash").alias("member_hash")))
    texts = reliable_checkpoint(
        docs.join(one, F.col("doc_id").eqNullSafe(F.col("member_id")) & (F.col("text_hash") == F.col("member_hash")))
        .select("digest", "n", "text").dropDuplicates(["digest"]))

    least = shared.select(F.col("least").alias("meet"), "digest").union(shared.select("least", "least")).distinct()
    near = reliable_checkpoint(_links(least.select("meet", "digest", (F.col("digest") == F.col("meet")).alias("core"), F.col("digest").alias("label")),
                                      texts, words, percent))

    placed = reliable_checkpoint(shared.join(components(near), F.col("digest") == F.col("node"), "left")
                                 .select("key", "digest", F.coalesce("root", "digest").alias("label")))
    largest = placed.groupBy("key", "label").agg(F.count("*").alias("n")).groupBy(F.col("key").alias("at")).agg(
        F.max(F.struct("n", "label")).alias("top"), F.count("*").alias("parts")).where("parts > 1")
    across = placed.join(largest, F.col("key") == F.col("at")).select(
        F.col("key").alias("meet"), "digest", (F.col("label") != F.col("top.label")).alias("core"), "label")
    linked = components(near.union(_links(across, texts, words, percent)))

    first = signed.where("digest IS NOT NULL").groupBy(F.col("digest").alias("of")).agg(F.min("doc_id").alias("first_id"))
    roots = first.join(linked, F.col("of") == F.col("node"), "left").withColumn("root", F.coalesce("root", "of"))
    named = roots.join(roots.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select("of", "component_id")
    return signed.join(named, F.col("digest") == F.col("of"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
