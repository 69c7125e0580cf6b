"""N-gram Jaccard join: link texts whose sets of word runs overlap nearly whole.

Sets that could be linked differ in few elements, so when both are cut into one part more than that
by the hash of the elements, at least one part is the same in both.  Equal parts gather the sets into
clusters.  Runs that many texts share take no part in this, or else they would gather texts that have little in common.  In each cluster the sets are the leaves of a signature tree, whose nodes hold
the union of the token bitmaps below them and the range of their sizes.  Two traversals of the tree
at once leave out pairs of nodes that can't hold a link, and the pairs of sets that
remain are compared element by element.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailflow.llm import textbytes as tb
from mailflow.llm.columns import unused_name
from mailflow.llm.components import components
from mailflow.session import reliable_checkpoint

#: Sets of one cluster that a task compares with each other or with as many others.
SLICE_SETS = 8_192
FANOUT = 8
#: Pairs of nodes whose children are compared at a time, and bytes of bitmaps that this looks up at a time.
NODE_PAIRS, BITMAP_BYTES = 781, 1 << 23
#: A run is common from this many texts on; where more runs than that are, only those in most texts count as common.
COMMON_TEXTS, COMMON_RUNS = 3, 500_000
#: Runs that a task counts at a time.
COUNTED_RUNS = 1 << 22
#: Ratio of the largest to the smallest set size of a band.
BAND = 1.4


def shingle_sets(block: tb.Block, k: int) -> list[np.ndarray]:
    """Sorted hashes of the distinct runs of k words of each text; fewer words are one run."""
    found = tb.words(block, tb.SPACED)
    hashes, first = tb.sequence_hashes(found, k)
    sets = np.split(hashes, np.searchsorted(first, found.offsets[1:-1]))
    counts = found.counts()
    for text in np.flatnonzero((counts > 0) & (counts < k)):
        sets[text] = tb.run_hashes(found.hashes[found.offsets[text] : found.offsets[text + 1]], int(counts[text]))
    return [np.unique(s) for s in sets]


def _digest(elements: np.ndarray) -> int:
    """Hash of a sorted set."""
    up, _ = tb.powers(len(elements))
    return int(tb.mix((elements * up).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def part_keys(elements: np.ndarray, percent: int, common: np.ndarray = np.zeros(0, np.uint64)) -> np.ndarray:
    """Hashes of the parts of a set without its common elements.

    Any two sets that link share one of them, or are equal, whichever elements are taken as common.  A set that is
    made of little else has the parts with these elements as well, or all such sets would meet in parts without any.
    """
    # Linked sets of sizes a and b differ in at most (a + b) * apart elements.
    n, apart, close = len(elements), (100 - percent) / (100 + percent), 1e-9
    if not n or int(2 * n / (percent / 100) * apart + close) == 0:
        return np.zeros(0, np.uint64)
    band = int(np.log(n) / np.log(BAND))
    rare = elements[common[np.minimum(np.searchsorted(common, elements), len(common) - 1)] != elements] if len(common) else elements
    keys = []
    tag = band
    # The largest set that can link to this one may be several bands up.
    while tag == band or n * 100 >= percent * BAND**tag * (1 - close):
        top = BAND ** (tag + 1)
        least = int(2 * top * apart + close) + 1
        # As many parts more as may be empty make sure that one of the equal parts is not.
        spare = 2 + int(2 * least * np.exp(-percent / 100 / BAND / (2 * apart)))
        parts = least + spare
        for some in (rare, elements):
            part = (some % np.uint64(parts)).astype(np.int64)
            total = np.zeros(parts, np.uint64)
            np.add.at(total, part, tb.mix(some))
            seen = np.bincount(part, minlength=parts) > 0
            few = (~seen).sum() <= spare
            own = np.arange(parts) if some is elements and not few else np.flatnonzero(seen)
            keys.append(tb.mix(total[own] + own.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(tag)))
            if few or some is elements:
                break
        tag += 1
    # Six bytes tell parts apart well enough, and shuffles shrink with them.
    return np.unique(np.concatenate(keys)) >> np.uint64(16)


class SignatureTree:
    """Sets in leaf order with levels of nodes over them, from single sets up to one root.

    A level has for each node the union of the bitmaps, the least and greatest size and the most elements
    that any set has beyond its bits.
    """

    def __init__(self, sets: list[np.ndarray], bits: int):
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        # Neighbours are alike in size and, within a size, in their smallest element.
        self.order = np.lexsort(([s[0] for s in sets], sizes))
        self.sets, sizes = [sets[i] for i in self.order], sizes[self.order]
        maps = np.zeros((len(sets), bits // 8), np.uint8)
        for row, elements in zip(maps, self.sets):
            flags = np.zeros(bits, bool)
            flags[elements % bits] = True
            row[:] = np.packbits(flags)
        maps = maps.view(np.uint64)
        self.levels = [(maps, sizes, sizes, sizes - np.bitwise_count(maps).sum(1, dtype=np.int64))]
        while len(self.levels[-1][0]) > 1:
            self.lift()

    def lift(self) -> None:
        """Put one more level on top."""
        cuts = np.arange(0, len(self.levels[-1][0]), FANOUT)
        self.levels.append(tuple(f.reduceat(x, cuts) for f, x in zip(
            (np.bitwise_or, np.minimum, np.maximum, np.maximum), self.levels[-1])))

    def pairs(self, other: SignatureTree, percent: int):
        """Leaves of the two trees that may be linked, in batches; each pair once if the trees are the same."""
        while len(self.levels) < len(other.levels):
            self.lift()
        while len(other.levels) < len(self.levels):
            other.lift()
        # Pairs wait as their parents, so that few are in memory.
        fan = np.arange(FANOUT)
        waiting = [(len(self.levels), np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while waiting:
            above, x, y = waiting.pop()
            level = above - 1
            (maps, low, high, slack), (maps2, low2, high2, slack2) = self.levels[level], other.levels[level]
            x, y = (np.repeat(x[:, None] * FANOUT + fan, FANOUT, axis=1).ravel(), np.tile(y[:, None] * FANOUT + fan, FANOUT).ravel())
            inside = (x < len(maps)) & (y < len(maps2))
            if self is other:
                inside &= x <= y
            x, y = x[inside], y[inside]
            needed = np.maximum(low[x], low2[y]) * percent
            fits = np.minimum(high[x], high2[y]) * 100 >= needed
            x, y, needed = x[fits], y[fits], needed[fits]
            # An overlap has at most the bits that both have and the elements that share a bit.
            most, step = np.minimum(slack[x], slack2[y]), max(1, BITMAP_BYTES // maps[0].nbytes)
            for i in range(0, len(x), step):
                most[i : i + step] += np.bitwise_count(maps[x[i : i + step]] & maps2[y[i : i + step]]).sum(1, dtype=np.int64)
            x, y = x[most * 100 >= needed], y[most * 100 >= needed]
            if level == 0:
                yield x, y
            else:
                waiting += [(level, x[i : i + NODE_PAIRS], y[i : i + NODE_PAIRS]) for i in range(0, len(x), NODE_PAIRS)]


def link_sets(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> np.ndarray:
    """A label for each set, the same for sets that links connect.

    Links are looked for between ``left`` and ``right``, or within ``left`` where that is None.
    """
    everything = left + (right or [])
    sizes = np.fromiter(map(len, everything), np.int64, len(everything))
    # Small numbers for the elements, so that overlaps can be counted by looking up flags.
    elements = np.concatenate(everything)
    order = elements.argsort()
    elements = elements[order]
    numbers = np.empty(len(order), np.int32)
    numbers[order] = np.cumsum(np.r_[False, elements[1:] != elements[:-1]], dtype=np.int32)
    known = int(numbers[order[-1]]) + 1
    del elements, order
    sets = np.split(numbers, np.cumsum(sizes)[:-1])
    bits = 1 << int(np.clip(np.ceil(np.log2(4 * np.median(sizes))), 8, 14))
    first = SignatureTree(sets[: len(left)], bits)
    second = first if right is None else SignatureTree(sets[len(left) :], bits)
    shift = 0 if right is None else len(left)
    labels, flags = np.arange(len(everything)), np.zeros(known, bool)
    for x, y in first.pairs(second, percent):
        order = np.argsort(x, kind="stable")
        x, y = x[order], y[order]
        for one, others in zip(x[np.r_[True, x[1:] != x[:-1]]] if len(x) else [], np.split(y, np.flatnonzero(np.diff(x)) + 1)):
            own = first.order[one]
            others = second.order[others] + shift
            # Sets that are connected already need no second look.
            others = others[labels[others] != labels[own]]
            if len(others):
                flags[sets[own]] = True
                common = np.add.reduceat(flags[np.concatenate([sets[i] for i in others])], np.cumsum(sizes[others]) - sizes[others],
                                         dtype=np.int64)
                flags[sets[own]] = False
                linked = others[common * 100 >= (sizes[own] + sizes[others] - common) * percent]
                if len(linked):
                    labels[np.isin(labels, labels[linked])] = labels[own]
    return labels


def _repeated_runs(k: int):
    """Runs of k words that stand in several different texts of a task, with the number of these texts."""
    def runs(batches):
        # One array for all counts, sorted in place: a task needs little more memory than the runs it holds.
        held, size, met = np.empty(COUNTED_RUNS, np.uint64), 0, set()

        def counted():
            found = held[:size]
            found.sort()
            again = np.zeros(size + 1, np.int8)
            again[1:-1] = found[1:] == found[:-1]
            first, last = np.flatnonzero(np.diff(again) == 1), np.flatnonzero(np.diff(again) == -1)
            return pa.RecordBatch.from_arrays([pa.array(found[first].view(np.int64)), pa.array(last - first + 1)], ["run", "n"])

        for batch in batches:
            for block in tb.text_blocks(batch.column("text")):
                for x in shingle_sets(block, k):
                    if not len(x) or (digest := _digest(x)) in met:
                        continue
                    met.add(digest)
                    while len(x):
                        part = x[: COUNTED_RUNS - size]
                        held[size : size + len(part)] = part
                        size, x = size + len(part), x[len(part) :]
                        if size == COUNTED_RUNS:
                            yield counted()
                            size, met = 0, set()
        yield counted()
    return runs


def common_runs(docs: DataFrame, k: int, total: int) -> np.ndarray:
    """Runs of k words that many texts share, counted over all texts, which have ``total`` runs.

    A run counts where it stands in several of the texts that a task holds at a time.  At most ``COMMON_RUNS`` are
    returned, and as many of them as there are, for each one left out can gather unlike texts.
    """
    counts = docs.select("text").mapInArrow(_repeated_runs(k), "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    least = total / COMMON_RUNS
    if least > COMMON_TEXTS:
        # So many texts can't share more than COMMON_RUNS runs; runs that fewer texts share are added while there is room.
        counts, room = reliable_checkpoint(counts.where(F.col("n") >= COMMON_TEXTS)), COMMON_RUNS
        for n, runs in sorted(counts.groupBy(F.least("n", F.lit(int(np.ceil(least))))).count().collect(), reverse=True):
            room -= runs
            if room < 0:
                break
            least = n
    found = counts.where(F.col("n") >= max(COMMON_TEXTS, least)).select("run").toArrow()
    return np.sort(found["run"].to_numpy().view(np.uint64))


def _sets(k: int):
    """For each row its id, text hash, number of shingles and digest."""
    def sets(batches):
        for batch in batches:
            found = [(len(x), _digest(x) if len(x) else None)
                     for block in tb.text_blocks(batch.column("text")) for x in shingle_sets(block, k)]
            sizes, digests = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(digests, pa.int64())],
                ["doc_id", "text_hash", "n_shingles", "digest"])
    return sets


def _keys(k: int, percent: int, common: np.ndarray):
    """Digest and part keys of the sets, each the first time that a task meets it."""
    def keys(batches):
        met: set[int] = set()
        for batch in batches:
            for block in tb.text_blocks(batch.column("text")):
                new = {digest: elements for elements in shingle_sets(block, k) if len(elements) and (digest := _digest(elements)) not in met}
                met.update(new)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(new, pa.int64()),
                     pa.array([part_keys(x, percent, common).view(np.int64) for x in new.values()], pa.list_(pa.int64()))],
                    ["digest", "keys"])
    return keys


def _compare(k: int, percent: int):
    """Edges between the sets of one group that are connected: from each to the smallest digest."""
    def compare(group: pa.Table) -> pa.Table:
        digests, sets, sides = [], [], []
        for batch in group.to_batches():
            for block in tb.text_blocks(batch.column("text")):
                found = shingle_sets(block, k)
                sets += found
                digests += map(_digest, found)
            sides += batch.column("side").to_pylist()
        digests, sides = np.array(digests), np.array(sides)
        _, single = np.unique(digests, return_index=True)
        left, right = single[sides[single] == 0], single[sides[single] == 1]
        cross = len(right) > 0
        edges = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if len(left) and len(single) > 1:
            labels = link_sets([sets[i] for i in left], [sets[i] for i in right] if cross else None, percent)
            own = digests[np.r_[left, right]]
            order = np.lexsort((own, labels))
            heads = np.flatnonzero(np.r_[True, np.diff(labels[order]) != 0])
            least = np.repeat(own[order][heads], np.diff(np.r_[heads, len(order)]))
            edges = own[order][own[order] != least], least[own[order] != least]
        return pa.table({"a": pa.array(edges[0], pa.int64()), "b": pa.array(edges[1], pa.int64())})
    return compare


def mark_candidates(docs: DataFrame, rows: DataFrame, on: list[str], mark: str) -> DataFrame:
    """``docs`` with the column ``mark``: false only where ``rows`` surely has no row with the same values in ``on``.

    Every task gets a bitmap with 16 bits for each of ``rows``, so that texts which are not needed stay where they are.
    """
    slot = F.pmod(F.xxhash64(*on), F.lit(16 * max(1, rows.count())))
    part, bits = unused_name(docs, "part"), unused_name(docs, "bits")
    maps = (rows.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias(part))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias(bits)))
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring(bits, (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (docs.withColumn(part, F.bitmap_bucket_number(slot)).join(F.broadcast(maps), part, "left")
            .withColumn(mark, F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))).drop(part, bits))


def link_rows(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The rows of ``link_texts`` with ``text_hash``, which tells texts of one id apart, and ``component``, a number."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    sets = reliable_checkpoint(docs.mapInArrow(_sets(words), f"doc_id {kind}, text_hash long, n_shingles long, digest long"))

    # Sets with an equal part: each hangs on the smallest one with that part.
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    shared = (docs.select("text").mapInArrow(_keys(words, percent, common_runs(docs, words, total)), "digest long, keys array<long>")
              .select("digest", F.explode("keys").alias("key"))
              .withColumn("least", F.min("digest").over(Window.partitionBy("key"))).where("digest <> least"))
    clusters = components(shared.select(F.col("digest").alias("a"), F.col("least").alias("b")))
    texts = (sets.where("digest IS NOT NULL").groupBy("digest")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash")).alias("one"),
                  F.first("n_shingles").alias("n")))
    members = reliable_checkpoint(clusters.join(texts, F.col("node") == F.col("digest"))
                                  .select("root", "digest", "n", "one.doc_id", "one.text_hash"))
    slices = members.groupBy("root").agg(F.greatest(F.ceil(F.count("*") / SLICE_SETS), F.ceil(F.sum("n") / (500 * SLICE_SETS)))
                                         .alias("slices"))
    # A large cluster is dealt into slices, and every two of them meet in one group.
    placed = (members.join(slices, "root").withColumn("own", F.pmod(F.xxhash64("digest"), F.col("slices")))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
              .select("root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                      (F.col("own") > F.col("other")).cast("int").alias("side"),
                      F.col("doc_id").alias("member_id"), F.col("text_hash").alias("member_hash")))
    # The texts are dealt by id at every size, for the members grow with them.
    edges = (mark_candidates(docs, members, ["doc_id", "text_hash"], "member").where("member").join(placed.hint("merge"), F.col("doc_id").eqNullSafe(F.col("member_id")) & (F.col("text_hash") == F.col("member_hash")))
             .select("root", "i", "j", "side", "text").groupBy("root", "i", "j").applyInArrow(_compare(words, percent), "a long, b long"))
    linked = components(edges)

    least = sets.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("least"))
    roots = least.join(linked, F.col("digest") == F.col("node"), "left").withColumn("root", F.coalesce("root", "digest"))
    named = roots.groupBy("root").agg(F.min("least").alias("component_id"))
    by_digest = roots.join(named, "root").select(F.col("digest").alias("set_digest"), F.col("root").alias("component"), "component_id")
    return (sets.join(by_digest, F.col("digest") == F.col("set_digest"), "left")
            .select("doc_id", "text_hash", "n_shingles", "component", F.coalesce("component_id", "doc_id").alias("component_id")))


def link_texts(docs: DataFrame, words: int = 3, percent: int = 90) -> DataFrame:
    """Components of texts (``doc_id``, ``text``) whose sets of word runs link.

    Two sets link when their intersection is at least ``percent`` hundredths of their union.  Gives one row for each
    input row: ``doc_id``, ``n_shingles`` (the size of the set of runs of ``words`` words; fewer words are one
    run) and ``component_id``, the smallest id that links lead to.  Null, empty and blank texts have an
    empty set, link with nothing and keep their own id.  Repeated rows link with each other; a
    null id never names a component unless no other id is in it.  Other columns are ignored.
    """
    return link_rows(docs, words, percent).select("doc_id", "n_shingles", "component_id")


def drop_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each component of ``link_texts``: the one with the smallest id.

    Rows without words all stay.  Of repeated rows one stays.  All columns stay as they are.
    """
    key, copy, alike = (unused_name(docs, name) for name in ("key", "copy", "alike"))
    wordy = F.coalesce(F.col("text").rlike(r"[^ \t\n\x0B\f\r]"), F.lit(False))
    linked = reliable_checkpoint(link_rows(docs, words, percent).where("n_shingles > 0").select("doc_id", "text_hash", "component"))
    groups = (linked.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash")).alias("one"),
                                              F.count("*").alias("n")).where("n > 1"))
    first = F.col("doc_id").eqNullSafe(F.col("one.doc_id")) & (F.col("text_hash") == F.col("one.text_hash"))
    grouped = reliable_checkpoint(linked.join(groups, "component").select(F.xxhash64("doc_id", "text_hash").alias(key), first.alias("first")))
    # Only texts that may have others like them are dealt by their key.
    marked = mark_candidates(docs.withColumn(key, F.xxhash64("doc_id", F.xxhash64("text"))), grouped, [key], alike)
    single = (marked.where(wordy & F.col(alike)).join(grouped.where("NOT first").select(key).hint("merge"), key, "left_anti")
              .withColumn(copy, F.row_number().over(Window.partitionBy(key).orderBy(F.lit(1)))).where(F.col(copy) == 1))
    return single.select(*docs.columns).union(marked.where(~wordy | ~F.col(alike)).select(*docs.columns))
