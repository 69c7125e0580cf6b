"""Exact substring deduplication: remove what an earlier text has said already.

The suffixes of all texts are sorted, so that equal strings stand next to each other.  To sort
only what can be repeated, suffixes start at anchors: in every window of ``LENGTH`` bytes the place
with the smallest hash of the next ``SEED`` bytes, which is the same place wherever the window stands.  Anchors
whose seed stands in one text alone are left out.  Splitters that are sampled from the leading
bytes deal the other suffixes into buckets by range, so equal suffixes never stand on two sides of
a boundary.  Each bucket is sorted by a multikey quicksort over words of eight bytes.

Texts are compressed before they are dealt.  Seeds and suffixes are many and short, so all that a
task has for a bucket travels as one row of sorted, compressed columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailflow.llm import textbytes as tb
from mailflow.llm.columns import unused_name
from mailflow.session import reliable_checkpoint

LENGTH = 50
SEED = 16
#: Windows that can have the same anchor.
SPAN = LENGTH - SEED + 1
#: Stands for a missing id: such texts come after all others.
LAST = np.iinfo(np.int64).max
SAMPLE_TEXTS = 2_000
#: Bits of a seed's hash.
SEED_BITS = 40
#: What a task gathers before it sends a row to each bucket.
PACK_BYTES = 1 << 23
PACK = "bucket int, n int, numbers binary, size int, strings binary"


def anchors(block: tb.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, place, first and last window of every anchor, and the hash of its seed."""
    n = len(block.data)
    if n < LENGTH:
        return (np.zeros(0, np.int64),) * 5
    up, down = tb.powers(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((block.data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=total[1:])
    hashes = tb.mix((total[SEED:] - total[:-SEED]) * down[: n - SEED + 1])
    # The place in the low half makes the leftmost of equal seeds the smallest.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < SPAN:
        step = min(width, SPAN - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    sizes = np.diff(block.offsets)
    whole = np.maximum(sizes - LENGTH + 1, 0)
    window = np.repeat(block.offsets[:-1] - np.cumsum(whole) + whole, whole) + np.arange(whole.sum())
    text, place = np.repeat(np.arange(len(block)), whole), place[window]
    opens = np.r_[True, (np.diff(place) != 0) | (np.diff(text) != 0)] if len(window) else np.zeros(0, bool)
    first, closes = np.flatnonzero(opens), np.flatnonzero(np.r_[opens[1:], True]) if len(window) else np.zeros(0, np.int64)
    return text[first], place[first], window[first], window[closes], (hashes[place[first]] >> np.uint64(64 - SEED_BITS)).astype(np.int64)


def multikey_sort(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of rows of words, and the number of each sorted row's group of equal rows.

    Rows are sorted by their first word; those that tie go on to the next one.
    """
    order, group = np.arange(len(rows)), np.zeros(len(rows), np.int64)
    for column in range(rows.shape[1]):
        tied = np.flatnonzero(np.bincount(group)[group] > 1)
        if not len(tied):
            break
        part = order[tied]
        by_word = np.lexsort((rows[part, column], group[tied]))
        order[tied] = part[by_word]
        words = np.zeros(len(rows), rows.dtype)
        words[tied] = rows[order[tied], column]
        group = np.cumsum(np.r_[False, (np.diff(group) != 0) | (words[1:] != words[:-1])])
    return order, group


def _words(part: np.ndarray) -> np.ndarray:
    """Byte rows as rows of big-endian words."""
    wide = np.zeros((len(part), -(-part.shape[1] // 8) * 8), np.uint8)
    wide[:, : part.shape[1]] = part
    return wide.view(">u8").astype(np.uint64)


def repeated(bodies: np.ndarray, reach: np.ndarray, windows: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each suffix and each distance of a window's start before the anchor: whether an earlier text has the window.

    Row i of ``bodies`` has the bytes from SPAN - 1 before the anchor on; its windows start ``reach[i]`` bytes before the
    anchor and at the ``windows[i] - 1`` places after that.
    """
    marks = np.c_[_words(bodies), (reach * 64 + windows).astype(np.uint64)]
    order, same = multikey_sort(marks)
    heads = np.flatnonzero(np.r_[True, np.diff(same) != 0])
    least = np.minimum.reduceat(docs[order], heads)
    own = np.zeros(len(docs), np.int64)
    own[order] = same
    one = order[heads]
    bodies, reach, windows = bodies[one], reach[one], windows[one]
    earliest = np.full((len(one), SPAN), LAST)
    for distance in range(SPAN):
        having = np.flatnonzero((reach >= distance) & (reach - distance < windows))
        if len(having):
            order, same = multikey_sort(_words(bodies[having, SPAN - 1 - distance : SPAN - 1 - distance + LENGTH]))
            heads = np.flatnonzero(np.r_[True, np.diff(same) != 0])
            earliest[having[order], distance] = np.minimum.reduceat(least[having][order], heads)[same]
    return earliest[own] < docs[:, None]


def _compressed(texts: pa.Array) -> pa.Array:
    codec = pa.Codec("zstd")
    return pa.array([None if t is None else codec.compress(t, asbytes=True) for t in texts.cast(pa.binary()).to_pylist()], pa.binary())


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[slice, tb.Block]]:
    """Blocks of compressed texts and their rows in the batch; only one block is expanded at a time."""
    codec, sizes = pa.Codec("zstd"), batch.column("size").fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    cuts = np.r_[np.flatnonzero(np.diff(np.cumsum(sizes) // tb.BLOCK_BYTES, prepend=-1)), len(sizes)]
    for first, last in zip(cuts[:-1], cuts[1:]):
        texts = [codec.decompress(t, n, asbytes=True) if n else b"" for t, n in zip(batch.column("packed")[first:last].to_pylist(), sizes[first:last].tolist())]
        for block in tb.text_blocks(pa.array(texts, pa.large_binary()), 1 << 62):
            yield slice(first, last), block


def _strings(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Byte strings of the given sizes that stand end to end."""
    ends = np.r_[0, np.cumsum(sizes)].astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def pack(keys: np.ndarray, numbers: np.ndarray, strings: pa.Array, splitters: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket of keys, with a column of ``numbers`` and a string for each key, in the order of the keys."""
    order = np.argsort(keys, kind="stable")
    numbers, strings = numbers[:, order], strings.take(pa.array(order))
    ends, data = np.r_[0, np.cumsum(pc.binary_length(strings))], strings.buffers()[2]
    bucket = np.searchsorted(splitters, keys[order], "right")
    cuts = np.r_[np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket)]
    codec, rows = pa.Codec("zstd"), []
    for first, last in zip(cuts[:-1], cuts[1:]):
        # Neighbours are alike: most high bytes of their differences are zero, and stand together.
        part = numbers[:, first:last].copy()
        part[:, 1:] ^= numbers[:, first : last - 1]
        planes, body = part.view(np.uint8).reshape(-1, 8).T.tobytes(), data[ends[first] : ends[last]].to_pybytes() if ends[last] > ends[first] else b""
        rows.append((bucket[first], last - first, codec.compress(planes, asbytes=True), len(body), codec.compress(body, asbytes=True)))
    columns = zip(*rows) if rows else ((),) * 5
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.binary(), pa.int32(), pa.binary()))],
                                      ["bucket", "n", "numbers", "size", "strings"])


def unpack(rows: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` rows of numbers that were packed, and the bytes of the strings end to end."""
    codec, numbers, strings = pa.Codec("zstd"), [np.zeros((width, 0), np.int64)], [np.zeros(0, np.uint8)]
    for n, planes, size, body in zip(*(rows[c].to_pylist() for c in ("n", "numbers", "size", "strings"))):
        planes = np.frombuffer(codec.decompress(planes, n * width * 8), np.uint8).reshape(8, -1)
        numbers.append(np.bitwise_xor.accumulate(np.ascontiguousarray(planes.T).view(np.int64).reshape(width, n), axis=1))
        strings.append(np.frombuffer(codec.decompress(body, size), np.uint8))
    return np.concatenate(numbers, axis=1), np.concatenate(strings)


def _packs(parts: Iterable[tuple[np.ndarray, np.ndarray, pa.Array]], splitters: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Pack keys, numbers and strings whenever enough of them have come."""
    held, size = [], 0
    join = lambda keys, numbers, strings: pack(np.concatenate(keys), np.concatenate(numbers, axis=1), pa.concat_arrays(strings), splitters)
    for part in parts:
        held.append(part)
        size += part[1].nbytes + part[2].nbytes
        if size >= PACK_BYTES:
            yield join(*zip(*held))
            held, size = [], 0
    if held:
        yield join(*zip(*held))


def _seeds(splitters: np.ndarray):
    """The seeds of each text."""
    def found(batches):
        for batch in batches:
            ids = batch.column("doc").to_numpy()
            for rows, block in _blocks(batch):
                text, _, _, _, seeds = anchors(block)
                # A run of one letter has the same seed at every place.
                new = np.flatnonzero((np.diff(seeds, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
                text, seeds = text[new], seeds[new]
                yield seeds.astype(np.uint64), np.stack([seeds, ids[rows][text]]), _strings(block.data[:0], np.zeros(len(text), np.int64))
    return lambda batches: _packs(found(batches), splitters)


def _shared(bucket: pa.Table) -> pa.Table:
    """The seeds that several texts have, with each of these texts.  Half of a hash tells a seed from others of its text."""
    (seeds, docs), _ = unpack(bucket, 2)
    order = np.argsort(seeds, kind="stable")
    seeds, docs = seeds[order], docs[order]
    heads = np.flatnonzero(np.diff(seeds, prepend=-1))
    several = np.minimum.reduceat(docs, heads) != np.maximum.reduceat(docs, heads)
    keep = np.repeat(several, np.diff(np.r_[heads, len(seeds)]))
    return pa.table({"doc": docs[keep], "seed": seeds[keep].astype(np.int32)})


def _leading(data: np.ndarray, place: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as a number in their order."""
    return np.ascontiguousarray(data[place[:, None] + np.arange(8)]).view(">u8").ravel().astype(np.uint64)


def _suffixes(splitters: np.ndarray):
    """The suffixes at anchors with a shared seed: text, its mark, place of the first window, reach and the bytes of all windows."""
    def found(batches):
        for batch in batches:
            ids, marks, shared = batch.column("doc").to_numpy(), batch.column("mark").to_numpy(), batch.column("seeds")
            for rows, block in _blocks(batch):
                text, place, first, last, seeds = anchors(block)
                known = shared[rows]
                row = np.repeat(np.arange(len(known)), known.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                named = lambda row, seed: row << 32 | seed.astype(np.uint32)
                keep = np.isin(named(text, seeds), named(row, known.flatten().to_numpy(zero_copy_only=False)))
                text, place, first, last = text[keep], place[keep], first[keep], last[keep]
                sizes = last - first + LENGTH
                data = block.data[np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)]
                numbers = np.stack([ids[rows][text], marks[rows][text], first - block.offsets[text], place - first, sizes])
                yield _leading(block.data, place), numbers, _strings(data, sizes)
    return lambda batches: _packs(found(batches), splitters)


def _spans(bucket: pa.Table) -> pa.Table:
    """Byte ranges of the bucket's texts that an earlier text has."""
    (docs, marks, at, reach, sizes), data = unpack(bucket, 5)
    rows = np.zeros((len(docs), SPAN - 1 + LENGTH), np.uint8)
    row = np.repeat(np.arange(len(docs)), sizes)
    rows[row, np.arange(len(row)) + np.repeat(SPAN - 1 - reach - np.cumsum(sizes) + sizes, sizes)] = data
    found = repeated(rows, reach, sizes - LENGTH + 1, docs)
    # By distance from the anchor, windows run backwards.
    edges = np.diff(np.pad(found[:, ::-1].astype(np.int8), ((0, 0), (1, 1))), axis=1)
    (row, first), (_, last) = np.nonzero(edges == 1), np.nonzero(edges == -1)
    start = at[row] + reach[row] - (SPAN - 1)
    return pa.table({"doc": docs[row], "mark": marks[row].astype(np.int32), "start": start + first, "end": start + last - 1 + LENGTH})


def _splitters(texts: DataFrame, buckets: int) -> np.ndarray:
    """Leading bytes that deal the suffixes of a sample of texts evenly."""
    share = min(1.0, SAMPLE_TEXTS / max(1, texts.count()))
    sample = texts.where(F.pmod("text_hash", F.lit(1_000_000)) < int(share * 1_000_000))

    def lead(batches):
        for batch in batches:
            for block in tb.text_blocks(batch.column("text")):
                place = anchors(block)[1][::16]
                yield pa.RecordBatch.from_arrays([pa.array(_leading(block.data, place).view(np.int64) if len(place) else place)], ["lead"])

    found = np.sort(sample.select("text").mapInArrow(lead, "lead long").toArrow()["lead"].to_numpy().view(np.uint64))
    return np.unique(found[np.arange(1, buckets) * len(found) // buckets]) if len(found) else found


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each text (``doc_id`` long, ``text``) without the strings that an earlier one has.

    Removes every byte covered by a string of ``LENGTH`` bytes that also starts in a text with a smaller ``doc_id``.  One
    row for each input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept`` (binary, as a cut can
    split a character).  A null text counts as an empty one.  Texts without an id come after all others;
    texts with the same id take nothing from each other.  Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(LAST))).alias("doc"), F.hash("text").alias("mark"),
                        F.xxhash64("text").alias("text_hash"), "text")
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A whole copy of an earlier text needs no suffixes: it goes, and others find the same strings in the first one.
    sizes = texts.select("doc", "mark", "text_hash", F.octet_length("text").cast("long").alias("end")).where(F.col("end") >= LENGTH)
    firsts = sizes.groupBy("text_hash", "mark", "end").agg(F.min("doc").alias("least"))
    copies = reliable_checkpoint(sizes.join(firsts, ["text_hash", "mark", "end"]).where("least < doc")
                                 .select("doc", "mark", F.lit(0).cast("long").alias("start"), "end"))

    # The same columns and the same key in all three joins, so that the texts are dealt by id once.
    dealt = texts.select("doc", "mark", F.octet_length("text").alias("size"), F.arrow_udf(_compressed, "binary")("text").alias("packed"))
    copied = copies.select(F.col("doc").alias("copy"), F.col("mark").cast("long").alias("copy_mark")).hint("merge")
    first_hand = dealt.join(copied, (F.col("doc") == F.col("copy")) & (F.col("mark") - F.col("copy_mark") == 0), "left_anti")
    even = np.arange(1, buckets, dtype=np.uint64) * np.uint64((1 << SEED_BITS) // buckets)
    shared = (first_hand.mapInArrow(_seeds(even), PACK).groupBy("bucket").applyInArrow(_shared, "doc long, seed int")
              .groupBy("doc").agg(F.collect_set("seed").alias("seeds")))
    suffixes = dealt.join(shared.hint("merge"), "doc").mapInArrow(_suffixes(_splitters(texts, buckets)), PACK)
    spans = suffixes.groupBy("bucket").applyInArrow(_spans, "doc long, mark int, start long, end long")

    listed = spans.union(copies).groupBy("doc").agg(F.collect_list(F.struct("mark", "start", "end")).alias("spans"))
    cut_spans = F.arrow_udf(_cut, "struct<n_bytes:long,n_removed:long,n_spans:long,kept:binary>")
    cut = dealt.join(listed.hint("merge"), "doc", "left").withColumn("cut", cut_spans("packed", "size", "mark", "spans"))
    return cut.select(F.when(F.col("doc") != int(LAST), F.col("doc")).alias("doc_id"), "cut.*")


def _cut(texts: pa.Array, sizes: pa.Array, marks: pa.Array, spans: pa.Array) -> pa.Array:
    """Each compressed text without the bytes in its spans."""
    codec, out = pa.Codec("zstd"), []
    for text, size, mark, found in zip(texts.to_pylist(), sizes.to_pylist(), marks.to_pylist(), spans.to_pylist()):
        text, kept, at, runs = codec.decompress(text, size, asbytes=True) if size else b"", [], 0, 0
        for start, end in sorted((s["start"], s["end"]) for s in found or () if s["mark"] == mark):
            if start > at or not runs:
                kept.append(text[at:start])
                runs += 1
            at = max(at, end)
        kept = b"".join(kept) + text[at:]
        out.append((len(text), len(text) - len(kept), runs, kept))
    columns = zip(*out) if out else ((), (), (), ())
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(),) * 3 + (pa.binary(),))],
                                      ["n_bytes", "n_removed", "n_spans", "kept"])
