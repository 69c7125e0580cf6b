"""Prefix trie of conversations, measured by the Euler-tour technique.

Conversations that start alike share the nodes of their common turns.  A walk around the whole tree enters and
leaves every node once, so what lies below a node is what the walk gathers between these two arcs.  The arcs form
a linked list; ranking it gives each arc its position and the sums up to there, without any step per level
of the tree.

The list is ranked by contraction: tasks join the links that they hold into chains, only the heads of chains go
on to the next round, and the sums flow back from the last heads to all arcs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailflow.session import reliable_checkpoint

#: Arcs that a task joins at once, and heads of chains that one task may rank alone and send to all others.
CHUNK_ARCS, LAST_ARCS = 1 << 18, 1 << 16
#: Ids that are joined to one text before the texts of a node are digested in order.
ID_SPAN = 4_096
#: What is added up along the tour.
SUMS = ("steps", "leaves", "saved")
ROOT = -1


def _slices(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` stored in slices of the order of ``conv_id`` and ``order``, with ``slice`` and ``row``, a number that follows the order."""
    order = [F.col("conv_id"), *order]
    return reliable_checkpoint(df.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("slice"), F.monotonically_increasing_id().alias("row")))


def _running(sliced: DataFrame, value: Column, total: Callable, add: Callable, name: str) -> DataFrame:
    """Add the running total of ``value`` in each conversation; a long conversation is totalled slice by slice."""
    inside = Window.partitionBy("slice", "conv_id").orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    # Only the first conversation of a slice can have begun in an earlier one, so this table has at most a row for each slice.
    carried = (sliced.groupBy("slice", "conv_id").agg(total(value).alias("part")).select(
        F.col("slice").alias("in_slice"), F.col("conv_id").alias("of_conv"), total("part").over(before).alias("carried"))
        .where("carried IS NOT NULL"))
    return (sliced.withColumn(name, total(value).over(inside))
            .join(F.broadcast(carried), (F.col("slice") == F.col("in_slice")) & (F.col("conv_id") == F.col("of_conv")), "left")
            .withColumn(name, F.when(F.col("carried").isNull(), F.col(name)).otherwise(add(F.col(name), F.col("carried"))))
            .drop("in_slice", "of_conv", "carried"))


def _numbered(turns: DataFrame, order: Sequence[Column]) -> DataFrame:
    return _running(_slices(turns, order), F.lit(1), F.sum, lambda a, b: a + b, "depth")


def number_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn`` (from 1 on), ``role`` and ``text`` of each turn in the order of ``turn``, role and text.

    A turn without a number comes first, a null role or text becomes empty, and turns without ``conv_id`` are left out.
    """
    plain = turns.where("conv_id IS NOT NULL").select("conv_id", F.col("turn").alias("given"), *(
        F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    return _numbered(plain, [F.col("given").asc_nulls_first(), F.col("role"), F.col("text")]).select(
        "conv_id", F.col("depth").alias("turn"), "role", "text")


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row for each turn: ``depth``, ``key`` of all turns up to it, ``parent_key`` of those before it, and its size.

    Keys have 128 bits: the turns' hashes, each with its place, are combined by exclusive or.
    """
    spoken = [F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")]
    narrow = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(*spoken).alias("one"), F.xxhash64(F.lit(1), *spoken).alias("two"),
        F.octet_length(spoken[1]).cast("long").alias("n_bytes"))
    placed = reliable_checkpoint(_numbered(narrow, [F.col("turn").asc_nulls_first(), F.col("one"), F.col("two")]))
    for half, seed in (("a", 2), ("b", 3)):
        term = F.xxhash64(F.lit(seed), "depth", "one", "two")
        placed = _running(placed, term, F.bit_xor, lambda x, y: x.bitwiseXOR(y), half).withColumn(f"parent_{half}", F.col(half).bitwiseXOR(term))
    return placed.select("conv_id", "row", "depth", "n_bytes", F.struct("a", "b").alias("key"),
                         F.struct(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).alias("parent_key"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the texts of each node, which come one after the other in their order."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for depth, key, ids in zip(*(batch.column(c).to_pylist() for c in ("depth", "key", "ids"))):
            if (depth, key) != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (depth, key), hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
        yield _digest_rows(done)
    if node:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    depth, key, digest = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(depth, pa.int64()), pa.array(key, pa.struct([("a", pa.int64()), ("b", pa.int64())])),
                                       pa.array(digest, pa.string())], ["depth", "key", "ends_sha256"])


def _ends(last: DataFrame) -> DataFrame:
    """Digest of the sorted ids that end in each node.  Ids are joined by ranges first, so a node with very many is a few long texts."""
    texts = last.groupBy("depth", "key", F.floor(F.col("conv_id") / ID_SPAN).alias("span")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return (texts.repartition("depth", "key").sortWithinPartitions("depth", "key", "span").select("depth", "key", "ids")
            .mapInArrow(_digests, "depth long, key struct<a:long,b:long>, ends_sha256 string"))


def join_chains(arcs: np.ndarray, following: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Head of each arc's chain, the sums from the head to the arc, and whether the chain ends there.

    A chain follows the links as far as they lead to arcs that are given.
    """
    order = np.argsort(arcs)
    place = order[np.minimum(np.searchsorted(arcs, following, sorter=order), len(arcs) - 1)]
    last = arcs[place] != following
    back = np.arange(len(arcs))
    back[place[~last]] = np.flatnonzero(~last)
    heads = back == np.arange(len(arcs))
    total = np.where(heads, 0, sums)
    while True:
        total += total[:, back]
        further = back[back]
        if (further == back).all():
            return back, total + sums[:, back], last
        back = further


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= CHUNK_ARCS:
            yield _joined(waiting)
            waiting = []
    if sum(map(len, waiting)):
        yield _joined(waiting)


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(batches)
    arcs, following = table["arc"].to_numpy(), table["following"].to_numpy()
    back, total, last = join_chains(arcs, following, np.stack([table[c].to_numpy() for c in SUMS]))
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (arcs, arcs[back], following, last, *total)],
                                      ["arc", "head", "following", "last", *SUMS])


_CHAIN = "arc long, head long, following long, last boolean, " + ", ".join(f"{c} long" for c in SUMS)


def rank_list(links: DataFrame) -> DataFrame:
    """For each ``arc`` of a linked list the totals of ``SUMS`` from the start up to it.

    ``links`` has ``arc``, ``following`` (an arc; the last one names one that isn't there) and the numbers to add up.  Numbers
    that are close should stand close in the list, as then the first round leaves few chains.
    """
    rounds = [reliable_checkpoint(links.repartitionByRange("arc").mapInArrow(_chains, _CHAIN))]
    heads = lambda chains: chains.where("last").select(F.col("head").alias("arc"), "following", *SUMS)
    while rounds[-1].where("last").count() > LAST_ARCS:
        # By the toss of a coin, an arc goes where the one after it is or stays, so a quarter of all links meet at least.
        meet = F.when(F.pmod(F.xxhash64("arc", F.lit(len(rounds))), F.lit(2)) == 0, F.col("arc")).otherwise(F.col("following"))
        rest = heads(rounds[-1]).withColumn("meet", meet)
        rounds.append(reliable_checkpoint(rest.repartition("meet").sortWithinPartitions("meet").drop("meet").mapInArrow(_chains, _CHAIN)))
    # What is left fits into one task, whatever the size of the list.
    ranked = heads(rounds[-1]).coalesce(1).mapInArrow(_chains, _CHAIN).select("arc", *SUMS)
    ranked = F.broadcast(reliable_checkpoint(ranked))
    for chains in reversed(rounds):
        # The sums of a head are those at the end of its chain.
        ends = chains.where("last").select(F.col("head").alias("of"), *(F.col(c).alias(f"whole_{c}") for c in SUMS))
        starts = ranked.join(ends, F.col("arc") == F.col("of")).select("of", *((F.col(c) - F.col(f"whole_{c}")).alias(f"start_{c}") for c in SUMS))
        if chains is rounds[-1]:
            starts = F.broadcast(starts)
        ranked = chains.join(starts, F.col("head") == F.col("of")).select("arc", *((F.col(c) + F.col(f"start_{c}")).alias(c) for c in SUMS))
    return ranked


def _next_siblings(nodes: DataFrame) -> DataFrame:
    """``node`` and ``sibling``, the next larger node with the same parent (null: none), for all nodes but the root.

    The order is cut into slices; the last node of a slice looks at the first one of the next slice.
    """
    sliced = reliable_checkpoint(nodes.select("parent", "node").repartitionByRange("parent", "node")
                                 .withColumn("slice", F.spark_partition_id()))
    own = F.struct("parent", "node")
    # One row for each slice.
    firsts = sliced.groupBy("slice").agg(F.min(own).alias("first")).select(
        F.col("slice").alias("before"), F.lead("first").over(Window.orderBy("slice")).alias("later"))
    after = F.coalesce(F.lead(own).over(Window.partitionBy("slice").orderBy("parent", "node")), F.col("later"))
    return (sliced.join(F.broadcast(firsts), F.col("slice") == F.col("before")).withColumn("after", after)
            .select("node", F.when(F.col("after.parent") == F.col("parent"), F.col("after.node")).alias("sibling")))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all turn sequences that conversations start with, one row for each node.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``; other columns are ignored.
    ``conversations`` may name further ``conv_id``, which have no turns.  A turn without a number comes first, turns with the same
    number follow in the order of a hash, a null role or text counts as empty, and a null ``conv_id`` is no conversation.
    Without any conversation there is no node.

    A node is all conversations that share their first ``depth`` turns.  Columns: ``conv_id`` (its smallest member), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes from here on down),
    ``saved_tokens`` (bytes of text from here on down that need not be read again when each node is read once),
    ``ends_sha256`` (SHA-256 of the ascending ids of the conversations that end here, joined by commas) and ``position``
    (the node's place when the tree is walked depth first).
    """
    members = reliable_checkpoint(_prefixes(turns))
    ids = members.groupBy("conv_id").agg(F.max("depth").alias("n_turns"))
    if conversations is not None:
        more = conversations.where("conv_id IS NOT NULL").select("conv_id", F.lit(0).cast("long").alias("n_turns"))
        ids = ids.unionByName(more).groupBy("conv_id").agg(F.max("n_turns").alias("n_turns"))
    ids = reliable_checkpoint(ids)
    root_key = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(ROOT).cast("long").alias("node"), "conv_id", F.lit(0).cast("long").alias("depth"), "n_convs",
        F.lit(0).cast("long").alias("n_bytes"), root_key.alias("key"), root_key.alias("parent_key"))
    # Rows follow the ids, so the first row of a node belongs to its smallest member.
    below = members.groupBy("depth", "key").agg(F.min(F.struct("row", "conv_id")).alias("first"), F.count("*").alias("n_convs"),
                                                F.first("n_bytes").alias("n_bytes"), F.first("parent_key").alias("parent_key"))
    nodes = reliable_checkpoint(root.unionByName(below.select(
        F.col("first.row").alias("node"), "first.conv_id", "depth", "n_convs", "n_bytes", "key", "parent_key")))

    parents = nodes.where("depth > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
                                              (F.col("depth") + 1).alias("child_depth"), F.col("key").alias("of_key"))
    top = root.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    kept = ["node", "conv_id", "depth", "n_convs", "n_bytes", "key", "parent", "parent_conv_id"]
    deep = nodes.where("depth > 1").join(parents, (F.col("depth") == F.col("child_depth")) & (F.col("parent_key") == F.col("of_key")))
    family = reliable_checkpoint(deep.select(kept).union(nodes.where("depth = 1").join(F.broadcast(top)).select(kept)))
    children = family.groupBy(F.col("parent").alias("of")).agg(F.min("node").alias("first_child"), F.count("*").alias("n_children"))
    siblings = _next_siblings(family).withColumnRenamed("node", "next_to")
    alone = nodes.where("depth = 0").select(*kept[:6], F.lit(None).cast("long").alias("parent"), F.lit(None).cast("long").alias("parent_conv_id"))
    linked = reliable_checkpoint(family.union(alone).join(children, F.col("node") == F.col("of"), "left")
                                 .join(siblings, F.col("node") == F.col("next_to"), "left").drop("of", "next_to"))

    # Arc 2n enters node n and arc 2n + 1 leaves it.
    enter, leave = F.col("node") * 2, F.col("node") * 2 + 1
    zero, leaf = F.lit(0).cast("long"), F.col("first_child").isNull()
    saved = (F.col("n_convs") - 1) * F.col("n_bytes")
    arcs = linked.select(F.inline(F.array(
        F.struct(enter.alias("arc"), F.when(leaf, leave).otherwise(F.col("first_child") * 2).alias("following"),
                 (zero + 1).alias("steps"), leaf.cast("long").alias("leaves"), saved.alias("saved")),
        # The arc after the last one isn't there: the root leaves for its own parent.
        F.struct(leave.alias("arc"), F.coalesce(F.col("sibling") * 2, F.col("parent") * 2 + 1, F.lit(2 * ROOT - 1).cast("long")).alias("following"),
                 zero.alias("steps"), zero.alias("leaves"), zero.alias("saved")))))
    # Between entering and leaving a node, the tour adds up everything below it.
    leaving = F.pmod("arc", F.lit(2)) == 1
    gained = rank_list(arcs).groupBy(F.floor(F.col("arc") / 2).alias("of")).agg(
        *(F.sum(F.when(leaving, F.col(c)).otherwise(-F.col(c))).alias(c) for c in SUMS), F.min("steps").alias("position"))

    last = members.join(ids.withColumnRenamed("conv_id", "of_conv"), (F.col("conv_id") == F.col("of_conv")) & (F.col("depth") == F.col("n_turns")))
    turnless = ids.where("n_turns = 0").select("conv_id", F.col("n_turns").alias("depth"), root_key.alias("key"))
    ends = _ends(last.select("conv_id", "depth", "key").union(turnless)).select(
        F.col("depth").alias("end_depth"), F.col("key").alias("end_key"), "ends_sha256")
    nothing = F.lit(hashlib.sha256().hexdigest())
    return (linked.join(gained, F.col("node") == F.col("of"))
            .join(ends, (F.col("depth") == F.col("end_depth")) & (F.col("key") == F.col("end_key")), "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"),
                    (F.col("leaves") + leaf.cast("long")).alias("n_leaves"), (F.col("saved") + saved).alias("saved_tokens"),
                    F.coalesce("ends_sha256", nothing).alias("ends_sha256"), "position"))
