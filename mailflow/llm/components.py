"""Connected components of a graph that is given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailflow.session import reliable_checkpoint


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every node with an edge.

    ``edges`` has the columns ``a`` and ``b``.  Rounds of two steps hang every node on ever smaller ones
    until each hangs on its root.  Every round is stored, so a lost executor costs a read.
    """
    both = F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")), F.struct(F.col("b").alias("u"), F.col("a").alias("v")))
    node = Window.partitionBy("u")
    state = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    links = reliable_checkpoint(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, now = None, state(links)
    while now != before:
        # Larger neighbours of a node hang on its smallest neighbour.
        large = (links.select(F.inline(both)).withColumn("least", F.least("u", F.min("v").over(node)))
                 .where("v > u").select(F.col("v").alias("a"), F.col("least").alias("b")))
        # Then a node and its smaller neighbours hang on the smallest of them.
        small = (large.select(F.col("a").alias("u"), F.col("b").alias("v")).withColumn("least", F.min("v").over(node))
                 .select(F.inline(F.array(F.struct(F.col("u").alias("a"), F.col("least").alias("b")),
                                          F.struct(F.col("v").alias("a"), F.col("least").alias("b")))))
                 .where("a <> b").distinct())
        links = reliable_checkpoint(small)
        before, now = now, state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
