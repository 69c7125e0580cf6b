"""Display positions (1, 2, ...) per group without sending a group to one task.

``row_number()`` over a window partitioned by week alone would sort each week in a single
task.  Here the rows are range-partitioned on (group, order) so that every task sorts a
slice, each row gets its index inside its slice, and a slice's offset inside the group is
the number of group rows in the slices before it, taken from a tiny per-slice count
table.  The sliced table is stored once so both uses see the same slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailflow.session import reliable_checkpoint


def positions(df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str = "position",
              slices: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based rank of each row by ``order`` within ``group``; ``order`` must be total."""
    group = list(group)
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(g).asc_nulls_first() for g in group] + list(order)
    sliced = (df.repartitionByRange(n, *sort_cols)
              .sortWithinPartitions(*sort_cols)
              .withColumn("_slice", F.spark_partition_id())
              .withColumn("_idx", F.monotonically_increasing_id()))
    sliced = reliable_checkpoint(sliced)
    counts = sliced.groupBy("_slice", *group).agg(F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_slice", *group, "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # A slice covers a contiguous range of the order, so there are at most
    # slices + groups (slice, group) pairs: the offset table is small by construction.
    keys = ["_slice", *group]
    offsets = offsets.withColumnsRenamed({k: f"_r{k}" for k in keys})
    joined = sliced.join(F.broadcast(offsets), [sliced[k].eqNullSafe(F.col(f"_r{k}")) for k in keys], "inner")
    pos = (F.col("_idx") - F.col("_first") + F.col("_offset") + 1).cast("bigint")
    return joined.select(*df.columns, pos.alias(name))


def running_counts(df: DataFrame, group: Sequence[str], value: str, count: str, name: str = "upto") -> DataFrame:
    """Add ``name``: how many rows of ``group`` have this ``value`` or a smaller one, when each row of ``df`` stands for ``count``.

    ``df`` has each value of a group once, so a value that very many rows share is one row here.
    """
    group = list(group)
    order = [F.col(c).asc_nulls_first() for c in (*group, value)]
    sliced = reliable_checkpoint(df.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id()))
    inside = Window.partitionBy("_slice", *group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    keys = ["_slice", *group]
    earlier = (sliced.groupBy(*keys).agg(F.sum(count).alias("_n")).withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .drop("_n").withColumnsRenamed({k: f"_r{k}" for k in keys}))
    joined = sliced.withColumn(name, F.sum(count).over(inside)).join(earlier, [F.col(k).eqNullSafe(F.col(f"_r{k}")) for k in keys])
    return joined.select(*df.columns, (F.col(name) + F.col("_before")).alias(name))
