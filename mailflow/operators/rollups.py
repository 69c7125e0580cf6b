"""Per-key rollups of attribute values into ordered, distinct, ``' | '``-joined lists.

Each list keeps a value's first occurrence in a given row order, after trimming, and
skips null and empty values; a key without values gets ``""``.  The work is two
aggregates: first one row per (key, column, value) with the value's first position
(map-side combined, so repeated values never travel), then one short list per key.  A
list's length is bounded by the number of distinct values, not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATOR = " | "


def _named(name: str):
    def keep(x: Column) -> Column:
        return x.getField("_name") == F.lit(name)
    return keep


def ordered_distinct_lists(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                           lists: Mapping[str, str], rows_name: str | None = None) -> DataFrame:
    """One row per key with a joined list per entry of ``lists`` (output name -> source column).

    ``order`` gives ascending sort keys (nulls first) that define first occurrence.  With
    ``rows_name`` the number of input rows per key is added under that name.
    """
    keys = list(keys)
    pos = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    entries = F.array(*[F.struct(F.lit(out).alias("name"), F.trim(F.col(src).cast("string")).alias("value"))
                        for out, src in lists.items()])
    long = (df.select(*keys, pos.alias("_pos"), F.explode(entries).alias("_e"))
            .select(*keys, "_pos", F.col("_e.name").alias("_name"), F.col("_e.value").alias("_value"))
            .filter(F.col("_value").isNotNull() & (F.col("_value") != "")))
    firsts = long.groupBy(*keys, "_name", "_value").agg(F.min("_pos").alias("_pos"))
    items = firsts.groupBy(*keys).agg(
        F.collect_list(F.struct("_name", "_pos", "_value")).alias("_items"))
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    joined = counts.join(items, keys, "left")
    out = [F.col(k) for k in keys]
    for name in lists:
        chosen = F.filter(F.col("_items"), _named(name))
        joined_text = F.array_join(F.transform(F.array_sort(chosen), lambda x: x.getField("_value")), SEPARATOR)
        out.append(F.coalesce(joined_text, F.lit("")).alias(name))
    if rows_name:
        out.append(F.col("_rows").alias(rows_name))
    return joined.select(*out)
