"""Long-form pivots with zero-filled cells and margins.

A pivot is kept long — one row per (group, row label, column labels, n) — and widened only
for display.  The grid of labels is the product of the labels observed per group (a
week), built by joining two small distinct-label tables on the group key; its size is the
size of the report, never of the data.  Margins are grouping sets over the filled grid, so
totals always equal the sums of the detail cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOTAL = "Total"


def zero_filled_counts(df: DataFrame, group: Sequence[str], axes: Sequence[str], count: Column | None = None) -> DataFrame:
    """Counts per (group, axes...) over the product of labels observed per group, zeros included.

    ``df`` holds one row per counted item with non-null label columns ``axes``, or rows that are counted
    already, which the aggregate ``count`` adds up.
    """
    group = list(group)
    counts = df.groupBy(*group, *axes).agg((F.count(F.lit(1)) if count is None else count).alias("n"))
    grid = None
    for axis in axes:
        labels = counts.select(*group, axis).distinct()
        grid = labels if grid is None else grid.join(labels, group, "inner")
    return (grid.join(counts, [*group, *axes], "left")
            .select(*group, *axes, F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def with_margins(cells: DataFrame, group: Sequence[str], axes: Sequence[str],
                 sets: Sequence[Sequence[str]]) -> DataFrame:
    """Add margin rows to long ``cells`` (group, axes..., n).

    ``sets`` lists the axis subsets to keep (the full set gives the detail cells); axes
    left out of a set are labelled ``Total``.
    """
    group = list(group)
    grouping_sets = [[F.col(c) for c in (*group, *subset)] for subset in sets]
    agg = cells.groupingSets(grouping_sets, *group, *axes).agg(
        F.sum("n").cast("bigint").alias("n"), *[F.grouping(a).alias(f"_g_{a}") for a in axes])
    labels = [F.when(F.col(f"_g_{a}") == 1, F.lit(TOTAL)).otherwise(F.col(a)).alias(a) for a in axes]
    return agg.select(*group, *labels, "n")
