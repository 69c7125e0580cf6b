"""One row per key, chosen by an explicit total order.

Logs contain repeated rows and later, conflicting copies, so "the first validation" or
"the newest classification" must be defined by an order that is total and does not depend
on partitioning: the requested sort keys, then every other column in table order, nulls
first.  The choice is computed as ``min(struct(sort keys..., columns...))`` per key.  That
is an ordinary aggregate, so Spark combines map-side before the shuffle: a key that holds
a large share of all rows is reduced inside each task instead of being sent whole to one
task, as a ``row_number()`` window would do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def newest(ts) -> Column:
    """Sort key that puts the greatest timestamp first (nulls last)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.coalesce(F.lit(0) - F.unix_micros(col), F.lit(2**62))


def oldest(ts) -> Column:
    """Sort key that puts the smallest timestamp first (nulls first, like every tie-break)."""
    return F.col(ts) if isinstance(ts, str) else ts


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column] = (),
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Keep, per ``keys``, the row that is smallest by ``order`` and then by the other columns.

    ``order`` holds ascending sort keys (see ``newest`` and ``oldest``).  Ties are broken
    by ``columns`` (default: every non-key column, in table order), ascending with nulls
    first.  The result has the key columns followed by ``columns``.

    The chosen row is a lexicographic minimum, and the leading fields of a minimum are the
    minimum of the leading fields; so a caller that needs only the first columns of the
    tie-break order may pass just those and get the same values, without moving the
    later (often wide) columns through the shuffle.
    """
    keys = list(keys)
    if columns is None:
        columns = df.columns
    columns = [c for c in columns if c not in keys]
    sort_fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    best = F.min(F.struct(*sort_fields, *[F.col(c) for c in columns])).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in columns])
