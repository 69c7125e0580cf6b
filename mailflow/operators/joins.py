"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where null equals null, keeping one copy of each key column."""
    renamed = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    joined = left.join(renamed, cond, how)
    if how in ("inner", "left", "left_outer"):
        return joined.drop(*[f"_r_{k}" for k in keys])
    merged = [F.coalesce(left[k], renamed[f"_r_{k}"]).alias(k) for k in keys]
    rest = [c for c in joined.columns if c not in keys and not any(c == f"_r_{k}" for k in keys)]
    return joined.select(*merged, *rest)
