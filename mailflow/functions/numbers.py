"""Numeric helpers that never raise under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(n, d) -> Column:
    """``n / d`` as a double, or 0.0 when ``d`` is 0 or null.  No rounding or cap."""
    return F.coalesce(F.try_divide(_col(n).cast("double"), _col(d).cast("double")), F.lit(0.0))


def number_or_zero(c) -> Column:
    """The number that a text or column holds as a double, or 0.0 when it is null, not a number or NaN."""
    number = _col(c).try_cast("double")
    return F.when(F.isnan(number), 0.0).otherwise(F.coalesce(number, F.lit(0.0)))
