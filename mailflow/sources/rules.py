"""Review sampling rules, read from the ``review_weights`` table of ``(scope, name, value)``.

Scopes: ``default`` (one global factor), ``automatismo``, ``segmento`` and ``pair``
(weight factors per folded label, a pair named ``automation||segment``), ``fixed`` (the
fixed review quota per label) and ``required`` (fields a review row must carry).  The factors
stay a table that is joined to the strata; only the few values that shape a plan are read.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailflow.functions.text import fold_text

FACTOR_SCOPES = ("automatismo", "segmento", "pair")
DEFAULT_REQUIRED = ("Question", "MailToAgent")


@dataclasses.dataclass(frozen=True)
class ReviewRules:
    """``factors`` has one row per ``scope`` and folded ``name`` with its ``value``; None means no factors."""

    default: float = 1.0
    fixed_quota: int = 0
    fixed_weight: float = 1.0
    required: tuple[str, ...] = DEFAULT_REQUIRED
    factors: DataFrame | None = None


def load_review_rules(weights: DataFrame, fixed_label: str) -> ReviewRules:
    """Read the rules; when names collide after folding, the largest factor counts.

    The fixed quota and its weight are those of ``fixed_label``, looked up by exact name.
    """
    factors = (weights.filter(F.col("scope").isin(*FACTOR_SCOPES) & F.col("name").isNotNull() & F.col("value").isNotNull())
               .select("scope", fold_text("name").alias("name"), "value")
               .groupBy("scope", "name").agg(F.max("value").alias("value")))

    def largest(scope: str, name=None):
        return F.max(F.when((F.col("scope") == scope) & (F.lit(True) if name is None else F.col("name") == name), F.col("value")))

    default, quota, weight = weights.agg(largest("default"), largest("fixed", fixed_label), largest("automatismo", fixed_label)).first()
    required = [r["name"] for r in weights.filter((F.col("scope") == "required") & (F.col("name") != "")).select("name").distinct().collect()]
    return ReviewRules(default=1.0 if default is None else default, fixed_quota=int(quota or 0),
                       fixed_weight=1.0 if weight is None else weight, required=tuple(sorted(required)) or DEFAULT_REQUIRED,
                       factors=factors)
