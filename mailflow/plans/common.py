"""Row filters and derived columns shared by several reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailflow.functions.calendar import week_start

ASSISTANT_PROJECT = "MAIL_ASSISTANT"
CLASSIFIER_TYPE = "Clasificador"
VALIDATED = "VALIDADO"
PROD = "PROD"
MAILBOX_ORIGINS = ("BUZON_EMPRESAS", "BUZON_PYMES")


def assistant_classification_filter(require_id: bool = True) -> Column:
    """Classification rows of the mail assistant: right project and type, not an empty read."""
    cond = ((F.col("proyecto") == ASSISTANT_PROJECT) & (F.col("log_type") == CLASSIFIER_TYPE)
            & F.coalesce(F.col("cantidad") != 0, F.lit(True)))
    if require_id:
        cond = cond & F.col("id_lotus").isNotNull()
    return cond


def robot_result_filter() -> Column:
    """Production robot results of the two mailboxes, mail ids only (other robots use long ids)."""
    return ((F.col("pagename") == "Robot") & (F.col("entorno") == PROD)
            & F.col("origen").isin(*MAILBOX_ORIGINS) & (F.length("idu") < 20))


def context_execution_filter() -> Column:
    """Production orchestrator context executions."""
    return (F.col("entorno") == PROD) & F.col("pagename").contains("Contexto")


def with_week(df: DataFrame, ts: str = "event_ts", name: str = "week") -> DataFrame:
    """Add the reporting week (Monday) of ``ts``."""
    return df.withColumn(name, week_start(ts))


def is_validated(c: str = "validado") -> Column:
    """Exactly ``VALIDADO``; null is not validated."""
    return F.coalesce(F.col(c) == VALIDATED, F.lit(False))
