"""One row per mail and week across all systems.

The classified mails form the base; each gets its newest validation, then the execution
and ticket rollups are full-joined on (week, base id), so mails known only to those logs
come back too.  Every side is one row per key before the joins, and all joins share the
same key, so Spark joins co-partitioned inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailflow.functions.ids import base_id
from mailflow.operators.dedup import first_per_key, newest
from mailflow.plans.common import VALIDATED, assistant_classification_filter, with_week

OVERVIEW_COLUMNS = ["week", "mail_id", "ia_timestamp", "location", "sublocation", "validado", "automatismo",
                    "segmento", "documento", "ejecucion_encontrados", "ejecucion_rows", "fichas_rows",
                    "fichas_automatismos", "tiene_ficha"]

# Source of each overview column, for the legend table written beside it.
LEGEND = [
    ("week", "calendar"), ("mail_id", "key"), ("ia_timestamp", "classifier_log"), ("location", "classifier_log"),
    ("sublocation", "classifier_log"), ("validado", "validations"), ("automatismo", "validations"),
    ("segmento", "validations"), ("documento", "validations"), ("ejecucion_encontrados", "execution_rollup"),
    ("ejecucion_rows", "execution_rollup"), ("fichas_rows", "ticket_rollup"),
    ("fichas_automatismos", "ticket_rollup"), ("tiene_ficha", "ticket_rollup"),
]

CLASSIFIER_COLUMNS = ["id_lotus", "event_ts", "ingested_at", "proyecto", "log_type", "cantidad", "location",
                      "sublocation", "subject", "question", "mail_to_agent"]
VALIDATION_COLUMNS = ["id_correo", "event_ts", "validado", "automatismo", "segmento", "documento",
                      "matricula_asesor"]


def _through(columns: list[str], last: str) -> list[str]:
    """The tie-break columns up to ``last``: enough to pick the same row's leading values."""
    return columns[:columns.index(last) + 1]


def _key(c: str) -> F.Column:
    return F.coalesce(base_id(c), F.lit(""))


def mail_overview(classifier: DataFrame | None, validations: DataFrame, exec_rollup: DataFrame,
                  ticket_rollup: DataFrame) -> DataFrame:
    """One row per (week, mail).  Without a classifier log the newest validations are the base."""
    v = with_week(validations.select(*VALIDATION_COLUMNS)).withColumn("mail_id", _key("id_correo"))
    v = first_per_key(v, ["week", "mail_id"], [newest("event_ts")], _through(VALIDATION_COLUMNS, "documento")) \
        .select("week", "mail_id", "validado", "automatismo", "segmento", "documento")
    e = exec_rollup.select("week", "mail_id", "ejecucion_encontrados", "ejecucion_rows")
    t = ticket_rollup.select("week", "mail_id", "fichas_rows", "fichas_automatismos", "tiene_ficha")
    base = v.withColumns({"ia_timestamp": F.lit(None).cast("timestamp"), "location": F.lit(None).cast("string"),
                          "sublocation": F.lit(None).cast("string")}) if classifier is None else _classified(classifier).join(
                              v, ["week", "mail_id"], "left")
    return base.join(e, ["week", "mail_id"], "full").join(t, ["week", "mail_id"], "full").select(*OVERVIEW_COLUMNS)


def overview_counts(overview: DataFrame) -> DataFrame:
    """Per week: overview rows, and those validated, executed and ticketed."""
    return overview.groupBy("week").agg(
        F.count(F.lit(1)).alias("mails"), F.count_if(F.col("validado") == VALIDATED).alias("validated"),
        F.count_if(F.col("ejecucion_encontrados").contains("SI")).alias("executed"), F.count_if(F.col("tiene_ficha") == "SI").alias("ticketed"))


def _classified(classifier: DataFrame) -> DataFrame:
    """The newest assistant classification per (week, mail)."""
    c = with_week(classifier.filter(assistant_classification_filter(require_id=False))
                  .select(*CLASSIFIER_COLUMNS)).withColumn("mail_id", _key("id_lotus"))
    return first_per_key(c, ["week", "mail_id"], [newest("event_ts")], _through(CLASSIFIER_COLUMNS, "sublocation")) \
        .select("week", "mail_id", F.col("event_ts").alias("ia_timestamp"), "location", "sublocation")


def legend(spark) -> DataFrame:
    """(column, source) rows naming where each overview column comes from."""
    return spark.createDataFrame(LEGEND, "column string, source string")


def mail_key_union(executions: DataFrame, ticket_report: DataFrame) -> DataFrame:
    """Distinct (week, mail) keys of the execution and ticket rollups with membership flags."""
    e = executions.select("week", base_id("id_correo").alias("mail_id"), F.lit(1).alias("e"), F.lit(0).alias("t"))
    t = ticket_report.select("week", F.col("id_correo").alias("mail_id"), F.lit(0).alias("e"), F.lit(1).alias("t"))
    return e.unionByName(t).groupBy("week", "mail_id").agg(
        (F.max("e") == 1).alias("in_execution"), (F.max("t") == 1).alias("in_tickets"))
