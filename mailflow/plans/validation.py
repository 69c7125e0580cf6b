"""Validation reports.

The validation log holds one row per validation attempt; a mail may be validated again
later with a conflicting result.  A week's report keeps, per raw mail id, the earliest
validation of that week, attaches the week's first classification of the same id, and
flags mails whose automation opens a fault but whose agent parameters lack a contact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailflow.functions.ids import base_id
from mailflow.functions.json import missing_contact
from mailflow.functions.text import is_blank_text
from mailflow.operators.dedup import first_per_key, newest, oldest
from mailflow.operators.ordering import positions
from mailflow.plans.common import assistant_classification_filter, is_validated, with_week
from mailflow.session import reliable_checkpoint

# The wide columns: a mail's body and the parameters handed to the agent.
BODY_COLUMNS = ("question", "mail_to_agent")
VALIDATION_COLUMNS = ["id_correo", "event_ts", "validado", "automatismo", "segmento", "documento",
                      "matricula_asesor"]
CLASSIFICATION_COLUMNS = ["id_lotus", "event_ts", "ingested_at", "proyecto", "log_type", "cantidad", "location",
                          "sublocation", "subject", "question", "mail_to_agent"]
REPORT_COLUMNS = ["week", "id_correo", "event_ts", "validado", "automatismo", "segmento", "documento",
                  "matricula_asesor", "id_lotus", "ia_timestamp", "location", "sublocation", "subject", "question",
                  "mail_to_agent", "faltan_datos"]

MISSING_STATUS = "Sin Validado"
MISSING_SEGMENT = "Sin Segmento"


def first_validations(validations: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Earliest validation per (week, raw id_correo); null ids form one group.

    With ``keys`` (week, id_correo) only those mails are computed: the rows are reduced to
    them before the per-mail choice, which depends on a mail's own rows alone.
    """
    v = with_week(validations.select(*VALIDATION_COLUMNS))
    if keys is not None:
        v = v.join(keys.select("week", "id_correo"), ["week", "id_correo"], "left_semi")
    return first_per_key(v, ["week", "id_correo"], [oldest("event_ts")], VALIDATION_COLUMNS[1:])


def first_classifications(classifier: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Earliest assistant classification per (week, id_lotus), optionally for the given mails only."""
    c = with_week(classifier.filter(assistant_classification_filter()).select(*CLASSIFICATION_COLUMNS))
    if keys is not None:
        c = c.join(keys.select("week", F.col("id_correo").alias("id_lotus")), ["week", "id_lotus"], "left_semi")
    return first_per_key(c, ["week", "id_lotus"], [oldest("event_ts")], CLASSIFICATION_COLUMNS[1:])


def validation_report(validations: DataFrame, classifier: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """One row per (week, raw id_correo): first validation, first classification, missing-contact flag.

    ``keys`` (week, id_correo) restricts the report to those mails, for callers that
    need the wide rows of a few chosen mails only.
    """
    v = first_validations(validations, keys)
    c = first_classifications(classifier, keys).select(
        "week", "id_lotus", F.col("event_ts").alias("ia_timestamp"), "location", "sublocation", "subject",
        "question", "mail_to_agent")
    joined = v.join(c, (v["week"] == c["week"]) & (v["id_correo"] == c["id_lotus"]), "left").drop(c["week"])
    return joined.select(*REPORT_COLUMNS[:-1],
                         missing_contact("automatismo", "mail_to_agent").alias("faltan_datos"))


def _marked(column: str):
    """``"text"`` for a text that says something, null for a blank one."""
    return F.when(~is_blank_text(column), F.lit("text")).alias(column)


def _marked_classifications(classifier: DataFrame) -> DataFrame:
    """The rows of ``first_classifications`` with marks for the mail's body and parameters.

    The first row is chosen by the columns before the body, so bodies are read where they are stored and don't move.  Only
    where rows tie in those columns and differ in their marks, the choice is made by the whole text.
    """
    lead = [c for c in CLASSIFICATION_COLUMNS if c not in ("id_lotus", *BODY_COLUMNS)]
    rows = with_week(classifier.filter(assistant_classification_filter()).select(*CLASSIFICATION_COLUMNS))
    blank = [is_blank_text(c).alias(c) for c in BODY_COLUMNS]
    marked = rows.select("week", "id_lotus", F.struct(*lead).alias("lead"), *blank)
    ends = reliable_checkpoint(marked.groupBy("week", "id_lotus").agg(
        F.min(F.struct("lead", *BODY_COLUMNS)).alias("low"), F.min(F.struct("lead", *[(~F.col(c)).alias(c) for c in BODY_COLUMNS])).alias("high")))
    differ = reduce(lambda a, b: a | b, [F.col(f"low.{c}") == F.col(f"high.{c}") for c in BODY_COLUMNS])
    clear = ends.filter(~differ).select("week", "id_lotus", "low.lead.*", *[F.when(~F.col(f"low.{c}"), F.lit("text")).alias(c) for c in BODY_COLUMNS])
    unclear = ends.filter(differ).select("week", F.col("id_lotus").alias("id_correo"))
    if unclear.isEmpty():
        return clear
    return clear.unionByName(first_classifications(classifier, unclear).select("week", "id_lotus", *lead, *map(_marked, BODY_COLUMNS)))


def marked_validation_report(validations: DataFrame, classifier: DataFrame) -> DataFrame:
    """The validation report with marks instead of mail bodies and parameters, for callers that ask only what is blank."""
    c = _marked_classifications(classifier).withColumnRenamed("event_ts", "ia_timestamp").drop("ingested_at", "proyecto", "log_type", "cantidad")
    v = first_validations(validations)
    return v.join(c, (v["week"] == c["week"]) & (v["id_correo"] == c["id_lotus"]), "left").drop(c["week"]).select(*REPORT_COLUMNS[:-1])


def validation_summary(report: DataFrame) -> DataFrame:
    """Per week: mails in the validation log and those not validated (null status included)."""
    return report.groupBy("week").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(~is_validated()).alias("not_validated"))


def validation_status_counts(report: DataFrame) -> DataFrame:
    """Per week: frequency of each validation status, exact text, missing status labelled."""
    label = F.coalesce(F.col("validado"), F.lit(MISSING_STATUS)).alias("validado_label")
    return report.groupBy("week", label).agg(F.count(F.lit(1)).alias("n"))


def validation_pivot(report: DataFrame) -> DataFrame:
    """Per week: mails by automation, status and segment, observed combinations only."""
    rows = report.filter(F.col("automatismo").isNotNull() & F.col("id_correo").isNotNull())
    return rows.groupBy(
        "week", "automatismo",
        F.coalesce(F.col("validado"), F.lit(MISSING_STATUS)).alias("validado_label"),
        F.coalesce(F.col("segmento"), F.lit(MISSING_SEGMENT)).alias("segmento_label"),
    ).agg(F.count(F.lit(1)).alias("n"))


def sorted_validation_detail(report: DataFrame) -> DataFrame:
    """Display position per week: automation ascending, newest first, then id; nulls last."""
    order = [F.col("automatismo").asc_nulls_last(), F.col("event_ts").desc_nulls_last(),
             F.col("id_correo").asc_nulls_last()]
    rows = report.select("week", "id_correo", "automatismo", "event_ts")
    return positions(rows, ["week"], order).select("week", "position", "id_correo", "automatismo", "event_ts")


def validation_latest_per_mail(validations: DataFrame) -> DataFrame:
    """Newest validation per base mail id over the whole log; null ids form one group."""
    v = validations.select(*VALIDATION_COLUMNS).withColumn("mail_id", base_id("id_correo"))
    return first_per_key(v, ["mail_id"], [newest("event_ts")], VALIDATION_COLUMNS)
