"""Ticket reports.

Ticket ids are suffixed per ticket; the mail is the base id.  A mail can have blank
automation rows beside real ones, only blank rows, or the same automation twice.  The
report drops blank rows of mails that have a real automation and keeps one row per
(week, mail, automation).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailflow.functions.ids import base_id
from mailflow.functions.text import BLANK_LABEL, blank_label, is_blank_automation
from mailflow.operators.dedup import first_per_key, oldest
from mailflow.operators.pivots import TOTAL, with_margins, zero_filled_counts
from mailflow.operators.rollups import ordered_distinct_lists
from mailflow.plans.common import with_week

TICKET_COLUMNS = ["id_correo", "event_ts", "automatismo", "segmento", "documento", "matricula_asesor"]
REPORT_COLUMNS = ["week", "id_correo", "automatismo", "event_ts", "segmento", "documento", "matricula_asesor"]
HAS_TICKET = "SI"


def ticket_blank_cleanup(tickets: DataFrame) -> DataFrame:
    """All ticket rows, except blank-automation rows of mails that have a real automation somewhere."""
    rows = tickets.select(*TICKET_COLUMNS).withColumn("_mail", base_id("id_correo")) \
        .withColumn("_blank", is_blank_automation("automatismo"))
    real_mails = rows.filter(~F.col("_blank")).select("_mail").distinct()
    kept_blank = rows.filter(F.col("_blank")).join(real_mails, "_mail", "left_anti")
    return rows.filter(~F.col("_blank")).unionByName(kept_blank).select(*TICKET_COLUMNS)


def ticket_report(tickets: DataFrame) -> DataFrame:
    """One row per (week, base id, automation): the earliest ticket, blank siblings removed.

    Deduplication runs first because it commutes with the blank rule (blankness is a
    function of the automation, which is part of the key), and leaves at most a handful
    of rows per mail, so the per-mail window afterwards never sees a large group.
    """
    rows = with_week(tickets.select(*TICKET_COLUMNS)).withColumn("mail_id", base_id("id_correo"))
    firsts = first_per_key(rows, ["week", "mail_id", "automatismo"], [oldest("event_ts")], TICKET_COLUMNS)
    blank = is_blank_automation("automatismo")
    has_real = F.max((~blank).cast("int")).over(Window.partitionBy("week", "mail_id"))
    kept = firsts.withColumn("_has_real", has_real).filter(~blank | (F.col("_has_real") == 0))
    return kept.select("week", F.col("mail_id").alias("id_correo"), *REPORT_COLUMNS[2:])


def ticket_pivot(report: DataFrame) -> DataFrame:
    """Automation x segment ticket counts per week with blank labels and all margins."""
    rows = report.select("week", blank_label("automatismo").alias("row_label"),
                         blank_label("segmento").alias("col_label"))
    cells = zero_filled_counts(rows, ["week"], ["row_label", "col_label"])
    return with_margins(cells, ["week"], ["row_label", "col_label"],
                        [["row_label", "col_label"], ["row_label"], ["col_label"], []])


def ticket_pivot_layout(pivot: DataFrame) -> DataFrame:
    """Display order of the pivot's labels: sorted labels, then (blank), then Total.

    On the column axis (blank) sits right after ``PE`` when there is one.
    """
    rows = pivot.select("week", F.lit("row").alias("axis"), F.col("row_label").alias("label"))
    cols = pivot.select("week", F.lit("col").alias("axis"), F.col("col_label").alias("label"))
    labels = rows.unionByName(cols).distinct()
    per_axis = Window.partitionBy("week", "axis")
    has_pe = F.max((F.col("label") == "PE").cast("int")).over(per_axis) == 1
    label = F.col("label")
    bucket = (F.when(label == TOTAL, 2)
              .when((label == BLANK_LABEL) & ((F.col("axis") == "row") | ~has_pe), 1)
              .otherwise(0))
    anchor = F.when((label == BLANK_LABEL) & (F.col("axis") == "col") & has_pe, F.lit("PE")).otherwise(label)
    after = (label == BLANK_LABEL).cast("int")
    keyed = labels.select("week", "axis", "label", bucket.alias("_b"), anchor.alias("_a"), after.alias("_c"))
    pos = F.row_number().over(Window.partitionBy("week", "axis").orderBy("_b", "_a", "_c"))
    return keyed.select("week", "axis", "label", pos.cast("bigint").alias("position"))


def ticket_rollup(report: DataFrame) -> DataFrame:
    """Per (week, mail): ticket count, time range, ordered distinct attribute lists, has-ticket flag."""
    lists = {
        "fichas_automatismos": "automatismo",
        "fichas_segmentos": "segmento",
        "fichas_documentos": "documento",
        "fichas_matriculas": "matricula_asesor",
    }
    rows = report.withColumnRenamed("id_correo", "mail_id")
    listed = ordered_distinct_lists(rows, ["week", "mail_id"], [F.col("event_ts"), F.col("automatismo")], lists,
                                    rows_name="fichas_rows")
    spans = rows.groupBy("week", "mail_id").agg(F.min("event_ts").alias("fichas_ts_min"),
                                                F.max("event_ts").alias("fichas_ts_max"))
    return listed.join(spans, ["week", "mail_id"]).select(
        "week", "mail_id", "fichas_rows", "fichas_ts_min", "fichas_ts_max", *lists.keys(),
        F.lit(HAS_TICKET).alias("tiene_ficha"))
