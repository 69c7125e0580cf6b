"""Execution reports: which validated mails the orchestrator actually ran.

A validated mail with an automation counts as executed when the same week has a
production context execution whose base id equals the raw validation id.  Suffixed
validation ids never match, as in the process being measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailflow.functions.ids import base_id
from mailflow.functions.numbers import safe_ratio
from mailflow.functions.text import BLANK_LABEL, blank_label
from mailflow.operators.pivots import TOTAL, with_margins, zero_filled_counts
from mailflow.operators.rollups import ordered_distinct_lists
from mailflow.plans.common import context_execution_filter, is_validated, with_week

FOUND, NOT_FOUND = "SI", "NO"
REPORT_COLUMNS = ["week", "id_correo", "automatismo", "segmento", "documento", "matricula_asesor",
                  "idu_contexto", "encontrados"]


def context_executions(process_log: DataFrame) -> DataFrame:
    """Distinct (week, base id) of production context executions."""
    rows = process_log.filter(context_execution_filter()).select("event_ts", "idu")
    return with_week(rows).select("week", base_id("idu").alias("exec_id")).distinct()


def execution_report(report: DataFrame, process_log: DataFrame) -> DataFrame:
    """Validated mails with an automation, matched to the week's context executions."""
    mails = report.filter(is_validated() & F.col("automatismo").isNotNull() & F.col("id_correo").isNotNull()) \
        .select(*REPORT_COLUMNS[:6])
    execs = context_executions(process_log)
    joined = mails.join(execs, (mails["week"] == execs["week"]) & (mails["id_correo"] == execs["exec_id"]), "left")
    found = execs["exec_id"].isNotNull()
    return joined.select(
        mails["week"], *[mails[c] for c in REPORT_COLUMNS[1:6]],
        F.when(found, mails["id_correo"]).alias("idu_contexto"),
        F.when(found, F.lit(FOUND)).otherwise(F.lit(NOT_FOUND)).alias("encontrados"))


def execution_rate(executions: DataFrame) -> DataFrame:
    """Per week and automation: validated mails, executed mails and the execution percentage.

    The execution report has one row per (week, id_correo), so counting rows counts
    distinct mails without a distinct aggregate.
    """
    agg = executions.groupBy("week", "automatismo").agg(
        F.count("id_correo").alias("validated"),
        F.count_if(F.col("encontrados") == FOUND).alias("executed"))
    return agg.select("week", "automatismo", "validated", "executed",
                      (F.lit(100.0) * safe_ratio("executed", "validated")).alias("rate_pct"))


def execution_pivot(executions: DataFrame) -> DataFrame:
    """Automation x (found flag, segment) counts, full product of observed levels, with totals."""
    rows = executions.select("week", F.col("automatismo").alias("row_label"), "encontrados",
                             blank_label("segmento").alias("seg"))
    cells = zero_filled_counts(rows, ["week"], ["row_label", "encontrados", "seg"])
    sets = [["row_label", "encontrados", "seg"], ["row_label", "encontrados"], ["row_label"],
            ["encontrados", "seg"], ["encontrados"], []]
    return with_margins(cells, ["week"], ["row_label", "encontrados", "seg"], sets)


def execution_pivot_layout(pivot: DataFrame) -> DataFrame:
    """Display order of the pivot's rows and of its columns, which are segments grouped by found flag.

    Sorted labels come first, then (blank), then Total; among segments (blank) stands right after ``PE`` when
    the week has it.
    """
    rows = pivot.select("week", F.lit("row").alias("axis"), F.lit(None).cast("string").alias("encontrados"), F.col("row_label").alias("label"))
    cols = pivot.select("week", F.lit("col").alias("axis"), "encontrados", F.col("seg").alias("label"))
    labels = rows.unionByName(cols).distinct()
    label, after_pe = F.col("label"), F.col("_pe") & (F.col("label") == BLANK_LABEL)
    has_pe = F.max((F.col("axis") == "col") & (label == "PE")).over(Window.partitionBy("week", "axis"))
    order = Window.partitionBy("week", "axis").orderBy(
        F.col("encontrados") == TOTAL, "encontrados", F.when(label == TOTAL, 2).when((label == BLANK_LABEL) & ~after_pe, 1).otherwise(0),
        F.when(after_pe, F.lit("PE")).otherwise(label), after_pe)
    return labels.withColumn("_pe", has_pe).select(
        "week", "axis", F.row_number().over(order).cast("bigint").alias("position"), "encontrados", "label")


def execution_rollup(executions: DataFrame) -> DataFrame:
    """Per (week, base id): ordered distinct lists of the execution attributes and the row count."""
    rows = executions.withColumn("mail_id", base_id("id_correo"))
    lists = {
        "ejecucion_encontrados": "encontrados",
        "ejecucion_idu": "idu_contexto",
        "ejecucion_automatismos": "automatismo",
        "ejecucion_segmentos": "segmento",
        "ejecucion_documentos": "documento",
        "ejecucion_matriculas": "matricula_asesor",
    }
    order = [F.col("id_correo"), F.col("automatismo")]
    return ordered_distinct_lists(rows, ["week", "mail_id"], order, lists, rows_name="ejecucion_rows")
