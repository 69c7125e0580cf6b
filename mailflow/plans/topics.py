"""Topic reports: mails both classified and handled by a robot, by topic and segment.

Per week, the first assistant classification of each mail is joined to the first robot
result of the same raw id.  Labels are canonicalised, the robot's customer id looks up
the segment dimension, and counts and zero-filled crosstabs follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailflow.functions.text import canonical_location, canonical_sublocation, fold_text
from mailflow.operators.dedup import first_per_key, oldest
from mailflow.operators.pivots import zero_filled_counts
from mailflow.plans.common import assistant_classification_filter, robot_result_filter, with_week

NOT_FOUND_MARK = "CLIENTE_NO_ENCONTRADO"
CLASSIFIER_COLUMNS = ["id_lotus", "event_ts", "ingested_at", "proyecto", "log_type", "cantidad", "location",
                      "sublocation", "subject", "question", "mail_to_agent"]
PROCESS_COLUMNS = ["event_id", "idu", "event_ts", "ingested_at", "entorno", "origen", "pagename", "queuename",
                   "documento", "matricula_asesor", "status"]


def classified_trace_join(classifier: DataFrame, process_log: DataFrame) -> DataFrame:
    """Per (week, id): first classification joined to first robot result of the same raw id."""
    c = with_week(classifier.filter(assistant_classification_filter()).select(*CLASSIFIER_COLUMNS))
    # Only location and sublocation are used; later tie-break columns cannot change them.
    c = first_per_key(c, ["week", "id_lotus"], [oldest("event_ts")], ["event_ts", "ingested_at", "proyecto",
                                                                    "log_type", "cantidad", "location",
                                                                    "sublocation"])
    r = with_week(process_log.filter(robot_result_filter()).select(*PROCESS_COLUMNS))
    r = first_per_key(r, ["week", "idu"], [oldest("event_ts")], PROCESS_COLUMNS)
    joined = c.select("week", "id_lotus", "location", "sublocation").join(
        r.select("week", "idu", "documento", "status"),
        (F.col("id_lotus") == F.col("idu")) & (c["week"] == r["week"]), "inner")
    return joined.select(c["week"], "id_lotus", canonical_location("location").alias("location"),
                         canonical_sublocation("sublocation").alias("sublocation"), "documento", "status")


def label_counts(trace: DataFrame, label: str) -> DataFrame:
    """Per week and exact label (nulls left out): rows."""
    return trace.filter(F.col(label).isNotNull()).groupBy("week", label).agg(F.count(F.lit(1)).alias("n"))


def customer_not_found_count(trace: DataFrame) -> DataFrame:
    """Per week: rows and rows whose robot could not find the customer."""
    return trace.groupBy("week").agg(F.count(F.lit(1)).alias("n_rows"),
                                     F.count_if(F.col("status").contains(NOT_FOUND_MARK)).alias("not_found"))


def segmented_traces(trace: DataFrame, segments: DataFrame) -> DataFrame:
    """Trace rows counted per week, labels and segment of their customer, as ``n``.

    A mail counts once for each dimension row of its customer (the dimension is not deduplicated).  Rows are
    counted per customer before the join, so one with a large share of all mails is a few rows there.
    """
    labels = ["week", "location", "sublocation"]
    counts = trace.groupBy(*labels, "documento").agg(F.count(F.lit(1)).alias("n"))
    dim = segments.groupBy("numero_documento", "segmento").agg(F.count(F.lit(1)).alias("_times"))
    joined = counts.join(dim, counts["documento"] == dim["numero_documento"], "left")
    return joined.groupBy(*labels, "segmento").agg(
        F.sum(F.col("n") * F.coalesce("_times", F.lit(1))).cast("bigint").alias("n"))


def segment_mail_totals(segmented: DataFrame) -> DataFrame:
    """Per week and segment (null included): joined rows."""
    return segmented.groupBy("week", "segmento").agg(F.sum("n").cast("bigint").alias("n"))


def segment_crosstab(segmented: DataFrame, label: str) -> DataFrame:
    """Label x segment per week over observed labels and segments, zero-filled."""
    rows = segmented.filter(F.col(label).isNotNull() & F.col("segmento").isNotNull()).select("week", label, "segmento", "n")
    return zero_filled_counts(rows, ["week"], [label, "segmento"], F.sum("n"))


def label_variant_merge(subtopic_counts: DataFrame) -> DataFrame:
    """Subtopic counts merged across labels equal after folding (fold runs per distinct label)."""
    return subtopic_counts.select("week", fold_text("sublocation").alias("label"), "n").groupBy("week", "label").agg(
        F.sum("n").cast("bigint").alias("n"))
