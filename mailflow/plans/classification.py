"""Reports over the raw classifier log and cross-log audits.

The classifier log mixes the mail assistant's classifications with polling rows and
other projects; a mail may be reclassified later with a newer time and another label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailflow.functions.ids import base_id
from mailflow.functions.json import contact_gap
from mailflow.functions.text import blank_label, canonical_sublocation, fold_text, sanitize_text
from mailflow.operators.dedup import newest
from mailflow.plans.common import CLASSIFIER_TYPE, PROD, assistant_classification_filter, with_week

CLASSIFIER_COLUMNS = ["id_lotus", "event_ts", "ingested_at", "proyecto", "log_type", "cantidad", "location",
                      "sublocation", "subject", "question", "mail_to_agent"]
UNCLASSIFIED_CATEGORIES = ("categoria no contemplada", "otros")
EXTRACT_TEXT_COLUMNS = ("location", "sublocation", "subject", "question", "mail_to_agent")
# log2 of the sketch's register count: relative standard error about 0.8%, and exact
# (coupon-list mode) for small groups.
SKETCH_LG_K = 14


def classification_latest_per_mail(classifier: DataFrame) -> DataFrame:
    """Newest classification per base id, number of classifications and whether the label changed."""
    rows = classifier.filter(assistant_classification_filter()).select(*CLASSIFIER_COLUMNS) \
        .withColumn("mail_id", base_id("id_lotus"))
    label = F.struct("location", "sublocation")
    # Columns after sublocation only break ties the output cannot see (see first_per_key).
    leading = CLASSIFIER_COLUMNS[:CLASSIFIER_COLUMNS.index("sublocation") + 1]
    best = F.min(F.struct(newest("event_ts").alias("_o0"), *[F.col(c) for c in leading])).alias("_b")
    agg = rows.groupBy("mail_id").agg(best, F.count(F.lit(1)).alias("n_rows"),
                                      F.min(label).alias("_lo"), F.max(label).alias("_hi"))
    return agg.select("mail_id", F.col("_b.event_ts").alias("event_ts"), F.col("_b.location").alias("location"),
                      F.col("_b.sublocation").alias("sublocation"), "n_rows",
                      (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("relabelled"))


def contact_gap_flags(classifier: DataFrame) -> DataFrame:
    """Per classification row: does the agent JSON lack a contact person or phone?"""
    rows = classifier.filter(F.col("id_lotus").isNotNull() & (F.col("log_type") == CLASSIFIER_TYPE))
    return rows.select("id_lotus", "event_ts", contact_gap("mail_to_agent").alias("gap"))


def subtopic_label_map(classifier: DataFrame) -> DataFrame:
    """Every raw subtopic label with its canonical and folded forms and its frequency.

    Folding runs after the aggregate, once per distinct label.
    """
    counts = classifier.filter((F.col("log_type") == CLASSIFIER_TYPE) & F.col("sublocation").isNotNull()) \
        .groupBy("sublocation").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("sublocation", canonical_sublocation("sublocation").alias("canonical"),
                         fold_text("sublocation").alias("folded"), "n")


def customer_segment_conflicts(segments: DataFrame) -> DataFrame:
    """Customers listed more than once in the segment dimension, with their distinct segments."""
    agg = segments.groupBy("numero_documento").agg(
        F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_set("segmento")).alias("segments"))
    return agg.filter(F.col("n_rows") >= 2).select(
        "numero_documento", "n_rows", "segments", (F.size("segments") > 1).alias("conflicting"))


def approx_distinct_mails_per_topic(classifier: DataFrame) -> DataFrame:
    """HyperLogLog sketch estimate of distinct base ids per (week, topic).

    Sketches are built per task and merged, so a topic holding most rows never gathers its
    ids in one place; small groups are counted exactly by the sketch's list mode.
    """
    rows = classifier.filter((F.col("log_type") == CLASSIFIER_TYPE) & F.col("id_lotus").isNotNull()
                             & F.col("location").isNotNull())
    return with_week(rows).groupBy("week", "location").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(base_id("id_lotus"), SKETCH_LG_K)).cast("double").alias("approx_mails"))


def late_arrival_audit(classifier: DataFrame, process_log: DataFrame) -> DataFrame:
    """Per log and week: rows, rows that arrived more than a day late, and the largest lag."""
    def lagged(df: DataFrame, source: str) -> DataFrame:
        lag = (F.unix_micros("ingested_at") - F.unix_micros("event_ts")) / F.lit(1_000_000.0)
        return with_week(df.select("event_ts", "ingested_at")).select(
            F.lit(source).alias("source"), "week", lag.alias("lag"))

    rows = lagged(classifier, "classifier").unionByName(lagged(process_log, "process"))
    return rows.groupBy("source", "week").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("lag") > 86_400).alias("late_1d"),
        F.max("lag").cast("double").alias("max_lag_s"))


def _mail_rows(df: DataFrame, id_col: str, source: str) -> DataFrame:
    return with_week(df.select("event_ts", id_col)).select(
        F.lit(source).alias("source"), "week", base_id(id_col).alias("mail_id"))


def distinct_mails_per_week(classifier: DataFrame, validations: DataFrame, tickets: DataFrame,
                            process_log: DataFrame) -> DataFrame:
    """Exact distinct base ids and all rows per (source log, week)."""
    rows = (_mail_rows(classifier, "id_lotus", "classifier")
            .unionByName(_mail_rows(validations, "id_correo", "validations"))
            .unionByName(_mail_rows(tickets, "id_correo", "tickets"))
            .unionByName(_mail_rows(process_log.filter(F.col("entorno") == PROD), "idu", "process")))
    return rows.groupBy("source", "week").agg(F.count_distinct("mail_id").alias("mails"),
                                              F.count(F.lit(1)).alias("rows"))


def reconciliation_gaps(classifier: DataFrame, validations: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per week: mails classified but not validated, validated but not classified, and so on."""
    classified = classifier.filter((F.col("proyecto") == "MAIL_ASSISTANT") & (F.col("log_type") == CLASSIFIER_TYPE))
    flags = []
    for df, id_col, name in ((classified, "id_lotus", "c"), (validations, "id_correo", "v"),
                             (tickets, "id_correo", "t")):
        rows = _mail_rows(df, id_col, name).filter(F.col("mail_id").isNotNull())
        flags.append(rows.select("week", "mail_id", *[F.lit(int(n == name)).alias(n) for n in "cvt"]))
    union = flags[0].unionByName(flags[1]).unionByName(flags[2])
    member = union.groupBy("week", "mail_id").agg(*[F.max(n).alias(n) for n in "cvt"])
    c, v, t = (F.col(n) == 1 for n in "cvt")
    return member.groupBy("week").agg(
        F.count_if(c & ~v).alias("classified_not_validated"),
        F.count_if(v & ~c).alias("validated_not_classified"),
        F.count_if(t & ~v).alias("ticketed_not_validated"),
        F.count_if(v & t).alias("validated_and_ticketed"))


def unclassified_extract(classifier: DataFrame) -> DataFrame:
    """Assistant classifications whose subtopic folds to 'categoria no contemplada' or 'otros'."""
    rows = classifier.filter((F.col("proyecto") == "MAIL_ASSISTANT") & (F.col("log_type") == CLASSIFIER_TYPE))
    rows = rows.withColumn("category", fold_text("sublocation")).filter(F.col("category").isin(*UNCLASSIFIED_CATEGORIES))
    return with_week(rows).select("week", "category", "id_lotus", "event_ts",
                                  *[sanitize_text(c).alias(c) for c in EXTRACT_TEXT_COLUMNS])


def otros_topic_counts(extract: DataFrame) -> DataFrame:
    """Per week and topic label: 'otros' rows with an id (no deduplication)."""
    rows = extract.filter(F.col("category") == "otros")
    return rows.groupBy("week", blank_label("location").alias("location_label")).agg(
        F.count("id_lotus").alias("count_id_lotus"))


def label_audit_by_week(classifier: DataFrame) -> DataFrame:
    """Per week, topic and subtopic labels that fold to the same text as another one that is written differently."""
    labels = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("label")) for c in ("location", "sublocation")])
    counts = (with_week(classifier.filter(assistant_classification_filter(require_id=False)).select("event_ts", "location", "sublocation"))
              .select("week", F.inline(labels)).filter(F.col("label").isNotNull())
              .groupBy("week", "field", "label").agg(F.count(F.lit(1)).alias("n")))
    alike = Window.partitionBy("week", "field", "folded")
    return (counts.withColumn("folded", fold_text("label")).filter(F.col("folded") != "")
            .withColumn("variants", F.count(F.lit(1)).over(alike)).filter(F.col("variants") > 1)
            .select("week", "field", "folded", "label", "variants", "n"))


def unclassified_terms(classifier: DataFrame, min_letters: int = 4) -> DataFrame:
    """Per week, words of mails that the classifier could not place, with their share among all mails that have them."""
    rows = with_week(classifier.filter(assistant_classification_filter()).select("event_ts", "id_lotus", "sublocation", "question"))
    words = F.array_distinct(F.regexp_extract_all(fold_text("question"), F.lit("\\p{L}+"), F.lit(0)))
    unplaced = F.coalesce(fold_text("sublocation").isin(*UNCLASSIFIED_CATEGORIES), F.lit(False))
    terms = (rows.select("week", base_id("id_lotus").alias("mail_id"), unplaced.alias("unplaced"), F.explode(words).alias("term"))
             .filter(F.length("term") >= min_letters))
    mails = terms.groupBy("week", "term", "mail_id").agg(F.max("unplaced").alias("unplaced"))
    counts = mails.groupBy("week", "term").agg(F.count_if("unplaced").alias("unclassified_mails"), F.count(F.lit(1)).alias("all_mails"))
    return counts.filter(F.col("unclassified_mails") > 0).withColumn("share", F.col("unclassified_mails") / F.col("all_mails"))
