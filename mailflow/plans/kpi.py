"""KPI funnels per topic and customer segment.

Mail counts come from the topic crosstabs (classified and robot-handled mails by segment),
ticket counts from the ticket report, and the rules table names, for each KPI topic, the
mail labels it counts and the ticket automation that matches it.  Labels are compared
after folding.  Mails and tickets come from different logs, so a rate can exceed 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailflow.functions.numbers import safe_ratio
from mailflow.functions.text import BLANK_LABEL, fold_text
from mailflow.plans.common import is_validated

SEGMENTS = ("GGCC", "ME", "PE")
SEGMENT_ALIASES = {"GC": "GGCC"}
OVERALL = "overall"


def mail_segment(c) -> F.Column:
    """Segment of a mail row, with accepted aliases mapped (``GC`` is ``GGCC``)."""
    col = F.col(c) if isinstance(c, str) else c
    out = col
    for alias, target in SEGMENT_ALIASES.items():
        out = F.when(col == alias, F.lit(target)).otherwise(out)
    return out


def _levels(df: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """Add an ``overall`` level per key as the sum of the segment levels."""
    overall = df.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in sums]) \
        .withColumn("level", F.lit(OVERALL))
    return df.unionByName(overall)


def kpi_topic_funnel_detail(segmented: DataFrame, tickets: DataFrame, rules: DataFrame) -> DataFrame:
    """Funnel per (week, kpi_topic, level) with all_mails kept for the headline.

    ``segmented`` holds the classified-and-handled mails counted per labels and dimension segment.
    The topic and subtopic crosstabs would add only zero cells, which change no sum, so
    the counts are taken from these rows.  Tickets are counted per raw label too, so labels
    are folded per count cell, never per row.
    """
    rules = rules.select("kpi_topic", "match_on", fold_text("mail_label").alias("label"),
                         fold_text("ticket_label").alias("ticket"))
    cells = segmented.filter(F.col("segmento").isNotNull())
    topic_rows = cells.filter(F.col("location").isNotNull()) \
        .select("week", fold_text("location").alias("label"), "segmento", "n", F.lit("topic").alias("match_on"))
    sub_rows = cells.filter(F.col("sublocation").isNotNull()) \
        .select("week", fold_text("sublocation").alias("label"), "segmento", "n",
                F.lit("subtopic").alias("match_on"))
    mail_rows = topic_rows.unionByName(sub_rows).withColumn("level", mail_segment("segmento")) \
        .filter(F.col("level").isin(*SEGMENTS))
    label_rules = rules.select("kpi_topic", "match_on", "label").distinct()
    mails = mail_rows.join(label_rules, ["match_on", "label"]) \
        .groupBy("week", "kpi_topic", "level").agg(F.sum("n").cast("bigint").alias("mails"))
    all_mails = mail_rows.filter(F.col("match_on") == "topic") \
        .groupBy("week", "level").agg(F.sum("n").cast("bigint").alias("all_mails"))
    ticket_rules = rules.select("kpi_topic", "ticket").distinct()
    ticket_cells = tickets.filter(F.col("segmento").isin(*SEGMENTS)) \
        .groupBy("week", "automatismo", "segmento").agg(F.count(F.lit(1)).alias("n"))
    ticket_rows = ticket_cells.select("week", fold_text("automatismo").alias("ticket"),
                                      F.col("segmento").alias("level"), "n")
    ticket_counts = ticket_rows.join(ticket_rules, "ticket") \
        .groupBy("week", "kpi_topic", "level").agg(F.sum("n").cast("bigint").alias("tickets"))

    weeks = segmented.select("week").unionByName(tickets.select("week")).distinct()
    topics = sorted(r["kpi_topic"] for r in rules.select("kpi_topic").distinct().collect())
    grid = weeks.select("week", F.explode(F.array(*[F.lit(t) for t in topics]).cast("array<string>")).alias("kpi_topic")) \
        .select("week", "kpi_topic", F.explode(F.array(*[F.lit(s) for s in SEGMENTS])).alias("level"))
    seg = (grid.join(mails, ["week", "kpi_topic", "level"], "left")
           .join(ticket_counts, ["week", "kpi_topic", "level"], "left")
           .join(all_mails, ["week", "level"], "left")
           .select("week", "kpi_topic", "level",
                   *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("mails", "tickets",
                                                                                      "all_mails")]))
    full = _levels(seg, ["week", "kpi_topic"], ["mails", "tickets", "all_mails"])
    return full.select("week", "kpi_topic", "level", "mails", "tickets", "all_mails",
                       safe_ratio("mails", "all_mails").alias("mail_share"),
                       safe_ratio("tickets", "mails").alias("ticket_rate"))


def kpi_topic_funnel(detail: DataFrame) -> DataFrame:
    return detail.select("week", "kpi_topic", "level", "mails", "mail_share", "tickets", "ticket_rate")


def kpi_headline(detail: DataFrame, rules: DataFrame, not_found: DataFrame) -> DataFrame:
    """Per week and level: all mails, headline-topic mails and tickets, their rate, customers not found."""
    headline = rules.filter(F.col("headline")).select("kpi_topic").distinct()
    per_level = detail.groupBy("week", "level").agg(F.max("all_mails").alias("all_mails"))
    heads = detail.join(headline, "kpi_topic").groupBy("week", "level").agg(
        F.sum("mails").cast("bigint").alias("headline_mails"),
        F.sum("tickets").cast("bigint").alias("headline_tickets"))
    out = per_level.join(heads, ["week", "level"], "left").join(
        not_found.select("week", F.col("not_found").alias("_nf")), "week", "left")
    return out.select(
        "week", "level", "all_mails",
        F.coalesce("headline_mails", F.lit(0)).cast("bigint").alias("headline_mails"),
        F.coalesce("headline_tickets", F.lit(0)).cast("bigint").alias("headline_tickets"),
        safe_ratio(F.coalesce("headline_tickets", F.lit(0)), F.coalesce("headline_mails", F.lit(0)))
        .alias("headline_rate"),
        F.when(F.col("level") == OVERALL, F.coalesce("_nf", F.lit(0))).cast("bigint").alias("not_found"))


def funnel_segment(c) -> F.Column:
    """Segment for the validation funnel: alias mapped, null or empty as ``(blank)``."""
    seg = mail_segment(c)
    return F.when(seg.isNull() | (seg == ""), F.lit(BLANK_LABEL)).otherwise(seg)


def weekly_funnel_by_segment(report: DataFrame, executions: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per week and segment: mails, validated with automation, executed, and ticketed."""
    mails = report.filter(F.col("id_correo").isNotNull()).select(
        "week", "id_correo", funnel_segment("segmento").alias("segment"),
        (is_validated() & F.col("automatismo").isNotNull()).alias("_val"))
    executed = executions.filter(F.col("encontrados") == "SI").select("week", "id_correo",
                                                                      F.lit(True).alias("_exe"))
    ticketed = tickets.select("week", "id_correo").distinct().withColumn("_tk", F.lit(True))
    joined = mails.join(executed, ["week", "id_correo"], "left").join(ticketed, ["week", "id_correo"], "left")
    return joined.groupBy("week", "segment").agg(
        F.count(F.lit(1)).alias("mails"), F.count_if("_val").alias("validated"),
        F.count_if(F.coalesce("_exe", F.lit(False))).alias("executed"),
        F.count_if(F.coalesce("_tk", F.lit(False))).alias("ticketed"))


def customer_week_activity(report: DataFrame, tickets: DataFrame, segments: DataFrame) -> DataFrame:
    """Per (week, customer): validation-log mails, validated mails, tickets, and the customer's segment."""
    v = report.filter(F.col("documento").isNotNull()).groupBy("week", "documento").agg(
        F.count(F.lit(1)).alias("mails"), F.count_if(is_validated()).alias("validated"))
    t = tickets.filter(F.col("documento").isNotNull()).groupBy("week", "documento").agg(
        F.count(F.lit(1)).alias("tickets"))
    seg = segments.filter(F.col("segmento").isNotNull()).groupBy("numero_documento").agg(
        F.min("segmento").alias("segmento"))
    both = v.join(t, ["week", "documento"], "full")
    out = both.join(seg, both["documento"] == seg["numero_documento"], "left")
    return out.select("week", "documento", "segmento",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("mails", "validated", "tickets")])
