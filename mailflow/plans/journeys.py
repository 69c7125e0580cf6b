"""What becomes of a mail over time: waits between the stages, repeated requests, and tickets against classifications.

A mail is its base id.  Its place in time and its topic come from its earliest assistant classification.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailflow.functions.calendar import week_start
from mailflow.functions.ids import base_id
from mailflow.functions.text import BLANK_LABEL, canonical_sublocation, fold_text, is_blank_automation
from mailflow.operators.joins import join_null_safe
from mailflow.operators.ordering import positions
from mailflow.plans.common import assistant_classification_filter, context_execution_filter

STAGES = {"validacion": "validated_at", "ficha": "ticketed_at", "ejecucion": "executed_at"}
DAY_MICROS = 86_400_000_000


def exact_quantiles(values: DataFrame, group: list[str], value: str, percents: dict[str, int]) -> DataFrame:
    """Per ``group``, for each named percentage the smallest value that as many of the rows don't exceed."""
    ranked = positions(values.select(*group, value), group, [F.col(value).asc()], name="_pos")
    sizes = values.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    rows = join_null_safe(ranked, sizes, group)
    at = {name: F.floor((F.col("_n") * percent + 99) / 100) for name, percent in percents.items()}
    hit = reduce(lambda a, b: a | b, [F.col("_pos") == place for place in at.values()])
    return rows.filter(hit).groupBy(*group).agg(
        *[F.max(F.when(F.col("_pos") == place, F.col(value))).alias(name) for name, place in at.items()])


def mail_stage_times(classifier: DataFrame, validations: DataFrame, tickets: DataFrame, process_log: DataFrame) -> DataFrame:
    """Per week and stage: classified mails, those that reached the stage, and the median and 90th percentile wait."""
    sources = [(classifier.filter(assistant_classification_filter()), "id_lotus", "start"),
               (validations, "id_correo", "validated_at"), (tickets, "id_correo", "ticketed_at"),
               (process_log.filter(context_execution_filter()), "idu", "executed_at")]
    rows = [df.select(base_id(c).alias("mail_id"), F.lit(name).alias("stage"), "event_ts") for df, c, name in sources]
    mails = reduce(DataFrame.union, rows).filter(F.col("mail_id").isNotNull()).groupBy("mail_id").agg(
        *[F.min(F.when(F.col("stage") == name, F.col("event_ts"))).alias(name) for _, _, name in sources])
    stages = F.array(*[F.struct(F.lit(stage).alias("stage"), F.col(column).alias("at")) for stage, column in STAGES.items()])
    waits = mails.filter(F.col("start").isNotNull()).select(week_start("start").alias("week"), "start", F.inline(stages)).select(
        "week", "stage", ((F.unix_micros("at") - F.unix_micros("start")) / F.lit(1e6)).alias("wait"))
    counts = waits.groupBy("week", "stage").agg(F.count(F.lit(1)).alias("classified"), F.count("wait").alias("reached"))
    spread = exact_quantiles(waits.filter(F.col("wait") >= 0), ["week", "stage"], "wait", {"p50_s": 50, "p90_s": 90})
    return counts.join(spread, ["week", "stage"], "left")


def repeat_contacts(classifier: DataFrame, validations: DataFrame, days: int = 7) -> DataFrame:
    """Per week and subtopic: mails, and those that repeat what the same customer sent within ``days`` before."""
    mails = (classifier.filter(assistant_classification_filter())
             .groupBy(base_id("id_lotus").alias("mail_id")).agg(F.min(F.struct("event_ts", "sublocation")).alias("_first")))
    customers = (validations.filter(F.col("documento").isNotNull() & F.col("id_correo").isNotNull())
                 .groupBy(base_id("id_correo").alias("mail_id")).agg(F.min(F.struct("event_ts", "documento")).alias("_customer")))
    rows = mails.join(customers, "mail_id").select(
        F.col("_first.event_ts").alias("at"), fold_text("_first.sublocation").alias("subtopic"), F.col("_customer.documento").alias("customer"))
    span = days * DAY_MICROS
    # Mails meet in blocks of time, and each also looks on from the next block, so that a customer who
    # sends a large share of all mails is still dealt over many tasks.
    micros = F.unix_micros("at")
    block = F.floor(micros / span)
    blocks = F.array(F.struct(block.alias("block"), F.lit(True).alias("own")), F.struct((block + 1).alias("block"), F.lit(False).alias("own")))
    before = Window.partitionBy("customer", "subtopic", "block").orderBy("micros").rangeBetween(-span, -1)
    seen = (rows.filter(F.col("subtopic") != "").select("at", "subtopic", "customer", micros.alias("micros"), F.inline(blocks))
            .withColumn("repeat", F.count(F.lit(1)).over(before) > 0).filter("own"))
    return seen.groupBy(week_start("at").alias("week"), "subtopic").agg(
        F.count(F.lit(1)).alias("mails"), F.count_if("repeat").alias("repeats")).withColumn("repeat_rate", F.col("repeats") / F.col("mails"))


def classification_ticket_agreement(ticket_report: DataFrame, latest: DataFrame, kpi_topics: DataFrame) -> DataFrame:
    """Per week: tickets by the automation that the mail's newest classification called for and the one they have.

    The subtopic's rule comes before the topic's; of several rules the smallest automation counts.
    """
    rules = kpi_topics.select("match_on", fold_text("mail_label").alias("label"), fold_text("ticket_label").alias("ticket"))

    def expected(match_on: str, name: str) -> DataFrame:
        return rules.filter(F.col("match_on") == match_on).groupBy(F.col("label").alias(f"_{name}")).agg(F.min("ticket").alias(name))

    labels = latest.select("mail_id", fold_text("location").alias("_by_topic"), canonical_sublocation("sublocation").alias("_sub"))
    labels = labels.withColumn("_by_subtopic", fold_text("_sub"))
    called = (labels.join(expected("subtopic", "by_subtopic"), "_by_subtopic", "left").join(expected("topic", "by_topic"), "_by_topic", "left")
              .select("mail_id", F.coalesce("by_subtopic", "by_topic").alias("expected")))
    actual = F.when(is_blank_automation("automatismo"), F.lit(BLANK_LABEL)).otherwise(fold_text("automatismo"))
    return (ticket_report.select("week", F.col("id_correo").alias("mail_id"), actual.alias("actual")).join(called, "mail_id", "left")
            .groupBy("week", "expected", "actual").agg(F.count(F.lit(1)).alias("tickets")))
