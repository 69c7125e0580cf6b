"""Handling times: seconds from a ticket's opening to its handling.

Context mode measures every context-mode step of a mail from the mail's first opening;
closure mode measures, for mails handled in normal mode, the first contact closure from
the same opening.  Service accounts are excluded from openings and steps, and negative
durations (a step logged before its opening) are dropped.

Per topic the reports give the mean, the exact median and the statistic the process
owners read (the median for closures and for the invoice-copy topic, the mean
otherwise).  The exact median ranks values with range-partitioned slices, so a topic
holding most rows is still sorted by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailflow.functions.ids import agent_id, base_id
from mailflow.operators.dedup import first_per_key
from mailflow.operators.joins import join_null_safe
from mailflow.operators.ordering import running_counts
from mailflow.plans.common import PROD, with_week

EXCLUDED_AGENTS = ("t900001", "t900002", "t900003")
OPEN_PAGE = "AperturaFicha"
CONTEXT_PREFIX = "Contexto "
NORMAL_PAGE = "Tramitacion"
CLOSE_PAGE = "CierreContacto"
MEDIAN_CONTEXT_TOPICS = ("Duplicado Factura",)
QUANTILES = (0.25, 0.5, 0.75, 0.9)
QUANTILE_ACCURACY = 10_000


def _agent_ok(excluded: Sequence[str]):
    agent = agent_id("matricula_asesor")
    return agent.isNotNull() & ~agent.isin(*excluded)


def _seconds(end: str, start: str):
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def _prod(process_log: DataFrame) -> DataFrame:
    return process_log.filter(F.col("entorno") == PROD) \
        .select("event_id", "idu", "event_ts", "pagename", "queuename", "matricula_asesor")


def openings(process_log: DataFrame, excluded: Sequence[str] = EXCLUDED_AGENTS) -> DataFrame:
    """First opening per mail key (ties: smallest event id), service accounts excluded."""
    rows = _prod(process_log).filter((F.col("pagename") == OPEN_PAGE) & _agent_ok(excluded)) \
        .select(base_id("idu").alias("key"), "event_ts", "event_id")
    first = first_per_key(rows, ["key"], [F.col("event_ts"), F.col("event_id")], ["event_ts"])
    return first.select("key", F.col("event_ts").alias("hora_apertura_ficha"))


def handling_time_context(process_log: DataFrame, excluded: Sequence[str] = EXCLUDED_AGENTS) -> DataFrame:
    """One row per context-mode step paired with its mail's opening; durations below 0 dropped."""
    steps = _prod(process_log).filter(F.col("pagename").startswith(CONTEXT_PREFIX) & _agent_ok(excluded)) \
        .select("event_id", F.col("queuename").alias("topic"), base_id("idu").alias("key"),
                F.col("event_ts").alias("tiempo_inicio"))
    paired = steps.join(openings(process_log, excluded), "key")
    out = paired.select("event_id", "topic", F.col("key").alias("idu"), "tiempo_inicio", "hora_apertura_ficha",
                        _seconds("tiempo_inicio", "hora_apertura_ficha").alias("tiempo_total_s"))
    return out.filter(F.col("tiempo_total_s") >= 0)


def handling_time_closure(process_log: DataFrame, excluded: Sequence[str] = EXCLUDED_AGENTS) -> DataFrame:
    """Per (topic, mail) handled in normal mode: seconds from opening to the first closure."""
    prod = _prod(process_log)
    handled = prod.filter((F.col("pagename") == NORMAL_PAGE) & _agent_ok(excluded)) \
        .select(F.col("queuename").alias("topic"), base_id("idu").alias("key")).distinct()
    closes = prod.filter(F.col("pagename") == CLOSE_PAGE).select(base_id("idu").alias("key"), "event_ts", "event_id")
    first_close = first_per_key(closes, ["key"], [F.col("event_ts"), F.col("event_id")], ["event_ts"]) \
        .select("key", F.col("event_ts").alias("hora_cierre"))
    paired = handled.join(first_close, "key").join(openings(process_log, excluded), "key")
    out = paired.select("topic", F.col("key").alias("idu"), "hora_cierre", "hora_apertura_ficha",
                        _seconds("hora_cierre", "hora_apertura_ficha").alias("tiempo_total_s"))
    return out.filter(F.col("tiempo_total_s") >= 0)


def exact_medians(values: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Exact median of ``value`` per ``group``: mean of the middle one or two ranked values.

    Only different values are ranked, each with the number of its rows.
    """
    group = list(group)
    different = values.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_times"))
    ranked = running_counts(different, group, value, "_times", name="_upto")
    sizes = values.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    holds = lambda place: (F.col("_upto") >= place) & (F.col("_upto") - F.col("_times") < place)
    # For an odd number of rows both places are the same.
    middles = holds(F.floor((F.col("_n") + 1) / 2)).cast("int") + holds(F.ceil((F.col("_n") + 1) / 2)).cast("int")
    middle = join_null_safe(ranked, sizes, group).withColumn("_middles", middles).filter("_middles > 0")
    return middle.groupBy(*group).agg((F.sum(F.col(value) * F.col("_middles")) / 2).alias("median_s"))


def _handling_rows(context: DataFrame, closure: DataFrame) -> DataFrame:
    return context.select(F.lit("contexto").alias("mode"), "topic", "tiempo_total_s", F.col("tiempo_inicio").alias("at")).unionByName(
        closure.select(F.lit("cierre").alias("mode"), "topic", "tiempo_total_s", F.col("hora_cierre").alias("at")))


def _handling_stats(rows: DataFrame, group: list[str]) -> DataFrame:
    stats = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.avg("tiempo_total_s").alias("mean_s"))
    out = join_null_safe(stats, exact_medians(rows, group, "tiempo_total_s"), group)
    use_median = (F.col("mode") == "cierre") | F.col("topic").isin(*MEDIAN_CONTEXT_TOPICS)
    return out.select(*group, "n", "mean_s", "median_s",
                      F.when(use_median, F.col("median_s")).otherwise(F.col("mean_s")).alias("reported_s"))


def handling_time_topic_stats(context: DataFrame, closure: DataFrame) -> DataFrame:
    """Per (mode, topic): rows, mean, exact median and the reported statistic."""
    return _handling_stats(_handling_rows(context, closure), ["mode", "topic"])


def handling_time_weekly(context: DataFrame, closure: DataFrame) -> DataFrame:
    """The same per week, with the reported statistic as a ratio of the week before's."""
    stats = _handling_stats(with_week(_handling_rows(context, closure), "at"), ["week", "mode", "topic"])
    weeks = Window.partitionBy("mode", "topic").orderBy("week")
    before = F.when(F.lag("week").over(weeks) == F.date_sub("week", 7), F.lag("reported_s").over(weeks))
    return stats.withColumn("change_ratio", F.try_divide("reported_s", before))


def approx_handling_time_quantiles(context: DataFrame) -> DataFrame:
    """Per topic: exact row count and approximate quartiles and 90th percentile (mergeable sketch)."""
    q = F.percentile_approx("tiempo_total_s", list(QUANTILES), QUANTILE_ACCURACY)
    agg = context.groupBy("topic").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("topic", "n", *[F.col("_q")[i].alias(f"p{int(p * 100)}") for i, p in enumerate(QUANTILES)])
