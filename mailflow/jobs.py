"""One function per report, taking a SparkSession and the folder holding the log tables
(or a ``LogTables`` over it, to restrict the time range or allow missing inputs).

Each returns a DataFrame over the whole tables.  Reports of several stages store small
intermediate tables in the checkpoint folder while they are built.  The functions compose
the DataFrame-level builders of ``mailflow.plans``.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from functools import reduce, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailflow.plans import (
    classification, execution, extraction, journeys, kpi, overview, review, stats, tickets, timing, topics, validation, weekly,
)
from mailflow.plans.common import with_week
from mailflow.session import reliable_checkpoint, scratch_path
from mailflow.sources.rules import load_review_rules
from mailflow.sources.tables import TIMED_TABLES, LogTables
from mailflow.sources.writers import read_weeks, write_weeks

log = logging.getLogger(__name__)


def _t(spark: SparkSession, root) -> LogTables:
    """The tables under ``root``; a ``LogTables`` is used as given (time range, optional inputs)."""
    return root if isinstance(root, LogTables) else LogTables(spark, root)


def _shared(build):
    """Makes a run of several reports, which share a ``LogTables``, compute and store this table only once.

    For a report alone, the table stays part of its plan, where Spark leaves out what the report doesn't need.
    """
    @wraps(build)
    def once(spark: SparkSession, root, **options):
        built = root.built if isinstance(root, LogTables) else None
        if built is None:
            return build(spark, root, **options)
        key = build.__name__, *options.items()
        if key not in built:
            noted, root.used, root.missing = (root.used, root.missing), set(), set()
            found = build(spark, root, **options)
            built[key] = reliable_checkpoint(found) if isinstance(found, DataFrame) else found, root.used, root.missing
            root.used, root.missing = noted
        found, used, missing = built[key]
        # Whoever takes the stored table has read its inputs too.
        root.used |= used
        root.missing |= missing
        return found
    return once


# Validation -----------------------------------------------------------------------------

def validation_report(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return validation.validation_report(t.validations, t.classifier_log)


@_shared
def _validation_mails(spark: SparkSession, root: str) -> DataFrame:
    """The validation columns of the validation report: the first validation per (week, raw id).

    The report adds the week's first classification by a left join on a unique key, which
    changes neither the rows nor these columns, so reports that need only them skip the
    classifier log and its wide text.
    """
    return validation.first_validations(_t(spark, root).validations)


def validation_summary(spark: SparkSession, root: str) -> DataFrame:
    return validation.validation_summary(_validation_mails(spark, root))


def validation_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return validation.validation_status_counts(_validation_mails(spark, root))


def validation_pivot(spark: SparkSession, root: str) -> DataFrame:
    return validation.validation_pivot(_validation_mails(spark, root))


def sorted_validation_detail(spark: SparkSession, root: str) -> DataFrame:
    return validation.sorted_validation_detail(_validation_mails(spark, root))


def validation_latest_per_mail(spark: SparkSession, root: str) -> DataFrame:
    return validation.validation_latest_per_mail(_t(spark, root).validations)


# Execution ------------------------------------------------------------------------------

@_shared
def execution_report(spark: SparkSession, root: str) -> DataFrame:
    return execution.execution_report(_validation_mails(spark, root), _t(spark, root).process_log)


def execution_rate(spark: SparkSession, root: str) -> DataFrame:
    return execution.execution_rate(execution_report(spark, root))


def execution_pivot(spark: SparkSession, root: str) -> DataFrame:
    return execution.execution_pivot(execution_report(spark, root))


def execution_pivot_layout(spark: SparkSession, root: str) -> DataFrame:
    return execution.execution_pivot_layout(execution_pivot(spark, root))


@_shared
def execution_rollup(spark: SparkSession, root: str) -> DataFrame:
    return execution.execution_rollup(execution_report(spark, root))


# Tickets --------------------------------------------------------------------------------

def ticket_blank_cleanup(spark: SparkSession, root: str) -> DataFrame:
    return tickets.ticket_blank_cleanup(_t(spark, root).tickets)


@_shared
def ticket_report(spark: SparkSession, root: str) -> DataFrame:
    return tickets.ticket_report(_t(spark, root).tickets)


def ticket_pivot(spark: SparkSession, root: str) -> DataFrame:
    return tickets.ticket_pivot(ticket_report(spark, root))


def ticket_pivot_layout(spark: SparkSession, root: str) -> DataFrame:
    return tickets.ticket_pivot_layout(ticket_pivot(spark, root))


def ticket_rollup(spark: SparkSession, root: str) -> DataFrame:
    return tickets.ticket_rollup(ticket_report(spark, root))


# Classifier log and audits --------------------------------------------------------------

def classification_latest_per_mail(spark: SparkSession, root: str) -> DataFrame:
    return classification.classification_latest_per_mail(_t(spark, root).classifier_log)


def contact_gap_flags(spark: SparkSession, root: str) -> DataFrame:
    return classification.contact_gap_flags(_t(spark, root).classifier_log)


def subtopic_label_map(spark: SparkSession, root: str) -> DataFrame:
    return classification.subtopic_label_map(_t(spark, root).classifier_log)


def customer_segment_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return classification.customer_segment_conflicts(_t(spark, root).customer_segments)


def approx_distinct_mails_per_topic(spark: SparkSession, root: str) -> DataFrame:
    return classification.approx_distinct_mails_per_topic(_t(spark, root).classifier_log)


def late_arrival_audit(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return classification.late_arrival_audit(t.classifier_log, t.process_log)


def distinct_mails_per_week(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return classification.distinct_mails_per_week(t.classifier_log, t.validations, t.tickets, t.process_log)


def reconciliation_gaps(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return classification.reconciliation_gaps(t.classifier_log, t.validations, t.tickets)


@_shared
def unclassified_extract(spark: SparkSession, root: str) -> DataFrame:
    return classification.unclassified_extract(_t(spark, root).classifier_log)


def otros_topic_counts(spark: SparkSession, root: str) -> DataFrame:
    return classification.otros_topic_counts(unclassified_extract(spark, root))


def label_audit_by_week(spark: SparkSession, root: str) -> DataFrame:
    return classification.label_audit_by_week(_t(spark, root).classifier_log)


def unclassified_terms(spark: SparkSession, root: str) -> DataFrame:
    return classification.unclassified_terms(_t(spark, root).classifier_log)


# Journeys of mails ----------------------------------------------------------------------

def mail_stage_times(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return journeys.mail_stage_times(t.classifier_log, t.validations, t.tickets, t.process_log)


def repeat_contacts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return journeys.repeat_contacts(t.classifier_log, t.validations)


def classification_ticket_agreement(spark: SparkSession, root: str) -> DataFrame:
    return journeys.classification_ticket_agreement(
        ticket_report(spark, root), classification_latest_per_mail(spark, root), _t(spark, root).kpi_topics)


# Topics ---------------------------------------------------------------------------------

@_shared
def classified_trace_join(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return topics.classified_trace_join(t.classifier_log, t.process_log)


def subtopic_mail_counts(spark: SparkSession, root: str) -> DataFrame:
    return topics.label_counts(classified_trace_join(spark, root), "sublocation")


def topic_mail_counts(spark: SparkSession, root: str) -> DataFrame:
    return topics.label_counts(classified_trace_join(spark, root), "location")


def robot_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return topics.label_counts(classified_trace_join(spark, root), "status")


def customer_not_found_count(spark: SparkSession, root: str) -> DataFrame:
    return topics.customer_not_found_count(classified_trace_join(spark, root))


@_shared
def _segmented(spark: SparkSession, root: str) -> DataFrame:
    return topics.segmented_traces(classified_trace_join(spark, root), _t(spark, root).customer_segments)


def segment_mail_totals(spark: SparkSession, root: str) -> DataFrame:
    return topics.segment_mail_totals(_segmented(spark, root))


def segment_by_subtopic(spark: SparkSession, root: str) -> DataFrame:
    return topics.segment_crosstab(_segmented(spark, root), "sublocation")


def segment_by_topic(spark: SparkSession, root: str) -> DataFrame:
    return topics.segment_crosstab(_segmented(spark, root), "location")


def label_variant_merge(spark: SparkSession, root: str) -> DataFrame:
    return topics.label_variant_merge(subtopic_mail_counts(spark, root))


# KPIs -----------------------------------------------------------------------------------

@_shared
def _kpi_detail(spark: SparkSession, root: str) -> DataFrame:
    return kpi.kpi_topic_funnel_detail(_segmented(spark, root), ticket_report(spark, root),
                                       _t(spark, root).kpi_topics)


def kpi_topic_funnel(spark: SparkSession, root: str) -> DataFrame:
    return kpi.kpi_topic_funnel(_kpi_detail(spark, root))


def kpi_headline(spark: SparkSession, root: str) -> DataFrame:
    return kpi.kpi_headline(_kpi_detail(spark, root), _t(spark, root).kpi_topics,
                            customer_not_found_count(spark, root))


def weekly_funnel_by_segment(spark: SparkSession, root: str) -> DataFrame:
    report = _validation_mails(spark, root)
    return kpi.weekly_funnel_by_segment(report, execution.execution_report(report, _t(spark, root).process_log),
                                        ticket_report(spark, root))


def customer_week_activity(spark: SparkSession, root: str) -> DataFrame:
    return kpi.customer_week_activity(_validation_mails(spark, root), ticket_report(spark, root),
                                      _t(spark, root).customer_segments)


# Overview -------------------------------------------------------------------------------

def mail_overview(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    # An absent log is a table without rows, but the overview then needs another base.
    classifier, executions = t.classifier_log, execution_rollup(spark, t)
    if t.missing & {"validations", "process_log"}:
        # Without one of its logs the rollup would report every mail as not executed.
        executions = executions.where(F.lit(False))
    return overview.mail_overview(None if "classifier_log" in t.missing else classifier, t.validations, executions, ticket_rollup(spark, t))


def overview_without_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What the weekly overview still knows when one of the logs is absent, for each log in turn.

    Each overview is stored whole under ``out`` (a fresh folder under the checkpoint folder by default).
    """
    out = out or scratch_path(spark, f"overviews-{uuid.uuid4().hex}")
    counts = []
    for name in TIMED_TABLES:
        log.warning("building the mail overview without %s", name)
        mail_overview(spark, LogTables(spark, root, absent=(name,))).write.parquet(f"{out}/absent={name}")
        stored = spark.read.parquet(f"{out}/absent={name}")
        counts.append(overview.overview_counts(stored).select(F.lit(name).alias("absent"), "*"))
    return reduce(DataFrame.union, counts)


def mail_key_union(spark: SparkSession, root: str) -> DataFrame:
    return overview.mail_key_union(execution_report(spark, root), ticket_report(spark, root))


# Review sample ------------------------------------------------------------------------

def _rules(spark: SparkSession, root: str):
    return load_review_rules(_t(spark, root).review_weights, review.NO_ACTION)


def _pool(spark: SparkSession, root: str) -> DataFrame:
    return review.pool_rows(_marked_report(spark, root), _rules(spark, root))


@_shared
def _marked_report(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return validation.marked_validation_report(t.validations, t.classifier_log)


def review_pool(spark: SparkSession, root: str) -> DataFrame:
    return review.review_pool(_pool(spark, root))


def stratum_weights(spark: SparkSession, root: str) -> DataFrame:
    return review.strata(_pool(spark, root), _rules(spark, root))


def review_drift(spark: SparkSession, root: str) -> DataFrame:
    return review.review_drift(stratum_weights(spark, root))


def small_strata_selection(spark: SparkSession, root: str) -> DataFrame:
    return review.small_strata_selection(stratum_weights(spark, root)).select(
        "week", "automatismo_label", "segmento_label", "population", "selected")


def review_quota_allocation(spark: SparkSession, root: str) -> DataFrame:
    return review.quota_allocation(stratum_weights(spark, root)).select(
        "week", F.col("automatismo_label").alias("automatismo"), F.col("segmento_label").alias("segmento"),
        "population", "weight", "k")


def stratum_seeds(spark: SparkSession, root: str) -> DataFrame:
    return review.stratum_seeds(_pool(spark, root))


def daily_quota_allocation(spark: SparkSession, root: str) -> DataFrame:
    return review.daily_quota_allocation(_pool(spark, root), review.quota_allocation(stratum_weights(spark, root)))


def sample_exact_per_day(spark: SparkSession, root: str) -> DataFrame:
    pool = _pool(spark, root)
    daily = reliable_checkpoint(
        review.daily_quota_allocation(pool, review.quota_allocation(review.strata(pool, _rules(spark, root)))))
    return review.sample_exact_per_day(pool, daily).select(
        "week", "automatismo_label", "segmento_label", "day", "id_correo")


def _candidates(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return review.fixed_candidate_rows(t.classifier_log, t.validations, _rules(spark, root))


def fixed_quota_candidates(spark: SparkSession, root: str) -> DataFrame:
    return review.fixed_quota_candidates(_candidates(spark, root))


def fixed_quota_sample(spark: SparkSession, root: str) -> DataFrame:
    return review.fixed_quota_sample(_candidates(spark, root), _pool(spark, root), _rules(spark, root)).select(
        "week", "id_lotus", "day", "segmento", "documento")


@_shared
def _review_parts(spark: SparkSession, root: str, strict_budget: bool = False):
    t = _t(spark, root)
    return review.review_sample_parts(_marked_report(spark, root), t.classifier_log, t.validations,
                                      _rules(spark, root), strict_budget=strict_budget)


def review_sample(spark: SparkSession, root: str) -> DataFrame:
    sample, _, _ = _review_parts(spark, root)
    return review.review_sample(sample)


def review_sample_strict_budget(spark: SparkSession, root: str) -> DataFrame:
    sample, _, _ = _review_parts(spark, root, strict_budget=True)
    return review.review_sample(sample)


def review_sample_summary(spark: SparkSession, root: str) -> DataFrame:
    sample, table, fixed_population = _review_parts(spark, root)
    return review.review_sample_summary(sample, table, fixed_population, _rules(spark, root))


# Handling times -------------------------------------------------------------------------

def handling_time_context(spark: SparkSession, root: str) -> DataFrame:
    return timing.handling_time_context(_t(spark, root).process_log)


def handling_time_closure(spark: SparkSession, root: str) -> DataFrame:
    return timing.handling_time_closure(_t(spark, root).process_log)


def handling_time_topic_stats(spark: SparkSession, root: str) -> DataFrame:
    return timing.handling_time_topic_stats(handling_time_context(spark, root), handling_time_closure(spark, root))


def handling_time_weekly(spark: SparkSession, root: str) -> DataFrame:
    return timing.handling_time_weekly(handling_time_context(spark, root), handling_time_closure(spark, root))


def approx_handling_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return timing.approx_handling_time_quantiles(handling_time_context(spark, root))


# Extraction and calendar ----------------------------------------------------------------

def extract_classifier_log(spark: SparkSession, root: str) -> DataFrame:
    return extraction.extract_classifier_log(_t(spark, root).classifier_log)


def extract_robot_log(spark: SparkSession, root: str) -> DataFrame:
    return extraction.extract_robot_log(_t(spark, root).process_log)


def extract_context_log(spark: SparkSession, root: str) -> DataFrame:
    return extraction.extract_context_log(_t(spark, root).process_log)


def extract_previous_week(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return extraction.extract_previous_week(t.validations, t.tickets)


def period_calendar(spark: SparkSession, root: str) -> DataFrame:
    return extraction.period_calendar(_t(spark, root).validations)


def period_label_parse(spark: SparkSession, root: str) -> DataFrame:
    return extraction.period_label_parse(period_calendar(spark, root))


# Workbook, weekly runs and stores -------------------------------------------------------

def stats_report(spark: SparkSession, root: str) -> DataFrame:
    t = root if isinstance(root, LogTables) else LogTables(spark, root, share=True)
    detail = _kpi_detail(spark, t)
    headline = kpi.kpi_headline(detail, t.kpi_topics, customer_not_found_count(spark, t))
    return stats.stats_report(
        headline, kpi.kpi_topic_funnel(detail), validation_summary(spark, t),
        validation_status_counts(spark, t), ticket_pivot(spark, t), validation_pivot(spark, t),
        execution_pivot(spark, t), review_sample_summary(spark, t), t.review_weights, t.kpi_topics, {
            "Subtematicas_Subtematica": (subtopic_mail_counts(spark, t), "sublocation", None),
            "Subtematicas_Tematica": (topic_mail_counts(spark, t), "location", None),
            "Subtematicas_Status": (robot_status_counts(spark, t), "status", None),
            "Subtematicas_Segmento_Total": (segment_mail_totals(spark, t), "segmento", None),
            "Subtematicas_Seg_x_Subtematica": (segment_by_subtopic(spark, t), "sublocation", "segmento"),
            "Subtematicas_Seg_x_Tematica": (segment_by_topic(spark, t), "location", "segmento")})


def _dated_handling_times(spark: SparkSession, root: str) -> DataFrame:
    return with_week(handling_time_context(spark, root), "tiempo_inicio")


# Reports of one weekly run, in stage order, with the partition columns of their stores.  Extracts replace only weeks
# that they have rows for, so a log that no longer reaches back leaves the older extracts alone.
WEEKLY_REPORTS = [
    ("validation_report", validation_report), ("validation_pivot", validation_pivot),
    ("ticket_report", ticket_report), ("ticket_pivot", ticket_pivot),
    ("execution_report", execution_report), ("execution_pivot", execution_pivot), ("execution_rate", execution_rate),
    ("review_sample", review_sample), ("review_sample_summary", review_sample_summary),
    ("unclassified_extract", unclassified_extract, ("category", "week")), ("otros_topic_counts", otros_topic_counts),
    ("classified_trace_join", classified_trace_join), ("subtopic_mail_counts", subtopic_mail_counts),
    ("topic_mail_counts", topic_mail_counts), ("robot_status_counts", robot_status_counts),
    ("segment_mail_totals", segment_mail_totals), ("segment_by_subtopic", segment_by_subtopic),
    ("segment_by_topic", segment_by_topic), ("kpi_topic_funnel", kpi_topic_funnel), ("kpi_headline", kpi_headline),
    ("stats_report", stats_report, ("sheet", "week")), ("mail_overview", mail_overview),
    ("extract_classifier_log", extract_classifier_log, ("week", "folder_label"), True),
    ("extract_robot_log", extract_robot_log, ("week", "folder_label"), True),
    ("extract_context_log", extract_context_log, ("week", "folder_label"), True),
    ("handling_time_context", _dated_handling_times, ("topic", "week")),
]

def weekly_report_run(spark: SparkSession, root: str, out: str | None = None, first_week: dt.date | None = None,
                      last_week: dt.date | None = None) -> DataFrame:
    """Store every weekly report under ``out`` (a fresh folder under the checkpoint folder by default).

    ``first_week`` and ``last_week`` are Mondays, inclusive; without them all weeks are computed.  A call goes on
    with a run for the same weeks that was stopped, and otherwise computes them again.  Returns one row per report.
    """
    out = out or scratch_path(spark, f"weekly-run-{uuid.uuid4().hex}")
    manifest = weekly.run_weekly_reports(spark, root, out, WEEKLY_REPORTS, first_week, last_week)
    overview.legend(spark).write.mode("overwrite").parquet(f"{out}/mail_overview_legend")
    return manifest


# Sheets of the statistics workbook with the report that each holds.
WORKBOOK = {
    "Resumen_General": validation_summary, "Validaciones_Pivot": validation_pivot,
    "Validaciones_x_Validado": validation_status_counts, "Fichas_Data": ticket_report, "Fichas_Pivot": ticket_pivot,
    "Ejecuciones_Data": execution_report, "Ejecuciones_Pivot": execution_pivot,
    "Subtematicas_Subtematica": subtopic_mail_counts, "Subtematicas_Tematica": topic_mail_counts,
    "Subtematicas_Status": robot_status_counts, "Subtematicas_Segmento_Total": segment_mail_totals,
    "Subtematicas_Seg_x_Subtematica": segment_by_subtopic, "Subtematicas_Seg_x_Tematica": segment_by_topic,
    "Revision_Data": review_sample,
}
# Further sheets, which the list of sheets leaves out.  The rule tables belong to no week.
WORKBOOK_EXTRAS = {
    "Estadisticas": kpi_headline, "KPI_Tematicas": kpi_topic_funnel, "Subtematicas_Resumen": customer_not_found_count,
    "Revision_Resumen": review_sample_summary,
    "Revision_Pesos": lambda spark, t: t.review_weights.withColumn("week", F.lit(None).cast("date")),
    "Maestro": lambda spark, t: t.kpi_topics.withColumn("week", F.lit(None).cast("date")),
}


def statistics_workbook(spark: SparkSession, root: str, out: str | None = None, first_week: dt.date | None = None,
                        last_week: dt.date | None = None) -> DataFrame:
    """Store the tables of the statistics workbook for the chosen weeks, and list its sheets.

    ``first_week`` and ``last_week`` are Mondays, inclusive; without them all weeks are computed.  Sheets are stored
    under ``out`` (a fresh folder under the checkpoint folder by default), where those weeks are replaced.  Returns
    the rows of each sheet and week, and the sum of its column ``n`` where it has one.
    """
    out = out or scratch_path(spark, f"workbook-{uuid.uuid4().hex}")
    sheets = []
    tables, end_week = weekly.period_tables(spark, root, first_week, last_week)
    for name, fn in (WORKBOOK | WORKBOOK_EXTRAS).items():
        write_weeks(fn(spark, tables), f"{out}/{name}", first_week, end_week)
        if name in WORKBOOK:
            stored = read_weeks(spark, f"{out}/{name}")
            total = F.sum("n").cast("bigint") if "n" in stored.columns else F.lit(None).cast("bigint")
            chosen = stored.filter(F.coalesce(F.col("week") >= F.lit(first_week), F.lit(True)) & F.coalesce(F.col("week") <= F.lit(last_week), F.lit(True)))
            sheets.append(chosen.groupBy("week").agg(F.count(F.lit(1)).alias("n_rows"), total.alias("n_total"))
                          .select("week", F.lit(name).alias("sheet"), "n_rows", "n_total"))
    return reduce(DataFrame.union, sheets)


def missing_input_reports(spark: SparkSession, root: str) -> DataFrame:
    """Each weekly report run with the tables that are there; absent ones read as typed empty tables."""
    return weekly.available_reports(spark, root, [(n, f) for n, f, *_ in WEEKLY_REPORTS])


# The first run covers the weeks up to this one, the second those from the other one on.
UPSERT_FIRST_LAST = dt.date(2026, 1, 5)
UPSERT_SECOND_FIRST = dt.date(2025, 12, 15)


def report_week_upsert(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Build a stored validation report in two overlapping incremental runs, then read the store.

    The second run replaces the weeks it computed wholly; the stored table equals the
    report over the whole input.
    """
    store = store or scratch_path(spark, f"validation-store-{uuid.uuid4().hex}")
    weekly.upsert_report_weeks(spark, root, store, validation_report, last_week=UPSERT_FIRST_LAST)
    weekly.upsert_report_weeks(spark, root, store, validation_report, first_week=UPSERT_SECOND_FIRST)
    return read_weeks(spark, store).select("week", "id_correo", "validado", "automatismo", "faltan_datos")
