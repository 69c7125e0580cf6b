"""Weekly extraction of the raw logs and the reporting calendar.

Each week's report reads narrow extracts of the raw logs: the mail assistant's
classifications, the production robot results of the mail mailboxes, and the production
context executions.  Extracts carry the week and the folder label of the week's run
date, and are written partitioned by that label, so a rerun replaces only the weeks it
computed.  The calendar names every week's bounds and labels.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailflow.functions.calendar import folder_label, parse_period_label, period_range_label, \
    previous_week_bounds, week_bounds
from mailflow.plans.common import (
    ASSISTANT_PROJECT, CLASSIFIER_TYPE, context_execution_filter, robot_result_filter, with_week,
)

DEFAULT_AS_OF = dt.date(2026, 1, 7)
VALIDATION_SOURCE = "validaciones"
TICKET_SOURCE = "fichas_levantadas"


def run_date(week: str = "week") -> Column:
    """The Monday after the week: the day the week's report is run."""
    return F.date_add(F.col(week), 7)


def _labelled(df: DataFrame) -> DataFrame:
    return with_week(df).withColumn("folder_label", folder_label(run_date()))


def extract_classifier_log(classifier: DataFrame) -> DataFrame:
    """Classification rows of the mail assistant (no polling rows, no empty reads), every copy kept."""
    rows = classifier.filter((F.col("proyecto") == ASSISTANT_PROJECT) & (F.col("log_type") == CLASSIFIER_TYPE)
                             & F.coalesce(F.col("cantidad") != 0, F.lit(True)))
    return _labelled(rows).select("week", "folder_label", "id_lotus", "event_ts", "location", "sublocation",
                                  "subject", "question", "mail_to_agent")


def extract_robot_log(process_log: DataFrame) -> DataFrame:
    """Production robot results of the mail mailboxes (mail ids only)."""
    return _labelled(process_log.filter(robot_result_filter())).select(
        "event_id", "week", "folder_label", "idu", "documento", "origen", "status")


def extract_context_log(process_log: DataFrame) -> DataFrame:
    """Production orchestrator context executions."""
    return _labelled(process_log.filter(context_execution_filter())).select(
        "event_id", "week", "folder_label", "idu", "documento", "matricula_asesor", "pagename", "queuename")


def extract_previous_week(validations: DataFrame, tickets: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Validation and ticket rows of the reporting week before the week of ``as_of``."""
    start, end = previous_week_bounds(as_of)

    def in_range(df: DataFrame) -> DataFrame:
        return df.filter((F.col("event_ts") >= F.lit(start)) & (F.col("event_ts") < F.lit(end)))

    cols = ["id_correo", "event_ts", "validado", "automatismo", "segmento", "documento", "matricula_asesor"]
    v = in_range(validations).select(F.lit(VALIDATION_SOURCE).alias("source"), *cols)
    t = in_range(tickets).select(F.lit(TICKET_SOURCE).alias("source"), "id_correo", "event_ts",
                                 F.lit(None).cast("string").alias("validado"), *cols[3:])
    return v.unionByName(t)


def period_calendar(validations: DataFrame) -> DataFrame:
    """One row per week present in the validation log with its bounds and labels."""
    weeks = with_week(validations.select("event_ts")).select("week").distinct()
    start, end = week_bounds("week")
    return weeks.select("week", start.alias("start_ts"), end.alias("end_ts"), run_date().alias("run_date"),
                        folder_label(run_date()).alias("folder_label"),
                        period_range_label(run_date()).alias("range_label"))


def period_label_parse(calendar: DataFrame) -> DataFrame:
    """Parse the day part of every week's folder label back to a date, reading it on the run date.

    The label ``<month>/<day>_<month>`` names its week by the run date; its last segment
    (``5_enero``) is the free-form period label a person types, so parsing it must give the
    run date back.
    """
    label = F.substring_index(F.col("folder_label"), "/", -1)
    rows = calendar.select("week", "run_date", label.alias("label"))
    return rows.withColumn("parsed", parse_period_label("label", F.col("run_date"))) \
        .select("week", "label", "run_date", "parsed")
