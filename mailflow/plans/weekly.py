"""Running the weekly reports: many weeks per job, stores that keep every week, resumable runs.

``run_weekly_reports`` computes every weekly report over a range of weeks and stores each
under ``<out>/<report>``, where it replaces exactly those weeks.  A run notes each report that
it has finished.  When it is stopped, the next call for the same weeks goes on with it; once it
is complete, the next call is a new run that computes everything again.

``upsert_report_weeks`` is the same for one report.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailflow.sources.tables import LogTables
from mailflow.sources.writers import read_stored, read_weeks, write_weeks

# ``report`` is null in the rows that open and close a run.
STEP_SCHEMA = "run_id string, range string, report string, rows bigint, at timestamp"
MANIFEST_SCHEMA = "report string, range string, rows bigint, resumed boolean"

ReportFn = Callable[[SparkSession, LogTables], DataFrame]
log = logging.getLogger(__name__)


def week_instant(week: dt.date | None) -> dt.datetime | None:
    """The instant at which a reporting week, given by its Monday, begins."""
    if week is None:
        return None
    return dt.datetime.combine(week, dt.time(0), tzinfo=dt.timezone.utc) - dt.timedelta(hours=1)


def period_tables(spark: SparkSession, root: str, first_week: dt.date | None, last_week: dt.date | None) -> tuple[LogTables, dt.date | None]:
    """The tables of the weeks from ``first_week`` to ``last_week``, shared by the reports of a run, and the first week after them."""
    for week in (first_week, last_week):
        if week is not None and week.weekday():
            raise ValueError(f"a week is named by its Monday, not by {week}")
    end = None if last_week is None else last_week + dt.timedelta(days=7)
    return LogTables(spark, root, start=week_instant(first_week), end=week_instant(end), share=True), end


def run_weekly_reports(spark: SparkSession, root: str, out: str, reports: Sequence[tuple], first_week: dt.date | None = None,
                       last_week: dt.date | None = None) -> DataFrame:
    """Store every report for the weeks from ``first_week`` to ``last_week`` (Mondays, inclusive; None: open).

    ``reports`` holds ``(name, fn)`` entries, which may add the partition columns and whether only weeks with rows are
    replaced.  Returns one row per report.
    """
    tables, end_week = period_tables(spark, root, first_week, last_week)
    label = f"{first_week or 'open'}..{last_week or 'open'}"
    steps_path = f"{out}/_steps"
    steps = read_stored(spark, steps_path, STEP_SCHEMA)
    runs = [] if steps is None else steps.filter(F.col("range") == label).orderBy("at").collect()
    run_id, done = None, {}
    if runs and (runs[-1]["report"] is not None or runs[-1]["rows"] is None):
        run_id = runs[-1]["run_id"]
        done = {r["report"]: r["rows"] for r in runs if r["run_id"] == run_id and r["report"]}

    def note(report: str | None, rows: int | None) -> None:
        step = [(run_id, label, report, rows, dt.datetime.now(dt.timezone.utc))]
        spark.createDataFrame(step, STEP_SCHEMA).coalesce(1).write.mode("append").parquet(steps_path)

    if run_id is None:
        run_id = uuid.uuid4().hex
        note(None, None)
    manifest = []
    for name, fn, *stored_how in reports:
        resumed = name in done
        if not resumed:
            write_weeks(fn(spark, tables), f"{out}/{name}", first_week, end_week, *stored_how)
            done[name] = read_weeks(spark, f"{out}/{name}").count()
            note(name, done[name])
        manifest.append((name, label, done[name], resumed))
    note(None, len(manifest))
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)


def upsert_report_weeks(spark: SparkSession, root: str, store: str, report: ReportFn, first_week: dt.date | None = None,
                        last_week: dt.date | None = None) -> None:
    """Compute ``report`` for the weeks from ``first_week`` to ``last_week`` and replace them in ``store``."""
    tables, end_week = period_tables(spark, root, first_week, last_week)
    write_weeks(report(spark, tables), store, first_week, end_week)


def available_reports(spark: SparkSession, root: str, reports: Sequence[tuple[str, ReportFn]]) -> DataFrame:
    """Run each report with the inputs that are there; an absent one reads as a typed empty table.

    Returns one row per report: the tables it read, those of them that were absent, and the rows it gave.
    """
    out, tables = [], LogTables(spark, root, optional=True, share=True)
    for name, fn in reports:
        tables.used, tables.missing = set(), set()
        rows = fn(spark, tables).count()
        if tables.missing:
            log.warning("%s ran without %s", name, ", ".join(sorted(tables.missing)))
        out.append((name, sorted(tables.used), sorted(tables.missing), rows))
    return spark.createDataFrame(out, "report string, inputs array<string>, missing array<string>, rows bigint")
