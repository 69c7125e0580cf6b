"""Approximate reports within their error bounds; stores that replace whole weeks and resume."""

import datetime as dt
import os
import tempfile

import pytest

from pyspark.sql import functions as F

from mailflow import jobs
from mailflow.functions.ids import base_id
from mailflow.plans import weekly
from mailflow.plans.common import with_week
from mailflow.sources.writers import read_weeks


def test_approx_distinct_within_five_percent(spark, sf001):
    approx = {(r.week, r.location): r.approx_mails for r in jobs.approx_distinct_mails_per_topic(spark, sf001).collect()}
    rows = jobs._t(spark, sf001).classifier_log.filter(
        (F.col("log_type") == "Clasificador") & F.col("id_lotus").isNotNull() & F.col("location").isNotNull())
    exact = {(r.week, r.location): r.n for r in with_week(rows).groupBy("week", "location")
             .agg(F.count_distinct(base_id("id_lotus")).alias("n")).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_quantiles_rank_bound(spark, sf001):
    values = {}
    for r in jobs.handling_time_context(spark, sf001).select("topic", "tiempo_total_s").collect():
        values.setdefault(r.topic, []).append(r.tiempo_total_s)
    for r in jobs.approx_handling_time_quantiles(spark, sf001).collect():
        xs = sorted(values[r.topic])
        assert r.n == len(xs)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - q * len(xs)) for k in ranks) <= max(1.0, 0.01 * len(xs)) + 1


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def test_week_upsert_equals_whole_report_and_reruns(spark, sf001):
    store = os.path.join(tempfile.mkdtemp(prefix="mailflow-test-"), "store")
    first = jobs.report_week_upsert(spark, sf001, store).collect()
    second = jobs.report_week_upsert(spark, sf001, store).collect()
    whole = jobs.validation_report(spark, sf001).select("week", "id_correo", "validado", "automatismo",
                                                        "faltan_datos").collect()
    assert sorted(first, key=_key) == sorted(whole, key=_key) == sorted(second, key=_key)


def test_weekly_run_stores_every_report(spark, odd):
    out = os.path.join(tempfile.mkdtemp(prefix="mailflow-test-"), "run")
    rows = {r.report: r for r in jobs.weekly_report_run(spark, odd, out).collect()}
    assert not any(r.resumed for r in rows.values())
    for name in ("validation_report", "unclassified_extract", "handling_time_context"):
        assert rows[name].rows == read_weeks(spark, f"{out}/{name}").count() == getattr(jobs, name)(spark, odd).count()


def _counts(spark, path):
    return {str(r.week): r.n for r in read_weeks(spark, path).groupBy("week").agg(F.count("*").alias("n")).collect()}


def test_runs_go_on_after_a_stop_and_compute_again_after_the_end(spark, odd):
    base = tempfile.mkdtemp(prefix="mailflow-test-")
    logs, out = f"{base}/logs", f"{base}/out"
    tickets = spark.read.parquet(f"{odd}/tickets.parquet")
    grown = tickets.filter(F.col("event_ts") < "2025-12-01")
    grown.write.parquet(f"{logs}/tickets.parquet")
    spark.read.parquet(f"{odd}/validations.parquet").write.parquet(f"{logs}/validations.parquet")
    fails = [True]

    def broken(s, t):
        if fails.pop():
            raise RuntimeError("stopped")
        return jobs.validation_summary(s, t)

    reports = [("tickets", jobs.ticket_report), ("summary", broken)]
    with pytest.raises(RuntimeError):
        weekly.run_weekly_reports(spark, logs, out, reports)
    fails[:] = [False]
    again = weekly.run_weekly_reports(spark, logs, out, reports).collect()
    assert [r.resumed for r in again] == [True, False]
    # The logs grow, and the next run sees it.
    tickets.filter(F.col("event_ts") >= "2025-12-01").write.mode("append").parquet(f"{logs}/tickets.parquet")
    fails[:] = [False]
    last = weekly.run_weekly_reports(spark, logs, out, reports).collect()
    assert not any(r.resumed for r in last) and last[0].rows == jobs.ticket_report(spark, logs).count() > again[0].rows


def test_runs_over_other_weeks_keep_the_rest_and_empty_weeks_go(spark, odd):
    base = tempfile.mkdtemp(prefix="mailflow-test-")
    logs, out = f"{base}/logs", f"{base}/out"
    monday = dt.date(2025, 12, 8)
    tickets = with_week(spark.read.parquet(f"{odd}/tickets.parquet"))
    tickets.drop("week").write.parquet(f"{logs}/tickets.parquet")
    report = [("tickets", jobs.ticket_report, ("week",))]
    weekly.run_weekly_reports(spark, logs, out, report, last_week=monday)
    weekly.run_weekly_reports(spark, logs, out, report, first_week=monday + dt.timedelta(days=7))
    whole = {str(r.week): r.n for r in jobs.ticket_report(spark, logs).groupBy("week").agg(F.count("*").alias("n")).collect()}
    assert _counts(spark, f"{out}/tickets") == whole and str(monday) in whole
    # The week's tickets are withdrawn from the log.
    tickets.filter(F.col("week") != F.lit(monday)).drop("week").write.parquet(f"{base}/less/tickets.parquet")
    weekly.run_weekly_reports(spark, f"{base}/less", out, report, monday, monday)
    assert _counts(spark, f"{out}/tickets") == {k: n for k, n in whole.items() if k != str(monday)}
    with pytest.raises(ValueError):
        weekly.run_weekly_reports(spark, logs, out, report, dt.date(2025, 12, 9))


def test_missing_inputs_give_typed_empty_tables(spark, odd):
    folder = tempfile.mkdtemp(prefix="mailflow-test-")
    for name in ("tickets", "kpi_topics"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    rows = {r.report: r for r in jobs.missing_input_reports(spark, folder).collect()}
    assert rows["ticket_report"].missing == [] and rows["ticket_report"].rows > 0
    assert "validations" in rows["validation_report"].missing and rows["validation_report"].rows == 0
    assert rows["validation_pivot"].inputs == ["validations"] and rows["execution_rate"].inputs == ["process_log", "validations"]


def test_available_reports_build_a_shared_table_once(spark, odd):
    built = []

    @jobs._shared
    def part(spark, tables):
        built.append(1)
        return tables.tickets

    rows = weekly.available_reports(spark, odd, [(name, lambda spark, tables: part(spark, tables)) for name in ("one", "two")]).collect()
    assert len(built) == 1
    assert [r.inputs for r in rows] == [["tickets"], ["tickets"]] and rows[0].rows == rows[1].rows > 0
