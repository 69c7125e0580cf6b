"""Properties: margins equal detail sums, one row per key, results independent of partitioning."""

from pyspark.sql import functions as F

from mailflow import jobs
from mailflow.plans import tickets, validation
from mailflow.sources.tables import LogTables


def test_ticket_pivot_margins_equal_detail(spark, odd):
    pivot = jobs.ticket_pivot(spark, odd)
    detail = pivot.filter((F.col("row_label") != "Total") & (F.col("col_label") != "Total"))
    rows = {(r.week, r.row_label): r.n for r in pivot.filter(F.col("col_label") == "Total").collect()}
    sums = {(r.week, r.row_label): r.s for r in detail.groupBy("week", "row_label").agg(F.sum("n").alias("s")).collect()}
    assert {k: v for k, v in rows.items() if k[1] != "Total"} == sums
    grand = {r.week: r.n for r in pivot.filter((F.col("row_label") == "Total") & (F.col("col_label") == "Total")).collect()}
    per_week = {r.week: r.c for r in jobs.ticket_report(spark, odd).groupBy("week").agg(F.count("*").alias("c")).collect()}
    assert grand == per_week


def test_execution_pivot_margins(spark, odd):
    pivot = jobs.execution_pivot(spark, odd)
    cells = pivot.filter((F.col("row_label") != "Total") & (F.col("encontrados") != "Total") & (F.col("seg") != "Total"))
    grand = {r.week: r.n for r in pivot.filter((F.col("row_label") == "Total") & (F.col("encontrados") == "Total")
                                                & (F.col("seg") == "Total")).collect()}
    sums = {r.week: r.s for r in cells.groupBy("week").agg(F.sum("n").alias("s")).collect()}
    assert grand == sums


def test_one_row_per_key(spark, odd):
    for name, keys in (("validation_report", ["week", "id_correo"]), ("mail_overview", ["week", "mail_id"]),
                       ("ticket_rollup", ["week", "mail_id"]), ("execution_rollup", ["week", "mail_id"])):
        df = getattr(jobs, name)(spark, odd)
        assert df.groupBy(*keys).count().filter("count > 1").count() == 0, name


def test_partitioning_does_not_change_results(spark, odd):
    t = LogTables(spark, odd)
    once = validation.validation_report(t.validations, t.classifier_log)
    again = validation.validation_report(t.validations.repartition(7), t.classifier_log.repartition(5))
    assert once.exceptAll(again).count() == 0 and again.exceptAll(once).count() == 0
    a = tickets.ticket_report(t.tickets)
    b = tickets.ticket_report(t.tickets.repartition(9, "segmento"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
