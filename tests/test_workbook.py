"""The statistics workbook: weeks of a run, repeated runs and the values of the tidy report."""

import datetime as dt

from mailflow import jobs
from mailflow.sources.writers import read_weeks


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_run_for_some_weeks_gives_their_rows_and_keeps_the_rest(spark, odd, tmp_path):
    first, last = dt.date(2025, 12, 1), dt.date(2025, 12, 8)
    store = str(tmp_path / "book")
    whole = rows(jobs.statistics_workbook(spark, odd, store))
    some = rows(jobs.statistics_workbook(spark, odd, store, first, last))
    assert some == [r for r in whole if first <= r[0] <= last] and some
    counts = {(r[0], r[1]): r[2:] for r in whole}
    for name in ("Fichas_Data", "Fichas_Pivot"):
        stored = read_weeks(spark, f"{store}/{name}").groupBy("week").count().collect()
        assert {(r.week, name): r["count"] for r in stored} == {k: v[0] for k, v in counts.items() if k[1] == name}
    assert read_weeks(spark, f"{store}/Revision_Pesos").count() == spark.read.parquet(f"{odd}/review_weights.parquet").count()


def test_tidy_report_holds_the_values_of_its_tables(spark, odd):
    cells = {(r.week, r.sheet, r.row_label, r.col_label): r.value for r in jobs.stats_report(spark, odd).collect()}
    for r in jobs.ticket_pivot(spark, odd).collect():
        assert cells[r.week, "Pivot_Fichas", r.row_label, r.col_label] == r.n
    for r in jobs.segment_by_topic(spark, odd).collect():
        assert cells[r.week, "Subtematicas_Seg_x_Tematica", r.location, r.segmento] == r.n
    for r in jobs.topic_mail_counts(spark, odd).collect():
        assert cells[r.week, "Subtematicas_Tematica", r.location, "n"] == r.n
    for r in jobs.validation_summary(spark, odd).collect():
        assert cells[r.week, "Resumen_General", "validaciones", "total"] == r.total
