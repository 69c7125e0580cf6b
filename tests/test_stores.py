"""Stored reports: types and empty runs survive, and a run replaces its period or only what it has."""

import datetime as dt

from mailflow import jobs
from mailflow.sources.writers import read_weeks, write_weeks

MONDAYS = [dt.date(2026, 1, 5) + dt.timedelta(days=7 * i) for i in range(4)]
SCHEMA = "week date, topic string, n bigint"


def by_week(row):
    return str(row[0]), repr(row)


def stored(spark, path):
    return sorted(map(tuple, read_weeks(spark, path).collect()), key=by_week)


def test_an_empty_first_run_reads_as_a_typed_empty_table(spark, tmp_path):
    path = str(tmp_path / "store")
    write_weeks(spark.createDataFrame([], SCHEMA), path, MONDAYS[0], MONDAYS[1])
    assert read_weeks(spark, path).schema.simpleString() == "struct<week:date,topic:string,n:bigint>" and stored(spark, path) == []
    write_weeks(spark.createDataFrame([(MONDAYS[1], "a", 1)], SCHEMA), path, MONDAYS[1])
    assert stored(spark, path) == [(MONDAYS[1], "a", 1)]


def test_partition_columns_keep_types_and_empty_texts(spark, tmp_path):
    path = str(tmp_path / "store")
    rows = sorted([(MONDAYS[0], "007", 1), (MONDAYS[0], "", 2), (MONDAYS[0], None, 3), (None, "1e3", 4)], key=by_week)
    write_weeks(spark.createDataFrame(rows, SCHEMA), path, partition_by=("topic", "week"))
    assert stored(spark, path) == rows
    assert (tmp_path / "store" / "rows").exists()


def test_runs_replace_their_period_or_only_what_they_have(spark, tmp_path):
    path = str(tmp_path / "store")
    weeks = lambda *found: spark.createDataFrame([(MONDAYS[i], "t", n) for i, n in found], SCHEMA)
    write_weeks(weeks((0, 1), (1, 1), (2, 1)), path)
    # An open run without the first week leaves it alone...
    write_weeks(weeks((1, 2), (3, 2)), path, only_present=True)
    assert [r[2] for r in stored(spark, path)] == [1, 2, 1, 2]
    # ...while one for a period replaces all of it.
    write_weeks(weeks((2, 3)), path, MONDAYS[1], MONDAYS[3])
    assert [(MONDAYS.index(r[0]), r[2]) for r in stored(spark, path)] == [(0, 1), (2, 3), (3, 2)]
    write_weeks(weeks(), path)
    assert stored(spark, path) == []


def test_columns_follow_the_last_run(spark, tmp_path):
    path = str(tmp_path / "store")
    write_weeks(spark.createDataFrame([(MONDAYS[0], 1, "gone")], "week date, n int, old string"), path)
    write_weeks(spark.createDataFrame([(MONDAYS[1], 2, "new")], "week date, n bigint, topic string"), path, MONDAYS[1])
    assert stored(spark, path) == [(MONDAYS[0], 1, None), (MONDAYS[1], 2, "new")]


def test_a_run_that_fails_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "store")
    write_weeks(spark.createDataFrame([(MONDAYS[0], "a", 1)], SCHEMA), path)
    broken = spark.createDataFrame([(MONDAYS[0], "a", 2)], SCHEMA).selectExpr("week", "topic", "CAST(raise_error('stopped') AS BIGINT) AS n")
    try:
        write_weeks(broken, path)
    except Exception as error:
        assert "stopped" in str(error)
    assert stored(spark, path) == [(MONDAYS[0], "a", 1)]


def test_workbook_of_a_week_without_rows(spark, odd, tmp_path):
    monday = dt.date(2031, 1, 6)
    assert jobs.statistics_workbook(spark, odd, str(tmp_path / "book"), monday, monday).collect() == []
