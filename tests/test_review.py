"""Review sample: budget rules on small rows built here, and the seeded draw against plain Python."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from mailflow import jobs
from mailflow.plans import review
from mailflow.plans.validation import marked_validation_report, validation_report
from mailflow.sources.rules import ReviewRules
from mailflow.sources.tables import SCHEMAS

UTC = dt.timezone.utc
RULES = ReviewRules(fixed_quota=4, required=("Question", "MailToAgent"))


def _logs(spark, strata, fixed):
    """Validation and classifier rows (made up for the test) for strata of non-validated mails."""
    validations, classifier = [], []
    for automation, size in strata:
        for i in range(size):
            ts = dt.datetime(2026, 1, 5 + i % 5, 10, 0, i % 60, tzinfo=UTC)
            mail = f"MB{automation}{i:04d}"
            validations.append((mail, ts, "NO VALIDADO", automation, "PE", "D1", "u1@corp.example"))
            classifier.append((mail, ts, ts, "MAIL_ASSISTANT", "Clasificador", 1, "Consultas", "Otros", "s", "q", "{}"))
    for i in range(fixed):
        ts = dt.datetime(2026, 1, 6, 9, i, tzinfo=UTC)
        classifier.append((f"MBF{i:04d}", ts, ts, "MAIL_ASSISTANT", "Clasificador", 1, "Accion no requerida",
                           "Consulta", "s", "q", "{}"))
    return (spark.createDataFrame(validations, SCHEMAS["validations"]),
            spark.createDataFrame(classifier, SCHEMAS["classifier_log"]))


def test_small_strata_overshoot_and_strict_budget(spark):
    validations, classifier = _logs(spark, [("A", 4), ("B", 4), ("C", 50)], 4)
    report = validation_report(validations, classifier)
    loose, _, _ = review.review_sample_parts(report, classifier, validations, RULES, sample_size=10)
    strict, _, _ = review.review_sample_parts(report, classifier, validations, RULES, sample_size=10,
                                              strict_budget=True)
    by_source = {r["source"]: r["count"] for r in loose.groupBy("source").count().collect()}
    assert by_source == {"fixed": 4, "small": 8}
    assert strict.count() == 10
    assert strict.filter(F.col("source") == "small").count() == 0


def _seed(*parts):
    return int.from_bytes(hashlib.md5("|".join(parts).encode()).digest()[:4], "big")


def test_draw_matches_plain_python_and_ignores_partitioning(spark, sf001):
    rules = jobs._rules(spark, sf001)
    pool = review.pool_rows(jobs.validation_report(spark, sf001), rules)
    daily = review.daily_quota_allocation(pool, review.quota_allocation(review.strata(pool, rules), budget=40))
    drawn = review.sample_exact_per_day(pool, daily)
    got = {(r.week, r.id_correo) for r in drawn.select("week", "id_correo").collect()}
    again = review.sample_exact_per_day(pool.repartition(5, "id_correo"), daily.repartition(3))
    assert got == {(r.week, r.id_correo) for r in again.select("week", "id_correo").collect()}

    quotas = {(r.week, r.automatismo_label, r.segmento_label, r.day): r.k for r in daily.collect()}
    cells = {}
    for r in pool.select("week", "automatismo_label", "segmento_label", "day", "id_correo").collect():
        cells.setdefault((r.week, r.automatismo_label, r.segmento_label, r.day), []).append(r.id_correo)
    want = set()
    for (week, a, s, day), ids in cells.items():
        k = quotas[(week, a, s, day)]
        stratum_seed = _seed("42", week.isoformat(), a, s)
        day_seed = _seed(str(stratum_seed), week.isoformat(), a, s, day.isoformat())
        ranked = sorted(ids, key=lambda i: (hashlib.md5(f"{day_seed}|{i}".encode()).hexdigest(), i))
        want.update((week, i) for i in ranked[:k])
    assert got == want
    per_week = {}
    for week, _ in got:
        per_week[week] = per_week.get(week, 0) + 1
    strata_rows = review.strata(pool, rules).groupBy("week").agg(F.sum("population").alias("p")).collect()
    assert all(per_week.get(r.week, 0) == min(40, r.p) for r in strata_rows)


def test_draw_follows_a_budget_of_any_size(spark):
    validations, classifier = _logs(spark, [("A", 1700)], 0)
    pool = review.pool_rows(validation_report(validations, classifier), RULES)
    daily = review.daily_quota_allocation(pool, review.quota_allocation(review.strata(pool, RULES), budget=1500))
    assert review.sample_exact_per_day(pool, daily).count() == 1500


def test_summary_counts_every_labelled_mail(spark):
    validations, classifier = _logs(spark, [("A", 8), ("B", 3)], 6)
    # Two of the six no-action mails, made up like the others, lack their text.
    classifier = classifier.withColumn("question", F.when(F.col("id_lotus").isin("MBF0000", "MBF0001"), None).otherwise(F.col("question")))
    report = validation_report(validations, classifier)
    sample, table, fixed = review.review_sample_parts(report, classifier, validations, RULES, sample_size=10)
    rows = review.review_sample_summary(sample, table, fixed, RULES).orderBy("section", "automatismo_label").collect()
    assert [(r.section, r.automatismo_label, r.population, r.sample) for r in rows] == [
        (0, "Accion no requerida", 6, 4), (1, "A", 8, 3), (1, "B", 3, 3), (2, "Total", 17, 10)]


def test_pool_without_moving_bodies_is_the_same(spark, odd):
    validations, classifier = _logs(spark, [("A", 9)], 0)
    # Made-up copies that tie up to the body: some blank, some with another text before or after it in order.
    copies = [classifier.filter(F.col("id_lotus").endswith(str(i))).withColumn("question", F.lit(q)).withColumn("mail_to_agent", F.lit(m))
              for i, q, m in ((1, None, "{}"), (2, "a", " "), (3, "z", None), (4, " nan ", "{}"), (5, "~", "nan"))]
    for copy in copies:
        classifier = classifier.unionByName(copy)
    t = jobs._t(spark, odd)
    for v, c in ((validations, classifier), (t.validations, t.classifier_log)):
        want = review.pool_rows(validation_report(v, c), RULES)
        got = review.pool_rows(marked_validation_report(v, c), RULES)
        assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0


def test_drift_compares_with_the_week_before(spark):
    day = dt.date(2026, 1, 5)
    later = lambda weeks: day + dt.timedelta(7 * weeks)
    table = spark.createDataFrame(
        [(day, "A", "PE", 3, 2.0), (day, "B", "PE", 1, 1.0), (later(1), "A", "PE", 1, 2.0), (later(1), "C", "PE", 1, 0.5), (later(3), "A", "PE", 5, 2.0)],
        "week date, automatismo_label string, segmento_label string, population long, weight double")
    rows = review.review_drift(table).drop("segmento_label").orderBy("week", "automatismo_label").collect()
    assert [tuple(r) for r in rows] == [
        (day, "A", 3, 0, 0.75, None, None, 2.0), (day, "B", 1, 0, 0.25, None, None, 1.0),
        (later(1), "A", 1, 3, 0.5, 0.75, -0.25, 2.0), (later(1), "B", 0, 1, 0.0, 0.25, -0.25, 1.0),
        (later(1), "C", 1, 0, 0.5, 0.0, 0.5, 0.5), (later(3), "A", 5, 0, 1.0, None, None, 2.0)]
    assert review.review_drift(table.limit(0)).count() == 0


def test_drift_of_odd_logs_adds_up(spark, odd):
    rows = jobs.review_drift(spark, odd).collect()
    pool = {r.week: r["count"] for r in jobs.review_pool(spark, odd).groupBy("week").count().collect()}
    assert {r.week for r in rows} == set(pool)
    for week, mails in pool.items():
        own = [r for r in rows if r.week == week]
        assert sum(r.population for r in own) == mails and abs(sum(r.share for r in own) - 1) < 1e-9
        assert abs(sum(r.share_change or 0 for r in own)) < 1e-9
