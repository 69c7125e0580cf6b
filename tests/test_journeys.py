"""Journeys, word and label audits and layouts against plain Python over the same tables."""

import datetime as dt
import os
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from mailflow import jobs
from tests.conftest import table_dir

WEEK = dt.timedelta(days=7)


def fold(text):
    text = "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c))
    return text.strip().lower()


def week_of(at):
    day = (at + dt.timedelta(hours=1)).date()
    return day - dt.timedelta(days=day.weekday())


def base(mail):
    return None if mail is None else mail.split("-")[0]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def logs(request, spark):
    """The folder, and its logs as lists of rows; ``assistant`` has the assistant's classifications."""
    root = table_dir(request.param)
    tables = {n: spark.read.parquet(os.path.join(root, f"{n}.parquet")).collect()
              for n in ("classifier_log", "validations", "tickets", "process_log", "kpi_topics")}
    tables["assistant"] = [r for r in tables["classifier_log"] if r.proyecto == "MAIL_ASSISTANT" and r.log_type == "Clasificador" and r.cantidad != 0]
    return root, tables


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def earliest(pairs):
    out = {}
    for mail, at in pairs:
        if mail is not None:
            out[mail] = min(at, out.get(mail, at))
    return out


def test_mail_stage_times(spark, logs):
    root, t = logs
    start = earliest((base(r.id_lotus), r.event_ts) for r in t["assistant"])
    stages = {"validacion": earliest((base(r.id_correo), r.event_ts) for r in t["validations"]),
              "ficha": earliest((base(r.id_correo), r.event_ts) for r in t["tickets"]),
              "ejecucion": earliest((base(r.idu), r.event_ts) for r in t["process_log"] if r.entorno == "PROD" and "Contexto" in r.pagename)}
    want = []
    for week in {week_of(at) for at in start.values()}:
        mails = {m: at for m, at in start.items() if week_of(at) == week}
        for stage, reached in stages.items():
            waits = [(reached[m] - at) / dt.timedelta(seconds=1) for m, at in mails.items() if m in reached]
            late = sorted(w for w in waits if w >= 0)
            at = lambda p: late[-(-len(late) * p // 100) - 1] if late else None
            want.append((week, stage, len(mails), len(waits), at(50), at(90)))
    assert rows(jobs.mail_stage_times(spark, root)) == sorted(want, key=repr)


def test_repeat_contacts(spark, logs):
    root, t = logs
    key = lambda x: (x is not None, x or "")
    first, customer = {}, {}
    for r in t["assistant"]:
        mail, one = base(r.id_lotus), (r.event_ts, key(r.sublocation))
        if mail is not None:
            first[mail] = min(one, first.get(mail, one))
    for r in t["validations"]:
        mail, one = base(r.id_correo), (r.event_ts, r.documento)
        if mail is not None and r.documento is not None:
            customer[mail] = min(one, customer.get(mail, one))
    groups = defaultdict(list)
    for mail, (at, (known, label)) in first.items():
        if mail in customer and known and fold(label):
            groups[customer[mail][1], fold(label)].append(at)
    mails, repeats = Counter(), Counter()
    for (_, topic), times in groups.items():
        for at in times:
            mails[week_of(at), topic] += 1
            repeats[week_of(at), topic] += any(dt.timedelta(0) < at - other <= WEEK for other in times)
    assert rows(jobs.repeat_contacts(spark, root)) == sorted(((*k, n, repeats[k], repeats[k] / n) for k, n in mails.items()), key=repr)


def test_unclassified_terms_and_label_audit(spark, logs):
    root, t = logs
    every, unplaced, labels = defaultdict(set), defaultdict(set), Counter()
    for r in t["assistant"]:
        week = week_of(r.event_ts)
        for field in ("location", "sublocation"):
            if r[field] is not None and fold(r[field]):
                labels[week, field, fold(r[field]), r[field]] += 1
        if r.id_lotus is not None:
            for term in set(re.findall(r"[^\W\d_]{4,}", fold(r.question or ""))):
                every[week, term].add(base(r.id_lotus))
                if r.sublocation is not None and fold(r.sublocation) in ("otros", "categoria no contemplada"):
                    unplaced[week, term].add(base(r.id_lotus))
    want = [(*k, len(m), len(every[k]), len(m) / len(every[k])) for k, m in unplaced.items()]
    assert rows(jobs.unclassified_terms(spark, root)) == sorted(want, key=repr)
    groups = Counter(k[:3] for k in labels)
    assert rows(jobs.label_audit_by_week(spark, root)) == sorted(
        ((*k, groups[k[:3]], n) for k, n in labels.items() if groups[k[:3]] > 1), key=repr)


def test_classification_ticket_agreement(spark, logs):
    root, t = logs
    latest = {r.mail_id: r for r in jobs.classification_latest_per_mail(spark, root).collect()}

    def expected(r):
        sub = "Duplicado de factura" if r and r.sublocation and "Duplicado de factura" in r.sublocation else r and r.sublocation
        for match_on, label in (("subtopic", sub), ("topic", r and r.location)):
            found = [fold(k.ticket_label) for k in t["kpi_topics"] if k.match_on == match_on and label and fold(k.mail_label) == fold(label)]
            if found:
                return min(found)

    blank = lambda a: a is None or not a.strip() or a == "(blank)"
    want = Counter((r.week, expected(latest.get(r.id_correo)), "(blank)" if blank(r.automatismo) else fold(r.automatismo))
                   for r in jobs.ticket_report(spark, root).collect())
    assert rows(jobs.classification_ticket_agreement(spark, root)) == sorted(((*k, n) for k, n in want.items()), key=repr)


def test_handling_time_weekly(spark, logs):
    root, _ = logs
    groups = defaultdict(list)
    for mode, at, report in (("contexto", "tiempo_inicio", jobs.handling_time_context), ("cierre", "hora_cierre", jobs.handling_time_closure)):
        for r in report(spark, root).collect():
            groups[week_of(r[at]), mode, r.topic].append(r.tiempo_total_s)
    got = {(r.week, r.mode, r.topic): r for r in jobs.handling_time_weekly(spark, root).collect()}
    assert set(got) == set(groups)
    for (week, mode, topic), times in groups.items():
        r, before = got[week, mode, topic], got.get((week - WEEK, mode, topic))
        median = (sorted(times)[(len(times) - 1) // 2] + sorted(times)[len(times) // 2]) / 2
        assert (r.n, r.median_s) == (len(times), pytest.approx(median)) and r.mean_s == pytest.approx(sum(times) / len(times))
        assert r.reported_s == (r.median_s if mode == "cierre" or topic == "Duplicado Factura" else r.mean_s)
        assert r.change_ratio == (pytest.approx(r.reported_s / before.reported_s) if before and before.reported_s else None)


def test_execution_pivot_layout(spark, logs):
    root, _ = logs
    labels = defaultdict(set)
    for r in jobs.execution_pivot(spark, root).collect():
        labels[r.week, "row"].add((None, r.row_label))
        labels[r.week, "col"].add((r.encontrados, r.seg))
    want = []
    for (week, axis), pairs in labels.items():
        names = {label for _, label in pairs}

        def place(pair):
            group, label = pair
            anchored = axis == "col" and label == "(blank)" and "PE" in names
            last = 2 if label == "Total" else 1 if label == "(blank)" and not anchored else 0
            return group == "Total", group or "", last, ("PE", 1) if anchored else (label, 0)

        want += [(week, axis, i, *pair) for i, pair in enumerate(sorted(pairs, key=place), 1)]
    assert rows(jobs.execution_pivot_layout(spark, root)) == sorted(want, key=repr)


def test_overview_without_log(spark, logs):
    root, t = logs
    got = jobs.overview_without_log(spark, root).collect()
    by = {name: [r for r in got if r.absent == name] for name in ("classifier_log", "validations", "process_log", "tickets")}
    assert all(by.values()) and not sum(r.ticketed for r in by["tickets"]) and not sum(r.executed for r in by["process_log"])
    assert not sum(r.validated + r.executed for r in by["validations"]) and sum(r.validated for r in by["classifier_log"])
    # Each count again from the keys of the logs that are left.
    whole = {(r.week, r.mail_id): r for r in jobs.mail_overview(spark, root).collect()}
    key = lambda i: (i or "").split("-")[0]
    classified = {(week_of(r.event_ts), key(r.id_lotus)) for r in t["assistant"]}
    executed, ticketed = ({(r.week, r.mail_id) for r in f(spark, root).collect()} for f in (jobs.execution_rollup, jobs.ticket_rollup))
    validated = {(week_of(r.event_ts), key(r.id_correo)) for r in t["validations"]}
    left = {"classifier_log": validated | executed | ticketed, "validations": classified | ticketed, "process_log": classified | ticketed,
            "tickets": classified | executed}
    assert classified | executed | ticketed == set(whole)
    for name, keys in left.items():
        assert {r.week: r.mails for r in by[name]} == Counter(week for week, _ in keys)
        if name != "tickets":
            assert {r.week: r.ticketed for r in by[name] if r.ticketed} == Counter(k[0] for k in keys if k in ticketed)
    for name in ("process_log", "tickets"):
        assert {r.week: r.validated for r in by[name] if r.validated} == Counter(
            k[0] for k in left[name] & classified if whole[k].validado == "VALIDADO")
