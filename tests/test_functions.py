"""Column functions against plain Python on small rows built here, odd values included."""

import datetime as dt
import hashlib
import unicodedata

from pyspark.sql import functions as F

from mailflow.functions.calendar import folder_label, parse_period_label, period_range_label, week_start
from mailflow.functions.ids import agent_id, base_id
from mailflow.functions.json import contact_gap, missing_contact
from mailflow.functions.numbers import number_or_zero
from mailflow.functions.text import fold_text, is_blank_automation, is_blank_text, sanitize_text

UTC = dt.timezone.utc


def py_fold(s):
    return "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c)).strip().lower()


def test_fold_matches_python(spark):
    labels = ["Duplicado de Factura", "  Baja Línea ", "APERTURA AVERÍA MÓVIL", "Desvíos\tLlamadas\n",
              "Acción no requerida", "ﬁchero ñandú", "Ça va", " Categoría no contemplada ", "", "nan"]
    df = spark.createDataFrame([(x,) for x in labels], "s string")
    got = [r[0] for r in df.select(fold_text("s")).collect()]
    assert got == [py_fold(x) for x in labels]


def test_blank_rules(spark):
    rows = [(None,), ("",), (" ",), ("NaN",), (" nan ",), ("(blank)",), ("x",), ("\t",),
            ("\u00b4n\u0301a\u0308n\u00a0" + " " * 5000,), ("\u2003" * 100 + "NAN",), ("nana",), ("ab c",),
            ("\u00f1an",), ("n a n",)]
    df = spark.createDataFrame(rows, "s string")
    got = df.select(is_blank_text("s").alias("t"), is_blank_automation("s").alias("a")).collect()
    assert [r.t for r in got] == [True, True, True, True, True, False, False, True, True, True, False, False,
                                  True, False]
    assert [r.a for r in got][:8] == [True, True, True, False, False, True, False, True]


def test_ids(spark):
    df = spark.createDataFrame([("MB00AA-1",), ("MB00AA",), ("-x",), (None,), ("u1@corp.example",)], "s string")
    got = df.select(base_id("s").alias("b"), agent_id("s").alias("a")).collect()
    assert [r.b for r in got] == ["MB00AA", "MB00AA", "", None, "u1@corp.example"]
    assert got[4].a == "u1"


def test_week_boundaries(spark):
    stamps = [dt.datetime(2026, 1, 4, 22, 59, 59, tzinfo=UTC), dt.datetime(2026, 1, 4, 23, 0, tzinfo=UTC),
              dt.datetime(2026, 1, 11, 22, 59, 59, 999999, tzinfo=UTC), dt.datetime(2025, 12, 31, 12, tzinfo=UTC)]
    df = spark.createDataFrame([(s,) for s in stamps], "ts timestamp")
    got = [r[0] for r in df.select(week_start("ts")).collect()]
    assert got == [dt.date(2025, 12, 29), dt.date(2026, 1, 5), dt.date(2026, 1, 5), dt.date(2025, 12, 29)]


def test_labels_and_period_parse(spark):
    df = spark.createDataFrame([(dt.date(2026, 1, 5),)], "d date")
    row = df.select(folder_label("d").alias("f"), period_range_label("d").alias("r")).first()
    assert (row.f, row.r) == ("enero/5_enero", "29-dic - 2-ene")
    labels = ["5enero", "5_ene26", "1-set25", "29dic", "31feb", "garbage", None, " 12 Octubre ",
              "5ene202", "5enemigo", "5 ene 2025", "05.ENE.2026", "7_sept", "2026-01-04", "diciembre/8_diciembre", "5", "5 5 5", "5+ene"]
    df = spark.createDataFrame([(x,) for x in labels], "s string")
    got = [r[0] for r in df.select(parse_period_label("s", dt.date(2026, 1, 7))).collect()]
    assert got == [dt.date(2026, 1, 5), dt.date(2026, 1, 5), dt.date(2025, 9, 1), dt.date(2025, 12, 29), None, None,
                   None, dt.date(2025, 10, 12), None, None, dt.date(2025, 1, 5), dt.date(2026, 1, 5), dt.date(2025, 9, 7),
                   None, None, None, None, None]


def test_contact_gap_cases(spark):
    # Made-up agent parameters for the test.
    cases = [
        ('{"Parametros": {"PERSONA CONTACTO": "Ana", "TELEFONO CONTACTO": "600"}}', False),
        ('{"Parametros": {"PERSONA CONTACTO": "0", "TELEFONO CONTACTO": " "}}', False),
        ('{"Parametros": {"TELEFONO CONTACTO": "600"}}', True),
        ('{"Parametros": {"PERSONA CONTACTO": null, "TELEFONO CONTACTO": "600"}}', True),
        ('{"Parametros": {"PERSONA CONTACTO": "", "TELEFONO CONTACTO": "600"}}', True),
        ('{"Parametros": {"PERSONA CONTACTO": 0, "TELEFONO CONTACTO": "600"}}', True),
        ('{"Parametros": {"PERSONA CONTACTO": 0.0, "TELEFONO CONTACTO": "600"}}', True),
        ('{"Parametros": {"PERSONA CONTACTO": false, "TELEFONO CONTACTO": "600"}}', True),
        ('{"Parametros": {"PERSONA CONTACTO": [], "TELEFONO CONTACTO": "600"}}', True),
        ('{"Parametros": {"PERSONA CONTACTO": {}, "TELEFONO CONTACTO": "600"}}', True),
        ('{"Parametros": {"PERSONA CONTACTO": 1, "TELEFONO CONTACTO": true}}', False),
        ('{"Parametros": []}', False), ('{"Parametros": null}', False), ('{}', False), ('[1]', False),
        ('Parametros=PERSONA CONTACTO;Ana', False), (None, False), ("", False),
        ('{"Parametros": {}}', True), ('{"Parametros": {}} and more', False), ('{"Parametros": {}}, 5', False),
        ('{"Parametros": {}}]', False), ('{"Parametros": {}}{', False),
    ]
    df = spark.createDataFrame(cases, "j string, want boolean")
    got = df.select("want", contact_gap("j").alias("gap"), F.lit("Apertura avería fijo").alias("a"), "j") \
        .select("want", "gap", missing_contact("a", "j").alias("m")).collect()
    assert [r.gap for r in got] == [r.want for r in got]
    assert [r.m for r in got] == [r.want for r in got]


def test_sanitize_keeps_tab_and_newlines(spark):
    df = spark.createDataFrame([("a\x00b\tc\nd\re\x1ff" + "x" * 40000,)], "s string")
    out = df.select(sanitize_text("s")).first()[0]
    assert out.startswith("ab\tc\nd\ref") and len(out) == 32767


def test_number_or_zero(spark):
    texts = spark.createDataFrame([("1.5",), (" 7 ",), ("x",), ("",), (None,), ("NaN",)], "t string")
    assert [r[0] for r in texts.select(number_or_zero("t")).collect()] == [1.5, 7.0, 0.0, 0.0, 0.0, 0.0]
