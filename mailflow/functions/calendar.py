"""Calendar of the reporting weeks.

A reporting week runs from Sunday 23:00 UTC to the next Sunday 23:00 UTC and is named by
its Monday.  The report for a week is run on the following Monday (the *run date*) and
stored in a folder labelled ``<month>/<day>_<month>`` after that date, with Spanish
month names.  All arithmetic here works on UTC instants through ``unix_micros``, so the
results do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailflow.functions.sqltext import quote_ident
from mailflow.functions.text import fold_text

# Spanish month names, January to December, as used in folder labels.
MONTHS_ES = ["enero", "febrero", "marzo", "abril", "mayo", "junio", "julio", "agosto", "septiembre",
             "octubre", "noviembre", "diciembre"]

# Month spellings in period labels: full names, their first three letters, and the other forms of September.
MONTH_SPELLINGS = ({name: i for i, name in enumerate(MONTHS_ES, 1)} | {name[:3]: i for i, name in enumerate(MONTHS_ES, 1)}
                   | {"setiembre": 9, "set": 9, "sept": 9})

_MICROS_PER_DAY = 86_400_000_000
_WEEK_SHIFT_MICROS = 3_600_000_000  # weeks start one hour before Monday 00:00 UTC


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _month_names() -> Column:
    return F.array(*[F.lit(m) for m in MONTHS_ES])


def utc_day_sql(arg: str) -> str:
    return f"date_from_unix_date(CAST(floor(unix_micros({arg}) / {_MICROS_PER_DAY}) AS INT))"


def week_start_sql(arg: str) -> str:
    days = f"floor((unix_micros({arg}) + {_WEEK_SHIFT_MICROS}) / {_MICROS_PER_DAY})"
    # 1970-01-01 was a Thursday, three days after a Monday.
    return f"date_from_unix_date(CAST({days} - pmod({days} + 3, 7) AS INT))"


def utc_day(ts) -> Column:
    """UTC calendar day of a timestamp (a column name or Column)."""
    if isinstance(ts, str):
        return F.expr(utc_day_sql(quote_ident(ts)))
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def week_start(ts) -> Column:
    """Monday (DATE) of the reporting week holding ``ts``; weeks start Sunday 23:00 UTC."""
    if isinstance(ts, str):
        return F.expr(week_start_sql(quote_ident(ts)))
    days = F.floor((F.unix_micros(ts) + F.lit(_WEEK_SHIFT_MICROS)) / F.lit(_MICROS_PER_DAY))
    monday = days - F.pmod(days + F.lit(3), F.lit(7))
    return F.date_from_unix_date(monday.cast("int"))


def week_bounds(week) -> tuple[Column, Column]:
    """(start, end) instants of a reporting week given its Monday."""
    start = F.timestamp_seconds(F.unix_date(_col(week)).cast("bigint") * 86400 - 3600)
    return start, start + F.expr("INTERVAL 7 DAYS")


def folder_label(run_date) -> Column:
    """``'<month>/<day>_<month>'`` of a date, Spanish lower-case month, day without leading zero."""
    d = _col(run_date)
    month = F.element_at(_month_names(), F.month(d))
    return F.concat(month, F.lit("/"), F.dayofmonth(d).cast("string"), F.lit("_"), month)


def period_range_label(run_date) -> Column:
    """Header label ``'<d>-<mmm> - <d>-<mmm>'`` for ``run_date - 7`` and ``run_date - 3`` days."""
    d = _col(run_date)
    frm, to = F.date_sub(d, 7), F.date_sub(d, 3)

    def short(x):
        return F.concat(F.dayofmonth(x).cast("string"), F.lit("-"),
                        F.substring(F.element_at(_month_names(), F.month(x)), 1, 3))

    return F.concat(short(frm), F.lit(" - "), short(to))


def previous_week_bounds(as_of: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """Start and end (UTC, end exclusive) of the reporting week before the week of ``as_of``."""
    monday = as_of - dt.timedelta(days=as_of.weekday())
    start = dt.datetime.combine(monday - dt.timedelta(days=7), dt.time(0), tzinfo=dt.timezone.utc)
    start -= dt.timedelta(hours=1)
    return start, start + dt.timedelta(days=7)


def parse_period_label(c, as_of) -> Column:
    """Date that a person means by a period label such as ``5enero``, ``29_dic`` or ``1-set-25``.

    A label is a day, a month and, if given, a year, in this order.  The month is its Spanish name or an
    abbreviation of it in use, in any letter case, with or without accents.  The year has two or four digits;
    without one it is the year that brings the date nearest to ``as_of``, a date or a DATE column.  Spaces and
    ``_ - . /`` may stand between the parts.  Any other label, and a day that the month doesn't have, gives null.
    """
    text = fold_text(c)
    parts = F.regexp_extract_all(text, F.lit("[0-9]+|[a-z]+"), F.lit(0))
    day, name, year = (F.get(parts, F.lit(i)) for i in range(3))
    month = F.create_map(*[F.lit(x) for entry in MONTH_SPELLINGS.items() for x in entry])[name]
    # What stands beside digits and letters may only be separators.
    complete = (F.size(parts).between(2, 3) & text.rlike("^[0-9]{1,2}[^0-9]") & ~text.rlike("[^0-9a-z _./-]")
                & (year.isNull() | year.rlike("^([0-9]{2}|[0-9]{4})$")))
    read_on = F.lit(as_of) if isinstance(as_of, dt.date) else _col(as_of)

    def date_in(y: Column) -> Column:
        return F.concat_ws("-", F.lpad(y.cast("string"), 4, "20"), F.lpad(month.cast("string"), 2, "0"), F.lpad(day, 2, "0")).try_cast("date")

    around = F.filter(F.array(*[date_in(F.year(read_on) + i) for i in (-1, 0, 1)]), lambda d: d.isNotNull())
    nearest = F.array_min(F.transform(around, lambda d: F.struct(F.abs(F.datediff(d, read_on)).alias("apart"), d.alias("date"))))
    return F.when(complete & month.isNotNull(), F.when(year.isNull(), nearest["date"]).otherwise(date_in(year)))
