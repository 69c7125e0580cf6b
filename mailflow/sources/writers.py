"""Stored reports and optional-input readers.

A stored report is a folder of attempts and a log of the runs that ended well.  The log notes for each run the weeks
that it wrote, which further weeks it stands for, and the columns with their types.  So a reader
knows from the log alone which run each week is to be taken from; a run that fails changes nothing, a run without
rows reads as a typed empty table, and no file is ever removed.

A run replaces stored weeks in one of two ways: all weeks of its period, also those that have no rows any more, or
only the weeks that it has rows for.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = ("run bigint, attempt string, first_week date, end_week date, only_present boolean, weeks array<date>, columns string, "
              "folders array<string>")


def write_weeks(df: DataFrame, path: str, first_week: dt.date | None = None, end_week: dt.date | None = None,
                partition_by: Sequence[str] = ("week",), only_present: bool = False) -> None:
    """Store ``df`` as the weeks from ``first_week`` up to, not including, ``end_week`` (Mondays; None: open).

    With ``only_present``, only weeks that ``df`` has rows for are replaced.  ``partition_by`` must hold ``week``.  Its
    columns stay in the files, as folder names keep neither types nor empty texts; the folders are named by copies.
    """
    spark = df.sparkSession
    runs = read_stored(spark, f"{path}/runs", LOG_SCHEMA)
    last = runs.agg(F.max("run")).first()[0] if runs is not None else None
    attempt = uuid.uuid4().hex
    rows = f"{path}/rows/attempt={attempt}"
    df.withColumns({f"by_{c}": F.col(c) for c in partition_by}).write.partitionBy(*(f"by_{c}" for c in partition_by)).parquet(rows)
    weeks = [r.by_week for r in spark.read.schema("by_week date").parquet(rows).distinct().collect()]
    entry = (last or 0) + 1, attempt, first_week, end_week, only_present, weeks, df.schema.json(), list(partition_by)
    spark.createDataFrame([entry], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/runs")


def _owners(runs: Sequence[Row]) -> dict[str, list[dt.date | None]]:
    """The weeks that are to be taken from each attempt, given all runs in order.

    Rows of no week are replaced by every run but those that replace only what they have.
    """
    owner: dict[dt.date | None, str] = {}
    for run in runs:
        if not run.only_present:
            first, end = run.first_week or dt.date.min, run.end_week or dt.date.max
            owner = {week: a for week, a in owner.items() if week is not None and not first <= week < end}
        owner |= dict.fromkeys(run.weeks, run.attempt)
    found: dict[str, list[dt.date | None]] = {}
    for week, attempt in owner.items():
        found.setdefault(attempt, []).append(week)
    return found


def read_weeks(spark: SparkSession, path: str) -> DataFrame:
    """The stored report: every week as the last run that stands for it left it.

    Columns and types are those of the last run; a column that an earlier run lacks is null in its weeks.  Only the
    folders of the weeks in use are read.
    """
    runs = spark.read.schema(LOG_SCHEMA).parquet(f"{path}/runs").orderBy("run", "attempt").collect()
    columns = T.StructType.fromJson(json.loads(runs[-1].columns))
    owners, layouts = _owners(runs), {}
    for run in runs:
        if run.attempt in owners:
            layouts.setdefault((run.columns, tuple(run.folders)), []).append(run.attempt)
    parts = [spark.createDataFrame([], columns)]
    for (stored, folders), attempts in layouts.items():
        own = T.StructType.fromJson(json.loads(stored))
        schema = T.StructType([*own, *(T.StructField(f"by_{c}", own[c].dataType) for c in folders), T.StructField("attempt", T.StringType())])
        rows = spark.read.option("basePath", f"{path}/rows").schema(schema).parquet(*(f"{path}/rows/attempt={a}" for a in attempts))
        chosen = [(F.col("attempt") == a) & (F.col("by_week").isin([w for w in owners[a] if w]) | (F.col("by_week").isNull() if None in owners[a] else F.lit(False)))
                  for a in attempts]
        parts.append(rows.where(reduce(lambda x, y: x | y, chosen)).select(*(
            (F.col(f"`{c.name}`") if c.name in own.names else F.lit(None)).cast(c.dataType).alias(c.name) for c in columns)))
    return reduce(DataFrame.union, parts)


def read_stored(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """A stored table, or None when there is nothing at ``path``.  Any other failure is raised."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_optional(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, bool]:
    """``(table, present)``: the table at ``path``, or a typed empty table when it is absent."""
    stored = read_stored(spark, path, schema)
    if stored is None:
        return spark.createDataFrame([], schema), False
    return stored, True
