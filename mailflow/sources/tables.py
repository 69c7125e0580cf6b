"""Declared schemas and readers for the process logs stored as Parquet tables.

Each table is a folder or file ``<root>/<name>.parquet``.  Reads always use the declared
schema (no inference), so column types are stable and Parquet filters and column
pruning reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, TS, I, L, D, B = T.StringType(), T.TimestampType(), T.IntegerType(), T.LongType(), T.DoubleType(), \
    T.BooleanType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Raw classifier log; the widest table (question holds whole mail bodies).
    "classifier_log": _schema(
        ("id_lotus", S), ("event_ts", TS), ("ingested_at", TS), ("proyecto", S), ("log_type", S),
        ("cantidad", I), ("location", S), ("sublocation", S), ("subject", S), ("question", S),
        ("mail_to_agent", S)),
    # Validation log: one row per validation attempt of a mail.
    "validations": _schema(
        ("id_correo", S), ("event_ts", TS), ("validado", S), ("automatismo", S), ("segmento", S),
        ("documento", S), ("matricula_asesor", S)),
    # Raised tickets; ids are usually suffixed -1, -2, ...
    "tickets": _schema(
        ("id_correo", S), ("event_ts", TS), ("automatismo", S), ("segmento", S), ("documento", S),
        ("matricula_asesor", S)),
    # Orchestrator and robot log; the largest table.
    "process_log": _schema(
        ("event_id", L), ("idu", S), ("event_ts", TS), ("ingested_at", TS), ("entorno", S), ("origen", S),
        ("pagename", S), ("queuename", S), ("documento", S), ("matricula_asesor", S), ("status", S)),
    # Customer segment dimension, shared by all weeks.
    "customer_segments": _schema(("numero_documento", S), ("segmento", S)),
    # Review sampling rules: weights, fixed quotas and required fields.
    "review_weights": _schema(("scope", S), ("name", S), ("value", D)),
    # KPI topics: mail labels and the ticket automation that matches each topic.
    "kpi_topics": _schema(("kpi_topic", S), ("mail_label", S), ("match_on", S), ("ticket_label", S),
                          ("headline", B)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one log table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


# Tables whose rows belong to a reporting week through ``event_ts``.
TIMED_TABLES = ("classifier_log", "validations", "tickets", "process_log")


class LogTables:
    """Lazy access to the tables under one root folder: ``LogTables(spark, root).validations``.

    ``start`` and ``end`` (UTC instants, end exclusive) restrict the timed logs to a time
    range; the predicate is on the stored ``event_ts`` column, so it reaches the Parquet
    scan.  ``used`` names the tables read so far.  With ``optional`` a missing table reads as a
    typed empty table and its name is recorded in ``missing``; tables named in ``absent``
    count as missing even if they are there.  With ``share``, tables that several reports need are
    stored at their first use and kept in ``built`` for the others.
    """

    def __init__(self, spark: SparkSession, root: str, start=None, end=None, optional: bool = False,
                 absent: tuple[str, ...] = (), share: bool = False):
        self.spark = spark
        self.root = root
        self.start = start
        self.end = end
        self.optional = optional
        self.absent = absent
        self.built: dict | None = {} if share else None
        self.used: set[str] = set()
        self.missing: set[str] = set()

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        self.used.add(name)
        if name in self.absent:
            self.missing.add(name)
            return self.spark.createDataFrame([], SCHEMAS[name])
        if self.optional:
            from mailflow.sources.writers import read_optional
            df, present = read_optional(self.spark, table_path(self.root, name), SCHEMAS[name])
            if not present:
                self.missing.add(name)
        else:
            df = read_table(self.spark, self.root, name)
        if name in TIMED_TABLES:
            if self.start is not None:
                df = df.filter(F.col("event_ts") >= F.lit(self.start))
            if self.end is not None:
                df = df.filter(F.col("event_ts") < F.lit(self.end))
        return df
