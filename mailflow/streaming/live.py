"""Streaming reports.

Every batch adds its rows to a stored table under its batch id, where a replayed batch
replaces what it wrote before, and nothing else is rewritten.  Reading a report puts the
batches together, so it is right after every batch and needs no order of arrival.

``latest_classification``: a streaming aggregation keeps one state row per mail (Spark's
state store) and each batch stores the rows that it changed; reading takes each mail from the
last batch that changed it.

``execution_rate``: validations and context executions arrive as one stream.  Each batch stores
its earliest validation per (week, id) and its executed (week, id) pairs; reading takes the
earliest validation of all batches and computes the rate.

``topic_counts``: each batch stores its counts per (week, topic) of rows that arrive within 72
hours of their event and of later ones, which don't count.  A week is closed when rows
arrive that were ingested 72 hours after its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailflow.functions.calendar import week_start
from mailflow.functions.ids import base_id
from mailflow.operators.dedup import first_per_key, newest, oldest
from mailflow.plans.common import (
    ASSISTANT_PROJECT, CLASSIFIER_TYPE, assistant_classification_filter, context_execution_filter, is_validated,
)
from mailflow.plans.execution import FOUND, NOT_FOUND
from mailflow.plans.execution import execution_rate as rate_of
from mailflow.plans.validation import VALIDATION_COLUMNS

LATE_LIMIT_SECONDS = 72 * 3600
CLASSIFIER_COLUMNS = ["id_lotus", "event_ts", "ingested_at", "proyecto", "log_type", "cantidad", "location",
                      "sublocation", "subject", "question", "mail_to_agent"]


def _store_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _start(stream: DataFrame, store, checkpoint: str, available_now: bool, mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(store)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# Latest classification per mail -----------------------------------------------------------

def latest_classification_updates(classifier_stream: DataFrame) -> DataFrame:
    """Streaming aggregate: per mail, newest row, row count and label range."""
    rows = classifier_stream.filter(assistant_classification_filter()).select(*CLASSIFIER_COLUMNS) \
        .withColumn("mail_id", base_id("id_lotus"))
    leading = CLASSIFIER_COLUMNS[:CLASSIFIER_COLUMNS.index("sublocation") + 1]
    best = F.min(F.struct(newest("event_ts").alias("_o0"), *[F.col(c) for c in leading])).alias("_b")
    label = F.struct("location", "sublocation")
    agg = rows.groupBy("mail_id").agg(best, F.count(F.lit(1)).alias("n_rows"), F.min(label).alias("_lo"),
                                      F.max(label).alias("_hi"))
    return agg.select("mail_id", F.col("_b.event_ts").alias("event_ts"), F.col("_b.location").alias("location"),
                      F.col("_b.sublocation").alias("sublocation"), "n_rows",
                      (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("relabelled"))


def start_latest_classification(classifier_stream: DataFrame, store: str, checkpoint: str,
                                available_now: bool = True) -> StreamingQuery:
    return _start(latest_classification_updates(classifier_stream), lambda batch, i: _store_batch(batch, i, store),
                  checkpoint, available_now, "update")


def read_latest_classification(spark: SparkSession, store: str) -> DataFrame:
    columns = ["event_ts", "location", "sublocation", "n_rows", "relabelled"]
    last = spark.read.parquet(store).groupBy("mail_id").agg(F.max_by(F.struct(*columns), "batch_id").alias("last"))
    return last.select("mail_id", "last.*")


# Execution rate -----------------------------------------------------------------------------

ARRIVAL_COLUMNS = ["kind", "id", "event_ts", "validado", "automatismo", "segmento", "documento",
                   "matricula_asesor", "entorno", "pagename"]


def arrivals(validations_stream: DataFrame, process_stream: DataFrame) -> DataFrame:
    """One stream of validation rows and process rows in a common layout."""
    v = validations_stream.select(F.lit("v").alias("kind"), F.col("id_correo").alias("id"), "event_ts", "validado",
                                  "automatismo", "segmento", "documento", "matricula_asesor",
                                  F.lit(None).cast("string").alias("entorno"),
                                  F.lit(None).cast("string").alias("pagename"))
    p = process_stream.select(F.lit("p").alias("kind"), F.col("idu").alias("id"), "event_ts",
                              *[F.lit(None).cast("string").alias(c) for c in ARRIVAL_COLUMNS[3:8]],
                              "entorno", "pagename")
    return v.unionByName(p)


def _store_execution_batch(root: str):
    def store(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("week", week_start("event_ts"))
        firsts = first_per_key(rows.filter(F.col("kind") == "v").withColumnRenamed("id", "id_correo"), ["week", "id_correo"],
                               [oldest("event_ts")], VALIDATION_COLUMNS[1:])
        executions = rows.filter((F.col("kind") == "p") & context_execution_filter()).select(
            "week", base_id("id").alias("exec_id")).distinct()
        _store_batch(firsts, batch_id, f"{root}/first_validations")
        _store_batch(executions, batch_id, f"{root}/executions")
    return store


def start_execution_rate(validations_stream: DataFrame, process_stream: DataFrame, root: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    return _start(arrivals(validations_stream, process_stream), _store_execution_batch(root), checkpoint, available_now)


def read_execution_rate(spark: SparkSession, root: str) -> DataFrame:
    firsts = first_per_key(spark.read.parquet(f"{root}/first_validations"), ["week", "id_correo"], [oldest("event_ts")],
                           VALIDATION_COLUMNS[1:])
    mails = firsts.filter(is_validated() & F.col("automatismo").isNotNull() & F.col("id_correo").isNotNull())
    executions = spark.read.parquet(f"{root}/executions").select("week", F.col("exec_id").alias("id_correo")).distinct()
    matched = mails.join(executions.withColumn("_found", F.lit(True)), ["week", "id_correo"], "left")
    return rate_of(matched.withColumn("encontrados", F.when(F.col("_found"), F.lit(FOUND)).otherwise(F.lit(NOT_FOUND))))


# Topic counts with a 72-hour lateness limit ---------------------------------------------------

def _store_topic_counts(root: str):
    def store(batch: DataFrame, batch_id: int) -> None:
        late = (F.unix_micros("ingested_at") - F.unix_micros("event_ts")) > F.lit(LATE_LIMIT_SECONDS * 1_000_000)
        rows = batch.filter((F.col("proyecto") == ASSISTANT_PROJECT) & (F.col("log_type") == CLASSIFIER_TYPE)
                            & F.col("location").isNotNull())
        counts = rows.groupBy(week_start("event_ts").alias("week"), "location").agg(
            F.count_if(~late).alias("n"), F.count_if(late).alias("dropped_late"))
        _store_batch(counts, batch_id, f"{root}/counts")
        _store_batch(batch.agg(F.max("ingested_at").alias("arrived_until")), batch_id, f"{root}/progress")
    return store


def start_topic_counts(classifier_stream: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return _start(classifier_stream, _store_topic_counts(root), checkpoint, available_now)


def read_topic_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts per (week, topic); ``closed`` tells whether the week's 72-hour window has passed."""
    until = spark.read.parquet(f"{root}/progress").agg(F.max("arrived_until")).first()[0]
    close_at = F.timestamp_seconds(F.unix_date("week").cast("bigint") * 86400 - 3600 + 7 * 86400 + LATE_LIMIT_SECONDS)
    return spark.read.parquet(f"{root}/counts").groupBy("week", "location").agg(
        F.sum("n").alias("n"), F.sum("dropped_late").alias("dropped_late")).withColumn("closed", F.lit(until) >= close_at)
