"""Streaming reports: order of arrival, restarts and changes of what was counted before."""

import datetime as dt

import pytest

from mailflow.sources.tables import SCHEMAS
from mailflow.streaming import live

MONDAY = dt.datetime(2026, 1, 5, 9, tzinfo=dt.timezone.utc)


def hours(n):
    return MONDAY + dt.timedelta(hours=n)


def arrive(spark, table, folder, rows):
    """Add made-up log rows, given as dicts, to the folder that the stream reads."""
    schema = SCHEMAS[table]
    spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema).coalesce(1) \
        .write.mode("append").parquet(folder)


def stream(spark, table, folder):
    return spark.readStream.schema(SCHEMAS[table]).parquet(folder)


def test_an_earlier_validation_empties_a_week(spark, tmp_path):
    v, p, state, checkpoint = (str(tmp_path / n) for n in "vpsc")
    mail = {"id_correo": "MB1", "automatismo": "A"}
    arrive(spark, "process_log", p, [{"event_id": 1, "idu": "MB1-1", "event_ts": hours(2), "entorno": "PROD", "pagename": "Contexto A"}])
    arrive(spark, "validations", v, [mail | {"event_ts": hours(5), "validado": "VALIDADO"}])
    run = lambda: live.start_execution_rate(stream(spark, "validations", v), stream(spark, "process_log", p), state, checkpoint)
    run().awaitTermination()
    assert [(r.validated, r.executed, r.rate_pct) for r in live.read_execution_rate(spark, state).collect()] == [(1, 1, 100.0)]
    arrive(spark, "validations", v, [mail | {"event_ts": hours(1), "validado": "NO VALIDADO"}])
    run().awaitTermination()
    assert live.read_execution_rate(spark, state).collect() == []


@pytest.mark.parametrize("backwards", [False, True])
def test_punctual_rows_count_in_any_order_of_arrival(spark, tmp_path, backwards):
    source, state, checkpoint = (str(tmp_path / n) for n in "lsc")
    row = {"proyecto": "MAIL_ASSISTANT", "log_type": "Clasificador", "location": "A"}
    batches = [[row | {"event_ts": hours(0), "ingested_at": hours(1)}], [row | {"event_ts": hours(0), "ingested_at": hours(73)}],
               [row | {"event_ts": hours(24 * 60), "ingested_at": hours(24 * 14)}], [row | {"event_ts": hours(1), "ingested_at": hours(73)}]]
    for rows in reversed(batches) if backwards else batches:
        arrive(spark, "classifier_log", source, rows)
        live.start_topic_counts(stream(spark, "classifier_log", source), state, checkpoint).awaitTermination()
    got = {r.week: (r.n, r.dropped_late, r.closed) for r in live.read_topic_counts(spark, state).collect()}
    assert got == {dt.date(2026, 1, 5): (2, 1, True), dt.date(2026, 3, 2): (1, 0, False)}


def test_latest_classification_follows_each_batch(spark, tmp_path):
    source, store, checkpoint = (str(tmp_path / n) for n in "lsc")
    row = {"proyecto": "MAIL_ASSISTANT", "log_type": "Clasificador", "location": "A"}
    for rows in ([row | {"id_lotus": "MB1", "event_ts": hours(1)}, row | {"id_lotus": "MB2", "event_ts": hours(1)}],
                 [row | {"id_lotus": "MB1-1", "event_ts": hours(3), "location": "B"}], [row | {"id_lotus": "MB1", "event_ts": hours(2), "location": "C"}]):
        arrive(spark, "classifier_log", source, rows)
        live.start_latest_classification(stream(spark, "classifier_log", source), store, checkpoint).awaitTermination()
    got = {r.mail_id: (r.location, r.n_rows, r.relabelled) for r in live.read_latest_classification(spark, store).collect()}
    assert got == {"MB1": ("B", 3, True), "MB2": ("A", 1, False)}
