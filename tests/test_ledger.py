"""Streams that keep their tables batch by batch: cut anywhere, interrupted anywhere, they write the same rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tidemark.plans import alerts
from tidemark.sources.tables import read_table, stream_parts
from tidemark.streaming.event_order import EventTimeAlerts
from tidemark.streaming.ledger import KeyedTable
from tidemark.streaming.publishing import AlertTopic
from tidemark.streaming.runs import StreakAlerts


@pytest.fixture(scope="module")
def events(spark):
    # Events made up for the test: one busy user, unknown flags and users, and times up to 40 seconds out of order.
    rng, at = random.Random(2), lambda k: dt.datetime(2026, 3, 1) + dt.timedelta(seconds=k)
    rows = [(k, rng.choice(["bot", "bot", "a", "b", "c", None]), rng.choice([True, True, True, False, None]),
             at(k - rng.randrange(40)) if k % 50 else None, at(k)) for k in range(600)]
    return spark.createDataFrame(rows, "event_id LONG, user_id STRING, is_abnormal BOOLEAN, event_time TIMESTAMP, ingest_time TIMESTAMP")


def _parts(events, sizes):
    low = 0
    for size in sizes:
        # Every part begins with copies of the last events of the one before.
        yield events.where((F.col("event_id") >= max(0, low - 5)) & (F.col("event_id") < low + size))
        low += size


def _interrupt(table, monkeypatch):
    def fail(*_):
        raise RuntimeError("stopped")
    monkeypatch.setattr(table, "write", fail)


CUTS = [[600], [100, 1, 299, 200], [7, 13, 580]]


@pytest.mark.parametrize("sizes", CUTS, ids=len)
def test_published_alerts_equal_the_batch_job(spark, events, tmp_path, sizes):
    topic = AlertTopic(spark, str(tmp_path))
    for k, part in enumerate(_parts(events, sizes)):
        topic.publish(part, k)
    messages = topic.messages.read().collect()
    expected = {r.event_id: (r.user_id, r.notification) for r in alerts.streak_alerts(events).collect()}
    assert {m.event_id: (m.msg_key, bytes(m.value).decode()) for m in messages} == expected and len(messages) == len(expected)
    by_partition, users = {}, {}
    for m in sorted(messages, key=lambda m: m.event_id):
        by_partition.setdefault(m.partition, []).append(m.offset)
        users.setdefault(m.msg_key, set()).add(m.partition)
    assert all(offsets == list(range(len(offsets))) for offsets in by_partition.values())
    assert all(len(partitions) == 1 for partitions in users.values())
    copies = topic.skipped.read().where("user_id is not null").count()
    assert (copies > 0) == (len(sizes) > 1)


def test_alert_rows_equal_the_batch_job(spark, events, tmp_path):
    stream = StreakAlerts(spark, str(tmp_path))
    for k, part in enumerate(_parts(events, [150, 2, 448])):
        stream.add(part, k)
        stream.add(part, k)
    expected = alerts.streak_alerts(events).select("user_id", "event_id", "ingest_time", "streak")
    assert spark_rows(stream.alerts.read().drop("batch")) == spark_rows(expected)


@pytest.mark.parametrize("table", ["offsets", "counters"])
def test_an_interrupted_batch_repeats_no_message(spark, events, tmp_path, monkeypatch, table):
    first, second, third = _parts(events, [200, 200, 200])
    topic = AlertTopic(spark, str(tmp_path))
    topic.publish(first, 0)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        _interrupt(getattr(topic, table), patch)
        topic.publish(second, 1)
    written = spark_rows(topic.messages.read())
    again = AlertTopic(spark, str(tmp_path))
    again.publish(second, 1)
    assert spark_rows(again.messages.read()) == written
    again.publish(third, 2)
    messages = again.messages.read()
    assert messages.count() == alerts.streak_alerts(events).count() == messages.select("partition", "offset").distinct().count()


@pytest.mark.parametrize("sizes", CUTS, ids=len)
def test_alerts_in_event_time_whatever_the_cut(spark, events, tmp_path, sizes):
    stream = EventTimeAlerts(spark, str(tmp_path), lateness="45 seconds")
    for k, part in enumerate(_parts(events, sizes)):
        stream.add(part, k)
    closing = events.agg(F.lit(None).cast("string").alias("user_id"), F.lit(-1).alias("event_id"), F.lit(True).alias("is_abnormal"),
                         F.timestamp_seconds(F.unix_seconds(F.max("event_time")) + 1000).alias("event_time"))
    before = stream.alerts.read().count()
    stream.add(closing, len(sizes))
    runs = alerts.streak_rows(events, order=["event_time", "event_id"]).where("streak >= 3").select("user_id", "event_id", "event_time", "streak")
    assert spark_rows(stream.alerts.read().drop("batch")) == spark_rows(runs)
    assert 0 < before < runs.count() and stream.waiting.late.read().count() == 0


def test_events_later_than_allowed_are_reported(spark, events, tmp_path):
    stream = EventTimeAlerts(spark, str(tmp_path), lateness="45 seconds")
    late = events.where("event_id in (12, 13) or event_id = 599")
    stream.add(events.where("event_id not in (12, 13, 599)"), 0)
    stream.add(late, 1)
    expected = {r.event_id for r in late.where("event_id < 599 and user_id is not null").collect()}
    assert {r.event_id for r in stream.waiting.late.read().collect()} == expected


def test_keyed_table_keeps_the_last_row_of_each_key(spark, tmp_path):
    table, want = KeyedTable(spark, str(tmp_path), "k INT, v STRING", ["k"], merge_every=3), {}
    for batch in range(8):
        rows = {k: f"{batch}" for k in range(batch, batch + 3)}
        table.write(batch, spark.createDataFrame(list(rows.items()), "k INT, v STRING"))
        table.write(batch, spark.createDataFrame([(99, "again")], "k INT, v STRING"))
        want |= rows
        assert {r.k: r.v for r in table.read(batch + 1).collect()} == want
    assert {r.k for r in table.read(1).collect()} == {0, 1, 2}


def test_a_running_stream_is_stopped_and_resumed(spark, sf, tmp_path):
    table = read_table(spark, sf, "user_events")
    middle = table.agg(F.expr("percentile_approx(event_id, 0.5)")).first()[0]
    halves = [table.where(F.col("event_id") <= middle), table.where(F.col("event_id") > middle)]
    topic = AlertTopic(spark, str(tmp_path / "topic"))
    for half in halves:
        half.write.mode("append").parquet(str(tmp_path / "landing"))
        query = topic.start(stream_parts(spark, str(tmp_path / "landing"), "user_events"), trigger="1 second")
        try:
            query.processAllAvailable()
            assert query.isActive
        finally:
            query.stop()
    expected = alerts.abnormal_streak_alerts(spark, sf)
    assert {r.event_id for r in topic.messages.read().collect()} == {r.event_id for r in expected.collect()}
    assert topic.messages.read().count() == expected.count()
