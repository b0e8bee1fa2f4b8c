"""Generated rows are reproducible and recomputable outside Spark."""

import duckdb
from pyspark.sql import functions as F

from tidemark.plans.alerts import streak_alerts
from tidemark.sources.generators import bounded_rows, user_event_rows
from tidemark.sources.messages import kafka_frame, kafka_sink_options, kafka_source_options


def test_bounded_rows_match_sql(spark):
    spec = {"data": {"kind": "choice", "values": ["a", "b", "c"]}, "n": {"kind": "int", "min": 1, "max": 6}}
    df = bounded_rows(spark, 200, spec, seed="s", partitions=3)
    got = sorted(tuple(r) for r in df.collect())
    assert got == sorted(tuple(r) for r in bounded_rows(spark, 200, spec, seed="s", partitions=7).collect())
    con = duckdb.connect()
    want = con.execute("""
        SELECT id, ['a', 'b', 'c'][CAST(floor(u1 * 3) AS INTEGER) + 1], CAST(1 + floor(u2 * 6) AS BIGINT) FROM (
          SELECT id, ('0x' || substr(md5('s.data:' || id), 1, 8))::BIGINT / 4294967296 AS u1,
                     ('0x' || substr(md5('s.n:' || id), 1, 8))::BIGINT / 4294967296 AS u2
          FROM range(200) t(id)) ORDER BY id""").fetchall()
    assert got == sorted(tuple(r) for r in want)


def test_user_event_preset_feeds_the_alert_job(spark):
    ev = user_event_rows(spark, 3000, users=3)
    share = ev.where("is_abnormal").count() / 3000
    assert 0.25 < share < 0.35
    events = ev.select(F.col("seq").alias("event_id"), "user_id", "is_abnormal",
                       F.timestamp_seconds("seq").alias("ingest_time"))
    alerts = streak_alerts(events).collect()
    c, want = {}, 0
    for r in sorted(ev.collect(), key=lambda r: r.seq):
        c[r.user_id] = c.get(r.user_id, 0) + 1 if r.is_abnormal else 0
        want += r.is_abnormal and c[r.user_id] >= 3
    assert len(alerts) == want


def test_kafka_options(spark):
    src = kafka_source_options("broker:9092", ["a", "b"])
    assert src["subscribe"] == "a,b" and src["startingOffsets"] == "earliest"
    assert kafka_sink_options("broker:9092", "t") == {"kafka.bootstrap.servers": "broker:9092", "topic": "t"}
    log = spark.createDataFrame([("t", 0, 0, "k", b"v")], "topic STRING, partition INT, offset BIGINT, msg_key STRING, value BINARY")
    assert kafka_frame(log).columns == ["key", "value", "partition"]
