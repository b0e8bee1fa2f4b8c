"""Window counts of a stream equal those of the batch jobs, wherever the stream is cut."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tidemark.operators.scan import CHUNK_ROWS_CONF
from tidemark.operators.windows import largest_disorder
from tidemark.plans import events as batch
from tidemark.sources.tables import read_table, stream_parts
from tidemark.streaming.windows import WindowCounts, read_window_counts, start_window_counts


@pytest.mark.parametrize("cuts", [[], [0.3, 0.7]], ids=["whole", "three parts"])
def test_window_counts_equal_the_batch_jobs(spark, data_dir, tmp_path, cuts):
    folder = f"{data_dir}/sf0.001"
    events = read_table(spark, folder, "user_events")
    lateness = f"{largest_disorder(events, ['ingest_time', 'event_id'], 'event_time') // 10 ** 6 + 1} seconds"
    at = F.unix_micros("ingest_time")
    bounds = [0, *(int(k) for k in (events.select(at.alias("at")).approxQuantile("at", cuts, 0.01) if cuts else [])), 1 << 62]
    # The closing row belongs to no user and comes long after all events.
    closing = events.agg(F.timestamp_seconds(F.unix_seconds(F.max("event_time")) + 10 ** 8).alias("event_time"))
    for low, high in zip(bounds, bounds[1:]):
        part = events.where((at >= low) & (at < high))
        part = part.unionByName(closing, allowMissingColumns=True) if high == bounds[-1] else part
        part.write.mode("append").parquet(f"{tmp_path}/landing")
        start_window_counts(stream_parts(spark, f"{tmp_path}/landing", "user_events"), f"{tmp_path}/counts", lateness, available_now=True)
    found = read_window_counts(spark, f"{tmp_path}/counts")
    jobs = {"tumbling": batch.event_tumbling_count, "sliding": batch.event_sliding_count, "session": batch.event_session_count,
            "dynamic": batch.event_session_dynamic_gap}
    for kind, job in jobs.items():
        assert spark_rows(found.where(F.col("kind") == kind).drop("kind")) == spark_rows(job(spark, folder)), kind


def test_largest_disorder(spark):
    rows = [(1, 10), (2, 30), (3, 25), (4, None), (5, 12), (6, 40)]
    df = spark.createDataFrame(rows, "id INT, t INT").withColumn("t", F.timestamp_seconds("t"))
    assert largest_disorder(df, ["id"], "t") == 18_000_000
    assert largest_disorder(df.where("id <= 2"), ["id"], "t") == 0


@pytest.mark.parametrize("chunk_rows", [2_000_000, 3])
def test_between_batches_only_open_windows_are_kept(spark, tmp_path, chunk_rows):
    """However many events the watermark has passed, a batch leaves a few counts behind, and the next goes on from them."""
    hour = lambda first, last: (spark.range(first * 60, last * 60).selectExpr(
        "id AS event_id", "'u' AS user_id", "timestamp_seconds(id * 60) AS event_time", "'login' AS event_type"))
    counts = WindowCounts(spark, str(tmp_path), "1 hour")
    spark.conf.set(CHUNK_ROWS_CONF, str(chunk_rows))
    try:
        counts.add(hour(0, 30).unionByName(hour(2, 5)), 0)
        assert counts.windows.last(1).where("not closed").count() <= 6
        counts.add(hour(28, 40), 1)  # two hours of copies, of which the first has been counted
        counts.add(hour(500, 501), 2)
    finally:
        spark.conf.unset(CHUNK_ROWS_CONF)
    assert counts.waiting.late.read().count() == 59
    found = {(r.kind, r.window_start, r.window_end): r.events for r in read_window_counts(spark, str(tmp_path)).collect()}
    day = lambda days, hours=0: datetime(1970, 1, 1) + timedelta(days=days, hours=hours)
    assert found == {
        ("tumbling", day(0), day(1)): 1440, ("tumbling", day(1), day(2)): 960,
        ("sliding", day(-4), day(1)): 1440, ("sliding", day(-2), day(3)): 2400, ("sliding", day(0), day(5)): 2400,
        ("session", day(0), day(1, 22) - timedelta(minutes=1)): 2400, ("dynamic", day(0), day(1, 19) - timedelta(minutes=1)): 2400}
