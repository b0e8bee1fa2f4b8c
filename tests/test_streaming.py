"""Streaming jobs: restarts neither lose nor repeat, streams agree with batch."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.plans.alerts import streak_alerts
from tidemark.sources.tables import SCHEMAS, read_table, stream_table
from tidemark.streaming import jobs
from tidemark.streaming.runner import run_available
from tidemark.streaming.streaks import start_streak_alerts, streaks_after


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_streaks_after_matches_loop():
    flags = [True, True, False, True, True, True, False, True]
    c, want = 2, []
    for f in flags:
        c = c + 1 if f else 0
        want.append(c)
    assert streaks_after(np.array(flags), 2).tolist() == want


def test_dedup_stream_restart_adds_nothing(spark, folder, tmp_path):
    out = str(tmp_path)
    jobs.run_dedup(spark, stream_table(spark, folder, "user_events"), f"{out}/t", f"{out}/c")
    first = spark.read.schema(SCHEMAS["user_events"]).parquet(f"{out}/t").count()
    jobs.run_dedup(spark, stream_table(spark, folder, "user_events"), f"{out}/t", f"{out}/c")
    again = spark.read.schema(SCHEMAS["user_events"]).parquet(f"{out}/t")
    distinct = read_table(spark, folder, "user_events").select("event_id").distinct().count()
    assert first == again.count() == distinct
    assert again.select("event_id").distinct().count() == distinct


def test_streak_stream_across_restart_equals_batch(spark, folder, tmp_path):
    events = read_table(spark, folder, "user_events")
    cut = events.select(F.percentile_approx(F.unix_micros("ingest_time"), 0.5)).first()[0]
    landing, sink, ckpt = f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/ckpt"
    early = events.where(F.unix_micros("ingest_time") <= cut)
    late = events.where(F.unix_micros("ingest_time") > cut)

    def run():
        src = spark.readStream.schema(SCHEMAS["user_events"]).option("recursiveFileLookup", "true").parquet(landing)
        q = start_streak_alerts(src, sink, ckpt, available_now=True)
        assert q.awaitTermination(600)
        assert q.exception() is None

    early.coalesce(1).write.parquet(f"{landing}/a")
    run()
    late.coalesce(1).write.parquet(f"{landing}/b")
    run()
    run()
    got = sorted((r.event_id, r.streak) for r in spark.read.parquet(sink).collect())
    want = sorted((r.event_id, r.streak) for r in streak_alerts(events).collect())
    assert got == want


def test_topic_source_relay_and_counts(spark, folder):
    msgs = read_table(spark, folder, "topic_messages")
    src = jobs.topic_source_earliest(spark, folder)
    want = msgs.where(F.col("topic").isin(*jobs.RECORD_TOPICS)).select("topic", "partition", "offset")
    assert sorted(src.select("topic", "partition", "offset").collect()) == sorted(want.collect())
    relay = jobs.topic_relay(spark, folder)
    source = msgs.where((F.col("topic") == "relay.source") & (F.col("publish_time") >= F.lit("2026-03-16 00:00:00").cast("timestamp")))
    def b(v):
        return None if v is None else bytes(v)
    assert sorted(((r.source_partition, r.source_offset, b(r.value)) for r in relay.collect()), key=repr) == sorted(
        ((r.partition, r.offset, b(r.value)) for r in source.collect()), key=repr)
    assert {r.target_partition for r in relay.collect()} <= {0, 1, 2, 3}
    counts = {r.word: r["count"] for r in jobs.streaming_word_count(spark, folder).collect()}
    assert sum(counts.values()) == read_table(spark, folder, "word_ids").count()


def test_relay_numbers_its_messages_across_batches(spark, folder, tmp_path):
    source = read_table(spark, folder, "topic_messages").where("topic = 'relay.source'")
    relay = jobs.Relay(spark, str(tmp_path), partitions=3)
    for batch in (0, 1):
        relay.copy(source.where(F.col("offset") % 2 == batch), batch)
        relay.copy(source.where(F.col("offset") % 2 == batch), batch)
    log = relay.messages.read().collect()
    assert len(log) == source.count() == len({(m.source_partition, m.source_offset) for m in log})
    for partition in range(3):
        offsets = sorted(m.offset for m in log if m.partition == partition)
        assert offsets == list(range(len(offsets))) and offsets


def test_rate_generator_follows_tables(spark, sf):
    gen = jobs.datagen_rate_stream(spark, sf)
    assert gen.count() == read_table(spark, sf, "word_ids").count()
    assert gen.where((F.col("word_id") < 0) | (F.col("word_id") > 17)).count() == 0


def test_stream_state_snapshot_equals_batch(spark, folder, tmp_path):
    from tidemark.plans.alerts import streak_state_snapshot
    from tidemark.streaming.streaks import read_streak_state
    q = start_streak_alerts(stream_table(spark, folder, "user_events"), f"{tmp_path}/s", f"{tmp_path}/c",
                            available_now=True)
    assert q.awaitTermination(600)
    got = sorted(tuple(r) for r in read_streak_state(spark, f"{tmp_path}/c").collect())
    want = sorted(tuple(r) for r in streak_state_snapshot(spark, folder).select(
        "user_id", "abnormal_count", "last_event_id").collect())
    assert got == want


def test_country_stats_stream_equals_batch(spark, folder):
    from tidemark.plans.contacts import country_contact_stats
    got = sorted((tuple(r) for r in jobs.country_contact_stats_stream(spark, folder).collect()), key=repr)
    want = sorted((tuple(r) for r in country_contact_stats(spark, folder).select("country", "cnt", "max_tel").collect()),
                  key=repr)
    assert got == want


def test_window_streams_equal_batch_after_input_ends(spark, sf, tmp_path):
    from tidemark.plans.events import event_session_count, event_tumbling_count
    from tidemark.streaming.aggregates import session_counts_stream, window_counts_stream
    events = read_table(spark, sf, "user_events").where("user_id IS NOT NULL AND event_time IS NOT NULL")
    events = events.dropDuplicates(["event_id"])
    landing = f"{tmp_path}/in"
    events.write.parquet(f"{landing}/a")
    # a closing row far in the future moves the watermark past every real window
    events.limit(1).withColumn("user_id", F.lit("__end__")).withColumn(
        "event_time", F.lit("2100-01-01 00:00:00").cast("timestamp")).write.parquet(f"{landing}/b")
    src = spark.readStream.schema(SCHEMAS["user_events"]).option("recursiveFileLookup", "true") \
        .option("maxFilesPerTrigger", 1).parquet(landing)
    for name, agg, batch in [
        ("tumble", window_counts_stream(src, ["user_id"], "event_time", "1 day", delay="1 hour"),
         event_tumbling_count(spark, sf).select("user_id", "window_start", "window_end", "events")),
        ("session", session_counts_stream(src, ["user_id"], "event_time", "6 hours", delay="1 hour"),
         event_session_count(spark, sf).select("user_id", "session_start", "session_end", "events")),
    ]:
        out = f"{tmp_path}/{name}"
        run_available(agg.writeStream.format("parquet").option("path", out)
                      .option("checkpointLocation", f"{out}-ckpt").outputMode("append"))
        got = sorted(tuple(r) for r in spark.read.parquet(out).where("user_id != '__end__'").collect())
        assert got == sorted(tuple(r) for r in batch.collect())


def test_dynamic_gap_session_stream_equals_batch(spark, sf, tmp_path):
    from tidemark.plans.events import event_session_dynamic_gap
    from tidemark.streaming.aggregates import session_counts_stream
    events = (read_table(spark, sf, "user_events")
              .where("user_id IS NOT NULL AND event_time IS NOT NULL AND event_type IS NOT NULL")
              .dropDuplicates(["event_id"]))
    landing = f"{tmp_path}/in"
    events.write.parquet(f"{landing}/a")
    events.limit(1).withColumn("user_id", F.lit("__end__")).withColumn(
        "event_time", F.lit("2100-01-01 00:00:00").cast("timestamp")).write.parquet(f"{landing}/b")
    src = spark.readStream.schema(SCHEMAS["user_events"]).option("recursiveFileLookup", "true") \
        .option("maxFilesPerTrigger", 1).parquet(landing)
    hours = (F.when(F.col("event_type") == "api_call", 2).when(F.col("event_type") == "login", 3)
              .when(F.col("event_type") == "payment", 4)
              .when(F.col("event_type").isin("logout", "password_reset"), 5).otherwise(1))
    gap = F.concat(hours.cast("string"), F.lit(" hours"))
    out = f"{tmp_path}/dyn"
    run_available(session_counts_stream(src, ["user_id"], "event_time", gap, delay="1 hour")
                  .writeStream.format("parquet").option("path", out)
                  .option("checkpointLocation", f"{out}-ckpt").outputMode("append"))
    got = sorted(tuple(r) for r in spark.read.parquet(out).where("user_id != '__end__'").collect())
    want = sorted(tuple(r) for r in event_session_dynamic_gap(spark, sf).select(
        "user_id", "session_start", "session_end", "events").collect())
    assert got == want


def test_fan_out_stream_equals_batch_and_replays_cleanly(spark, folder, tmp_path):
    from tidemark.plans.notes import notes_multi_sink
    routes = {"first": F.col("id") <= 100_000, "second": F.coalesce(F.col("data").contains("Stream"), F.lit(False))}
    for _ in range(2):
        jobs.start_fan_out(stream_table(spark, folder, "notes", max_files_per_trigger=1), routes,
                           f"{tmp_path}/out", f"{tmp_path}/ckpt")
    got = sorted(((r.sink, r.id, r.data) for r in spark.read.parquet(f"{tmp_path}/out").collect()), key=repr)
    want = sorted(((r.sink, r.id, r.data) for r in notes_multi_sink(spark, folder).collect()), key=repr)
    assert got == want


def test_alert_outbox_stream_equals_batch(spark, sf, tmp_path):
    from tidemark.streaming.streaks import start_streak_alerts_with_outbox
    for _ in range(2):
        q = start_streak_alerts_with_outbox(stream_table(spark, sf, "user_events"), f"{tmp_path}/o",
                                            f"{tmp_path}/c", available_now=True)
        assert q.awaitTermination(600)
    alerts = spark.read.parquet(f"{tmp_path}/o/alerts").drop("batch")
    outbox = spark.read.parquet(f"{tmp_path}/o/outbox").drop("batch")
    want = streak_alerts(read_table(spark, sf, "user_events"))
    assert sorted(tuple(r) for r in alerts.collect()) == sorted(tuple(r) for r in want.collect())
    assert sorted(tuple(r) for r in outbox.collect()) == sorted(
        tuple(r) for r in want.select("user_id", "event_id", "notification").collect())


def test_state_table_upserted_per_batch_equals_batch(spark, folder, tmp_path):
    from tidemark.plans.alerts import streak_state_snapshot
    from tidemark.streaming.snapshot import read_state, start_state_upsert, upsert_batch
    events = read_table(spark, folder, "user_events")
    cut = events.select(F.percentile_approx(F.unix_micros("ingest_time"), 0.5)).first()[0]
    events.where(F.unix_micros("ingest_time") <= cut).write.parquet(f"{tmp_path}/in/a")
    events.where(F.unix_micros("ingest_time") > cut).write.parquet(f"{tmp_path}/in/b")
    src = spark.readStream.schema(SCHEMAS["user_events"]).option("recursiveFileLookup", "true") \
        .option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in")
    q = start_state_upsert(src, f"{tmp_path}/state", f"{tmp_path}/ckpt", buckets=8, available_now=True)
    assert q.awaitTermination(600) and q.exception() is None
    want = sorted(tuple(r) for r in streak_state_snapshot(spark, folder).select(
        "user_id", "abnormal_count", "last_event_id").collect())
    got = sorted(tuple(r) for r in read_state(spark, f"{tmp_path}/state").select(
        "user_id", "abnormal_count", "last_event_id").collect())
    assert got == want
    # replaying the second half changes nothing
    upsert_batch(spark, spark.read.schema(SCHEMAS["user_events"]).parquet(f"{tmp_path}/in/b"), f"{tmp_path}/state", 8)
    again = sorted(tuple(r) for r in read_state(spark, f"{tmp_path}/state").select(
        "user_id", "abnormal_count", "last_event_id").collect())
    assert again == want


def test_changelog_stream_with_state_table_equals_batch_and_survives_replay(spark, folder, tmp_path):
    from tidemark.plans.alerts import abnormal_changelog
    from tidemark.streaming.snapshot import changelog_batch, overwrite_buckets, start_abnormal_changelog
    events = read_table(spark, folder, "user_events")
    cut = events.select(F.percentile_approx(F.unix_micros("ingest_time"), 0.5)).first()[0]
    events.where(F.unix_micros("ingest_time") <= cut).write.parquet(f"{tmp_path}/in/a")
    events.where(F.unix_micros("ingest_time") > cut).write.parquet(f"{tmp_path}/in/b")
    src = spark.readStream.schema(SCHEMAS["user_events"]).option("recursiveFileLookup", "true") \
        .option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in")
    q = start_abnormal_changelog(src, f"{tmp_path}/out", buckets=8, available_now=True)
    assert q.awaitTermination(600) and q.exception() is None
    want = sorted(tuple(r) for r in abnormal_changelog(events).collect())

    def written():
        df = spark.read.parquet(f"{tmp_path}/out/changes")
        return sorted(tuple(r) for r in df.select("event_id", "op", "user_id", "abnormal_count").collect())

    assert written() == want
    # the state already holds the second half: recomputing that batch yields no change and the same state
    changes, state = changelog_batch(spark, spark.read.schema(SCHEMAS["user_events"]).parquet(f"{tmp_path}/in/b"),
                                     f"{tmp_path}/out/state", 8)
    assert changes.count() == 0
    overwrite_buckets(state, f"{tmp_path}/out/state")
    assert written() == want


def test_dedup_keeps_first_deliveries_from_a_folder_of_files(spark, sf, tmp_path):
    from tidemark.sources.tables import read_table
    from tidemark.streaming.jobs import user_event_dedup

    events = read_table(spark, sf, "user_events")
    events.repartition(3).write.parquet(f"{tmp_path}/user_events.parquet")
    assert user_event_dedup(spark, str(tmp_path)).count() == events.select("event_id").distinct().count()
