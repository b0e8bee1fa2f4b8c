"""Keyed stateful streams equal their batch jobs."""

from pyspark.sql import functions as F

from tidemark.plans import prices as P
from tidemark.sources.tables import SCHEMAS, read_table
from tidemark.streaming.keyed import count_window_stream, event_time_timer_stream
from tidemark.streaming.runner import run_available


def _run(df, out):
    run_available(df.writeStream.format("parquet").option("path", out)
                  .option("checkpointLocation", f"{out}-ckpt").outputMode("append"))


def test_count_window_stream_equals_batch(spark, sf, tmp_path):
    ticks = read_table(spark, sf, "price_ticks")
    cut = ticks.approxQuantile("tick_id", [0.5], 0.0)[0]
    ticks.where(F.col("tick_id") <= cut).write.parquet(f"{tmp_path}/in/a")
    ticks.where(F.col("tick_id") > cut).write.parquet(f"{tmp_path}/in/b")
    src = spark.readStream.schema(SCHEMAS["price_ticks"]).option("recursiveFileLookup", "true") \
        .option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in")
    _run(count_window_stream(src), f"{tmp_path}/out")
    got = sorted((r.name, r.window_no, r.last_tick_id, round(r.total_price, 3) if r.total_price is not None else None)
                 for r in spark.read.parquet(f"{tmp_path}/out").collect())
    want = sorted((r.name, r.window_no, r.last_tick_id, round(r.total_price, 3) if r.total_price is not None else None)
                  for r in P.price_count_window_sum(spark, sf).collect())
    assert got == want


def test_timer_stream_equals_batch(spark, sf, tmp_path):
    ticks = read_table(spark, sf, "price_ticks").where("ts IS NOT NULL")
    ticks.write.parquet(f"{tmp_path}/in/a")
    # a closing tick far in the future moves the watermark past every timer
    ticks.limit(1).withColumn("name", F.lit("__end__")).withColumn(
        "ts", F.lit("2100-01-01 00:00:00").cast("timestamp")).write.parquet(f"{tmp_path}/in/b")
    src = spark.readStream.schema(SCHEMAS["price_ticks"]).option("recursiveFileLookup", "true") \
        .option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in")
    # the watermark delay covers the input's disorder, so no tick is dropped as late
    _run(event_time_timer_stream(src, watermark="7 hours"), f"{tmp_path}/out")
    got = sorted((r.name, r.timer, round(r.total, 3)) for r in
                 spark.read.parquet(f"{tmp_path}/out").where("name != '__end__'").collect())
    want = sorted((r.name, r.timer, round(r.total, 3)) for r in P.price_event_time_timer(spark, sf).collect())
    assert len(got) == len(want)
    assert got == want


def test_abnormal_changelog_stream_equals_batch(spark, sf, tmp_path):
    from tidemark.plans.alerts import abnormal_changelog
    from tidemark.streaming.keyed import abnormal_changelog_stream
    events = read_table(spark, sf, "user_events")
    cut = events.select(F.percentile_approx(F.unix_micros("ingest_time"), 0.5)).first()[0]
    events.where(F.unix_micros("ingest_time") <= cut).write.parquet(f"{tmp_path}/in/a")
    events.where(F.unix_micros("ingest_time") > cut).write.parquet(f"{tmp_path}/in/b")
    src = spark.readStream.schema(SCHEMAS["user_events"]).option("recursiveFileLookup", "true") \
        .option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in")
    _run(abnormal_changelog_stream(src), f"{tmp_path}/out")
    got = sorted(tuple(r) for r in spark.read.parquet(f"{tmp_path}/out").collect())
    assert got == sorted(tuple(r) for r in abnormal_changelog(events).collect())


def test_over_max_stream_equals_batch(spark, sf, tmp_path):
    from tidemark.streaming.keyed import over_max_stream
    ticks = read_table(spark, sf, "price_ticks").where("ts IS NOT NULL")
    ticks.write.parquet(f"{tmp_path}/in/a")
    # a closing tick far in the future moves the watermark past every real tick
    ticks.limit(1).withColumn("name", F.lit("__end__")).withColumn("tick_id", F.lit(-1).cast("bigint")).withColumn(
        "ts", F.lit("2100-01-01 00:00:00").cast("timestamp")).write.parquet(f"{tmp_path}/in/b")
    src = spark.readStream.schema(SCHEMAS["price_ticks"]).option("recursiveFileLookup", "true") \
        .option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in")
    _run(over_max_stream(src, watermark="7 hours"), f"{tmp_path}/out")
    got = sorted((r.tick_id, None if r.max_price is None else round(r.max_price, 3)) for r in
                 spark.read.parquet(f"{tmp_path}/out").where("name != '__end__'").collect())
    want = sorted((r.tick_id, None if r.max_price is None else round(r.max_price, 3))
                  for r in P.price_over_max(spark, sf).collect())
    assert got == want


def test_running_sum_ttl_stream_equals_batch(spark, sf, tmp_path):
    from tidemark.streaming.keyed import running_sum_ttl_stream
    ticks = read_table(spark, sf, "price_ticks").where("ts IS NOT NULL")
    ticks.write.parquet(f"{tmp_path}/in/a")
    ticks.limit(1).withColumn("name", F.lit("__end__")).withColumn("tick_id", F.lit(-1).cast("bigint")).withColumn(
        "ts", F.lit("2100-01-01 00:00:00").cast("timestamp")).write.parquet(f"{tmp_path}/in/b")
    src = spark.readStream.schema(SCHEMAS["price_ticks"]).option("recursiveFileLookup", "true") \
        .option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in")
    _run(running_sum_ttl_stream(src, watermark="7 hours"), f"{tmp_path}/out")
    got = sorted((r.tick_id, round(r.running_sum, 3)) for r in
                 spark.read.parquet(f"{tmp_path}/out").where("name != '__end__'").collect())
    want = sorted((r.tick_id, round(r.running_sum, 3)) for r in P.price_running_sum_ttl(spark, sf).collect())
    assert got == want


def test_top2_stream_latest_version_equals_batch(spark, sf, tmp_path):
    from tidemark.plans.contacts import country_top2_tel
    from tidemark.streaming.keyed import country_top2_stream
    contacts = read_table(spark, sf, "contacts")
    cut = contacts.approxQuantile("id", [0.5], 0.0)[0]
    contacts.where(F.col("id") <= cut).write.parquet(f"{tmp_path}/in/a")
    contacts.where(F.col("id") > cut).write.parquet(f"{tmp_path}/in/b")
    src = spark.readStream.schema(SCHEMAS["contacts"]).option("recursiveFileLookup", "true") \
        .option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in")
    _run(country_top2_stream(src), f"{tmp_path}/out")
    rows = spark.read.parquet(f"{tmp_path}/out").collect()
    best = {}
    for r in rows:
        best[r.country] = max(best.get(r.country, 0), r.version)
    got = sorted(((r.country or "", r.rank, r.tel) for r in rows if r.version == best[r.country]))
    want = sorted((r.country or "", r.rank, r.tel) for r in country_top2_tel(spark, sf).collect())
    assert got == want


def test_event_time_streak_stream_equals_batch(spark, sf, tmp_path):
    from tidemark.plans.alerts import event_time_streak_alerts
    from tidemark.streaming.keyed import event_time_streak_stream
    events = read_table(spark, sf, "user_events")
    cut = events.select(F.percentile_approx(F.unix_micros("ingest_time"), 0.5)).first()[0]
    # arrival order, with event times up to days out of order
    events.where(F.unix_micros("ingest_time") <= cut).write.parquet(f"{tmp_path}/in/a")
    events.where(F.unix_micros("ingest_time") > cut).write.parquet(f"{tmp_path}/in/b")
    events.limit(1).withColumn("user_id", F.lit("__end__")).withColumn(
        "event_time", F.lit("2100-01-01 00:00:00").cast("timestamp")).write.parquet(f"{tmp_path}/in/c")
    src = spark.readStream.schema(SCHEMAS["user_events"]).option("recursiveFileLookup", "true") \
        .option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in")
    _run(event_time_streak_stream(src, watermark="4 days"), f"{tmp_path}/out")
    got = sorted(tuple(r) for r in spark.read.parquet(f"{tmp_path}/out").where("user_id != '__end__'").collect())
    want = sorted(tuple(r) for r in event_time_streak_alerts(spark, sf).collect())
    assert got == want
