"""Jobs over timed price ticks: event-time windows, sessions, row frames, count
windows, expiring running sums, event-time timers and late ticks.

Ticks with no event time are ignored except by the count window, which
works in arrival order.  Prices are 32-bit floats, widened to double before
adding.  A house account may hold a large share of all ticks, so per-account
scans are chunked (see :mod:`tidemark.operators.scan`) and window aggregates
combine map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.scan import duration_micros, floor_div, preceding_rows_aggregate, prefix_aggregate, with_chunks
from tidemark.operators.windows import (micros_to_ts, sliding_windows, tumbling_end, tumbling_start,
                                        with_sessions, with_watermark)
from tidemark.session import run_dir
from tidemark.sources.sinks import declare_table, insert_by_position
from tidemark.sources.tables import read_table

EVENT_ORDER = ["ts", "tick_id"]


def ticks(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "price_ticks")


def timed_ticks(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ticks(spark, sf_dir).where(F.col("ts").isNotNull()).withColumn("price_d", F.col("price").cast("double"))


def price_tumbling_sum(spark: SparkSession, sf_dir: str, size: str = "1 hour", delay: str = "10 seconds") -> DataFrame:
    """Sum of prices per account and tumbling window, inserted into a declared sink table.

    ``ts`` is declared the event-time column with a bounded-disorder
    watermark, as a stream of the same ticks would; in batch every window is
    complete at the end of input.
    """
    t = timed_ticks(spark, sf_dir).withWatermark("ts", delay)
    sums = t.groupBy("name", tumbling_start("ts", size).alias("w_start"), tumbling_end("ts", size).alias("w_end")) \
            .agg(F.sum("price_d").alias("total_price"))
    table = declare_table(spark, "price_window_sum", "name STRING, total_price DOUBLE, w_start TIMESTAMP, w_end TIMESTAMP",
                          run_dir(spark, "price_tumbling_sum"))
    insert_by_position(sums.select("name", "total_price", "w_start", "w_end"), table)
    return spark.table(table).select("name", F.col("w_start").alias("window_start"),
                                     F.col("w_end").alias("window_end"), "total_price")


def price_sliding_sum(spark: SparkSession, sf_dir: str, size: str = "5 hours", slide: str = "2 hours") -> DataFrame:
    """Sum of prices per account in windows of ``size`` starting every ``slide``."""
    t = timed_ticks(spark, sf_dir).select("name", "price_d", F.explode(sliding_windows("ts", size, slide)).alias("window_start"))
    end = micros_to_ts(F.unix_micros("window_start") + F.lit(duration_micros(size)))
    return (t.groupBy("name", "window_start").agg(F.sum("price_d").alias("total_price"))
             .select("name", "window_start", end.alias("window_end"), "total_price"))


def price_session_sum(spark: SparkSession, sf_dir: str, gap: str = "1 hour") -> DataFrame:
    """Per account, sessions closed by ``gap`` without a tick, with their price sum and tick count."""
    t = timed_ticks(spark, sf_dir).select("name", "ts", "tick_id", "price_d")
    t = with_chunks(t, ["name"], "ts")
    s = with_sessions(t, ["name"], "_chunk", "ts", EVENT_ORDER, gap=gap)
    return (s.groupBy("name", "session_start")
             .agg(micros_to_ts(F.max("_reach")).alias("session_end"),
                  F.sum("price_d").alias("total_price"), F.count(F.lit(1)).alias("ticks")))


def price_over_max(spark: SparkSession, sf_dir: str, preceding: int = 2) -> DataFrame:
    """For every tick, the highest price among it and the account's ``preceding`` earlier ticks."""
    t = timed_ticks(spark, sf_dir).select("tick_id", "name", "ts", "price")
    t = with_chunks(t, ["name"], "ts")
    out = preceding_rows_aggregate(t, ["name"], "_chunk", EVENT_ORDER, F.col("price"), preceding, "max_price")
    return out.select("tick_id", "name", "ts", "max_price")


PARTIAL_SCHEMA = "name STRING, w_start TIMESTAMP, w_end TIMESTAMP, s DOUBLE, n BIGINT"


def vector_partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Vectorised partial aggregate: per Arrow batch, sum and count of non-NULL prices by group."""
    for pdf in batches:
        if pdf.empty:
            continue
        g = pdf.groupby(["name", "w_start", "w_end"], dropna=False, sort=False)["price_d"]
        part = g.agg(s="sum", n="count").reset_index()
        part.loc[part["n"] == 0, "s"] = None
        yield part[["name", "w_start", "w_end", "s", "n"]]


def price_window_mean(spark: SparkSession, sf_dir: str, size: str = "1 hour") -> DataFrame:
    """Mean price per account and tumbling window from a vectorised (pandas) partial aggregate.

    Each Arrow batch is reduced in pandas to one ``(sum, count)`` per group it
    holds (the map-side half of the aggregate); the partials are merged by
    Spark's native aggregate after the shuffle, so a hot account's window is
    never gathered in one Python worker.
    """
    t = (timed_ticks(spark, sf_dir)
         .select("name", tumbling_start("ts", size).alias("w_start"), tumbling_end("ts", size).alias("w_end"),
                 "price_d"))
    parts = t.mapInPandas(vector_partials, PARTIAL_SCHEMA)
    merged = parts.groupBy("name", "w_start", "w_end").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    mean = F.when(F.col("n") > 0, F.col("s") / F.col("n")).cast("float")
    return merged.select("name", mean.alias("mean_price"), "w_start", "w_end")


def price_count_window_sum(spark: SparkSession, sf_dir: str, n: int = 2) -> DataFrame:
    """Sum of every ``n`` consecutive ticks of an account in arrival order; an incomplete last window never fires."""
    t = with_chunks(ticks(spark, sf_dir).select("name", "tick_id", "price"), ["name"], "tick_id")
    counted = prefix_aggregate(t, ["name"], "_chunk", ["tick_id"], [("_pos", "count", F.lit(1))])
    w = counted.withColumn("window_no", floor_div(F.col("_pos") - 1, n))
    return (w.groupBy("name", "window_no")
             .agg(F.count(F.lit(1)).alias("_rows"), F.max("tick_id").alias("last_tick_id"),
                  F.sum(F.col("price").cast("double")).alias("total_price"))
             .where(F.col("_rows") == n).drop("_rows"))


def price_running_sum_ttl(spark: SparkSession, sf_dir: str, ttl: str = "1 hour") -> DataFrame:
    """Each account's running price sum that expires after ``ttl`` of event time without a tick."""
    t = timed_ticks(spark, sf_dir).select("tick_id", "name", "ts", "price_d")
    t = with_chunks(t, ["name"], "ts")
    prev = prefix_aggregate(t, ["name"], "_chunk", EVENT_ORDER, [("_prev", "last", F.unix_micros("ts"))], inclusive=False)
    start = F.col("_prev").isNull() | (F.unix_micros("ts") - F.col("_prev") >= F.lit(duration_micros(ttl)))
    runs = prefix_aggregate(prev.withColumn("_start", start), ["name"], "_chunk", EVENT_ORDER,
                            [("_run", "count", F.when(F.col("_start"), 1))])
    sums = prefix_aggregate(runs, ["name", "_run"], "_chunk", EVENT_ORDER, [("running_sum", "sum", F.col("price_d"))])
    return sums.select("tick_id", "name", "ts", F.coalesce("running_sum", F.lit(0.0)).alias("running_sum"))


def price_event_time_timer(spark: SparkSession, sf_dir: str, delay: str = "2 minutes") -> DataFrame:
    """Per account and distinct timer time ``ts + delay``: the sum of prices with ``ts`` at or before it.

    Ticks and timers are merged into one stream per account ordered by time,
    a timer sorting after ticks of the same instant, and a running sum is
    read off at each timer: all timers fire at the end of input.
    """
    t = timed_ticks(spark, sf_dir)
    us = F.unix_micros("ts")
    prices = t.select("name", us.alias("_t"), F.lit(0).alias("_kind"), "price_d")
    timers = (t.select("name", (us + F.lit(duration_micros(delay))).alias("_t")).distinct()
               .select("name", "_t", F.lit(1).alias("_kind"), F.lit(None).cast("double").alias("price_d")))
    both = prices.unionByName(timers)
    both = with_chunks(both, ["name"], "_t")
    summed = prefix_aggregate(both, ["name"], "_chunk", ["_t", "_kind"], [("total", "sum", F.col("price_d"))])
    return (summed.where(F.col("_kind") == 1)
                  .select("name", micros_to_ts(F.col("_t")).alias("timer"), F.coalesce("total", F.lit(0.0)).alias("total")))


def late_price_ticks(spark: SparkSession, sf_dir: str, delay: str = "10 minutes", size: str = "1 hour") -> DataFrame:
    """Ticks whose window had closed (end at or before the watermark) when they arrived, in tick_id order."""
    t = ticks(spark, sf_dir).where(F.col("ts").isNotNull()).select("tick_id", "name", "ts")
    t = with_chunks(t, [], "tick_id")
    wm = with_watermark(t, "_chunk", ["tick_id"], "ts", delay)
    return (wm.withColumn("window_end", tumbling_end("ts", size)).where(F.col("window_end") <= F.col("watermark"))
              .select("tick_id", "name", "ts", "window_end", "watermark"))


# Reference SQL (DuckDB dialect) for the jobs above, over a view named price_ticks.
TUMBLING_SUM_SQL = """
SELECT name, make_timestamp(w * 3600000000) AS window_start, make_timestamp((w + 1) * 3600000000) AS window_end,
       sum(price::DOUBLE) AS total_price
FROM (SELECT *, floor(epoch_us(ts) / 3600000000)::BIGINT AS w FROM price_ticks WHERE ts IS NOT NULL) GROUP BY name, w
"""

SLIDING_SUM_SQL = """
WITH s AS (SELECT p.*, s FROM price_ticks p, LATERAL (SELECT unnest(range(
    (floor((epoch_us(ts) - 18000000000) / 7200000000)::BIGINT + 1) * 7200000000,
    floor(epoch_us(ts) / 7200000000)::BIGINT * 7200000000 + 1, 7200000000)) AS s) WHERE ts IS NOT NULL)
SELECT name, make_timestamp(s) AS window_start, make_timestamp(s + 18000000000) AS window_end,
       sum(price::DOUBLE) AS total_price
FROM s GROUP BY name, s
"""

SESSION_SUM_SQL = """
WITH p AS (SELECT *, epoch_us(ts) AS t, lag(epoch_us(ts)) OVER (PARTITION BY name ORDER BY ts, tick_id) AS pt
           FROM price_ticks WHERE ts IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN pt IS NULL OR t - pt > 3600000000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY name ORDER BY ts, tick_id ROWS UNBOUNDED PRECEDING) AS sid FROM p)
SELECT name, make_timestamp(min(t)) AS session_start, make_timestamp(max(t) + 3600000000) AS session_end,
       sum(price::DOUBLE) AS total_price, count(*) AS ticks
FROM s GROUP BY name, sid
"""

OVER_MAX_SQL = """
SELECT tick_id, name, ts, max(price) OVER (PARTITION BY name ORDER BY ts, tick_id
       ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS max_price
FROM price_ticks WHERE ts IS NOT NULL
"""

WINDOW_MEAN_SQL = """
SELECT name, avg(price::DOUBLE)::FLOAT AS mean_price, make_timestamp(w * 3600000000) AS w_start,
       make_timestamp((w + 1) * 3600000000) AS w_end
FROM (SELECT *, floor(epoch_us(ts) / 3600000000)::BIGINT AS w FROM price_ticks WHERE ts IS NOT NULL) GROUP BY name, w
"""

COUNT_WINDOW_SUM_SQL = """
WITH r AS (SELECT *, (row_number() OVER (PARTITION BY name ORDER BY tick_id) - 1) // 2 AS window_no FROM price_ticks)
SELECT name, window_no::BIGINT AS window_no, max(tick_id) AS last_tick_id, sum(price::DOUBLE) AS total_price
FROM r GROUP BY name, window_no HAVING count(*) = 2
"""

RUNNING_SUM_TTL_SQL = """
WITH p AS (SELECT *, epoch_us(ts) AS t, lag(epoch_us(ts)) OVER (PARTITION BY name ORDER BY ts, tick_id) AS pt
           FROM price_ticks WHERE ts IS NOT NULL),
r AS (SELECT *, sum(CASE WHEN pt IS NULL OR t - pt >= 3600000000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY name ORDER BY ts, tick_id ROWS UNBOUNDED PRECEDING) AS run FROM p)
SELECT tick_id, name, ts, coalesce(sum(price::DOUBLE) OVER (PARTITION BY name, run ORDER BY ts, tick_id
       ROWS UNBOUNDED PRECEDING), 0) AS running_sum
FROM r
"""

EVENT_TIME_TIMER_SQL = """
WITH t AS (SELECT DISTINCT name, epoch_us(ts) + 120000000 AS timer FROM price_ticks WHERE ts IS NOT NULL)
SELECT t.name, make_timestamp(t.timer) AS timer, coalesce(sum(p.price::DOUBLE), 0) AS total
FROM t LEFT JOIN price_ticks p ON p.name = t.name AND p.ts IS NOT NULL AND epoch_us(p.ts) <= t.timer
GROUP BY t.name, t.timer
"""

LATE_TICKS_SQL = """
WITH w AS (SELECT *, max(epoch_us(ts)) OVER (ORDER BY tick_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     - 600000000 AS wm, (floor(epoch_us(ts) / 3600000000)::BIGINT + 1) * 3600000000 AS wend
           FROM price_ticks WHERE ts IS NOT NULL)
SELECT tick_id, name, ts, make_timestamp(wend) AS window_end, make_timestamp(wm) AS watermark FROM w WHERE wend <= wm
"""
