"""User-event jobs: validation, de-duplication, attribute extraction and windows.

``user_events`` is an append-only log with redelivered exact copies (same
``event_id``), unknown flags and late arrivals.  Window jobs count each
event once, ignore rows with no user or no event time, close every window
at the end of input and drop nothing as late; the late-row job reports what
a streaming watermark would have dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.operators.scan import drop_copies, duration_micros, with_chunks
from tidemark.operators.windows import (micros_to_ts, sliding_windows, tumbling_end, tumbling_start,
                                        with_sessions, with_watermark)
from tidemark.plans.alerts import utc_date
from tidemark.session import materialized, run_dir
from tidemark.sources.files import read_text_rows, write_text_rows
from tidemark.sources.tables import read_table



def user_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "user_events")


def timed_events(events: DataFrame) -> DataFrame:
    """Events with a user and an event time (copies still present)."""
    return events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())


def count_distinct_events(df: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct event ids per group, as two aggregations.

    Grouping first by ``keys + event_id`` spreads a hot group over many tasks
    and removes copies; the second aggregation then only counts.
    """
    return (df.select(*keys, "event_id").distinct()
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("events")))


def event_tumbling_count(spark: SparkSession, sf_dir: str, size: str = "1 day") -> DataFrame:
    """Distinct events per user and tumbling event-time window, written as rolling text files."""
    ev = timed_events(user_events(spark, sf_dir)).select(
        "user_id", "event_id",
        tumbling_start("event_time", size).alias("window_start"),
        tumbling_end("event_time", size).alias("window_end"))
    counts = count_distinct_events(ev, ["user_id", "window_start", "window_end"])
    out = run_dir(spark, "event_tumbling_count")
    write_text_rows(counts, out)
    return read_text_rows(spark, out, "user_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, events BIGINT")


def event_sliding_count(spark: SparkSession, sf_dir: str, size: str = "5 days", slide: str = "2 days") -> DataFrame:
    """Distinct events per user in overlapping windows of ``size`` starting every ``slide``."""
    ev = timed_events(user_events(spark, sf_dir)).select(
        "user_id", "event_id", F.explode(sliding_windows("event_time", size, slide)).alias("window_start"))
    counts = count_distinct_events(ev, ["user_id", "window_start"])
    end = micros_to_ts(F.unix_micros("window_start") + F.lit(duration_micros(size)))
    return counts.select("user_id", "window_start", end.alias("window_end"), "events")


def _sessions(events: DataFrame, gap: str | None, gap_us: Column | None) -> DataFrame:
    ev = drop_copies(events.select("user_id", "event_id", "event_time", "event_type"), "event_id")
    ev = with_chunks(materialized(ev, "distinct_events"), ["user_id"], "event_time")
    s = with_sessions(ev, ["user_id"], "_chunk", "event_time", ["event_time", "event_id"], gap=gap, gap_us=gap_us)
    return (s.groupBy("user_id", "session_start", "event_id").agg(F.max("_reach").alias("_reach"))
             .groupBy("user_id", "session_start")
             .agg(micros_to_ts(F.max("_reach")).alias("session_end"), F.count(F.lit(1)).alias("events")))


def event_session_count(spark: SparkSession, sf_dir: str, gap: str = "6 hours") -> DataFrame:
    """Per user, sessions split where events are more than ``gap`` apart, with their event counts."""
    return _sessions(timed_events(user_events(spark, sf_dir)), gap=gap, gap_us=None)


# Inactivity gap in hours set by each event type; any other type gets DEFAULT_GAP_HOURS.
GAP_HOURS_BY_TYPE = {"page_view": 1, "api_call": 2, "login": 3, "payment": 4, "logout": 5, "password_reset": 5}
DEFAULT_GAP_HOURS = 1


def gap_micros(event_type: Column, gaps: dict[str, int] = GAP_HOURS_BY_TYPE, default: int = DEFAULT_GAP_HOURS) -> Column:
    expr = F.lit(default * 3_600_000_000)
    for name, hours in gaps.items():
        expr = F.when(event_type == F.lit(name), F.lit(hours * 3_600_000_000)).otherwise(expr)
    return expr


def event_session_dynamic_gap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per user, sessions where each event keeps the session open for its type's gap."""
    ev = timed_events(user_events(spark, sf_dir)).where(F.col("event_type").isNotNull())
    return _sessions(ev, gap=None, gap_us=gap_micros(F.col("event_type")))


def event_window_process(spark: SparkSession, sf_dir: str, size: str = "1 day") -> DataFrame:
    """Summary of all of a user's events in each tumbling window.

    The summary (count, first and last event, sorted distinct types) is built
    from native aggregates, which Spark combines map-side, instead of handing
    a whole window's rows to Python: a hot user's window never has to fit in
    one task.
    """
    ev = timed_events(user_events(spark, sf_dir)).select(
        "user_id", "event_id", "event_time", "event_type",
        tumbling_start("event_time", size).alias("window_start"),
        tumbling_end("event_time", size).alias("window_end"))
    window = ["user_id", "window_start", "window_end"]
    per_event = ev.groupBy(*window, "event_id").agg(F.first("event_time").alias("event_time"),
                                                     F.first("event_type", ignorenulls=True).alias("event_type"))
    order = F.struct("event_time", "event_id")
    return (per_event.groupBy(*window).agg(
        F.count(F.lit(1)).alias("events"),
        F.min_by("event_id", order).alias("first_event_id"),
        F.max_by("event_id", order).alias("last_event_id"),
        F.array_sort(F.collect_set("event_type")).alias("event_types")))


def late_user_events(spark: SparkSession, sf_dir: str, delay: str = "1 hour", size: str = "1 day") -> DataFrame:
    """Events whose window had closed (end at or before the watermark) when they arrived."""
    ev = drop_copies(user_events(spark, sf_dir).where(F.col("event_time").isNotNull())
                     .select("event_id", "user_id", "event_time", "ingest_time"), "event_id")
    ev = with_chunks(materialized(ev, "distinct_events"), [], "ingest_time")
    arrival = ["ingest_time", "event_id"]
    wm = with_watermark(ev, "_chunk", arrival, "event_time", delay)
    end = tumbling_end("event_time", size)
    return (wm.withColumn("window_end", end).where(F.col("window_end") <= F.col("watermark"))
              .select("event_id", "user_id", "event_time", "window_end", "watermark"))


def abnormal_share_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per user and UTC day of event time: events, abnormal, unknown flags and the abnormal share."""
    ev = timed_events(user_events(spark, sf_dir))
    per_event = ev.groupBy("user_id", utc_date("event_time").alias("day"), "event_id").agg(
        F.first("is_abnormal", ignorenulls=True).alias("is_abnormal"))
    daily = per_event.groupBy("user_id", "day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("is_abnormal"), 1)).alias("abnormal"),
        F.count(F.when(F.col("is_abnormal").isNull(), 1)).alias("unknown"))
    known = F.col("events") - F.col("unknown")
    return daily.withColumn("share", F.when(known > 0, F.col("abnormal") / known))


def validated(events: DataFrame) -> DataFrame:
    """One row per event id with ``copies`` and the first failing rule as ``reason``."""
    cols = [c for c in events.columns if c != "event_id"]
    per_id = events.groupBy("event_id").agg(F.count(F.lit(1)).cast("int").alias("copies"),
                                            F.first(F.struct(*cols)).alias("e")).select("event_id", "copies", "e.*")
    reason = (F.when(F.col("user_id").isNull() | F.col("user_id").rlike(r"(?U)^\s*$"), F.lit("null_user"))
               .when(F.col("is_abnormal").isNull(), F.lit("null_flag"))
               .when(F.col("event_time").isNull(), F.lit("null_event_time"))
               .when(F.col("attrs").isNotNull() & ~J.read("attrs", lambda doc: doc.is_object), F.lit("bad_attrs")))
    return per_id.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def user_event_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate events: clean rows (one per event id) and quarantined rows with a reason, in one write.

    Both tables are folders of one partitioned write (``table=clean`` and
    ``table=quarantine``), so the input is read once.
    """
    checked = validated(user_events(spark, sf_dir))
    out = run_dir(spark, "user_event_validation")
    (checked.withColumn("table", F.when(F.col("valid"), F.lit("clean")).otherwise(F.lit("quarantine")))
            .write.mode("overwrite").partitionBy("table").parquet(out))
    return spark.read.parquet(out).select("event_id", "copies", "valid", "reason")


def event_attrs_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Agent, address and retry count from each distinct event's JSON attributes.

    Attributes are parsed before the shuffle, so only the small extracted
    fields (not the raw JSON, which can run to kilobytes) move when copies
    are removed.
    """
    fields = J.with_fields(user_events(spark, sf_dir).select("event_id", "attrs"), "attrs", lambda doc: {
        "agent": doc.string("$.agent"), "ip": doc.string("$.ip"), "retry": doc.integer("$.retry"),
        "has_trace": F.when(doc.parsed.isNotNull(), doc.type("$.trace").isNotNull())})
    return fields.drop("attrs").dropDuplicates(["event_id"])


# Reference SQL (DuckDB dialect) for the jobs above, over views named like the tables.
_DISTINCT_TIMED = """
  SELECT DISTINCT event_id, user_id, event_time, event_type, is_abnormal FROM user_events
  WHERE user_id IS NOT NULL AND event_time IS NOT NULL"""

TUMBLING_COUNT_SQL = f"""
WITH ev AS ({_DISTINCT_TIMED})
SELECT user_id, make_timestamp(w * 86400000000) AS window_start, make_timestamp((w + 1) * 86400000000) AS window_end,
       count(*) AS events
FROM (SELECT *, floor(epoch_us(event_time) / 86400000000)::BIGINT AS w FROM ev) GROUP BY user_id, w
"""

SLIDING_COUNT_SQL = f"""
WITH ev AS ({_DISTINCT_TIMED}),
starts AS (SELECT ev.*, s FROM ev, LATERAL (SELECT unnest(range(
    (floor((epoch_us(event_time) - 432000000000) / 172800000000)::BIGINT + 1) * 172800000000,
    floor(epoch_us(event_time) / 172800000000)::BIGINT * 172800000000 + 1, 172800000000)) AS s))
SELECT user_id, make_timestamp(s) AS window_start, make_timestamp(s + 432000000000) AS window_end, count(*) AS events
FROM starts GROUP BY user_id, s
"""

SESSION_COUNT_SQL = f"""
WITH ev AS ({_DISTINCT_TIMED}),
p AS (SELECT *, epoch_us(event_time) AS t,
             lag(epoch_us(event_time)) OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS pt FROM ev),
s AS (SELECT *, sum(CASE WHEN pt IS NULL OR t - pt > 21600000000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY event_time, event_id ROWS UNBOUNDED PRECEDING) AS sid FROM p)
SELECT user_id, make_timestamp(min(t)) AS session_start, make_timestamp(max(t) + 21600000000) AS session_end,
       count(*) AS events
FROM s GROUP BY user_id, sid
"""

SESSION_DYNAMIC_GAP_SQL = f"""
WITH ev AS ({_DISTINCT_TIMED} AND event_type IS NOT NULL),
g AS (SELECT *, epoch_us(event_time) AS t, epoch_us(event_time) + 3600000000 * CASE event_type
        WHEN 'page_view' THEN 1 WHEN 'api_call' THEN 2 WHEN 'login' THEN 3 WHEN 'payment' THEN 4
        WHEN 'logout' THEN 5 WHEN 'password_reset' THEN 5 ELSE 1 END AS reach FROM ev),
p AS (SELECT *, max(reach) OVER (PARTITION BY user_id ORDER BY event_time, event_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_reach FROM g),
s AS (SELECT *, sum(CASE WHEN prev_reach IS NULL OR t > prev_reach THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY event_time, event_id ROWS UNBOUNDED PRECEDING) AS sid FROM p)
SELECT user_id, make_timestamp(min(t)) AS session_start, make_timestamp(max(reach)) AS session_end, count(*) AS events
FROM s GROUP BY user_id, sid
"""

WINDOW_PROCESS_SQL = f"""
WITH ev AS ({_DISTINCT_TIMED})
SELECT user_id, make_timestamp(w * 86400000000) AS window_start, make_timestamp((w + 1) * 86400000000) AS window_end,
       count(*) AS events, arg_min(event_id, (event_time, event_id)) AS first_event_id,
       arg_max(event_id, (event_time, event_id)) AS last_event_id,
       coalesce(list_sort(list_distinct(list(event_type) FILTER (WHERE event_type IS NOT NULL))), []) AS event_types
FROM (SELECT *, floor(epoch_us(event_time) / 86400000000)::BIGINT AS w FROM ev) GROUP BY user_id, w
"""

LATE_EVENTS_SQL = """
WITH ev AS (SELECT DISTINCT event_id, user_id, event_time, ingest_time FROM user_events WHERE event_time IS NOT NULL),
w AS (SELECT *, max(epoch_us(event_time)) OVER (ORDER BY ingest_time, event_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3600000000 AS wm,
        (floor(epoch_us(event_time) / 86400000000)::BIGINT + 1) * 86400000000 AS wend FROM ev)
SELECT event_id, user_id, event_time, make_timestamp(wend) AS window_end, make_timestamp(wm) AS watermark
FROM w WHERE wend <= wm
"""

SHARE_DAILY_SQL = f"""
WITH ev AS ({_DISTINCT_TIMED}),
d AS (SELECT user_id, CAST(floor(epoch_us(event_time) / 86400000000)::BIGINT * INTERVAL 1 DAY + DATE '1970-01-01' AS DATE) AS day,
             count(*) AS events, count(*) FILTER (WHERE is_abnormal) AS abnormal,
             count(*) FILTER (WHERE is_abnormal IS NULL) AS unknown
      FROM ev GROUP BY ALL)
SELECT *, CASE WHEN events > unknown THEN abnormal / (events - unknown) END AS share FROM d
"""

VALIDATION_SQL = """
WITH g AS (SELECT event_id, count(*) AS copies, any_value(user_id) AS user_id, any_value(is_abnormal) AS is_abnormal,
                  any_value(event_time) AS event_time, any_value(attrs) AS attrs
           FROM user_events GROUP BY event_id),
r AS (SELECT event_id, CAST(copies AS INTEGER) AS copies, CASE
        WHEN user_id IS NULL OR regexp_matches(user_id, '^\\s*$') THEN 'null_user'
        WHEN is_abnormal IS NULL THEN 'null_flag'
        WHEN event_time IS NULL THEN 'null_event_time'
        WHEN attrs IS NOT NULL AND NOT (CASE WHEN json_valid(attrs) THEN json_type(attrs) = 'OBJECT' ELSE false END) THEN 'bad_attrs'
      END AS reason FROM g)
SELECT event_id, copies, reason IS NULL AS valid, reason FROM r
"""
