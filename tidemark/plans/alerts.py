"""The streak alert application and the reports built on its counter.

Per user, in arrival order ``(ingest_time, event_id)``, an abnormal event adds
one to a counter and a normal one (or one with an unknown flag) resets it to
zero; an alert does not reset it.  Every abnormal event whose counter reaches
the threshold raises an alert, rendered for the output stream and for the
notification hook.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.scan import auto_time_chunk, drop_copies, floor_div, prefix_aggregate
from tidemark.operators.streaks import with_streaks
from tidemark.session import materialized, run_dir
from tidemark.sources.tables import read_table

# Alert texts of the application, around the user id and the streak:
# output line "[ALERT] userId=<user> 이상행동 <n>회 감지! (알람 전송)" and
# notification "[ALERT SYSTEM] userId=<user>, 이상행동 <n>회 감지! 알람 전송".
ALERT_PREFIX = "[ALERT] userId="
ALERT_MIDDLE = " 이상행동 "
ALERT_SUFFIX = "회 감지! (알람 전송)"
NOTIFY_PREFIX = "[ALERT SYSTEM] userId="
NOTIFY_MIDDLE = ", 이상행동 "
NOTIFY_SUFFIX = "회 감지! 알람 전송"

ARRIVAL = ["ingest_time", "event_id"]


def alert_message(user: Column, streak: Column) -> Column:
    return F.concat(F.lit(ALERT_PREFIX), user, F.lit(ALERT_MIDDLE), streak.cast("string"), F.lit(ALERT_SUFFIX))


def notification_message(user: Column, streak: Column) -> Column:
    return F.concat(F.lit(NOTIFY_PREFIX), user, F.lit(NOTIFY_MIDDLE), streak.cast("string"), F.lit(NOTIFY_SUFFIX))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(floor_div(F.unix_micros(c), 86_400_000_000).cast("int"))


def streak_rows(events: DataFrame, order: list[str] | None = None, chunk_rows: int | None = None) -> DataFrame:
    """``user_id, event_id, is_abnormal`` and the order columns of every distinct event of a
    known user, with its consecutive-abnormal counter ``streak``.

    Events are ordered per user by ``order`` (arrival order by default); rows
    with a NULL user or a NULL leading order column are left out, and
    redelivered copies (same ``event_id``) count once.
    """
    order = order or ARRIVAL
    rows = events.where(F.col("user_id").isNotNull() & F.col(order[0]).isNotNull())
    cols = list(dict.fromkeys(["user_id", "event_id", "is_abnormal", *order]))
    rows = materialized(drop_copies(rows.select(*cols), "event_id"), "distinct_events")
    # Restating the filter keeps both branches of the scan identical, so they share one shuffle.
    rows = rows.where(F.col("user_id").isNotNull() & F.col(order[0]).isNotNull())
    return with_streaks(rows, "user_id", order, F.col("is_abnormal"), auto_time_chunk(rows, order[0], chunk_rows),
                        keep=["is_abnormal"])


def streak_alerts(events: DataFrame, threshold: int = 3, chunk_rows: int | None = None) -> DataFrame:
    """One row per abnormal event whose counter is at least ``threshold``, with both messages."""
    s = streak_rows(events, chunk_rows=chunk_rows)
    alerts = s.where(F.coalesce(F.col("is_abnormal"), F.lit(False)) & (F.col("streak") >= threshold))
    return alerts.select(
        "user_id", "event_id", "ingest_time", "streak",
        alert_message(F.col("user_id"), F.col("streak")).alias("message"),
        notification_message(F.col("user_id"), F.col("streak")).alias("notification"),
    )


def abnormal_streak_alerts(spark: SparkSession, sf_dir: str, threshold: int = 3, out_dir: str | None = None) -> DataFrame:
    """Streak alerts over ``user_events``: writes the alert table and the notification outbox.

    The outbox holds one notification per ``(user_id, event_id)``; the folder is
    written by one job commit, so a retried task cannot double a notification.
    Returns the alert table as written.
    """
    out = out_dir or run_dir(spark, "abnormal_streak_alerts")
    alerts = streak_alerts(read_table(spark, sf_dir, "user_events"), threshold)
    alerts.write.mode("overwrite").parquet(f"{out}/alerts")
    written = spark.read.parquet(f"{out}/alerts")
    (written.select("user_id", "event_id", "notification")
            .write.mode("overwrite").parquet(f"{out}/outbox"))
    return written


def event_time_streak_alerts(spark: SparkSession, sf_dir: str, threshold: int = 3) -> DataFrame:
    """Streak alerts with events ordered by ``(event_time, event_id)`` instead of arrival."""
    events = read_table(spark, sf_dir, "user_events")
    s = streak_rows(events, order=["event_time", "event_id"])
    return (s.where(F.coalesce(F.col("is_abnormal"), F.lit(False)) & (F.col("streak") >= threshold))
             .select("user_id", "event_id", "event_time", "streak"))


def streak_state_snapshot(spark: SparkSession, sf_dir: str, out_dir: str | None = None, buckets: int = 64) -> DataFrame:
    """Each user's counter after its last event, as the keyed state holds it.

    The events are upserted into a per-user state table (bucketed by user;
    see :mod:`tidemark.streaming.snapshot`), exactly as a stream upserts each
    micro-batch; the table is returned.
    """
    from tidemark.streaming.snapshot import read_state, upsert_batch
    out = out_dir or run_dir(spark, "streak_state_snapshot")
    upsert_batch(spark, read_table(spark, sf_dir, "user_events"), out, buckets)
    return read_state(spark, out).select("user_id", "abnormal_count", "last_event_id")


def user_longest_streak(spark: SparkSession, sf_dir: str, threshold: int = 3) -> DataFrame:
    """Per user: distinct events, abnormal and unknown flags, longest run and alert count."""
    s = streak_rows(read_table(spark, sf_dir, "user_events"))
    return s.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("is_abnormal"), 1)).alias("abnormal_events"),
        F.count(F.when(F.col("is_abnormal").isNull(), 1)).alias("unknown_flags"),
        F.coalesce(F.max("streak"), F.lit(0)).cast("int").alias("longest_streak"),
        F.count(F.when(F.col("streak") >= threshold, 1)).alias("alerts"),
    )


def daily_alert_summary(spark: SparkSession, sf_dir: str, threshold: int = 3) -> DataFrame:
    """Alerts per user and UTC day of arrival, with the day's highest streak and first alert time."""
    alerts = streak_alerts(read_table(spark, sf_dir, "user_events"), threshold)
    return (alerts.groupBy("user_id", utc_date("ingest_time").alias("day"))
                  .agg(F.count(F.lit(1)).alias("alerts"),
                       F.max("streak").alias("max_streak"),
                       F.min("ingest_time").alias("first_alert_at")))


def abnormal_changelog(events: DataFrame, chunk_rows: int | None = None) -> DataFrame:
    """Changelog of each user's running abnormal count: ``+I`` first, then ``-U``/``+U`` pairs."""
    rows = events.where(F.col("user_id").isNotNull()).select("event_id", "user_id", "is_abnormal", "ingest_time")
    rows = drop_copies(rows, "event_id")
    rows = rows.withColumn("_chunk", auto_time_chunk(rows, "ingest_time", chunk_rows))
    counted = prefix_aggregate(rows, ["user_id"], "_chunk", ARRIVAL,
                               [("abnormal_count", "count", F.when(F.col("is_abnormal"), 1))])
    return abnormal_changes(counted)


def abnormal_changes(counted: DataFrame) -> DataFrame:
    """Change rows of abnormal events that carry the user's running ``abnormal_count``."""
    c = F.col("abnormal_count")
    changes = F.when(c == 1, F.array(F.struct(F.lit("+I").alias("op"), c.alias("abnormal_count")))).otherwise(
        F.array(F.struct(F.lit("-U").alias("op"), (c - 1).alias("abnormal_count")),
                F.struct(F.lit("+U").alias("op"), c.alias("abnormal_count"))))
    return (counted.where(F.col("is_abnormal"))
                   .select("event_id", "user_id", F.inline(changes))
                   .select("event_id", "op", "user_id", F.col("abnormal_count").cast("bigint")))


def user_abnormal_changelog(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """The abnormal-count changelog appended to files by a stream over user_events, as it progresses.

    Returns the change rows written.  :func:`abnormal_changelog` is the same
    changelog computed in one batch pass.
    """
    from tidemark.sources.tables import stream_table
    from tidemark.streaming.snapshot import start_abnormal_changelog
    out = out_dir or run_dir(spark, "user_abnormal_changelog")
    query = start_abnormal_changelog(stream_table(spark, sf_dir, "user_events"), out, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    changes = spark.read.parquet(f"{out}/changes")
    return changes.select("event_id", "op", "user_id", F.col("abnormal_count").cast("bigint"))


# Reference SQL (DuckDB dialect) for the streak alerts, over a view named user_events.
STREAK_ALERTS_SQL = """
WITH ev AS (
  SELECT DISTINCT ON (event_id) * FROM user_events WHERE user_id IS NOT NULL
), pos AS (
  SELECT *, coalesce(is_abnormal, false) AS abn,
         row_number() OVER (PARTITION BY user_id ORDER BY ingest_time, event_id) AS n
  FROM ev
), s AS (
  SELECT *, n - coalesce(max(CASE WHEN NOT abn THEN n END) OVER (
           PARTITION BY user_id ORDER BY ingest_time, event_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS streak
  FROM pos
)
SELECT user_id, event_id, ingest_time, CAST(streak AS INTEGER) AS streak,
       '[ALERT] userId=' || user_id || ' 이상행동 ' || CAST(streak AS VARCHAR) || '회 감지! (알람 전송)' AS message,
       '[ALERT SYSTEM] userId=' || user_id || ', 이상행동 ' || CAST(streak AS VARCHAR) || '회 감지! 알람 전송' AS notification
FROM s WHERE abn AND streak >= 3
"""

_STREAKS = """
WITH ev AS (
  SELECT DISTINCT ON (event_id) * FROM user_events WHERE user_id IS NOT NULL
), pos AS (
  SELECT *, coalesce(is_abnormal, false) AS abn,
         row_number() OVER (PARTITION BY user_id ORDER BY ingest_time, event_id) AS n
  FROM ev
), s AS (
  SELECT *, n - coalesce(max(CASE WHEN NOT abn THEN n END) OVER (
           PARTITION BY user_id ORDER BY ingest_time, event_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS streak
  FROM pos
)"""

EVENT_TIME_STREAK_ALERTS_SQL = """
WITH ev AS (
  SELECT DISTINCT ON (event_id) * FROM user_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), pos AS (
  SELECT *, coalesce(is_abnormal, false) AS abn,
         row_number() OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS n FROM ev
), s AS (
  SELECT *, n - coalesce(max(CASE WHEN NOT abn THEN n END) OVER (
           PARTITION BY user_id ORDER BY event_time, event_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS streak FROM pos
)
SELECT user_id, event_id, event_time, CAST(streak AS INTEGER) AS streak FROM s WHERE abn AND streak >= 3
"""

STATE_SNAPSHOT_SQL = _STREAKS + """
SELECT user_id, CAST(arg_max(streak, n) AS INTEGER) AS abnormal_count, arg_max(event_id, n) AS last_event_id
FROM s GROUP BY user_id
"""

LONGEST_STREAK_SQL = _STREAKS + """
SELECT user_id, count(*) AS events, count(*) FILTER (WHERE is_abnormal) AS abnormal_events,
       count(*) FILTER (WHERE is_abnormal IS NULL) AS unknown_flags, CAST(max(streak) AS INTEGER) AS longest_streak,
       count(*) FILTER (WHERE streak >= 3) AS alerts
FROM s GROUP BY user_id
"""

DAILY_ALERT_SUMMARY_SQL = _STREAKS + """
SELECT user_id, CAST(floor(epoch_us(ingest_time) / 86400000000)::BIGINT * INTERVAL 1 DAY + DATE '1970-01-01' AS DATE) AS day,
       count(*) AS alerts, CAST(max(streak) AS INTEGER) AS max_streak, min(ingest_time) AS first_alert_at
FROM s WHERE abn AND streak >= 3 GROUP BY ALL
"""

ABNORMAL_CHANGELOG_SQL = """
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM user_events WHERE user_id IS NOT NULL),
c AS (SELECT *, count(*) FILTER (WHERE is_abnormal) OVER (PARTITION BY user_id ORDER BY ingest_time, event_id
                 ROWS UNBOUNDED PRECEDING) AS cnt FROM ev)
SELECT event_id, '+I' AS op, user_id, cnt AS abnormal_count FROM c WHERE is_abnormal AND cnt = 1
UNION ALL SELECT event_id, '-U', user_id, cnt - 1 FROM c WHERE is_abnormal AND cnt > 1
UNION ALL SELECT event_id, '+U', user_id, cnt FROM c WHERE is_abnormal AND cnt > 1
"""
