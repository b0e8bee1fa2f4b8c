"""What alerts amount to: incidents, sessions with alerts, and the users on alert at any moment.

All reports order a user's events by arrival and count redelivered copies once.  A
user is on alert while the counter of consecutive abnormal events is at or over the
threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.scan import CHUNK, drop_copies, prefix_aggregate, with_chunks
from tidemark.operators.streaks import with_runs
from tidemark.operators.windows import with_sessions
from tidemark.plans.alerts import ARRIVAL
from tidemark.session import materialized
from tidemark.sources.tables import read_table

THRESHOLD = 3


def event_runs(events: DataFrame, *keep: str) -> DataFrame:
    """Every distinct event of a known user with ``before``, ``streak`` and ``run`` in arrival order, and the columns ``keep``."""
    rows = events.where(F.col("user_id").isNotNull()).select("user_id", *ARRIVAL, "is_abnormal", *keep)
    return with_runs(materialized(drop_copies(rows, "event_id"), "distinct_events"), "user_id", ARRIVAL, F.col("is_abnormal"))


def incidents(events: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """One row per run of at least ``threshold`` abnormal events: its first event, first alert, length and end.

    ``ended_at`` is the arrival of the normal event that ended the run, NULL while it goes on.
    """
    abnormal = F.col("streak") > 0
    runs = event_runs(events).groupBy("user_id", "run").agg(
        F.min(F.when(abnormal, F.struct(*ARRIVAL))).alias("first"),
        F.min(F.when(F.col("streak") == threshold, F.col("ingest_time"))).alias("alerted_at"),
        F.count(F.when(abnormal, 1)).alias("abnormal_events"),
        F.max(F.when(~abnormal, F.col("ingest_time"))).alias("ended_at"))
    return runs.where(F.col("abnormal_events") >= threshold).select(
        "user_id", F.col("first.event_id").alias("first_event_id"), F.col("first.ingest_time").alias("started_at"),
        "alerted_at", "abnormal_events", "ended_at")


def alert_incidents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The incidents of ``user_events``."""
    return incidents(read_table(spark, sf_dir, "user_events"))


def alert_changes(runs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Signed changes to the totals over users on alert: ``(event_id, ingest_time, users, abnormal)``.

    An abnormal event brings its user's counter in or raises it; a normal one takes
    the counter out again as it stood.
    """
    now, then = (F.when(F.col(c) >= threshold, F.col(c)).otherwise(0) for c in ("streak", "before"))
    changes = runs.select("event_id", "ingest_time", (F.sign(now) - F.sign(then)).cast("bigint").alias("users"), (now - then).alias("abnormal"))
    return changes.where(F.col("abnormal") != 0)


def users_on_alert_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The number of users on alert and the sum of their counters, after every event that changes them.

    Users are independent until their changes are summed, and the sum over all users
    runs through chunks of arrival time, so no task sees all events.
    """
    changes = materialized(alert_changes(event_runs(read_table(spark, sf_dir, "user_events"))), "alert_changes")
    totals = prefix_aggregate(with_chunks(changes, [], "ingest_time"), [], CHUNK, ARRIVAL,
                              [("users_on_alert", "sum", F.col("users")), ("abnormal_total", "sum", F.col("abnormal"))])
    return totals.select("event_id", "ingest_time", "users_on_alert", "abnormal_total")


def user_alert_sessions(spark: SparkSession, sf_dir: str, gap: str = "6 hours") -> DataFrame:
    """Per user and session of event time, the events and the alerts raised by them.

    Runs of abnormal events go by arrival and may cross sessions.
    """
    events = event_runs(read_table(spark, sf_dir, "user_events"), "event_time").where(F.col("event_time").isNotNull())
    events = materialized(events.select("user_id", "event_id", "event_time", (F.col("streak") >= THRESHOLD).alias("alert")), "alert_flags")
    rows = with_sessions(with_chunks(events, ["user_id"], "event_time"), ["user_id"], CHUNK, "event_time", ["event_time", "event_id"], gap=gap)
    return rows.groupBy("user_id", "session_start").agg(
        F.timestamp_micros(F.max("_reach")).alias("session_end"), F.count(F.lit(1)).alias("events"), F.count_if("alert").alias("alerts"))


# Reference SQL (DuckDB dialect) over a view named user_events.
_RUNS = """
WITH ev AS (
  SELECT DISTINCT ON (event_id) *, coalesce(is_abnormal, false) AS abn FROM user_events WHERE user_id IS NOT NULL
), runs AS (
  SELECT *, count(*) FILTER (WHERE NOT abn) OVER (
           PARTITION BY user_id ORDER BY ingest_time, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         - CASE WHEN abn THEN 0 ELSE 1 END AS run FROM ev
), s AS (
  SELECT *, count(*) FILTER (WHERE abn) OVER (
           PARTITION BY user_id, run ORDER BY ingest_time, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS so_far FROM runs
)"""

INCIDENTS_SQL = _RUNS + """
SELECT user_id, arg_min(event_id, (ingest_time, event_id)) FILTER (WHERE abn) AS first_event_id,
       min(ingest_time) FILTER (WHERE abn) AS started_at, min(ingest_time) FILTER (WHERE abn AND so_far = 3) AS alerted_at,
       count(*) FILTER (WHERE abn) AS abnormal_events, max(ingest_time) FILTER (WHERE NOT abn) AS ended_at
FROM s GROUP BY user_id, run HAVING count(*) FILTER (WHERE abn) >= 3
"""

ON_ALERT_TOTALS_SQL = _RUNS + """
, changes AS (
  SELECT event_id, ingest_time, CASE WHEN NOT abn THEN -1 WHEN so_far = 3 THEN 1 ELSE 0 END AS users,
         CASE WHEN NOT abn THEN -so_far WHEN so_far = 3 THEN 3 ELSE 1 END AS abnormal
  FROM s WHERE so_far >= 3
)
SELECT event_id, ingest_time, CAST(sum(users) OVER w AS BIGINT) AS users_on_alert, CAST(sum(abnormal) OVER w AS BIGINT) AS abnormal_total
FROM changes WINDOW w AS (ORDER BY ingest_time, event_id ROWS UNBOUNDED PRECEDING)
"""

ALERT_SESSIONS_SQL = _RUNS + """
, cut AS (
  SELECT *, coalesce(event_time > lag(event_time) OVER w + INTERVAL 6 HOURS, true) AS starts
  FROM s WHERE event_time IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY event_time, event_id)
), sessions AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY user_id ORDER BY event_time, event_id ROWS UNBOUNDED PRECEDING) AS session FROM cut
)
SELECT user_id, min(event_time) AS session_start, max(event_time) + INTERVAL 6 HOURS AS session_end,
       count(*) AS events, count(*) FILTER (WHERE abn AND so_far >= 3) AS alerts
FROM sessions GROUP BY user_id, session
"""
