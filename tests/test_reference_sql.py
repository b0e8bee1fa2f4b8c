"""Each job against its reference SQL run by DuckDB over the same tables."""

import pytest

from tests.compare import duckdb_rows, spark_rows
from tidemark.plans import alerts, events, incidents, prices

CASES = [
    (alerts.abnormal_streak_alerts, alerts.STREAK_ALERTS_SQL),
    (alerts.event_time_streak_alerts, alerts.EVENT_TIME_STREAK_ALERTS_SQL),
    (alerts.streak_state_snapshot, alerts.STATE_SNAPSHOT_SQL),
    (alerts.user_longest_streak, alerts.LONGEST_STREAK_SQL),
    (alerts.daily_alert_summary, alerts.DAILY_ALERT_SUMMARY_SQL),
    (alerts.user_abnormal_changelog, alerts.ABNORMAL_CHANGELOG_SQL),
    (incidents.alert_incidents, incidents.INCIDENTS_SQL),
    (incidents.users_on_alert_totals, incidents.ON_ALERT_TOTALS_SQL),
    (incidents.user_alert_sessions, incidents.ALERT_SESSIONS_SQL),
    (events.event_tumbling_count, events.TUMBLING_COUNT_SQL),
    (events.event_sliding_count, events.SLIDING_COUNT_SQL),
    (events.event_session_count, events.SESSION_COUNT_SQL),
    (events.event_session_dynamic_gap, events.SESSION_DYNAMIC_GAP_SQL),
    (events.event_window_process, events.WINDOW_PROCESS_SQL),
    (events.late_user_events, events.LATE_EVENTS_SQL),
    (events.abnormal_share_daily, events.SHARE_DAILY_SQL),
    (events.user_event_validation, events.VALIDATION_SQL),
    (prices.price_tumbling_sum, prices.TUMBLING_SUM_SQL),
    (prices.price_sliding_sum, prices.SLIDING_SUM_SQL),
    (prices.price_session_sum, prices.SESSION_SUM_SQL),
    (prices.price_over_max, prices.OVER_MAX_SQL),
    (prices.price_window_mean, prices.WINDOW_MEAN_SQL),
    (prices.price_count_window_sum, prices.COUNT_WINDOW_SUM_SQL),
    (prices.price_running_sum_ttl, prices.RUNNING_SUM_TTL_SQL),
    (prices.price_event_time_timer, prices.EVENT_TIME_TIMER_SQL),
    (prices.late_price_ticks, prices.LATE_TICKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_dir, folder, job, sql):
    path = f"{data_dir}/{folder}"
    columns, expected = duckdb_rows(sql, path)
    got = spark_rows(job(spark, path), columns)
    assert len(got) == len(expected)
    assert got == expected


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_with_tiny_chunks_matches_reference_sql(spark, data_dir, job, sql):
    # a handful of rows per chunk exercises the carry between chunks everywhere
    path = f"{data_dir}/sf0.01"
    spark.conf.set("spark.tidemark.chunkRows", "3")
    try:
        columns, expected = duckdb_rows(sql, path)
        assert spark_rows(job(spark, path), columns) == expected
    finally:
        spark.conf.unset("spark.tidemark.chunkRows")
