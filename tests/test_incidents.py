"""Laws that tie incidents and totals to the alerts and counters they come from."""

from pyspark.sql import functions as F

from tidemark.plans import alerts, incidents


def test_incident_lengths_add_up_to_the_alerts(spark, sf):
    found = incidents.alert_incidents(spark, sf)
    assert found.agg(F.sum(F.col("abnormal_events") - 2)).first()[0] == alerts.abnormal_streak_alerts(spark, sf).count()
    assert found.where("alerted_at < started_at or ended_at < alerted_at").count() == 0


def test_the_last_totals_are_those_of_the_counters(spark, sf):
    last = incidents.users_on_alert_totals(spark, sf).orderBy(F.desc("ingest_time"), F.desc("event_id")).first()
    on_alert = alerts.streak_state_snapshot(spark, sf).where("abnormal_count >= 3").agg(F.count("*"), F.sum("abnormal_count")).first()
    assert (last.users_on_alert, last.abnormal_total) == tuple(on_alert)


def test_a_user_is_taken_out_with_the_counter_brought_in(spark):
    # Events made up for the test: two users on alert at once, one of them leaving, and a copy.
    flags = [("a", True)] * 4 + [("b", True)] * 3 + [("a", None)] + [("b", True), ("b", False), (None, True)]
    rows = [(k, user, flag, f"2026-03-01 00:00:{k:02}") for k, (user, flag) in enumerate(flags)]
    events = spark.createDataFrame(rows + rows[2:3], "event_id LONG, user_id STRING, is_abnormal BOOLEAN, t STRING")
    changes = incidents.alert_changes(incidents.event_runs(events.withColumn("ingest_time", F.to_timestamp("t"))))
    assert sorted((r.event_id, r.users, r.abnormal) for r in changes.collect()) == [
        (2, 1, 3), (3, 0, 1), (6, 1, 3), (7, -1, -4), (8, 0, 1), (9, -1, -4)]
