"""Physical plans keep their scale properties."""

import re

import pytest

from tidemark.plans import alerts, contacts, events, prices
from tidemark.sources.tables import read_table

PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas|AggregateInPandas")


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def final_part(plan: str) -> str:
    return plan.split("+- == Initial Plan ==")[0]


def test_streak_scan_shuffles_the_events_once(spark, sf):
    plan = final_part(executed_plan(alerts.streak_alerts(read_table(spark, sf, "user_events"))))
    assert "ReusedExchange" in plan
    shuffles = [line for line in plan.splitlines()
                if re.search(r"Exchange hashpartitioning\(user_id#\d+, _chunk#\d+L", line) and "ReusedExchange" not in line]
    assert len(shuffles) == 1
    assert not PYTHON_NODES.search(plan)
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("job", [contacts.contact_add_columns, contacts.contact_parse_lateral,
                                 contacts.contact_row_map, contacts.contact_city_flat_map,
                                 contacts.contact_name_split, contacts.contact_country_filter])
def test_projection_jobs_do_not_shuffle_or_call_python(spark, sf, job):
    plan = final_part(executed_plan(job(spark, sf)))
    assert "Exchange" not in plan
    assert not PYTHON_NODES.search(plan)


@pytest.mark.parametrize("job", [events.event_tumbling_count, events.event_session_count,
                                 events.abnormal_share_daily, prices.price_session_sum,
                                 prices.price_over_max, prices.price_running_sum_ttl,
                                 contacts.country_rolling_tel_sum, contacts.country_top2_tel])
def test_keyed_jobs_never_gather_rows_in_one_partition(spark, sf, job):
    plan = final_part(executed_plan(job(spark, sf)))
    assert "SinglePartition" not in plan
    assert not PYTHON_NODES.search(plan)


def test_scans_prune_columns_and_push_filters(spark, sf):
    df = prices.price_session_sum(spark, sf)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ts)]" in plan
    assert re.search(r"ReadSchema: struct<tick_id:bigint,ts:timestamp,name:string,price:float>", plan)


def test_hot_copy_group_is_collapsed_before_the_shuffle(spark):
    import datetime as dt

    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(i, f"u{i % 3}", i % 4 != 0, base + dt.timedelta(minutes=i)) for i in range(300)]
    rows += [rows[10]] * 3000  # one event redelivered thousands of times
    events = spark.createDataFrame(rows, "event_id BIGINT, user_id STRING, is_abnormal BOOLEAN, ingest_time TIMESTAMP")
    events = events.repartition(6)
    df = alerts.streak_alerts(events)
    got = sorted((r.event_id, r.streak) for r in df.collect())
    counters, want = {}, []
    for i, u, abnormal, _ in rows[:300]:
        counters[u] = counters.get(u, 0) + 1 if abnormal else 0
        if abnormal and counters[u] >= 3:
            want.append((i, counters[u]))
    assert got == sorted(want)
    dedup = alerts.drop_copies(events, "event_id")
    dedup.collect()
    plan = final_part(dedup._jdf.queryExecution().executedPlan().toString())
    below = plan.split("Exchange hashpartitioning(event_id")[1]
    assert "partial_first" in below
