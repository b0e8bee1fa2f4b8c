"""Window, session, timer and TTL jobs on the small timed-price example."""

import datetime as dt

import pytest

from tidemark.plans import prices as P
from tidemark.plans import events as E

UTC = dt.timezone.utc
# (ts seconds, name, price) in arrival order
TICKS = [(1, "Alice", 110.1), (4, "Bob", 30.2), (3, "Alice", 20.0), (2, "Bob", 53.1), (5, "Alice", 13.1),
         (3, "Bob", 3.1), (7, "Bob", 16.1), (10, "Alice", 20.1)]


@pytest.fixture(scope="module")
def tick_dir(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("ticks"))
    rows = [(i + 1, dt.datetime.fromtimestamp(t, UTC), n, p) for i, (t, n, p) in enumerate(TICKS)]
    spark.createDataFrame(rows, "tick_id BIGINT, ts TIMESTAMP, name STRING, price FLOAT") \
        .write.parquet(f"{path}/price_ticks.parquet")
    return path


def _sec(ts):
    return int(ts.timestamp())


def test_tumbling_sliding_session(spark, tick_dir):
    tum = sorted((r.name, _sec(r.window_start), round(r.total_price, 1))
                 for r in P.price_tumbling_sum(spark, tick_dir, size="5 seconds").collect())
    assert tum == [("Alice", 0, 130.1), ("Alice", 5, 13.1), ("Alice", 10, 20.1), ("Bob", 0, 86.4), ("Bob", 5, 16.1)]
    sl = sorted((r.name, _sec(r.window_start), round(r.total_price, 1))
                for r in P.price_sliding_sum(spark, tick_dir, size="5 seconds", slide="2 seconds").collect())
    assert [x for x in sl if x[0] == "Alice"] == [("Alice", -2, 110.1), ("Alice", 0, 130.1), ("Alice", 2, 33.1),
                                                  ("Alice", 4, 13.1), ("Alice", 6, 20.1), ("Alice", 8, 20.1),
                                                  ("Alice", 10, 20.1)]
    ses = sorted((r.name, _sec(r.session_start), _sec(r.session_end), round(r.total_price, 1))
                 for r in P.price_session_sum(spark, tick_dir, gap="5 seconds").collect())
    assert ses == [("Alice", 1, 15, 163.3), ("Bob", 2, 12, 102.5)]


def test_over_max_and_count_window(spark, tick_dir):
    om = {r.tick_id: round(r.max_price, 1) for r in P.price_over_max(spark, tick_dir).collect()}
    # Alice in ts order: 110.1, 20.0, 13.1, 20.1; Bob: 53.1, 3.1, 30.2, 16.1
    assert [om[i] for i in (1, 3, 5, 8)] == [110.1, 110.1, 110.1, 20.1]
    assert [om[i] for i in (4, 6, 2, 7)] == [53.1, 53.1, 53.1, 30.2]
    cw = sorted((r.name, r.window_no, r.last_tick_id, round(r.total_price, 1))
                for r in P.price_count_window_sum(spark, tick_dir).collect())
    assert cw == [("Alice", 0, 3, 130.1), ("Alice", 1, 8, 33.2), ("Bob", 0, 4, 83.3), ("Bob", 1, 7, 19.2)]


def test_ttl_and_timer(spark, tick_dir):
    ttl = {r.tick_id: round(r.running_sum, 1) for r in P.price_running_sum_ttl(spark, tick_dir, ttl="3 seconds").collect()}
    assert [ttl[i] for i in (1, 3, 5, 8)] == [110.1, 130.1, 143.2, 20.1]
    assert [ttl[i] for i in (4, 6, 2, 7)] == [53.1, 56.2, 86.4, 16.1]
    timer = sorted((r.name, _sec(r.timer), round(r.total, 1))
                   for r in P.price_event_time_timer(spark, tick_dir, delay="2 seconds").collect())
    assert timer == [("Alice", 3, 130.1), ("Alice", 5, 143.2), ("Alice", 7, 143.2), ("Alice", 12, 163.3),
                     ("Bob", 4, 86.4), ("Bob", 5, 86.4), ("Bob", 6, 86.4), ("Bob", 9, 102.5)]


def test_window_mean_is_vectorised_mean(spark, tick_dir):
    got = sorted((r.name, _sec(r.w_start), round(r.mean_price, 2))
                 for r in P.price_window_mean(spark, tick_dir, size="5 seconds").collect())
    assert got == [("Alice", 0, 65.05), ("Alice", 5, 13.1), ("Alice", 10, 20.1), ("Bob", 0, 28.8), ("Bob", 5, 16.1)]


def test_late_ticks(spark, tick_dir):
    late = sorted(r.tick_id for r in P.late_price_ticks(spark, tick_dir, delay="3 seconds", size="5 seconds").collect())
    assert late == []
    late = sorted(r.tick_id for r in P.late_price_ticks(spark, tick_dir, delay="0 seconds", size="1 second").collect())
    # with no allowed disorder every tick behind the running maximum is late
    assert late == [3, 4, 6]


@pytest.fixture(scope="module")
def event_dir(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("events"))
    base = dt.datetime(2024, 1, 1, tzinfo=UTC)
    hours = [0, 1, 2, 3, 7, 8, 14, 20, 27]
    rows = [(i + 1, "u", False, "page_view", base + dt.timedelta(hours=h), base + dt.timedelta(hours=h, seconds=1),
             0, None, None) for i, h in enumerate(hours)]
    rows.append(rows[2])  # a redelivered copy
    rows.append((99, None, True, "login", base, base, 0, None, None))  # no user: ignored
    spark.createDataFrame(rows, "event_id BIGINT, user_id STRING, is_abnormal BOOLEAN, event_type STRING, "
                                "event_time TIMESTAMP, ingest_time TIMESTAMP, source_task INT, amount DOUBLE, "
                                "attrs STRING").write.parquet(f"{path}/user_events.parquet")
    return path


def test_event_sessions(spark, event_dir):
    got = sorted((r.events, r.session_end - r.session_start) for r in E.event_session_count(spark, event_dir).collect())
    # gaps of exactly 6 hours join: 0..3, 7, 8, 14, 20 form one run; 27 is 7 hours later
    assert got == [(1, dt.timedelta(hours=6)), (8, dt.timedelta(hours=26))]
    dyn = sorted(r.events for r in E.event_session_dynamic_gap(spark, event_dir).collect())
    assert dyn == [1, 1, 1, 2, 4]
