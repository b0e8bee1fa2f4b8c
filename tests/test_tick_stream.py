"""Tick features of a stream against a plain loop over each account, for two cuts into batches."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidemark.streaming.ticks import TickFeatures

START = dt.datetime(2026, 3, 1)


def _ticks():
    # Ticks made up for the test: a busy account, times shared and out of order, gaps over an hour, and missing prices.
    rng, at = random.Random(4), 0
    for k in range(500):
        at += rng.choice([0, 1, 20, 60, 120, 130, 3600 if rng.random() < 0.3 else 5])
        yield k, START + dt.timedelta(seconds=at - rng.randrange(60)), rng.choice(["house", "house", "a", "b"]), rng.choice([None, 1.5, 2.25, 0.0, -3.5])


TICKS = list(_ticks())


def _expected():
    for name in {t[2] for t in TICKS}:
        own = sorted((ts, k, price) for k, ts, n, price in TICKS if n == name)
        total, last = 0.0, None
        for n, (ts, k, price) in enumerate(own):
            total = (0.0 if last is None or ts - last >= dt.timedelta(hours=1) else total) + (price or 0.0)
            last = ts
            recent = [p for _, _, p in own[max(0, n - 2):n + 1] if p is not None]
            pair = [p for _, _, p in own[max(0, n - 1):n + 1] if p is not None]
            settled = sum(p or 0.0 for t, _, p in own if t <= ts + dt.timedelta(minutes=2))
            yield k, name, ts, total, max(recent, default=None), sum(pair) if n % 2 and pair else None, settled


@pytest.mark.parametrize("cuts", [[500], [3, 200, 210, 500]], ids=len)
def test_features_equal_a_loop(spark, tmp_path, cuts):
    ticks = spark.createDataFrame(TICKS, "tick_id LONG, ts TIMESTAMP, name STRING, price FLOAT")
    stream = TickFeatures(spark, str(tmp_path), lateness="1 minute")
    for batch, (low, high) in enumerate(zip([0, *cuts], cuts)):
        stream.add(ticks.where((F.col("tick_id") >= low) & (F.col("tick_id") < high)), batch)
    # The closing row belongs to no account.
    stream.add(spark.createDataFrame([(-1, START + dt.timedelta(days=30), None, None)], ticks.schema), len(cuts))
    rows = stream.features.read().drop("batch").collect()
    assert sorted(map(tuple, rows)) == sorted(_expected())
    assert stream.waiting.late.read().count() == 0
