"""Chunked per-key scans equal a plain sequential loop, across many tiny chunks."""

import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators.scan import CHUNK, null_safe_key, preceding_rows_aggregate, prefix_aggregate, with_chunks
from tidemark.operators.streaks import with_runs, with_streaks
from tidemark.operators.topk import top_k_per_key


def _rows(seed, n=400):
    rnd = random.Random(seed)
    # a hot key with most rows, a few cold ones, and a NULL key
    keys = ["hot"] * 6 + ["a", "b", None]
    return [(rnd.choice(keys), i, rnd.randint(0, 60), rnd.choice([None, rnd.randint(-5, 9)]),
             rnd.choice([True, False, False, None])) for i in range(n)]


@pytest.fixture(scope="module", params=[1, 2])
def data(spark, request):
    rows = _rows(request.param)
    df = spark.createDataFrame(rows, "k STRING, id BIGINT, t BIGINT, v BIGINT, f BOOLEAN")
    return rows, df.withColumn("_key", null_safe_key("k")).withColumn("_chunk", F.floor(F.col("t") / 7))


def _by_key(rows):
    groups = {}
    for r in sorted(rows, key=lambda r: (r[2], r[1])):
        groups.setdefault(r[0], []).append(r)
    return groups


@pytest.mark.parametrize("inclusive", [True, False])
def test_prefix_aggregates(data, inclusive):
    rows, df = data
    out = prefix_aggregate(df, ["_key"], "_chunk", ["t", "id"], [
        ("s", "sum", F.col("v")), ("c", "count", F.col("v")), ("mx", "max", F.col("v")),
        ("mn", "min", F.col("v")), ("last", "last", F.col("v"))], inclusive=inclusive)
    got = {r.id: (r.s, r.c, r.mx, r.mn, r.last) for r in out.collect()}
    for group in _by_key(rows).values():
        for n, r in enumerate(group):
            seen = [x[3] for x in group[: n + 1 if inclusive else n] if x[3] is not None]
            want = (sum(seen) if seen else None, len(seen), max(seen, default=None), min(seen, default=None),
                    seen[-1] if seen else None)
            assert got[r[1]] == want


def test_preceding_rows(data):
    rows, df = data
    out = preceding_rows_aggregate(df, ["_key"], "_chunk", ["t", "id"], F.col("v"), 2, "m")
    got = {r.id: r.m for r in out.collect()}
    for group in _by_key(rows).values():
        for n, r in enumerate(group):
            window = [x[3] for x in group[max(0, n - 2): n + 1] if x[3] is not None]
            assert got[r[1]] == max(window, default=None)


def test_streaks_match_loop(data):
    rows, df = data
    out = with_streaks(df.where(F.col("k").isNotNull()), "k", ["t", "id"], F.col("f"), F.floor(F.col("t") / 5))
    got = {r.id: r.streak for r in out.collect()}
    for key, group in _by_key(rows).items():
        if key is None:
            continue
        c = 0
        for r in group:
            c = c + 1 if r[4] else 0
            assert got[r[1]] == c


def test_streaks_fixture(spark):
    # user1..user3 and a user whose last flag is unknown
    seqs = {"user1": "AAAANAA", "user2": "AANAAN", "user3": "NAAANA", "user4": "AA?"}
    rows = [(u, i * 10 + n, {"A": True, "N": False, "?": None}[ch])
            for i, (u, s) in enumerate(seqs.items()) for n, ch in enumerate(s)]
    df = spark.createDataFrame(rows, "user STRING, seq BIGINT, abnormal BOOLEAN")
    out = with_streaks(df, "user", ["seq"], F.col("abnormal"), F.floor(F.col("seq") / 2), keep=["abnormal"])
    alerts = sorted((r.user, r.seq % 10 + 1, r.streak) for r in out.collect() if r.abnormal and r.streak >= 3)
    assert alerts == [("user1", 3, 3), ("user1", 4, 4), ("user3", 4, 3)]
    final = {}
    for r in sorted(out.collect(), key=lambda r: r.seq):
        final[r.user] = r.streak
    assert final == {"user1": 2, "user2": 0, "user3": 1, "user4": 0}


def test_top_k_keeps_ties(spark):
    rows = [("x", i, v) for i, v in enumerate([5, 9, 9, 1, 9, 3])] + [("y", 10, 4)]
    df = spark.createDataFrame(rows, "k STRING, id BIGINT, v BIGINT")
    got = sorted((r.k, r.rank, r.v) for r in top_k_per_key(df, ["k"], F.col("v").desc(), 2, "id", 3).collect())
    assert got == [("x", 1, 9), ("x", 2, 9), ("y", 1, 4)]


def test_an_outlying_time_does_not_merge_the_chunks_of_a_hot_key(spark):
    # The hot key has one row of 1970 and 2,000 within minutes, most of them in the last seconds.
    rows = [("hot", 0)] + [("hot", 1_773_000_000 + int(900 * (k / 2000) ** 0.1)) for k in range(2000)] + [(f"k{k}", k) for k in range(300)]
    df = spark.createDataFrame([(k, t, i) for i, (k, t) in enumerate(rows)], "k STRING, t BIGINT, id BIGINT")
    cut = with_chunks(df.withColumn("t", F.timestamp_seconds("t")), ["k"], "t", target_rows=100)
    sizes = {(r.k, r[CHUNK]): r["count"] for r in cut.groupBy("k", CHUNK).count().collect()}
    assert sum(sizes.values()) == len(rows)
    assert len([k for k, _ in sizes if k == "hot"]) > 10 and max(sizes.values()) < 400
    assert all(chunk == 0 for k, chunk in sizes if k != "hot")
    ranges = sorted((r.lo, r.hi) for r in cut.where("k = 'hot'").groupBy(CHUNK).agg(F.min("t").alias("lo"), F.max("t").alias("hi")).collect())
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


@pytest.mark.parametrize("target", ["5", "1000"])
def test_runs_match_loop(spark, target):
    rows = [r for r in _rows(5) if r[0]]
    df = spark.createDataFrame(rows, "k STRING, id BIGINT, t BIGINT, v BIGINT, f BOOLEAN")
    spark.conf.set("spark.tidemark.chunkRows", target)
    try:
        got = {r.id: (r.before, r.streak, r.run) for r in with_runs(df, "k", ["t", "id"], F.col("f")).collect()}
    finally:
        spark.conf.unset("spark.tidemark.chunkRows")
    for group in _by_key(rows).values():
        before = run = 0
        for r in group:
            streak = before + 1 if r[4] else 0
            assert got[r[1]] == (before, streak, run)
            before, run = streak, run + (not r[4])
