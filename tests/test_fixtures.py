"""The printed outputs of the original examples, on their own small inputs."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidemark.operators.windows import sliding_windows, tumbling_start, with_sessions
from tidemark.plans import contacts as C

DOCS = [(1, "Flink", 123, "Germany", "Berlin", 18), (2, "hello", 135, "China", "Shanghai", 30),
        (3, "world", 124, "USA", "NewYork", 25), (4, "PyFlink", 32, "China", "Hangzhou", 10)]


def _write(spark, path, docs):
    rows = [(i, json.dumps({"name": n, "tel": t, "addr": {"country": c, "city": city}})) for i, n, t, c, city, _ in docs]
    spark.createDataFrame(rows, "id BIGINT, data STRING").write.parquet(f"{path}/contacts.parquet")
    spark.createDataFrame([(i, a) for i, *_, a in docs], "id BIGINT, age BIGINT").write.parquet(
        f"{path}/contact_ages.parquet")
    return path


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    return _write(spark, str(tmp_path_factory.mktemp("fx")), DOCS)


@pytest.fixture(scope="module")
def variant_b(spark, tmp_path_factory):
    docs = [d if d[0] != 3 else (3, "world", 124, "China", "NewYork", 25) for d in DOCS]
    return _write(spark, str(tmp_path_factory.mktemp("fxb")), docs)


def test_relational_examples(spark, base):
    assert [r.id for r in C.contact_limit_rows(spark, base).collect()] == [1, 2, 3]
    assert sorted(r.id for r in C.contact_filter_rows(spark, base).collect()) == [1, 2, 4]
    assert sorted(r.country for r in C.distinct_countries(spark, base).collect()) == ["China", "Germany", "USA"]
    assert sorted((r.id, r.age) for r in C.contact_age_join(spark, base).collect()) == [(1, 18), (2, 30), (3, 25), (4, 10)]
    split = sorted((r.id, r.word) for r in C.contact_name_split(spark, base).collect())
    assert split == [(1, "Fl"), (1, "nk"), (2, "hello"), (3, "world"), (4, "PyFl"), (4, "nk")]
    parsed = sorted((r.id, r.name, r.tel, r.country) for r in C.contact_parse_lateral(spark, base).collect())
    assert parsed == [(i, n, t, c) for i, n, t, c, _, _ in DOCS]
    assert sorted(r.id for r in C.contact_replace_columns(spark, base).collect()) == \
        ["1_Flink", "2_hello", "3_world", "4_PyFlink"]
    tels = {r.id: json.loads(r.data)["tel"] for r in C.contact_tel_increment(spark, base).collect()}
    assert tels == {1: 124, 2: 136, 3: 125, 4: 33}
    assert sorted((r.id, r.tel) for r in C.contact_country_filter(spark, base).collect()) == [(2, 136), (4, 33)]


def test_changelog_and_running_sum_examples(spark, base):
    log = sorted((r.id, r.op, r.country, r.cnt, r.max_tel) for r in C.country_changelog_stats(spark, base).collect())
    assert log == [(1, "+I", "Germany", 1, 123), (2, "+I", "China", 1, 135), (3, "+I", "USA", 1, 124),
                   (4, "+U", "China", 2, 135), (4, "-U", "China", 1, 135)]
    running = sorted((r.id, r.country, r.tel_sum) for r in C.country_rolling_tel_sum(spark, base).collect())
    assert running == [(1, "Germany", 123), (2, "China", 135), (3, "USA", 124), (4, "China", 167)]


def test_variant_b_examples(spark, variant_b):
    rows = sorted((r.id, r.country) for r in C.contact_row_map(spark, variant_b).collect())
    assert rows == [(1, "Germany"), (2, "China"), (3, "China"), (4, "China")]
    cities = sorted((r.id, r.city) for r in C.contact_city_flat_map(spark, variant_b).collect())
    assert cities == [(1, "Berlin"), (2, "Shanghai"), (3, "NewYork"), (4, "Hangzhou")]
    agg = sorted((r.country, r.cnt, r.total) for r in C.country_count_sum_udaf(spark, variant_b).collect())
    assert agg == [("China", 3, 291), ("Germany", 1, 123)]
    top = sorted((r.country, r.tel) for r in C.country_top2_tel(spark, variant_b).collect())
    assert top == [("China", 124), ("China", 135), ("Germany", 123)]


TICKS_MS = [1, 2, 3, 4, 5, 8, 9, 15]


def _ticks(spark, values):
    rows = [("hi", i, dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=t), t)
            for i, t in enumerate(values)]
    return spark.createDataFrame(rows, "key STRING, seq BIGINT, ts TIMESTAMP, t BIGINT")


def test_millisecond_windows(spark):
    df = _ticks(spark, TICKS_MS)
    tum = sorted((int(r.w.timestamp() * 1000), r.n) for r in
                 df.groupBy(tumbling_start("ts", "5 milliseconds").alias("w")).agg(F.count("*").alias("n")).collect())
    assert tum == [(0, 4), (5, 3), (15, 1)]
    sl = df.select(F.explode(sliding_windows("ts", "5 milliseconds", "2 milliseconds")).alias("w"))
    got = sorted((round(r.w.timestamp() * 1000), r.n) for r in sl.groupBy("w").agg(F.count("*").alias("n")).collect())
    assert got == [(-2, 2), (0, 4), (2, 4), (4, 3), (6, 2), (8, 2), (12, 1), (14, 1)]


@pytest.mark.parametrize("gap,dynamic,want", [("5 milliseconds", False, [(1, 14, 6), (15, 20, 1)]),
                                              (None, True, [(1, 30, 7)])])
def test_millisecond_sessions(spark, gap, dynamic, want):
    df = _ticks(spark, [1, 2, 3, 4, 8, 9, 15]).withColumn("_chunk", F.lit(0))
    gap_us = F.col("t") * 1000 if dynamic else None
    s = with_sessions(df, ["key"], "_chunk", "ts", ["ts", "seq"], gap=gap, gap_us=gap_us)
    out = s.groupBy("session_start").agg(F.max("_reach").alias("end"), F.count("*").alias("n")).collect()
    assert sorted((round(r.session_start.timestamp() * 1000), r.end // 1000, r.n) for r in out) == want
