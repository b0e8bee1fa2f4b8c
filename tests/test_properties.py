"""Property tests: counters equal a plain loop, decoding undoes encoding, folding a changelog gives the aggregate."""

import json

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import reference as R
from tidemark.functions import avro
from tidemark.functions.codecs import decode_csv, decode_csv_record, decode_json, encode_csv, encode_json
from tidemark.plans.contacts import country_changelog_stats, country_contact_stats
from tidemark.streaming.streaks import streaks_after

KNOWN_TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)
TEXT = st.one_of(st.none(), KNOWN_TEXT)


@given(st.lists(st.booleans(), min_size=1, max_size=60), st.integers(0, 5))
def test_streak_counter_is_a_loop(flags, carry):
    c, want = carry, []
    for f in flags:
        c = c + 1 if f else 0
        want.append(c)
    assert streaks_after(np.array(flags), carry).tolist() == want


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-(2 ** 63), 2 ** 63 - 1), KNOWN_TEXT, st.integers(-(2 ** 31), 2 ** 31 - 1)), min_size=1, max_size=60))
def test_avro_decode_undoes_encode(spark, rows):
    fields = [("a", "long"), ("b", "string"), ("c", "int")]
    df = spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], "n INT, a BIGINT, b STRING, c INT")
    for r in df.select("n", avro.decode(fields, avro.encode(fields, "a", "b", "c")).alias("r")).collect():
        assert tuple(r.r) == (*rows[r.n], True)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-(2 ** 40), 2 ** 40), TEXT), min_size=1, max_size=60))
def test_spark_codecs_round_trip(spark, rows):
    df = spark.createDataFrame([(i, n, d) for n, (i, d) in enumerate(rows)], "id BIGINT, n INT, data STRING")
    back = df.select("n", decode_json(encode_json("id", "data"), "id BIGINT, data STRING").alias("j"),
                     decode_csv(encode_csv("id", "data"), [("id", "bigint"), ("data", "string")]).alias("c"))
    for r in back.collect():
        i, d = rows[r.n]
        assert (r.j.id, r.j.data) == (i, d)
        assert (r.c.id, r.c.data) == (i, d)


def _csv_field(v):
    if v is None:
        return "\\N"
    if v == "" or any(ch in v for ch in ',"\r\n') or v == "\\N":
        return '"' + v.replace('"', '""') + '"'
    return v


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-(2 ** 31), 2 ** 31 - 1), TEXT), min_size=1, max_size=60))
def test_csv_message_decoder_agrees_with_reference(spark, rows):
    values = [(n, f"{i},{_csv_field(d)}".encode()) for n, (i, d) in enumerate(rows)]
    df = spark.createDataFrame(values, "n INT, value BINARY").select("n", decode_csv_record("value").alias("r"))
    for r in df.collect():
        assert (r.r.id, r.r.name, r.r.valid) == R.decode_csv_message(values[r.n][1])
        assert r.r.valid and r.r.name == rows[r.n][1]


def test_folding_the_changelog_gives_the_aggregate(spark, sf):
    log = country_changelog_stats(spark, sf).where(F.col("op").isin("+I", "+U"))
    last = log.groupBy("country").agg(F.max_by(F.struct("cnt", "max_tel"), F.struct("id", "op")).alias("s"))
    folded = sorted((tuple(r) for r in last.select("country", "s.cnt", "s.max_tel").collect()), key=repr)
    assert folded == sorted((tuple(r) for r in country_contact_stats(spark, sf).collect()), key=repr)


JSON_VALUE = st.one_of(st.none(), st.booleans(), st.integers(-(2 ** 40), 2 ** 40), st.floats(allow_nan=False,
                       allow_infinity=False), st.text(max_size=10), st.lists(st.integers(), max_size=2))


@st.composite
def json_messages(draw):
    doc = {}
    for name in ("id", "name", "other"):
        if draw(st.booleans()):
            doc[name] = draw(JSON_VALUE)
    text = json.dumps(doc)
    cut = draw(st.integers(0, len(text)))
    # made-up damage for the test: sometimes truncate the document or send a non-object
    kind = draw(st.sampled_from(["whole", "whole", "truncated", "array"]))
    if kind == "truncated":
        text = text[:cut]
    elif kind == "array":
        text = "[" + text + "]"
    return text.encode("utf-8")


@settings(max_examples=4, deadline=None)
@given(st.lists(json_messages(), min_size=1, max_size=80))
def test_json_message_decoder_agrees_with_reference(spark, values):
    from tidemark.functions.codecs import decode_json_record
    df = spark.createDataFrame(list(enumerate(values)), "n INT, value BINARY").select(
        "n", decode_json_record("value").alias("r"))
    for r in df.collect():
        assert (r.r.id, r.r.name, r.r.valid) == R.decode_json_message(values[r.n])
