"""The merged record table against applying every message in turn."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests import reference as R
from tidemark.plans import records
from tidemark.plans.messages import AVRO_TOPIC, CSV_TOPIC, JSON_TOPIC
from tidemark.sources.tables import SCHEMAS, read_table

DECODE = {JSON_TOPIC: R.decode_json_message, CSV_TOPIC: R.decode_csv_message, AVRO_TOPIC: R.decode_avro_message}


def _applied(messages):
    table, malformed = {}, set()
    for m in sorted((m for m in messages if m.topic in DECODE), key=lambda m: (m.publish_time, m.topic.encode(), m.partition, m.offset)):
        if m.value is None:
            key = m.msg_key or ""
            if key.lstrip("+-").isdigit() and key.isascii() and len(key) - len(key.lstrip("+-")) < 2 and -2 ** 31 <= int(key) < 2 ** 31:
                table.pop(int(key), None)
            continue
        key, name, valid = DECODE[m.topic](m.value)
        if not valid:
            malformed.add((m.topic, m.partition, m.offset, bytes(m.value)))
        elif key is not None:
            table[key] = (key, name, m.topic, m.partition, m.offset)
    return set(table.values()), malformed


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_records_and_quarantine(spark, data_dir, folder, tmp_path):
    want, malformed = _applied(read_table(spark, f"{data_dir}/{folder}", "topic_messages").collect())
    found = records.record_topics_current(spark, f"{data_dir}/{folder}", str(tmp_path))
    assert {tuple(r) for r in found.collect()} == want and found.count() == len(want)
    kept = spark.read.parquet(f"{tmp_path}/quarantine").select("topic", "partition", "offset", "value").collect()
    assert {(r.topic, r.partition, r.offset, bytes(r.value)) for r in kept} == malformed and malformed


@pytest.fixture(scope="module")
def log(spark):
    # Messages made up for the test: a deleted id that returns, keys that name nothing, and times shared by topics.
    at = lambda k: dt.datetime(2026, 3, 1, 0, 0, k)
    return spark.createDataFrame([
        (JSON_TOPIC, 0, 0, "1", b'{"id": 1, "name": "a"}', at(1)), (CSV_TOPIC, 0, 0, None, b"1,b", at(1)), (AVRO_TOPIC, 0, 0, "2", b"\x04\x02x", at(2)),
        (JSON_TOPIC, 0, 1, "+2", None, at(3)), (CSV_TOPIC, 1, 0, "3", b"3,\\N", at(3)), (CSV_TOPIC, 1, 1, " 3", None, at(4)),
        (CSV_TOPIC, 1, 2, None, None, at(4)), (JSON_TOPIC, 0, 2, "4", b'{"id": 4}', at(4)), (AVRO_TOPIC, 0, 1, "4", None, at(5)),
        (AVRO_TOPIC, 0, 2, "4", b"\x08\x02y", at(6)), (JSON_TOPIC, 0, 3, "5", b'{"id": null, "name": "z"}', at(7)), (JSON_TOPIC, 0, 4, "1", b'{"id": 1', at(8)),
        (JSON_TOPIC, 0, 5, "99999999999", None, at(9)), ("relay.source", 0, 0, "1", None, at(9)),
    ], SCHEMAS["topic_messages"])


def test_deletions_and_returns(log):
    found = records.current_records(records.latest_changes(records.decoded_messages(log)))
    assert {(r.id, r.name, r.topic) for r in found.collect()} == {(1, "a", JSON_TOPIC), (3, None, CSV_TOPIC), (4, "y", AVRO_TOPIC)}


def test_changes_merge_in_any_order(log):
    decoded = records.decoded_messages(log)
    parts = [records.latest_changes(decoded.where(F.col("offset") % 2 == k)) for k in (1, 0)]
    assert set(records.latest_changes(*parts).collect()) == set(records.latest_changes(decoded).collect())
