"""Message decoders against plain-Python decoders; codec round trips are exact."""

import pytest

from tests import reference as R
from tidemark.functions import avro
from tidemark.plans import messages as M
from tidemark.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _topic(spark, folder, name):
    t = read_table(spark, folder, "topic_messages")
    return [(r.partition, r.offset, r.value) for r in t.where(t.topic == name).collect() if r.value is not None]


def _decoded(df):
    return {(r.partition, r.offset): (r.id, r.name, r.valid) for r in df.collect()}


def test_json_decode(spark, folder):
    want = {(p, o): R.decode_json_message(v) for p, o, v in _topic(spark, folder, M.JSON_TOPIC)}
    assert _decoded(M.json_messages_decode(spark, folder)) == want


def test_csv_decode(spark, folder):
    want = {(p, o): R.decode_csv_message(v) for p, o, v in _topic(spark, folder, M.CSV_TOPIC)}
    assert _decoded(M.csv_messages_decode(spark, folder)) == want


def test_avro_decode(spark, folder):
    want = {(p, o): R.decode_avro_message(v) for p, o, v in _topic(spark, folder, M.AVRO_TOPIC)}
    got = _decoded(M.avro_messages_decode(spark, folder))
    assert got == want
    assert sum(v[2] for v in got.values()) > 0


# Records and their bytes, worked out by hand from the encoding's rules.
AVRO_RECORDS = [
    ((0, ""), "0000"), ((-1, "a"), "010261"), ((1, "foo"), "0206666F6F"), ((64, "é"), "800104C3A9"), ((-64, "\x00"), "7F0200"),
    ((2147483647, "x"), "FEFFFFFF0F0278"), ((-2147483648, "x"), "FFFFFFFF0F0278"), ((150, "z" * 64), "AC028001" + "7A" * 64)]
#: Cut off, a byte too many, an id over 32 bits, an endless id, a negative length, a length beyond the end, invalid UTF-8, nothing.
AVRO_INVALID = ["0202", "000000", "808080801000", "808080808080", "0001", "000661", "0002FF", "", "80", "00FEFFFFFFFFFFFFFFFF01", "FFFFFFFFFF0F0278"]


def test_avro_records_have_the_bytes_of_the_encoding(spark):
    rows = [(k, *record, bytes.fromhex(data)) for k, (record, data) in enumerate(AVRO_RECORDS)]
    df = spark.createDataFrame(rows, "k INT, id INT, name STRING, data BINARY")
    for r in df.select("k", avro.encode(M.RECORD_FIELDS, "id", "name").alias("data"), avro.decode(M.RECORD_FIELDS, "data").alias("r")).collect():
        assert (bytes(r.data).hex().upper(), tuple(r.r)) == (AVRO_RECORDS[r.k][1], (*AVRO_RECORDS[r.k][0], True))


def test_invalid_avro_records(spark):
    df = spark.createDataFrame([(bytes.fromhex(data),) for data in AVRO_INVALID] + [(None,)], "data BINARY")
    assert {tuple(r.r) for r in df.select(avro.decode(M.RECORD_FIELDS, "data").alias("r")).collect()} == {(None, None, False)}


def test_avro_needs_no_python_in_the_plan(spark, folder):
    plan = M.avro_messages_decode(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_csv_reference_rules():
    assert R.decode_csv_message(b'7,"a,""b""\nc"') == (7, 'a,"b"\nc', True)
    assert R.decode_csv_message(b"7,\\N") == (7, None, True)
    assert R.decode_csv_message(b'7,""') == (7, "", True)
    assert R.decode_csv_message(b"7;x")[2] is False
    assert R.decode_csv_message(b'"7",x') == (7, "x", True)


@pytest.mark.parametrize("job,table,cols", [
    (M.json_messages_roundtrip, "notes", ["id", "data"]),
    (M.csv_messages_roundtrip, "notes", ["id", "data"]),
    (M.avro_messages_roundtrip, "text_lines", ["line_id", "line"]),
])
def test_roundtrips_are_exact(spark, folder, job, table, cols):
    want = sorted((tuple(r[c] for c in cols) for r in read_table(spark, folder, table).collect()), key=repr)
    got = sorted((tuple(r[c] for c in cols) for r in job(spark, folder).collect()), key=repr)
    assert got == want


def test_publish_numbers_each_partition_from_zero(spark, folder):
    log = M.topic_sink_publish(spark, folder)
    n = read_table(spark, folder, "user_events").count()
    rows = log.collect()
    assert len(rows) == n
    by_part = {}
    for r in rows:
        by_part.setdefault(r.partition, []).append(r.offset)
    for offsets in by_part.values():
        assert sorted(offsets) == list(range(len(offsets)))
