"""Message jobs: decoding topics, codec round trips, publishing and relaying.

Topics live in a message log with the columns of Spark's Kafka source (see
:mod:`tidemark.sources.messages`); decoding is a column expression, so the
same code decodes a streaming Kafka frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import avro
from tidemark.functions import codecs as C
from tidemark.session import run_dir
from tidemark.sources.messages import read_log, to_log, write_log
from tidemark.sources.tables import read_table

JSON_TOPIC = "acct-events.json"
CSV_TOPIC = "acct-events.csv"
AVRO_TOPIC = "acct-events.avro"
RECORD_FIELDS = [("id", "int"), ("name", "string")]


def topic(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Every message of topic ``name`` from the earliest offset of every partition."""
    return read_table(spark, sf_dir, "topic_messages").where(F.col("topic") == name)


def _decoded(msgs: DataFrame, record) -> DataFrame:
    return (msgs.where(F.col("value").isNotNull())
                .select("partition", "offset", record.alias("r"))
                .select("partition", "offset", "r.id", "r.name", "r.valid"))


def json_messages_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode the JSON topic into ``(id, name)`` records; malformed messages are flagged invalid."""
    return _decoded(topic(spark, sf_dir, JSON_TOPIC), C.decode_json_record("value"))


def csv_messages_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode the CSV topic into ``(id, name)`` records with quoting and ``\\N`` honoured."""
    return _decoded(topic(spark, sf_dir, CSV_TOPIC), C.decode_csv_record("value"))


def avro_messages_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode the Avro topic as flat ``{id: int, name: string}`` records."""
    return _decoded(topic(spark, sf_dir, AVRO_TOPIC), avro.decode(RECORD_FIELDS, "value"))


def _roundtrip(spark: SparkSession, df: DataFrame, name: str, key: str, value, order: str) -> DataFrame:
    path = run_dir(spark, name)
    write_log(to_log(df, name, F.col(key), value, order, partitions=8), path)
    return read_log(spark, path)


def json_messages_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Notes encoded as JSON messages, written to a message folder, read back and decoded."""
    notes = read_table(spark, sf_dir, "notes")
    log = _roundtrip(spark, notes, "notes-json", "id", C.encode_json("id", "data"), "id")
    return log.select(C.decode_json("value", "id BIGINT, data STRING").alias("r")).select("r.*")


def csv_messages_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Notes encoded as CSV messages, written, read back and decoded exactly."""
    notes = read_table(spark, sf_dir, "notes")
    log = _roundtrip(spark, notes, "notes-csv", "id", C.encode_csv("id", "data"), "id")
    return log.select(C.decode_csv("value", [("id", "bigint"), ("data", "string")]).alias("r")).select("r.*")


def avro_messages_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text lines encoded as flat Avro records ``{line_id: long, line: string}``, written, read back, decoded."""
    fields = [("line_id", "long"), ("line", "string")]
    lines = read_table(spark, sf_dir, "text_lines")
    log = _roundtrip(spark, lines, "lines-avro", "line_id", avro.encode(fields, "line_id", "line"), "line_id")
    return log.select(avro.decode(fields, "value").alias("r")).select("r.line_id", "r.line")


def topic_sink_publish(spark: SparkSession, sf_dir: str, partitions: int = 6) -> DataFrame:
    """Publish user events as JSON messages keyed by user to a topic; returns the published log.

    On a cluster with the Kafka connector the same frame is written with
    :func:`tidemark.sources.messages.kafka_sink_options`.
    """
    events = read_table(spark, sf_dir, "user_events")
    value = C.encode_json(*events.columns)
    path = run_dir(spark, "user-events-topic")
    write_log(to_log(events, "user-events", F.col("user_id"), value, "event_id", partitions), path)
    return read_log(spark, path)
