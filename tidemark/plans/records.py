"""One table of current records, kept by three topics in three formats.

A message with a value sets its record, one without deletes the record that its key
names, and the latest message wins, whichever topic it came from.  The latest change
of an id is also all that later messages need to know, so a table of changes can be
merged with newer ones again and again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import avro
from tidemark.functions import codecs as C
from tidemark.plans.messages import AVRO_TOPIC, CSV_TOPIC, JSON_TOPIC, RECORD_FIELDS
from tidemark.session import materialized, run_dir
from tidemark.sources.tables import read_table

#: Messages apply in this order; topics compare by code points.
LOG_ORDER = ["publish_time", "topic", "partition", "offset"]


def record(topic: str = "topic", value: str = "value") -> Column:
    """``struct(id, name, valid)`` of a message in the format of its topic; NULL for other topics."""
    return (F.when(F.col(topic) == JSON_TOPIC, C.decode_json_record(value))
             .when(F.col(topic) == CSV_TOPIC, C.decode_csv_record(value))
             .when(F.col(topic) == AVRO_TOPIC, avro.decode(RECORD_FIELDS, value)))


def key_id(key: str = "msg_key") -> Column:
    """The record that a message without a value deletes: its key as a 32-bit integer, else NULL."""
    return F.when(F.col(key).rlike(r"\A[+-]?[0-9]+\z"), F.col(key).try_cast("int"))


def decoded_messages(messages: DataFrame) -> DataFrame:
    """The record messages with ``id``, ``name``, ``deletes`` and, for malformed ones only, their raw value as ``malformed``."""
    rows = messages.where(F.col("topic").isin(JSON_TOPIC, CSV_TOPIC, AVRO_TOPIC))
    deletes = F.col("value").isNull()
    rows = rows.select(*LOG_ORDER, "value", deletes.alias("deletes"), F.when(deletes, key_id()).alias("key_id"), F.when(~deletes, record()).alias("r"))
    return rows.select(*LOG_ORDER, F.coalesce("key_id", "r.id").alias("id"), "r.name", "deletes", F.when(~F.col("r.valid"), F.col("value")).alias("malformed"))


def latest_changes(*changes: DataFrame) -> DataFrame:
    """The latest change of each id among all ``changes``, deletions included.

    ``changes`` are decoded messages or earlier results of this function, in any
    order.  Spark keeps one change per id and task before it shuffles them.
    """
    columns = [*LOG_ORDER, "id", "name", "deletes"]
    rows = reduce(DataFrame.unionByName, [c.select(*columns) for c in changes]).where(F.col("id").isNotNull())
    return rows.groupBy("id").agg(F.max(F.struct(*LOG_ORDER, "deletes", "name")).alias("last")).select("id", "last.*")


def current_records(changes: DataFrame) -> DataFrame:
    """The records that exist after ``changes``, with the message that set each."""
    return changes.where(~F.col("deletes")).select("id", "name", "topic", "partition", "offset")


def record_topics_current(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current records of the three topics; malformed messages go to the table ``quarantine`` under ``out_dir``."""
    out = out_dir or run_dir(spark, "record_topics_current")
    decoded = materialized(decoded_messages(read_table(spark, sf_dir, "topic_messages")), "decoded_messages")
    (decoded.where(F.col("malformed").isNotNull()).select("topic", "partition", "offset", F.col("malformed").alias("value"))
            .write.parquet(f"{out}/quarantine"))
    return current_records(latest_changes(decoded))
