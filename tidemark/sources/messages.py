"""A message log on files, and the options of a Kafka source and sink.

A topic is stored as rows ``(topic, partition, offset, msg_key, value,
publish_time)``; offsets count from 0 without gaps within a partition.  The
same columns are what Spark's Kafka source yields (with ``key`` as binary),
so jobs written against the log run unchanged on a broker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.scan import auto_seq_chunk, prefix_aggregate
from tidemark.sources.tables import SCHEMAS

LOG_SCHEMA = SCHEMAS["topic_messages"]


def to_log(df: DataFrame, topic: str, key: Column, value: Column, order: str, partitions: int,
           partition: Column | None = None) -> DataFrame:
    """Messages of ``df`` for ``topic``: partition by key hash (or ``partition``), offsets in ``order``.

    ``order`` is an ascending numeric column; offsets are a chunked running
    count per partition, so one partition holding much of the data is still
    numbered by many tasks.
    """
    part = partition if partition is not None else F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")
    msgs = df.select(F.lit(topic).alias("topic"), part.alias("partition"), key.cast("string").alias("msg_key"),
                     value.cast("binary").alias("value"), F.col(order).alias("_order"),
                     F.current_timestamp().alias("publish_time"))
    msgs = msgs.withColumn("_chunk", auto_seq_chunk(msgs, "_order"))
    numbered = prefix_aggregate(msgs, ["topic", "partition"], "_chunk", ["_order"], [("_n", "count", F.lit(1))])
    return numbered.select("topic", "partition", (F.col("_n") - 1).alias("offset"), "msg_key", "value", "publish_time")


def write_log(log: DataFrame, path: str, mode: str = "append") -> None:
    """Append messages to the log folder, one sub-folder per topic."""
    log.write.mode(mode).partitionBy("topic").parquet(path)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The messages of a log folder, columns in log order."""
    log = spark.read.schema(LOG_SCHEMA).parquet(path)
    return log.select("topic", "partition", "offset", "msg_key", "value", "publish_time")


def kafka_source_options(servers: str, topics: list[str], starting: str = "earliest") -> dict[str, str]:
    """Options of ``spark.readStream.format('kafka')`` subscribing to ``topics`` from ``starting``."""
    return {"kafka.bootstrap.servers": servers, "subscribe": ",".join(topics), "startingOffsets": starting,
            "failOnDataLoss": "true"}


def kafka_sink_options(servers: str, topic: str) -> dict[str, str]:
    """Options of ``df.write(Stream).format('kafka')`` publishing to ``topic``."""
    return {"kafka.bootstrap.servers": servers, "topic": topic}


def kafka_frame(log: DataFrame) -> DataFrame:
    """Log rows in the shape Spark's Kafka sink expects: ``key``, ``value``, ``partition``."""
    return log.select(F.col("msg_key").cast("binary").alias("key"), "value", "partition")
