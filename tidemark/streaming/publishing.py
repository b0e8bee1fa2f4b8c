"""Streak alerts published to a message log exactly once, with offsets that go on after a restart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.scan import CHUNK, prefix_aggregate, with_chunks
from tidemark.plans.alerts import ARRIVAL, notification_message
from tidemark.session import materialized, run_dir
from tidemark.sources.tables import stream_table
from tidemark.streaming.ledger import BatchLog, KeyedTable, start_batches
from tidemark.streaming.runs import COUNTERS, continued_runs, last_counters

MESSAGES = "event_id BIGINT, topic STRING, partition INT, offset BIGINT, msg_key STRING, value BINARY"


def numbered(messages: DataFrame, offsets: DataFrame, order: list[str]) -> DataFrame:
    """``messages`` with the ``offset`` that follows on ``offsets(partition, next)``, in ``order`` within each partition."""
    counted = prefix_aggregate(with_chunks(messages, ["partition"], order[0]), ["partition"], CHUNK, order, [("_n", "count", F.lit(1))])
    return counted.join(F.broadcast(offsets), "partition", "left").withColumn("offset", F.coalesce("next", F.lit(0)) + F.col("_n") - 1)


class AlertTopic:
    """The message log of a topic of alerts under ``out``, with the counters and offsets that its next batch needs.

    ``messages`` holds the log and ``skipped`` the events that were redelivered, or
    came after later ones of their user.
    """

    def __init__(self, spark: SparkSession, out: str, topic: str = "user-alerts", partitions: int = 3, threshold: int = 3):
        self.out, self.topic, self.partitions, self.threshold = out, topic, partitions, threshold
        self.messages = BatchLog(spark, f"{out}/messages", MESSAGES)
        self.skipped = BatchLog(spark, f"{out}/skipped", "user_id STRING, ingest_time TIMESTAMP, event_id BIGINT, is_abnormal BOOLEAN")
        self.counters = KeyedTable(spark, f"{out}/counters", COUNTERS, ["user_id"])
        self.offsets = KeyedTable(spark, f"{out}/offsets", "partition INT, next BIGINT", ["partition"])

    def publish(self, events: DataFrame, batch_id: int) -> None:
        """Append the alerts of one batch of events, each as one message keyed by its user.

        All messages of a user go to one partition.  A batch that is interrupted and
        runs again gives its messages the same offsets.
        """
        runs, skipped = continued_runs(events, self.counters.read(batch_id), ARRIVAL)
        runs = materialized(runs, "batch_runs")
        alerts = runs.where(F.col("streak") >= self.threshold).select(
            *ARRIVAL, F.pmod(F.xxhash64("user_id"), F.lit(self.partitions)).cast("int").alias("partition"), F.col("user_id").alias("msg_key"),
            notification_message(F.col("user_id"), F.col("streak")).cast("binary").alias("value"))
        messages = materialized(numbered(materialized(alerts, "batch_alerts"), self.offsets.read(batch_id), ARRIVAL), "batch_messages")
        self.messages.append(batch_id, messages.select("event_id", F.lit(self.topic).alias("topic"), "partition", "offset", "msg_key", "value"))
        self.skipped.append(batch_id, skipped)
        self.offsets.write(batch_id, messages.groupBy("partition").agg((F.max("offset") + 1).alias("next")))
        self.counters.write(batch_id, last_counters(runs, ARRIVAL))

    def start(self, events: DataFrame, trigger: str = "10 seconds", available_now: bool = False) -> StreamingQuery:
        """Publish the alerts of a stream of events; a restart on the same folder goes on where the last run stopped."""
        return start_batches(events, self.publish, f"{self.out}/checkpoint", trigger, available_now)


def alert_topic_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The messages that a stream over ``user_events`` has published."""
    topic = AlertTopic(spark, run_dir(spark, "alert_topic_publish"))
    topic.start(stream_table(spark, sf_dir, "user_events"), available_now=True)
    return topic.messages.read().drop("batch")
