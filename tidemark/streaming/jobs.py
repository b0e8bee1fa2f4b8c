"""Streaming jobs: restartable de-duplication, topic subscription, relaying,
running word counts and a rate generator.

Every job writes through a checkpoint in the session's shared folder, so a
stop and restart on the same checkpoint resumes after the last committed
micro-batch; sinks are either Spark's file sink (exactly once through its
commit log) or ``foreachBatch`` writes that overwrite a per-batch folder, so
a replayed batch replaces its own output instead of doubling it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.lookup import lookup
from tidemark.plans.contacts import country_tel
from tidemark.plans.notes import fan_out
from tidemark.session import materialized, run_dir
from tidemark.sources.generators import field
from tidemark.sources.tables import SCHEMAS, read_table, stream_table
from tidemark.streaming.aggregates import latest_values, run_updating_aggregate
from tidemark.streaming.ledger import BatchLog, KeyedTable, start_batches
from tidemark.streaming.publishing import numbered
from tidemark.streaming.runner import run_available
from tidemark.streaming.streaks import read_streak_state, start_streak_alerts

RECORD_TOPICS = ["acct-events.json", "acct-events.csv", "acct-events.avro"]


def dedup_stream(events: DataFrame, key: str = "event_id", time_col: str = "ingest_time",
                 horizon: str | None = None) -> DataFrame:
    """Drop redelivered copies of ``key``, in whatever order the events arrive.

    The state holds every key seen.  A ``horizon`` of ``time_col`` bounds it for
    sources that deliver in order: first deliveries later than that are then lost.
    """
    if horizon is None:
        return events.dropDuplicates([key])
    return events.withWatermark(time_col, horizon).dropDuplicatesWithinWatermark([key])


def run_dedup(spark: SparkSession, source: DataFrame, sink: str, checkpoint: str) -> None:
    writer = (dedup_stream(source).writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    run_available(writer)


def user_event_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """User events with redelivered copies removed, appended to a table by a restartable stream."""
    out = run_dir(spark, "user_event_dedup")
    run_dedup(spark, stream_table(spark, sf_dir, "user_events"), f"{out}/table", f"{out}/checkpoint")
    return spark.read.schema(SCHEMAS["user_events"]).parquet(f"{out}/table")


def subscribe(messages: DataFrame, topics: list[str]) -> DataFrame:
    """Messages of ``topics`` (tombstones included), all columns unchanged."""
    return messages.where(F.col("topic").isin(*topics))


def topic_source_earliest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every message of the three record topics from the earliest offsets, as a checkpointed stream."""
    out = run_dir(spark, "topic_source_earliest")
    writer = (subscribe(stream_table(spark, sf_dir, "topic_messages"), RECORD_TOPICS)
              .writeStream.format("parquet").option("path", f"{out}/table")
              .option("checkpointLocation", f"{out}/checkpoint").outputMode("append"))
    run_available(writer)
    return spark.read.schema(SCHEMAS["topic_messages"]).parquet(f"{out}/table")


RELAYED = "topic STRING, partition INT, offset BIGINT, value BINARY, source_partition INT, source_offset BIGINT"


class Relay:
    """Copies messages to the log of another topic under ``out``, round robin over its partitions.

    Offsets go on from batch to batch.  A batch that was interrupted keeps the
    messages that it has written to the end, and otherwise writes them again.
    """

    def __init__(self, spark: SparkSession, out: str, target: str = "relay.target", partitions: int = 4):
        self.out, self.target, self.partitions = out, target, partitions
        self.messages = BatchLog(spark, f"{out}/messages", RELAYED)
        self.offsets = KeyedTable(spark, f"{out}/offsets", "partition INT, next BIGINT", ["partition"])

    def copy(self, messages: DataFrame, batch_id: int) -> None:
        """Append one batch of messages to the log."""
        dealt = materialized(messages.select(
            F.pmod(F.monotonically_increasing_id(), F.lit(self.partitions)).cast("int").alias("partition"), "value",
            F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset")), "relayed")
        rows = numbered(dealt, self.offsets.read(batch_id), ["source_offset", "source_partition"])
        self.messages.append(batch_id, rows.select(F.lit(self.target).alias("topic"), "partition", "offset", "value", "source_partition", "source_offset"))
        written = self.messages.read().where(F.col("batch") == batch_id)
        self.offsets.write(batch_id, written.groupBy("partition").agg((F.max("offset") + 1).alias("next")))


def topic_relay(spark: SparkSession, sf_dir: str, source: str = "relay.source", start: str = "2026-03-16T00:00:00Z",
                partitions: int = 4) -> DataFrame:
    """Copy the messages of ``source`` published at or after ``start`` to the log of a topic of ``partitions`` partitions."""
    relay = Relay(spark, run_dir(spark, "topic_relay"), partitions=partitions)
    messages = stream_table(spark, sf_dir, "topic_messages").where(
        (F.col("topic") == source) & (F.col("publish_time") >= F.lit(start).cast("timestamp")))
    start_batches(messages, relay.copy, f"{relay.out}/checkpoint", available_now=True)
    return relay.messages.read().select("source_partition", "source_offset", F.col("partition").alias("target_partition"), "value")


def word_stream_counts(word_ids: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Running counts per word (NULL for unknown ids) of a stream of word ids."""
    return lookup(word_ids, dictionary, "word_id", "word").groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def streaming_word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word counts kept current over the word-id stream; each update is appended as a change event.

    Returns the final count per word: the latest change event of each word.
    """
    out = run_dir(spark, "streaming_word_count")
    counts = word_stream_counts(stream_table(spark, sf_dir, "word_ids"), read_table(spark, sf_dir, "word_dictionary"))
    run_updating_aggregate(counts, f"{out}/changes", f"{out}/checkpoint")
    return latest_values(spark, f"{out}/changes", ["word"])


def country_stats_stream(contacts: DataFrame) -> DataFrame:
    """Per-country contact count with a tel and largest tel, updated as contacts arrive."""
    return country_tel(contacts).groupBy("country").agg(F.count("tel").alias("cnt"), F.max("tel").alias("max_tel"))


def country_contact_stats_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The per-country stats as an updating stream over the contacts; returns the final rows."""
    out = run_dir(spark, "country_contact_stats_stream")
    run_updating_aggregate(country_stats_stream(stream_table(spark, sf_dir, "contacts")), f"{out}/changes",
                           f"{out}/checkpoint")
    return latest_values(spark, f"{out}/changes", ["country"])


def rate_word_ids(spark: SparkSession, rows_per_batch: int, rows_per_second: int, dictionary_size: int) -> DataFrame:
    """A generated stream of ``(gen_id, gen_time, word_id)`` at ``rows_per_second``, uniform over the dictionary."""
    millis = max(1, int(1000 * rows_per_batch / rows_per_second))
    rate = (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch)
            .option("advanceMillisPerBatch", millis).load())
    word = field({"kind": "int", "min": 0, "max": dictionary_size - 1}, "word_ids.word_id", "value").cast("int")
    return rate.select((F.col("value") + 1).alias("gen_id"), F.col("timestamp").alias("gen_time"), word.alias("word_id"))


def datagen_rate_stream(spark: SparkSession, sf_dir: str, rows_per_second: int = 5) -> DataFrame:
    """Generate as many word ids as the word-id table holds, over its dictionary, as a rate stream.

    The row count and dictionary size come from the tables, so the generated
    volume follows them; one micro-batch is produced under an available-now
    trigger.
    """
    rows = read_table(spark, sf_dir, "word_ids").count()
    size = read_table(spark, sf_dir, "word_dictionary").count()
    out = run_dir(spark, "datagen_rate_stream")
    writer = (rate_word_ids(spark, max(rows, 1), rows_per_second, size).writeStream.format("parquet")
              .option("path", f"{out}/table").option("checkpointLocation", f"{out}/checkpoint"))
    run_available(writer)
    return spark.read.schema("gen_id BIGINT, gen_time TIMESTAMP, word_id INT").parquet(f"{out}/table")


def streak_state_stream_snapshot(spark: SparkSession, sf_dir: str, threshold: int = 3) -> DataFrame:
    """Run the alert stream over user_events, then export every user's counter from its state store."""
    out = run_dir(spark, "streak_state_stream_snapshot")
    query = start_streak_alerts(stream_table(spark, sf_dir, "user_events"), f"{out}/alerts", f"{out}/checkpoint",
                                threshold, available_now=True)
    query.awaitTermination()
    return read_streak_state(spark, f"{out}/checkpoint")


def start_fan_out(stream: DataFrame, routes: dict, out: str, checkpoint: str, available_now: bool = True):
    """Route each micro-batch of ``stream`` to every sink whose predicate holds, in one write.

    Rows of batch ``b`` land in ``out/sink=<name>/batch=<b>``; a replayed batch
    overwrites its own folders, so a retry never doubles rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        (fan_out(batch, routes).withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("sink", "batch").parquet(out))

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return run_available(writer) if available_now else writer.start()
