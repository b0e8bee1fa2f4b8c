"""Updating aggregates over streams, and watermarked event-time windows.

An updating aggregate runs in ``update`` mode: every micro-batch emits the
rows whose value changed.  They are appended as change events to one folder
per batch id (overwritten on replay, so a retried batch does not double
them), and the current result is the latest event per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.streaming.runner import run_available


def run_updating_aggregate(agg: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Run a streaming aggregate in update mode, writing each batch's changed rows under ``out``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    writer = agg.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        return run_available(writer)
    return writer.start()


def latest_values(spark: SparkSession, out: str, keys: Sequence[str]) -> DataFrame:
    """Current result of an updating aggregate: the last change written for each key."""
    changes = spark.read.parquet(out)
    values = [c for c in changes.columns if c not in (*keys, "batch_id", "batch")]
    latest = F.max_by(F.struct(*values), "batch_id").alias("v")
    return changes.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def window_counts_stream(events: DataFrame, keys: Sequence[str], ts: str, size: str, delay: str, slide: str | None = None,
                         value: Column | None = None) -> DataFrame:
    """Rows per key and event-time window of a stream, emitted once the watermark closes the window.

    ``delay`` bounds the disorder tolerated; rows behind the watermark are
    dropped as late.  With ``value`` the window also sums it.  Windows align to
    the epoch, like the batch jobs.
    """
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    aggs = [F.count(F.lit(1)).alias("events")]
    if value is not None:
        aggs.append(F.sum(value).alias("total"))
    return (events.withWatermark(ts, delay).groupBy(*keys, w.alias("w")).agg(*aggs)
                  .select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          *[a for a in ["events", "total"] if a == "events" or value is not None]))


def session_counts_stream(events: DataFrame, keys: Sequence[str], ts: str, gap: str | Column, delay: str) -> DataFrame:
    """Rows per key and session of a stream; a session closes after ``gap`` without a row.

    ``gap`` may be a column of per-row gaps (a duration string per row), so
    each event keeps its session open for its own gap; sessions that touch
    are merged.
    """
    s = F.session_window(ts, gap)
    return (events.withWatermark(ts, delay).groupBy(*keys, s.alias("s")).agg(F.count(F.lit(1)).alias("events"))
                  .select(*keys, F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"),
                          "events"))
