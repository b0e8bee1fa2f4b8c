"""The streak alert job as a stateful stream.

Per user the state holds the counter and the arrival position
``(ingest_time, event_id)`` of the last event applied.  Rows at or before
that position are redelivered copies or replays and are skipped, so a batch
replayed after a failure changes nothing.  Rows of one user within a batch
are applied in arrival order; across batches the source must deliver each
user's events in arrival order (a log partitioned by user, or files written
in arrival order).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from tidemark.plans.alerts import alert_message, notification_message
from tidemark.session import use_rocksdb_state

ALERT_SCHEMA = StructType([
    StructField("user_id", StringType()),
    StructField("event_id", LongType()),
    StructField("ingest_time", TimestampType()),
    StructField("streak", IntegerType()),
])
STATE_SCHEMA = StructType([
    StructField("abnormal_count", IntegerType()),
    StructField("last_ingest_us", LongType()),
    StructField("last_event_id", LongType()),
])
INPUT_COLUMNS = ["user_id", "event_id", "ingest_time", "is_abnormal"]


def streaks_after(flags: np.ndarray, carry: int) -> np.ndarray:
    """Counter after each event: +1 on a flagged event, reset to 0 otherwise, starting from ``carry``."""
    pos = np.arange(1, len(flags) + 1)
    last_reset = np.maximum.accumulate(np.where(flags, 0, pos))
    return np.where(last_reset == 0, carry + pos, pos - last_reset)


class StreakAlertProcessor(StatefulProcessor):
    """Keyed by user: applies new events in arrival order and emits the alerting ones."""

    def __init__(self, threshold: int = 3) -> None:
        self.threshold = threshold

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("streak", STATE_SCHEMA)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        frames = list(rows)
        batch = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
        us = pd.to_datetime(batch["ingest_time"]).to_numpy("datetime64[us]").astype(np.int64)
        ids = batch["event_id"].to_numpy(np.int64)
        order = np.lexsort((ids, us))
        us, ids = us[order], ids[order]
        fresh = np.ones(len(ids), dtype=bool)
        fresh[1:] = ids[1:] != ids[:-1]
        count = 0
        stored = self.state.get()
        if stored is not None:
            count, last_us, last_id = stored
            fresh &= (us > last_us) | ((us == last_us) & (ids > last_id))
        if not fresh.any():
            return
        order, us, ids = order[fresh], us[fresh], ids[fresh]
        flags = np.array([f is True for f in batch["is_abnormal"].to_numpy(dtype=object)[order]], dtype=bool)
        streak = streaks_after(flags, int(count))
        self.state.update((int(streak[-1]), int(us[-1]), int(ids[-1])))
        hit = flags & (streak >= self.threshold)
        if hit.any():
            out = batch.iloc[order[hit]][["user_id", "event_id", "ingest_time"]].reset_index(drop=True)
            out["streak"] = streak[hit].astype("int32")
            yield out

    def close(self) -> None:
        pass


def streak_alert_stream(events: DataFrame, threshold: int = 3) -> DataFrame:
    """Streaming alerts ``(user_id, event_id, ingest_time, streak)`` from a streaming event frame."""
    use_rocksdb_state(events.sparkSession)
    return (events.where(F.col("user_id").isNotNull()).select(*INPUT_COLUMNS)
                  .groupBy("user_id")
                  .transformWithStateInPandas(StreakAlertProcessor(threshold), ALERT_SCHEMA, "append", "None"))


def start_streak_alerts(events: DataFrame, sink: str, checkpoint: str, threshold: int = 3,
                        trigger_interval: str | None = "10 seconds", available_now: bool = False) -> StreamingQuery:
    """Start the alert stream into a Parquet file table at ``sink``.

    The file sink commits each micro-batch once in its log, and the state
    store checkpoints the per-user counters every trigger, so a restart on
    ``checkpoint`` neither loses nor repeats an alert.
    """
    writer = (streak_alert_stream(events, threshold).writeStream.format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=trigger_interval).start()


def read_streak_state(spark, checkpoint: str) -> DataFrame:
    """The per-user counters held in the alert stream's state store, as a table.

    Reads the committed state of the latest micro-batch from ``checkpoint``:
    ``user_id, abnormal_count, last_event_id``.
    """
    state = spark.read.format("statestore").option("stateVarName", "streak").load(checkpoint)
    return state.select(F.col("key.user_id").alias("user_id"), F.col("value.abnormal_count").alias("abnormal_count"),
                        F.col("value.last_event_id").alias("last_event_id"))


def start_streak_alerts_with_outbox(events: DataFrame, out: str, checkpoint: str, threshold: int = 3,
                                    trigger_interval: str | None = "10 seconds", available_now: bool = False
                                    ) -> StreamingQuery:
    """The alert stream with both renderings: alert rows with messages, and a notification outbox.

    Each micro-batch writes ``out/alerts/batch=<id>`` and
    ``out/outbox/batch=<id>`` (one notification per ``(user_id, event_id)``);
    a batch replayed after a failure overwrites its own folders, so no
    notification is sent twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rendered = batch.select(
            "user_id", "event_id", "ingest_time", "streak",
            alert_message(F.col("user_id"), F.col("streak")).alias("message"),
            notification_message(F.col("user_id"), F.col("streak")).alias("notification"))
        rendered.write.mode("overwrite").parquet(f"{out}/alerts/batch={batch_id}")
        (batch.sparkSession.read.parquet(f"{out}/alerts/batch={batch_id}")
            .select("user_id", "event_id", "notification")
            .write.mode("overwrite").parquet(f"{out}/outbox/batch={batch_id}"))

    writer = (streak_alert_stream(events, threshold).writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    if available_now:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=trigger_interval).start()
