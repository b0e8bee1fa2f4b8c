"""Runs of abnormal events over a stream, each micro-batch scanned natively and tied to the counters before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.scan import drop_copies
from tidemark.operators.streaks import with_runs
from tidemark.plans.alerts import ARRIVAL
from tidemark.session import materialized
from tidemark.streaming.ledger import BatchLog, KeyedTable, start_batches

#: Each user's counter after the last event applied, and that event's place in the order.
COUNTERS = "user_id STRING, streak BIGINT, last_time TIMESTAMP, last_id BIGINT"


def continued_runs(events: DataFrame, counters: DataFrame, order: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``events`` of one batch that are new, with their ``streak``; and those that come too late to count.

    ``counters`` hold what earlier batches left.  An event at or before its user's last
    place in ``order`` is a redelivered copy or out of order, and is set aside.  The
    batch's events are cut into chunks, so one user may hold most of them.
    """
    rows = events.where(F.col("user_id").isNotNull() & F.col(order[0]).isNotNull())
    rows = drop_copies(rows.select("user_id", *order, "is_abnormal"), "event_id")
    # Only counters of users in the batch take part; as a written table they are broadcast if they are few.
    known = materialized(counters.join(rows.select("user_id").distinct(), "user_id", "left_semi"), "counters")
    rows = materialized(rows.join(known.withColumnRenamed("streak", "open"), "user_id", "left"), "batch_events")
    new = F.col("last_id").isNull() | (F.struct(*order) > F.struct("last_time", "last_id"))
    runs = with_runs(materialized(rows.where(new), "new_events"), "user_id", order, F.col("is_abnormal"))
    goes_on = (F.col("run") == 0) & (F.col("streak") > 0)
    streak = F.col("streak") + F.when(goes_on, F.coalesce("open", F.lit(0))).otherwise(0)
    return runs.select("user_id", *order, "is_abnormal", streak.alias("streak")), rows.where(~new).select("user_id", *order, "is_abnormal")


def last_counters(runs: DataFrame, order: Sequence[str]) -> DataFrame:
    """The changed rows of ``COUNTERS`` after a batch's ``runs``."""
    last = F.max(F.struct(*order, "streak")).alias("last")
    return runs.groupBy("user_id").agg(last).select(
        "user_id", "last.streak", F.col(f"last.{order[0]}").alias("last_time"), F.col(f"last.{order[1]}").alias("last_id"))


class StreakAlerts:
    """The alerts of a stream of events in arrival order, under ``out``.

    Each micro-batch is scanned like a table, so a user who sends most of its events
    is spread over tasks.  ``skipped`` lists events that were redelivered, or came
    after later ones of their user.
    """

    def __init__(self, spark: SparkSession, out: str, threshold: int = 3):
        self.out, self.threshold = out, threshold
        self.alerts = BatchLog(spark, f"{out}/alerts", "user_id STRING, event_id BIGINT, ingest_time TIMESTAMP, streak INT")
        self.skipped = BatchLog(spark, f"{out}/skipped", "user_id STRING, ingest_time TIMESTAMP, event_id BIGINT, is_abnormal BOOLEAN")
        self.counters = KeyedTable(spark, f"{out}/counters", COUNTERS, ["user_id"])

    def add(self, events: DataFrame, batch_id: int) -> None:
        """Take in one batch of events and write its alerts."""
        runs, skipped = continued_runs(events, self.counters.read(batch_id), ARRIVAL)
        runs = materialized(runs, "batch_runs")
        self.alerts.append(batch_id, runs.where(F.col("streak") >= self.threshold).select(
            "user_id", "event_id", "ingest_time", F.col("streak").cast("int").alias("streak")))
        self.skipped.append(batch_id, skipped)
        self.counters.write(batch_id, last_counters(runs, ARRIVAL))

    def start(self, events: DataFrame, trigger: str = "10 seconds", available_now: bool = False) -> StreamingQuery:
        """Raise the alerts of a stream; a restart on the same folder neither loses nor repeats one."""
        return start_batches(events, self.add, f"{self.out}/checkpoint", trigger, available_now)
