"""Events of a stream put into the order in which they happened, however late they arrive.

Arrivals are written once, into folders by the time of the event.  When newer events
have arrived, all that is older than the allowed lateness is settled: it is read back
by its range of time, and nothing is ever rewritten while it waits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.scan import drop_copies, duration_micros, floor_div
from tidemark.session import materialized
from tidemark.streaming.ledger import BatchLog, KeyedTable, start_batches
from tidemark.streaming.runs import COUNTERS, continued_runs, last_counters

EVENT_TIME = ["event_time", "event_id"]


class WaitingRows:
    """Rows of ``schema`` that wait under ``path`` until their ``time`` is settled, in folders of one ``bucket`` each.

    ``lateness`` is how far behind the newest time a row may arrive and still find its
    place.  Later ones go to the log ``late``.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, time: str, key: str | list[str], lateness: str, bucket: str = "1 day"):
        self.spark, self.path, self.schema, self.time, self.key = spark, path, schema, time, key
        self.lateness, self.bucket = duration_micros(lateness), duration_micros(bucket)
        self.late = BatchLog(spark, f"{path}/late", schema)
        self.newest = KeyedTable(spark, f"{path}/newest", "time STRING, newest BIGINT", ["time"])

    def _settled(self, before: int) -> int | None:
        """The time up to which all was settled before a batch: rows from there on may still arrive."""
        row = self.newest.read(before).first()
        return None if row is None else row.newest - self.lateness

    def between(self, low: int | None, high: int) -> DataFrame:
        """The rows that have arrived, each ``key`` once, from ``low`` up to but without ``high``, read from the folders that can hold them."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/waiting")
        fs = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
        buckets = [int(name.removeprefix("bucket=")) for name in names if name.startswith("bucket=")]
        paths = [f"{folder}/bucket={k}" for k in buckets if k * self.bucket < high and (low is None or (k + 1) * self.bucket > low)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).option("basePath", f"{folder}").parquet(*paths).drop("bucket", "batch")
        at = F.unix_micros(self.time)
        return drop_copies(rows.where((at < high) & (F.lit(True) if low is None else at >= low)), self.key)

    def settle(self, rows: DataFrame, batch_id: int, takes_part: Column) -> tuple[int | None, int] | None:
        """Add the rows of a batch; return the range of time that it settles, in microseconds, for :meth:`between`.

        Rows that do not take part are not kept, but their time counts: a row of no
        key can thus close a stream.
        """
        at, settled = F.unix_micros(self.time), self._settled(batch_id)
        rows = materialized(rows.where(F.col(self.time).isNotNull()).withColumn("_part", takes_part), "arrivals")
        newest = rows.agg(F.max(at)).first()[0]
        kept = rows.where("_part").drop("_part")
        if settled is not None:
            self.late.append(batch_id, kept.where(at < settled))
            kept, newest = kept.where(at >= settled), max(newest or settled, settled + self.lateness)
        if newest is None:
            return None
        (kept.withColumns({"bucket": floor_div(at, self.bucket), "batch": F.lit(batch_id)}).hint("rebalance", "bucket").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "batch").parquet(f"{self.path}/waiting"))
        self.newest.write(batch_id, self.spark.createDataFrame([("newest", newest)], "time STRING, newest BIGINT"))
        return settled, newest - self.lateness


class EventTimeAlerts:
    """Streak alerts in the order in which events happened, under ``out``.

    An event takes its place in the order if it is at most ``lateness`` behind the
    newest one that has arrived; ``waiting.late`` lists those that came later than
    that.  An alert is written once the order up to it is settled, and stays.
    """

    ALERTS = "user_id STRING, event_id BIGINT, event_time TIMESTAMP, streak INT"

    def __init__(self, spark: SparkSession, out: str, lateness: str, threshold: int = 3):
        self.out, self.threshold = out, threshold
        self.alerts = BatchLog(spark, f"{out}/alerts", self.ALERTS)
        self.waiting = WaitingRows(spark, f"{out}/events", "user_id STRING, event_time TIMESTAMP, event_id BIGINT, is_abnormal BOOLEAN",
                                   "event_time", "event_id", lateness)
        self.counters = KeyedTable(spark, f"{out}/counters", COUNTERS, ["user_id"])

    def add(self, events: DataFrame, batch_id: int) -> None:
        """Take in one batch of events and write the alerts that it settles."""
        settled = self.waiting.settle(events.select("user_id", *EVENT_TIME, "is_abnormal"), batch_id, F.col("user_id").isNotNull())
        if settled is None:
            return
        runs, _ = continued_runs(self.waiting.between(*settled), self.counters.read(batch_id), EVENT_TIME)
        runs = materialized(runs, "batch_runs")
        self.alerts.append(batch_id, runs.where(F.col("streak") >= self.threshold).select(
            "user_id", "event_id", "event_time", F.col("streak").cast("int").alias("streak")))
        self.counters.write(batch_id, last_counters(runs, EVENT_TIME))

    def start(self, events: DataFrame, trigger: str = "10 seconds", available_now: bool = False) -> StreamingQuery:
        """Raise the alerts of a stream of events; a restart on the same folder goes on where the last run stopped."""
        return start_batches(events, self.add, f"{self.out}/checkpoint", trigger, available_now)
