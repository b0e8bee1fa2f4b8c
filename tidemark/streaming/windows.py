"""Event counts of each user in four kinds of windows, from a stream with late and repeated events.

Events wait until the watermark has passed them.  Then each is read once, without its
redelivered copies, and counted into the windows that are still open.  Only the counts
of open windows are carried from one micro-batch to the next, so no event is looked up
by its key, and a user who sends most of the events is spread over tasks.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.scan import CHUNK, duration_micros, floor_div, with_chunks
from tidemark.operators.windows import micros_to_ts, sliding_windows, with_sessions
from tidemark.plans.events import gap_micros
from tidemark.session import materialized
from tidemark.streaming.event_order import WaitingRows
from tidemark.streaming.ledger import BatchLog, start_batches

#: Length of the windows that lie on a grid, and the time from one start to the next.
GRID = {"tumbling": ("1 day", "1 day"), "sliding": ("5 days", "2 days")}
SESSION_GAP = "6 hours"
COUNTS = "kind STRING, user_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, events BIGINT"


def _windows(kind: str, size: str, slide: str) -> Column:
    """Array of the windows of one kind that hold the time ``cell``."""
    end = lambda start: micros_to_ts(F.unix_micros(start) + F.lit(duration_micros(size)))
    return F.transform(sliding_windows("cell", size, slide),
                       lambda start: F.struct(F.lit(kind).alias("kind"), start.alias("window_start"), end(start).alias("window_end")))


def grid_counts(events: DataFrame, opened: DataFrame) -> DataFrame:
    """``COUNTS`` of the windows on a grid that hold ``events``, added to those of ``opened``."""
    # Every window is made of whole cells, so events are counted by cell before windows overlap.
    width = gcd(*[duration_micros(w) for widths in GRID.values() for w in widths])
    cell = micros_to_ts(floor_div(F.unix_micros("event_time"), width) * F.lit(width))
    cells = events.groupBy("user_id", cell.alias("cell")).agg(F.count(F.lit(1)).alias("events"))
    windows = F.concat(*[_windows(kind, *widths) for kind, widths in GRID.items()])
    rows = cells.select("user_id", "events", F.explode(windows).alias("w")).select("w.kind", "user_id", "w.window_start", "w.window_end", "events")
    return (rows.unionByName(opened.where(F.col("kind").isin(*GRID)))
            .groupBy("kind", "user_id", "window_start", "window_end").agg(F.sum("events").alias("events")))


def session_counts(events: DataFrame, opened: DataFrame) -> DataFrame:
    """``COUNTS`` of the sessions of ``events``, which go on with those of ``opened``; pass written events.

    An open session takes part like an event at its start that reaches to its end.
    """
    keys = ["kind", "user_id"]
    gaps = F.array(F.struct(F.lit("session").alias("kind"), F.lit(duration_micros(SESSION_GAP)).alias("gap")),
                   F.struct(F.lit("dynamic").alias("kind"), F.when(F.col("event_type").isNotNull(), gap_micros(F.col("event_type"))).alias("gap")))
    chunks = with_chunks(events, ["user_id"], "event_time")
    at = F.unix_micros("event_time")
    rows = (chunks.select("user_id", CHUNK, at.alias("at"), F.explode(gaps).alias("g")).where("g.gap is not null")
            .select("g.kind", "user_id", CHUNK, "at", (F.col("at") + F.col("g.gap")).alias("reach"), F.lit(1).cast("bigint").alias("events")))
    before = opened.where(~F.col("kind").isin(*GRID)).select(
        *keys, F.lit(0).cast("bigint").alias(CHUNK), F.unix_micros("window_start").alias("at"), F.unix_micros("window_end").alias("reach"), "events")
    parts = _chunk_sessions(rows.unionByName(before), keys)
    if not chunks.where(F.col(CHUNK) > 0).isEmpty():
        # Users too large for one task: what their chunks hold is joined to whole sessions.
        length = F.unix_micros("window_end") - F.unix_micros("window_start")
        whole = with_sessions(materialized(parts, "chunk_sessions"), keys, CHUNK, "window_start", ["window_start"], gap_us=length)
        parts = (whole.groupBy(*keys, F.col("session_start").alias("window_start"))
                 .agg(micros_to_ts(F.max("_reach")).alias("window_end"), F.sum("events").alias("events")))
    return parts.select(*keys, "window_start", "window_end", "events")


def _chunk_sessions(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The sessions of each chunk of ``rows`` by itself, in one shuffle."""
    order = Window.partitionBy(*keys, CHUNK).orderBy("at")
    rows = rows.withColumn("before", F.max("reach").over(order.rowsBetween(Window.unboundedPreceding, -1)))
    first = F.when(F.col("before").isNull() | (F.col("at") > F.col("before")), F.col("at"))
    rows = rows.withColumn("start", F.max(first).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return rows.groupBy(*keys, CHUNK, "start").agg(F.max("reach").alias("reach"), F.sum("events").alias("events")).select(
        *keys, CHUNK, micros_to_ts(F.col("start")).alias("window_start"), micros_to_ts(F.col("reach")).alias("window_end"), "events")


class WindowCounts:
    """The counts of a stream's events by user and window, under ``out``.

    ``sliding`` windows are five days long and start every two days; a ``session``
    ends after six hours without an event; a ``dynamic`` one after the gap that each
    event's type allows, and leaves out events without a type.  A count is written once
    the watermark, ``lateness`` behind the newest event, has closed its window;
    ``waiting.late`` lists the events that came after that.
    """

    def __init__(self, spark: SparkSession, out: str, lateness: str):
        self.out = out
        self.windows = BatchLog(spark, f"{out}/windows", f"{COUNTS}, closed BOOLEAN")
        self.waiting = WaitingRows(spark, f"{out}/events", "user_id STRING, event_time TIMESTAMP, event_id BIGINT, event_type STRING",
                                   "event_time", ["event_id", "event_time"], lateness)

    def add(self, events: DataFrame, batch_id: int) -> None:
        """Take in one batch of events and count those that it settles."""
        settled = self.waiting.settle(events.select("user_id", "event_time", "event_id", "event_type"), batch_id, F.col("user_id").isNotNull())
        if settled is None or settled[0] == settled[1]:
            return
        rows = materialized(self.waiting.between(*settled), "settled_events")
        opened = self.windows.last(batch_id).where("not closed").drop("closed", "batch")
        counts = grid_counts(rows, opened).unionByName(session_counts(rows, opened))
        # An event right at the end of a session still belongs to it, but not one at the end of a window on the grid.
        end = F.unix_micros("window_end") - F.col("kind").isin(*GRID).cast("int")
        self.windows.append(batch_id, counts.withColumn("closed", end < settled[1]), ["closed"])

    def start(self, events: DataFrame, trigger: str = "1 minute", available_now: bool = False) -> StreamingQuery:
        """Count a stream of events; a restart on the same folder goes on where the last run stopped."""
        return start_batches(events, self.add, f"{self.out}/checkpoint", trigger, available_now)


def start_window_counts(events: DataFrame, out: str, lateness: str, trigger: str = "1 minute", available_now: bool = False) -> list[StreamingQuery]:
    """Append the counts of closed windows to a table under ``out``; the list holds the one query that does it.

    With ``available_now`` it stops by itself at the end of the input.
    """
    return [WindowCounts(events.sparkSession, out, lateness).start(events, trigger, available_now)]


def read_window_counts(spark: SparkSession, out: str) -> DataFrame:
    """``(kind, user_id, window_start, window_end, events)`` of all windows closed so far."""
    return BatchLog(spark, f"{out}/windows", f"{COUNTS}, closed BOOLEAN").read().where("closed").drop("closed", "batch")
