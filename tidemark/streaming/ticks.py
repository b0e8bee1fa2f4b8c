"""Price ticks enriched in a live stream with what their account's neighbouring ticks say.

Ticks are taken in the order of their time.  What later ticks need of earlier ones is
kept as the last two ticks of each account, whose ``count``, ``run`` and ``total``
stand for all ticks before them; they are simply put in front of the next ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.scan import CHUNK, duration_micros, preceding_rows_aggregate, prefix_aggregate, with_chunks
from tidemark.session import materialized
from tidemark.streaming.event_order import WaitingRows
from tidemark.streaming.ledger import BatchLog, KeyedTable, start_batches

ORDER = ["ts", "tick_id"]
TICKS = "name STRING, ts TIMESTAMP, tick_id BIGINT, price DOUBLE"
FEATURES = "tick_id BIGINT, name STRING, ts TIMESTAMP, running_sum DOUBLE, max_price FLOAT, pair_sum DOUBLE, settled_sum DOUBLE"
#: A carried tick, the ``place``-th last of its account, and what it stands for.
CARRIED = f"{TICKS}, place INT, count BIGINT, run DOUBLE, total DOUBLE"


def with_tick_sums(ticks: DataFrame, expiry: str) -> DataFrame:
    """``ticks`` with their place ``position`` in the account, running sums ``run_sum`` and ``total_sum``, and neighbours' prices.

    ``ticks`` have what each adds to the sums as ``count``, ``run`` and ``total``;
    ``place`` marks carried ones.  ``run_sum`` starts anew at a tick that comes
    ``expiry`` or more after the one before it.  Each scan is written before the next
    reads it twice.
    """
    rows = materialized(with_chunks(materialized(ticks, "ticks"), ["name"], "ts"), "tick_chunks")
    rows = materialized(preceding_rows_aggregate(rows, ["name"], CHUNK, ORDER, F.col("price"), 2, "max_price"), "tick_highs")
    rows = materialized(preceding_rows_aggregate(rows, ["name"], CHUNK, ORDER, F.col("price"), 1, "pair", "sum"), "tick_pairs")
    rows = materialized(prefix_aggregate(rows, ["name"], CHUNK, ORDER, [("last_us", "last", F.unix_micros("ts"))], inclusive=False), "tick_gaps")
    expired = F.col("place").isNull() & (F.unix_micros("ts") - F.col("last_us") >= duration_micros(expiry))
    rows = materialized(prefix_aggregate(rows, ["name"], CHUNK, ORDER, [
        ("position", "sum", F.col("count")), ("total_sum", "sum", F.col("total")), ("runs", "count", F.when(expired, 1))]), "tick_runs")
    return prefix_aggregate(rows, ["name", "runs"], CHUNK, ORDER, [("run_sum", "sum", F.col("run"))])


class TickFeatures:
    """Every tick under ``out`` with its account's expiring sum, recent high, pair sum and the total some time ahead.

    A tick may come ``lateness`` behind the newest one and still find its place;
    ``waiting.late`` lists later ones.  It is written, once, when all ticks up to
    ``ahead`` after it are settled.
    """

    def __init__(self, spark: SparkSession, out: str, lateness: str, ahead: str = "2 minutes", expiry: str = "1 hour"):
        self.out, self.ahead, self.expiry = out, duration_micros(ahead), expiry
        self.features = BatchLog(spark, f"{out}/features", FEATURES)
        self.waiting = WaitingRows(spark, f"{out}/ticks", TICKS, "ts", "tick_id", lateness)
        self.carried = KeyedTable(spark, f"{out}/carried", CARRIED, ["name", "place"])

    def add(self, ticks: DataFrame, batch_id: int) -> None:
        """Take in one batch of ticks and write those that it settles."""
        ticks = ticks.select("name", *ORDER, F.col("price").cast("double").alias("price"))
        settled = self.waiting.settle(ticks, batch_id, F.col("name").isNotNull())
        if settled is None:
            return
        low, high = settled[0] and settled[0] - self.ahead, settled[1]
        price = F.coalesce("price", F.lit(0.0))
        fresh = self.waiting.between(low, high).select("*", F.lit(None).cast("int").alias("place"), F.lit(1).cast("bigint").alias("count"),
                                                       price.alias("run"), price.alias("total"))
        carried = self.carried.read(batch_id).join(fresh.select("name").distinct(), "name", "left_semi")
        rows = materialized(with_tick_sums(carried.select(fresh.columns).unionByName(fresh), self.expiry), "tick_sums")
        done = F.unix_micros("ts") < high - self.ahead

        # One running total in which a tick counts at its time and is read off some time later.
        amounts = rows.select("name", F.unix_micros("ts").alias("at"), F.lit(0).alias("reads"), "tick_id", "total")
        readings = rows.where(done & F.col("place").isNull()).select(
            "name", (F.unix_micros("ts") + self.ahead).alias("at"), F.lit(1).alias("reads"), "tick_id", "ts", "run_sum", "max_price",
            F.when(F.col("position") % 2 == 0, F.col("pair")).alias("pair_sum"))
        both = materialized(amounts.unionByName(readings, allowMissingColumns=True), "tick_readings")
        read = prefix_aggregate(with_chunks(both, ["name"], "at"), ["name"], CHUNK, ["at", "reads", "tick_id"], [("settled_sum", "sum", F.col("total"))])
        self.features.append(batch_id, read.where("reads = 1").select(
            "tick_id", "name", "ts", F.col("run_sum").alias("running_sum"), F.col("max_price").cast("float").alias("max_price"), "pair_sum", "settled_sum"))

        latest = Window.partitionBy("name").orderBy(*[F.desc(c) for c in ORDER])
        last = rows.where(done).drop("place").withColumn("place", F.row_number().over(latest)).where(F.col("place") <= 2)
        # The last tick stands for all before it, the one before that only for its price.
        stands_for = lambda value: F.when(F.col("place") == 1, F.col(value)).otherwise(0)
        self.carried.write(batch_id, last.select("name", *ORDER, "price", "place", stands_for("position").alias("count"),
                                                 stands_for("run_sum").alias("run"), stands_for("total_sum").alias("total")))

    def start(self, ticks: DataFrame, trigger: str = "10 seconds", available_now: bool = False) -> StreamingQuery:
        """Enrich a stream of ticks; a restart on the same folder goes on where the last run stopped."""
        return start_batches(ticks, self.add, f"{self.out}/checkpoint", trigger, available_now)
