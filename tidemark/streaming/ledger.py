"""Tables that a stream keeps from one micro-batch to the next, safe against a stop at any point.

A batch only ever writes folders of its own, named by its number, and only reads
folders of earlier batches.  A batch that was interrupted and runs again therefore
starts from the same tables as the first time, and writes the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.streaming.runner import run_available


def _committed(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the batches whose folder under ``path`` was written to the end."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    child = lambda name: spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{name}/_SUCCESS")
    return sorted(int(name.removeprefix("batch=")) for name in names if name.startswith("batch=") and fs.exists(child(name)))


class BatchLog:
    """Rows added by each batch, never changed afterwards: alerts, messages, late events."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def append(self, batch_id: int, rows: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write the rows of ``batch_id``, unless an earlier attempt at this batch has written them to the end."""
        if batch_id not in _committed(self.spark, self.path):
            rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{self.path}/batch={batch_id}")

    def read(self, before: int | None = None) -> DataFrame:
        """All committed rows, or those of batches before ``before``, with their ``batch``."""
        known = [k for k in _committed(self.spark, self.path) if before is None or k < before]
        if not known:
            return self.spark.createDataFrame([], f"{self.schema}, batch INT")
        return (self.spark.read.schema(f"{self.schema}, batch INT").option("basePath", self.path)
                .parquet(*[f"{self.path}/batch={k}" for k in known]))

    def last(self, before: int) -> DataFrame:
        """The rows, maybe none, of the last committed batch before ``before``, with their ``batch``."""
        known = [k for k in _committed(self.spark, self.path) if k < before]
        return self.read(before).where(F.col("batch") == max(known, default=-1))


class KeyedTable:
    """One row per key, of which each batch writes only those that it changed.

    Every ``merge_every`` batches the whole table is written instead, so a read never
    has to look at more than that many folders.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: Sequence[str], merge_every: int = 20):
        self.changes, self.merged = BatchLog(spark, f"{path}/changes", schema), BatchLog(spark, f"{path}/merged", schema)
        self.spark, self.keys, self.merge_every = spark, list(keys), merge_every

    def read(self, before: int | None = None) -> DataFrame:
        """The table as it stood before batch ``before``, or as it stands now."""
        base = max((k for k in _committed(self.spark, self.merged.path) if before is None or k < before), default=-1)
        rows = self.changes.read(before).where(F.col("batch") > base).unionByName(self.merged.read(before).where(F.col("batch") == base))
        values = [c for c in rows.columns if c not in (*self.keys, "batch")]
        last = F.max_by(F.struct(*values), "batch").alias("last")
        return rows.groupBy(*self.keys).agg(last).select(*self.keys, "last.*")

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Replace the rows of the keys in ``rows``."""
        self.changes.append(batch_id, rows)
        if batch_id % self.merge_every == self.merge_every - 1:
            self.merged.append(batch_id, self.read(batch_id + 1))


def start_batches(events: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
                  trigger: str = "10 seconds", available_now: bool = False) -> StreamingQuery:
    """Hand every micro-batch of ``events`` and its number to ``write``, every ``trigger`` or until the input ends."""
    writer = events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return run_available(writer) if available_now else writer.trigger(processingTime=trigger).start()
