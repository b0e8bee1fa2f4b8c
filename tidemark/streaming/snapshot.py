"""A per-user state table upserted after every micro-batch, without a table format.

The table ``(bucket, user_id, abnormal_count, last_ingest_time, last_event_id)``
is partitioned by ``bucket = pmod(xxhash64(user_id), buckets)``.  A batch
reads the old rows of the buckets it touches (partition pruning), merges its
users' new counters into them, and overwrites just those bucket partitions
(dynamic partition overwrite).  Events at or before a user's stored arrival
position are skipped, so replaying a batch leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.scan import auto_time_chunk, drop_copies, prefix_aggregate
from tidemark.operators.streaks import with_streaks
from tidemark.plans.alerts import ARRIVAL, abnormal_changes
from tidemark.session import materialized

STATE_COLUMNS = "bucket INT, user_id STRING, abnormal_count INT, last_ingest_time TIMESTAMP, last_event_id BIGINT"


def bucket_of(user: str = "user_id", buckets: int = 64):
    return F.pmod(F.xxhash64(user), F.lit(buckets)).cast("int")


def read_state(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STATE_COLUMNS).parquet(path)


def merge_batch(spark: SparkSession, batch: DataFrame, state_path: str, buckets: int = 64,
                first: bool = False) -> DataFrame:
    """New contents of the buckets touched by ``batch``: old rows merged with the batch's counters."""
    events = drop_copies(batch.where(F.col("user_id").isNotNull())
                              .select("user_id", "event_id", "ingest_time", "is_abnormal"), "event_id")
    events = events.withColumn("bucket", bucket_of("user_id", buckets))
    old = None if first else read_state(spark, state_path)
    if old is not None:
        touched = [r.bucket for r in events.select("bucket").distinct().collect()]
        old = old.where(F.col("bucket").isin(touched))
        pos = old.select("user_id", F.col("last_ingest_time").alias("_lt"), F.col("last_event_id").alias("_le"))
        events = (events.join(pos, "user_id", "left")
                        .where(F.col("_lt").isNull() | (F.col("ingest_time") > F.col("_lt"))
                               | ((F.col("ingest_time") == F.col("_lt")) & (F.col("event_id") > F.col("_le"))))
                        .drop("_lt", "_le"))
    # A written table lets both branches of the scan share one shuffle of the batch.
    events = materialized(events, "state_batch").where(F.col("user_id").isNotNull())
    s = with_streaks(events, "user_id", ["ingest_time", "event_id"], F.col("is_abnormal"),
                     auto_time_chunk(events, "ingest_time"), keep=["is_abnormal", "bucket"])
    last = F.max_by(F.struct("streak", "ingest_time", "event_id"), F.struct("ingest_time", "event_id"))
    fresh = s.groupBy("bucket", "user_id").agg(
        last.alias("l"), F.count(F.when(~F.coalesce(F.col("is_abnormal"), F.lit(False)), 1)).alias("resets"))
    if old is None:
        return fresh.select("bucket", "user_id", F.col("l.streak").alias("abnormal_count"),
                            F.col("l.ingest_time").alias("last_ingest_time"), F.col("l.event_id").alias("last_event_id"))
    merged = fresh.join(old.select("user_id", F.col("abnormal_count").alias("_old")), "user_id", "left")
    count = F.col("l.streak") + F.when(F.col("resets") == 0, F.coalesce(F.col("_old"), F.lit(0))).otherwise(0)
    updated = merged.select("bucket", "user_id", count.cast("int").alias("abnormal_count"),
                            F.col("l.ingest_time").alias("last_ingest_time"), F.col("l.event_id").alias("last_event_id"))
    kept = old.join(updated.select("user_id"), "user_id", "left_anti").select(*updated.columns)
    return kept.unionByName(updated)


def upsert_batch(spark: SparkSession, batch: DataFrame, state_path: str, buckets: int = 64) -> None:
    """Upsert one batch of events into the state table at ``state_path``."""
    first = not exists(spark, state_path)
    rows = merge_batch(spark, batch, state_path, buckets, first)
    overwrite_buckets(rows, state_path)


def overwrite_buckets(rows: DataFrame, path: str) -> None:
    """Replace the bucket partitions present in ``rows`` (one file per bucket), leaving the others."""
    (rows.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(path))


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def start_state_upsert(events: DataFrame, state_path: str, checkpoint: str, buckets: int = 64,
                       available_now: bool = False, trigger_interval: str = "10 seconds"):
    """Stream ``events`` and upsert the per-user counter table after each micro-batch."""
    spark = events.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(spark, batch, state_path, buckets)

    writer = events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=trigger_interval).start()


COUNT_STATE_COLUMNS = "bucket INT, user_id STRING, abnormal_count BIGINT, last_ingest_time TIMESTAMP, last_event_id BIGINT"


def changelog_batch(spark: SparkSession, batch: DataFrame, state_path: str, buckets: int = 64) -> tuple[DataFrame, DataFrame]:
    """Change rows of one batch and the new state rows of the buckets it touches.

    Each user's count continues from the state table; events at or before the
    user's stored arrival position are skipped.
    """
    events = drop_copies(batch.where(F.col("user_id").isNotNull())
                              .select("user_id", "event_id", "ingest_time", "is_abnormal"), "event_id")
    events = events.withColumn("bucket", bucket_of("user_id", buckets))
    old = None
    if exists(spark, state_path):
        touched = [r.bucket for r in events.select("bucket").distinct().collect()]
        old = spark.read.schema(COUNT_STATE_COLUMNS).parquet(state_path).where(F.col("bucket").isin(touched))
        pos = old.select("user_id", F.col("last_ingest_time").alias("_lt"), F.col("last_event_id").alias("_le"),
                         F.col("abnormal_count").alias("_base"))
        events = (events.join(pos, "user_id", "left")
                        .where(F.col("_lt").isNull() | (F.col("ingest_time") > F.col("_lt"))
                               | ((F.col("ingest_time") == F.col("_lt")) & (F.col("event_id") > F.col("_le"))))
                        .drop("_lt", "_le"))
    else:
        events = events.withColumn("_base", F.lit(None).cast("bigint"))
    events = events.withColumn("_chunk", auto_time_chunk(events, "ingest_time"))
    counted = prefix_aggregate(events, ["user_id"], "_chunk", ARRIVAL,
                               [("_n", "count", F.when(F.col("is_abnormal"), 1))])
    counted = counted.withColumn("abnormal_count", F.col("_n") + F.coalesce(F.col("_base"), F.lit(0)))
    changes = abnormal_changes(counted)
    last = F.max_by(F.struct("abnormal_count", "ingest_time", "event_id"), F.struct(*ARRIVAL))
    fresh = counted.groupBy("bucket", "user_id").agg(last.alias("l")).select(
        "bucket", "user_id", F.col("l.abnormal_count").alias("abnormal_count"),
        F.col("l.ingest_time").alias("last_ingest_time"), F.col("l.event_id").alias("last_event_id"))
    if old is None:
        return changes, fresh
    kept = old.join(fresh.select("user_id"), "user_id", "left_anti").select(*fresh.columns)
    return changes, kept.unionByName(fresh)


def start_abnormal_changelog(events: DataFrame, out: str, buckets: int = 64, available_now: bool = False,
                             trigger_interval: str = "10 seconds"):
    """Append the per-user abnormal-count changelog to ``out/changes`` as the stream progresses.

    Per micro-batch, the change rows are written to ``changes/batch=<id>`` only
    if that folder holds no committed output yet, and then the per-user
    counts are upserted into ``out/state``.  A batch replayed after a failure
    therefore keeps the changes first committed for it, and the upsert,
    which skips events already applied, changes nothing twice.
    """
    spark = events.sparkSession
    state = f"{out}/state"

    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{out}/changes/batch={batch_id}"
        changes, new_state = changelog_batch(spark, batch, state, buckets)
        if not exists(spark, f"{target}/_SUCCESS"):
            changes.write.mode("overwrite").parquet(target)
        overwrite_buckets(new_state, state)

    writer = events.writeStream.foreachBatch(write).option("checkpointLocation", f"{out}/checkpoint")
    if available_now:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=trigger_interval).start()
