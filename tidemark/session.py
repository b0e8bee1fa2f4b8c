"""Spark session and working-folder helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

STATE_STORE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str = "local[*]", app: str = "tidemark", shuffle_partitions: int = 8,
                  **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, Arrow and RocksDB state.

    On a cluster pass the real master and a shuffle-partition count sized so a
    partition fits an executor's memory (roughly input bytes / 128 MB).
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", STATE_STORE_PROVIDER)
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the cluster's ``spark.checkpoint.dir`` (or the SparkContext checkpoint
    folder).  Only a local-mode session without one gets a fresh temporary
    folder; a cluster session without one is a configuration error, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder (HDFS, S3, ...)")
    base = tempfile.mkdtemp(prefix="tidemark-")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/tidemark/{job}/{uuid.uuid4().hex}"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Make new streaming queries keep state in RocksDB, which keyed stateful processors need.

    The provider is recorded in each query's checkpoint when it first starts,
    so queries already running or restarted from older checkpoints keep theirs.
    """
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", "") != STATE_STORE_PROVIDER:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE_PROVIDER)


def materialized(df, name: str):
    """``df`` written as a Parquet table under a fresh folder of the shared folder, read back.

    Later stages read the written rows instead of recomputing their lineage,
    so a lost executor costs only the stages after it, and a plan that reads
    the rows twice can share one shuffle of them (Parquet scans of one folder
    are recognised as the same input).
    """
    path = run_dir(df.sparkSession, f"materialized/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
