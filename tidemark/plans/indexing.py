"""Indexing string-map documents as bulk index actions.

Each accepted document becomes a pair of lines, an action
``{"index": {"_index": ..., "_id": ...}}`` and its source object, written to
part files whose size ``max_actions`` bounds (the bulk size).  Later
emissions of an id replace earlier ones, so the written state per
``(index, id)`` is the document with the largest sequence number and a
version counting its emissions.  Rejected documents go to a quarantine
folder with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import run_dir
from tidemark.sources.tables import read_table


def latest_documents(docs: DataFrame, index: Column, key: str) -> DataFrame:
    """One row per ``(index, doc_id)``: the latest document as JSON and the number of emissions."""
    return (docs.select(index.alias("index"), F.col("doc")[key].alias("doc_id"), "doc", "doc_seq")
                .groupBy("index", "doc_id")
                .agg(F.to_json(F.max_by("doc", "doc_seq")).alias("source"), F.count(F.lit(1)).alias("version")))


def bulk_lines(latest: DataFrame) -> DataFrame:
    action = F.to_json(F.struct(F.struct(F.col("index").alias("_index"), F.col("doc_id").alias("_id")).alias("index")))
    return latest.select("index", F.concat_ws("\n", action, F.col("source")).alias("value"))


def _write(spark: SparkSession, job: str, latest: DataFrame, rejected: DataFrame, by_index: bool, max_actions: int) -> str:
    out = run_dir(spark, job)
    lines = bulk_lines(latest)
    if not by_index:
        lines = lines.select("value")
    writer = lines.write.mode("overwrite").option("maxRecordsPerFile", max_actions)
    if by_index:
        writer = writer.partitionBy("index")
    writer.text(f"{out}/bulk")
    rejected.write.mode("overwrite").parquet(f"{out}/quarantine")
    latest.write.mode("overwrite").parquet(f"{out}/state")
    return out


def doc_index_static(spark: SparkSession, sf_dir: str, index: str = "foo", key: str = "id",
                     max_actions: int = 1000) -> DataFrame:
    """Index every document with a ``key`` into the fixed ``index``; returns the indexed state."""
    docs = read_table(spark, sf_dir, "index_docs")
    has_key = F.col("doc")[key].isNotNull()
    latest = latest_documents(docs.where(has_key), F.lit(index), key)
    rejected = docs.where(~has_key).withColumn("reason", F.lit("missing_id"))
    out = _write(spark, "doc_index_static", latest, rejected, by_index=False, max_actions=max_actions)
    return spark.read.parquet(f"{out}/state")


def index_rejection(doc: Column, index_field: str, key: str) -> Column:
    """Why a document cannot be indexed by its ``index_field``, or NULL."""
    name = doc[index_field]
    return (F.when(doc[key].isNull(), F.lit("missing_id"))
             .when(name.isNull(), F.lit("missing_index"))
             .when(name == F.lit(""), F.lit("empty_index"))
             .when(name != F.lower(name), F.lit("upper_case_index")))


def doc_index_dynamic(spark: SparkSession, sf_dir: str, index_field: str = "name", key: str = "id",
                      max_actions: int = 1000) -> DataFrame:
    """Index documents into the index named by their ``index_field``; one folder of bulk files per index."""
    docs = read_table(spark, sf_dir, "index_docs").withColumn("reason", index_rejection(F.col("doc"), index_field, key))
    latest = latest_documents(docs.where(F.col("reason").isNull()), F.col("doc")[index_field], key)
    out = _write(spark, "doc_index_dynamic", latest, docs.where(F.col("reason").isNotNull()), by_index=True,
                 max_actions=max_actions)
    return spark.read.parquet(f"{out}/state")
