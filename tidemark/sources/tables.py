"""Declared schemas of the input tables and readers for them.

Reading with a declared schema (instead of inferring it) keeps a job's plan
stable when files change and lets Spark prune columns and push filters into
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "user_events": (
        "event_id BIGINT, user_id STRING, is_abnormal BOOLEAN, event_type STRING, "
        "event_time TIMESTAMP, ingest_time TIMESTAMP, source_task INT, amount DOUBLE, attrs STRING"
    ),
    "contacts": "id BIGINT, data STRING",
    "contact_ages": "id BIGINT, age BIGINT",
    "price_ticks": "tick_id BIGINT, ts TIMESTAMP, name STRING, price FLOAT",
    "text_lines": "line_id BIGINT, file_name STRING, line_no INT, line STRING",
    "word_ids": "gen_id BIGINT, gen_time TIMESTAMP, word_id INT",
    "word_dictionary": "word_id INT, word STRING",
    "topic_messages": (
        "topic STRING, partition INT, offset BIGINT, msg_key STRING, value BINARY, publish_time TIMESTAMP"
    ),
    "index_docs": "doc_seq BIGINT, doc MAP<STRING, STRING>, emitted_at TIMESTAMP",
    "notes": "id BIGINT, data STRING",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of table ``name`` (one Parquet file or folder) under ``folder``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of table ``name`` stored as ``folder/name.parquet``, one file or a folder of part files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return stream_parts(spark, table_path(folder, name), name, max_files_per_trigger)
    reader = spark.readStream.schema(SCHEMAS[name]).option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_parts(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a landing folder of Parquet part files holding table ``name``.

    New files are picked up once each, oldest first; the query's checkpoint
    records which files were read, so a restart resumes after them.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
