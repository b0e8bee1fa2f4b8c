"""Row files: rows written as text lines to rolling part files and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.codecs import JSON_OPTIONS


def write_text_rows(df: DataFrame, path: str, max_records_per_file: int = 100_000, mode: str = "overwrite") -> None:
    """Write each row as one JSON text line; a part file rolls after ``max_records_per_file`` rows."""
    (df.select(F.to_json(F.struct(*df.columns), JSON_OPTIONS).alias("value"))
       .write.mode(mode).option("maxRecordsPerFile", max_records_per_file).text(path))


def read_text_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read back rows written by :func:`write_text_rows`."""
    return spark.read.text(path).select(F.from_json("value", schema).alias("r")).select("r.*")
