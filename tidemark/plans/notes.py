"""Jobs over short free-text notes: fan-out to several sinks and mixed steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import run_dir
from tidemark.sources.sinks import declare_table
from tidemark.sources.tables import read_table


def fan_out(df: DataFrame, routes: dict[str, Column]) -> DataFrame:
    """Tag each row with every route whose predicate holds (a row may take several, or none)."""
    tags = F.filter(F.array(*[F.when(pred, F.lit(name)) for name, pred in routes.items()]), lambda t: t.isNotNull())
    return df.select(F.explode(tags).alias("sink"), *df.columns)


def notes_multi_sink(spark: SparkSession, sf_dir: str, t: int = 100_000, word: str = "Stream") -> DataFrame:
    """Feed sink ``first`` (id <= t) and sink ``second`` (data contains ``word``) from one read of the notes.

    Both sinks are written by one partitioned write, so the notes are read
    once; each sink is its own folder behind a declared table, and the
    overwrite commit makes a retried job leave no doubled rows.
    """
    notes = read_table(spark, sf_dir, "notes")
    routed = fan_out(notes, {"first": F.col("id") <= t,
                             "second": F.coalesce(F.col("data").contains(word), F.lit(False))})
    out = run_dir(spark, "notes_multi_sink")
    routed.write.mode("overwrite").partitionBy("sink").parquet(out)
    first = declare_table(spark, "notes_first", "id BIGINT, data STRING", f"{out}/sink=first")
    second = declare_table(spark, "notes_second", "id BIGINT, data STRING", f"{out}/sink=second")
    return (spark.table(first).select(F.lit("first").alias("sink"), "id", "data")
            .unionByName(spark.table(second).select(F.lit("second").alias("sink"), "id", "data")))


def note_length_add(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each note with ``total = id + number of code points in data`` (NULL data gives NULL)."""
    notes = read_table(spark, sf_dir, "notes")
    return notes.withColumn("total", F.col("id") + F.char_length("data"))
