"""Word counting jobs: batch counts, running (keyed reduce) counts and changelogs.

Tokens are runs of non-whitespace (Unicode White_Space plus U+001C..U+001F),
kept with case, punctuation and accents.  Frequent words are hot keys, so
counts combine map-side and running counts use the chunked scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import tokens
from tidemark.operators.lookup import lookup
from tidemark.operators.scan import auto_seq_chunk, null_safe_key, prefix_aggregate
from tidemark.session import materialized, run_dir
from tidemark.sources.files import read_text_rows, write_text_rows
from tidemark.sources.sinks import declare_table
from tidemark.sources.tables import read_table

# CSV options of line tables: every value quoted with doubled inner quotes,
# nothing trimmed, records may span lines.  No text stands for NULL but the empty
# one, which holds no word either.
LINE_CSV_OPTIONS = {"escape": '"', "quoteAll": "true", "ignoreLeadingWhiteSpace": "false",
                    "ignoreTrailingWhiteSpace": "false", "emptyValue": "", "multiLine": "true"}


def word_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(word, count)`` over all lines."""
    return (lines.select(F.explode(tokens(line_col)).alias("word"))
                 .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def file_word_count(spark: SparkSession, sf_dir: str, max_records_per_file: int = 100_000) -> DataFrame:
    """Count words over every line of the text files; the counts are written as rolling text part files."""
    counts = word_counts(read_table(spark, sf_dir, "text_lines"))
    out = run_dir(spark, "file_word_count")
    write_text_rows(counts, out, max_records_per_file)
    return read_text_rows(spark, out, "word STRING, count BIGINT")


def text_file_word_count(spark: SparkSession, path: str) -> DataFrame:
    """Count words of a fixed set of text files, one record per line."""
    return word_counts(spark.read.text(path), "value")


def token_occurrences(lines: DataFrame) -> DataFrame:
    """``(line_id, pos, word)``: every token with its 1-based position in its line."""
    return (lines.select("line_id", F.posexplode(tokens("line")).alias("p", "word"))
                 .select("line_id", (F.col("p") + 1).cast("int").alias("pos"), "word"))


def word_count_changelog(lines: DataFrame) -> DataFrame:
    """Changes of the running word counts in ``(line_id, pos)`` order.

    A word's first occurrence is ``INSERT`` with count 1; each later one is a
    ``DELETE`` of the previous count and an ``INSERT`` of the new one.
    """
    occ = token_occurrences(lines)
    occ = occ.withColumn("_chunk", auto_seq_chunk(occ, "line_id"))
    counted = prefix_aggregate(occ, ["word"], "_chunk", ["line_id", "pos"], [("cnt", "count", F.lit(1))])
    c = F.col("cnt")

    def row(t: str, v):
        return F.struct(F.lit(t).alias("type"), v.cast("bigint").alias("cnt"))

    changes = F.when(c == 1, F.array(row("INSERT", c))).otherwise(F.array(row("DELETE", c - 1), row("INSERT", c)))
    return counted.select("line_id", "pos", "word", F.inline(changes)).select("line_id", "pos", "type", "word", "cnt")


def change_events(changes: DataFrame) -> DataFrame:
    """Changelog rows as JSON change events ``{"data":[{"word":..,"cnt":..}],"type":..}``."""
    return changes.select(F.to_json(F.struct(F.array(F.struct("word", "cnt")).alias("data"), "type")).alias("value"))


def csv_word_count_changelog(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word-count changelog of a CSV line table declared by name; change events are appended to files.

    ``csv_dir`` holds CSV files of ``line_id,line``.  The events are JSON text lines
    under ``out_dir``; the changes themselves are returned.
    """
    table = declare_table(spark, "text_lines_csv", "line_id BIGINT, line STRING", csv_dir, fmt="csv",
                          options=LINE_CSV_OPTIONS)
    changes = materialized(word_count_changelog(spark.table(table)), "word_changes")
    change_events(changes).write.mode("append").text(out_dir or run_dir(spark, "csv_word_count_changelog"))
    return changes


def words_of_ids(word_ids: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Each generated id with its dictionary word (NULL for a NULL or unknown id)."""
    return lookup(word_ids, dictionary, "word_id", "word")


def rolling_word_reduce(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every generated id in order, the running count of its word; written as rolling text files."""
    ids = read_table(spark, sf_dir, "word_ids")
    words = words_of_ids(ids, read_table(spark, sf_dir, "word_dictionary"))
    keyed = words.select("gen_id", "word", null_safe_key("word").alias("_key"))
    keyed = keyed.withColumn("_chunk", auto_seq_chunk(keyed, "gen_id"))
    counted = prefix_aggregate(keyed, ["_key"], "_chunk", ["gen_id"], [("count", "count", F.lit(1))])
    out = run_dir(spark, "rolling_word_reduce")
    write_text_rows(counted.select("gen_id", "word", "count"), out)
    return read_text_rows(spark, out, "gen_id BIGINT, word STRING, count BIGINT")
