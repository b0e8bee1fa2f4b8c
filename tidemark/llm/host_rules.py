"""Quality rules judged by host: a host's shrunk failure rates decide with the document's own counts.

Every text is counted whole.  Rules turn the counts into failures, failures are
summed by host, and each host's rate is drawn towards a beta prior that the spread
of all hosts gives, so that a few documents cannot condemn a small host.  A host
over the limit takes all of its documents with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shingles import text_slices
from tidemark.session import materialized

WINDOW_WORDS = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: What fails a document by itself.
BASE_RULES = {"short": "n_words < 20", "repeated": "100 * n_repeat_words > 30 * n_words"}
#: What only counts against the host: one such document may be a table, a poem or a listing.
HOST_RULES = {
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "lines": "n_dup_lines > 3 and 10 * n_dup_lines > n_words",
}
RULES = BASE_RULES | HOST_RULES
#: A host is rejected when it is expected to fail one rule in more than this share of its documents.
MAX_RATE = 0.5

_IN_WORD = np.ones(256, bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False
_IN_LINE = np.arange(256) != ord("\n")
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def _numbered(values: np.ndarray | pa.Array) -> np.ndarray:
    """A small number for each value, the same for equal ones."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _pieces(data: np.ndarray, inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, row and number of every run of ``inside`` bytes; runs end with their row, equal ones share a number."""
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]])))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    bounds = np.concatenate([[0], np.cumsum(ends - starts)])
    runs = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data[inside])])
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1, _numbered(runs)


def _repeated_words(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Which words lie in a window of eight that their row holds twice or more.

    Windows of two, four and eight words are numbered in turn, so equality is exact.
    """
    covered = np.zeros(len(words) + 1, np.int64)
    windows, size = words, 1
    while size < WINDOW_WORDS and len(windows) > size:
        windows = _numbered(windows[:-size] * (len(words) + 1) + windows[size:])
        size *= 2
    if size == WINDOW_WORDS:
        start = np.flatnonzero(rows[:len(windows)] == rows[size - 1:])
        found = _numbered(rows[start] * (len(words) + 1) + windows[start])
        start = start[np.bincount(found)[found] > 1] if len(found) else start
        np.add.at(covered, start, 1)
        np.add.at(covered, start + size, -1)
    return np.cumsum(covered[:-1]) > 0


def count_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of each text."""
    out = {name: np.zeros(len(texts), np.int64) for name in COUNTS}
    for first, data, offsets in text_slices(texts):
        size = len(offsets) - 1
        total = lambda rows, weights=None: np.bincount(rows, weights, size).astype(np.int64)
        in_word = _IN_WORD[data]
        starts, ends, rows, words = _pieces(data, in_word, offsets)
        upto = np.concatenate([[0], np.cumsum(in_word & _STARTS_CHARACTER[data])])
        lines, line_ends, line_rows, lines_by_text = _pieces(data, _IN_LINE[data], offsets)
        spoken = upto[line_ends] > upto[lines]
        line_rows, distinct = line_rows[spoken], np.unique(line_rows[spoken] * (len(lines) + 1) + lines_by_text[spoken])
        symbols = np.concatenate([[0], np.cumsum(_SYMBOL[data])])
        for name, count in {
            "n_words": total(rows), "word_chars": upto[offsets[1:]] - upto[offsets[:-1]],
            "n_symbols": symbols[offsets[1:]] - symbols[offsets[:-1]],
            "n_dup_lines": total(line_rows) - total(distinct // (len(lines) + 1)),
            "n_repeat_words": total(rows[_repeated_words(words, rows)]),
        }.items():
            out[name][first:first + size] = count
    return out


def document_counts(docs: DataFrame) -> DataFrame:
    """``(doc_id, source)`` and the ``COUNTS`` of every row of ``docs(doc_id, source, text)``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch["doc_id"], "source": batch["source"], **count_texts(batch["text"])})

    ids = docs.select("doc_id", "source").schema
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ids)
    return docs.select("doc_id", "source", "text").mapInArrow(count, columns + "".join(f", {name} long" for name in COUNTS))


def _prior(rates: DataFrame) -> DataFrame:
    """``(rule, mean, strength)``: the beta prior of each rule, from ``rates(rule, failed, n)`` of all hosts.

    Moments of the beta-binomial distribution.  The first pass weighs all hosts
    alike, the second by how much each one's rate tells given the first's result.
    """
    rate, prior = F.col("failed") / F.col("n"), None
    for _ in range(2):
        known = rates.withColumn("w", F.lit(1.0)) if prior is None else (
            rates.join(F.broadcast(prior), "rule").withColumn("w", F.expr("n / (1 + alike * (n - 1))")))
        sums = known.groupBy("rule").agg(
            F.sum("w").alias("w"), (F.sum(F.col("w") * rate) / F.sum("w")).alias("mean"), F.sum(F.col("w") * rate * rate).alias("squares"),
            F.sum(F.expr("w / n")).alias("w_n"), F.sum(F.expr("w * w")).alias("ww"), F.sum(F.expr("w * w / n")).alias("ww_n"))
        # The spread of rates that chance alone gives, and what each unit of likeness within hosts adds to it.
        prior = (sums.withColumn("chance", F.expr("w_n - ww_n / w")).withColumn("gain", F.expr("w - ww / w - chance"))
                 .withColumn("spread", F.expr("try_divide(squares - w * mean * mean, mean * (1 - mean))"))
                 .select("rule", "mean", F.expr("greatest(0.001D, least(0.999D, coalesce(try_divide(spread - chance, gain), 0.001D)))").alias("alike")))
    return prior.select("rule", "mean", (1 / F.col("alike") - 1).alias("strength"))


def host_verdicts(counted: DataFrame) -> DataFrame:
    """``(source, documents, rates, rejected)`` of every host in ``counted``, the result of :func:`document_counts`.

    ``rates`` maps each rule to the share of failing documents to expect of the host.
    """
    failures = counted.groupBy("source").agg(F.count("*").alias("n"), *[F.count_if(F.expr(rule)).alias(name) for name, rule in RULES.items()])
    rates = materialized(failures.select("source", "n", F.explode(F.create_map(*[c for name in RULES for c in (F.lit(name), F.col(name))]))
                                         .alias("rule", "failed")), "host_failures")
    shrunk = rates.join(F.broadcast(_prior(rates)), "rule").withColumn("rate", F.expr("(failed + mean * strength) / (n + strength)"))
    return shrunk.groupBy("source").agg(F.max("n").alias("documents"), F.map_from_entries(F.collect_list(F.struct("rule", "rate"))).alias("rates"),
                                        (F.max("rate") > MAX_RATE).alias("rejected"))


def _any(rules: dict[str, str]) -> Column:
    return F.expr(" or ".join(f"({rule})" for rule in rules.values()))


def judged_documents(docs: DataFrame) -> DataFrame:
    """Every row's counts, ``base_failed``, ``kept`` and its host's ``host_rates``, for ``docs(doc_id, source, text)``.

    A document is kept if it passes the base rules and its host is not rejected.
    A null text has no words and fails.  Rows without a source share one host, and
    repeated rows count as often as they stand there.  Other columns are ignored,
    and an empty table gives an empty one.
    """
    counted = materialized(document_counts(docs), "document_counts")
    hosts = materialized(host_verdicts(counted).select(F.col("source").alias("host"), F.col("rates").alias("host_rates"), "rejected"), "host_verdicts")
    base = _any(BASE_RULES)
    return (counted.join(hosts, F.expr("source <=> host"))
            .select("doc_id", *COUNTS, base.alias("base_failed"), (~base & ~F.col("rejected")).alias("kept"), "source", "host_rates"))


def host_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule counts of every document and whether its own counts and its host's record keep it."""
    return judged_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
