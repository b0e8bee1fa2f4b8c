"""Benchmark decontamination: shared words and word pairs find candidates, local alignment scores them.

The Smith-Waterman recurrence over words scores how much of a test item a text
repeats, so replaced, inserted and dropped words lower the score instead of hiding
the copy.  A text is aligned wherever it can reach the wanted score at all: a score
bounds the number of edits, and so from below the words and the pairs of
neighbouring words that a copy shares with its item.  Nothing is left out for being
frequent, and the result is that of aligning every text with every item.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shingles import runs, text_words

#: Bytes of items sent to the workers at once; a larger benchmark is searched in several passes.
BYTES_PER_PASS = 8 << 20
#: Alignment scores: a matching word adds 1, a replaced, inserted or dropped one takes this.
PENALTY = 0.5
MIN_SCORE = 0.6
#: Keeps rounding from turning a bound that is just met into one that is missed.
_ROUNDING = 1e-6


def alignment_score(item: np.ndarray, text: np.ndarray, penalty: float = PENALTY) -> float:
    """The best local alignment of ``item`` within ``text``, as a share of the item's length.

    One row of the Smith-Waterman table at a time; gaps along the row are
    resolved by a running maximum.
    """
    if not len(item) or not len(text):
        return 0.0
    slope = penalty * np.arange(1, len(text) + 1)
    row, best = np.zeros(len(text) + 1), 0.0
    for word in item:
        step = np.maximum(row[:-1] + np.where(text == word, 1.0, -penalty), row[1:] - penalty)
        row[1:] = np.maximum.accumulate(np.maximum(step, 0.0) + slope) - slope
        best = max(best, float(row.max()))
    return best / len(item)


class _Items(NamedTuple):
    """Test items, and an index from seeds to the items that hold them.

    Seeds are pairs of neighbouring words, or single words for items so short that
    a copy need not keep a pair.  ``owners`` lists an item once for each place of
    the seed in it; those of seed ``k`` start at ``first[k]``.  A copy of an item
    shares at least ``least`` of its seeds.
    """

    ids: list[int]
    words: list[np.ndarray]
    seeds: np.ndarray
    first: np.ndarray
    owners: np.ndarray
    least: np.ndarray


def _index(ids: list[int], texts: pa.Array, min_score: float) -> _Items:
    words = [own for _, own in text_words(texts, punctuation=False)]
    sizes = np.array([len(own) for own in words], float)
    # With M words matched there are at most (M - min_score * size) / PENALTY edits, each of which parts one pair.
    pairs = sizes - 1 - (1 - min_score) * sizes / PENALTY
    least = np.where(pairs > _ROUNDING, pairs, min_score * sizes) - _ROUNDING
    seeds = [runs(own, 2 if many > _ROUNDING else 1) for own, many in zip(words, pairs, strict=True)]
    owners = np.repeat(np.arange(len(words)), [len(own) for own in seeds])
    known, at = np.unique(np.concatenate(seeds), return_inverse=True)
    return _Items(ids, words, known, np.searchsorted(np.sort(at), np.arange(len(known) + 1)), owners[np.argsort(at, kind="stable")], least)


def _candidates(text: np.ndarray, items: _Items) -> np.ndarray:
    """Indices of the items of which ``text`` holds enough seeds."""
    own = np.concatenate([runs(text, 1), runs(text, 2)])
    place = np.minimum(np.searchsorted(items.seeds, own), len(items.seeds) - 1)
    place = np.unique(place[items.seeds[place] == own])
    count = items.first[place + 1] - items.first[place]
    at = np.arange(count.sum()) + np.repeat(items.first[place] - np.cumsum(count) + count, count)
    found, shared = np.unique(items.owners[at], return_counts=True)
    return found[shared >= items.least[found]]


def copy_score(item: np.ndarray, text: np.ndarray, min_score: float) -> float:
    """The alignment score of ``item`` within ``text`` if it reaches ``min_score``, else some lower value.

    Only the stretches of the text are aligned that share enough words and pairs with the item.
    """
    size = len(item)
    span = int(np.ceil(size + (1 - min_score) * size / PENALTY))
    shared = np.isin(text, item)
    pairs = np.append(np.isin(runs(text, 2), runs(item, 2)), False)
    ends = np.minimum(np.arange(len(text)) + span, len(text))
    matched, kept = (np.concatenate([[0], np.cumsum(x)]) for x in (shared, pairs))
    matched, kept = np.minimum(matched[ends] - matched[:-1], size), kept[ends] - kept[:-1]
    start = np.flatnonzero(shared & (matched >= min_score * size - _ROUNDING)
                           & (kept + (1 / PENALTY - 1) * matched >= min_score * size / PENALTY - 1 - _ROUNDING))
    if not len(start):
        return 0.0
    apart = np.flatnonzero(start[1:] > ends[start[:-1]]) + 1
    return max(alignment_score(item, text[part[0]:ends[part[-1]]]) for part in np.split(start, apart))


def _search(docs: DataFrame, items: _Items, min_score: float) -> DataFrame:
    """``(doc_id, item_id, score)`` of the copies of ``items``."""
    sought = docs.sparkSession.sparkContext.broadcast(items)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = sought.value
        for batch in batches:
            rows, found, scores = [], [], []
            for row, text in text_words(batch.column("text"), punctuation=False):
                for k in _candidates(text, items):
                    score = copy_score(items.words[k], text, min_score)
                    if score >= min_score:
                        rows.append(row)
                        found.append(items.ids[k])
                        scores.append(score)
            yield pa.record_batch({"doc_id": batch.column("doc_id").take(pa.array(rows, pa.int64())).cast(pa.int64()),
                                   "item_id": pa.array(found, pa.int64()), "score": pa.array(scores, pa.float64())})

    return docs.select("doc_id", "text").mapInArrow(find, "doc_id long, item_id long, score double")


def benchmark_copies(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``(doc_id, item_id, score)``: the test items that each document repeats, exactly or edited.

    ``docs(doc_id, text)`` are searched whole for ``items(item_id, text)``.  Case and
    ASCII punctuation are ignored.  ``score`` is the best alignment's score as a
    share of the item's own; every pair that reaches ``min_score``, which is over 0,
    is found, whatever the item's length.  Rows without text or id, and empty
    tables, give no row.
    """
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    docs = docs.where("doc_id is not null and text is not null")
    passes = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BYTES_PER_PASS)
    # An empty table that no Python worker has to be started for.
    found = docs.sparkSession.range(0).select(F.col("id").alias("doc_id"), F.col("id").alias("item_id"), F.lit(0.0).alias("score"))
    for part in range(passes):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).toArrow()
        index = _index(own["item_id"].to_pylist(), own["text"], min_score)
        if len(index.seeds):
            found = found.unionByName(_search(docs, index, min_score))
    return found.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that repeat items of the benchmark, with the item and the alignment score."""
    return benchmark_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
