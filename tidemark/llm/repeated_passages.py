"""Removes every byte covered by a long string that also starts somewhere else.

Each string of ``LENGTH`` bytes picks one of the grams within it, the one with the
smallest hash, so equal strings pick equal grams.  Neighbouring strings mostly pick
the same one and form a run; only runs whose gram recurs can hold repeats.  Runs with
equal bytes are repeats as a whole.  Where runs share a gram but differ, at the ends
of a repeat, their strings are compared one by one, once for each distinct run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.scratch import Scratch
from tidemark.llm.shingles import mix, text_slices
from tidemark.session import materialized

LENGTH, GRAM = 400, 200
_U = np.uint64
_BYTES = mix(np.arange(1, 257, dtype=_U) * _U(0xD6E8FEB86659FD93))
_BASE = _U(0x9E3779B97F4A7C15)
_INVERSE = _U(pow(int(_BASE), -1, 1 << 64))
RUNS = "doc_id long, gram long, run long, start long, last long"


class _Hashes:
    """Hashes of any substring of one text."""

    def __init__(self, data: np.ndarray):
        power = np.full(len(data) + 1, _BASE, _U)
        power[0] = 1
        np.multiply.accumulate(power, out=power)
        self.sums = np.zeros(len(data) + 1, _U)
        np.cumsum(_BYTES[data] * power[:-1], out=self.sums[1:])
        self.inverse = np.full(len(data) + 1, _INVERSE, _U)
        self.inverse[0] = 1
        np.multiply.accumulate(self.inverse, out=self.inverse)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(_U))


def runs_of(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(gram, run, start, last)``: runs of string starts that pick the same gram, with the hash of their bytes."""
    if len(data) < LENGTH:
        return (np.zeros(0, _U),) * 2 + (np.zeros(0, np.int64),) * 2
    hashes = _Hashes(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = hashes.of(at, at + GRAM)
    # The smallest hash first, then the leftmost; the minimum over a window doubles in width.
    low = (grams & _U(0xFFFFFFFF00000000)) | at.astype(_U)
    width, span = 1, LENGTH - GRAM + 1
    while 2 * width <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[:len(data) - LENGTH + 1], low[span - width:])
    picked = (low & _U(0xFFFFFFFF)).astype(np.int64)
    start = np.flatnonzero(np.diff(picked, prepend=-1))
    last = np.append(start[1:] - 1, len(picked) - 1)
    place = mix((picked[start] - start).astype(_U) * _BASE)
    return grams[picked[start]], hashes.of(start, last + LENGTH) ^ place, start, last


def _texts(batch: pa.RecordBatch, column: str = "text") -> Iterator[np.ndarray]:
    for _, data, offsets in text_slices(batch.column(column)):
        yield from (data[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True))


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, batch.num_rows, 500):
            part = batch.slice(k, 500)
            found = [runs_of(data) for data in _texts(part)]
            ids = np.repeat(np.arange(part.num_rows), [len(f[0]) for f in found])
            gram, run, start, last = (np.concatenate(c) for c in zip(*found, strict=True))
            yield pa.record_batch({"doc_id": part.column("doc_id").cast(pa.int64()).take(pa.array(ids)), "gram": gram.view(np.int64),
                                   "run": run.view(np.int64), "start": start, "last": last})


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each string of the given runs of a text."""
    for batch in batches:
        for k, data in enumerate(_texts(batch)):
            hashes = _Hashes(data)
            for r in batch.column("runs")[k].as_py():
                at = np.arange(r["start"], min(r["last"], len(data) - LENGTH) + 1)
                found = hashes.of(at, at + LENGTH).view(np.int64)
                yield pa.record_batch({"doc_id": pa.array([batch.column("doc_id")[k].as_py()] * len(at), pa.int64()), "start": at, "string": found})


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for k, data in enumerate(_texts(batch)):
            edges = np.zeros(len(data) + 1, np.int64)
            for r in batch.column("ranges")[k].as_py() or []:
                edges[min(r["start"], len(data))] += 1
                edges[min(r["last"] + LENGTH, len(data))] -= 1
            gone = np.cumsum(edges[:-1]) > 0
            spans = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
            rows.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
        size, removed, spans, kept = zip(*rows, strict=True) if rows else ((),) * 4
        yield pa.record_batch({
            "doc_id": batch.column("doc_id").cast(pa.int64()), "n_bytes": pa.array(size, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
            "n_spans": pa.array(spans, pa.int64()), "kept": pa.array(kept, pa.binary()),
            "kept_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in kept], pa.string())})


def without_repeats(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept, kept_sha256)`` for every row of ``docs(doc_id, text)``.

    A string counts as repeated when it starts at two places, in one text or in
    two, and all its places are removed.  A null text is empty.  Rows without a
    ``doc_id`` are compared but keep their text, as their places cannot be told apart.
    Rows that share a ``doc_id`` are one document: what is removed from one of them is
    removed at the same place in all.
    """
    texts = docs.select("doc_id", "text")
    runs = Scratch(texts.mapInArrow(_find_runs, RUNS), "text_runs")
    kinds = Scratch(runs.rows.groupBy("gram", "run").agg(F.count("*").alias("places"), F.min(F.struct("doc_id", "start", "last")).alias("first")), "run_kinds")
    whole = materialized(runs.rows.join(kinds.rows.where("places > 1").select("gram", "run"), ["gram", "run"]).select("doc_id", "start", "last"), "whole_runs")
    runs.remove()
    mixed = kinds.rows.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1").select("gram")
    asked = (kinds.rows.join(mixed, "gram").select("first.*", "places").where("doc_id is not null").groupBy("doc_id")
             .agg(F.collect_list(F.struct("start", "last")).alias("runs")))
    strings = Scratch(texts.join(asked.hint("shuffle_hash"), "doc_id").select("doc_id", "text", "runs")
                      .mapInArrow(_strings, "doc_id long, start long, string long"), "run_strings")
    kinds.remove()
    again = strings.rows.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    parts = strings.rows.join(again, "string").select("doc_id", "start", F.col("start").alias("last"))
    ranges = materialized(whole.unionByName(parts).groupBy("doc_id").agg(F.collect_set(F.struct("start", "last")).alias("ranges")), "repeated_ranges")
    strings.remove()
    return (texts.join(ranges.hint("shuffle_hash"), "doc_id", "left").select("doc_id", "text", "ranges")
            .mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the passages that recur."""
    return without_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("kept")
