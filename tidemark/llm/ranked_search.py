"""Ranked lexical search: the best documents for each item, by a dual-tree search that leaves nothing out.

Documents become vectors of the items' terms.  Each task arranges its vectors in a
tree whose nodes hold the highest value of every term below them, and the items in
one whose nodes hold all terms below them.  The product of two nodes bounds every
score between their members, so a pair of nodes is dropped with all that it holds as
soon as its bound is under the weakest of the scores that its items already keep.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.shingles import text_slices, text_words, word_bounds, word_hashes
from tidemark.session import materialized

TOP = 50
#: Bytes of items searched for at once; more items are searched for in several passes.
BYTES_PER_PASS = 8 << 20
#: Members of a node, in items and in documents, and levels above the single item or document.
ITEM_FANOUT, DOC_FANOUT, LEVELS = 16, 32, 2
#: One document in so many is searched first; the scores found there are the bar for all others.
FIRST_SHARE = 64


class _Items(NamedTuple):
    """A block of items: ``terms`` are the hashes of all their terms, ``own[i]`` the places of item ``i``'s in them."""

    terms: np.ndarray
    own: list[np.ndarray]


class _Search(NamedTuple):
    """What a task needs: each item's terms, the weight of every term, the documents and terms of the corpus, and each item's bar."""

    own: list[np.ndarray]
    weight: np.ndarray
    n_docs: int
    n_terms: int
    bar: np.ndarray


class _Level(NamedTuple):
    """Nodes of the document tree: node ``i`` has ``terms`` and their highest ``values`` from ``first[i]`` to ``first[i + 1]``."""

    first: np.ndarray
    terms: np.ndarray
    values: np.ndarray


def _index(texts: pa.Array) -> _Items:
    words = [np.unique(own) for _, own in text_words(texts, punctuation=False)]
    terms = np.unique(np.concatenate([*words, np.zeros(0, np.uint64)]))
    return _Items(terms, [np.searchsorted(terms, own) for own in words])


def _vectors(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """``(doc_id, n, terms, counts)``: the number of terms of each document, and how often it holds those sought."""
    sought = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch["text"]):
                starts, ends, first = word_bounds(data, offsets, punctuation=False)
                words = word_hashes(data, starts, ends)
                place = np.minimum(np.searchsorted(sought.value, words), len(sought.value) - 1)
                known = np.flatnonzero(sought.value[place] == words)
                key, counts = np.unique((np.searchsorted(first, known, "right") - 1) * len(sought.value) + place[known], return_counts=True)
                bounds = pa.array(np.searchsorted(key, np.arange(len(offsets)) * len(sought.value)), pa.int32())
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(row, len(offsets) - 1), "n": np.diff(first).astype(np.int64),
                    "terms": pa.ListArray.from_arrays(bounds, pa.array(key % len(sought.value), pa.int32())),
                    "counts": pa.ListArray.from_arrays(bounds, pa.array(counts, pa.int32()))})

    return docs.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>")


def _spans(first: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of all entries of ``nodes``, and where each node's begin among them."""
    size = first[nodes + 1] - first[nodes]
    begin = np.cumsum(size) - size
    return np.arange(size.sum()) + np.repeat(first[nodes] - begin, size), begin


def _tree(first: np.ndarray, terms: np.ndarray, values: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, list[_Level]]:
    """The documents in the order of the tree, and its levels from the documents up.

    Documents stand beside those that owe most of their score to the same term.
    """
    gain = weight[terms] * values
    leads = np.flatnonzero(gain == np.repeat(np.maximum.reduceat(gain, first[:-1]), np.diff(first)))
    order = np.argsort(terms[leads[np.searchsorted(leads, first[:-1])]], kind="stable")
    at, begin = _spans(first, order)
    levels = [_Level(np.append(begin, len(at)), terms[at], values[at])]
    for _ in range(LEVELS):
        below = levels[-1]
        node = np.repeat(np.arange(len(below.first) - 1) // DOC_FANOUT, np.diff(below.first))
        key = node * len(weight) + below.terms
        by_key = np.argsort(key, kind="stable")
        start = np.flatnonzero(np.diff(key[by_key], prepend=-1))
        key = key[by_key][start]
        levels.append(_Level(np.searchsorted(key, np.arange(node[-1] + 2) * len(weight)), key % len(weight),
                             np.maximum.reduceat(below.values[by_key], start)))
    return order, levels


class _Best:
    """The best documents found so far for each item, and the score that one more must reach."""

    def __init__(self, search: _Search, top: int):
        self.search, self.top = search, top
        self.bar = search.bar.copy()
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(search.own)
        # Items stand beside those with the same rarest term, so that they are dropped together.
        self.items = np.array(sorted((i for i, own in enumerate(search.own) if len(own)),
                                     key=lambda i: search.own[i][np.argmax(search.weight[search.own[i]])]), np.int64)

    def add(self, docs: np.ndarray, first: np.ndarray, terms: np.ndarray, values: np.ndarray) -> None:
        """Search documents ``docs``, whose terms and values lie from ``first[i]`` to ``first[i + 1]``."""
        if len(docs):
            order, levels = _tree(first, terms, values, self.search.weight)
            self._visit(self.items, levels, LEVELS, np.arange(len(levels[-1].first) - 1), docs[order])

    def _visit(self, items: np.ndarray, levels: list[_Level], height: int, nodes: np.ndarray, docs: np.ndarray) -> None:
        """Compare the item nodes ``height`` levels up with ``nodes`` of the same level, and go down where a score can matter."""
        size = ITEM_FANOUT ** height
        at, begin = _spans(levels[height].first, nodes)
        terms, values = levels[height].terms[at], levels[height].values[at]
        for k in range(0, len(items), size):
            some = items[k:k + size]
            weight = np.zeros_like(self.search.weight)
            for i in some:
                weight[self.search.own[i]] = self.search.weight[self.search.own[i]]
            bound = np.add.reduceat(weight[terms] * values, begin)
            near = bound >= self.bar[some].min()
            if not near.any():
                continue
            if height:
                below = (nodes[near, None] * DOC_FANOUT + np.arange(DOC_FANOUT)).ravel()
                self._visit(some, levels, height - 1, below[below < len(levels[height - 1].first) - 1], docs)
            else:
                self._keep(some[0], docs[nodes[near]], bound[near])

    def _keep(self, item: int, docs: np.ndarray, scores: np.ndarray) -> None:
        docs, scores = np.append(self.found[item][0], docs), np.append(self.found[item][1], scores)
        best = np.lexsort((docs, -scores))[:self.top]
        self.found[item] = docs[best], scores[best]
        if len(best) == self.top:
            self.bar[item] = max(self.bar[item], scores[best[-1]])


def _search(vectors: DataFrame, search: _Search, top: int) -> DataFrame:
    """``(item, doc_id, score)``: for each item the best documents of every task that reach its bar."""
    shared = vectors.sparkSession.sparkContext.broadcast(search)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = shared.value
        best = _Best(search, top)
        for batch in batches:
            n, first = batch["n"].to_numpy(), batch["terms"].offsets.to_numpy().astype(np.int64)
            terms, counts = (batch[name].values.to_numpy().astype(np.int64)[first[0]:first[-1]] for name in ("terms", "counts"))
            length = np.repeat(50 + 50 * n * search.n_docs // search.n_terms, np.diff(first))
            best.add(batch["doc_id"].to_numpy(), first - first[0], terms, 1_000_000_000 * counts // (1000 * counts + 20 * length))
        for item, (docs, scores) in enumerate(best.found):
            yield pa.record_batch({"item": np.full(len(docs), item), "doc_id": docs, "score": scores})

    return vectors.where("size(terms) > 0").mapInArrow(find, "item long, doc_id long, score long")


def _ranked(found: DataFrame, top: int) -> DataFrame:
    """``found`` with ``rank``, for the ``top`` best rows of each item."""
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _best_of(docs: DataFrame, texts: pa.Array, top: int) -> DataFrame | None:
    """``(item, rank, doc_id, score)`` for the items ``texts``, or nothing if they hold no term."""
    items = _index(texts)
    if not len(items.terms):
        return None
    vectors = materialized(_vectors(docs, items.terms), "term_vectors")
    n_docs, n_terms = vectors.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    if not n_docs:
        return None
    holders = np.zeros(len(items.terms))
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas().itertuples(index=False):
        holders[term] = count
    weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holders + 1))).astype(np.int64)
    search = _Search(items.own, weight, n_docs, n_terms, np.ones(len(items.own), np.int64))
    some = _ranked(_search(vectors.where(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_SHARE)) == 0), search, top), top)
    for item, score in some.where(F.col("rank") == top).select("item", "score").collect():
        search.bar[item] = max(score, 1)
    return _ranked(_search(vectors, search, top), top)


def best_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` documents of ``docs(doc_id, text)`` for each of ``items(item_id, text)``.

    A term is a run of ASCII letters, digits and other characters beyond ASCII, in
    whole texts and without the case of A-Z.  Rare terms weigh more, and repeated ones
    add less the more there are and the longer the document is.  Only scores above 0
    are listed; equal ones by ascending ``doc_id``.  Items equal in both columns count
    once; other items that share an id are ranked each by itself.  Documents without
    an id are left out, texts without terms match nothing, and empty tables give no
    row.  Terms are compared by 64-bit hashes.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    items = items.where("text is not null").select("item_id", "text").distinct()
    passes = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BYTES_PER_PASS)
    spark = docs.sparkSession
    kind = items.schema["item_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for part in range(passes):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).toArrow()
        best = _best_of(docs, own["text"], top)
        if best is not None:
            ids = spark.createDataFrame(pa.table({"item": np.arange(len(own)), "item_id": own["item_id"]}))
            found = found.unionByName(best.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score"))
    return found


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents that match each item of the benchmark best."""
    return best_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
