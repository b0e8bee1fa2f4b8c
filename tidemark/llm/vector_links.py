"""Near-duplicate embeddings by product quantisation, with an exact cosine at the end.

Directions are assigned to the nearest of some coarse centres, and what remains is
stored as one code per subspace.  A query looks into the lists of its nearest
centres; distances come from a table of query part to code, and as each stored
vector's own quantisation error is known, a vector is passed over only when it
cannot reach the threshold.  What is left is compared exactly in double precision.

Vectors lie in blocks of one list each.  Every pair of blocks that have something to
compare is brought together by reading the written blocks again, so that a vector is
moved and stored once, however many lists it looks into.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.scratch import Scratch
from tidemark.session import materialized

#: Vectors that the index is fitted on at most, chosen by a hash of their components.
FIT_VECTORS = 20_000
#: The lists that a vector looks into are kept as bits of one long, so there are at most 64.
LISTS, PROBES, PARTS, CODES = 64, 16, 8, 64
#: Vectors of a list that are compared in one step, roughly; longer lists are cut into blocks.
BLOCK = 1024
LINKS = "vec_id long, other long, n_links long"


class Index(NamedTuple):
    centres: np.ndarray
    books: list[np.ndarray]
    #: Of the vectors that it was fitted on, how many belong to each list.
    sizes: np.ndarray


def _nearest(x: np.ndarray, centres: np.ndarray, count: int = 1) -> np.ndarray:
    gap = (centres ** 2).sum(axis=1) - 2 * x @ centres.T
    return np.argsort(gap, axis=1, kind="stable")[:, :count]


def _centres(x: np.ndarray, count: int, rng: np.random.Generator) -> np.ndarray:
    centres = x[rng.choice(len(x), min(count, len(x)), replace=False)]
    for _ in range(12):
        own = _nearest(x, centres)[:, 0]
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        sizes = np.bincount(own, minlength=len(centres))[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return centres


def fit(x: np.ndarray, seed: int = 5) -> Index:
    """Coarse centres and one code book per subspace of the residuals of unit vectors ``x``."""
    rng = np.random.default_rng(seed)
    centres = _centres(x, LISTS, rng)
    own = _nearest(x, centres)[:, 0]
    books = [_centres(part, CODES, rng) for part in np.array_split(x - centres[own], min(PARTS, x.shape[1]), axis=1)]
    return Index(centres, books, np.bincount(own, minlength=len(centres)))


def _directions(vectors: pa.ListArray) -> np.ndarray:
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _forest(rows: np.ndarray, columns: np.ndarray, ids: np.ndarray, others: np.ndarray) -> pa.RecordBatch:
    """Each linked vector with the smallest id it reaches by the given links."""
    nodes, at = np.unique(np.concatenate([ids[rows], others[columns]]), return_inverse=True)
    a, b = at[:len(rows)], at[len(rows):]
    low, before = np.arange(len(nodes)), None
    while before is None or (low != before).any():
        before = low.copy()
        least = np.minimum(low[a], low[b])
        np.minimum.at(low, a, least)
        np.minimum.at(low, b, least)
        low = low[low]
    return pa.record_batch({"vec_id": nodes, "other": nodes[low], "n_links": np.zeros(len(nodes), np.int64)})


def linked_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding)``.

    ``n_links`` counts the other vectors found with a cosine of at least
    ``threshold``; ``component_id`` is the smallest id reachable by such links.
    Vectors that are null, empty, zero or hold null or non-finite components link with
    nothing, as do vectors of different lengths.  Equal vectors are compared once and counted each.
    """
    spark = vectors.sparkSession
    # Equal vectors are known by 128 bits of hashes, so that only these move where the components are not needed.
    given = vectors.select("vec_id", "embedding", F.xxhash64("embedding").alias("key_a"), F.xxhash64(F.lit(1), "embedding").alias("key_b"))
    sound = given.where("vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x)"
                        " and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)")
    found = [_links(sound.where(F.size("embedding") == size), count, threshold) for size, count in
             sound.groupBy(F.size("embedding")).agg(F.approx_count_distinct("key_a", 0.02)).collect()]
    if not found:
        found = [spark.createDataFrame([], "key_a long, key_b long, n_links long, component_id long")]
    classes = reduce(DataFrame.unionByName, found)
    return (given.drop("embedding").join(classes, ["key_a", "key_b"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def _links(vectors: DataFrame, count: int, threshold: float) -> DataFrame:
    """``(key_a, key_b, n_links, component_id)`` of about ``count`` different vectors of one length."""
    sample = (vectors.where(F.pmod("key_a", F.lit(-(-count // FIT_VECTORS))) == 0).groupBy("key_a", "key_b")
              .agg(F.first("embedding").alias("embedding")).orderBy("key_a", "key_b").limit(FIT_VECTORS))
    directions = _directions(sample.select("embedding").toArrow().column(0).combine_chunks())
    fitted = fit(directions)
    blocks = Scratch(_blocks(vectors, fitted, count), "vector_blocks")
    links = materialized(_compared(blocks.rows, fitted, threshold), "vector_links")
    counts = links.groupBy(F.col("vec_id").alias("first")).agg(F.sum("n_links").alias("found"))
    groups = connected_components(links.where("other is not null").select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    own = blocks.rows.select(F.explode(F.arrays_zip("vectors.key_a", "vectors.key_b", "vectors.first", "vectors.copies")).alias("v")).select("v.*")
    # Copies on the border of two lists may lie in both; they are linked, so that both know of all links.
    classes = materialized(
        own.join(counts, "first", "left").join(groups.withColumnRenamed("id", "first"), "first", "left").groupBy("key_a", "key_b")
        .agg(F.max(F.col("copies") - 1 + F.coalesce("found", F.lit(0))).alias("n_links"), F.min(F.coalesce("component_id", "first")).alias("component_id")),
        "vector_classes")
    blocks.remove()
    return classes


def _blocks(vectors: DataFrame, index: Index, count: int) -> DataFrame:
    """``(list, block, probes, vectors)``: about ``BLOCK`` different vectors of one list, and the lists that any of them looks into."""
    shared = vectors.sparkSession.sparkContext.broadcast(index)
    kind = vectors.schema["embedding"].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres, _, sizes = shared.value
        blocks = np.ceil(np.maximum(sizes, 1) * (count / max(sizes.sum(), 1) / BLOCK)).astype(np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            # Copies go on as one row, however many there are.
            rows = pa.table({"key_a": batch.column("key_a"), "key_b": batch.column("key_b"), "id": batch.column("vec_id"), "at": np.arange(batch.num_rows)})
            rows = rows.group_by(["key_a", "key_b"]).aggregate([("id", "min"), ("id", "count"), ("at", "min")]).combine_chunks()
            vectors = batch.column("embedding").take(rows["at_min"].combine_chunks())
            near = _nearest(_directions(vectors), centres, PROBES)
            columns = {"list": near[:, 0].astype(np.int32), "block": (rows["key_b"].to_numpy() % blocks[near[:, 0]]).astype(np.int32),
                       "key_a": rows["key_a"], "key_b": rows["key_b"], "first": rows["id_min"], "copies": rows["id_count"],
                       "probes": np.bitwise_or.reduce(np.int64(1) << near, axis=1), "embedding": vectors}
            yield from pa.table(columns).to_batches()

    placed = vectors.select("key_a", "key_b", F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(
        place, f"list int, block int, key_a long, key_b long, first long, copies long, probes long, embedding {kind}")
    # One shuffle by block serves both groupings.
    return (placed.repartition("list", "block").groupBy("list", "block", "key_a", "key_b")
            .agg(F.min("first").alias("first"), F.sum("copies").alias("copies"), F.first("probes").alias("probes"), F.first("embedding").alias("embedding"))
            .groupBy("list", "block").agg(F.bit_or("probes").alias("probes"),
                                          F.collect_list(F.struct("key_a", "key_b", "first", "copies", "probes", "embedding")).alias("vectors")))


def _compared(blocks: DataFrame, index: Index, threshold: float) -> DataFrame:
    """``LINKS``: how many others each vector links with, and for each linked vector the smallest id it reaches within two blocks."""
    shared = blocks.sparkSession.sparkContext.broadcast(index)
    reach = np.sqrt(2 - 2 * threshold)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres, books, _ = shared.value
        width = np.cumsum([0, *(b.shape[1] for b in books)])
        last = None
        for batch in batches:
            for k, (at, block) in enumerate(zip(batch.column("list").to_pylist(), batch.column("block").to_pylist(), strict=True)):
                if last != (at, block):
                    last, held = (at, block), batch.column("stored").slice(k, 1).flatten()
                    others, weights = held.field("first").to_numpy(), held.field("copies").to_numpy()
                    y = _directions(held.field("embedding"))
                    codes, error = [], np.zeros(len(y))
                    for cut, book in zip(map(slice, width, width[1:]), books, strict=True):
                        rest = y[:, cut] - centres[at, cut]
                        codes.append(_nearest(rest, book)[:, 0])
                        error += ((rest - book[codes[-1]]) ** 2).sum(axis=1)
                    bound = (reach + np.sqrt(error) + 1e-9) ** 2
                asked = batch.column("asking").slice(k, 1).flatten()
                asked = asked.filter(pa.array(asked.field("probes").to_numpy() >> at & 1 == 1))
                ids, x = asked.field("first").to_numpy(), _directions(asked.field("embedding"))
                near = np.zeros((len(x), len(y)))
                for cut, book, code in zip(map(slice, width, width[1:]), books, codes, strict=True):
                    query = x[:, cut] - centres[at, cut]
                    near += ((query ** 2).sum(axis=1)[:, None] - 2 * query @ book.T + (book ** 2).sum(axis=1))[:, code]
                rows, columns = np.nonzero(near <= bound)
                exact = np.concatenate([np.einsum("ij,ij->i", x[rows[k:k + 50_000]], y[columns[k:k + 50_000]])
                                        for k in range(0, len(rows), 50_000)] or [np.zeros(0)])
                linked = (exact >= threshold) & (ids[rows] != others[columns])
                rows, columns = rows[linked], columns[linked]
                if len(rows):
                    counts = np.bincount(rows, weights[columns], minlength=len(ids)).astype(np.int64)
                    some = counts > 0
                    yield pa.record_batch({"vec_id": ids[some], "other": pa.nulls(some.sum(), pa.int64()), "n_links": counts[some]})
                    yield _forest(rows, columns, ids, others)

    stored = blocks.select("list", "block", F.col("vectors").alias("stored"))
    asking = blocks.select("probes", F.col("vectors").alias("asking"))
    # Each task reads its part of both sides from the written blocks; nothing is shuffled.
    return (stored.join(asking.hint("shuffle_replicate_nl"), F.expr("shiftright(probes, list) & 1 = 1"))
            .select("list", "block", "stored", "asking").mapInArrow(compare, LINKS))


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding with its number of near duplicates and the group it belongs to."""
    return linked_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
