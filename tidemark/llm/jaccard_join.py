"""Exact n-gram Jaccard join of documents by set-relation skipping.

Documents are sets of five-word shingles and two of them link when the Jaccard
similarity of their sets reaches a threshold.  The join keeps an inverted index
of each set's prefix, its rarest shingles, which any linked pair must share:

* entries of one list with equal set size and position form a block, and a block
  whose best possible overlap is too small is skipped with all its members;
* the set that holds a list's shingle at the lowest position is the one most like
  the others.  Sets similar to it take over its computed answer (its component),
  and its computed overlaps bound those between its followers, so a group of
  thousands of near copies costs one comparison per member, not one per pair.

Most sets that meet in a list are not alike.  A short sketch of each set tells so
for certain, so that only texts of pairs that may link are read and moved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.scratch import Scratch
from tidemark.llm.shingles import mix, shingles
from tidemark.session import materialized

#: At most this many shingles count as common; they are ordered last.  The order changes costs, never results.
COMMON_SHINGLES = 1 << 19
#: Rounds in which every set is compared with the leader of one of its lists.
LEADER_ROUNDS = 2
#: Blocks per factor e of set size, and per set length of position.
BLOCKS = 32

#: Part of a shingle's hash that names its list.  Lists that meet by chance cost a comparison, never a link.
LIST_BITS = np.uint64((1 << 48) - 1)

#: Size of the bit table that tells where rows lie which texts and sets need a closer look.
FILTER_BITS = 1 << 25

#: Documents whose shingles a task holds at once.
BATCH = 1000

SETS = "doc_id long, n_shingles long, set_a long, set_b long, n_rare int, sketch binary, prefix array<long>"


def sketch(own: np.ndarray) -> bytes:
    """One bit for each of at least as many slots as the set has shingles: whether an odd number of them fall into it.

    Two sets differ in at least as many shingles as their sketches differ in bits.
    """
    slots = max(64, 1 << (len(own) - 1).bit_length())
    counts = np.bincount((own & np.uint64(slots - 1)).view(np.int64), minlength=slots)
    return np.packbits((counts & 1).astype(bool), bitorder="little").tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """How many shingles two sets differ in at least, by their sketches.  The longer one is folded to the shorter one's slots."""
    if len(a) < len(b):
        a, b = b, a
    x, slots = int.from_bytes(a, "little"), 8 * len(a)
    while slots > 8 * len(b):
        slots //= 2
        x = (x >> slots) ^ (x & ((1 << slots) - 1))
    return (x ^ int.from_bytes(b, "little")).bit_count()


def _common_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that recur most, sorted, and how often: a table of bounded size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.unique(h) for _, h, _ in shingles(batch.column("text"))]
            tokens, counts = np.unique(np.concatenate(sets or [np.zeros(0, np.uint64)]), return_counts=True)
            again = counts > 1
            yield pa.record_batch({"token": tokens[again].view(np.int64), "n": counts[again]})

    counts = materialized(docs.select("text").mapInArrow(count, "token long, n long")
                          .groupBy("token").agg(F.sum("n").alias("n")), "common_shingles")
    total = counts.agg(F.sum("n")).first()[0] or 0
    rows = counts.where(F.col("n") > max(2, total // COMMON_SHINGLES)).toPandas()
    tokens = rows["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], rows["n"].to_numpy(np.int64)[order]


def shingle_sets(docs: DataFrame, percent: int) -> DataFrame:
    """Size, a 128-bit identity and the prefix (rarest shingles first) of every document's shingle set."""
    common = docs.sparkSession.sparkContext.broadcast(_common_shingles(docs))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, counts = common.value
        for batch in (whole.slice(k, BATCH) for whole in batches for k in range(0, whole.num_rows, BATCH)):
            sizes, ids, rare, sketches, prefixes = [], [], [], [], []
            for _, hashes, _ in shingles(batch.column("text")):
                own = np.unique(hashes)
                n = len(own)
                sizes.append(n)
                ids.append((mix(own).sum(dtype=np.uint64), mix(~own).sum(dtype=np.uint64)))
                sketches.append(sketch(own))
                if len(tokens):
                    at = np.minimum(np.searchsorted(tokens, own), len(tokens) - 1)
                    rank = np.where(tokens[at] == own, counts[at], 0)
                    own = own[np.argsort(rank, kind="stable")]
                    rare.append(int((rank == 0).sum()))
                else:
                    rare.append(n)
                prefixes.append(own[:n - (n * percent + 99) // 100 + 1 if n else 0])
            both = np.array(ids, np.uint64).reshape(-1, 2).view(np.int64)
            offsets = np.cumsum([0, *map(len, prefixes)], dtype=np.int32)
            values = (np.concatenate(prefixes or [np.zeros(0, np.uint64)]) & LIST_BITS).view(np.int64)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").cast(pa.int64()), "n_shingles": pa.array(sizes, pa.int64()),
                "set_a": both[:, 0], "set_b": both[:, 1], "n_rare": pa.array(rare, pa.int32()), "sketch": pa.array(sketches, pa.binary()),
                "prefix": pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))})

    return docs.select("doc_id", "text").mapInArrow(build, SETS)


def _can_link(percent: int, a: str, b: str) -> str:
    """SQL: entries ``a`` and ``b`` of one list leave room for the overlap that their sizes need."""
    return f"least({a}.room, {b}.room) * {100 + percent} >= {percent} * ({a}.n + {b}.n)"


def _meeting_blocks(entries: DataFrame, percent: int, group: str) -> DataFrame:
    """``(token, block, other_block)`` of the blocks of each list that may hold a linked pair from different ``group``s.

    A block holds entries of nearly equal set size and position.  Their number
    in a list is bounded however long the list is.
    """
    blocks = entries.groupBy("token", "block").agg(
        F.min("n").alias("n"), F.max("room").alias("room"), F.min(group).alias("low"), F.max(group).alias("high"))
    return (blocks.alias("x").join(blocks.alias("y"), "token")
            .where("x.block <= y.block and (x.low <> y.high or x.high <> y.low)").where(_can_link(percent, "x", "y"))
            .select("token", F.col("x.block").alias("block"), F.col("y.block").alias("other_block")))


def _likely_in(ids: DataFrame) -> F.Column:
    """True for every row whose ``doc_id`` is in ``ids``, and for few others.

    Rows are told apart where they lie, by a bit table of hashed ids, so that those
    that need no closer look are not shuffled.  A fuller table lets more others pass.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    words = (ids.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, int(slot & 63)))").alias("bits")).toPandas())
    table = np.zeros(FILTER_BITS >> 6, np.int64)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    shared = ids.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def known(slots: pd.Series) -> pd.Series:
        at = slots.to_numpy(np.int64)
        return pd.Series(shared.value[at >> 6] >> (at & 63) & 1 == 1)

    return known(slot)


def _likely_members(docs: DataFrame, members: DataFrame) -> DataFrame:
    """All rows of ``docs`` whose ``doc_id`` is in ``members``, and few others."""
    return docs.where(_likely_in(members))


def _one_of_each(sets: DataFrame, copies: DataFrame) -> DataFrame:
    """The ``sets`` of documents that are the first of their ``copies(doc_id, first)``.

    Most documents are no copy of another one; their sets stay where they are.
    """
    doubtful = _likely_in(copies.where("doc_id <> first"))
    checked = sets.where(doubtful).join(copies.where("doc_id = first").select("doc_id"), "doc_id", "left_semi")
    return sets.where(~doubtful).unionByName(checked)


def _may_link(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The ``pairs(a, b)`` of documents that are alike enough to link as far as their sketches tell.  No linked pair is lost."""

    @F.pandas_udf("boolean")
    def alike(sizes: pd.Series, a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([(100 + percent) * least_difference(x, y) <= (100 - percent) * n for n, x, y in zip(sizes, a, b, strict=True)], dtype=bool)

    x, y = (sketches.select(F.col("doc_id").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("sketch").alias(f"sketch_{c}")) for c in "ab")
    return (pairs.join(x, "a").join(y, "b").where(alike(F.expr("n_a + n_b"), "sketch_a", "sketch_b"))
            .select("a", "b").distinct())


def _overlaps(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """``(a, b, shared, linked)`` of each pair of documents, counted on the shingle sets of their whole texts.

    Only texts of the pairs move.  The join can split a leader with very many followers.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = ((np.unique(h) for _, h, _ in shingles(batch.column(c))) for c in ("text_a", "text_b"))
            sizes = [(len(np.intersect1d(x, y, assume_unique=True)), len(x) + len(y)) for x, y in zip(left, right, strict=True)]
            shared, both = np.array(sizes, np.int64).reshape(-1, 2).T
            yield pa.record_batch({"a": batch.column("a"), "b": batch.column("b"), "shared": shared,
                                   "linked": 100 * shared >= percent * (both - shared)})

    pairs = materialized(pairs.select("a", "b"), "compared_pairs")
    leaders, followers = (pairs.select(F.col(c).alias("doc_id")) for c in "ab")
    texts = Scratch(_likely_members(docs.select("doc_id", "text"), leaders.union(followers)), "compared_texts")
    left = _likely_members(texts.rows, leaders).select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.rows.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    joined = right.join(pairs.hint("shuffle_hash"), "b").join(left, "a").select("a", "b", "text_a", "text_b")
    found = materialized(joined.mapInArrow(count, "a long, b long, shared long, linked boolean"), "overlaps")
    texts.remove()
    return found


def similar_documents(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs(doc_id, text)``.

    Two documents link when ``100 * |A and B| >= percent * |A or B|``;
    ``component_id`` is the smallest ``doc_id`` reachable by links, itself
    included.  Null and blank texts have no shingles and link with nothing.
    Rows without a ``doc_id`` are returned with their size and no component.
    Other columns are ignored.
    """
    sets = Scratch(shingle_sets(docs, percent), "shingle_sets")
    sizes = materialized(sets.rows.select("doc_id", "n_shingles"), "set_sizes")
    known = sets.rows.where("n_shingles > 0 and doc_id is not null")
    copies = (known.select("doc_id", "set_a", "set_b")
              .join(known.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first")), ["set_a", "set_b"])
              .select("doc_id", "first").distinct())
    copies = materialized(copies, "set_copies")

    # One document of each set goes on.  A list entry is a token, a document and one number for its set's size and its position.
    distinct = _one_of_each(known, copies)
    sketches = Scratch(distinct.select("doc_id", "n_shingles", "sketch"), "set_sketches")
    entries = distinct.select("doc_id", "n_shingles", "n_rare", F.posexplode("prefix").alias("pos", "token"))
    packed = F.shiftleft("n_shingles", 32).bitwiseOR(F.col("pos").cast("long")).alias("place")
    of_list = Window.partitionBy("token")
    rare = (entries.where("pos < n_rare").select("token", "doc_id", packed)
            .withColumn("shared", F.min("doc_id").over(of_list) < F.max("doc_id").over(of_list)).where("shared").drop("shared"))
    lists = Scratch(
        rare.unionByName(entries.where("pos >= n_rare").select("token", "doc_id", packed))
        .select("token", "doc_id", F.shiftright("place", 32).cast("int").alias("n"), F.expr("int(place & 4294967295)").alias("pos"))
        .select("*", F.expr("n - pos").alias("room"), F.expr(f"int(ln(n) * {BLOCKS}) * {BLOCKS} + int(pos * {BLOCKS} / n)").alias("block")), "shingle_lists")
    sets.remove()
    index = lists.rows
    open_blocks = _meeting_blocks(index, percent, "doc_id")
    open_blocks = open_blocks.select("token", "block").union(open_blocks.select("token", "other_block")).distinct()
    kept = Scratch(index.join(open_blocks, ["token", "block"], "left_semi"), "shingle_index")
    lists.remove()
    index = kept.rows
    members = materialized(index.select("doc_id").distinct(), "indexed_sets")
    compared = Scratch(_likely_members(sketches.rows, members), "compared_sketches")
    sketches.remove()

    counted = tried = None
    placed = index.withColumn("component_id", F.col("doc_id"))
    for _ in range(LEADER_ROUNDS):
        leaders = (placed.groupBy("token")
                   .agg(F.min(F.struct("pos", "doc_id", "n", "room", "component_id")).alias("l"),
                        F.min("component_id").alias("low"), F.max("component_id").alias("high"))
                   .where("low < high").select("token", "l.*"))
        pairs = (placed.alias("m").join(leaders.alias("l"), "token")
                 .where(f"l.component_id <> m.component_id and {_can_link(percent, 'l', 'm')}")
                 .groupBy(F.col("l.doc_id").alias("a"), F.col("m.doc_id").alias("b")).agg(F.count("*").alias("lists")))
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        # Of the leaders of its lists, a set is compared with the one it meets most often.
        pairs = materialized(pairs.groupBy("b").agg(F.max(F.struct("lists", F.expr("-a").alias("minus"))).alias("l")).select(
            F.expr("-l.minus").alias("a"), "b"), "led_pairs")
        found = _overlaps(_may_link(pairs, compared.rows, percent), docs, percent)
        tried = pairs if tried is None else tried.unionByName(pairs)
        counted = found if counted is None else counted.unionByName(found)
        state = _led(members, counted)
        placed = index.join(state, "doc_id")

    # What the leaders leave open: sets of different components that meet in a list.
    followed = counted.groupBy("b").agg(F.max(F.struct("shared", "a")).alias("l")).select(
        F.col("b").alias("doc_id"), F.col("l.a").alias("leader"), F.col("l.shared").alias("with_leader"))
    places = Scratch(placed.join(followed, "doc_id", "left"), "placed_index")
    kept.remove()
    placed = places.rows
    derived = ("x.leader = y.leader and (least(x.with_leader, y.with_leader)"
               " + least(x.n - x.with_leader, y.n - y.with_leader))"
               f" * {100 + percent} < {percent} * (x.n + y.n)")
    rest = (_meeting_blocks(placed, percent, "component_id").join(placed, ["token", "block"]).drop("block").alias("x")
            .join(placed.alias("y"), F.expr("x.token = y.token and x.other_block = y.block and x.component_id <> y.component_id"
                                            f" and {_can_link(percent, 'x', 'y')} and not coalesce({derived}, false)"))
            .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct())
    done = tried.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    rest = materialized(rest.join(done, ["a", "b"], "left_anti"), "open_pairs")
    places.remove()
    counted = counted.unionByName(_overlaps(_may_link(rest, compared.rows, percent), docs, percent))
    compared.remove()
    state = _components(members, counted)

    classes = (copies.join(state.withColumnRenamed("doc_id", "first"), "first", "left")
               .select("doc_id", F.coalesce("component_id", "first").alias("component_id"))
               .groupBy("doc_id").agg(F.min("component_id").alias("component_id")))
    return (sizes.join(classes, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _led(members: DataFrame, counted: DataFrame) -> DataFrame:
    """Every set with a leader at the end of its links to leaders, ``component_id``; sets of one such leader are linked.

    Sets that are linked in other ways may keep different leaders here, which costs
    comparisons later but loses nothing.
    """
    leaders = counted.where("linked").groupBy("b").agg(F.min("a").alias("component_id")).withColumnRenamed("b", "doc_id")
    state = materialized(members.join(leaders, "doc_id", "left").select("doc_id", F.coalesce("component_id", "doc_id").alias("component_id")), "led_sets")
    above = state.where("doc_id <> component_id").select(F.col("doc_id").alias("component_id"), F.col("component_id").alias("above"))
    return materialized(state.join(above, "component_id", "left").select("doc_id", F.coalesce("above", "component_id").alias("component_id")), "set_leaders")


def _components(members: DataFrame, counted: DataFrame) -> DataFrame:
    found = connected_components(counted.where("linked")).withColumnRenamed("id", "doc_id")
    return materialized(members.join(found, "doc_id", "left")
                        .select("doc_id", F.coalesce("component_id", "doc_id").alias("component_id")), "set_components")


def ngram_jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its shingle count and the group of near copies it belongs to."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
