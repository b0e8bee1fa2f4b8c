"""Mixing sources to target weights by Pareto order sampling, in Spark SQL only.

A source's target is its share of all words, raised or lowered by its weight and
limited to a multiple of its own size.  Each document first gets the whole copies
that its source's ratio of target to size makes certain.  The remaining fraction
is an inclusion probability ``p``: documents are ranked by their random odds
``u / (1 - u)`` divided by the inclusion odds ``p / (1 - p)``, and the lowest ranks
get one more copy until the source's words reach its target.  The cut is found by
narrowing a histogram of the ranks, so no source is ever sorted or gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import materialized

WORD = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 3
#: The rank is cut to 3 x 10 bits; one step of the search looks at 10 of them.
STEP_BITS, STEPS = 10, 3
#: Searches for a cut: one over all documents, then over smaller ones for the words still open.
CUTS = 3


def source_targets(sizes: DataFrame) -> DataFrame:
    """``(source, source_size, target)`` from ``sizes(source, size)``.

    Sources in code point order, null last, weigh 1, 2, 3, 1, ... and share all
    words by weight; a target stops at three times its source's size and the
    excess is shared again by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    weighed = totals.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
    filling = Window.orderBy(F.expr("source_size / weight"), F.asc_nulls_last("source"))
    before, everything = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - MAX_COPIES * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    return (weighed.withColumn("level", level)
            .select("source", "source_size", F.least(
                MAX_COPIES * F.col("source_size").cast("double"),
                F.max("level").over(everything) * F.col("weight")).alias("target")))


def _rank(doc_id: F.Column, p: F.Column, seed: int) -> F.Column:
    """The Pareto rank of a document, mapped from (0, infinity) to an integer of 30 bits."""
    u = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    odds = (u / (1 - u)) / (p / (1 - p))
    top = 1 << STEP_BITS * STEPS
    return F.least(F.floor(odds / (1 + odds) * top), F.lit(top - 1))


def _search(ranked: DataFrame, plan: DataFrame) -> DataFrame:
    """``plan`` with ``cut`` moved up to the rank whose documents would take more than ``need`` words, and ``need`` lowered."""
    start = plan.select(F.col("source").alias("s"), F.col("cut").alias("low"), "largest")
    ranked = ranked.join(start, F.expr("source <=> s and rank >= low and size <= largest")).select("source", "size", "rank")
    plan = plan.withColumn("cut", F.lit(0).cast("long"))
    for step in reversed(range(STEPS)):
        width = 1 << STEP_BITS * step
        slots = (ranked.join(plan.select(F.col("source").alias("s"), "cut"),
                             F.expr(f"source <=> s and rank >= cut and rank < cut + {width << STEP_BITS}"))
                 .groupBy("source", F.expr(f"(rank - cut) div {width}").alias("slot")).agg(F.sum("size").alias("words"))
                 .withColumn("upto", F.sum("words").over(Window.partitionBy("source").orderBy("slot"))))
        # The slot that holds the cut is the first that would take the words past the need; without one, all fit.
        slots = slots.join(plan.select(F.col("source").alias("s"), "need"), F.expr("source <=> s"))
        found = slots.groupBy("s").agg(F.min(F.when(F.col("upto") > F.col("need"), F.col("slot"))).alias("slot"),
                                       F.max(F.when(F.col("upto") <= F.col("need"), F.col("upto"))).alias("words"))
        plan = materialized(plan.join(found, F.expr("source <=> s"), "left").select(
            "source", "source_size", "target", "whole", "p", (F.col("need") - F.coalesce("words", F.lit(0))).alias("need"),
            (F.col("cut") + F.coalesce("slot", F.lit((1 << STEP_BITS) - 1)) * width).alias("cut")), "mixing_plan")
    return plan


def mixing_plan(docs: DataFrame, seed: int = 17) -> DataFrame:
    """One row per source: ``source_size, target, whole`` copies, ``p`` and the ``cuts`` below which a rank gets one more.

    The first cut is for all documents and leaves less than one document's words
    open; each further cut is for documents that still fit into what is open.
    """
    sizes = materialized(docs.select("doc_id", "source", document_size().alias("size")), "document_sizes")
    ratio = F.col("target") / F.col("source_size")
    plan = materialized(
        source_targets(sizes).withColumn("ratio", F.when(F.col("source_size") > 0, ratio).otherwise(0.0))
        .select("source", "source_size", "target", F.floor("ratio").alias("whole"), (F.col("ratio") - F.floor("ratio")).alias("p"))
        .withColumn("need", F.col("p") * F.col("source_size")), "mixing_plan")
    ranked = materialized(
        sizes.where("size > 0").join(plan.where("p > 0").select(F.col("source").alias("s"), "p"), F.expr("source <=> s"))
        .select("source", "size", _rank(F.col("doc_id"), F.col("p"), seed).alias("rank")), "document_ranks")
    cuts = plan.select("source", F.expr("array()").cast("array<struct<cut:bigint,largest:double>>").alias("cuts"))
    plan = plan.withColumn("cut", F.lit(0).cast("long")).withColumn("largest", F.col("source_size").cast("double"))
    for _ in range(CUTS):
        sought = _search(ranked, plan)
        cuts = (cuts.join(plan.select(F.col("source").alias("s"), "largest"), F.expr("source <=> s")).drop("s")
                .join(sought.select(F.col("source").alias("s"), "cut"), F.expr("source <=> s")).drop("s")
                .select("source", F.expr("array_append(cuts, struct(cut, largest))").alias("cuts")))
        plan = sought.withColumn("largest", F.col("need"))
    return plan.select("source", "source_size", "target", "whole", "p").join(
        cuts.select(F.col("source").alias("s"), "cuts"), F.expr("source <=> s")).drop("s")


def document_size() -> F.Column:
    """Words of ``text``; a null text has none."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def with_copies(docs: DataFrame, seed: int = 17) -> DataFrame:
    """``docs`` with a struct ``mix(size, source_size, target, copies)``: how often the mix takes each document.

    Needs ``doc_id, text, source``; other columns are kept as they are, but for
    one named ``mix``, which is replaced.  Null sources form one source.  Rows
    equal in ``doc_id`` and ``source`` rank alike and are taken alike.  The same
    rows give the same mix, however they are partitioned.
    """
    plan = mixing_plan(docs, seed).select(F.struct("*").alias("plan"))
    docs = docs.drop("mix").select(F.struct("*").alias("doc"), document_size().alias("size"))
    joined = docs.join(plan, F.expr("doc.source <=> plan.source"), "left").withColumn(
        "rank", F.when(F.col("plan.p") > 0, _rank(F.col("doc.doc_id"), F.col("plan.p"), seed)))
    more = F.expr("coalesce(exists(plan.cuts, c -> rank < c.cut and size <= c.largest), false)")
    return joined.select("doc.*", F.struct("size", "plan.source_size", "plan.target",
                                           (F.col("plan.whole") + more.cast("long")).alias("copies")).alias("mix"))


def mixed_documents(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it."""
    taken = with_copies(docs, seed).where("mix.copies > 0")
    return taken.withColumn("mix", F.explode(F.sequence(F.lit(1), F.col("mix.copies")))).drop("mix")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the words that a mix of all sources by weight takes from it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    return with_copies(docs).select("doc_id", "mix.size", "mix.source_size", "mix.target",
                                    (F.col("mix.copies") * F.col("mix.size")).alias("taken"))
