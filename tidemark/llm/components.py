"""Connected components of a link table, with nothing gathered on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialized


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` of every id in ``links(a, b)``: the smallest id it can reach.

    Alternates large-star and small-star steps: each id's neighbours are tied to
    the smallest of them, which halves long chains and leaves one star per
    component.  A hub's neighbours meet only as partial minima, so a component
    of any size is spread over all tasks.  Null ids and self links are ignored;
    an empty table gives an empty result.
    """
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while True:
        edges = materialized(edges, "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(
                edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct())
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.unionByName(lowest.where("m < u").select("u", F.col("m").alias("v"))).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = (large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(lowest.select("u", F.col("m").alias("v"))).distinct())
