"""Dimension lookups with a broadcast only under a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000


def lookup(df: DataFrame, dim: DataFrame, key: str, *values: str, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Left-join ``values`` of ``dim`` on ``key``; unmatched or NULL keys give NULL values.

    ``dim`` is counted first: within ``max_broadcast_rows`` it is broadcast (no
    shuffle of ``df``), beyond it the join falls back to a shuffled join.
    ``dim`` must hold each key at most once.
    """
    small = dim.select(key, *values)
    if small.count() <= max_broadcast_rows:
        small = F.broadcast(small)
    return df.join(small, key, "left")
