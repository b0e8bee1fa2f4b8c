"""Top-k rows per key without sending a hot key to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_key(df: DataFrame, keys: Sequence[str], order: Column, k: int, salt_on: str,
                  salt_buckets: int = 64) -> DataFrame:
    """The first ``k`` rows per key by ``order`` (ties broken arbitrarily), with ``rank`` 1..k.

    First the top ``k`` of every ``(key, salt)`` slice, where the salt is a hash
    of ``salt_on``, so a hot key is ranked by up to ``salt_buckets`` tasks;
    then the top ``k`` of those ``k * salt_buckets`` candidates per key.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_on), F.lit(salt_buckets)))
    first = Window.partitionBy(*keys, "_salt").orderBy(order)
    cand = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
    final = Window.partitionBy(*keys).orderBy(order, F.col(salt_on))
    return (cand.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)
                .drop("_salt", "_r"))
