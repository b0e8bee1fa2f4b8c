"""Seeded, reproducible row generators, bounded or as a rate stream.

Every random field is a function of the row id and a seed only,
``u(id) = first 8 hex digits of md5(seed || ':' || id) / 2**32``, so a row
never depends on which task made it, a retried task makes the same rows, and
any SQL engine with ``md5`` can recompute them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def uniform(seed: str, row_id: str | Column = "id") -> Column:
    """A number in [0, 1) drawn from ``row_id`` and ``seed``."""
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    hex8 = F.substring(F.md5(F.concat(F.lit(seed), F.lit(":"), rid.cast("string"))), 1, 8)
    return F.conv(hex8, 16, 10).cast("bigint") / F.lit(2 ** 32)


def field(spec: Mapping[str, object], seed: str, row_id: str | Column = "id") -> Column:
    """One generated field.

    ``{"kind": "int", "min": a, "max": b}`` draws an integer in [a, b];
    ``{"kind": "double", ...}`` a double in [a, b); ``{"kind": "choice",
    "values": [...]}`` one of the values; ``{"kind": "sequence"}`` the row id.
    """
    kind = spec["kind"]
    u = uniform(seed, row_id)
    if kind == "sequence":
        return F.col(row_id) if isinstance(row_id, str) else row_id
    if kind == "int":
        lo, hi = int(spec["min"]), int(spec["max"])
        return (F.lit(lo) + F.floor(u * (hi - lo + 1))).cast("bigint")
    if kind == "double":
        lo, hi = float(spec["min"]), float(spec["max"])
        return F.lit(lo) + u * F.lit(hi - lo)
    if kind == "choice":
        values: Sequence[object] = spec["values"]
        return F.element_at(F.array(*[F.lit(v) for v in values]), (F.floor(u * len(values)) + 1).cast("int"))
    raise ValueError(f"unknown field kind {kind}")


def bounded_rows(spark: SparkSession, n: int, fields: Mapping[str, Mapping[str, object]], seed: str = "rows",
                 partitions: int | None = None) -> DataFrame:
    """``n`` generated rows with an ``id`` column and one column per field spec."""
    ids = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    return ids.select("id", *[field(spec, f"{seed}.{name}").alias(name) for name, spec in fields.items()])


def with_fields(stream: DataFrame, fields: Mapping[str, Mapping[str, object]], row_id: str = "value",
                seed: str = "rows") -> DataFrame:
    """Add generated fields to a stream of ids (for example Spark's ``rate`` source)."""
    return stream.select(F.col(row_id).alias("id"),
                         *[field(spec, f"{seed}.{name}", row_id).alias(name) for name, spec in fields.items()])


def user_event_rows(spark: SparkSession, n: int, users: int, abnormal_share: float = 0.3,
                    seed: str = "user-events") -> DataFrame:
    """``seq, user_id, is_abnormal``: events spread over ``users`` users, ``abnormal_share`` abnormal."""
    ids = spark.range(0, n)
    return ids.select(F.col("id").alias("seq"),
                      F.concat(F.lit("user"), (F.pmod(F.col("id"), F.lit(users)) + 1).cast("string")).alias("user_id"),
                      (uniform(seed, "id") < F.lit(abnormal_share)).alias("is_abnormal"))
