"""Skew-proof per-key scans in event order.

A running aggregate over ``Window.partitionBy(key).orderBy(t)`` sends every
row of a key to one task; one hot key (a bot user, a house account, a big
country) then decides the run time and can exceed a task's memory.  Here a
key's rows are cut into *chunks* by a monotone function of the leading order
column (a time bucket or a sequence-number range).  The running value is
computed inside each ``(key, chunk)`` partition, every chunk is summarised
to one row, the summaries are scanned per key (one small row per chunk), and
the carried-in value is joined back on ``(key, chunk)``.  The big side is
shuffled once, by ``(key, chunk)``; only the per-chunk summaries move again.

The chunk column must not decrease along the order, and keys must not be
NULL (wrap a nullable key with :func:`null_safe_key`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"

_AGG = {
    "sum": F.sum,
    "count": F.count,
    "max": F.max,
    "min": F.min,
}


def null_safe_key(col: str | Column) -> Column:
    """A non-NULL key that keeps NULL as a group of its own."""
    c = F.col(col) if isinstance(col, str) else col
    return F.struct(c.isNull().alias("is_null"), F.coalesce(c, F.lit("")).alias("value"))


_UNIT_SECONDS = {"millisecond": 0.001, "second": 1, "minute": 60, "hour": 3600, "day": 86400}


def duration_micros(width: str) -> int:
    """Microseconds in a duration written like ``'10 minutes'`` or ``'1 day'``."""
    amount, unit = width.split()
    return int(float(amount) * _UNIT_SECONDS[unit.lower().rstrip("s")] * 1_000_000)


def floor_div(x: Column, divisor: int) -> Column:
    """Floor division of a BIGINT by a positive constant.

    The dividend is first made an exact multiple of the divisor, so the
    quotient is exact for magnitudes below 2**53 (any epoch microsecond).
    """
    d = F.lit(divisor).cast("bigint")
    return ((x - F.pmod(x, d)) / d).cast("bigint")


def time_chunk(ts: str | Column, width: str) -> Column:
    """Chunk number of a timestamp: whole ``width`` intervals since the epoch (UTC)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return floor_div(F.unix_micros(c), duration_micros(width))


# Rows a chunk of the hottest key should hold at most, and the share of all
# rows one key is assumed to be able to hold.
# The session setting CHUNK_ROWS_CONF overrides the row target.
CHUNK_ROWS = 2_000_000
CHUNK_ROWS_CONF = "spark.tidemark.chunkRows"
HOT_SHARE = 1 / 3


def chunk_width(df: DataFrame, col: Column, target_rows: int | None = None, hot_share: float = HOT_SHARE) -> int:
    """Width of chunks of the numeric ``col`` so the hottest key's chunk holds about ``target_rows``.

    One aggregate pass over ``col`` gives the row count and the value range;
    a key holding ``hot_share`` of the rows at an even rate then has about
    ``target_rows`` rows per chunk.  Small tables get one chunk per key.
    """
    if target_rows is None:
        target_rows = int(df.sparkSession.conf.get(CHUNK_ROWS_CONF, str(CHUNK_ROWS)))
    stats = df.agg(F.count(col).alias("n"), F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    if not stats or not stats["n"] or stats["lo"] is None:
        return 1
    span = int(stats["hi"]) - int(stats["lo"]) + 1
    # A width over the value range makes one chunk; it must fit 64 bits.
    return min(max(1, int(span * target_rows / max(1.0, stats["n"] * hot_share)) + 1), 1 << 62)


def auto_time_chunk(df: DataFrame, ts: str, target_rows: int | None = None) -> Column:
    """Chunk number of timestamp column ``ts`` with a width sized by :func:`chunk_width`."""
    micros = F.unix_micros(F.col(ts))
    return floor_div(micros, chunk_width(df, micros, target_rows))


def auto_seq_chunk(df: DataFrame, seq: str, target_rows: int | None = None) -> Column:
    """Chunk number of an ascending sequence column with a width sized by :func:`chunk_width`."""
    return floor_div(F.col(seq).cast("bigint"), chunk_width(df, F.col(seq).cast("bigint"), target_rows))


#: Cut points measured for a key at most; one with more rows than they allow for gets larger chunks.
CUTS = 1000


def with_chunks(df: DataFrame, keys: Sequence[str], col: str, target_rows: int | None = None) -> DataFrame:
    """``df`` with a chunk number (``CHUNK``) by the leading order column ``col``, for keys too large for one task.

    Keys are counted, and only those of more than ``target_rows`` rows are cut, at
    the quantiles of their own values, so neither an outlying value nor an uneven
    rate makes a chunk large.  All other keys are one chunk each.  Without ``keys``
    the whole table is cut.  There are at most two cut points per ``target_rows``
    rows of the table, and they are broadcast.  ``df`` is read up to three times, so
    pass a written table.
    """
    if target_rows is None:
        target_rows = int(df.sparkSession.conf.get(CHUNK_ROWS_CONF, str(CHUNK_ROWS)))
    large = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > target_rows)
    if large.isEmpty():
        return df.withColumn(CHUNK, F.lit(0).cast("bigint"))
    value = F.unix_micros(col) if df.schema[col].dataType.typeName() == "timestamp" else F.col(col).cast("bigint")
    same = [F.col(f"_hot.{k}") == F.col(f"_all.{k}") for k in keys]
    hot = large.alias("_hot")
    quantiles = (df.alias("_all").join(F.broadcast(hot), same or None, "inner" if keys else "cross")
                 .groupBy(*[F.col(f"_all.{k}") for k in keys])
                 .agg(F.max("_rows").alias("_rows"), F.percentile_approx(value, [k / CUTS for k in range(1, CUTS)], 10 * CUTS).alias("_q")))
    chunks = f"least({CUTS}, ceil(_rows / {target_rows}))"
    cuts = quantiles.select(*keys, F.expr(f"array_distinct(transform(sequence(1, {chunks} - 1), k -> _q[cast(k * {CUTS} div {chunks} as int) - 1]))").alias("_cuts"))
    cuts = cuts.alias("_hot")
    chunk = F.coalesce(F.size(F.filter("_cuts", lambda cut: cut <= value)), F.lit(0)).cast("bigint")
    joined = df.alias("_all").join(F.broadcast(cuts), same or None, "left" if keys else "cross")
    return joined.select("_all.*", F.when(F.col("_cuts").isNull(), 0).otherwise(chunk).cast("bigint").alias(CHUNK))


def seq_chunk(seq: str | Column, width: int) -> Column:
    """Chunk number of an ascending sequence number: ranges of ``width`` values."""
    c = F.col(seq) if isinstance(seq, str) else seq
    return floor_div(c.cast("bigint"), width)


def prefix_aggregate(df: DataFrame, keys: Sequence[str], chunk: str, order: Sequence[str | Column],
                     specs: Sequence[tuple[str, str, Column]], inclusive: bool = True) -> DataFrame:
    """Add running aggregates per key in ``order``, cut into ``chunk`` partitions.

    ``specs`` holds ``(name, kind, expr)`` with kind ``sum``, ``count``, ``max``,
    ``min`` or ``last`` (the last non-NULL value).  With ``inclusive`` the
    current row is part of its own aggregate; without it only earlier rows are.
    A ``sum`` over no non-NULL value is NULL, a ``count`` 0.

    The chunk summaries need no window, so Spark computes them with a partial
    aggregate before their (small) shuffle; only the result branch shuffles
    the rows themselves.
    """
    part = [*keys, chunk]
    w = Window.partitionBy(*part).orderBy(*order)
    frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    local = df
    for name, kind, expr in specs:
        if kind == "last":
            local = local.withColumn(f"_l_{name}", F.last(expr, ignorenulls=True).over(frame))
        else:
            local = local.withColumn(f"_l_{name}", _AGG[kind](expr).over(frame))

    summary_aggs = []
    for name, kind, expr in specs:
        if kind == "last":
            keep = expr.isNotNull()
            summary_aggs.append(F.max_by(F.when(keep, expr), F.when(keep, F.struct(*order))).alias(f"_s_{name}"))
        else:
            summary_aggs.append(_AGG[kind](expr).alias(f"_s_{name}"))
    summary = df.groupBy(*part).agg(*summary_aggs)
    wc = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    for name, kind, _ in specs:
        s = F.col(f"_s_{name}")
        if kind == "last":
            carry_cols.append(F.last(s, ignorenulls=True).over(wc).alias(f"_c_{name}"))
        elif kind == "count":
            carry_cols.append(F.sum(s).over(wc).alias(f"_c_{name}"))
        else:
            carry_cols.append(_AGG[kind](s).over(wc).alias(f"_c_{name}"))
    carry = summary.select(*part, *carry_cols)

    out = local.join(carry, on=part, how="left")
    for name, kind, _ in specs:
        lv, cv = F.col(f"_l_{name}"), F.col(f"_c_{name}")
        if kind in ("sum", "count"):
            value = F.when(lv.isNull() & cv.isNull(), None).otherwise(F.coalesce(cv, F.lit(0)) + F.coalesce(lv, F.lit(0)))
            if kind == "count":
                value = F.coalesce(value, F.lit(0))
        elif kind == "max":
            value = F.greatest(lv, cv)
        elif kind == "min":
            value = F.least(lv, cv)
        else:
            value = F.coalesce(lv, cv)
        out = out.withColumn(name, value)
    return out.drop(*[c for n, _, _ in specs for c in (f"_l_{n}", f"_c_{n}")])


def drop_adjacent_copies(df: DataFrame, part: Sequence[str], order: Sequence[str | Column], col: str) -> DataFrame:
    """Drop rows that repeat the previous row's ``col`` within ``part`` in ``order``.

    For redelivered copies that agree on the partition and order columns: they
    sort next to each other, so removing them needs no extra shuffle beyond
    the one the following per-key scan does anyway.
    """
    prev = F.lag(col).over(Window.partitionBy(*part).orderBy(*order))
    return (df.withColumn("_prev", prev)
              .where(F.col("_prev").isNull() | (F.col("_prev") != F.col(col)))
              .drop("_prev"))


def preceding_rows_aggregate(df: DataFrame, keys: Sequence[str], chunk: str, order: Sequence[str | Column],
                             value: Column, preceding: int, out: str, kind: str = "max") -> DataFrame:
    """``kind`` of ``value`` over each row and the ``preceding`` rows before it per key.

    Rows deep inside a chunk use a local ``rowsBetween(-preceding, 0)`` frame.
    Only the first ``preceding`` rows of a chunk need rows of earlier chunks:
    the first and last ``preceding`` rows of every chunk form a thin
    subsequence (at most ``2 * preceding`` rows per chunk) in which those rows'
    true predecessors are again their immediate predecessors, so the frame is
    evaluated there per key and joined back.
    """
    part = [*keys, chunk]
    w = Window.partitionBy(*part).orderBy(*order)
    agg = _AGG[kind]
    local = (df.withColumn("_v", value)
               .withColumn("_pos", F.row_number().over(w))
               .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*part)))
               .withColumn("_local", agg("_v").over(w.rowsBetween(-preceding, 0))))
    edge = local.where((F.col("_pos") <= preceding) | (F.col("_pos") > F.col("_n") - preceding))
    we = Window.partitionBy(*keys).orderBy(chunk, *order).rowsBetween(-preceding, 0)
    fixed = (edge.withColumn("_edge", agg("_v").over(we))
                 .where(F.col("_pos") <= preceding)
                 .select(*part, "_pos", "_edge"))
    return (local.join(fixed, on=[*part, "_pos"], how="left")
                 .withColumn(out, F.when(F.col("_pos") <= preceding, F.col("_edge")).otherwise(F.col("_local")))
                 .drop("_v", "_pos", "_n", "_local", "_edge"))


def drop_copies(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per ``key`` among rows that are exact copies of each other.

    Spark de-duplicates with a partial aggregate in every map task before the
    shuffle, so even one key repeated across a third of all rows reaches its
    reducer as at most one row per map task.
    """
    return df.dropDuplicates([key] if isinstance(key, str) else key)
