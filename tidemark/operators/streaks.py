"""Runs of consecutive flagged events per key (the streak counter).

Per key, walking events in order, a flagged event adds 1 to a counter and
any other event sets it to 0.  The counter after each event is

    streak = position - position of the latest unflagged event at or before it

which is a prefix scan; it is computed chunk by chunk (see
:mod:`tidemark.operators.scan`) so a key holding a third of all rows is still
spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.scan import CHUNK, with_chunks


def with_streaks(df: DataFrame, key: str, order: Sequence[str], flag: Column, chunk: Column,
                 dedup_on: str | None = None, keep: Sequence[str] = (), out: str = "streak") -> DataFrame:
    """Rows ``key, *order, dedup_on, *keep`` with the consecutive-flag counter ``out`` (INT).

    ``key`` must not be NULL; a NULL ``flag`` counts as unflagged.  ``chunk``
    must not decrease along ``order`` (a bucket of the leading order column).
    With ``dedup_on``, rows repeating the previous row's value of that column
    are dropped as redelivered copies; copies must agree on ``key`` and
    ``order`` so they sort next to each other.

    The per-chunk summary is aggregated from the same projected rows as the
    result (every column is referenced), so both branches can share one
    shuffle of the input instead of shuffling it twice.
    """
    part = [key, "_chunk"]
    w = Window.partitionBy(*part).orderBy(*order)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = list(dict.fromkeys([key, *order, *([dedup_on] if dedup_on else []), *keep]))
    rows = df.select(*cols, chunk.alias("_chunk"), F.coalesce(flag, F.lit(False)).alias("_flag"))
    # Both zero, but they read every projected column in both branches (the
    # summary and the result), so the optimizer prunes neither differently
    # whatever the caller keeps, and the two branches share one exchange.  The
    # row term multiplies a double, which the optimizer cannot fold to zero.
    every = F.min(F.xxhash64(*rows.columns)) * F.lit(0)
    row_zero = (F.xxhash64(*rows.columns).cast("double") * F.lit(0.0)).cast("bigint")
    if dedup_on:
        rows = (rows.withColumn("_prev", F.lag(dedup_on).over(w))
                    .where(F.col("_prev").isNull() | (F.col("_prev") != F.col(dedup_on)))
                    .drop("_prev"))
    rows = (rows.withColumn("_pos", F.row_number().over(w))
                .withColumn("_reset", F.max(F.when(~F.col("_flag"), F.col("_pos"))).over(run)))

    per_chunk = rows.groupBy(*part).agg((F.count(F.lit(1)) + every).alias("_n"),
                                        F.max(F.when(~F.col("_flag"), F.col("_pos"))).alias("_last_reset"))
    wc = Window.partitionBy(key).orderBy("_chunk")
    before = wc.rowsBetween(Window.unboundedPreceding, -1)
    carry = (per_chunk
             .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
             .withColumn("_reset_abs", F.col("_offset") + F.col("_last_reset"))
             .withColumn("_carry", F.col("_offset") - F.coalesce(F.max("_reset_abs").over(before), F.lit(0)))
             .select(*part, "_carry"))
    streak = F.when(F.col("_reset").isNull(), F.col("_carry") + F.col("_pos")).otherwise(F.col("_pos") - F.col("_reset"))
    streak = streak + row_zero
    return (rows.join(carry, on=part, how="left")
                .withColumn(out, streak.cast("int"))
                .drop("_chunk", "_flag", "_pos", "_reset", "_carry"))


def with_runs(df: DataFrame, key: str, order: Sequence[str], flag: Column) -> DataFrame:
    """``df`` with each row's place among its key's runs of consecutive flagged rows.

    ``before`` is the number of flagged rows directly before this one, ``streak`` the
    counter after it, and ``run`` the number of unflagged rows before it.  The rows of
    one key and ``run`` are thus a longest run of flagged rows, if any, and the
    unflagged row that ended it.  A NULL ``flag`` is unflagged; keys must not be NULL.
    Rows are sorted once, within chunks (see :func:`~tidemark.operators.scan.with_chunks`).
    """
    rows = with_chunks(df, [key], order[0]).withColumn("_flag", F.coalesce(flag, F.lit(False)))
    part = [key, CHUNK]
    within = Window.partitionBy(*part).orderBy(*order)
    earlier = within.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_pos", F.row_number().over(within))
    rows = (rows.withColumn("_reset", F.max(F.when(~F.col("_flag"), F.col("_pos"))).over(earlier))
                .withColumn("_resets", F.count(F.when(~F.col("_flag"), 1)).over(earlier)))
    chunks = rows.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"), F.max(F.when(~F.col("_flag"), F.col("_pos"))).alias("_last"),
                                     F.count(F.when(~F.col("_flag"), 1)).alias("_k"))
    ahead = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("bigint")
    chunks = chunks.withColumn("_start", F.coalesce(F.sum("_n").over(ahead), zero))
    carried = chunks.select(*part, (F.col("_start") - F.coalesce(F.max(F.col("_start") + F.col("_last")).over(ahead), zero)).alias("_open"),
                            F.coalesce(F.sum("_k").over(ahead), zero).alias("_done"))
    before = F.when(F.col("_reset").isNull(), F.col("_open") + F.col("_pos") - 1).otherwise(F.col("_pos") - 1 - F.col("_reset"))
    return (rows.join(carried, part).withColumn("before", before)
                .withColumn("streak", F.when(F.col("_flag"), F.col("before") + 1).otherwise(zero))
                .withColumn("run", F.col("_done") + F.col("_resets"))
                .select(*df.columns, "before", "streak", "run"))
