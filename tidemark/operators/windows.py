"""Event-time windows, sessions and late-row detection in batch form.

Windows are half-open ``[start, end)`` and aligned to the epoch in UTC; all
arithmetic is on epoch microseconds so the session time zone never matters.
Sessions and the watermark are scans in event (or arrival) order and use the
chunked per-key scan, so a hot key is not confined to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import CHUNK, duration_micros, floor_div, prefix_aggregate, with_chunks


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def micros_to_ts(us: Column) -> Column:
    return F.timestamp_micros(us.cast("bigint"))


def tumbling_start(ts: str | Column, size: str) -> Column:
    """Start of the ``size`` window holding ``ts``."""
    w = duration_micros(size)
    return micros_to_ts(floor_div(F.unix_micros(_c(ts)), w) * F.lit(w))


def tumbling_end(ts: str | Column, size: str) -> Column:
    w = duration_micros(size)
    return micros_to_ts((floor_div(F.unix_micros(_c(ts)), w) + 1) * F.lit(w))


def sliding_windows(ts: str | Column, size: str, slide: str) -> Column:
    """Array of the starts of every ``size`` window, starting each ``slide``, that holds ``ts``."""
    size_us, slide_us = duration_micros(size), duration_micros(slide)
    t = F.unix_micros(_c(ts))
    last = floor_div(t, slide_us) * F.lit(slide_us)
    first = floor_div(t - F.lit(size_us), slide_us) * F.lit(slide_us) + F.lit(slide_us)
    return F.transform(F.sequence(first, last, F.lit(slide_us)), lambda s: micros_to_ts(s))


def with_sessions(df: DataFrame, keys: Sequence[str], chunk: str, ts: str, order: Sequence[str],
                  gap: str | None = None, gap_us: Column | None = None) -> DataFrame:
    """Add ``session_start`` and ``_reach`` (the row's ``ts + gap`` in microseconds).

    With a fixed ``gap`` a row starts a session when it is more than ``gap``
    after the previous row.  With a per-row ``gap_us`` a row starts a session
    when its time is after the largest ``ts + gap`` of all earlier rows of the
    key (equal joins).  The session ends at the largest reach of its rows.
    """
    t = F.unix_micros(F.col(ts))
    g = F.lit(duration_micros(gap)) if gap is not None else gap_us
    rows = df.withColumn("_t", t).withColumn("_reach", t + g)
    rows = prefix_aggregate(rows, keys, chunk, order, [("_prev_reach", "max", F.col("_reach"))], inclusive=False)
    rows = rows.withColumn("_start", F.col("_prev_reach").isNull() | (F.col("_t") > F.col("_prev_reach")))
    rows = prefix_aggregate(rows, keys, chunk, order, [("_session", "max", F.when(F.col("_start"), F.col("_t")))])
    return rows.withColumn("session_start", micros_to_ts(F.col("_session"))).drop("_t", "_prev_reach", "_start", "_session")


def with_watermark(df: DataFrame, chunk: str, arrival: Sequence[str], ts: str, delay: str) -> DataFrame:
    """Add ``watermark``: the largest ``ts`` among rows strictly earlier in arrival order, minus ``delay``.

    The watermark is global (not per key); it is scanned per arrival chunk and
    the chunk maxima are carried forward in a one-row-per-chunk scan.
    """
    rows = prefix_aggregate(df, [], chunk, arrival, [("_wm_max", "max", F.unix_micros(F.col(ts)))], inclusive=False)
    return rows.withColumn("watermark", micros_to_ts(F.col("_wm_max") - F.lit(duration_micros(delay)))).drop("_wm_max")


def largest_disorder(df: DataFrame, arrival: Sequence[str], ts: str) -> int:
    """How many microseconds the ``ts`` of a row lies behind that of an earlier arrival at most; 0 if all are in order.

    This is the lateness that a stream of the same rows has to allow to lose none.
    """
    rows = with_chunks(df.where(F.col(ts).isNotNull()).select(*dict.fromkeys([*arrival, ts])), [], arrival[0])
    behind = F.unix_micros("watermark") - F.unix_micros(ts)
    return with_watermark(rows, CHUNK, arrival, ts, "0 seconds").agg(F.greatest(F.max(behind), F.lit(0))).first()[0]
