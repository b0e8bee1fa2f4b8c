"""Running streaming queries to the end of the available input."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

def run_available(writer: DataStreamWriter, timeout_s: int | None = None) -> StreamingQuery:
    """Start ``writer`` with an available-now trigger and wait until it has read everything.

    The query stops by itself.  With ``timeout_s``, one that has not stopped by
    then is stopped and an error raised; without, it may take as long as it needs.
    """
    query = writer.trigger(availableNow=True).start()
    try:
        finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination() is None
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    if not finished:
        raise TimeoutError(f"streaming query did not finish within {timeout_s} s")
    return query
