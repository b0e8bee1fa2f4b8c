"""Keyed stateful stream operators: count windows, changelogs and event-time timers.

Each is a ``transformWithStateInPandas`` processor keyed by the grouping
column.  Within a micro-batch a key's rows are applied in order of the given
order column; across micro-batches the source must deliver each key's rows
in that order (or, for timers, within the watermark delay).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from tidemark.operators.scan import duration_micros
from tidemark.plans.contacts import country_tel
from tidemark.session import use_rocksdb_state


def _arm(handle: StatefulProcessorHandle, at_us: int) -> None:
    """Keep exactly one event-time timer per key, at the millisecond at or after ``at_us``.

    When it fires, every pending item the watermark has passed is handled
    and the timer is re-armed for the earliest item left.
    """
    at_ms = -(-int(at_us) // 1000)
    for t in handle.listTimers():
        if t != at_ms:
            handle.deleteTimer(t)
    handle.registerTimer(at_ms)


def _batch(rows: Iterator[pd.DataFrame]) -> pd.DataFrame:
    frames = list(rows)
    return frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)


COUNT_WINDOW_SCHEMA = StructType([
    StructField("name", StringType()), StructField("window_no", LongType()),
    StructField("last_tick_id", LongType()), StructField("total_price", DoubleType())])
PENDING_SCHEMA = StructType([
    StructField("rows", LongType()), StructField("window_no", LongType()),
    StructField("total", DoubleType()), StructField("last_id", LongType())])


class CountWindowProcessor(StatefulProcessor):
    """Sums every ``n`` consecutive rows of a key; the incomplete tail waits in state."""

    def __init__(self, n: int = 2) -> None:
        self.n = n

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.pending = handle.getValueState("pending", PENDING_SCHEMA)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _batch(rows).sort_values("tick_id")
        stored = self.pending.get()
        count, window_no, total, last_id = stored if stored is not None else (0, 0, None, -1)
        out = []
        for tick_id, price in zip(batch["tick_id"].to_numpy(np.int64), batch["price"].to_numpy(dtype=object)):
            if tick_id <= last_id:
                continue
            if price is not None and not (isinstance(price, float) and np.isnan(price)):
                total = float(price) if total is None else total + float(price)
            count, last_id = count + 1, int(tick_id)
            if count == self.n:
                out.append((key[0], window_no, last_id, total))
                count, window_no, total = 0, window_no + 1, None
        self.pending.update((count, window_no, total, last_id))
        if out:
            yield pd.DataFrame(out, columns=COUNT_WINDOW_SCHEMA.fieldNames())

    def close(self) -> None:
        pass


def count_window_stream(ticks: DataFrame, n: int = 2) -> DataFrame:
    """Streaming count windows of ``n`` ticks per account in ``tick_id`` order."""
    use_rocksdb_state(ticks.sparkSession)
    return (ticks.select("name", "tick_id", "price").groupBy("name")
                 .transformWithStateInPandas(CountWindowProcessor(n), COUNT_WINDOW_SCHEMA, "append", "None"))


TIMER_SCHEMA = StructType([StructField("name", StringType()), StructField("timer", TimestampType()),
                           StructField("total", DoubleType())])
BUFFER_SCHEMA = StructType([StructField("ts_us", LongType()), StructField("price", DoubleType())])
FOLDED_SCHEMA = StructType([StructField("total", DoubleType())])


TIMES_SCHEMA = StructType([StructField("timer_us", LongType())])


class EventTimeTimerProcessor(StatefulProcessor):
    """Each row sets a timer ``delay`` after its event time; a timer emits the sum as of its time.

    Rows wait in a list until a timer at or after their time fires; firing
    folds them into the running total, so the state holds only rows newer
    than the last fired timer.  Spark's timers have millisecond precision, so
    the exact (microsecond) timer times are kept in state and each is served
    when the key's single armed timer fires (see :func:`_arm`).
    """

    def __init__(self, delay_us: int) -> None:
        self.delay_us = delay_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.buffer = handle.getListState("buffer", BUFFER_SCHEMA)
        self.pending = handle.getListState("pending", TIMES_SCHEMA)
        self.folded = handle.getValueState("folded", FOLDED_SCHEMA)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _batch(rows)
        us = pd.to_datetime(batch["ts"]).to_numpy("datetime64[us]").astype(np.int64)
        prices = batch["price"].astype("float64").to_numpy()
        known = {t for (t,) in self.pending.get()}
        new = sorted({int(t) + self.delay_us for t in us} - known)
        if new:
            self.pending.appendList([(t,) for t in new])
            _arm(self.handle, min([*known, *new]))
        self.buffer.appendList([(int(t), None if np.isnan(p) else float(p)) for t, p in zip(us, prices)])
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        limit_us = max(expiredTimerInfo.getExpiryTimeInMs(), timerValues.getCurrentWatermarkInMs()) * 1000
        pending = [t for (t,) in self.pending.get()]
        due = sorted(t for t in pending if t <= limit_us)
        later = [t for t in pending if t > limit_us]
        if later:
            _arm(self.handle, min(later))
        if not due:
            return
        stored = self.folded.get()
        total = stored[0] if stored is not None else 0.0
        rows = sorted(self.buffer.get())
        out, i = [], 0
        for t in due:
            while i < len(rows) and rows[i][0] <= t:
                total += rows[i][1] or 0.0
                i += 1
            out.append((key[0], pd.Timestamp(t, unit="us"), total))
        self._put(self.buffer, rows[i:])
        self._put(self.pending, [(t,) for t in later])
        self.folded.update((total,))
        yield pd.DataFrame(out, columns=TIMER_SCHEMA.fieldNames())

    @staticmethod
    def _put(state, values) -> None:
        if values:
            state.put(values)
        else:
            state.clear()

    def close(self) -> None:
        pass


def event_time_timer_stream(ticks: DataFrame, watermark: str, delay: str = "2 minutes") -> DataFrame:
    """Per account, a timer ``delay`` after each tick emitting the price sum as of the timer.

    Timers fire as the watermark passes them; rows behind the watermark are
    dropped as late.
    """
    use_rocksdb_state(ticks.sparkSession)
    return (ticks.where(F.col("ts").isNotNull()).select("name", "ts", F.col("price").cast("double").alias("price"))
                 .withWatermark("ts", watermark).groupBy("name")
                 .transformWithStateInPandas(EventTimeTimerProcessor(duration_micros(delay)), TIMER_SCHEMA,
                                             "append", "EventTime"))


CHANGELOG_SCHEMA = StructType([StructField("event_id", LongType()), StructField("op", StringType()),
                               StructField("user_id", StringType()), StructField("abnormal_count", LongType())])
COUNT_STATE_SCHEMA = StructType([StructField("count", LongType()), StructField("last_us", LongType()),
                                 StructField("last_id", LongType())])


class AbnormalChangelogProcessor(StatefulProcessor):
    """Per user, the running abnormal count as change rows: ``+I`` first, then ``-U``/``+U`` pairs.

    Rows at or before the last applied arrival position are copies or
    replays and change nothing.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("count", COUNT_STATE_SCHEMA)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _batch(rows)
        us = pd.to_datetime(batch["ingest_time"]).to_numpy("datetime64[us]").astype(np.int64)
        ids = batch["event_id"].to_numpy(np.int64)
        order = np.lexsort((ids, us))
        us, ids = us[order], ids[order]
        fresh = np.ones(len(ids), dtype=bool)
        fresh[1:] = ids[1:] != ids[:-1]
        stored = self.state.get()
        count = 0
        if stored is not None:
            count, last_us, last_id = stored
            fresh &= (us > last_us) | ((us == last_us) & (ids > last_id))
        if not fresh.any():
            return
        order, us, ids = order[fresh], us[fresh], ids[fresh]
        flags = np.array([f is True for f in batch["is_abnormal"].to_numpy(dtype=object)[order]], dtype=bool)
        out = []
        for event_id in ids[flags]:
            count += 1
            if count == 1:
                out.append((int(event_id), "+I", key[0], 1))
            else:
                out += [(int(event_id), "-U", key[0], count - 1), (int(event_id), "+U", key[0], count)]
        self.state.update((int(count), int(us[-1]), int(ids[-1])))
        if out:
            yield pd.DataFrame(out, columns=CHANGELOG_SCHEMA.fieldNames())

    def close(self) -> None:
        pass


def abnormal_changelog_stream(events: DataFrame) -> DataFrame:
    """Streaming changelog of each user's running abnormal-event count, in arrival order."""
    use_rocksdb_state(events.sparkSession)
    return (events.where(F.col("user_id").isNotNull()).select("user_id", "event_id", "ingest_time", "is_abnormal")
                  .groupBy("user_id")
                  .transformWithStateInPandas(AbnormalChangelogProcessor(), CHANGELOG_SCHEMA, "append", "None"))


OVER_SCHEMA = StructType([StructField("tick_id", LongType()), StructField("name", StringType()),
                          StructField("ts", TimestampType()), StructField("max_price", DoubleType())])
TTL_SCHEMA = StructType([StructField("tick_id", LongType()), StructField("name", StringType()),
                         StructField("ts", TimestampType()), StructField("running_sum", DoubleType())])
ROW_BUFFER_SCHEMA = StructType([StructField("ts_us", LongType()), StructField("tick_id", LongType()),
                                StructField("price", DoubleType())])
CARRY_SCHEMA = StructType([StructField("a", DoubleType()), StructField("b", DoubleType()),
                           StructField("t", LongType())])


class EventOrderProcessor(StatefulProcessor):
    """Releases a key's rows in event-time order ``(ts, tick_id)`` once the watermark passes them.

    Rows wait in a list state; one timer per key (see :func:`_arm`) fires when
    the watermark passes the earliest waiting row, and every row behind the
    watermark is then handed to :meth:`step` in order, with a small carried
    state ``(a, b, t)`` that the subclass defines.
    """

    schema: StructType

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.buffer = handle.getListState("rows", ROW_BUFFER_SCHEMA)
        self.carry = handle.getValueState("carry", CARRY_SCHEMA)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _batch(rows)
        us = pd.to_datetime(batch["ts"]).to_numpy("datetime64[us]").astype(np.int64)
        prices = batch["price"].astype("float64").to_numpy()
        waiting = [r[0] for r in self.buffer.get()]
        _arm(self.handle, int(min([*waiting, *us.tolist()])))
        self.buffer.appendList([(int(t), int(i), None if np.isnan(p) else float(p))
                                for t, i, p in zip(us, batch["tick_id"].to_numpy(np.int64), prices)])
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        limit_us = max(expiredTimerInfo.getExpiryTimeInMs(), timerValues.getCurrentWatermarkInMs()) * 1000
        rows = sorted(self.buffer.get())
        ready = [r for r in rows if r[0] <= limit_us]
        if len(ready) < len(rows):
            _arm(self.handle, rows[len(ready)][0])
        if not ready:
            return
        carry = self.carry.get() or (None, None, None)
        out = []
        for t, tick_id, price in ready:
            value, carry = self.step(carry, t, price)
            out.append((tick_id, key[0], pd.Timestamp(t, unit="us"), value))
        rest = rows[len(ready):]
        if rest:
            self.buffer.put(rest)
        else:
            self.buffer.clear()
        self.carry.update(carry)
        yield pd.DataFrame(out, columns=self.schema.fieldNames())

    def step(self, carry, ts_us: int, price):
        raise NotImplementedError

    def close(self) -> None:
        pass


class OrderedFrameMaxProcessor(EventOrderProcessor):
    """The max of each row's price and the two prices released before it (carry: the last two)."""

    schema = OVER_SCHEMA

    def step(self, carry, ts_us, price):
        prev1, prev2, _ = carry
        window = [p for p in (price, prev1, prev2) if p is not None]
        return (max(window) if window else None), (price, prev1, ts_us)


class ExpiringSumProcessor(EventOrderProcessor):
    """A running price sum that restarts when a row comes ``ttl`` or more after the previous one.

    Carry: ``(sum, unused, last ts)``; every row, NULL price included, refreshes it.
    """

    schema = TTL_SCHEMA

    def __init__(self, ttl_us: int) -> None:
        self.ttl_us = ttl_us

    def step(self, carry, ts_us, price):
        total, _, last = carry
        if last is None or ts_us - last >= self.ttl_us:
            total = 0.0
        total = (total or 0.0) + (price or 0.0)
        return total, (total, None, ts_us)


def _ordered_stream(ticks: DataFrame, processor: EventOrderProcessor, watermark: str) -> DataFrame:
    use_rocksdb_state(ticks.sparkSession)
    return (ticks.where(F.col("ts").isNotNull()).select("name", "ts", "tick_id", F.col("price").cast("double"))
                 .withWatermark("ts", watermark).groupBy("name")
                 .transformWithStateInPandas(processor, processor.schema, "append", "EventTime"))


def running_sum_ttl_stream(ticks: DataFrame, watermark: str, ttl: str = "1 hour") -> DataFrame:
    """Streaming running price sum per account that expires after ``ttl`` of event time without a tick."""
    return _ordered_stream(ticks, ExpiringSumProcessor(duration_micros(ttl)), watermark)


def over_max_stream(ticks: DataFrame, watermark: str) -> DataFrame:
    """Streaming max over each tick and its account's two preceding ticks in event-time order.

    A tick is emitted once the watermark passes it; ``watermark`` must cover
    the source's disorder or late ticks are dropped.  ``max_price`` is widened
    to double.
    """
    return _ordered_stream(ticks, OrderedFrameMaxProcessor(), watermark)


TOP2_SCHEMA = StructType([StructField("country", StringType()), StructField("rank", IntegerType()),
                          StructField("tel", LongType()), StructField("version", LongType())])
TOP2_STATE = StructType([StructField("first", LongType()), StructField("second", LongType()),
                         StructField("version", LongType())])


class TopTwoProcessor(StatefulProcessor):
    """Per key, the two largest non-zero values seen so far (repeats kept).

    The state holds only the two values; whenever they change the key's
    current ranks are emitted with a higher ``version``, so the latest
    version per key is the current result.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("top", TOP2_STATE)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        values = _batch(rows)["tel"].dropna().astype("int64")
        stored = self.state.get()
        first, second, version = stored if stored is not None else (None, None, 0)
        old = [v for v in (first, second) if v is not None]
        top = sorted(old + [int(v) for v in values if v != 0], reverse=True)[:2]
        if top == old:
            return
        version += 1
        self.state.update((top[0], top[1] if len(top) > 1 else None, version))
        yield pd.DataFrame({"country": [key[0]] * len(top), "rank": list(range(1, len(top) + 1)),
                            "tel": top, "version": [version] * len(top)}).astype({"rank": "int32"})

    def close(self) -> None:
        pass


def country_top2_stream(contacts: DataFrame) -> DataFrame:
    """Streaming per-country top two telephone numbers, as versioned updates."""
    use_rocksdb_state(contacts.sparkSession)
    return (country_tel(contacts).select("country", "tel").groupBy("country")
                                 .transformWithStateInPandas(TopTwoProcessor(), TOP2_SCHEMA, "append", "None"))


EVENT_STREAK_SCHEMA = StructType([StructField("user_id", StringType()), StructField("event_id", LongType()),
                                  StructField("event_time", TimestampType()), StructField("streak", IntegerType())])
EVENT_BUFFER_SCHEMA = StructType([StructField("t_us", LongType()), StructField("event_id", LongType()),
                                  StructField("abnormal", IntegerType())])
EVENT_STREAK_STATE = StructType([StructField("streak", LongType()), StructField("last_us", LongType()),
                                 StructField("last_id", LongType())])


class EventTimeStreakProcessor(StatefulProcessor):
    """Streak alerts in event-time order for out-of-order sources.

    A user's events wait until the watermark passes them, then are applied in
    ``(event_time, event_id)`` order; copies and events at or before the last
    applied position are skipped.
    """

    def __init__(self, threshold: int = 3) -> None:
        self.threshold = threshold

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.buffer = handle.getListState("events", EVENT_BUFFER_SCHEMA)
        self.state = handle.getValueState("streak", EVENT_STREAK_STATE)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _batch(rows)
        us = pd.to_datetime(batch["event_time"]).to_numpy("datetime64[us]").astype(np.int64)
        flags = [1 if f is True else 0 for f in batch["is_abnormal"].to_numpy(dtype=object)]
        waiting = [r[0] for r in self.buffer.get()]
        _arm(self.handle, int(min([*waiting, *us.tolist()])))
        self.buffer.appendList([(int(t), int(i), f) for t, i, f in zip(us, batch["event_id"].to_numpy(np.int64), flags)])
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        limit_us = max(expiredTimerInfo.getExpiryTimeInMs(), timerValues.getCurrentWatermarkInMs()) * 1000
        rows = sorted(self.buffer.get())
        ready = [r for r in rows if r[0] <= limit_us]
        if len(ready) < len(rows):
            _arm(self.handle, rows[len(ready)][0])
        if not ready:
            return
        streak, last_us, last_id = self.state.get() or (0, None, None)
        out = []
        for t, event_id, abnormal in ready:
            if last_us is not None and (t, event_id) <= (last_us, last_id):
                continue
            streak = streak + 1 if abnormal else 0
            last_us, last_id = t, event_id
            if abnormal and streak >= self.threshold:
                out.append((key[0], event_id, pd.Timestamp(t, unit="us"), streak))
        rest = rows[len(ready):]
        if rest:
            self.buffer.put(rest)
        else:
            self.buffer.clear()
        self.state.update((streak, last_us, last_id))
        if out:
            yield pd.DataFrame(out, columns=EVENT_STREAK_SCHEMA.fieldNames()).astype({"streak": "int32"})

    def close(self) -> None:
        pass


def event_time_streak_stream(events: DataFrame, watermark: str, threshold: int = 3) -> DataFrame:
    """Streaming streak alerts with each user's events ordered by event time, not arrival.

    ``watermark`` bounds how late an event may arrive and still be applied in
    order; later ones are dropped.
    """
    use_rocksdb_state(events.sparkSession)
    return (events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
                  .select("user_id", "event_id", "event_time", "is_abnormal")
                  .withWatermark("event_time", watermark).groupBy("user_id")
                  .transformWithStateInPandas(EventTimeStreakProcessor(threshold), EVENT_STREAK_SCHEMA,
                                              "append", "EventTime"))
