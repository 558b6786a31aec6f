"""Keyed stream steps that see the rows of a key in event-time order.

The rows of a key wait in Spark's state store until the watermark has passed them, so that the
result does not depend on how a feed was split into batches. One timer per key wakes it for the
first waiting row or for a deadline of its own. What waits when a job stops goes on after a
restart from the same checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.types import StructType

#: Python stream steps with several states need this store.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class InOrder(StatefulProcessor):
    """Base of the steps. A subclass names its columns and handles one row or deadline at a time.

    ``waits`` are the columns a row needs, of which the first two order it: the event time in
    microseconds and what breaks ties. ``keeps`` is what the step remembers of a key.
    """

    waits = ""
    keeps = ""
    gives = ""

    def take(self, kept: tuple | None, *row: Any) -> tuple[tuple | None, Sequence[tuple]]:
        """What to remember after the next row, and the results that it settles."""
        raise NotImplementedError

    def due(self, kept: tuple | None) -> int | None:
        """The next deadline (microseconds), if any."""
        return None

    def passed(self, kept: tuple | None) -> tuple[tuple | None, Sequence[tuple]]:
        """As :meth:`take`, once all rows up to the deadline were taken."""
        return kept, ()

    def init(self, handle: Any) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", self.waits)
        self.kept = handle.getValueState("kept", self.keeps)
        self.alarm = handle.getValueState("alarm", "at long")

    def wake_at(self, us: int | None) -> None:
        """Move the key's one timer to the first millisecond that is not before ``us``."""
        set_for = self.alarm.get()
        at = None if us is None else -(-us // 1000)
        if set_for and set_for[0] != at:
            self.handle.deleteTimer(set_for[0])
        if at is None:
            self.alarm.clear()
        elif not set_for or set_for[0] != at:
            self.handle.registerTimer(at)
            self.alarm.update((at,))

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        new = [tuple(row[name] for name in self.names) for row in rows]
        self.waiting.appendList(new)
        first, set_for = min(row[0] for row in new), self.alarm.get()
        if not set_for or first < set_for[0] * 1000:
            self.wake_at(first)
        return iter(())

    def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[Row]:
        self.alarm.clear()
        now = timerValues.getCurrentWatermarkInMs() * 1000
        rows = sorted((tuple(row) for row in self.waiting.get()), key=lambda row: row[:2])
        ready = sum(row[0] <= now for row in rows)
        kept, out = self.kept.get(), []
        for row in rows[:ready]:
            kept, found = self.take(kept, *row)
            out += found
        while (deadline := self.due(kept)) is not None and deadline <= now:
            kept, found = self.passed(kept)
            out += found
        if ready and ready < len(rows):
            self.waiting.put(rows[ready:])
        elif ready:
            self.waiting.clear()
        if kept is None:
            self.kept.clear()
        else:
            self.kept.update(kept)
        self.wake_at(min((t for t in (deadline, rows[ready][0] if ready < len(rows) else None)
                          if t is not None), default=None))
        for found in out:
            yield Row(**dict(zip(self.results, (*key, *found))))

    def close(self) -> None:
        pass


def each_in_order(df: DataFrame, keys: Sequence[str], step: InOrder) -> DataFrame:
    """Run ``step`` for every key of a stream with a watermark. Results start with the keys."""
    df.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    step.names = StructType.fromDDL(step.waits).names  # workers can't parse types
    step.results = StructType.fromDDL(step.gives).names
    return df.groupBy(*keys).transformWithState(step, step.gives, "Append", "EventTime")


class RiseAlerts(InOrder):
    """An alert once a temperature has risen and not fallen for ``hold_us``."""

    waits = "t long, reading_id long, temperature double"
    keeps = "last double, pending long"
    gives = "sensor_id string, fire_us long"

    def __init__(self, hold_us: int):
        self.hold_us = hold_us

    def take(self, kept, t, reading_id, temperature):
        last, pending = kept or (None, None)
        if temperature is None:
            return kept, ()
        fired = [(pending,)] if pending is not None and pending <= t else []
        if fired:
            pending = None
        if last is not None and temperature > last and pending is None:
            pending = t + self.hold_us
        elif last is not None and temperature < last:
            pending = None
        return (temperature, pending), fired

    def due(self, kept):
        return kept and kept[1]

    def passed(self, kept):
        return (kept[0], None), [(kept[1],)]


class PaymentTimeouts(InOrder):
    """Order attempts as ``paid``, or as ``timeout`` at ``within_us`` after their creation."""

    waits = "t long, event_id long, event_type string"
    keeps = "event_id long, t long"
    gives = "order_id long, create_event_id long, create_us long, status string, resolved_us long"

    def __init__(self, within_us: int):
        self.within_us = within_us

    def take(self, kept, t, event_id, event_type):
        out = []
        if kept and event_type == "pay" and t <= kept[1] + self.within_us:
            out = [(*kept, "paid", t)]
        elif kept and t >= kept[1] + self.within_us:
            out = self.passed(kept)[1]
        return ((event_id, t) if event_type == "create" else None), out

    def due(self, kept):
        return kept and kept[1] + self.within_us

    def passed(self, kept):
        return None, [(*kept, "timeout", kept[1] + self.within_us)]


class FailSequences(InOrder):
    """Three failed logins in a row; what is kept are the failures before the next attempt."""

    waits = "t long, login_id long, ip string, result string"
    keeps = "t1 long, ip1 string, t2 long, ip2 string, n int"
    gives = "user_id long, t1 long, t2 long, t3 long, ip1 string, ip2 string, ip3 string"

    def take(self, kept, t, login_id, ip, result):
        if result != "fail":
            return None, ()
        t1, ip1, t2, ip2, n = kept or (None, None, None, None, 0)
        found = [(t1, t2, t, ip1, ip2, ip)] if n == 2 else ()
        return (t2, ip2, t, ip, min(n + 1, 2)), found


class PaymentMatches(InOrder):
    """The first payment of an order and its first receipt: matched if at most ``apart_us`` lie
    between them, else each by itself. One that stays alone is released at that age.

    The times are kept for good, as repeats of either must not count again.
    """

    waits = "t long, from_app boolean"
    keeps = "app long, receipt long, released boolean"
    gives = "order_id long, status string, app_us long, receipt_us long"

    def __init__(self, apart_us: int):
        self.apart_us = apart_us

    def take(self, kept, t, from_app):
        app, receipt, released = kept or (None, None, False)
        if (app if from_app else receipt) is not None:
            return kept, ()
        first = receipt if from_app else app
        now = (t, receipt, released) if from_app else (app, t, released)
        if first is None:
            return now, ()
        if not released and t - first <= self.apart_us:
            return (*now[:2], True), [("matched", *now[:2])]
        alone = [("left_only", t, None) if from_app else ("right_only", None, t)]
        return (*now[:2], True), alone if released else [*self.passed(kept)[1], *alone]

    def due(self, kept):
        return None if kept is None or kept[2] else (kept[1] if kept[0] is None else kept[0]) + self.apart_us

    def passed(self, kept):
        app, receipt, _ = kept
        return (app, receipt, True), [("left_only" if receipt is None else "right_only", app, receipt)]


class Gates(InOrder):
    """Readings taken while a gate is open. A switch opens it, and each switch's own end closes it.

    At equal times gates close first, then open, then readings come.
    """

    waits = "t long, is_reading boolean, reading_id long, temperature double, until long"
    keeps = "opened long, closes array<bigint>"
    gives = "sensor_id string, reading_id long, ts_us long, temperature double"

    def take(self, kept, t, is_reading, reading_id, temperature, until):
        if not is_reading:
            ends = [*(kept[1] if kept else ()), *([] if until is None else [until])]
            return (t, [end for end in ends if end > t]), ()
        is_open = kept is not None and not any(end <= t for end in kept[1])
        return kept, [(reading_id, t, temperature)] if is_open else ()

