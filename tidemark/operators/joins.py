"""Joins between feeds: equi, interval, window, reconciliation, as-of control and timed gates.

Every join keeps an equality key.  Time-range conditions are turned into equality on a time
bucket as well, so a hot key never compares all of its rows with each other: a pair is only
considered when both rows fall in neighbouring buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import duration_us, floor_us, from_micros, micros
from tidemark.operators.scan import running_aggregates

#: Few enough to compare an event with each, enough that a range seldom lies in two slots.
CONTROLS_PER_SLOT = 8


def _index(us: Column, width: int) -> Column:
    """Exact bucket number of epoch microseconds ``us`` for buckets of ``width``."""
    return (floor_us(us, width) / F.lit(width)).cast("long")


def inner_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every pair of rows with equal ``keys``, each pair once.

    On streams this keeps all history of both sides in state; prefer :func:`interval_join`
    there, which lets the watermark evict rows that can no longer match.
    """
    return left.join(right, list(keys), "inner")


def interval_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                  lower: str, upper: str) -> DataFrame:
    """Pairs with equal ``key`` and ``left_ts + lower <= right_ts <= left_ts + upper``.

    Both sides must have distinct column names apart from ``key``.  The right side is
    bucketed by ``right_ts`` in buckets as wide as the interval; each left row is sent to the
    (at most two) buckets its interval overlaps, and the join key is ``(key, bucket)``.
    """
    lo, hi = duration_us(lower), duration_us(upper)
    width = max(hi - lo, 1)
    lt, rt = micros(left_ts), micros(right_ts)
    l_b = F.explode(F.sequence(_index(lt + F.lit(lo), width),
                               _index(lt + F.lit(hi), width))).alias("__b")
    r_b = _index(rt, width).alias("__b")
    lk, rk = "__l_key", "__r_key"
    ls = left.select(F.col(key).alias(lk), *[c for c in left.columns if c != key], l_b)
    rs = right.select(F.col(key).alias(rk), *[c for c in right.columns if c != key], r_b) \
        .withColumnRenamed("__b", "__rb")
    cond = (F.col(lk) == F.col(rk)) & (F.col("__b") == F.col("__rb")) & \
        (micros(right_ts) >= micros(left_ts) + lo) & (micros(right_ts) <= micros(left_ts) + hi)
    j = ls.join(rs, cond, "inner")
    return j.select(F.col(lk).alias(key), *[c for c in left.columns if c != key],
                    *[c for c in right.columns if c != key])


def window_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                size: str) -> DataFrame:
    """Pairs with equal ``key`` whose times fall in the same tumbling window of ``size``;
    adds ``window_start``."""
    width = duration_us(size)
    ls = left.withColumn("__w", floor_us(micros(left_ts), width))
    rs = right.withColumn("__w", floor_us(micros(right_ts), width))
    j = ls.join(rs, [key, "__w"], "inner")
    return j.withColumn("window_start", from_micros(F.col("__w"))).drop("__w")


def earliest_per_key(df: DataFrame, key: str, order: Sequence[str], ts: str) -> DataFrame:
    """``key, ts``: per key, the time of the row first in ``order``."""
    first = F.min_by(F.col(ts), F.struct(*[F.col(o) for o in order]))
    return df.groupBy(key).agg(first.alias(ts))


def reconcile(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
              tolerance: str = "5 seconds") -> DataFrame:
    """Match one time per key on each side: ``key, status, left_ts, right_ts``.

    ``matched`` when both sides exist within ``tolerance``; otherwise each existing side
    yields its own row, ``left_only`` or ``right_only``.
    """
    tol = duration_us(tolerance)
    j = left.join(right, key, "full_outer")
    both = F.col(left_ts).isNotNull() & F.col(right_ts).isNotNull()
    close = both & (F.abs(micros(left_ts) - micros(right_ts)) <= tol)
    rows = F.when(close, F.array(F.struct(F.lit("matched").alias("status"),
                                          F.col(left_ts).alias("l"), F.col(right_ts).alias("r"))))
    none_ts = F.lit(None).cast("timestamp")
    rows = rows.otherwise(F.filter(F.array(
        F.struct(F.lit("left_only").alias("status"), F.col(left_ts).alias("l"),
                 none_ts.alias("r")),
        F.struct(F.lit("right_only").alias("status"), none_ts.alias("l"),
                 F.col(right_ts).alias("r"))),
        lambda s: F.when(s["status"] == "left_only", s["l"].isNotNull())
                   .otherwise(s["r"].isNotNull())))
    return j.select(key, F.explode(rows).alias("__s")).select(
        key, F.col("__s.status").alias("status"), F.col("__s.l").alias(left_ts),
        F.col("__s.r").alias(right_ts))


def control_ranges(controls: DataFrame, value: str, ts: str = "ts", tie: str = "control_id",
                   initial: str = "") -> DataFrame:
    """Validity ranges of a broadcast control value: ``value, valid_from_us, valid_to_us``.

    The value at time ``t`` is the one of the control greatest in ``(ts, tie)`` with
    ``ts <= t``; before the first control it is ``initial``.  Open ends are null.
    """
    day = duration_us("1 day")
    order = [F.col(ts).desc(), F.col(tie).desc()]
    bucket = -floor_us(micros(ts), day)
    nxt = running_aggregates(controls.select(value, ts, tie), [], order, bucket,
                             {"__next": ("min", micros(ts))}, inclusive=False)
    ranges = nxt.select(F.col(value), micros(ts).alias("valid_from_us"),
                        F.col("__next").alias("valid_to_us")) \
        .where(F.col("valid_to_us").isNull() | (F.col("valid_to_us") > F.col("valid_from_us")))
    first = controls.agg(F.min(micros(ts)).alias("valid_to_us"))
    before = first.select(F.lit(initial).alias(value),
                          F.lit(None).cast("long").alias("valid_from_us"), "valid_to_us")
    return ranges.unionByName(before)


def filter_by_control(events: DataFrame, controls: DataFrame, col: str, value: str = "target",
                      ts: str = "ts", control_ts: str = "ts", tie: str = "control_id",
                      initial: str = "") -> DataFrame:
    """Keep events whose ``col`` equals the control value in force at the event's ``ts``.

    The ranges table has about one row per control.  It is joined on the value and on slots of
    time that hold a few controls each, so that an event meets the ranges of its slot and not all
    that ever had its value.  The events are never shuffled when adaptive execution broadcasts the
    (measured) small side.  The times of the controls are read first, for the width of the slots.
    """
    us = micros(control_ts)
    first, last, timed, timeless = controls.agg(
        F.min(us), F.max(us), F.count(us), F.count_if(us.isNull())).first()
    first, last = first or 0, last or 0
    # A control without a time holds in every slot, so the more there are, the fewer slots.
    width = (last - first) // max(timed // (CONTROLS_PER_SLOT * (1 + timeless)), 1) + 1

    def slot(time: Column) -> Column:
        """Slot of a time; before the first control it is the first one, after the last the last."""
        return _index(F.greatest(F.least(time, F.lit(last)), F.lit(first)), width)

    t = micros(ts)
    cond = (F.col(col) == F.col("__cv")) & (F.col("__slot") == F.col("__in")) & \
        (F.col("__from").isNull() | (F.col("__from") <= t)) & \
        (F.col("__to").isNull() | (t < F.col("__to")))
    slots = F.sequence(slot(F.coalesce("valid_from_us", F.lit(first))), slot(F.col("valid_to_us")))
    r = control_ranges(controls, value, control_ts, tie, initial).select(
        F.col(value).alias("__cv"), F.col("valid_from_us").alias("__from"),
        F.col("valid_to_us").alias("__to"), F.explode(slots).alias("__in"))
    return events.withColumn("__slot", slot(t)).join(r, cond, "left_semi").select(*events.columns)


def timed_gate(events: DataFrame, switches: DataFrame, key: str, event_id: str,
               ts: str = "ts", duration_ms: str = "duration_ms",
               bucket: str = "1 minute") -> DataFrame:
    """Keep events while their key's gate is open.

    A switch ``(key, ts, duration_ms)`` opens the gate at ``ts`` and closes it at
    ``ts + duration_ms``; every close closes, so a later switch does not extend an earlier
    one.  At equal times closes come first, then opens, then events.  An event passes when the
    latest open at or before it is not followed by a close at or before it.

    Implemented as running maxima of open and close times over the union of edges and events
    in time order, per key (two-level scan, no task per key).
    """
    t_us = micros(ts)
    carried = [c for c in events.columns if c != key]

    def nulls() -> list[Column]:
        return [F.lit(None).cast(events.schema[c].dataType).alias(c) for c in carried]

    no_time = F.lit(None).cast("long")
    close_us = t_us + F.col(duration_ms) * 1000
    opens = switches.select(F.col(key), t_us.alias("__t"), F.lit(1).alias("__kind"),
                            t_us.alias("__open"), no_time.alias("__close"), *nulls())
    closes = switches.select(F.col(key), close_us.alias("__t"), F.lit(0).alias("__kind"),
                             no_time.alias("__open"), close_us.alias("__close"), *nulls())
    evs = events.select(F.col(key), t_us.alias("__t"), F.lit(2).alias("__kind"),
                        no_time.alias("__open"), no_time.alias("__close"), *carried)
    edges = opens.unionByName(closes).unionByName(evs)
    b = floor_us(F.col("__t"), duration_us(bucket))
    scanned = running_aggregates(
        edges, [key], ["__t", "__kind", event_id], b,
        {"__last_open": ("max", F.col("__open")), "__last_close": ("max", F.col("__close"))})
    passing = scanned.where((F.col("__kind") == 2) & F.col("__last_open").isNotNull()
                            & (F.col("__last_close").isNull()
                               | (F.col("__last_close") <= F.col("__last_open"))))
    return passing.select(*events.columns)
