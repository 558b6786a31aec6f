"""Keyed timer logic replayed over finished tables: rise alerts and periodic means.

Both are ordered folds: each timer depends on the previous one, which no window frame
expresses.  They are still split finely: a key's rows are cut into *segments* wherever the gap
between consecutive rows is at least the timer's delay, because any timer pending before such
a gap has fired by the next row.  Segments are hash-partitioned and folded independently,
streaming through sorted rows, so a hot key spreads over many tasks and only fold state is
held in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tidemark.functions.time import duration_us, floor_us, from_micros, micros
from tidemark.operators.grouped import Fold, fold_sorted_groups
from tidemark.operators.scan import previous_values, running_aggregates

SEGMENT_BUCKET = "1 minute"


def _segment(df: DataFrame, keys: Sequence[str], order: Sequence[str], gap_us: int,
             bucket_width: str = SEGMENT_BUCKET) -> DataFrame:
    """Add ``__t`` (epoch us of ``order[0]``) and ``__seg``: a per-key segment number that
    starts anew after every gap of at least ``gap_us``."""
    bucket = floor_us(micros(order[0]), duration_us(bucket_width))
    d = df.withColumn("__t", micros(order[0]))
    d = running_aggregates(d, keys, order, bucket, {"__prev_t": ("max", F.col("__t"))},
                           inclusive=False)
    start = F.col("__prev_t").isNull() | (F.col("__t") - F.col("__prev_t") >= gap_us)
    d = d.withColumn("__start", F.when(start, 1).otherwise(0))
    return running_aggregates(d, keys, order, bucket, {"__seg": ("sum", F.col("__start"))}) \
        .drop("__start", "__prev_t")


class _RiseFold(Fold):
    def __init__(self, hold_us: int):
        self.hold_us = hold_us

    def start(self, key: tuple):
        self.key, self.pending = key[0], None

    def step(self, row: dict):
        out = []
        t = int(row["__t"])
        if self.pending is not None and self.pending <= t:
            out.append((self.key, self.pending))
            self.pending = None
        prev, v = row["__p"], row["__v"]
        if prev is not None and not pd.isna(prev):
            if v > prev and self.pending is None:
                self.pending = t + self.hold_us
            elif v < prev:
                self.pending = None
        return out

    def finish(self):
        return [(self.key, self.pending)] if self.pending is not None else None


def rising_alerts(df: DataFrame, key: str, value: str, ts: str, tie: str,
                  hold: str = "1 second") -> DataFrame:
    """Alert when ``value`` rises and does not fall again within ``hold``.

    Per key in ``(ts, tie)`` order, skipping null/NaN values: a rise over the previous value
    arms a timer at ``ts + hold`` unless one is pending; a fall cancels it; an equal value
    does nothing.  A timer fires at its time, before rows at that time, and disarms; timers
    still pending at the end fire.  Returns ``key, fire_ts``.
    """
    hold_us = duration_us(hold)
    v = F.col(value)
    clean = df.where(v.isNotNull() & ~F.isnan(v)).select(key, ts, tie, value)
    order = [ts, tie]
    bucket = floor_us(micros(ts), duration_us(SEGMENT_BUCKET))
    clean = previous_values(clean, [key], order, bucket, [value], prefix="__prev_")
    seg = _segment(clean, [key], order, hold_us)
    rows = seg.select(key, "__seg", "__t", F.col(tie).alias("__tie"),
                      F.col(value).cast("double").alias("__v"),
                      F.col(f"__prev_{value}").cast("double").alias("__p"))
    key_type = df.schema[key].dataType
    schema = StructType([StructField(key, key_type), StructField("__fire", LongType())])
    out = fold_sorted_groups(rows, [key, "__seg"], ["__t", "__tie"],
                             lambda: _RiseFold(hold_us), schema)
    return out.select(key, from_micros(F.col("__fire")).alias("fire_ts"))


class _MeanFold(Fold):
    def __init__(self, delay_us: int):
        self.delay_us = delay_us

    def start(self, key: tuple):
        self.key, self.pending, self.last = key[0], None, None

    def step(self, row: dict):
        out = []
        t = int(row["__t"])
        if self.pending is not None and self.pending <= t:
            out.append((self.key, self.pending, self.last))
            self.pending = None
        if self.pending is None:
            self.pending = t + self.delay_us
        c = row["__cnt"]
        self.last = float(row["__sum"]) / float(c) if c else None
        return out

    def finish(self):
        if self.pending is None:
            return None
        return [(self.key, self.pending, self.last)]


def periodic_mean(df: DataFrame, key: str, value: str, ts: str, tie: str,
                  delay: str = "10 seconds") -> DataFrame:
    """Report the all-time mean of ``value`` ``delay`` after activity.

    Per key in ``(ts, tie)`` order: a row arms a timer at ``ts + delay`` unless one is
    pending.  A timer fires at its time, before rows at that time, emits the mean of the
    non-null, non-NaN values of all rows processed so far (null if none), and disarms.
    Returns ``key, fire_ts, mean``.
    """
    delay_us = duration_us(delay)
    v = F.col(value)
    clean_v = F.when(v.isNull() | F.isnan(v), None).otherwise(v)
    order = [ts, tie]
    bucket = floor_us(micros(ts), duration_us(SEGMENT_BUCKET))
    d = df.select(key, ts, tie, clean_v.alias("__cv"))
    d = running_aggregates(d, [key], order, bucket,
                           {"__sum": ("sum", F.col("__cv")), "__cnt": ("count", F.col("__cv"))})
    seg = _segment(d, [key], order, delay_us)
    rows = seg.select(key, "__seg", "__t", F.col(tie).alias("__tie"), "__sum", "__cnt")
    schema = StructType([StructField(key, df.schema[key].dataType),
                         StructField("__fire", LongType()), StructField("mean", DoubleType())])
    out = fold_sorted_groups(rows, [key, "__seg"], ["__t", "__tie"],
                             lambda: _MeanFold(delay_us), schema)
    return out.select(key, from_micros(F.col("__fire")).alias("fire_ts"), "mean")
