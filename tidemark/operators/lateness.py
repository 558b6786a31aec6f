"""Event-time progress of a feed replayed in arrival order, and late-row tagging.

A streaming engine's watermark is "the largest event time seen so far, minus the tolerated
disorder".  Replayed over a finished table, a row's watermark is derived from the rows that
arrived *before* it.  With ``M`` the largest earlier ``ts``, the watermark is
``M - delay - 1 ms`` (null for the first row); a row is late when ``ts < watermark``, and the
event-time window ``[start, end)`` is closed for it when ``end - 1 ms <= watermark``, i.e.
when ``end + delay <= M``.

``M`` is a global running maximum in arrival order, computed with the two-level scan of
:mod:`tidemark.operators.scan`: buckets are epoch-aligned minutes of the arrival time, so the
work spreads over all tasks, and the one serial step (a running maximum over the bucket table)
handles one row per minute of the feed's span (43,200 for a month), whatever its volume.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import duration_us, floor_us, from_micros, micros
from tidemark.operators.scan import running_aggregates

ONE_MS_US = 1_000
DEFAULT_BUCKET = "1 minute"


def prior_max(df: DataFrame, values: Mapping[str, Column | str], order: Sequence[str],
              keys: Sequence[str] = (), bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Add, per entry of ``values``, the largest value among rows strictly earlier in ``order``.

    ``order[0]`` must be a timestamp (the arrival time); the rest breaks ties uniquely.
    Values are compared as epoch microseconds and returned as longs.
    """
    first = order[0]
    bkt = floor_us(micros(first), duration_us(bucket))
    aggs = {}
    for name, col in values.items():
        c = F.col(col) if isinstance(col, str) else col
        aggs[name] = ("max", micros(c))
    return running_aggregates(df, keys, list(order), bkt, aggs, inclusive=False)


def with_prior_max_ts(df: DataFrame, ts: str = "ts", order: Sequence[str] = ("arrival_ts", "seq"),
                      out: str = "prior_max_us", bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Add ``out``: the largest ``ts`` (epoch us) of rows earlier in arrival order, or null."""
    return prior_max(df, {out: ts}, order, bucket=bucket)


def watermark_us(prior_max_us: Column, delay: str | int = 0) -> Column:
    """Watermark (epoch us) for a row whose earlier rows reached ``prior_max_us``."""
    return prior_max_us - F.lit(duration_us(delay) + ONE_MS_US)


def window_closed(window_end_us: Column, prior_max_us: Column, delay: str | int = 0,
                  grace: str | int = 0) -> Column:
    """True when the window ending at ``window_end_us`` was closed (after ``grace``) for the
    row; false when no watermark exists yet."""
    wm = watermark_us(prior_max_us, delay)
    closed = (window_end_us - F.lit(ONE_MS_US) + F.lit(duration_us(grace))) <= wm
    return F.coalesce(closed, F.lit(False))


def tag_late_rows(df: DataFrame, delay: str | int = "5 seconds", ts: str = "ts",
                  order: Sequence[str] = ("arrival_ts", "seq"),
                  bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Add ``watermark`` (timestamp, null for the first row) and ``is_late`` (``ts < watermark``).

    Filtering on ``is_late`` gives the main and the late-data output from one pass.
    """
    d = with_prior_max_ts(df, ts=ts, order=order, out="__prior_max", bucket=bucket)
    wm = watermark_us(F.col("__prior_max"), delay)
    return (d.withColumn("watermark", from_micros(wm))
             .withColumn("is_late", F.coalesce(micros(ts) < wm, F.lit(False)))
             .drop("__prior_max"))
