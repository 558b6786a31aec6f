"""Event patterns per key: consecutive failures, streaks, next-event timeouts.

All are expressed with ordered scans (:mod:`tidemark.operators.scan`) instead of one window
per key: a user with a burst of attempts is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import duration_us, floor_us, micros
from tidemark.operators.scan import previous_rows, previous_values, running_aggregates

SCAN_BUCKET = "1 hour"


def _bucket(ts: str, width: str = SCAN_BUCKET) -> Column:
    return floor_us(micros(ts), duration_us(width))


def failure_streaks(df: DataFrame, keys: Sequence[str], order: Sequence[str], is_fail: Column,
                    out: str = "streak") -> DataFrame:
    """Add ``__idx`` (1-based position in the key's order) and ``out``: the number of
    consecutive failures ending at the row (0 for a non-failure)."""
    d = df.withColumn("__fail", is_fail)
    b = _bucket(order[0])
    d = running_aggregates(d, keys, order, b, {"__idx": ("count", F.lit(1))})
    d = running_aggregates(d, keys, order, b, {
        "__reset": ("max", F.when(~F.col("__fail"), F.col("__idx")))})
    streak = F.when(F.col("__fail"), F.col("__idx") - F.coalesce(F.col("__reset"), F.lit(0))) \
        .otherwise(F.lit(0))
    return d.withColumn(out, streak.cast("long")).drop("__fail", "__reset")


def alert_streaks(df: DataFrame, keys: Sequence[str], order: Sequence[str], is_fail: Column,
                  n: int = 3) -> DataFrame:
    """Rows that are the ``n``-th or later failure in a row of their key, with ``streak``."""
    return failure_streaks(df, keys, order, is_fail).where(F.col("streak") >= n).drop("__idx")


def match_repeated(df: DataFrame, keys: Sequence[str], order: Sequence[str], cond: Column,
                   columns: Sequence[str], times: int = 3) -> DataFrame:
    """Rows ending a run of ``times`` adjacent rows of a key that all meet ``cond`` (runs
    overlap), with the run's earlier rows alongside: ``prev{i}_{c}`` is column ``c`` of the
    row ``i`` places before.  One ordered pass (see :func:`previous_rows`)."""
    k = times - 1
    d = df.withColumn("__ok", F.coalesce(cond, F.lit(False)))
    if k == 0:
        return d.where("__ok").drop("__ok")
    p = previous_rows(d, keys, order, _bucket(order[0]), [*columns, "__ok"], k)
    met = F.col("__ok")
    for i in range(1, k + 1):
        met = met & F.coalesce(F.col(f"prev{i}___ok"), F.lit(False))
    return p.where(met).drop("__ok", *[f"prev{i}___ok" for i in range(1, k + 1)])


def _step(c: str, s: int, times: int) -> Column:
    """Column ``c`` of step ``s`` (1..times) of a run ending at the current row."""
    back = times - s
    return F.col(c) if back == 0 else F.col(f"prev{back}_{c}")


def match_sequence_wide(df: DataFrame, keys: Sequence[str], order: Sequence[str], cond: Column,
                        columns: Sequence[str], times: int = 3) -> DataFrame:
    """One row per run: ``keys..., c1..c{times}`` for each of ``columns``."""
    runs = match_repeated(df, keys, order, cond, columns, times)
    return runs.select(*keys, *[_step(c, s, times).alias(f"{c}{s}")
                                for c in columns for s in range(1, times + 1)])


def match_sequence_lists(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                         cond: Column, columns: Sequence[str], times: int = 3) -> DataFrame:
    """One row per run: ``keys...`` and one ordered array per column."""
    runs = match_repeated(df, keys, order, cond, columns, times)
    return runs.select(*keys, *[F.array(*[_step(c, s, times) for s in range(1, times + 1)])
                                .alias(c) for c in columns])


def next_event_timeout(df: DataFrame, key: str, order: Sequence[str], kind: str, ts: str,
                       first: str, then: str, within: str = "5 seconds",
                       inclusive: bool = False) -> DataFrame:
    """For each ``first`` row, look at the key's very next row.

    ``paid`` (status ``then``-matched) when it is a ``then`` row less than ``within`` later
    (at most ``within`` when ``inclusive``); ``timeout`` when there is no next row or it is at
    least (more than) ``within`` later; no row when another kind comes in time.
    Returns the ``first`` rows with ``status`` and the next row's ``__next_ts``.
    """
    lim = duration_us(within)
    d = previous_values(df, [key], order, _bucket(ts), [kind, ts], prefix="__next_",
                        direction="next")
    gap = micros(f"__next_{ts}") - micros(ts)
    in_time = (gap <= lim) if inclusive else (gap < lim)
    status = (F.when(F.col(f"__next_{kind}").isNull(), F.lit("timeout"))
               .when(~in_time, F.lit("timeout"))
               .when(F.col(f"__next_{kind}") == then, F.lit("paid")))
    return d.where(F.col(kind) == first).withColumn("status", status) \
        .where(F.col("status").isNotNull())


def payment_timeout(df: DataFrame, key: str, order: Sequence[str], kind: str, ts: str,
                    create: str = "create", pay: str = "pay", within: str = "5 seconds"
                    ) -> DataFrame:
    """Attempts opened by ``create`` rows closed as ``paid`` or ``timeout``.

    Only ``create`` and ``pay`` rows matter.  A create opens an attempt with deadline
    ``ts + within``; the attempt's fate is decided by the next create-or-pay row of the key:
    a pay at or before the deadline pays it (at the pay's time); a create before the deadline
    replaces it (no row); anything later, or nothing, times it out at the deadline (a create
    exactly at the deadline comes after the timeout).  Returns the create rows with
    ``status`` and ``resolved_ts``.
    """
    lim = duration_us(within)
    rel = df.where(F.col(kind).isin(create, pay))
    d = previous_values(rel, [key], order, _bucket(ts), [kind, ts], prefix="__next_",
                        direction="next")
    gap = micros(f"__next_{ts}") - micros(ts)
    nk = F.col(f"__next_{kind}")
    status = (F.when(nk.isNull(), F.lit("timeout"))
               .when((nk == pay) & (gap <= lim), F.lit("paid"))
               .when((nk == create) & (gap < lim), F.lit(None).cast("string"))
               .otherwise(F.lit("timeout")))
    resolved = F.when(F.col("status") == "paid", F.col(f"__next_{ts}")) \
        .otherwise(F.timestamp_micros(micros(ts) + F.lit(lim)))
    out = d.where(F.col(kind) == create).withColumn("status", status) \
        .where(F.col("status").isNotNull())
    return out.withColumn("resolved_ts", resolved)
