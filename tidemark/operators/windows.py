"""Event-time and arrival-time window aggregates.

Sliding windows are counted pane by pane: rows are first counted per ``slide``-wide pane.  Each
pane then changes the running count of its key twice, where its first window starts to count it
and after its last one.  So neither rows nor panes are multiplied by the number of windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import duration_us, floor_us, from_micros, micros


def sliding_counts(df: DataFrame, keys: Sequence[str], ts: str = "ts", size: str = "1 hour",
                   slide: str | None = None, counted_after_us: Column | None = None,
                   weight: Column | None = None, out: str = "cnt") -> DataFrame:
    """Count rows per key and epoch-aligned window ``[start, start + size)`` starting every
    ``slide`` (tumbling when ``slide`` is omitted).

    ``counted_after_us`` (epoch us, per row, nullable) restricts a row to the windows whose
    end is strictly greater than it; rows with null count in all their windows.  ``weight``
    counts a row that many times (default 1).

    Returns ``keys..., window_start, window_end, out`` for windows with a positive count.
    """
    size_us = duration_us(size)
    slide_us = duration_us(slide) if slide else size_us
    if size_us % slide_us:
        raise ValueError("window size must be a multiple of the slide")
    t = micros(ts)
    pane_end = floor_us(t, slide_us) + F.lit(slide_us)
    first_end = pane_end
    if counted_after_us is not None:
        after = floor_us(counted_after_us, slide_us) + F.lit(slide_us)
        first_end = F.when(counted_after_us.isNull(), pane_end) \
            .otherwise(F.greatest(pane_end, after))
    last_end = floor_us(t, slide_us) + F.lit(size_us)
    w = F.lit(1).cast("long") if weight is None else weight.cast("long")
    panes = (df.select(*keys, first_end.alias("__first"), last_end.alias("__last"),
                       w.alias("__w"))
               .where(F.col("__first") <= F.col("__last"))
               .groupBy(*keys, "__first", "__last").agg(F.sum("__w").alias("__n")))
    if slide_us == size_us:
        counts = panes.groupBy(*keys, F.col("__first").alias("__end")).agg(F.sum("__n").alias(out))
    else:
        counts = _counts_between_changes(panes, keys, slide_us, out)
    return counts.select(
        *keys,
        from_micros(F.col("__end") - F.lit(size_us)).alias("window_start"),
        from_micros(F.col("__end")).alias("window_end"),
        F.col(out))


def _counts_between_changes(panes: DataFrame, keys: Sequence[str], slide_us: int, out: str
                            ) -> DataFrame:
    """``keys..., __end, out`` for panes that count in all windows from ``__first`` to ``__last``.

    A pane raises the key's count at its first window and lowers it after its last one.  Between
    two such changes the count stays, so that the windows are written out one after the other and
    none has to be kept in memory.
    """
    changes = panes.select(*keys, F.inline(F.array(
        F.struct(F.col("__first").alias("__at"), F.col("__n").alias("__change")),
        F.struct((F.col("__last") + F.lit(slide_us)).alias("__at"),
                 (-F.col("__n")).alias("__change")))))
    along = Window.partitionBy(*keys).orderBy("__at")
    running = changes.select(
        *keys, "__at", F.lead("__at").over(along).alias("__next"),
        F.sum("__change").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow))
         .alias(out))
    return running.where((F.col(out) > 0) & (F.col("__next") > F.col("__at"))).select(
        *keys, out, F.explode(F.sequence("__at", F.col("__next") - F.lit(slide_us),
                                         F.lit(slide_us))).alias("__end"))


def tumbling_counts(df: DataFrame, keys: Sequence[str], ts: str = "ts", size: str = "5 seconds",
                    out: str = "cnt") -> DataFrame:
    """Rows per key and epoch-aligned tumbling window of ``ts``: ``keys, window_start,
    window_end, out``."""
    size_us = duration_us(size)
    start = floor_us(micros(ts), size_us)
    return (df.groupBy(*keys, start.alias("__start")).agg(F.count(F.lit(1)).alias(out))
              .select(*keys, from_micros(F.col("__start")).alias("window_start"),
                      from_micros(F.col("__start") + F.lit(size_us)).alias("window_end"),
                      out))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Merge same-typed frames by column name, keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out
