"""Top-N per group and text leaderboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import utc_text


def top_n(df: DataFrame, group: Sequence[str], score: str, tie: Sequence[str], n: int = 3,
          rank: str = "rank") -> DataFrame:
    """Keep the ``n`` rows per ``group`` with the highest ``score``; ties by ``tie`` ascending.

    ``rank`` numbers them 1..n.  Spark plans this as a ``WindowGroupLimit`` that drops rows
    beyond ``n`` before the shuffle, so a group's task receives at most ``n`` rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(F.col(score).desc(), *[F.col(c).asc() for c in tie])
    return (df.withColumn(rank, F.row_number().over(w))
              .where(F.col(rank) <= n)
              .withColumn(rank, F.col(rank).cast("int")))


def leaderboard_text(ranked: DataFrame, window_end: str = "window_end", rank: str = "rank",
                     item: str = "item_id", cnt: str = "cnt") -> DataFrame:
    """One text block per window: a heading, then one line per rank in rank order.

    Each window holds at most N ranked rows, so gathering them per window is bounded.
    """
    lines = F.array_sort(F.collect_list(F.struct(F.col(rank).alias("r"),
                                                  F.col(item).alias("i"),
                                                  F.col(cnt).alias("c"))))
    body = F.array_join(F.transform(lines, lambda x: F.format_string(
        "No. %d: item %d, %d views", x["r"], x["i"], x["c"])), "\n")
    heading = F.concat(F.lit("Window ending "), utc_text(window_end))
    return (ranked.groupBy(window_end).agg(body.alias("__body"))
                  .select(window_end, F.concat_ws("\n", heading, F.col("__body")).alias("report")))
