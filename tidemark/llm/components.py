"""Connected components of a graph that no single task could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for links ``a`` > ``b``.

    Each round first hangs every node's larger neighbours on its smallest one, then its smaller
    ones, until each component is a star. A node's smallest neighbour is found with a partial
    aggregate, so that a node with very many links needs no task of its own.
    """
    links, last = checkpointed(links.select("a", "b").filter("a > b")), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                          F.sum(F.col("b").cast("decimal(38,0)"))).head()
        if state == last or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        last = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"),
                                                            F.col("least").alias("b")).distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(lower, "a").select(F.col("b").alias("a"), F.col("least").alias("b")) \
            .filter("a > b").union(lower.select("a", F.col("least").alias("b"))).distinct()
        links = checkpointed(small)
