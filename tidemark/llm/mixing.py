"""Mixing sources to target weights by fair queueing.

Everything here is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import SPACE, checkpointed, in_order, read_table, unused_name

WEIGHTS = (5, 2, 1)
REPEATS = 3
#: Tasks over which the rows of one source are spread at least.
SALTS = 64


def source_targets(sources: DataFrame, weights: Sequence[int] = WEIGHTS,
                   repeats: int = REPEATS) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``: the shares add up to all.

    Sources in code-point order, null last, take the weights in turn. No target exceeds
    ``repeats`` times its source's size; what a source can't take goes to the others by weight.
    The sources that reach their limit are those with the lowest limit for their weight, so that
    one pass in that order finds them.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sources.withColumns({
        "_weight": F.get(F.array(*map(F.lit, weights)), place).cast("double"),
        "_most": F.col("source_size") * repeats})
    by_limit = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    later = by_limit.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) \
        - F.coalesce(F.sum("_most").over(earlier), F.lit(0))
    level = weighed.withColumns({
        "_place": F.row_number().over(by_limit),
        "_level": left / F.sum("_weight").over(later)})
    free = F.when(F.col("_most") > F.col("_level") * F.col("_weight"),
                  F.struct("_place", "_level"))
    shared = level.withColumn("_free", F.min(free).over(Window.partitionBy()))
    capped = F.coalesce(F.col("_place") < F.col("_free._place"), F.lit(True))
    return shared.withColumn("target", F.when(capped, F.col("_most").cast("double"))
                             .otherwise(F.col("_free._level") * F.col("_weight"))) \
        .drop("_weight", "_most", "_level", "_place", "_free")


def mix_sources(df: DataFrame, id_col: str, source_col: str, size_col: str,
                weights: Sequence[int] = WEIGHTS, repeats: int = REPEATS,
                seed: int = 0) -> DataFrame:
    """One row per row of ``df`` with ``copies``, how often the mix takes it (0 to ``repeats``).

    Each source's documents queue in a shuffled order, the whole queue up to ``repeats`` times.
    A document's finish time is the size queued in its source up to and with it, divided by the
    source's target. All sources are served by finish time until the next document would exceed
    the total size. Documents without size are in the mix once. Returns ``id``, ``source``,
    ``size``, ``source_size``, ``target`` and ``copies``; rows of equal id and size share their
    order, and a null size counts as 0.
    """
    queue = df.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                      F.coalesce(F.col(size_col), F.lit(0)).cast("long").alias("size"))
    order = [F.col("source").asc_nulls_last(), F.xxhash64(F.lit(seed), "id", "size"), F.col("id")]
    queued = in_order(queue, order, F.col("size"))
    sources = checkpointed(queued.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("sum_before").alias("_first")))
    targets = source_targets(sources.drop("_first"), weights, repeats)
    known = sources.join(targets.select(F.col("source").alias("_source"), "target"),
                         F.col("source").eqNullSafe(F.col("_source"))).drop("source")
    # A source may hold much of the corpus: its rows meet copies of its target in many tasks.
    salted = known.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    timed = queued.withColumn("_part", F.col("row_number") % SALTS).join(
        salted, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_part") == F.col("_salt"))) \
        .drop("_source", "_part", "_salt")
    done = F.col("sum_before") - F.col("_first") + F.col("size")
    runs = timed.withColumn("_run", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1)))) \
        .withColumn("_finish", (F.col("_run") * F.col("source_size") + done) / F.col("target"))
    budget = sources.agg(F.sum("source_size").alias("_budget"))
    served = in_order(runs.filter("size > 0").select("row_number", "_finish", "_run", "size")
                      .withColumnRenamed("row_number", "_row"),
                      [F.col("_finish"), F.col("_row"), F.col("_run")], F.col("size"))
    taken = served.join(F.broadcast(budget)).filter("sum_before + size <= _budget") \
        .groupBy("_row").agg(F.count("*").alias("_copies"))
    return timed.join(taken, F.col("row_number") == F.col("_row"), "left").select(
        "id", "source", "size", "source_size", "target",
        F.coalesce("_copies", F.when(F.col("size") == 0, 1), F.lit(0)).cast("int").alias("copies"))


def word_count(text_col: str = "text"):
    """Number of words in a text; null has none."""
    return F.coalesce(F.size(F.filter(F.split(text_col, SPACE), lambda w: w != "")), F.lit(0)) \
        .cast("long")


def mix_texts(df: DataFrame, id_col: str = "doc_id", source_col: str = "source",
              text_col: str = "text") -> DataFrame:
    """The rows of ``df`` that the mix takes, each as often as it does; a size is a word count.

    Rows equal in id and text are taken equally often, by the rounded mean of their turns.
    """
    key = F.xxhash64(id_col, source_col, text_col)
    sized = df.select(key.alias("_key"), F.col(source_col).alias("_source"),
                      word_count(text_col).alias("_size"))
    copies = mix_sources(sized, "_key", "_source", "_size").groupBy(F.col("id").alias("_key")) \
        .agg(F.round(F.avg("copies")).cast("int").alias("_copies")).filter("_copies > 0")
    own, times, turn = (unused_name(df, name) for name in ("_key", "_copies", "_copy"))
    return df.withColumn(own, key).join(copies.withColumnsRenamed({"_key": own, "_copies": times}), own) \
        .withColumn(turn, F.explode(F.sequence(F.lit(1), times))).drop(own, times, turn)


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a corpus of the same size takes at the target weights."""
    sized = read_table(spark, base_dir, "documents") \
        .select("doc_id", "source", word_count().alias("size"))
    return mix_sources(sized, "doc_id", "source", "size").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
