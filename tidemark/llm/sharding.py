"""A reproducible shuffle of all rows into shards, with a place for each that can be computed.

Everything here is DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import in_order, read_table

ROUNDS = 6


def permute(number: Column, n: int, seed: int = 0) -> Column:
    """The place of ``number`` (0 to ``n`` - 1) in a pseudo-random permutation of 0 to ``n`` - 1.

    A Feistel network over the smallest rectangle of about equal sides that holds ``n`` numbers:
    each round adds a hash of one coordinate to the other. A result beyond ``n`` walks on along
    its cycle. At most ``beyond`` places lie outside, so that a walk ends after as many steps;
    where they are many, 64 steps leave a chance below 1e-70, and a walk that is still outside
    then stops the job instead of giving a wrong place.
    """
    side = max(1, math.isqrt(max(n, 1) - 1) + 1)
    other = max(1, -(-n // side))
    beyond = side * other - n

    def shuffled(x: Column) -> Column:
        # each round is a one-element transform, which binds its two coordinates to a variable
        pair = F.array(F.struct(F.floor(x / side).cast("long").alias("a"), (x % side).alias("b")))
        for i in range(ROUNDS):
            if i % 2:
                pair = F.transform(pair, lambda p, i=i: F.struct(p["a"].alias("a"), F.pmod(
                    p["b"] + F.pmod(F.xxhash64(F.lit(seed), F.lit(i), p["a"]), F.lit(side)),
                    F.lit(side)).alias("b")))
            else:
                pair = F.transform(pair, lambda p, i=i: F.struct(F.pmod(
                    p["a"] + F.pmod(F.xxhash64(F.lit(seed), F.lit(i), p["b"]), F.lit(other)),
                    F.lit(other)).alias("a"), p["b"].alias("b")))
        return F.get(F.transform(pair, lambda p: p["a"] * side + p["b"]), F.lit(0))

    steps = F.sequence(F.lit(1), F.lit(min(beyond, 64) + 1))
    walked = F.aggregate(steps, F.struct(number.cast("long").alias("x"), F.lit(True).alias("on")),
                         lambda at, _: F.when(~at["on"], at).otherwise(F.get(F.transform(
                             F.array(shuffled(at["x"])),
                             lambda y: F.struct(y.alias("x"), (y >= n).alias("on"))), F.lit(0))))
    return F.get(F.transform(F.array(walked), lambda at: F.when(
        at["on"], F.raise_error(F.lit("a cycle walk did not end"))).otherwise(at["x"])), F.lit(0))


def shuffle_into_shards(df: DataFrame, id_col: str, shards: int, tie: Column | None = None,
                        seed: int = 0) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (place in the shard, from 0, without gaps).

    Rows are numbered in order of ``id_col`` (nulls first), then of ``tie``; equal rows take any
    order among themselves. Shard and slot follow from the number, the row count and ``seed``
    alone, and the shards' row counts differ by one at most.
    """
    order = [F.col(id_col).asc_nulls_first(), *([] if tie is None else [tie])]
    numbered = in_order(df, order)
    place = permute(F.col("row_number"), df.count(), seed)
    return numbered.withColumn("_place", place).withColumns({
        "shard": (F.col("_place") % shards).cast("int"),
        "slot": F.floor(F.col("_place") / shards).cast("long"),
    }).drop("_place", "row_number", "sum_before")


def document_shards(spark: SparkSession, base_dir: str, shards: int = 16) -> DataFrame:
    """Place every document in one of 16 shuffled shards of equal row counts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = read_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(sized, "doc_id", shards, tie=F.xxhash64("text_crc32", "size")) \
        .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                F.lit(None).cast("int").alias("grown_shard"))
