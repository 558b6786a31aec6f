"""Grouped and running aggregates: changelogs, distinct counts, sketches, quartiles."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import duration_us, floor_us, from_micros, micros
from tidemark.operators.scan import running_aggregates

DEFAULT_SCAN_BUCKET = "1 minute"


def _bucket(order_ts: str, width: str) -> Column:
    return floor_us(micros(order_ts), duration_us(width))


def clean_double(col: Column | str) -> Column:
    """A double with NaN turned into null, so aggregates skip it like a missing value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str],
            aggs: dict[str, tuple[str, Column]], bucket: str = DEFAULT_SCAN_BUCKET) -> DataFrame:
    """Running aggregates per key in ``order`` (first column a timestamp), one per row.

    Hot keys are not funnelled into one task: see :mod:`tidemark.operators.scan`.
    """
    return running_aggregates(df, keys, order, _bucket(order[0], bucket), aggs)


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                out: str = "sum") -> DataFrame:
    """64-bit sum of non-null ``value`` so far; null while none."""
    return running(df, keys, order, {out: ("sum", F.col(value).cast("long"))})


def running_max(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                out: str = "max") -> DataFrame:
    return running(df, keys, order, {out: ("max", clean_double(value))})


def running_min_max(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                    out_min: str = "min", out_max: str = "max") -> DataFrame:
    v = clean_double(value)
    return running(df, keys, order, {out_min: ("min", v), out_max: ("max", v)})


def running_int_mean(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                     out: str = "mean") -> DataFrame:
    """Integer-division mean so far (truncated toward zero), as a double."""
    d = running(df, keys, order, {"__s": ("sum", F.col(value).cast("long")),
                                  "__c": ("count", F.col(value))})
    mean = F.when(F.col("__c") > 0, F.expr("__s div __c").cast("double"))
    return d.withColumn(out, mean).drop("__s", "__c")


def running_mean(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                 out: str = "mean") -> DataFrame:
    v = clean_double(value)
    d = running(df, keys, order, {"__s": ("sum", v), "__c": ("count", v)})
    return d.withColumn(out, F.when(F.col("__c") > 0, F.col("__s") / F.col("__c"))) \
        .drop("__s", "__c")


def count_changelog(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                    row_id: str, bucket: str = DEFAULT_SCAN_BUCKET) -> DataFrame:
    """Changelog of a per-key count of non-null ``value`` in ``order``.

    The first row of a key emits ``+I`` with its count; a later row that changes the count
    emits ``-U`` (old count) and ``+U`` (new count); other rows emit nothing.
    Returns ``row_id, op, keys..., cnt``.
    """
    d = running(df, keys, order, {"__cnt": ("count", F.col(value)),
                                  "__n": ("count", F.lit(1))}, bucket)
    first = F.col("__n") == 1
    changed = F.col(value).isNotNull()
    ops = (F.when(first, F.array(F.struct(F.lit("+I").alias("op"), F.col("__cnt").alias("cnt"))))
            .when(changed, F.array(
                F.struct(F.lit("-U").alias("op"), (F.col("__cnt") - 1).alias("cnt")),
                F.struct(F.lit("+U").alias("op"), F.col("__cnt").alias("cnt"))))
            .otherwise(F.array().cast("array<struct<op:string,cnt:bigint>>")))
    return (d.select(row_id, *keys, F.explode(ops).alias("__e"))
             .select(row_id, F.col("__e.op").alias("op"), *keys,
                     F.col("__e.cnt").cast("long").alias("cnt")))


def unique_per_window(df: DataFrame, user: str, ts: str = "ts", size: str = "1 hour",
                      out: str = "uv") -> DataFrame:
    """Exact distinct ``user`` per tumbling window: ``window_start, window_end, out``."""
    width = duration_us(size)
    start = floor_us(micros(ts), width)
    pairs = df.select(start.alias("__s"), F.col(user)).distinct()
    return (pairs.groupBy("__s").agg(F.count(F.lit(1)).alias(out))
                 .select(from_micros(F.col("__s")).alias("window_start"),
                         from_micros(F.col("__s") + F.lit(width)).alias("window_end"), out))


def approx_unique_per_window(df: DataFrame, user: str, ts: str = "ts", size: str = "1 hour",
                             lg_k: int = 14, out: str = "uv_est") -> DataFrame:
    """Approximate distinct ``user`` per tumbling window with a mergeable HLL sketch.

    ``lg_k = 14`` (16384 registers) keeps the relative standard error near 0.8%; sketches of
    parts of a window merge (``hll_union_agg``) to the sketch of the whole.
    """
    width = duration_us(size)
    start = floor_us(micros(ts), width)
    sk = df.groupBy(start.alias("__s")).agg(F.hll_sketch_agg(F.col(user), lg_k).alias("__sk"))
    return sk.select(from_micros(F.col("__s")).alias("window_start"),
                     F.hll_sketch_estimate("__sk").cast("double").alias(out))


def value_ranks(df: DataFrame, keys: Sequence[str], value: str, parts: int = 64) -> DataFrame:
    """One row per key and distinct value: how often it occurs (``n``), how many values of the key
    are no greater (``up_to``) and how many it has in all (``total``). Null values are left out.

    The values of a key are cut into about ``parts`` ranges between sampled values, which are
    ranked apart from each other, so that no task holds all values of a key. The sample goes by a
    hash and is the same whenever it is taken.
    """
    v = F.col(value)
    counts = df.where(v.isNotNull()).groupBy(*keys, v).agg(F.count(F.lit(1)).alias("n"))

    def with_table(rows: DataFrame, table: DataFrame) -> DataFrame:
        named = table.withColumnsRenamed({k: f"__{i}" for i, k in enumerate(keys)})
        same = reduce(Column.__and__, [rows[k].eqNullSafe(named[f"__{i}"]) for i, k in enumerate(keys)])
        return rows.join(named, same, "left").drop(*[f"__{i}" for i in range(len(keys))])

    sizes = counts.groupBy(*keys).agg(F.sum("n").alias("total"), F.ceil(F.count(F.lit(1)) / parts).alias("__every"))
    sized = with_table(counts, sizes)
    marks = sized.where(F.expr("pmod(xxhash64(`" + value + "`), __every) = 0")).groupBy(*keys) \
        .agg(F.sort_array(F.collect_list(v)).alias("__marks"))
    below = F.coalesce(F.size(F.filter("__marks", lambda mark: mark < v)), F.lit(0))
    return running_aggregates(with_table(sized.drop("__every"), marks).withColumn("__part", below).drop("__marks"),
                              keys, [value], F.col("__part"), {"up_to": ("sum", F.col("n"))}).drop("__part")


def quartiles(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``keys, n, q1, q2, q3``: median and medians of the lower and upper halves.

    For odd ``n`` the middle value belongs to neither half; ``q1``/``q3`` are null for n = 1.
    The wanted ranks are looked up in :func:`value_ranks`.
    """
    cum = value_ranks(df.select(*keys, F.col(value).alias("__v")), keys, "__v").select(
        *keys, "__v", (F.col("up_to") - F.col("n") + 1).alias("__lo"), F.col("up_to").alias("__hi"),
        F.col("total").alias("n"))
    half = F.floor(F.col("n") / 2)
    # Target ranks (1-based) of the two values averaged by each quartile.
    targets = {
        "q2": (F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1),
        "q1": (F.floor((half + 1) / 2), F.floor(half / 2) + 1),
        "q3": (F.col("n") - half + F.floor((half + 1) / 2),
               F.col("n") - half + F.floor(half / 2) + 1),
    }
    picks = []
    for name, (r1, r2) in targets.items():
        for j, r in enumerate((r1, r2)):
            hit = (r >= F.col("__lo")) & (r <= F.col("__hi"))
            picks.append(F.max(F.when(hit, F.col("__v").cast("double"))).alias(f"{name}_{j}"))
    agg = cum.groupBy(*keys).agg(F.first("n").alias("n"), *picks)
    res = agg.select(*keys, F.col("n").cast("long").alias("n"),
                     *[((F.col(f"{q}_0") + F.col(f"{q}_1")) / 2).alias(q)
                       for q in ("q1", "q2", "q3")])
    single = F.col("n") == 1
    return res.select(*keys, "n", F.when(single, None).otherwise(F.col("q1")).alias("q1"),
                      "q2", F.when(single, None).otherwise(F.col("q3")).alias("q3"))
