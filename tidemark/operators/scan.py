"""Running aggregates in a total order, without funnelling a key into one task.

A window ``partitionBy(keys).orderBy(order)`` puts every row of a key in one task, and a
global order (no key) puts the whole table in one task.  Event feeds have hot keys and the
watermark of an arrival-ordered feed is a global running maximum, so both forms break at scale.

:func:`running_aggregates` computes the same values as a two-level scan.  Rows are split into
buckets that are contiguous in the order (typically an epoch-aligned floor of the first order
column).  Then:

1. per ``(keys, bucket)`` totals are computed with a partial (map-side) aggregate; the table
   has one row per non-empty bucket, far smaller than the input;
2. a running aggregate over that small table gives, per bucket, the total of all earlier
   buckets of the key;
3. a window partitioned by ``(keys, bucket)`` gives the running value inside the bucket;
4. the two are joined on ``(keys, bucket)`` and combined.

Where a key may have more buckets than one task should hold, step 2 is such a scan itself, over
groups of buckets, and so on (:func:`bucket_groups`).

The big side is shuffled once, by ``(keys, bucket)``, which the window and the join share.
Only sum, count, max and min are supported: they are the decomposable aggregates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PARTIAL = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
_MERGE = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


def _plain_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Add columns that are never null and equal exactly where ``keys`` are, nulls included.

    Windows and joins on them share one partitioning; a null-safe comparison would need another.
    """
    added = {}
    for i, key in enumerate(keys):
        kind = df.schema[key].dataType
        stand_in = "" if kind.typeName() == "string" else \
            "1970-01-01" if kind.typeName().startswith(("date", "timestamp")) else 0
        added[f"__key{i}"] = F.coalesce(F.col(key), F.lit(stand_in).cast(kind))
        added[f"__none{i}"] = F.col(key).isNull()
    return df.withColumns(added), list(added)


def _combine(kind: str, before: Column, inside: Column) -> Column:
    if kind == "count":
        return F.coalesce(before, F.lit(0)) + F.coalesce(inside, F.lit(0))
    if kind == "sum":
        return F.when(before.isNull(), inside).when(inside.isNull(), before) \
            .otherwise(before + inside)
    if kind == "max":
        return F.greatest(before, inside)
    return F.least(before, inside)


def bucket_groups(buckets: int, per_task: int = 4096) -> list[int]:
    """How many buckets, then groups of buckets, to put together until one task can hold the rest.

    The levels follow the number of ``buckets`` a key may have: none up to ``per_task``, one up to
    its square, and so on.
    """
    if per_task < 2:
        raise ValueError("a task must hold two buckets at least")
    sizes = []
    while buckets > per_task:
        sizes.append(per_task)
        buckets = -(-(buckets - 1) // per_task) + 1  # the first group may begin before the buckets
    return sizes


def running_aggregates(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                       bucket: Column, aggs: Mapping[str, tuple[str, Column]],
                       inclusive: bool = True, groups: Sequence[int] = ()) -> DataFrame:
    """Add one column per entry of ``aggs``: the aggregate over the rows of the same key that
    come before the row in ``order`` (and the row itself when ``inclusive``).

    ``order`` must be unique within a key; ``bucket`` must be non-decreasing along ``order``
    within a key.  ``aggs`` maps an output name to ``(kind, expression)`` with ``kind`` one of
    ``sum``, ``count``, ``max``, ``min``.  Nulls are skipped like in SQL aggregates; a sum or
    extreme over no non-null value is null, a count is 0.  Keys compare null-safe.

    ``groups``, from :func:`bucket_groups`, splits the buckets of a key over several tasks; the
    bucket must then be a whole number.
    """
    plain, plain_keys = _plain_keys(df, keys)
    return _scan(plain, plain_keys, order, bucket, aggs, inclusive, groups) \
        .select(*df.columns, *aggs)


def _scan(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], bucket: Column,
          aggs: Mapping[str, tuple[str, Column]], inclusive: bool, groups: Sequence[int]
          ) -> DataFrame:
    """:func:`running_aggregates` for keys that are never null."""
    columns = df.columns
    names = list(aggs)
    b = "__scan_bucket"
    value = {n: f"__scan_v{i}" for i, n in enumerate(names)}
    total = {n: f"__scan_t{i}" for i, n in enumerate(names)}
    prior = {n: f"__scan_p{i}" for i, n in enumerate(names)}
    inner = {n: f"__scan_w{i}" for i, n in enumerate(names)}
    key_alias = {k: f"__scan_k{i}" for i, k in enumerate(keys)}

    d = df.select("*", bucket.alias(b), *[aggs[n][1].alias(value[n]) for n in names])

    totals = d.groupBy(*keys, b).agg(
        *[_PARTIAL[aggs[n][0]](value[n]).alias(total[n]) for n in names])
    totals = totals.withColumnRenamed(b, "__scan_b")
    if groups:
        merged = {prior[n]: ("sum" if aggs[n][0] == "count" else aggs[n][0], F.col(total[n]))
                  for n in names}
        summed = _scan(totals, keys, ["__scan_b"], F.floor(F.col("__scan_b") / groups[0]), merged,
                       False, groups[1:])
    else:
        earlier = Window.partitionBy(*keys).orderBy("__scan_b") \
            .rowsBetween(Window.unboundedPreceding, -1)
        summed = totals.select("*", *[_MERGE[aggs[n][0]](total[n]).over(earlier).alias(prior[n])
                                      for n in names])
    prior_tbl = summed.select(*[F.col(k).alias(key_alias[k]) for k in keys],
                              F.col("__scan_b").alias("__scan_at"), *prior.values())

    frame_end = Window.currentRow if inclusive else -1
    within = (Window.partitionBy(*keys, b).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, frame_end))
    d = d.select("*", *[_PARTIAL[aggs[n][0]](value[n]).over(within).alias(inner[n])
                        for n in names])

    cond = [F.col(b) == F.col("__scan_at")]
    cond += [F.col(k) == F.col(key_alias[k]) for k in keys]
    joined = d.join(prior_tbl, on=cond, how="left")
    return joined.select(
        *columns,
        *[_combine(aggs[n][0], F.col(prior[n]), F.col(inner[n])).alias(n) for n in names])


def previous_values(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                    columns: Sequence[str], prefix: str = "prev_",
                    direction: str = "previous") -> DataFrame:
    """Add ``prefix + c`` for each of ``columns``: the value on the previous row of the key in
    ``order`` (null for the first row), like ``lag(c)``, without one task per key.  With
    ``direction="next"`` it is the following row instead, like ``lead(c)``.

    Inside a bucket ``lag``/``lead`` is used; the first (last) row of a bucket takes the last
    (first) row of the nearest earlier (later) non-empty bucket, found in the small per-bucket
    table.  ``order`` are column names (ascending) and must be unique within a key.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    forward = direction == "previous"
    kept = df.columns
    df, keys = _plain_keys(df, keys)
    b = "__prev_bucket"
    d = df.withColumn(b, bucket)
    pick = F.max_by if forward else F.min_by
    edge = pick(F.struct(*[F.col(c) for c in columns]), F.struct(*[F.col(o) for o in order]))
    per_bucket = d.groupBy(*keys, b).agg(edge.alias("__edge"))
    key_alias = {k: f"__prev_k{i}" for i, k in enumerate(keys)}
    neighbour = F.lag if forward else F.lead
    prior = per_bucket.select(
        *[F.col(k).alias(key_alias[k]) for k in keys], F.col(b).alias("__prev_b"),
        neighbour("__edge").over(Window.partitionBy(*keys).orderBy(b)).alias("__prior"))
    sort = [F.col(o) if forward else F.col(o).desc() for o in order]
    w = Window.partitionBy(*keys, b).orderBy(*sort)
    d = d.select("*", F.row_number().over(w).alias("__rn"),
                 *[F.lag(c).over(w).alias(f"__in_{c}") for c in columns])
    cond = [F.col(b) == F.col("__prev_b")]
    cond += [F.col(k) == F.col(key_alias[k]) for k in keys]
    j = d.join(prior, on=cond, how="left")
    first = F.col("__rn") == 1
    return j.select(*kept, *[
        F.when(first, F.col("__prior")[c]).otherwise(F.col(f"__in_{c}")).alias(prefix + c)
        for c in columns])


def previous_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                  columns: Sequence[str], k: int, prefix: str = "prev") -> DataFrame:
    """Add ``{prefix}{i}_{c}`` for ``i`` in ``1..k`` and each of ``columns``: the value on the
    ``i``-th previous row of the key in ``order`` (null before the first), like
    ``lag(c, i)``, in one pass and without one task per key.

    Inside a bucket ``lag(c, i)`` is used.  The first ``k`` rows of a bucket take the rest
    from a small table holding the last ``k`` rows of every bucket, in which one marker per
    bucket, placed before the bucket's rows, collects the ``k`` tail rows preceding it.
    ``order`` are column names (ascending) and must be unique within a key.
    """
    kept = df.columns
    df, keys = _plain_keys(df, keys)
    b = "__pr_bucket"
    d = df.withColumn(b, bucket)
    asc = Window.partitionBy(*keys, b).orderBy(*order)
    desc = Window.partitionBy(*keys, b).orderBy(*[F.col(o).desc() for o in order])
    d = d.select("*", F.row_number().over(asc).alias("__pr_rn"),
                 F.row_number().over(desc).alias("__pr_rn_desc"),
                 *[F.lag(c, i).over(asc).alias(f"__pr_in{i}_{c}")
                   for i in range(1, k + 1) for c in columns])
    carried = list(dict.fromkeys([*order, *columns]))
    tails = d.where(F.col("__pr_rn_desc") <= k).select(
        *keys, b, F.lit(1).alias("__pr_marker"), *carried)
    markers = d.where(F.col("__pr_rn") == 1).select(
        *keys, b, F.lit(0).alias("__pr_marker"),
        *[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in carried])
    small = tails.unionByName(markers)
    w = Window.partitionBy(*keys).orderBy(b, "__pr_marker", *order)
    # Each earlier non-empty bucket adds one marker and at least one tail row, so the k tail
    # rows preceding a bucket lie within the 2k rows before its marker.
    tail_rows = F.collect_list(F.when(F.col("__pr_marker") == 1,
                                      F.struct(*[F.col(c) for c in columns])))
    before = small.select(*keys, b, "__pr_marker",
                          tail_rows.over(w.rowsBetween(-2 * k, -1)).alias("__pr_tail")) \
        .where(F.col("__pr_marker") == 0) \
        .select(*keys, b, *[F.try_element_at("__pr_tail", F.lit(-j)).alias(f"__pr_b{j}")
                            for j in range(1, k + 1)])
    key_alias = {kk: f"__pr_k{i}" for i, kk in enumerate(keys)}
    before = before.select(*[F.col(kk).alias(key_alias[kk]) for kk in keys],
                           F.col(b).alias("__pr_bb"), *[f"__pr_b{j}" for j in range(1, k + 1)])
    cond = [F.col(b) == F.col("__pr_bb")]
    cond += [F.col(kk) == F.col(key_alias[kk]) for kk in keys]
    j = d.join(before, on=cond, how="left")
    outs = []
    rn = F.col("__pr_rn")
    for i in range(1, k + 1):
        for c in columns:
            from_before = None
            for jdx in range(1, i + 1):
                # row rn (1-based) needs the (i - rn + 1)-th row before its bucket when rn <= i
                pick = F.col(f"__pr_b{i - jdx + 1}")[c]
                from_before = F.when(rn == jdx, pick) if from_before is None \
                    else from_before.when(rn == jdx, pick)
            outs.append(from_before.otherwise(F.col(f"__pr_in{i}_{c}")).alias(f"{prefix}{i}_{c}"))
    return j.select(*kept, *outs)
