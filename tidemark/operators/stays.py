"""Merging back-to-back intervals of a key into runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import duration_us, floor_us, micros
from tidemark.operators.scan import previous_values, running_aggregates


def merge_stays(df: DataFrame, keys: Sequence[str], start: str = "start_ts",
                hours: str = "hours", bucket: str = "1 day") -> DataFrame:
    """One row per run of back-to-back stays: ``keys..., start, total_hours``.

    Stays with null hours are skipped and identical stays count once.  Per key, in
    ``(start, hours)`` order, a stay continues the run when its start equals the previous
    stay's end (``start + hours``) exactly.
    """
    keys = list(keys)
    d = df.where(F.col(hours).isNotNull()).select(*keys, start, hours).distinct()
    d = d.withColumn("__end", micros(start) + F.col(hours).cast("long") * 3_600_000_000)
    b = floor_us(micros(start), duration_us(bucket))
    d = previous_values(d, keys, [start, hours], b, ["__end"], prefix="__prev")
    new_run = F.when(F.col("__prev__end").isNull()
                     | (F.col("__prev__end") != micros(start)), 1).otherwise(0)
    d = running_aggregates(d.withColumn("__new", new_run), keys, [start, hours], b,
                           {"__run": ("sum", F.col("__new"))})
    return (d.groupBy(*keys, "__run")
             .agg(F.min(start).alias(start), F.sum(F.col(hours).cast("long")).alias("total_hours"))
             .drop("__run"))
