"""Approximate unique visitors stay within their error bounds and merge by parts."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.plans import behavior


def test_approx_uv_error_bounds(spark, sf001):
    approx = behavior.approx_hourly_unique_visitors(spark, sf001)
    views = behavior.page_views(spark.read.parquet(f"{sf001}/user_behavior.parquet"))
    exact = views.groupBy(F.date_trunc("hour", "ts").alias("window_start")) \
        .agg(F.countDistinct("user_id").alias("e"))
    rows = approx.join(exact, "window_start", "full_outer").collect()
    assert all(r.uv_est is not None and r.e is not None for r in rows)
    errors = [abs(r.uv_est - r.e) / r.e for r in rows]
    assert max(errors) <= 0.1
    assert sum(errors) / len(errors) <= 0.03


def test_sketches_of_parts_merge_to_whole(spark, sf001):
    views = behavior.page_views(spark.read.parquet(f"{sf001}/user_behavior.parquet"))
    whole = views.agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", 14)).alias("n")).first().n
    parts = views.groupBy(F.col("seq") % 7).agg(F.hll_sketch_agg("user_id", 14).alias("s"))
    merged = parts.agg(F.hll_sketch_estimate(F.hll_union_agg("s")).alias("n")).first().n
    assert merged == whole
