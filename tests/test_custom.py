"""User-function runners agree with built-in equivalents on whole tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from conftest import assert_same_rows
from tidemark.operators import custom as runners
from tidemark.plans import custom, sensors


def test_keyed_processor_gate_equals_scan_gate(spark, sf001):
    got = custom.keyed_process_function(spark, sf001)
    assert_same_rows(got, sensors.sensor_gated_readings(spark, sf001).toPandas())


def test_accumulator_aggregate_equals_builtins(spark, sf001):
    r = spark.read.parquet(f"{sf001}/sensor_readings.parquet")
    t = F.when(~F.isnan("temperature"), F.col("temperature"))
    expected = r.groupBy("sensor_id").agg(
        F.count(t).alias("n"), F.avg(t).alias("mean_temp"), F.stddev_pop(t).alias("std_temp"),
        F.min(t).alias("min_temp"), F.max(t).alias("max_temp"))
    got = custom.custom_aggregate(spark, sf001)
    assert_same_rows(got, expected.select(*got.columns).toPandas(), rel_tol=1e-6)


def test_flat_map_mentions(spark, sf001):
    ub = spark.read.parquet(f"{sf001}/user_behavior.parquet")
    expected = 2 * ub.count() + ub.where("category_id IS NOT NULL").count()
    assert custom.flat_map_rows(spark, sf001).count() == expected


def test_setup_map_squares(spark, sf001):
    got = custom.row_map_with_setup(spark, sf001)
    assert got.where("vc_sq IS DISTINCT FROM CAST(vc AS BIGINT) * vc").count() == 0
    assert got.count() == spark.read.parquet(f"{sf001}/sensor_readings.parquet").count()


def test_window_function_matches_sql_summary(spark, sf001):
    v = spark.read.parquet(f"{sf001}/url_visits.parquet")
    w = F.window("ts", "1 hour")
    expected = v.groupBy("user_name", w.alias("w")).agg(
        F.count(F.lit(1)).alias("visits"), F.countDistinct("url").alias("distinct_urls"),
        F.min_by("url", F.struct("ts", "visit_id")).alias("first_url"),
        F.max_by("url", F.struct("ts", "visit_id")).alias("last_url")).select(
        "user_name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "visits", "distinct_urls", "first_url", "last_url")
    assert_same_rows(custom.window_process_function(spark, sf001), expected.toPandas())


def test_writer_receipts_cover_every_row(spark, sf001):
    receipts = custom.custom_sink_write(spark, sf001).collect()
    assert sum(r.rows for r in receipts) == spark.read.parquet(
        f"{sf001}/url_visits.parquet").count()
    assert all(len(r.receipt) == 64 for r in receipts)


@pytest.fixture()
def small_batches(spark):
    """Python sees four rows at a time, so that groups begin, go on and end across batches."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, 4)
    yield
    spark.conf.set(setting, before)


def _key_and(*names):
    return StructType([StructField("k", StringType()), *[StructField(n, LongType()) for n in names]])


def test_windows_longer_than_a_batch_are_whole(spark, small_batches):
    sizes = {"a": 1, "b": 23, None: 9, "c": 4, "d": 8, "e": 2}
    rows = [(k, i) for k, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "k string, i long").withColumn("ts", F.timestamp_seconds("i"))

    def summary(key, group):
        yield key[0], len(group), int(group["i"].is_monotonic_increasing and group["i"].nunique())

    got = runners.process_window(df, ["k"], "ts", "1 hour", summary, _key_and("n", "in_order"))
    assert {r.k: (r.n, r.in_order) for r in got.collect()} == {k: (n, n) for k, n in sizes.items()}
    assert runners.process_window(df.limit(0), ["k"], "ts", "1 hour", summary,
                                  _key_and("n", "in_order")).count() == 0


def test_pairwise_reduce_merges_the_parts_of_each_key(spark, small_batches):
    df = spark.range(0, 200, numPartitions=7).selectExpr(
        "CASE WHEN id % 3 > 0 THEN concat('k', id % 3) END AS k", "id * 37 % 101 AS v")
    got = runners.reduce_by_key(df, ["k"], "v", max, _key_and("v"))
    assert_same_rows(got, df.groupBy("k").agg(F.max("v").alias("v")).toPandas())


def test_custom_writer_gets_every_row_in_batches(spark, tmp_dir, small_batches):
    class LineWriter:
        """Writes its partition's ids to one file, a line for each batch."""

        def __init__(self, folder, partition):
            self.file = open(os.path.join(folder, str(partition)), "w", encoding="utf-8")

        def write(self, batch):
            self.file.write(" ".join(map(str, batch["id"])) + "\n")

        def close(self):
            self.file.close()

    runners.write_custom(spark.range(0, 30, numPartitions=3), lambda part: LineWriter(tmp_dir, part))
    lines = [line.split() for name in os.listdir(tmp_dir) for line in open(os.path.join(tmp_dir, name))]
    assert sorted(int(i) for line in lines for i in line) == list(range(30))
    assert max(map(len, lines)) == 4 and len(lines) == 9
