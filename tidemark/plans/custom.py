"""Examples of user-supplied logic on the shop's feeds, one per kind of user function."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tidemark.operators import custom as C
from tidemark.sources.tables import read_table


def row_map_with_setup(spark: SparkSession, base: str) -> DataFrame:
    """Square each reading's water level through a lookup table built once per task.

    The setup stands for opening a resource (a connection, a model, a file); the teardown
    releases it after the task's last batch.
    """
    readings = read_table(spark, base, "sensor_readings").select("reading_id", "sensor_id", "vc")

    def setup() -> dict:
        return {"squares": {v: v * v for v in range(-1, 11)}}

    def square(resource: dict, batch: pd.DataFrame) -> pd.DataFrame:
        vc = batch["vc"].astype("Int64")
        known = vc.map(resource["squares"], na_action="ignore")
        sq = known.where(known.notna(), vc * vc).astype("Int64")
        return pd.DataFrame({"reading_id": batch["reading_id"], "sensor_id": batch["sensor_id"],
                             "vc": vc, "vc_sq": sq})

    def teardown(resource: dict) -> None:
        resource.clear()

    return C.map_with_setup(readings, setup, square, teardown,
                            "reading_id long, sensor_id string, vc int, vc_sq long")


MENTION_SCHEMA = StructType([StructField("seq", LongType()), StructField("entity", StringType()),
                             StructField("entity_id", LongType())])


def behavior_mentions(row: dict):
    """The entities one behaviour row touches: its user, its item and (if known) its
    category."""
    yield (row["seq"], "user", row["user_id"])
    yield (row["seq"], "item", row["item_id"])
    cat = row["category_id"]
    if cat is not None and not (isinstance(cat, float) and math.isnan(cat)):
        yield (row["seq"], "category", int(cat))


def flat_map_rows(spark: SparkSession, base: str) -> DataFrame:
    """Each behaviour row turned into two or three entity mentions by a user function."""
    rows = read_table(spark, base, "user_behavior").select("seq", "user_id", "item_id",
                                                          "category_id")
    return C.flat_map(rows, behavior_mentions, MENTION_SCHEMA)


SENSOR_STATS_SCHEMA = StructType([
    StructField("sensor_id", StringType()), StructField("n", LongType()),
    StructField("mean_temp", DoubleType()), StructField("std_temp", DoubleType()),
    StructField("min_temp", DoubleType()), StructField("max_temp", DoubleType())])


def _stats_add(acc: tuple, row: dict) -> tuple:
    t = row["temperature"]
    if t is None or (isinstance(t, float) and math.isnan(t)):
        return acc
    n, s, ss, lo, hi = acc
    return (n + 1, s + t, ss + t * t, t if lo is None else min(lo, t),
            t if hi is None else max(hi, t))


def _stats_merge(a: tuple, b: tuple) -> tuple:
    lo = [x for x in (a[3], b[3]) if x is not None]
    hi = [x for x in (a[4], b[4]) if x is not None]
    return (a[0] + b[0], a[1] + b[1], a[2] + b[2], min(lo) if lo else None,
            max(hi) if hi else None)


def _stats_result(acc: tuple) -> tuple:
    n, s, ss, lo, hi = acc
    if n == 0:
        return (0, None, None, None, None)
    mean = s / n
    var = max(ss / n - mean * mean, 0.0)
    return (n, mean, math.sqrt(var), lo, hi)


def custom_aggregate(spark: SparkSession, base: str) -> DataFrame:
    """Temperature count, mean, standard deviation and range per sensor from a user
    accumulator ``(n, sum, sum of squares, min, max)``."""
    readings = read_table(spark, base, "sensor_readings").select("sensor_id", "temperature")
    return C.custom_aggregate(readings, ["sensor_id"], create=lambda: (0, 0.0, 0.0, None, None),
                              add=_stats_add, merge=_stats_merge, result=_stats_result,
                              schema=SENSOR_STATS_SCHEMA)


WINDOW_SUMMARY_SCHEMA = StructType([
    StructField("user_name", StringType()), StructField("window_start", TimestampType()),
    StructField("window_end", TimestampType()), StructField("visits", LongType()),
    StructField("distinct_urls", LongType()), StructField("first_url", StringType()),
    StructField("last_url", StringType())])


def summarize_visit_window(key: tuple, rows: pd.DataFrame):
    """A visitor's hour (rows in time order): visits, distinct non-null URLs, first and last
    URL."""
    user, start, end = key
    urls = rows["url"]
    yield (user, start, end, len(rows), int(urls.nunique(dropna=True)), urls.iloc[0],
           urls.iloc[-1])


def window_process_function(spark: SparkSession, base: str) -> DataFrame:
    """A user function over all visits of each visitor's hour, with the hour's bounds."""
    visits = read_table(spark, base, "url_visits").select("visit_id", "user_name", "url", "ts")
    return C.process_window(visits, ["user_name"], "ts", "1 hour", summarize_visit_window,
                            WINDOW_SUMMARY_SCHEMA, order=["visit_id"])


GATE_SCHEMA = StructType([StructField("reading_id", LongType()),
                          StructField("sensor_id", StringType()),
                          StructField("ts", TimestampType()),
                          StructField("temperature", DoubleType())])


class SensorGate(C.KeyedProcessor):
    """Two inputs per sensor: ``switch`` rows open the gate and schedule its close after
    ``duration_ms``; ``reading`` rows pass while the gate is open."""

    def process(self, ctx: C.KeyedContext, tag: str, row: dict) -> None:
        if tag == "switch":
            ctx.state["open"] = True
            ctx.register_timer(int(row["__t"]) + int(row["duration_ms"]) * 1000)
        elif ctx.state.get("open"):
            temp = row["temperature"]
            ctx.emit((int(row["reading_id"]), row["sensor_id"], row["ts"],
                      None if temp is None or pd.isna(temp) else float(temp)))

    def on_timer(self, ctx: C.KeyedContext, t_us: int) -> None:
        ctx.state["open"] = False


def keyed_process_function(spark: SparkSession, base: str) -> DataFrame:
    """A keyed processor with state and timers over readings and gate switches."""
    switches = read_table(spark, base, "control_events").where(F.col("kind") == "sensor_gate") \
        .select(F.col("target").alias("sensor_id"), "ts", "duration_ms",
                F.col("control_id").alias("reading_id"))
    readings = read_table(spark, base, "sensor_readings").select(
        "reading_id", "sensor_id", "ts", "temperature")
    return C.process_keyed({"switch": switches, "reading": readings}, "sensor_id", "ts",
                           "reading_id", SensorGate, GATE_SCHEMA)


class ChecksumWriter:
    """A writer that stands for an external system: it digests what it is handed."""

    def __init__(self, partition: int):
        self.partition = partition
        self.digest = hashlib.sha256()

    def write(self, batch: pd.DataFrame) -> None:
        ids = np.sort(batch["visit_id"].to_numpy(dtype="int64"))
        self.digest.update(ids.tobytes())

    def close(self) -> str:
        return self.digest.hexdigest()


def custom_sink_write(spark: SparkSession, base: str) -> DataFrame:
    """Hand every partition of the visits to a user writer; one receipt per partition."""
    visits = read_table(spark, base, "url_visits")
    return C.hand_to_writer(visits, ChecksumWriter)
