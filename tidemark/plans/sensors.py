"""Jobs over temperature sensor readings: filters, running statistics, timers, gates.

Running statistics follow arrival order ``(arrival_ts, reading_id)``; timer logic follows
event time ``(ts, reading_id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import aggregates as A
from tidemark.operators.folds import periodic_mean, rising_alerts
from tidemark.operators.joins import timed_gate
from tidemark.sources.tables import read_table

ARRIVAL = ["arrival_ts", "reading_id"]


def _readings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sensor_readings")


def sensor_filtered_append(spark: SparkSession, base: str, min_vc: int = 3) -> DataFrame:
    """Readings with a water level of at least ``min_vc`` (null levels dropped)."""
    r = _readings(spark, base)
    return r.where(F.col("vc").isNotNull() & (F.col("vc") >= min_vc)) \
        .select("reading_id", "sensor_id", "ts", "vc")


def latest_per_key(df: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """Per ``key``, the listed columns of the row greatest in ``order`` (partial aggregation,
    so a hot key costs one small struct per map task)."""
    best = F.max_by(F.struct(*[F.col(c) for c in columns]), F.struct(*[F.col(o) for o in order]))
    return df.groupBy(key).agg(best.alias("__b")).select(key, *[F.col(f"__b.{c}").alias(c)
                                                                for c in columns])


def sensor_latest_hash(spark: SparkSession, base: str) -> DataFrame:
    """Hash entries ``field, value, ts``: each sensor's latest temperature as text."""
    latest = latest_per_key(_readings(spark, base), "sensor_id", ["ts", "reading_id"],
                            ["temperature", "ts"])
    return latest.select(F.col("sensor_id").alias("field"),
                         F.col("temperature").cast("string").alias("value"), "ts")


def sensor_running_vc_sum(spark: SparkSession, base: str) -> DataFrame:
    d = A.running_sum(_readings(spark, base), ["sensor_id"], ARRIVAL, "vc", out="vc_sum")
    return d.select("reading_id", "sensor_id", "vc_sum")


def sensor_running_max(spark: SparkSession, base: str) -> DataFrame:
    d = A.running_max(_readings(spark, base), ["sensor_id"], ARRIVAL, "temperature",
                      out="max_temp")
    return d.select("reading_id", "sensor_id", "max_temp")


def sensor_running_min_max(spark: SparkSession, base: str) -> DataFrame:
    d = A.running_min_max(_readings(spark, base), ["sensor_id"], ARRIVAL, "temperature",
                          out_min="min_temp", out_max="max_temp")
    return d.select("reading_id", "sensor_id", "min_temp", "max_temp")


def sensor_running_int_mean(spark: SparkSession, base: str) -> DataFrame:
    d = A.running_int_mean(_readings(spark, base), ["sensor_id"], ARRIVAL, "vc", out="mean_vc")
    return d.select("reading_id", "sensor_id", "mean_vc")


def sensor_running_mean(spark: SparkSession, base: str) -> DataFrame:
    d = A.running_mean(_readings(spark, base), ["sensor_id"], ARRIVAL, "temperature",
                       out="mean_temp")
    return d.select("reading_id", "sensor_id", "mean_temp")


def sensor_periodic_mean(spark: SparkSession, base: str) -> DataFrame:
    """All-time mean temperature ten seconds after activity, per sensor."""
    out = periodic_mean(_readings(spark, base), "sensor_id", "temperature", "ts", "reading_id",
                        delay="10 seconds")
    return out.select("sensor_id", "fire_ts", F.col("mean").alias("mean_temp"))


def sensor_rise_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alerts for temperatures that rise and do not fall again within one second."""
    return rising_alerts(_readings(spark, base), "sensor_id", "temperature", "ts",
                         "reading_id", hold="1 second")


def sensor_vc_squared(spark: SparkSession, base: str) -> DataFrame:
    """Constant grouping key and squared water level per reading."""
    r = _readings(spark, base)
    vc = F.col("vc").cast("long")
    return r.select("reading_id", F.lit("all").alias("grp"), (vc * vc).alias("vc_sq"))


def sensor_gated_readings(spark: SparkSession, base: str) -> DataFrame:
    """Readings of a sensor while a gate opened by a control message is open."""
    controls = read_table(spark, base, "control_events").where(F.col("kind") == "sensor_gate")
    switches = controls.select(F.col("target").alias("sensor_id"), "ts", "duration_ms",
                               "control_id")
    readings = _readings(spark, base).select("reading_id", "sensor_id", "ts", "temperature")
    return timed_gate(readings, switches, "sensor_id", "reading_id")


_RUNNING = """
SELECT reading_id, sensor_id, {expr} AS {name}
FROM (SELECT *, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS t
      FROM sensor_readings)
WINDOW w AS (PARTITION BY sensor_id ORDER BY arrival_ts, reading_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

SENSOR_RUNNING_VC_SUM_SQL = _RUNNING.format(expr="CAST(sum(vc) OVER w AS BIGINT)",
                                            name="vc_sum")
SENSOR_RUNNING_MAX_SQL = _RUNNING.format(expr="max(t) OVER w", name="max_temp")
SENSOR_RUNNING_MIN_MAX_SQL = _RUNNING.format(expr="min(t) OVER w AS min_temp, max(t) OVER w",
                                             name="max_temp")
SENSOR_RUNNING_INT_MEAN_SQL = _RUNNING.format(
    expr="CAST(trunc(sum(vc) OVER w / nullif(count(vc) OVER w, 0)) AS DOUBLE)", name="mean_vc")
SENSOR_RUNNING_MEAN_SQL = _RUNNING.format(expr="avg(t) OVER w", name="mean_temp")

SENSOR_FILTERED_APPEND_SQL = """
SELECT reading_id, sensor_id, ts, vc FROM sensor_readings WHERE vc >= 3
"""

SENSOR_VC_SQUARED_SQL = """
SELECT reading_id, 'all' AS grp, CAST(vc AS BIGINT) * vc AS vc_sq FROM sensor_readings
"""

SENSOR_GATED_READINGS_SQL = """
WITH sw AS (
  SELECT target AS sensor_id, ts AS o, ts + to_milliseconds(duration_ms) AS c
  FROM control_events WHERE kind = 'sensor_gate'
), latest AS (
  SELECT r.reading_id, max(sw.o) AS o
  FROM sensor_readings r JOIN sw ON sw.sensor_id = r.sensor_id AND sw.o <= r.ts
  GROUP BY r.reading_id
)
SELECT r.reading_id, r.sensor_id, r.ts, r.temperature
FROM sensor_readings r JOIN latest l ON l.reading_id = r.reading_id
WHERE NOT EXISTS (SELECT 1 FROM sw WHERE sw.sensor_id = r.sensor_id
                  AND sw.c > l.o AND sw.c <= r.ts)
"""
