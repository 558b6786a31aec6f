"""Timer folds against brute-force Python models, on whole tables and on random inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import models
from tidemark.operators.folds import periodic_mean, rising_alerts
from tidemark.plans import sensors

EPOCH = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)


def _utc(value: dt.datetime) -> dt.datetime:
    """Collected timestamps are naive in the session time zone (UTC)."""
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
SCHEMA = "sensor_id string, reading_id long, ts timestamp, temperature double"


def _raw(spark, base):
    df = spark.read.parquet(f"{base}/sensor_readings.parquet")
    return [(r.sensor_id, r.t, r.reading_id, r.temperature) for r in df.selectExpr(
        "sensor_id", "unix_micros(ts) t", "reading_id", "temperature").collect()]


def _alerts(df):
    return sorted((r.sensor_id, r.t) for r in
                  df.selectExpr("sensor_id", "unix_micros(fire_ts) t").collect())


def _means(df, col="mean_temp"):
    return sorted(((r.sensor_id, r.t, r.m) for r in df.selectExpr(
        "sensor_id", "unix_micros(fire_ts) t", f"{col} m").collect()),
        key=lambda x: (x[0], x[1]))


def _same_means(got, expected):
    assert len(got) == len(expected)
    for a, b in zip(got, expected):
        assert a[:2] == b[:2]
        assert (a[2] is None and b[2] is None) or abs(a[2] - b[2]) < 1e-9


def test_rise_alerts_whole_table(spark, sf001):
    assert _alerts(sensors.sensor_rise_alerts(spark, sf001)) == models.rise_alerts(_raw(spark, sf001))


def test_periodic_mean_whole_table(spark, sf001):
    _same_means(_means(sensors.sensor_periodic_mean(spark, sf001)),
                models.periodic_mean(_raw(spark, sf001)))


def test_rise_fixture(spark):
    # 1 at 0, 2 at 0.3, 1 at 0.6, 2 at 0.9, 3 at 1.2: one alert at 1.9
    rows = [("s", i, EPOCH + dt.timedelta(seconds=t), v)
            for i, (t, v) in enumerate([(0, 1.0), (0.3, 2.0), (0.6, 1.0), (0.9, 2.0), (1.2, 3.0)])]
    out = rising_alerts(spark.createDataFrame(rows, SCHEMA), "sensor_id", "temperature", "ts",
                        "reading_id")
    assert [_utc(r.fire_ts) for r in out.collect()] == [EPOCH + dt.timedelta(seconds=1.9)]


def test_periodic_mean_fixture(spark):
    # 2 at 0, 4 at 3, 9 at 25: 3.0 at 10 and 5.0 at 35; a null reading still arms
    rows = [("s", 1, EPOCH, 2.0), ("s", 2, EPOCH + dt.timedelta(seconds=3), 4.0),
            ("s", 3, EPOCH + dt.timedelta(seconds=25), 9.0),
            ("t", 4, EPOCH, None)]
    out = periodic_mean(spark.createDataFrame(rows, SCHEMA), "sensor_id", "temperature", "ts",
                        "reading_id")
    got = sorted((r.sensor_id, (_utc(r.fire_ts) - EPOCH).total_seconds(), r.mean) for r in out.collect())
    assert got == [("s", 10.0, 3.0), ("s", 35.0, 5.0), ("t", 10.0, None)]


readings = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 40),
                              st.one_of(st.none(), st.sampled_from([1.0, 2.0, 3.0, float("nan")]))),
                    min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(readings)
def test_folds_on_random_input(spark, data):
    # times in steps of 0.25 s so equal times, gaps and timer instants coincide often
    rows = [(k, i, EPOCH + dt.timedelta(milliseconds=250 * t), v)
            for i, (k, t, v) in enumerate(data)]
    raw = [(k, int((ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds()
                  * 1_000_000), i, v) for k, i, ts, v in rows]
    df = spark.createDataFrame(rows, SCHEMA)
    got = _alerts(rising_alerts(df, "sensor_id", "temperature", "ts", "reading_id"))
    assert got == models.rise_alerts(raw)
    got = _means(periodic_mean(df, "sensor_id", "temperature", "ts", "reading_id",
                               delay="2 seconds"), "mean")
    _same_means(got, models.periodic_mean(raw, delay_us=2_000_000))
