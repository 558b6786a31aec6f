"""Streaming forms of the keyed timer jobs.

Each takes streams with a watermark, whose delay is the disorder that is tolerated: rows behind
it are dropped by Spark, as for every event-time operator. The steps themselves are in
:mod:`tidemark.streaming.ordered`.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from tidemark.functions.time import duration_us
from tidemark.sources.tables import read_table_stream
from tidemark.streaming.ordered import (
    STATE_STORE,
    FailSequences,
    Gates,
    PaymentMatches,
    PaymentTimeouts,
    RiseAlerts,
    each_in_order,
)


def _start(df: DataFrame, output: str, checkpoint: str, trigger: dict | None,
           apart: tuple[str, ...] = ()) -> StreamingQuery:
    writer = (df.writeStream.outputMode("append").format("parquet").option("path", output)
              .option("checkpointLocation", checkpoint).partitionBy(*apart))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _us(name: str = "ts") -> Column:
    return F.unix_micros(name).alias("t")


def _ts(us: str, name: str) -> Column:
    return F.timestamp_micros(us).alias(name)


def rise_alerts_stream(readings: DataFrame, hold: str = "1 second") -> DataFrame:
    """Rise alerts per sensor."""
    known = F.when(~F.isnan("temperature"), F.col("temperature")).alias("temperature")
    rows = readings.select("sensor_id", "reading_id", "ts", known, _us())
    return each_in_order(rows, ["sensor_id"], RiseAlerts(duration_us(hold))) \
        .select("sensor_id", _ts("fire_us", "fire_ts"))


def rise_alerts_stream_job(spark: SparkSession, source: str, output: str, checkpoint: str,
                           delay: str = "0 seconds", trigger: dict | None = None,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    readings = read_table_stream(spark, source, "sensor_readings", max_files_per_trigger)
    return _start(rise_alerts_stream(readings.withWatermark("ts", delay)), output, checkpoint, trigger)


def payment_timeout_stream(events: DataFrame, within: str = "5 seconds") -> DataFrame:
    """Order attempts closed as ``paid`` or ``timeout``."""
    used = events.where(F.col("event_type").isin("create", "pay")) \
        .select("order_id", "event_id", "event_type", "ts", _us())
    return each_in_order(used, ["order_id"], PaymentTimeouts(duration_us(within))) \
        .select("order_id", "create_event_id", _ts("create_us", "create_ts"), "status",
                _ts("resolved_us", "resolved_ts"))


def payment_timeout_stream_job(spark: SparkSession, source: str, output: str, checkpoint: str,
                               delay: str = "0 seconds", trigger: dict | None = None,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    events = read_table_stream(spark, source, "order_events", max_files_per_trigger)
    return _start(payment_timeout_stream(events.withWatermark("ts", delay)), output, checkpoint, trigger)


def fail_sequence_stream(logins: DataFrame) -> DataFrame:
    """Three adjacent failed logins per user."""
    rows = logins.select("user_id", "login_id", "ip", "result", "ts", _us())
    return each_in_order(rows, ["user_id"], FailSequences()).select(
        "user_id", *[_ts(f"t{i}", f"ts{i}") for i in (1, 2, 3)], "ip1", "ip2", "ip3")


def fail_sequence_stream_job(spark: SparkSession, source: str, output: str, checkpoint: str,
                             delay: str = "0 seconds", trigger: dict | None = None,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    logins = read_table_stream(spark, source, "login_events", max_files_per_trigger)
    return _start(fail_sequence_stream(logins.withWatermark("ts", delay)), output, checkpoint, trigger)


def payment_reconcile_stream(events: DataFrame, receipts: DataFrame,
                             apart: str = "5 seconds") -> DataFrame:
    """Per order the app's first pay against the provider's first receipt: ``matched``,
    ``left_only`` (the app) or ``right_only`` (the provider)."""
    pays = events.where(F.col("event_type") == "pay").select("order_id", "ts", F.lit(True).alias("from_app"))
    both = pays.unionByName(receipts.select("order_id", "ts", F.lit(False).alias("from_app")))
    return each_in_order(both.withColumn("t", _us()), ["order_id"], PaymentMatches(duration_us(apart))) \
        .select("order_id", "status", _ts("app_us", "app_ts"), _ts("receipt_us", "receipt_ts"))


def payment_reconcile_stream_job(spark: SparkSession, events: str, receipts: str, output: str,
                                 checkpoint: str, delay: str = "0 seconds", trigger: dict | None = None,
                                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Reconcile two feeds. Each status has its own output, the folder ``output/status=...``."""
    sides = [read_table_stream(spark, source, name, max_files_per_trigger).withWatermark("ts", delay)
             for source, name in ((events, "order_events"), (receipts, "payment_receipts"))]
    return _start(payment_reconcile_stream(*sides), output, checkpoint, trigger, ("status",))


def gated_readings_stream(readings: DataFrame, controls: DataFrame) -> DataFrame:
    """Readings that pass their sensor's gate, which messages of a second stream open."""
    until = F.unix_micros("ts") + F.col("duration_ms") * 1000
    switches = controls.where(F.col("kind") == "sensor_gate").select(
        F.col("target").alias("sensor_id"), "ts", F.lit(False).alias("is_reading"),
        F.lit(None).cast("long").alias("reading_id"), F.lit(None).cast("double").alias("temperature"),
        until.alias("until"))
    taken = readings.select("sensor_id", "ts", F.lit(True).alias("is_reading"), "reading_id", "temperature",
                            F.lit(None).cast("long").alias("until"))
    return each_in_order(taken.unionByName(switches).withColumn("t", _us()), ["sensor_id"], Gates()) \
        .select("reading_id", "sensor_id", _ts("ts_us", "ts"), "temperature")


def gated_readings_stream_job(spark: SparkSession, readings: str, controls: str, output: str,
                              checkpoint: str, delay: str = "0 seconds", trigger: dict | None = None,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    sides = [read_table_stream(spark, source, name, max_files_per_trigger).withWatermark("ts", delay)
             for source, name in ((readings, "sensor_readings"), (controls, "control_events"))]
    return _start(gated_readings_stream(*sides), output, checkpoint, trigger)


class FollowUps(StatefulProcessor):
    """One follow-up per key and instant, ``wait_ms`` of wall-clock time after rows arrived."""

    def __init__(self, wait_ms: int):
        self.wait_ms = wait_ms

    def init(self, handle: Any) -> None:
        self.handle = handle

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        for _ in rows:
            pass
        self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + self.wait_ms)
        return iter(())

    def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[Row]:
        yield Row(user_name=key[0], fire_ms=expiredTimerInfo.getExpiryTimeInMs())

    def close(self) -> None:
        pass


def arrival_followups_stream(visits: DataFrame, wait: str = "20 seconds") -> DataFrame:
    """``user_name`` and ``fire_ts`` of a follow-up after each visitor's arrivals.

    The visits of a visitor that one batch brings arrive at the same instant. A follow-up that is
    still due when the job stops is sent after the restart.
    """
    visits.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    return visits.select("user_name").groupBy("user_name").transformWithState(
        FollowUps(duration_us(wait) // 1000), "user_name string, fire_ms long", "Append", "ProcessingTime") \
        .select("user_name", F.timestamp_millis("fire_ms").alias("fire_ts"))


def arrival_followups_stream_job(spark: SparkSession, source: str, output: str, checkpoint: str,
                                 wait: str = "20 seconds", trigger: dict | None = None) -> StreamingQuery:
    """Send follow-ups as they fall due; the default trigger looks every second."""
    visits = read_table_stream(spark, source, "url_visits")
    return _start(arrival_followups_stream(visits, wait), output, checkpoint,
                  trigger or {"processingTime": "1 second"})
