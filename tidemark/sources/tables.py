"""Typed access to the shop's feeds and warehouse slices, stored as Parquet.

Every reader declares its schema, so nothing is inferred from data and a stream reader can
start on an empty folder.  Paths are always arguments: a table ``name`` lives at
``{base}/{name}.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "user_behavior": _schema(
        ("seq", LongType()), ("user_id", LongType()), ("item_id", LongType()),
        ("category_id", LongType()), ("behavior", StringType()),
        ("ts", TimestampType()), ("arrival_ts", TimestampType())),
    "behavior_lines": _schema(("line_id", LongType()), ("value", StringType())),
    "url_visits": _schema(
        ("visit_id", LongType()), ("user_name", StringType()), ("url", StringType()),
        ("ts", TimestampType()), ("arrival_ts", TimestampType())),
    "sensor_readings": _schema(
        ("reading_id", LongType()), ("sensor_id", StringType()), ("ts", TimestampType()),
        ("arrival_ts", TimestampType()), ("temperature", DoubleType()), ("vc", IntegerType())),
    "login_events": _schema(
        ("login_id", LongType()), ("user_id", LongType()), ("result", StringType()),
        ("ip", StringType()), ("ts", TimestampType())),
    "order_events": _schema(
        ("event_id", LongType()), ("order_id", LongType()), ("user_id", LongType()),
        ("event_type", StringType()), ("ts", TimestampType())),
    "payment_receipts": _schema(
        ("receipt_id", LongType()), ("order_id", LongType()), ("channel", StringType()),
        ("amount", DecimalType(16, 2)), ("ts", TimestampType())),
    "log_events": _schema(
        ("log_id", LongType()), ("received_at", TimestampType()), ("body", BinaryType()),
        ("headers", MapType(StringType(), StringType()))),
    "user_stays": _schema(
        ("stay_id", LongType()), ("user_id", LongType()), ("location_id", StringType()),
        ("start_ts", TimestampType()), ("hours", IntegerType())),
    "control_events": _schema(
        ("control_id", LongType()), ("kind", StringType()), ("target", StringType()),
        ("duration_ms", LongType()), ("ts", TimestampType())),
    "order_info": _schema(
        ("dt", DateType()), ("id", StringType()), ("user_id", LongType()),
        ("final_amount", DecimalType(16, 2)), ("order_status", StringType()),
        ("create_time", TimestampType())),
    "user_info": _schema(
        ("dt", DateType()), ("id", LongType()), ("user_name", StringType()),
        ("gender", StringType()), ("birthday", DateType()), ("create_time", TimestampType()),
        ("operate_time", TimestampType())),
    "documents": _schema(
        ("doc_id", LongType()), ("text", StringType()), ("lang", StringType()),
        ("source", StringType()), ("n_chars", LongType())),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def read_table_stream(spark: SparkSession, path: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files holding rows of table ``name`` as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_partition(df: DataFrame, day: str | Column, offset_days: int = 0,
                   dt_col: str = "dt") -> DataFrame:
    """One day of a warehouse table partitioned by ``dt``.

    The filter is on the bare partition column, so a table written with ``partitionBy('dt')``
    is pruned to a single folder.
    """
    target = F.date_add(F.to_date(F.lit(day)) if isinstance(day, str) else day, offset_days)
    return df.where(F.col(dt_col) == target)
