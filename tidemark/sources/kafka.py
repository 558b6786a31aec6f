"""Message-broker source.

The Kafka connector is not bundled with Spark; the reader only needs it on the classpath
(``spark.jars.packages``) when a job actually runs against brokers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_reader_options(servers: str, topic: str, start: str = "latest") -> dict[str, str]:
    """Options of a string-message subscription, which fails if messages were lost."""
    return {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": start,
            "failOnDataLoss": "true"}


def read_kafka(spark: SparkSession, servers: str, topic: str, start: str = "latest") -> DataFrame:
    """Consume a topic as a stream of string messages in column ``value``."""
    reader = spark.readStream.format("kafka")
    for key, value in kafka_reader_options(servers, topic, start).items():
        reader = reader.option(key, value)
    return reader.load().select(F.col("value").cast("string").alias("value"))
