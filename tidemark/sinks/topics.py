"""Text-line files and message-broker topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def kafka_payload(df: DataFrame, value: str = "value", key: str | None = None,
                  order: str | None = None) -> DataFrame:
    """Broker records: ``key`` (null when unkeyed) and ``value`` as UTF-8 bytes.

    With ``order``, rows are range-partitioned and sorted by it, so each writing task sends a
    contiguous, ordered slice.
    """
    d = df
    if order:
        d = d.repartitionByRange(order).sortWithinPartitions(order)
    k = F.col(key).cast("binary") if key else F.lit(None).cast("binary")
    return d.select(k.alias("key"), F.col(value).cast("binary").alias("value"))


def kafka_writer_options(servers: str, topic: str) -> dict[str, str]:
    return {"kafka.bootstrap.servers": servers, "topic": topic}


def write_kafka(df: DataFrame, servers: str, topic: str, value: str = "value",
                order: str | None = None) -> None:
    """Publish rows as unkeyed messages (needs the Kafka connector on the classpath)."""
    writer = kafka_payload(df, value, order=order).write.format("kafka")
    for k, v in kafka_writer_options(servers, topic).items():
        writer = writer.option(k, v)
    writer.save()


def write_lines(lines: DataFrame, path: str, line: str = "line") -> None:
    """Write one text line per row into a new folder of text files."""
    lines.select(F.col(line).alias("value")).write.mode("errorifexists").text(path)


def stream_lines(lines: DataFrame, path: str, checkpoint: str, line: str = "line",
                 trigger: dict | None = None) -> StreamingQuery:
    """Stream text lines into files; the file sink's log plus the checkpoint make a restart
    write no line twice."""
    writer = (lines.select(F.col(line).alias("value")).writeStream.format("text")
              .option("path", path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()
