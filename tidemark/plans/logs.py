"""App log envelopes: collection (validate, stamp, route), sinks' payloads, simple tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.text import decode_utf8
from tidemark.functions.time import duration_us
from tidemark.operators import logs as L
from tidemark.operators.text_counts import batch_word_count
from tidemark.sources.tables import read_table


def _logs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "log_events")


def log_collect_route(spark: SparkSession, base: str) -> DataFrame:
    """Valid JSON events with their own time stamped into the headers and a topic."""
    return L.collect_logs(_logs(spark, base))


def log_document_index(spark: SparkSession, base: str) -> DataFrame:
    """Search documents ``{"data": body}`` keyed by log id, invalid bodies included."""
    return L.search_documents(_logs(spark, base))


def log_line_sink(spark: SparkSession, base: str, prefix: str = "hello:",
                  suffix: str | None = "") -> DataFrame:
    """One text line per event: prefix, body, suffix."""
    return L.log_lines(_logs(spark, base), prefix, suffix)


def log_first_char_class(spark: SparkSession, base: str, exclusive: bool = False) -> DataFrame:
    """``letter`` / ``number`` tag from the first byte of each body."""
    return L.classify_first_char(_logs(spark, base), exclusive).select("log_id", "type")


def log_batch_word_count(spark: SparkSession, base: str, every: str = "2 seconds") -> DataFrame:
    """Word counts per two-second receiving batch, nothing carried between batches."""
    logs = _logs(spark, base)
    return batch_word_count(logs, "received_at", decode_utf8("body"), duration_us(every))




# Reference SQL (DuckDB): the first byte read as two hex digits.
LOG_FIRST_CHAR_CLASS_SQL = """
SELECT log_id,
       CASE WHEN octet_length(body) = 0 THEN NULL
            WHEN substr(hex(body), 1, 2) BETWEEN '61' AND '7A' THEN 'letter'
            WHEN substr(hex(body), 1, 2) BETWEEN '30' AND '39' THEN 'number' END AS type
FROM log_events
"""
