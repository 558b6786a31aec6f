"""Log envelope cleaning and routing: ``body`` bytes plus ``headers`` map.

Stateless, so the same expressions serve a finished batch and a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.json import allow_duplicate_keys, is_json, top_level_text
from tidemark.functions.text import decode_utf8, first_char_class, is_utf8

# Keyword routing of app logs: first keyword found in the body (case-sensitive) names the topic.
DEFAULT_ROUTES: tuple[tuple[str, str], ...] = (("coupon", "coupon"), ("refund", "refund"))
DEFAULT_TOPIC = "other"


def decode_bodies(logs: DataFrame, body: str = "body") -> DataFrame:
    """Replace byte ``body`` by its UTF-8 text (invalid bytes as U+FFFD) and add ``utf8_ok``."""
    return logs.withColumn("utf8_ok", is_utf8(body)).withColumn(body, decode_utf8(body))


def keep_valid_json(logs: DataFrame, body: str = "body") -> DataFrame:
    """Keep rows whose byte ``body`` is valid UTF-8 holding exactly one JSON value; the body
    becomes text."""
    allow_duplicate_keys(logs.sparkSession)
    d = decode_bodies(logs, body)
    return d.where(F.col("utf8_ok") & is_json(F.col(body))).drop("utf8_ok")


def route_by_keyword(logs: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_ROUTES,
                     default: str = DEFAULT_TOPIC, body: str = "body",
                     out: str = "topic") -> DataFrame:
    """Add ``out``: the topic of the first rule whose keyword the body contains."""
    topic: Column | None = None
    for keyword, name in rules:
        cond = F.col(body).contains(keyword)
        topic = F.when(cond, F.lit(name)) if topic is None else topic.when(cond, F.lit(name))
    topic = F.lit(default) if topic is None else topic.otherwise(F.lit(default))
    return logs.withColumn(out, topic)


def set_header(headers: Column, key: str, value: Column) -> Column:
    """``headers`` with ``key`` set to ``value`` (replacing any existing entry)."""
    kept = F.map_filter(headers, lambda k, v: k != F.lit(key))
    return F.map_concat(kept, F.create_map(F.lit(key), value.cast("string")))


def stamp_event_time(logs: DataFrame, field: str = "ts", body: str = "body",
                     headers: str = "headers", out: str = "stamp") -> DataFrame:
    """Add ``out`` (the body's top-level ``field`` as text) and copy it to header
    ``timestamp``."""
    allow_duplicate_keys(logs.sparkSession)
    d = logs.withColumn(out, top_level_text(F.col(body), field))
    return d.withColumn(headers, set_header(F.col(headers), "timestamp", F.col(out)))


def collect_logs(logs: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_ROUTES,
                 default: str = DEFAULT_TOPIC) -> DataFrame:
    """Validate, stamp and route: ``log_id, body, topic, stamp, headers`` of valid events.

    ``headers`` gains ``timestamp`` (the event's own time) and ``topic``.
    """
    d = keep_valid_json(logs)
    d = stamp_event_time(d)
    d = route_by_keyword(d, rules, default)
    d = d.withColumn("headers", set_header(F.col("headers"), "topic", F.col("topic")))
    return d.select("log_id", "body", "topic", "stamp", "headers")


def classify_first_char(logs: DataFrame, exclusive: bool = False, body: str = "body",
                        out: str = "type") -> DataFrame:
    """Add ``out``: ``letter`` / ``number`` from the first byte of the body, else null."""
    return logs.withColumn(out, first_char_class(F.col(body), exclusive))


def log_lines(logs: DataFrame, prefix: str = "hello:", suffix: str | None = "",
              body: str = "body") -> DataFrame:
    """``log_id, line``: prefix + decoded body + suffix (a null suffix counts as empty)."""
    return logs.select("log_id", F.concat(F.lit(prefix), decode_utf8(body),
                                          F.lit(suffix or "")).alias("line"))


def search_documents(logs: DataFrame, body: str = "body") -> DataFrame:
    """``doc_id, source``: one ``{"data": body}`` document per log row, id from ``log_id``."""
    return logs.select(F.col("log_id").cast("string").alias("doc_id"),
                       F.to_json(F.struct(decode_utf8(body).alias("data"))).alias("source"))
