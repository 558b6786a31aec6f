"""Jobs over page visits ``url_visits``: upserts, changelogs, windows, follow-ups, filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import string_length
from tidemark.functions.time import duration_us, floor_us, from_micros, micros, plus
from tidemark.operators.aggregates import count_changelog
from tidemark.operators.joins import filter_by_control
from tidemark.operators.windows import tumbling_counts
from tidemark.plans.sensors import latest_per_key
from tidemark.sinks.tables import declare_table, insert_select
from tidemark.sources.tables import read_table

VISIT_COLUMNS = ["visit_id", "user_name", "url", "ts"]


def _visits(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "url_visits")


def latest_url_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Per visitor, the latest visit by ``(ts, visit_id)``: the rows an upsert target holds."""
    return latest_per_key(_visits(spark, base), "user_name", ["ts", "visit_id"],
                          ["url", "ts", "visit_id"])


def visit_count_changelog(spark: SparkSession, base: str) -> DataFrame:
    """Changelog (``+I``, ``-U``, ``+U``) of each visitor's count of non-null URLs."""
    return count_changelog(_visits(spark, base), ["user_name"], ["arrival_ts", "visit_id"],
                           "url", "visit_id")


def visits_per_user(spark: SparkSession, base: str) -> DataFrame:
    """Count of non-null URLs per visitor (SQL over a declared view)."""
    _visits(spark, base).createOrReplaceTempView("url_visits")
    return spark.sql("SELECT user_name, count(url) AS cnt FROM url_visits GROUP BY user_name")


def store_visits_per_user(spark: SparkSession, base: str, table: str) -> None:
    """Put the counts of :func:`visits_per_user` into the catalog table ``table``, declared here if
    it is missing.  A rerun replaces them."""
    visits_per_user(spark, base).createOrReplaceTempView("visitor_totals")
    declare_table(spark, table, "user_name STRING, cnt BIGINT")
    insert_select(spark, table, "SELECT user_name, cnt FROM visitor_totals")


def visit_text_lengths(spark: SparkSession, base: str) -> DataFrame:
    """Code-point lengths of visitor names and URLs (null counts as 0)."""
    v = _visits(spark, base)
    return v.select("visit_id",
                    string_length("user_name", v.schema["user_name"].dataType).alias("name_len"),
                    string_length("url", v.schema["url"].dataType).alias("url_len"))


def visits_of_user(spark: SparkSession, base: str, name: str = "guest") -> DataFrame:
    return _visits(spark, base).where(F.col("user_name") == name).select(*VISIT_COLUMNS)


def rebalance(df: DataFrame, n: int = 2, random: bool = False, seed_col: str | None = None
              ) -> DataFrame:
    """Spread rows over ``n`` writers without changing them: in turn, so that their shares
    differ by one row at most, or by a hash of ``seed_col`` when ``random``.

    The turns go on from one input partition to the next, by the rows counted in each.
    """
    if random and seed_col:
        return df.repartition(n, F.xxhash64(seed_col))
    placed = df.withColumn("__place", F.monotonically_increasing_id()) \
        .withColumn("__part", F.shiftright("__place", 33))
    ahead = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows")).select(
        "__part", F.coalesce(F.sum("__rows").over(ahead), F.lit(0)).alias("__ahead"))
    index = F.col("__place").bitwiseAND((1 << 33) - 1) + F.col("__ahead")
    return placed.join(F.broadcast(offsets), "__part") \
        .repartitionById(n, (index % n).cast("int")).select(*df.columns)


def visits_rebalance(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    return rebalance(_visits(spark, base), n).select(*VISIT_COLUMNS, "arrival_ts")


def hourly_visits_per_user(spark: SparkSession, base: str) -> DataFrame:
    return tumbling_counts(_visits(spark, base), ["user_name"], "ts", "1 hour") \
        .select("user_name", "window_start", "window_end", "cnt")


def arrival_window_visits(spark: SparkSession, base: str) -> DataFrame:
    return tumbling_counts(_visits(spark, base), ["user_name"], "arrival_ts", "5 seconds") \
        .select("user_name", "window_start", "cnt")


def arrival_window_total(spark: SparkSession, base: str) -> DataFrame:
    """Visits per five-second arrival window, labelled with the last visitor seen."""
    width = duration_us("5 seconds")
    start = floor_us(micros("arrival_ts"), width)
    last = F.max_by(F.col("user_name"), F.struct("arrival_ts", "visit_id"))
    return (_visits(spark, base).groupBy(start.alias("__s"))
            .agg(F.count(F.lit(1)).alias("cnt"), last.alias("last_user"))
            .select(from_micros(F.col("__s")).alias("window_start"), "cnt", "last_user"))


def early_window_counts(df: DataFrame, ts: str = "ts", size: str = "60 seconds",
                        every: str = "10 seconds") -> DataFrame:
    """Partial counts of each tumbling window at ticks ``start + every, ..., end``:
    ``window_start, fire_ts, cnt`` with rows up to (excluding) the tick; zero counts omitted.

    Rows are counted per ``every``-wide pane first; each pane then feeds the ticks after it.
    """
    size_us, every_us = duration_us(size), duration_us(every)
    if size_us % every_us:
        raise ValueError("window size must be a multiple of the tick period")
    t = micros(ts)
    start = floor_us(t, size_us)
    pane = floor_us(t, every_us)
    panes = df.groupBy(start.alias("__s"), pane.alias("__p")).agg(F.count(F.lit(1)).alias("__n"))
    ticks = panes.select("__s", "__n", F.explode(F.sequence(
        F.col("__p") + F.lit(every_us), F.col("__s") + F.lit(size_us),
        F.lit(every_us))).alias("__tick"))
    return (ticks.groupBy("__s", "__tick").agg(F.sum("__n").alias("cnt"))
                 .select(from_micros(F.col("__s")).alias("window_start"),
                         from_micros(F.col("__tick")).alias("fire_ts"), "cnt"))


def early_minute_visit_counts(spark: SparkSession, base: str) -> DataFrame:
    return early_window_counts(_visits(spark, base), "ts", "60 seconds", "10 seconds")


def followups(df: DataFrame, key: str, ts: str, after: str) -> DataFrame:
    """One follow-up per key and instant ``ts + after``: ``key, fire_ts``."""
    return df.select(key, plus(ts, after).alias("fire_ts")).distinct()


def visit_followups(spark: SparkSession, base: str) -> DataFrame:
    return followups(_visits(spark, base), "user_name", "ts", "10 seconds")


def arrival_followups(spark: SparkSession, base: str) -> DataFrame:
    return followups(_visits(spark, base), "user_name", "arrival_ts", "20 seconds")


def visits_by_control_url(spark: SparkSession, base: str) -> DataFrame:
    """Visits to the URL most recently set by a broadcast control message."""
    controls = read_table(spark, base, "control_events").where(F.col("kind") == "url_filter")
    visits = _visits(spark, base).select(*VISIT_COLUMNS)
    return filter_by_control(visits, controls, "url", value="target")


LATEST_URL_UPSERT_SQL = """
SELECT user_name, url, ts, visit_id FROM (
  SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY ts DESC, visit_id DESC) AS rn
  FROM url_visits)
WHERE rn = 1
"""

VISIT_COUNT_CHANGELOG_SQL = """
WITH r AS (
  SELECT visit_id, user_name, url,
         count(url) OVER w AS cnt, row_number() OVER w AS n
  FROM url_visits
  WINDOW w AS (PARTITION BY user_name ORDER BY arrival_ts, visit_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT visit_id, '+I' AS op, user_name, cnt FROM r WHERE n = 1
UNION ALL SELECT visit_id, '-U', user_name, cnt - 1 FROM r WHERE n > 1 AND url IS NOT NULL
UNION ALL SELECT visit_id, '+U', user_name, cnt FROM r WHERE n > 1 AND url IS NOT NULL
"""

VISITS_PER_USER_SQL = "SELECT user_name, count(url) AS cnt FROM url_visits GROUP BY user_name"

VISIT_TEXT_LENGTHS_SQL = """
SELECT visit_id, CAST(coalesce(length(user_name), 0) AS INTEGER) AS name_len,
       CAST(coalesce(length(url), 0) AS INTEGER) AS url_len
FROM url_visits
"""

VISITS_OF_USER_SQL = "SELECT visit_id, user_name, url, ts FROM url_visits WHERE user_name = 'guest'"

VISITS_REBALANCE_SQL = "SELECT visit_id, user_name, url, ts, arrival_ts FROM url_visits"

HOURLY_VISITS_PER_USER_SQL = """
SELECT user_name, to_timestamp(0) + to_microseconds(s) AS window_start,
       to_timestamp(0) + to_microseconds(s + 3600000000) AS window_end, count(*) AS cnt
FROM (SELECT user_name, epoch_us(ts) - epoch_us(ts) % 3600000000 AS s FROM url_visits)
GROUP BY user_name, s
"""

ARRIVAL_WINDOW_VISITS_SQL = """
SELECT user_name, to_timestamp(0) + to_microseconds(s) AS window_start, count(*) AS cnt
FROM (SELECT user_name, epoch_us(arrival_ts) - epoch_us(arrival_ts) % 5000000 AS s
      FROM url_visits)
GROUP BY user_name, s
"""

ARRIVAL_WINDOW_TOTAL_SQL = """
SELECT to_timestamp(0) + to_microseconds(s) AS window_start, count(*) AS cnt,
       arg_max(user_name, (arrival_ts, visit_id)) AS last_user
FROM (SELECT *, epoch_us(arrival_ts) - epoch_us(arrival_ts) % 5000000 AS s FROM url_visits)
GROUP BY s
"""

EARLY_MINUTE_VISIT_COUNTS_SQL = """
WITH v AS (SELECT epoch_us(ts) AS t, epoch_us(ts) - epoch_us(ts) % 60000000 AS s FROM url_visits),
ticks AS (SELECT DISTINCT s, s + k * 10000000 AS tick FROM v, range(1, 7) r(k))
SELECT to_timestamp(0) + to_microseconds(ticks.s) AS window_start,
       to_timestamp(0) + to_microseconds(tick) AS fire_ts, count(*) AS cnt
FROM ticks JOIN v ON v.s = ticks.s AND v.t < ticks.tick
GROUP BY ticks.s, tick
"""

VISIT_FOLLOWUPS_SQL = """
SELECT DISTINCT user_name, ts + INTERVAL 10 SECOND AS fire_ts FROM url_visits
"""

ARRIVAL_FOLLOWUPS_SQL = """
SELECT DISTINCT user_name, arrival_ts + INTERVAL 20 SECOND AS fire_ts FROM url_visits
"""

VISITS_BY_CONTROL_URL_SQL = """
WITH c AS (SELECT ts, control_id, target FROM control_events WHERE kind = 'url_filter'),
v AS (
  SELECT v.visit_id, v.user_name, v.url, v.ts,
         coalesce((SELECT arg_max(c.target, (c.ts, c.control_id)) FROM c WHERE c.ts <= v.ts), '')
           AS current_url
  FROM url_visits v
)
SELECT visit_id, user_name, url, ts FROM v WHERE url = current_url
"""
