"""Jobs over the behaviour feed ``user_behavior``: hot items, unique visitors, late data.

Event time is ``ts``; arrival order is ``(arrival_ts, seq)``.  The ranking jobs replay the feed
in arrival order with no tolerated disorder: a row is dropped from a window that an earlier
arrival had already closed (see :mod:`tidemark.operators.lateness`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.time import duration_us, floor_us, from_micros, micros, utc_date
from tidemark.operators.aggregates import approx_unique_per_window
from tidemark.operators.joins import interval_join
from tidemark.operators.lateness import prior_max, tag_late_rows, with_prior_max_ts
from tidemark.operators.ranking import leaderboard_text, top_n
from tidemark.operators.quality import EMPTY_BASE_GROWTH, calendar
from tidemark.operators.windows import sliding_counts
from tidemark.sources.tables import read_table

ARRIVAL = ("arrival_ts", "seq")


def page_views(behavior: DataFrame) -> DataFrame:
    """Rows whose behaviour is exactly ``pv`` (case-sensitive)."""
    return behavior.where(F.col("behavior") == "pv")


def hot_items(views: DataFrame, size: str = "1 hour", slide: str = "5 minutes", n: int = 3,
              delay: str = "0 seconds", grace: str = "0 seconds") -> DataFrame:
    """Top ``n`` items per sliding window by view count, ties by item id.

    A row counts in a window unless an earlier arrival had already closed it: with ``M`` the
    largest earlier ``ts``, the window ending at ``end`` is closed when
    ``end + delay + grace <= M``.
    Returns ``window_start, window_end, item_id, cnt, rank``.
    """
    d = with_prior_max_ts(views.select("item_id", "ts", *ARRIVAL), out="__m")
    shift = duration_us(delay) + duration_us(grace)
    counts = sliding_counts(d, ["item_id"], "ts", size=size, slide=slide,
                            counted_after_us=F.col("__m") - F.lit(shift))
    return top_n(counts, ["window_end"], "cnt", ["item_id"], n=n) \
        .select("window_start", "window_end", "item_id", "cnt", "rank")


def hot_items_stream(spark: SparkSession, base: str) -> DataFrame:
    """Three most viewed items per one-hour window sliding by five minutes."""
    return hot_items(page_views(read_table(spark, base, "user_behavior")))


def hourly_hot_items(spark: SparkSession, base: str) -> DataFrame:
    """Three most viewed items per tumbling hour."""
    return hot_items(page_views(read_table(spark, base, "user_behavior")),
                     size="1 hour", slide="1 hour")


def late_adjusted_hot_items(spark: SparkSession, base: str) -> DataFrame:
    """Top three per tumbling hour, where late rows still count within a 5 s grace period
    after a 5 s tolerated disorder."""
    ranked = hot_items(page_views(read_table(spark, base, "user_behavior")),
                       size="1 hour", slide="1 hour", delay="5 seconds", grace="5 seconds")
    return ranked.select("window_start", "item_id", "cnt", "rank")


def hot_items_report(spark: SparkSession, base: str) -> DataFrame:
    """One text leaderboard per window of :func:`hot_items_stream`."""
    return leaderboard_text(hot_items_stream(spark, base))


def sliding_item_view_counts(spark: SparkSession, base: str) -> DataFrame:
    """View count of every item in every one-hour window sliding by five minutes."""
    views = page_views(read_table(spark, base, "user_behavior"))
    return sliding_counts(views, ["item_id"], "ts", size="1 hour", slide="5 minutes") \
        .select("window_start", "window_end", "item_id", "cnt")


def hourly_unique_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Distinct viewing users per tumbling hour, over rows whose window was still open.

    Exact distinct counting as two aggregates (window and user, then window), which partial
    aggregation keeps cheap for hot users.
    """
    views = page_views(read_table(spark, base, "user_behavior"))
    d = with_prior_max_ts(views.select("user_id", "ts", *ARRIVAL), out="__m")
    hour = duration_us("1 hour")
    start = floor_us(micros("ts"), hour)
    kept = d.where(F.col("__m").isNull() | (start + F.lit(hour) > F.col("__m")))
    pairs = kept.select(start.alias("__s"), "user_id").distinct()
    return (pairs.groupBy("__s").agg(F.count(F.lit(1)).alias("uv"))
                 .select(from_micros(F.col("__s")).alias("window_start"),
                         from_micros(F.col("__s") + F.lit(hour)).alias("window_end"), "uv"))




def late_behavior_rows(spark: SparkSession, base: str, delay: str = "5 seconds") -> DataFrame:
    """Every row with its arrival-order watermark and whether it arrived behind it."""
    rows = read_table(spark, base, "user_behavior").select("seq", "ts", *ARRIVAL)
    return tag_late_rows(rows, delay).select("seq", "ts", "watermark", "is_late")


def _five_second_windows(spark: SparkSession, base: str) -> DataFrame:
    """All behaviour rows with ``__start`` / ``__end`` (epoch us) of their 5 s window and
    ``__m``, the largest ``ts`` of earlier arrivals."""
    rows = read_table(spark, base, "user_behavior").select("category_id", "ts", *ARRIVAL)
    d = with_prior_max_ts(rows, out="__m")
    width = duration_us("5 seconds")
    start = floor_us(micros("ts"), width)
    return d.withColumn("__start", start).withColumn("__end", start + F.lit(width))


def category_window_counts_with_late(spark: SparkSession, base: str) -> DataFrame:
    """Counts per category and 5 s window; rows whose window had closed are counted apart."""
    d = _five_second_windows(spark, base)
    late = F.coalesce(F.col("__end") <= F.col("__m"), F.lit(False))
    return (d.groupBy("category_id", "__start")
             .agg(F.count_if(~late).alias("cnt"), F.count_if(late).alias("late_cnt"))
             .select("category_id", from_micros(F.col("__start")).alias("window_start"),
                     "cnt", "late_cnt"))


def category_window_counts_with_grace(spark: SparkSession, base: str,
                                      delay: str = "5 seconds",
                                      grace: str = "5 seconds") -> DataFrame:
    """First count at the watermark, final count with late rows within the grace period, and
    the number of rows too late even for that."""
    d = _five_second_windows(spark, base)
    lag_us = F.col("__m") - F.lit(duration_us(delay))
    on_time = F.col("__m").isNull() | (lag_us < F.col("__end"))
    too_late = F.coalesce(lag_us >= F.col("__end") + F.lit(duration_us(grace)), F.lit(False))
    return (d.groupBy("category_id", "__start")
             .agg(F.count_if(on_time).alias("first_cnt"),
                  F.count_if(~too_late).alias("final_cnt"),
                  F.count_if(too_late).alias("too_late"))
             .select("category_id", from_micros(F.col("__start")).alias("window_start"),
                     "first_cnt", "final_cnt", "too_late"))


def hourly_pv_uv(spark: SparkSession, base: str) -> DataFrame:
    """Page views and distinct viewers per hour and category (null category its own group).

    Counted as one aggregate per (hour, category, user), whose partial aggregation absorbs
    hot users and items, then one small aggregate per (hour, category).
    """
    views = page_views(read_table(spark, base, "user_behavior"))
    hour = from_micros(floor_us(micros("ts"), duration_us("1 hour"))).alias("hour")
    per_user = views.groupBy(hour, "category_id", "user_id").agg(
        F.count(F.lit(1)).alias("__n"))
    return per_user.groupBy("hour", "category_id").agg(
        F.sum("__n").alias("pv"), F.count(F.lit(1)).alias("uv"))


def approx_hourly_unique_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct viewers per hour from mergeable HLL sketches."""
    views = page_views(read_table(spark, base, "user_behavior"))
    return approx_unique_per_window(views, "user_id", "ts", "1 hour")


def fan_out(df: DataFrame, col: str, copies: dict[str, int], out: str = "copy") -> DataFrame:
    """Emit each row as many times as ``copies`` says for its ``col`` value (0 otherwise),
    numbering the copies from 1."""
    n = F.lit(0)
    for value, k in reversed(list(copies.items())):
        n = F.when(F.col(col) == value, F.lit(k)).otherwise(n)
    return df.withColumn("__n", n).where(F.col("__n") > 0)         .withColumn(out, F.explode(F.sequence(F.lit(1), F.col("__n")))).drop("__n")


def behavior_fan_out(spark: SparkSession, base: str) -> DataFrame:
    """Page views once, purchases twice, other behaviours not at all."""
    rows = read_table(spark, base, "user_behavior").select("seq", "behavior")
    return fan_out(rows, "behavior", {"pv": 1, "buy": 2}).select("seq", "behavior", "copy")


def buy_view_interval_join(spark: SparkSession, base: str) -> DataFrame:
    """Each purchase with the same user's page views from 10 min before to 5 min after."""
    ub = read_table(spark, base, "user_behavior")
    buys = ub.where(F.col("behavior") == "buy").select(
        "user_id", F.col("seq").alias("buy_seq"), F.col("ts").alias("buy_ts"))
    views = page_views(ub).select("user_id", F.col("seq").alias("view_seq"),
                                  F.col("ts").alias("view_ts"),
                                  F.col("item_id").alias("view_item_id"))
    pairs = interval_join(buys, views, "user_id", "buy_ts", "view_ts",
                          "-10 minutes", "5 minutes")
    return pairs.select("buy_seq", "view_seq", "user_id", "buy_ts", "view_ts", "view_item_id")


def behavior_daily_quality(spark: SparkSession, base: str, start: str = "2026-11-01",
                           end: str = "2026-11-30") -> DataFrame:
    """Per day: rows, rows without a category, re-delivered events (distinct events seen on
    more than one row) and day-on-day growth; one scan, one grouping by event."""
    import datetime as _dt
    ub = read_table(spark, base, "user_behavior")
    first = _dt.date.fromisoformat(start) - _dt.timedelta(days=1)
    day = utc_date("ts")
    scan = ub.where(day.between(F.lit(first), F.lit(_dt.date.fromisoformat(end))))
    per_event = scan.groupBy(day.alias("dt"), "user_id", "item_id", "category_id", "behavior",
                             "ts").agg(F.count(F.lit(1)).alias("__n"))
    daily = per_event.groupBy("dt").agg(
        F.sum("__n").alias("rows"),
        F.sum(F.when(F.col("category_id").isNull(), F.col("__n")).otherwise(0))
         .alias("null_category"),
        F.count_if(F.col("__n") > 1).alias("redelivered"))
    filled = calendar(spark, first, end).join(daily, "dt", "left").select(
        "dt", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                for c in ("rows", "null_category", "redelivered")])
    before = F.lag("rows").over(Window.orderBy("dt"))
    growth = F.when(F.coalesce(before, F.lit(0)) == 0, F.lit(EMPTY_BASE_GROWTH)) \
        .otherwise((F.col("rows") - before).cast("double") / before * 100.0)
    return filled.withColumn("growth", growth).where(F.col("dt") >= F.lit(start).cast("date")) \
        .select("dt", "rows", "null_category", "redelivered", "growth")


def merged_feed_window_counts(spark: SparkSession, base: str, delay: str = "5 seconds"
                              ) -> DataFrame:
    """Hourly counts over the merged visit and behaviour feeds.

    Each input's watermark is its own largest earlier ``ts`` minus ``delay`` minus 1 ms; the
    merged feed's watermark is the smaller of the two and exists once both inputs have rows.
    A row whose window was already closed by the merged watermark is dropped.
    """
    visits = read_table(spark, base, "url_visits").select(
        F.lit("visit").alias("source"), F.col("visit_id").alias("id"), "ts", "arrival_ts")
    behavior = read_table(spark, base, "user_behavior").select(
        F.lit("behavior").alias("source"), F.col("seq").alias("id"), "ts", "arrival_ts")
    merged = visits.unionByName(behavior)
    d = prior_max(merged, {
        "__mv": F.when(F.col("source") == "visit", F.col("ts")),
        "__mb": F.when(F.col("source") == "behavior", F.col("ts"))},
        ["arrival_ts", "source", "id"])
    hour = duration_us("1 hour")
    start = floor_us(micros("ts"), hour)
    progress = F.least(F.col("__mv"), F.col("__mb"))
    both = F.col("__mv").isNotNull() & F.col("__mb").isNotNull()
    dropped = both & (start + F.lit(hour + duration_us(delay)) <= progress)
    return (d.where(~dropped).groupBy("source", start.alias("__s"))
             .agg(F.count(F.lit(1)).alias("cnt"))
             .select("source", from_micros(F.col("__s")).alias("window_start"), "cnt"))


# Reference SQL (DuckDB) of hot_items_stream, used by the tests: the same windows and
# arrival-order lateness written as a plain window query over all rows.
HOT_ITEMS_SQL = """
WITH v AS (
  SELECT item_id, epoch_us(ts) AS t,
         max(epoch_us(ts)) OVER (ORDER BY arrival_ts, seq
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM user_behavior WHERE behavior = 'pv'
), w AS (
  SELECT item_id, t - (t % 300000000) + k * 300000000 AS e, m
  FROM v CROSS JOIN range(1, 13) AS r(k)
), c AS (
  SELECT e, item_id, count(*) AS cnt FROM w WHERE m IS NULL OR e > m GROUP BY e, item_id
), r AS (
  SELECT e, item_id, cnt,
         row_number() OVER (PARTITION BY e ORDER BY cnt DESC, item_id) AS rnk
  FROM c
)
SELECT to_timestamp(0) + to_microseconds(e - 3600000000) AS window_start,
       to_timestamp(0) + to_microseconds(e) AS window_end,
       item_id, cnt, CAST(rnk AS INTEGER) AS rank
FROM r WHERE rnk <= 3
"""

_PRIOR = """
WITH v AS (
  SELECT *, epoch_us(ts) AS t,
         max(epoch_us(ts)) OVER (ORDER BY arrival_ts, seq
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM user_behavior {where}
)
"""

HOURLY_HOT_ITEMS_SQL = _PRIOR.format(where="WHERE behavior = 'pv'") + """
, c AS (
  SELECT t - t % 3600000000 AS s, item_id, count(*) AS cnt FROM v
  WHERE m IS NULL OR t - t % 3600000000 + 3600000000 > m GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY cnt DESC, item_id) AS rnk FROM c)
SELECT to_timestamp(0) + to_microseconds(s) AS window_start,
       to_timestamp(0) + to_microseconds(s + 3600000000) AS window_end,
       item_id, cnt, CAST(rnk AS INTEGER) AS rank
FROM r WHERE rnk <= 3
"""

LATE_ADJUSTED_HOT_ITEMS_SQL = _PRIOR.format(where="WHERE behavior = 'pv'") + """
, c AS (
  SELECT t - t % 3600000000 AS s, item_id, count(*) AS cnt FROM v
  WHERE m IS NULL OR t - t % 3600000000 + 3600000000 + 10000000 > m GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY cnt DESC, item_id) AS rnk FROM c)
SELECT to_timestamp(0) + to_microseconds(s) AS window_start, item_id, cnt,
       CAST(rnk AS INTEGER) AS rank
FROM r WHERE rnk <= 3
"""

HOURLY_UNIQUE_VISITORS_SQL = _PRIOR.format(where="WHERE behavior = 'pv'") + """
SELECT to_timestamp(0) + to_microseconds(s) AS window_start,
       to_timestamp(0) + to_microseconds(s + 3600000000) AS window_end,
       count(DISTINCT user_id) AS uv
FROM (SELECT *, t - t % 3600000000 AS s FROM v)
WHERE m IS NULL OR s + 3600000000 > m
GROUP BY s
"""

SLIDING_ITEM_VIEW_COUNTS_SQL = """
WITH v AS (SELECT item_id, epoch_us(ts) AS t FROM user_behavior WHERE behavior = 'pv'),
w AS (SELECT item_id, t - t % 300000000 + k * 300000000 AS e FROM v, range(1, 13) r(k))
SELECT to_timestamp(0) + to_microseconds(e - 3600000000) AS window_start,
       to_timestamp(0) + to_microseconds(e) AS window_end, item_id, count(*) AS cnt
FROM w GROUP BY e, item_id
"""

LATE_BEHAVIOR_ROWS_SQL = _PRIOR.format(where="") + """
SELECT seq, ts, to_timestamp(0) + to_microseconds(m - 5001000) AS watermark,
       coalesce(t < m - 5001000, false) AS is_late
FROM v
"""

CATEGORY_WINDOW_COUNTS_WITH_LATE_SQL = _PRIOR.format(where="") + """
SELECT category_id, to_timestamp(0) + to_microseconds(s) AS window_start,
       count(*) FILTER (WHERE NOT coalesce(s + 5000000 <= m, false)) AS cnt,
       count(*) FILTER (WHERE coalesce(s + 5000000 <= m, false)) AS late_cnt
FROM (SELECT *, t - t % 5000000 AS s FROM v)
GROUP BY category_id, s
"""

CATEGORY_WINDOW_COUNTS_WITH_GRACE_SQL = _PRIOR.format(where="") + """
SELECT category_id, to_timestamp(0) + to_microseconds(s) AS window_start,
       count(*) FILTER (WHERE m IS NULL OR m - 5000000 < s + 5000000) AS first_cnt,
       count(*) FILTER (WHERE m IS NULL OR m - 5000000 < s + 10000000) AS final_cnt,
       count(*) FILTER (WHERE m - 5000000 >= s + 10000000) AS too_late
FROM (SELECT *, t - t % 5000000 AS s FROM v)
GROUP BY category_id, s
"""

HOURLY_PV_UV_SQL = """
SELECT to_timestamp(0) + to_microseconds(epoch_us(ts) - epoch_us(ts) % 3600000000) AS hour,
       category_id, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1, 2
"""

BEHAVIOR_FAN_OUT_SQL = """
SELECT seq, behavior, CAST(k AS INTEGER) AS copy
FROM user_behavior, range(1, 3) r(k)
WHERE (behavior = 'pv' AND k = 1) OR behavior = 'buy'
"""

BUY_VIEW_INTERVAL_JOIN_SQL = """
SELECT b.seq AS buy_seq, v.seq AS view_seq, b.user_id, b.ts AS buy_ts, v.ts AS view_ts,
       v.item_id AS view_item_id
FROM user_behavior b JOIN user_behavior v
  ON v.user_id = b.user_id
 AND v.ts BETWEEN b.ts - INTERVAL 10 MINUTE AND b.ts + INTERVAL 5 MINUTE
WHERE b.behavior = 'buy' AND v.behavior = 'pv'
"""

BEHAVIOR_DAILY_QUALITY_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS dt
              FROM range(DATE '2026-10-31', DATE '2026-12-01', INTERVAL 1 DAY) t(d)),
e AS (
  SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS dt, user_id, item_id, category_id, behavior,
         ts, count(*) AS n
  FROM user_behavior GROUP BY ALL
), g AS (
  SELECT dt, sum(n) AS rows, sum(n) FILTER (WHERE category_id IS NULL) AS nc,
         count(*) FILTER (WHERE n > 1) AS rd
  FROM e GROUP BY dt
), f AS (
  SELECT days.dt, CAST(coalesce(rows, 0) AS BIGINT) AS rows,
         CAST(coalesce(nc, 0) AS BIGINT) AS null_category,
         CAST(coalesce(rd, 0) AS BIGINT) AS redelivered,
         lag(coalesce(rows, 0)) OVER (ORDER BY days.dt) AS prev
  FROM days LEFT JOIN g ON g.dt = days.dt
)
SELECT dt, rows, null_category, redelivered,
       CASE WHEN coalesce(prev, 0) = 0 THEN 10000.0 ELSE (rows - prev) * 100.0 / prev END AS growth
FROM f WHERE dt >= DATE '2026-11-01'
"""

MERGED_FEED_WINDOW_COUNTS_SQL = """
WITH u AS (
  SELECT 'visit' AS source, visit_id AS id, ts, arrival_ts FROM url_visits
  UNION ALL SELECT 'behavior', seq, ts, arrival_ts FROM user_behavior
), m AS (
  SELECT *, epoch_us(ts) AS t,
         max(CASE WHEN source = 'visit' THEN epoch_us(ts) END) OVER w AS mv,
         max(CASE WHEN source = 'behavior' THEN epoch_us(ts) END) OVER w AS mb
  FROM u
  WINDOW w AS (ORDER BY arrival_ts, source, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT source, to_timestamp(0) + to_microseconds(t - t % 3600000000) AS window_start, count(*) AS cnt
FROM m
WHERE mv IS NULL OR mb IS NULL OR t - t % 3600000000 + 3600000000 + 5000000 > least(mv, mb)
GROUP BY source, t - t % 3600000000
"""
