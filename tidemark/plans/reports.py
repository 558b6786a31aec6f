"""Reports for the shop's analysts: funnels, retention, sessions, presence and arrival delays."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.time import floor_us, from_micros, micros, utc_date
from tidemark.operators.aggregates import value_ranks
from tidemark.operators.scan import previous_values, running_aggregates
from tidemark.plans.stays import merged_stays
from tidemark.sources.tables import read_table

HOUR_US = 3_600_000_000
#: Part of a day whose actions of one user are read in one task; few sessions reach beyond it.
PART_US = 6 * HOUR_US
FUNNEL = {"views": "pv", "carts": "cart", "favourites": "fav", "purchases": "buy"}


def item_funnel_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per item and day: page views, carts, favourites, purchases, and purchases per view."""
    actions = read_table(spark, base, "user_behavior").where(F.col("behavior").isin(*FUNNEL.values()))
    counted = actions.groupBy("item_id", utc_date("ts").alias("dt")).agg(
        *[F.count_if(F.col("behavior") == kind).alias(name) for name, kind in FUNNEL.items()])
    return counted.withColumn("conversion", F.try_divide("purchases", "views"))


def arrival_delay_profile(spark: SparkSession, base: str,
                          feeds: tuple[str, ...] = ("user_behavior", "url_visits", "sensor_readings")
                          ) -> DataFrame:
    """Per feed and event hour, quantiles of the microseconds between an event and its arrival.
    """
    delays = reduce(DataFrame.unionAll, [read_table(spark, base, feed).select(
        F.lit(feed).alias("feed"), floor_us(micros("ts"), HOUR_US).alias("hour_us"),
        (micros("arrival_ts") - micros("ts")).alias("delay")) for feed in feeds])
    ranked = value_ranks(delays, ["feed", "hour_us"], "delay")
    return ranked.groupBy("feed", "hour_us").agg(
        F.sum("n").alias("cnt"),
        *[F.min(F.when(F.col("up_to") * 100 >= F.col("total") * p, F.col("delay"))).alias(f"p{p}_us")
          for p in (50, 90, 99)],
        F.max("delay").alias("max_us")).select(
        "feed", from_micros(F.col("hour_us")).alias("hour"), "cnt", "p50_us", "p90_us", "p99_us", "max_us")


def stay_presence_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Per location and hour, how many users were there for any moment of it."""
    start = micros("start_ts")
    last = start + F.col("total_hours") * HOUR_US - 1
    hours = F.sequence(floor_us(start, HOUR_US), floor_us(last, HOUR_US), F.lit(HOUR_US))
    return merged_stays(spark, base).where("total_hours > 0") \
        .select("location_id", "user_id", F.explode(hours).alias("hour_us")) \
        .groupBy("location_id", "hour_us").agg(F.count_distinct("user_id").alias("users")) \
        .select("location_id", from_micros(F.col("hour_us")).alias("hour"), "users")


def user_retention_daily(spark: SparkSession, base: str) -> DataFrame:
    """Of the users first active on a day, how many are active again on each later day."""
    days = read_table(spark, base, "user_behavior") \
        .select("user_id", utc_date("ts").alias("day")).distinct()
    first = days.withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
    active = first.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_offset")) \
        .agg(F.count(F.lit(1)).alias("active_users"))
    size = F.max(F.when(F.col("day_offset") == 0, F.col("active_users"))) \
        .over(Window.partitionBy("cohort_day"))
    return active.withColumn("cohort_size", size).select(
        "cohort_day", "day_offset", "cohort_size", "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"))


def user_sessions(spark: SparkSession, base: str, gap: str = "30 minutes") -> DataFrame:
    """One row for each run of a user's actions that are at most ``gap`` apart.

    The actions are dealt out by user and part of a day, and a session that cannot reach beyond its
    part is summed up there.  Only to the actions of other sessions do ordered scans bring the start
    of their session, so that neither a busy user nor a session without end is held in one task.
    """
    actions = read_table(spark, base, "user_behavior").where(F.col("ts").isNotNull()) \
        .select("user_id", "ts", "seq", "behavior", "item_id")
    pause = F.expr(f"INTERVAL {gap}")
    parts = _sessions_in_parts(actions, pause)
    totals = {"session_end": F.max("ts"), "actions": F.count(F.lit(1)),
              "views": F.count_if(F.col("behavior") == "pv"),
              "purchases": F.count_if(F.col("behavior") == "buy")}

    # The last action by item has seen all items of its session; a missing item is none.
    by_item = Window.partitionBy("user_id", "part", "session_start").orderBy("item_id")
    session = by_item.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    missing = F.max(F.col("item_id").isNull().cast("int")).over(session)
    inside = parts.where(~F.col("reaches_out")).select(
        "user_id", "session_start", *[total.over(session).alias(name) for name, total in totals.items()],
        (F.dense_rank().over(by_item) - missing).cast("long").alias("items"),
        F.row_number().over(by_item).alias("place")).where("place = actions").drop("place")

    hour = floor_us(micros("ts"), HOUR_US)
    before = previous_values(parts.where("reaches_out").select(*actions.columns), ["user_id"],
                             ["ts", "seq"], hour, ["ts"])
    across = running_aggregates(before, ["user_id"], ["ts", "seq"], hour,
                                {"session_start": ("max", _session_start("prev_ts", pause))}) \
        .groupBy("user_id", "session_start").agg(
            *[total.alias(name) for name, total in totals.items()],
            F.count_distinct("item_id").alias("items"))
    return inside.unionByName(across)


def _session_start(before: str, pause: Column) -> Column:
    """``ts`` of an action that begins a session, given the time of the user's action before it."""
    return F.when(~F.coalesce(F.col(before) + pause >= F.col("ts"), F.lit(False)), F.col("ts"))


def _sessions_in_parts(actions: DataFrame, pause: Column) -> DataFrame:
    """Add ``part``, the ``session_start`` as seen within it, and ``reaches_out``: whether actions of
    another part may belong to the session."""
    # Without a filter on the part, Spark adds one for some readers, and deals out the actions twice.
    parts = actions.withColumn("part", floor_us(micros("ts"), PART_US)).where("part IS NOT NULL")
    in_part = Window.partitionBy("user_id", "part").orderBy("ts", "seq")
    so_far = in_part.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = in_part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    start = _session_start("before", pause)
    from_before = F.col("session_start") < from_micros(F.col("part")) + pause
    is_last = F.col("session_start") == F.col("last_start")
    into_next = is_last & (F.col("last_ts") + pause >= from_micros(F.col("part") + PART_US))
    return parts.withColumn("before", F.lag("ts").over(in_part)).select(
        *parts.columns, F.max(start).over(so_far).alias("session_start"),
        F.max(start).over(whole).alias("last_start"), F.max("ts").over(whole).alias("last_ts")) \
        .select(*parts.columns, "session_start", (from_before | into_next).alias("reaches_out"))


ITEM_FUNNEL_DAILY_SQL = """
SELECT item_id, CAST(ts AS DATE) AS dt, count(*) FILTER (behavior = 'pv') AS views,
       count(*) FILTER (behavior = 'cart') AS carts, count(*) FILTER (behavior = 'fav') AS favourites,
       count(*) FILTER (behavior = 'buy') AS purchases,
       count(*) FILTER (behavior = 'buy') / nullif(count(*) FILTER (behavior = 'pv'), 0) AS conversion
FROM user_behavior WHERE behavior IN ('pv', 'cart', 'fav', 'buy') GROUP BY ALL
"""

ARRIVAL_DELAY_PROFILE_SQL = """
WITH d AS (
  SELECT 'user_behavior' AS feed, ts, arrival_ts FROM user_behavior
  UNION ALL SELECT 'url_visits', ts, arrival_ts FROM url_visits
  UNION ALL SELECT 'sensor_readings', ts, arrival_ts FROM sensor_readings
), u AS (SELECT feed, date_trunc('hour', ts) AS hour, epoch_us(arrival_ts) - epoch_us(ts) AS x FROM d)
SELECT feed, hour, count(*) AS cnt, quantile_disc(x, 0.5) AS p50_us, quantile_disc(x, 0.9) AS p90_us,
       quantile_disc(x, 0.99) AS p99_us, max(x) AS max_us
FROM u GROUP BY feed, hour
"""

STAY_PRESENCE_HOURLY_SQL = """
WITH s AS (SELECT DISTINCT user_id, location_id, start_ts, hours FROM user_stays WHERE hours > 0),
h AS (SELECT location_id, user_id, unnest(generate_series(date_trunc('hour', start_ts),
        start_ts + hours * INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour FROM s)
SELECT location_id, hour, count(DISTINCT user_id) AS users FROM h GROUP BY location_id, hour
"""

USER_RETENTION_DAILY_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM user_behavior),
f AS (SELECT user_id, min(day) AS cohort_day FROM d GROUP BY user_id),
s AS (SELECT cohort_day, count(*) AS cohort_size FROM f GROUP BY cohort_day)
SELECT cohort_day, CAST(day - cohort_day AS INT) AS day_offset, cohort_size,
       count(*) AS active_users, count(*) / cohort_size AS retention
FROM d JOIN f USING (user_id) JOIN s USING (cohort_day) GROUP BY cohort_day, day, cohort_size
"""

USER_SESSIONS_SQL = """
WITH p AS (SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) AS before FROM user_behavior),
n AS (SELECT *, count(*) FILTER (before IS NULL OR ts - before > INTERVAL 30 MINUTE)
        OVER (PARTITION BY user_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS session FROM p)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS actions,
       count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS purchases,
       count(DISTINCT item_id) AS items
FROM n GROUP BY user_id, session
"""
