"""Location stays: merging back-to-back stays of a user at a location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.stays import merge_stays
from tidemark.sources.tables import read_table


def merged_stays(spark: SparkSession, base: str) -> DataFrame:
    stays = read_table(spark, base, "user_stays")
    return merge_stays(stays, ["user_id", "location_id"], "start_ts", "hours") \
        .select("user_id", "location_id", "start_ts", "total_hours")


MERGED_STAYS_SQL = """
WITH d AS (SELECT DISTINCT user_id, location_id, start_ts, hours FROM user_stays
           WHERE hours IS NOT NULL),
p AS (
  SELECT *, lag(start_ts + hours * INTERVAL 1 HOUR) OVER w AS prev_end
  FROM d WINDOW w AS (PARTITION BY user_id, location_id ORDER BY start_ts, hours)
), r AS (
  SELECT *, sum(CASE WHEN prev_end = start_ts THEN 0 ELSE 1 END)
              OVER (PARTITION BY user_id, location_id ORDER BY start_ts, hours
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM p
)
SELECT user_id, location_id, min(start_ts) AS start_ts, CAST(sum(hours) AS BIGINT) AS total_hours
FROM r GROUP BY user_id, location_id, run
"""
