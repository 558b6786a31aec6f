"""Jobs over login attempts: consecutive failures and failure streaks.

Attempts of a user are ordered by ``(ts, login_id)``; re-sent identical rows count again.
Only ``result == 'fail'`` exactly is a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.patterns import alert_streaks, match_sequence_lists, match_sequence_wide
from tidemark.sources.tables import read_table

ORDER = ["ts", "login_id"]


def _logins(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "login_events")


def _is_fail() -> F.Column:
    return F.col("result") == "fail"


def login_fail_sequence(spark: SparkSession, base: str) -> DataFrame:
    """Three adjacent failed logins per user, with their times and IPs."""
    out = match_sequence_wide(_logins(spark, base), ["user_id"], ORDER, _is_fail(),
                              ["ts", "ip"], times=3)
    return out.select("user_id", "ts1", "ts2", "ts3", "ip1", "ip2", "ip3")


def repeated_login_failures(spark: SparkSession, base: str) -> DataFrame:
    """Each run of three adjacent failures as ordered lists of login ids and times."""
    out = match_sequence_lists(_logins(spark, base), ["user_id"], ORDER, _is_fail(),
                               ["login_id", "ts"], times=3)
    return out.select("user_id", F.col("login_id").alias("login_ids"),
                      F.col("ts").alias("ts_list"))


def login_failure_streaks(spark: SparkSession, base: str) -> DataFrame:
    """Alerts on the third and every later failure in a row."""
    out = alert_streaks(_logins(spark, base), ["user_id"], ORDER, _is_fail(), n=3)
    return out.select("user_id", "login_id", "ts", "streak")


_STEPS = """
WITH r AS (
  SELECT user_id, login_id, ts, ip, result = 'fail' AS f,
         lead(result = 'fail', 1) OVER w AS f2, lead(result = 'fail', 2) OVER w AS f3,
         lead(ts, 1) OVER w AS ts2, lead(ts, 2) OVER w AS ts3,
         lead(ip, 1) OVER w AS ip2, lead(ip, 2) OVER w AS ip3,
         lead(login_id, 1) OVER w AS id2, lead(login_id, 2) OVER w AS id3
  FROM login_events
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, login_id)
)
"""

LOGIN_FAIL_SEQUENCE_SQL = _STEPS + """
SELECT user_id, ts AS ts1, ts2, ts3, ip AS ip1, ip2, ip3 FROM r WHERE f AND f2 AND f3
"""

REPEATED_LOGIN_FAILURES_SQL = _STEPS + """
SELECT user_id, [login_id, id2, id3] AS login_ids, [ts, ts2, ts3] AS ts_list
FROM r WHERE f AND f2 AND f3
"""

LOGIN_FAILURE_STREAKS_SQL = """
WITH r AS (
  SELECT *, sum(CASE WHEN result = 'fail' THEN 0 ELSE 1 END) OVER w AS run
  FROM login_events
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, login_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), s AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, run ORDER BY ts, login_id)
              - CASE WHEN run = 0 THEN 0 ELSE 1 END AS streak
  FROM r
)
SELECT user_id, login_id, ts, streak FROM s WHERE result = 'fail' AND streak >= 3
"""
