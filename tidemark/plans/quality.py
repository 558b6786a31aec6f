"""The daily quality run over the order and user slices of November 2026.

``daily_quality_checks`` computes the seven rules of :data:`DEFAULT_RULES` for every day;
the single-metric jobs select one rule; ``metric_violations`` and ``quality_alert_records``
turn the run into alerts; ``metric_history_rerun`` shows that a rerun replaces a day's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.quality import (
    DEFAULT_RULES,
    alert_records,
    run_checks,
    scale_limits,
    single_metric,
    store_metrics,
    violations,
)
from tidemark.sources.tables import read_table

MONTH_START = "2026-11-01"
MONTH_END = "2026-11-30"


def _tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, base, t) for t in ("order_info", "user_info")}


def daily_quality_checks(spark: SparkSession, base: str, start: str = MONTH_START,
                         end: str = MONTH_END) -> DataFrame:
    """All seven rules, one metric row per day and rule."""
    return run_checks(_tables(spark, base), DEFAULT_RULES, start, end)


def _one(spark: SparkSession, base: str, metric: str, col: str | None) -> DataFrame:
    rules = [r for r in DEFAULT_RULES
             if r.tbl == "order_info" and r.metric == metric and r.col == col]
    return run_checks(_tables(spark, base), rules, MONTH_START, MONTH_END)


def null_count_metric(spark: SparkSession, base: str) -> DataFrame:
    return single_metric(_one(spark, base, "null_count", "id"))


def duplicate_count_metric(spark: SparkSession, base: str) -> DataFrame:
    return single_metric(_one(spark, base, "duplicate_count", "id"))


def out_of_range_metric(spark: SparkSession, base: str) -> DataFrame:
    return single_metric(_one(spark, base, "out_of_range", "final_amount"), with_range=True)


def day_on_day_growth(spark: SparkSession, base: str) -> DataFrame:
    return single_metric(_one(spark, base, "day_on_day", None))


def week_on_week_growth(spark: SparkSession, base: str) -> DataFrame:
    return single_metric(_one(spark, base, "week_on_week", None))


def metric_violations(spark: SparkSession, base: str, min_level: int = 0) -> DataFrame:
    return violations(daily_quality_checks(spark, base), min_level)


def quality_alert_records(spark: SparkSession, base: str) -> DataFrame:
    return alert_records(metric_violations(spark, base, 0))


def metric_history_rerun(spark: SparkSession, base: str) -> DataFrame:
    """History after a full run, a rerun of 11-10..11-20 with doubled upper limits, and a
    rerun of 11-15 with the original rules."""
    tables = _tables(spark, base)
    history = run_checks(tables, DEFAULT_RULES, MONTH_START, MONTH_END)
    history = store_metrics(history, run_checks(tables, scale_limits(DEFAULT_RULES, 2.0),
                                                "2026-11-10", "2026-11-20"))
    history = store_metrics(history, run_checks(tables, DEFAULT_RULES,
                                                "2026-11-15", "2026-11-15"))
    return history


# Reference SQL (DuckDB) of the daily run: each rule written out on its own.
_DAYS = "SELECT CAST(d AS DATE) AS dt FROM range(DATE '2026-10-25', DATE '2026-12-01', INTERVAL 1 DAY) t(d)"

DAILY_COUNTS_SQL = f"""
WITH days AS ({_DAYS}),
c AS (
  SELECT days.dt, count(o.dt) AS n FROM days LEFT JOIN order_info o ON o.dt = days.dt
  GROUP BY days.dt
),
g AS (
  SELECT a.dt, a.n, b.n AS n1, w.n AS n7
  FROM c a JOIN c b ON b.dt = a.dt - 1 JOIN c w ON w.dt = a.dt - 7
  WHERE a.dt BETWEEN DATE '2026-11-01' AND DATE '2026-11-30'
)
"""

DAY_ON_DAY_SQL = DAILY_COUNTS_SQL + """
SELECT dt, 'order_info' AS tbl, CAST(NULL AS VARCHAR) AS col, 'day_on_day' AS metric,
       CASE WHEN n1 = 0 THEN 10000.0 ELSE (n - n1) * 100.0 / n1 END AS value,
       -10.0 AS value_min, 10.0 AS value_max, 1 AS notification_level
FROM g
"""

WEEK_ON_WEEK_SQL = DAILY_COUNTS_SQL + """
SELECT dt, 'order_info' AS tbl, CAST(NULL AS VARCHAR) AS col, 'week_on_week' AS metric,
       CASE WHEN n7 = 0 THEN 10000.0 ELSE (n - n7) * 100.0 / n7 END AS value,
       -10.0 AS value_min, 50.0 AS value_max, 1 AS notification_level
FROM g
"""

NULL_COUNT_SQL = f"""
WITH days AS ({_DAYS})
SELECT days.dt, 'order_info' AS tbl, 'id' AS col, 'null_count' AS metric,
       CAST(count(o.dt) FILTER (WHERE o.id IS NULL) AS DOUBLE) AS value,
       0.0 AS value_min, 10.0 AS value_max, 0 AS notification_level
FROM days LEFT JOIN order_info o ON o.dt = days.dt
WHERE days.dt BETWEEN DATE '2026-11-01' AND DATE '2026-11-30'
GROUP BY days.dt
"""

DUPLICATE_COUNT_SQL = f"""
WITH days AS ({_DAYS}),
d AS (
  SELECT dt, count(*) AS k FROM (
    SELECT dt, id FROM order_info WHERE id IS NOT NULL GROUP BY dt, id HAVING count(*) > 1)
  GROUP BY dt
)
SELECT days.dt, 'order_info' AS tbl, 'id' AS col, 'duplicate_count' AS metric,
       CAST(coalesce(d.k, 0) AS DOUBLE) AS value,
       0.0 AS value_min, 5.0 AS value_max, 0 AS notification_level
FROM days LEFT JOIN d ON d.dt = days.dt
WHERE days.dt BETWEEN DATE '2026-11-01' AND DATE '2026-11-30'
"""

OUT_OF_RANGE_SQL = f"""
WITH days AS ({_DAYS})
SELECT days.dt, 'order_info' AS tbl, 'final_amount' AS col, 'out_of_range' AS metric,
       CAST(count(o.dt) FILTER (WHERE o.final_amount < 0 OR o.final_amount > 100000) AS DOUBLE)
         AS value,
       0.0 AS value_min, 100.0 AS value_max, 1 AS notification_level,
       0.0 AS range_min, 100000.0 AS range_max
FROM days LEFT JOIN order_info o ON o.dt = days.dt
WHERE days.dt BETWEEN DATE '2026-11-01' AND DATE '2026-11-30'
GROUP BY days.dt
"""

USER_RULES_SQL = f"""
WITH days AS ({_DAYS}),
d AS (
  SELECT dt, count(*) AS k FROM (
    SELECT dt, id FROM user_info WHERE id IS NOT NULL GROUP BY dt, id HAVING count(*) > 1)
  GROUP BY dt
),
n AS (SELECT dt, count(*) AS k FROM user_info WHERE id IS NULL GROUP BY dt)
SELECT days.dt, 'user_info' AS tbl, 'id' AS col, 'duplicate_count' AS metric,
       CAST(coalesce(d.k, 0) AS DOUBLE) AS value, CAST(NULL AS DOUBLE) AS range_min,
       CAST(NULL AS DOUBLE) AS range_max, 0.0 AS value_min, 5.0 AS value_max,
       0 AS notification_level
FROM days LEFT JOIN d ON d.dt = days.dt
WHERE days.dt BETWEEN DATE '2026-11-01' AND DATE '2026-11-30'
UNION ALL
SELECT days.dt, 'user_info', 'id', 'null_count', CAST(coalesce(n.k, 0) AS DOUBLE),
       NULL, NULL, 0.0, 10.0, 0
FROM days LEFT JOIN n ON n.dt = days.dt
WHERE days.dt BETWEEN DATE '2026-11-01' AND DATE '2026-11-30'
"""

_ORDER_RULE_COLUMNS = ("dt, tbl, col, metric, value, range_min, range_max, value_min, "
                       "value_max, notification_level")

DAILY_QUALITY_SQL = f"""
SELECT {_ORDER_RULE_COLUMNS} FROM (
  SELECT *, NULL::DOUBLE AS range_min, NULL::DOUBLE AS range_max FROM ({DAY_ON_DAY_SQL})
  UNION ALL
  SELECT *, NULL::DOUBLE AS range_min, NULL::DOUBLE AS range_max FROM ({WEEK_ON_WEEK_SQL})
  UNION ALL
  SELECT * FROM ({OUT_OF_RANGE_SQL})
  UNION ALL
  SELECT *, NULL::DOUBLE AS range_min, NULL::DOUBLE AS range_max FROM ({DUPLICATE_COUNT_SQL})
  UNION ALL
  SELECT *, NULL::DOUBLE AS range_min, NULL::DOUBLE AS range_max FROM ({NULL_COUNT_SQL})
)
UNION ALL
SELECT {_ORDER_RULE_COLUMNS} FROM ({USER_RULES_SQL})
"""

METRIC_VIOLATIONS_SQL = f"""
SELECT dt, tbl, col, metric, value, value_min, value_max, notification_level
FROM ({DAILY_QUALITY_SQL})
WHERE notification_level >= 0 AND (value < value_min OR value > value_max)
"""


def run_daily_quality_job(spark: SparkSession, base: str, history_path: str, alerts_path: str,
                          start: str = MONTH_START, end: str = MONTH_END,
                          rules=DEFAULT_RULES, min_level: int = 0) -> DataFrame:
    """The whole daily run, persisted by day: metrics in the history table and the alerts of the
    run's violations in the alerts table.  A rerun replaces its days in both, so that alerts which
    no longer hold go.  Returns the run's alerts.
    """
    from tidemark.sinks.tables import replace_days

    metrics = run_checks(_tables(spark, base), rules, start, end)
    if spark.sparkContext.getCheckpointDir():
        metrics = metrics.checkpoint()
    replace_days(metrics, history_path, "dt", start, end)
    alerts = alert_records(violations(metrics, min_level))
    replace_days(alerts, alerts_path, "dt", start, end)
    return alerts
