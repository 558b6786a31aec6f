"""Daily data-quality metrics, violations, alerts and an idempotent metric history.

A metric row is ``dt, tbl, col, metric, value, range_min, range_max, value_min, value_max,
notification_level``.  Metrics:

* ``null_count``: rows of the day whose column is null;
* ``duplicate_count``: distinct non-null values occurring on more than one row of the day
  (values, not surplus rows);
* ``out_of_range``: rows whose non-null column lies outside ``[range_min, range_max]``;
* ``day_on_day`` / ``week_on_week``: row-count growth in percent against the day 1 / 7 days
  earlier, or exactly 10000 when that day has no rows.

Every day of the range yields a row, also days without data (the counts come from a calendar
left-joined to the daily aggregates).  All rules of one table are computed from a single scan:
one grouping by ``(dt, duplicate column)`` carries the row, null and range counts too.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

METRIC_KEY = ("dt", "tbl", "col", "metric")
METRIC_COLUMNS = ("dt", "tbl", "col", "metric", "value", "range_min", "range_max",
                  "value_min", "value_max", "notification_level")
GROWTH_OFFSETS = {"day_on_day": 1, "week_on_week": 7}
EMPTY_BASE_GROWTH = 10000.0


@dataclass(frozen=True)
class Rule:
    """One check: table, metric, column (None for growth), allowed value limits, level."""

    tbl: str
    metric: str
    col: str | None
    value_min: float
    value_max: float
    level: int
    range_min: float | None = None
    range_max: float | None = None


# The daily rule set of the shop's warehouse: order growth, order amount range, duplicate and
# missing order numbers, duplicate and missing user ids.
DEFAULT_RULES: tuple[Rule, ...] = (
    Rule("order_info", "day_on_day", None, -10, 10, 1),
    Rule("order_info", "week_on_week", None, -10, 50, 1),
    Rule("order_info", "out_of_range", "final_amount", 0, 100, 1, 0, 100000),
    Rule("order_info", "duplicate_count", "id", 0, 5, 0),
    Rule("order_info", "null_count", "id", 0, 10, 0),
    Rule("user_info", "duplicate_count", "id", 0, 5, 0),
    Rule("user_info", "null_count", "id", 0, 10, 0),
)


def _date(value: str | _dt.date) -> _dt.date:
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(value)


def calendar(spark: SparkSession, start: str | _dt.date, end: str | _dt.date) -> DataFrame:
    """One row per date from ``start`` to ``end`` inclusive, column ``dt``."""
    s, e = _date(start), _date(end)
    return spark.range((e - s).days + 1).select(
        F.date_add(F.lit(s), F.col("id").cast("int")).alias("dt"))


def _range_flag(col: Column, rule: Rule) -> Column:
    outside = (col < F.lit(rule.range_min)) | (col > F.lit(rule.range_max))
    return F.when(col.isNotNull() & outside, 1).otherwise(0)


def table_metrics(df: DataFrame, tbl: str, rules: Sequence[Rule], start: str | _dt.date,
                  end: str | _dt.date, dt_col: str = "dt") -> DataFrame:
    """Metric rows of one table for every day in ``[start, end]`` under ``rules``."""
    spark = df.sparkSession
    rules = [r for r in rules if r.tbl == tbl]
    s, e = _date(start), _date(end)
    lookback = max([GROWTH_OFFSETS.get(r.metric, 0) for r in rules] + [0])
    scan = df.where(F.col(dt_col).between(F.lit(s - _dt.timedelta(days=lookback)), F.lit(e)))
    dup_cols = sorted({r.col for r in rules if r.metric == "duplicate_count"})
    group_col = dup_cols[0] if dup_cols else None

    row_aggs = [F.count(F.lit(1)).alias("__rows")]
    daily_aggs = [F.sum("__rows").alias("rows")]
    for i, r in enumerate(rules):
        if r.metric == "null_count":
            row_aggs.append(F.sum(F.when(F.col(r.col).isNull(), 1).otherwise(0)).alias(f"__r{i}"))
            daily_aggs.append(F.sum(f"__r{i}").alias(f"m{i}"))
        elif r.metric == "out_of_range":
            row_aggs.append(F.sum(_range_flag(F.col(r.col), r)).alias(f"__r{i}"))
            daily_aggs.append(F.sum(f"__r{i}").alias(f"m{i}"))
        elif r.metric == "duplicate_count" and r.col == group_col:
            daily_aggs.append(F.count_if(F.col(group_col).isNotNull()
                                         & (F.col("__rows") > 1)).alias(f"m{i}"))
    keys = [dt_col] + ([group_col] if group_col else [])
    daily = (scan.groupBy(*keys).agg(*row_aggs)
                 .groupBy(F.col(dt_col).alias("dt")).agg(*daily_aggs))
    extra = []
    for i, r in enumerate(rules):
        if r.metric == "duplicate_count" and r.col != group_col:
            per_value = scan.where(F.col(r.col).isNotNull()).groupBy(dt_col, r.col).count()
            extra.append(per_value.groupBy(F.col(dt_col).alias("dt"))
                         .agg(F.count_if(F.col("count") > 1).alias(f"m{i}")))

    cal = calendar(spark, s - _dt.timedelta(days=lookback), e)
    filled = cal.join(daily, "dt", "left")
    for part in extra:
        filled = filled.join(part, "dt", "left")
    by_day = Window.orderBy("dt")
    rows = F.coalesce(F.col("rows"), F.lit(0))
    filled = filled.withColumn("rows", rows)
    for metric, offset in GROWTH_OFFSETS.items():
        before = F.lag("rows", offset).over(by_day)
        filled = filled.withColumn(
            f"g_{metric}",
            F.when(F.coalesce(before, F.lit(0)) == 0, F.lit(EMPTY_BASE_GROWTH))
             .otherwise((F.col("rows") - before).cast("double") / before * 100.0))
    filled = filled.where(F.col("dt").between(F.lit(s), F.lit(e)))

    metrics = []
    for i, r in enumerate(rules):
        value = F.col(f"g_{r.metric}") if r.metric in GROWTH_OFFSETS else F.coalesce(F.col(f"m{i}"), F.lit(0))
        metrics.append(F.struct(
            F.lit(r.tbl).alias("tbl"), F.lit(r.col).cast("string").alias("col"),
            F.lit(r.metric).alias("metric"), value.cast("double").alias("value"),
            F.lit(r.range_min).cast("double").alias("range_min"),
            F.lit(r.range_max).cast("double").alias("range_max"),
            F.lit(float(r.value_min)).alias("value_min"),
            F.lit(float(r.value_max)).alias("value_max"),
            F.lit(r.level).cast("int").alias("notification_level")))
    return filled.select("dt", F.inline(F.array(*metrics)))  # all rules in one read


def _union(parts: Iterable[DataFrame]) -> DataFrame:
    parts = list(parts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_checks(tables: Mapping[str, DataFrame], rules: Sequence[Rule], start: str | _dt.date,
               end: str | _dt.date) -> DataFrame:
    """Metric rows of every rule for every day of ``[start, end]``."""
    names = [t for t in dict.fromkeys(r.tbl for r in rules)]
    return _union(table_metrics(tables[t], t, rules, start, end) for t in names)


def scale_limits(rules: Sequence[Rule], factor: float) -> tuple[Rule, ...]:
    """The same rules with ``value_max`` multiplied by ``factor``."""
    return tuple(replace(r, value_max=r.value_max * factor) for r in rules)


def store_metrics(history: DataFrame, new: DataFrame) -> DataFrame:
    """Merge ``new`` metric rows into ``history``, one row per ``(dt, tbl, col, metric)`` each: the
    new row of a key replaces the stored one (null ``col`` matching null); other rows stay."""
    rest = [c for c in METRIC_COLUMNS if c not in METRIC_KEY]
    runs = history.withColumn("__run", F.lit(0)).unionByName(new.withColumn("__run", F.lit(1)))
    return runs.groupBy(*METRIC_KEY).agg(F.max_by(F.struct(*rest), "__run").alias("__last")) \
        .select(*METRIC_KEY, "__last.*").select(*METRIC_COLUMNS)


def violations(metrics: DataFrame, min_level: int = 0) -> DataFrame:
    """Metric rows outside their inclusive limits, at or above ``min_level``."""
    outside = (F.col("value") < F.col("value_min")) | (F.col("value") > F.col("value_max"))
    return metrics.where((F.col("notification_level") >= min_level) & outside).select(
        "dt", "tbl", "col", "metric", "value", "value_min", "value_max", "notification_level")


def _num(col: str) -> Column:
    return F.format_number(F.col(col), 2)


def alert_records(violating: DataFrame) -> DataFrame:
    """One alert per violation: a stable id, priority ``level + 1``, a title and a body."""
    key = F.concat_ws("\u0001", F.col("dt").cast("string"), F.col("tbl"),
                      F.coalesce(F.col("col"), F.lit("\u0000")), F.col("metric"))
    col_part = F.when(F.col("col").isNotNull(), F.concat(F.lit(" of column "), F.col("col"))) \
        .otherwise(F.lit(""))
    body = F.concat(
        F.lit("On "), F.col("dt").cast("string"), F.lit(", metric "), F.col("metric"),
        col_part, F.lit(" of table "), F.col("tbl"), F.lit(" was "), F.col("value").cast("string"),
        F.lit(", outside the allowed range "), F.col("value_min").cast("string"), F.lit(" to "),
        F.col("value_max").cast("string"), F.lit("."))
    return violating.select(
        F.sha2(key, 256).alias("alert_id"), "dt", "tbl", "col", "metric",
        (F.col("notification_level") + 1).cast("int").alias("priority"),
        F.concat(F.lit("Data quality: "), F.col("tbl"), F.lit(" "), F.col("metric")).alias("title"),
        body.alias("body"))


def single_metric(metrics: DataFrame, with_range: bool = False) -> DataFrame:
    """Metric rows in the per-metric layout (range columns last, only when asked)."""
    cols = ["dt", "tbl", "col", "metric", "value", "value_min", "value_max", "notification_level"]
    if with_range:
        cols += ["range_min", "range_max"]
    return metrics.select(*cols)
