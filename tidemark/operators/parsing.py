"""Parsing of raw text lines into typed rows, with malformed lines kept aside (never fatal)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest epoch second accepted as an event time (9999-12-31 23:59:59 UTC).
MAX_EPOCH_SECONDS = 253402300799

# user_id,item_id,category_id,behavior,epoch_seconds: digits in fields 1-3 and 5, any text
# without a comma in field 4, nothing before or after (\z: no trailing line terminator).
BEHAVIOR_LINE = r"^([0-9]+),([0-9]+),([0-9]+),([^,]*),([0-9]+)\z"

# key seconds: a non-empty key without spaces, one space, digits.
KEYED_TIME_LINE = r"^([^ ]+) ([0-9]+)\z"


def _long(group: Column) -> Column:
    return group.try_cast("bigint")


def parse_behavior_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``valid, user_id, item_id, category_id, behavior, ts`` parsed from ``value``.

    A line is valid when it has exactly five comma-separated fields, fields 1, 2, 3 and 5 are
    ASCII digits fitting a signed 64-bit integer, and field 5 is at most
    :data:`MAX_EPOCH_SECONDS`.  Invalid lines get ``valid = false`` and null parsed columns.
    """
    v = F.col(value)
    g = [F.regexp_extract(v, BEHAVIOR_LINE, i) for i in range(1, 6)]
    nums = [_long(g[0]), _long(g[1]), _long(g[2]), _long(g[4])]
    valid = v.rlike(BEHAVIOR_LINE)
    for n in nums:
        valid = valid & n.isNotNull()
    valid = F.coalesce(valid & (nums[3] <= MAX_EPOCH_SECONDS), F.lit(False))
    d = lines.withColumn("valid", valid)
    ok = F.col("valid")
    return d.select(
        *[c for c in lines.columns], "valid",
        F.when(ok, nums[0]).alias("user_id"), F.when(ok, nums[1]).alias("item_id"),
        F.when(ok, nums[2]).alias("category_id"), F.when(ok, g[3]).alias("behavior"),
        F.when(ok, F.timestamp_seconds(nums[3])).alias("ts"))


def parse_keyed_times(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``valid, key, ts`` from ``key seconds`` lines; malformed lines get nulls."""
    v = F.col(value)
    secs = _long(F.regexp_extract(v, KEYED_TIME_LINE, 2))
    valid = F.coalesce(v.rlike(KEYED_TIME_LINE) & secs.isNotNull()
                       & (secs <= MAX_EPOCH_SECONDS), F.lit(False))
    d = lines.withColumn("valid", valid)
    ok = F.col("valid")
    return d.select(*lines.columns, "valid",
                    F.when(ok, F.regexp_extract(v, KEYED_TIME_LINE, 1)).alias("key"),
                    F.when(ok, F.timestamp_seconds(secs)).alias("ts"))


def split_valid(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected rows) of a parsed frame with a ``valid`` column."""
    return parsed.where(F.col("valid")), parsed.where(~F.col("valid"))
