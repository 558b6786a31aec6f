"""Hot items over sliding and tumbling windows, with arrival-order lateness."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from conftest import assert_matches_sql, assert_same_rows
from tidemark.plans import behavior
from tidemark.sources.tables import SCHEMAS


def _ts(sec: float) -> dt.datetime:
    return dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=sec)


def _behavior(spark, rows):
    """rows: (seq, item_id, behavior, ts seconds, arrival seconds)."""
    data = [(s, 1, i, 1, b, _ts(t), _ts(a)) for s, i, b, t, a in rows]
    return spark.createDataFrame(data, SCHEMAS["user_behavior"])


def test_hot_items_matches_reference_sql(spark, sf001):
    assert_matches_sql(behavior.hot_items_stream(spark, sf001), sf001, behavior.HOT_ITEMS_SQL)


def test_ties_break_by_item_id(spark):
    df = _behavior(spark, [(1, 20, "pv", 10, 10), (2, 10, "pv", 10, 11)])
    out = behavior.hot_items(behavior.page_views(df), size="1 hour", slide="1 hour")
    rows = [(r.item_id, r.rank) for r in out.orderBy("rank").collect()]
    assert rows == [(10, 1), (20, 2)]


def test_closed_window_drops_late_row(spark):
    # The row at 100 s arrives after a row at 3600 s has closed the window [0, 3600).
    df = _behavior(spark, [(1, 7, "pv", 10, 10), (2, 8, "pv", 3600, 20), (3, 7, "pv", 100, 30),
                           (4, 9, "PV", 5, 5)])
    out = behavior.hot_items(behavior.page_views(df), size="1 hour", slide="1 hour")
    expected = pd.DataFrame({
        "window_start": [_ts(0), _ts(3600)], "window_end": [_ts(3600), _ts(7200)],
        "item_id": [7, 8], "cnt": [1, 1], "rank": [1, 1]})
    assert_same_rows(out, expected)


def test_fewer_items_than_n(spark):
    df = _behavior(spark, [(1, 5, "pv", 1, 1)])
    out = behavior.hot_items(behavior.page_views(df), size="10 minutes", slide="5 minutes")
    assert out.count() == 2
