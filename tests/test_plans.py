"""Physical plans: pushdown and pruning reach the scan, built-in jobs stay in the JVM, and no
job sends raw input rows through a single-partition exchange."""

from __future__ import annotations

import re

import pytest

from tidemark.plans import behavior, logins, orders, quality, reports, sensors, visits

BUILT_IN = [
    (behavior, "hot_items_stream"), (behavior, "hourly_unique_visitors"),
    (behavior, "merged_feed_window_counts"), (behavior, "buy_view_interval_join"),
    (sensors, "sensor_running_mean"), (sensors, "sensor_gated_readings"),
    (visits, "visit_count_changelog"), (visits, "visits_by_control_url"),
    (orders, "order_payment_timeout"), (logins, "login_fail_sequence"),
    (quality, "daily_quality_checks"),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", BUILT_IN, ids=[n for _, n in BUILT_IN])
def test_no_python_and_no_global_row_exchange(spark, sf001, module, name):
    plan = _plan(getattr(module, name)(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan
    # a single-partition exchange may only carry a small table: an aggregate's output or a
    # per-bucket / per-day table built behind another exchange, never raw scanned rows
    for block in plan.split("Exchange SinglePartition")[1:]:
        below = block.split("Exchange", 1)[0]
        if "FileScan" in below:
            assert "partial_" in below.split("FileScan", 1)[0]


def test_flagship_pushes_filter_and_prunes_columns(spark, sf001):
    plan = _plan(behavior.hot_items_stream(spark, sf001))
    assert "PushedFilters: [IsNotNull(behavior), EqualTo(behavior,pv)]" in plan
    assert "ReadSchema: struct<seq:bigint,item_id:bigint,behavior:string,ts:timestamp," \
           "arrival_ts:timestamp>" in plan
    assert "WindowGroupLimit" in plan


def test_sessions_are_not_merged_or_held_in_one_task(spark, sf001):
    plan = _plan(reports.user_sessions(spark, sf001))
    assert "MergingSessions" not in plan and "collect_set" not in plan


def test_most_sessions_are_summed_up_where_their_actions_were_dealt_to(spark, sf001):
    plan = _plan(reports.user_sessions(spark, sf001))
    assert re.match(r" hashpartitioning\(user_id#\w+, part#", plan.split("Exchange", 1)[1])


def test_quality_reads_only_needed_days(spark, sf001):
    plan = _plan(quality.null_count_metric(spark, sf001))
    assert "PushedFilters: [IsNotNull(dt), GreaterThanOrEqual(dt,2026-11-01)" in plan
