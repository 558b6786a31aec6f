"""Each job against its reference SQL (DuckDB over the same Parquet files), whole tables."""

from __future__ import annotations

import os

import pytest

from conftest import assert_matches_sql
from tidemark.plans import (
    behavior,
    ingest,
    logins,
    logs,
    orders,
    quality,
    reports,
    sensors,
    stays,
    visits,
)

CASES = [
    (reports, "item_funnel_daily", "ITEM_FUNNEL_DAILY_SQL"),
    (reports, "arrival_delay_profile", "ARRIVAL_DELAY_PROFILE_SQL"),
    (reports, "stay_presence_hourly", "STAY_PRESENCE_HOURLY_SQL"),
    (reports, "user_retention_daily", "USER_RETENTION_DAILY_SQL"),
    (reports, "user_sessions", "USER_SESSIONS_SQL"),
    (behavior, "hot_items_stream", "HOT_ITEMS_SQL"),
    (behavior, "hourly_hot_items", "HOURLY_HOT_ITEMS_SQL"),
    (behavior, "late_adjusted_hot_items", "LATE_ADJUSTED_HOT_ITEMS_SQL"),
    (behavior, "hourly_unique_visitors", "HOURLY_UNIQUE_VISITORS_SQL"),
    (behavior, "sliding_item_view_counts", "SLIDING_ITEM_VIEW_COUNTS_SQL"),
    (behavior, "late_behavior_rows", "LATE_BEHAVIOR_ROWS_SQL"),
    (behavior, "category_window_counts_with_late", "CATEGORY_WINDOW_COUNTS_WITH_LATE_SQL"),
    (behavior, "category_window_counts_with_grace", "CATEGORY_WINDOW_COUNTS_WITH_GRACE_SQL"),
    (behavior, "hourly_pv_uv", "HOURLY_PV_UV_SQL"),
    (behavior, "behavior_fan_out", "BEHAVIOR_FAN_OUT_SQL"),
    (behavior, "buy_view_interval_join", "BUY_VIEW_INTERVAL_JOIN_SQL"),
    (behavior, "behavior_daily_quality", "BEHAVIOR_DAILY_QUALITY_SQL"),
    (behavior, "merged_feed_window_counts", "MERGED_FEED_WINDOW_COUNTS_SQL"),
    (ingest, "behavior_file_ingest", "BEHAVIOR_FILE_INGEST_SQL"),
    (ingest, "word_count", "WORD_COUNT_SQL"),
    (ingest, "running_word_count", "RUNNING_WORD_COUNT_SQL"),
    (ingest, "merged_behavior_feed", "MERGED_BEHAVIOR_FEED_SQL"),
    (ingest, "behavior_lines_publish", "BEHAVIOR_LINES_PUBLISH_SQL"),
    (logs, "log_first_char_class", "LOG_FIRST_CHAR_CLASS_SQL"),
    (quality, "daily_quality_checks", "DAILY_QUALITY_SQL"),
    (quality, "null_count_metric", "NULL_COUNT_SQL"),
    (quality, "duplicate_count_metric", "DUPLICATE_COUNT_SQL"),
    (quality, "out_of_range_metric", "OUT_OF_RANGE_SQL"),
    (quality, "day_on_day_growth", "DAY_ON_DAY_SQL"),
    (quality, "week_on_week_growth", "WEEK_ON_WEEK_SQL"),
    (quality, "metric_violations", "METRIC_VIOLATIONS_SQL"),
    (sensors, "sensor_filtered_append", "SENSOR_FILTERED_APPEND_SQL"),
    (sensors, "sensor_running_vc_sum", "SENSOR_RUNNING_VC_SUM_SQL"),
    (sensors, "sensor_running_max", "SENSOR_RUNNING_MAX_SQL"),
    (sensors, "sensor_running_min_max", "SENSOR_RUNNING_MIN_MAX_SQL"),
    (sensors, "sensor_running_int_mean", "SENSOR_RUNNING_INT_MEAN_SQL"),
    (sensors, "sensor_running_mean", "SENSOR_RUNNING_MEAN_SQL"),
    (sensors, "sensor_vc_squared", "SENSOR_VC_SQUARED_SQL"),
    (sensors, "sensor_gated_readings", "SENSOR_GATED_READINGS_SQL"),
    (visits, "latest_url_upsert", "LATEST_URL_UPSERT_SQL"),
    (visits, "visit_count_changelog", "VISIT_COUNT_CHANGELOG_SQL"),
    (visits, "visits_per_user", "VISITS_PER_USER_SQL"),
    (visits, "visit_text_lengths", "VISIT_TEXT_LENGTHS_SQL"),
    (visits, "visits_of_user", "VISITS_OF_USER_SQL"),
    (visits, "visits_rebalance", "VISITS_REBALANCE_SQL"),
    (visits, "hourly_visits_per_user", "HOURLY_VISITS_PER_USER_SQL"),
    (visits, "arrival_window_visits", "ARRIVAL_WINDOW_VISITS_SQL"),
    (visits, "arrival_window_total", "ARRIVAL_WINDOW_TOTAL_SQL"),
    (visits, "early_minute_visit_counts", "EARLY_MINUTE_VISIT_COUNTS_SQL"),
    (visits, "visit_followups", "VISIT_FOLLOWUPS_SQL"),
    (visits, "arrival_followups", "ARRIVAL_FOLLOWUPS_SQL"),
    (visits, "visits_by_control_url", "VISITS_BY_CONTROL_URL_SQL"),
    (orders, "order_payment_timeout", "ORDER_PAYMENT_TIMEOUT_SQL"),
    (orders, "order_next_event_timeout", "ORDER_NEXT_EVENT_TIMEOUT_SQL"),
    (orders, "payment_reconcile", "PAYMENT_RECONCILE_SQL"),
    (orders, "order_receipt_join", "ORDER_RECEIPT_JOIN_SQL"),
    (orders, "order_receipt_window_join", "ORDER_RECEIPT_WINDOW_JOIN_SQL"),
    (orders, "receipt_amount_quartiles", "RECEIPT_AMOUNT_QUARTILES_SQL"),
    (logins, "login_fail_sequence", "LOGIN_FAIL_SEQUENCE_SQL"),
    (logins, "repeated_login_failures", "REPEATED_LOGIN_FAILURES_SQL"),
    (logins, "login_failure_streaks", "LOGIN_FAILURE_STREAKS_SQL"),
    (stays, "merged_stays", "MERGED_STAYS_SQL"),
]

IDS = [name for _, name, _ in CASES]


@pytest.mark.parametrize("module,name,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf001, module, name, sql):
    assert_matches_sql(getattr(module, name)(spark, sf001), sf001, getattr(module, sql))


ODD = ["hot_items_stream", "late_behavior_rows", "category_window_counts_with_grace",
       "behavior_file_ingest", "daily_quality_checks", "sensor_running_mean",
       "sensor_gated_readings", "latest_url_upsert", "visit_count_changelog",
       "visits_by_control_url", "order_payment_timeout", "payment_reconcile",
       "login_fail_sequence", "login_failure_streaks", "merged_stays",
       "behavior_daily_quality", "receipt_amount_quartiles", "log_first_char_class",
       "merged_behavior_feed"]


@pytest.mark.parametrize("module,name,sql", [c for c in CASES if c[1] in ODD],
                         ids=[n for n in IDS if n in ODD])
def test_matches_reference_sql_on_odd_rows(spark, data_root, module, name, sql):
    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale-factor folders")
    assert_matches_sql(getattr(module, name)(spark, odd), odd, getattr(module, sql))
