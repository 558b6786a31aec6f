"""Operators on small hand-built inputs, including the odd cases the feeds contain."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left

import pytest
from pyspark.sql import functions as F

from tidemark.functions.text import line_tokens, string_length
from tidemark.operators import aggregates as A
from tidemark.operators import logs as L
from tidemark.operators.joins import filter_by_control, interval_join, reconcile, timed_gate
from tidemark.operators.lateness import tag_late_rows
from tidemark.operators.parsing import parse_behavior_lines, parse_keyed_times
from tidemark.operators.patterns import alert_streaks, match_sequence_wide, next_event_timeout, \
    payment_timeout
from tidemark.operators.quality import Rule, run_checks, store_metrics, violations
from tidemark.operators.stays import merge_stays
from tidemark.operators.windows import sliding_counts
from tidemark.plans.visits import early_window_counts

T0 = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def naive(value: dt.datetime) -> dt.datetime:
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_tokens_keep_inner_and_leading_empties(spark):
    df = spark.createDataFrame([("a  b  ",), ("",), ("   ",), (" x",)], "line string")
    got = [r.t for r in df.select(line_tokens(F.col("line")).alias("t")).collect()]
    assert got == [["a", "", "b"], [""], [], ["", "x"]]


def test_string_length_counts_code_points_and_nulls(spark):
    df = spark.createDataFrame([("héllo ",), (None,), ("日本",)], "s string")
    assert [r.n for r in df.select(string_length("s").alias("n")).collect()] == [6, 0, 2]
    with pytest.raises(TypeError):
        string_length("a", spark.createDataFrame([([1],)], "a array<int>").schema["a"].dataType)


def test_json_validity_and_stamp(spark):
    # made-up log bodies, deliberately broken in the ways agents break them
    bodies = [b'{"ts":12}', b"123", b'{"a":1,"a":2}', b'{"a":', b'{"a":1} x', b"",
              b"{'a':1}", b'  {"ts":"7"}  ', b'\xff{"ts":1}', b'{"ts":1,"ts":2}']
    df = spark.createDataFrame([(i, b, {"host": "h"}) for i, b in enumerate(bodies)],
                               "log_id long, body binary, headers map<string,string>")
    out = {r.log_id: r for r in L.collect_logs(df).collect()}
    assert sorted(out) == [0, 1, 2, 7, 9]
    assert out[0].stamp == "12" and out[0].headers["timestamp"] == "12"
    assert out[1].stamp is None and out[7].stamp == "7" and out[9].stamp == "2"
    assert all(r.headers["topic"] == "other" and r.headers["host"] == "h" for r in out.values())


def test_routing_first_keyword_wins(spark):
    df = spark.createDataFrame([("a refund and coupon",), ("Coupon",), ("refund",)], "body string")
    got = [r.topic for r in L.route_by_keyword(df).collect()]
    assert got == ["coupon", "other", "refund"]


def test_first_char_class(spark):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(
        [b"apple", b"kiwi", b"0x", b"42", b"Kiwi", b"", b"\xc3\xa9"])], "log_id long, body binary")
    assert [r.type for r in L.classify_first_char(df).orderBy("log_id").collect()] == \
        ["letter", "letter", "number", "number", None, None, None]
    assert [r.type for r in L.classify_first_char(df, exclusive=True).orderBy("log_id")
            .collect()][:4] == [None, "letter", None, "number"]


def test_behavior_line_parsing(spark):
    lines = ["1,2,3,pv,1794721392", "1,2,3,pv,1794721392\r", "user,item,cat,behavior,ts",
             "1,2,3,,5", " 1,2,3,pv,5", "1,2,3,pv", "1,2,3,pv,5,6", "1;2;3;pv;5",
             "1,2,3,pv,1794721392000", "99999999999999999999,2,3,pv,5", "", "1,2,3,p,v,5"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, value string")
    got = {r.line_id: r for r in parse_behavior_lines(df).collect()}
    assert [i for i, r in sorted(got.items()) if r.valid] == [0, 3]
    assert got[0].ts == naive(dt.datetime.fromtimestamp(1794721392, dt.timezone.utc))
    assert got[3].behavior == "" and got[2].user_id is None


def test_keyed_time_parsing(spark):
    df = spark.createDataFrame([(1, "a 5"), (2, "a  5"), (3, "a"), (4, "a 5 6"), (5, " 5")],
                               "line_id long, value string")
    got = {r.line_id: r.valid for r in parse_keyed_times(df).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False, 5: False}


def test_late_rows(spark):
    # arrivals 1, 2, 3, 1 without disorder: only the last is late
    df = spark.createDataFrame([(i, at(t), at(i)) for i, t in enumerate([1, 2, 3, 1])],
                               "seq long, ts timestamp, arrival_ts timestamp")
    got = [r.is_late for r in tag_late_rows(df, "0 seconds").orderBy("seq").collect()]
    assert got == [False, False, False, True]


def test_control_filter(spark):
    controls = spark.createDataFrame([(1, "x", at(2)), (2, "y", at(4))],
                                     "control_id long, target string, ts timestamp")
    events = spark.createDataFrame([(1, "x", at(1)), (2, "x", at(3)), (3, "x", at(5)),
                                    (4, "y", at(5)), (5, None, at(5)), (6, "", at(0))],
                                   "id long, url string, ts timestamp")
    got = sorted(r.id for r in filter_by_control(events, controls, "url").collect())
    assert got == [2, 4, 6]
    # a control without a time always holds; without controls the value stays the initial one
    timeless = controls.union(spark.createDataFrame([(3, "x", None)], controls.schema))
    assert sorted(r.id for r in filter_by_control(events, timeless, "url").collect()) == [1, 2, 3, 4, 6]
    assert [r.id for r in filter_by_control(events, controls.limit(0), "url").collect()] == [6]


def test_control_filter_compares_an_event_with_few_ranges(spark):
    # one value set again and again, at uneven times: "x" from each even control to the next one
    times = [i * i for i in range(300)]
    controls = spark.createDataFrame([(i, "y" if i % 2 else "x", at(t)) for i, t in enumerate(times)],
                                     "control_id long, target string, ts timestamp")
    events = spark.range(-5, times[-1] + 5).select(
        "id", F.lit("x").alias("url"), F.timestamp_seconds(F.col("id") + int(at(0).timestamp())).alias("ts"))
    kept = filter_by_control(events, controls, "url")
    assert {r.id for r in kept.collect()} == \
        {t for start, end in zip(times[::2], times[1::2]) for t in range(start, end)}
    keys = kept._jdf.queryExecution().optimizedPlan().toString().split("Join LeftSemi")[1].split("\n")[0]
    assert "(__slot" in keys


def test_timed_gate(spark):
    switches = spark.createDataFrame([("s", at(0), 10_000, 1), ("s", at(5), 10_000, 2)],
                                     "sensor_id string, ts timestamp, duration_ms long, c long")
    readings = spark.createDataFrame([(1, "s", at(3)), (2, "s", at(9)), (3, "s", at(12)),
                                      (4, "s", at(10)), (5, "t", at(1))],
                                     "reading_id long, sensor_id string, ts timestamp")
    got = sorted(r.reading_id for r in timed_gate(readings, switches, "sensor_id",
                                                  "reading_id").collect())
    assert got == [1, 2]


def test_running_min_max_and_means(spark):
    df = spark.createDataFrame([(i, "k", at(i), v) for i, v in
                                enumerate([5.0, None, 1.0, float("nan"), 9.0])],
                               "id long, key string, arrival_ts timestamp, v double")
    d = A.running_min_max(df, ["key"], ["arrival_ts", "id"], "v")
    got = [(r["min"], r["max"]) for r in d.orderBy("id").collect()]
    assert got == [(5.0, 5.0), (5.0, 5.0), (1.0, 5.0), (1.0, 5.0), (1.0, 9.0)]
    ints = spark.createDataFrame([(1, "k", at(1), 1), (2, "k", at(2), 2), (3, "k", at(3), -7)],
                                 "id long, key string, arrival_ts timestamp, v int")
    means = A.running_int_mean(ints, ["key"], ["arrival_ts", "id"], "v")
    assert [r.mean for r in means.orderBy("id").collect()] == [1.0, 1.0, -1.0]


def test_quartiles(spark):
    rows = [("a", float(v)) for v in range(1, 8)] + [("b", float(v)) for v in range(1, 9)] + \
        [("c", 3.0), ("d", None), ("e", 2.0), ("e", 2.0), ("e", 4.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: (r.n, r.q1, r.q2, r.q3) for r in A.quartiles(df, ["k"], "v").collect()}
    assert got["a"] == (7, 2.0, 4.0, 6.0)
    assert got["b"] == (8, 2.5, 4.5, 6.5)
    assert got["c"] == (1, None, 3.0, None)
    assert got["e"] == (3, 2.0, 2.0, 4.0)
    assert "d" not in got


def test_merge_stays(spark):
    def h(hour):
        return dt.datetime(2026, 11, 1, hour, tzinfo=dt.timezone.utc)
    rows = [(1, 1, "L", h(8), 1), (2, 1, "L", h(9), 1), (3, 1, "L", h(11), 1),
            (4, 1, "L", h(9), 1), (5, 1, "L", h(12), None)]
    df = spark.createDataFrame(rows, "stay_id long, user_id long, location_id string, "
                                     "start_ts timestamp, hours int")
    got = sorted((r.start_ts.hour, r.total_hours)
                 for r in merge_stays(df, ["user_id", "location_id"]).collect())
    assert got == [(8, 2), (11, 1)]


def test_early_window_counts(spark):
    df = spark.createDataFrame([(at(1),), (at(12),), (at(15),)], "ts timestamp")
    got = sorted((int((r.fire_ts - naive(T0)).total_seconds()), r.cnt)
                 for r in early_window_counts(df).collect())
    assert got == [(10, 1), (20, 3), (30, 3), (40, 3), (50, 3), (60, 3)]


def test_failure_patterns(spark):
    results = ["fail", "fail", "fail", "fail", "success", "fail", "FAIL", "fail"]
    df = spark.createDataFrame([(1, i, r, f"ip{i}", at(i)) for i, r in enumerate(results)],
                               "user_id long, login_id long, result string, ip string, ts timestamp")
    fail = F.col("result") == "fail"
    matches = match_sequence_wide(df, ["user_id"], ["ts", "login_id"], fail, ["ip"])
    assert sorted((r.ip1, r.ip2, r.ip3) for r in matches.collect()) == \
        [("ip0", "ip1", "ip2"), ("ip1", "ip2", "ip3")]
    streaks = alert_streaks(df, ["user_id"], ["ts", "login_id"], fail)
    assert sorted((r.login_id, r.streak) for r in streaks.collect()) == [(2, 3), (3, 4)]


def test_order_timeouts(spark):
    rows = [(1, 1, "create", at(0)), (2, 1, "pay", at(5)),
            (3, 2, "create", at(0)), (4, 2, "modify", at(1)), (5, 2, "pay", at(2)),
            (6, 3, "create", at(0)), (7, 3, "create", at(3)), (8, 3, "pay", at(20)),
            (9, 4, "pay", at(1))]
    df = spark.createDataFrame(rows, "event_id long, order_id long, event_type string, "
                                     "ts timestamp")
    order = ["ts", "event_id"]
    strict = {r.order_id: r.status for r in next_event_timeout(
        df, "order_id", order, "event_type", "ts", "create", "pay").collect()}
    assert strict == {1: "timeout", 3: "timeout"}
    lenient = {r.event_id: (r.status, r.resolved_ts) for r in payment_timeout(
        df, "order_id", order, "event_type", "ts").collect()}
    assert lenient == {1: ("paid", naive(at(5))), 3: ("paid", naive(at(2))),
                       7: ("timeout", naive(at(8)))}


def test_interval_join_bounds(spark):
    """Views just inside and just outside each bound of a purchase at 5,000 s."""
    buys = spark.createDataFrame([(7, 1, at(5000))], "user_id long, buy_seq long, buy_ts timestamp")
    seconds = [4399, 4400, 4999, 5000, 5300, 5301]
    views = spark.createDataFrame([(7, s, at(s)) for s in seconds] + [(8, 0, at(5000))],
                                  "user_id long, view_seq long, view_ts timestamp")
    got = interval_join(buys, views, "user_id", "buy_ts", "view_ts", "-10 minutes", "5 minutes")
    assert sorted(r.view_seq for r in got.collect()) == [4400, 4999, 5000, 5300]


def test_reconcile(spark):
    """Receipts exactly 5 s and just over 5 s away, on both sides, and orders on one side only."""
    app = {10: 100, 11: 100, 12: 100, 13: 100, 14: 100}
    provider = {10: 105, 11: 106, 12: 95, 13: 94, 15: 100}
    left = spark.createDataFrame([(k, at(s)) for k, s in app.items()], "order_id long, app_ts timestamp")
    right = spark.createDataFrame([(k, at(s)) for k, s in provider.items()], "order_id long, receipt_ts timestamp")
    got = sorted((r.order_id, r.status) for r in
                 reconcile(left, right, "order_id", "app_ts", "receipt_ts").collect())
    assert got == [(10, "matched"), (11, "left_only"), (11, "right_only"), (12, "matched"),
                   (13, "left_only"), (13, "right_only"), (14, "left_only"), (15, "right_only")]


def test_value_ranks_split_a_key(spark):
    values = [(k, (i * 7919) % 1000 if i % 9 else None) for i in range(3000) for k in ("a", None)]
    rows = A.value_ranks(spark.createDataFrame(values, "key string, amount int"), ["key"], "amount", parts=8)
    known = sorted(v for k, v in values if k and v is not None)
    wanted = {(v, bisect_left(known, v + 1), len(known)) for v in known}
    for key in ("a", None):
        assert {(r.amount, r.up_to, r.total) for r in rows.collect() if r.key == key} == wanted


def test_quality_run_reads_each_table_once(spark, sf001):
    from tidemark.plans import quality

    def reads(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("parquet")

    assert reads(quality.daily_quality_checks(spark, sf001)) == 2
    assert reads(quality.metric_history_rerun(spark, sf001)) == 6


def test_quality_rules_and_store(spark):
    d1, d2, d3 = dt.date(2026, 11, 1), dt.date(2026, 11, 2), dt.date(2026, 11, 3)
    rows = [(d1, "1", 1.0), (d1, "1", -1.0), (d1, "1", 0.0), (d1, "2", 100000.0),
            (d1, None, 100001.0), (d1, None, None)]
    rows += [(d2, str(i), 1.0) for i in range(110)]
    df = spark.createDataFrame(rows, "dt date, id string, amount double")
    rules = [Rule("t", "null_count", "id", 0, 10, 0), Rule("t", "duplicate_count", "id", 0, 5, 0),
             Rule("t", "out_of_range", "amount", 0, 100, 1, 0, 100000),
             Rule("t", "day_on_day", None, -10, 10, 1)]
    m = run_checks({"t": df}, rules, d1, d3)
    got = {(r.dt, r.metric): r.value for r in m.collect()}
    assert got[(d1, "null_count")] == 2 and got[(d1, "duplicate_count")] == 1
    assert got[(d1, "out_of_range")] == 2 and got[(d3, "null_count")] == 0
    assert got[(d1, "day_on_day")] == 10000.0
    assert got[(d2, "day_on_day")] == pytest.approx((110 - 6) / 6 * 100)
    assert got[(d3, "day_on_day")] == -100.0
    bad = {(r.dt, r.metric) for r in violations(m).collect()}
    assert (d2, "day_on_day") in bad and (d1, "null_count") not in bad
    again = store_metrics(m, m.where(F.col("dt") == d2).withColumn("value_max", F.lit(1e9)))
    assert again.count() == m.count()
    assert again.where((F.col("dt") == d2) & (F.col("value_max") == 1e9)).count() == 4


def test_sliding_counts_write_windows_without_gathering_them(spark):
    # (item, second, the second after which windows count it): overlaps, pauses, a null item
    rows = [(k, t, after) for k in (1, 2, None) for t, after in
            [(0, None), (3, 14), (9, None), (10, 25), (10, None), (31, 33), (200, None), (210, 900)]]
    df = spark.createDataFrame(rows, "item long, t long, after long") \
        .withColumn("ts", F.timestamp_seconds("t"))
    got = sliding_counts(df, ["item"], size="20 seconds", slide="5 seconds",
                         counted_after_us=F.col("after") * 1_000_000)
    expected = {}
    for item, t, after in rows:
        for end in range(t - t % 5 + 5, t - t % 5 + 25, 5):
            if after is None or end > after:
                expected[item, end] = expected.get((item, end), 0) + 1
    found = got.select("item", F.unix_seconds("window_end").alias("end"), "cnt").collect()
    assert len(found) == len(expected) and {(r.item, r.end): r.cnt for r in found} == expected
    after_windows = got._jdf.queryExecution().executedPlan().toString().split("explode(sequence")[0]
    assert "Aggregate" not in after_windows and "Exchange" not in after_windows
