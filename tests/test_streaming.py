"""Streaming forms against their batch forms, including restarts from a checkpoint."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from tidemark.operators.lateness import with_prior_max_ts
from tidemark.operators.logs import collect_logs
from tidemark.operators.ranking import top_n
from tidemark.operators.windows import sliding_counts
from tidemark.plans import behavior
from tidemark.plans import visits as visit_plans
from tidemark.sinks import tables
from tidemark.sources.tables import SCHEMAS, read_table, read_table_stream
from tidemark.streaming import jobs, windows


def _slices(spark, base, name, order, parts, folder):
    """Write table ``name`` into ``parts`` files of consecutive rows in ``order`` (types kept
    exactly by slicing the Parquet data with pyarrow)."""
    table = pq.read_table(f"{base}/{name}.parquet").sort_by([(c, "ascending") for c in order])
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        _write(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return table


def _future_view(table):
    """One made-up page view far after the month, which closes every earlier window."""
    row = table.slice(0, 1).to_pylist()[0]
    when = dt.datetime(2027, 6, 1, tzinfo=dt.timezone.utc)
    row.update(seq=10**12, behavior="pv", ts=when, arrival_ts=when)
    return pa.Table.from_pylist([row], schema=table.schema)


def _write(table, path):
    pq.write_table(table, path)
    stamp = 1_700_000_000 + int(os.path.basename(path)[5:8])
    os.utime(path, (stamp, stamp))


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_hot_items_stream_restart_equals_batch(spark, data_root, tmp_dir):
    base = os.path.join(data_root, "sf0.001")
    src = os.path.join(tmp_dir, "src")
    table = _slices(spark, base, "user_behavior", ["arrival_ts", "seq"], 1, src)
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    _run(jobs.hot_items_stream_job(spark, src, out, ckpt))
    _write(_future_view(table), os.path.join(src, "part-001.parquet"))
    _run(jobs.hot_items_stream_job(spark, src, out, ckpt))
    got = spark.read.parquet(out).drop("batch_id")
    views = spark.read.parquet(f"{base}/user_behavior.parquet").where(F.col("behavior") == "pv")
    expected = top_n(sliding_counts(views, ["item_id"], "ts", "1 hour", "5 minutes"),
                     ["window_end"], "cnt", ["item_id"], 3)
    assert got.count() == got.select("window_end", "rank").distinct().count()
    assert_same_rows(got.select(*expected.columns), expected.toPandas())


def test_log_collect_stream_equals_batch(spark, data_root, tmp_dir):
    base = os.path.join(data_root, "sf0.001")
    src = os.path.join(tmp_dir, "src")
    _slices(spark, base, "log_events", ["log_id"], 2, src)
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    _run(jobs.log_collect_stream_job(spark, src, out, ckpt))
    got = spark.read.parquet(out)
    expected = collect_logs(spark.read.parquet(f"{base}/log_events.parquet"))
    assert_same_rows(got.select("log_id", "topic", "stamp"),
                     expected.select("log_id", "topic", "stamp").toPandas())
    topics = {e.name for e in os.scandir(out) if e.name.startswith("topic=")}
    assert topics <= {"topic=coupon", "topic=refund", "topic=other"}


def test_visit_changelog_stream_across_batches_and_restart(spark, data_root, tmp_dir):
    base = os.path.join(data_root, "sf0.001")
    src = os.path.join(tmp_dir, "src")
    _slices(spark, base, "url_visits", ["arrival_ts", "visit_id"], 3, src)
    held = os.path.join(tmp_dir, "held.parquet")
    os.replace(os.path.join(src, "part-002.parquet"), held)
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    _run(jobs.visit_changelog_stream_job(spark, src, out, ckpt, max_files_per_trigger=1))
    os.replace(held, os.path.join(src, "part-002.parquet"))
    _run(jobs.visit_changelog_stream_job(spark, src, out, ckpt, max_files_per_trigger=1))
    expected = visit_plans.visit_count_changelog(spark, base)
    assert_same_rows(spark.read.parquet(out).select(*expected.columns), expected.toPandas())


def test_interval_join_stream_equals_batch(spark, data_root, tmp_dir):
    base = os.path.join(data_root, "sf0.001")
    src = os.path.join(tmp_dir, "src")
    _slices(spark, base, "user_behavior", ["arrival_ts", "seq"], 1, src)
    feed = spark.readStream.schema(SCHEMAS["user_behavior"]).parquet(src)
    buys = feed.where(F.col("behavior") == "buy").select(
        F.col("user_id").alias("buy_user"), F.col("seq").alias("buy_seq"),
        F.col("ts").alias("buy_ts"))
    views = feed.where(F.col("behavior") == "pv").select(
        F.col("user_id").alias("view_user"), F.col("seq").alias("view_seq"),
        F.col("ts").alias("view_ts"))
    pairs = jobs.interval_join_stream(buys, views)
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    _run(pairs.select("buy_seq", "view_seq").writeStream.format("parquet")
         .option("path", out).option("checkpointLocation", ckpt)
         .trigger(availableNow=True).start())
    from tidemark.plans import behavior
    expected = behavior.buy_view_interval_join(spark, base).select("buy_seq", "view_seq")
    assert_same_rows(spark.read.parquet(out), expected.toPandas())


def test_latest_url_upsert_is_idempotent(spark, data_root, tmp_dir):
    base = os.path.join(data_root, "sf0.001")
    src = os.path.join(tmp_dir, "src")
    _slices(spark, base, "url_visits", ["visit_id"], 3, src)
    target = os.path.join(tmp_dir, "target")
    _run(jobs.latest_url_stream_job(spark, src, target, os.path.join(tmp_dir, "c1")))
    expected = visit_plans.latest_url_upsert(spark, base)
    assert_same_rows(tables.newest_rows(spark, target, ["user_name"], ["ts", "visit_id"]), expected.toPandas())
    # replaying every batch with a fresh checkpoint changes nothing
    _run(jobs.latest_url_stream_job(spark, src, target, os.path.join(tmp_dir, "c2")))
    assert_same_rows(tables.newest_rows(spark, target, ["user_name"], ["ts", "visit_id"]), expected.toPandas())


def test_filtered_append_never_appends_twice(spark, data_root, tmp_dir):
    base = os.path.join(data_root, "sf0.001")
    src = os.path.join(tmp_dir, "src")
    _slices(spark, base, "sensor_readings", ["reading_id"], 2, src)
    target = os.path.join(tmp_dir, "target")
    _run(jobs.filtered_append_stream_job(spark, src, target, os.path.join(tmp_dir, "c1")))
    _run(jobs.filtered_append_stream_job(spark, src, target, os.path.join(tmp_dir, "c2")))
    from tidemark.plans import sensors
    expected = sensors.sensor_filtered_append(spark, base)
    assert_same_rows(spark.read.parquet(target).drop(tables.SHARE), expected.toPandas())


def test_behavior_ingest_quarantines(spark, data_root, tmp_dir):
    base = os.path.join(data_root, "sf0.001")
    lines = spark.read.parquet(f"{base}/behavior_lines.parquet")
    valid, bad = os.path.join(tmp_dir, "valid"), os.path.join(tmp_dir, "bad")
    jobs.behavior_ingest(lines, valid, bad)
    n_valid, n_bad = spark.read.parquet(valid).count(), spark.read.parquet(bad).count()
    assert n_valid + n_bad == lines.count() and n_bad > 0


def test_unique_visitors_stream(spark, data_root, tmp_dir):
    base = os.path.join(data_root, "sf0.001")
    src = os.path.join(tmp_dir, "src")
    table = _slices(spark, base, "user_behavior", ["arrival_ts", "seq"], 1, src)
    _write(_future_view(table), os.path.join(src, "part-001.parquet"))
    out = os.path.join(tmp_dir, "out")
    ckpt = os.path.join(tmp_dir, "ckpt")
    # two runs: the first batch holds the month, the second the future row
    q = jobs.unique_visitors_stream_job(spark, src, out, ckpt, trigger={"availableNow": True})
    _run(q)
    views = spark.read.parquet(f"{base}/user_behavior.parquet").where(F.col("behavior") == "pv")
    expected = views.groupBy(F.window("ts", "1 hour").alias("w")).agg(
        F.countDistinct("user_id").alias("uv")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "uv")
    got = spark.read.parquet(out)
    assert got.count() <= expected.count()
    assert got.join(expected, ["window_start", "window_end", "uv"], "left_anti").count() == 0


def _far_future_row(table, **values):
    """One made-up row far after the month (advances the watermark past every timer)."""
    row = table.slice(0, 1).to_pylist()[0]
    row.update(values)
    return pa.Table.from_pylist([row], schema=table.schema)


FUTURE = dt.datetime(2027, 6, 1, tzinfo=dt.timezone.utc)


def test_rise_alerts_stream_equals_batch(spark, data_root, tmp_dir):
    from tidemark.plans import sensors
    from tidemark.streaming import timers
    base = os.path.join(data_root, "sf0.001")
    src = os.path.join(tmp_dir, "src")
    table = _slices(spark, base, "sensor_readings", ["arrival_ts", "reading_id"], 4, src)
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    _run(timers.rise_alerts_stream_job(spark, src, out, ckpt, "1 day", max_files_per_trigger=1))
    # stopped with timers pending in the checkpoint; the restart fires them
    _write(_far_future_row(table, reading_id=10**12, sensor_id="zz-future", ts=FUTURE,
                           arrival_ts=FUTURE, temperature=1.0),
           os.path.join(src, "part-999.parquet"))
    _run(timers.rise_alerts_stream_job(spark, src, out, ckpt, "1 day", max_files_per_trigger=1))
    expected = sensors.sensor_rise_alerts(spark, base)
    assert_same_rows(spark.read.parquet(out), expected.toPandas())


def test_payment_timeout_stream_judges_in_event_time_order(spark, data_root, tmp_dir):
    """Every second event comes one batch early, so that pays arrive ahead of their creates."""
    from tidemark.plans import orders
    from tidemark.streaming import timers
    base = os.path.join(data_root, "sf0.001")
    src = os.path.join(tmp_dir, "src")
    os.makedirs(src)
    table = pq.read_table(f"{base}/order_events.parquet").sort_by("ts")
    is_pay = pc.equal(table["event_type"], "pay")
    for i, part in enumerate([table.filter(is_pay), table.filter(pc.invert(is_pay))]):
        half = part.num_rows // 2
        _write(part.slice(0, half), os.path.join(src, f"part-{i:03d}.parquet"))
        _write(part.slice(half), os.path.join(src, f"part-{i + 2:03d}.parquet"))
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    _run(timers.payment_timeout_stream_job(spark, src, out, ckpt, "40 days", max_files_per_trigger=1))
    # open attempts survive the stop and time out after the restart
    _write(_far_future_row(table, event_id=10**12, order_id=-1, event_type="create", ts=FUTURE),
           os.path.join(src, "part-999.parquet"))
    _run(timers.payment_timeout_stream_job(spark, src, out, ckpt, "40 days", max_files_per_trigger=1))
    expected = orders.order_payment_timeout(spark, base)
    assert {r.status for r in expected.select("status").distinct().collect()} == {"paid", "timeout"}
    assert_same_rows(spark.read.parquet(out), expected.toPandas())


def test_reconciled_payments_have_an_output_per_status(spark, data_root, tmp_dir):
    from tidemark.plans import orders
    from tidemark.streaming import timers
    base = os.path.join(data_root, "sf0.001")
    events, receipts = os.path.join(tmp_dir, "events"), os.path.join(tmp_dir, "receipts")
    pays = _slices(spark, base, "order_events", ["ts"], 3, events)
    paid = _slices(spark, base, "payment_receipts", ["ts"], 3, receipts)
    args = spark, events, receipts, os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    _run(timers.payment_reconcile_stream_job(*args, max_files_per_trigger=1))
    _write(_far_future_row(pays, event_id=10**12, order_id=-1, event_type="pay", ts=FUTURE),
           os.path.join(events, "part-999.parquet"))
    _write(_far_future_row(paid, receipt_id=10**12, order_id=-1, ts=FUTURE),
           os.path.join(receipts, "part-999.parquet"))
    _run(timers.payment_reconcile_stream_job(*args, max_files_per_trigger=1))
    expected = orders.payment_reconcile(spark, base).toPandas()
    for status in ("matched", "left_only", "right_only"):
        rows = expected[expected.status == status].drop(columns="status")
        assert len(rows) > 0
        got = spark.read.parquet(f"{args[3]}/status={status}").where("order_id <> -1")
        assert_same_rows(got.select(*rows.columns), rows)


def test_gate_on_two_streams_equals_batch(spark, data_root, tmp_dir):
    from tidemark.plans import sensors
    from tidemark.streaming import timers
    base = os.path.join(data_root, "sf0.001")
    readings, controls = os.path.join(tmp_dir, "readings"), os.path.join(tmp_dir, "controls")
    taken = _slices(spark, base, "sensor_readings", ["arrival_ts", "reading_id"], 4, readings)
    switched = _slices(spark, base, "control_events", ["ts"], 4, controls)
    args = spark, readings, controls, os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    _run(timers.gated_readings_stream_job(*args, "1 day", max_files_per_trigger=1))
    _write(_far_future_row(taken, reading_id=10**12, sensor_id="zz-future", ts=FUTURE, arrival_ts=FUTURE),
           os.path.join(readings, "part-999.parquet"))
    _write(_far_future_row(switched, control_id=10**12, kind="sensor_gate", target="zz-future",
                           duration_ms=1, ts=FUTURE),
           os.path.join(controls, "part-999.parquet"))
    _run(timers.gated_readings_stream_job(*args, "1 day", max_files_per_trigger=1))
    expected = sensors.sensor_gated_readings(spark, base).toPandas()
    assert len(expected) > 0
    assert_same_rows(spark.read.parquet(args[3]), expected)


def test_followups_fire_once_also_after_a_restart(spark, data_root, tmp_dir):
    from tidemark.streaming import timers
    base = os.path.join(data_root, "sf0.001")
    src = os.path.join(tmp_dir, "src")
    table = _slices(spark, base, "url_visits", ["visit_id"], 1, src)
    args = spark, src, os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt"), "15 seconds"

    def run_until(done):
        query, stop = timers.arrival_followups_stream_job(*args), time.time() + 60
        while not done(query) and time.time() < stop:
            time.sleep(0.5)
        assert done(query)
        query.stop()

    def sent():
        return sorted(r[0] for r in spark.read.schema("user_name string").parquet(args[2]).collect())

    run_until(lambda query: os.path.exists(os.path.join(args[3], "commits", "0")))
    assert sent() == []
    wanted = sorted(set(table["user_name"].to_pylist()))
    run_until(lambda query: os.path.exists(args[2]) and len(sent()) >= len(wanted))
    run_until(lambda query: query.lastProgress is not None)  # nothing is sent again
    assert sent() == wanted


def test_fail_sequence_stream_equals_batch(spark, data_root, tmp_dir):
    from tidemark.plans import logins
    from tidemark.streaming import timers
    base = os.path.join(data_root, "sf0.001")
    src = os.path.join(tmp_dir, "src")
    table = _slices(spark, base, "login_events", ["login_id"], 4, src)
    disorder = "30 days"  # re-sent attempts arrive up to a month late
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    _run(timers.fail_sequence_stream_job(spark, src, out, ckpt, disorder, max_files_per_trigger=1))
    # the last attempts wait for the watermark, also through a restart
    _write(_far_future_row(table, login_id=10**12, user_id=-1, result="success", ts=FUTURE),
           os.path.join(src, "part-999.parquet"))
    _run(timers.fail_sequence_stream_job(spark, src, out, ckpt, disorder, max_files_per_trigger=1))
    expected = logins.login_fail_sequence(spark, base)
    assert_same_rows(spark.read.parquet(out), expected.toPandas())


def test_hot_items_from_raw_lines_stream(spark, data_root, tmp_dir):
    from tidemark.operators.parsing import parse_behavior_lines
    base = os.path.join(data_root, "sf0.001")
    lines = spark.read.parquet(f"{base}/behavior_lines.parquet")
    folder = os.path.join(tmp_dir, "lines")
    lines.orderBy("line_id").select("value").coalesce(1).write.text(os.path.join(folder, "a"))
    # one made-up view far in the future closes every window
    spark.createDataFrame([("1,1,1,pv,1811000000",)], "value string").coalesce(1) \
        .write.text(os.path.join(folder, "b"))
    stream = spark.readStream.text(folder + "/a").unionByName(spark.readStream.text(folder + "/b"))
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    _run(jobs.hot_items_from_lines_job(stream, out, ckpt))
    _run(jobs.hot_items_from_lines_job(stream, out, ckpt))
    valid = parse_behavior_lines(lines).where("valid").where(F.col("behavior") == "pv")
    expected = top_n(sliding_counts(valid, ["item_id"], "ts", "1 hour", "5 minutes"),
                     ["window_end"], "cnt", ["item_id"], 3)
    got = spark.read.parquet(out).drop("batch_id")
    assert_same_rows(got.select(*expected.columns), expected.toPandas())


def test_late_rows_get_their_own_output(spark, data_root, tmp_dir):
    from tidemark.plans import behavior
    base = os.path.join(data_root, "sf0.001")
    tagged = behavior.late_behavior_rows(spark, base)
    main, late = os.path.join(tmp_dir, "main"), os.path.join(tmp_dir, "late")
    jobs.write_with_late_output(tagged, main, late)
    n_late = tagged.where("is_late").count()
    assert spark.read.parquet(late).count() == n_late > 0
    assert spark.read.parquet(main).count() == tagged.count() - n_late


def _feed_in_turns(spark, data_root, tmp_dir, parts, only_views, *jobs_):
    """Hand the behaviour feed over in arrival order, and run all jobs after each part.

    A last part holds one made-up row far after the month, which closes every window.
    """
    base, parts_dir, src = (os.path.join(data_root, "sf0.001"), os.path.join(tmp_dir, "parts"),
                            os.path.join(tmp_dir, "src"))
    table = _slices(spark, base, "user_behavior", ["arrival_ts", "seq"], parts, parts_dir)
    _write(_future_view(table), os.path.join(parts_dir, "part-999.parquet"))
    os.makedirs(src)
    stamped = os.path.join(tmp_dir, "stamped")
    for name in sorted(os.listdir(parts_dir)):
        os.replace(os.path.join(parts_dir, name), os.path.join(src, name))
        feed = read_table_stream(spark, src, "user_behavior")
        _run(windows.stamp_arrivals(feed.where("behavior = 'pv'") if only_views else feed, stamped,
                                    os.path.join(tmp_dir, "stamping")))
        for i, job in enumerate(jobs_):
            _run(job(windows.stamped_behavior(spark, stamped), os.path.join(tmp_dir, f"out{i}"),
                     os.path.join(tmp_dir, f"ckpt{i}")))
    return base, [os.path.join(tmp_dir, f"out{i}") for i in range(len(jobs_))]


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_window_streams_do_not_depend_on_the_batches(spark, data_root, tmp_dir, parts):
    base, (hot, hourly, users) = _feed_in_turns(
        spark, data_root, tmp_dir, parts, True, jobs.hot_items_ranking,
        lambda *args: jobs.hot_items_ranking(*args, slide="1 hour"), jobs.unique_visitors)
    for got, expected in ((hot, behavior.hot_items_stream), (hourly, behavior.hourly_hot_items),
                          (users, behavior.hourly_unique_visitors)):
        expected = expected(spark, base).toPandas()
        assert_same_rows(spark.read.parquet(got).select(*expected.columns), expected)


def test_rankings_are_corrected_and_rejected_views_set_aside(spark, data_root, tmp_dir):
    def rejected(feed, output, checkpoint):
        return windows.closed_window_rows(feed, "1 hour", "10 seconds").writeStream.format("parquet") \
            .option("path", output).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()

    base, (ranked, late) = _feed_in_turns(spark, data_root, tmp_dir, 3, True,
                                          windows.corrected_rankings_job, rejected)
    expected = behavior.late_adjusted_hot_items(spark, base).toPandas()
    got = windows.current_rankings(spark, ranked).where("window_start < '2027-01-01'")
    assert_same_rows(got.select(*expected.columns), expected)
    tagged = with_prior_max_ts(spark.read.parquet(f"{base}/user_behavior.parquet").where("behavior = 'pv'"))
    closed = tagged.where("unix_micros(window(ts, '1 hour').end) + 10000000 <= prior_max_us")
    assert closed.count() > 0
    assert_same_rows(spark.read.parquet(late).select("seq"), closed.select("seq").toPandas())


def test_windows_give_a_first_count_then_updates(spark, data_root, tmp_dir):
    def counts(feed, output, checkpoint):
        return windows.window_counts_with_grace(feed).writeStream.format("parquet").option("path", output) \
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()

    base, (out,) = _feed_in_turns(spark, data_root, tmp_dir, 3, False, counts)
    rows = spark.read.parquet(out)
    got = rows.groupBy("category_id", "window_start").agg(
        F.max(F.when(F.col("kind") == "first", F.col("cnt"))).alias("first_cnt"), F.max("cnt").alias("final_cnt"),
        F.count_if(F.col("kind") == "first").alias("firsts"), F.count_if(F.col("kind") == "update").alias("updates"))
    assert got.where("firsts <> 1 or updates <> final_cnt - first_cnt").count() == 0
    expected = behavior.category_window_counts_with_grace(spark, base).where("final_cnt > 0").drop("too_late")
    assert_same_rows(got.select(*expected.columns), expected.toPandas())


def test_control_filter_stream_equals_batch(spark, data_root, tmp_dir):
    from tidemark.plans import visits as v
    base = os.path.join(data_root, "sf0.001")
    src = os.path.join(tmp_dir, "src")
    _slices(spark, base, "url_visits", ["visit_id"], 2, src)
    out = os.path.join(tmp_dir, "out")
    _run(jobs.control_filter_stream_job(spark, src, f"{base}/control_events.parquet", out,
                                        os.path.join(tmp_dir, "ckpt")))
    expected = v.visits_by_control_url(spark, base)
    assert_same_rows(spark.read.parquet(out).drop("batch_id"), expected.toPandas())


def test_log_word_count_stream_per_batch(spark, data_root, tmp_dir):
    from tidemark.operators.text_counts import word_count
    from tidemark.functions.text import decode_utf8
    base = os.path.join(data_root, "sf0.001")
    src = os.path.join(tmp_dir, "src")
    _slices(spark, base, "log_events", ["log_id"], 2, src)
    out = os.path.join(tmp_dir, "out")
    _run(jobs.log_word_count_stream_job(spark, src, out, os.path.join(tmp_dir, "ckpt"),
                                        max_files_per_trigger=1))
    got = spark.read.parquet(out)
    assert got.select("batch_id").distinct().count() == 2
    total = got.groupBy("word").agg(F.sum("cnt").alias("cnt"))
    logs = spark.read.parquet(f"{base}/log_events.parquet")
    expected = word_count(logs.select(decode_utf8("body").alias("text")))
    assert_same_rows(total.select("word", F.col("cnt").cast("long").alias("cnt")),
                     expected.toPandas())


def _future_visit(table, visit_id):
    """One made-up visit far after the month, which closes every earlier window of its feed."""
    when = dt.datetime(2027, 6, 1, tzinfo=dt.timezone.utc)
    row = {**table.slice(0, 1).to_pylist()[0], "visit_id": visit_id, "ts": when, "arrival_ts": when}
    return pa.Table.from_pylist([row], schema=table.schema)


def test_merged_streams_wait_for_the_slower_one(spark, data_root, tmp_dir):
    base = os.path.join(data_root, "sf0.001")
    table = pq.read_table(f"{base}/url_visits.parquet")
    feeds = [os.path.join(tmp_dir, name) for name in ("web", "app")]
    for i, feed in enumerate(feeds):
        os.makedirs(feed)
        _write(table.filter(pc.equal(pc.bit_wise_and(table["visit_id"], 1), i)),
               os.path.join(feed, "part-000.parquet"))
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")

    def count():
        merged = jobs.union_event_streams(*[read_table_stream(spark, f, "url_visits") for f in feeds])
        _run(merged.groupBy(F.window("ts", "1 hour").alias("w")).count().writeStream.format("parquet")
             .option("path", out).option("checkpointLocation", ckpt).trigger(availableNow=True).start())
        return {r.w.start: r["count"] for r in spark.read.parquet(out).collect()}

    expected = {r.w.start: r["count"] for r in read_table(spark, base, "url_visits")
                .groupBy(F.window("ts", "1 hour").alias("w")).count().collect() if r.w is not None}
    first = count()
    assert first.items() < expected.items()
    _write(_future_visit(table, 10**12), os.path.join(feeds[0], "part-001.parquet"))
    assert count() == first
    for i, feed in enumerate(feeds):
        _write(_future_visit(table, 10**12 + 1 + i), os.path.join(feed, f"part-{2 - i:03d}.parquet"))
    assert count() == expected


def test_resumed_stream_writes_each_row_once(spark, data_root, tmp_dir):
    base = os.path.join(data_root, "sf0.001")
    src = os.path.join(tmp_dir, "src")
    table = _slices(spark, base, "url_visits", ["visit_id"], 1, src)
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    for i in range(3):
        query = jobs.run_resumable(read_table_stream(spark, src, "url_visits"), out, ckpt, "1 second")
        query.processAllAvailable()
        query.stop()
        assert query.exception() is None
        ids = sorted(r.visit_id for r in spark.read.parquet(out).select("visit_id").collect())
        assert ids == sorted([*table["visit_id"].to_pylist(), *range(10**12, 10**12 + i)])
        _write(_future_visit(table, 10**12 + i), os.path.join(src, f"part-{i + 1:03d}.parquet"))
