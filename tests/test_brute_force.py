"""Jobs without reference SQL against plain-Python computations over the whole tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from collections import Counter

import pytest

from tidemark.plans import behavior, logs, quality, reports, sensors
from tidemark.sources.tables import SCHEMAS


def _logs(spark, base):
    return {r.log_id: (bytes(r.body), dict(r.headers), r.received_at)
            for r in spark.read.parquet(f"{base}/log_events.parquet").collect()}


def _strict_json(body: bytes):
    try:
        text = body.decode("utf-8")
    except UnicodeDecodeError:
        return False, None, None

    def reject(_):
        raise ValueError("not standard JSON")
    try:
        value = json.loads(text, parse_constant=reject)
    except ValueError:
        return False, None, None
    return True, text, value


def test_log_collect_route_brute_force(spark, sf001):
    out = {r.log_id: r for r in logs.log_collect_route(spark, sf001).collect()}
    expected = {}
    for log_id, (body, headers, _) in _logs(spark, sf001).items():
        ok, text, value = _strict_json(body)
        if not ok:
            continue
        stamp = None
        if isinstance(value, dict) and value.get("ts") is not None:
            stamp = value["ts"] if isinstance(value["ts"], str) else json.dumps(value["ts"])
        topic = "coupon" if "coupon" in text else ("refund" if "refund" in text else "other")
        expected[log_id] = (text, topic, stamp, {**headers, "timestamp": stamp, "topic": topic})
    assert set(out) == set(expected)
    for log_id, row in out.items():
        assert (row.body, row.topic, row.stamp, dict(row.headers)) == expected[log_id]


def test_log_lines_and_documents_brute_force(spark, sf001):
    raw = _logs(spark, sf001)
    lines = {r.log_id: r.line for r in logs.log_line_sink(spark, sf001).collect()}
    docs = {r.doc_id: json.loads(r.source) for r in logs.log_document_index(spark, sf001).collect()}
    for log_id, (body, _, _) in raw.items():
        text = body.decode("utf-8", "replace")
        assert lines[log_id] == "hello:" + text
        assert docs[str(log_id)] == {"data": text}
    assert len(lines) == len(docs) == len(raw)


def _tokens(text: str):
    for line in text.split("\n"):
        if line == "":
            yield ""
        elif line.rstrip(" "):
            yield from line.rstrip(" ").split(" ")


def test_log_batch_word_count_brute_force(spark, sf001):
    expected = Counter()
    for body, _, received in _logs(spark, sf001).values():
        epoch = received.replace(tzinfo=dt.timezone.utc).timestamp() if received.tzinfo is None \
            else received.timestamp()
        start = math.floor(epoch / 2) * 2
        for tok in _tokens(body.decode("utf-8", "replace")):
            expected[(start, tok)] += 1
    got = {}
    for r in logs.log_batch_word_count(spark, sf001).selectExpr(
            "unix_seconds(batch_start) s", "word", "cnt").collect():
        got[(r.s, r.word)] = r.cnt
    assert got == dict(expected)


def test_hot_items_report_text(spark, sf001):
    ranked = behavior.hot_items_stream(spark, sf001).collect()
    per_window = {}
    for r in ranked:
        per_window.setdefault(r.window_end, []).append(r)
    reports = {r.window_end: r.report for r in behavior.hot_items_report(spark, sf001).collect()}
    assert set(reports) == set(per_window)
    for end, rows in per_window.items():
        lines = [f"Window ending {end:%Y-%m-%d %H:%M:%S}"] + [
            f"No. {r.rank}: item {r.item_id}, {r.cnt} views" for r in sorted(rows, key=lambda x: x.rank)]
        assert reports[end] == "\n".join(lines)


def test_sensor_latest_hash_brute_force(spark, sf001):
    latest = {}
    for r in spark.read.parquet(f"{sf001}/sensor_readings.parquet").collect():
        key = (r.ts, r.reading_id)
        if r.sensor_id not in latest or key > latest[r.sensor_id][0]:
            latest[r.sensor_id] = (key, r.temperature)
    got = {r.field: r.value for r in sensors.sensor_latest_hash(spark, sf001).collect()}
    assert set(got) == set(latest)
    for field, (_, temp) in latest.items():
        if temp is None:
            assert got[field] is None
        elif math.isnan(temp):
            assert got[field] == "NaN"
        else:
            assert float(got[field]) == temp and got[field] == repr(temp)


def test_alert_records_are_stable_and_complete(spark, sf001):
    first = quality.quality_alert_records(spark, sf001).collect()
    again = quality.quality_alert_records(spark, sf001).collect()
    assert sorted(r.alert_id for r in first) == sorted(r.alert_id for r in again)
    assert len({r.alert_id for r in first}) == len(first) == \
        quality.metric_violations(spark, sf001).count()
    for r in first:
        assert r.tbl in r.title and r.metric in r.title and str(r.dt) in r.body
        assert (r.col is None) or (r.col in r.body)


def test_metric_history_rerun(spark, sf001):
    first = {(r.dt, r.tbl, r.col, r.metric): r for r in
             quality.daily_quality_checks(spark, sf001).collect()}
    final = {(r.dt, r.tbl, r.col, r.metric): r for r in
             quality.metric_history_rerun(spark, sf001).collect()}
    assert set(final) == set(first)
    for key, row in final.items():
        day = key[0]
        doubled = dt.date(2026, 11, 10) <= day <= dt.date(2026, 11, 20) and \
            day != dt.date(2026, 11, 15)
        want = first[key].value_max * (2 if doubled else 1)
        assert row.value_max == want and row.value == first[key].value


@pytest.mark.parametrize("gap", [30, 400])
def test_user_sessions_brute_force(spark, tmp_dir, gap):
    # many actions are a whole number of half hours apart, so that sessions end at the gap exactly,
    # and user 1 never pauses for longer than that
    chance, day = random.Random(7), dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)
    minutes = [(1, m) for m in range(0, 4000, 30)] + [
        (chance.choice([2, 3, None]), chance.choice([30 * chance.randrange(130), chance.random() * 4000]))
        for _ in range(260)]
    rows = [(seq, user, chance.choice([None, 1, 2, 3]), None, chance.choice(["pv", "buy", "cart", None]),
             day + dt.timedelta(minutes=m), day) for seq, (user, m) in enumerate(minutes)]
    rows += [rows[200], (len(rows), 2, 1, None, "pv", None, day)]
    spark.createDataFrame(rows, SCHEMAS["user_behavior"]).write.parquet(f"{tmp_dir}/user_behavior.parquet")

    sessions = []
    for row in sorted((r for r in rows if r[5]), key=lambda r: (r[1] or 0, r[5])):
        last = sessions[-1][-1] if sessions else None
        if last and last[1] == row[1] and row[5] - last[5] <= dt.timedelta(minutes=gap):
            sessions[-1].append(row)
        else:
            sessions.append([row])
    expected = Counter(
        (s[0][1], s[0][5], s[-1][5], len(s), sum(r[4] == "pv" for r in s), sum(r[4] == "buy" for r in s),
         len({r[2] for r in s} - {None})) for s in sessions)
    got = Counter((r.user_id, r.session_start.astimezone(dt.timezone.utc),
                   r.session_end.astimezone(dt.timezone.utc), r.actions, r.views, r.purchases, r["items"])
                  for r in reports.user_sessions(spark, tmp_dir, f"{gap} minutes").collect())
    assert got == expected
