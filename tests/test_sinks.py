"""Sinks: replaying the same input leaves every target unchanged."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

import folder_clients
from conftest import assert_same_rows
from tidemark.plans import logs, quality, sensors, visits
from tidemark.sinks import clients, jdbc, tables, topics


def test_hash_rewrite_is_idempotent(spark, sf001, tmp_dir):
    entries = sensors.sensor_latest_hash(spark, sf001)
    store = os.path.join(tmp_dir, "kv")
    clients.write_hash(entries, "sensor_latest", lambda: folder_clients.FolderHashClient(store))
    first = folder_clients.read_folder_store(store, "sensor_latest")
    clients.write_hash(entries, "sensor_latest", lambda: folder_clients.FolderHashClient(store))
    assert folder_clients.read_folder_store(store, "sensor_latest") == first
    assert len(first) == entries.count()
    expected = {r.field: r.value for r in entries.collect()}
    assert {k: json.loads(v) for k, v in first.items()} == expected


def test_latest_temperature_text_reads_back(spark, sf001):
    for row in sensors.sensor_latest_hash(spark, sf001).collect():
        if row.value is not None and row.value != "NaN":
            assert float(row.value) == float(repr(float(row.value)))


def test_documents_overwrite_by_id(spark, sf001, tmp_dir):
    docs = logs.log_document_index(spark, sf001)
    store = os.path.join(tmp_dir, "search")
    clients.write_documents(docs, "logs", lambda: folder_clients.FolderSearchClient(store))
    clients.write_documents(docs, "logs", lambda: folder_clients.FolderSearchClient(store))
    stored = folder_clients.read_folder_store(store, "logs")
    assert len(stored) == docs.count()
    one = docs.first()
    assert json.loads(stored[one.doc_id]) == json.loads(one.source)


def test_text_lines(spark, sf001, tmp_dir):
    lines = logs.log_line_sink(spark, sf001)
    out = os.path.join(tmp_dir, "lines")
    topics.write_lines(lines, out)
    assert spark.read.text(out).count() >= lines.count()


def test_kafka_payload_is_unkeyed_bytes(spark, sf001):
    from tidemark.plans import ingest
    payload = topics.kafka_payload(ingest.behavior_lines_publish(spark, sf001), order="line_id")
    assert [f.name for f in payload.schema.fields] == ["key", "value"]
    assert payload.where("key IS NOT NULL").count() == 0
    assert topics.kafka_writer_options("b:9092", "t") == {"kafka.bootstrap.servers": "b:9092",
                                                          "topic": "t"}


def test_metric_store_rerun_replaces_days(spark, sf001, tmp_dir):
    store = os.path.join(tmp_dir, "metrics")
    run = quality.daily_quality_checks(spark, sf001)
    tables.replace_days(run, store, "dt", quality.MONTH_START, quality.MONTH_END)
    tables.replace_days(run, store, "dt", quality.MONTH_START, quality.MONTH_END)
    assert_same_rows(spark.read.schema(run.schema).parquet(store), run.toPandas())


def test_jdbc_statements():
    merge = jdbc.merge_newer_sql("t_latest", "t_stage", ["user_name", "url", "ts", "visit_id"],
                                 ["user_name"], ["ts", "visit_id"])
    assert "WHEN MATCHED AND ((s.ts > t.ts) OR (s.ts = t.ts AND s.visit_id > t.visit_id))" in merge
    ins = jdbc.insert_missing_sql("t", "s_stage", ["reading_id", "vc"], ["reading_id"])
    assert "NOT EXISTS" in ins and "t.reading_id = s.reading_id" in ins


def test_daily_quality_job_rerun_replaces(spark, sf001, tmp_dir):
    history, alerts = os.path.join(tmp_dir, "history"), os.path.join(tmp_dir, "alerts")
    first = quality.run_daily_quality_job(spark, sf001, history, alerts)
    quality.run_daily_quality_job(spark, sf001, history, alerts, start="2026-11-10",
                                  end="2026-11-12")
    stored = spark.read.parquet(history)
    assert stored.count() == 210
    assert spark.read.parquet(alerts).count() == first.count()
    expected = quality.metric_history_rerun(spark, sf001)
    assert stored.count() == expected.count()


def test_replaced_days_lose_rows_that_no_longer_hold(spark, tmp_dir):
    def rows(*days):
        return spark.createDataFrame([(d, i) for i, d in enumerate(days)], "dt string, n int") \
            .selectExpr("CAST(dt AS DATE) AS dt", "n")

    tables.replace_days(rows("2026-11-01", "2026-11-02", "2026-11-03"), tmp_dir + "/a", "dt",
                        "2026-11-01", "2026-11-03")
    tables.replace_days(rows("2026-11-03"), tmp_dir + "/a", "dt", "2026-11-02", "2026-11-03")
    left = spark.read.parquet(tmp_dir + "/a").collect()
    assert sorted((str(r.dt), r.n) for r in left) == [("2026-11-01", 0), ("2026-11-03", 0)]
    tables.replace_days(rows(), tmp_dir + "/a", "dt", "2026-11-03", "2026-11-03")
    assert [str(r.dt) for r in spark.read.parquet(tmp_dir + "/a").collect()] == ["2026-11-01"]
    with pytest.raises(ValueError):
        tables.replace_days(rows("2026-11-05"), tmp_dir + "/a", "dt", "2026-11-03", "2026-11-04")


def _stored_files(path):
    return {os.path.join(folder, f): os.path.getmtime(os.path.join(folder, f))
            for folder, _, files in os.walk(path) for f in files if f.endswith(".parquet")}


def test_newer_rows_are_appended_and_nothing_else_is_written(spark, tmp_dir):
    def put(*rows):
        tables.append_newer(spark.createDataFrame(rows, "k string, at int, v string"), path, ["k"],
                            ["at"])
        return {r.k: (r.at, r.v) for r in tables.newest_rows(spark, path, ["k"], ["at"]).collect()}

    path = tmp_dir + "/newest"
    assert put(("a", 1, "x"), ("a", 2, None), (None, 5, "n"), ("b", 1, "y")) == \
        {"a": (2, None), None: (5, "n"), "b": (1, "y")}
    before = _stored_files(path)
    assert put(("a", 1, "late"), ("a", 2, "same"), (None, 5, "n")) == \
        {"a": (2, None), None: (5, "n"), "b": (1, "y")}
    assert _stored_files(path) == before
    assert put(("b", 3, "z"), ("c", 0, "new")) == \
        {"a": (2, None), None: (5, "n"), "b": (3, "z"), "c": (0, "new")}
    added = set(_stored_files(path)) - set(before)
    assert before.items() <= _stored_files(path).items()
    assert spark.read.parquet(*added).count() == 2


def test_half_finished_append_is_completed_by_its_replay(spark, tmp_dir):
    rows = spark.range(100).selectExpr("CASE WHEN id < 99 THEN id END AS id", "id % 7 AS v")
    tables.append_new(rows.where("id % 3 = 0"), tmp_dir + "/t", ["id"])  # what an ended write left
    for _ in range(2):
        tables.append_new(rows.unionAll(rows), tmp_dir + "/t", ["id"])
        assert_same_rows(spark.read.parquet(tmp_dir + "/t").select("id", "v"), rows.toPandas())


def test_rerun_of_visits_per_user_leaves_the_same_rows(spark, sf001):
    name = f"visits_{dt.datetime.now():%H%M%S%f}"
    expected = visits.visits_per_user(spark, sf001).toPandas()
    for _ in range(2):
        visits.store_visits_per_user(spark, sf001, name)
        assert_same_rows(spark.table(name), expected)


def test_insert_replaces_only_the_partitions_it_fills(spark):
    name = f"daily_{dt.datetime.now():%H%M%S%f}"
    tables.declare_table(spark, name, "n INT, day STRING", ["day"])
    tables.insert_select(spark, name, "SELECT 'mon' AS day, 1 AS n UNION ALL SELECT 'tue', 2")
    tables.insert_select(spark, name, "SELECT 'tue' AS day, 3 AS n")
    assert sorted(map(tuple, spark.table(name).collect())) == [(1, "mon"), (3, "tue")]


def test_json_with_trailing_text_is_invalid(spark):
    from tidemark.functions.json import is_json

    # made up for the test: damaged log bodies
    bodies = {'{"ts":1},2] junk': False, '{"a":1},{"b":2}]': False, '{"a":1} x': False, "": False,
              '{"a":[1,2]}': True, ' 12 ': True, '{"a":1': False, "[1,2]": True}
    got = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", is_json(F.col("body")))
    assert dict(map(tuple, got.collect())) == bodies
