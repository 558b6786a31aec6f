"""Small API pieces: SQL length function, typed CSV views, event tables, unions, inserts."""

from __future__ import annotations

import os

from tidemark.functions.text import register_string_length
from tidemark.operators.windows import union_all
from tidemark.sinks.tables import declare_table, insert_select
from tidemark.sources.files import csv_table, read_lines
from tidemark.sources.tables import read_partition, read_table
from tidemark.streaming.jobs import as_event_table


def test_sql_string_length(spark):
    register_string_length(spark)
    row = spark.sql("SELECT string_length('héllo') a, string_length(NULL) b, "
                    "string_length(CAST(12345 AS STRING)) c").first()
    assert (row.a, row.b, row.c) == (5, 0, 5)


def test_csv_view_and_insert_select(spark, tmp_dir):
    src = os.path.join(tmp_dir, "clicks.csv")
    with open(src, "w", encoding="utf-8") as handle:
        # made up for the test: clicks of three visitors, one with a broken count field
        handle.write("ines,/offers/7,12\nomar,/help,5\nines,/basket,n/a\nines,/pay,31\njo,/help,8\n")
    csv_table(spark, "clicks", src, "user string, url string, n int")
    target = "clicks_" + os.path.basename(tmp_dir).replace("-", "_")
    declare_table(spark, target, "user STRING, cnt BIGINT")
    insert_select(spark, target, "SELECT user, count(url) AS cnt FROM clicks GROUP BY user")
    got = {r.user: r.cnt for r in spark.table(target).collect()}
    assert got == {"ines": 3, "omar": 1, "jo": 1}


def test_lines_and_event_table(spark, sf001, tmp_dir):
    path = os.path.join(tmp_dir, "words.txt")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("hello world\nhello spark\n")
    assert read_lines(spark, path).count() == 2
    visits = read_table(spark, sf001, "url_visits")
    as_event_table(visits, "clicks_view", {"user": "user_name", "url": "url", "ts": "ts"}, "ts")
    n = spark.sql("SELECT count(*) AS n FROM clicks_view").first().n
    assert n == visits.count()
    assert union_all(visits, visits).count() == 2 * n


def test_read_partition_prunes_to_a_day(spark, sf001):
    orders = read_table(spark, sf001, "order_info")
    day = read_partition(orders, "2026-11-21")
    assert day.count() == orders.where("dt = DATE'2026-11-21'").count() > 0
    assert read_partition(orders, "2026-11-22", offset_days=-1).count() == day.count()


def test_round_robin_rebalance_shares(spark, sf001):
    from pyspark.sql import functions as F

    from tidemark.plans.visits import rebalance
    visits = read_table(spark, sf001, "url_visits")
    spread = rebalance(visits, 3).groupBy(F.spark_partition_id().alias("p")).count().collect()
    sizes = sorted(r["count"] for r in spread)
    scattered = rebalance(visits.repartition(16, "user_name"), 3) \
        .groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert sorted(r["count"] for r in scattered) == sizes
    assert len(sizes) == 3 and sizes[-1] - sizes[0] <= 1 and sum(sizes) == visits.count()
    hashed = rebalance(visits, 3, random=True, seed_col="visit_id")
    assert hashed.count() == visits.count()
