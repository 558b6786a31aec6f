"""The two-level ordered scan equals plain window functions, hot keys included."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators import text_counts
from tidemark.operators.scan import bucket_groups, previous_values, running_aggregates
from tidemark.operators.text_counts import running_word_count

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]), st.integers(0, 50),
              st.one_of(st.none(), st.integers(-5, 5))),
    min_size=1, max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows_strategy, st.booleans(), st.sampled_from([(), (2,), (3, 2)]))
def test_running_aggregates_equal_windows(spark, rows, inclusive, groups):
    data = [(k, t, i, v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, t long, id long, v long")
    aggs = {"s": ("sum", F.col("v")), "c": ("count", F.col("v")), "mx": ("max", F.col("v")),
            "mn": ("min", F.col("v"))}
    got = running_aggregates(df, ["k"], ["t", "id"], F.floor(F.col("t") / 7), aggs, inclusive,
                             groups)
    end = Window.currentRow if inclusive else -1
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, end)
    expected = df.select("id", F.sum("v").over(w).alias("s"), F.count("v").over(w).alias("c"),
                         F.max("v").over(w).alias("mx"), F.min("v").over(w).alias("mn"))
    g = {r.id: (r.s, r.c, r.mx, r.mn) for r in got.select("id", "s", "c", "mx", "mn").collect()}
    e = {r.id: (r.s, r.c, r.mx, r.mn) for r in expected.collect()}
    assert g == e


def test_levels_follow_the_number_of_buckets():
    assert [len(bucket_groups(n, 10)) for n in (0, 10, 11, 91, 92, 900)] == [0, 0, 1, 1, 2, 2]
    for per_task in (2, 3, 10):
        for first in range(30):
            left = set(range(first, first + 200))
            for size in bucket_groups(200, per_task):
                assert max(sum(b // size == g for b in left) for g in {b // size for b in left}) <= per_task
                left = {b // size for b in left}
            assert len(left) <= per_task


def test_running_word_count_over_many_levels(spark):
    # ids with gaps and below 0; "a" stands in every text
    texts = [(3 * i - 50, "a b\na" if i % 5 else None if i % 2 else "c a") for i in range(80)]
    seen, expected = {}, set()
    for doc_id, text in texts:
        for line_no, line in enumerate((text or "").split("\n")):
            for pos, word in enumerate(line.split()):
                seen[word] = seen.get(word, 0) + 1
                expected.add((doc_id, line_no, pos, word, seen[word]))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = running_word_count(docs, docs_per_bucket=2, buckets_per_task=4).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected
    assert running_word_count(docs.limit(0)).count() == 0


def test_running_word_count_moves_texts_and_not_tokens(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a"), (1, "a  \n  \n\na"), (1, "a"),
                                  (900, "a"), (901, None)], "doc_id long, text string")
    counted = running_word_count(docs)
    assert sorted(r.cnt for r in counted.where("word = 'a'").collect()) == [1, 2, 3, 4, 5, 6]
    assert {(r.doc_id, r.word, r.cnt) for r in counted.where("doc_id = 900 or word = ''").collect()} \
        == {(900, "a", 6), (1, "", 1)}
    after_split = counted._jdf.queryExecution().executedPlan().toString().split("posexplode")[0]
    assert "Window" in after_split and "Exchange" not in after_split


def test_running_word_count_moves_texts_once_in_small_shares(spark, monkeypatch):
    monkeypatch.setattr(text_counts, "TEXT_PER_TASK", 100)
    texts = spark.range(-600, 600, 3).select(F.col("id").cast("int").alias("doc_id"),
                                             F.lit("a b a").alias("text"))
    counted = running_word_count(texts)
    assert {(r.doc_id, r.pos, r.cnt) for r in counted.where("word = 'a'").collect()} == \
        {(i, 2 * k, 2 * n + k + 1) for n, i in enumerate(range(-600, 600, 3)) for k in (0, 1)}
    assert dict(counted.dtypes)["doc_id"] == "int"
    plan = counted._jdf.queryExecution().executedPlan()
    counted.collect()
    final = plan.toString().split("Initial Plan")[0]
    assert "ReusedExchange" in final                 # one exchange of texts for both readers
    assert "hashpartitioning(word" in final and ", 20), REPARTITION_BY_NUM" in final


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows_strategy)
def test_previous_and_next_values_equal_lag_lead(spark, rows):
    data = [(k, t, i, v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, t long, id long, v long")
    b = F.floor(F.col("t") / 5)
    prev = previous_values(df, ["k"], ["t", "id"], b, ["v", "id"], prefix="p_")
    nxt = previous_values(df, ["k"], ["t", "id"], b, ["v", "id"], prefix="n_", direction="next")
    w = Window.partitionBy("k").orderBy("t", "id")
    expected = {r.id: (r.pv, r.pid, r.nv, r.nid) for r in df.select(
        "id", F.lag("v").over(w).alias("pv"), F.lag("id").over(w).alias("pid"),
        F.lead("v").over(w).alias("nv"), F.lead("id").over(w).alias("nid")).collect()}
    got_p = {r.id: (r.p_v, r.p_id) for r in prev.collect()}
    got_n = {r.id: (r.n_v, r.n_id) for r in nxt.collect()}
    assert {i: got_p[i] + got_n[i] for i in got_p} == expected


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows_strategy, st.integers(1, 3), st.integers(1, 9))
def test_previous_rows_equal_lags(spark, rows, k, width):
    from tidemark.operators.scan import previous_rows
    data = [(key, t, i, v) for i, (key, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, t long, id long, v long")
    got = previous_rows(df, ["k"], ["t", "id"], F.floor(F.col("t") / width), ["v", "id"], k)
    w = Window.partitionBy("k").orderBy("t", "id")
    cols = [F.lag(c, i).over(w).alias(f"prev{i}_{c}") for i in range(1, k + 1) for c in ("v", "id")]
    expected = {r.id: tuple(r[1:]) for r in df.select("id", *cols).collect()}
    names = [f"prev{i}_{c}" for i in range(1, k + 1) for c in ("v", "id")]
    assert {r.id: tuple(r[n] for n in names) for r in got.collect()} == expected
