"""Streaming jobs over folders of Parquet files (or any source with the same schema).

Every job takes a checkpoint folder: progress, operator state and the sink's commit log live
there, so a stopped job resumes where it left off without losing or repeating output.
Sinks written from ``foreachBatch`` are made idempotent by the batch id (a replayed batch
overwrites its own output) or by merge keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidemark.operators.logs import collect_logs
from tidemark.operators.parsing import parse_behavior_lines
from tidemark.operators.ranking import top_n
from tidemark.sinks import tables
from tidemark.sources.tables import read_table_stream
from tidemark.streaming.windows import still_open


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def with_event_time(df: DataFrame, ts: str = "ts", delay: str = "0 seconds") -> DataFrame:
    """Declare ``ts`` as event time with ``delay`` of tolerated disorder."""
    return df.withWatermark(ts, delay)


def _in_open_windows(df: DataFrame, window: Column, delay: str) -> DataFrame:
    """One row per row and window ``w``. Rows of a stamped stream (see
    :func:`tidemark.streaming.windows.stamp_arrivals`) only count where ``w`` was open for them."""
    rows = df.withColumn("w", window)
    return rows.filter(still_open(F.col("w.end"), delay)) if "reached" in df.columns else rows


def hot_items_ranking(feed: DataFrame, output: str, checkpoint: str, size: str = "1 hour",
                      slide: str = "5 minutes", n: int = 3, delay: str = "0 seconds",
                      trigger: dict | None = None) -> StreamingQuery:
    """Rank the ``n`` most viewed items of each sliding window of a behaviour stream
    (``item_id``, ``behavior``, ``ts``) as windows close.

    Window counts are kept in Spark's state store and emitted once, final, when the
    watermark passes a window's end (append mode); each micro-batch then ranks its closed
    windows and writes them under ``output/batch_id=N`` (overwritten on replay).
    """
    views = with_event_time(feed.where(F.col("behavior") == "pv"), "ts", delay)
    counts = _in_open_windows(views, F.window("ts", size, slide), delay).groupBy("w", "item_id") \
        .agg(F.count(F.lit(1)).alias("cnt"))

    def rank(batch: DataFrame, batch_id: int) -> None:
        closed = batch.select(F.col("w.start").alias("window_start"),
                              F.col("w.end").alias("window_end"), "item_id", "cnt")
        ranked = top_n(closed, ["window_end"], "cnt", ["item_id"], n)
        ranked.write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch_id={batch_id}")

    writer = counts.writeStream.outputMode("append").foreachBatch(rank)
    return _start(writer, checkpoint, trigger)


def hot_items_stream_job(spark: SparkSession, source: str, output: str, checkpoint: str,
                         size: str = "1 hour", slide: str = "5 minutes", n: int = 3,
                         delay: str = "0 seconds", trigger: dict | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """:func:`hot_items_ranking` over a folder of behaviour Parquet files."""
    feed = read_table_stream(spark, source, "user_behavior", max_files_per_trigger)
    return hot_items_ranking(feed, output, checkpoint, size, slide, n, delay, trigger)


def parsed_behavior_stream(lines: DataFrame) -> DataFrame:
    """Typed behaviour rows from a stream of raw ``value`` lines (a topic or text files);
    malformed lines are left out (see :func:`behavior_ingest` for the quarantine)."""
    parsed = parse_behavior_lines(lines)
    return parsed.where("valid").select("user_id", "item_id", "category_id", "behavior", "ts")


def hot_items_from_lines_job(lines: DataFrame, output: str, checkpoint: str,
                             trigger: dict | None = None, **ranking) -> StreamingQuery:
    """Hot items fed by raw behaviour lines, e.g. ``read_kafka(...)`` of the topic the file
    lines were published to, or ``read_lines_stream(...)`` of a folder."""
    return hot_items_ranking(parsed_behavior_stream(lines), output, checkpoint,
                             trigger=trigger, **ranking)


def unique_visitors_stream_job(spark: SparkSession, source: str, output: str, checkpoint: str,
                               size: str = "1 hour", delay: str = "0 seconds",
                               trigger: dict | None = None) -> StreamingQuery:
    """Distinct viewers per tumbling window, one row per closed window into a Parquet table.

    Distinct counting is two chained aggregates (window and user, then window), which Spark
    runs on streams in append mode where ``countDistinct`` is not supported.
    """
    return unique_visitors(read_table_stream(spark, source, "user_behavior"), output, checkpoint,
                           size, delay, trigger)


def unique_visitors(feed: DataFrame, output: str, checkpoint: str, size: str = "1 hour",
                    delay: str = "0 seconds", trigger: dict | None = None) -> StreamingQuery:
    """As :func:`unique_visitors_stream_job`, for any behaviour stream, stamped or not."""
    views = with_event_time(feed.where(F.col("behavior") == "pv"), "ts", delay)
    pairs = _in_open_windows(views, F.window("ts", size), delay).groupBy("w", "user_id").agg(
        F.count(F.lit(1)).alias("n"))
    uv = pairs.groupBy("w").agg(F.count(F.lit(1)).alias("uv")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "uv")
    writer = uv.writeStream.outputMode("append").format("parquet").option("path", output)
    return _start(writer, checkpoint, trigger)


def write_topics(events: DataFrame, output: str) -> None:
    """Write collected log events into one folder per topic (batch form)."""
    events.write.mode("append").partitionBy("topic").parquet(output)


def log_collect_stream_job(spark: SparkSession, source: str, output: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Validate, stamp and route log envelopes as they arrive, one folder per topic."""
    logs = read_table_stream(spark, source, "log_events")
    writer = (collect_logs(logs).writeStream.outputMode("append").format("parquet")
              .partitionBy("topic").option("path", output))
    return _start(writer, checkpoint, trigger)


def behavior_ingest(lines: DataFrame, valid_path: str, quarantine_path: str) -> None:
    """Parse raw lines once; typed rows to ``valid_path``, rejected lines (with their id and
    text) to ``quarantine_path`` (batch form)."""
    parsed = parse_behavior_lines(lines)
    parsed.where("valid").drop("valid", "value").write.mode("append").parquet(valid_path)
    parsed.where("NOT valid").select("line_id", "value").write.mode("append") \
        .parquet(quarantine_path)


def behavior_ingest_stream_job(spark: SparkSession, source: str, valid_path: str,
                               quarantine_path: str, checkpoint: str,
                               trigger: dict | None = None) -> StreamingQuery:
    """Streaming form of :func:`behavior_ingest`; a replayed batch overwrites its own
    output folder."""
    lines = read_table_stream(spark, source, "behavior_lines")

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_behavior_lines(batch)
        parsed.where("valid").drop("valid", "value").write.mode("overwrite") \
            .parquet(f"{valid_path.rstrip('/')}/batch_id={batch_id}")
        parsed.where("NOT valid").select("line_id", "value").write.mode("overwrite") \
            .parquet(f"{quarantine_path.rstrip('/')}/batch_id={batch_id}")

    return _start(lines.writeStream.foreachBatch(write), checkpoint, trigger)


def latest_url_stream_job(spark: SparkSession, source: str, target: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Keep each visitor's latest visit in the table ``target``; read it with
    ``newest_rows(spark, target, ["user_name"], ["ts", "visit_id"])``.

    A batch writes only visits newer, by ``(ts, visit_id)``, than the stored ones of their visitor,
    so replays and any split into batches give the same latest visits.
    """
    visits = read_table_stream(spark, source, "url_visits")

    def merge(batch: DataFrame, batch_id: int) -> None:
        tables.append_newer(batch.select("user_name", "url", "ts", "visit_id"), target,
                            ["user_name"], ["ts", "visit_id"])

    return _start(visits.writeStream.foreachBatch(merge), checkpoint, trigger)


def filtered_append_stream_job(spark: SparkSession, source: str, target: str, checkpoint: str,
                               min_vc: int = 3, trigger: dict | None = None) -> StreamingQuery:
    """Append readings with ``vc >= min_vc`` to a table; a reading is never appended twice."""
    readings = read_table_stream(spark, source, "sensor_readings")
    kept = readings.where(F.col("vc") >= min_vc).select("reading_id", "sensor_id", "ts", "vc")

    def append(batch: DataFrame, batch_id: int) -> None:
        tables.append_new(batch, target, ["reading_id"])

    return _start(kept.writeStream.foreachBatch(append), checkpoint, trigger)


CHANGELOG_SCHEMA = StructType([StructField("visit_id", LongType()), StructField("op", StringType()),
                               StructField("user_name", StringType()),
                               StructField("cnt", LongType())])
COUNT_STATE = StructType([StructField("cnt", LongType())])


def _changelog(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
               ) -> Iterator[pd.DataFrame]:
    """Per visitor: fold this micro-batch's visits, in arrival order, into the stored count."""
    rows = pd.concat(list(batches), ignore_index=True).sort_values(["arrival_ts", "visit_id"])
    seen = state.exists
    cnt = state.get[0] if seen else 0
    out = []
    for visit_id, has_url in zip(rows["visit_id"], rows["url"].notna()):
        if not seen:
            cnt += int(has_url)
            out.append((int(visit_id), "+I", key[0], cnt))
            seen = True
        elif has_url:
            out.append((int(visit_id), "-U", key[0], cnt))
            cnt += 1
            out.append((int(visit_id), "+U", key[0], cnt))
    state.update((cnt,))
    yield pd.DataFrame(out, columns=["visit_id", "op", "user_name", "cnt"])


def visit_changelog_stream_job(spark: SparkSession, source: str, output: str, checkpoint: str,
                               trigger: dict | None = None,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Changelog (``+I``/``-U``/``+U``) of each visitor's non-null URL count, per arrival.

    The visit stream is exposed to SQL as a view with event time; the running count lives in
    Spark's state store per visitor, so a restart continues from the stored counts.
    """
    visits = with_event_time(read_table_stream(spark, source, "url_visits",
                                               max_files_per_trigger), "ts", "0 seconds")
    visits.createOrReplaceTempView("visit_stream")
    typed = spark.sql("SELECT visit_id, user_name, url, ts, arrival_ts FROM visit_stream")
    changes = typed.groupBy("user_name").applyInPandasWithState(
        _changelog, CHANGELOG_SCHEMA, COUNT_STATE, "append", GroupStateTimeout.NoTimeout)
    writer = changes.writeStream.outputMode("append").format("parquet").option("path", output)
    return _start(writer, checkpoint, trigger)


def interval_join_stream(buys: DataFrame, views: DataFrame, lower: str = "10 minutes",
                         upper: str = "5 minutes", delay: str = "0 seconds") -> DataFrame:
    """Stream-stream pairs of a purchase with the same user's views from ``lower`` before to
    ``upper`` after it.

    Both sides carry a watermark and the join condition bounds time on both sides, so Spark
    evicts buffered rows once they can no longer match.
    """
    b = buys.withWatermark("buy_ts", delay)
    v = views.withWatermark("view_ts", delay)
    cond = (F.col("buy_user") == F.col("view_user")) & \
        (F.col("view_ts") >= F.col("buy_ts") - F.expr(f"INTERVAL {lower}")) & \
        (F.col("view_ts") <= F.col("buy_ts") + F.expr(f"INTERVAL {upper}"))
    return b.join(v, cond, "inner")


def as_event_table(df: DataFrame, name: str, columns: dict[str, str], time_col: str,
                   delay: str = "0 seconds") -> DataFrame:
    """Rename fields (``{new: old}``), declare ``time_col`` as event time and expose the
    result to SQL as the temporary view ``name``; works for batch and stream alike."""
    d = df.select(*[F.col(old).alias(new) for new, old in columns.items()])
    if d.isStreaming:
        d = d.withWatermark(time_col, delay)
    d.createOrReplaceTempView(name)
    return d


def union_event_streams(*dfs: DataFrame, ts: str = "ts", delay: str = "0 seconds"
                        ) -> DataFrame:
    """Merge same-shaped feeds, each with its own watermark; the merged feed advances at the
    pace of its slowest input (Spark's default ``multipleWatermarkPolicy=min``).  After a restart
    it waits until each input has brought a row again."""
    marked = [d.withWatermark(ts, delay) for d in dfs]
    out = marked[0]
    for d in marked[1:]:
        out = out.unionByName(d)
    return out


def run_resumable(df: DataFrame, path: str, checkpoint: str, every: str = "10 seconds",
                  fmt: str = "parquet", mode: str = "append") -> StreamingQuery:
    """Start a stream whose progress is saved to ``checkpoint``, triggering every ``every``;
    restarting with the same checkpoint resumes where it stopped."""
    return (df.writeStream.outputMode(mode).format(fmt).option("path", path)
            .option("checkpointLocation", checkpoint).trigger(processingTime=every).start())


def write_with_late_output(tagged: DataFrame, main_path: str, late_path: str,
                           flag: str = "is_late") -> None:
    """Write rows of a lateness-tagged frame to the main output and the late rows to their
    own output; the flag is computed once, both writes read the same tagged plan."""
    tagged.where(~F.col(flag)).drop(flag).write.mode("append").parquet(main_path)
    tagged.where(F.col(flag)).drop(flag).write.mode("append").parquet(late_path)


def control_filter_stream_job(spark: SparkSession, source: str, controls: str, output: str,
                              checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep streamed visits whose URL equals the control value in force at their time.

    Each micro-batch re-reads the control table (a folder of ``control_events`` Parquet
    files), so new control messages apply from the next batch on.
    """
    from tidemark.operators.joins import filter_by_control
    from tidemark.sources.tables import SCHEMAS

    visits = read_table_stream(spark, source, "url_visits")

    def keep(batch: DataFrame, batch_id: int) -> None:
        ctl = spark.read.schema(SCHEMAS["control_events"]).parquet(controls) \
            .where(F.col("kind") == "url_filter")
        kept = filter_by_control(batch.select("visit_id", "user_name", "url", "ts"), ctl,
                                 "url", value="target")
        kept.write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch_id={batch_id}")

    return _start(visits.writeStream.foreachBatch(keep), checkpoint, trigger)


def log_word_count_stream_job(spark: SparkSession, source: str, output: str, checkpoint: str,
                              trigger: dict | None = None,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Word counts of log bodies within each micro-batch, nothing carried between batches."""
    from tidemark.functions.text import decode_utf8
    from tidemark.operators.text_counts import tokenize

    logs = read_table_stream(spark, source, "log_events", max_files_per_trigger)

    def count(batch: DataFrame, batch_id: int) -> None:
        words = tokenize(batch.select(decode_utf8("body").alias("text")), "text")
        words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt")) \
            .withColumn("batch_id", F.lit(batch_id)) \
            .write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch_id={batch_id}")

    return _start(logs.writeStream.foreachBatch(count), checkpoint, trigger)
