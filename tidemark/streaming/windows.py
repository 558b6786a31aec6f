"""Window results of a stream in which every row has a watermark of its own.

Spark moves its watermark between batches. So that the result does not depend on how the feed was
split, a first query stamps each row with ``reached``, the largest event time that arrived before
it, and later queries leave a row out of the windows that were closed for it. Batches must come in
arrival order; within a batch the order is that of ``(arrival_ts, seq)``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery
from pyspark.sql.types import StructField, StructType, TimestampType

from tidemark.functions.time import duration_us
from tidemark.operators.lateness import with_prior_max_ts
from tidemark.operators.ranking import top_n
from tidemark.sinks.tables import folder_exists, move_folder
from tidemark.sources.tables import SCHEMAS
from tidemark.streaming.ordered import STATE_STORE


def stamp_arrivals(feed: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write a feed (``seq``, ``ts``, ``arrival_ts`` and more) to ``folder`` with ``reached`` added.

    Each batch goes on from the largest time of the one before, which it reads from that batch's
    output. A batch appears as a whole, by one rename, and a replayed one is not written again.
    """
    spark, root = feed.sparkSession, folder.rstrip("/")

    def latest(batch_id: int) -> Any:
        for earlier in range(batch_id - 1, -1, -1):  # more than one only after batches without rows
            top = spark.read.parquet(f"{root}/batch_id={earlier}").agg(F.max(F.greatest("ts", "reached"))).head()[0]
            if top is not None:
                return top
        return None

    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{root}/batch_id={batch_id}"
        if folder_exists(spark, target):
            return
        stamped = with_prior_max_ts(batch, out="__m").withColumn("reached", F.greatest(
            F.timestamp_micros("__m"), F.lit(latest(batch_id)).cast("timestamp"))).drop("__m")
        stamped.write.mode("overwrite").parquet(f"{root}/_unfinished-{batch_id}")
        move_folder(spark, f"{root}/_unfinished-{batch_id}", target)

    return feed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint) \
        .trigger(**(trigger or {"availableNow": True})).start()


def stamped_behavior(spark: SparkSession, folder: str) -> DataFrame:
    """The stream that :func:`stamp_arrivals` writes for the behaviour feed. Whole batches must be
    read together, so that no limit on files applies."""
    schema = StructType([*SCHEMAS["user_behavior"], StructField("reached", TimestampType())])
    return spark.readStream.schema(schema).parquet(folder)


def still_open(end: Column, delay: str | int = "0 seconds") -> Column:
    """Whether the window up to ``end`` was open for a stamped row. ``delay`` includes any grace."""
    return F.col("reached").isNull() | (end + F.expr(f"INTERVAL {duration_us(delay)} MICROSECOND") > F.col("reached"))


def closed_window_rows(feed: DataFrame, size: str, delay: str | int = "0 seconds") -> DataFrame:
    """Rows of a stamped stream whose window of ``size`` had closed, for an output of their own."""
    return feed.withColumn("w", F.window("ts", size)).filter(~still_open(F.col("w.end"), delay)).drop("w", "reached")


def corrected_rankings_job(feed: DataFrame, output: str, checkpoint: str, size: str = "1 hour", n: int = 3,
                           delay: str = "5 seconds", grace: str = "5 seconds",
                           trigger: dict | None = None) -> StreamingQuery:
    """Rank the items of each tumbling window of a stamped stream, and again whenever late rows
    within the grace period change its counts.

    Spark keeps the counts of open windows and gives those that a batch changed. As counts only
    grow, the new ranking is among them and the last one, so that a batch reads no other windows.
    Each batch writes whole rankings under ``output/window=.../batch_id=...``.
    """
    spark, wait = feed.sparkSession, duration_us(delay) + duration_us(grace)
    views = feed.withWatermark("ts", f"{wait // 1000} milliseconds") \
        .select(F.window("ts", size).alias("w"), "item_id", "reached").filter(still_open(F.col("w.end"), wait))
    counts = views.groupBy("w", "item_id").agg(F.count("*").alias("cnt"))

    def rank(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(F.unix_seconds("w.start").alias("window"), "item_id", "cnt").persist()
        rows = changed
        if folder_exists(spark, output):
            before = current_rankings(spark, output, changed.select("window").distinct(), batch_id)
            rows = changed.unionByName(before.select("window", "item_id", "cnt")) \
                .groupBy("window", "item_id").agg(F.max("cnt").alias("cnt"))
        top_n(rows, ["window"], "cnt", ["item_id"], n).withColumn("batch_id", F.lit(batch_id)) \
            .write.option("partitionOverwriteMode", "dynamic").mode("overwrite") \
            .partitionBy("window", "batch_id").parquet(output)
        changed.unpersist()

    return counts.writeStream.outputMode("update").foreachBatch(rank).option("checkpointLocation", checkpoint) \
        .trigger(**(trigger or {"availableNow": True})).start()


def current_rankings(spark: SparkSession, output: str, windows: DataFrame | None = None,
                     before: int | None = None) -> DataFrame:
    """The last ranking of every window, or of some ``windows`` before a batch."""
    rankings = spark.read.schema("item_id long, cnt long, rank int, window long, batch_id long").parquet(output)
    if windows is not None:
        rankings = rankings.join(windows, "window").filter(F.col("batch_id") < before)
    last = Window.partitionBy("window").orderBy(F.desc("batch_id"))
    return rankings.withColumn("_age", F.dense_rank().over(last)).filter("_age = 1").select(
        "window", F.timestamp_seconds("window").alias("window_start"), "item_id", "cnt", "rank")


class WindowCounts(StatefulProcessor):
    """The count of one key's window when it closes, and a new one for each late row after that.

    Times are microseconds. The first timer stands for the window's end plus the tolerated
    ``delay``, the second for the end of the grace period, when the count is forgotten. Timers
    look at Spark's watermark, which is ``behind`` the largest event time.
    """

    def __init__(self, delay: int, grace: int, behind: int):
        self.delay, self.grace, self.behind = delay, grace, behind

    def init(self, handle: Any) -> None:
        self.handle = handle
        self.count = handle.getValueState("count", "cnt long, closed boolean")

    def timer(self, end: int) -> int:
        return max(0, -(-(end + self.delay - self.behind) // 1000))

    def result(self, key: Any, kind: str, cnt: int) -> Row:
        return Row(category_id=key[0], end_us=key[1], kind=kind, cnt=cnt)

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        kept = self.count.get()
        cnt, closed = kept or (0, False)
        for late in sorted(row["late"] for row in rows):  # no row is in time after a late one
            if late and not closed:
                closed = True
                yield self.result(key, "first", cnt)
            cnt += 1
            if late:
                yield self.result(key, "update", cnt)
        self.count.update((cnt, closed))
        if not kept:
            self.handle.registerTimer(self.timer(key[1]))
            self.handle.registerTimer(self.timer(key[1] + self.grace))

    def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[Row]:
        kept = self.count.get()
        if kept and not kept[1]:
            yield self.result(key, "first", kept[0])
            self.count.update((kept[0], True))
        if expiredTimerInfo.getExpiryTimeInMs() >= self.timer(key[1] + self.grace):
            self.count.clear()

    def close(self) -> None:
        pass


def window_counts_with_grace(feed: DataFrame, size: str = "5 seconds", delay: str = "5 seconds",
                             grace: str = "5 seconds") -> DataFrame:
    """Counts per category and window of a stamped stream: ``category_id``, ``window_start``,
    ``kind`` and ``cnt``.

    A window gives a ``first`` count when it closes and an ``update`` for every later row within
    the grace period. Rows after that are left out; :func:`closed_window_rows` has them.
    """
    feed.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    wide, wait, more = map(duration_us, (size, delay, grace))
    behind = wide + wait + more  # no row that still counts is behind such a watermark
    end = F.col("w.end")
    rows = feed.withWatermark("ts", f"{behind // 1000} milliseconds").withColumn("w", F.window("ts", size)) \
        .filter(still_open(end, wait + more)) \
        .select("category_id", F.unix_micros(end).alias("end_us"), "ts",
                (~still_open(end, delay)).alias("late"))
    counted = rows.groupBy("category_id", "end_us").transformWithState(
        WindowCounts(wait, more, behind), "category_id long, end_us long, kind string, cnt long",
        "Append", "EventTime")
    return counted.select("category_id", F.timestamp_micros(F.col("end_us") - wide).alias("window_start"), "kind", "cnt")
