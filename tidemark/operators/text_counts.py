"""Word counts over documents and log bodies, batch-wise and as running counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import line_tokens, lines
from tidemark.operators.scan import bucket_groups, running_aggregates

DOCS_PER_BUCKET = 256
#: Bytes of text whose words one task sorts at once; a sorted word takes many times its own bytes.
TEXT_PER_TASK = 4 << 20


def tokenize(df: DataFrame, text: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token: ``keep..., line_no, pos, word`` (line and position from 0)."""
    per_line = df.select(*keep, F.posexplode(lines(text)).alias("line_no", "__line"))
    return per_line.select(*keep, "line_no",
                           F.posexplode(line_tokens(F.col("__line"))).alias("pos", "word"))


def word_count(df: DataFrame, text: str = "text") -> DataFrame:
    """``word, cnt`` over all texts (partial aggregation absorbs frequent words)."""
    return tokenize(df, text).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def running_word_count(df: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       docs_per_bucket: int = DOCS_PER_BUCKET,
                       buckets_per_task: int = 4096) -> DataFrame:
    """Per occurrence, occurrences of the same word so far in ``(doc_id, line_no, pos)`` order.

    Frequent words are not sent to one task: the documents are dealt out by buckets of
    ``docs_per_bucket`` consecutive ids, and each bucket gets one more row per word, with the
    word's count in all earlier buckets.  So texts move between tasks as they are, not as one row
    per token, and they move once: a bucket's words are counted where its texts are.  The earlier
    counts are a scan with as many levels as it takes for no task to hold more than
    ``buckets_per_task`` buckets of a word.  The range of ids and the size of all texts are read
    first.
    """
    first, last, size = df.agg(F.min(doc_id), F.max(doc_id), F.sum(F.octet_length(text))).first()
    buckets = 0 if first is None else last // docs_per_bucket - first // docs_per_bucket + 1
    tasks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                -(-(size or 0) // TEXT_PER_TASK))
    bucket = F.expr(f"__id div {docs_per_bucket}")
    dealt = df.where(F.col(text).isNotNull()) \
        .select(F.col(doc_id).alias("__id"), F.col(text).alias("__text")).repartition(tasks, bucket)
    # An id is its bucket and its place in it: both readers of the texts then need the same columns,
    # so that they share one exchange, and the bucket alone says where a row is.
    docs = dealt.select(bucket.alias("__bucket"), (F.col("__id") % docs_per_bucket).alias("__place"),
                        "__text")
    tokens = tokenize(docs, "__text", keep=("__bucket", "__place"))
    totals = tokens.groupBy("word", "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    earlier = _earlier_counts(totals, bucket_groups(buckets, buckets_per_task), tasks) \
        .repartition(tasks, "__bucket")

    # A row of earlier counts has no place, so that it comes before the words of its bucket.
    so_far = Window.partitionBy("word", "__bucket").orderBy("__place", "line_no", "pos") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = tokens.unionByName(earlier, allowMissingColumns=True) \
        .withColumn("cnt", F.sum(F.coalesce("__before", F.lit(1))).over(so_far))
    whole_id = (F.col("__bucket") * docs_per_bucket + F.col("__place")).cast(df.schema[doc_id].dataType)
    return counted.where(F.col("__before").isNull()) \
        .select(whole_id.alias(doc_id), "line_no", "pos", "word", "cnt")


def _earlier_counts(totals: DataFrame, groups: list[int], tasks: int) -> DataFrame:
    """``word, __bucket, __before``: the sum of ``__n`` over the word's earlier buckets, if any.

    Without ``groups`` the words are dealt over ``tasks``.
    """
    if groups:
        summed = running_aggregates(totals, ["word"], ["__bucket"],
                                    F.floor(F.col("__bucket") / groups[0]),
                                    {"__before": ("sum", F.col("__n"))}, inclusive=False,
                                    groups=groups[1:])
    else:
        before = Window.partitionBy("word").orderBy("__bucket") \
            .rowsBetween(Window.unboundedPreceding, -1)
        summed = totals.repartition(tasks, "word") \
            .withColumn("__before", F.sum("__n").over(before))
    return summed.where(F.col("__before").isNotNull()).select("word", "__bucket", "__before")


def batch_word_count(df: DataFrame, batch_ts: str, text: Column, every_us: int) -> DataFrame:
    """Word counts within each ``every_us``-wide interval of ``batch_ts``:
    ``batch_start, word, cnt``."""
    from tidemark.functions.time import floor_us, from_micros, micros
    d = df.select(from_micros(floor_us(micros(batch_ts), every_us)).alias("batch_start"),
                  text.alias("__text"))
    return (tokenize(d, "__text", keep=("batch_start",))
            .groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("cnt")))
