"""Quality rules whose limits follow the corpus: outliers of their language and source go.

Everything here is DataFrame functions. A text is measured in one pass without a shuffle; the
limits come from quantile sketches, and one join brings them to the documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import SPACE, checkpointed, read_table, unused_name

#: Measure -> how far above its group's usual value a document may always be.
SLACK = {"word_length": 1.5, "symbol_share": 0.05, "dup_line_share": 0.4, "repeat_share": 0.4}
#: Spreads (median less lower quartile) that a document may be above the median, besides.
SPREADS = 3
#: Every group's sketch also counts this many documents spread like all of its language.
SHARED_DOCS = 100
#: Buckets of a sketch grow by this factor, so that a quantile is off by 1 % at most.
GROWTH = 1.02
SYMBOLS = "#*$%&|<>"


def measure_texts(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add word, symbol, line and repetition counts of the whole text, and ``base_failed``.

    ``n_repeat_words`` counts the words that lie in a window of three words found twice or more
    in the text. Windows are compared by 64-bit hashes. A null text has no words; a text fails
    with fewer than 50 words or with more than half of them repeated.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = df.withColumns({
        "_words": F.filter(F.split(text, SPACE), lambda w: w != ""),
        "_lines": F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
        "word_chars": F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
    })
    windows = F.slice(F.transform("_words", lambda w, i: F.struct(
        F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)).alias("hash"),
        i.alias("at"))), F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0)))
    counted = split.withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.sort_array(windows),
    }).drop("_words", "_lines")

    def again(window: Column, i: Column) -> Column:
        beside = [F.get("_windows", i - 1), F.get("_windows", i + 1)]
        return reduce(Column.__or__, [F.coalesce(x["hash"] == window["hash"], F.lit(False))
                                      for x in beside])

    found = counted.withColumn("_at", F.sort_array(
        F.transform(F.filter("_windows", again), lambda w: w["at"]))).drop("_windows")
    covered = F.transform("_at", lambda at, i: F.least(
        F.lit(3), F.coalesce(F.get("_at", i + 1) - at, F.lit(3))))
    return found.withColumn("n_repeat_words", F.aggregate(
        covered, F.lit(0).cast("long"), lambda total, n: total + n)).drop("_at") \
        .withColumn("base_failed", (F.col("n_words") < 50)
                    | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))


def sketch(df: DataFrame, groups: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Quantile sketches of ``measures`` (0 or more) per group: a count for each value bucket.

    Buckets are a fixed logarithmic grid, so that two sketches merge by adding their counts and
    the result does not depend on the order of rows or on how they were spread.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"))
                                for m in measures]))
    value = F.col("_pair.value")
    bucket = F.when(value > 1e-6, F.ceil(F.log(value) / F.log(F.lit(GROWTH)))).cast("int")
    return df.select(*groups, pairs.alias("_pair")) \
        .groupBy(*groups, F.col("_pair.measure").alias("measure"), bucket.alias("bucket")) \
        .agg(F.count("*").alias("n"))


def limits(sketches: DataFrame, groups: Sequence[str], slack: dict[str, float]) -> DataFrame:
    """One row per group with the highest value each measure may have in it.

    The limit is the median, plus a number of spreads below it, plus the slack: as it looks only
    at the lower half of the values, junk moves it little until it is most of a group. To steady
    small groups, each sketch is merged with a fixed weight of the sketch of all groups that share
    its first column, the language: usual words are longer in one language than in another.
    """
    keys = [*groups, "measure"]
    exact = "decimal(38,0)"
    wide = ["_wide", "measure"]
    sketches = sketches.withColumn("_wide", F.struct(F.lit(0), *groups[:1]))  # equal where null, too
    whole = sketches.groupBy(*wide, "bucket").agg(F.sum("n").alias("_all"))
    docs = sketches.groupBy(*wide).agg(F.sum("n").alias("_docs"))
    merged = sketches.select(*keys, "_wide").distinct().join(whole, wide).join(docs, wide) \
        .select(*keys, "bucket", (F.col("_all") * SHARED_DOCS).cast(exact).alias("weight")) \
        .unionByName(sketches.join(docs, wide).select(
            *keys, "bucket", (F.col("n").cast("decimal(19,0)") * F.col("_docs").cast("decimal(18,0)"))
            .cast(exact).alias("weight"))) \
        .groupBy(*keys, "bucket").agg(F.sum("weight").alias("weight"))
    group = Window.partitionBy(*keys)
    ranked = merged.withColumns({
        "_up_to": F.sum("weight").over(group.orderBy(F.col("bucket").asc_nulls_first())),
        "_total": F.sum("weight").over(group),
        "value": F.coalesce(F.pow(F.lit(GROWTH), F.col("bucket") - 0.5), F.lit(0.0))})
    median, lower = (F.min(F.when(F.col("_up_to") * parts >= F.col("_total"), F.col("value")))
                     for parts in (2, 4))
    highest = median + SPREADS * (median - lower)
    return ranked.groupBy(*groups).pivot("measure", list(slack)).agg(F.struct(highest.alias("x"))) \
        .select(*groups, *[(F.col(m)["x"] + s).alias(f"max_{m}") for m, s in slack.items()])


def judge(measured: DataFrame, groups: Sequence[str] = ("lang", "source"),
          slack: dict[str, float] | None = None) -> DataFrame:
    """Add ``kept``: false for texts that failed the base rules or exceed a limit of their group.

    ``measured`` comes from :func:`measure_texts` and is read twice. Null languages and sources
    form groups of their own. The limits are added as ``max_...`` columns.
    """
    slack = slack or SLACK
    shares = measured.withColumns({
        "word_length": F.col("word_chars") / F.greatest("n_words", F.lit(1)),
        "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / F.greatest("n_words", F.lit(1))})
    allowed = limits(sketch(shares.filter(~F.col("base_failed")), groups, list(slack)), groups, slack)
    allowed = allowed.withColumnsRenamed({g: f"_{g}" for g in groups})
    same = reduce(Column.__and__, [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in groups])
    within = reduce(Column.__and__, [F.col(m) <= F.col(f"max_{m}") for m in slack])
    return shares.join(allowed, same, "left").drop(*[f"_{g}" for g in groups]) \
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(False)))


def keep_good_texts(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    groups: Sequence[str] = ("lang", "source")) -> DataFrame:
    """The rows of ``df`` that pass, with their columns. Equal rows share one verdict."""
    key = F.xxhash64(id_col, text_col, *groups)
    measured = checkpointed(measure_texts(
        df.select(key.alias("_key"), F.col(id_col).alias("_id"), *groups, F.col(text_col).alias("_text")),
        "_text").drop("_text"))
    good = judge(measured, groups).filter("kept").select("_key", "_id").distinct()
    own = unused_name(df, "_key")
    keyed = df.withColumn(own, key)
    return keyed.join(good, (keyed[own] == good["_key"]) & keyed[id_col].eqNullSafe(good["_id"]),
                      "left_semi").drop(own)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, limits and verdict for every document."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "lang", "source", "text")
    return judge(checkpointed(measure_texts(documents).drop("text"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "lang", "source", *SLACK, *[f"max_{m}" for m in SLACK])
