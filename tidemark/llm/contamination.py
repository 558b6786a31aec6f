"""Benchmark passages in training text, found with a positional inverted index.

Everything here is DataFrame functions. The texts are read once: every place of a word that some
benchmark item uses becomes a posting (document, term, position). A window of an item is looked
up by its rarest term. Shifted by the term's place in the item, its postings say where the item
would begin, and the postings of the next rarest term must agree. Only the few alignments that
are left meet the postings of all other terms.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import checkpointed, read_table, scratch

#: What stands between words: every ASCII character but letters and digits.
BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The term at position 0 of every document, so that those without any other are in the index.
START = -1


def split_words(text: Column) -> Column:
    """The words of a text from position 1 on. Position 0 is empty, and so may the last one be."""
    return F.split(F.concat(F.lit(" "), F.coalesce(text, F.lit(""))), BREAK)


def lower_ascii(word: Column) -> Column:
    """``word`` with only A-Z in lower case."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)) \
        .otherwise(F.translate(word, UPPER, LOWER))


class PassageIndex:
    """Postings of documents for the terms of some items.

    ``stored`` writes a table and reads it back, as :func:`tidemark.llm.common.scratch` gives it.
    Small tables are broadcast by Spark, which knows their size from the files; larger ones are
    joined by a shuffle.
    """

    def __init__(self, docs: DataFrame, doc_id: str, doc_text: str, items: DataFrame, item_id: str,
                 item_text: str, window: int, stored: Callable[[DataFrame], DataFrame]):
        self.window, self.stored = window, stored
        words = F.filter(F.transform(split_words(F.col(item_text)), lower_ascii), lambda w: w != "")
        self.items = stored(items.select(
            F.monotonically_increasing_id().alias("item"), F.col(item_id).alias("item_id"),
            words.alias("words")).filter(F.size("words") > 0))
        spoken = self.items.select("item", F.size("words").alias("length"),
                                   F.posexplode("words").alias("at", "word"))
        terms = stored(spoken.select("word").distinct()
                       .withColumn("term", F.monotonically_increasing_id())
                       .union(items.sparkSession.createDataFrame([("", START)], "word string, term long")))
        self.spoken = stored(spoken.join(terms, "word").drop("word"))
        split = docs.select(F.monotonically_increasing_id().alias("doc"), F.col(doc_id).alias("doc_id"),
                            split_words(F.col(doc_text)).alias("words"))
        ends_empty = (F.size("words") > 1) & (F.element_at("words", -1) == "")
        places = split.select("doc", "doc_id", (F.size("words") - 1 - ends_empty.cast("int")).alias("n_words"),
                              F.posexplode("words").alias("pos", "word")) \
            .filter((F.col("word") != "") | (F.col("pos") == 0))
        index = stored(places.withColumn("word", lower_ascii(F.col("word"))).join(terms, "word").drop("word"))
        self.documents = index.filter(F.col("term") == START).select("doc", "doc_id", "n_words")
        self.postings = index.filter(F.col("term") != START).select("doc", "term", "pos")
        self.anchors = stored(self.rarest_terms())

    def rarest_terms(self, most: int = 3) -> DataFrame:
        """For every window of an item its ``most`` rarest places, rarest first: ``item`` and
        ``rare``, an array of (n, at, term). A window of fewer terms repeats its last one."""
        counts = self.postings.groupBy("term").agg(F.count("*").alias("n"))
        ahead = Window.partitionBy("item").orderBy("at").rowsBetween(0, self.window - 1)
        rare = self.spoken.join(counts, "term").withColumn(
            "rare", F.sort_array(F.collect_list(F.struct("n", "at", "term")).over(ahead)))
        # A term that no document holds has no count; the windows around it are cut short.
        whole = F.size("rare") == F.least("length", F.lit(self.window))
        unbroken = F.array_max("rare.at") - F.array_min("rare.at") == F.size("rare") - 1
        places = [F.coalesce(F.get("rare", F.lit(i)), F.element_at("rare", -1)) for i in range(most)]
        return rare.filter(whole & unbroken).select("item", F.array(*places).alias("rare")).distinct()

    def alignments(self, terms: int, slop: int = 0) -> DataFrame:
        """``doc``, ``item`` and ``shift`` (place in the document less place in the item) where
        the ``terms`` rarest terms of a window stand at most ``slop`` words from their places."""
        anchors = self.anchors.select("item", F.slice("rare", 1, terms).alias("rare")).distinct()
        found = self.postings.join(anchors, self.postings["term"] == anchors["rare"][0]["term"]) \
            .select("doc", "item", "rare", (F.col("pos") - F.col("rare")[0]["at"]).alias("shift"))
        width = 2 * slop + 1
        for i in range(1, terms):
            # Postings are met in buckets as wide as the slop, however often a term stands in a text.
            wanted = F.col("shift") + F.col("rare")[i]["at"]
            buckets = F.array_distinct(F.array(*[F.floor((wanted + s) / width) for s in (-slop, slop)]))
            used = self.anchors.select(F.col("rare")[i]["term"].alias("term")).distinct()
            others = self.postings.join(used, "term", "left_semi") \
                .withColumn("bucket", F.floor(F.col("pos") / width))
            found = found.withColumns({"wanted": wanted, "term": F.col("rare")[i]["term"],
                                       "bucket": F.explode(buckets)}) \
                .join(others, ["doc", "term", "bucket"]).filter(F.abs(F.col("pos") - F.col("wanted")) <= slop) \
                .select("doc", "item", "rare", "shift").distinct()
        return found.select("doc", "item", "shift").distinct()

    def exact_matches(self) -> DataFrame:
        """The longest runs of words that hold one or more whole windows of an item: ``doc``,
        ``item``, ``first`` (position in the document, from 1) and ``n`` words."""
        probes = self.alignments(2).join(self.spoken, "item") \
            .withColumn("pos", F.col("shift") + F.col("at"))
        same = probes.join(self.postings, ["doc", "term", "pos"])
        alignment = ["doc", "item", "shift"]
        run = F.col("at") - F.row_number().over(Window.partitionBy(*alignment).orderBy("at"))
        return same.withColumn("run", run).groupBy(*alignment, "run", "length") \
            .agg(F.min("pos").alias("first"), F.count("*").alias("n")) \
            .filter(F.col("n") >= F.least("length", F.lit(self.window))).select("doc", "item", "first", "n")

    def near_matches(self, slop: int = 5) -> DataFrame:
        """``doc`` and ``item`` where the three rarest terms of a window stand near their places."""
        return self.alignments(3, slop).select("doc", "item").distinct()


def find_passages(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", doc_text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", window: int = 10) -> DataFrame:
    """Where documents repeat ``window`` or more consecutive words of an item.

    One row per longest run: ``doc_id``, ``item_id``, ``first`` (the run's first word in the
    document, from 1) and ``n`` (its words). An item of fewer words matches as a whole. A null
    text has no words.
    """
    with scratch(docs.sparkSession, "passages") as stored:
        index = PassageIndex(docs, doc_id, doc_text, items, item_id, item_text, window, stored)
        return checkpointed(index.exact_matches().join(index.documents, "doc")
                            .join(index.items, "item").select("doc_id", "item_id", "first", "n"))


def judge_contamination(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id",
                        doc_text: str = "text", item_id: str = "item_id", item_text: str = "text",
                        window: int = 10, slop: int = 5) -> DataFrame:
    """One row per document with what it shares with the items.

    ``n_hit`` of its ``n_words`` words lie in a window of an item. ``n_items`` counts the items
    with such windows and ``items_sha256`` is a digest of their ids, sorted as strings and joined
    by commas. ``n_near_items`` counts those of which a window's rarest terms stand near their
    places, which finds edited copies too. Items with a null id hit, but aren't counted.
    """
    with scratch(docs.sparkSession, "contamination") as stored:
        index = PassageIndex(docs, doc_id, doc_text, items, item_id, item_text, window, stored)
        matches = stored(index.exact_matches())
        names = index.items.select("item", F.col("item_id").cast("string").alias("item_id"))
        words = matches.select("doc", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)).alias("pos")) \
            .distinct().groupBy("doc").agg(F.count("*").alias("n_hit"))
        hit = matches.select("doc", "item").distinct().join(names, "item").groupBy("doc") \
            .agg(F.sort_array(F.collect_set("item_id")).alias("ids"))
        near = index.near_matches(slop).join(names, "item").groupBy("doc") \
            .agg(F.count_distinct("item_id").alias("n_near_items"))
        ids = F.coalesce("ids", F.array().cast("array<string>"))
        return checkpointed(index.documents.join(words, "doc", "left").join(hit, "doc", "left")
                            .join(near, "doc", "left").select(
            "doc_id", F.col("n_words").cast("long").alias("n_words"),
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
            F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"),
            F.col("n_hit").isNotNull().alias("contaminated"),
            F.coalesce("n_near_items", F.lit(0)).alias("n_near_items")))


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages of ten words or more in every document."""
    return judge_contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
