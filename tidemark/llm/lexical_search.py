"""Ranked search of documents by the words of many items at once.

A document is reduced to its bag: how often it holds each term of the items, and a number ``m``
for its length. Documents with equal bags form a class, which is scored once. The best classes of
an item are expanded to their documents at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark.llm.common import checkpointed, read_table, scratch

if TYPE_CHECKING:
    import numpy as np

#: Characters of items that are searched for together. Their terms go to every task.
ITEMS_SIZE = 1 << 25
#: Classes and items that are multiplied at once.
CLASSES, ITEMS = 512, 256
#: ASCII letters count in lower case, digits as they are, and every other ASCII character is a gap.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Null ids come after all others.
LAST = (1 << 63) - 1


def split_terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


def bags(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``id``, ``n`` (all terms of the document) and ``bag``: the places of its terms in the
    vocabulary in ascending order and then their counts, as unsigned 32-bit integers."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        place = shared.value.get
        for batch in batches:
            sizes, packed = [], []
            for text in batch.column(1):
                terms = split_terms(text.as_py())
                known = np.fromiter((x for x in map(place, terms) if x is not None), "u4")
                packed.append(np.concatenate(np.unique(known, return_counts=True)).astype("<u4").tobytes())
                sizes.append(len(terms))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(packed, pa.binary())],
                names=["id", "n", "bag"])

    return docs.mapInArrow(run, "id long, n long, bag binary")


def document_counts(classes: DataFrame, terms: int) -> np.ndarray:
    """For each term the number of documents that hold it, from one partial count for each task."""
    import numpy as np

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        total = np.zeros(terms, "i8")
        for batch in batches:
            for bag, members in zip(batch.column(0), batch.column(1).to_numpy()):
                places = np.frombuffer(bag.as_py(), "<u4")
                total[places[:len(places) // 2]] += members
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["term", "df"])

    counts = np.zeros(terms, "i8")
    for term, df in classes.select("bag", "members").mapInArrow(run, "term long, df long") \
            .groupBy("term").agg(F.sum("df")).collect():
        counts[term] = df
    return counts


class ItemScorer:
    """Scores of classes for all items, with the best ``k`` classes of each item kept."""

    def __init__(self, items: list[np.ndarray], weights: np.ndarray, k: int):
        import numpy as np

        self.k, self.weights = k, weights
        self.groups = []
        for low in range(0, len(items), ITEMS):
            some = items[low:low + ITEMS]
            terms = np.unique(np.concatenate(some))
            # Doubles hold these sums exactly: a term adds less than a million times its weight.
            exact = max(weights[x].sum() for x in some) * 10 ** 6 < 1 << 53
            holds = np.zeros((len(terms), len(some)), "f8" if exact else "i8")
            for i, own in enumerate(some):
                holds[np.searchsorted(terms, own), i] = 1
            self.groups.append((low, terms, holds))
        self.best = [[] for _ in items]

    def add(self, keys: list, bags: list[bytes], lengths: np.ndarray, firsts: np.ndarray) -> None:
        """Score classes. ``keys`` are returned for the best, ``firsts`` are their least ids."""
        import numpy as np

        halves = [np.frombuffer(b, "<u4").astype("i8").reshape(2, -1) for b in bags]
        row = np.repeat(np.arange(len(bags)), [h.shape[1] for h in halves])
        term, tf = np.concatenate(halves, axis=1)
        worth = self.weights[term] * (10 ** 9 * tf // (1000 * tf + 8 * lengths[row]))
        for low, terms, holds in self.groups:
            column = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
            known = terms[column] == term
            matrix = np.zeros((len(bags), len(terms)), holds.dtype)
            matrix[row[known], column[known]] = worth[known]
            for i, scores in enumerate((matrix @ holds).astype("i8").T, low):
                best = self.best[i]
                near = np.flatnonzero(scores >= (-best[-1][0] if len(best) == self.k else 1))
                if len(near):
                    near = near[np.lexsort((firsts[near], -scores[near]))[:self.k]]
                    best += zip((-scores[near]).tolist(), firsts[near].tolist(), (keys[j] for j in near))
                    best.sort(key=lambda x: x[:2])
                    del best[self.k:]


def rank_documents(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", doc_text: str = "text",
                   item_id: str = "item_id", item_text: str = "text", k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each row of ``items``.

    Returns the item's id, ``rank`` from 1, the document's id and ``score``. Equal scores go by
    ascending id (a long), nulls last. A null text has no terms, and items without any have no
    results. Repeated rows are ranked one by one. Rare terms weigh more, and repeats of a term in
    a document add less and less, the less the longer it is.
    """
    size = items.agg(F.sum(F.length(item_text))).head()[0] or 0
    parts = -(-size // ITEMS_SIZE) or 1
    with scratch(docs.sparkSession, "bags") as stored:
        texts = stored(items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")))
        found = []
        for part in range(parts):  # more than one only for items too many to broadcast together
            some = texts.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
            found.append(stored(_rank(docs.select(F.col(doc_id).cast("long").alias("id"), F.col(doc_text)),
                                      some, texts.schema["item_id"].dataType.simpleString(), k, stored)))
        result = found[0]
        for more in found[1:]:
            result = result.union(more)
        return checkpointed(result.select(F.col("item_id").alias(item_id), "rank",
                                          F.col("id").alias(doc_id), "score"))


def _rank(docs: DataFrame, items: list, id_type: str, k: int, stored) -> DataFrame:
    import numpy as np

    spark = docs.sparkSession
    terms = [sorted(set(split_terms(text))) for _, text in items]
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(items)],
                                  f"item int, item_id {id_type}")
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*terms)))}
    asked = [i for i, own in enumerate(terms) if own]
    places = [np.array([vocabulary[t] for t in terms[i]]) for i in asked]
    bagged = stored(bags(docs, vocabulary))
    count, total = bagged.filter("n > 0").agg(F.count("*"), F.sum("n")).head()
    length = F.expr(f"10 + (90 * n * {count}L) div {total or 1}L")
    members = bagged.filter(F.octet_length("bag") > 0).select("id", length.alias("m"), "bag") \
        .withColumn("hash", F.xxhash64("m", "bag"))
    # Rows meet by the hash and are compared by the whole bag.
    classes = stored(members.groupBy("hash", "m", "bag").agg(
        F.count("*").alias("members"), F.coalesce(F.min("id"), F.lit(LAST)).alias("first")))
    held = document_counts(classes, len(vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * df + 1))) for df in held.tolist()], "i8")
    shared = spark.sparkContext.broadcast((places, weights))

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        scorer = ItemScorer(*shared.value, k) if shared.value[0] else None
        for whole in batches:
            for low in range(0, whole.num_rows if scorer else 0, CLASSES):
                batch = whole.slice(low, CLASSES)
                hashes, lengths, bag, firsts = (batch.column(i) for i in range(4))
                bag = bag.to_pylist()
                scorer.add(list(zip(hashes.to_pylist(), lengths.to_pylist(), bag)), bag,
                           lengths.to_numpy(), firsts.to_numpy())
        yield pa.RecordBatch.from_pylist([
            {"item": asked[i], "score": -score, "first": first, "hash": key[0], "m": key[1], "bag": key[2]}
            for i, best in enumerate(scorer.best if scorer else ()) for score, first, key in best], schema)

    scored = "item int, score long, first long, hash long, m long, bag binary"
    schema = to_arrow_schema(T.StructType.fromDDL(scored))
    best = Window.partitionBy("item").orderBy(F.desc("score"), "first")
    top = stored(classes.select("hash", "m", "bag", "first").mapInArrow(run, scored)
        .withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return members.join(top, ["hash", "m", "bag"]).select("item", "score", "id") \
        .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k) \
        .join(names, "item")


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 documents that best match the words of each benchmark item."""
    return rank_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
