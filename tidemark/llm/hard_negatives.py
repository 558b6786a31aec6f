"""Hard negatives for contrastive training: near rows of another label, but not too near.

Vectors lie in shards of bounded size. In each, an inverted multi-index cuts the vectors into two
halves and groups them by the nearest codeword of either half. The best score a cell can hold is
bounded by the scores of its two codewords and by how far its vectors lie from them. Cells are
visited from the highest bound down, until no other can change the answer, so that it is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import heappop, heappush
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import checkpointed

if TYPE_CHECKING:
    import numpy as np

SHARD_ROWS = 50_000
#: Codewords of each half, and vectors they are fitted on (about; the choice only affects speed).
CODES, SAMPLE = 32, 20_000
#: Vectors scored at once by the first step of a search; each step doubles it.
FIRST_ROWS = 1024


def fit_codebook(vectors: np.ndarray, codes: int = CODES, rounds: int = 8) -> np.ndarray:
    """Cluster centres of ``vectors`` by k-means, at most one for each distinct vector."""
    import numpy as np

    distinct = np.unique(vectors, axis=0)
    centres = distinct[np.random.default_rng(0).permutation(len(distinct))[:codes]].astype("f8")
    for _ in range(rounds):
        nearest = nearest_code(vectors, centres)
        members = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        centres[members > 0] = sums[members > 0] / members[members > 0, None]
    return centres


def nearest_code(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    import numpy as np

    return np.argmax(vectors @ centres.T - (centres * centres).sum(1) / 2, axis=1)


class MultiIndex:
    """Integer vectors by the pair of codewords that their halves are nearest to."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray,
                 books: tuple[np.ndarray, np.ndarray]):
        import numpy as np

        self.middle, self.books = books[0].shape[1], books
        halves = vectors[:, :self.middle], vectors[:, self.middle:]
        codes = [nearest_code(half, book) for half, book in zip(halves, books)]
        self.radii = []
        for half, book, code in zip(halves, books, codes):
            away = np.sqrt(((half - book[code]) ** 2).sum(1))
            radius = np.full(len(book), -np.inf)  # a codeword without vectors comes last
            np.maximum.at(radius, code, away)
            self.radii.append(radius)
        cell = codes[0] * len(books[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1)).tolist()

    def cells(self, query: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Bound, first and last place of each cell that holds vectors, from the highest bound down.

        Both halves are sorted by their own bounds. A heap holds the next pairs of either order.
        """
        import numpy as np

        bounds, orders = [], []
        for half, book, radius in zip((query[:self.middle], query[self.middle:]), self.books, self.radii):
            length = math.sqrt(half @ half)
            bound = np.where(np.isinf(radius), -np.inf, book @ half + length * np.maximum(radius, 0))
            order = np.argsort(-bound)
            order = order[~np.isinf(bound[order])]
            bounds.append((bound[order] + 1e-6 * (1 + np.abs(bound[order]))).tolist())
            orders.append(order.tolist())
        (a, b), (left, right), wide = bounds, orders, len(self.books[1])
        heap = [(-a[0] - b[0], 0, 0)] if a and b else []
        while heap:
            bound, i, j = heappop(heap)
            if i + 1 < len(a) and j == 0:
                heappush(heap, (-a[i + 1] - b[0], i + 1, 0))
            if j + 1 < len(b):
                heappush(heap, (-a[i] - b[j + 1], i, j + 1))
            cell = left[i] * wide + right[j]
            if self.starts[cell] < self.starts[cell + 1]:
                yield -bound, self.starts[cell], self.starts[cell + 1]

    def search(self, query_id: int, label: int, query: np.ndarray, same: bool,
               windows: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores the ids and scores of the first ``k`` rows in it.

        Rows have the query's label or, if not ``same``, another one. The highest score comes
        first, then the smallest id. A window is certified once no cell ahead can hold a better
        row than its last one, or any row of it at all.
        """
        import numpy as np

        best = [(np.empty(0, "i8"), np.empty(0, "i8"))] * len(windows)
        open_windows, ahead = list(range(len(windows))), self.cells(query)
        upcoming, wanted = next(ahead, None), FIRST_ROWS
        while upcoming and open_windows:
            spans, size = [], 0
            while upcoming and size < wanted:
                spans.append(upcoming[1:])
                size += upcoming[2] - upcoming[1]
                upcoming = next(ahead, None)
            wanted *= 2
            rows = np.concatenate([np.arange(a, b) for a, b in spans])
            rows = rows[((self.labels[rows] == label) == same) & (self.ids[rows] != query_id)]
            scores = (self.vectors[rows] @ query).astype("i8")
            for w in list(open_windows):
                low, high = windows[w]
                inside = (scores >= low) & (scores <= high)
                ids = np.concatenate([best[w][0], self.ids[rows[inside]]])
                found = np.concatenate([best[w][1], scores[inside]])
                first = np.lexsort((ids, -found))[:k]
                best[w] = ids[first], found[first]
                least = max(low, int(found[first[-1]])) if len(first) == k else low
                if upcoming and upcoming[0] < least:
                    open_windows.remove(w)
        return best


def search_shards(rows: DataFrame, queries: DataFrame, same: bool, k: int, shards: int,
                  books: dict[int, tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """``id``, ``tag``, ``found``, ``score`` and ``rank`` of the first ``k`` rows in every window.

    ``rows`` and ``queries`` have ``id``, ``label`` and ``vector``; queries also have ``windows``,
    an array of (tag, low, high). A shard's index is built once, and the queries stream past it.
    """
    shared = rows.sparkSession.sparkContext.broadcast(books)
    windows = "array<struct<tag:bigint,low:bigint,high:bigint>>"
    key = ["width", "shard"]
    number = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    together = rows.select(F.size("vector").alias("width"), number.alias("shard"), F.lit(False).alias("asks"),
                           "id", "label", "vector", F.lit(None).cast(windows).alias("windows")) \
        .unionByName(queries.select(
            F.size("vector").alias("width"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
            F.lit(True).alias("asks"), "id", "label", "vector", F.col("windows").cast(windows)))

    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        shard, held, index = None, [], None
        for batch in batches:
            place = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype("i8") for i in range(3)])
            cuts = np.flatnonzero((place[:, 1:] != place[:, :-1]).any(0)) + 1
            for low, high in zip([0, *cuts], [*cuts, batch.num_rows]):
                if low == high:
                    continue
                part, (width, own, asks) = batch.slice(low, high - low), place[:, low].tolist()
                if (width, own) != shard:
                    shard, held, index = (width, own), [], None
                ids, labels = (part.column(i).to_numpy() for i in (3, 4))
                vectors = part.column(5).flatten().to_numpy().astype("f8").reshape(-1, width)
                if not asks:
                    held.append((ids, labels, vectors))
                    continue
                if held:
                    index, held = MultiIndex(*map(np.concatenate, zip(*held)), shared.value[width]), []
                if index is None:
                    continue
                out = []
                for i, wanted in enumerate(part.column(6).to_pylist()):
                    best = index.search(ids[i], labels[i], vectors[i], same,
                                        [(w["low"], w["high"]) for w in wanted], k)
                    for w, (found, scores) in zip(wanted, best):
                        out += [(ids[i], w["tag"], f, s) for f, s in zip(found, scores)]
                columns = np.array(out, "i8").reshape(-1, 4).T
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "tag", "found", "score"])

    order = Window.partitionBy("id", "tag").orderBy(F.desc("score"), "found")
    return together.repartition(shards, *key).sortWithinPartitions(*key, "asks") \
        .mapInArrow(run, "id long, tag long, found long, score long") \
        .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(df: DataFrame, anchors: DataFrame, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label", positives: int = 5,
                        negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor its nearest rows of the same label, and for each of those hard negatives.

    Components are multiplied by ``scale`` and rounded down, and a score is the inner product of
    such vectors. The positives of an anchor are the ``positives`` rows of its label with the
    highest scores. Negatives have another label and ``low`` to ``high`` percent of the positive's
    score; the first ``negatives`` are returned with their ``rank``. Equal scores go by ascending
    id. A pair with no such rows is left out.

    Rows with a null id or label, or with a null, missing, NaN or infinite component, take no
    part. Vectors only meet others of their length. Of several anchors with one id, the one of
    the smallest label and vector counts, and no row with an anchor's id is found for it.
    """
    import numpy as np

    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        fine = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
        return rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                           vector.alias("vector")) \
            .filter(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 1) & fine) \
            .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("int")))

    rows = usable(df)
    asked = usable(anchors).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("x")).select("id", "x.*")
    widths = {r["width"]: r["count"] for r in rows.groupBy(F.size("vector").alias("width")).count().collect()}
    count = sum(widths.values())
    part = min(1.0, SAMPLE / max(count, 1))
    sampled: dict[int, list] = {}
    for r in rows.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 40)) < int(part * (1 << 40))).select("vector").collect():
        sampled.setdefault(len(r[0]), []).append(r[0])
    books = {}
    for width in widths:
        some = np.array(sampled.get(width, [[0] * width]), "f8")
        books[width] = fit_codebook(some[:, :width // 2]), fit_codebook(some[:, width // 2:])
    shards = max(1, -(-count // SHARD_ROWS))

    whole = F.array(F.struct(F.lit(0).alias("tag"), F.lit(-(1 << 62)).alias("low"), F.lit(1 << 62).alias("high")))
    near = checkpointed(search_shards(rows, asked.withColumn("windows", whole), True, positives, shards, books)
                        .select("id", F.col("found").alias("positive_id"), F.col("score").alias("positive_score")))
    window = F.struct(F.col("positive_id").alias("tag"),
                      F.expr(f"-floor(-{low} * positive_score / 100)").alias("low"),
                      F.expr(f"floor({high} * positive_score / 100)").alias("high"))
    wanted = near.filter("positive_score >= 0").groupBy("id").agg(F.collect_list(window).alias("windows"))
    found = search_shards(rows, asked.join(wanted, "id"), False, negatives, shards, books) \
        .withColumnsRenamed({"tag": "positive_id", "found": "negative_id", "score": "negative_score"})
    return found.join(near, ["id", "positive_id"]).select(
        F.col("id").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")
