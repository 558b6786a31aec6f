"""Nearest vectors by cosine, with a vantage-point tree for each shard of the candidates."""

from __future__ import annotations

import math
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import read_table

if TYPE_CHECKING:
    import numpy as np
    import pyarrow as pa

#: Vectors a tree holds on average, and queries that one task searches it for.
SHARD_ROWS = 25_000
BLOCK_QUERIES = 10_000
LEAF = 512
#: Cosines from a matrix product differ from the exact ones by less than this.
ROUNDING = 1e-12


class VantageTree:
    """A tree over vectors on the unit sphere, where near means a large cosine.

    A node splits its vectors by their distance to one of them, the vantage point, at the median.
    By the triangle inequality no vector on one side is nearer to a query than the gap between
    the query's own distance and the median. ``relax`` scales the distance that the gap is held
    against: 1 finds exactly the nearest, less skips more of the tree.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        import numpy as np

        self.ids, self.vectors = ids, vectors
        self.norms = np.sqrt((vectors * vectors).sum(1))
        self.unit = vectors / self.norms[:, None]
        self.root = self.split(np.arange(len(ids)))

    def split(self, rows: np.ndarray) -> tuple:
        import numpy as np

        if len(rows) > LEAF:
            point = self.unit[rows[len(rows) // 2]]
            away = distance(self.unit[rows] @ point)
            radius = float(np.median(away))
            inside = away <= radius
            if not inside.all():
                return point, radius, self.split(rows[inside]), self.split(rows[~inside])
        return (rows,)

    def search(self, ids: np.ndarray, vectors: np.ndarray, k: int, relax: float) -> tuple:
        """Scores and ids of the ``k`` nearest vectors for each query, best first.

        Places without a vector have score -inf. A vector with the query's id is left out.
        """
        import numpy as np

        norms = np.sqrt((vectors * vectors).sum(1))
        unit = vectors / norms[:, None]
        scores = np.full((len(ids), k), -np.inf)
        found = np.full((len(ids), k), np.iinfo("i8").max)

        def look(rows: np.ndarray, q: np.ndarray) -> None:
            near = unit[q] @ self.unit[rows].T
            near[ids[q][:, None] == self.ids[rows]] = -np.inf
            least = scores[q, -1]
            if len(rows) > k:
                least = np.maximum(least, np.partition(near, -k, axis=1)[:, -k])
            a, b = np.nonzero((near >= least[:, None] - ROUNDING) & np.isfinite(near))
            a, b = q[a], rows[b]
            exact = np.concatenate([np.empty(0), *(
                (vectors[a[i:i + 65536]] * self.vectors[b[i:i + 65536]]).sum(1)
                for i in range(0, len(a), 65536))]) / (norms[a] * self.norms[b])
            of = np.concatenate([np.repeat(q, k), a])
            score = np.concatenate([scores[q].ravel(), exact])
            name = np.concatenate([found[q].ravel(), self.ids[b]])
            order = np.lexsort((name, -score, of))
            of = of[order]
            rank = np.arange(len(of)) - np.searchsorted(of, of)
            top = order[rank < k]
            scores[q], found[q] = score[top].reshape(-1, k), name[top].reshape(-1, k)

        def visit(node: tuple, q: np.ndarray) -> None:
            if not len(q):
                return
            if len(node) == 1:
                return look(node[0], q)
            point, radius, inner, outer = node
            away = distance(unit[q] @ point)
            near = away <= radius
            visit(inner, q[near])
            visit(outer, q[~near])
            reach = relax * distance(scores[q, -1]) + 1e-7
            reach[np.isinf(scores[q, -1])] = np.inf
            visit(outer, q[near & (radius - away <= reach)])
            visit(inner, q[~near & (away - radius <= reach)])

        visit(self.root, np.arange(len(ids)))
        return scores, found


def distance(cosine: np.ndarray) -> np.ndarray:
    """The straight distance of two points on the unit sphere."""
    import numpy as np

    return np.sqrt(np.maximum(0, 2 - 2 * np.maximum(cosine, -1)))


def nearest_vectors(candidates: DataFrame, queries: DataFrame, id_col: str, vector_col: str,
                    k: int = 5, relax: float = 1.0) -> DataFrame:
    """The ``k`` nearest candidates of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``score`` is the cosine in double precision; ties go to the smaller id. Vectors that are
    null, zero or hold a null or non-finite number take no part, and a query only meets vectors
    of its own length. Rows with a null id take no part either. Of several query rows with one
    id, the smallest vector is searched.

    Each shard of candidates meets each block of queries in one task, whose size both bound.
    """
    def usable(df: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        fine = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf)) \
            & F.exists("vector", lambda x: x != 0)
        return df.select(F.col(id_col).alias("id"), vector.alias("vector")) \
            .filter(F.col("id").isNotNull() & fine)

    rows = usable(candidates)
    asked = usable(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return df.withColumns({
            "length": F.size("vector"), own: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int"),
            other: F.explode(F.sequence(F.lit(0), F.lit(m - 1)))}).groupBy("length", "shard", "block")

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        import numpy as np
        import pyarrow as pa

        names = ["query_id", "vec_id", "score"]
        if not (rows.num_rows and asked.num_rows):
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names)
        (a, x), (b, y) = ((t["id"].to_numpy(), np.stack([
            t["vector"].combine_chunks().flatten().to_numpy()]).reshape(t.num_rows, -1))
            for t in (rows, asked))
        scores, found = VantageTree(a, x).search(b, y, k, relax)
        real = np.isfinite(scores)
        return pa.table([np.repeat(b, k).reshape(-1, k)[real], found[real], scores[real]], names)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return dealt(rows, "shard", shards, "block", blocks) \
        .cogroup(dealt(asked, "block", blocks, "shard", shards)) \
        .applyInArrow(search, "query_id long, vec_id long, score double") \
        .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str, every: int = 50) -> DataFrame:
    """The 5 nearest embeddings of each one whose id is a multiple of 50, among all others."""
    rows = read_table(spark, base_dir, "embeddings")
    vector = next(f.name for f in rows.schema.fields if f.dataType.typeName() == "array")
    return nearest_vectors(rows, rows.filter(F.col("vec_id") % every == 0), "vec_id", vector)
