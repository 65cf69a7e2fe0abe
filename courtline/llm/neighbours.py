"""Nearest neighbours by a vantage-point tree for each shard of the vectors.

A tree node splits its points by their distance from one of them, the vantage
point.  With the distance of a query from that point, the triangle inequality
bounds how near either half can be.  A half is skipped if its bound, times a
factor, is beyond the worst neighbour found so far: factor one is exact, a
larger one skips more and may miss some.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.common import table

LEAF = 256
NOBODY = np.iinfo(np.int64).max


def _distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    out = np.empty((len(queries), len(points)))
    step = max(1, (1 << 21) // max(1, points.size))
    for i in range(0, len(queries), step):
        out[i : i + step] = np.sqrt(np.square(queries[i : i + step, None] - points).sum(-1))
    return out


class VantageTree:
    """A tree over the rows of ``points``, named by ``ids``."""

    def __init__(self, ids: np.ndarray, points: np.ndarray) -> None:
        self.ids, self.points = ids, points
        self.root = self._build(np.argsort(ids, kind="stable"))

    def _build(self, rows: np.ndarray):
        if len(rows) <= LEAF:
            return rows
        vantage = rows[len(rows) // 2]
        away = _distances(self.points[vantage : vantage + 1], self.points[rows])[0]
        order = np.argsort(away, kind="stable")
        halves = [(away[h[0]], away[h[-1]], self._build(rows[h])) for h in np.array_split(order, 2)]
        return vantage, halves

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, factor: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Distances and ids of the ``k`` nearest rows to each query but itself; ties to smaller ids."""
        best, names = np.full((len(queries), k), np.inf), np.full((len(queries), k), NOBODY)
        todo = [(self.root, np.arange(len(queries)), np.zeros(len(queries)))]
        while todo:
            node, who, bound = todo.pop()
            who = who[bound * factor * (1 - 1e-12) <= best[who, -1]]
            if not len(who):
                continue
            if isinstance(node, np.ndarray):
                found = _distances(queries[who], self.points[node])
                found[ids[who, None] == self.ids[node]] = np.inf
                both = np.hstack((best[who], found))
                names_ = np.where(np.isinf(both), NOBODY, np.hstack((names[who], np.broadcast_to(self.ids[node], found.shape))))
                order = np.lexsort((names_, both), axis=1)[:, :k]
                best[who], names[who] = np.take_along_axis(both, order, 1), np.take_along_axis(names_, order, 1)
                continue
            vantage, halves = node
            away = _distances(queries[who], self.points[vantage : vantage + 1])[:, 0]
            near, far = [np.maximum(0, np.maximum(lo - away, away - hi)) for lo, hi, _ in halves]
            first = near <= far  # the nearer half comes off the stack first
            for half, bounds, turn in ((1, far, first), (0, near, ~first), (1, far, ~first), (0, near, first)):
                todo.append((halves[half][2], who[turn], bounds[turn]))
        return best, names


def nearest(points: DataFrame, queries: DataFrame, k: int = 10, factor: float = 1.0, shard: int = 1 << 15, block: int = 1 << 12) -> DataFrame:
    """The ``k`` nearest rows of ``points`` to each row of ``queries``, by Euclidean distance.

    Both have ``vec_id`` and ``embedding``; a query is not its own neighbour.
    Points are dealt to trees of about ``shard`` rows and queries to blocks of
    about ``block``; one task searches one tree for one block, which bounds its
    memory.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``
    (the distance), ties to the smaller ``vec_id``.

    Vectors that are null, zero or hold a null or a non-finite number take no
    part, nor do rows without ``vec_id``.  Vectors are compared with those of
    their own length.  A repeated ``vec_id`` counts once.
    """

    def usable(df: DataFrame) -> DataFrame:
        x = df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("x"))
        return x.where(
            "vec_id is not null and exists(x, v -> v <> 0) and forall(x, v -> v is not null and not isnan(v) and abs(v) < double('inf'))"
        ).dropDuplicates(["vec_id"]).withColumn("dim", F.size("x"))

    points, queries = usable(points), usable(queries)
    shards, blocks = 1 + points.count() // shard, 1 + queries.count() // block
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = points.withColumn("shard", deal(shards)).withColumn("block", each(blocks))
    right = queries.withColumn("block", deal(blocks)).withColumn("shard", each(shards))

    def run(some: pa.Table, asked: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if some.num_rows and asked.num_rows:
            matrix = lambda t: t["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(t.num_rows, -1)
            ids = asked["vec_id"].to_numpy()
            away, names = VantageTree(some["vec_id"].to_numpy(), matrix(some)).search(ids, matrix(asked), k, factor)
            real = names != NOBODY
            out = [np.repeat(ids, k)[real.ravel()], names[real], away[real]]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), out, strict=True)))

    key = ("dim", "shard", "block")
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(run, "query_id long, vec_id long, score double")
    return found.withColumn("rank", F.expr("row_number() over (partition by query_id order by score, vec_id)")).where(
        F.col("rank") <= k
    ).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"), factor=1.1)
