"""Nearest vectors by Euclidean distance with one vantage-point tree per shard.

A tree node splits its vectors by their distance to one of them, the vantage
point.  By the triangle inequality a query can pass over a half that lies
farther from it than its worst neighbour so far.  Multiplying that bound by a
factor above one passes over more and may miss some; factor one is exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAF = 128


def distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """All distances in double precision, from the differences of the coordinates."""
    out = np.empty((len(queries), len(points)))
    step = max(1, 2_000_000 // max(1, points.size))
    for i in range(0, len(queries), step):
        out[i : i + step] = np.sqrt(np.square(queries[i : i + step, None] - points[None]).sum(-1))
    return out


class Tree:
    """A vantage-point tree over the rows of ``points`` with their ``ids``."""

    def __init__(self, points: np.ndarray, ids: np.ndarray):
        self.points, self.ids = points, ids
        self.root = self._split(np.arange(len(ids)))

    def _split(self, rows: np.ndarray) -> tuple | np.ndarray:
        if len(rows) <= LEAF:
            return rows
        vantage = rows[len(rows) // 2]
        far = distances(self.points[vantage][None], self.points[rows])[0]
        order, half = np.lexsort((self.ids[rows], far)), len(rows) // 2
        inner, outer = order[:half], order[half:]
        return vantage, far[inner[-1]], far[outer[0]], self._split(rows[inner]), self._split(rows[outer])

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest to each query but its ``own`` id; -1 where there are fewer."""
        ids, best = np.full((len(queries), k), -1), np.full((len(queries), k), np.inf)

        def visit(node, asked: np.ndarray) -> None:
            if not len(asked):
                return
            if isinstance(node, np.ndarray):
                near = distances(queries[asked], self.points[node])
                found = np.broadcast_to(self.ids[node], near.shape)
                near = np.where(found == own[asked, None], np.inf, near)
                both = np.concatenate([best[asked], near], 1), np.concatenate([ids[asked], found], 1)
                order = np.lexsort((both[1], both[0]), axis=1)[:, :k]
                best[asked] = np.take_along_axis(both[0], order, 1)
                ids[asked] = np.take_along_axis(both[1], order, 1)
                return
            vantage, inner_end, outer_start, inner, outer = node
            far = distances(queries[asked], self.points[vantage][None])[:, 0]
            inside = far <= (inner_end + outer_start) / 2
            visit(inner, asked[inside])
            visit(outer, asked[~inside])
            worst = best[asked, -1]
            visit(outer, asked[inside & ((outer_start - far) * factor <= worst)])
            visit(inner, asked[~inside & ((far - inner_end) * factor <= worst)])

        if len(self.ids):
            visit(self.root, np.arange(len(queries)))
        return np.where(np.isinf(best), -1, ids), best


def nearest_neighbours(
    vectors: DataFrame, is_query, k: int = 10, factor: float = 1.5, shard_rows: int = 4096, block_queries: int = 4096
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found for each row where ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Every other row of the same number of dimensions is a candidate; equal distances go by the
    smaller id.  Rows with a null id, and vectors that are null, empty, zero or hold a null
    or non-finite component, take no part.  An empty table gives no rows.  Shards and
    blocks of queries bound what one task holds.
    """
    v = F.col("embedding").cast("array<double>")
    usable = (
        F.col("vec_id").isNotNull()
        & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        & F.exists(v, lambda x: x != 0)
    )
    rows = vectors.select("vec_id", v.alias("v"), is_query.alias("asks")).filter(usable)
    total = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = (max(1, -(-n // most)) for n, most in zip(total, (shard_rows, block_queries), strict=True))
    rows = rows.withColumn("dim", F.size("v"))
    # Both sides need cells of one type: equal numbers of other types go to other partitions.
    part = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int")
    points = rows.withColumns({"shard": part, "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))})
    queries = rows.filter("asks").withColumns({"shard": F.explode(F.sequence(F.lit(0), F.lit(shards - 1))), "block": block})

    def search(asked: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or shard.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids = shard["vec_id"].to_numpy()
        tree = Tree(np.stack(shard["v"]), ids)
        own = asked["vec_id"].to_numpy()
        found, near = tree.search(np.stack(asked["v"]), own, k, factor)
        table = pd.DataFrame({"query_id": np.repeat(own, k), "vec_id": found.ravel(), "score": near.ravel()})
        return table[np.isfinite(table["score"])]

    cells = ("dim", "shard", "block")
    found = queries.groupBy(*cells).cogroup(points.groupBy(*cells)).applyInPandas(
        search, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
