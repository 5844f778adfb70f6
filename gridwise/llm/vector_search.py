"""Exact top-k search by inner product, pruned dimension block by block.

Queries and candidates meet in tiles of bounded size.  In a tile the candidates
are held in columns, one array per dimension, and a query's scores grow by a
block of dimensions at a time.  What the dimensions still to come can add is at
most the product of the two vectors' remaining lengths, so candidates whose best
possible score is below the k-th best certain one are dropped, and only the
columns of those left are read on.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

EXACT = float(2**53)
DIMENSIONS_AT_ONCE = 16


def quantised(vector: str, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of every component; null unless all are finite numbers."""
    x = F.transform(vector, lambda v: v.cast("double"))
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf"))))
    return F.when(~F.coalesce(bad, F.lit(True)), F.transform(x, lambda v: F.floor(v * scale).cast("long")))


def columns_of(vectors: pd.Series, dimensions: int) -> np.ndarray:
    """Vectors as columns, one row per dimension; shorter ones end in zeros."""
    out = np.zeros((dimensions, len(vectors)), np.int64)
    for i, v in enumerate(vectors):
        out[: len(v), i] = v
    return out


class Candidates:
    """Vectors in vertical layout, with the length left after each block."""

    def __init__(self, ids: np.ndarray, columns: np.ndarray):
        self.ids, self.columns = ids, columns.astype(np.float64)
        self.blocks = range(0, len(columns), DIMENSIONS_AT_ONCE)
        self.lengths = [np.sqrt((self.columns[b:] ** 2).sum(axis=0)) for b in self.blocks]
        self.whole = columns

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best, ties to the smaller id."""
        alive = np.flatnonzero(self.ids != query_id)
        q = query.astype(np.float64)
        if not len(alive):
            return self.ids[alive], query[:0]
        if len(self.blocks) and np.sqrt(q @ q) * self.lengths[0].max() >= EXACT:
            # Too large for floating point to be exact: whole-number arithmetic.
            scores = query @ self.whole[:, alive]
        else:
            scores = np.zeros(len(alive))
            for n, start in enumerate(self.blocks):
                end = start + DIMENSIONS_AT_ONCE
                block = self.columns[start:end]
                scores += q[start:end] @ (block if len(alive) == block.shape[1] else block[:, alive])
                if n + 1 < len(self.blocks) and len(alive) > k:
                    rest = q[end:]
                    slack = np.sqrt(rest @ rest) * self.lengths[n + 1][alive] * (1 + 1e-9) + 1e-3
                    bar = np.partition(scores - slack, len(alive) - k)[len(alive) - k]
                    keep = scores + slack >= bar
                    alive, scores = alive[keep], scores[keep]
            scores = scores.astype(np.int64)
        if len(alive) > k:
            keep = scores >= np.partition(scores, len(alive) - k)[len(alive) - k]
            alive, scores = alive[keep], scores[keep]
        order = np.lexsort((self.ids[alive], -scores))[:k]
        return self.ids[alive[order]], scores[order]


def top_k(
    candidates: DataFrame, queries: DataFrame, key: str, vector: str, k: int = 10,
    tile_candidates: int = 4096, tile_queries: int = 2048,
) -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query.

    Both tables hold whole-number vectors (``quantised``) under a long ``key``.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties going
    to the smaller id; fewer rows if there are fewer candidates.  A candidate
    with the query's own id is left out.  Null vectors and null ids take no part,
    a shorter vector counts as ending in zeros, and scores must fit a long.
    Repeated ids are candidates in their own right.
    """
    def usable(df):
        return df.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v")).dropna()

    def tiles(df, size):
        return max(1, -(-df.count() // size))

    candidates, queries = usable(candidates), usable(queries)
    across, down = tiles(candidates, tile_candidates), tiles(queries, tile_queries)
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = candidates.select("id", "v", part(across).alias("across"), every(down).alias("down"))
    right = queries.select("id", "v", part(down).alias("down"), every(across).alias("across"))

    def search(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        dims = max((len(v) for s in (found.v, asked.v) for v in s), default=0)
        block = Candidates(found.id.to_numpy(), columns_of(found.v, dims))
        vectors = columns_of(asked.v, dims).T
        parts = [(q, *block.best(q, v, k)) for q, v in zip(asked.id, vectors, strict=True)]
        return pd.DataFrame({
            "query_id": np.repeat(asked.id.to_numpy(), [len(p[1]) for p in parts]),
            "vec_id": np.concatenate([p[1] for p in parts]) if parts else np.zeros(0, np.int64),
            "score": np.concatenate([p[2] for p in parts]) if parts else np.zeros(0, np.int64),
        })

    by_tile = ["across", "down"]
    best = left.groupBy(*by_tile).cogroup(right.groupBy(*by_tile)).applyInPandas(
        search, "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        best.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )
