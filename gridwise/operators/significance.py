"""Hot spots that chance can't explain.

The cells' counts are dealt anew to random cells, many times over.  The share of deals in
which a block would hold at least as many points as it does is its p-value.  A limit on
the expected share of false hot spots then tells which cells are hot.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridwise.operators import hotspot as hs
from gridwise.session import checkpoint_root

# With this many draws the error stays below a tenth of the true chance plus 0.00002.
DRAWS_AT_ONCE, BATCHES = 1 << 15, 1 << 8
FALSE_SHARE = 0.05


def random_sets(rng: np.random.Generator, n_sets: int, size: int, n: int) -> np.ndarray:
    """``size`` different numbers below ``n`` in every column, each set as likely as any other."""
    picked = np.empty((size, n_sets), np.int64)
    for row, top in enumerate(range(n - size, n)):
        pick = rng.integers(0, top + 1, n_sets)
        # A number that is taken already gives way to the newest one, which can't be.
        picked[row] = np.where((picked[:row] == pick).any(axis=0), top, pick)
    return picked


def chances(observed: DataFrame, counts: DataFrame, n_cells: int, seed: int = 0) -> DataFrame:
    """``(w, b, p_value)`` for each distinct ``(w, b)`` of ``observed``.

    ``p_value`` is the share of random sets of ``w`` cells that hold at least ``b`` points.
    Each task gets the distinct counts and the distinct sums, at most one of each per cell.
    Every batch of draws has its own seed, so reruns agree on any cluster.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    values = np.array(counts.groupBy("n").count().orderBy("n").collect(), np.int64).reshape(-1, 2)
    wanted = np.array(observed.select("w", "b").distinct().orderBy("w", "b").collect(), np.int64).reshape(-1, 2)

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.repeat(values[:, 0], values[:, 1])
        n_empty, reached = n_cells - len(held), np.zeros(len(wanted), np.int64)
        held = np.append(held, 0)
        for batch in (b for frame in batches for b in frame["id"]):
            for w in np.unique(wanted[:, 0]):
                cells = random_sets(np.random.default_rng([seed, batch, w]), DRAWS_AT_ONCE, w, n_cells)
                sums = np.sort(held[np.where(cells < n_empty, len(held) - 1, cells - n_empty)].sum(axis=0))
                rows = wanted[:, 0] == w
                reached[rows] += DRAWS_AT_ONCE - np.searchsorted(sums, wanted[rows, 1])
        yield pd.DataFrame({"w": wanted[:, 0], "b": wanted[:, 1], "reached": reached})

    drawn = counts.sparkSession.range(BATCHES).mapInPandas(draw, "w bigint, b bigint, reached bigint")
    return drawn.groupBy("w", "b").agg((F.sum("reached") / (DRAWS_AT_ONCE * BATCHES)).alias("p_value"))


def significant_cells(counts: DataFrame, cube: hs.Cube) -> DataFrame:
    """``(cx, cy, time_step, w, b, p_value, is_hot)`` of every cell of the cube.

    Of the cells marked hot, the expected share of false ones is at most 5%
    (Benjamini and Hochberg, 1995).
    """
    checkpoint_root(counts.sparkSession)
    cells = hs.all_cells(counts.sparkSession, cube).join(hs.neighbor_sums(counts, cube), ["cx", "cy", "time_step"], "left")
    cells = cells.select("cx", "cy", "time_step", hs.block_weight(cube).alias("w"), F.coalesce("b", F.lit(0)).cast("bigint").alias("b")).checkpoint()
    p_values = chances(cells, counts, cube.n_cells).checkpoint()
    # One row per distinct p-value, and there are no more of those than draws.
    ranked = cells.join(p_values, ["w", "b"]).groupBy("p_value").agg(F.count("*").alias("n"))
    ranked = ranked.withColumn("m", F.sum("n").over(Window.orderBy("p_value")))
    limit = ranked.where(F.col("p_value") <= FALSE_SHARE * F.col("m") / cube.n_cells).agg(F.max("p_value").alias("limit"))
    is_hot = F.coalesce(F.col("p_value") <= F.col("limit"), F.lit(False))
    return cells.join(p_values, ["w", "b"]).crossJoin(F.broadcast(limit)).select("cx", "cy", "time_step", "w", "b", "p_value", is_hot.alias("is_hot"))
