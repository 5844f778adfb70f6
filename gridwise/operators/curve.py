"""Windows as ranges of the Hilbert key.

A square block of grid cells whose side is a power of two, aligned to its own size, is one
run of keys.  A window is cut into the fewest such blocks; blocks that follow each other
on the curve join into ranges.  Their number grows with the window's outline, not with its
area or with the points.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridwise.operators.tiling import HILBERT_ORDER, grid_cell

# Windows cut together; one as wide as the whole grid can have some 200,000 blocks.
WINDOWS_AT_ONCE = 16


def block_start(key: Column, level: Column) -> Column:
    """First key of the block with a side of ``2 ** level`` cells that holds ``key``."""
    return key - F.pmod(key, F.pow(F.lit(4), level).cast("bigint"))


def _cut(x0: np.ndarray, y0: np.ndarray, x1: np.ndarray, y1: np.ndarray) -> pd.DataFrame:
    """Aligned blocks that cover windows of grid cells: number of the window, level and first key."""
    own = np.arange(len(x0))
    bx, by, key, swapped, flipped = np.zeros((5, len(own)), np.int64)
    found = []
    for level in range(HILBERT_ORDER, -1, -1):
        last = (1 << level) - 1
        met = (bx <= x1[own]) & (bx + last >= x0[own]) & (by <= y1[own]) & (by + last >= y0[own])
        own, bx, by, key, swapped, flipped = (v[met] for v in (own, bx, by, key, swapped, flipped))
        covered = (bx >= x0[own]) & (bx + last <= x1[own]) & (by >= y0[own]) & (by + last <= y1[own])
        found.append(pd.DataFrame({"window": own[covered], "level": level, "first_key": key[covered]}))
        own, bx, by, key, swapped, flipped = (v[~covered] for v in (own, bx, by, key, swapped, flipped))
        quarters = []
        for right, up in ((0, 0), (0, 1), (1, 0), (1, 1)) if level else ():
            # The curve enters this block turned: with its axes swapped, both reversed, or both.
            turned = flipped ^ (swapped if right != up else 0)
            rx, ry = right ^ turned, up ^ turned
            side = 1 << (level - 1)
            quarters.append((
                own, bx + right * side, by + up * side, key + side * side * ((3 * rx) ^ ry), swapped ^ (1 - ry), flipped ^ (rx & (1 - ry))
            ))
        if quarters:
            own, bx, by, key, swapped, flipped = (np.concatenate(v) for v in zip(*quarters))
    return pd.concat(found)


def window_blocks(windows: DataFrame, id_col: str, ext: DataFrame) -> DataFrame:
    """``(id_col, level, first_key)``: the aligned blocks that together cover each box's grid cells.

    ``ext`` is the extent that the keys are laid over, as one row.  Boxes outside it, and
    boxes with a null corner, have no blocks.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    sides = {"xmin": F.greatest, "ymin": F.greatest, "xmax": F.least, "ymax": F.least}
    edges = ext.select(*[F.col(c).alias(f"_e_{c}") for c in sides])
    known = windows.dropna(subset=list(sides)).crossJoin(F.broadcast(edges))
    clipped = known.withColumns({c: clip(c, f"_e_{c}") for c, clip in sides.items()}).where("xmin <= xmax and ymin <= ymax")
    cells = [grid_cell(F.col(c), F.col(f"_e_{c[0]}min"), F.col(f"_e_{c[0]}max")).alias(c) for c in sides]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), WINDOWS_AT_ONCE):
                part = batch.iloc[start:start + WINDOWS_AT_ONCE]
                blocks = _cut(*(part[c].to_numpy() for c in sides))
                yield pd.DataFrame({id_col: part[id_col].to_numpy()[blocks["window"]], "level": blocks["level"], "first_key": blocks["first_key"]})

    # A small table of windows makes many blocks, so all cores share it.
    spread = clipped.select(id_col, *cells).repartition(windows.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInPandas(cut, f"`{id_col}` {windows.schema[id_col].dataType.simpleString()}, level int, first_key bigint")


def key_ranges(blocks: DataFrame, id_col: str) -> DataFrame:
    """``(id_col, first_key, last_key)``: runs of consecutive keys, each as long as possible."""
    ends = blocks.withColumn("last_key", F.col("first_key") + F.pow(F.lit(4), F.col("level")).cast("bigint") - 1)
    along = Window.partitionBy(id_col).orderBy("first_key")
    starts = F.coalesce(F.lag("last_key").over(along) + 1 != F.col("first_key"), F.lit(True))
    runs = ends.withColumn("_starts", starts.cast("int")).withColumn("_run", F.sum("_starts").over(along))
    return runs.groupBy(id_col, "_run").agg(F.min("first_key").alias("first_key"), F.max("last_key").alias("last_key")).drop("_run")


def points_in_blocks(blocks: DataFrame, id_col: str, keyed: DataFrame) -> DataFrame:
    """``(id_col, n_read)``: the points of ``keyed`` (column ``hkey``) in each window's blocks.

    Points are counted per key first, so crowded places take one row.  Windows without
    such points are left out.
    """
    levels = [r.level for r in blocks.select("level").distinct().collect()]
    per_key = keyed.groupBy("hkey").agg(F.count("*").alias("n"))
    spread = per_key.select("hkey", "n", F.explode(F.array(*[F.lit(v) for v in levels]).cast("array<int>")).alias("level"))
    sizes = spread.groupBy("level", block_start(F.col("hkey"), F.col("level")).alias("first_key")).agg(F.sum("n").alias("n"))
    return blocks.join(sizes, ["level", "first_key"]).groupBy(id_col).agg(F.sum("n").alias("n_read"))
