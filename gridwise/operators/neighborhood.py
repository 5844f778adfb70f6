"""Cube neighbourhoods of any radius, and how far each hot spot reaches.

Running totals along all three axes turn the sum over a block into eight lookups, at
any radius.  Work and data grow with the cells of the cube, never with the points.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridwise.operators import hotspot as hs
from gridwise.session import checkpoint_root

CELL = ["cx", "cy", "time_step"]
# Radii tried at once; every further pass tries twice as many on the cells still open.
FIRST_RADII = 3


def running_totals(counts: DataFrame, cube: hs.Cube) -> DataFrame:
    """``(cx, cy, time_step, total)``: points in all cells up to this one on every axis."""
    checkpoint_root(counts.sparkSession)
    totals = hs.all_cells(counts.sparkSession, cube).join(counts, CELL, "left").select(*CELL, F.coalesce("n", F.lit(0)).alias("total"))
    for axis in CELL:
        line = Window.partitionBy(*[c for c in CELL if c != axis]).orderBy(axis)
        totals = totals.withColumn("total", F.sum("total").over(line))
    return totals.checkpoint()


def block_sums(blocks: DataFrame, totals: DataFrame, cube: hs.Cube) -> DataFrame:
    """``blocks`` (``cx, cy, time_step, radius``) with ``b``, the points within the radius on every axis."""
    sizes = {"cx": cube.n_x, "cy": cube.n_y, "time_step": cube.n_steps}
    corners = []
    for below in product((False, True), repeat=3):
        ends = [
            (F.col(c) - F.col("radius") - 1 if low else F.least(F.col(c) + F.col("radius"), F.lit(n - 1))).cast("bigint").alias(f"_{c}")
            for low, (c, n) in zip(below, sizes.items())
        ]
        corners.append(F.struct(*ends, F.lit((-1) ** sum(below)).alias("_sign")))
    looked_up = blocks.select(*CELL, "radius", F.inline(F.array(*corners)))
    found = looked_up.join(totals.withColumnsRenamed({c: f"_{c}" for c in CELL}), [f"_{c}" for c in CELL])
    return found.groupBy(*CELL, "radius").agg(F.sum(F.col("_sign") * F.col("total")).alias("b"))


def hotspot_reach(counts: DataFrame, cube: hs.Cube) -> DataFrame:
    """``(cx, cy, time_step, radius, w, b, z_score)``: where each cell's Gi* score first stops rising.

    The radius grows from 1 while the next larger block scores higher.  A block that
    fills the cube has no score.  With equal counts everywhere all radii are 1 and all
    scores null.
    """
    totals, stats = running_totals(counts, cube), hs.moments(counts, cube.n_cells)
    still_open, first, n_radii, done = hs.all_cells(counts.sparkSession, cube), 1, FIRST_RADII, None
    stops = "array_position(transform(sequence(1, size(tried) - 1), i -> coalesce(tried[i].z_score <= tried[i - 1].z_score, true)), true)"
    # A block with the radius of the longest axis fills the cube, so every cell has stopped by then.
    while first < max(cube.n_x, cube.n_y, cube.n_steps, 2):
        radii = F.explode(F.sequence(F.lit(first), F.lit(first + n_radii)))
        sums = block_sums(still_open.select(*CELL, radii.alias("radius")), totals, cube)
        w = hs.block_weight(cube, F.col("radius"))
        scored = sums.crossJoin(F.broadcast(stats)).select(
            *CELL, "radius", w.alias("w"), "b", hs.gi_star(F.col("b"), w, F.col("pop_n"), F.col("mean"), F.col("sd")).alias("z_score")
        )
        tried = scored.groupBy(*CELL).agg(F.array_sort(F.collect_list(F.struct("radius", "w", "b", "z_score"))).alias("tried"))
        tried = tried.withColumn("stop", F.expr(stops)).checkpoint()
        stopped = tried.where("stop > 0").select(*CELL, F.inline(F.array(F.expr("tried[int(stop) - 1]"))))
        done = stopped if done is None else done.union(stopped)
        still_open = tried.where("stop = 0").select(*CELL)
        if still_open.isEmpty():
            break
        first, n_radii = first + n_radii, 2 * n_radii
    return done
