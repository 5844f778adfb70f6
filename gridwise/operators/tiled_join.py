"""Joins over tilings: both sides are dealt to tiles and meet there.

A tiling gives every position one tile, by rules taken from a sample of the objects.  An
object goes to the tile of its centre alone, so no pair can come out twice.  A tile's box
is the box of the centres it received.  These boxes may overlap and leave gaps: a window
goes to every tile whose box it meets, and the centre of what it contains lies in such a
box.  So all tilings give the same pairs.

Objects also lie in small blocks of neighbours.  A window that holds a whole block counts
it at once, so only blocks on a window's edge are compared object by object, however
crowded a tile is.  Blocks also tell which sites can be the nearest to their objects.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridwise.operators import tiling as tl
from gridwise.operators.join import grid_join

TILINGS = ("equalgrid", "hilbert", "rtree", "voronoi")
# Objects that a tile of a large set holds on average.
OBJECTS_IN_TILE = 2000
SAMPLED_PER_TILE = 50
BOX = ("xmin", "ymin", "xmax", "ymax")
# A block holds up to 2**7 objects, a region 2**6 blocks.
BLOCK_BITS, REGION_BITS = 7, 6


def with_centres(df: DataFrame) -> DataFrame:
    """Add the box centre ``x, y`` to shapes that have a box; points stay as they are."""
    if "xmin" not in df.columns:
        return df
    return df.withColumns({"x": (F.col("xmin") + F.col("xmax")) / 2, "y": (F.col("ymin") + F.col("ymax")) / 2})


def _cut_at(column: str, parts: int) -> Column:
    """The values that cut a column into equal parts, ascending."""
    if parts == 1:
        return F.array().cast("array<double>")
    return F.percentile_approx(F.col(column).cast("double"), [k / parts for k in range(1, parts)], max(10000, 10 * parts))


def in_blocks(objects: DataFrame) -> DataFrame:
    """Add the ``block_id`` of every object with a centre ``x, y``: neighbours on the Hilbert curve.

    The blocks depend on the order of the rows, so store the result before using it twice.
    """
    objects = objects.where("x is not null and y is not null")
    ends = objects.agg(F.min("x"), F.min("y"), F.max("x"), F.max("y")).first()
    key = tl.hilbert_key(F.col("x"), F.col("y"), {name: F.lit(v) for name, v in zip(BOX, ends)})
    ordered = objects.withColumn("at", key).repartitionByRange("at", "x", "y").sortWithinPartitions("at", "x", "y")
    return ordered.withColumn("block_id", F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)).drop("at")


def _sites_in_reach(boxes: DataFrame) -> DataFrame:
    """Keep those of the ``sites`` beside every box that may be the nearest to a point in it."""
    def along(c: str, s: Column) -> tuple[Column, Column]:
        low, high = F.col(f"{c}min") - s[c], s[c] - F.col(f"{c}max")
        return F.greatest(low, high, F.lit(0.0)), F.greatest(-low, -high)
    near = lambda s: along("x", s)[0] ** 2 + along("y", s)[0] ** 2
    far = lambda s: along("x", s)[1] ** 2 + along("y", s)[1] ** 2
    reached = boxes.withColumn("reach", F.array_min(F.transform("sites", far)))
    return reached.withColumn("sites", F.filter("sites", lambda s: near(s) <= F.col("reach"))).drop("reach", *BOX)


def _nearest_site(objects: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the number ``tile_id`` of the nearest of the ``sites``, one array of ``i, x, y``, to objects in blocks."""
    region = F.shiftright("block_id", REGION_BITS).alias("region")
    boxes = _boxed(objects, "block_id")
    regions = _boxed(objects, region).repartition(objects.sparkSession.sparkContext.defaultParallelism)
    by_region = _sites_in_reach(regions.crossJoin(F.broadcast(sites)))
    by_block = _sites_in_reach(boxes.withColumn("region", region).join(by_region, "region")).drop("region")
    away = F.transform("sites", lambda s: F.struct(((s["x"] - F.col("x")) ** 2 + (s["y"] - F.col("y")) ** 2).alias("d"), s["i"].alias("i")))
    return objects.join(by_block, "block_id").withColumn("tile_id", F.array_min(away)["i"]).drop("sites")


def _boxed(objects: DataFrame, *by: Column | str) -> DataFrame:
    sides = (F.min("x"), F.min("y"), F.max("x"), F.max("y"))
    return objects.groupBy(*by).agg(*[side.alias(name) for side, name in zip(sides, BOX)])


def _sites(sample: DataFrame, n_tiles: int, id_col: str) -> DataFrame:
    chosen = sample.orderBy(tl.hash_fraction(id_col), id_col).limit(n_tiles).agg(F.collect_list(F.struct("x", "y")).alias("sites"))
    return chosen.select(F.transform("sites", lambda s, i: F.struct(i.alias("i"), s["x"].alias("x"), s["y"].alias("y"))).alias("sites"))


def place(objects: DataFrame, tiling: str, id_col: str, least_tiles: int = 100) -> DataFrame:
    """Add the ``tile_id`` that ``tiling`` gives to every object's centre ``x, y``.

    ``equalgrid`` cuts the extent evenly.  The others follow a sample of the objects:
    ``hilbert`` cuts the Hilbert curve into equal parts, ``rtree`` cuts x into slabs and
    each slab by y, and ``voronoi`` gives each sampled site what is nearest to it.  The
    number of tiles grows with the objects.  Objects without a position are left out.
    Give objects that :func:`in_blocks` dealt and that are stored to place them repeatedly.
    """
    objects = objects.where("x is not null and y is not null")
    total, x0, y0, x1, y1 = objects.agg(F.count("*"), F.min("x"), F.min("y"), F.max("x"), F.max("y")).first()
    if not total:
        return objects.withColumn("tile_id", F.lit(0))
    n_tiles = min(tl.MAX_TILES, max(least_tiles, total // OBJECTS_IN_TILE))
    rows = max(total // 100, SAMPLED_PER_TILE * n_tiles)
    sample = objects.where(tl.hash_fraction(id_col) <= rows / total).select(id_col, "x", "y")
    side = math.isqrt(n_tiles)

    if tiling == "equalgrid":
        def step(c: str, low: float, high: float) -> Column:
            return F.least(F.floor((F.col(c) - low) * side / ((high - low) or 1.0)), F.lit(side - 1))
        return objects.withColumn("tile_id", (step("x", x0, x1) * side + step("y", y0, y1)).cast("int"))
    if tiling == "hilbert":
        ends = {name: F.lit(v) for name, v in zip(BOX, (x0, y0, x1, y1))}
        key = tl.hilbert_key(F.col("x"), F.col("y"), ends)
        cuts = sample.select(key.alias("at")).agg(_cut_at("at", n_tiles).alias("cuts"))
        placed = objects.withColumn("at", key).crossJoin(F.broadcast(cuts))
        return placed.withColumn("tile_id", tl.cuts_below(F.col("at"), F.col("cuts"))).drop("at", "cuts")
    if tiling == "rtree":
        slabs = sample.agg(_cut_at("x", side).alias("x_cuts"))
        slab = tl.cuts_below(F.col("x"), F.col("x_cuts"))
        by_slab = sample.crossJoin(F.broadcast(slabs)).groupBy(slab.alias("slab")).agg(_cut_at("y", side).alias("y_cuts"))
        placed = objects.crossJoin(F.broadcast(slabs)).withColumn("slab", slab).join(F.broadcast(by_slab), "slab", "left")
        return placed.withColumn("tile_id", F.col("slab") * side + tl.cuts_below(F.col("y"), F.col("y_cuts"))).drop("slab", "x_cuts", "y_cuts")
    if tiling == "voronoi":
        if "block_id" not in objects.columns:
            objects = in_blocks(objects).checkpoint()
            return _nearest_site(objects, _sites(sample, n_tiles, id_col)).drop("block_id")
        return _nearest_site(objects, _sites(sample, n_tiles, id_col))
    raise ValueError(f"tiling must be one of {TILINGS}")


def tile_boxes(placed: DataFrame) -> DataFrame:
    """Number of objects and box of the centres of every tile."""
    sides = (F.min("x"), F.min("y"), F.max("x"), F.max("y"))
    return placed.groupBy("tile_id").agg(F.count("*").alias("n_objects"), *[s.alias(n) for s, n in zip(sides, BOX)])


def windows_in_tiles(windows: DataFrame, tiles: DataFrame) -> DataFrame:
    """Every window with each tile whose box it meets, its own box as ``w_xmin`` and so on."""
    met = grid_join(windows, tiles.select("tile_id", *BOX), "intersects")
    return met.drop(*[f"o_{c}" for c in BOX])


def _extent_of(placed: DataFrame) -> tuple[str, str, str, str]:
    return BOX if "xmin" in placed.columns else ("x", "y", "x", "y")


def contained_in_tiles(dealt: DataFrame, placed: DataFrame, by: tuple[str, ...] = ("tile_id",)) -> DataFrame:
    """Pairs of a window and an object that its closed box contains, from the tile they share."""
    x0, y0, x1, y1 = (f"o_{c}" if c in BOX else c for c in _extent_of(placed))
    objects = placed.withColumnsRenamed({c: f"o_{c}" for c in BOX})
    inside = (
        (F.col("w_xmin") <= F.col(x0)) & (F.col("w_ymin") <= F.col(y0))
        & (F.col(x1) <= F.col("w_xmax")) & (F.col(y1) <= F.col("w_ymax"))
    )
    return dealt.join(objects, list(by)).where(inside)


def count_in_tiles(dealt: DataFrame, placed: DataFrame, id_col: str) -> DataFrame:
    """``(window_id, n_matches)``: how many objects each window's closed box contains, by distinct id.

    ``placed`` objects lie in blocks, and ``repeated`` marks those whose id other rows share.
    """
    alone, again = placed.where("not repeated"), placed.where("repeated")
    x0, y0, x1, y1 = _extent_of(placed)
    sides = {f"{end}_{side}": f(c) for end, f in (("least", F.min), ("most", F.max)) for side, c in zip(BOX, (x0, y0, x1, y1))}
    blocks = alone.groupBy("tile_id", "block_id").agg(F.count(id_col).alias("n"), *[f.alias(name) for name, f in sides.items()])

    def holds(low: str, high: str) -> Column:
        return (
            (F.col("w_xmin") <= F.col(f"{low}_xmin")) & (F.col("w_ymin") <= F.col(f"{low}_ymin"))
            & (F.col(f"{high}_xmax") <= F.col("w_xmax")) & (F.col(f"{high}_ymax") <= F.col("w_ymax"))
        )
    met = dealt.join(blocks, "tile_id").where(holds("most", "least")).withColumn("whole", holds("least", "most"))
    whole = met.where("whole").groupBy("window_id").agg(F.sum("n").alias("n"))
    edge = contained_in_tiles(met.where("not whole").select("block_id", *dealt.columns), alone, ("tile_id", "block_id"))
    counts = [
        whole,
        edge.groupBy("window_id").agg(F.count(id_col).alias("n")),
        contained_in_tiles(dealt, again).groupBy("window_id").agg(F.countDistinct(id_col).alias("n")),
    ]
    return counts[0].union(counts[1]).union(counts[2]).groupBy("window_id").agg(F.sum("n").alias("n_matches"))
