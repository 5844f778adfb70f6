"""Density clusters of points (DBSCAN), found by joining small cells.

Cells are so small that all points in one are near each other.  A cell that holds
enough points therefore consists of core points, however many there are, and needs no
comparisons.  Only points of sparse cells are compared one by one, and a sparse cell
holds few.  Clusters are the connected components of the cells that hold core points.

Two full cells side by side are linked as soon as two of their outermost points are
near.  The few pairs that this leaves open, and that no chain of other cells joins, are
split into ever smaller boxes, of which only those that may hold near points are kept.
So a crowded place never causes all pairs of its points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridwise.operators.components import component_labels
from gridwise.session import checkpoint_root, shuffled

# Side of a cell as a part of the distance: its diagonal is shorter than the distance.
SIDE = 0.7
# Near points are at most this many cells apart.
REACH = 2
# A cell is split into 8 by 8 boxes, and these again, four times in all.
SPLIT_BITS, SPLITS = 3, 4
BOX = ("xmin", "ymin", "xmax", "ymax")


def _length(dx: Column, dy: Column) -> Column:
    # Distances are compared after rounding to 9 decimals.
    return F.round(F.sqrt(dx * dx + dy * dy), 9)


def _are_near(dx: Column, dy: Column, distance: float) -> Column:
    # Most pairs are far apart, which a comparison of squares tells at less cost.
    return (dx * dx + dy * dy <= distance * distance) & (_length(dx, dy) < distance)


def _boxed(points: DataFrame, *by: Column | str) -> DataFrame:
    sides = (F.min("x"), F.min("y"), F.max("x"), F.max("y"))
    return points.groupBy(*by).agg(*[side.alias(name) for side, name in zip(sides, BOX)])


def _gap(near: bool) -> Column:
    """Least or greatest distance between a point of box ``a`` and one of box ``b``."""
    def along(axis: str) -> Column:
        low, high = F.col(f"a.{axis}min") - F.col(f"b.{axis}max"), F.col(f"b.{axis}min") - F.col(f"a.{axis}max")
        return F.greatest(low, high, F.lit(0.0)) if near else F.greatest(-low, -high)
    return _length(along("x"), along("y"))


def _touching(pairs: DataFrame, points: DataFrame, distance: float) -> DataFrame:
    """The pairs of cells (a, b) that hold two points near each other.

    ``points`` have their ``cell``, position and fine grid indexes ``fx, fy``.  Each
    round cuts the boxes of a pair into smaller ones and keeps those that come near
    enough; a pair leaves as soon as two of its boxes lie wholly within the distance.
    """
    def box_at(level: int) -> list[Column]:
        drop = SPLIT_BITS * (SPLITS - level)
        return [F.shiftright("fx", drop), F.shiftright("fy", drop)]

    found = pairs.limit(0)
    cells = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "cell")
    points = points.join(shuffled(cells), "cell").checkpoint()
    top = points.select("cell", *[c.alias(n) for c, n in zip(box_at(0), ("bx", "by"))]).distinct()
    open_pairs = pairs
    for side in ("a", "b"):
        open_pairs = open_pairs.join(shuffled(top.toDF(side, f"{side}x", f"{side}y")), side)
    for level in range(1, SPLITS + 1):
        keys = [c.alias(n) for c, n in zip([*box_at(level - 1), *box_at(level)], ("px", "py", "bx", "by"))]
        boxes = _boxed(points, "cell", *keys)
        both = open_pairs
        for side in ("a", "b"):
            renamed = boxes.select(
                F.col("cell").alias(side), F.col("px").alias(f"{side}x"), F.col("py").alias(f"{side}y"),
                F.struct("bx", "by", *BOX).alias(f"{side}_box"),
            )
            both = both.join(shuffled(renamed), [side, f"{side}x", f"{side}y"])
        both = both.select("a", "b", F.col("a_box").alias("p"), F.col("b_box").alias("q"))
        sides = both.select(F.col("a").alias("first"), F.col("b").alias("second"), F.col("p").alias("a"), F.col("q").alias("b"))
        judged = sides.where(_gap(near=True) < distance).withColumn("sure", _gap(near=False) < distance).checkpoint()
        sure = judged.where("sure").select(F.col("first").alias("a"), F.col("second").alias("b")).distinct()
        found = found.union(sure)
        open_pairs = judged.select(
            F.col("a.bx").alias("ax"), F.col("a.by").alias("ay"), F.col("b.bx").alias("bx"), F.col("b.by").alias("by"),
            F.col("first").alias("a"), F.col("second").alias("b"),
        ).join(shuffled(sure), ["a", "b"], "left_anti").checkpoint()
        if open_pairs.isEmpty():
            return found
    for side in ("a", "b"):
        exact = points.select(
            F.col("cell").alias(side), F.col("fx").alias(f"{side}x"), F.col("fy").alias(f"{side}y"),
            F.struct("x", "y").alias(f"{side}_at"),
        )
        open_pairs = open_pairs.join(shuffled(exact), [side, f"{side}x", f"{side}y"])
    near = _are_near(F.col("a_at.x") - F.col("b_at.x"), F.col("a_at.y") - F.col("b_at.y"), distance)
    return found.union(open_pairs.where(near).select("a", "b").distinct())


def _full_cell_pairs(core: DataFrame, distance: float) -> DataFrame:
    """Pairs (a, b) of full cells whose boxes come near, and if outermost points do (``near``)."""
    x, y = F.col("x"), F.col("y")
    outermost = [F.max(F.struct(d.alias("outward"), "x", "y")) for d in (x, -x, y, -y, x + y, x - y, y - x, -x - y)]
    cells = core.where("full").groupBy("cell", "cx", "cy").agg(F.array(*outermost).alias("ends")).checkpoint()
    ahead = [(i, j) for i in range(REACH + 1) for j in range(-REACH, REACH + 1) if (i, j) > (0, 0)]
    steps = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in ahead]))
    a = cells.select(F.col("cell").alias("a"), F.col("ends").alias("a_ends"), "cx", "cy", steps.alias("step")).select(
        "a", "a_ends", (F.col("cx") + F.col("step.i")).alias("cx"), (F.col("cy") + F.col("step.j")).alias("cy")
    )
    b = cells.select(F.col("cell").alias("b"), F.col("ends").alias("b_ends"), "cx", "cy")
    near = F.exists("a_ends", lambda p: F.exists("b_ends", lambda q: _are_near(p["x"] - q["x"], p["y"] - q["y"], distance)))
    return a.join(shuffled(b), ["cx", "cy"]).select("a", "b", near.alias("near"))


def density_clusters(points: DataFrame, distance: float, least: int, id_col: str) -> DataFrame:
    """Clusters of points that lie densely: ``id_col``, ``cluster_id`` and ``is_core``.

    Two points are near when their Euclidean distance, rounded to 9 decimals, is below
    ``distance``.  A point with at least ``least`` points near it, itself included, is a
    core point.  Core points near each other share a cluster, which is named by the
    smallest id of its core points.  Other points join the smallest cluster with a core
    point near them; those without one are left out, as are points without a position.
    ``points`` hold ``x, y`` and unique ids.
    """
    checkpoint_root(points.sparkSession)
    fine = distance * SIDE / 2 ** (SPLIT_BITS * SPLITS)
    rows = points.where(f"abs(x) < double('infinity') and abs(y) < double('infinity')").select(id_col, "x", "y")
    places = (
        rows.groupBy("x", "y").agg(F.min(id_col).alias("place"), F.count("*").alias("n"))
        .withColumns({"fx": F.floor(F.col("x") / fine), "fy": F.floor(F.col("y") / fine)})
        .withColumns({"cx": F.shiftright("fx", SPLIT_BITS * SPLITS), "cy": F.shiftright("fy", SPLIT_BITS * SPLITS)})
    ).checkpoint()
    full = places.groupBy("cx", "cy").agg((F.sum("n") >= least).alias("full"))
    places = places.join(shuffled(full), ["cx", "cy"]).checkpoint()

    around = lambda c: F.explode(F.sequence(F.col(c) - REACH, F.col(c) + REACH)).alias(c)
    sparse = places.where("not full").select(F.col("place").alias("of"), F.struct("x", "y").alias("at"), around("cx"), "cy")
    near = (
        sparse.select("of", "at", "cx", around("cy")).join(shuffled(places), ["cx", "cy"])
        .where(_are_near(F.col("x") - F.col("at.x"), F.col("y") - F.col("at.y"), distance))
        .select("of", "place", "n")
    ).checkpoint()
    dense = near.groupBy("of").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select(F.col("of").alias("place"))
    core = places.where("full").unionByName(places.where("not full").join(shuffled(dense), "place")).drop("n")
    names = core.groupBy("cx", "cy").agg(F.min("place").alias("cell"))
    core = core.join(shuffled(names), ["cx", "cy"]).checkpoint()

    # Cells with core points near each point of a sparse cell.
    beside = near.join(shuffled(core.select("place", "cell")), "place").select(F.col("of").alias("place"), F.col("cell").alias("b")).distinct().checkpoint()
    pairs = _full_cell_pairs(core, distance).checkpoint()
    links = (
        beside.join(shuffled(core.select("place", F.col("cell").alias("a"))), "place").where("a != b").select("a", "b").distinct()
        .union(pairs.where("near").select("a", "b"))
    ).checkpoint()
    labels = component_labels(links)
    cluster = lambda cell, name: labels.select(F.col("node").alias(cell), F.col("component").alias(name))
    apart = (
        pairs.where("not near").select("a", "b").join(shuffled(cluster("a", "of_a")), "a", "left").join(shuffled(cluster("b", "of_b")), "b", "left")
        .where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")
    ).checkpoint()
    if not apart.isEmpty():
        more = _touching(apart, core.select("cell", "x", "y", "fx", "fy"), distance).checkpoint()
        if not more.isEmpty():
            labels = component_labels(links.union(more))

    named = lambda df, cell: df.join(shuffled(cluster(cell, "found")), cell, "left").withColumn("cluster_id", F.coalesce("found", cell))
    inner = named(core, "cell").select("x", "y", "cluster_id", F.lit(True).alias("is_core"))
    edge = (
        named(beside.join(shuffled(core.select("place")), "place", "left_anti"), "b").groupBy("place").agg(F.min("cluster_id").alias("cluster_id"))
        .join(shuffled(places), "place").select("x", "y", "cluster_id", F.lit(False).alias("is_core"))
    )
    return rows.join(shuffled(inner.union(edge)), ["x", "y"]).select(id_col, "cluster_id", "is_core")
