"""Range queries, nearest neighbours and set summaries over spatial sets.

A set's kind is read from its columns: ``rings`` makes it a polygon set,
``xmin`` a box set, otherwise ``x, y`` a point set.  Range tests on points
and boxes are plain comparisons on plain columns, so Catalyst pushes them to
the Parquet scan; polygon tests first keep rows whose stored box meets the
window and only then run the exact test over the ring arrays.

Nearest-neighbour queries sort by distance and cut at k, which Spark plans as
a per-partition top-k followed by a merge of k rows per partition
(``TakeOrderedAndProject``); nothing else reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridwise.functions import geometry as geo

Box = tuple[float, float, float, float]


def kind_of(df: DataFrame) -> str:
    cols = set(df.columns)
    if "rings" in cols:
        return "polygon"
    if {"xmin", "ymin", "xmax", "ymax"} <= cols:
        return "box"
    if {"x", "y"} <= cols:
        return "point"
    raise ValueError("a spatial set needs x, y or xmin..ymax or rings columns")


def _box_within(window: Box) -> Column:
    x0, y0, x1, y1 = window
    return (
        (F.col("xmin") >= x0) & (F.col("xmax") <= x1)
        & (F.col("ymin") >= y0) & (F.col("ymax") <= y1)
    )


def _box_meets(window: Box) -> Column:
    x0, y0, x1, y1 = window
    return (
        (F.col("xmin") <= x1) & (F.col("xmax") >= x0)
        & (F.col("ymin") <= y1) & (F.col("ymax") >= y0)
    )


def range_query(df: DataFrame, window: Box, predicate: str = "within") -> DataFrame:
    """Rows of ``df`` that lie in (``within``) or meet (``intersects``) a closed window.

    ``bbox`` tests the stored bounding box only.  For points all three agree.
    For polygons ``within`` is exact via the box (a polygon lies in a box
    exactly when its shell's box does) and ``intersects`` is exact over the
    rings.
    """
    if predicate not in ("within", "intersects", "bbox"):
        raise ValueError("predicate must be within, intersects or bbox")
    x0, y0, x1, y1 = window
    if x0 > x1 or y0 > y1:
        raise ValueError("window must be (xmin, ymin, xmax, ymax)")
    kind = kind_of(df)
    if kind == "point":
        return df.where(F.col("x").between(x0, x1) & F.col("y").between(y0, y1))
    if predicate == "within":
        return df.where(_box_within(window))
    boxed = df.where(_box_meets(window))
    if kind == "box" or predicate == "bbox":
        return boxed
    return boxed.where(F.expr(geo.polygon_meets_box_sql("rings", x0, y0, x1, y1)))


def distance_to(df: DataFrame, qx: float, qy: float) -> Column:
    """Euclidean distance from ``(qx, qy)`` to each row's shape (0 when covered)."""
    kind = kind_of(df)
    if kind == "point":
        return F.sqrt((F.col("x") - qx) ** 2 + (F.col("y") - qy) ** 2)
    if kind == "box":
        return F.expr(geo.box_distance_sql(qx, qy))
    return F.expr(geo.point_polygon_distance_sql(qx, qy, "rings"))


def rounding_slack(decimals: int | None) -> float:
    """How much farther a shape may be and still have the same rounded distance."""
    return 0.0 if decimals is None else 2 * 10.0**-decimals


def knn(
    df: DataFrame, qx: float, qy: float, k: int, id_col: str, prefilter: Column | None = None, decimals: int | None = None
) -> DataFrame:
    """The ``k`` rows nearest ``(qx, qy)`` as ``(rank, id, distance)``, ties by id.

    With ``decimals`` distances are rounded before they are compared.
    ``prefilter`` may discard rows that cannot be among the k nearest (for
    polygons, the box distance bounds the exact distance from below).
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    if prefilter is not None:
        df = df.where(prefilter)
    distance = distance_to(df, qx, qy)
    scored = df.select(id_col, (distance if decimals is None else F.round(distance, decimals)).alias("distance"))
    top = scored.orderBy("distance", id_col).limit(k)
    rank = F.row_number().over(Window.orderBy("distance", id_col)).cast("int")
    return top.select(rank.alias("rank"), id_col, "distance")


def knn_polygons(df: DataFrame, qx: float, qy: float, k: int, id_col: str, decimals: int | None = None) -> DataFrame:
    """k nearest polygons with the exact test run only on promising rows.

    Take the k polygons nearest by the cheap box distance; the largest exact
    distance R among them bounds the k-th smallest exact distance from above.
    A polygon is never nearer than its box, so only polygons whose box lies
    within R can be among the k nearest, and only those get the exact test.
    """
    box_d = F.expr(geo.box_distance_sql(qx, qy))
    near_box = df.select("*", box_d.alias("_bd")).orderBy("_bd", id_col).limit(k)
    exact_near = near_box.select(F.expr(geo.point_polygon_distance_sql(qx, qy, "rings")).alias("d"))
    radius = exact_near.agg(F.max("d").alias("radius"))
    candidates = df.select("*", box_d.alias("_bd")).crossJoin(F.broadcast(radius)).where(
        F.col("_bd") <= F.col("radius") + rounding_slack(decimals)
    ).drop("_bd", "radius")
    return knn(candidates, qx, qy, k, id_col, decimals=decimals)


def extent(df: DataFrame) -> DataFrame:
    """Row count and bounding box of a set (one row)."""
    if kind_of(df) == "point":
        lo_x = hi_x = "x"
        lo_y = hi_y = "y"
    else:
        lo_x, lo_y, hi_x, hi_y = "xmin", "ymin", "xmax", "ymax"
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(lo_x).alias("xmin"),
        F.min(lo_y).alias("ymin"),
        F.max(hi_x).alias("xmax"),
        F.max(hi_y).alias("ymax"),
    )
