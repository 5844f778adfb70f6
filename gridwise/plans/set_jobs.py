"""Jobs over single spatial sets: shape projections, circle tests, counts,
extents, range queries and nearest neighbours.

Point sets come from ``landmarks``, box sets from ``zip_boxes`` and polygon
sets from ``zone_shapes``.  Each job takes a session and the folder holding
the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwise.functions import geometry as geo
from gridwise.operators import query as q
from gridwise.sources.tables import landmark_points, read_table, zip_boxes
from gridwise.sources.zones import valid_zones, zones_table

CIRCLE_RADIUS = 0.01
# Query shapes used by the point and box queries (near the densest landmark cluster).
QUERY_POINT = (-84.01, 34.01)
TEST_CIRCLE_R = 0.05
TEST_DISC_R = 0.1
WINDOW = (-90.01, 30.01, -80.01, 40.01)
# Window and query point inside the city, where the zones lie.
CITY_WINDOW = (-74.01, 40.70, -73.91, 40.80)
CITY_POINT = (-73.95, 40.75)


def _check_radius(r: float) -> float:
    if r < 0:
        raise ValueError("a circle radius must be >= 0")
    return float(r)


def points_to_circles(df: DataFrame, r: float) -> DataFrame:
    """A circle ``(.., x, y, r)`` of radius ``r`` around every point."""
    return df.withColumn("r", F.lit(_check_radius(r)))


def circle_bounds_of(circles: DataFrame) -> DataFrame:
    """Bounding box of every circle."""
    boxes = geo.circle_box_sql("r")
    return circles.select(
        *[c for c in circles.columns if c not in ("x", "y", "r")],
        *[F.expr(v).alias(k) for k, v in boxes.items()],
    )


def landmark_circles(spark: SparkSession, folder: str) -> DataFrame:
    """Circles of radius 0.01 around every landmark with a position."""
    return points_to_circles(landmark_points(spark, folder), CIRCLE_RADIUS)


def points_to_circles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Circles of radius 0.01 around every positioned landmark."""
    return landmark_circles(spark, folder).select("point_id", "x", "y", "r")


def circle_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Circles back to their centre points."""
    return landmark_circles(spark, folder).select("point_id", "x", "y")


def circle_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Bounding box of each landmark circle."""
    return circle_bounds_of(landmark_circles(spark, folder)).select(
        "point_id", "xmin", "ymin", "xmax", "ymax"
    )


def rects_to_circles(spark: SparkSession, folder: str) -> DataFrame:
    """Boxes to circles: radius half the width, centre offset by r from the lower-left corner."""
    r = (F.col("xmax") - F.col("xmin")) / 2
    return zip_boxes(spark, folder).select(
        "zcta", (F.col("xmin") + r).alias("x"), (F.col("ymin") + r).alias("y"), r.alias("r")
    )


def polygon_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Bounding box of each valid zone's shell."""
    return valid_zones(spark, folder).select("zone_id", "xmin", "ymin", "xmax", "ymax")


def _near(qx: float, qy: float, r: float, strict: bool):
    dx, dy = F.col("x") - qx, F.col("y") - qy
    dist = F.sqrt(dx * dx + dy * dy)
    pad = r * (1 + 1e-9) + 1e-12
    box = F.col("x").between(qx - pad, qx + pad) & F.col("y").between(qy - pad, qy + pad)
    return box & ((dist < r) if strict else (dist <= r))


def circle_contains_point(spark: SparkSession, folder: str) -> DataFrame:
    """Landmarks strictly inside the circle of radius 0.05 around the query point."""
    qx, qy = QUERY_POINT
    return landmark_points(spark, folder).where(_near(qx, qy, TEST_CIRCLE_R, strict=True))


def circle_intersects_point(spark: SparkSession, folder: str) -> DataFrame:
    """Landmarks inside or on the circle of radius 0.05 around the query point."""
    qx, qy = QUERY_POINT
    return landmark_points(spark, folder).where(_near(qx, qy, TEST_CIRCLE_R, strict=False))


def circle_intersects_rect(spark: SparkSession, folder: str) -> DataFrame:
    """Boxes touching or overlapping the closed disc of radius 0.1 around the query point."""
    qx, qy = QUERY_POINT
    r = TEST_DISC_R
    pad = r * (1 + 1e-9) + 1e-12
    boxes = q.range_query(
        zip_boxes(spark, folder), (qx - pad, qy - pad, qx + pad, qy + pad), "intersects"
    )
    return boxes.where(F.expr(geo.box_distance_sql(qx, qy)) <= r).select("zcta")


def dataset_count(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes of the point, box and zone sets in one row."""
    pts = landmark_points(spark, folder).agg(F.count(F.lit(1)).alias("n_points"))
    raw = read_table(spark, folder, "zip_boxes").agg(F.count(F.lit(1)).alias("n_boxes"))
    distinct = zip_boxes(spark, folder).agg(F.count(F.lit(1)).alias("n_distinct_boxes"))
    zones = valid_zones(spark, folder).agg(F.count(F.lit(1)).alias("n_zones"))
    return pts.crossJoin(raw).crossJoin(distinct).crossJoin(zones)


def extent_points(spark: SparkSession, folder: str) -> DataFrame:
    """Count and bounding box of the positioned landmarks."""
    return q.extent(landmark_points(spark, folder))


def extent_rects(spark: SparkSession, folder: str) -> DataFrame:
    """Count and bounding box of the distinct postal boxes."""
    return q.extent(zip_boxes(spark, folder))


def extent_polygons(spark: SparkSession, folder: str) -> DataFrame:
    """Count and bounding box of the valid zones."""
    return q.extent(valid_zones(spark, folder).select("xmin", "ymin", "xmax", "ymax"))


def extent_circles(spark: SparkSession, folder: str) -> DataFrame:
    """Count and bounding box of the landmark circles."""
    return q.extent(circle_bounds_of(landmark_circles(spark, folder)))


def range_points(spark: SparkSession, folder: str) -> DataFrame:
    """Landmarks inside the closed query window."""
    return q.range_query(landmark_points(spark, folder), WINDOW)


def range_rects_within(spark: SparkSession, folder: str) -> DataFrame:
    """Postal boxes lying inside the closed query window."""
    return q.range_query(zip_boxes(spark, folder), WINDOW, "within")


def range_rects_intersects(spark: SparkSession, folder: str) -> DataFrame:
    """Postal boxes meeting or touching the closed query window."""
    return q.range_query(zip_boxes(spark, folder), WINDOW, "intersects")


def range_polygons_within(spark: SparkSession, folder: str) -> DataFrame:
    """Zones wholly inside the closed city window."""
    return q.range_query(valid_zones(spark, folder), CITY_WINDOW, "within").select("zone_id")


def range_polygons_intersects(spark: SparkSession, folder: str) -> DataFrame:
    """Zones whose closed region shares a point with the city window (exact test)."""
    return q.range_query(valid_zones(spark, folder), CITY_WINDOW, "intersects").select("zone_id")


def range_polygons_bbox(spark: SparkSession, folder: str) -> DataFrame:
    """Zones whose shell box meets the city window."""
    return q.range_query(valid_zones(spark, folder), CITY_WINDOW, "bbox").select("zone_id")


def knn_points(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 landmarks nearest the query point, ties by point_id."""
    return q.knn(landmark_points(spark, folder), *QUERY_POINT, 5, "point_id")


def knn_rects(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 postal boxes nearest the query point, ties by zcta."""
    return q.knn(zip_boxes(spark, folder), *QUERY_POINT, 5, "zcta")


def knn_polygons(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 zones nearest the city query point, ties by zone_id."""
    return q.knn_polygons(zones_table(spark, folder), *CITY_POINT, 5, "zone_id")


def zip_box_range_workload(spark: SparkSession, folder: str, shift: float = 0.0) -> DataFrame:
    """Count of postal boxes inside a 10 by 10 degree window shifted by ``shift``."""
    if not 0 <= shift < 11:
        raise ValueError("shift must lie in [0, 11)")
    x0, y0, x1, y1 = WINDOW
    win = (x0 + shift, y0 + shift, x1 + shift, y1 + shift)
    hits = q.range_query(zip_boxes(spark, folder), win, "within")
    return hits.agg(F.count(F.lit(1)).alias("n_within")).select(
        F.lit(float(shift)).alias("shift"), "n_within"
    )


def zip_box_range_workload_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """The range workload at shifts 0 and 3.5, one row each."""
    return zip_box_range_workload(spark, folder, 0.0).unionByName(
        zip_box_range_workload(spark, folder, 3.5)
    )


def zip_box_knn_workload(spark: SparkSession, folder: str) -> DataFrame:
    """The 1000 postal boxes nearest the query point, ties by zcta."""
    return q.knn(zip_boxes(spark, folder), *QUERY_POINT, 1000, "zcta")


# The same results in plain SQL over tables registered under their own names.
_PTS = "(SELECT point_id, x, y FROM landmarks WHERE x IS NOT NULL AND y IS NOT NULL)"
_BOXES = (
    "(SELECT DISTINCT zcta, least(x1, x2) AS xmin, least(y1, y2) AS ymin, "
    "greatest(x1, x2) AS xmax, greatest(y1, y2) AS ymax FROM zip_boxes)"
)

POINTS_TO_CIRCLES_SQL = f"SELECT point_id, x, y, 0.01::DOUBLE AS r FROM {_PTS}"
CIRCLE_CENTERS_SQL = f"SELECT point_id, x, y FROM {_PTS}"
CIRCLE_BOUNDS_SQL = (
    f"SELECT point_id, x - 0.01 AS xmin, y - 0.01 AS ymin, x + 0.01 AS xmax, y + 0.01 AS ymax FROM {_PTS}"
)
RECTS_TO_CIRCLES_SQL = (
    f"SELECT zcta, xmin + (xmax - xmin) / 2 AS x, ymin + (xmax - xmin) / 2 AS y, "
    f"(xmax - xmin) / 2 AS r FROM {_BOXES}"
)
CIRCLE_CONTAINS_POINT_SQL = (
    f"SELECT point_id, x, y FROM {_PTS} "
    "WHERE sqrt((x + 84.01) * (x + 84.01) + (y - 34.01) * (y - 34.01)) < 0.05"
)
CIRCLE_INTERSECTS_POINT_SQL = CIRCLE_CONTAINS_POINT_SQL.replace("< 0.05", "<= 0.05")
CIRCLE_INTERSECTS_RECT_SQL = (
    f"SELECT zcta FROM {_BOXES} WHERE "
    "sqrt(greatest(xmin + 84.01, -84.01 - xmax, 0) ^ 2 + greatest(ymin - 34.01, 34.01 - ymax, 0) ^ 2) <= 0.1"
)
EXTENT_POINTS_SQL = f"SELECT count(*) AS n, min(x), min(y), max(x), max(y) FROM {_PTS}"
EXTENT_RECTS_SQL = f"SELECT count(*) AS n, min(xmin), min(ymin), max(xmax), max(ymax) FROM {_BOXES}"
EXTENT_CIRCLES_SQL = (
    f"SELECT count(*) AS n, min(x - 0.01), min(y - 0.01), max(x + 0.01), max(y + 0.01) FROM {_PTS}"
)
RANGE_POINTS_SQL = (
    f"SELECT point_id, x, y FROM {_PTS} WHERE x BETWEEN -90.01 AND -80.01 AND y BETWEEN 30.01 AND 40.01"
)
RANGE_RECTS_WITHIN_SQL = (
    f"SELECT * FROM {_BOXES} WHERE xmin >= -90.01 AND xmax <= -80.01 AND ymin >= 30.01 AND ymax <= 40.01"
)
RANGE_RECTS_INTERSECTS_SQL = (
    f"SELECT * FROM {_BOXES} WHERE xmin <= -80.01 AND xmax >= -90.01 AND ymin <= 40.01 AND ymax >= 30.01"
)
KNN_POINTS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY d, point_id) AS INT) AS rank, point_id, d AS distance FROM "
    f"(SELECT point_id, sqrt((x + 84.01) ^ 2 + (y - 34.01) ^ 2) AS d FROM {_PTS}) "
    "QUALIFY rank <= 5"
)
_BOX_DIST = (
    "sqrt(greatest(xmin + 84.01, -84.01 - xmax, 0) ^ 2 + greatest(ymin - 34.01, 34.01 - ymax, 0) ^ 2)"
)
KNN_RECTS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY d, zcta) AS INT) AS rank, zcta, d AS distance FROM "
    f"(SELECT zcta, {_BOX_DIST} AS d FROM {_BOXES}) QUALIFY rank <= 5"
)
ZIP_BOX_KNN_WORKLOAD_SQL = KNN_RECTS_SQL.replace("rank <= 5", "rank <= 1000")
ZIP_BOX_RANGE_WORKLOAD_SQL = (
    "SELECT s AS shift, (SELECT count(*) FROM " + _BOXES + " b WHERE xmin >= -90.01 + s AND xmax <= -80.01 + s "
    "AND ymin >= 30.01 + s AND ymax <= 40.01 + s) AS n_within FROM (VALUES (0.0::DOUBLE), (3.5::DOUBLE)) v(s)"
)
DATASET_COUNT_SQL_PARTIAL = (
    f"SELECT (SELECT count(*) FROM {_PTS}), (SELECT count(*) FROM zip_boxes), (SELECT count(*) FROM {_BOXES})"
)
