"""Zone and point-set jobs: zone validation, zone-in-zone containment,
ride pickups as a point set, and GeoJSON output of landmarks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwise.functions import geometry as geo
from gridwise.functions.numbers import no_negative_zero
from gridwise.operators.distinct import distinct_matches
from gridwise.operators.join import grid_join
from gridwise.operators.overlay import overlay_areas
from gridwise.operators.union import polygon_union as _polygon_union
from gridwise.operators.union import shared_boundaries
from gridwise.session import new_job_dir, spread
from gridwise.sources.tables import landmark_points, read_table
from gridwise.sources.writers import point_geojson, write_points_geojson as _write_geojson
from gridwise.sources.zones import valid_zones, zone_quarantine, zones_table


def read_zone_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Valid zones with rings, shell box and area, written as a table.

    Invalid zones (null, empty, multi-part, unclosed or malformed WKT) are
    written with their reason to ``<job dir>/quarantine``; the valid zones go
    to ``<job dir>/zones`` and are returned from there.
    """
    out = new_job_dir(spark, "read_zone_shapes")
    zone_quarantine(spark, folder).write.parquet(f"{out}/quarantine")
    valid_zones(spark, folder, area=True).write.parquet(f"{out}/zones")
    return spark.read.parquet(f"{out}/zones").select(
        "zone_id", "rings", "xmin", "ymin", "xmax", "ymax", "area"
    )


def polygon_contains_pairs(windows: DataFrame, objects: DataFrame) -> DataFrame:
    """Candidate pairs (box containment) refined by exact polygon containment.

    ``windows`` carry ``window_rings`` and ``objects`` carry ``object_rings``
    beside their boxes.
    """
    return covering_pairs(grid_join(windows, spread(objects), "contains"))


def covering_pairs(cands: DataFrame) -> DataFrame:
    """Those pairs of ``window_rings`` and ``object_rings`` where the window covers the object.

    Identical shapes cover each other and skip the test.  It runs in stages: piece
    midpoints and hole points are computed once per pair as columns, then checked
    against the window.
    """
    same = F.col("window_rings") == F.col("object_rings")
    staged = cands.where(~same).withColumns(
        {
            "_mids": F.expr(geo.piece_midpoints_sql("object_rings", "window_rings")),
            "_hole_pts": F.expr(geo.hole_points_sql("window_rings")),
        }
    )
    covered = staged.where(
        F.expr(geo.covers_from_parts_sql("window_rings", "object_rings", "_mids", "_hole_pts"))
    )
    cols = [c for c in cands.columns]
    return cands.where(same).select(*cols).unionByName(covered.select(*cols))


def join_polygon_contains_polygon(spark: SparkSession, folder: str) -> DataFrame:
    """(window, object) zone pairs where the window covers the object exactly."""
    return _covering_zones(zones_table(spark, folder)).withColumnsRenamed(
        {"window_id": "window_zone_id", "object_id": "object_zone_id"}
    )


def _covering_zones(zones: DataFrame) -> DataFrame:
    """``(window_id, object_id)`` of the zones that cover each other or themselves."""
    zones = zones.select("zone_id", "rings", "xmin", "ymin", "xmax", "ymax")
    windows = zones.withColumnsRenamed({"zone_id": "window_id", "rings": "window_rings"})
    objects = zones.withColumnsRenamed({"zone_id": "object_id", "rings": "object_rings"})
    return polygon_contains_pairs(windows, objects).select("window_id", "object_id")


def distinct_zone_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The zone shapes inside each zone shape, equal shapes merged on both sides."""
    return distinct_matches(zones_table(spark, folder), "zone_id", _covering_zones)


def polygon_union(spark: SparkSession, folder: str) -> DataFrame:
    """The polygons of the union of all valid zones, holes and islands kept."""
    zones = zones_table(spark, folder).select("zone_id", "rings", "xmin", "ymin", "xmax", "ymax")
    return _polygon_union(zones, "zone_id")


def zone_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of valid zones sharing a stretch of boundary, with its length.

    The neighbourhood a zone-level hot-spot score needs: zones are neighbours
    when their boundaries share a segment, not merely when their boxes meet.
    """
    zones = zones_table(spark, folder).select("zone_id", "rings", "xmin", "ymin", "xmax", "ymax")
    return shared_boundaries(zones, "zone_id").select(
        F.col("id_a").alias("zone_a"), F.col("id_b").alias("zone_b"), "shared_length"
    )


def zone_overlay_areas(spark: SparkSession, folder: str) -> DataFrame:
    """The area that each zone shares with each zone of the other zone map.

    Pairs with less than a billionth of a square degree in common only touch.
    """
    taxi_zones = zones_table(spark, folder, table="taxi_zones").withColumnRenamed("zone_id", "taxi_zone_id")
    return overlay_areas(zones_table(spark, folder), taxi_zones, "zone_id", "taxi_zone_id", 1e-9)


def ride_pickup_points(spark: SparkSession, folder: str) -> DataFrame:
    """Every ride row with a pickup position as a point ``(ride_id, x, y, pickup_at)``."""
    rides = read_table(spark, folder, "cab_rides")
    return rides.where(F.col("pickup_lon").isNotNull() & F.col("pickup_lat").isNotNull()).select(
        "ride_id",
        no_negative_zero(F.col("pickup_lon")).alias("x"),
        no_negative_zero(F.col("pickup_lat")).alias("y"),
        "pickup_at",
    )


def write_points_geojson(spark: SparkSession, folder: str) -> DataFrame:
    """Positioned landmarks as GeoJSON Point text; also written one per line to a folder."""
    pts = landmark_points(spark, folder)
    out = new_job_dir(spark, "write_points_geojson")
    _write_geojson(pts, f"{out}/points")
    return point_geojson(pts).select("point_id", "geojson")


RIDE_PICKUP_POINTS_SQL = """
SELECT ride_id, CASE WHEN pickup_lon = 0 THEN 0.0 ELSE pickup_lon END AS x,
  CASE WHEN pickup_lat = 0 THEN 0.0 ELSE pickup_lat END AS y, pickup_at
FROM cab_rides WHERE pickup_lon IS NOT NULL AND pickup_lat IS NOT NULL
"""


# The valid zones in plain SQL: strict POLYGON text, numbers, closed rings of
# at least four points.  The queries below are stated over it.
VALID_ZONES_SQL = r"""
WITH z AS (
  SELECT zone_id, wkt, regexp_extract(wkt, '(?is)^\s*POLYGON\s*\((.*)\)\s*$', 1) AS body FROM zone_shapes
),
g AS (
  SELECT zone_id, regexp_extract_all(body, '\(([^()]*)\)', 1) AS grp FROM z
  WHERE wkt IS NOT NULL AND regexp_matches(wkt, '(?is)^\s*POLYGON\s*\(.*\)\s*$')
    AND regexp_matches(body, '^\s*\([^()]*\)(\s*,\s*\([^()]*\))*\s*$')
),
t AS (
  SELECT zone_id, list_transform(grp, lambda r: list_transform(string_split_regex(trim(r), '\s*,\s*'),
    lambda p: string_split_regex(trim(p), '\s+'))) AS toks FROM g
),
ok AS (
  SELECT zone_id, toks FROM t
  WHERE list_bool_and(list_transform(toks, lambda ring: len(ring) >= 4
      AND list_bool_and(list_transform(ring, lambda q: len(q) = 2 AND regexp_matches(q[1], '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AND regexp_matches(q[2], '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')))))
),
rings AS (
  SELECT zone_id, list_transform(toks, lambda ring: list_transform(ring, lambda q: {'x': CAST(q[1] AS DOUBLE), 'y': CAST(q[2] AS DOUBLE)})) AS rings FROM ok
)
SELECT zone_id, rings FROM rings
WHERE list_bool_and(list_transform(rings, lambda r: r[1].x = r[-1].x AND r[1].y = r[-1].y))
"""
_ZBOX = (
    "(SELECT zone_id, list_min(list_transform(rings[1], lambda p: p.x)) AS xmin, "
    "list_min(list_transform(rings[1], lambda p: p.y)) AS ymin, "
    "list_max(list_transform(rings[1], lambda p: p.x)) AS xmax, "
    "list_max(list_transform(rings[1], lambda p: p.y)) AS ymax FROM (" + VALID_ZONES_SQL + "))"
)
POLYGON_BOUNDS_SQL = f"SELECT zone_id, xmin, ymin, xmax, ymax FROM {_ZBOX}"
EXTENT_POLYGONS_SQL = f"SELECT count(*) AS n, min(xmin), min(ymin), max(xmax), max(ymax) FROM {_ZBOX}"
RANGE_POLYGONS_WITHIN_SQL = (
    f"SELECT zone_id FROM {_ZBOX} WHERE xmin >= -74.01 AND xmax <= -73.91 AND ymin >= 40.70 AND ymax <= 40.80"
)
RANGE_POLYGONS_BBOX_SQL = (
    f"SELECT zone_id FROM {_ZBOX} WHERE xmin <= -73.91 AND xmax >= -74.01 AND ymin <= 40.80 AND ymax >= 40.70"
)
JOIN_POLYGON_POLYGON_BBOX_SQL = (
    f"SELECT w.zone_id AS window_zone_id, o.zone_id AS object_zone_id FROM {_ZBOX} w JOIN {_ZBOX} o "
    "ON o.xmin <= w.xmax AND o.xmax >= w.xmin AND o.ymin <= w.ymax AND o.ymax >= w.ymin"
)
JOIN_POLYGON_POINTS_BBOX_SQL = (
    f"SELECT z.zone_id, p.ride_id FROM {_ZBOX} z JOIN (SELECT DISTINCT ride_id, pickup_lon AS x, pickup_lat AS y "
    "FROM cab_rides WHERE pickup_lon IS NOT NULL AND pickup_lat IS NOT NULL) p "
    "ON p.x BETWEEN z.xmin AND z.xmax AND p.y BETWEEN z.ymin AND z.ymax"
)
DATASET_COUNT_SQL = (
    "SELECT (SELECT count(*) FROM landmarks WHERE x IS NOT NULL AND y IS NOT NULL) AS n_points, "
    "(SELECT count(*) FROM zip_boxes) AS n_boxes, "
    "(SELECT count(*) FROM (SELECT DISTINCT * FROM zip_boxes)) AS n_distinct_boxes, "
    f"(SELECT count(*) FROM {_ZBOX}) AS n_zones"
)
