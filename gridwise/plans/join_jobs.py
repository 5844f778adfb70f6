"""Spatial join jobs: boxes with points, boxes with boxes, zones with ride
pickups, zones with zones, and distance joins around landmarks.

All of them run through :func:`gridwise.operators.join.grid_join`, so the
theta join becomes an equi-join on grid cells and the exact test runs only on
candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwise.operators.join import distance_join as _distance_join
from gridwise.operators.join import grid_join, polygon_point_join
from gridwise.session import BROADCAST_MAX_ROWS, has_at_most
from gridwise.sources.tables import landmark_points, pickup_points, unique_rides, zip_boxes
from gridwise.sources.zones import zones_table

FUEL_STATION = "fuel_station"
FUEL_DISTANCE = 0.002


def box_point_pairs(spark: SparkSession, folder: str, strategy: str = "auto") -> DataFrame:
    """(zcta, point_id) for every landmark inside a closed postal box."""
    boxes = zip_boxes(spark, folder)
    points = landmark_points(spark, folder)
    return grid_join(boxes, points, "contains", strategy=strategy).select("zcta", "point_id")


def join_rect_points(spark: SparkSession, folder: str) -> DataFrame:
    """Every (postal box, landmark) pair with the landmark in the closed box."""
    return box_point_pairs(spark, folder)


def join_rect_points_broadcast(spark: SparkSession, folder: str) -> DataFrame:
    """Box-landmark pairs with the box set shipped whole to every task.

    Boxes with no landmark appear once with a null point_id.  The box set is
    broadcast only after checking its size; beyond the limit the join
    shuffles instead, with the same result.
    """
    boxes = zip_boxes(spark, folder)
    small = has_at_most(boxes, BROADCAST_MAX_ROWS // 16)
    pairs = box_point_pairs(spark, folder, "broadcast" if small else "shuffle")
    unmatched = boxes.select("zcta").join(pairs.select("zcta"), "zcta", "left_anti")
    return pairs.unionByName(unmatched.select("zcta", F.lit(None).cast("bigint").alias("point_id")))


def collect_matches(spark: SparkSession, folder: str) -> DataFrame:
    """One row per postal box with the sorted ids of the landmarks inside it.

    Pairs are aggregated map-side before the shuffle on zcta; boxes without a
    landmark get an empty array.
    """
    boxes = zip_boxes(spark, folder).select("zcta")
    grouped = box_point_pairs(spark, folder).groupBy("zcta").agg(
        F.array_sort(F.collect_set("point_id")).alias("point_ids")
    )
    out = boxes.join(grouped, "zcta", "left").select(
        "zcta", F.coalesce("point_ids", F.array().cast("array<bigint>")).alias("point_ids")
    )
    return out.withColumn("n_matches", F.size("point_ids").cast("bigint"))


def landmarks_in_zip_boxes_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of (postal box, landmark) containment pairs."""
    return box_point_pairs(spark, folder).agg(F.count(F.lit(1)).alias("pair_count"))


def _box_box(spark: SparkSession, folder: str, predicate: str) -> DataFrame:
    boxes = zip_boxes(spark, folder)
    windows = boxes.withColumnRenamed("zcta", "window_zcta")
    objects = boxes.withColumnRenamed("zcta", "object_zcta")
    return grid_join(windows, objects, predicate).select("window_zcta", "object_zcta")


def join_rect_contains_rect(spark: SparkSession, folder: str) -> DataFrame:
    """(window, object) postal box pairs where the window contains the object."""
    return _box_box(spark, folder, "contains")


def join_rect_intersects_rect(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered postal box pairs whose closed boxes meet."""
    return _box_box(spark, folder, "intersects")


def zip_box_join_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Number of (window, object) postal box containment pairs."""
    return _box_box(spark, folder, "contains").agg(F.count(F.lit(1)).alias("pair_count"))


def _zone_windows(spark: SparkSession, folder: str) -> DataFrame:
    return zones_table(spark, folder).select("zone_id", "rings", "xmin", "ymin", "xmax", "ymax")


def zone_pickup_pairs(
    zones: DataFrame, points: DataFrame, exact: bool = True
) -> DataFrame:
    """(zone columns, point columns) with the point strictly inside the zone.

    With ``exact=False`` the zone's closed shell box stands in for it.
    """
    if exact:
        return polygon_point_join(zones, points)
    return grid_join(zones, points, "contains")


def join_polygon_points(spark: SparkSession, folder: str) -> DataFrame:
    """(zone_id, ride_id) with the ride's pickup strictly inside the zone."""
    pairs = zone_pickup_pairs(_zone_windows(spark, folder), pickup_points(spark, folder))
    return pairs.select("zone_id", "ride_id")


def join_polygon_points_bbox(spark: SparkSession, folder: str) -> DataFrame:
    """(zone_id, ride_id) with the pickup in the zone's closed shell box."""
    zones = _zone_windows(spark, folder).drop("rings")
    pairs = zone_pickup_pairs(zones, pickup_points(spark, folder), exact=False)
    return pairs.select("zone_id", "ride_id")


def pickups_per_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Rides picked up strictly inside each valid zone, zones without rides kept."""
    zones = _zone_windows(spark, folder)
    counts = (
        zone_pickup_pairs(zones, pickup_points(spark, folder))
        .groupBy("zone_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return zones.select("zone_id").join(counts, "zone_id", "left").select(
        "zone_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_pickups")
    )


def zone_daily_pickups(spark: SparkSession, folder: str) -> DataFrame:
    """Rides per zone and day of January 2015 (days counted from Jan 1)."""
    jan = (F.col("pickup_at") >= F.lit("2015-01-01 00:00:00").cast("timestamp_ntz")) & (
        F.col("pickup_at") < F.lit("2015-02-01 00:00:00").cast("timestamp_ntz")
    )
    rides = pickup_points(spark, folder, "pickup_at", where=jan)
    pairs = zone_pickup_pairs(_zone_windows(spark, folder), rides)
    day = F.datediff(F.to_date("pickup_at"), F.lit("2015-01-01").cast("date")).cast("bigint")
    return pairs.groupBy("zone_id", day.alias("time_step")).agg(
        F.count(F.lit(1)).alias("n_pickups")
    )


def zone_od_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Rides from each pickup zone to each dropoff zone.

    Each end is matched to zones by its own grid join; the two pair sets are
    then joined on ride_id.
    """
    ends = ("pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat")
    filled = F.lit(True)
    for c in ends:
        filled = filled & F.col(c).isNotNull()
    rides = unique_rides(spark, folder, *ends, where=filled)
    zones = _zone_windows(spark, folder)

    def ends_in_zones(lon: str, lat: str, name: str) -> DataFrame:
        pts = rides.select("ride_id", F.col(lon).alias("x"), F.col(lat).alias("y"))
        return zone_pickup_pairs(zones, pts).select("ride_id", F.col("zone_id").alias(name))

    pick = ends_in_zones("pickup_lon", "pickup_lat", "pickup_zone_id")
    drop = ends_in_zones("dropoff_lon", "dropoff_lat", "dropoff_zone_id")
    return pick.join(drop, "ride_id").groupBy("pickup_zone_id", "dropoff_zone_id").agg(
        F.count(F.lit(1)).alias("n_rides")
    )


def join_polygon_polygon_bbox(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered zone pairs whose shell boxes meet or touch."""
    boxes = _zone_windows(spark, folder).drop("rings")
    w = boxes.withColumnRenamed("zone_id", "window_zone_id")
    o = boxes.withColumnRenamed("zone_id", "object_zone_id")
    return grid_join(w, o, "intersects").select("window_zone_id", "object_zone_id")


def _fuel_centers(spark: SparkSession, folder: str) -> DataFrame:
    lm = landmark_points(spark, folder, "category")
    return lm.where(F.col("category") == FUEL_STATION).select(
        F.col("point_id").alias("center_id"), F.col("x").alias("cx_"), F.col("y").alias("cy_")
    )


def distance_join(spark: SparkSession, folder: str) -> DataFrame:
    """(fuel station, landmark) pairs closer than 0.002 degrees."""
    pairs = _distance_join(_fuel_centers(spark, folder), landmark_points(spark, folder), FUEL_DISTANCE)
    return pairs.select("center_id", "point_id")


def distance_join_square(spark: SparkSession, folder: str) -> DataFrame:
    """(fuel station, landmark) pairs within the closed square of half-width 0.002."""
    pairs = _distance_join(
        _fuel_centers(spark, folder), landmark_points(spark, folder), FUEL_DISTANCE, "chebyshev"
    )
    return pairs.select("center_id", "point_id")


def fuel_station_pickups(spark: SparkSession, folder: str) -> DataFrame:
    """Ride pickups closer than 0.002 degrees to each fuel station, 0 when none."""
    centers = _fuel_centers(spark, folder)
    pairs = _distance_join(centers, pickup_points(spark, folder), FUEL_DISTANCE)
    counts = pairs.groupBy("center_id").agg(F.count(F.lit(1)).alias("n"))
    return centers.join(counts, "center_id", "left").select(
        F.col("center_id").alias("point_id"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n_pickups")
    )


# The same results in brute-force SQL over tables registered under their own names.
_PTS = "(SELECT point_id, x, y FROM landmarks WHERE x IS NOT NULL AND y IS NOT NULL)"
_BOXES = (
    "(SELECT DISTINCT zcta, least(x1, x2) AS xmin, least(y1, y2) AS ymin, "
    "greatest(x1, x2) AS xmax, greatest(y1, y2) AS ymax FROM zip_boxes)"
)
_FUEL = (
    "(SELECT point_id AS center_id, x AS cx, y AS cy FROM landmarks "
    "WHERE category = 'fuel_station' AND x IS NOT NULL AND y IS NOT NULL)"
)
JOIN_RECT_POINTS_SQL = (
    f"SELECT b.zcta, p.point_id FROM {_BOXES} b JOIN {_PTS} p "
    "ON p.x BETWEEN b.xmin AND b.xmax AND p.y BETWEEN b.ymin AND b.ymax"
)
JOIN_RECT_POINTS_BROADCAST_SQL = (
    f"SELECT b.zcta, p.point_id FROM {_BOXES} b LEFT JOIN {_PTS} p "
    "ON p.x BETWEEN b.xmin AND b.xmax AND p.y BETWEEN b.ymin AND b.ymax"
)
LANDMARKS_IN_ZIP_BOXES_COUNT_SQL = f"SELECT count(*) AS pair_count FROM ({JOIN_RECT_POINTS_SQL})"
COLLECT_MATCHES_SQL = (
    "SELECT zcta, coalesce(list_sort(list(DISTINCT point_id) FILTER (WHERE point_id IS NOT NULL)), []::BIGINT[]) AS point_ids, "
    "count(DISTINCT point_id) AS n_matches "
    f"FROM ({JOIN_RECT_POINTS_BROADCAST_SQL}) GROUP BY zcta"
)
JOIN_RECT_CONTAINS_RECT_SQL = (
    f"SELECT w.zcta AS window_zcta, o.zcta AS object_zcta FROM {_BOXES} w JOIN {_BOXES} o "
    "ON w.xmin <= o.xmin AND o.xmax <= w.xmax AND w.ymin <= o.ymin AND o.ymax <= w.ymax"
)
JOIN_RECT_INTERSECTS_RECT_SQL = (
    f"SELECT w.zcta AS window_zcta, o.zcta AS object_zcta FROM {_BOXES} w JOIN {_BOXES} o "
    "ON o.xmin <= w.xmax AND o.xmax >= w.xmin AND o.ymin <= w.ymax AND o.ymax >= w.ymin"
)
ZIP_BOX_JOIN_WORKLOAD_SQL = f"SELECT count(*) AS pair_count FROM ({JOIN_RECT_CONTAINS_RECT_SQL})"
DISTANCE_JOIN_SQL = (
    f"SELECT c.center_id, p.point_id FROM {_FUEL} c JOIN {_PTS} p "
    "ON sqrt((p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy)) < 0.002"
)
DISTANCE_JOIN_SQUARE_SQL = (
    f"SELECT c.center_id, p.point_id FROM {_FUEL} c JOIN {_PTS} p "
    "ON abs(p.x - c.cx) <= 0.002 AND abs(p.y - c.cy) <= 0.002"
)
_PICKUPS = (
    "(SELECT DISTINCT ride_id, pickup_lon AS x, pickup_lat AS y FROM cab_rides "
    "WHERE pickup_lon IS NOT NULL AND pickup_lat IS NOT NULL)"
)
FUEL_STATION_PICKUPS_SQL = (
    f"SELECT c.center_id AS point_id, count(p.ride_id) AS n_pickups FROM {_FUEL} c LEFT JOIN {_PICKUPS} p "
    "ON sqrt((p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy)) < 0.002 GROUP BY c.center_id"
)
