"""Grid joins against brute-force SQL pairs, and invariance of the pairs
under cell size and join strategy."""

import pytest
from pyspark.sql import functions as F

from gridwise.operators.join import grid_join
from gridwise.plans import join_jobs as jj
from gridwise.sources.tables import landmark_points, zip_boxes
from conftest import assert_same_rows

CASES = [
    (jj.join_rect_points, jj.JOIN_RECT_POINTS_SQL),
    (jj.join_rect_points_broadcast, jj.JOIN_RECT_POINTS_BROADCAST_SQL),
    (jj.landmarks_in_zip_boxes_count, jj.LANDMARKS_IN_ZIP_BOXES_COUNT_SQL),
    (jj.collect_matches, jj.COLLECT_MATCHES_SQL),
    (jj.join_rect_contains_rect, jj.JOIN_RECT_CONTAINS_RECT_SQL),
    (jj.join_rect_intersects_rect, jj.JOIN_RECT_INTERSECTS_RECT_SQL),
    (jj.zip_box_join_workload, jj.ZIP_BOX_JOIN_WORKLOAD_SQL),
    (jj.distance_join, jj.DISTANCE_JOIN_SQL),
    (jj.distance_join_square, jj.DISTANCE_JOIN_SQUARE_SQL),
    (jj.fuel_station_pickups, jj.FUEL_STATION_PICKUPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_join_matches_brute_force(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("cell", [0.05, 0.5, 3.0])
@pytest.mark.parametrize("strategy", ["broadcast", "shuffle"])
def test_box_pairs_do_not_depend_on_cells_or_strategy(spark, sf_dir, duck, cell, strategy):
    boxes = zip_boxes(spark, sf_dir)
    w = boxes.withColumnRenamed("zcta", "window_zcta")
    o = boxes.withColumnRenamed("zcta", "object_zcta")
    pairs = grid_join(w, o, "intersects", cell_size=cell, strategy=strategy)
    assert_same_rows(pairs.select("window_zcta", "object_zcta"), duck, jj.JOIN_RECT_INTERSECTS_RECT_SQL)


@pytest.mark.parametrize("cell", [0.01, 1.0])
def test_point_pairs_do_not_depend_on_cells(spark, sf_dir, duck, cell):
    pairs = grid_join(zip_boxes(spark, sf_dir), landmark_points(spark, sf_dir), cell_size=cell,
                      strategy="shuffle")
    assert_same_rows(pairs.select("zcta", "point_id"), duck, jj.JOIN_RECT_POINTS_SQL)


def test_edge_cases_of_boxes_and_points(spark):
    # Made-up shapes: a point on a corner, on an edge, a zero-area box, a huge box, a null point.
    boxes = spark.createDataFrame(
        [("a", 0.0, 0.0, 1.0, 1.0), ("flat", 2.0, 2.0, 2.0, 3.0), ("huge", -500.0, -500.0, 500.0, 500.0)],
        "zcta string, xmin double, ymin double, xmax double, ymax double",
    )
    points = spark.createDataFrame(
        [(1, 1.0, 1.0), (2, 0.5, 0.0), (3, 2.0, 2.5), (4, 1.0000001, 1.0), (5, None, None)],
        "point_id long, x double, y double",
    )
    got = sorted(tuple(r) for r in grid_join(boxes, points, cell_size=0.25).select("zcta", "point_id").collect())
    assert got == [("a", 1), ("a", 2), ("flat", 3), ("huge", 1), ("huge", 2), ("huge", 3), ("huge", 4)]


def test_broadcast_join_has_no_cartesian_product(spark, sf_dir):
    plan = jj.join_rect_points(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_hot_cell_shuffle_path_matches_broadcast(spark):
    # Made-up points: a third of them share one position (a cab stand), the rest spread out.
    from pyspark.sql import functions as F
    n = 30000
    pts = spark.range(n).select(
        F.col("id").alias("point_id"),
        F.when(F.col("id") % 3 == 0, F.lit(0.5)).otherwise((F.col("id") % 997) / 100.0).alias("x"),
        F.when(F.col("id") % 3 == 0, F.lit(0.5)).otherwise((F.col("id") % 991) / 100.0).alias("y"),
    )
    boxes = spark.createDataFrame(
        [("stand", 0.4, 0.4, 0.6, 0.6), ("wide", 0.0, 0.0, 5.0, 5.0), ("far", 8.0, 8.0, 9.0, 9.0)],
        "zcta string, xmin double, ymin double, xmax double, ymax double",
    )
    via_broadcast = grid_join(boxes, pts, strategy="broadcast", cell_size=0.05).groupBy("zcta").count()
    via_shuffle = grid_join(boxes, pts, strategy="shuffle", cell_size=0.05).groupBy("zcta").count()
    assert sorted(map(tuple, via_broadcast.collect())) == sorted(map(tuple, via_shuffle.collect()))


def test_polygon_join_strategies_agree(spark, sf_dir):
    from gridwise.operators.join import polygon_point_join
    from gridwise.sources.tables import pickup_points
    from gridwise.sources.zones import zones_table
    zones = zones_table(spark, sf_dir).select("zone_id", "rings", "xmin", "ymin", "xmax", "ymax")
    pts = pickup_points(spark, sf_dir)
    a = polygon_point_join(zones, pts, strategy="broadcast").select("zone_id", "ride_id")
    b = polygon_point_join(zones, pts, strategy="shuffle").select("zone_id", "ride_id")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
