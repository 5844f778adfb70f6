"""Zone parsing and exact polygon predicates against plain-Python geometry."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from gridwise.functions import geometry as geo
from gridwise.operators.join import polygon_point_join
from gridwise.plans import join_jobs as jj
from gridwise.plans import set_jobs as sj
from gridwise.plans import zone_jobs as zj
import plain_geometry as ref
from conftest import data_root


def expected_zones(folder):
    con = duckdb.connect()
    rows = con.execute(f"SELECT zone_id, wkt FROM '{folder}/zone_shapes.parquet'").fetchall()
    return {z: r for z, w in rows if (r := ref.parse_polygon_wkt(w)) is not None}


def expected_pickups(folder):
    con = duckdb.connect()
    return con.execute(
        f"SELECT DISTINCT ride_id, pickup_lon, pickup_lat FROM '{folder}/cab_rides.parquet' "
        "WHERE pickup_lon IS NOT NULL AND pickup_lat IS NOT NULL").fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_valid_zones_match_plain_parser(spark, scale):
    folder = os.path.join(data_root(), scale)
    want = expected_zones(folder)
    got = {r.zone_id: r for r in zj.read_zone_shapes(spark, folder).collect()}
    assert set(got) == set(want)
    for z, rings in want.items():
        g = got[z]
        assert [[(p.x, p.y) for p in ring] for ring in g.rings] == rings
        assert g.area == pytest.approx(ref.area(rings), rel=1e-9, abs=1e-12)
        assert g.xmin == min(p[0] for p in rings[0]) and g.ymax == max(p[1] for p in rings[0])


def test_point_in_zone_pairs_match_plain_test(spark, sf_dir):
    zones = expected_zones(sf_dir)
    want = set()
    for ride_id, x, y in expected_pickups(sf_dir):
        x, y = x + 0.0, y + 0.0
        for z, rings in zones.items():
            xs = [p[0] for p in rings[0]]
            ys = [p[1] for p in rings[0]]
            if min(xs) <= x <= max(xs) and min(ys) <= y <= max(ys) and ref.interior(x, y, rings):
                want.add((z, ride_id))
    got = {tuple(r) for r in jj.join_polygon_points(spark, sf_dir).collect()}
    assert got == want


def test_range_and_knn_over_zones_match_plain_geometry(spark, sf_dir):
    zones = expected_zones(sf_dir)
    x0, y0, x1, y1 = sj.CITY_WINDOW
    qx, qy = sj.CITY_POINT
    ranked = sorted((ref.distance(qx, qy, r), z) for z, r in zones.items())[:5]
    got = [(r.zone_id, r.distance) for r in sj.knn_polygons(spark, sf_dir).orderBy("rank").collect()]
    assert [z for _, z in ranked] == [z for z, _ in got]
    for (d, _), (_, gd) in zip(ranked, got):
        assert gd == pytest.approx(d, abs=1e-12)
    within = {z for z, r in zones.items()
              if all(x0 <= p[0] <= x1 and y0 <= p[1] <= y1 for p in r[0])}
    assert {r[0] for r in sj.range_polygons_within(spark, sf_dir).collect()} == within


def _rings_df(spark, rows):
    schema = "zone_id long, rings array<array<struct<x:double,y:double>>>"
    df = spark.createDataFrame(rows, schema)
    box = geo.ring_box_sql("rings[0]")
    return df.withColumns({k: F.expr(v) for k, v in box.items()})


def sq(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


# Made-up shapes for boundary cases: a concave U, a square with a hole,
# a square inside that hole, an identical copy, and edge-sharing neighbours.
U = [(0, 0), (6, 0), (6, 6), (4, 6), (4, 2), (2, 2), (2, 6), (0, 6), (0, 0)]
SHAPES = [
    (1, [U]),
    (2, [sq(1, 3, 5, 5)]),
    (3, [sq(0, 0, 10, 10), sq(3, 3, 7, 7)]),
    (4, [sq(4, 4, 6, 6)]),
    (5, [sq(0, 0, 10, 10)]),
    (6, [sq(3, 3, 7, 7)]),
    (7, [sq(0, 0, 2, 2)]),
    (8, [sq(0, 0, 2, 1)]),
    (9, [sq(0, 0, 10, 10), sq(3, 3, 7, 7)]),
]


def test_polygon_containment_cases(spark):
    shapes = _rings_df(spark, [(z, [[{"x": float(a), "y": float(b)} for a, b in r] for r in rings])
                               for z, rings in SHAPES])
    w = shapes.withColumnsRenamed({"zone_id": "w", "rings": "wr"})
    o = shapes.withColumnsRenamed({"zone_id": "o", "rings": "orings"})
    w = w.withColumnsRenamed({"wr": "window_rings"})
    o = o.withColumnsRenamed({"orings": "object_rings"})
    pairs = zj.polygon_contains_pairs(w, o)
    got = {tuple(r) for r in pairs.select("w", "o").collect()}
    self_pairs = {(z, z) for z, _ in SHAPES}
    expected = self_pairs | {
        (5, 1), (5, 2), (5, 3), (5, 4), (5, 6), (5, 7), (5, 8), (5, 9),
        (1, 4), (1, 7), (1, 8), (3, 7), (3, 8), (3, 9), (9, 3), (9, 7), (9, 8),
        (6, 4), (7, 8),
    }
    # The U holds neither the bar across its notch (2) nor anything crossing the notch.
    assert (1, 2) not in got
    # A window with a hole holds neither the hole's own square (6) nor a square inside it (4).
    assert (3, 6) not in got and (3, 4) not in got
    assert got == expected


def test_polygon_meets_window_cases(spark):
    shapes = _rings_df(spark, [(z, [[{"x": float(a), "y": float(b)} for a, b in r] for r in rings])
                               for z, rings in SHAPES])
    # Inside the U's notch: the U's box meets it, its area does not.
    notch = shapes.where(F.expr(geo.polygon_meets_box_sql("rings", 2.5, 3.0, 3.5, 5.0)))
    ids = {r[0] for r in notch.select("zone_id").collect()}
    assert 1 not in ids
    assert {2, 3, 5, 6, 9} <= ids
    # A window wholly inside the hole of zones 3 and 9 meets neither.
    in_hole = shapes.where(F.expr(geo.polygon_meets_box_sql("rings", 3.5, 3.5, 6.5, 6.5)))
    assert {r[0] for r in in_hole.select("zone_id").collect()} == {1, 2, 4, 5, 6}
    touching = shapes.where(F.expr(geo.polygon_meets_box_sql("rings", 6.0, 0.5, 7.0, 1.0)))
    assert 1 in {r[0] for r in touching.select("zone_id").collect()}


def on_slope(k, off=0):
    """A point of the line through (-73.95, 40.7) with slope 3/4, moved up by millionths."""
    return (round(-73.95 + 0.0004 * k, 6), round(40.7 + 0.0003 * k + off * 1e-6, 6))


def slanted(first, last, off=0, corner=(-73.95, 40.74)):
    """A triangle with one side on the slope, ``off`` millionths above it."""
    return [on_slope(first, off), on_slope(last, off), corner, on_slope(first, off)]


def _slanted_df(spark, rows):
    return _rings_df(spark, [(z, [[{"x": x, "y": y} for x, y in ring]]) for z, ring in rows])


def test_shapes_that_share_a_slanted_edge_are_covered(spark):
    windows = _slanted_df(spark, [(0, slanted(0, 100))]).withColumnsRenamed({"zone_id": "w", "rings": "window_rings"})
    inner = (-73.945, 40.72)
    touching = [(k, slanted(k, k + 7, 0, inner)) for k in range(1, 90)]
    leaving = [(1000 + k, slanted(k, k + 7, -1, inner)) for k in range(1, 90)]
    objects = _slanted_df(spark, touching + leaving).withColumnsRenamed({"zone_id": "o", "rings": "object_rings"})
    got = {r.o for r in zj.polygon_contains_pairs(windows, objects).select("o").collect()}
    assert got == {k for k, _ in touching}


def test_edge_across_a_notch_between_two_shared_stretches_leaves_the_window(spark):
    notch = [on_slope(0), on_slope(40), on_slope(45, 900), on_slope(50), on_slope(100), (-73.95, 40.74), on_slope(0)]
    windows = _slanted_df(spark, [(0, notch)]).withColumnsRenamed({"zone_id": "w", "rings": "window_rings"})
    objects = _slanted_df(spark, [(1, slanted(10, 30)), (2, slanted(30, 60)), (3, slanted(40, 50)), (4, slanted(50, 90))])
    objects = objects.withColumnsRenamed({"zone_id": "o", "rings": "object_rings"})
    got = {r.o for r in zj.polygon_contains_pairs(windows, objects).select("o").collect()}
    # The last triangle starts where the notch ends and passes above its tip.
    assert got == {1, 4}


def test_points_on_a_slanted_edge_are_outside(spark):
    zone = _slanted_df(spark, [(0, slanted(0, 100))])
    rows = [(1000 * (off + 1) + k, *on_slope(k, off)) for k in range(1, 100) for off in (-1, 0, 1)]
    points = spark.createDataFrame(rows, "id long, x double, y double")
    got = {r.id for r in polygon_point_join(zone, points).select("id").collect()}
    assert got == {2000 + k for k in range(1, 100)}


def test_window_that_touches_a_slanted_edge_meets_the_polygon(spark):
    zone = _slanted_df(spark, [(0, slanted(0, 100))])
    for k in range(5, 95, 10):
        x, y = on_slope(k)
        meets = [zone.where(F.expr(geo.polygon_meets_box_sql("rings", x, y - 0.001, x + 0.001, top))).count()
                 for top in (y, round(y - 1e-6, 6))]
        assert meets == [1, 0]


@pytest.mark.parametrize("job,sql", [
    (sj.polygon_bounds, zj.POLYGON_BOUNDS_SQL),
    (sj.extent_polygons, zj.EXTENT_POLYGONS_SQL),
    (sj.range_polygons_within, zj.RANGE_POLYGONS_WITHIN_SQL),
    (sj.range_polygons_bbox, zj.RANGE_POLYGONS_BBOX_SQL),
    (jj.join_polygon_polygon_bbox, zj.JOIN_POLYGON_POLYGON_BBOX_SQL),
    (jj.join_polygon_points_bbox, zj.JOIN_POLYGON_POINTS_BBOX_SQL),
    (sj.dataset_count, zj.DATASET_COUNT_SQL),
], ids=lambda v: getattr(v, "__name__", "sql"))
def test_zone_box_queries_match_sql(spark, sf_dir, duck, job, sql):
    from conftest import assert_same_rows
    assert_same_rows(job(spark, sf_dir), duck, sql)
