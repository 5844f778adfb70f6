"""Joins over tilings find what the joins without tiles find."""

from collections import Counter
import random

import pytest
from pyspark.sql import functions as F

from gridwise.operators import tiled_join as tj
from gridwise.operators.tiling import cuts_below
from gridwise.plans import join_jobs, tiling_jobs, zone_jobs


def test_cuts_below(spark):
    df = spark.createDataFrame([(v, [1.0, 3.0, 3.0, 7.0]) for v in (0.0, 1.0, 2.0, 3.0, 5.0, 9.0)], "v double, cuts array<double>")
    assert [r[0] for r in df.select(cuts_below(F.col("v"), F.col("cuts"))).collect()] == [0, 0, 1, 1, 3, 4]


def test_every_tiling_gives_the_untiled_matches(spark, sf_dir):
    got = tiling_jobs.join_over_tilings(spark, sf_dir).toPandas()
    untiled = {
        "points_in_boxes": join_jobs.join_rect_points(spark, sf_dir),
        "boxes_in_boxes": join_jobs.join_rect_contains_rect(spark, sf_dir),
        "zones_in_zones": zone_jobs.join_polygon_contains_polygon(spark, sf_dir),
    }
    assert not got.duplicated(["join_name", "tiling", "window_id"]).any()
    for name, pairs in untiled.items():
        want = Counter(str(r[0]) for r in pairs.collect())
        for tiling in tj.TILINGS:
            rows = got[(got.join_name == name) & (got.tiling == tiling)]
            assert Counter({r.window_id: r.n_matches for r in rows.itertuples()}) == want, (name, tiling)
            assert len(rows) >= len(want) and (name != "points_in_boxes" or (rows.n_matches == 0).any())


@pytest.mark.parametrize("tiling", tj.TILINGS)
def test_tiles_hold_every_object_once(spark, tiling):
    """A crowd, a far point and one without a position, made up for the test."""
    points = [(i, 1.0, 1.0) for i in range(300)] + [(300 + i, i / 10, -i / 7) for i in range(300)] + [(900, 1e6, 5.0), (901, None, 1.0)]
    placed = tj.place(spark.createDataFrame(points, "id long, x double, y double"), tiling, "id", 9)
    rows = placed.collect()
    assert sorted(r.id for r in rows) == [*range(600), 900]
    assert len({r.tile_id for r in rows}) > 1 and len({r.tile_id for r in rows if r.id < 300}) == 1
    assert {r.n_objects for r in tj.tile_boxes(placed).collect()} == set(Counter(r.tile_id for r in rows).values())
    assert tj.place(placed.drop("tile_id").limit(0), tiling, "id").count() == 0


def test_blocks_find_the_nearest_site_among_a_few(spark):
    """Points made up for the test: two towns and a wide country around them."""
    draw = random.Random(4)
    points = [(i, draw.gauss(i % 2 * 50, 0.5 if i % 5 else 30), draw.gauss(0, 0.5 if i % 5 else 30)) for i in range(20000)]
    objects = tj.in_blocks(spark.createDataFrame(points, "id long, x double, y double")).checkpoint()
    sites = [(i, *points[i][1:]) for i in range(300)]
    site_row = spark.createDataFrame([(sites,)], "sites array<struct<i: int, x: double, y: double>>")
    found = {r.id: r.tile_id for r in tj._nearest_site(objects, site_row).collect()}
    assert found == {i: min(((a - x) ** 2 + (b - y) ** 2, s) for s, a, b in sites)[1] for i, x, y in points}
    in_reach = tj._sites_in_reach(tj._boxed(objects, "block_id").crossJoin(site_row)).select(F.avg(F.size("sites"))).first()[0]
    assert in_reach < 60


def test_counts_by_blocks_equal_the_pairs(spark):
    """Boxes and points made up for the test: a crowd at one place, and ids that repeat."""
    draw = random.Random(5)
    points = [(i % 2900, draw.uniform(0, 9), draw.uniform(0, 9), i % 2900 < 100 or None) for i in range(3000)] + [(5000 + i, 4.0, 4.0, None) for i in range(900)]
    rows = spark.createDataFrame([(i, x, y, bool(r)) for i, x, y, r in points], "id long, x double, y double, repeated boolean")
    placed = tj.place(tj.in_blocks(rows).checkpoint(), "hilbert", "id", 9).checkpoint()
    boxes = [(str(i), x, y, x + draw.uniform(0, 6), y + draw.uniform(0, 6)) for i in range(60) for x, y in [(draw.uniform(0, 6), draw.uniform(0, 6))]]
    windows = spark.createDataFrame(boxes, "window_id string, xmin double, ymin double, xmax double, ymax double")
    dealt = tj.windows_in_tiles(windows, tj.tile_boxes(placed))
    want = {w: len({i for i, x, y, _ in points if a <= x <= c and b <= y <= d}) for w, a, b, c, d in boxes}
    assert {r.window_id: r.n_matches for r in tj.count_in_tiles(dealt, placed, "id").collect()} == {w: n for w, n in want.items() if n}
