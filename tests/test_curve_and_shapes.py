"""Key ranges of windows and distinct shapes, against plain versions."""

from pyspark.sql import functions as F

from gridwise.operators.curve import key_ranges, points_in_blocks, window_blocks
from gridwise.operators.distinct import distinct_matches
from gridwise.operators.tiling import HILBERT_SIDE, curve_position
from gridwise.plans import tiling_jobs, zone_jobs
from gridwise.plans.join_jobs import join_rect_points
from gridwise.sources.zones import with_polygon_box

LAST = float(HILBERT_SIDE - 1)


def test_ranges_are_the_runs_of_a_windows_cells(spark):
    """The extent is as wide as the grid, so coordinates are cell numbers."""
    ext = spark.createDataFrame([(0.0, 0.0, LAST, LAST)], "xmin double, ymin double, xmax double, ymax double")
    boxes = {
        "inner": (100.0, 37.0, 141.0, 63.0), "cell": (5.0, 5.0, 5.5, 5.5), "corner": (LAST - 9, LAST - 20, LAST + 50, LAST + 50),
        "outside": (-9.0, -9.0, -1.0, -1.0), "middle": (16370.0, 16380.0, 16390.0, 16386.0), "unknown": (None, 0.0, 1.0, 1.0),
    }
    windows = spark.createDataFrame([(k, *v) for k, v in boxes.items()], "name string, xmin double, ymin double, xmax double, ymax double")
    blocks = window_blocks(windows, "name", ext).checkpoint()
    got = {}
    for r in key_ranges(blocks, "name").collect():
        got.setdefault(r.name, set()).add((r.first_key, r.last_key))
    assert "outside" not in got and "unknown" not in got
    for name in ("inner", "cell", "corner", "middle"):
        x0, y0, x1, y1 = (int(min(v, LAST)) for v in boxes[name])
        cells = spark.range(x0, x1 + 1).withColumnRenamed("id", "gx").join(spark.range(y0, y1 + 1).withColumnRenamed("id", "gy"), how="cross")
        keys = sorted(r.k for r in cells.select(curve_position(F.col("gx"), F.col("gy")).alias("k")).collect())
        starts = [k for k in keys if k - 1 not in set(keys)]
        ends = [k for k in keys if k + 1 not in set(keys)]
        assert got[name] == set(zip(starts, ends))
    # Made-up points: two in the inner window, one elsewhere.
    at = spark.createDataFrame([(100, 37), (100, 37), (99, 37)], "gx long, gy long")
    counts = points_in_blocks(blocks, "name", at.select(curve_position(F.col("gx"), F.col("gy")).alias("hkey"))).collect()
    assert [tuple(r) for r in counts] == [("inner", 2)]


def test_curve_range_workload(spark, small_dir):
    rows = {r.zcta: r for r in tiling_jobs.curve_range_workload(spark, small_dir).collect()}
    inside = {r.zcta: r["count"] for r in join_rect_points(spark, small_dir).groupBy("zcta").count().collect()}
    assert {k: r.n_points for k, r in rows.items() if r.n_points} == inside
    assert all(r.n_read >= r.n_points for r in rows.values())
    keys = [r.hkey for r in tiling_jobs.hilbert_key(spark, small_dir).collect()]
    ranges = {}
    ext = tiling_jobs.extent(tiling_jobs.landmark_points(spark, small_dir))
    for r in key_ranges(window_blocks(tiling_jobs.zip_boxes(spark, small_dir), "zcta", ext), "zcta").collect():
        ranges.setdefault(r.zcta, []).append((r.first_key, r.last_key))
    for zcta, row in rows.items():
        own = ranges.get(zcta, [])
        assert row.n_ranges == len(own)
        assert row.n_read == sum(any(a <= k <= b for a, b in own) for k in keys)


def test_rotated_reversed_and_subdivided_copies_count_once(spark):
    square = [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0)]
    holes = [[(1.0, 1.0), (2.0, 1.0), (2.0, 2.0)], [(3.0, 3.0), (3.5, 3.0), (3.5, 3.5)]]
    close = lambda ring: ring + ring[:1]
    turn = lambda ring, k: ring[k:] + ring[:k]
    shapes = {
        7: [square], 3: [turn(square, 2)], 9: [turn(square[::-1], 1)], 5: [[(0.0, 0.0), (2.0, 0.0), *square[1:]]],
        8: [square, *holes], 4: [turn(square, 3), holes[1][::-1], turn(holes[0], 1)],
        # Touches itself at its least corner, so two rotations start alike.
        11: [[(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 0.0), (0.5, 2.0), (0.0, 2.0)]],
        12: [[(0.0, 0.0), (0.5, 2.0), (0.0, 2.0), (0.0, 0.0), (1.0, 0.0), (1.0, 1.0)]],
    }
    rows = [(k, [close(r) for r in rings]) for k, rings in shapes.items()]
    zones = with_polygon_box(spark.createDataFrame(rows, "zone_id long, rings array<array<struct<x: double, y: double>>>"))
    got = {r.zone_id: (r.n_copies, r.match_ids, r.n_matches) for r in distinct_matches(zones, "zone_id", zone_jobs._covering_zones).collect()}
    assert got[3] == (4, [3, 4, 11], 3)
    assert got[4] == (2, [4, 11], 2)
    assert got[11] == (2, [11], 1)
    assert set(got) == {3, 4, 11}


def test_distinct_zone_matches(spark, sf_dir):
    rows = {r.zone_id: r for r in zone_jobs.distinct_zone_matches(spark, sf_dir).collect()}
    pairs = {tuple(r) for r in zone_jobs.join_polygon_contains_polygon(spark, sf_dir).collect()}
    zones = {a for a, _ in pairs}
    name = {z: min(b for a, b in pairs if a == z and (b, a) in pairs) for z in zones}
    assert set(rows) == set(name.values())
    for z, row in rows.items():
        assert row.n_copies == sum(n == z for n in name.values())
        assert row.match_ids == sorted({name[b] for a, b in pairs if a == z})
        assert row.n_matches == len(row.match_ids)
