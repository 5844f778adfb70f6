"""Tilings, tile assignment and clustered layouts."""

import pytest
from pyspark.sql import functions as F

from gridwise.operators import tiling as tl
from gridwise.plans import join_jobs as jj
from gridwise.plans import set_jobs as sj
from gridwise.plans import tiling_jobs as tj
from gridwise.sources.tables import landmark_points
from conftest import assert_same_rows

CASES = [
    (tj.tiles_equal_grid, tj.TILES_EQUAL_GRID_SQL),
    (tj.assign_tiles, tj.ASSIGN_TILES_SQL),
    (tj.co_tile, tj.CO_TILE_SQL),
    (tj.tile_balance, tj.TILE_BALANCE_SQL),
    (tj.join_rect_points_tiled, jj.JOIN_RECT_POINTS_SQL),
    (tj.range_points_clustered, sj.RANGE_POINTS_SQL),
    (tj.range_rects_clustered, sj.RANGE_RECTS_INTERSECTS_SQL),
    (tj.knn_clustered, sj.KNN_POINTS_SQL.replace("rank <= 5", "rank <= 1000")),
    (tj.rebalance_landmarks, tj.REBALANCE_LANDMARKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_tiling_job_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


def hilbert_reference(gx: int, gy: int, n: int = 32768) -> int:
    h, s = 0, n // 2
    while s > 0:
        rx = 1 if gx & s else 0
        ry = 1 if gy & s else 0
        h += s * s * ((3 * rx) ^ ry)
        if ry == 0:
            if rx == 1:
                gx, gy = n - 1 - gx, n - 1 - gy
            gx, gy = gy, gx
        s //= 2
    return h


def test_hilbert_key_matches_the_curve(spark, sf_dir):
    pts = landmark_points(spark, sf_dir)
    e = pts.agg(F.min("x"), F.min("y"), F.max("x"), F.max("y")).first()
    got = dict(tj.hilbert_key(spark, sf_dir).collect())
    for r in pts.collect():
        gx = int((r.x - e[0]) * 32767 / (e[2] - e[0]))
        gy = int((r.y - e[1]) * 32767 / (e[3] - e[1]))
        assert got[r.point_id] == hilbert_reference(gx, gy)


def test_hilbert_curve_visits_each_cell_once():
    keys = {hilbert_reference(x, y, 16) for x in range(16) for y in range(16)}
    assert keys == set(range(256))


def test_sample_is_reproducible_and_sized(spark):
    data = spark.range(200_000).select(
        F.col("id").alias("point_id"), (F.col("id") % 1000).cast("double").alias("x"),
        (F.col("id") % 777).cast("double").alias("y"))
    a = tl.tiling_sample(data, 100)
    b = tl.tiling_sample(data.repartition(13), 100)
    ids_a = {r[0] for r in a.select("point_id").collect()}
    assert ids_a == {r[0] for r in b.select("point_id").collect()}
    assert abs(len(ids_a) - 2000) <= 200


def test_sample_rules_for_small_sets(spark):
    data = spark.range(5000).select(F.col("id").alias("point_id"), F.lit(0.0).alias("x"), F.lit(0.0).alias("y"))
    assert tl.tiling_sample(data, 100).count() == 0
    with pytest.raises(ValueError):
        tl.tiling_sample(data.limit(50), 100)


def test_clustered_layout_laws(spark, sf_dir, duck):
    summary = tj.write_landmarks_clustered(spark, sf_dir)
    rows = summary.collect()
    total = duck.execute("SELECT count(*) FROM landmarks").fetchone()[0]
    assert sum(r.n_rows for r in rows) == total
    nulls = [r for r in rows if r.tile_id == -1]
    assert all(r.xmin is None for r in nulls)


@pytest.mark.parametrize("builder", [tj.tiles_hilbert, tj.tiles_str, tj.tiles_voronoi])
def test_sampled_tilings_cover_their_sample(spark, sf_dir, builder):
    tiles = builder(spark, sf_dir).collect()
    assert 1 <= len(tiles) <= 100
    assert all(t.xmin <= t.xmax and t.ymin <= t.ymax for t in tiles)
