"""Blocks of any radius, the reach of hot spots and their significance, against plain versions."""

import datetime as dt
from decimal import Decimal
from math import comb

import numpy as np
import pytest

from gridwise.operators import hotspot as hs
from gridwise.operators.neighborhood import block_sums, hotspot_reach, running_totals
from gridwise.operators.significance import chances, significant_cells
from pyspark.sql import functions as F


def cube_of(n_x, n_y, n_steps):
    return hs.Cube(Decimal(0), Decimal(0), n_x, n_y, dt.date(2015, 1, 1), n_steps)


def counts_of(spark, grid):
    """Occupied cells of a made-up array indexed by x, y and step."""
    rows = [(int(x), int(y), int(t), int(grid[x, y, t])) for x, y, t in zip(*np.nonzero(grid))]
    return spark.createDataFrame(rows, "cx long, cy long, time_step long, n long")


def around(grid, x, y, t, r):
    return grid[max(x - r, 0):x + r + 1, max(y - r, 0):y + r + 1, max(t - r, 0):t + r + 1]


@pytest.fixture(scope="module")
def grid():
    made = np.random.default_rng(3).poisson(0.4, (7, 6, 5))
    made[2:5, 2:4, 1:4] += 9
    return made


def test_block_sums_at_radius_three(spark, grid):
    cube = cube_of(*grid.shape)
    blocks = hs.all_cells(spark, cube).withColumn("radius", F.lit(3))
    got = {(r.cx, r.cy, r.time_step): r.b for r in block_sums(blocks, running_totals(counts_of(spark, grid), cube), cube).collect()}
    assert got == {at: around(grid, *at, 3).sum() for at in np.ndindex(grid.shape)}


def test_reach_equals_a_plain_search(spark, grid):
    def score(at, r):
        block = around(grid, *at, r)
        n, w = grid.size, block.size
        return None if n == w else round((block.sum() - grid.mean() * w) / (grid.std() * np.sqrt((n * w - w * w) / (n - 1))), 6)

    rows = hotspot_reach(counts_of(spark, grid), cube_of(*grid.shape)).collect()
    assert len(rows) == grid.size
    for row in rows:
        at, r = (row.cx, row.cy, row.time_step), 1
        while score(at, r + 1) is not None and score(at, r + 1) > score(at, r):
            r += 1
        assert (row.radius, row.w, row.b) == (r, around(grid, *at, r).size, around(grid, *at, r).sum())
        assert row.z_score == pytest.approx(score(at, r), abs=2e-6)


def test_reach_of_even_and_empty_counts(spark):
    for grid in (np.ones((4, 4, 4), int), np.zeros((4, 4, 4), int)):
        rows = hotspot_reach(counts_of(spark, grid), cube_of(4, 4, 4)).collect()
        assert {(r.radius, r.z_score) for r in rows} == {(1, None)} and len(rows) == 64
    assert hotspot_reach(counts_of(spark, np.ones((1, 1, 1), int)), cube_of(1, 1, 1)).count() == 1


def test_chances_equal_the_exact_ones(spark):
    """With one point in each of 40 cells, the sum over random cells is hypergeometric."""
    n, full = 1000, 40
    counts = spark.range(full).selectExpr("1L AS n")
    observed = spark.createDataFrame([(w, b) for w in (8, 27) for b in range(7)], "w long, b long")
    for row in chances(observed, counts, n).collect():
        true = sum(comb(full, k) * comb(n - full, row.w - k) for k in range(row.b, row.w + 1)) / comb(n, row.w)
        assert abs(row.p_value - true) <= 0.1 * true + 0.00002


def test_only_a_planted_hot_spot_is_significant(spark):
    even = np.random.default_rng(5).poisson(2, (20, 20, 10))
    cube = cube_of(*even.shape)
    assert significant_cells(counts_of(spark, even), cube).where("is_hot").count() <= 0.001 * even.size
    even[9:12, 9:12, 4:7] += 4
    hot = {(r.cx, r.cy, r.time_step) for r in significant_cells(counts_of(spark, even), cube).where("is_hot").collect()}
    assert (10, 10, 5) in hot
    assert all(7 < x < 13 and 7 < y < 13 and 2 < t < 8 for x, y, t in hot)
