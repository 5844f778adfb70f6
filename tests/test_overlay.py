"""Areas that polygons share, against known shapes and counted points.

The shapes are made up for the tests.
"""

import numpy as np
import pytest

from gridwise.operators.overlay import common_area, overlay_areas
from gridwise.plans.zone_jobs import zone_overlay_areas


def polygon(*rings):
    closed = [[*r, r[0]] for r in rings]
    xy = np.array([p for r in closed for p in r], float)
    return xy[:, 0], xy[:, 1], np.repeat(np.arange(len(rings)), [len(r) for r in closed])


def square(x, y, side):
    return [(x, y), (x + side, y), (x + side, y + side), (x, y + side)]


BOW_TIE = [(0, 0), (2, 2), (2, 0), (0, 2)]


@pytest.mark.parametrize("shapes, area", [
    ([polygon(square(0, 0, 2))], 4.0),
    ([polygon(square(0, 0, 2)), polygon(square(1, 1, 2)[::-1])], 1.0),
    ([polygon(square(0, 0, 2)), polygon(square(2, 0, 2))], 0.0),
    ([polygon(square(0, 0, 2)), polygon(square(0, 2, 2))], 0.0),
    ([polygon(square(0, 0, 2)), polygon(square(0.5, 5, 1))], 0.0),
    ([polygon(square(0, 0, 4), square(1, 1, 2)), polygon(square(1, 1, 2))], 0.0),
    ([polygon(square(0, 0, 4), square(1, 1, 2)), polygon(square(2, 2, 2))], 3.0),
    ([polygon(BOW_TIE)], 2.0),
    ([polygon(BOW_TIE), polygon(square(0, 0, 1))], 0.5),
    # A hole that reaches out of its shell, and two holes that overlap.
    ([polygon(square(0, 0, 2), square(1, 1, 2))], 3.0),
    ([polygon(square(0, 0, 4), square(1, 1, 2), square(2, 2, 1.5))], 16 - 4 - 1.25),
    # A ring that runs round twice is outside where it overlaps itself.
    ([polygon(square(0, 0, 2) + [(0, 0), *square(0, 0, 1)])], 3.0),
    # Triangles that share a slanted edge, one with an additional corner on it.
    ([polygon([(0, 0), (3, 1), (0, 1)]), polygon([(0, 0), (3, 0), (3, 1), (1.5, 0.5)])], 0.0),
    ([polygon([(0, 0), (3, 1), (0, 1)]), polygon([(0, 0), (3, 1), (1.5, 0.5), (0, 1)])], 0.75),
])
def test_known_areas(shapes, area):
    assert common_area(shapes) == pytest.approx(area, abs=1e-12)
    assert common_area(shapes[::-1]) == pytest.approx(area, abs=1e-12)
    moved = [(x - 74, y + 40, k) for x, y, k in shapes]
    assert common_area(moved) == pytest.approx(area, abs=1e-11)


def inside(xs, ys, ks, px, py):
    found = np.ones(px.shape, bool)
    for k in range(ks.max() + 1):
        x, y = xs[ks == k], ys[ks == k]
        odd = np.zeros(px.shape, bool)
        for ax, ay, bx, by in zip(x, y, x[1:], y[1:]):
            if ay != by:
                odd ^= ((ay > py) != (by > py)) & (px < ax + (py - ay) * (bx - ax) / (by - ay))
        found &= odd == (k == 0)
    return found


def test_random_rings_against_counted_points():
    draw = np.random.default_rng(5)
    px, py = np.meshgrid((np.arange(500) + 0.5) / 500, (np.arange(500) + 0.5) / 500)
    for _ in range(12):
        shapes = [polygon(*draw.random((draw.integers(1, 4), 9, 2)).tolist()) for _ in range(2)]
        counted = np.logical_and(*[inside(*s, px, py) for s in shapes]).mean()
        assert common_area(shapes) == pytest.approx(counted, abs=0.004)


def test_layers(spark):
    def layer(name, shapes):
        rows = [(i, [[dict(x=float(x), y=float(y)) for x, y in [*r, r[0]]] for r in s], *np.min(s[0], axis=0).astype(float).tolist(), *np.max(s[0], axis=0).astype(float).tolist()) for i, s in shapes]
        return spark.createDataFrame(rows, f"{name} long, rings array<array<struct<x:double,y:double>>>, xmin double, ymin double, xmax double, ymax double")

    left = layer("a", [(1, [square(0, 0, 2)]), (2, [square(0, 0, 2)]), (3, [square(9, 9, 1)])])
    right = layer("b", [(1, [square(1, 1, 2)]), (2, [square(2, 0, 1)]), (3, [BOW_TIE])])
    got = sorted(tuple(r) for r in overlay_areas(left, right, "a", "b", 1e-9).collect())
    assert got == [(a, b, pytest.approx(area), pytest.approx(area / 4)) for a in (1, 2) for b, area in ((1, 1.0), (3, 2.0))]
    assert overlay_areas(left.limit(0), right, "a", "b", 1e-9).count() == 0


def test_zone_maps(spark, sf_dir):
    shares = zone_overlay_areas(spark, sf_dir).toPandas()
    assert len(shares) > 40 and shares.share.between(0, 1 + 1e-9).all()
