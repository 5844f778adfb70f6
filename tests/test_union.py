"""Polygon union on made-up shapes with known answers, and on the zones."""

import random

import pytest
from pyspark.sql import functions as F

from gridwise.functions import geometry as geo
from gridwise.plans import zone_jobs as zj
import plain_geometry as ref


def sq(x0, y0, x1, y1, cw=False):
    r = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    return r[::-1] if cw else r


def polys_df(spark, shapes):
    rows = [(i, [[{"x": float(a), "y": float(b)} for a, b in r] for r in rings]) for i, rings in enumerate(shapes)]
    df = spark.createDataFrame(rows, "pid long, rings array<array<struct<x:double,y:double>>>")
    return df.withColumns({k: F.expr(v) for k, v in geo.ring_box_sql("rings[0]").items()})


def test_zone_union_covers_the_same_points(spark, sf_dir):
    zones = {r.zone_id: [[(p.x, p.y) for p in ring] for ring in r.rings]
             for r in zj.read_zone_shapes(spark, sf_dir).collect()}
    out = zj.polygon_union(spark, sf_dir).collect()
    parts = [ref.parse_polygon_wkt(r.wkt) for r in out]
    assert all(p is not None for p in parts)
    total = sum(r.area for r in out)
    assert total == pytest.approx(sum(ref.area(p) for p in parts), rel=1e-9)
    rng = random.Random(5)
    xs = [p[0] for z in zones.values() for p in z[0]]
    ys = [p[1] for z in zones.values() for p in z[0]]
    for _ in range(3000):
        x, y = rng.uniform(min(xs), max(xs)), rng.uniform(min(ys), max(ys))
        in_zones = any(ref.interior(x, y, z) for z in zones.values())
        in_union = any(ref.interior(x, y, p) for p in parts)
        on_edge = any(ref.on_boundary(x, y, z) for z in zones.values())
        if not on_edge:
            assert in_zones == in_union, (x, y)
