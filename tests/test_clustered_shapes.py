"""Nearest shapes from clustered copies, and how long a copy lasts."""

import random

from pyspark.sql import functions as F

import plain_geometry as plain
from gridwise.operators import tiling as tl
from gridwise.plans import tiling_jobs
from gridwise.session import stored_once


def test_nearest_shapes_equal_a_full_search(spark, sf_dir, duck):
    got = [tuple(r) for r in tiling_jobs.knn_clustered_shapes(spark, sf_dir).orderBy("kind", "rank").collect()]
    boxes = duck.execute("""
        SELECT zcta, round(sqrt(greatest(least(x1, x2) + 84.01, -84.01 - greatest(x1, x2), 0) ** 2
          + greatest(least(y1, y2) - 34.01, 34.01 - greatest(y1, y2), 0) ** 2), 9) AS d
        FROM (SELECT DISTINCT zcta, x1, y1, x2, y2 FROM zip_boxes) ORDER BY d, zcta LIMIT 1000
    """).fetchall()
    zones = []
    for zone_id, wkt in duck.execute("SELECT zone_id, wkt FROM zone_shapes").fetchall():
        rings = plain.parse_polygon_wkt(wkt)
        if rings:
            zones.append((round(plain.distance(-73.95, 40.75, rings), 9), zone_id))
    want = [("box", i + 1, zcta, d) for i, (zcta, d) in enumerate(boxes)]
    want += [("zone", i + 1, str(z), d) for i, (d, z) in enumerate(sorted(zones)[:100])]
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert all(abs(a[3] - b[3]) < 2e-9 for a, b in zip(got, want))


def test_tiles_are_skipped_though_shapes_stick_out(spark, tmp_path):
    """Long boxes made up for the test reach far over their neighbours' tiles."""
    draw = random.Random(2)
    rows = []
    for i in range(2000):
        x, y, w = draw.uniform(0, 100), draw.uniform(0, 100), 30.0 if i % 50 == 0 else 0.5
        rows.append((i, x, y, x + w, y + 0.5))
    boxes = spark.createDataFrame(rows, "id long, xmin double, ymin double, xmax double, ymax double")
    summary = tl.write_clustered(boxes, str(tmp_path / "layout"), 40)
    for qx, qy in ((50.0, 50.0), (-20.0, 3.0)):
        read = tl.tiles_with_nearest(summary, qx, qy, 10)
        assert 0 < len(read) < summary.count()
        got = [(r.id, r.distance) for r in tl.clustered_knn(str(tmp_path / "layout"), spark, qx, qy, 10, "id", 9).orderBy("rank").collect()]
        away = lambda r: round((max(r[1] - qx, qx - r[3], 0) ** 2 + max(r[2] - qy, qy - r[4], 0) ** 2) ** 0.5, 9)
        assert got == [(i, d) for d, i in sorted((away(r), r[0]) for r in rows)[:10]]


def test_a_copy_is_kept_until_its_source_changes(spark, tmp_path):
    source, built = str(tmp_path / "source"), []

    def build(out):
        built.append(out)
        spark.read.parquet(source).write.parquet(f"{out}/copy")

    spark.range(3).write.parquet(source)
    first = stored_once(spark, "test_copies", source, "copy", build)
    again = stored_once(spark, "test_copies", source, "copy", build)
    assert len(built) == 1 and spark.read.parquet(f"{again}/copy").count() == 3 and again.endswith(first.split("/")[-1])
    spark.range(2).write.mode("append").parquet(source)
    changed = stored_once(spark, "test_copies", source, "copy", build)
    assert len(built) == 2 and spark.read.parquet(f"{changed}/copy").agg(F.count("*")).first()[0] == 5
