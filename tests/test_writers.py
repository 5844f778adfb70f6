"""Writers: GeoJSON points read back exactly; hot-spot CSV keeps its order."""

import glob
import json
import tempfile

from gridwise.plans import zone_jobs as zj
from gridwise.sources.tables import landmark_points
from gridwise.sources.writers import write_hotspots_csv, write_points_geojson


def test_geojson_round_trip(spark, sf_dir):
    want = {r.point_id: (r.x, r.y) for r in landmark_points(spark, sf_dir).collect()}
    got = {r.point_id: json.loads(r.geojson) for r in zj.write_points_geojson(spark, sf_dir).collect()}
    assert set(got) == set(want)
    for pid, obj in got.items():
        assert set(obj) == {"type", "coordinates"} and obj["type"] == "Point"
        assert tuple(obj["coordinates"]) == want[pid]


def test_geojson_folder_holds_one_line_per_point(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="gridwise-geojson-") + "/points"
    write_points_geojson(landmark_points(spark, sf_dir), out)
    lines = [l for f in glob.glob(f"{out}/part-*") for l in open(f).read().splitlines()]
    coords = sorted(tuple(json.loads(l)["coordinates"]) for l in lines)
    want = sorted((r.x, r.y) for r in landmark_points(spark, sf_dir).collect())
    assert coords == want


def test_hotspot_csv_is_headerless_and_best_first(spark):
    # Made-up ranked cells.
    rows = [(4075, -7399, 3, 9.5), (4074, -7398, 1, 12.25), (4076, -7399, 2, 9.5)]
    top = spark.createDataFrame(rows, "cell_lat bigint, cell_lon bigint, time_step bigint, z_score double")
    out = tempfile.mkdtemp(prefix="gridwise-csv-") + "/top"
    back = write_hotspots_csv(top, out)
    lines = [l for f in sorted(glob.glob(f"{out}/part-*")) for l in open(f).read().splitlines()]
    assert lines == ["4074,-7398,1,12.25", "4075,-7399,3,9.5", "4076,-7399,2,9.5"]
    assert back.count() == 3
