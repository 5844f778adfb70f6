"""Geometry text readers and the ride CSV parser on made-up odd lines."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from gridwise.functions.text_geometry import parse_geojson
from gridwise.operators import hotspot as hs
from gridwise.plans import ingest_jobs as ij
from gridwise.sources import shapes as sh
from gridwise.sources.ride_csv import RIDE_CSV_HEADER, parse_ride_lines

# Made-up geometry lines covering the odd forms the readers must handle.
LINES = [
    (1, "csv", "point", 2, "a,b,1.5,-2e1,extra"),
    (2, "tsv", "point", 1, "x\t  3.25 \t 4 "),
    (3, "csv", "point", 0, "1.0"),
    (4, "csv", "point", 0, "NA,2"),
    (5, "csv", "point", 0, "-0.0,7"),
    (6, "csv", "rectangle", 0, "3,4,1,2"),
    (7, "csv", "rectangle", 1, "id,0,0,0,5,note"),
    (8, "csv", "rectangle", 0, "1,2,3"),
    (9, "csv", "polygon", 0, "0,0,4,0,4,4,0,4,0,0"),
    (10, "csv", "polygon", 0, "0,0,4,0,4,4,0,4"),
    (11, "csv", "polygon", 1, "id,0,0,4,0,4"),
    (12, "geojson", "point", 0, '{ "coordinates" : [1, 2], "type":"Point"}'),
    (13, "geojson", "point", 0, '{"type":"Point","coordinates":[1,'),
    (14, "geojson", "rectangle", 0, '{"type": "LineString", "coordinates": [[-3, 1], [2, -5], [0, 4]]}'),
    (15, "geojson", "polygon", 0,
     '{"type":"Polygon","coordinates":[[[0,0],[4,0],[4,4],[0,4],[0,0]],[[1,1],[1,2],[2,2],[2,1],[1,1]]]}'),
    (16, "geojson", "polygon", 0, '{"type":"LineString","coordinates":[[0,0],[1,1]]}'),
    (17, "geojson", "polygon", 0, '{"type":"Polygon","coordinates":[[[0,0],[4,0],[4,4],[0,4]]]}'),
    (18, "wkt", "point", 1, "id\tPOINT (1 2)\textra"),
    (19, "wkt", "point", 0, "POLYGON ((5 6, 7 6, 7 9, 5 6))"),
    (20, "wkt", "rectangle", 0, "LINESTRING (1 8, -2 3)"),
    (21, "wkt", "polygon", 0, "polygon((0 0, 4 0, 4 4, 0 4, 0 0),(1 1, 1 2, 2 2, 2 1, 1 1))"),
    (22, "wkt", "polygon", 0, "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)))"),
    (23, "wkt", "polygon", 0, "POLYGON EMPTY"),
    (24, "wkt", "point", 3, "only\ttwo"),
    (25, "wkt", "rectangle", 0, "MULTIPOINT ((1 1), (3 -2))"),
    (26, "geojson", "rectangle", 0, '{"type":"MultiPolygon","coordinates":[[[[0,0],[1,0],[1,1],[0,0]]],[[[5,5],[6,5],[6,7],[5,5]]]]}'),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame(LINES, "line_id long, format string, kind string, field_offset int, line string")
    return {r.line_id: r for r in sh.parse_lines(df).collect()}


def test_delimited_points(parsed):
    assert (parsed[1].xmin, parsed[1].ymin) == (1.5, -20.0)
    assert (parsed[2].xmin, parsed[2].ymin) == (3.25, 4.0)
    assert parsed[3].reason and parsed[4].reason
    assert str(parsed[5].xmin) == "0.0"


def test_delimited_rectangles_and_polygons(parsed):
    r = parsed[6]
    assert (r.xmin, r.ymin, r.xmax, r.ymax) == (1.0, 2.0, 3.0, 4.0)
    assert parsed[7].reason is None and parsed[7].xmax == 0.0
    assert parsed[8].reason
    assert parsed[9].reason is None and len(parsed[9].parts[0]) == 5
    assert parsed[10].reason and parsed[11].reason


def test_geojson(parsed):
    assert (parsed[12].xmin, parsed[12].ymin) == (1.0, 2.0)
    assert parsed[13].reason
    r = parsed[14]
    assert (r.xmin, r.ymin, r.xmax, r.ymax) == (-3.0, -5.0, 2.0, 4.0)
    assert parsed[15].reason is None and len(parsed[15].parts) == 2
    assert parsed[16].reason and parsed[17].reason
    m = parsed[26]
    assert (m.xmin, m.ymin, m.xmax, m.ymax) == (0.0, 0.0, 6.0, 7.0)


def test_wkt(parsed):
    assert (parsed[18].xmin, parsed[18].ymin) == (1.0, 2.0)
    assert (parsed[19].xmin, parsed[19].ymin) == (5.0, 6.0)
    r = parsed[20]
    assert (r.xmin, r.ymin, r.xmax, r.ymax) == (-2.0, 3.0, 1.0, 8.0)
    assert parsed[21].reason is None and len(parsed[21].parts) == 2
    assert parsed[22].reason and parsed[23].reason and parsed[24].reason
    assert parsed[25].ymin == -2.0


def test_every_line_lands_once(parsed):
    assert len(parsed) == len(LINES)


def test_polygon_areas(spark):
    df = spark.createDataFrame([row for row in LINES if row[0] in (9, 15, 21)],
                               "line_id long, format string, kind string, field_offset int, line string")
    polys = sh.good(sh.read_shapes(df, "polygon", ("csv", "geojson", "wkt")), "polygon")
    areas = {r.line_id: r.area for r in polys.collect()}
    assert areas == {9: 16.0, 15: 15.0, 21: 15.0}


def test_files_are_converted_and_read_back(spark, tmp_path):
    """Lines of every kind and format as files, with some that are broken."""
    extra = [
        (40, "csv", "point", 0, "1.1e-7,-179.98765432109876"), (41, "csv", "point", 0, "1,2\r"), (42, "csv", "point", 0, "1,2"),
        (43, "csv", "circle", 0, "1,2,3"), (44, "xml", "point", 0, "<p/>"), (45, "csv", "point", 0, ""),
    ]
    files = {}
    for _, fmt, kind, offset, line in LINES + extra + extra[2:3]:
        files.setdefault((kind, fmt, offset), []).append(line)
    folders = []
    for i, (marks, lines) in enumerate(files.items()):
        (tmp_path / str(i)).mkdir()
        (tmp_path / str(i) / "part.txt").write_text("".join(f"{line}\n" for line in lines), newline="")
        folders.append((str(tmp_path / str(i)), *marks))
    output = str(tmp_path / "converted")
    rows = ij.convert_shape_files(spark, folders, output).collect()
    whole = spark.createDataFrame(LINES + extra, "line_id long, format string, kind string, field_offset int, line string")
    want = {(r.kind, r.format, r.field_offset, r.line): r for r in sh.parse_lines(whole).collect()}
    assert len([r for r in rows if r.line == "1,2"]) == 2
    for row in rows:
        read = want[row.kind, row.format, row.field_offset, row.line]
        assert read.reason is None and row[4:8] == (read.xmin, read.ymin, read.xmax, read.ymax)
        shape = json.loads(row.geojson)
        if row.kind == "polygon":
            assert shape["coordinates"] == [[[p.x, p.y] for p in ring] for ring in read.parts]
        elif row.kind == "point":
            assert shape == {"type": "Point", "coordinates": [read.xmin, read.ymin]}
        else:
            corners = shape["coordinates"][0]
            assert corners[0] == corners[4] == [row.xmin, row.ymin] and corners[2] == [row.xmax, row.ymax]
    written = spark.read.text(f"{output}/geojson").collect()
    assert sorted(r[0] for r in written) == sorted(r.geojson for r in rows)
    bad = {r.line: r.reason for r in spark.read.json(f"{output}/quarantine").collect()}
    assert bad["1,2\r"] == "carriage return inside" and bad["1,2,3"] == bad["<p/>"] == "unknown kind or format" and bad[""]
    assert len(rows) + spark.read.json(f"{output}/quarantine").count() == len(LINES + extra) + 1


def test_ride_csv_lines(spark):
    # Made-up ride lines: header repeats, CR endings, empty and cut-off lines, NA and exponent coordinates.
    rows = [
        (1, RIDE_CSV_HEADER + "\r"),
        (2, "2,2015-01-22 02:59:19,x,6,6.08,-73.9,40.7,1,N"),
        (3, ""),
        (4, "1,2015/01/10 15:07:33,x,1,3.18, -7.39e1 ,4.07E1,1,N\r"),
        (5, "1,2015-01-10 15:07:33,x,1,3.18,NA,40.78,1,N"),
        (6, "1,2015-01-10 15:07:33,x"),
        (7, RIDE_CSV_HEADER),
        (8, "1,2015-02-30 10:00:00,x,1,1,-73.9,40.7"),
        (9, "1,2015-01-05 10:00:00,x,1,1,-0.0,0"),
    ]
    df = spark.createDataFrame(rows, "line_id long, line string")
    got = {r.line_id: r for r in parse_ride_lines(df).collect()}
    assert set(got) == {2, 4, 5, 6, 8, 9}
    assert got[2].reason is None and got[2].pickup_at == dt.datetime(2015, 1, 22, 2, 59, 19)
    assert got[4].reason is None and (got[4].pickup_lon, got[4].pickup_lat) == (-73.9, 40.7)
    assert got[5].reason and got[6].reason and got[8].reason
    assert str(got[9].pickup_lon) == "0.0"


def test_cells_on_edges_and_weights(spark):
    # Made-up pickups on the 40.55 grid line, the top and right bounds, and a corner.
    rows = [
        (1, dt.datetime(2015, 1, 1, 0, 0), -74.25, 40.55),
        (2, dt.datetime(2015, 1, 31, 23, 59), -73.70, 40.90),
        (3, dt.datetime(2015, 1, 15, 12, 0), -74.0, 40.7),
    ]
    df = spark.createDataFrame(rows, "ride_id long, ts timestamp_ntz, lon double, lat double")
    cube = hs.fixed_cube()
    cells = hs.assign_cells(df, "lon", "lat", "ts", cube).withColumn("w", hs.block_weight(cube))
    got = {r.ride_id: (r.cx, r.cy, r.time_step, r.w) for r in cells.collect()}
    assert got[1] == (0, 5, 0, 2 * 3 * 2)
    assert got[2] == (54, 39, 30, 8)
    assert got[3] == (25, 20, 14, 27)


def test_geojson_rejects_trailing_text_and_quoted_coordinates(spark):
    lines = [
        '{"type": "Point", "coordinates": [1, 2]}',
        '{"type": "Point", "coordinates": [1, 2]} more',
        '{"type": "Point", "coordinates": [1, 2]}, {"type": "Point", "coordinates": [3, 4]}',
        '{"type": "Point", "coordinates": "[1, 2]"}',
    ]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, line string")
    rows = parse_geojson(df, "line").orderBy("i").collect()
    assert [r.reason for r in rows] == [None] + ["invalid JSON geometry"] * 3


def test_ride_lines_lose_one_carriage_return_and_need_real_seconds(spark):
    line = "1,2015-01-02 10:00:{},x,1,1,-73.9,40.7"
    lines = ["\r", "\r\r", line.format("59") + "\r", line.format("60")]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    rows = {r.line_id: r.reason for r in parse_ride_lines(df).collect()}
    assert rows == {1: "fewer than 7 fields", 2: None, 3: "bad pickup time"}
