"""Tiling and clustered-layout jobs over landmarks and postal boxes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwise.operators import tiled_join as tj
from gridwise.operators import tiling as tl
from gridwise.operators.curve import key_ranges, points_in_blocks, window_blocks
from gridwise.operators.query import extent
from gridwise.session import BROADCAST_MAX_ROWS, has_at_most, new_job_dir, stored_once
from gridwise.plans.join_jobs import box_point_pairs
from gridwise.plans.zone_jobs import covering_pairs
from gridwise.sources.tables import landmark_points, read_table, table_path, zip_boxes
from gridwise.sources.zones import zones_table

N_TILES = 100
REBALANCE_PARTITIONS = 200
WINDOW = (-90.01, 30.01, -80.01, 40.01)
QUERY_POINT = (-84.01, 34.01)
CITY_POINT = (-73.95, 40.75)
DECIMALS = 9
# Tiles of the box and zone layouts, whose tables do not grow with the rides.
SHAPE_TILES = 16


def tiling_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Reproducible ~1% sample of the positioned landmarks."""
    return tl.tiling_sample(landmark_points(spark, folder), N_TILES)


def _landmark_tiles(spark: SparkSession, folder: str) -> DataFrame:
    return tl.equal_grid_tiles(extent(landmark_points(spark, folder)), N_TILES)


def tiles_equal_grid(spark: SparkSession, folder: str) -> DataFrame:
    """10 by 10 equal tiles over the landmark extent, ids i * 10 + j."""
    return _landmark_tiles(spark, folder)


def hilbert_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each positioned landmark's Hilbert curve index over the landmark extent."""
    return tl.with_hilbert_key(landmark_points(spark, folder)).select("point_id", "hkey")


def curve_range_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Every postal box as ranges of the Hilbert key, and how many landmarks they read in vain.

    The ranges are written to ``<job dir>/ranges``.
    """
    boxes, points = zip_boxes(spark, folder), landmark_points(spark, folder)
    out, ext = new_job_dir(spark, "curve_range_workload"), extent(points)
    window_blocks(boxes, "zcta", ext).write.parquet(f"{out}/blocks")
    blocks = spark.read.parquet(f"{out}/blocks")
    key_ranges(blocks, "zcta").write.parquet(f"{out}/ranges")
    found = [
        spark.read.parquet(f"{out}/ranges").groupBy("zcta").agg(F.count("*").alias("n_ranges")),
        points_in_blocks(blocks, "zcta", tl.with_hilbert_key(points, ext)),
        box_point_pairs(spark, folder).groupBy("zcta").agg(F.count("*").alias("n_points")),
    ]
    counted = boxes.select("zcta")
    for counts in found:
        counted = counted.join(counts, "zcta", "left")
    return counted.na.fill(0)


def _sampled_tiles(spark: SparkSession, folder: str, build) -> DataFrame:
    """Tiles that ``build`` makes of the sample; one tile over all points without a sample."""
    pts = landmark_points(spark, folder)
    sample = tl.tiling_sample(pts, N_TILES)
    if sample.isEmpty():
        return extent(pts).select(
            F.lit(0).alias("tile_id"), "xmin", "ymin", "xmax", "ymax", F.lit(0).cast("bigint").alias("n_sample")
        )
    return build(sample, pts)


def tiles_hilbert(spark: SparkSession, folder: str) -> DataFrame:
    """Tiles from 100 Hilbert-key quantile ranges of the sample."""
    return _sampled_tiles(spark, folder, lambda sample, pts: tl.hilbert_tiles(sample, N_TILES, extent(pts)))


def tiles_str(spark: SparkSession, folder: str) -> DataFrame:
    """Sort-tile-recursive tiles of the sample."""
    return _sampled_tiles(spark, folder, lambda sample, pts: tl.str_tiles(sample, N_TILES))


def tiles_voronoi(spark: SparkSession, folder: str) -> DataFrame:
    """Boxes of the sample points nearest each of ~100 sample sites."""
    return _sampled_tiles(spark, folder, lambda sample, pts: tl.voronoi_tiles(sample, N_TILES))


def assign_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """(point_id, tile_id) for every equal-grid tile a landmark lies in."""
    return tl.assign_tiles(landmark_points(spark, folder), _landmark_tiles(spark, folder)).select(
        "point_id", "tile_id"
    )


def co_tile(spark: SparkSession, folder: str) -> DataFrame:
    """(zcta, tile_id) for every landmark tile a postal box meets, -1 when none holds it."""
    return tl.assign_tiles(zip_boxes(spark, folder), _landmark_tiles(spark, folder)).select(
        "zcta", "tile_id"
    )


def tile_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and share of rows per equal-grid tile of the landmark assignment."""
    return tl.tile_balance(assign_tiles(spark, folder))


def join_rect_points_tiled(spark: SparkSession, folder: str) -> DataFrame:
    """The postal box and landmark join run over the equal-grid tiling of both sides.

    Points go to every tile they lie in and boxes to every tile they meet
    plus the overflow tile.  A pair is kept only in the point's home tile
    (its smallest tile id), so pairs met in several tiles come out once
    without a de-duplicating shuffle.
    """
    tiles = _landmark_tiles(spark, folder)
    points = tl.assign_tiles(landmark_points(spark, folder), tiles, home=True)
    boxes = tl.assign_tiles(zip_boxes(spark, folder), tiles)
    if has_at_most(boxes, BROADCAST_MAX_ROWS):
        pairs = points.join(F.broadcast(boxes), "tile_id")
    else:
        # A crowded tile would land in one task: spread each tile's points
        # over sub-keys and copy its boxes to every sub-key.
        salts = tl.TILE_SALTS
        points = points.withColumn("_salt", F.pmod(F.xxhash64("point_id"), F.lit(salts)))
        boxes = boxes.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        pairs = points.join(boxes, ["tile_id", "_salt"])
    pairs = pairs.where(
        (F.col("tile_id") == F.col("home_tile"))
        & F.col("x").between(F.col("xmin"), F.col("xmax"))
        & F.col("y").between(F.col("ymin"), F.col("ymax"))
    )
    return pairs.select("zcta", "point_id")


def join_over_tilings(spark: SparkSession, folder: str) -> DataFrame:
    """Matches of every window in three joins, each run over four tilings of its objects.

    Landmarks in postal boxes, postal boxes in postal boxes and zones in zones.  The
    numbers of objects and windows of every tile go to ``<job dir>/tiles``, to compare
    how the tilings balance the work.
    """
    base = new_job_dir(spark, "join_over_tilings")
    zip_boxes(spark, folder).write.parquet(f"{base}/boxes")
    boxes = spark.read.parquet(f"{base}/boxes").withColumnRenamed("zcta", "window_id")
    zones = zones_table(spark, folder)
    named = zones.withColumn("window_id", F.col("zone_id").cast("string"))
    joins = {
        "points_in_boxes": (boxes, landmark_points(spark, folder), "point_id"),
        "boxes_in_boxes": (boxes, boxes.withColumnRenamed("window_id", "object_id"), "object_id"),
        "zones_in_zones": (
            named.select("window_id", F.col("rings").alias("window_rings"), *tj.BOX),
            zones.select("zone_id", F.col("rings").alias("object_rings"), *tj.BOX), "zone_id",
        ),
    }
    cores = spark.sparkContext.defaultParallelism
    for join_name, (windows, objects, id_col) in joins.items():
        repeated = objects.groupBy(id_col).count().where("count > 1").select(id_col, F.lit(True).alias("repeated"))
        marked = objects.join(repeated, id_col, "left").fillna(False, ["repeated"])
        tj.in_blocks(tj.with_centres(marked)).write.parquet(f"{base}/objects/{join_name}")
        objects = spark.read.parquet(f"{base}/objects/{join_name}")
        for tiling in tj.TILINGS:
            part = f"join_name={join_name}/tiling={tiling}"
            tj.place(objects, tiling, id_col, N_TILES).write.parquet(f"{base}/placed/{part}")
            placed = spark.read.parquet(f"{base}/placed/{part}")
            tiles = tj.tile_boxes(placed)
            tj.windows_in_tiles(windows.select("window_id", *tj.BOX), tiles).write.parquet(f"{base}/dealt/{part}")
            dealt = spark.read.parquet(f"{base}/dealt/{part}")
            held = dealt.groupBy("tile_id").agg(F.count("*").alias("n_windows"))
            tiles.join(held, "tile_id", "left").fillna(0, ["n_windows"]).write.parquet(f"{base}/tiles/{part}")
            if join_name == "zones_in_zones":
                # The few rows are much work each, so every core gets some.
                pairs = tj.contained_in_tiles(dealt, placed).join(windows.select("window_id", "window_rings"), "window_id")
                matches = covering_pairs(pairs.repartition(4 * cores)).groupBy("window_id").agg(F.countDistinct(id_col).alias("n_matches"))
            else:
                matches = tj.count_in_tiles(dealt, placed, id_col)
            windows.select("window_id").join(matches, "window_id", "left").fillna(0, ["n_matches"]).write.parquet(f"{base}/matches/{part}")
    return spark.read.parquet(f"{base}/matches").select("join_name", "tiling", "window_id", "n_matches")


def write_landmarks_clustered(spark: SparkSession, folder: str) -> DataFrame:
    """Write all landmarks clustered by Hilbert key with a tile summary; return the summary."""
    out = new_job_dir(spark, "write_landmarks_clustered")
    summary = tl.write_clustered(read_table(spark, folder, "landmarks"), out)
    return summary.select("tile_id", "n_rows", "xmin", "ymin", "xmax", "ymax")


def _clustered_landmarks(spark: SparkSession, folder: str) -> str:
    """The clustered copy of the landmarks, written when they are first asked for."""
    build = lambda out: tl.write_clustered(read_table(spark, folder, "landmarks"), out)
    return stored_once(spark, "clustered_landmarks", table_path(folder, "landmarks"), "tiles", build)


def _clustered_boxes(spark: SparkSession, folder: str) -> str:
    build = lambda out: tl.write_clustered(zip_boxes(spark, folder), out, SHAPE_TILES)
    return stored_once(spark, "clustered_zip_boxes", table_path(folder, "zip_boxes"), "tiles", build)


def _clustered_zones(spark: SparkSession, folder: str) -> str:
    build = lambda out: tl.write_clustered(zones_table(spark, folder), out, SHAPE_TILES)
    return stored_once(spark, "clustered_zones", table_path(folder, "zone_shapes"), "tiles", build)


def range_points_clustered(spark: SparkSession, folder: str) -> DataFrame:
    """The landmark range query answered from the clustered layout."""
    path = _clustered_landmarks(spark, folder)
    return tl.clustered_range(path, spark, WINDOW).select("point_id", "x", "y")


def knn_clustered(spark: SparkSession, folder: str) -> DataFrame:
    """The 1000 landmarks nearest the query point, read from the clustered layout."""
    path = _clustered_landmarks(spark, folder)
    return tl.clustered_knn(path, spark, *QUERY_POINT, 1000, "point_id")


def knn_clustered_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """The 1000 postal boxes and the 100 zones nearest to a point each, from clustered copies."""
    boxes = tl.clustered_knn(_clustered_boxes(spark, folder), spark, *QUERY_POINT, 1000, "zcta", DECIMALS)
    zones = tl.clustered_knn(_clustered_zones(spark, folder), spark, *CITY_POINT, 100, "zone_id", DECIMALS)
    return boxes.select(F.lit("box").alias("kind"), "rank", F.col("zcta").alias("id"), "distance").union(
        zones.select(F.lit("zone"), "rank", F.col("zone_id").cast("string"), "distance")
    )


def range_rects_clustered(spark: SparkSession, folder: str) -> DataFrame:
    """Postal boxes meeting the window, from a clustered copy of the boxes."""
    path = _clustered_boxes(spark, folder)
    return tl.clustered_range(path, spark, WINDOW, "intersects").select(
        "zcta", "xmin", "ymin", "xmax", "ymax"
    )


def rebalance_landmarks(spark: SparkSession, folder: str) -> DataFrame:
    """All landmark rows, unchanged, spread over 200 partitions."""
    return read_table(spark, folder, "landmarks").repartition(REBALANCE_PARTITIONS)


_PTS = "(SELECT point_id, x, y FROM landmarks WHERE x IS NOT NULL AND y IS NOT NULL)"
_EXT = f"(SELECT min(x) AS x0, min(y) AS y0, max(x) AS x1, max(y) AS y1 FROM {_PTS})"
TILES_EQUAL_GRID_SQL = f"""
WITH e AS {_EXT}, t AS (SELECT range AS id FROM range(100))
SELECT CAST(id AS INT) AS tile_id,
  x0 + (id // 10) * (x1 - x0) / 10 AS xmin,
  y0 + (id % 10) * (y1 - y0) / 10 AS ymin,
  CASE WHEN id // 10 = 9 THEN x1 ELSE x0 + (id // 10 + 1) * (x1 - x0) / 10 END AS xmax,
  CASE WHEN id % 10 = 9 THEN y1 ELSE y0 + (id % 10 + 1) * (y1 - y0) / 10 END AS ymax
FROM t, e
"""
ASSIGN_TILES_SQL = f"""
WITH g AS ({TILES_EQUAL_GRID_SQL})
SELECT p.point_id, g.tile_id FROM {_PTS} p JOIN g
  ON p.x BETWEEN g.xmin AND g.xmax AND p.y BETWEEN g.ymin AND g.ymax
"""
TILE_BALANCE_SQL = f"""
WITH a AS ({ASSIGN_TILES_SQL})
SELECT tile_id, count(*) AS n_rows, count(*) / (SELECT count(*) FROM a) AS share FROM a GROUP BY tile_id
"""
_BOXES = (
    "(SELECT DISTINCT zcta, least(x1, x2) AS xmin, least(y1, y2) AS ymin, "
    "greatest(x1, x2) AS xmax, greatest(y1, y2) AS ymax FROM zip_boxes)"
)
CO_TILE_SQL = f"""
WITH g AS ({TILES_EQUAL_GRID_SQL})
SELECT b.zcta, g.tile_id FROM {_BOXES} b JOIN g
  ON b.xmin <= g.xmax AND b.xmax >= g.xmin AND b.ymin <= g.ymax AND b.ymax >= g.ymin
UNION ALL
SELECT b.zcta, -1 FROM {_BOXES} b WHERE NOT EXISTS (
  SELECT 1 FROM g WHERE b.xmin >= g.xmin AND b.xmax <= g.xmax AND b.ymin >= g.ymin AND b.ymax <= g.ymax)
"""
REBALANCE_LANDMARKS_SQL = "SELECT point_id, x, y, category, name FROM landmarks"

# The clustered and tiled variants return the same rows as the plain queries.
RANGE_POINTS_CLUSTERED_SQL = f"SELECT point_id, x, y FROM {_PTS} WHERE x BETWEEN -90.01 AND -80.01 AND y BETWEEN 30.01 AND 40.01"
RANGE_RECTS_CLUSTERED_SQL = (
    f"SELECT * FROM {_BOXES} WHERE xmin <= -80.01 AND xmax >= -90.01 AND ymin <= 40.01 AND ymax >= 30.01"
)
KNN_CLUSTERED_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY d, point_id) AS INT) AS rank, point_id, d AS distance FROM "
    f"(SELECT point_id, sqrt((x + 84.01) ^ 2 + (y - 34.01) ^ 2) AS d FROM {_PTS}) QUALIFY rank <= 1000"
)
JOIN_RECT_POINTS_TILED_SQL = (
    f"SELECT b.zcta, p.point_id FROM {_BOXES} b JOIN {_PTS} p "
    "ON p.x BETWEEN b.xmin AND b.xmax AND p.y BETWEEN b.ymin AND b.ymax"
)
