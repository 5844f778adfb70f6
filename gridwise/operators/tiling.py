"""Spatial tilings and clustered layouts.

A tiling is a small table ``(tile_id, xmin, ymin, xmax, ymax)`` whose size is
set by the caller's ``n``, never by the data, so it can be shipped to every
task.  Tilings are built from a reproducible ~1% sample chosen by a hash of
the row id, so reruns and any partitioning give the same tiles.

* ``equal_grid_tiles``: m by m equal cells over the extent.
* ``hilbert_tiles``: n quantile ranges of the Hilbert key of the sample.
* ``str_tiles``: sort-tile-recursive: x-quantile slabs, each cut by its own
  y-quantiles (Leutenegger et al., 1997).
* ``voronoi_tiles``: ~n sample sites; each tile is the box of the sample
  points nearest its site.

``assign_tiles`` copies each row to every tile it meets, plus an overflow
tile ``-1`` when no single tile contains it; a join over tiles stays complete
because a window no tile contains also goes to the overflow tile.

``write_clustered`` writes a set as Parquet partitioned by tile, rows sorted
along the Hilbert curve inside each tile, plus a per-tile summary of counts
and boxes.  Range and nearest-neighbour queries read the summary first and
then only the tiles that can matter; inside a tile, Parquet row-group
statistics on ``x`` and ``y`` skip the rest.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridwise.operators.query import extent, kind_of, knn, knn_polygons, range_query, rounding_slack

HILBERT_ORDER = 15
HILBERT_SIDE = 1 << HILBERT_ORDER
OVERFLOW_TILE = -1
# Tilings larger than this are refused: they would no longer fit every task.
MAX_TILES = 65536
# Sub-keys a tile's rows are spread over when a join by tile must shuffle.
TILE_SALTS = 16


def sample_size(n_rows: int, n_tiles: int) -> int:
    """Target sample size: 1% of the rows; 0 when that is below the tile count.

    Fails when there are no more rows than tiles.
    """
    if n_rows <= n_tiles:
        raise ValueError(f"{n_rows} rows cannot be cut into {n_tiles} tiles")
    s = n_rows // 100
    return 0 if s < n_tiles else s


def hash_fraction(id_col: str) -> Column:
    """A value in [0, 1) fixed by the row id alone."""
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 30)) / float(1 << 30)


def tiling_sample(points: DataFrame, n_tiles: int, id_col: str = "point_id") -> DataFrame:
    """A reproducible ~1% sample of ``points`` (empty when too small for ``n_tiles``).

    Runs one count; the sample is a filter on a hash of the id, so it stays
    distributed and needs no shuffle.
    """
    n = points.count()
    s = sample_size(n, n_tiles)
    if s == 0:
        return points.limit(0)
    return points.where(hash_fraction(id_col) < F.lit(s / n))


def _require_tiles(n: int) -> None:
    if not 1 <= n <= MAX_TILES:
        raise ValueError(f"tile count must lie in 1..{MAX_TILES}")


def equal_grid_tiles(ext: DataFrame, n_tiles: int) -> DataFrame:
    """m by m equal tiles over a one-row extent, ``m = floor(sqrt(n))``, ids ``i*m + j``."""
    _require_tiles(n_tiles)
    m = math.isqrt(n_tiles)
    ids = ext.sparkSession.range(m * m).select(
        F.col("id").cast("int").alias("tile_id"),
        (F.col("id") / m).cast("int").alias("i"),
        (F.col("id") % m).cast("int").alias("j"),
    )
    e = ext.select(
        F.col("xmin").alias("ex0"), F.col("ymin").alias("ey0"),
        F.col("xmax").alias("ex1"), F.col("ymax").alias("ey1"),
    )
    g = ids.crossJoin(F.broadcast(e))

    def bound(lo: str, hi: str, k: Column) -> Column:
        return F.when(k == m, F.col(hi)).otherwise(F.col(lo) + k * (F.col(hi) - F.col(lo)) / m)

    i, j = F.col("i"), F.col("j")
    return g.select(
        "tile_id",
        bound("ex0", "ex1", i).alias("xmin"),
        bound("ey0", "ey1", j).alias("ymin"),
        bound("ex0", "ex1", i + 1).alias("xmax"),
        bound("ey0", "ey1", j + 1).alias("ymax"),
    )


def grid_cell(v: Column, lo: Column, hi: Column) -> Column:
    """Curve grid cell 0..32767 of a coordinate between ``lo`` and ``hi`` (0 when they are equal)."""
    return F.when(hi == lo, F.lit(0)).otherwise(((v - lo) * (HILBERT_SIDE - 1) / (hi - lo)).cast("long"))


def hilbert_key(x: Column, y: Column, ext: dict[str, Column]) -> Column:
    """Position of ``(x, y)`` on a 32768 by 32768 Hilbert curve over the extent."""
    return curve_position(grid_cell(x, ext["xmin"], ext["xmax"]), grid_cell(y, ext["ymin"], ext["ymax"]))


def curve_position(gx: Column, gy: Column) -> Column:
    """Hilbert curve index of a grid cell, built level by level."""
    n = HILBERT_SIDE
    levels = F.array(*[F.lit(1 << k).cast("long") for k in range(HILBERT_ORDER - 1, -1, -1)])
    start = F.struct(gx.alias("x"), gy.alias("y"), F.lit(0).cast("long").alias("h"))

    def step(st: Column, s: Column) -> Column:
        rx = F.when((st["x"].bitwiseAND(s)) > 0, 1).otherwise(0)
        ry = F.when((st["y"].bitwiseAND(s)) > 0, 1).otherwise(0)
        h = st["h"] + s * s * (F.lit(3) * rx).bitwiseXOR(ry)
        flip = (ry == 0) & (rx == 1)
        fx = F.when(flip, n - 1 - st["x"]).otherwise(st["x"])
        fy = F.when(flip, n - 1 - st["y"]).otherwise(st["y"])
        nx = F.when(ry == 0, fy).otherwise(st["x"])
        ny = F.when(ry == 0, fx).otherwise(st["y"])
        return F.struct(nx.alias("x"), ny.alias("y"), h.alias("h"))

    return F.aggregate(levels, start, step)["h"]


def with_hilbert_key(points: DataFrame, ext: DataFrame | None = None) -> DataFrame:
    """Add ``hkey`` over the set's own extent (one aggregate job), or a given one."""
    e = extent(points) if ext is None else ext
    e = e.select(*[F.col(c).alias(f"_e_{c}") for c in ("xmin", "ymin", "xmax", "ymax")])
    joined = points.crossJoin(F.broadcast(e))
    cols = {c: F.col(f"_e_{c}") for c in ("xmin", "ymin", "xmax", "ymax")}
    return joined.withColumn("hkey", hilbert_key(F.col("x"), F.col("y"), cols)).drop(
        *[f"_e_{c}" for c in cols]
    )


def _box_per(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_sample"),
        F.min("x").alias("xmin"), F.min("y").alias("ymin"),
        F.max("x").alias("xmax"), F.max("y").alias("ymax"),
    )


def cuts_below(value: Column, cuts: Column) -> Column:
    """How many of the ascending ``cuts`` lie below ``value``, by binary search."""
    steps = F.array(*[F.lit(MAX_TILES >> k) for k in range(MAX_TILES.bit_length())])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(cuts, at + step - 1) < value, at + step).otherwise(at))


def hilbert_tiles(sample: DataFrame, n_tiles: int, full_extent: DataFrame) -> DataFrame:
    """Tiles from n quantile ranges of the Hilbert key of the sample rows."""
    _require_tiles(n_tiles)
    keyed = with_hilbert_key(sample, full_extent)
    fractions = [k / n_tiles for k in range(1, n_tiles)]
    cuts = keyed.agg(F.percentile_approx("hkey", fractions, 10000).alias("cuts")) if fractions else None
    if cuts is None:
        return _box_per(keyed.withColumn("tile_id", F.lit(0)), "tile_id")
    tagged = keyed.crossJoin(F.broadcast(cuts)).withColumn("tile_id", cuts_below(F.col("hkey"), F.col("cuts")))
    return _box_per(tagged, "tile_id").select("tile_id", "xmin", "ymin", "xmax", "ymax", "n_sample")


def str_tiles(sample: DataFrame, n_tiles: int) -> DataFrame:
    """Sort-tile-recursive tiles: ceil(sqrt(n)) x-slabs, each cut into y-quantile tiles."""
    _require_tiles(n_tiles)
    slabs = math.ceil(math.sqrt(n_tiles))
    per_slab = math.ceil(n_tiles / slabs)
    xf = [k / slabs for k in range(1, slabs)]
    yf = [k / per_slab for k in range(1, per_slab)]
    xcuts = sample.agg(F.percentile_approx("x", xf or [0.5], 10000).alias("xc"))
    with_slab = sample.crossJoin(F.broadcast(xcuts)).withColumn(
        "slab", cuts_below(F.col("x"), F.col("xc")) if xf else F.lit(0)
    )
    ycuts = with_slab.groupBy("slab").agg(F.percentile_approx("y", yf or [0.5], 10000).alias("yc"))
    tagged = with_slab.join(ycuts, "slab").withColumn(
        "tile_id",
        (F.col("slab") * per_slab + (cuts_below(F.col("y"), F.col("yc")) if yf else F.lit(0))).cast("int"),
    )
    return _box_per(tagged, "tile_id").select("tile_id", "xmin", "ymin", "xmax", "ymax", "n_sample")


def voronoi_tiles(sample: DataFrame, n_tiles: int, id_col: str = "point_id") -> DataFrame:
    """~n sites from the sample; a tile is the box of the sample points nearest each site.

    Sites are the ``n`` sample rows with the smallest id hash (a top-n of n
    rows), shipped to every task as one array; each sample point takes the
    nearest site, ties by site order.
    """
    _require_tiles(n_tiles)
    sites = (
        sample.select(hash_fraction(id_col).alias("hf"), "x", "y")
        .orderBy("hf")
        .limit(n_tiles)
        .agg(F.array_sort(F.collect_list(F.struct("hf", "x", "y"))).alias("sites"))
    )

    def nearest(sites_col: Column) -> Column:
        indexed = F.transform(
            sites_col,
            lambda s, i: F.struct(
                ((s["x"] - F.col("x")) ** 2 + (s["y"] - F.col("y")) ** 2).alias("d2"), i.alias("i")
            ),
        )
        return F.array_min(indexed)["i"]

    tagged = sample.crossJoin(F.broadcast(sites)).withColumn("tile_id", nearest(F.col("sites")).cast("int"))
    return _box_per(tagged, "tile_id").select("tile_id", "xmin", "ymin", "xmax", "ymax", "n_sample")


def _tiles_array(tiles: DataFrame) -> DataFrame:
    """All tiles as one array in a one-row table, for a broadcast cross join."""
    return tiles.agg(
        F.collect_list(F.struct("tile_id", "xmin", "ymin", "xmax", "ymax")).alias("_tiles")
    )


def assign_tiles(df: DataFrame, tiles: DataFrame, home: bool = False) -> DataFrame:
    """Rows of ``df`` with ``tile_id``: one copy per tile the row meets, plus -1
    when no single tile contains it.

    With ``home`` every copy also carries ``home_tile``, the smallest of the
    row's tile ids, which lets a join over tiles keep each pair once.

    ``df`` holds points (``x, y``) or boxes.  The tile set is small by
    construction and goes to every task as one array, so ``df`` is never
    shuffled.  Callers pass at most :data:`MAX_TILES` tiles.
    """
    is_box = {"xmin", "ymin", "xmax", "ymax"} <= set(df.columns)
    if is_box:
        x0, y0, x1, y1 = (F.col(c) for c in ("xmin", "ymin", "xmax", "ymax"))
    else:
        x0 = x1 = F.col("x")
        y0 = y1 = F.col("y")
    arr = F.broadcast(_tiles_array(tiles))

    def meets(t: Column) -> Column:
        return (x0 <= t["xmax"]) & (x1 >= t["xmin"]) & (y0 <= t["ymax"]) & (y1 >= t["ymin"])

    def holds(t: Column) -> Column:
        return (x0 >= t["xmin"]) & (x1 <= t["xmax"]) & (y0 >= t["ymin"]) & (y1 <= t["ymax"])

    met = F.transform(F.filter(F.col("_tiles"), meets), lambda t: t["tile_id"])
    contained = F.exists(F.col("_tiles"), holds)
    ids = F.when(contained, met).otherwise(F.concat(met, F.array(F.lit(OVERFLOW_TILE))))
    ids = F.when(x0.isNull() | y0.isNull(), F.array(F.lit(OVERFLOW_TILE))).otherwise(ids)
    extra = [F.array_min(ids).cast("int").alias("home_tile")] if home else []
    return df.crossJoin(arr).select(*df.columns, *extra, F.explode(ids).alias("tile_id")).withColumn(
        "tile_id", F.col("tile_id").cast("int")
    )


def tile_balance(assigned: DataFrame) -> DataFrame:
    """Rows and share of rows per tile of an assignment."""
    per = assigned.groupBy("tile_id").agg(F.count(F.lit(1)).alias("n_rows"))
    total = per.agg(F.sum("n_rows").alias("_total"))
    return per.crossJoin(F.broadcast(total)).select(
        "tile_id", "n_rows", (F.col("n_rows") / F.col("_total")).alias("share")
    )


def default_tile_count(n_rows: int) -> int:
    """About 2,000 rows per tile for small sets, at most 16,384 tiles."""
    return max(1, min(16384, n_rows // 2000))


def write_clustered(
    df: DataFrame, path: str, n_tiles: int | None = None, ext: DataFrame | None = None
) -> DataFrame:
    """Write ``df`` clustered by Hilbert key into tiles; return the tile summary.

    Rows with no position go to tile -1.  Tiles are quantile ranges of the
    key (one approximate-quantile job), so they cover disjoint key ranges.
    The layout is ``path/data`` partitioned by ``tile_id``, each tile sorted
    by key; the summary ``(tile_id, n_rows, xmin, ymin, xmax, ymax, hkey_lo,
    hkey_hi)`` is ``path/tiles``.  Box sets use their box centre as the key
    position and the union of their boxes as the tile box.
    """
    spark = df.sparkSession
    is_box = {"xmin", "ymin", "xmax", "ymax"} <= set(df.columns)
    pos = (
        df.withColumns({"_px": (F.col("xmin") + F.col("xmax")) / 2, "_py": (F.col("ymin") + F.col("ymax")) / 2})
        if is_box
        else df.withColumns({"_px": F.col("x"), "_py": F.col("y")})
    )
    placed = pos.where(F.col("_px").isNotNull() & F.col("_py").isNotNull())
    if ext is None:
        ext = placed.agg(
            F.min("_px").alias("xmin"), F.min("_py").alias("ymin"),
            F.max("_px").alias("xmax"), F.max("_py").alias("ymax"),
        )
    e = ext.select(*[F.col(c).alias(f"_e_{c}") for c in ("xmin", "ymin", "xmax", "ymax")])
    cols = {c: F.col(f"_e_{c}") for c in ("xmin", "ymin", "xmax", "ymax")}
    keyed = pos.crossJoin(F.broadcast(e)).withColumn(
        "hkey", F.when(F.col("_px").isNotNull() & F.col("_py").isNotNull(), hilbert_key(F.col("_px"), F.col("_py"), cols))
    ).drop(*[f"_e_{c}" for c in cols])
    if n_tiles is None:
        n_tiles = default_tile_count(placed.count())
    _require_tiles(n_tiles)
    fractions = [k / n_tiles for k in range(1, n_tiles)]
    if fractions:
        cuts = keyed.agg(F.percentile_approx("hkey", fractions, 10000).alias("_cuts"))
        keyed = keyed.crossJoin(F.broadcast(cuts))
        tile = F.when(F.col("hkey").isNull(), F.lit(OVERFLOW_TILE)).otherwise(cuts_below(F.col("hkey"), F.col("_cuts")))
        keyed = keyed.withColumn("tile_id", tile.cast("int")).drop("_cuts")
    else:
        keyed = keyed.withColumn(
            "tile_id", F.when(F.col("hkey").isNull(), F.lit(OVERFLOW_TILE)).otherwise(F.lit(0)).cast("int")
        )
    data = keyed.drop("_px", "_py")
    # Range partitioning on (tile, key, row hash) keeps each output file a
    # contiguous stretch of the curve and splits a crowded tile, even one
    # position holding a third of the rows, over several tasks.
    tiebreak = F.xxhash64(*[F.col(c) for c in df.columns])
    (
        data.withColumn("_tb", tiebreak)
        .repartitionByRange(n_tiles, "tile_id", "hkey", "_tb")
        .sortWithinPartitions("tile_id", "hkey", "_tb")
        .drop("_tb")
        .write.partitionBy("tile_id")
        .parquet(f"{path}/data")
    )
    stored = spark.read.parquet(f"{path}/data")
    lo_x, lo_y, hi_x, hi_y = ("xmin", "ymin", "xmax", "ymax") if is_box else ("x", "y", "x", "y")
    summary = stored.groupBy("tile_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[
            F.when(F.col("tile_id") != OVERFLOW_TILE, edge).alias(name)
            for name, edge in (("xmin", F.min(lo_x)), ("ymin", F.min(lo_y)), ("xmax", F.max(hi_x)), ("ymax", F.max(hi_y)))
        ],
        F.min("hkey").alias("hkey_lo"), F.max("hkey").alias("hkey_hi"),
    )
    summary.write.parquet(f"{path}/tiles")
    return spark.read.parquet(f"{path}/tiles")


def _tile_ids(summary: DataFrame, cond: Column) -> list[int]:
    """Ids of summary tiles meeting ``cond``; bounded by the tile count."""
    return [r[0] for r in summary.where(cond).select("tile_id").collect()]


def clustered_range(path: str, spark, window, predicate: str = "intersects") -> DataFrame:
    """Rows of a clustered layout in or meeting a closed window, reading only tiles that may hold them."""
    x0, y0, x1, y1 = window
    summary = spark.read.parquet(f"{path}/tiles")
    meets = (
        (F.col("xmin") <= x1) & (F.col("xmax") >= x0) & (F.col("ymin") <= y1) & (F.col("ymax") >= y0)
    )
    ids = _tile_ids(summary, meets & (F.col("tile_id") != OVERFLOW_TILE))
    data = spark.read.parquet(f"{path}/data").where(F.col("tile_id").isin(ids))
    return range_query(data, window, predicate)


def tiles_with_nearest(summary: DataFrame, qx: float, qy: float, k: int, slack: float = 0.0) -> list[int]:
    """Ids of the tiles that can hold one of the ``k`` rows nearest to a point.

    A tile's box encloses its shapes whole, also where they reach over into other tiles.
    So no shape is nearer than the box, and none is farther than its farthest corner.
    Tiles are taken in order of that corner until they hold k rows; others matter only
    if their box comes within the last corner's distance.
    """
    far = F.sqrt(
        F.greatest((F.col("xmin") - qx) ** 2, (F.col("xmax") - qx) ** 2)
        + F.greatest((F.col("ymin") - qy) ** 2, (F.col("ymax") - qy) ** 2)
    )
    dx = F.greatest(F.col("xmin") - qx, F.lit(qx) - F.col("xmax"), F.lit(0.0))
    dy = F.greatest(F.col("ymin") - qy, F.lit(qy) - F.col("ymax"), F.lit(0.0))
    near = F.sqrt(dx * dx + dy * dy)
    placed = summary.where(F.col("tile_id") != OVERFLOW_TILE)
    rows = placed.select("tile_id", "n_rows", far.alias("far"), near.alias("near")).collect()
    rows.sort(key=lambda r: r["far"])
    covered, radius = 0, None
    for r in rows:
        covered += r["n_rows"]
        if covered >= k:
            radius = r["far"] + slack
            break
    return [r["tile_id"] for r in rows if radius is None or r["near"] <= radius]


def clustered_knn(path: str, spark, qx: float, qy: float, k: int, id_col: str, decimals: int | None = None) -> DataFrame:
    """The k nearest points, boxes or polygons of a clustered layout, reading only tiles that can hold one."""
    ids = tiles_with_nearest(spark.read.parquet(f"{path}/tiles"), qx, qy, k, rounding_slack(decimals))
    data = spark.read.parquet(f"{path}/data").where(F.col("tile_id").isin(ids))
    if kind_of(data) == "polygon":
        return knn_polygons(data, qx, qy, k, id_col, decimals)
    return knn(data, qx, qy, k, id_col, decimals=decimals)
