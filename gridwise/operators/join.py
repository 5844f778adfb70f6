"""Spatial joins as grid equi-joins.

Spark plans a join on a geometric condition alone as a nested loop or a
cartesian product.  Here both sides are mapped to the cells of a uniform grid
they touch and joined on the cell id, which Spark runs as an ordinary hash or
sort-merge equi-join; the exact predicate is then applied to the candidate
pairs.  The answer never depends on the cell size.

Cells are ``floor(x / size)`` on an absolute grid, so no extent pass is
needed.  To keep very large windows from exploding into millions of cells,
each row gets a *level*: the coarsest-needed grid, ``base * 8**level``, on
which it spans at most about 9 cells per axis.  Points are level 0.  A pair is
looked for only on the grid of the coarser of its two rows, and each row is
placed on exactly the levels where its partners live, so points are copied
once per level present among the windows (usually one or two).

Box pairs can meet in several cells; a pair is kept only in the cell holding
the lower-left corner of the two boxes' intersection (the reference-point
method of Dittrich and Seeger), so each pair is produced once with no extra
de-duplicating shuffle.

Strategy: the window side is exploded first and its row count is checked.  If
it is within :data:`gridwise.session.BROADCAST_MAX_ROWS` it is broadcast, and
the large object side is streamed through without any shuffle.  Otherwise
both sides are shuffled on the cell id; cells that a sample shows to be hot
(a single cab stand can hold a tenth of all pickups) are salted: their object
rows are spread over ``S`` sub-keys and the matching window rows copied to
each, so no task receives a whole hot cell.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridwise.functions.geometry import on_edge_sql, ray_crosses_sql
from gridwise.session import BROADCAST_MAX_ROWS, has_at_most, new_job_dir

LEVEL_FACTOR = 8
SPAN_CELLS = 8
BOX_COLS = ("xmin", "ymin", "xmax", "ymax")
WINDOW_BOX = tuple(f"w_{c}" for c in BOX_COLS)
OBJECT_BOX = tuple(f"o_{c}" for c in BOX_COLS)
HOT_SAMPLE_FRACTION = 0.01
SALTS = 16


def _is_box(df: DataFrame) -> bool:
    return set(BOX_COLS) <= set(df.columns)


def _rename_box(df: DataFrame, prefix: str) -> DataFrame:
    return df.withColumnsRenamed({c: f"{prefix}{c}" for c in BOX_COLS})


def choose_cell_size(windows: DataFrame) -> float:
    """Base cell size: the median larger side of the window boxes.

    One small aggregate job.  Falls back to a 1/1024 of the extent, then to 1,
    when the windows have no size.
    """
    side = F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin"))
    row = windows.agg(
        F.percentile_approx(side, 0.5, 1000).alias("median"),
        (F.greatest(F.max("xmax") - F.min("xmin"), F.max("ymax") - F.min("ymin")) / 1024).alias("fallback"),
    ).first()
    for v in (row["median"], row["fallback"]):
        if v is not None and v > 0 and math.isfinite(v):
            return float(v)
    return 1.0


def _level(prefix: str, base: float, span: int = SPAN_CELLS) -> Column:
    """Level of a box: smallest grid on which it spans at most ~``span`` cells."""
    side = F.greatest(
        F.col(f"{prefix}xmax") - F.col(f"{prefix}xmin"),
        F.col(f"{prefix}ymax") - F.col(f"{prefix}ymin"),
    )
    ratio = side / F.lit(base * span)
    lvl = F.ceil(F.log(float(LEVEL_FACTOR), ratio))
    return F.when(ratio <= 1.0, F.lit(0)).otherwise(lvl).cast("int")


def _levels_present(df: DataFrame, level: Column) -> list[int]:
    """Distinct levels of a side; at most a few dozen values whatever the data size."""
    return sorted(r[0] for r in df.select(level.alias("l")).distinct().collect())


def _cell_size_sql(base: float, level: str) -> str:
    return f"({base!r}D * power({float(LEVEL_FACTOR)!r}D, {level}))"


def _explode_box(df: DataFrame, prefix: str, base: float, partner_levels: list[int]) -> DataFrame:
    """One row per (level, cell) a box touches, on the levels its partners need."""
    lv = ", ".join(str(v) for v in partner_levels)
    own = f"{prefix}level"
    cs = _cell_size_sql(base, "l")
    x0, y0, x1, y1 = (f"{prefix}{c}" for c in BOX_COLS)
    cells = (
        f"flatten(transform(array_distinct(transform(array({lv}), p -> greatest(p, {own}))), l -> "
        f"flatten(transform(sequence(CAST(floor({x0} / {cs}) AS BIGINT), CAST(floor({x1} / {cs}) AS BIGINT)), i -> "
        f"transform(sequence(CAST(floor({y0} / {cs}) AS BIGINT), CAST(floor({y1} / {cs}) AS BIGINT)), "
        f"j -> named_struct('_level', l, '_cx', i, '_cy', j))))))"
    )
    return df.select("*", F.inline(F.expr(cells)))


def _explode_point(df: DataFrame, base: float, partner_levels: list[int]) -> DataFrame:
    """One row per level a point must appear on (its cell on each grid)."""
    lv = ", ".join(str(v) for v in partner_levels)
    cs = _cell_size_sql(base, "l")
    cells = (
        f"transform(array({lv}), l -> named_struct('_level', l, "
        f"'_cx', CAST(floor(x / {cs}) AS BIGINT), '_cy', CAST(floor(y / {cs}) AS BIGINT)))"
    )
    return df.select("*", F.inline(F.expr(cells)))


def _match_condition(predicate: str, object_is_box: bool) -> Column:
    w0, wy0, w1, wy1 = (F.col(c) for c in WINDOW_BOX)
    if not object_is_box:
        return F.col("x").between(w0, w1) & F.col("y").between(wy0, wy1)
    o0, oy0, o1, oy1 = (F.col(c) for c in OBJECT_BOX)
    if predicate == "contains":
        return (w0 <= o0) & (o1 <= w1) & (wy0 <= oy0) & (oy1 <= wy1)
    return (o0 <= w1) & (o1 >= w0) & (oy0 <= wy1) & (oy1 >= wy0)


def _reference_point_ok(base: float) -> Column:
    """Keep a box pair only in the cell holding its intersection's lower-left corner."""
    cs = F.expr(_cell_size_sql(base, "_level"))
    rx = F.greatest(F.col("w_xmin"), F.col("o_xmin"))
    ry = F.greatest(F.col("w_ymin"), F.col("o_ymin"))
    return (F.floor(rx / cs) == F.col("_cx")) & (F.floor(ry / cs) == F.col("_cy"))


def _hot_cells(objects: DataFrame, n_partitions: int) -> DataFrame:
    """Cells holding more than ~1/(2P) of a sample of the object rows.

    At most 2P cells can pass, so the result is small enough to broadcast.
    """
    sample = objects.sample(fraction=HOT_SAMPLE_FRACTION, seed=7)
    per_cell = sample.groupBy("_level", "_cx", "_cy").agg(F.count(F.lit(1)).alias("_n"))
    total = per_cell.agg(F.sum("_n").alias("_total"))
    return (
        per_cell.crossJoin(F.broadcast(total))
        .where((F.col("_n") * (2 * n_partitions) > F.col("_total")) & (F.col("_n") >= 20))
        .select("_level", "_cx", "_cy", F.lit(True).alias("_hot"))
    )


def join_cells(
    o_cells: DataFrame,
    w_cells: DataFrame,
    keys: list[str],
    strategy: str,
    object_cols: list[str],
) -> DataFrame:
    """Equi-join exploded object and window cells on ``keys``.

    Broadcasts the window cells when their row count is within the limit (or
    when asked); otherwise shuffles both sides, spreading the object rows of
    hot cells over :data:`SALTS` sub-keys and copying the matching window
    rows to each.
    """
    use_broadcast = strategy == "broadcast" or (
        strategy == "auto" and has_at_most(w_cells, BROADCAST_MAX_ROWS)
    )
    if use_broadcast:
        return o_cells.join(F.broadcast(w_cells), keys)
    n_part = int(o_cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = F.broadcast(_hot_cells(o_cells, n_part))
    o_s = o_cells.join(hot, keys, "left").withColumn(
        "_salt",
        F.when(F.col("_hot"), F.pmod(F.xxhash64(*[F.col(c) for c in object_cols]), F.lit(SALTS)))
        .otherwise(F.lit(0)),
    ).drop("_hot")
    w_s = w_cells.join(hot, keys, "left").withColumn(
        "_salt",
        F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))),
    ).drop("_hot")
    return o_s.join(w_s, keys + ["_salt"]).drop("_salt")


def grid_join(
    windows: DataFrame,
    objects: DataFrame,
    predicate: str = "contains",
    refine: Column | None = None,
    cell_size: float | None = None,
    strategy: str = "auto",
) -> DataFrame:
    """All (window, object) pairs whose shapes satisfy ``predicate``.

    ``windows`` have box columns ``xmin, ymin, xmax, ymax``; ``objects`` have
    either ``x, y`` (points) or box columns.  ``predicate`` is ``contains``
    (window contains object, closed) or ``intersects`` (closed boxes meet);
    for points both mean the point lies in the closed box.  ``refine`` is an
    extra condition on the candidate pairs, such as an exact polygon test.

    The result has every window column, with the box renamed ``w_xmin`` and
    so on, and every object column, a box renamed ``o_xmin`` and so on.
    Other column names must not clash between the sides.
    """
    if predicate not in ("contains", "intersects"):
        raise ValueError("predicate must be contains or intersects")
    if strategy not in ("auto", "broadcast", "shuffle"):
        raise ValueError("strategy must be auto, broadcast or shuffle")
    if not _is_box(windows):
        raise ValueError("windows need xmin, ymin, xmax, ymax")
    object_is_box = _is_box(objects)
    base = float(cell_size) if cell_size else choose_cell_size(windows)
    if base <= 0:
        raise ValueError("cell_size must be positive")

    w = _rename_box(windows, "w_")
    w = w.where(F.col("w_xmin").isNotNull()).withColumn("w_level", _level("w_", base))
    w_levels = _levels_present(w, F.col("w_level"))
    if object_is_box:
        o = _rename_box(objects, "o_")
        o = o.where(F.col("o_xmin").isNotNull()).withColumn("o_level", _level("o_", base))
        o_levels = _levels_present(o, F.col("o_level"))
        if not w_levels or not o_levels:
            w_levels = o_levels = [0]
        w_cells = _explode_box(w, "w_", base, o_levels)
        o_cells = _explode_box(o, "o_", base, w_levels)
    else:
        o = objects.where(F.col("x").isNotNull() & F.col("y").isNotNull())
        o = o.withColumn("o_level", F.lit(0))
        w_levels = w_levels or [0]
        w_cells = _explode_box(w, "w_", base, [0])
        o_cells = _explode_point(o, base, w_levels)

    keys = ["_level", "_cx", "_cy"]
    pairs = join_cells(o_cells, w_cells, keys, strategy, list(o.columns))

    cond = (F.col("_level") == F.greatest(F.col("w_level"), F.col("o_level"))) & _match_condition(
        predicate, object_is_box
    )
    if object_is_box:
        cond = cond & _reference_point_ok(base)
    if refine is not None:
        cond = cond & refine
    out_cols = [c for c in w.columns if c != "w_level"] + [
        c for c in (o.columns if object_is_box else objects.columns) if c != "o_level"
    ]
    return pairs.where(cond).select(*out_cols)


def distance_join(
    centers: DataFrame,
    points: DataFrame,
    d: float,
    metric: str = "euclidean",
    cell_size: float | None = None,
    strategy: str = "auto",
) -> DataFrame:
    """Pairs of a centre ``(.., cx_, cy_)`` and a point within distance ``d``.

    ``centers`` carry their position as ``cx_, cy_``; ``points`` as ``x, y``.
    ``euclidean`` keeps distance strictly below ``d``; ``chebyshev`` keeps the
    closed square of half-width ``d``.  Runs as a grid join on the square
    around each centre, then the distance test.
    """
    if d < 0:
        raise ValueError("d must be >= 0")
    if metric not in ("euclidean", "chebyshev"):
        raise ValueError("metric must be euclidean or chebyshev")
    # The candidate square is widened by a few ulps so that rounding in
    # ``cx_ + d`` can never drop a pair the exact test below keeps.
    pad = F.lit(d) * (1 + 1e-12) + F.abs(F.col("cx_")) * 1e-15
    pad_y = F.lit(d) * (1 + 1e-12) + F.abs(F.col("cy_")) * 1e-15
    squares = centers.withColumns(
        {
            "xmin": F.col("cx_") - pad,
            "ymin": F.col("cy_") - pad_y,
            "xmax": F.col("cx_") + pad,
            "ymax": F.col("cy_") + pad_y,
        }
    )
    if metric == "euclidean":
        dx, dy = F.col("x") - F.col("cx_"), F.col("y") - F.col("cy_")
        refine = F.sqrt(dx * dx + dy * dy) < F.lit(d)
    else:
        refine = ((F.col("x") - F.col("cx_")).between(-d, d)) & ((F.col("y") - F.col("cy_")).between(-d, d))
    return grid_join(squares, points, "contains", refine, cell_size or max(2 * d, 1e-9), strategy)


# --- polygon-point join with classified cells ------------------------------

POLY_CELL_REFINE = 8
POLY_SPAN_CELLS = 16


def _ring_edges_sql(rings: str) -> str:
    """All edges of all rings as ``struct(k, ax, ay, bx, by)``, k the ring index."""
    return (
        f"flatten(transform({rings}, (r, k) -> transform(sequence(0, size(r) - 2), "
        "i -> named_struct('k', k, 'ax', r[i].x, 'ay', r[i].y, 'bx', r[i + 1].x, 'by', r[i + 1].y))))"
    )


def _band_parity_inside_sql(px: str, py: str, edges: str, n_rings: str) -> str:
    """Strict interior from a ray to the right, counted per ring over ``edges``.

    Inside the shell (odd crossings of ring 0), in no hole (even crossings of
    every other ring) and on no edge.
    """
    cross = ray_crosses_sql(px, py, "e.ax", "e.ay", "e.bx", "e.by")
    on_edge = on_edge_sql(px, py, "e.ax", "e.ay", "e.bx", "e.by")
    counts = f"transform(sequence(0, {n_rings} - 1), rk -> size(filter({edges}, e -> e.k = rk AND {cross})))"
    return (
        f"(NOT exists({edges}, e -> {on_edge}) AND "
        f"forall(transform({counts}, (c, rk) -> CASE WHEN rk = 0 THEN c % 2 = 1 ELSE c % 2 = 0 END), v -> v))"
    )


def _edge_meets_box_sql(x0: str, y0: str, x1: str, y1: str) -> str:
    """Edge ``e`` shares a point with the closed box (Liang-Barsky clipping)."""
    dx, dy = "(e.bx - e.ax)", "(e.by - e.ay)"
    # Parametric entry and exit over both slabs; a zero direction needs the
    # coordinate to lie inside that slab.
    def slab(p0: str, d: str, lo: str, hi: str) -> tuple[str, str, str]:
        t_lo = f"least(({lo} - {p0}) / {d}, ({hi} - {p0}) / {d})"
        t_hi = f"greatest(({lo} - {p0}) / {d}, ({hi} - {p0}) / {d})"
        flat = f"({p0} BETWEEN {lo} AND {hi})"
        return t_lo, t_hi, flat

    xl, xh, xf = slab("e.ax", dx, x0, x1)
    yl, yh, yf = slab("e.ay", dy, y0, y1)
    enter = f"greatest(0D, CASE WHEN {dx} = 0D THEN 0D ELSE {xl} END, CASE WHEN {dy} = 0D THEN 0D ELSE {yl} END)"
    leave = f"least(1D, CASE WHEN {dx} = 0D THEN 1D ELSE {xh} END, CASE WHEN {dy} = 0D THEN 1D ELSE {yh} END)"
    return (
        f"((CASE WHEN {dx} = 0D THEN {xf} ELSE true END) AND "
        f"(CASE WHEN {dy} = 0D THEN {yf} ELSE true END) AND {enter} <= {leave})"
    )


def polygon_point_join(polys: DataFrame, points: DataFrame, cell_size: float | None = None,
                       strategy: str = "auto") -> DataFrame:
    """Pairs (polygon columns, point columns) with the point strictly inside the polygon.

    ``polys`` carry ``rings`` and their shell box; ``points`` carry ``x, y``.  Instead of
    rings they may carry ``edges``, unordered, as ``struct(k, ax, ay, bx, by)`` with k 0; a
    point is then inside when a ray from it crosses an odd number of them.
    Each polygon's grid cells are classified once, on the polygon side:

    * a cell its boundary does not touch is wholly inside or wholly outside
      (decided at the cell centre); outside cells are dropped before the
      join, and points in inside cells need no test at all;
    * a cell the boundary touches keeps only the edges that cross its
      horizontal band to the right of the cell's left side, which are all a
      rightward ray from a point in the cell can meet.

    So the expensive test runs only for points in boundary cells and only
    over a few edges.  The join itself is the same grid equi-join as
    :func:`grid_join`, broadcast after a size check.
    """
    base = float(cell_size) if cell_size else choose_cell_size(polys) / POLY_CELL_REFINE
    w = _rename_box(polys, "w_").where(F.col("w_xmin").isNotNull())
    w = w.withColumn("w_level", _level("w_", base, POLY_SPAN_CELLS))
    w_levels = _levels_present(w, F.col("w_level")) or [0]
    if "edges" in polys.columns:
        w = w.withColumnRenamed("edges", "_edges").withColumn("_nrings", F.lit(1))
    else:
        w = w.withColumns({"_edges": F.expr(_ring_edges_sql("rings")), "_nrings": F.size("rings")})
    cells = _explode_box(w, "w_", base, [0])
    cs = F.expr(_cell_size_sql(base, "_level"))
    # A little wider than the cell, so rounding never parts an edge from its cell.
    cells = cells.withColumns(
        {
            "_x0": (F.col("_cx") - 1e-6) * cs,
            "_y0": (F.col("_cy") - 1e-6) * cs,
            "_x1": (F.col("_cx") + 1 + 1e-6) * cs,
            "_y1": (F.col("_cy") + 1 + 1e-6) * cs,
        }
    )
    band = (
        "filter(_edges, e -> greatest(e.ay, e.by) >= _y0 AND least(e.ay, e.by) <= _y1 "
        "AND greatest(e.ax, e.bx) >= _x0)"
    )
    banded = cells.select(
        *[c for c in cells.columns if c not in ("_edges", "rings")], F.expr(band).alias("_band")
    )
    # Every edge touching the cell, and every edge a rightward ray from the
    # cell centre can cross, lies in the band; both tests read only the band.
    touch = f"exists(_band, e -> {_edge_meets_box_sql('_x0', '_y0', '_x1', '_y1')})"
    centre_in = _band_parity_inside_sql("((_x0 + _x1) / 2D)", "((_y0 + _y1) / 2D)", "_band", "_nrings")
    classified = banded.select(
        "*", F.expr(touch).alias("_touch"), F.expr(centre_in).alias("_centre_in")
    )
    kept = classified.where(F.col("_touch") | F.col("_centre_in")).select(
        *[c for c in classified.columns if c not in ("_band", "_touch", "_centre_in", "_x0", "_y0", "_x1", "_y1")],
        F.when(F.col("_touch"), F.col("_band")).alias("_band"),
    )
    # The classified cells are read by the size check and by the join; write
    # them once so the classification is not computed twice.
    spark = polys.sparkSession
    path = new_job_dir(spark, "polygon_cells")
    kept.write.parquet(path)
    kept = spark.read.parquet(path)
    o = points.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    o_cells = _explode_point(o, base, w_levels)
    keys = ["_level", "_cx", "_cy"]
    pairs = join_cells(o_cells, kept, keys, strategy, list(o.columns))
    pairs = pairs.where(F.col("_level") == F.col("w_level"))
    inside = F.col("_band").isNull() | F.expr(_band_parity_inside_sql("x", "y", "_band", "_nrings"))
    out_cols = [c for c in polys.columns if c not in ("rings", "edges", *BOX_COLS)] + [
        f"w_{c}" for c in BOX_COLS
    ] + list(points.columns)
    return pairs.where(inside).select(*out_cols)
