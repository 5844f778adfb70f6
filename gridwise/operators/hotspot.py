"""Space-time hot spots: bin points into a cube of cells and score each cell
with the Getis-Ord Gi* statistic over its 3x3x3 neighbourhood.

The cube is ``n_x * n_y * n_steps`` cells of ``cell_size`` degrees by
``step_days`` days.  Binning is done in exact decimals so a coordinate written
as 40.55 lands in the cell that starts at 40.55, which plain doubles get wrong.

Plan shape: one scan of the points with the envelope and time filters pushed
to Parquet, one de-duplicating shuffle on the point id, then everything works
on at most one row per cube cell, whose number is fixed by the parameters and
not by the data.  Moments are a one-row aggregate joined back by broadcast;
neighbour sums scatter each occupied cell to its 27 neighbours and re-aggregate.

Model options:

* ``population="all"`` scores every cube cell and counts empty cells as 0 in
  the mean and deviation (the textbook statistic).
* ``population="occupied"`` scores and counts only cells holding a point;
  empty neighbours still count in the weight ``W``.
* ``origin="fixed"`` anchors the grid at the envelope's lower-left corner;
  ``origin="data"`` anchors it at the least kept coordinate.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridwise.session import checkpoint_root

DEC = "decimal(20,9)"

# The city envelope used by the taxi hot-spot job: (lon_min, lat_min, lon_max, lat_max).
CITY_ENVELOPE = (-74.25, 40.50, -73.70, 40.90)


@dataclass(frozen=True)
class Cube:
    """A space-time grid: origin, cell size, and cells per axis."""

    x0: Decimal
    y0: Decimal
    n_x: int
    n_y: int
    start: dt.date
    n_steps: int
    cell_size: Decimal = Decimal("0.01")
    step_days: int = 1

    @property
    def n_cells(self) -> int:
        return self.n_x * self.n_y * self.n_steps


def _dec(v) -> Column:
    return F.lit(str(v)).cast(DEC)


def in_envelope(lon: str, lat: str, envelope=CITY_ENVELOPE) -> Column:
    """Closed envelope test; null coordinates fail it."""
    x0, y0, x1, y1 = envelope
    return (
        F.col(lon).between(F.lit(x0), F.lit(x1))
        & F.col(lat).between(F.lit(y0), F.lit(y1))
    )


def in_period(ts: str, start: dt.date, n_steps: int, step_days: int = 1) -> Column:
    """``start <= ts < start + n_steps * step_days`` on a timestamp column."""
    end = start + dt.timedelta(days=n_steps * step_days)
    # Cast from text: a Python datetime would be shifted into the session's zone.
    lo, hi = (F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz") for day in (start, end))
    return (F.col(ts) >= lo) & (F.col(ts) < hi)


def fixed_cube(
    envelope=CITY_ENVELOPE,
    start: dt.date = dt.date(2015, 1, 1),
    n_steps: int = 31,
    cell_size: str = "0.01",
    step_days: int = 1,
) -> Cube:
    """The cube whose cells tile ``envelope`` exactly, anchored at its corner."""
    size = Decimal(cell_size)
    x0, y0, x1, y1 = (Decimal(str(v)) for v in envelope)
    n_x = int(((x1 - x0) / size).to_integral_value(rounding="ROUND_FLOOR"))
    n_y = int(((y1 - y0) / size).to_integral_value(rounding="ROUND_FLOOR"))
    return Cube(x0, y0, max(n_x, 1), max(n_y, 1), start, n_steps, size, step_days)


def cube_dimensions(
    points: DataFrame, lon: str, lat: str, n_steps: int = 31, cell_size: str = "0.01"
) -> DataFrame:
    """Extent of ``points`` and the cells it needs per axis (one row).

    ``n_lon_cells = floor((x1 - x0) / size) + 1`` in exact decimals.
    """
    ext = points.agg(
        F.min(lon).alias("x0"),
        F.min(lat).alias("y0"),
        F.max(lon).alias("x1"),
        F.max(lat).alias("y1"),
    )
    size = _dec(cell_size)

    def cells(lo: str, hi: str) -> Column:
        span = F.col(hi).cast(DEC) - F.col(lo).cast(DEC)
        return (F.floor(span / size) + 1).cast("bigint")

    return ext.select(
        "x0", "y0", "x1", "y1",
        cells("x0", "x1").alias("n_lon_cells"),
        cells("y0", "y1").alias("n_lat_cells"),
        F.lit(n_steps).cast("bigint").alias("n_steps"),
    )


def data_cube(
    points: DataFrame,
    lon: str,
    lat: str,
    start: dt.date = dt.date(2015, 1, 1),
    n_steps: int = 31,
    cell_size: str = "0.01",
) -> Cube:
    """A cube anchored at the least coordinate of ``points``.

    This runs one small aggregate job and reads back its single row.
    """
    dims = cube_dimensions(points, lon, lat, n_steps, cell_size)
    row = dims.select(
        "*", F.col("x0").cast(DEC).alias("x0_dec"), F.col("y0").cast(DEC).alias("y0_dec")
    ).first()
    if row is None or row["x0"] is None:
        return Cube(Decimal(0), Decimal(0), 1, 1, start, n_steps, Decimal(cell_size))
    return Cube(
        row["x0_dec"],
        row["y0_dec"],
        int(row["n_lon_cells"]),
        int(row["n_lat_cells"]),
        start,
        n_steps,
        Decimal(cell_size),
    )


def assign_cells(
    points: DataFrame, lon: str, lat: str, ts: str, cube: Cube, clamp: bool = True
) -> DataFrame:
    """Add ``cx, cy, time_step``: each point's cube cell.

    Cells are half-open ``[lo, lo + size)``; with ``clamp`` the top and right
    bounds join the last cell.  Points must already lie inside the cube.
    """
    size = _dec(cube.cell_size)
    cx = F.floor((F.col(lon).cast(DEC) - _dec(cube.x0)) / size)
    cy = F.floor((F.col(lat).cast(DEC) - _dec(cube.y0)) / size)
    if clamp:
        cx = F.least(cx, F.lit(cube.n_x - 1))
        cy = F.least(cy, F.lit(cube.n_y - 1))
    days = F.datediff(F.to_date(F.col(ts)), F.lit(cube.start))
    step = F.floor(days / F.lit(cube.step_days)) if cube.step_days != 1 else days
    return points.withColumns(
        {
            "cx": cx.cast("bigint"),
            "cy": cy.cast("bigint"),
            "time_step": step.cast("bigint"),
        }
    )


def cell_labels(cube: Cube) -> dict[str, Column]:
    """Integer labels of a cell: ``floor(origin / size + index)`` per axis."""
    size = cube.cell_size
    return {
        "cell_lat": F.floor(_dec(cube.y0 / size) + F.col("cy")).cast("bigint"),
        "cell_lon": F.floor(_dec(cube.x0 / size) + F.col("cx")).cast("bigint"),
    }


def cell_counts(cells: DataFrame) -> DataFrame:
    """Points per occupied cell ``(cx, cy, time_step, n)``, stored for reuse.

    There is at most one row per cube cell, while the points behind it can be
    many, so the counts are checkpointed and the points are read once.
    """
    checkpoint_root(cells.sparkSession)
    return cells.groupBy("cx", "cy", "time_step").agg(F.count(F.lit(1)).alias("n")).checkpoint()


def all_cells(spark, cube: Cube) -> DataFrame:
    """Every cell of the cube as ``(cx, cy, time_step)``, generated in parallel."""
    return spark.range(cube.n_cells).selectExpr(
        f"id % {cube.n_x} AS cx",
        f"(id div {cube.n_x}) % {cube.n_y} AS cy",
        f"id div {cube.n_x * cube.n_y} AS time_step",
    )


def block_weight(cube: Cube, radius: Column | int = 1) -> Column:
    """Number of cube cells within ``radius`` on every axis, clipped at the cube's faces."""

    def width(c: str, n: int) -> Column:
        return F.least(F.col(c) + radius, F.lit(n - 1)) - F.greatest(F.col(c) - radius, F.lit(0)) + 1

    return (
        width("cx", cube.n_x) * width("cy", cube.n_y) * width("time_step", cube.n_steps)
    ).cast("bigint")


_OFFSETS = [(dx, dy, dt_) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dt_ in (-1, 0, 1)]


def neighbor_sums(counts: DataFrame, cube: Cube) -> DataFrame:
    """Sum of counts over each cell's clipped 3x3x3 block ``(cx, cy, time_step, b)``.

    Only cells with at least one occupied neighbour appear; the rest sum to 0.
    Each occupied cell is scattered to its 27 neighbours and re-aggregated, so
    the work is proportional to occupied cells, never to points.
    """
    offsets = F.array(
        *[
            F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dt"))
            for a, b, c in _OFFSETS
        ]
    )
    scattered = counts.select("cx", "cy", "time_step", "n", F.inline(offsets)).select(
        (F.col("cx") + F.col("dx")).alias("cx"),
        (F.col("cy") + F.col("dy")).alias("cy"),
        (F.col("time_step") + F.col("dt")).alias("time_step"),
        "n",
    )
    inside = (
        F.col("cx").between(0, cube.n_x - 1)
        & F.col("cy").between(0, cube.n_y - 1)
        & F.col("time_step").between(0, cube.n_steps - 1)
    )
    return (
        scattered.where(inside)
        .groupBy("cx", "cy", "time_step")
        .agg(F.sum("n").cast("bigint").alias("b"))
    )


def moments(counts: DataFrame, n_cells: int | None = None) -> DataFrame:
    """Population size, mean and standard deviation of cell counts (one row).

    With ``n_cells`` the population is the whole cube and empty cells count as
    0; without it, only occupied cells count.  Sums are integers and only the
    division is done in doubles.
    """
    agg = counts.agg(
        F.count(F.lit(1)).alias("n_occ"),
        F.sum("n").cast("bigint").alias("total"),
        F.sum(F.col("n") * F.col("n")).cast("bigint").alias("total_sq"),
    )
    n = F.lit(n_cells).cast("bigint") if n_cells is not None else F.col("n_occ")
    mean = F.coalesce(F.col("total"), F.lit(0)).cast("double") / n.cast("double")
    sq = F.coalesce(F.col("total_sq"), F.lit(0)).cast("double") / n.cast("double")
    return agg.select(
        n.alias("pop_n"),
        F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total"),
        mean.alias("mean"),
        F.sqrt(F.greatest(sq - mean * mean, F.lit(0.0))).alias("sd"),
    )


def gi_star(b: Column, w: Column, n: Column, mean: Column, sd: Column) -> Column:
    """Getis-Ord Gi* z-score with unit weights, rounded to 6 decimals.

    ``z = (B - mean*W) / (sd * sqrt((n*W - W*W) / (n - 1)))``; null when the
    deviation is 0 or ``n <= W``.
    """
    nd, wd = n.cast("double"), w.cast("double")
    denom = sd * F.sqrt((nd * wd - wd * wd) / (nd - 1.0))
    z = (b.cast("double") - mean * wd) / denom
    return F.when((sd > 0) & (n > w), F.round(z, 6))


def score_cells(
    cells: DataFrame, sums: DataFrame, stats: DataFrame, cube: Cube
) -> DataFrame:
    """Gi* of each cell in ``cells`` given neighbour sums and one-row moments."""
    joined = cells.join(sums, ["cx", "cy", "time_step"], "left").crossJoin(
        F.broadcast(stats)
    )
    return joined.select(
        "cx",
        "cy",
        "time_step",
        gi_star(
            F.coalesce(F.col("b"), F.lit(0)),
            block_weight(cube),
            F.col("pop_n"),
            F.col("mean"),
            F.col("sd"),
        ).alias("z_score"),
    )


def top_k(scored: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest non-null scores, ties by label then time step."""
    return (
        scored.where(F.col("z_score").isNotNull())
        .orderBy(F.desc("z_score"), "cell_lat", "cell_lon", "time_step")
        .limit(k)
    )


def hotspots(
    points: DataFrame,
    lon: str = "lon",
    lat: str = "lat",
    ts: str = "ts",
    id_col: str | None = None,
    envelope=CITY_ENVELOPE,
    start: dt.date = dt.date(2015, 1, 1),
    n_steps: int = 31,
    cell_size: str = "0.01",
    k: int = 50,
    origin: str = "fixed",
    population: str = "all",
) -> DataFrame:
    """Top ``k`` space-time hot spots ``(cell_lat, cell_lon, time_step, z_score)``.

    ``points`` needs longitude, latitude and timestamp columns; with
    ``id_col`` rows sharing an id count once.
    """
    if origin not in ("fixed", "data") or population not in ("all", "occupied"):
        raise ValueError("origin must be fixed or data; population all or occupied")
    kept = points.where(in_envelope(lon, lat, envelope) & in_period(ts, start, n_steps))
    if id_col is not None:
        kept = kept.dropDuplicates([id_col])
    if origin == "fixed":
        cube = fixed_cube(envelope, start, n_steps, cell_size)
        cells = assign_cells(kept, lon, lat, ts, cube, clamp=True)
    else:
        cube = data_cube(kept, lon, lat, start, n_steps, cell_size)
        cells = assign_cells(kept, lon, lat, ts, cube, clamp=False)
    counts = cell_counts(cells)
    sums = neighbor_sums(counts, cube)
    if population == "all":
        stats = moments(counts, cube.n_cells)
        scored_cells = all_cells(points.sparkSession, cube)
    else:
        stats = moments(counts)
        scored_cells = counts.select("cx", "cy", "time_step")
    scored = score_cells(scored_cells, sums, stats, cube).withColumns(cell_labels(cube))
    return top_k(scored, k).select("cell_lat", "cell_lon", "time_step", "z_score")
