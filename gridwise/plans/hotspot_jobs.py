"""Taxi pickup hot-spot jobs over the ``cab_rides`` table.

Each job takes a Spark session and the folder holding the tables and returns
a DataFrame.  The constants ending in ``_SQL`` state the same results in
plain SQL over tables registered under their own names; the tests run them in
DuckDB and compare.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwise.operators import hotspot as hs
from gridwise.session import new_job_dir
from gridwise.sources.ride_csv import RIDE_CSV_HEADER as RIDE_CSV_HEADER_TEXT
from gridwise.sources.ride_csv import parse_ride_lines
from gridwise.sources.tables import read_table, unique_rides
from gridwise.sources.writers import write_hotspots_csv

JANUARY_2015 = dt.date(2015, 1, 1)
N_DAYS = 31
TOP_K = 50


def _kept_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Each ride once, when its pickup lies inside the envelope and January 2015."""
    return unique_rides(
        spark,
        folder,
        "pickup_at",
        "pickup_lon",
        "pickup_lat",
        where=hs.in_envelope("pickup_lon", "pickup_lat") & hs.in_period("pickup_at", JANUARY_2015, N_DAYS),
    )


def trips_in_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Each ride once, when its pickup lies in the closed city envelope."""
    return unique_rides(
        spark,
        folder,
        "pickup_at",
        "pickup_lon",
        "pickup_lat",
        where=hs.in_envelope("pickup_lon", "pickup_lat"),
    )


def cube_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Extent of the kept January pickups and the cells per axis it needs."""
    return hs.cube_dimensions(_kept_rides(spark, folder), "pickup_lon", "pickup_lat", N_DAYS)


def cube_cell_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed-grid cell and day of each kept ride, one row per ride."""
    cube = hs.fixed_cube(start=JANUARY_2015, n_steps=N_DAYS)
    rides = _kept_rides(spark, folder)
    cells = hs.assign_cells(rides, "pickup_lon", "pickup_lat", "pickup_at", cube)
    return cells.withColumns(hs.cell_labels(cube)).select(
        "ride_id", "cell_lat", "cell_lon", "time_step"
    )


def _fixed_counts(spark: SparkSession, folder: str):
    cube = hs.fixed_cube(start=JANUARY_2015, n_steps=N_DAYS)
    cells = hs.assign_cells(
        _kept_rides(spark, folder), "pickup_lon", "pickup_lat", "pickup_at", cube
    )
    return cube, hs.cell_counts(cells)


def cube_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rides per occupied fixed-grid cell and day."""
    cube, counts = _fixed_counts(spark, folder)
    return counts.withColumns(hs.cell_labels(cube)).select(
        "cell_lat", "cell_lon", "time_step", F.col("n").alias("n_pickups")
    )


def cube_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Size, mean and deviation of cell counts over all cells and occupied cells.

    One aggregate over the occupied-cell counts gives both populations: empty
    cells add nothing to the sums and only change the divisor.
    """
    cube, counts = _fixed_counts(spark, folder)
    sums = counts.agg(
        F.count(F.lit(1)).alias("n_occupied"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.sum(F.col("n") * F.col("n")), F.lit(0)).cast("bigint").alias("total_sq"),
    )

    def mean_sd(n):
        mean = F.col("total").cast("double") / n
        sq = F.col("total_sq").cast("double") / n
        return mean, F.sqrt(F.greatest(sq - mean * mean, F.lit(0.0)))

    mean, sd = mean_sd(F.lit(float(cube.n_cells)))
    mean_o, sd_o = mean_sd(F.col("n_occupied").cast("double"))
    return sums.select(
        F.lit(cube.n_cells).cast("bigint").alias("n_cells"),
        "total",
        mean.alias("mean"),
        sd.alias("sd"),
        F.col("n_occupied").cast("bigint").alias("n_occupied"),
        mean_o.alias("mean_occupied"),
        sd_o.alias("sd_occupied"),
    )


def cube_neighbor_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Block size and summed pickups of every cell's clipped 3x3x3 block."""
    cube, counts = _fixed_counts(spark, folder)
    sums = hs.neighbor_sums(counts, cube)
    cells = hs.all_cells(spark, cube).join(sums, ["cx", "cy", "time_step"], "left")
    return cells.withColumns(hs.cell_labels(cube)).select(
        "cell_lat",
        "cell_lon",
        "time_step",
        hs.block_weight(cube).alias("w"),
        F.coalesce(F.col("b"), F.lit(0)).cast("bigint").alias("neighbor_sum"),
    )


def getis_ord_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Gi* z-score of every cell of the fixed cube, empty cells included."""
    cube, counts = _fixed_counts(spark, folder)
    sums = hs.neighbor_sums(counts, cube)
    stats = hs.moments(counts, cube.n_cells)
    scored = hs.score_cells(hs.all_cells(spark, cube), sums, stats, cube)
    return scored.withColumns(hs.cell_labels(cube)).select(
        "cell_lat", "cell_lon", "time_step", "z_score"
    )


def hotspot_cell_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels of every occupied cell of the data-origin grid, each axis decoded alone."""
    kept = _kept_rides(spark, folder)
    cube = hs.data_cube(kept, "pickup_lon", "pickup_lat", JANUARY_2015, N_DAYS)
    cells = hs.assign_cells(kept, "pickup_lon", "pickup_lat", "pickup_at", cube, clamp=False)
    occupied = cells.select("cx", "cy", "time_step").distinct()
    return occupied.withColumns(hs.cell_labels(cube)).select(
        "cx", "cy", "time_step", "cell_lat", "cell_lon"
    )


def hotspots_top50(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 strongest January 2015 pickup hot spots, all cells in the population."""
    return hs.hotspots(
        _kept_rides(spark, folder),
        "pickup_lon",
        "pickup_lat",
        "pickup_at",
        start=JANUARY_2015,
        n_steps=N_DAYS,
        k=TOP_K,
    )


def hotspots_top50_occupied(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 strongest hot spots with a data-anchored grid, occupied cells only."""
    return hs.hotspots(
        _kept_rides(spark, folder),
        "pickup_lon",
        "pickup_lat",
        "pickup_at",
        start=JANUARY_2015,
        n_steps=N_DAYS,
        k=TOP_K,
        origin="data",
        population="occupied",
    )


# Shared SQL pieces: kept rides, one per ride_id, and their fixed-grid cells.
_KEPT_RIDES_SQL = """
kept AS (
  SELECT DISTINCT ON (ride_id) ride_id, pickup_at, pickup_lon, pickup_lat FROM cab_rides
  WHERE pickup_lon BETWEEN -74.25 AND -73.70 AND pickup_lat BETWEEN 40.50 AND 40.90
    AND pickup_at >= TIMESTAMP '2015-01-01' AND pickup_at < TIMESTAMP '2015-02-01'
  ORDER BY ride_id, received_at
),
cells AS (
  SELECT ride_id,
    CAST(LEAST(FLOOR((CAST(pickup_lon AS DECIMAL(20,9)) + 74.25) * 100), 54) AS BIGINT) AS cx,
    CAST(LEAST(FLOOR((CAST(pickup_lat AS DECIMAL(20,9)) - 40.50) * 100), 39) AS BIGINT) AS cy,
    CAST(date_diff('day', DATE '2015-01-01', CAST(pickup_at AS DATE)) AS BIGINT) AS t
  FROM kept
),
counts AS (SELECT cx, cy, t, COUNT(*) AS n FROM cells GROUP BY cx, cy, t),
grid AS (
  SELECT x.range AS cx, y.range AS cy, s.range AS t
  FROM range(55) x, range(40) y, range(31) s
),
blocks AS (
  SELECT g.cx, g.cy, g.t, COUNT(*) AS w, SUM(COALESCE(c.n, 0)) AS b
  FROM grid g
  JOIN grid h ON h.cx BETWEEN g.cx - 1 AND g.cx + 1
    AND h.cy BETWEEN g.cy - 1 AND g.cy + 1 AND h.t BETWEEN g.t - 1 AND g.t + 1
  LEFT JOIN counts c ON c.cx = h.cx AND c.cy = h.cy AND c.t = h.t
  GROUP BY g.cx, g.cy, g.t
),
stats AS (
  SELECT SUM(n) / 68200.0 AS mean,
         SQRT(SUM(n * n) / 68200.0 - (SUM(n) / 68200.0) * (SUM(n) / 68200.0)) AS sd
  FROM counts
),
scores AS (
  SELECT 4050 + cy AS cell_lat, -7425 + cx AS cell_lon, t AS time_step,
    CASE WHEN sd > 0 THEN ROUND((b - mean * w) / (sd * SQRT((68200.0 * w - w * w) / 68199.0)), 6) END AS z_score
  FROM blocks, stats
)
"""

TRIPS_IN_BOUNDS_SQL = """
SELECT DISTINCT ON (ride_id) ride_id, pickup_at, pickup_lon, pickup_lat FROM cab_rides
WHERE pickup_lon BETWEEN -74.25 AND -73.70 AND pickup_lat BETWEEN 40.50 AND 40.90
ORDER BY ride_id, received_at
"""

CUBE_CELL_ASSIGN_SQL = (
    "WITH" + _KEPT_RIDES_SQL.split("counts AS")[0].rstrip().rstrip(",")
    + "\nSELECT ride_id, 4050 + cy AS cell_lat, -7425 + cx AS cell_lon, t AS time_step FROM cells"
)

CUBE_COUNTS_SQL = (
    "WITH" + _KEPT_RIDES_SQL.split("grid AS")[0].rstrip().rstrip(",")
    + "\nSELECT 4050 + cy AS cell_lat, -7425 + cx AS cell_lon, t AS time_step, n AS n_pickups FROM counts"
)

CUBE_NEIGHBOR_SUMS_SQL = (
    "WITH" + _KEPT_RIDES_SQL.split("stats AS")[0].rstrip().rstrip(",")
    + "\nSELECT 4050 + cy AS cell_lat, -7425 + cx AS cell_lon, t AS time_step, w, b AS neighbor_sum FROM blocks"
)

GETIS_ORD_SCORES_SQL = "WITH" + _KEPT_RIDES_SQL + "SELECT * FROM scores"

HOTSPOTS_TOP50_SQL = (
    "WITH" + _KEPT_RIDES_SQL
    + "SELECT * FROM scores WHERE z_score IS NOT NULL "
    "ORDER BY z_score DESC, cell_lat, cell_lon, time_step LIMIT 50"
)

CUBE_MOMENTS_SQL = (
    "WITH" + _KEPT_RIDES_SQL.split("grid AS")[0].rstrip().rstrip(",")
    + """
SELECT 68200 AS n_cells, SUM(n) AS total, SUM(n) / 68200.0 AS mean,
  SQRT(SUM(n * n) / 68200.0 - (SUM(n) / 68200.0) ^ 2) AS sd,
  COUNT(*) AS n_occupied, SUM(n) / COUNT(*) AS mean_occupied,
  SQRT(SUM(n * n) / COUNT(*) - (SUM(n) / COUNT(*)) ^ 2) AS sd_occupied
FROM counts"""
)


def _ride_csv_rows(spark: SparkSession, folder: str):
    return parse_ride_lines(read_table(spark, folder, "ride_csv_lines"))


def ingest_ride_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed pickup rows of every valid raw CSV line; bad lines are quarantined.

    The parsed lines are written once to a staging table; the typed table and
    the quarantine (line_id, reason) are both taken from it.
    """
    out = new_job_dir(spark, "ingest_ride_csv")
    _ride_csv_rows(spark, folder).write.parquet(f"{out}/parsed")
    staged = spark.read.parquet(f"{out}/parsed")
    staged.where(F.col("reason").isNotNull()).select("line_id", "reason").write.parquet(
        f"{out}/quarantine"
    )
    staged.where(F.col("reason").isNull()).drop("reason").write.parquet(f"{out}/rides")
    return spark.read.parquet(f"{out}/rides")


def hotspots_from_ride_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The hot-spot job end to end from raw CSV lines to a headerless CSV.

    Every valid line counts as one ride (lines carry no key).  Writes
    ``cell_lat,cell_lon,time_step,z_score`` best first to ``<job dir>/hotspots``
    and bad lines to ``<job dir>/quarantine``; returns the written rows.
    """
    out = new_job_dir(spark, "hotspots_from_ride_csv")
    _ride_csv_rows(spark, folder).write.parquet(f"{out}/parsed")
    staged = spark.read.parquet(f"{out}/parsed")
    staged.where(F.col("reason").isNotNull()).select("line_id", "reason").write.parquet(
        f"{out}/quarantine"
    )
    rides = staged.where(F.col("reason").isNull())
    top = hs.hotspots(
        rides, "pickup_lon", "pickup_lat", "pickup_at", start=JANUARY_2015, n_steps=N_DAYS, k=TOP_K
    )
    return write_hotspots_csv(top, f"{out}/hotspots")


_KEPT_ONLY_SQL = _KEPT_RIDES_SQL.split("cells AS")[0].rstrip().rstrip(",")

CUBE_DIMENSIONS_SQL = "WITH" + _KEPT_ONLY_SQL + """
SELECT min(pickup_lon) AS x0, min(pickup_lat) AS y0, max(pickup_lon) AS x1, max(pickup_lat) AS y1,
  CAST(floor((CAST(max(pickup_lon) AS DECIMAL(20,9)) - CAST(min(pickup_lon) AS DECIMAL(20,9))) * 100) + 1 AS BIGINT) AS n_lon_cells,
  CAST(floor((CAST(max(pickup_lat) AS DECIMAL(20,9)) - CAST(min(pickup_lat) AS DECIMAL(20,9))) * 100) + 1 AS BIGINT) AS n_lat_cells,
  CAST(31 AS BIGINT) AS n_steps
FROM kept"""

# Data-anchored grid: origin, cell indices and occupied-cell counts.
_DATA_GRID_SQL = _KEPT_ONLY_SQL + """,
origin AS (
  SELECT CAST(min(pickup_lon) AS DECIMAL(20,9)) AS x0, CAST(min(pickup_lat) AS DECIMAL(20,9)) AS y0,
    CAST(floor((CAST(max(pickup_lon) AS DECIMAL(20,9)) - CAST(min(pickup_lon) AS DECIMAL(20,9))) * 100) + 1 AS BIGINT) AS nx,
    CAST(floor((CAST(max(pickup_lat) AS DECIMAL(20,9)) - CAST(min(pickup_lat) AS DECIMAL(20,9))) * 100) + 1 AS BIGINT) AS ny
  FROM kept
),
dcells AS (
  SELECT ride_id,
    CAST(floor((CAST(pickup_lon AS DECIMAL(20,9)) - x0) * 100) AS BIGINT) AS cx,
    CAST(floor((CAST(pickup_lat AS DECIMAL(20,9)) - y0) * 100) AS BIGINT) AS cy,
    CAST(date_diff('day', DATE '2015-01-01', CAST(pickup_at AS DATE)) AS BIGINT) AS t
  FROM kept, origin
),
dcounts AS (SELECT cx, cy, t, count(*) AS n FROM dcells GROUP BY cx, cy, t)
"""

HOTSPOT_CELL_LABELS_SQL = "WITH" + _DATA_GRID_SQL + """
SELECT cx, cy, t AS time_step, CAST(floor(100 * y0 + cy) AS BIGINT) AS cell_lat,
  CAST(floor(100 * x0 + cx) AS BIGINT) AS cell_lon
FROM dcounts, origin"""

HOTSPOTS_TOP50_OCCUPIED_SQL = "WITH" + _DATA_GRID_SQL + """,
ostats AS (
  SELECT count(*) AS n, sum(n) / count(*) AS mean,
    sqrt(sum(n * n) / count(*) - (sum(n) / count(*)) * (sum(n) / count(*))) AS sd
  FROM dcounts
),
oblocks AS (
  SELECT c.cx, c.cy, c.t, sum(d.n) AS b,
    (least(c.cx + 1, any_value(o.nx) - 1) - greatest(c.cx - 1, 0) + 1)
    * (least(c.cy + 1, any_value(o.ny) - 1) - greatest(c.cy - 1, 0) + 1)
    * (least(c.t + 1, 30) - greatest(c.t - 1, 0) + 1) AS w
  FROM dcounts c JOIN dcounts d
    ON d.cx BETWEEN c.cx - 1 AND c.cx + 1 AND d.cy BETWEEN c.cy - 1 AND c.cy + 1 AND d.t BETWEEN c.t - 1 AND c.t + 1
  CROSS JOIN origin o
  GROUP BY c.cx, c.cy, c.t
),
oscores AS (
  SELECT CAST(floor(100 * o.y0 + b.cy) AS BIGINT) AS cell_lat, CAST(floor(100 * o.x0 + b.cx) AS BIGINT) AS cell_lon,
    b.t AS time_step,
    CASE WHEN s.sd > 0 AND s.n > b.w THEN
      round((b.b - s.mean * b.w) / (s.sd * sqrt((s.n * b.w - b.w * b.w) / (s.n - 1.0))), 6) END AS z_score
  FROM oblocks b, ostats s, origin o
)
SELECT * FROM oscores WHERE z_score IS NOT NULL
ORDER BY z_score DESC, cell_lat, cell_lon, time_step LIMIT 50"""

_NUM_RE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
INGEST_RIDE_CSV_SQL = f"""
WITH l AS (SELECT line_id, regexp_replace(line, '\\r$', '') AS t FROM ride_csv_lines),
d AS (
  SELECT line_id, string_split(t, ',') AS f FROM l
  WHERE t <> '' AND t <> '{RIDE_CSV_HEADER_TEXT}'
),
p AS (
  SELECT line_id, len(f) AS n, f[2] AS ts, trim(f[6]) AS lon, trim(f[7]) AS lat FROM d
),
v AS (
  SELECT line_id,
    TRY_CAST(replace(substr(ts, 1, 19), '/', '-') AS TIMESTAMP) AS pickup_at,
    CAST(lon AS DOUBLE) AS x, CAST(lat AS DOUBLE) AS y
  FROM p
  WHERE n >= 7
    AND regexp_matches(ts, '^(\\d{{4}}-\\d{{2}}-\\d{{2}}|\\d{{4}}/\\d{{2}}/\\d{{2}}) \\d{{2}}:\\d{{2}}:\\d{{2}}')
    AND regexp_matches(lon, '{_NUM_RE}') AND regexp_matches(lat, '{_NUM_RE}')
)
SELECT line_id, pickup_at, CASE WHEN x = 0 THEN 0.0 ELSE x END AS pickup_lon,
  CASE WHEN y = 0 THEN 0.0 ELSE y END AS pickup_lat
FROM v WHERE pickup_at IS NOT NULL
"""

HOTSPOTS_FROM_RIDE_CSV_SQL = (
    "WITH ingested AS (" + INGEST_RIDE_CSV_SQL + "),"
    + HOTSPOTS_TOP50_SQL[len("WITH"):].replace(
        "SELECT DISTINCT ON (ride_id) ride_id, pickup_at, pickup_lon, pickup_lat FROM cab_rides",
        "SELECT line_id AS ride_id, pickup_at, pickup_lon, pickup_lat FROM ingested",
    ).replace("  ORDER BY ride_id, received_at\n", "")
)
