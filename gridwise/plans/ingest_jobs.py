"""Ingest jobs for raw geometry lines (``shape_lines``).

Each reader job parses its lines in one scan and writes the parsed rows once
to a staging table under the session's checkpoint folder; the typed output
and the quarantine are then read from that table, so the text is parsed a
single time and the lineage is cut before the two outputs are taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwise.session import new_job_dir
from gridwise.sources import shapes as sh
from gridwise.sources.tables import read_table
from gridwise.sources.writers import shape_geojson

DELIMITED = ("csv", "tsv")


def _stage(spark: SparkSession, parsed: DataFrame, job: str) -> tuple[DataFrame, str]:
    out = new_job_dir(spark, job)
    parsed.write.parquet(f"{out}/parsed")
    return spark.read.parquet(f"{out}/parsed"), out


def read_and_quarantine(
    spark: SparkSession, folder: str, kind: str, formats: tuple[str, ...], job: str
) -> DataFrame:
    """Typed rows of one reader; bad lines are written to ``<job dir>/quarantine``."""
    parsed = sh.read_shapes(read_table(spark, folder, "shape_lines"), kind, formats)
    staged, out = _stage(spark, parsed, job)
    sh.quarantined(staged).write.parquet(f"{out}/quarantine")
    return sh.good(staged, kind)


def read_points_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Points from comma- or tab-separated lines after ``field_offset`` leading fields."""
    return read_and_quarantine(spark, folder, "point", DELIMITED, "read_points_delimited")


def read_points_geojson(spark: SparkSession, folder: str) -> DataFrame:
    """Points from bare GeoJSON Point objects."""
    return read_and_quarantine(spark, folder, "point", ("geojson",), "read_points_geojson")


def read_points_wkt(spark: SparkSession, folder: str) -> DataFrame:
    """Points from WKT: a POINT's coordinate, else the lower-left corner of the box."""
    return read_and_quarantine(spark, folder, "point", ("wkt",), "read_points_wkt")


def read_rects_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Boxes from two opposite corners in delimited fields."""
    return read_and_quarantine(spark, folder, "rectangle", DELIMITED, "read_rects_delimited")


def read_rects_geojson(spark: SparkSession, folder: str) -> DataFrame:
    """Bounding boxes of GeoJSON geometries of any type."""
    return read_and_quarantine(spark, folder, "rectangle", ("geojson",), "read_rects_geojson")


def read_rects_wkt(spark: SparkSession, folder: str) -> DataFrame:
    """Bounding boxes of WKT geometries of any type."""
    return read_and_quarantine(spark, folder, "rectangle", ("wkt",), "read_rects_wkt")


def read_polygons_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Single-ring polygons from delimited x,y pairs."""
    polys = read_and_quarantine(spark, folder, "polygon", DELIMITED, "read_polygons_delimited")
    return polys.select(
        "line_id", F.col("rings")[0].alias("ring"), "xmin", "ymin", "xmax", "ymax", "area"
    )


def read_polygons_geojson(spark: SparkSession, folder: str) -> DataFrame:
    """Polygons with holes from bare GeoJSON Polygon objects."""
    return read_and_quarantine(spark, folder, "polygon", ("geojson",), "read_polygons_geojson")


def read_polygons_wkt(spark: SparkSession, folder: str) -> DataFrame:
    """Polygons with holes from WKT POLYGON text."""
    return read_and_quarantine(spark, folder, "polygon", ("wkt",), "read_polygons_wkt")


def shape_lines_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Route all geometry lines to their readers; write three typed tables and a quarantine.

    Returns lines, parsed and quarantined counts per (format, kind).
    """
    staged, out = _stage(spark, sh.parse_lines(read_table(spark, folder, "shape_lines")), "shape_lines_ingest")
    for kind in sh.KINDS:
        sh.good(staged, kind).write.parquet(f"{out}/{kind}s")
    sh.quarantined(staged).write.parquet(f"{out}/quarantine")
    return staged.groupBy("format", "kind").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_parsed"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("n_quarantined"),
    )


def convert_shape_files(spark: SparkSession, folders: list[tuple[str, str, str, int]], output: str) -> DataFrame:
    """Read geometry text files of several formats and write their shapes as GeoJSON.

    ``folders`` lists (path, kind, format, offset).  ``<output>/geojson`` receives one
    geometry per line and ``<output>/quarantine`` the invalid lines with a reason, among
    them lines with a carriage return inside; both must be new.  Returns the valid lines
    with their bounding box and ``geojson``.
    """
    lines = sh.file_lines(spark, *folders[0])
    for folder in folders[1:]:
        lines = lines.union(sh.file_lines(spark, *folder))
    out = new_job_dir(spark, "convert_shape_files")
    lines.write.parquet(f"{out}/lines")
    broken = F.when(F.contains("line", F.lit("\r")), F.lit("carriage return inside"))
    parsed = sh.parse_lines(spark.read.parquet(f"{out}/lines")).withColumn("reason", F.coalesce(broken, "reason"))
    parsed.withColumn("geojson", F.when(F.col("reason").isNull(), shape_geojson())).drop("parts").write.parquet(f"{out}/parsed")
    stored = spark.read.parquet(f"{out}/parsed")
    stored.where("reason is not null").select("kind", "format", "field_offset", "line", "reason").write.json(f"{output}/quarantine")
    valid = stored.where("reason is null").drop("reason")
    valid.select("geojson").write.text(f"{output}/geojson")
    return valid
