"""Pickup zones: WKT text to validated polygons with boxes and areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwise.functions import geometry as geo
from gridwise.session import new_job_dir, spread
from gridwise.functions.text_geometry import parse_wkt_polygons
from gridwise.sources.tables import read_table


def parsed_zones(spark: SparkSession, folder: str, table: str = "zone_shapes") -> DataFrame:
    """Every zone row with ``rings`` (null when invalid) and a quarantine ``reason``."""
    z = spread(read_table(spark, folder, table).select("zone_id", "wkt"))
    return parse_wkt_polygons(z, "wkt").select("zone_id", "rings", "reason")


def with_polygon_box(df: DataFrame, rings: str = "rings") -> DataFrame:
    """Add the shell's bounding box ``xmin, ymin, xmax, ymax``."""
    box = geo.ring_box_sql(f"{rings}[0]")
    return df.withColumns({k: F.expr(v) for k, v in box.items()})


def valid_zones(spark: SparkSession, folder: str, area: bool = False, table: str = "zone_shapes") -> DataFrame:
    """Valid zones ``(zone_id, rings, xmin, ymin, xmax, ymax[, area])``."""
    zones = with_polygon_box(
        parsed_zones(spark, folder, table).where(F.col("reason").isNull()).drop("reason")
    )
    if area:
        zones = zones.withColumn("area", F.expr(geo.polygon_area_sql("rings")))
    return zones


def zone_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid zones ``(zone_id, reason)``."""
    return parsed_zones(spark, folder).where(F.col("reason").isNotNull()).select(
        "zone_id", "reason"
    )


def zones_table(spark: SparkSession, folder: str, area: bool = False, table: str = "zone_shapes") -> DataFrame:
    """Valid zones parsed once and written as a table, then read back.

    Jobs that scan the zones several times (join planning, candidate
    filters) read the small written table instead of parsing the WKT again,
    and the lineage is cut there.
    """
    out = new_job_dir(spark, "valid_zones")
    valid_zones(spark, folder, area=area, table=table).write.parquet(out)
    return spread(spark.read.parquet(out))
