"""Writers: GeoJSON lines and headerless hot-spot CSV."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOTSPOT_SCHEMA = "cell_lat bigint, cell_lon bigint, time_step bigint, z_score double"


def point_geojson(df: DataFrame) -> DataFrame:
    """``geojson`` text ``{"type":"Point","coordinates":[x,y]}`` for each point row."""
    return df.withColumn(
        "geojson",
        F.to_json(F.struct(F.lit("Point").alias("type"), F.array("x", "y").alias("coordinates"))),
    )


def write_points_geojson(df: DataFrame, path: str) -> None:
    """One GeoJSON Point per line in text files under ``path``; attributes dropped."""
    point_geojson(df.where(F.col("x").isNotNull() & F.col("y").isNotNull())).select(
        "geojson"
    ).write.text(path)


def shape_geojson() -> Column:
    """GeoJSON text of a parsed line: its point, its rectangle or its polygon with all rings."""
    corners = [("xmin", "ymin"), ("xmax", "ymin"), ("xmax", "ymax"), ("xmin", "ymax"), ("xmin", "ymin")]
    rings = F.when(F.col("kind") == "rectangle", F.array(F.array(*[F.array(*c) for c in corners]))).otherwise(
        F.transform("parts", lambda ring: F.transform(ring, lambda p: F.array(p["x"], p["y"])))
    )
    point = F.to_json(F.struct(F.lit("Point").alias("type"), F.array("xmin", "ymin").alias("coordinates")))
    return F.when(F.col("kind") == "point", point).otherwise(
        F.to_json(F.struct(F.lit("Polygon").alias("type"), rings.alias("coordinates")))
    )


def write_hotspots_csv(top: DataFrame, path: str) -> DataFrame:
    """Write ranked hot spots as one headerless CSV file, best first; return them read back.

    The ranked set is small (top k), so it is written from a single
    partition sorted by score; write errors propagate to the caller.
    """
    ordered = top.coalesce(1).sortWithinPartitions(
        F.desc("z_score"), "cell_lat", "cell_lon", "time_step"
    )
    ordered.select("cell_lat", "cell_lon", "time_step", "z_score").write.csv(path, header=False)
    return top.sparkSession.read.schema(HOTSPOT_SCHEMA).csv(path, header=False)
