"""Readers for geometry text: points, rectangles and polygons from delimited,
GeoJSON or WKT lines.

:func:`parse_lines` works on a table of raw lines and :func:`read_shape_files` on text
files.  Both add the shape and a ``reason``; rows with a reason go to quarantine, the
rest to the typed output.

Formats:

* ``csv`` / ``tsv``: ``offset`` leading fields, then ``x,y`` (point),
  ``x1,y1,x2,y2`` (rectangle, corners in either order) or the x,y pairs of one
  closed ring (polygon).  Points and rectangles may have trailing fields.
* ``geojson``: one bare geometry object per line; ``offset`` is ignored.
* ``wkt``: tab-separated, the WKT in field ``offset``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwise.functions import geometry as geo
from gridwise.functions.numbers import parse_number
from gridwise.functions.text_geometry import parse_geojson, parse_wkt

KINDS = ("point", "rectangle", "polygon")
FORMATS = ("csv", "tsv", "geojson", "wkt")
PARTS_T = "array<array<struct<x:double,y:double>>>"



def _delimited(lines: DataFrame) -> DataFrame:
    """Add ``parts`` and ``reason`` of delimited lines; a box is its two corners."""
    fields = F.when(F.col("format") == "csv", F.split("line", ",")).otherwise(F.split("line", "\t"))
    used = F.when(F.col("kind") == "point", 2).when(F.col("kind") == "rectangle", 4).otherwise(F.size("_fields"))
    staged = lines.withColumn("_fields", fields).withColumn(
        "_numbers", F.transform(F.slice("_fields", F.col("field_offset") + 1, used), parse_number)
    )
    numbers = F.col("_numbers")
    staged = staged.withColumn("_ring", F.zip_with(
        F.filter(numbers, lambda v, i: i % 2 == 0), F.filter(numbers, lambda v, i: i % 2 == 1),
        lambda x, y: F.struct(x.alias("x"), y.alias("y")),
    ))
    n, least = F.size(numbers), F.when(F.col("kind") == "point", 2).when(F.col("kind") == "rectangle", 4).otherwise(1)
    reason = (
        F.when((n < least) | F.exists(numbers, lambda v: v.isNull()), F.lit("missing or bad number"))
        .when(n % 2 != 0, F.lit("odd number of coordinates"))
        .when((F.col("kind") == "polygon") & (n < 8), F.lit("ring has fewer than 4 points"))
        .when((F.col("kind") == "polygon") & (F.get("_ring", F.lit(0)) != F.get("_ring", n / 2 - 1)), F.lit("ring not closed"))
    )
    return staged.withColumns({"parts": F.array("_ring"), "reason": reason}).drop("_fields", "_numbers", "_ring")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines of any kinds and formats, each by the reader for its own.

    ``lines`` hold ``kind``, ``format``, ``field_offset`` and ``line``, and may hold more.
    Adds ``parts`` (the rings of a polygon, else the points read), the bounding box (a
    polygon's is that of its shell; a point is the box's lower left corner) and the
    ``reason`` why a line is invalid, which leaves the others null.
    """
    typed = lines.where(F.col("kind").isin(*KINDS) & F.col("format").isin(*FORMATS))
    kind, found = F.col("kind"), F.upper("shape_type")
    wanted = (
        F.when((kind == "polygon") & (found != "POLYGON"), F.lit("not a polygon"))
        .when((kind == "point") & (F.col("format") == "geojson") & (found != "POINT"), F.lit("not a point"))
    )
    text = typed.where("format = 'wkt'").withColumn("_wkt", F.get(F.split("line", "\t"), F.col("field_offset")))
    read = [
        _delimited(typed.where("format in ('csv', 'tsv')")),
        *[
            df.withColumn("reason", F.coalesce("reason", wanted)).drop("shape_type", "_wkt")
            for df in (parse_geojson(typed.where("format = 'geojson'"), "line"), parse_wkt(text, "_wkt"))
        ],
        lines.where(~F.coalesce(F.col("kind").isin(*KINDS) & F.col("format").isin(*FORMATS), F.lit(False)))
        .withColumns({"parts": F.lit(None).cast(PARTS_T), "reason": F.lit("unknown kind or format")}),
    ]
    parsed = read[0]
    for more in read[1:]:
        parsed = parsed.unionByName(more)
    parsed = parsed.withColumn("parts", F.when(F.col("reason").isNull(), F.col("parts")))
    spot = F.when(kind == "polygon", F.col("parts")[0]).otherwise(F.flatten("parts"))
    side = lambda pick, axis: pick(F.transform("_points", lambda p: p[axis]))
    return parsed.withColumn("_points", spot).withColumns({
        "xmin": side(F.array_min, "x"), "ymin": side(F.array_min, "y"),
        "xmax": side(F.array_max, "x"), "ymax": side(F.array_max, "y"),
    }).drop("_points")


def file_lines(spark: SparkSession, path: str, kind: str, format: str, offset: int = 0) -> DataFrame:
    """The lines of the text files under ``path``, marked as one kind and format.

    Lines end in line feeds.  ``offset`` is the number of fields before the geometry.
    """
    marks = {"kind": F.lit(kind), "format": F.lit(format), "field_offset": F.lit(offset)}
    return spark.read.text(path, lineSep="\n").withColumns(marks).select(*marks, F.col("value").alias("line"))


def read_shape_files(spark: SparkSession, path: str, kind: str, format: str, offset: int = 0) -> DataFrame:
    """Read geometry text files: :func:`parse_lines` of the lines under ``path``."""
    return parse_lines(file_lines(spark, path, kind, format, offset))


def read_shapes(lines: DataFrame, kind: str, formats: tuple[str, ...]) -> DataFrame:
    """Parse the ``lines`` of one kind and some formats; both filters reach the scan."""
    return parse_lines(lines.where((F.col("kind") == kind) & F.col("format").isin(*formats)))


def good(parsed: DataFrame, kind: str) -> DataFrame:
    """Typed rows of one kind: points, boxes, or polygons with box and area."""
    ok = parsed.where((F.col("kind") == kind) & F.col("reason").isNull())
    if kind == "point":
        return ok.select("line_id", F.col("xmin").alias("x"), F.col("ymin").alias("y"))
    box = ("xmin", "ymin", "xmax", "ymax")
    if kind == "rectangle":
        return ok.select("line_id", *box)
    return ok.select("line_id", F.col("parts").alias("rings"), *box).withColumn("area", F.expr(geo.polygon_area_sql("rings")))


def quarantined(parsed: DataFrame) -> DataFrame:
    """The invalid lines and why they are."""
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "format", "kind", "reason")
