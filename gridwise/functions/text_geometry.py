"""Parse geometry text (WKT, GeoJSON, delimited fields) into coordinate arrays.

Every parser adds the parsed value and a ``reason`` that is null when the text is
valid, so one pass over the input both parses the good rows and labels the bad ones
for quarantine.  No Python runs per row: the parsing is regular expressions,
``split`` and higher-order functions over the pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridwise.functions.numbers import parse_number

# One coordinate group of WKT: "( ... )" with no parentheses inside.
INNER_GROUP = r"\([^()]*\)"

# Skeleton of each WKT type once every innermost group is replaced by "X".
_WKT_SKELETONS = {
    "POINT": r"^X$",
    "LINESTRING": r"^X$",
    "POLYGON": r"^\(X(,X)*\)$",
    "MULTIPOINT": r"^(X|\(X(,X)*\))$",
    "MULTILINESTRING": r"^\(X(,X)*\)$",
    "MULTIPOLYGON": r"^\(\(X(,X)*\)(,\(X(,X)*\))*\)$",
}

# Nesting depth of "coordinates" for each GeoJSON geometry type.
_GEOJSON_DEPTH = {
    "Point": 1,
    "LineString": 2,
    "MultiPoint": 2,
    "Polygon": 3,
    "MultiLineString": 3,
    "MultiPolygon": 4,
}


def strip(c: Column) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks."""
    return F.trim(c, F.lit(" \t\r\n"))


def _point(x: Column, y: Column) -> Column:
    return F.struct(x.alias("x"), y.alias("y"))


def _pairs_from_tokens(tokens: Column) -> Column:
    """``array<array<string>>`` of coordinate tokens to points (nulls when not numbers)."""
    return F.transform(tokens, lambda t: _point(parse_number(t[0]), parse_number(t[1])))


def _all_points_ok(points: Column) -> Column:
    return F.forall(points, lambda p: p["x"].isNotNull() & p["y"].isNotNull())


def _closed_rings_ok(rings: Column) -> Column:
    return F.forall(
        rings, lambda r: (F.size(r) >= 4) & (r[0] == F.element_at(r, -1))
    )


def _wkt_groups(text: Column) -> Column:
    """Innermost parenthesised groups of WKT text, without their parentheses."""
    return F.regexp_extract_all(text, F.lit(r"\(([^()]*)\)"), 1)


def parse_wkt_polygons(df: DataFrame, col: str) -> DataFrame:
    """``df`` with ``rings`` and ``reason`` parsed from the POLYGON text in ``col``.

    Rings keep their order and closing point; each needs at least four points, last
    equal to first.  ``EMPTY``, other types, bad numbers and unclosed rings give a reason
    and null rings.  Each projection builds its arrays once per row.
    """
    wkt = F.col(col)
    body = F.regexp_extract(wkt, r"(?is)^\s*POLYGON\s*\((.*)\)\s*$", 1)
    staged = df.withColumns(
        {
            "_has_kw": wkt.rlike(r"(?is)^\s*POLYGON\s*\(.*\)\s*$"),
            "_shape_ok": body.rlike(r"^\s*\([^()]*\)(\s*,\s*\([^()]*\))*\s*$"),
            "_tokens": F.transform(
                _wkt_groups(body),
                lambda g: F.transform(F.split(strip(g), r"\s*,\s*"), lambda s: F.split(strip(s), r"\s+")),
            ),
        }
    )
    staged = staged.withColumns(
        {
            "_sizes_ok": F.forall("_tokens", lambda r: F.forall(r, lambda t: F.size(t) == 2)),
            "_rings": F.transform("_tokens", _pairs_from_tokens),
        }
    )
    rings = F.col("_rings")
    numbers_ok = F.forall(rings, lambda r: _all_points_ok(r))
    reason = (
        F.when(wkt.isNull(), F.lit("null text"))
        .when(~F.col("_has_kw"), F.lit("not a POLYGON"))
        .when(~F.col("_shape_ok"), F.lit("malformed rings"))
        .when(~F.col("_sizes_ok") | ~numbers_ok, F.lit("bad coordinate"))
        .when(~_closed_rings_ok(rings), F.lit("ring not closed or too short"))
    )
    staged = staged.withColumn("reason", reason)
    return staged.withColumn(
        "rings", F.when(F.col("reason").isNull(), rings)
    ).drop("_has_kw", "_shape_ok", "_tokens", "_sizes_ok", "_rings")


def parse_geojson(df: DataFrame, col: str) -> DataFrame:
    """``df`` with ``shape_type``, ``parts`` and ``reason`` parsed from the GeoJSON in ``col``.

    Each text must be one bare geometry object.  ``parts`` has one list of points for
    every ring or line, or a single one; of every position the first two numbers count.
    Broken or cut-off JSON and unclosed rings give a reason.  Each projection builds its
    arrays once per row.
    """
    line = F.col(col)
    staged = df.withColumn(
        "_object", F.from_json(F.concat(F.lit("["), line, F.lit("]")), "array<struct<type:string,coordinates:string>>")
    ).withColumns({
        "shape_type": F.when((F.size("_object") == 1) & line.rlike(r'"coordinates"\s*:\s*\['), F.col("_object")[0]["type"]),
        "_coords": F.regexp_replace(F.get("_object", F.lit(0))["coordinates"], r"\s+", ""),
    })
    kind, coords = F.col("shape_type"), F.col("_coords")
    arrays = lambda text: F.regexp_extract_all(text, F.lit(r"\[([^\[\]]*)\]"), 1)
    staged = staged.withColumns({
        "_depth": F.length(F.regexp_extract(coords, r"^\[*", 0)),
        "_balance": F.length(F.translate(coords, "]", "")) - F.length(F.translate(coords, "[", "")),
        "_tokens": F.transform(
            F.split(coords, r"(?<=\]\]),(?=\[\[)"), lambda part: F.transform(arrays(part), lambda a: F.split(a, ","))
        ),
    })
    depth = F.element_at(F.create_map(*[F.lit(v) for pair in _GEOJSON_DEPTH.items() for v in pair]), kind)
    deeper = coords.contains(F.repeat(F.lit("["), depth + 1))
    staged = staged.withColumns({
        "_depth_ok": (F.col("_depth") == depth) & ~deeper & (F.col("_balance") == 0),
        "_numbers": F.transform("_tokens", lambda part: F.transform(part, lambda t: F.transform(t, parse_number))),
    })
    numbers_ok = F.forall("_numbers", lambda part: F.forall(part, lambda t: (F.size(t) >= 2) & F.forall(t, lambda v: v.isNotNull())))
    staged = staged.withColumns({
        "_numbers_ok": numbers_ok,
        "parts": F.transform("_numbers", lambda part: F.transform(part, lambda t: _point(F.get(t, F.lit(0)), F.get(t, F.lit(1))))),
    })
    reason = (
        F.when(line.isNull() | kind.isNull() | coords.isNull(), F.lit("invalid JSON geometry"))
        .when(depth.isNull(), F.concat(F.lit("unexpected type "), kind))
        .when(~F.coalesce("_depth_ok", F.lit(False)), F.lit("malformed coordinates"))
        .when(~F.col("_numbers_ok"), F.lit("bad coordinate"))
        .when(kind.isin("Polygon", "MultiPolygon") & ~_closed_rings_ok(F.col("parts")), F.lit("ring not closed or too short"))
    )
    return staged.withColumn("reason", reason).drop(*[c for c in staged.columns if c.startswith("_") and c not in df.columns])


def parse_wkt(df: DataFrame, col: str) -> DataFrame:
    """``df`` with ``shape_type``, ``parts`` and ``reason`` parsed from the WKT in ``col``.

    ``parts`` holds one list of points per coordinate list.  The keyword may be in any
    case and spacing is free.  Polygon rings must be closed with at least four points; a
    POINT holds exactly one.  Each projection builds its arrays once per row.
    """
    staged = df.withColumn("_text", strip(F.col(col))).withColumns({
        "shape_type": F.upper(F.regexp_extract("_text", r"(?i)^([A-Za-z]+)\s*\(", 1)),
        "_rest": F.regexp_extract("_text", r"(?s)^[A-Za-z]+\s*(\(.*\))$", 1),
    })
    staged = staged.withColumns({
        "_skeleton": F.regexp_replace(F.regexp_replace("_rest", INNER_GROUP, "X"), r"\s+", ""),
        "_tokens": F.transform(
            _wkt_groups(F.col("_rest")),
            lambda g: F.transform(F.split(strip(g), r"\s*,\s*"), lambda p: F.split(strip(p), r"\s+")),
        ),
    })
    kind = F.col("shape_type")
    skeleton_ok = F.lit(False)
    for name, pattern in _WKT_SKELETONS.items():
        skeleton_ok = skeleton_ok | ((kind == name) & F.col("_skeleton").rlike(pattern))
    staged = staged.withColumns({
        "_skeleton_ok": skeleton_ok,
        "_pairs": F.forall("_tokens", lambda part: F.forall(part, lambda t: F.size(t) == 2)),
        "parts": F.transform("_tokens", lambda part: F.transform(part, lambda t: _point(parse_number(t[0]), parse_number(F.get(t, F.lit(1)))))),
    })
    parts = F.col("parts")
    reason = (
        F.when(F.col(col).isNull(), F.lit("null text"))
        .when(~F.coalesce("_skeleton_ok", F.lit(False)), F.lit("malformed WKT"))
        .when(~F.col("_pairs") | ~F.forall(parts, _all_points_ok), F.lit("bad coordinate"))
        .when(kind.isin("POLYGON", "MULTIPOLYGON") & ~_closed_rings_ok(parts), F.lit("ring not closed or too short"))
        .when((kind == "POINT") & (F.size(F.flatten(parts)) != 1), F.lit("POINT needs one coordinate"))
    )
    return staged.withColumn("reason", reason).drop(*[c for c in staged.columns if c.startswith("_") and c not in df.columns])
