"""Distinct polygons: copies of one shape counted once, however they are written."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def canonical_ring(ring: Column) -> Column:
    """A closed ring without its closing point, the same for any first corner and winding.

    Of all rotations of the ring and its reverse, it is the least.  Only those that start
    at the least corner can be, and a corner seldom occurs twice.  Repeated corners count once.
    """

    def rotations(corners: Column) -> Column:
        starts = F.filter(F.transform(corners, lambda p, i: F.when(p == F.array_min(corners), i)), lambda i: i.isNotNull())
        return F.transform(starts, lambda i: F.concat(F.slice(corners, i + 1, F.size(corners)), F.slice(corners, F.lit(1), i)))

    def least(corners: Column) -> Column:
        return F.array_min(F.concat(rotations(corners), rotations(F.reverse(corners))))

    corners = F.filter(F.slice(ring, F.lit(1), F.size(ring) - 1), lambda p, i: p != F.get(ring, i + 1))
    # A transform over one element works the corners out once.
    return F.transform(F.array(corners), least)[0]


def distinct_shapes(polygons: DataFrame, id_col: str) -> DataFrame:
    """One row per canonical form: the row with the smallest id, and ``n_copies``.

    The order of holes doesn't matter.  Shapes that differ in corners along a straight edge
    stay apart here.
    """
    shell, holes = F.slice("rings", 1, 1), F.slice("rings", F.lit(2), F.size("rings"))
    form = F.concat(F.transform(shell, canonical_ring), F.array_sort(F.transform(holes, canonical_ring)))
    kept = F.struct(*polygons.columns)
    return polygons.groupBy(form.alias("_form")).agg(F.min_by(kept, id_col).alias("kept"), F.count("*").alias("n_copies")).select("kept.*", "n_copies")


def distinct_matches(polygons: DataFrame, id_col: str, covers: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``(id_col, n_copies, match_ids, n_matches)``: the shapes inside each shape, all of them distinct.

    ``covers`` returns the pairs ``(window_id, object_id)`` of the given polygons whose first
    one covers the second.  Two that cover each other are one shape, named by its smallest
    id.  Copies are merged before the pairs are made, so many copies don't make many pairs.
    """
    shapes = distinct_shapes(polygons, id_col).checkpoint()
    pairs = covers(shapes.drop("n_copies")).select("window_id", "object_id").checkpoint()
    back = pairs.select(F.col("object_id").alias("window_id"), F.col("window_id").alias("object_id"))
    names = pairs.join(back, ["window_id", "object_id"]).groupBy("window_id").agg(F.min("object_id").alias("name"))
    named = names.withColumnRenamed("window_id", id_col).checkpoint()
    copies = shapes.join(named, id_col).groupBy("name").agg(F.sum("n_copies").alias("n_copies"))
    inside = (
        pairs.join(copies.select(F.col("name").alias("window_id")), "window_id", "left_semi")
        .join(named.select(F.col(id_col).alias("object_id"), F.col("name").alias("match_id")), "object_id")
        .groupBy(F.col("window_id").alias("name")).agg(F.array_sort(F.collect_set("match_id")).alias("match_ids"))
    )
    return copies.join(inside, "name").select(
        F.col("name").alias(id_col), "n_copies", "match_ids", F.size("match_ids").cast("bigint").alias("n_matches")
    )
