"""Overlay of two polygon layers: the area that their polygons have in common.

Candidate pairs come from the join of their boxes.  Each pair is then cut into upright
slices at all corners and crossings, so that no edges cross inside a slice.  From bottom
to top the edges enclose trapezoids, and counting the edges below tells which of them lie
in both polygons.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwise.operators.join import grid_join
from gridwise.session import new_job_dir

# Pairs that one task measures.
PAIRS_AT_ONCE = 500
# All corners of a polygon one after another, and the number of each one's ring.
CORNERS = {
    "xs": "transform(flatten(rings), p -> p.x)",
    "ys": "transform(flatten(rings), p -> p.y)",
    "ks": "flatten(transform(rings, (r, k) -> transform(r, p -> k)))",
}


def _slices(stops: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every slice between stops and edge through it: both numbers and the heights at its sides."""
    ax, ay, bx, by = edges
    first, last = np.searchsorted(stops, np.maximum(ax, stops[0])), np.searchsorted(stops, np.minimum(bx, stops[-1]))
    runs = np.maximum(last - first, 0)
    edge = np.repeat(np.arange(len(ax)), runs)
    part = np.arange(len(edge)) - np.repeat(np.cumsum(runs) - runs, runs) + first[edge]
    slope = (by - ay) / (bx - ax)
    left, right = (ay[edge] + slope[edge] * (stops[part + side] - ax[edge]) for side in (0, 1))
    return part, edge, left, right


def _crossings(stops: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Where edges cross between two stops."""
    part, _, left, right = _slices(stops, edges)
    order = np.lexsort((right, left, part))
    part, left, right = part[order], left[order], right[order]
    mixed = np.unique(part[1:][(part[1:] == part[:-1]) & (right[1:] < right[:-1])])
    found = [stops]
    for i in mixed:
        start, end = np.searchsorted(part, [i, i + 1])
        low, high = (np.subtract.outer(v, v) for v in (left[start:end], right[start:end]))
        crossed = low * high < 0
        found.append(stops[i] + (stops[i + 1] - stops[i]) * low[crossed] / (low - high)[crossed])
    return np.unique(np.concatenate(found))


def common_area(polygons: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> float:
    """The area inside all ``polygons``, each given as corners ``xs, ys`` and ring numbers.

    A point is inside a ring when a ray from it crosses the ring an odd number of
    times, and inside a polygon when it is inside ring 0 and no other.
    """
    x0, x1 = max(p[0].min() for p in polygons), min(p[0].max() for p in polygons)
    top = min(p[1].max() for p in polygons)
    if not x0 < x1:
        return 0.0
    parts, owners, stops = [], [], [[x0, x1]]
    for n, (xs, ys, ks) in enumerate(polygons):
        same = ks[1:] == ks[:-1]
        edges = np.stack([xs[:-1], ys[:-1], xs[1:], ys[1:]])[:, same]
        edges = np.where(edges[0] > edges[2], edges[[2, 3, 0, 1]], edges)
        used = (edges[0] < edges[2]) & (edges[0] < x1) & (edges[2] > x0) & (np.minimum(edges[1], edges[3]) <= top)
        parts.append(edges[:, used])
        owners.append(np.stack([np.full(used.sum(), n), ks[1:][same][used]]))
        stops.append(xs[(xs > x0) & (xs < x1)])
    edges, owner = np.concatenate(parts, axis=1), np.concatenate(owners, axis=1)
    stops = _crossings(np.unique(np.concatenate(stops)), edges)
    part, edge, left, right = _slices(stops, edges)
    height = (left + right) / 2
    order = np.lexsort((height, part))
    part, height, owner = part[order], height[order], owner[:, edge[order]]
    starts = np.searchsorted(part, part)
    inside = np.ones(len(part), bool)
    for n, k in np.unique(owner, axis=1).T:
        below = np.append(0, np.cumsum((owner[0] == n) & (owner[1] == k)))
        inside &= ((below[1:] - below[starts]) % 2 == 1) == (k == 0)
    # A polygon without its shell among the edges has no part here.
    if any(not ((owner[0] == n) & (owner[1] == 0)).any() for n in range(len(polygons))):
        return 0.0
    between = inside[:-1] & (part[1:] == part[:-1])
    return float((np.diff(height) * np.diff(stops)[part[:-1]])[between].sum())


def _measured(batches: Iterator[pa.RecordBatch], sides: tuple[str, ...], keys: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = [[(batch[f"{side}{c}"].offsets.to_numpy(), batch[f"{side}{c}"].values.to_numpy()) for c in CORNERS] for side in sides]
        areas = [
            common_area([tuple(values[at[i] : at[i + 1]] for at, values in columns) for columns in lists])
            for i in range(batch.num_rows)
        ]
        yield pa.RecordBatch.from_arrays([*(batch[k] for k in keys), pa.array(areas, pa.float64())], [*keys, "area"])


def _with_areas(rows: DataFrame, sides: tuple[str, ...], keys: list[str]) -> DataFrame:
    # Ship the code with the task, so workers need no installed copy.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    schema = ", ".join(f"`{k}` {rows.schema[k].dataType.simpleString()}" for k in keys)
    return rows.mapInArrow(lambda batches: _measured(batches, sides, keys), f"{schema}, area double")


def overlay_areas(left: DataFrame, right: DataFrame, left_id: str, right_id: str, least: float) -> DataFrame:
    """Pairs of a ``left`` and a ``right`` polygon with at least the area ``least`` in common.

    Both sides hold their id, ``rings`` and box columns; the ids have different names.
    Returns both ids, ``common_area`` and ``share``, its part of the left polygon's area.
    Rings may cross themselves and each other, in either winding.
    """
    base = new_job_dir(left.sparkSession, "overlay_areas")
    box = ("xmin", "ymin", "xmax", "ymax")
    grid_join(left.select(left_id, *box), right.select(right_id, *box), "intersects").select(left_id, right_id).write.parquet(f"{base}/pairs")
    pairs = left.sparkSession.read.parquet(f"{base}/pairs")
    tasks = max(1, -(-pairs.count() // PAIRS_AT_ONCE))

    def corners(df: DataFrame, id_col: str, side: str) -> DataFrame:
        return df.select(id_col, *[F.expr(sql).alias(f"{side}{name}") for name, sql in CORNERS.items()])

    spread = pairs.repartition(tasks, left_id, right_id)
    both = spread.join(corners(left, left_id, "a"), left_id).join(corners(right, right_id, "b"), right_id)
    common = _with_areas(both, ("a", "b"), [left_id, right_id]).where(F.col("area") >= least)
    whole = _with_areas(corners(left, left_id, "a"), ("a",), [left_id]).withColumnRenamed("area", "whole")
    return common.join(whole, left_id).select(left_id, right_id, F.col("area").alias("common_area"), (F.col("area") / F.col("whole")).alias("share"))
