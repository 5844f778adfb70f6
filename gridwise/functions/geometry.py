"""Geometry as Spark column expressions.

Shapes are plain columns: a point is ``x, y``; a box is ``xmin, ymin, xmax,
ymax`` (closed); a polygon is ``rings``, an ``array<array<struct<x, y>>>``
whose first ring is the shell and the rest holes, every ring closed (last
point equal to the first).  All predicates run inside the JVM: polygon tests
are higher-order functions over the ring arrays, so no Python is involved.

Functions ending in ``_sql`` return SQL text for use in ``F.expr``; their
arguments are SQL expressions (column names or literals).
"""

from __future__ import annotations


def _lit(v) -> str:
    return f"CAST({float(v)!r} AS DOUBLE)" if isinstance(v, (int, float)) else str(v)


# --- boxes and circles -----------------------------------------------------


def box_distance_sql(qx, qy, pre: str = "") -> str:
    """Euclidean distance from a point to a closed box; 0 inside or on the edge."""
    qx, qy = _lit(qx), _lit(qy)
    dx = f"greatest({pre}xmin - {qx}, {qx} - {pre}xmax, 0D)"
    dy = f"greatest({pre}ymin - {qy}, {qy} - {pre}ymax, 0D)"
    return f"sqrt({dx} * {dx} + {dy} * {dy})"


def circle_box_sql(r: str = "r") -> dict[str, str]:
    """Bounding box of a circle ``(x, y, r)``."""
    return {
        "xmin": f"x - {r}",
        "ymin": f"y - {r}",
        "xmax": f"x + {r}",
        "ymax": f"y + {r}",
    }


# --- rings ----------------------------------------------------------------
#
# A ring ``r`` is an array of points; its edges are (r[i], r[i + 1]) for
# i in 0 .. size(r) - 2.


def _edges(r: str) -> str:
    return f"sequence(0, size({r}) - 2)"


def ring_signed_area_sql(r: str) -> str:
    """Shoelace signed area of a closed ring (positive when counter-clockwise)."""
    return (
        f"aggregate({_edges(r)}, 0D, (acc, i) -> acc + "
        f"({r}[i].x * {r}[i + 1].y - {r}[i + 1].x * {r}[i].y)) / 2D"
    )


def polygon_area_sql(rings: str) -> str:
    """Area of shell minus holes, each ring's shoelace area taken absolute."""
    return (
        f"abs({ring_signed_area_sql(f'{rings}[0]')}) - "
        f"aggregate(slice({rings}, 2, greatest(size({rings}) - 1, 0)), 0D, "
        f"(acc, h) -> acc + abs({ring_signed_area_sql('h')}))"
    )


def turn_sql(ax, ay, bx, by, px, py) -> str:
    """Side of the line a-b on which p lies: 1 left, -1 right, 0 on the line.

    Doubles decide unless the result is within their rounding error.  Then the
    coordinates are compared as the decimals they were written as, so a point on a
    slanted edge is on it.  That holds for coordinates below 1000 with at most 14
    decimals; larger ones keep the answer of the doubles.
    """
    left = f"({bx} - {ax}) * ({py} - {ay})"
    right = f"({by} - {ay}) * ({px} - {ax})"
    spans = f"(abs({bx} - {ax}) + abs({by} - {ay}) + abs({px} - {ax}) + abs({py} - {ay}))"

    def exact(to: str, start: str) -> str:
        return f"(try_cast({to} AS decimal(17,14)) - try_cast({start} AS decimal(17,14)))"

    product = f"{exact(bx, ax)} * {exact(py, ay)}"
    other = f"{exact(by, ay)} * {exact(px, ax)}"
    return (
        f"(CASE WHEN abs({left} - {right}) > 1e-13D * {spans} THEN sign({left} - {right}) "
        f"WHEN {product} = {other} THEN 0D WHEN {product} > {other} THEN 1D "
        f"WHEN {product} < {other} THEN -1D ELSE sign({left} - {right}) END)"
    )


def on_edge_sql(px, py, ax, ay, bx, by) -> str:
    """The point lies on the closed segment a-b."""
    return (
        f"({px} BETWEEN least({ax}, {bx}) AND greatest({ax}, {bx}) "
        f"AND {py} BETWEEN least({ay}, {by}) AND greatest({ay}, {by}) "
        f"AND {turn_sql(ax, ay, bx, by, px, py)} = 0D)"
    )


def ray_crosses_sql(px, py, ax, ay, bx, by) -> str:
    """A rightward ray from the point crosses the edge a-b.

    Edges are half-open in y, so a ray through a vertex counts once.
    """
    return (
        f"(({ay} > {py}) <> ({by} > {py}) "
        f"AND {turn_sql(ax, ay, bx, by, px, py)} = CASE WHEN {by} > {ay} THEN 1D ELSE -1D END)"
    )


def point_on_ring_sql(px, py, r: str) -> str:
    """The point lies on one of the ring's edges."""
    a, b = f"{r}[i]", f"{r}[i + 1]"
    on_edge = on_edge_sql(_lit(px), _lit(py), f"{a}.x", f"{a}.y", f"{b}.x", f"{b}.y")
    return f"exists({_edges(r)}, i -> {on_edge})"


def point_in_ring_sql(px, py, r: str) -> str:
    """Even-odd test: a rightward ray from the point crosses an odd number of edges.

    The answer for points exactly on the ring is arbitrary; combine with
    :func:`point_on_ring_sql` for a definite boundary rule.
    """
    a, b = f"{r}[i]", f"{r}[i + 1]"
    crosses = ray_crosses_sql(_lit(px), _lit(py), f"{a}.x", f"{a}.y", f"{b}.x", f"{b}.y")
    return f"(size(filter({_edges(r)}, i -> {crosses})) % 2 = 1)"


def point_on_boundary_sql(px, py, rings: str) -> str:
    return f"exists({rings}, r -> {point_on_ring_sql(px, py, 'r')})"


def _off_boundary_inside_sql(px, py, rings: str) -> str:
    """Inside the shell and outside every hole, for a point on no ring."""
    holes = f"slice({rings}, 2, greatest(size({rings}) - 1, 0))"
    return (
        f"({point_in_ring_sql(px, py, f'{rings}[0]')} "
        f"AND NOT exists({holes}, h -> {point_in_ring_sql(px, py, 'h')}))"
    )


def point_in_polygon_sql(px, py, rings: str) -> str:
    """Strict interior: inside the shell, off every ring, outside every hole."""
    return (
        f"({_off_boundary_inside_sql(px, py, rings)} "
        f"AND NOT {point_on_boundary_sql(px, py, rings)})"
    )


def point_covered_by_polygon_sql(px, py, rings: str) -> str:
    """Closed region: the interior or the boundary."""
    return (
        f"({point_on_boundary_sql(px, py, rings)} "
        f"OR {_off_boundary_inside_sql(px, py, rings)})"
    )


def point_segment_distance_sql(px, py, a: str, b: str) -> str:
    """Distance from a point to the closed segment ``a``-``b``."""
    px, py = _lit(px), _lit(py)
    dx, dy = f"({b}.x - {a}.x)", f"({b}.y - {a}.y)"
    len2 = f"({dx} * {dx} + {dy} * {dy})"
    t = (
        f"CASE WHEN {len2} = 0D THEN 0D ELSE least(1D, greatest(0D, "
        f"(({px} - {a}.x) * {dx} + ({py} - {a}.y) * {dy}) / {len2})) END"
    )
    ex = f"({a}.x + {t} * {dx} - {px})"
    ey = f"({a}.y + {t} * {dy} - {py})"
    return f"sqrt({ex} * {ex} + {ey} * {ey})"


def point_polygon_distance_sql(px, py, rings: str) -> str:
    """Distance from a point to a polygon: 0 when covered, else to the nearest ring."""
    seg = point_segment_distance_sql(px, py, "r[i]", "r[i + 1]")
    nearest = (
        f"array_min(transform({rings}, r -> "
        f"array_min(transform({_edges('r')}, i -> {seg}))))"
    )
    return f"CASE WHEN {point_covered_by_polygon_sql(px, py, rings)} THEN 0D ELSE {nearest} END"


def ring_box_sql(r: str) -> dict[str, str]:
    """Bounding box of one ring."""
    return {
        "xmin": f"array_min(transform({r}, p -> p.x))",
        "ymin": f"array_min(transform({r}, p -> p.y))",
        "xmax": f"array_max(transform({r}, p -> p.x))",
        "ymax": f"array_max(transform({r}, p -> p.y))",
    }


def polygon_meets_box_sql(rings: str, xmin, ymin, xmax, ymax) -> str:
    """The closed polygon region shares a point with the closed box.

    Either an edge meets the box: their boxes overlap and the box's corners are not
    all on one side of the edge.  Or no edge does, and the whole box lies inside or
    outside, so one corner decides.
    """
    x0, y0, x1, y1 = map(_lit, (xmin, ymin, xmax, ymax))
    a, b = "r[i]", "r[i + 1]"
    sides = " + ".join(
        turn_sql(f"{a}.x", f"{a}.y", f"{b}.x", f"{b}.y", x, y) for x in (x0, x1) for y in (y0, y1)
    )
    edge_meets = (
        f"exists({rings}, r -> exists({_edges('r')}, i -> "
        f"greatest({a}.x, {b}.x) >= {x0} AND least({a}.x, {b}.x) <= {x1} "
        f"AND greatest({a}.y, {b}.y) >= {y0} AND least({a}.y, {b}.y) <= {y1} AND abs({sides}) < 4D))"
    )
    return f"({edge_meets} OR {_off_boundary_inside_sql(x0, y0, rings)})"


# --- polygon in polygon ----------------------------------------------------
#
# Lambda variables below use names distinct from the ones inside the helpers
# above (r, i, h, p), so the helpers can be nested inside them.


def rings_cross_sql(obj: str, window: str) -> str:
    """An edge of ``obj`` passes from one side of an edge of ``window`` to the other."""
    a, b, c, d = "orr[oi]", "orr[oi + 1]", "wr[wj]", "wr[wj + 1]"

    def apart(p: str, q: str, s: str, t: str) -> str:
        turns = [turn_sql(f"{p}.x", f"{p}.y", f"{q}.x", f"{q}.y", f"{v}.x", f"{v}.y") for v in (s, t)]
        return f"{turns[0]} * {turns[1]} < 0D"

    boxes = " AND ".join(
        f"greatest({p}.{v}, {q}.{v}) >= least({s}.{v}, {t}.{v})"
        for p, q, s, t in ((a, b, c, d), (c, d, a, b)) for v in "xy"
    )
    return (
        f"exists({obj}, orr -> exists(sequence(0, size(orr) - 2), oi -> "
        f"exists({window}, wr -> exists(sequence(0, size(wr) - 2), wj -> "
        f"{boxes} AND {apart(a, b, c, d)} AND {apart(c, d, a, b)}))))"
    )


def piece_midpoints_sql(obj: str, window: str) -> str:
    """Midpoints of every edge piece of ``obj`` cut at the vertices of ``window`` on it.

    When no edges cross, a piece lies along the window's boundary or meets it at
    its ends only, so its midpoint tells on which side the whole piece lies.
    Midpoints are rounded to the 13 decimals that the exact tests can tell apart.
    """
    a, b = "orr[oi]", "orr[oi + 1]"
    on_edge = on_edge_sql("wv.x", "wv.y", f"{a}.x", f"{a}.y", f"{b}.x", f"{b}.y")
    # The points lie on one line, so sorting them by x, then y puts them in order.
    stops = f"array_sort(array_distinct(concat(array({a}, {b}), filter(flatten({window}), wv -> {on_edge}))))"
    edges = f"flatten(transform({obj}, orr -> transform(sequence(0, size(orr) - 2), oi -> {stops})))"
    return (
        f"flatten(transform({edges}, st -> transform(slice(st, 2, size(st)), (sp, sk) -> "
        "named_struct('x', round((st[sk].x + sp.x) / 2D, 13), 'y', round((st[sk].y + sp.y) / 2D, 13)))))"
    )


def ring_interior_point_sql(ring: str) -> str:
    """A point strictly inside a simple closed ring.

    Take the lowest-leftmost vertex v (always convex) and its neighbours a, b.
    If no other vertex lies strictly inside triangle a-v-b, its centroid is
    inside the ring; otherwise the midpoint of v and the vertex inside the
    triangle farthest from line a-b is (O'Rourke, Computational Geometry in C).
    """
    n = f"(size({ring}) - 1)"
    iv = f"(array_position({ring}, array_min({ring})) - 1)"
    v = f"{ring}[{iv}]"
    a = f"{ring}[pmod({iv} - 1, {n})]"
    b = f"{ring}[pmod({iv} + 1, {n})]"

    def orient(p, q, w):
        return f"sign(({q}.x - {p}.x) * ({w}.y - {p}.y) - ({q}.y - {p}.y) * ({w}.x - {p}.x))"

    inside_tri = (
        f"({orient(a, v, 'qv')} = {orient(v, b, 'qv')} AND {orient(v, b, 'qv')} = {orient(b, a, 'qv')} "
        f"AND {orient(a, v, 'qv')} <> 0)"
    )
    cands = f"filter(slice({ring}, 1, {n}), qv -> {inside_tri})"
    far = (
        f"array_max(transform({cands}, qv -> named_struct('d', abs(({b}.x - {a}.x) * (qv.y - {a}.y) "
        f"- ({b}.y - {a}.y) * (qv.x - {a}.x)), 'q', qv))).q"
    )
    return (
        f"CASE WHEN size({cands}) = 0 THEN named_struct('x', ({a}.x + {v}.x + {b}.x) / 3D, "
        f"'y', ({a}.y + {v}.y + {b}.y) / 3D) "
        f"ELSE named_struct('x', ({v}.x + {far}.x) / 2D, 'y', ({v}.y + {far}.y) / 2D) END"
    )


def hole_points_sql(window: str) -> str:
    """One point strictly inside each hole of ``window``."""
    return (
        f"transform(slice({window}, 2, greatest(size({window}) - 1, 0)), "
        f"wh -> {ring_interior_point_sql('wh')})"
    )


def covers_from_parts_sql(window: str, obj: str, mids: str, hole_pts: str) -> str:
    """Polygon ``window`` covers polygon ``obj`` given precomputed parts.

    ``mids`` are the midpoints of ``obj``'s edge pieces
    (:func:`piece_midpoints_sql`) and ``hole_pts`` a point inside each
    window hole (:func:`hole_points_sql`):

    1. every vertex of ``obj`` and every piece midpoint is covered by the
       window and no edges cross, so no part of ``obj``'s boundary leaves the
       window or enters a window hole;
    2. no window hole lies inside ``obj``.
    """
    vertices = f"forall(flatten({obj}), ov -> {point_covered_by_polygon_sql('ov.x', 'ov.y', window)})"
    pieces = f"forall({mids}, om -> {point_covered_by_polygon_sql('om.x', 'om.y', window)})"
    holes = f"NOT exists({hole_pts}, hp -> {point_in_polygon_sql('hp.x', 'hp.y', obj)})"
    return f"({vertices} AND {pieces} AND NOT {rings_cross_sql(obj, window)} AND {holes})"
