"""Plain-Python polygon geometry used to check the Spark expressions."""

from __future__ import annotations

import math
import re

NUM = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


def parse_polygon_wkt(text):
    """Rings of strict POLYGON ((...), ...) text, or None when invalid."""
    if text is None:
        return None
    m = re.match(r"(?is)^\s*POLYGON\s*\((.*)\)\s*$", text)
    if not m:
        return None
    body = m.group(1)
    if not re.match(r"^\s*\([^()]*\)(\s*,\s*\([^()]*\))*\s*$", body):
        return None
    rings = []
    for group in re.findall(r"\(([^()]*)\)", body):
        ring = []
        for item in re.split(r"\s*,\s*", group.strip()):
            toks = item.strip().split()
            if len(toks) != 2 or not all(NUM.match(t) for t in toks):
                return None
            ring.append(tuple(float(t) + 0.0 for t in toks))
        if len(ring) < 4 or ring[0] != ring[-1]:
            return None
        rings.append(ring)
    return rings


def on_segment(px, py, a, b):
    (ax, ay), (bx, by) = a, b
    return ((bx - ax) * (py - ay) == (by - ay) * (px - ax)
            and min(ax, bx) <= px <= max(ax, bx) and min(ay, by) <= py <= max(ay, by))


def in_ring(px, py, ring):
    inside = False
    for a, b in zip(ring, ring[1:]):
        if (a[1] > py) != (b[1] > py):
            if px < a[0] + (py - a[1]) * (b[0] - a[0]) / (b[1] - a[1]):
                inside = not inside
    return inside


def on_boundary(px, py, rings):
    return any(on_segment(px, py, a, b) for r in rings for a, b in zip(r, r[1:]))


def interior(px, py, rings):
    return (in_ring(px, py, rings[0]) and not on_boundary(px, py, rings)
            and not any(in_ring(px, py, h) for h in rings[1:]))


def covered(px, py, rings):
    return on_boundary(px, py, rings) or interior(px, py, rings)


def seg_distance(px, py, a, b):
    (ax, ay), (bx, by) = a, b
    dx, dy = bx - ax, by - ay
    l2 = dx * dx + dy * dy
    t = 0.0 if l2 == 0 else min(1.0, max(0.0, ((px - ax) * dx + (py - ay) * dy) / l2))
    return math.hypot(ax + t * dx - px, ay + t * dy - py)


def distance(px, py, rings):
    if covered(px, py, rings):
        return 0.0
    return min(seg_distance(px, py, a, b) for r in rings for a, b in zip(r, r[1:]))


def area(rings):
    def ring_area(r):
        return abs(sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(r, r[1:])) / 2)
    return ring_area(rings[0]) - sum(ring_area(h) for h in rings[1:])
