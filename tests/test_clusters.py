"""Density clusters against a plain search, on points made up for the tests."""

import random

import numpy as np
import pytest

from gridwise.operators import cluster


def plain_clusters(points, distance, least):
    """{id: (cluster, core)} by comparing every two points."""
    ids = [i for i, _, _ in points]
    xy = np.array([[x, y] for _, x, y in points])
    near = np.round(np.sqrt(((xy[:, None] - xy) ** 2).sum(axis=2)), 9) < distance
    core = near.sum(axis=1) >= least
    label = {}
    for start in sorted(range(len(ids)), key=ids.__getitem__):
        if core[start] and start not in label:
            queue = [start]
            while queue:
                at = queue.pop()
                if at not in label:
                    label[at] = ids[start]
                    queue += np.flatnonzero(near[at] & core).tolist()
    out = {ids[i]: (c, True) for i, c in label.items()}
    for i in np.flatnonzero(~core):
        around = [label[j] for j in np.flatnonzero(near[i] & core)]
        if around:
            out[ids[i]] = (min(around), False)
    return out


def found_clusters(spark, points, distance, least):
    df = spark.createDataFrame(points, "id long, x double, y double").repartition(4)
    rows = cluster.density_clusters(df, distance, least, "id").collect()
    assert len({r.id for r in rows}) == len(rows)
    return {r.id: (r.cluster_id, r.is_core) for r in rows}


@pytest.mark.parametrize("seed", range(3))
def test_clusters_equal_a_plain_search(spark, seed):
    draw = random.Random(seed)
    centres = [(draw.uniform(-1, 1), draw.uniform(-1, 1)) for _ in range(12)]
    points = []
    for _ in range(900):
        x, y = draw.choice(centres)
        points.append((round(draw.gauss(x, 0.12), 2), round(draw.gauss(y, 0.12), 2)))
    points += [points[0]] * 60
    draw.shuffle(points)
    points = [(draw.randint(0, 10**6) * 1000 + i, *p) for i, p in enumerate(points)]
    assert found_clusters(spark, points, 0.1, 8) == plain_clusters(points, 0.1, 8)


def test_full_cells_that_only_inner_points_join(spark, monkeypatch):
    """Two crowds whose outermost points are apart while two points inside the edge are near."""
    step = 0.07  # side of a cell for a distance of 0.1
    left = [(0.001, 0.0001), (0.001, 0.069), (0.0605, 0.0001), (0.0605, 0.069), (0.0600, 0.035)]
    right = [(2 * step + 0.069, 0.0001), (2 * step + 0.069, 0.069), (2 * step + 0.02, 0.0001), (2 * step + 0.02, 0.069), (2 * step + 0.0199, 0.035)]
    points = [(i, x, y) for i, (x, y) in enumerate(left * 3 + right * 3)]
    called = []
    touching = cluster._touching
    monkeypatch.setattr(cluster, "_touching", lambda *a: called.append(1) or touching(*a))
    for gap in (0.0, 0.0001, -0.0001, 0.005):
        moved = [(i, x + gap * (x > 0.1), y) for i, x, y in points]
        assert found_clusters(spark, moved, 0.1, 5) == plain_clusters(moved, 0.1, 5)
    assert called


def test_crowds_are_told_apart_box_by_box(spark):
    """Crowds about one distance apart, so that no outermost point decides."""
    draw = random.Random(8)
    for shift in (0.0, 0.0015, 0.003):
        points = []
        for i in range(400):
            y = draw.uniform(0, 0.069)
            bulge = 0.02 * (1 - (2 * y / 0.069 - 1) ** 2)
            points.append((i, *((0.069 - bulge, y) if i % 2 else (0.1675 + shift - bulge, y))))
        assert found_clusters(spark, points, 0.1, 10) == plain_clusters(points, 0.1, 10)


def test_no_join_sends_points_to_every_task(spark):
    """A broadcast would take them through the driver."""
    points = [(i, i % 40 * 0.03, i % 7 * 0.03) for i in range(400)]
    df = spark.createDataFrame(points, "id long, x double, y double")
    found = cluster.density_clusters(df, 0.1, 8, "id")
    assert found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_odd_points(spark):
    points = [(1, None, 1.0), (2, float("nan"), 1.0), (3, 0.0, 0.0), (4, -0.0, 0.0), (5, 5.0, 5.0)]
    assert found_clusters(spark, points, 0.1, 2) == {3: (3, True), 4: (3, True)}
    assert found_clusters(spark, points[:2], 0.1, 2) == {}
    assert set(found_clusters(spark, points, 0.1, 1)) == {3, 4, 5}
