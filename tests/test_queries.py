"""Range, nearest-neighbour and distance-join edge cases on made-up rows."""

import pytest

from gridwise.operators.join import distance_join
from gridwise.operators.query import knn, range_query


@pytest.fixture(scope="module")
def points(spark):
    # Made-up points: two share a position, one is null, two tie in distance.
    rows = [(1, 0.0, 0.0), (2, 1.0, 0.0), (3, 0.0, 1.0), (4, 1.0, 0.0), (5, None, None), (6, 3.0, 4.0)]
    return spark.createDataFrame(rows, "point_id long, x double, y double")


def test_knn_ties_break_by_id_and_k_above_row_count(points):
    got = [(r["rank"], r.point_id, r.distance) for r in knn(points.where("x IS NOT NULL"), 0.0, 0.0, 3, "point_id").collect()]
    assert got == [(1, 1, 0.0), (2, 2, 1.0), (3, 3, 1.0)]
    everything = knn(points.where("x IS NOT NULL"), 0.0, 0.0, 50, "point_id").collect()
    assert [r.point_id for r in everything] == [1, 2, 3, 4, 6]


def test_knn_rejects_bad_k(points):
    with pytest.raises(ValueError):
        knn(points, 0.0, 0.0, 0, "point_id")


def test_range_window_is_closed_and_validated(points):
    ids = {r.point_id for r in range_query(points, (0.0, 0.0, 1.0, 1.0)).collect()}
    assert ids == {1, 2, 3, 4}
    with pytest.raises(ValueError):
        range_query(points, (1.0, 0.0, 0.0, 1.0))


def test_distance_join_at_exactly_d(spark, points):
    centres = spark.createDataFrame([(10, 0.0, 0.0)], "center_id long, cx_ double, cy_ double")
    strict = {r.point_id for r in distance_join(centres, points, 1.0).collect()}
    square = {r.point_id for r in distance_join(centres, points, 1.0, "chebyshev").collect()}
    assert strict == {1}
    assert square == {1, 2, 3, 4}
    far = {r.point_id for r in distance_join(centres, points, 5.0).collect()}
    assert far == {1, 2, 3, 4}
