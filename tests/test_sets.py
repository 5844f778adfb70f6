"""Single-set jobs against plain SQL over the same tables."""

import pytest

from gridwise.plans import set_jobs as sj
from conftest import assert_same_rows

CASES = [
    (sj.points_to_circles_job, sj.POINTS_TO_CIRCLES_SQL),
    (sj.circle_centers, sj.CIRCLE_CENTERS_SQL),
    (sj.circle_bounds, sj.CIRCLE_BOUNDS_SQL),
    (sj.rects_to_circles, sj.RECTS_TO_CIRCLES_SQL),
    (sj.circle_contains_point, sj.CIRCLE_CONTAINS_POINT_SQL),
    (sj.circle_intersects_point, sj.CIRCLE_INTERSECTS_POINT_SQL),
    (sj.circle_intersects_rect, sj.CIRCLE_INTERSECTS_RECT_SQL),
    (sj.extent_points, sj.EXTENT_POINTS_SQL),
    (sj.extent_rects, sj.EXTENT_RECTS_SQL),
    (sj.extent_circles, sj.EXTENT_CIRCLES_SQL),
    (sj.range_points, sj.RANGE_POINTS_SQL),
    (sj.range_rects_within, sj.RANGE_RECTS_WITHIN_SQL),
    (sj.range_rects_intersects, sj.RANGE_RECTS_INTERSECTS_SQL),
    (sj.knn_points, sj.KNN_POINTS_SQL),
    (sj.knn_rects, sj.KNN_RECTS_SQL),
    (sj.zip_box_knn_workload, sj.ZIP_BOX_KNN_WORKLOAD_SQL),
    (sj.zip_box_range_workload_shifts, sj.ZIP_BOX_RANGE_WORKLOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


def test_negative_radius_is_an_error(spark, sf_dir):
    from gridwise.sources.tables import landmark_points
    with pytest.raises(ValueError):
        sj.points_to_circles(landmark_points(spark, sf_dir), -1.0)


def test_range_filter_reaches_the_scan(spark, sf_dir):
    plan = sj.range_points(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(x" in plan
