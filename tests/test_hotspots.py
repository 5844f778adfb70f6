"""Hot-spot jobs against plain SQL over the same tables."""

import datetime as dt

from gridwise.plans import hotspot_jobs as hj
from conftest import assert_same_rows


def test_trips_in_bounds(spark, sf_dir, duck):
    assert_same_rows(hj.trips_in_bounds(spark, sf_dir), duck, hj.TRIPS_IN_BOUNDS_SQL)


def test_cube_cell_assign(spark, sf_dir, duck):
    assert_same_rows(hj.cube_cell_assign(spark, sf_dir), duck, hj.CUBE_CELL_ASSIGN_SQL)


def test_cube_counts(spark, sf_dir, duck):
    assert_same_rows(hj.cube_counts(spark, sf_dir), duck, hj.CUBE_COUNTS_SQL)


def test_cube_moments(spark, sf_dir, duck):
    assert_same_rows(hj.cube_moments(spark, sf_dir), duck, hj.CUBE_MOMENTS_SQL)


def test_neighbor_sums(spark, sf_dir, duck):
    assert_same_rows(hj.cube_neighbor_sums(spark, sf_dir), duck, hj.CUBE_NEIGHBOR_SUMS_SQL)


def test_getis_ord_scores(spark, sf_dir, duck):
    assert_same_rows(hj.getis_ord_scores(spark, sf_dir), duck, hj.GETIS_ORD_SCORES_SQL)


def test_hotspots_top50(spark, sf_dir, duck):
    df = hj.hotspots_top50(spark, sf_dir)
    assert df.columns == ["cell_lat", "cell_lon", "time_step", "z_score"]
    assert_same_rows(df, duck, hj.HOTSPOTS_TOP50_SQL)


def test_cube_dimensions(spark, sf_dir, duck):
    assert_same_rows(hj.cube_dimensions(spark, sf_dir), duck, hj.CUBE_DIMENSIONS_SQL)


def test_hotspot_cell_labels(spark, sf_dir, duck):
    assert_same_rows(hj.hotspot_cell_labels(spark, sf_dir), duck, hj.HOTSPOT_CELL_LABELS_SQL)


def test_hotspots_top50_occupied(spark, sf_dir, duck):
    assert_same_rows(hj.hotspots_top50_occupied(spark, sf_dir), duck, hj.HOTSPOTS_TOP50_OCCUPIED_SQL)


def test_ingest_ride_csv(spark, sf_dir, duck):
    assert_same_rows(hj.ingest_ride_csv(spark, sf_dir), duck, hj.INGEST_RIDE_CSV_SQL)


def test_hotspots_from_ride_csv(spark, sf_dir, duck):
    assert_same_rows(hj.hotspots_from_ride_csv(spark, sf_dir), duck, hj.HOTSPOTS_FROM_RIDE_CSV_SQL)


def _rides(spark, rows):
    data = [(i, dt.datetime(*t), lon, lat) for i, (t, lon, lat) in enumerate(rows)]
    return spark.createDataFrame(data, "ride_id long, ts timestamp_ntz, lon double, lat double")


def test_even_counts_give_no_scores(spark):
    from gridwise.operators import hotspot as hs
    # Made-up rides: one per day in one cell, so every occupied cell counts 1.
    rows = [((2015, 1, d, 12), -74.0, 40.7) for d in range(1, 32)]
    top = hs.hotspots(_rides(spark, rows), id_col="ride_id", origin="data", population="occupied")
    assert top.count() == 0


def test_other_months_are_left_out_and_labels_use_own_axis(spark):
    from gridwise.operators import hotspot as hs
    # Made-up rides: a January peak far from the grid diagonal, plus February rides that must not count.
    rows = [((2015, 1, 5, h), -74.20, 40.85) for h in range(10)]
    rows += [((2015, 1, 20, 1), -73.75, 40.55), ((2015, 1, 9, 1), -74.0, 40.7)]
    rows += [((2015, 2, 5, h), -73.75, 40.55) for h in range(20)]
    top = hs.hotspots(_rides(spark, rows), id_col="ride_id", k=27).collect()
    # Every cell of the peak's 3x3x3 block sees the same sum and weight, so they tie.
    assert len({r.z_score for r in top}) == 1
    assert {(r.cell_lat, r.cell_lon, r.time_step) for r in top} == {
        (lat, lon, t) for lat in (4084, 4085, 4086) for lon in (-7421, -7420, -7419) for t in (3, 4, 5)
    }
    assert [(r.cell_lat, r.cell_lon, r.time_step) for r in top][:2] == [(4084, -7421, 3), (4084, -7421, 4)]


def test_data_origin_grid_in_another_hemisphere(spark):
    from gridwise.operators import hotspot as hs
    # Made-up rides south of the equator and east of Greenwich.
    rows = [((2015, 1, 3, h), 151.20 + 0.001 * h, -33.87) for h in range(5)]
    rows += [((2015, 1, 3, 1), 151.23, -33.85), ((2015, 1, 4, 1), 151.25, -33.83)]
    df = _rides(spark, rows)
    cube = hs.data_cube(df, "lon", "lat", dt.date(2015, 1, 1), 31)
    cells = hs.assign_cells(df, "lon", "lat", "ts", cube, clamp=False).withColumns(hs.cell_labels(cube))
    got = {(r.cx, r.cy, r.cell_lon, r.cell_lat) for r in cells.collect()}
    assert (0, 0, 15120, -3387) in got and (5, 4, 15125, -3383) in got


def _write_rides(spark, folder, rows):
    schema = "ride_id long, pickup_at timestamp_ntz, received_at timestamp_ntz, pickup_lon double, pickup_lat double"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/cab_rides.parquet")


def test_counts_do_not_depend_on_the_session_time_zone(spark, tmp_path):
    """The first and last seconds of January stay in January in every zone."""
    ends = [dt.datetime(2015, 1, 1), dt.datetime(2015, 1, 31, 23, 59, 59), dt.datetime(2014, 12, 31, 23, 59, 59), dt.datetime(2015, 2, 1)]
    _write_rides(spark, tmp_path, [(i, t, t, -73.9, 40.7) for i, t in enumerate(ends)])
    before = spark.conf.get("spark.sql.session.timeZone")
    found = {}
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found[zone] = sorted((r.time_step, r.n_pickups) for r in hj.cube_counts(spark, str(tmp_path)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert set(map(tuple, found.values())) == {((0, 1), (30, 1))}


def test_a_ride_with_two_positions_counts_once_where_it_was_first(spark, tmp_path):
    day, late = dt.datetime(2015, 1, 5), dt.datetime(2015, 1, 6)
    _write_rides(spark, tmp_path, [(1, day, late, -73.8, 40.6), (1, day, day, -73.905, 40.705), (2, day, day, -73.905, 40.705)])
    rows = hj.cube_counts(spark, str(tmp_path)).collect()
    assert [(r.cell_lat, r.cell_lon, r.n_pickups) for r in rows] == [(4070, -7391, 2)]
    assert hj.cube_cell_assign(spark, str(tmp_path)).count() == 2
    assert hj.hotspot_cell_labels(spark, str(tmp_path)).count() == 1
