"""Every job with a reference query matches it, on regular data and on the odd copy
(nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import os

import pytest

from ridewire.plans import analytics_jobs as aj
from ridewire.plans import trip_reports as tr
from ridewire.plans import window_jobs as wj
from tests.compare import assert_same, duck

CASES = [
    (tr.geofence_rides, tr.GEOFENCE_RIDES_SQL),
    (tr.assign_grid_cells, tr.ASSIGN_GRID_CELLS_SQL),
    (tr.cell_centers, tr.CELL_CENTERS_SQL),
    (tr.sql_geo_functions, tr.SQL_GEO_FUNCTIONS_SQL),
    (tr.dropoff_cell_heatmap, tr.DROPOFF_CELL_HEATMAP_SQL),
    (tr.avg_total_per_area_hour, tr.AVG_TOTAL_PER_AREA_HOUR_SQL),
    (tr.origin_destination_matrix, tr.ORIGIN_DESTINATION_MATRIX_SQL),
    (tr.top_dropoff_cells, tr.TOP_DROPOFF_CELLS_SQL),
    (tr.gps_fault_rate_by_medallion, tr.GPS_FAULT_RATE_BY_MEDALLION_SQL),
    (tr.medallion_daily_summary, tr.MEDALLION_DAILY_SUMMARY_SQL),
    (tr.hourly_fleet_activity, tr.HOURLY_FLEET_ACTIVITY_SQL),
    (tr.payment_mix_by_hour, tr.PAYMENT_MIX_BY_HOUR_SQL),
    (tr.tip_rate_by_pickup_cell, tr.TIP_RATE_BY_PICKUP_CELL_SQL),
    (tr.trip_time_consistency, tr.TRIP_TIME_CONSISTENCY_SQL),
    (tr.speed_outliers, tr.SPEED_OUTLIERS_SQL),
    (tr.driver_taxi_pairs, tr.DRIVER_TAXI_PAIRS_SQL),
    (tr.late_arrival_profile, tr.LATE_ARRIVAL_PROFILE_SQL),
    (tr.ride_quality_report, tr.RIDE_QUALITY_REPORT_SQL),
    (tr.total_mismatch_check, tr.TOTAL_MISMATCH_CHECK_SQL),
    (tr.running_count_by_medallion, tr.RUNNING_COUNT_BY_MEDALLION_SQL),
    (tr.medallion_counts_merge, tr.MEDALLION_COUNTS_MERGE_SQL),
    (tr.last_position_per_taxi, tr.LAST_POSITION_PER_TAXI_SQL),
    (tr.dedupe_trips, tr.DEDUPE_TRIPS_SQL),
    (tr.backfill_enriched_from_trips, tr.BACKFILL_ENRICHED_FROM_TRIPS_SQL),
    (tr.archive_trips_by_hour, tr.ARCHIVE_TRIPS_BY_HOUR_SQL),
    (wj.count_changelog, wj.COUNT_CHANGELOG_SQL),
    (wj.taxi_idle_gaps, wj.TAXI_IDLE_GAPS_SQL),
    (wj.driver_sessions, wj.DRIVER_SESSIONS_SQL),
    (wj.tumbling_window_all_counts, wj.TUMBLING_WINDOW_ALL_COUNTS_SQL),
    (wj.popular_places_sliding, wj.POPULAR_PLACES_SLIDING_SQL),
    (wj.frequent_routes_top10_windows, wj.FREQUENT_ROUTES_TOP10_WINDOWS_SQL),
    (wj.avg_total_per_area_hour_stream, wj.AVG_TOTAL_PER_AREA_HOUR_STREAM_SQL),
    (wj.per_medallion_hourly_windows, wj.PER_MEDALLION_HOURLY_WINDOWS_SQL),
    (wj.late_arrival_side_output, wj.LATE_ARRIVAL_SIDE_OUTPUT_SQL),
    (aj.approx_top_routes, aj.APPROX_TOP_ROUTES_SQL),
    (wj.frequent_routes_change_stream, wj.FREQUENT_ROUTES_CHANGE_STREAM_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference(spark, data_root, folder_name, job, sql):
    folder = os.path.join(data_root, folder_name)
    assert_same(job(spark, folder), duck(folder), sql, approx_cols=())


def test_sliding_windows_find_busy_cells_at_larger_scale(spark, data_root):
    """At the small scale no cell is busy in a 15-minute window; check the larger one
    so the busy-cell branch is exercised too."""
    folder = os.path.join(data_root, "sf0.1")
    got = wj.popular_places_sliding(spark, folder)
    assert_same(got, duck(folder), wj.POPULAR_PLACES_SLIDING_SQL)
