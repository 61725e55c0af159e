"""Every job with a expected-result statement returns exactly the statement's rows."""

from __future__ import annotations

import pytest

from conftest import data_dir
from oracle import assert_same, duck
from paddock import jobs
from paddock.plans import analytics, driver_master, quality

CASES = [
    (jobs.lap_time_summary, analytics.LAP_TIME_SUMMARY_SQL),
    (jobs.fastest_laps_per_race, analytics.FASTEST_LAPS_PER_RACE_SQL),
    (jobs.race_lap_leaders, analytics.RACE_LAP_LEADERS_SQL),
    (jobs.lap_position_changes, analytics.LAP_POSITION_CHANGES_SQL),
    (jobs.pit_stop_summary, analytics.PIT_STOP_SUMMARY_SQL),
    (jobs.qualifying_best_times, analytics.QUALIFYING_BEST_TIMES_SQL),
    (jobs.qualifying_vs_race, analytics.QUALIFYING_VS_RACE_SQL),
    (jobs.driver_career_summary, analytics.DRIVER_CAREER_SUMMARY_SQL),
    (jobs.cumulative_points_progression, analytics.CUMULATIVE_POINTS_PROGRESSION_SQL),
    (jobs.constructor_points_share, analytics.CONSTRUCTOR_POINTS_SHARE_SQL),
    (jobs.driver_standings_by_id, analytics.DRIVER_STANDINGS_BY_ID_SQL),
    (jobs.teammate_head_to_head, analytics.TEAMMATE_HEAD_TO_HEAD_SQL),
    (jobs.circuit_race_counts, analytics.CIRCUIT_RACE_COUNTS_SQL),
    (jobs.races_awaiting_results, analytics.RACES_AWAITING_RESULTS_SQL),
    (jobs.driver_full_names, analytics.DRIVER_FULL_NAMES_SQL),
    (jobs.race_start_timestamps, analytics.RACE_START_TIMESTAMPS_SQL),
    (jobs.join_race_circuits, analytics.JOIN_RACE_CIRCUITS_SQL),
    (jobs.delivery_race_ids, analytics.DELIVERY_RACE_IDS_SQL),
    (jobs.driver_points_by_circuit, analytics.DRIVER_POINTS_BY_CIRCUIT_SQL),
    (jobs.results_by_status, analytics.RESULTS_BY_STATUS_SQL),
    (jobs.delivery_quality_report, quality.DELIVERY_QUALITY_REPORT_SQL),
    (jobs.orphan_results, quality.ORPHAN_RESULTS_SQL),
    (jobs.results_lap_reconciliation, quality.RESULTS_LAP_RECONCILIATION_SQL),
    (jobs.redelivery_changes, quality.REDELIVERY_CHANGES_SQL),
    (jobs.driver_dimension_history, quality.DRIVER_DIMENSION_HISTORY_SQL),
    (jobs.upsert_driver_updates, driver_master.UPSERT_DRIVER_UPDATES_SQL),
    (jobs.driver_merge_history, driver_master.DRIVER_MERGE_HISTORY_SQL),
    (jobs.drivers_as_of_version, driver_master.DRIVERS_AS_OF_VERSION_1_SQL),
    (jobs.drivers_as_of_time, driver_master.DRIVERS_AS_OF_MIDDAY_2024_05_03_SQL),
    (jobs.driver_change_history, driver_master.DRIVER_CHANGE_HISTORY_SQL),
    (jobs.expire_driver_history, driver_master.EXPIRE_DRIVER_HISTORY_SQL),
    (jobs.drivers_in_id_ranges, driver_master.DRIVERS_IN_ID_RANGES_SQL),
    (jobs.ingest_circuits, jobs.INGEST_CIRCUITS_SQL),
    (jobs.ingest_races, jobs.INGEST_RACES_SQL),
    (jobs.ingest_constructors, jobs.INGEST_CONSTRUCTORS_SQL),
    (jobs.ingest_drivers, jobs.INGEST_DRIVERS_SQL),
    (jobs.ingest_pit_stops, jobs.INGEST_PIT_STOPS_SQL),
    (jobs.ingest_lap_times, jobs.INGEST_LAP_TIMES_SQL),
    (jobs.ingest_qualifying, jobs.INGEST_QUALIFYING_SQL),
    (jobs.ingest_delivery, jobs.INGEST_DELIVERY_SQL),
    (jobs.ingest_results, jobs.INGEST_RESULTS_SQL),
    (jobs.reload_results_by_drop, jobs.INGEST_RESULTS_SQL),
    (jobs.read_processed_results_by_path, jobs.INGEST_RESULTS_SQL),
    (jobs.rescore_top_ten_sql, jobs.RESCORE_TOP_TEN_21_SQL),
    (jobs.rescore_top_ten_api, jobs.RESCORE_TOP_TEN_30_SQL),
    (jobs.delete_results_beyond_tenth, jobs.DELETE_RESULTS_BEYOND_TENTH_SQL),
    (jobs.delete_pointless_results, jobs.DELETE_POINTLESS_RESULTS_SQL),
    (jobs.results_position_at_most, jobs.RESULTS_POSITION_AT_MOST_10_SQL),
    (jobs.results_partition_profile, jobs.RESULTS_PARTITION_PROFILE_SQL),
    (jobs.results_rows_per_race, jobs.RESULTS_ROWS_PER_RACE_SQL),
    (jobs.race_results_for_delivery, jobs.RACE_RESULTS_FOR_LATEST_DELIVERY_SQL),
    (jobs.race_results_all, jobs.RACE_RESULTS_ALL_SQL),
    (jobs.rebuild_lake_job, jobs.RACE_RESULTS_REBUILT_SQL),
    (jobs.driver_standings, jobs.DRIVER_STANDINGS_SQL),
    (jobs.constructor_standings, jobs.CONSTRUCTOR_STANDINGS_SQL),
    (jobs.season_standings_by_wins, jobs.SEASON_2020_STANDINGS_BY_WINS_SQL),
    (jobs.race_results_row_count, jobs.RACE_RESULTS_ROW_COUNT_SQL),
    (jobs.create_season_results_table, jobs.RACE_RESULTS_2020_SQL),
    (jobs.managed_race_results_table, jobs.RACE_RESULTS_REBUILT_SQL),
    (jobs.external_race_results_table, jobs.RACE_RESULTS_REBUILT_SQL),
    (jobs.archive_race_results_insert, jobs.RACE_RESULTS_ARCHIVE_SQL),
    (jobs.season_results_temp_view, jobs.RACE_RESULTS_2020_SQL),
    (jobs.season_results_param_query, jobs.RACE_RESULTS_2019_SQL),
    (jobs.season_results_global_view, jobs.RACE_RESULTS_2020_SQL),
    (jobs.season_results_permanent_view, jobs.RACE_RESULTS_2000_SQL),
]

SCALES = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    return request.param


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_expected_result_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), duck(folder), sql)
