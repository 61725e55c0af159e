"""Reports, filters and loads on a few made-up rows, with results worked out by hand and column types."""

from __future__ import annotations

from datetime import date

import pytest

from fixtures import golden_season, write_tables
from paddock import jobs
from paddock.operators import aggregates, filters
from paddock.plans import analytics, driver_master, quality
from paddock.sources import schemas

A, B, C, D = "2021-03-21", "2021-03-28", "2021-04-04", "2021-04-11"
RESULT_COLUMNS = (
    "result_id bigint, driver_id bigint, constructor_id bigint, number int, grid int, position int, position_text string, "
    "position_order int, points float, laps int, time string, milliseconds int, fastest_lap int, rank int, "
    "fastest_lap_time string, fastest_lap_speed float, ingestion_date timestamp, data_source string, file_date string, race_id bigint"
)


def raw(spark, dataset, names, *rows):
    """Rows of a delivered table; columns that are not named are NULL."""
    schema = schemas.RAW[dataset]
    if dataset in schemas.DATED:
        schema = schemas.with_file_date(schema)
    given = [dict(zip(names.split(), row)) for row in rows]
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in given], schema)


def check(df, columns, rows):
    assert ", ".join(f"{name} {kind}" for name, kind in df.dtypes) == columns
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(rows, key=repr)


# --- loaded results ------------------------------------------------------------------


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """A season whose second race is delivered again without two of its rows, with a row of no race."""
    season = golden_season(A)
    again = [row[:-1] + (B,) for row in season["results"] if row[0] in (5, 6)]
    no_race = (12, None, 1, 1, None, 7, 7, "7", 7, 2.0, 50, None, None, None, None, None, None, "1", B)
    return write_tables(spark, str(tmp_path_factory.mktemp("loads")), season | {"results": season["results"] + again + [no_race]})


def test_results_read_by_path_keep_their_types(spark, root):
    got = jobs.read_processed_results_by_path(spark, root)
    assert ", ".join(f"{name} {kind}" for name, kind in got.dtypes) == RESULT_COLUMNS
    ids = {(r.result_id, r.race_id) for r in got.collect()}
    assert ids == {(1, 1), (2, 1), (3, 1), (4, 1), (5, 2), (6, 2), (10, 3), (11, 3), (12, None)}


def test_partitions_and_rows_per_race(spark, root):
    counts = "race_id bigint, row_count bigint"
    check(jobs.results_partition_profile(spark, root), counts, [(1, 4), (2, 2), (3, 2), (None, 1)])
    check(jobs.delivery_race_ids(spark, root), "race_id bigint", [(2,), (None,)])
    assert [tuple(r) for r in jobs.results_rows_per_race(spark, root).collect()] == [(2, 2), (None, 1)]


def test_results_up_to_a_position(spark, root):
    assert {r.result_id for r in jobs.results_position_at_most(spark, root).collect()} == {1, 2, 3, 5, 6, 10, 12}
    assert {r.result_id for r in jobs.results_position_at_most(spark, root, 2).collect()} == {1, 2, 5, 6, 10}


@pytest.mark.parametrize("job, base", [(jobs.rescore_top_ten_sql, 21), (jobs.rescore_top_ten_api, 30)])
def test_rescored_results(spark, root, job, base):
    got = job(spark, root)
    assert dict(got.dtypes)["points"] == "float"
    places = {1: 1, 2: 2, 3: 3, 5: 1, 6: 2, 10: 1, 12: 7}
    want = {result: float(base - place) for result, place in places.items()} | {4: 0.0, 11: None}
    assert {r.result_id: r.points for r in got.collect()} == want


# --- filters and counts --------------------------------------------------------------


def test_ranges_include_both_ends_and_no_null(spark):
    ids = spark.createDataFrame([(i,) for i in (None, 0, 1, 5, 6, 16, 20, 21)], "id BIGINT")
    assert [r.id for r in ids.where(filters.between("id", 1, 5)).collect()] == [1, 5]
    assert [r.id for r in ids.where(filters.any_range("id", [(1, 5), (16, 20)])).collect()] == [1, 5, 16, 20]
    assert ids.where(filters.any_range("id", [])).count() == 0


def test_counts_take_null_as_a_group_and_repeats_as_rows(spark):
    rows = spark.createDataFrame([(1,), (1,), (None,)], "k INT")
    check(aggregates.group_count(rows, ["k"]), "k int, row_count bigint", [(1, 2), (None, 1)])
    check(aggregates.count_rows(rows), "row_count bigint", [(3,)])
    check(aggregates.count_rows(rows.where("false")), "row_count bigint", [(0,)])


def test_a_days_changes_have_upper_case_names(spark):
    day, born = date(2024, 5, 3), date(1990, 1, 1)
    names = [(day, 1, born, (" ñoño", "o'dé ")), (day, 1, born, (" ñoño", "o'dé ")), (day, 6, born, ("x", "y")), (day, 16, None, (None, "ß")), (date(2024, 5, 2), 2, born, ("x", "y"))]
    feed = spark.createDataFrame(names, schemas.DRIVER_UPDATES)
    got = driver_master.merge_source(feed, day, [(1, 5), (16, 20)])
    check(got, "driverId bigint, dob date, forename string, surname string", [(1, born, " ÑOÑO", "O'DÉ "), (16, None, None, "SS")])


# --- data-quality reports ------------------------------------------------------------


def test_redelivered_races_show_what_changed(spark):
    results = raw(
        spark, "results", "resultId raceId points file_date",
        (1, 1, 10.0, A), (2, 1, 6.0, A), (3, 1, None, A), (5, None, 1.0, A),
        (6, 2, 1.0, B),  # delivered once
        (1, 1, 10.0, C), (2, 1, 8.0, C), (2, 1, 8.0, C), (4, 1, 1.0, C), (5, None, 2.0, C),
    )
    columns = "race_id bigint, result_id bigint, earlier_file_date string, later_file_date string, change string, old_points float, new_points float"
    check(quality.redelivery_changes(results), columns, [
        (1, 2, A, C, "points", 6.0, 8.0), (1, 3, A, C, "withdrawn", None, None), (1, 4, A, C, "added", None, 1.0),
    ])


def test_orphans_name_the_first_missing_reference(spark):
    races = raw(spark, "races", "raceId circuitId year round name file_date", (1, 1, 2020, 1, "a", B), (2, 9, 2020, 2, "b", B), (3, 1, 2020, 3, "c", A))
    circuits = raw(spark, "circuits", "circuitId file_date circuitRef name", (1, B, "r", "n"))
    drivers = raw(spark, "drivers", "driverId file_date", (1, B), (99, A))
    teams = raw(spark, "constructors", "constructorId file_date", (1, B))
    results = raw(
        spark, "results", "resultId raceId driverId constructorId file_date",
        (7, 1, 99, 1, A),  # replaced by the later delivery
        (1, 1, 1, 1, B), (2, None, 1, 1, B), (3, 3, 1, 1, B), (4, 2, 99, 1, B), (5, 1, 99, 99, B), (5, 1, 99, 99, B), (6, 1, 1, None, B),
    )
    columns = "result_id bigint, race_id bigint, driver_id bigint, constructor_id bigint, file_date string, reason string"
    check(quality.orphan_results(results, races, circuits, drivers, teams), columns, [
        (2, None, 1, 1, B, "race"), (3, 3, 1, 1, B, "race"), (4, 2, 99, 1, B, "circuit"),
        (5, 1, 99, 99, B, "driver"), (5, 1, 99, 99, B, "driver"), (6, 1, 1, None, B, "constructor"),
    ])


def test_driver_versions_end_when_values_change_or_a_delivery_leaves_them_out(spark):
    drivers = raw(
        spark, "drivers", "driverId number file_date",
        (1, 5, A), (1, 5, B), (1, None, C), (1, None, D), (2, 7, A), (2, 7, C), (3, 9, D),
    )
    got = quality.driver_dimension_history(drivers)
    columns = "driver_id bigint, driver_ref string, number int, code string, forename string, surname string, dob date, nationality string, url string, valid_from string, valid_to string"
    assert ", ".join(f"{name} {kind}" for name, kind in got.dtypes) == columns
    check(got.select("driver_id", "number", "valid_from", "valid_to"), "driver_id bigint, number int, valid_from string, valid_to string", [
        (1, 5, A, C), (1, None, C, None), (2, 7, A, B), (2, 7, C, D), (3, 9, D, None),
    ])


def test_laps_that_disagree_with_results(spark):
    results = raw(
        spark, "results", "resultId raceId driverId laps file_date",
        (1, 1, 1, 2, A), (2, 1, 2, 5, A), (3, 1, 3, 0, A), (4, 1, 6, 4, A), (5, 1, 6, 6, A), (6, None, 1, 9, A),
    )
    laps = raw(spark, "lap_times", "raceId driverId lap", (1, 1, 1), (1, 1, 2), (1, 2, 1), (1, 2, 1), (1, 2, 2), (1, 4, 1), (1, 6, 1))
    columns = "race_id bigint, driver_id bigint, result_laps int, lap_rows bigint"
    check(quality.results_lap_reconciliation(results, laps), columns, [(1, 2, 5, 2), (1, 4, None, 1), (1, 6, 6, 1)])


def test_quality_report_counts_each_delivery(spark):
    results = raw(
        spark, "results", "resultId raceId driverId file_date",
        (1, 1, 1, A), (1, 1, 1, A), (2, None, None, A), (3, 2, 99, A), (1, 1, 1, B), (9, 5, 2, B), (10, None, 2, B),
    )
    drivers = raw(spark, "drivers", "driverId file_date", (1, A), (2, B))
    columns = "file_date string, rows bigint, repeated_rows bigint, null_race_rows bigint, unknown_driver_rows bigint, redelivered_races bigint"
    check(quality.delivery_quality_report(results, drivers), columns, [(A, 4, 1, 1, 2, 0), (B, 3, 0, 1, 1, 1)])


# --- race reports --------------------------------------------------------------------


@pytest.fixture(scope="module")
def races(spark):
    return raw(
        spark, "races", "raceId year round circuitId name date file_date",
        (1, 2020, 1, 1, "a", date(2020, 7, 5), A), (3, 2020, 3, 1, "c", date(2020, 7, 12), A),
        (2, 2020, 2, 1, "b", date(2020, 7, 12), A), (4, 2020, 4, 1, "d", None, A),
    )


def test_team_mates_are_compared_in_races_they_share(spark, races):
    results = raw(
        spark, "results", "resultId raceId driverId constructorId positionOrder file_date",
        (1, 1, 1, 1, 1, A), (2, 1, 1, 1, 9, A), (3, 1, 2, 1, 2, A), (3, 1, 2, 1, 2, A),
        (4, 2, 1, 1, 5, A), (5, 2, 2, 1, 3, A), (6, 2, 3, 1, 3, A),
        (7, 3, 4, 1, 1, A), (8, 1, 5, None, 3, A), (9, 1, 6, None, 4, A), (10, 77, 1, 1, 1, A), (11, 77, 4, 1, 2, A),
    )
    columns = "race_year int, constructor_id bigint, driver_a bigint, driver_b bigint, races_together bigint, a_ahead bigint, b_ahead bigint"
    check(analytics.teammate_head_to_head(results, races), columns, [(2020, 1, 1, 2, 2, 1, 1), (2020, 1, 1, 3, 1, 0, 1), (2020, 1, 2, 3, 1, 0, 0)])


def test_points_add_up_in_order_of_date_then_race(spark, races):
    results = raw(
        spark, "results", "resultId raceId driverId points file_date",
        (1, 1, 1, 10.0, A), (2, 1, 1, 2.5, A), (2, 1, 1, 2.5, A), (3, 2, 1, None, A), (4, 3, 1, 5.0, A), (5, 4, 1, 1.0, A), (6, None, 1, 9.0, A), (7, 77, 1, 9.0, A),
    )
    columns = "race_id bigint, driver_id bigint, race_year int, round int, points double, cumulative_points double"
    check(analytics.cumulative_points_progression(results, races), columns, [
        (1, 1, 2020, 1, 12.5, 12.5), (2, 1, 2020, 2, 0.0, 12.5), (3, 1, 2020, 3, 5.0, 17.5), (4, 1, 2020, 4, 1.0, 18.5),
    ])


def test_places_gained_need_a_grid_slot(spark):
    results = raw(
        spark, "results", "resultId raceId driverId grid positionOrder file_date",
        (1, 1, 1, 3, 1, A), (2, 1, 2, 0, 5, A), (3, None, 1, 1, 1, A), (4, 1, 3, 4, 6, A),
    )
    qualifying = raw(spark, "qualifying", "qualifyId raceId driverId position", (1, 1, 1, 2), (2, 1, 3, 4), (3, 1, 3, 5), (4, None, 1, 1))
    columns = "result_id bigint, race_id bigint, driver_id bigint, quali_position int, grid int, position_order int, places_gained int"
    check(analytics.qualifying_vs_race(results, qualifying), columns, [
        (1, 1, 1, 2, 3, 1, 2), (2, 1, 2, None, 0, 5, None), (4, 1, 3, 4, 4, 6, -2), (4, 1, 3, 5, 4, 6, -2),
    ])
