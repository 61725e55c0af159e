"""Golden race_results and standings over a small made-up season."""

from __future__ import annotations

import pytest

from fixtures import golden_season, write_tables
from paddock.config import new_lake, utc
from paddock.plans.backfill import rebuild_lake
from paddock.sources.deliveries import TableDeliveries


@pytest.fixture(scope="module")
def lake_and_spark(spark, tmp_path_factory):
    folder = write_tables(spark, str(tmp_path_factory.mktemp("golden")), golden_season())
    lake = new_lake(spark)
    rr = rebuild_lake(TableDeliveries(spark, folder), lake, "test source", utc(2024, 5, 1))
    return lake, spark, rr


def test_race_results_drop_the_orphan(lake_and_spark):
    _, _, rr = lake_and_spark
    assert rr.count() == 10
    assert rr.where("grid = 5").count() == 0  # result 9 names an unknown driver


def test_race_date_is_null_for_a_bad_start_time(lake_and_spark):
    _, _, rr = lake_and_spark
    dates = {r.race_id: r.race_date for r in rr.select("race_id", "race_date").distinct().collect()}
    assert dates[2] is None and dates[1] is not None


def test_driver_standings(lake_and_spark):
    lake, spark, _ = lake_and_spark
    got = {
        (r.race_year, r.driver_name, r.team): (r.total_points, r.wins, r.rank)
        for r in spark.read.parquet(lake.presentation_folder("driver_standings")).collect()
    }
    want = {
        (2020, "First4 Last4", "Team One"): (12.5, 1, 1),
        (2020, "First1 Last1", "Team One"): (10.0, 1, 2),
        (2020, "First2 Last2", "Team One"): (10.0, 0, 3),
        (2020, "First3 Last3", "Team Two"): (10.0, 0, 3),
        (2020, "First4 Last4", "Team Two"): (0.0, 0, 5),
        (2021, "First3 Last3", "Team Two"): (10.0, 1, 1),
        (2021, "First1 Last1", "Team One"): (None, 0, 2),
    }
    assert got == want


def test_constructor_standings(lake_and_spark):
    lake, spark, _ = lake_and_spark
    got = {
        (r.race_year, r.team): (r.total_points, r.wins, r.rank)
        for r in spark.read.parquet(lake.presentation_folder("constructor_standings")).collect()
    }
    assert got == {
        (2020, "Team One"): (32.5, 2, 1),
        (2020, "Team Two"): (10.0, 0, 2),
        (2021, "Team Two"): (10.0, 1, 1),
        (2021, "Team One"): (None, 0, 2),
    }


def test_rebuild_twice_gives_the_same_table(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), golden_season())
    store = TableDeliveries(spark, folder)
    lake = new_lake(spark)
    first = sorted(rebuild_lake(store, lake, "s", utc(2024, 5, 1)).collect())
    second = sorted(rebuild_lake(store, lake, "s", utc(2024, 5, 1)).collect())
    assert first == second
