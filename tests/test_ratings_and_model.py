"""Ratings match direct brute-force computations; the model beats the grid."""

from __future__ import annotations

import pytest

from conftest import data_dir
from paddock.plans import model, ratings
from paddock.sources.deliveries import TableDeliveries


@pytest.fixture(scope="module")
def store(spark):
    return TableDeliveries(spark, data_dir("sf0.001"))


def test_elo_matches_race_by_race_replay(spark, store):
    results, races = store.table("results"), store.table("races")
    places = ratings.race_places(results, races).toPandas()
    want = ratings.brute_force_elo(places)
    # Small chunks force several chained steps through the checkpoint folder.
    got = {r.driver_id: (r.rating, r.races) for r in ratings.elo_ratings(results, races, chunk_races=3).collect()}
    assert set(got) == set(want)
    for d, (rating, n) in want.items():
        assert got[d][0] == pytest.approx(rating, abs=1e-9)
        assert got[d][1] == n


def test_elo_chunking_keeps_date_order():
    per_date = [("d1", 2), ("d2", 2), ("d3", 5), ("d4", 1)]
    assert ratings._chunk_dates(per_date, 4) == [("d1", "d2"), ("d3", "d3"), ("d4", "d4")]


def test_head_to_head_matches_dense_power_iteration(spark, store):
    results = store.table("results")
    places = ratings.race_places(results).toPandas()
    want = ratings.brute_force_head_to_head(places)
    got = {r.driver_id: r.score for r in ratings.head_to_head_rank(results).collect()}
    assert set(got) == set(want)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for d, score in want.items():
        assert got[d] == pytest.approx(score, abs=1e-9)


def test_head_to_head_on_a_made_up_race(spark):
    # Three drivers in one race; 3 finished last, 1 won and has no out-edges.
    rows = [(1, 1, 10, 1, "d"), (2, 1, 20, 2, "d"), (3, 1, 30, 3, "d")]
    results = spark.createDataFrame(rows, "resultId BIGINT, raceId BIGINT, driverId BIGINT, positionOrder INT, file_date STRING")
    got = {r.driver_id: r.score for r in ratings.head_to_head_rank(results).collect()}
    import pandas as pd

    want = ratings.brute_force_head_to_head(
        pd.DataFrame({"raceId": [1, 1, 1], "driverId": [10, 20, 30], "pos": [1, 2, 3]})
    )
    for d in want:
        assert got[d] == pytest.approx(want[d], abs=1e-9)
    assert got[10] > got[20] > got[30]


def test_finishing_model_beats_the_grid(spark, tmp_path):
    s = TableDeliveries(spark, data_dir("sf0.01"))
    feats = model.finishing_features(s.table("results"), s.table("races"), s.table("qualifying")).cache()
    preds = model.train_and_predict(feats, str(tmp_path / "model"))
    assert preds.count() == feats.where("race_year >= 2023").count()
    mae, grid = model.mean_absolute_errors(feats, preds)
    assert mae < grid
