"""Race-pace queries on small made-up races with hand-written expected rows."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from paddock.plans import analytics
from paddock.sources import schemas


@pytest.fixture(scope="module")
def laps(spark):
    """Driver 1 stops on lap 3 behind driver 2; driver 3 misses lap 2; one row is repeated."""
    times = {1: [100, 90, 120, 80, 84], 2: [99, 92, 93, 95, 91], 3: [101, None, 97]}
    places = {1: [2, 2, 3, 1, 1], 2: [1, 1, 1, 2, 2], 3: [3, None, 2]}
    rows = [(7, d, n + 1, places[d][n], "t", ms) for d, own in times.items() for n, ms in enumerate(own) if ms]
    return spark.createDataFrame([*rows, rows[0], (8, 1, 1, 1, "t", None), (9, 1, 1, 1, "t", 85)], schemas.LAP_TIMES.simpleString()[7:-1].replace(":", " "))


@pytest.fixture(scope="module")
def stops(spark):
    rows = [(7, 1, "1", 3, "t", "20.0", 20000)] * 2 + [(9, 5, "1", 50, "t", "20.0", 20000), (8, 1, "1", 1, "t", "20.0", 20000)]
    return spark.createDataFrame(rows, schemas.PIT_STOPS)


@pytest.fixture(scope="module")
def flags(spark):
    return spark.createDataFrame([(7, "yellow", 1, 1), (7, "red", 1, 1), (7, "yellow", 5, 4), (7, "yellow", None, 3)], schemas.FLAG_PERIODS)


def rows(df):
    return sorted((tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def test_one_shuffle_for_repeats_and_groups(laps):
    for query in (analytics.lap_time_summary, analytics.lap_position_changes):
        plan = query(laps)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1
    assert analytics.fastest_laps_per_race(laps).where(F.col("race_id") == 7).count() == 1
