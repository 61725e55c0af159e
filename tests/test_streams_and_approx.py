"""Streaming loads across restarts, and approximate aggregates against exact ones."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from paddock.plans import analytics
from paddock.sources import schemas
from paddock.sources.deliveries import TableDeliveries


def _land(spark, rows, folder):
    spark.createDataFrame(rows, schemas.with_file_date(schemas.RESULTS)).coalesce(1).write.json(folder)


@pytest.fixture(scope="module")
def store(spark):
    return TableDeliveries(spark, data_dir("sf0.01"))


def test_distinct_drivers_within_five_percent(spark, store):
    approx = {r.race_year: r.drivers for r in analytics.distinct_drivers_per_season_approx(store.table("lap_times"), store.table("races")).collect()}
    races = store.table("races")
    latest = races.agg(F.max("file_date")).first()[0]
    exact = {
        r.race_year: r.n
        for r in store.table("lap_times")
        .join(races.where(F.col("file_date") == latest).select("raceId", F.col("year").alias("race_year")), "raceId")
        .groupBy("race_year")
        .agg(F.countDistinct("driverId").alias("n"))
        .collect()
    }
    assert set(approx) == set(exact)
    for y, n in exact.items():
        assert abs(approx[y] - n) <= 0.05 * n


def test_lap_time_percentiles_within_rank_tolerance(spark, store):
    got = {r.circuit_id: r for r in analytics.lap_time_percentiles_approx(store.table("lap_times"), store.table("races")).collect()}
    races = store.table("races")
    latest = races.agg(F.max("file_date")).first()[0]
    laps = (
        store.table("lap_times").where("milliseconds IS NOT NULL").distinct()
        .join(races.where(F.col("file_date") == latest).select("raceId", "circuitId"), "raceId")
        .select("circuitId", "milliseconds")
        .toPandas()
    )
    for cid, grp in laps.groupby("circuitId"):
        values = sorted(grp["milliseconds"])
        n = len(values)
        assert got[cid].laps == n
        for q, v in ((0.5, got[cid].p50_ms), (0.9, got[cid].p90_ms)):
            target = math.ceil(q * n)
            lo = max(1, math.floor(target - 0.01 * n))
            hi = min(n, math.ceil(target + 0.01 * n))
            assert values[lo - 1] <= v <= values[hi - 1]
