"""Held-back results and the effects of drivers and cars, compared with plain Python versions."""

from __future__ import annotations

import numpy as np
import pytest

from conftest import data_dir
from paddock import jobs
from paddock.config import new_workspace
from paddock.plans.effects import driver_car_effects
from paddock.plans.quarantine import load_results_with_quarantine

RESULTS = "resultId long, raceId long, driverId long, constructorId long, positionOrder int, file_date string"


def replayed(results, listings):
    """Each delivery in turn, row by row: {(resultId, file_date): (loaded_with, missing)}."""
    kept = {}
    for date in sorted({r[-1] for r in results} | {d for ids in listings.values() for _, d in ids}):
        own = {r for r in results if r[-1] == date}
        races = {r[1] for r in own} - {None}
        kept = {r: state for r, state in kept.items() if r[1] not in races} | {r: (None, None) for r in own}
        for row, (loaded, _) in kept.items():
            if loaded is None:
                lacks = [name for name, value in zip(("race", "driver", "constructor"), row[1:4]) if value is None or (value, date) not in listings[name]]
                kept[row] = (None, lacks[0]) if lacks else (date, None)
    return {(r[0], r[-1]): state for r, state in kept.items()}


def test_rows_wait_until_all_they_name_is_listed(spark):
    results = [
        (1, 10, 1, 1, 1, "a"), (2, 10, 2, 1, 2, "a"), (2, 10, 2, 1, 2, "a"), (3, 11, 1, 9, 1, "a"), (4, None, 1, 1, 1, "a"), (5, 12, 1, 1, 1, "a"),
        (6, 12, 8, 1, 1, "c"), (7, None, 1, 1, 1, "c"),
    ]
    listings = {
        "race": {(10, "a"), (11, "a"), (12, "a"), (10, "b"), (12, "c")},
        "driver": {(1, "a"), (2, "b"), (1, "c")},
        "constructor": {(1, "a"), (1, "b"), (9, "b"), (1, "c")},
    }
    tables = [spark.createDataFrame(sorted(ids), f"{key} long, file_date string") for key, ids in zip(("raceId", "driverId", "constructorId"), listings.values())]
    rows = spark.createDataFrame(results, RESULTS)
    found = {(r.result_id, r.file_date): (r.loaded_with, r.missing) for r in load_results_with_quarantine(spark, rows, *tables, new_workspace(spark, "test")).collect()}
    assert found == {
        (1, "a"): ("a", None), (2, "a"): ("b", None), (3, "a"): (None, "race"), (4, "a"): (None, "race"), (6, "c"): (None, "driver"), (7, "c"): (None, "race"),
    } == replayed(results, listings)
    assert load_results_with_quarantine(spark, rows.limit(0), *(t.limit(0) for t in tables), new_workspace(spark, "test")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whole_deliveries_are_held_back_alike(spark, scale):
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{data_dir(scale)}/{name}.parquet").select(*columns, "file_date").collect()]
    listings = {name: set(read(table, key)) for name, table, key in (("race", "races", "raceId"), ("driver", "drivers", "driverId"), ("constructor", "constructors", "constructorId"))}
    found = jobs.load_results_with_quarantine(spark, data_dir(scale)).collect()
    expected = replayed(read("results", "resultId", "raceId", "driverId", "constructorId"), listings)
    assert len(found) == len(expected)
    assert {(r.result_id, r.file_date): (r.loaded_with, r.missing) for r in found} == expected


def solved(rows):
    """Effects of drivers and cars by solving the normal equations; rows are (race, season, driver, team, place)."""
    fields = {}
    for row in rows:
        fields.setdefault(row[0], []).append(row[4])
    rows = [r for r in rows if len(fields[r[0]]) > 1]
    effects = sorted({("driver", r[2]) for r in rows}) + sorted({("car", r[1], r[3]) for r in rows})
    number = {e: i for i, e in enumerate(effects)}
    left, right, counts = np.eye(len(effects)), np.zeros(len(effects)), np.zeros(len(effects), int)
    for race, season, driver, team, place in rows:
        others = fields[race]
        share = (sum((place < o) + (place == o) / 2 for o in others) - 0.5) / (len(others) - 1)
        both = [number["driver", driver], number["car", season, team]]
        left[np.ix_(both, both)] += 1
        right[both] += share - 0.5
        counts[both] += 1
    return {e: (int(n), 0.5 + x) for e, n, x in zip(effects, counts, np.linalg.solve(left, right))}


def effects_of(found):
    return {("driver", r.driver_id) if r.kind == "driver" else ("car", r.race_year, r.constructor_id): (r.results, r.expected_share) for r in found.collect()}


def same(found, expected):
    assert found.keys() == expected.keys()
    for effect, (results, share) in expected.items():
        assert found[effect][0] == results and found[effect][1] == pytest.approx(share, abs=1e-6)


def test_effects_solve_the_normal_equations(spark):
    calendar = spark.createDataFrame(
        [(i, 2001 + i // 3, 1, 1, "n", None, "t", "u", "a") for i in range(1, 6)],
        "raceId long, year int, round int, circuitId long, name string, date date, time string, url string, file_date string",
    )
    field = [(1, 1, 1, 1), (1, 2, 1, 2), (1, 3, 2, 2), (2, 1, 1, 2), (2, 3, 2, 1), (3, 1, 2, 1), (3, 2, 1, 2), (3, 4, 2, 3), (4, 1, 1, 1)]
    odd = [(5, 1, None, 1), (5, 2, 1, 2), (None, 1, 1, 1), (9, 1, 1, 1), (9, 2, 1, 2)]
    table = lambda rows: spark.createDataFrame([(i, *r, "a") for i, r in enumerate(rows)], RESULTS)
    found = driver_car_effects(table(field + odd), calendar)
    same(effects_of(found), solved([(race, 2001 + race // 3, driver, team, place) for race, driver, team, place in field]))
    assert dict(found.dtypes) == {"kind": "string", "driver_id": "bigint", "race_year": "int", "constructor_id": "bigint", "results": "bigint", "expected_share": "double"}
    assert driver_car_effects(table(field).limit(0), calendar).count() == 0
    same(effects_of(driver_car_effects(table([(1, 1, 1, 1), (1, 1, 1, 2)]), calendar)), {("driver", 1): (2, 0.5), ("car", 2001, 1): (2, 0.5)})


def test_effects_of_all_seasons(spark):
    read = lambda name: spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
    results, races = read("results").distinct().toPandas(), read("races").toPandas()
    results = results[results.file_date == results.groupby("raceId").file_date.transform("max")]
    rows = results.merge(races[races.file_date == races.file_date.max()][["raceId", "year"]], on="raceId").dropna(subset=["constructorId"])
    columns = rows[["raceId", "year", "driverId", "constructorId", "positionOrder"]].astype(int)
    same(effects_of(jobs.driver_car_effects(spark, data_dir("sf0.001"))), solved(list(columns.itertuples(index=False, name=None))))
