"""Championships, team-mate links, pace phases and gaps on small made-up rows with hand-written or brute-force results."""

from __future__ import annotations

from datetime import date
from itertools import combinations
from statistics import median

import pytest

from paddock.config import new_workspace
from paddock.plans import championship, driver_links, pace_phases
from paddock.sources import schemas

CALENDAR = "raceId long, year int, round int, circuitId long, name string, date date, time string, url string, file_date string"


def races(spark, rows):
    """(race, season, day or None, circuit) of one delivery."""
    return spark.createDataFrame([(r, y, 1, c, "n", day and date(y, 1, day), "t", "u", "2024-02") for r, y, day, c in rows], CALENDAR)


def results(spark, rows):
    """(race, driver, team, points, position, delivery)."""
    return spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)], "resultId long, raceId long, driverId long, constructorId long, points float, position int, file_date string"
    )


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_points_with_subtotals(spark):
    found = championship.season_points_rollup(
        results(spark, [(1, 7, 70, 10.0, 1, "a"), (1, 7, 70, 25.0, 1, "b"), (1, 8, None, 18.0, 2, "b"), (2, 8, None, None, 1, "a"), (9, 7, 70, 5.0, 1, "a"), (None, 7, 70, 5.0, 1, "a")]),
        races(spark, [(1, 2001, 1, 1), (2, 2002, 1, 1)]),
    )
    assert rows_of(found) == sorted([
        ("driver", 2001, 70, 7, 25.0), ("driver", 2001, None, 8, 18.0), ("driver", 2002, None, 8, 0.0), ("team", 2001, 70, None, 25.0), ("team", 2001, None, None, 18.0),
        ("team", 2002, None, None, 0.0), ("season", 2001, None, None, 43.0), ("season", 2002, None, None, 0.0), ("all", None, None, None, 43.0),
    ], key=repr)
    assert dict(found.dtypes) == {"level": "string", "race_year": "int", "constructor_id": "bigint", "driver_id": "bigint", "points": "double"}


def test_the_deciding_race(spark):
    season = lambda first, *scores: [(first + i, d, 1, p, 1 if p == max(s.values()) else 2, "a") for i, s in enumerate(scores) for d, p in s.items()]
    rows = [
        *season(10, {1: 10.0, 2: 6.0}, {1: 10.0, 2: 6.0}, {1: 2.0, 2: 3.0}),  # out of reach after the second race
        *season(20, {1: 10.0, 2: 6.0}, {1: 6.0, 2: 10.0}),  # level on points and wins
        *season(30, {1: 10.0, 2: 5.0}, {2: 5.0}),  # level on points, both with a win
        *season(40, {1: 4.0, 2: 6.0, 3: 6.0}, {1: 8.0, 2: 6.0, 3: 5.0}),  # driver 1 and 2 are level, one win each; 2 shares a win
        *season(50, {1: 10.0}, {2: 4.0, 3: 6.0}, {2: 5.0}),  # an absent leader, decided at the last race
        *season(60, {1: 10.0}),  # another race has no results
    ]
    calendar = [(f + i, 2000 + f, None if f == 50 and i == 2 else i + 1, 1) for f, n in ((10, 3), (20, 2), (30, 2), (40, 2), (50, 3), (60, 2)) for i in range(n)]
    found = {r[0]: tuple(r[1:]) for r in championship.title_decided_race(results(spark, rows), races(spark, calendar)).collect()}
    assert found == {2010: (11, 1, 8.0, 1), 2020: (None,) * 4, 2030: (None,) * 4, 2040: (None,) * 4, 2050: (52, 1, 1.0, 0)}
    more_wins = results(spark, [(1, 1, 1, 4.0, 1, "a"), (2, 1, 1, 4.0, 1, "a"), (3, 2, 1, 8.0, 1, "a"), (3, 3, 1, 1.0, 2, "a")])
    assert rows_of(championship.title_decided_race(more_wins, races(spark, [(i, 2001, i, 1) for i in (1, 2, 3)]))) == [(2001, 3, 1, 0.0, 0)]


def test_totals_follow_each_delivery(spark):
    rows = [
        (1, 7, 70, 10.0, 1, "2024-01"), (1, 8, 70, 6.0, 2, "2024-01"), (2, 7, 70, 4.0, 2, "2024-01"), (3, 7, 70, 1.0, 3, "2024-01"), (None, 7, 70, 1.0, 3, "2024-01"),
        (1, 7, 70, 10.0, 1, "2024-02"), (4, 7, 70, 4.5, 3, "2024-02"),  # driver 8 was withdrawn
        (1, 9, 70, 9.0, 1, "2024-03"), (1, 8, 70, None, 2, "2024-03"), (4, 7, 70, 4.5, 3, "2024-03"),
    ]
    calendar = races(spark, [(1, 2001, 1, 1), (2, 2001, 2, 1), (3, 2002, 1, 1), (4, 2002, 2, 1)])
    found = championship.standings_from_changes(spark, results(spark, rows), calendar, new_workspace(spark, "totals"))
    assert rows_of(found) == sorted([
        ("2024-01", 2001, 7, None, 14.0, None, 1), ("2024-01", 2001, 8, None, 6.0, None, 0), ("2024-01", 2002, 7, None, 1.0, None, 0),
        ("2024-02", 2001, 8, 6.0, None, 0, None), ("2024-02", 2002, 7, 1.0, 5.5, 0, 0),
        ("2024-03", 2001, 7, 14.0, 4.0, 1, 0), ("2024-03", 2001, 8, None, 0.0, None, 0), ("2024-03", 2001, 9, None, 9.0, None, 1),
    ], key=repr)


def test_steps_between_team_mates(spark):
    seats = [(1, 1, 10), (1, 2, 10), (2, 2, 11), (2, 3, 11), (3, 3, 10), (3, 4, 10), (3, 5, 12), (4, 5, 12), (4, 6, 12), (5, 7, None), (5, 8, None), (None, 9, 10)]
    drove = results(spark, [(race, driver, team, 1.0, 1, "a") for race, driver, team in seats])
    search = lambda start=None: dict(rows_of(driver_links.driver_separation(spark, drove, new_workspace(spark, "links"), start)))
    assert search() == {1: 0, 2: 1, 3: 2, 4: 3, 5: None, 6: None, 7: None, 8: None}
    assert search(4)[1] == 3 and search(6)[5] == 1


def cheapest(times, cost):
    """The lengths of the phases of the best cutting, from all cuttings."""
    options = []
    for cuts in range(len(times)):
        for at in combinations(range(1, len(times)), cuts):
            parts = [times[a:b] for a, b in zip((0, *at), (*at, len(times)))]
            options.append((sum(abs(t - median(p)) for p in parts for t in p) + cost * cuts, cuts, [len(p) for p in parts]))
    return min(options)[2]


def test_pace_phases_equal_all_cuttings(spark):
    races_ = {(r, d): [80 + (r * 37 + d * 11 + lap * lap * 7) % 9 + (20 if lap > 3 + d else 0) for lap in range(2 + r)] for r in range(7) for d in range(3)}
    laps = [(r, d, 2 * lap + 1, 1, "t", ms) for (r, d), times in races_.items() for lap, ms in enumerate(times)]
    table = spark.createDataFrame([*laps, laps[3], (1, 1, 90, 1, "t", None)], schemas.LAP_TIMES)
    found = pace_phases.lap_pace_shifts(table, cut_cost=12).collect()
    for (race, driver), times in races_.items():
        own, first, before = sorted((r for r in found if (r.race_id, r.driver_id) == (race, driver)), key=lambda r: r.phase), 0, None
        assert [r.laps for r in own] == cheapest(times, 12)
        for r in own:
            middle = median(times[first : first + r.laps])
            assert tuple(r)[3:] == (2 * first + 1, 2 * (first + r.laps) - 1, r.laps, middle, None if before is None else middle - before)
            first, before = first + r.laps, middle
