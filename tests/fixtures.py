"""Small made-up racing deliveries for golden tests, written as delivered tables."""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import SparkSession

from paddock.sources import schemas

DAY = "2021-03-21"


def write_tables(spark: SparkSession, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write each dataset as ``<folder>/<name>.parquet`` with its raw schema."""
    for name, rows in tables.items():
        schema = schemas.RAW[name]
        if name in schemas.DATED:
            schema = schemas.with_file_date(schema)
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder


def golden_season(file_date: str = DAY) -> dict[str, list[tuple]]:
    """Races 1 and 2 in 2020 and race 3 in 2021; drivers 1-4, teams 1-2; driver 99 is
    unknown. Points, places and NULLs exercise ties, gaps, team changes and orphans."""
    races = [
        (1, 2020, 1, 1, "Race One", date(2020, 7, 5), "13:10:00", "u", file_date),
        (2, 2020, 2, 1, "Race Two", date(2020, 7, 12), "\\N", "u", file_date),
        (3, 2021, 1, 1, "Race Three", date(2021, 3, 28), "15:00:00", "u", file_date),
    ]
    circuits = [(1, "ring", "Ring", "Town", "Land", 1.0, 2.0, 10, "u", file_date)]
    drivers = [
        (d, f"ref{d}", d, f"D{d}", (f"First{d}", f"Last{d}"), date(1990, 1, d), "Nat", "u", file_date)
        for d in (1, 2, 3, 4)
    ]
    constructors = [(1, "t1", "Team One", "X", "u", file_date), (2, "t2", "Team Two", "Y", "u", file_date)]
    rows = [
        (1, 1, 1, 1, 1, 1, 10.0),
        (2, 1, 2, 1, 2, 2, 6.0),
        (3, 1, 3, 2, 3, 3, 4.0),
        (4, 1, 4, 2, None, 4, 0.0),
        (5, 2, 4, 1, 1, 1, 12.5),
        (6, 2, 3, 2, 2, 2, 6.0),
        (7, 2, 2, 1, 3, 3, 4.0),
        (8, 2, 1, 1, None, 4, 0.0),
        (9, 2, 99, 2, 4, 5, 3.0),
        (10, 3, 3, 2, 1, 1, 10.0),
        (11, 3, 1, 1, None, 2, None),
    ]
    results = [
        (rid, race, drv, team, None, o, pos, str(pos) if pos else "R", o, pts, 50, None, None, None, None, None, None, "1", file_date)
        for rid, race, drv, team, pos, o, pts in rows
    ]
    return {
        "races": races,
        "circuits": circuits,
        "drivers": drivers,
        "constructors": constructors,
        "results": results,
        "pit_stops": [],
        "lap_times": [],
        "qualifying": [],
    }
