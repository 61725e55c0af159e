"""A rebuild from landed CSV/JSON files equals the rebuild from delivered tables."""

from __future__ import annotations

import json
import os

from fixtures import golden_season, write_tables
from paddock.config import new_lake, utc
from paddock.plans.backfill import rebuild_lake
from paddock.sources import schemas
from paddock.sources.deliveries import FileDeliveries, TableDeliveries


def _land(spark, season: dict, root: str, file_date: str) -> None:
    """Write a made-up delivery in the landing layout: header CSV, JSON lines,
    a multi-line pit-stop document and folders of lap-time and qualifying files."""
    day = f"{root}/{file_date}"
    def strip(rows):
        return [r[:-1] for r in rows]
    spark.createDataFrame(strip(season["circuits"]), schemas.CIRCUITS).coalesce(1).write.option("header", True).csv(f"{day}/circuits.csv")
    spark.createDataFrame(strip(season["races"]), schemas.RACES).coalesce(1).write.option("header", True).csv(f"{day}/races.csv")
    spark.createDataFrame(strip(season["constructors"]), schemas.CONSTRUCTORS).write.json(f"{day}/constructors.json")
    spark.createDataFrame(strip(season["drivers"]), schemas.DRIVERS).write.json(f"{day}/drivers.json")
    spark.createDataFrame(strip(season["results"]), schemas.RESULTS).write.json(f"{day}/results.json")
    os.makedirs(root, exist_ok=True)
    with open(f"{root}/pit_stops.json", "w") as fh:
        json.dump([{"raceId": 1, "driverId": 1, "stop": "1", "lap": 10, "time": "13:30:00", "duration": "21.5", "milliseconds": 21500}], fh, indent=2)
    spark.createDataFrame([(1, 1, 1, 1, "1:30.000", 90000)], schemas.LAP_TIMES).write.csv(f"{root}/lap_times")
    os.makedirs(f"{root}/qualifying", exist_ok=True)
    with open(f"{root}/qualifying/q1.json", "w") as fh:
        json.dump([{"qualifyId": 1, "raceId": 1, "driverId": 1, "constructorId": 1, "number": 1, "position": 1, "q1": "1:29.000"}], fh, indent=2)


def test_file_and_table_layouts_rebuild_the_same_lake(spark, tmp_path):
    season = golden_season()
    landing = str(tmp_path / "landing")
    _land(spark, season, landing, "2021-03-21")
    tables_root = write_tables(spark, str(tmp_path / "tables"), season)
    from_files = rebuild_lake(FileDeliveries(spark, landing), new_lake(spark), "s", utc(2024, 5, 1))
    from_tables = rebuild_lake(TableDeliveries(spark, tables_root), new_lake(spark), "s", utc(2024, 5, 1))
    assert sorted(from_files.collect()) == sorted(from_tables.collect())
    assert from_files.count() == 10
