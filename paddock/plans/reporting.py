"""Reporting: race_results and the season standings.

``race_results`` denormalizes each result with its race, circuit, driver and team.
It is loaded per delivery, replacing only the races that delivery carries, so a
race keeps the names that were current when it was last delivered. ``race_results_all``
rebuilds every race from the current results and the latest dimensions instead.

The standings aggregate race_results per season and rank within the season. The
rank runs after the aggregation, so each season's sort holds one row per driver or
team, not one per result.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import Lake
from ..functions.columns import audit_time, full_name
from ..operators.aggregates import rank_within, standings
from ..operators.joins import join_race_circuits, join_star
from ..operators.snapshots import current_results, latest_snapshot
from ..sinks import tables
from .ingest import race_start

RACE_RESULTS_COLUMNS = (
    "race_year",
    "race_name",
    "race_date",
    "circuit_location",
    "driver_name",
    "driver_number",
    "driver_nationality",
    "team",
    "grid",
    "fastest_lap",
    "race_time",
    "points",
    "position",
    "file_date",
    "created_date",
    "race_id",
)

DRIVER_STANDING_KEYS = ("driver_name", "driver_nationality", "team")
CONSTRUCTOR_STANDING_KEYS = ("team",)


def denormalize_results(
    results: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    created: datetime | None = None,
) -> DataFrame:
    """Processed results joined to processed races, circuits, drivers and teams.

    Inner joins throughout: a result with a NULL or unknown key is dropped.
    ``driver_number`` comes from the driver, ``race_time`` is the result's time and
    ``team`` the constructor's name.
    """
    joined = join_star(results, join_race_circuits(races, circuits), drivers, constructors)
    return joined.select(
        "race_year",
        "race_name",
        "race_date",
        "circuit_location",
        "driver_name",
        "driver_number",
        "driver_nationality",
        "team",
        "grid",
        "fastest_lap",
        F.col("time").alias("race_time"),
        "points",
        "position",
        "file_date",
        audit_time(created).alias("created_date"),
        "race_id",
    )


def race_results_for_delivery(
    spark: SparkSession,
    lake: Lake,
    file_date: str,
    created: datetime | None = None,
    delivered_races: DataFrame | None = None,
    afresh: bool = False,
) -> DataFrame:
    """Denormalize one delivery's results into race_results, replacing only its races.

    Reads the processed layer as the delivery left it: the results of ``file_date``
    and the dimension tables, which hold that delivery's snapshot. Creates
    race_results, partitioned by race, on first run.

    ``delivered_races`` (one ``race_id`` column, e.g. the distinct race ids of the raw
    delivery) lets the results scan read only those race partitions: the semi join
    on the partition column turns into dynamic partition pruning, so a delivery of a
    few races does not scan every race ever loaded. ``afresh`` replaces the whole table.
    """
    results = spark.table(lake.processed("results"))
    if delivered_races is not None:
        results = results.join(delivered_races, "race_id", "left_semi")
    results = results.where(F.col("file_date") == F.lit(file_date))
    out = denormalize_results(
        results,
        spark.table(lake.processed("races")),
        spark.table(lake.processed("circuits")),
        spark.table(lake.processed("drivers")),
        spark.table(lake.processed("constructors")),
        created,
    )
    name = lake.presentation("race_results")
    path = lake.presentation_folder("race_results")
    if afresh:
        tables.write_partitioned(out, name, "race_id", path, small_groups=True, span=lake.races_per_partition)
        return spark.table(name)
    tables.replace_partitions(out, name, "race_id", path, span=lake.races_per_partition)
    return spark.table(name)


def race_results_from_raw(
    results: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    created: datetime | None = None,
) -> DataFrame:
    """race_results for every race, straight from raw tables holding all deliveries.

    Current results (the latest delivery of each race) join the latest snapshot of
    each dimension; ``file_date`` is the result row's own delivery. Same joins and
    columns as the per-delivery load, in one plan.
    """
    cur = current_results(results)
    r = latest_snapshot(races).select(
        F.col("raceId").alias("race_id"),
        F.col("year").alias("race_year"),
        F.col("name").alias("race_name"),
        race_start().alias("race_date"),
        F.col("circuitId").alias("circuit_id"),
    )
    c = latest_snapshot(circuits).select(
        F.col("circuitId").alias("circuit_id"), F.col("location").alias("circuit_location")
    )
    rc = r.join(c, "circuit_id", "inner").drop("circuit_id")
    d = latest_snapshot(drivers).select(
        F.col("driverId").alias("driverId"),
        full_name("name.forename", "name.surname").alias("driver_name"),
        F.col("number").alias("driver_number"),
        F.col("nationality").alias("driver_nationality"),
    )
    t = latest_snapshot(constructors).select(
        F.col("constructorId").alias("constructorId"), F.col("name").alias("team")
    )
    joined = (
        cur.join(rc, cur.raceId == rc.race_id, "inner")
        .join(d, "driverId", "inner")
        .join(t, "constructorId", "inner")
    )
    return joined.select(
        "race_year",
        "race_name",
        "race_date",
        "circuit_location",
        "driver_name",
        "driver_number",
        "driver_nationality",
        "team",
        "grid",
        F.col("fastestLap").alias("fastest_lap"),
        F.col("time").alias("race_time"),
        "points",
        "position",
        "file_date",
        audit_time(created).alias("created_date"),
        F.col("raceId").alias("race_id"),
    )


def race_results_all(
    lake: Lake,
    results: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    created: datetime | None = None,
) -> DataFrame:
    """Rebuild the whole race_results table from raw deliveries; returns the table."""
    spark = results.sparkSession
    out = race_results_from_raw(results, races, circuits, drivers, constructors, created)
    path = lake.presentation_folder("race_results")
    name, span = lake.presentation("race_results"), lake.races_per_partition
    tables.write_partitioned(out, name, "race_id", path, small_groups=True, span=span)
    return spark.table(name)


def driver_standings(race_results: DataFrame, keys: Sequence[str] = DRIVER_STANDING_KEYS) -> DataFrame:
    """Season driver standings by driver name, nationality and team.

    Grouping by name and team, not id, means a driver who changed team has one row
    per team; pass other ``keys`` to group differently.
    """
    return standings(race_results, keys).select(
        "race_year", *keys, "total_points", "wins", "rank"
    )


def constructor_standings(race_results: DataFrame) -> DataFrame:
    """Season team standings."""
    return standings(race_results, CONSTRUCTOR_STANDING_KEYS).select(
        "race_year", "team", "total_points", "wins", "rank"
    )


def constructor_standings_from_drivers(driver_rows: DataFrame) -> DataFrame:
    """Team standings re-aggregated from driver standings rows.

    Sums and counts compose, so summing the per-driver totals of a team gives the
    team's totals (NULL only when every driver's total is NULL) without scanning
    race_results a second time.
    """
    totals = driver_rows.groupBy("race_year", "team").agg(
        F.sum("total_points").alias("total_points"), F.sum("wins").cast("bigint").alias("wins")
    )
    return rank_within(
        totals,
        ["race_year"],
        [F.col("total_points").desc_nulls_last(), F.col("wins").desc_nulls_last()],
    ).select("race_year", "team", "total_points", "wins", "rank")


def write_standings(spark: SparkSession, lake: Lake) -> tuple[DataFrame, DataFrame]:
    """Recompute both standings from one scan of race_results; overwrite their folders."""
    rr = spark.table(lake.presentation("race_results"))
    ds_path = lake.presentation_folder("driver_standings")
    cs_path = lake.presentation_folder("constructor_standings")
    tables.write_path(driver_standings(rr), ds_path)
    drivers = spark.read.parquet(ds_path)
    tables.write_path(constructor_standings_from_drivers(drivers), cs_path)
    return drivers, spark.read.parquet(cs_path)
