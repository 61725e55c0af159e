"""Drivers linked by having been team-mates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.snapshots import current_results


def driver_separation(spark: SparkSession, results: DataFrame, folder: str, start: int | None = None) -> DataFrame:
    """The fewest team-mate steps from the driver ``start`` (default: the least id) to every driver.

    The search goes outwards: the drivers reached last are joined with the cars that their
    teams entered, and these with all who drove them. Drivers and entries are taken once, so
    no pair of team-mates is ever listed. Each step is written under ``folder``, a new one for
    each search. Drivers without a link to the start have no steps.
    """
    current_results(results).where("raceId is not null").select(
        F.struct("raceId", "constructorId").alias("entry"), F.col("constructorId").isNotNull().alias("in_team"), F.col("driverId").alias("driver_id")
    ).distinct().write.parquet(f"{folder}/seats")
    seats = spark.read.parquet(f"{folder}/seats")
    drivers, seats = seats.select("driver_id").distinct(), seats.where("in_team").select("entry", "driver_id")
    if start is None:
        start = drivers.agg(F.min("driver_id")).first()[0]

    steps, reached = 0, drivers.where(F.col("driver_id") == start)
    while True:
        reached.write.parquet(f"{folder}/reached/steps={steps}")
        last = spark.read.parquet(f"{folder}/reached/steps={steps}")
        if last.isEmpty():
            break
        entries = seats.join(last, "driver_id", "left_semi").select("entry").distinct()
        reached = seats.join(entries, "entry", "left_semi").select("driver_id").distinct().join(spark.read.parquet(f"{folder}/reached"), "driver_id", "left_anti")
        steps += 1
    return drivers.join(spark.read.parquet(f"{folder}/reached"), "driver_id", "left").select("driver_id", F.col("steps").cast("int").alias("steps"))
