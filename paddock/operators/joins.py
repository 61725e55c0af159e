"""Joins of the reporting model.

Fact rows join dimensions with no join hints. The planner broadcasts a side whose
estimated size is under ``spark.sql.autoBroadcastJoinThreshold``, and adaptive
execution re-checks the measured size of each shuffled side at run time: it turns
a sort-merge join into a broadcast when a side proves small (a latest-snapshot
dimension, one delivery's races) and splits skewed partitions when it does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def join_race_circuits(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Processed races with their circuit's location; NULL or unknown circuits drop.

    Output: race_id, race_year, race_name, race_date, circuit_location.
    """
    c = circuits.select("circuit_id", F.col("location").alias("circuit_location"))
    return races.join(c, "circuit_id", "inner").select(
        "race_id",
        "race_year",
        F.col("name").alias("race_name"),
        F.col("race_timestamp").alias("race_date"),
        "circuit_location",
    )


def join_star(
    results: DataFrame,
    race_circuits: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
) -> DataFrame:
    """Processed results joined to races-with-circuits, drivers and teams (inner joins).

    A NULL or unknown key drops the result; a dimension key listed twice repeats it.
    Dimension columns are renamed before the joins so no name is ambiguous.
    """
    d = drivers.select(
        "driver_id",
        F.col("name").alias("driver_name"),
        F.col("number").alias("driver_number"),
        F.col("nationality").alias("driver_nationality"),
    )
    t = constructors.select("constructor_id", F.col("name").alias("team"))
    return (
        results.join(race_circuits, "race_id", "inner")
        .join(d, "driver_id", "inner")
        .join(t, "constructor_id", "inner")
    )
