"""Results loads that hold back rows naming an unknown race, driver or team until a later delivery lists it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.snapshots import current_by_key

# What a results row refers to, in the order in which a missing one is named.
REFERENCES = {"race": "raceId", "driver": "driverId", "constructor": "constructorId"}


def apply_delivery(results: DataFrame, listed: dict[str, DataFrame], store: str, file_date: str, previous: str | None) -> None:
    """Load one delivery and all rows that still wait into the two tables under ``store``.

    ``results`` has the delivery's rows and ``listed`` the delivery's races, drivers and teams
    by the names of REFERENCES; any of them may be empty. ``previous`` is the delivery applied
    before. Waiting rows of races that the delivery carries are dropped, as it replaces them.
    One write brings loaded rows to the part ``results`` and the others to ``quarantine``, so
    no row is lost or doubled between them. Applying a delivery again replaces what it wrote.
    """
    spark = results.sparkSession
    rows = results.distinct()
    if previous is not None:
        waiting = _stored(spark, rows, store, previous).where("part = 'quarantine'").select(rows.columns)
        rows = waiting.join(rows.select("raceId").distinct(), "raceId", "left_anti").unionByName(rows)
    missing = F.lit(None).cast("string")
    for name, key in reversed(REFERENCES.items()):
        ids = listed[name].select(F.col(key).alias(name)).distinct()
        rows = rows.join(ids, F.col(key) == F.col(name), "left")
        missing = F.when(F.col(name).isNull(), name).otherwise(missing)
    part = F.when(F.col("missing").isNull(), "results").otherwise("quarantine")
    checked = rows.withColumn("missing", missing).drop(*REFERENCES).withColumn("part", part)
    checked.write.mode("overwrite").partitionBy("part").parquet(f"{store}/{file_date}")


def _stored(spark: SparkSession, results: DataFrame, store: str, file_date: str) -> DataFrame:
    """What one delivery wrote: its loaded rows (part ``results``) and all that waited after it (``quarantine``)."""
    schema = results.drop("missing", "part").schema.add("missing", "string").add("part", "string")
    return spark.read.schema(schema).parquet(f"{store}/{file_date}")


def load_results_with_quarantine(
    spark: SparkSession, results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame, store: str
) -> DataFrame:
    """Apply all deliveries in turn and list what is loaded and what still waits.

    A row loads with the first delivery, from its own on, that lists its race, driver and
    team. A later delivery of a race replaces all its rows, loaded or waiting. Rows without a
    race, driver or team never load. ``loaded_with`` is the delivery that a row loaded with;
    for a waiting row, ``missing`` names the first reference that the last delivery lacks.
    """
    listings = dict(zip(REFERENCES, (races, drivers, constructors)))
    dates = results.select("file_date")
    for listing in listings.values():
        dates = dates.union(listing.select("file_date"))
    dates = [row.file_date for row in dates.distinct().where("file_date is not null").orderBy("file_date").collect()]

    rows, previous = results.limit(0).withColumns({"missing": F.lit(None).cast("string"), "loaded_with": F.lit(None).cast("string")}), None
    for date in dates:
        of_date = F.col("file_date") == date
        apply_delivery(results.where(of_date), {name: listing.where(of_date) for name, listing in listings.items()}, store, date, previous)
        loaded = _stored(spark, results, store, date).where("part = 'results'").withColumn("loaded_with", F.lit(date))
        rows, previous = rows.unionByName(loaded.drop("part")), date
    if previous is not None:
        waiting = _stored(spark, results, store, previous).where("part = 'quarantine'").withColumn("loaded_with", F.lit(None).cast("string"))
        # Every race has its latest rows here, so older loaded ones show. Without a race, nothing is replaced.
        rows = current_by_key(rows.unionByName(waiting.drop("part")).where("raceId is not null"), "raceId").unionByName(waiting.drop("part").where("raceId is null"))
    return rows.select(
        F.col("resultId").alias("result_id"), "file_date", F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"), "loaded_with", "missing",
    )
