"""How seasons were won: points at every level, the deciding race, and totals kept up to date.

Functions take raw DataFrames as delivered. Current results are the rows of the latest
delivery holding each race; the calendar comes from its latest delivery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.snapshots import current_by_key, latest_snapshot
from .analytics import current_with_season

POINTS = "coalesce(cast(points as double), 0)"
# Folders over which the races of a stored table are dealt, so that a delivery reads those of its races only.
RACE_FOLDERS = 16
COUNTED = ("points", "wins", "starts")
STORED = {
    "races": "raceId long, race_year int, driver_id long, points double, wins long, starts long, folder int",
    "totals": "race_year int, driver_id long, old_points double, old_wins long, old_starts long, points double, wins long, starts long",
}


def season_points_rollup(results: DataFrame, races: DataFrame) -> DataFrame:
    """Points by season, team and driver with all subtotals; ``level`` tells a missing team from a subtotal.

    Points are summed by driver first, so each result row is counted once and only these sums
    are taken at four levels.
    """
    drivers = current_with_season(results, races).groupBy(
        "race_year", F.col("constructorId").alias("constructor_id"), F.col("driverId").alias("driver_id")
    ).agg(F.sum(F.expr(POINTS)).alias("points"))
    level = F.when(F.grouping("driver_id") == 0, "driver").when(F.grouping("constructor_id") == 0, "team").when(F.grouping("race_year") == 0, "season").otherwise("all")
    totals = drivers.rollup("race_year", "constructor_id", "driver_id").agg(F.sum("points").alias("points"), level.alias("level"))
    return totals.select("level", "race_year", "constructor_id", "driver_id", "points")


def title_decided_race(results: DataFrame, races: DataFrame) -> DataFrame:
    """The race after which each finished season's leader could no longer be caught.

    A race offers the most points that any driver scored in it. As nobody gains more than
    that on the leader, a lead that is out of reach stays so, and its holder is the season's
    winner. So only the winner is compared with the best of the others, whose totals never
    fall: one running maximum over the races takes the place of a table of all drivers after
    all races.
    """
    current = current_with_season(results, races)
    unfinished = latest_snapshot(races).join(current.select("raceId"), "raceId", "left_anti").select(F.col("year").alias("race_year"))
    scores = current.join(unfinished, "race_year", "left_anti").groupBy("race_year", "raceId", "date", "driverId").agg(
        F.sum(F.expr(POINTS)).alias("points"), F.count_if(F.col("position") == 1).alias("wins")
    )
    order = [F.col("date").asc_nulls_last(), F.col("raceId")]
    so_far = Window.partitionBy("race_year", "driverId").orderBy(*order)
    totals = scores.withColumns({"total": F.sum("points").over(so_far), "won": F.sum("wins").over(so_far)})

    finals = totals.groupBy("race_year", "driverId").agg(F.max("total").alias("total"), F.max("won").alias("won"))
    best = finals.groupBy("race_year").agg(F.max("total").alias("total"))
    # Of drivers level on points, that with the most wins; level stays true where that doesn't tell them apart.
    winners = (
        finals.join(best, ["race_year", "total"]).groupBy("race_year", "won").agg(F.count("*").alias("sharers"), F.min("driverId").alias("winner"))
        .groupBy("race_year").agg(F.max(F.struct("won", "sharers", "winner")).alias("top"), F.sum("sharers").alias("sharers"))
        .select("race_year", "top.winner", (F.col("sharers") > 1).alias("shared"), (F.col("top.sharers") > 1).alias("level"))
    )

    own = F.col("driverId") == F.col("winner")
    after = totals.join(winners, "race_year").groupBy("race_year", "raceId", "date", "winner", "shared", "level").agg(
        F.max("points").alias("offered"), F.max(F.when(own, F.col("total"))).alias("own"), F.max(F.when(~own, F.col("total"))).alias("other")
    )
    before, later = Window.partitionBy("race_year").orderBy(*order), Window.partitionBy("race_year").orderBy(*order).rowsBetween(1, Window.unboundedFollowing)
    lead = F.coalesce(F.max("own").over(before), F.lit(0.0)) - F.coalesce(F.max("other").over(before), F.lit(0.0))
    races_after = after.select(
        "*", lead.alias("lead"), F.coalesce(F.sum("offered").over(later), F.lit(0.0)).alias("open"), F.count("raceId").over(later).alias("races_left")
    )
    # The last race decides at the latest, also between drivers who are level on points.
    decided = races_after.where("(lead > open and not shared) or races_left = 0").groupBy("race_year").agg(
        F.max_by(F.struct("raceId", "winner", "lead", "races_left", "level"), "races_left").alias("at")
    )
    known = ~F.col("at.level")
    return decided.select(
        "race_year", F.when(known, F.col("at.raceId")).alias("race_id"), F.when(known, F.col("at.winner")).alias("driver_id"),
        F.when(known, F.col("at.lead")).alias("lead"), F.when(known, F.col("at.races_left")).alias("races_left"),
    )


def apply_delivery(spark: SparkSession, delivery: DataFrame, calendar: DataFrame, store: str, file_date: str, earlier: Sequence[str]) -> None:
    """Bring the season totals kept under ``store`` up to date with one results delivery.

    ``calendar`` has raceId and race_year, and ``earlier`` the dates of the deliveries applied
    before. The delivery's races replace what these brought for them: the difference, by
    driver, is added to the totals. Only folders that can hold these races and seasons are
    read. Applying a delivery again replaces what it wrote.
    """
    folder = F.pmod(F.xxhash64("raceId"), F.lit(RACE_FOLDERS)).cast("int").alias("folder")
    delivery.join(calendar, "raceId").groupBy("raceId", "race_year", F.col("driverId").alias("driver_id"), folder).agg(
        F.sum(F.expr(POINTS)).alias("points"), F.count_if(F.col("position") == 1).alias("wins"), F.count("*").alias("starts")
    ).hint("rebalance", "folder").write.mode("overwrite").partitionBy("folder").parquet(f"{store}/races/{file_date}")
    brought = _stored(spark, store, "races", [file_date])
    folders, seasons = ([row[0] for row in brought.select(c).distinct().collect()] for c in ("folder", "race_year"))

    held = _stored(spark, store, "races", earlier).where(F.col("folder").isin(folders)).join(brought.select("raceId"), "raceId", "left_semi")
    replaced = current_by_key(held, "raceId").withColumns({c: -F.col(c) for c in COUNTED})
    changes = brought.unionByName(replaced).groupBy("race_year", "driver_id").agg(*(F.sum(c).alias(c) for c in COUNTED))

    totals = _stored(spark, store, "totals", earlier).where(F.col("race_year").isin(seasons)).groupBy("race_year", "driver_id")
    before = totals.agg(F.max_by(F.struct(*COUNTED), "file_date").alias("t")).where("t.starts > 0").select("race_year", "driver_id", *(F.col(f"t.{c}").alias(f"old_{c}") for c in COUNTED))
    new = (F.coalesce(F.col(f"old_{c}") + F.col(c), F.col(c)).alias(c) for c in COUNTED)
    changes.join(before, ["race_year", "driver_id"], "left").select("race_year", "driver_id", *(f"old_{c}" for c in COUNTED), *new).hint(
        "rebalance", "race_year").write.mode("overwrite").partitionBy("race_year").parquet(f"{store}/totals/{file_date}")


def _stored(spark: SparkSession, store: str, table: str, dates: Sequence[str]) -> DataFrame:
    """What the deliveries of some dates wrote to a stored table, with ``file_date``."""
    rows = spark.createDataFrame([], f"{STORED[table]}, file_date string")
    for date in dates:
        rows = rows.unionByName(spark.read.schema(STORED[table]).parquet(f"{store}/{table}/{date}").withColumn("file_date", F.lit(date)))
    return rows


def standings_from_changes(spark: SparkSession, results: DataFrame, races: DataFrame, store: str) -> DataFrame:
    """Apply all results deliveries in turn to the totals under ``store`` and list whose season totals each changed.

    Old values are null for a driver who wasn't in the season's standings before, new ones
    for a driver who no longer is.
    """
    calendar = latest_snapshot(races).select("raceId", F.col("year").alias("race_year"))
    dates = [row.file_date for row in results.select("file_date").distinct().orderBy("file_date").collect()]
    for i, date in enumerate(dates):
        apply_delivery(spark, results.where(F.col("file_date") == date), calendar, store, date, dates[:i])
    listed, was_listed = F.col("starts") > 0, F.col("old_starts").isNotNull()
    changed = (listed != was_listed) | (listed & ((F.col("old_points") != F.col("points")) | (F.col("old_wins") != F.col("wins"))))
    return _stored(spark, store, "totals", dates).where(changed).select(
        "file_date", "race_year", "driver_id", "old_points", F.when(listed, F.col("points")).alias("new_points"), "old_wins", F.when(listed, F.col("wins")).alias("new_wins")
    )
