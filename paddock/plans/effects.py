"""How much of the finishing order is due to drivers and how much to their cars."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import ensure_checkpoint_dir
from .analytics import current_with_season

EFFECT = ("driver_id", "race_year", "constructor_id")


def beaten_shares(rows: DataFrame) -> DataFrame:
    """Adds ``share``: the part of a race's other rows that finished behind, level ones counted half.

    Places are counted first, so only one row for each place of a race is put in order. Races
    with a single row drop.
    """
    places = rows.groupBy("raceId", "positionOrder").agg(F.count("*").alias("level"))
    race = Window.partitionBy("raceId")
    behind = F.sum("level").over(race.orderBy(F.col("positionOrder").desc())) - F.col("level")
    shares = places.select("raceId", "positionOrder", F.sum("level").over(race).alias("n"), behind.alias("behind"), "level").where("n > 1")
    return rows.join(shares.selectExpr("raceId", "positionOrder", "(behind + (level - 1) / 2) / (n - 1) as share"), ["raceId", "positionOrder"])


def driver_car_effects(results: DataFrame, races: DataFrame) -> DataFrame:
    """The share of a field that each driver, and each team's car of a season, would beat in otherwise average company.

    A row's share, less one half, is taken as a driver's effect plus a car's. Both are fitted
    at once by least squares, each effect drawn to zero as by one more row of its own with an
    average share. These rows also read the effects from the fitted model. Rows are summed up by
    driver and car before the fit, whose model has one number for each of them.
    """
    ensure_checkpoint_dir(results.sparkSession)
    named = current_with_season(results, races).where("constructorId is not null").withColumnsRenamed({"driverId": "driver_id", "constructorId": "constructor_id"})
    seats = beaten_shares(named).groupBy(*EFFECT).agg(F.count("*").cast("double").alias("weight"), F.avg(F.col("share") - 0.5).alias("label")).checkpoint()
    cars = seats.groupBy("race_year", "constructor_id").agg(F.sum("weight").cast("long").alias("results"))
    drivers = seats.groupBy("driver_id").agg(F.sum("weight").cast("long").alias("results"))
    effects = drivers.withColumn("kind", F.lit("driver")).unionByName(cars.withColumn("kind", F.lit("car")), allowMissingColumns=True)
    effects = effects.withColumns({"weight": F.lit(1.0), "label": F.lit(0.0)})

    keys = {"driver": F.col("driver_id").cast("string"), "car": F.concat_ws(" ", "race_year", "constructor_id")}
    keys["car"] = F.when(F.col("constructor_id").isNotNull(), keys["car"])
    rows = seats.unionByName(effects, allowMissingColumns=True).withColumns(keys)
    if seats.isEmpty():
        return effects.select("kind", *EFFECT, "results", F.lit(0.5).alias("expected_share"))
    # A row without a driver or car is in the last category, which the encoder leaves out.
    model = Pipeline(stages=[
        StringIndexer(inputCols=["driver", "car"], outputCols=["driver_no", "car_no"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["driver_no", "car_no"], outputCols=["driver_is", "car_is"]),
        VectorAssembler(inputCols=["driver_is", "car_is"], outputCol="features"),
        LinearRegression(weightCol="weight", fitIntercept=False, solver="l-bfgs", maxIter=1000, tol=1e-15),
    ]).fit(rows)
    return model.transform(effects.withColumns(keys)).select("kind", *EFFECT, "results", (F.col("prediction") + 0.5).alias("expected_share"))
