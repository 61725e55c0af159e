"""Finishing-order model: learn a race's finishing order from the starting grid and
the qualifying place.

A linear model scores each starter from the grid slot, the qualifying place, and the places
that the team and starters at the circuit gained on average in the training seasons, pulled
towards zero where there are few starts. The scores are then ranked within the race, because
a finishing order is a permutation of 1..n. Training uses only seasons before ``test_from``;
the fitted pipeline is saved, then applied to the current results of the later seasons.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.snapshots import current_results, latest_snapshot


def finishing_features(results: DataFrame, races: DataFrame, qualifying: DataFrame) -> DataFrame:
    """One row per current result row with a known race: label and model inputs.

    A pit-lane start (grid 0) counts as starting last: the race's number of rows.
    A missing qualifying place falls back to the grid slot, with a flag.
    """
    cur = current_results(results).distinct().where(F.col("raceId").isNotNull())
    r = latest_snapshot(races).select("raceId", F.col("year").alias("race_year"), "circuitId")
    q = qualifying.groupBy("raceId", "driverId").agg(F.min("position").alias("quali_position"))
    field = cur.groupBy("raceId").agg(F.count(F.lit(1)).alias("field_size"))
    rows = cur.join(r, "raceId", "inner").join(q, ["raceId", "driverId"], "left").join(field, "raceId")
    grid = F.when(F.col("grid") > 0, F.col("grid")).otherwise(F.col("field_size")).cast("double")
    return rows.select(
        F.col("resultId").alias("result_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "race_year",
        F.col("positionOrder").cast("double").alias("label"),
        grid.alias("grid_slot"),
        F.coalesce(F.col("quali_position").cast("double"), grid).alias("quali_slot"),
        F.col("quali_position").isNull().cast("double").alias("quali_missing"),
        F.coalesce(F.col("constructorId").cast("string"), F.lit("none")).alias("team"),
        F.coalesce(F.col("circuitId").cast("string"), F.lit("none")).alias("circuit"),
    )


def places_gained(train: DataFrame, features: DataFrame, pull: float = 50.0) -> DataFrame:
    """``features`` with the mean places gained in ``train`` by team and by circuit, as if
    ``pull`` more starts had gained none."""
    for key in ("team", "circuit"):
        mean = F.sum(F.col("grid_slot") - F.col("label")) / (F.count(F.lit(1)) + pull)
        features = features.join(train.groupBy(key).agg(mean.alias(f"{key}_gain")), key, "left").fillna(0.0, [f"{key}_gain"])
    return features


def finishing_pipeline(reg: float = 1.0) -> Pipeline:
    """Features, then a ridge-regularized linear score of the finishing place."""
    inputs = ["grid_slot", "quali_slot", "quali_missing", "team_gain", "circuit_gain"]
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0),
        ]
    )


def rank_in_race(scored: DataFrame, score: str = "prediction") -> DataFrame:
    """Turn scores into places 1..n within each race (ties by grid slot, then id)."""
    w = Window.partitionBy("race_id").orderBy(F.col(score), F.col("grid_slot"), F.col("driver_id"))
    return scored.withColumn("predicted_position", F.row_number().over(w).cast("double"))


def train_and_predict(
    features: DataFrame, model_path: str, test_from: int = 2023
) -> DataFrame:
    """Fit on seasons before ``test_from``, save the model, predict the later seasons."""
    features = places_gained(features.where(F.col("race_year") < test_from), features)
    train = features.where(F.col("race_year") < test_from)
    model = finishing_pipeline().fit(train)
    model.write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(features.where(F.col("race_year") >= test_from))
    return rank_in_race(scored).select("result_id", "race_id", "driver_id", "predicted_position")


def mean_absolute_errors(features: DataFrame, predictions: DataFrame) -> tuple[float, float]:
    """(model MAE, grid-slot MAE) over the predicted rows."""
    joined = predictions.join(features, ["result_id", "race_id", "driver_id"])
    row = joined.agg(
        F.avg(F.abs(F.col("predicted_position") - F.col("label"))).alias("model"),
        F.avg(F.abs(F.col("grid_slot") - F.col("label"))).alias("grid"),
    ).first()
    return float(row["model"]), float(row["grid"])
