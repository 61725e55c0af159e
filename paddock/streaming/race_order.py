"""The running order of every race, kept up to date while laps arrive in any order.

Each race keeps its drivers' last laps as streaming state, so a new batch reads only what
arrived. A lap that is behind the one already known, or that arrives twice, changes nothing.
State and progress are in the checkpoint: a stopped stream goes on where it was.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..operators.snapshots import current_by_key
from ..sources import schemas

LAST_LAPS = "race_id long, driver_id long, last_lap int, position int"
STATE = "drivers array<long>, laps array<int>, positions array<int>"
UNPLACED = -1  # stands for a missing position


def latest_laps(key: tuple, arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add the laps that arrived for a race to its state and give the last lap of all its drivers."""
    last = {d: (lap, place) for d, lap, place in zip(*state.get)} if state.exists else {}
    for laps in arrived:
        newest = laps.sort_values("lap").drop_duplicates("driverId", keep="last")
        for driver, lap, place in zip(newest["driverId"], newest["lap"], newest["position"].fillna(UNPLACED)):
            if driver not in last or lap > last[driver][0]:
                last[driver] = int(lap), int(place)
    drivers = [int(d) for d in last]
    laps, places = ([value[i] for value in last.values()] for i in (0, 1))
    state.update((drivers, laps, places))
    yield pd.DataFrame({"race_id": key[0], "driver_id": drivers, "last_lap": laps, "position": places})


def start_race_order(spark: SparkSession, landing: str, output: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Watch ``landing`` for CSV splits of lap times; ``output`` gets the order of the races that each batch touches."""
    laps = spark.readStream.schema(schemas.LAP_TIMES).option("header", False).csv(landing).select("raceId", "driverId", "lap", "position")
    orders = laps.groupBy("raceId").applyInPandasWithState(latest_laps, LAST_LAPS, STATE, "update", GroupStateTimeout.NoTimeout)

    def write(order: DataFrame, batch: int) -> None:
        # Overwriting its own folder, a batch that runs again leaves the same rows.
        order.withColumn("position", F.nullif("position", F.lit(UNPLACED))).write.mode("overwrite").parquet(f"{output}/batch={batch}")

    writer = orders.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")).start()


def race_order(spark: SparkSession, output: str) -> DataFrame:
    """The running order of all races by the laps seen so far; drivers level on lap and position share a place."""
    orders = spark.read.schema(f"{LAST_LAPS}, batch long").option("basePath", output).parquet(output)
    ahead = Window.partitionBy("race_id").orderBy(F.col("last_lap").desc(), F.col("position").asc_nulls_last())
    return current_by_key(orders, "race_id", "batch").select("race_id", "driver_id", "last_lap", "position", F.rank().over(ahead).alias("place"))
