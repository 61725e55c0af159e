"""Raw schemas of the delivered racing datasets.

Every reader in this package binds input to one of these fixed schemas, so no job
pays for schema inference and a malformed value becomes NULL instead of changing a
column's type. Ids are 64-bit. The dated datasets also carry ``file_date`` when they
are kept as one table holding every delivery (see ``deliveries.TableDeliveries``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

NAME_STRUCT = StructType(
    [StructField("forename", StringType()), StructField("surname", StringType())]
)

CIRCUITS = StructType(
    [
        StructField("circuitId", LongType(), False),
        StructField("circuitRef", StringType()),
        StructField("name", StringType()),
        StructField("location", StringType()),
        StructField("country", StringType()),
        StructField("lat", DoubleType()),
        StructField("lng", DoubleType()),
        StructField("alt", IntegerType()),
        StructField("url", StringType()),
    ]
)

RACES = StructType(
    [
        StructField("raceId", LongType(), False),
        StructField("year", IntegerType()),
        StructField("round", IntegerType()),
        StructField("circuitId", LongType()),
        StructField("name", StringType()),
        StructField("date", DateType()),
        StructField("time", StringType()),
        StructField("url", StringType()),
    ]
)

# Teams are read with a DDL string rather than a StructType; both bind the same way.
CONSTRUCTORS_DDL = (
    "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING"
)

DRIVERS = StructType(
    [
        StructField("driverId", LongType(), False),
        StructField("driverRef", StringType()),
        StructField("number", IntegerType()),
        StructField("code", StringType()),
        StructField("name", NAME_STRUCT),
        StructField("dob", DateType()),
        StructField("nationality", StringType()),
        StructField("url", StringType()),
    ]
)

RESULTS = StructType(
    [
        StructField("resultId", LongType(), False),
        StructField("raceId", LongType()),
        StructField("driverId", LongType()),
        StructField("constructorId", LongType()),
        StructField("number", IntegerType()),
        StructField("grid", IntegerType()),
        StructField("position", IntegerType()),
        StructField("positionText", StringType()),
        StructField("positionOrder", IntegerType()),
        StructField("points", FloatType()),
        StructField("laps", IntegerType()),
        StructField("time", StringType()),
        StructField("milliseconds", IntegerType()),
        StructField("fastestLap", IntegerType()),
        StructField("rank", IntegerType()),
        StructField("fastestLapTime", StringType()),
        StructField("fastestLapSpeed", FloatType()),
        StructField("statusId", StringType()),
    ]
)

PIT_STOPS = StructType(
    [
        StructField("raceId", LongType(), False),
        StructField("driverId", LongType(), False),
        StructField("stop", StringType(), False),
        StructField("lap", IntegerType(), False),
        StructField("time", StringType(), False),
        StructField("duration", StringType(), False),
        StructField("milliseconds", IntegerType(), False),
    ]
)

LAP_TIMES = StructType(
    [
        StructField("raceId", LongType(), False),
        StructField("driverId", LongType()),
        StructField("lap", IntegerType()),
        StructField("position", IntegerType()),
        StructField("time", StringType()),
        StructField("milliseconds", IntegerType()),
    ]
)

QUALIFYING = StructType(
    [
        StructField("qualifyId", LongType(), False),
        StructField("raceId", LongType()),
        StructField("driverId", LongType()),
        StructField("constructorId", LongType()),
        StructField("number", IntegerType()),
        StructField("position", IntegerType()),
        StructField("q1", StringType()),
        StructField("q2", StringType()),
        StructField("q3", StringType()),
    ]
)

DRIVER_UPDATES = StructType(
    [
        StructField("update_date", DateType(), False),
        StructField("driverId", LongType(), False),
        StructField("dob", DateType()),
        StructField("name", NAME_STRUCT),
    ]
)

FILE_DATE = StructField("file_date", StringType(), False)


def with_file_date(schema: StructType) -> StructType:
    """The schema of a dataset kept as one table of all deliveries."""
    return StructType(list(schema.fields) + [FILE_DATE])


CONSTRUCTORS = StructType(
    [
        StructField("constructorId", LongType()),
        StructField("constructorRef", StringType()),
        StructField("name", StringType()),
        StructField("nationality", StringType()),
        StructField("url", StringType()),
    ]
)

# Dataset name -> raw schema, and which datasets arrive as dated deliveries.
FLAG_PERIODS = StructType(
    [
        StructField("raceId", LongType()),
        StructField("flag", StringType()),
        StructField("startLap", IntegerType()),
        StructField("endLap", IntegerType()),
    ]
)

RAW = {
    "circuits": CIRCUITS,
    "races": RACES,
    "constructors": CONSTRUCTORS,
    "drivers": DRIVERS,
    "results": RESULTS,
    "pit_stops": PIT_STOPS,
    "lap_times": LAP_TIMES,
    "qualifying": QUALIFYING,
    "flag_periods": FLAG_PERIODS,
    "driver_updates": DRIVER_UPDATES,
}
DATED = ("circuits", "races", "constructors", "drivers", "results")
FULL_LOAD = ("pit_stops", "lap_times", "qualifying")
