"""Picking the rows that are current among repeated deliveries.

Dimensions arrive as full snapshots in every delivery, so the current dimension is
the latest delivery's rows. Results arrive per race, and a later delivery may
redeliver a race in full, so the current results of a race are the rows of the
latest delivery that holds that race.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_file_date(df: DataFrame, column: str = "file_date") -> str | None:
    """The latest delivery date of a table (a single value reaches the driver).

    Returning a literal lets the later ``where`` reach the Parquet scan as a pushed
    filter, which a correlated subquery would not.
    """
    return df.agg(F.max(column).alias("m")).first()["m"]


def latest_snapshot(df: DataFrame, column: str = "file_date") -> DataFrame:
    """Rows of the table's latest delivery."""
    latest = latest_file_date(df, column)
    return df.where(F.col(column) == F.lit(latest))


def current_by_key(df: DataFrame, key: str, column: str = "file_date") -> DataFrame:
    """For each value of ``key`` (NULL as one value), the rows of its latest delivery.

    The latest date per key is a map-side pre-aggregated ``groupBy`` (one row per
    key), joined back with a semi join; a hot key only adds rows to the semi join's
    probe side, which adaptive execution splits when it is skewed.
    """
    latest = df.groupBy(F.col(key).alias("_key")).agg(F.max(column).alias("_latest"))
    cond = F.col(key).eqNullSafe(F.col("_key")) & (F.col(column) == F.col("_latest"))
    return df.join(latest, cond, "left_semi")


def current_results(results: DataFrame) -> DataFrame:
    """Raw results rows of the latest delivery holding each ``raceId``."""
    return current_by_key(results, "raceId")
