"""Grouped aggregates and rankings.

Every aggregate here is decomposable (sum, count, max), so Spark computes partial
results before the shuffle and only one row per group and map task crosses the
network; a hot group costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_count(df: DataFrame, keys: Sequence[str], alias: str = "row_count") -> DataFrame:
    """Rows per group, NULL keys forming one group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def count_rows(df: DataFrame, alias: str = "row_count") -> DataFrame:
    """One row holding the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def points_and_wins(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Season totals: ``total_points`` (DOUBLE, NULL if all NULL) and ``wins`` per group."""
    return df.groupBy(*keys).agg(
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    )


def rank_within(df: DataFrame, partition: Sequence[str], order: Sequence[Column], alias: str = "rank") -> DataFrame:
    """``rank()`` within each partition: ties share a rank and leave a gap.

    Use after aggregating, so each partition holds one row per ranked entity.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(alias, F.rank().over(w).cast("int"))


def standings(race_results: DataFrame, keys: Sequence[str], season: str = "race_year") -> DataFrame:
    """Points, wins and rank per season and ``keys``.

    Rank orders by total points, then wins, both descending; a NULL total ranks last.
    """
    totals = points_and_wins(race_results, [season, *keys])
    return rank_within(
        totals,
        [season],
        [F.col("total_points").desc_nulls_last(), F.col("wins").desc_nulls_last()],
    )


def sort_descending(df: DataFrame, column: str) -> DataFrame:
    """Global sort, largest first and NULLs last; order among ties is open."""
    return df.orderBy(F.col(column).desc_nulls_last())
