"""Publishing race results as catalog tables and views.

Managed tables live in their database's folder and are deleted with the table;
external tables are written to a chosen path and outlive the table. Views are
session-scoped, application-wide (``global_temp``) or stored in the catalog. Season
filters are bound as query arguments, never pasted into SQL text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ..sinks import tables

# The archive keeps fourteen race-result columns: no file_date and no race_id.
ARCHIVE_SCHEMA = StructType(
    [
        StructField("race_year", IntegerType()),
        StructField("race_name", StringType()),
        StructField("race_date", TimestampType()),
        StructField("circuit_location", StringType()),
        StructField("driver_name", StringType()),
        StructField("driver_number", IntegerType()),
        StructField("driver_nationality", StringType()),
        StructField("team", StringType()),
        StructField("grid", IntegerType()),
        StructField("fastest_lap", IntegerType()),
        StructField("race_time", StringType()),
        StructField("points", FloatType()),
        StructField("position", IntegerType()),
        StructField("created_date", TimestampType()),
    ]
)


def create_season_table(spark: SparkSession, name: str, race_results: str, season: int) -> DataFrame:
    """CREATE TABLE ... AS SELECT one season of race results; fails if ``name`` exists."""
    query = spark.sql(
        f"SELECT * FROM {race_results} WHERE race_year = :season", args={"season": season}
    )
    tables.create_table_as(spark, name, query)
    return spark.table(name)


def save_managed(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Save as a managed table (the catalog owns the files); fails if it exists."""
    tables.create_managed_table(df, name)
    return spark.table(name)


def save_external(spark: SparkSession, df: DataFrame, name: str, path: str) -> DataFrame:
    """Write to ``path`` and register an external table over it; fails if it exists."""
    tables.create_external_table(df, name, path)
    return spark.table(name)


def archive_insert(spark: SparkSession, race_results: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Declare the empty fourteen-column archive, then append race results by name."""
    tables.declare_table(spark, name, ARCHIVE_SCHEMA, path)
    tables.append_rows(race_results, name)
    return spark.table(name)


def query_temp_view(spark: SparkSession, df: DataFrame, name: str, sql: str, args: dict | None = None) -> DataFrame:
    """Run ``sql`` (which names the view ``name``) over ``df`` registered as a
    session-scoped view; other sessions cannot see it."""
    df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args)


def query_with_params(spark: SparkSession, sql: str, args: dict, **frames: DataFrame) -> DataFrame:
    """Run ``sql`` with named parameters bound as arguments (``:name``), never pasted
    into the text; DataFrames passed as keywords are referenced as ``{keyword}``."""
    return spark.sql(sql, args=args, **frames)


def query_global_view(spark: SparkSession, df: DataFrame, name: str, sql: str, args: dict | None = None) -> DataFrame:
    """Register ``df`` as an application-wide view ``global_temp.<name>`` and run ``sql``.

    Fails unless a second session of the application can read the view.
    """
    df.createOrReplaceGlobalTempView(name)
    shared = spark.newSession().table(f"global_temp.{name}")
    if shared.columns != df.columns:
        raise RuntimeError(f"global view {name} is not visible from another session")
    return spark.sql(sql, args=args)


def query_permanent_view(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """Store ``sql`` as a catalog view ``name`` (CREATE OR REPLACE VIEW) and read it.

    A permanent view cannot refer to a temporary view, and it outlives the session.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")
    return spark.table(name)


SEASON_QUERY = "SELECT * FROM {view} WHERE race_year = :season"


def season_via_temp_view(spark: SparkSession, race_results: DataFrame, view: str, season: int) -> DataFrame:
    """One season through a session-scoped view; other sessions cannot see it."""
    return query_temp_view(spark, race_results, view, SEASON_QUERY.format(view=view), {"season": season})


def season_via_param_query(spark: SparkSession, race_results: DataFrame, view: str, season: int) -> DataFrame:
    """One season with the season passed as a bound named argument."""
    return query_with_params(
        spark, "SELECT * FROM {rr} WHERE race_year = :season", {"season": season}, rr=race_results
    )


def season_via_global_view(spark: SparkSession, race_results: DataFrame, view: str, season: int) -> DataFrame:
    """One season through an application-wide view, read back from a second session."""
    return query_global_view(
        spark, race_results, view, SEASON_QUERY.format(view=f"global_temp.{view}"), {"season": season}
    )


def season_permanent_view(spark: SparkSession, view: str, race_results_table: str, season: int) -> DataFrame:
    """Store a catalog view over the stored race_results table filtered to ``season``.

    Stored views keep their text, so the season is validated as an integer before
    it becomes part of it.
    """
    season = int(season)
    return query_permanent_view(
        spark, view, f"SELECT * FROM {race_results_table} WHERE race_year = {season}"
    )


def season_rows(race_results: DataFrame, season: int) -> DataFrame:
    return race_results.where(F.col("race_year") == F.lit(season))
