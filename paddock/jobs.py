"""Ready-to-run jobs over a folder of delivered tables.

Each job takes a SparkSession and ``root``, a folder holding one Parquet table per
racing dataset (``circuits.parquet``, ``results.parquet``, ... with a ``file_date``
column for the dated datasets), and returns a DataFrame. Jobs that write tables
create a fresh lake under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``); jobs that only read the reporting tables share one
backfilled lake per application and root.

Parameters default to the latest delivery, a fixed load time and the source label
below, so that repeated runs give the same rows.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .config import RACES_TOGETHER, Batch, Lake, new_lake, new_workspace
from .operators import aggregates
from .functions.columns import rescore
from .operators.changes import delete_where, update_where
from .plans import analytics, championship, driver_links, driver_master, effects, pace_phases, publishing, quality, quarantine, race_pace, reporting
from .plans import ingest as ing
from .plans.backfill import rebuild_lake, shared_lake
from .sinks import tables
from .sources.deliveries import TableDeliveries

DATA_SOURCE = "Ergast API"
LOAD_TIME = datetime(2024, 5, 1, tzinfo=timezone.utc)


def _store(spark: SparkSession, root: str) -> TableDeliveries:
    return TableDeliveries(spark, root)


def _latest(store: TableDeliveries, dataset: str = "results") -> str:
    return store.file_dates(dataset)[-1]


def _reporting(spark: SparkSession, root: str) -> Lake:
    return shared_lake(_store(spark, root), root, DATA_SOURCE, LOAD_TIME)


def _race_results(spark: SparkSession, root: str) -> DataFrame:
    lake = _reporting(spark, root)
    return spark.table(lake.presentation("race_results"))


# --- ingestion -------------------------------------------------------------------


def _ingest_one(spark: SparkSession, root: str, dataset: str, file_date: str | None) -> DataFrame:
    store = _store(spark, root)
    lake = new_lake(spark)
    lake.create_layers(spark)
    if ing.SPECS[dataset].dated and file_date is None:
        file_date = _latest(store, dataset)
    return ing.ingest(store, lake, dataset, Batch(DATA_SOURCE, file_date, LOAD_TIME))


def ingest_circuits(spark: SparkSession, root: str, file_date: str | None = None) -> DataFrame:
    """Load one delivery of circuits into a fresh processed circuits table."""
    return _ingest_one(spark, root, "circuits", file_date)


def ingest_races(spark: SparkSession, root: str, file_date: str | None = None) -> DataFrame:
    """Load one delivery of the calendar into a races table partitioned by season."""
    return _ingest_one(spark, root, "races", file_date)


def ingest_constructors(spark: SparkSession, root: str, file_date: str | None = None) -> DataFrame:
    """Load one delivery of teams into a fresh processed constructors table."""
    return _ingest_one(spark, root, "constructors", file_date)


def ingest_drivers(spark: SparkSession, root: str, file_date: str | None = None) -> DataFrame:
    """Load one delivery of drivers, with full names, into a fresh drivers table."""
    return _ingest_one(spark, root, "drivers", file_date)


def ingest_pit_stops(spark: SparkSession, root: str) -> DataFrame:
    """Full load of all pit stops into a fresh processed folder."""
    return _ingest_one(spark, root, "pit_stops", None)


def ingest_lap_times(spark: SparkSession, root: str) -> DataFrame:
    """Full load of all lap times into a fresh processed folder."""
    return _ingest_one(spark, root, "lap_times", None)


def ingest_qualifying(spark: SparkSession, root: str) -> DataFrame:
    """Full load of all qualifying sessions into a fresh processed folder."""
    return _ingest_one(spark, root, "qualifying", None)


def _results_through(
    spark: SparkSession, root: str, file_date: str | None, by_drop: bool = False, races_per_partition: int = 1
) -> tuple[Lake, str]:
    """Replay results deliveries in date order up to ``file_date`` into a fresh lake."""
    store = _store(spark, root)
    dates = store.file_dates("results")
    file_date = file_date or dates[-1]
    lake = new_lake(spark, races_per_partition=races_per_partition)
    lake.create_layers(spark)
    for d in [x for x in dates if x <= file_date]:
        batch = Batch(DATA_SOURCE, d, LOAD_TIME)
        if by_drop:
            out = ing.transform(store.read("results", d), "results", batch)
            tables.reload_partitions(out, lake.processed("results"), "race_id", lake.processed_folder("results"))
        else:
            ing.ingest(store, lake, "results", batch)
    return lake, file_date


_LOADED_RESULTS: dict[str, Lake] = {}


def load_results_with_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Load all results deliveries, holding back rows until their race, driver and team are listed."""
    names = ("results", "races", "drivers", "constructors")
    return quarantine.load_results_with_quarantine(spark, *(_t(spark, root, name) for name in names), new_workspace(spark, "quarantine"))


def _loaded_results(spark: SparkSession, root: str, races_per_partition: int = RACES_TOGETHER) -> Lake:
    """A lake with every results delivery loaded, shared by the jobs that only read it.

    New or rewritten files under ``root`` give a new one. Jobs that need each race's own
    partition ask for one race in each.
    """
    key = f"{spark.sparkContext.applicationId}|{root}|{_store(spark, root).version('results')}|{races_per_partition}"
    lake = _LOADED_RESULTS.get(key)
    if lake is None or not spark.catalog.tableExists(lake.processed("results")):
        lake = _LOADED_RESULTS[key] = _results_through(spark, root, None, races_per_partition=races_per_partition)[0]
    return lake


def ingest_results(spark: SparkSession, root: str, file_date: str | None = None) -> DataFrame:
    """The results table after loading every delivery up to ``file_date`` in order,
    each replacing only the races it carries."""
    lake, _ = _results_through(spark, root, file_date)
    return spark.table(lake.processed("results"))


def reload_results_by_drop(spark: SparkSession, root: str, file_date: str | None = None) -> DataFrame:
    """As ``ingest_results``, loading each delivery by dropping its race partitions
    and appending it."""
    lake, _ = _results_through(spark, root, file_date, by_drop=True)
    return spark.table(lake.processed("results"))


def ingest_delivery(spark: SparkSession, root: str, file_date: str | None = None) -> DataFrame:
    """Load one whole delivery into a fresh lake; rows read per dataset."""
    store = _store(spark, root)
    lake = new_lake(spark)
    lake.create_layers(spark)
    file_date = file_date or _latest(store)
    return ing.ingest_delivery(store, lake, Batch(DATA_SOURCE, file_date, LOAD_TIME))


def read_processed_results_by_path(spark: SparkSession, root: str) -> DataFrame:
    """The processed results folder read by path, race_id kept as BIGINT."""
    lake = _loaded_results(spark, root, races_per_partition=1)
    schema = spark.table(lake.processed("results")).schema
    return spark.read.schema(schema).parquet(lake.processed_folder("results"))


def results_partition_profile(spark: SparkSession, root: str) -> DataFrame:
    """Stored race partitions of the processed results table with their row counts."""
    lake = _loaded_results(spark, root, races_per_partition=1)
    return tables.partition_profile(spark, lake.processed("results"), "race_id")


def results_rows_per_race(spark: SparkSession, root: str, file_date: str | None = None) -> DataFrame:
    """Load check: rows per race delivered by ``file_date``, newest race first."""
    store = _store(spark, root)
    d = file_date or _latest(store)
    lake = _loaded_results(spark, root) if d == _latest(store) else _results_through(spark, root, d, races_per_partition=RACES_TOGETHER)[0]
    delivered = analytics.delivery_race_ids(_store(spark, root).table("results"), d)
    counts = aggregates.group_count(spark.table(lake.processed("results")), ["race_id"])
    joined = delivered.join(counts, delivered.race_id.eqNullSafe(counts.race_id), "left").select(
        delivered.race_id, F.coalesce(counts.row_count, F.lit(0)).alias("row_count")
    )
    return aggregates.sort_descending(joined, "race_id")


def _changed_results(spark: SparkSession, root: str, change) -> DataFrame:
    """Apply ``change`` to the loaded results and write it to a new location."""
    lake = _loaded_results(spark, root)
    changed = change(spark.table(lake.processed("results")))
    path = new_workspace(spark, "results-changed")
    changed.write.mode("errorifexists").parquet(path)
    return spark.read.schema(changed.schema).parquet(path)


def rescore_top_ten_sql(spark: SparkSession, root: str) -> DataFrame:
    """UPDATE results SET points = 21 - position WHERE position <= 10, in SQL."""

    def change(df: DataFrame) -> DataFrame:
        cols = ", ".join(
            "CASE WHEN position <= 10 THEN CAST(21 - position AS FLOAT) ELSE points END AS points"
            if c == "points"
            else f"`{c}`"
            for c in df.columns
        )
        return spark.sql(f"SELECT {cols} FROM {{results}}", results=df)

    return _changed_results(spark, root, change)


def rescore_top_ten_api(spark: SparkSession, root: str) -> DataFrame:
    """Set points = 30 - position where position <= 10, with the DataFrame API."""
    return _changed_results(
        spark,
        root,
        lambda df: update_where(df, F.col("position") <= 10, {"points": rescore(30, "position")}),
    )


def delete_results_beyond_tenth(spark: SparkSession, root: str) -> DataFrame:
    """Delete results placed below tenth; unclassified rows stay."""
    return _changed_results(spark, root, lambda df: delete_where(df, F.col("position") > 10))


def delete_pointless_results(spark: SparkSession, root: str) -> DataFrame:
    """Delete results that scored no points; rows with unknown points stay."""
    return _changed_results(spark, root, lambda df: delete_where(df, F.col("points") == 0))


def results_position_at_most(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Loaded results placed at or above ``n``."""
    lake = _loaded_results(spark, root)
    return spark.table(lake.processed("results")).where(F.col("position") <= F.lit(n))


# --- reporting -------------------------------------------------------------------


def rebuild_lake_job(spark: SparkSession, root: str) -> DataFrame:
    """Backfill a fresh lake from every delivery; the final race_results table."""
    lake = new_lake(spark, races_per_partition=RACES_TOGETHER)
    return rebuild_lake(_store(spark, root), lake, DATA_SOURCE, LOAD_TIME)


def race_results_for_delivery(spark: SparkSession, root: str, file_date: str | None = None) -> DataFrame:
    """Ingest one delivery into a fresh lake and denormalize it into race_results."""
    store = _store(spark, root)
    lake = new_lake(spark)
    lake.create_layers(spark)
    file_date = file_date or _latest(store)
    ing.ingest_delivery(store, lake, Batch(DATA_SOURCE, file_date, LOAD_TIME), ing.DATED_ORDER)
    return reporting.race_results_for_delivery(spark, lake, file_date, LOAD_TIME)


def race_results_all(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild race_results for every race from current results and latest dimensions."""
    s = _store(spark, root)
    lake = new_lake(spark, races_per_partition=RACES_TOGETHER)
    lake.create_layers(spark)
    return reporting.race_results_all(
        lake,
        s.table("results"),
        s.table("races"),
        s.table("circuits"),
        s.table("drivers"),
        s.table("constructors"),
        LOAD_TIME,
    )


def driver_standings(spark: SparkSession, root: str) -> DataFrame:
    """Season driver standings written by the backfill."""
    lake = _reporting(spark, root)
    return spark.read.parquet(lake.presentation_folder("driver_standings"))


def constructor_standings(spark: SparkSession, root: str) -> DataFrame:
    """Season team standings written by the backfill."""
    lake = _reporting(spark, root)
    return spark.read.parquet(lake.presentation_folder("constructor_standings"))


def season_standings_by_wins(spark: SparkSession, root: str, season: int = 2020) -> DataFrame:
    """One season's driver standings, most wins first."""
    ds = driver_standings(spark, root).where(F.col("race_year") == F.lit(season))
    return aggregates.sort_descending(ds, "wins")


def race_results_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the backfilled race_results table."""
    return aggregates.count_rows(_race_results(spark, root))


def _unique(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def create_season_results_table(spark: SparkSession, root: str, season: int = 2020) -> DataFrame:
    """A new table holding one season of race results (CREATE TABLE AS SELECT)."""
    lake = _reporting(spark, root)
    name = f"{lake.presentation_db}.{_unique('season_results')}"
    return publishing.create_season_table(spark, name, lake.presentation("race_results"), season)


def managed_race_results_table(spark: SparkSession, root: str) -> DataFrame:
    """Race results saved as a managed table."""
    lake = _reporting(spark, root)
    name = f"{lake.presentation_db}.{_unique('race_results_managed')}"
    return publishing.save_managed(spark, _race_results(spark, root), name)


def external_race_results_table(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Race results written to ``path`` and registered as an external table."""
    lake = _reporting(spark, root)
    path = path or new_workspace(spark, "race-results-external")
    name = f"{lake.presentation_db}.{_unique('race_results_external')}"
    return publishing.save_external(spark, _race_results(spark, root), name, path)


def archive_race_results_insert(spark: SparkSession, root: str) -> DataFrame:
    """An empty fourteen-column archive with the race results appended by name."""
    lake = _reporting(spark, root)
    name = f"{lake.presentation_db}.{_unique('race_results_archive')}"
    return publishing.archive_insert(spark, _race_results(spark, root), name)


def season_results_temp_view(spark: SparkSession, root: str, season: int = 2020) -> DataFrame:
    """One season through a session-scoped view."""
    return publishing.season_via_temp_view(spark, _race_results(spark, root), _unique("v_race_results"), season)


def season_results_param_query(spark: SparkSession, root: str, season: int = 2019) -> DataFrame:
    """One season with the season bound as a query argument."""
    return publishing.season_via_param_query(spark, _race_results(spark, root), "race_results", season)


def season_results_global_view(spark: SparkSession, root: str, season: int = 2020) -> DataFrame:
    """One season through an application-wide view."""
    return publishing.season_via_global_view(
        spark, _race_results(spark, root), _unique("gv_race_results"), season
    )


def season_results_permanent_view(spark: SparkSession, root: str, season: int = 2000) -> DataFrame:
    """One season through a view stored in the catalog over the race_results table."""
    lake = _reporting(spark, root)
    view = f"{lake.presentation_db}.{_unique('pv_race_results')}"
    return publishing.season_permanent_view(spark, view, lake.presentation("race_results"), season)


# --- analytics over the delivered tables ------------------------------------------


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return _store(spark, root).table(name)


def lap_time_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.lap_time_summary(_t(spark, root, "lap_times"))


def fastest_laps_per_race(spark: SparkSession, root: str) -> DataFrame:
    return analytics.fastest_laps_per_race(_t(spark, root, "lap_times"))


def race_lap_leaders(spark: SparkSession, root: str) -> DataFrame:
    return analytics.race_lap_leaders(_t(spark, root, "lap_times"))


def pit_stop_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.pit_stop_summary(_t(spark, root, "pit_stops"))


def qualifying_vs_race(spark: SparkSession, root: str) -> DataFrame:
    return analytics.qualifying_vs_race(_t(spark, root, "results"), _t(spark, root, "qualifying"))


def qualifying_best_times(spark: SparkSession, root: str) -> DataFrame:
    return analytics.qualifying_best_times(_t(spark, root, "qualifying"))


def driver_career_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.driver_career_summary(_t(spark, root, "results"), _t(spark, root, "races"))


def lap_position_changes(spark: SparkSession, root: str) -> DataFrame:
    return analytics.lap_position_changes(_t(spark, root, "lap_times"))


def cumulative_points_progression(spark: SparkSession, root: str) -> DataFrame:
    return analytics.cumulative_points_progression(_t(spark, root, "results"), _t(spark, root, "races"))


def constructor_points_share(spark: SparkSession, root: str) -> DataFrame:
    return analytics.constructor_points_share(_t(spark, root, "results"), _t(spark, root, "races"))


def driver_points_by_circuit(spark: SparkSession, root: str) -> DataFrame:
    return analytics.driver_points_by_circuit(_t(spark, root, "results"), _t(spark, root, "races"))


def results_by_status(spark: SparkSession, root: str) -> DataFrame:
    return analytics.results_by_status(_t(spark, root, "results"), _t(spark, root, "races"))


def driver_standings_by_id(spark: SparkSession, root: str) -> DataFrame:
    return analytics.driver_standings_by_id(_t(spark, root, "results"), _t(spark, root, "races"))


def teammate_head_to_head(spark: SparkSession, root: str) -> DataFrame:
    return analytics.teammate_head_to_head(_t(spark, root, "results"), _t(spark, root, "races"))


def circuit_race_counts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.circuit_race_counts(_t(spark, root, "races"), _t(spark, root, "circuits"))


def races_awaiting_results(spark: SparkSession, root: str) -> DataFrame:
    return analytics.races_awaiting_results(_t(spark, root, "races"), _t(spark, root, "results"))


def driver_full_names(spark: SparkSession, root: str) -> DataFrame:
    return analytics.driver_full_names(_t(spark, root, "drivers"))


def race_start_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return analytics.race_start_timestamps(_t(spark, root, "races"))


def join_race_circuits(spark: SparkSession, root: str, file_date: str | None = None) -> DataFrame:
    store = _store(spark, root)
    file_date = file_date or _latest(store, "races")
    return analytics.join_race_circuits_for_delivery(store.table("races"), store.table("circuits"), file_date)


def delivery_race_ids(spark: SparkSession, root: str, file_date: str | None = None) -> DataFrame:
    store = _store(spark, root)
    return analytics.delivery_race_ids(store.table("results"), file_date or _latest(store))


def lap_time_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return analytics.lap_time_percentiles_approx(_t(spark, root, "lap_times"), _t(spark, root, "races"))


def distinct_drivers_per_season_approx(spark: SparkSession, root: str) -> DataFrame:
    return analytics.distinct_drivers_per_season_approx(_t(spark, root, "lap_times"), _t(spark, root, "races"))


def delivery_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.delivery_quality_report(_t(spark, root, "results"), _t(spark, root, "drivers"))


def orphan_results(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return quality.orphan_results(
        s.table("results"), s.table("races"), s.table("circuits"), s.table("drivers"), s.table("constructors")
    )


def results_lap_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return quality.results_lap_reconciliation(_t(spark, root, "results"), _t(spark, root, "lap_times"))


def redelivery_changes(spark: SparkSession, root: str) -> DataFrame:
    return quality.redelivery_changes(_t(spark, root, "results"))


def driver_dimension_history(spark: SparkSession, root: str) -> DataFrame:
    return quality.driver_dimension_history(_t(spark, root, "drivers"))


def lap_time_consistency(spark: SparkSession, root: str) -> DataFrame:
    """How evenly each driver lapped in each race."""
    return race_pace.lap_time_consistency(_t(spark, root, "lap_times"), _t(spark, root, "pit_stops"), _t(spark, root, "flag_periods"))


def stint_pace(spark: SparkSession, root: str) -> DataFrame:
    """Length, pace and slowdown of every driver's stints."""
    return race_pace.stint_pace(_t(spark, root, "lap_times"), _t(spark, root, "pit_stops"), _t(spark, root, "flag_periods"))


def race_gap_chart(spark: SparkSession, root: str) -> DataFrame:
    """Elapsed times, gaps and intervals of every lap."""
    return race_pace.race_gap_chart(_t(spark, root, "lap_times"))


def pit_stop_undercut(spark: SparkSession, root: str) -> DataFrame:
    """Pit stops that gained the place of the car ahead."""
    return race_pace.pit_stop_undercut(_t(spark, root, "lap_times"), _t(spark, root, "pit_stops"))


def pit_stop_lap_windows(spark: SparkSession, root: str) -> DataFrame:
    """When in each race drivers stopped."""
    return race_pace.pit_stop_lap_windows(_t(spark, root, "pit_stops"), _t(spark, root, "results"))


def circuit_lap_records(spark: SparkSession, root: str) -> DataFrame:
    """How each circuit's race lap record fell."""
    return race_pace.circuit_lap_records(_t(spark, root, "lap_times"), _t(spark, root, "races"))


def constructor_reliability(spark: SparkSession, root: str) -> DataFrame:
    """Teams' retirements against their starts, season by season."""
    return race_pace.constructor_reliability(_t(spark, root, "results"), _t(spark, root, "races"))


def safety_car_gains(spark: SparkSession, root: str) -> DataFrame:
    """Places won and lost over stops under a flag and over the others."""
    return race_pace.safety_car_gains(_t(spark, root, "pit_stops"), _t(spark, root, "lap_times"), _t(spark, root, "flag_periods"))


def fastest_lap_against_record(spark: SparkSession, root: str) -> DataFrame:
    """Each race's best lap against the circuit record of its day."""
    return race_pace.fastest_lap_against_record(_t(spark, root, "lap_times"), _t(spark, root, "races"))


def qualifying_session_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Gaps to the fastest time of every qualifying session."""
    return race_pace.qualifying_session_gaps(_t(spark, root, "qualifying"))


def lap_pace_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Phases of steady pace in every driver's race."""
    return pace_phases.lap_pace_shifts(_t(spark, root, "lap_times"))


def driver_car_effects(spark: SparkSession, root: str) -> DataFrame:
    """How much of the finishing order is due to each driver and to each season's cars."""
    return effects.driver_car_effects(_t(spark, root, "results"), _t(spark, root, "races"))


def driver_separation(spark: SparkSession, root: str) -> DataFrame:
    """Team-mate steps from the driver of least id to every other."""
    return driver_links.driver_separation(spark, _t(spark, root, "results"), new_workspace(spark, "separation"))


# --- championships ------------------------------------------------------------------


def season_points_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Points by season, team and driver with all subtotals."""
    return championship.season_points_rollup(_t(spark, root, "results"), _t(spark, root, "races"))


def title_decided_race(spark: SparkSession, root: str) -> DataFrame:
    """The race that decided each finished season."""
    return championship.title_decided_race(_t(spark, root, "results"), _t(spark, root, "races"))


def standings_from_changes(spark: SparkSession, root: str) -> DataFrame:
    """Whose season totals each results delivery changed."""
    return championship.standings_from_changes(spark, _t(spark, root, "results"), _t(spark, root, "races"), new_workspace(spark, "season-totals"))


# --- the driver master table --------------------------------------------------------


def _master(spark: SparkSession, root: str, one_pass: bool = True) -> driver_master.DriverMaster:
    """The driver master and its history, built once per application and root.

    Readers of the history use the one-pass build, which equals the daily replay.
    """
    key = f"{spark.sparkContext.applicationId}|{root}|{_store(spark, root).version('driver_updates')}"
    return driver_master.shared_driver_master(
        spark, _t(spark, root, "driver_updates"), key, new_workspace(spark, "driver-master"), one_pass
    )


def upsert_driver_updates(spark: SparkSession, root: str) -> DataFrame:
    """The driver master table after applying every day of the change feed as its own
    MERGE, in date order, each recorded as a version."""
    return _master(spark, root, one_pass=False).current(spark)


def driver_merge_history(spark: SparkSession, root: str) -> DataFrame:
    """Every row state of the driver master table with its validity versions."""
    return _master(spark, root).history(spark)


def drivers_as_of_version(
    spark: SparkSession, root: str, version: int = 1, master: driver_master.DriverMaster | None = None
) -> DataFrame:
    """The table as one version left it; ``master`` may be one whose history has expired in part."""
    return driver_master.as_of_version(spark, master or _master(spark, root), version)


def drivers_as_of_time(
    spark: SparkSession, root: str, ts: datetime = datetime(2024, 5, 3, 12, tzinfo=timezone.utc)
) -> DataFrame:
    return driver_master.as_of_time(spark, _master(spark, root), ts)


def driver_change_history(spark: SparkSession, root: str) -> DataFrame:
    return driver_master.change_history(spark, _master(spark, root))


def expired_driver_master(
    spark: SparkSession, root: str, retain_hours: float = 168, now: datetime | None = None
) -> driver_master.DriverMaster:
    """The driver master without old history; reading an expired version of it fails."""
    now = now or datetime.now(timezone.utc)
    return driver_master.expire(spark, _master(spark, root), retain_hours, now, new_workspace(spark, "driver-history"))


def expire_driver_history(
    spark: SparkSession, root: str, retain_hours: float = 168, now: datetime | None = None
) -> DataFrame:
    """History rows that survive expiry; the expired versions become unreadable."""
    return expired_driver_master(spark, root, retain_hours, now).history(spark)


def drivers_in_id_ranges(
    spark: SparkSession,
    root: str,
    day: date = date(2024, 5, 3),
    ranges: tuple[tuple[int, int], ...] = ((1, 5), (16, 20)),
) -> DataFrame:
    """One day's driver changes for inclusive id ranges, names upper-cased."""
    return driver_master.merge_source(_t(spark, root, "driver_updates"), day, list(ranges))


# --- expected-result SQL -----------------------------------------------------------------
# DuckDB statements over the raw tables that state what the jobs above return with
# their default parameters (latest delivery, LOAD_TIME, DATA_SOURCE).

_T = "TIMESTAMP '2024-05-01 00:00:00'"
_S = "'Ergast API'"
_START = analytics.RACE_START_SQL

_CURRENT_ALL = """
cur AS (
    SELECT r.* FROM results r
    JOIN (SELECT raceId, max(file_date) AS fd FROM results GROUP BY raceId) m
      ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.fd
)
"""

_PROCESSED_RESULTS = f"""
processed AS (
    SELECT resultId AS result_id, driverId AS driver_id, constructorId AS constructor_id,
           number, grid, position, positionText AS position_text, positionOrder AS position_order,
           points, laps, time, milliseconds, fastestLap AS fastest_lap, rank,
           fastestLapTime AS fastest_lap_time, fastestLapSpeed AS fastest_lap_speed,
           {_T} AS ingestion_date, {_S} AS data_source, file_date, raceId AS race_id
    FROM cur
)
"""

INGEST_RESULTS_SQL = f"WITH {_CURRENT_ALL}, {_PROCESSED_RESULTS} SELECT * FROM processed"

RESCORE_TOP_TEN_21_SQL = f"""
WITH {_CURRENT_ALL}, {_PROCESSED_RESULTS}
SELECT * REPLACE (CASE WHEN position <= 10 THEN (21 - position)::FLOAT ELSE points END AS points) FROM processed
"""

RESCORE_TOP_TEN_30_SQL = f"""
WITH {_CURRENT_ALL}, {_PROCESSED_RESULTS}
SELECT * REPLACE (CASE WHEN position <= 10 THEN (30 - position)::FLOAT ELSE points END AS points) FROM processed
"""

DELETE_RESULTS_BEYOND_TENTH_SQL = f"""
WITH {_CURRENT_ALL}, {_PROCESSED_RESULTS}
SELECT * FROM processed WHERE NOT coalesce(position > 10, false)
"""

DELETE_POINTLESS_RESULTS_SQL = f"""
WITH {_CURRENT_ALL}, {_PROCESSED_RESULTS}
SELECT * FROM processed WHERE NOT coalesce(points = 0, false)
"""

RESULTS_POSITION_AT_MOST_10_SQL = f"""
WITH {_CURRENT_ALL}, {_PROCESSED_RESULTS}
SELECT * FROM processed WHERE position <= 10
"""

RESULTS_PARTITION_PROFILE_SQL = f"""
WITH {_CURRENT_ALL}
SELECT raceId AS race_id, count(*) AS row_count FROM cur GROUP BY raceId
"""

RESULTS_ROWS_PER_RACE_SQL = """
SELECT raceId AS race_id, count(*) AS row_count FROM results
WHERE file_date = (SELECT max(file_date) FROM results)
GROUP BY raceId
"""

_LATEST = "file_date = (SELECT max(file_date) FROM {t})"

INGEST_CIRCUITS_SQL = f"""
SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country AS race_country,
       lat AS latitude, lng AS longitude, alt AS altitude, {_S} AS data_source, file_date,
       {_T} AS ingestion_date
FROM circuits WHERE {_LATEST.format(t="circuits")}
"""

INGEST_RACES_SQL = f"""
SELECT raceId AS race_id, round, circuitId AS circuit_id, name, {_T} AS ingestion_date,
       {_START.format(d="date", t="time")} AS race_timestamp, {_S} AS data_source, file_date,
       year AS race_year
FROM races WHERE {_LATEST.format(t="races")}
"""

INGEST_CONSTRUCTORS_SQL = f"""
SELECT constructorId AS constructor_id, constructorRef AS constructor_ref, name, nationality,
       {_T} AS ingestion_date, {_S} AS data_source, file_date
FROM constructors WHERE {_LATEST.format(t="constructors")}
"""

INGEST_DRIVERS_SQL = f"""
SELECT driverId AS driver_id, driverRef AS driver_ref, number, code,
       name.forename || ' ' || name.surname AS name, dob, nationality,
       {_T} AS ingestion_date, {_S} AS data_source, file_date
FROM drivers WHERE {_LATEST.format(t="drivers")}
"""

INGEST_PIT_STOPS_SQL = f"""
SELECT raceId AS race_id, driverId AS driver_id, stop, lap, time, duration, milliseconds,
       {_T} AS ingestion_date, {_S} AS data_source
FROM pit_stops
"""

INGEST_LAP_TIMES_SQL = f"""
SELECT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds,
       {_T} AS ingestion_date, {_S} AS data_source
FROM lap_times
"""

INGEST_QUALIFYING_SQL = f"""
SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
       number, position, q1, q2, q3, {_T} AS ingestion_date, {_S} AS data_source
FROM qualifying
"""

INGEST_DELIVERY_SQL = """
WITH d AS (SELECT max(file_date) AS fd FROM results)
SELECT 'circuits' AS table_name, count(*) AS rows_loaded FROM circuits WHERE file_date = (SELECT fd FROM d)
UNION ALL SELECT 'races', count(*) FROM races WHERE file_date = (SELECT fd FROM d)
UNION ALL SELECT 'constructors', count(*) FROM constructors WHERE file_date = (SELECT fd FROM d)
UNION ALL SELECT 'drivers', count(*) FROM drivers WHERE file_date = (SELECT fd FROM d)
UNION ALL SELECT 'results', count(*) FROM results WHERE file_date = (SELECT fd FROM d)
UNION ALL SELECT 'pit_stops', count(*) FROM pit_stops
UNION ALL SELECT 'lap_times', count(*) FROM lap_times
UNION ALL SELECT 'qualifying', count(*) FROM qualifying
"""

_RACE_RESULTS_COLUMNS = f"""
    r.year AS race_year, r.name AS race_name, {_START.format(d="r.date", t="r.time")} AS race_date,
    c.location AS circuit_location, d.name.forename || ' ' || d.name.surname AS driver_name,
    d.number AS driver_number, d.nationality AS driver_nationality, t.name AS team,
    res.grid, res.fastestLap AS fastest_lap, res.time AS race_time, res.points, res.position,
    res.file_date, {_T} AS created_date, res.raceId AS race_id
"""

RACE_RESULTS_REBUILT_SQL = f"""
WITH per_delivery AS (
    SELECT {_RACE_RESULTS_COLUMNS}
    FROM results res
    JOIN races r ON res.raceId = r.raceId AND r.file_date = res.file_date
    JOIN circuits c ON r.circuitId = c.circuitId AND c.file_date = res.file_date
    JOIN drivers d ON res.driverId = d.driverId AND d.file_date = res.file_date
    JOIN constructors t ON res.constructorId = t.constructorId AND t.file_date = res.file_date
),
last AS (SELECT race_id, max(file_date) AS fd FROM per_delivery GROUP BY race_id)
SELECT p.* FROM per_delivery p JOIN last ON p.race_id = last.race_id AND p.file_date = last.fd
"""

RACE_RESULTS_ALL_SQL = f"""
WITH {_CURRENT_ALL}
SELECT {_RACE_RESULTS_COLUMNS}
FROM cur res
JOIN (SELECT * FROM races WHERE {_LATEST.format(t="races")}) r ON res.raceId = r.raceId
JOIN (SELECT * FROM circuits WHERE {_LATEST.format(t="circuits")}) c ON r.circuitId = c.circuitId
JOIN (SELECT * FROM drivers WHERE {_LATEST.format(t="drivers")}) d ON res.driverId = d.driverId
JOIN (SELECT * FROM constructors WHERE {_LATEST.format(t="constructors")}) t ON res.constructorId = t.constructorId
"""

RACE_RESULTS_FOR_LATEST_DELIVERY_SQL = f"""
WITH dd AS (SELECT max(file_date) AS fd FROM results)
SELECT {_RACE_RESULTS_COLUMNS}
FROM results res
JOIN races r ON res.raceId = r.raceId AND r.file_date = res.file_date
JOIN circuits c ON r.circuitId = c.circuitId AND c.file_date = res.file_date
JOIN drivers d ON res.driverId = d.driverId AND d.file_date = res.file_date
JOIN constructors t ON res.constructorId = t.constructorId AND t.file_date = res.file_date
WHERE res.file_date = (SELECT fd FROM dd)
"""

DRIVER_STANDINGS_SQL = f"""
WITH rr AS ({RACE_RESULTS_REBUILT_SQL}),
t AS (
    SELECT race_year, driver_name, driver_nationality, team, sum(points::DOUBLE) AS total_points,
           count(*) FILTER (WHERE position = 1) AS wins
    FROM rr GROUP BY race_year, driver_name, driver_nationality, team
)
SELECT *, (rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC))::INTEGER AS rank
FROM t
"""

CONSTRUCTOR_STANDINGS_SQL = f"""
WITH rr AS ({RACE_RESULTS_REBUILT_SQL}),
t AS (
    SELECT race_year, team, sum(points::DOUBLE) AS total_points,
           count(*) FILTER (WHERE position = 1) AS wins
    FROM rr GROUP BY race_year, team
)
SELECT *, (rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC))::INTEGER AS rank
FROM t
"""

SEASON_2020_STANDINGS_BY_WINS_SQL = f"""
SELECT * FROM ({DRIVER_STANDINGS_SQL}) WHERE race_year = 2020 ORDER BY wins DESC
"""

RACE_RESULTS_ROW_COUNT_SQL = f"SELECT count(*) AS row_count FROM ({RACE_RESULTS_REBUILT_SQL})"

RACE_RESULTS_2020_SQL = f"SELECT * FROM ({RACE_RESULTS_REBUILT_SQL}) WHERE race_year = 2020"
RACE_RESULTS_2019_SQL = f"SELECT * FROM ({RACE_RESULTS_REBUILT_SQL}) WHERE race_year = 2019"
RACE_RESULTS_2000_SQL = f"SELECT * FROM ({RACE_RESULTS_REBUILT_SQL}) WHERE race_year = 2000"

RACE_RESULTS_ARCHIVE_SQL = f"""
SELECT race_year, race_name, race_date, circuit_location, driver_name, driver_number,
       driver_nationality, team, grid, fastest_lap, race_time, points, position, created_date
FROM ({RACE_RESULTS_REBUILT_SQL})
"""


# --- ratings and the finishing-order model ------------------------------------------


def driver_elo_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise (Elo) rating per driver, updated race after race in date order."""
    from .plans import ratings

    return ratings.elo_ratings(_t(spark, root, "results"), _t(spark, root, "races"))


def driver_head_to_head_rank(spark: SparkSession, root: str) -> DataFrame:
    """Link-analysis score over the graph of who finished ahead of whom."""
    from .plans import ratings

    return ratings.head_to_head_rank(_t(spark, root, "results"))


def finishing_position_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted finishing order for the last two seasons, trained on earlier ones."""
    from .plans import model

    feats = model.finishing_features(_t(spark, root, "results"), _t(spark, root, "races"), _t(spark, root, "qualifying"))
    return model.train_and_predict(feats, new_workspace(spark, "finishing-model"))
