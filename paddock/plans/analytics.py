"""Race analytics over the delivered tables.

Each function takes raw DataFrames (camel-case columns, every delivery) and returns
a DataFrame; nothing is collected. "Current results" are the rows of the latest
delivery holding each race (``operators.snapshots.current_results``); the race
calendar and other dimensions come from their latest delivery.

Aggregations group first and rank or window afterwards, so windows run over one
row per driver or team rather than one per lap; per-race maxima and minima are
joined back instead of computed with a window, so a race holding a large share of
all rows is spread over many tasks rather than buffered in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import full_name, lap_time_ms
from ..operators.aggregates import rank_within
from ..operators.snapshots import current_results, latest_snapshot
from .ingest import race_start


def _races_latest(races: DataFrame) -> DataFrame:
    return latest_snapshot(races).select(
        "raceId",
        F.col("year").alias("race_year"),
        "round",
        "circuitId",
        "date",
        "time",
        "name",
    )


def current_with_season(results: DataFrame, races: DataFrame, distinct: bool = True) -> DataFrame:
    """Current results joined to the latest calendar; NULL or unknown races drop."""
    cur = current_results(results)
    if distinct:
        cur = cur.distinct()
    return cur.join(_races_latest(races).drop("time", "name", "round"), "raceId", "inner")


# --- laps -----------------------------------------------------------------------


def distinct_by_driver(rows: DataFrame) -> DataFrame:
    """Rows without exact repeats, dealt out by race and driver.

    Both the removal of repeats and a later grouping by race and driver use this one shuffle.
    """
    return rows.repartition("raceId", "driverId").distinct()


def lap_time_summary(lap_times: DataFrame) -> DataFrame:
    """Per race and driver: laps, best, mean and total lap time (exact repeats once)."""
    return (
        distinct_by_driver(lap_times)
        .groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"))
        .agg(
            F.count(F.lit(1)).alias("laps"),
            F.min("milliseconds").alias("best_ms"),
            F.avg(F.col("milliseconds").cast("double")).alias("mean_ms"),
            F.sum(F.col("milliseconds").cast("bigint")).alias("total_ms"),
        )
    )


def fastest_laps_per_race(lap_times: DataFrame) -> DataFrame:
    """Every lap that set its race's fastest time; ties all appear."""
    best = lap_times.groupBy(F.col("raceId").alias("_race")).agg(F.min("milliseconds").alias("_best"))
    # Repeats are removed among the few laps that are left.
    hit = lap_times.join(
        best, (F.col("raceId") == F.col("_race")) & (F.col("milliseconds") == F.col("_best")), "inner"
    ).distinct()
    return hit.select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "lap",
        "milliseconds",
        F.col("time").alias("lap_time"),
    )


def race_lap_leaders(lap_times: DataFrame) -> DataFrame:
    """Laps each driver led per race (position 1 at the end of the lap)."""
    return (
        lap_times.distinct()
        .where(F.col("position") == 1)
        .groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"))
        .agg(F.count(F.lit(1)).alias("laps_led"))
    )


def lap_position_changes(lap_times: DataFrame) -> DataFrame:
    """Places gained and lost from each lap to the next, per race and driver.

    Only consecutive lap numbers with both positions known form a pair. The window
    and the aggregate share the (race, driver) partitioning, so one shuffle serves
    both.
    """
    laps = distinct_by_driver(lap_times)
    w = Window.partitionBy("raceId", "driverId").orderBy("lap")
    step = laps.select(
        "raceId",
        "driverId",
        F.when(
            (F.lead("lap").over(w) == F.col("lap") + 1),
            F.col("position") - F.lead("position").over(w),
        ).alias("delta"),
    )
    return step.groupBy(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")
    ).agg(
        F.coalesce(F.sum(F.when(F.col("delta") > 0, F.col("delta"))), F.lit(0))
        .cast("bigint")
        .alias("places_gained"),
        F.coalesce(F.sum(F.when(F.col("delta") < 0, -F.col("delta"))), F.lit(0))
        .cast("bigint")
        .alias("places_lost"),
    )


def lap_time_percentiles_approx(lap_times: DataFrame, races: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th-percentile lap time per circuit.

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges the
    partial sketches, so no circuit's laps are gathered in one place; the relative
    rank error is about ``1 / accuracy``.
    """
    laps = lap_times.where(F.col("milliseconds").isNotNull()).distinct()
    r = _races_latest(races).select("raceId", "circuitId")
    joined = laps.join(r, "raceId", "inner")
    return joined.groupBy(F.col("circuitId").alias("circuit_id")).agg(
        F.count(F.lit(1)).alias("laps"),
        F.percentile_approx("milliseconds", 0.5, accuracy).cast("int").alias("p50_ms"),
        F.percentile_approx("milliseconds", 0.9, accuracy).cast("int").alias("p90_ms"),
    )


def distinct_drivers_per_season_approx(lap_times: DataFrame, races: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct drivers with a lap in each season (HyperLogLog++)."""
    r = _races_latest(races).select("raceId", "race_year")
    joined = lap_times.select("raceId", "driverId").join(r, "raceId", "inner")
    return joined.groupBy("race_year").agg(
        F.approx_count_distinct("driverId", rsd).cast("bigint").alias("drivers")
    )


# --- pit stops and qualifying ----------------------------------------------------


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    """Stops, total and longest stop time per race and driver (exact repeats once)."""
    return (
        distinct_by_driver(pit_stops)
        .groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"))
        .agg(
            F.countDistinct("stop").alias("stops"),
            F.sum(F.col("milliseconds").cast("bigint")).alias("total_ms"),
            F.max("milliseconds").alias("longest_ms"),
            F.max_by("duration", "milliseconds").alias("longest_duration"),
        )
    )


def qualifying_best_times(qualifying: DataFrame) -> DataFrame:
    """The three session times in milliseconds and the best of them."""
    q = qualifying.select(
        F.col("qualifyId").alias("qualify_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        lap_time_ms("q1").alias("q1_ms"),
        lap_time_ms("q2").alias("q2_ms"),
        lap_time_ms("q3").alias("q3_ms"),
    )
    return q.withColumn("best_ms", F.least("q1_ms", "q2_ms", "q3_ms"))


def qualifying_vs_race(results: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Qualifying place, grid slot and finishing order, with places gained."""
    cur = current_results(results).distinct().where(F.col("raceId").isNotNull())
    q = qualifying.select(
        F.col("raceId").alias("_qr"), F.col("driverId").alias("_qd"), F.col("position").alias("quali_position")
    )
    joined = cur.join(
        q, (F.col("raceId") == F.col("_qr")) & (F.col("driverId") == F.col("_qd")), "left"
    )
    return joined.select(
        F.col("resultId").alias("result_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "quali_position",
        "grid",
        F.col("positionOrder").alias("position_order"),
        F.when(F.col("grid") > 0, F.col("grid") - F.col("positionOrder")).alias("places_gained"),
    )


# --- drivers, teams and seasons --------------------------------------------------


def driver_career_summary(results: DataFrame, races: DataFrame) -> DataFrame:
    """Starts, wins, podiums, points and first and last season per driver."""
    cur = current_with_season(results, races)
    return cur.groupBy(F.col("driverId").alias("driver_id")).agg(
        F.count(F.lit(1)).alias("starts"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.count_if(F.col("position") <= 3).alias("podiums"),
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.min("race_year").alias("first_season"),
        F.max("race_year").alias("last_season"),
    )


def cumulative_points_progression(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each driver's running points total through the season, race by race.

    Races order by date (undated last), then race id. A window holds one driver's races of
    one season.
    """
    cur = current_results(results).distinct()
    per_race = (
        cur.join(_races_latest(races), "raceId", "inner")
        .groupBy("raceId", "driverId", "race_year", "round", "date")
        .agg(F.sum(F.coalesce(F.col("points").cast("double"), F.lit(0.0))).alias("points"))
    )
    so_far = (
        Window.partitionBy("driverId", "race_year")
        .orderBy(F.col("date").asc_nulls_last(), "raceId")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per_race.select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "race_year",
        "round",
        "points",
        F.sum("points").over(so_far).alias("cumulative_points"),
    )


def constructor_points_share(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each team's share of all points scored in its season."""
    cur = current_with_season(results, races)
    team = cur.groupBy("race_year", F.col("constructorId").alias("constructor_id")).agg(
        F.sum(F.coalesce(F.col("points").cast("double"), F.lit(0.0))).alias("team_points")
    )
    season_total = F.sum("team_points").over(Window.partitionBy("race_year"))
    return team.select(
        "race_year",
        "constructor_id",
        "team_points",
        F.when(season_total != 0, F.col("team_points") / season_total).alias("share"),
    )


def driver_standings_by_id(results: DataFrame, races: DataFrame) -> DataFrame:
    """Season standings keyed by driver id; exact repeats count each time."""
    cur = current_with_season(results, races, distinct=False)
    totals = cur.groupBy("race_year", F.col("driverId").alias("driver_id")).agg(
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    )
    return rank_within(
        totals,
        ["race_year"],
        [F.col("total_points").desc_nulls_last(), F.col("wins").desc_nulls_last()],
    )


def teammate_head_to_head(results: DataFrame, races: DataFrame) -> DataFrame:
    """For each season, team and pair of its drivers: races together and who was ahead.

    A driver's place in a race is the smallest positionOrder of their rows there.
    Pairs come from an equi-join on (race, team), so the work is proportional to
    the pairs that exist, team by team and race by race.
    """
    cur = (
        current_results(results)
        .distinct()
        .where(F.col("raceId").isNotNull() & F.col("constructorId").isNotNull())
        .join(_races_latest(races).select("raceId", "race_year"), "raceId", "inner")
    )
    place = cur.groupBy("raceId", "driverId").agg(F.min("positionOrder").alias("place"))
    member = cur.select("race_year", "raceId", "constructorId", "driverId").distinct().join(
        place, ["raceId", "driverId"], "inner"
    )
    a = member.select(
        "race_year", "raceId", "constructorId", F.col("driverId").alias("driver_a"), F.col("place").alias("pa")
    )
    b = member.select(
        F.col("raceId").alias("_r"),
        F.col("constructorId").alias("_c"),
        F.col("driverId").alias("driver_b"),
        F.col("place").alias("pb"),
    )
    pairs = a.join(
        b,
        (F.col("raceId") == F.col("_r"))
        & (F.col("constructorId") == F.col("_c"))
        & (F.col("driver_a") < F.col("driver_b")),
        "inner",
    )
    return pairs.groupBy(
        "race_year", F.col("constructorId").alias("constructor_id"), "driver_a", "driver_b"
    ).agg(
        # Members are distinct per (race, team, driver), so each pair row is one race.
        F.count(F.lit(1)).alias("races_together"),
        F.count_if(F.col("pa") < F.col("pb")).alias("a_ahead"),
        F.count_if(F.col("pb") < F.col("pa")).alias("b_ahead"),
    )


def circuit_race_counts(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Races per circuit and season in the latest calendar, with the circuit's name."""
    counts = latest_snapshot(races).groupBy(
        F.col("circuitId").alias("circuit_id"), F.col("year").alias("race_year")
    ).agg(F.count(F.lit(1)).alias("races"))
    names = latest_snapshot(circuits).select(
        F.col("circuitId").alias("circuit_id"), F.col("name").alias("circuit_name")
    )
    return counts.join(names, "circuit_id", "left").select(
        "circuit_id", "race_year", "circuit_name", "races"
    )


def races_awaiting_results(races: DataFrame, results: DataFrame) -> DataFrame:
    """Races run before the latest calendar's delivery date that have no result yet."""
    latest = latest_snapshot(races)
    run = latest.where(F.col("date").isNotNull() & (F.col("date") < F.to_date("file_date")))
    awaiting = run.join(results.select(F.col("raceId").alias("_rid")), F.col("raceId") == F.col("_rid"), "left_anti")
    return awaiting.select(
        F.col("raceId").alias("race_id"),
        F.col("year").alias("race_year"),
        F.col("date").alias("race_date"),
        F.col("name").alias("race_name"),
    )


def driver_full_names(drivers: DataFrame) -> DataFrame:
    """Forename, surname and display name of every driver in the latest delivery."""
    return latest_snapshot(drivers).select(
        F.col("driverId").alias("driver_id"),
        F.col("name.forename").alias("forename"),
        F.col("name.surname").alias("surname"),
        full_name("name.forename", "name.surname").alias("driver_name"),
    )


def race_start_timestamps(races: DataFrame) -> DataFrame:
    """Each race's date, start-time text and combined start timestamp (UTC)."""
    return latest_snapshot(races).select(
        F.col("raceId").alias("race_id"),
        F.col("date").alias("race_date"),
        F.col("time").alias("race_time"),
        race_start().alias("race_timestamp"),
    )


def join_race_circuits_for_delivery(races: DataFrame, circuits: DataFrame, file_date: str) -> DataFrame:
    """One delivery's calendar with each race's circuit location."""
    r = races.where(F.col("file_date") == F.lit(file_date))
    c = circuits.where(F.col("file_date") == F.lit(file_date)).select(
        F.col("circuitId").alias("_cid"), F.col("location").alias("circuit_location")
    )
    return r.join(c, F.col("circuitId") == F.col("_cid"), "inner").select(
        F.col("raceId").alias("race_id"),
        F.col("year").alias("race_year"),
        F.col("name").alias("race_name"),
        race_start().alias("race_date"),
        "circuit_location",
    )


def delivery_race_ids(results: DataFrame, file_date: str) -> DataFrame:
    """The races (partitions) one results delivery touches; NULL as one value."""
    return (
        results.where(F.col("file_date") == F.lit(file_date))
        .select(F.col("raceId").alias("race_id"))
        .distinct()
    )


def driver_points_by_circuit(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per driver and circuit over all current results: starts, wins, best finish and
    points (NULL points count as 0), to compare circuit specialists."""
    cur = current_with_season(results, races)
    return cur.groupBy(F.col("driverId").alias("driver_id"), F.col("circuitId").alias("circuit_id")).agg(
        F.count(F.lit(1)).alias("starts"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.min("positionOrder").alias("best_finish"),
        F.sum(F.coalesce(F.col("points").cast("double"), F.lit(0.0))).alias("total_points"),
    )


def results_by_status(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season and status code over current results: starts, classified finishes
    (a known position) and retirements (position text ``R``)."""
    cur = current_with_season(results, races)
    return cur.groupBy("race_year", F.col("statusId").alias("status_id")).agg(
        F.count(F.lit(1)).alias("starts"),
        F.count_if(F.col("position").isNotNull()).alias("classified"),
        F.count_if(F.col("positionText") == "R").alias("retired"),
    )


# --- expected-result SQL -----------------------------------------------------------------
# DuckDB statements over the raw tables (registered as views under their dataset
# names) that state what each job above returns; the tests compare the two.

CURRENT_RESULTS_CTE = """
cur_all AS (
    SELECT r.* FROM results r
    JOIN (SELECT raceId, max(file_date) AS fd FROM results GROUP BY raceId) m
      ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.fd
),
cur AS (SELECT DISTINCT * FROM cur_all),
rl AS (SELECT * FROM races WHERE file_date = (SELECT max(file_date) FROM races))
"""

LAP_TIME_SUMMARY_SQL = """
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS laps,
       min(milliseconds) AS best_ms, avg(milliseconds::DOUBLE) AS mean_ms,
       sum(milliseconds)::BIGINT AS total_ms
FROM (SELECT DISTINCT * FROM lap_times)
GROUP BY raceId, driverId
"""

FASTEST_LAPS_PER_RACE_SQL = """
WITH l AS (SELECT DISTINCT * FROM lap_times)
SELECT l.raceId AS race_id, l.driverId AS driver_id, l.lap, l.milliseconds, l.time AS lap_time
FROM l JOIN (SELECT raceId, min(milliseconds) AS m FROM l GROUP BY raceId) b
  ON l.raceId = b.raceId AND l.milliseconds = b.m
"""

RACE_LAP_LEADERS_SQL = """
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS laps_led
FROM (SELECT DISTINCT * FROM lap_times) WHERE position = 1
GROUP BY raceId, driverId
"""

LAP_POSITION_CHANGES_SQL = """
WITH l AS (SELECT DISTINCT * FROM lap_times),
d AS (
    SELECT a.raceId, a.driverId, a.position - b.position AS delta
    FROM l a JOIN l b ON a.raceId = b.raceId AND a.driverId = b.driverId AND b.lap = a.lap + 1
    WHERE a.position IS NOT NULL AND b.position IS NOT NULL
),
k AS (SELECT DISTINCT raceId, driverId FROM l)
SELECT k.raceId AS race_id, k.driverId AS driver_id,
       coalesce(sum(CASE WHEN d.delta > 0 THEN d.delta END), 0)::BIGINT AS places_gained,
       coalesce(sum(CASE WHEN d.delta < 0 THEN -d.delta END), 0)::BIGINT AS places_lost
FROM k LEFT JOIN d ON k.raceId = d.raceId AND k.driverId = d.driverId
GROUP BY k.raceId, k.driverId
"""

PIT_STOP_SUMMARY_SQL = """
SELECT raceId AS race_id, driverId AS driver_id, count(DISTINCT stop) AS stops,
       sum(milliseconds)::BIGINT AS total_ms, max(milliseconds) AS longest_ms,
       arg_max(duration, milliseconds) AS longest_duration
FROM (SELECT DISTINCT * FROM pit_stops)
GROUP BY raceId, driverId
"""

_LAP_MS = (
    "CASE WHEN regexp_matches({c}, '^[0-9]+:[0-9]{{2}}[.][0-9]{{3}}$') THEN TRY_CAST("
    "TRY_CAST(regexp_extract({c}, '^([0-9]+):', 1) AS BIGINT) * 60000"
    " + TRY_CAST(regexp_extract({c}, ':([0-9]{{2}})[.]', 1) AS BIGINT) * 1000"
    " + TRY_CAST(regexp_extract({c}, '[.]([0-9]{{3}})$', 1) AS BIGINT) AS INTEGER) END"
)

QUALIFYING_BEST_TIMES_SQL = f"""
WITH q AS (
    SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id,
           {_LAP_MS.format(c="q1")} AS q1_ms,
           {_LAP_MS.format(c="q2")} AS q2_ms,
           {_LAP_MS.format(c="q3")} AS q3_ms
    FROM qualifying
)
SELECT *, least(q1_ms, q2_ms, q3_ms) AS best_ms FROM q
"""

QUALIFYING_VS_RACE_SQL = f"""
WITH {CURRENT_RESULTS_CTE}
SELECT c.resultId AS result_id, c.raceId AS race_id, c.driverId AS driver_id,
       q.position AS quali_position, c.grid, c.positionOrder AS position_order,
       CASE WHEN c.grid > 0 THEN c.grid - c.positionOrder END AS places_gained
FROM cur c LEFT JOIN qualifying q ON c.raceId = q.raceId AND c.driverId = q.driverId
WHERE c.raceId IS NOT NULL
"""

DRIVER_CAREER_SUMMARY_SQL = f"""
WITH {CURRENT_RESULTS_CTE}
SELECT c.driverId AS driver_id, count(*) AS starts,
       count(*) FILTER (WHERE c.position = 1) AS wins,
       count(*) FILTER (WHERE c.position <= 3) AS podiums,
       sum(c.points::DOUBLE) AS total_points,
       min(rl.year) AS first_season, max(rl.year) AS last_season
FROM cur c JOIN rl ON c.raceId = rl.raceId
GROUP BY c.driverId
"""

CUMULATIVE_POINTS_PROGRESSION_SQL = f"""
WITH {CURRENT_RESULTS_CTE},
pr AS (
    SELECT c.raceId, c.driverId, rl.year AS race_year, rl.round, rl.date,
           sum(coalesce(c.points::DOUBLE, 0)) AS points
    FROM cur c JOIN rl ON c.raceId = rl.raceId
    GROUP BY c.raceId, c.driverId, rl.year, rl.round, rl.date
)
SELECT raceId AS race_id, driverId AS driver_id, race_year, round, points,
       sum(points) OVER (PARTITION BY driverId, race_year ORDER BY date ASC NULLS LAST, raceId
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points
FROM pr
"""

CONSTRUCTOR_POINTS_SHARE_SQL = f"""
WITH {CURRENT_RESULTS_CTE},
t AS (
    SELECT rl.year AS race_year, c.constructorId AS constructor_id,
           sum(coalesce(c.points::DOUBLE, 0)) AS team_points
    FROM cur c JOIN rl ON c.raceId = rl.raceId
    GROUP BY rl.year, c.constructorId
)
SELECT race_year, constructor_id, team_points,
       CASE WHEN sum(team_points) OVER (PARTITION BY race_year) <> 0
            THEN team_points / sum(team_points) OVER (PARTITION BY race_year) END AS share
FROM t
"""

DRIVER_STANDINGS_BY_ID_SQL = f"""
WITH {CURRENT_RESULTS_CTE},
t AS (
    SELECT rl.year AS race_year, c.driverId AS driver_id,
           sum(c.points::DOUBLE) AS total_points,
           count(*) FILTER (WHERE c.position = 1) AS wins
    FROM cur_all c JOIN rl ON c.raceId = rl.raceId
    GROUP BY rl.year, c.driverId
)
SELECT race_year, driver_id, total_points, wins,
       (rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC))::INTEGER AS rank
FROM t
"""

TEAMMATE_HEAD_TO_HEAD_SQL = f"""
WITH {CURRENT_RESULTS_CTE},
c2 AS (
    SELECT c.*, rl.year FROM cur c JOIN rl ON c.raceId = rl.raceId
    WHERE c.constructorId IS NOT NULL
),
place AS (SELECT raceId, driverId, min(positionOrder) AS p FROM c2 GROUP BY raceId, driverId),
mem AS (SELECT DISTINCT year, raceId, constructorId, driverId FROM c2)
SELECT a.year AS race_year, a.constructorId AS constructor_id, a.driverId AS driver_a, b.driverId AS driver_b,
       count(*) AS races_together,
       count(*) FILTER (WHERE pa.p < pb.p) AS a_ahead,
       count(*) FILTER (WHERE pb.p < pa.p) AS b_ahead
FROM mem a
JOIN mem b ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId < b.driverId
JOIN place pa ON pa.raceId = a.raceId AND pa.driverId = a.driverId
JOIN place pb ON pb.raceId = b.raceId AND pb.driverId = b.driverId
GROUP BY a.year, a.constructorId, a.driverId, b.driverId
"""

CIRCUIT_RACE_COUNTS_SQL = """
WITH rl AS (SELECT * FROM races WHERE file_date = (SELECT max(file_date) FROM races)),
cl AS (SELECT * FROM circuits WHERE file_date = (SELECT max(file_date) FROM circuits))
SELECT r.circuitId AS circuit_id, r.year AS race_year, cl.name AS circuit_name, count(*) AS races
FROM rl r LEFT JOIN cl ON r.circuitId = cl.circuitId
GROUP BY r.circuitId, r.year, cl.name
"""

RACES_AWAITING_RESULTS_SQL = """
WITH rl AS (SELECT * FROM races WHERE file_date = (SELECT max(file_date) FROM races))
SELECT raceId AS race_id, year AS race_year, date AS race_date, name AS race_name
FROM rl
WHERE date IS NOT NULL AND date < CAST(file_date AS DATE)
  AND NOT EXISTS (SELECT 1 FROM results r WHERE r.raceId = rl.raceId)
"""

DRIVER_FULL_NAMES_SQL = """
SELECT driverId AS driver_id, name.forename AS forename, name.surname AS surname,
       name.forename || ' ' || name.surname AS driver_name
FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers)
"""

RACE_START_SQL = (
    "CASE WHEN {d} IS NOT NULL AND regexp_matches({t}, '^[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')"
    " AND TRY_CAST(substr({t}, 1, 2) AS INTEGER) < 24"
    " AND TRY_CAST(substr({t}, 4, 2) AS INTEGER) < 60"
    " AND TRY_CAST(substr({t}, 7, 2) AS INTEGER) < 60"
    " THEN {d} + TRY_CAST({t} AS TIME) END"
)

RACE_START_TIMESTAMPS_SQL = f"""
SELECT raceId AS race_id, date AS race_date, time AS race_time,
       {RACE_START_SQL.format(d="date", t="time")} AS race_timestamp
FROM races WHERE file_date = (SELECT max(file_date) FROM races)
"""

JOIN_RACE_CIRCUITS_SQL = f"""
WITH d AS (SELECT max(file_date) AS fd FROM races)
SELECT r.raceId AS race_id, r.year AS race_year, r.name AS race_name,
       {RACE_START_SQL.format(d="r.date", t="r.time")} AS race_date,
       c.location AS circuit_location
FROM races r JOIN circuits c ON r.circuitId = c.circuitId AND c.file_date = r.file_date
WHERE r.file_date = (SELECT fd FROM d)
"""

DELIVERY_RACE_IDS_SQL = """
SELECT DISTINCT raceId AS race_id FROM results
WHERE file_date = (SELECT max(file_date) FROM results)
"""

DRIVER_POINTS_BY_CIRCUIT_SQL = f"""
WITH {CURRENT_RESULTS_CTE}
SELECT c.driverId AS driver_id, rl.circuitId AS circuit_id, count(*) AS starts,
       count(*) FILTER (WHERE c.position = 1) AS wins, min(c.positionOrder) AS best_finish,
       sum(coalesce(c.points::DOUBLE, 0)) AS total_points
FROM cur c JOIN rl ON c.raceId = rl.raceId
GROUP BY c.driverId, rl.circuitId
"""

RESULTS_BY_STATUS_SQL = f"""
WITH {CURRENT_RESULTS_CTE}
SELECT rl.year AS race_year, c.statusId AS status_id, count(*) AS starts,
       count(*) FILTER (WHERE c.position IS NOT NULL) AS classified,
       count(*) FILTER (WHERE c.positionText = 'R') AS retired
FROM cur c JOIN rl ON c.raceId = rl.raceId
GROUP BY rl.year, c.statusId
"""
