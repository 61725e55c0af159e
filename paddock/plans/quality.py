"""Data-quality and change reports over the delivered tables.

These reports explain what the loads do with imperfect deliveries: rows the
reporting join drops, repeated rows, redelivered races and how they changed,
disagreements between results and lap times, and the history of a dimension that
arrives as repeated snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.snapshots import current_results, latest_snapshot


def delivery_quality_report(results: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per results delivery: rows, exact repeats, missing race keys, unknown drivers
    and races that an earlier delivery already carried."""
    base = results.groupBy("file_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("raceId").isNull()).alias("null_race_rows"),
    )
    distinct_rows = results.distinct().groupBy("file_date").agg(F.count(F.lit(1)).alias("_distinct"))
    known = drivers.select(F.col("driverId").alias("_d"), F.col("file_date").alias("_f")).distinct()
    unknown = (
        results.join(
            known,
            (F.col("driverId") == F.col("_d")) & (F.col("file_date") == F.col("_f")),
            "left_anti",
        )
        .groupBy("file_date")
        .agg(F.count(F.lit(1)).alias("unknown_driver_rows"))
    )
    race_dates = results.where(F.col("raceId").isNotNull()).select("raceId", "file_date").distinct()
    first = race_dates.groupBy(F.col("raceId").alias("_r")).agg(F.min("file_date").alias("_first"))
    redelivered = (
        race_dates.join(first, F.col("raceId") == F.col("_r"), "inner")
        .where(F.col("file_date") > F.col("_first"))
        .groupBy("file_date")
        .agg(F.count(F.lit(1)).alias("redelivered_races"))
    )
    return (
        base.join(distinct_rows, "file_date", "left")
        .join(unknown, "file_date", "left")
        .join(redelivered, "file_date", "left")
        .select(
            "file_date",
            "rows",
            (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
            "null_race_rows",
            F.coalesce("unknown_driver_rows", F.lit(0)).cast("bigint").alias("unknown_driver_rows"),
            F.coalesce("redelivered_races", F.lit(0)).cast("bigint").alias("redelivered_races"),
        )
    )


def orphan_results(
    results: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
) -> DataFrame:
    """Current result rows the reporting join drops, with the first missing reference.

    Left joins against the latest dimension keys mark what is present; the reason
    is the first of race, circuit, driver and constructor that is missing.
    """
    cur = current_results(results)
    r = latest_snapshot(races).select(F.col("raceId").alias("_race"), F.col("circuitId").alias("_circuit"))
    c = latest_snapshot(circuits).select(F.col("circuitId").alias("_c"), F.lit(True).alias("_has_c"))
    d = latest_snapshot(drivers).select(F.col("driverId").alias("_d"), F.lit(True).alias("_has_d"))
    t = latest_snapshot(constructors).select(F.col("constructorId").alias("_t"), F.lit(True).alias("_has_t"))
    joined = (
        cur.join(r, F.col("raceId") == F.col("_race"), "left")
        .join(c, F.col("_circuit") == F.col("_c"), "left")
        .join(d, F.col("driverId") == F.col("_d"), "left")
        .join(t, F.col("constructorId") == F.col("_t"), "left")
    )
    reason = (
        F.when(F.col("_race").isNull(), F.lit("race"))
        .when(F.col("_has_c").isNull(), F.lit("circuit"))
        .when(F.col("_has_d").isNull(), F.lit("driver"))
        .when(F.col("_has_t").isNull(), F.lit("constructor"))
    )
    return (
        joined.select(
            F.col("resultId").alias("result_id"),
            F.col("raceId").alias("race_id"),
            F.col("driverId").alias("driver_id"),
            F.col("constructorId").alias("constructor_id"),
            "file_date",
            reason.alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def results_lap_reconciliation(results: DataFrame, lap_times: DataFrame) -> DataFrame:
    """(race, driver) pairs whose completed laps in the results disagree with the
    number of distinct laps in lap_times."""
    res = (
        current_results(results)
        .where(F.col("raceId").isNotNull())
        .groupBy("raceId", "driverId")
        .agg(F.max("laps").alias("result_laps"), F.lit(True).alias("_has_result"))
    )
    laps = (
        lap_times.where(F.col("raceId").isNotNull())
        .groupBy(F.col("raceId").alias("_r"), F.col("driverId").alias("_d"))
        .agg(F.countDistinct("lap").alias("lap_rows"))
    )
    joined = res.join(
        laps, (F.col("raceId") == F.col("_r")) & (F.col("driverId") == F.col("_d")), "full_outer"
    )
    out = joined.select(
        F.coalesce("raceId", "_r").alias("race_id"),
        F.coalesce("driverId", "_d").alias("driver_id"),
        F.col("result_laps").cast("int").alias("result_laps"),
        F.coalesce("lap_rows", F.lit(0)).cast("bigint").alias("lap_rows"),
        "_has_result",
    )
    return out.where(
        ~F.col("result_laps").eqNullSafe(F.col("lap_rows"))
    ).drop("_has_result")


def redelivery_changes(results: DataFrame) -> DataFrame:
    """How each redelivered race changed between consecutive deliveries holding it.

    One row per result that was withdrawn, added, or whose points changed (NULLs
    equal) from the earlier delivery to the next one.
    """
    rows = (
        results.where(F.col("raceId").isNotNull())
        .distinct()
        .groupBy("raceId", "file_date", "resultId")
        .agg(F.first("points").alias("points"))
    )
    pairs = rows.select("raceId", "file_date").distinct()
    w = Window.partitionBy("raceId").orderBy("file_date")
    steps = pairs.select(
        "raceId", F.col("file_date").alias("earlier"), F.lead("file_date").over(w).alias("later")
    ).where(F.col("later").isNotNull())
    steps2 = steps.select(
        F.col("raceId").alias("_r"), F.col("earlier").alias("_e"), F.col("later").alias("_l")
    )
    e = rows.join(steps2, (F.col("raceId") == F.col("_r")) & (F.col("file_date") == F.col("_e"))).select(
        F.col("_r").alias("race_id"),
        F.col("_e").alias("earlier"),
        F.col("_l").alias("later"),
        F.col("resultId").alias("result_id"),
        F.col("points").alias("old_points"),
    )
    l_side = rows.join(steps2, (F.col("raceId") == F.col("_r")) & (F.col("file_date") == F.col("_l"))).select(
        F.col("_r").alias("race_id"),
        F.col("_e").alias("earlier"),
        F.col("_l").alias("later"),
        F.col("resultId").alias("result_id"),
        F.col("points").alias("new_points"),
        F.lit(True).alias("_in_l"),
    )
    e = e.withColumn("_in_e", F.lit(True))
    both = e.join(l_side, ["race_id", "earlier", "later", "result_id"], "full_outer")
    change = (
        F.when(F.col("_in_l").isNull(), F.lit("withdrawn"))
        .when(F.col("_in_e").isNull(), F.lit("added"))
        .when(~F.col("old_points").eqNullSafe(F.col("new_points")), F.lit("points"))
    )
    return both.select(
        "race_id",
        "result_id",
        F.col("earlier").alias("earlier_file_date"),
        F.col("later").alias("later_file_date"),
        change.alias("change"),
        "old_points",
        "new_points",
    ).where(F.col("change").isNotNull())


DRIVER_ATTRIBUTES = ("driverRef", "number", "code", "name", "dob", "nationality", "url")


def driver_dimension_history(drivers: DataFrame) -> DataFrame:
    """Repeated driver snapshots as a history of versions with their delivery ranges.

    A version is a maximal run of consecutive deliveries in which a driver is listed
    with unchanged attributes (NULLs equal). ``valid_to`` is the next delivery after
    the run, NULL while the run reaches the latest delivery. Deliveries are numbered
    on the small table of distinct delivery dates, and each driver's snapshots are
    ordered by a window partitioned by driver.
    """
    dates = drivers.select("file_date").distinct()
    numbered = dates.select(
        "file_date", F.row_number().over(Window.orderBy("file_date")).alias("idx")
    )
    snap = drivers.join(numbered, "file_date", "inner")
    w = Window.partitionBy("driverId").orderBy("idx")
    same = F.lit(True)
    for a in DRIVER_ATTRIBUTES:
        same = same & F.col(a).eqNullSafe(F.lag(a).over(w))
    starts = F.when((F.lag("idx").over(w) == F.col("idx") - 1) & same, 0).otherwise(1)
    runs = snap.withColumn("_start", starts).withColumn(
        "_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    grouped = runs.groupBy("driverId", "_run").agg(
        F.min_by(F.struct(*DRIVER_ATTRIBUTES), "idx").alias("v"),
        F.min("file_date").alias("valid_from"),
        F.max("idx").alias("_last"),
    )
    nxt = numbered.select((F.col("idx") - 1).alias("_last"), F.col("file_date").alias("valid_to"))
    return grouped.join(nxt, "_last", "left").select(
        F.col("driverId").alias("driver_id"),
        F.col("v.driverRef").alias("driver_ref"),
        F.col("v.number").alias("number"),
        F.col("v.code").alias("code"),
        F.col("v.name.forename").alias("forename"),
        F.col("v.name.surname").alias("surname"),
        F.col("v.dob").alias("dob"),
        F.col("v.nationality").alias("nationality"),
        F.col("v.url").alias("url"),
        "valid_from",
        "valid_to",
    )


# --- expected-result SQL -----------------------------------------------------------------
# DuckDB statements over the raw tables that state what each report returns.

DELIVERY_QUALITY_REPORT_SQL = """
WITH base AS (
    SELECT file_date, count(*) AS n, count(*) FILTER (WHERE raceId IS NULL) AS null_race_rows
    FROM results GROUP BY file_date
),
dr AS (SELECT file_date, count(*) AS dn FROM (SELECT DISTINCT * FROM results) GROUP BY file_date),
u AS (
    SELECT r.file_date, count(*) AS unknown_rows FROM results r
    WHERE NOT EXISTS (SELECT 1 FROM drivers d WHERE d.driverId = r.driverId AND d.file_date = r.file_date)
    GROUP BY r.file_date
),
rd AS (SELECT DISTINCT raceId, file_date FROM results WHERE raceId IS NOT NULL),
f AS (SELECT raceId, min(file_date) AS first_date FROM rd GROUP BY raceId),
re AS (
    SELECT rd.file_date, count(*) AS n FROM rd JOIN f ON rd.raceId = f.raceId
    WHERE rd.file_date > f.first_date GROUP BY rd.file_date
)
SELECT b.file_date, b.n AS rows, b.n - dr.dn AS repeated_rows, b.null_race_rows,
       coalesce(u.unknown_rows, 0)::BIGINT AS unknown_driver_rows,
       coalesce(re.n, 0)::BIGINT AS redelivered_races
FROM base b JOIN dr ON b.file_date = dr.file_date
LEFT JOIN u ON b.file_date = u.file_date
LEFT JOIN re ON b.file_date = re.file_date
"""

_CURRENT_ALL_CTE = """
cur AS (
    SELECT r.* FROM results r
    JOIN (SELECT raceId, max(file_date) AS fd FROM results GROUP BY raceId) m
      ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.fd
)
"""

ORPHAN_RESULTS_SQL = f"""
WITH {_CURRENT_ALL_CTE},
rl AS (SELECT * FROM races WHERE file_date = (SELECT max(file_date) FROM races)),
cl AS (SELECT * FROM circuits WHERE file_date = (SELECT max(file_date) FROM circuits)),
dl AS (SELECT * FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers)),
tl AS (SELECT * FROM constructors WHERE file_date = (SELECT max(file_date) FROM constructors)),
x AS (
    SELECT c.resultId AS result_id, c.raceId AS race_id, c.driverId AS driver_id,
           c.constructorId AS constructor_id, c.file_date,
           CASE WHEN r.raceId IS NULL THEN 'race'
                WHEN ci.circuitId IS NULL THEN 'circuit'
                WHEN d.driverId IS NULL THEN 'driver'
                WHEN t.constructorId IS NULL THEN 'constructor' END AS reason
    FROM cur c
    LEFT JOIN rl r ON c.raceId = r.raceId
    LEFT JOIN cl ci ON r.circuitId = ci.circuitId
    LEFT JOIN dl d ON c.driverId = d.driverId
    LEFT JOIN tl t ON c.constructorId = t.constructorId
)
SELECT * FROM x WHERE reason IS NOT NULL
"""

RESULTS_LAP_RECONCILIATION_SQL = f"""
WITH {_CURRENT_ALL_CTE},
res AS (SELECT raceId, driverId, max(laps) AS result_laps FROM cur WHERE raceId IS NOT NULL GROUP BY raceId, driverId),
lt AS (SELECT raceId, driverId, count(DISTINCT lap) AS lap_rows FROM lap_times WHERE raceId IS NOT NULL GROUP BY raceId, driverId),
j AS (
    SELECT coalesce(res.raceId, lt.raceId) AS race_id, coalesce(res.driverId, lt.driverId) AS driver_id,
           res.result_laps, coalesce(lt.lap_rows, 0)::BIGINT AS lap_rows
    FROM res FULL OUTER JOIN lt ON res.raceId = lt.raceId AND res.driverId = lt.driverId
)
SELECT * FROM j WHERE result_laps IS DISTINCT FROM lap_rows
"""

REDELIVERY_CHANGES_SQL = """
WITH rws AS (
    SELECT raceId, file_date, resultId, any_value(points) AS points
    FROM (SELECT DISTINCT * FROM results WHERE raceId IS NOT NULL)
    GROUP BY raceId, file_date, resultId
),
pairs AS (SELECT DISTINCT raceId, file_date FROM rws),
steps AS (
    SELECT raceId, file_date AS earlier,
           lead(file_date) OVER (PARTITION BY raceId ORDER BY file_date) AS later
    FROM pairs
),
s AS (SELECT * FROM steps WHERE later IS NOT NULL),
e AS (SELECT s.raceId, s.earlier, s.later, r.resultId, r.points FROM s JOIN rws r ON r.raceId = s.raceId AND r.file_date = s.earlier),
l AS (SELECT s.raceId, s.earlier, s.later, r.resultId, r.points FROM s JOIN rws r ON r.raceId = s.raceId AND r.file_date = s.later),
x AS (
    SELECT coalesce(e.raceId, l.raceId) AS race_id, coalesce(e.resultId, l.resultId) AS result_id,
           coalesce(e.earlier, l.earlier) AS earlier_file_date, coalesce(e.later, l.later) AS later_file_date,
           CASE WHEN l.resultId IS NULL THEN 'withdrawn'
                WHEN e.resultId IS NULL THEN 'added'
                WHEN e.points IS DISTINCT FROM l.points THEN 'points' END AS change,
           e.points AS old_points, l.points AS new_points
    FROM e FULL OUTER JOIN l
      ON e.raceId = l.raceId AND e.earlier = l.earlier AND e.later = l.later AND e.resultId = l.resultId
)
SELECT * FROM x WHERE change IS NOT NULL
"""

DRIVER_DIMENSION_HISTORY_SQL = """
WITH dates AS (
    SELECT file_date, row_number() OVER (ORDER BY file_date) AS idx
    FROM (SELECT DISTINCT file_date FROM drivers)
),
s AS (SELECT d.*, dt.idx FROM drivers d JOIN dates dt ON d.file_date = dt.file_date),
m AS (
    SELECT *,
           CASE WHEN lag(idx) OVER w = idx - 1
                 AND driverRef IS NOT DISTINCT FROM lag(driverRef) OVER w
                 AND number IS NOT DISTINCT FROM lag(number) OVER w
                 AND code IS NOT DISTINCT FROM lag(code) OVER w
                 AND (name IS NULL) = (lag(name) OVER w IS NULL)
                 AND name.forename IS NOT DISTINCT FROM lag(name.forename) OVER w
                 AND name.surname IS NOT DISTINCT FROM lag(name.surname) OVER w
                 AND dob IS NOT DISTINCT FROM lag(dob) OVER w
                 AND nationality IS NOT DISTINCT FROM lag(nationality) OVER w
                 AND url IS NOT DISTINCT FROM lag(url) OVER w
                THEN 0 ELSE 1 END AS st
    FROM s WINDOW w AS (PARTITION BY driverId ORDER BY idx)
),
g AS (SELECT *, sum(st) OVER (PARTITION BY driverId ORDER BY idx ROWS UNBOUNDED PRECEDING) AS run FROM m),
agg AS (SELECT driverId, run, min(idx) AS first_idx, max(idx) AS last_idx FROM g GROUP BY driverId, run)
SELECT g.driverId AS driver_id, g.driverRef AS driver_ref, g.number, g.code,
       g.name.forename AS forename, g.name.surname AS surname, g.dob, g.nationality, g.url,
       g.file_date AS valid_from, nx.file_date AS valid_to
FROM agg JOIN g ON g.driverId = agg.driverId AND g.idx = agg.first_idx
LEFT JOIN dates nx ON nx.idx = agg.last_idx + 1
"""
