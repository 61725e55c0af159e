"""The driver master table: a daily change feed applied as upserts, with history.

The feed holds at most one version of a driver per day. Days are applied one at a
time in date order; each day is one MERGE into the master table and becomes a
version. Alongside the table the job keeps a history of row states with the
versions over which each was valid, and one batch row per version, so the table
can be read as of any version or time until old states are expired.

A day writes only the row states that it closes or opens, to a folder of its own, and
reads only the states of the drivers it names. The table itself is a view of the states
still open. Folders are never overwritten, and a lost executor is recovered from files
rather than by replaying every day.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass, replace
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from ..operators import history as hist
from ..operators.changes import upsert
from ..operators.filters import any_range

MASTER_SCHEMA = StructType(
    [
        StructField("driverId", LongType()),
        StructField("dob", DateType()),
        StructField("forename", StringType()),
        StructField("surname", StringType()),
        StructField("createdDate", DateType()),
        StructField("updatedDate", DateType()),
    ]
)


def feed_rows(driver_updates: DataFrame) -> DataFrame:
    """The change feed with the name struct flattened; exact repeats once."""
    return driver_updates.distinct().select(
        "update_date",
        "driverId",
        "dob",
        F.col("name.forename").alias("forename"),
        F.col("name.surname").alias("surname"),
    )


def merge_source(driver_updates: DataFrame, day: date, ranges: list[tuple[int, int]], upper: bool = True) -> DataFrame:
    """One day's changes for drivers in inclusive id ranges, names upper-cased."""
    rows = feed_rows(driver_updates).where(F.col("update_date") == F.lit(day))
    rows = rows.where(any_range("driverId", ranges))
    name = F.upper if upper else (lambda c: F.col(c))
    return rows.select("driverId", "dob", name("forename").alias("forename"), name("surname").alias("surname"))


def apply_day(master: DataFrame, day_rows: DataFrame, day: date) -> DataFrame:
    """One MERGE: matched drivers take the day's values and ``updatedDate = day``;
    new drivers are inserted with ``createdDate = day``; others stay."""
    d = F.lit(day).cast("date")
    return upsert(
        master,
        day_rows.select("driverId", "dob", "forename", "surname"),
        ["driverId"],
        on_match={
            "dob": F.col("src.dob"),
            "forename": F.col("src.forename"),
            "surname": F.col("src.surname"),
            "updatedDate": d,
        },
        on_insert={
            "dob": F.col("src.dob"),
            "forename": F.col("src.forename"),
            "surname": F.col("src.surname"),
            "createdDate": d,
            "updatedDate": F.lit(None).cast("date"),
        },
    )


KEYS = ["driverId"]
HISTORY_SCHEMA = StructType([*MASTER_SCHEMA, StructField(hist.FROM, IntegerType()), StructField(hist.TO, IntegerType())])


@dataclass(frozen=True)
class DriverMaster:
    """Where a driver master lives: its name in the catalog, and the folders that hold one
    folder of changed row states and one of batch rows for each load."""

    table: str
    history_path: str
    batches_path: str
    versions: int

    def changes(self, spark: SparkSession) -> DataFrame:
        """Every row state as it opened and, once closed, as it closed."""
        return spark.read.schema(HISTORY_SCHEMA).parquet(f"{self.history_path}/*")

    def history(self, spark: SparkSession) -> DataFrame:
        return hist.settle(self.changes(spark), KEYS)

    def batches(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(hist.BATCHES_DDL).parquet(f"{self.batches_path}/*")

    def current(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.table)


def _declare(spark: SparkSession, workspace: str, table: str) -> DriverMaster:
    """An empty master table at version 0."""
    master = DriverMaster(table, f"{workspace}/history", f"{workspace}/batches", 0)
    spark.createDataFrame([], HISTORY_SCHEMA).write.mode("errorifexists").parquet(f"{master.history_path}/v0")
    _add_batches(spark, master, "v0", [(0, None, "CREATE TABLE", True)])
    spark.sql(
        f"""
        CREATE VIEW {table} AS
        WITH changes AS (SELECT * FROM parquet.`{master.history_path}/*`)
        SELECT {", ".join(MASTER_SCHEMA.fieldNames())} FROM changes AS opened
        WHERE {hist.TO} IS NULL AND NOT EXISTS (
            SELECT 1 FROM changes AS closed
            WHERE closed.{hist.TO} IS NOT NULL AND closed.driverId <=> opened.driverId AND closed.{hist.FROM} = opened.{hist.FROM}
        )
        """
    )
    return master


def _add_batches(spark: SparkSession, master: DriverMaster, folder: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, hist.BATCHES_DDL).coalesce(1).write.mode("errorifexists").parquet(f"{master.batches_path}/{folder}")


def _merged_at(day: date) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc)


def merge_day(spark: SparkSession, master: DriverMaster, day_rows: DataFrame, day: date) -> DriverMaster:
    """Apply one more day of changes as the next version; the master with that version.

    ``day_rows`` has driverId, dob, forename and surname. Days must come in date order.
    """
    version = master.versions + 1
    touched = master.changes(spark).join(day_rows.select(*KEYS), KEYS, "left_semi")
    before = hist.settle(touched, KEYS).where(F.col(hist.TO).isNull())
    after = apply_day(before.select(*MASTER_SCHEMA.fieldNames()), day_rows, day)
    changes = hist.row_changes(before, after, KEYS, version)
    changes.write.mode("errorifexists").parquet(f"{master.history_path}/v{version}")
    _add_batches(spark, master, f"v{version}", [(version, _merged_at(day), "MERGE", True)])
    return replace(master, versions=version)


def build_driver_master(
    spark: SparkSession, driver_updates: DataFrame, workspace: str, table: str
) -> DriverMaster:
    """Declare the empty master table, then apply every day of the feed as a version.

    The de-duplicated feed is written once, partitioned by day, so each day's merge
    reads only that day's folder instead of scanning and de-duplicating the feed again.
    """
    feed_path = f"{workspace}/feed"
    rows = feed_rows(driver_updates)
    rows.write.mode("errorifexists").partitionBy("update_date").parquet(feed_path)
    feed = spark.read.schema(rows.schema).parquet(feed_path)
    # One value per day of the feed reaches the driver.
    days = [r.update_date for r in feed.select("update_date").distinct().orderBy("update_date").collect()]
    master = _declare(spark, workspace, table)
    for day in days:
        master = merge_day(spark, master, feed.where(F.col("update_date") == F.lit(day)).drop("update_date"), day)
    return master


def backfill_driver_master(
    spark: SparkSession, driver_updates: DataFrame, workspace: str, table: str
) -> DriverMaster:
    """The same master table, history and versions as ``build_driver_master``, in one pass.

    Replaying a long feed day by day costs one job chain per day. Because every
    MERGE sets ``updatedDate``, each day a driver appears opens a new row state that
    holds until the driver's next day in the feed, so the whole history is a window
    over each driver's days: values from that day, ``createdDate`` the first day,
    ``updatedDate`` the day itself from the second appearance on, and the version
    closing it the driver's next day. Work grows with the feed, not with the number
    of days times the table. A day holding two different rows for one driver fails
    the job, as the MERGE would.
    """
    feed = feed_rows(driver_updates)
    per_day = Window.partitionBy("update_date", "driverId")
    # The check rides on the key column itself, so the optimizer cannot prune it.
    checked = feed.withColumn(
        "driverId",
        F.when(
            F.count(F.lit(1)).over(per_day) > 1,
            F.raise_error(F.lit("upsert: several source rows match one target row")),
        ).otherwise(F.col("driverId")),
    )
    days = checked.select("update_date").distinct()
    numbered = days.select("update_date", F.row_number().over(Window.orderBy("update_date")).alias("_v"))
    rows = checked.join(numbered, "update_date", "inner")
    w = Window.partitionBy("driverId").orderBy("_v")
    hist_rows = rows.select(
        "driverId",
        "dob",
        "forename",
        "surname",
        F.min("update_date").over(Window.partitionBy("driverId")).alias("createdDate"),
        F.when(F.row_number().over(w) > 1, F.col("update_date")).alias("updatedDate"),
        F.col("_v").cast("int").alias(hist.FROM),
        F.lead("_v").over(w).cast("int").alias(hist.TO),
    )
    master = _declare(spark, workspace, table)
    hist_rows.write.mode("errorifexists").parquet(f"{master.history_path}/backfill")
    # One row per day of the feed reaches the driver to list the versions.
    merged = [(int(r["_v"]), _merged_at(r.update_date), "MERGE", True) for r in numbered.orderBy("_v").collect()]
    _add_batches(spark, master, "backfill", merged)
    return replace(master, versions=len(merged))


def expire(spark: SparkSession, master: DriverMaster, retain_hours: float, now: datetime, workspace: str) -> DriverMaster:
    """Remove superseded row states older than the retention; writes new folders."""
    kept, marked = hist.expire_history(master.history(spark), master.batches(spark), retain_hours, now)
    expired = replace(master, history_path=f"{workspace}/history", batches_path=f"{workspace}/batches")
    kept.write.mode("errorifexists").parquet(f"{expired.history_path}/kept")
    marked.write.mode("errorifexists").parquet(f"{expired.batches_path}/kept")
    return expired


_BUILT: dict[str, DriverMaster] = {}
_LOCK = threading.Lock()


def shared_driver_master(
    spark: SparkSession, driver_updates: DataFrame, key: str, workspace: str, one_pass: bool = False
) -> DriverMaster:
    """A driver master built once per application, source and method, then reused.

    ``one_pass`` builds it with ``backfill_driver_master``; otherwise every day of
    the feed is applied as its own MERGE.
    """
    key = f"{key}|{'backfill' if one_pass else 'daily'}"
    with _LOCK:
        m = _BUILT.get(key)
        if m is not None and spark.catalog.tableExists(m.table):
            return m
        tag = workspace.rstrip("/").rsplit("/", 1)[-1].replace("-", "_")
        build = backfill_driver_master if one_pass else build_driver_master
        m = build(spark, driver_updates, workspace, f"drivers_merge_{tag}")
        _BUILT[key] = m
        return m


def as_of_version(spark: SparkSession, master: DriverMaster, version: int) -> DataFrame:
    return hist.as_of_version(master.history(spark), master.batches(spark), version)


def as_of_time(spark: SparkSession, master: DriverMaster, ts: datetime) -> DataFrame:
    return hist.as_of_timestamp(master.history(spark), master.batches(spark), ts)


def change_history(spark: SparkSession, master: DriverMaster) -> DataFrame:
    return hist.change_history(master.history(spark), master.batches(spark))


# --- expected-result SQL -----------------------------------------------------------------
# DuckDB statements over the raw change feed that state the replayed table and its
# history in closed form: each day a driver appears opens a new row state (every
# match sets updatedDate), valid until the driver's next day in the feed.

_FEED_HISTORY_CTE = """
f AS (SELECT DISTINCT update_date, driverId, dob, name.forename AS forename, name.surname AS surname FROM driver_updates),
days AS (SELECT update_date, row_number() OVER (ORDER BY update_date) AS v FROM (SELECT DISTINCT update_date FROM f)),
fv AS (SELECT f.*, days.v FROM f JOIN days ON f.update_date = days.update_date),
h AS (
    SELECT driverId, dob, forename, surname,
           min(update_date) OVER (PARTITION BY driverId) AS createdDate,
           CASE WHEN row_number() OVER (PARTITION BY driverId ORDER BY v) > 1 THEN update_date END AS updatedDate,
           v::INTEGER AS valid_from_version,
           (lead(v) OVER (PARTITION BY driverId ORDER BY v))::INTEGER AS valid_to_version
    FROM fv
)
"""

UPSERT_DRIVER_UPDATES_SQL = f"""
WITH {_FEED_HISTORY_CTE}
SELECT driverId, dob, forename, surname, createdDate, updatedDate FROM h WHERE valid_to_version IS NULL
"""

DRIVER_MERGE_HISTORY_SQL = f"""
WITH {_FEED_HISTORY_CTE}
SELECT * FROM h
"""

DRIVERS_AS_OF_VERSION_1_SQL = f"""
WITH {_FEED_HISTORY_CTE}
SELECT driverId, dob, forename, surname, createdDate, updatedDate FROM h
WHERE valid_from_version <= 1 AND (valid_to_version IS NULL OR valid_to_version > 1)
"""

DRIVERS_AS_OF_MIDDAY_2024_05_03_SQL = f"""
WITH {_FEED_HISTORY_CTE},
t AS (SELECT max(v) AS v FROM days WHERE update_date <= DATE '2024-05-03')
SELECT driverId, dob, forename, surname, createdDate, updatedDate FROM h, t
WHERE valid_from_version <= t.v AND (valid_to_version IS NULL OR valid_to_version > t.v)
"""

DRIVER_CHANGE_HISTORY_SQL = f"""
WITH {_FEED_HISTORY_CTE},
o AS (SELECT valid_from_version AS v, count(*) AS n FROM h GROUP BY 1),
c AS (SELECT valid_to_version AS v, count(*) AS n FROM h WHERE valid_to_version IS NOT NULL GROUP BY 1)
SELECT 0 AS version, NULL::TIMESTAMP AS applied_at, 'CREATE TABLE' AS operation, 0::BIGINT AS rows_opened, 0::BIGINT AS rows_closed
UNION ALL
SELECT days.v::INTEGER, days.update_date::TIMESTAMP, 'MERGE', coalesce(o.n, 0)::BIGINT, coalesce(c.n, 0)::BIGINT
FROM days LEFT JOIN o ON o.v = days.v LEFT JOIN c ON c.v = days.v
"""

EXPIRE_DRIVER_HISTORY_SQL = f"""
WITH {_FEED_HISTORY_CTE}
SELECT h.* FROM h LEFT JOIN days d ON d.v = h.valid_to_version
WHERE h.valid_to_version IS NULL OR d.update_date::TIMESTAMP >= now()::TIMESTAMP - INTERVAL 168 HOUR
"""

DRIVERS_IN_ID_RANGES_SQL = """
SELECT DISTINCT driverId, dob, upper(name.forename) AS forename, upper(name.surname) AS surname
FROM driver_updates
WHERE update_date = DATE '2024-05-03' AND (driverId BETWEEN 1 AND 5 OR driverId BETWEEN 16 AND 20)
"""
