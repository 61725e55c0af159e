"""Versioned tables without a table format: history rows with validity ranges.

A versioned table is kept as two ordinary tables:

* ``history``: the data columns plus ``valid_from_version`` and
  ``valid_to_version`` (exclusive; NULL while the row state is current);
* ``batches``: one row per version with ``version``, ``applied_at``,
  ``operation`` and ``readable``.

Reading version ``v`` keeps the history rows valid at ``v``. Recording a new
version compares the open rows with the new state and closes or opens rows, so
the history grows with the changes, not with the number of versions. Only those
rows need writing: ``settle`` makes the history from a log of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FROM, TO = "valid_from_version", "valid_to_version"
BATCHES_DDL = "version INT, applied_at TIMESTAMP, operation STRING, readable BOOLEAN"


def row_changes(open_rows: DataFrame, snapshot: DataFrame, keys: Sequence[str], version: int) -> DataFrame:
    """The row states that ``version`` closes and opens when ``open_rows`` become ``snapshot``.

    Open rows whose values changed (NULLs equal) or whose key is gone come back with
    ``valid_to_version = version``; new or changed rows open at ``version``. Unchanged
    rows give nothing. One full outer join on the keys; NULL keys never match.
    """
    cols = snapshot.columns
    was = open_rows.select(F.struct(*cols).alias("_was"), F.col(FROM).alias("_since"))
    now = snapshot.select(F.struct(*cols).alias("_now"))
    match = reduce(and_, (F.col(f"_was.{k}") == F.col(f"_now.{k}") for k in keys))
    both = F.col("_was").isNotNull() & F.col("_now").isNotNull()
    changed = was.join(now, match, "full_outer").where(~(both & F.col("_was").eqNullSafe(F.col("_now"))))

    def state(side: str, since: Column, until: Column) -> Column:
        values = [F.col(f"{side}.{c}").alias(c) for c in cols]
        return F.when(F.col(side).isNotNull(), F.struct(*values, since.alias(FROM), until.cast("int").alias(TO)))

    closed = state("_was", F.col("_since"), F.lit(version))
    opened = state("_now", F.lit(version), F.lit(None))
    return changed.select(F.inline(F.array_compact(F.array(closed, opened))))


def settle(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The history that a log of ``row_changes`` adds up to.

    A row state is logged when it opens and again, with its end, when it closes; the
    closed one replaces the open one. A history is itself such a log.
    """
    closed = log.where(F.col(TO).isNotNull())
    ended = closed.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col(FROM).alias("_since"))
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys)) & (F.col(FROM) == F.col("_since"))
    return log.where(F.col(TO).isNull()).join(ended, same, "left_anti").unionByName(closed)


def record_version(history: DataFrame, snapshot: DataFrame, keys: Sequence[str], version: int) -> DataFrame:
    """The history after ``snapshot`` became version ``version``; closed rows stay as they are."""
    changes = row_changes(history.where(F.col(TO).isNull()), snapshot, keys, version)
    return settle(history.unionByName(changes), keys)


def empty_history(schema_df: DataFrame) -> DataFrame:
    """A history with no rows for a table shaped like ``schema_df``."""
    return schema_df.limit(0).select(
        *schema_df.columns, F.lit(None).cast("int").alias(FROM), F.lit(None).cast("int").alias(TO)
    )


def check_readable(batches: DataFrame, version: int) -> None:
    """Raise unless ``version`` exists and has not been made unreadable by expiry."""
    row = batches.where(F.col("version") == version).first()
    if row is None:
        raise ValueError(f"version {version} does not exist")
    if not row.readable:
        raise ValueError(f"version {version} was expired and can no longer be read")


def as_of_version(history: DataFrame, batches: DataFrame, version: int) -> DataFrame:
    """The table as it was at ``version``; fails on an unknown or expired version."""
    check_readable(batches, version)
    data = [c for c in history.columns if c not in (FROM, TO)]
    valid = (F.col(FROM) <= F.lit(version)) & (F.col(TO).isNull() | (F.col(TO) > F.lit(version)))
    return history.where(valid).select(*data)


def version_at(batches: DataFrame, ts: datetime) -> int:
    """The last version applied at or before ``ts``; fails when there is none.

    The comparison runs in Spark, so ``ts`` (best given with a time zone) and the
    stored instants are compared as instants whatever the local time zone.
    """
    found = (
        batches.where(F.col("applied_at") <= F.lit(ts).cast("timestamp"))
        .agg(F.max("version").alias("v"))
        .first()["v"]
    )
    if found is None:
        raise ValueError(f"no version was applied at or before {ts.isoformat()}")
    return int(found)


def as_of_timestamp(history: DataFrame, batches: DataFrame, ts: datetime) -> DataFrame:
    """The table at the last version applied at or before ``ts``."""
    return as_of_version(history, batches, version_at(batches, ts))


def change_history(history: DataFrame, batches: DataFrame) -> DataFrame:
    """One row per version: time, operation, and row states it opened and closed.

    After expiry the counts cover only the retained history rows.
    """
    opened = history.groupBy(F.col(FROM).alias("version")).agg(F.count(F.lit(1)).alias("rows_opened"))
    closed = (
        history.where(F.col(TO).isNotNull())
        .groupBy(F.col(TO).alias("version"))
        .agg(F.count(F.lit(1)).alias("rows_closed"))
    )
    return (
        batches.join(opened, "version", "left")
        .join(closed, "version", "left")
        .select(
            F.col("version").cast("int").alias("version"),
            "applied_at",
            "operation",
            F.coalesce("rows_opened", F.lit(0)).cast("bigint").alias("rows_opened"),
            F.coalesce("rows_closed", F.lit(0)).cast("bigint").alias("rows_closed"),
        )
    )


def expire_history(
    history: DataFrame, batches: DataFrame, retain_hours: float, now: datetime
) -> tuple[DataFrame, DataFrame]:
    """Drop closed row states whose closing version is older than the retention.

    Returns the retained history and the batches with every version below the
    highest removed ``valid_to_version`` marked unreadable. Current rows always
    stay, so the latest version reads the same; every version stays listed.
    """
    cutoff = F.lit(now - timedelta(hours=retain_hours)).cast("timestamp")
    closing = batches.select(F.col("version").alias("_v"), F.col("applied_at").alias("_closed_at"))
    tagged = history.join(closing, F.col(TO) == F.col("_v"), "left")
    expired = F.col(TO).isNotNull() & (F.col("_closed_at") < cutoff)
    tagged = tagged.withColumn("_expired", F.coalesce(expired, F.lit(False)))
    kept = tagged.where(~F.col("_expired")).select(*history.columns)
    # A single value: the highest closing version among the removed rows.
    removed_max = tagged.where(F.col("_expired")).agg(F.max(TO).alias("m")).first()["m"]
    still = F.col("readable")
    if removed_max is not None:
        still = still & (F.col("version") >= F.lit(removed_max))
    marked = batches.select("version", "applied_at", "operation", still.alias("readable"))
    return kept, marked
