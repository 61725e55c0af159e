"""Row changes as DataFrame transforms: update, delete and upsert.

Parquet tables cannot be changed in place, so each operator returns the changed
table as a new DataFrame; the caller writes it to a new location (never over the
files the plan reads). SQL's three-valued logic is kept: a condition that is NULL
changes nothing and deletes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Rows where ``condition`` is TRUE get ``assignments``; others keep their values.

    Every right-hand side sees the old row, as in SQL's UPDATE ... SET, and each
    column keeps its type.
    """
    cond = F.coalesce(condition, F.lit(False))
    types = dict(df.dtypes)
    cols = []
    for name in df.columns:
        if name in assignments:
            new = assignments[name].cast(types[name])
            cols.append(F.when(cond, new).otherwise(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` is TRUE; rows where it is NULL stay."""
    return df.where(~F.coalesce(condition, F.lit(False)))


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    on_match: Mapping[str, Column],
    on_insert: Mapping[str, Column],
) -> DataFrame:
    """MERGE of ``source`` into ``target`` on ``keys``.

    * matched rows: the columns in ``on_match`` are set (expressions may use
      ``src.<col>`` and ``tgt.<col>``), other columns keep the target's values;
    * source rows with no match: inserted with ``on_insert`` (columns not listed
      are NULL);
    * target rows with no match stay unchanged.

    Presence flags, not ``coalesce``, decide which side a value comes from, so a
    source NULL overwrites a target value. NULL keys never match. Two source rows
    for one key make the job fail, as in SQL MERGE. One full outer join on the keys
    does all of it; source and target are both partitioned by the keys.
    """
    tgt = target.select(*[F.col(c) for c in target.columns], F.lit(True).alias("_in_tgt")).alias("tgt")
    per_key = F.count(F.lit(1)).over(_key_window(keys))
    src = source.select(*[F.col(c) for c in source.columns], F.lit(True).alias("_in_src")).withColumn(
        "_dup", per_key
    )
    src = src.withColumn(
        "_in_src",
        F.when(
            (F.col("_dup") > 1) & _all_not_null(keys),
            F.raise_error(F.lit("upsert: several source rows match one target row")),
        ).otherwise(F.col("_in_src")),
    ).drop("_dup").alias("src")
    cond = None
    for k in keys:
        c = F.col(f"tgt.{k}") == F.col(f"src.{k}")
        cond = c if cond is None else cond & c
    joined = tgt.join(src, cond, "full_outer")
    matched = F.col("tgt._in_tgt").isNotNull() & F.col("src._in_src").isNotNull()
    inserted = F.col("tgt._in_tgt").isNull()
    out = []
    types = dict(target.dtypes)
    for name in target.columns:
        if name in keys:
            value = F.when(inserted, F.col(f"src.{name}")).otherwise(F.col(f"tgt.{name}"))
        else:
            ins = on_insert.get(name, F.lit(None))
            value = F.when(inserted, ins)
            if name in on_match:
                value = value.when(matched, on_match[name])
            value = value.otherwise(F.col(f"tgt.{name}"))
        out.append(value.cast(types[name]).alias(name))
    return joined.select(*out)


def _key_window(keys: Sequence[str]):
    return Window.partitionBy(*keys)


def _all_not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond
