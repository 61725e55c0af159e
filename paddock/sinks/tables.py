"""Writers for folders and catalog tables.

All writers produce Parquet. Incremental loads replace whole partitions through
Spark's dynamic partition overwrite, so a reload is idempotent and partitions that
the input does not hold are never touched.

Where a partition would hold few rows, a table may keep a range of ``span`` neighbouring
key values in each instead. The files then lie in a table of their own (``<name>_spans``),
and ``name`` is a view of it without the range column. Loads still replace single key
values: the other rows of their ranges are carried over.

Never overwrite a path that the same plan reads: Spark deletes the target before
the read finishes. Jobs that change a table therefore write the new state to a new
location. Dynamic partition overwrite is the exception: it swaps partitions only after
all rows are written.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..config import session_conf
from ..functions.columns import align_columns

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
DROPPED_AT_ONCE = 500


def _keys(by: str | Sequence[str]) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def _balanced(df: DataFrame, by: Sequence[str], small_groups: bool = False) -> DataFrame:
    """Cluster rows by partition value before a partitioned write.

    For coarse keys (a season) the rebalance hint lets adaptive execution split a
    value that holds many rows over several tasks and merge small ones, so a hot
    value does not become one huge task. For fine keys whose groups are bounded by
    nature (the starters of one race), hash-partitioning over the cluster's cores
    keeps every core writing: adaptive execution would otherwise merge small inputs
    into a single task that writes every partition folder in turn. Each group still
    lands in one task, so the file count is set by the groups, not by the tasks.
    """
    if small_groups:
        spark = df.sparkSession
        n = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
        # Rows without a key are no small group; they are spread by their content.
        unkeyed = F.greatest(*(F.col(c).isNull() for c in by), F.lit(False))
        return df.repartition(n, *by, F.when(unkeyed, F.xxhash64(*df.columns)))
    return df.hint("rebalance", *by)


def write_path(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace a folder with ``df`` as Parquet."""
    w = df.write.mode("overwrite")
    if partition_by:
        df = _balanced(df, partition_by)
        w = df.write.mode("overwrite").partitionBy(*partition_by)
    w.parquet(path)


def write_table(df: DataFrame, name: str, path: str) -> None:
    """Replace the table kept at ``path``, whether or not this process's catalog knows it yet."""
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)


def _in_spans(df: DataFrame, by: str, span: int) -> DataFrame:
    """``df`` with the number of each row's range of ``span`` key values as its last column."""
    return align_columns(df, by).withColumn(f"{by}_span", F.expr(f"`{by}` div {span}"))


def _show_spans(spark: SparkSession, name: str, by: str) -> None:
    """Make ``name`` a view of its ranges' rows, without the range column."""
    columns = ", ".join(f"`{c}`" for c in spark.table(f"{name}_spans").columns if c != f"{by}_span")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM {name}_spans")


def _replace_in_spans(df: DataFrame, name: str, by: str, span: int) -> None:
    """Replace the rows of ``df``'s key values, NULL as one value; only their ranges are written again."""
    spark = df.sparkSession
    new, stored = _in_spans(df, by, span), spark.table(f"{name}_spans")
    values = new.select(F.col(by).alias("_value"), F.col(f"{by}_span").alias("_span")).distinct()
    # One row for each range, small enough to tell every task which partitions to read.
    spans = F.broadcast(values.select("_span").distinct())
    beside = stored.join(spans, F.col(f"{by}_span").eqNullSafe(F.col("_span")), "left_semi")
    kept = beside.join(values.select("_value"), F.col(by).eqNullSafe(F.col("_value")), "left_anti")
    rows = _balanced(kept.unionByName(new).select(*stored.columns), [f"{by}_span"])
    with session_conf(spark, OVERWRITE_MODE, "dynamic"):
        rows.write.insertInto(f"{name}_spans", overwrite=True)
    spark.catalog.refreshTable(f"{name}_spans")
    spark.catalog.refreshTable(name)


def write_partitioned(
    df: DataFrame, name: str, by: str | Sequence[str], path: str, small_groups: bool = False, span: int = 1
) -> None:
    """Replace the whole partitioned table kept at ``path``; no partition of the old table survives."""
    if span > 1:
        write_partitioned(_in_spans(df, by, span), f"{name}_spans", f"{by}_span", path)
        _show_spans(df.sparkSession, name, by)
        return
    keys = _keys(by)
    balanced = _balanced(align_columns(df, keys), keys, small_groups)
    balanced.write.mode("overwrite").format("parquet").option("path", path).partitionBy(*keys).saveAsTable(name)


def _has_files(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` already holds a readable Parquet table."""
    try:
        spark.read.parquet(path)
    except AnalysisException:
        return False
    return True


def declare_table(
    spark: SparkSession,
    name: str,
    schema: StructType | None = None,
    path: str | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Declare an empty typed table, or a table over files already at ``path``.

    A partitioned table over existing files has its partitions recovered, so a new
    process sees the data an earlier one wrote.
    """
    kwargs = {"source": "parquet"}
    if path is not None:
        kwargs["path"] = path
    if schema is not None:
        kwargs["schema"] = schema
    if partition_by and schema is not None:
        cols = ", ".join(f"`{c}`" for c in partition_by)
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        location = f" LOCATION '{path}'" if path else ""
        spark.sql(f"CREATE TABLE {name} ({fields}) USING parquet PARTITIONED BY ({cols}){location}")
    else:
        spark.catalog.createTable(name, **kwargs)
    if partition_by and path is not None:
        spark.catalog.recoverPartitions(name)


def register_existing(df: DataFrame, name: str, by: str | Sequence[str], path: str, span: int = 1) -> bool:
    """Register files left at ``path`` by an earlier process as table ``name``.

    The default catalog lives in memory, so files outlive their table entries; a
    new process must declare the table over them (and recover its partitions)
    rather than treat the next write as a first load. Returns whether the table
    exists afterwards.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        return True
    if span > 1:
        found = register_existing(_in_spans(df, by, span), f"{name}_spans", f"{by}_span", path)
        if found:
            _show_spans(spark, name, by)
        return found
    if _has_files(spark, path):
        keys = _keys(by)
        declare_table(spark, name, align_columns(df, keys).schema, path, keys)
        return True
    return False


def replace_partitions(
    df: DataFrame,
    name: str,
    by: str | Sequence[str],
    path: str | None = None,
    register: bool = True,
    small_groups: bool = True,
    span: int = 1,
) -> None:
    """Create the table from ``df`` if absent; otherwise replace only ``df``'s partitions.

    Partitions absent from ``df`` keep their rows, and an empty ``df`` changes
    nothing, so loading the same input twice equals loading it once. When the table
    is unknown to the catalog but ``path`` already holds its files (a new process),
    the files are registered first instead of being treated as a first load; pass
    ``register=False`` when the caller has already done so. ``insertInto`` binds by
    position, so the input is put in the target's column order. The session's
    partition overwrite setting is restored afterwards.
    """
    spark = df.sparkSession
    keys = _keys(by)
    if register and path is not None:
        register_existing(df, name, by, path, span)
    if span > 1:
        if spark.catalog.tableExists(name):
            _replace_in_spans(df, name, by, span)
        else:
            write_partitioned(df, name, by, path, span=span)
        return
    if spark.catalog.tableExists(name):
        target = spark.table(name).columns
        aligned = _balanced(align_columns(df, keys, order=target), keys, small_groups)
        with session_conf(spark, OVERWRITE_MODE, "dynamic"):
            aligned.write.insertInto(name, overwrite=True)
        spark.catalog.refreshTable(name)
        return
    # A first load creates a managed table: the layer database's location decides
    # where its files go, and dropping a partition or the table deletes them.
    w = _balanced(align_columns(df, keys), keys, small_groups).write.mode("overwrite").format("parquet")
    w.partitionBy(*keys).saveAsTable(name)


def reload_partitions(
    df: DataFrame,
    name: str,
    by: str,
    path: str | None = None,
) -> None:
    """Drop the partitions ``df`` holds, then append ``df``.

    Ends in the same state as ``replace_partitions`` but is not atomic: a failure
    between the two steps leaves the delivered partitions missing. Dropping a partition
    of a managed table deletes its files. A table over an outside folder keeps them, so
    there the rows replace whatever a delivered partition's folder holds.
    The partition values to drop are distinct keys of the delivery (one per race); they
    reach the driver in turn and are dropped many at a time.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        replace_partitions(df, name, by, path)
        return
    for some in batched(df.select(by).distinct().toLocalIterator(), DROPPED_AT_ONCE):
        literals = ("NULL" if v is None else f"'{v}'" if isinstance(v, str) else str(v) for (v,) in some)
        specs = ", ".join(f"PARTITION ({by} = {literal})" for literal in literals)
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {specs}")
    target, managed = spark.table(name).columns, spark.catalog.getTable(name).tableType == "MANAGED"
    with session_conf(spark, OVERWRITE_MODE, "dynamic"):
        _balanced(align_columns(df, [by], order=target), [by], True).write.insertInto(name, overwrite=not managed)
    spark.catalog.refreshTable(name)


def create_managed_table(df: DataFrame, name: str) -> None:
    """A new managed table; fails if the name exists. DROP TABLE deletes its files."""
    df.write.mode("errorifexists").format("parquet").saveAsTable(name)


def create_external_table(df: DataFrame, name: str, path: str) -> None:
    """Write ``df`` to ``path`` and register it as an external table over that path.

    Dropping the table removes only the catalog entry; the files stay at ``path``.
    """
    df.write.mode("errorifexists").format("parquet").option("path", path).saveAsTable(name)


def create_table_as(spark: SparkSession, name: str, query: DataFrame) -> None:
    """Store a query result as a new table (CREATE TABLE ... AS SELECT); fails if it exists."""
    view = f"_ctas_{abs(hash(name))}"
    query.createOrReplaceTempView(view)
    try:
        spark.sql(f"CREATE TABLE {name} USING parquet AS SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def append_rows(df: DataFrame, name: str) -> None:
    """Append ``df`` to a table, matching columns by name (extra columns are ignored).

    The input is reduced to the target's columns, in the target's order and cast to
    its types, so a wider or reordered query cannot shift values into the wrong
    columns.
    """
    spark = df.sparkSession
    target = spark.table(name).schema
    missing = [f.name for f in target.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"append to {name}: input lacks columns {missing}")
    aligned = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])
    aligned.write.insertInto(name, overwrite=False)


def partition_profile(spark: SparkSession, name: str, by: str) -> DataFrame:
    """Stored partition values of a table with their row counts (NULL as one value)."""
    return spark.table(name).groupBy(by).agg(F.count(F.lit(1)).alias("row_count"))
