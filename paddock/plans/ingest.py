"""Ingest: raw deliveries into the processed layer.

Each dataset has one declarative spec: the output columns as expressions over the
raw columns, how the table is stored, and whether a load is dated. One function,
``ingest``, reads a delivery with the dataset's fixed raw schema, projects it in a
single ``select`` (renames, lineage literals and the audit time fold into one
projection over the scan) and writes it:

* circuits, constructors, drivers: replace a managed table;
* races: replace a table partitioned by ``race_year`` (no old partition survives);
* results: replace only the delivered races in a table partitioned by ``race_id``;
* pit stops, lap times, qualifying: undated full loads that replace a folder.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..config import Batch, Lake
from ..functions.columns import audit_time, combine_date_time, full_name
from ..sinks import tables
from ..sources.deliveries import DeliveryStore


@dataclass(frozen=True)
class DatasetSpec:
    """How one raw dataset becomes one processed table."""

    name: str
    columns: Callable[[Batch], list[Column]]
    store: str  # "table", "partitioned", "partitions" or "folder"
    partition_by: str | None = None
    dated: bool = True


def _lineage(batch: Batch, dated: bool = True) -> dict[str, Column]:
    cols = {
        "data_source": F.lit(batch.data_source),
        "ingestion_date": audit_time(batch.load_time),
    }
    if dated:
        cols["file_date"] = F.lit(batch.file_date)
    return cols


def _circuits(b: Batch) -> list[Column]:
    lin = _lineage(b)
    return [
        F.col("circuitId").alias("circuit_id"),
        F.col("circuitRef").alias("circuit_ref"),
        F.col("name"),
        F.col("location"),
        F.col("country").alias("race_country"),
        F.col("lat").alias("latitude"),
        F.col("lng").alias("longitude"),
        F.col("alt").alias("altitude"),
        lin["data_source"].alias("data_source"),
        lin["file_date"].alias("file_date"),
        lin["ingestion_date"].alias("ingestion_date"),
    ]


def race_start(date: str = "date", time: str = "time") -> Column:
    """A race's start timestamp from its date and ``HH:mm:ss`` start time, in UTC."""
    return combine_date_time(date, time, "UTC")


def _races(b: Batch) -> list[Column]:
    lin = _lineage(b)
    return [
        F.col("raceId").alias("race_id"),
        F.col("round"),
        F.col("circuitId").alias("circuit_id"),
        F.col("name"),
        lin["ingestion_date"].alias("ingestion_date"),
        race_start().alias("race_timestamp"),
        lin["data_source"].alias("data_source"),
        lin["file_date"].alias("file_date"),
        F.col("year").alias("race_year"),
    ]


def _constructors(b: Batch) -> list[Column]:
    lin = _lineage(b)
    return [
        F.col("constructorId").alias("constructor_id"),
        F.col("constructorRef").alias("constructor_ref"),
        F.col("name"),
        F.col("nationality"),
        lin["ingestion_date"].alias("ingestion_date"),
        lin["data_source"].alias("data_source"),
        lin["file_date"].alias("file_date"),
    ]


def _drivers(b: Batch) -> list[Column]:
    lin = _lineage(b)
    return [
        F.col("driverId").alias("driver_id"),
        F.col("driverRef").alias("driver_ref"),
        F.col("number"),
        F.col("code"),
        full_name("name.forename", "name.surname").alias("name"),
        F.col("dob"),
        F.col("nationality"),
        lin["ingestion_date"].alias("ingestion_date"),
        lin["data_source"].alias("data_source"),
        lin["file_date"].alias("file_date"),
    ]


def _results(b: Batch) -> list[Column]:
    lin = _lineage(b)
    return [
        F.col("resultId").alias("result_id"),
        F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"),
        F.col("number"),
        F.col("grid"),
        F.col("position"),
        F.col("positionText").alias("position_text"),
        F.col("positionOrder").alias("position_order"),
        F.col("points"),
        F.col("laps"),
        F.col("time"),
        F.col("milliseconds"),
        F.col("fastestLap").alias("fastest_lap"),
        F.col("rank"),
        F.col("fastestLapTime").alias("fastest_lap_time"),
        F.col("fastestLapSpeed").alias("fastest_lap_speed"),
        lin["ingestion_date"].alias("ingestion_date"),
        lin["data_source"].alias("data_source"),
        lin["file_date"].alias("file_date"),
        F.col("raceId").alias("race_id"),
    ]


def _pit_stops(b: Batch) -> list[Column]:
    lin = _lineage(b, dated=False)
    return [
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.col("stop"),
        F.col("lap"),
        F.col("time"),
        F.col("duration"),
        F.col("milliseconds"),
        lin["ingestion_date"].alias("ingestion_date"),
        lin["data_source"].alias("data_source"),
    ]


def _lap_times(b: Batch) -> list[Column]:
    lin = _lineage(b, dated=False)
    return [
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.col("lap"),
        F.col("position"),
        F.col("time"),
        F.col("milliseconds"),
        lin["ingestion_date"].alias("ingestion_date"),
        lin["data_source"].alias("data_source"),
    ]


def _qualifying(b: Batch) -> list[Column]:
    lin = _lineage(b, dated=False)
    return [
        F.col("qualifyId").alias("qualify_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"),
        F.col("number"),
        F.col("position"),
        F.col("q1"),
        F.col("q2"),
        F.col("q3"),
        lin["ingestion_date"].alias("ingestion_date"),
        lin["data_source"].alias("data_source"),
    ]


SPECS: dict[str, DatasetSpec] = {
    "circuits": DatasetSpec("circuits", _circuits, "table"),
    "races": DatasetSpec("races", _races, "partitioned", "race_year"),
    "constructors": DatasetSpec("constructors", _constructors, "table"),
    "drivers": DatasetSpec("drivers", _drivers, "table"),
    "results": DatasetSpec("results", _results, "partitions", "race_id"),
    "pit_stops": DatasetSpec("pit_stops", _pit_stops, "folder", dated=False),
    "lap_times": DatasetSpec("lap_times", _lap_times, "folder", dated=False),
    "qualifying": DatasetSpec("qualifying", _qualifying, "folder", dated=False),
}

DATED_ORDER = ("circuits", "races", "constructors", "drivers", "results")
FULL_LOAD_ORDER = ("pit_stops", "lap_times", "qualifying")


def transform(raw: DataFrame, dataset: str, batch: Batch) -> DataFrame:
    """The processed rows of one raw dataset: one projection, no shuffle."""
    return raw.select(*SPECS[dataset].columns(batch))


def prepare(df: DataFrame, lake: Lake, dataset: str) -> bool:
    """Before an incremental load, register a table whose files an earlier process left.

    Returns whether there is a table whose other partitions the load will keep.
    """
    spec = SPECS[dataset]
    return spec.store == "partitions" and tables.register_existing(
        df, lake.processed(dataset), spec.partition_by, lake.processed_folder(dataset), lake.races_per_partition
    )


def store(df: DataFrame, lake: Lake, dataset: str, afresh: bool = False) -> None:
    """Write processed rows the way the dataset is kept (call ``prepare`` first).

    ``afresh`` replaces a table whole that otherwise keeps what the rows don't cover.
    """
    spec = SPECS[dataset]
    name = lake.processed(dataset)
    if spec.store == "table":
        tables.write_table(df, name, lake.processed_folder(dataset))
    elif spec.store == "partitioned":
        tables.write_partitioned(df, name, spec.partition_by, lake.processed_folder(dataset))
    elif spec.store == "partitions" and afresh:
        tables.write_partitioned(
            df, name, spec.partition_by, lake.processed_folder(dataset), small_groups=True, span=lake.races_per_partition
        )
    elif spec.store == "partitions":
        tables.replace_partitions(
            df, name, spec.partition_by, lake.processed_folder(dataset), register=False, span=lake.races_per_partition
        )
    else:
        tables.write_path(df, lake.processed_folder(dataset))


def read_processed(spark: SparkSession, lake: Lake, dataset: str) -> DataFrame:
    """A processed table: by catalog name, or by path for the undated folders."""
    if SPECS[dataset].store == "folder":
        return spark.read.parquet(lake.processed_folder(dataset))
    return spark.table(lake.processed(dataset))


def ingest(
    deliveries: DeliveryStore, lake: Lake, dataset: str, batch: Batch
) -> DataFrame:
    """Load one dataset of one delivery into the processed layer; returns the stored table."""
    spark = deliveries.spark
    spec = SPECS[dataset]
    raw = deliveries.read(dataset, batch.file_date if spec.dated else None)
    out = transform(raw, dataset, batch)
    prepare(out, lake, dataset)
    store(out, lake, dataset)
    return read_processed(spark, lake, dataset)


def ingest_delivery(
    deliveries: DeliveryStore,
    lake: Lake,
    batch: Batch,
    datasets: Sequence[str] = DATED_ORDER + FULL_LOAD_ORDER,
    afresh: bool = False,
) -> DataFrame:
    """Load one whole delivery; returns rows read per dataset.

    The datasets load in order and the first failure stops the run, naming the
    dataset. Each count is observed while the write runs, so it is the number of
    rows the load read (exact repeats included) at no cost of a second scan.
    ``afresh`` lets nothing of earlier deliveries survive, for the first one of a backfill.
    """
    spark = deliveries.spark
    counts: list[tuple[str, int]] = []
    for dataset in datasets:
        spec = SPECS[dataset]
        try:
            raw = deliveries.read(dataset, batch.file_date if spec.dated else None)
            out = transform(raw, dataset, batch)
            if not afresh:
                prepare(out, lake, dataset)
            seen = Observation(f"rows_{dataset}")
            store(out.observe(seen, F.count(F.lit(1)).alias("rows")), lake, dataset, afresh)
            counts.append((dataset, int(seen.get["rows"])))
        except Exception as exc:
            raise RuntimeError(f"loading {dataset} for delivery {batch.file_date} failed") from exc
    return spark.createDataFrame(counts, "table_name STRING, rows_loaded BIGINT")
