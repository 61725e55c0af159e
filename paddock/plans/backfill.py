"""Backfill: rebuild the processed and presentation layers from every delivery.

The layers are dropped and recreated, then each results delivery is replayed in
date order through ingestion and the per-delivery race_results load, and finally
both standings are recomputed. Re-running starts again from empty layers, so a
stopped run is recovered by running it again, and two runs give the same tables.
"""

from __future__ import annotations

import hashlib
import threading
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import RACES_TOGETHER, Batch, Lake, checkpoint_root
from ..sources.deliveries import DeliveryStore
from .ingest import DATED_ORDER, FULL_LOAD_ORDER, ingest_delivery
from .reporting import race_results_for_delivery, write_standings


def rebuild_lake(
    deliveries: DeliveryStore,
    lake: Lake,
    data_source: str,
    load_time: datetime | None = None,
    before: str | None = None,
    full_loads: bool = True,
) -> DataFrame | None:
    """Replay every delivery into empty layers; returns the final race_results table.

    Without a delivery the layers stay empty and there is no table to return. ``before``
    stops ahead of that delivery. The undated datasets are always whole, so they
    are loaded once, with the last delivery, or not at all without ``full_loads``.
    """
    spark = deliveries.spark
    lake.create_layers(spark, replace=True)
    dates = [d for d in deliveries.file_dates("results") if before is None or d < before]
    if not dates:
        return None
    for file_date in dates:
        batch, first = Batch(data_source, file_date, load_time), file_date == dates[0]
        datasets = DATED_ORDER + (FULL_LOAD_ORDER if full_loads and file_date == dates[-1] else ())
        ingest_delivery(deliveries, lake, batch, datasets, afresh=first)
        delivered = (
            deliveries.read("results", file_date).select(F.col("raceId").alias("race_id")).distinct()
        )
        race_results_for_delivery(spark, lake, file_date, load_time, delivered, afresh=first)
    write_standings(spark, lake)
    return spark.table(lake.presentation("race_results"))


def load_new_delivery(deliveries: DeliveryStore, lake: Lake, batch: Batch) -> DataFrame:
    """The daily run: bring one new delivery into a lake that earlier processes wrote.

    Tables are found by their folders where this process's catalog doesn't know them. The
    delivered races are replaced in results and race_results, the other processed tables
    and both standings are rewritten. Returns the whole race_results table. Running it
    again for the same delivery changes nothing but load times.
    """
    spark = deliveries.spark
    lake.create_layers(spark)
    ingest_delivery(deliveries, lake, batch)
    delivered = deliveries.read("results", batch.file_date).select(F.col("raceId").alias("race_id")).distinct()
    race_results_for_delivery(spark, lake, batch.file_date, batch.load_time, delivered)
    write_standings(spark, lake)
    return spark.table(lake.presentation("race_results"))


_BUILT: dict[str, Lake] = {}
_BUILT_LOCK = threading.Lock()


def shared_lake(
    deliveries: DeliveryStore, root: str, data_source: str, load_time: datetime | None
) -> Lake:
    """A lake rebuilt from ``root`` once per application and state of its files, then reused.

    Reporting jobs that only read race_results or the standings share one backfill
    instead of each replaying every delivery. A new or rewritten delivery gives a new
    lake. The undated datasets, which no report reads, are left out. The reports read
    all races, so these are stored many to a partition.
    """
    spark: SparkSession = deliveries.spark
    version = deliveries.version(*DATED_ORDER)
    key = f"{spark.sparkContext.applicationId}|{root}|{version}|{data_source}|{load_time}"
    tag = hashlib.sha1(key.encode()).hexdigest()[:12]
    with _BUILT_LOCK:
        lake = _BUILT.get(tag)
        if lake is not None and spark.catalog.tableExists(lake.presentation("race_results")):
            return lake
        lake = Lake(
            f"{checkpoint_root(spark)}/shared-lake-{tag}",
            processed_db=f"processed_{tag}",
            presentation_db=f"presentation_{tag}",
            races_per_partition=RACES_TOGETHER,
        )
        rebuild_lake(deliveries, lake, data_source, load_time, full_loads=False)
        _BUILT[tag] = lake
        return lake
