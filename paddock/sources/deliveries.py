"""Where raw deliveries come from.

A delivery is everything the source sent on one ``file_date``. Two layouts are
supported behind one interface:

* ``FileDeliveries``: the classic landing zone, one folder per delivery date holding
  ``circuits.csv``, ``races.csv``, ``constructors.json``, ``drivers.json`` and
  ``results.json``, plus the undated full loads ``pit_stops.json`` (a multi-line
  document or a folder of them), ``lap_times/`` (headerless CSV splits) and
  ``qualifying/`` (multi-line JSON documents).
* ``TableDeliveries``: one Parquet table per dataset holding every delivery, with a
  ``file_date`` column. Selecting a delivery is then a filter that Spark pushes into
  the Parquet scan.

Both return the raw columns of ``schemas.RAW`` for a dataset, without ``file_date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from . import readers, schemas


def files_version(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the names, sizes and times of the files at some paths; no file is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    count, digest = files.agg(F.count("path"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{count}-{digest}"


class DeliveryStore:
    """Interface: read one dataset of one delivery, and list delivery dates."""

    spark: SparkSession

    def read(self, dataset: str, file_date: str | None = None) -> DataFrame:
        raise NotImplementedError

    def file_dates(self, dataset: str = "results") -> list[str]:
        raise NotImplementedError

    def version(self, *datasets: str) -> str:
        """A value that changes when a file of the datasets is added, removed or rewritten."""
        return files_version(self.spark, [self.pattern(dataset) for dataset in datasets])

    def pattern(self, dataset: str) -> str:
        """A path pattern of all files of a dataset."""
        raise NotImplementedError


class TableDeliveries(DeliveryStore):
    """Deliveries kept as ``<root>/<dataset>.parquet`` tables with a ``file_date`` column."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def pattern(self, dataset: str) -> str:
        return f"{self.root}/{dataset}.parquet"

    def table(self, dataset: str) -> DataFrame:
        """Every delivery of a dataset, typed by its raw schema (plus ``file_date`` if dated).

        Teams are typed by their DDL string, the other datasets by a ``StructType``.
        """
        if dataset == "constructors":
            schema = schemas.CONSTRUCTORS_DDL + ", file_date STRING"
        else:
            schema = schemas.RAW[dataset]
            if dataset in schemas.DATED:
                schema = schemas.with_file_date(schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{dataset}.parquet")

    def read(self, dataset: str, file_date: str | None = None) -> DataFrame:
        df = self.table(dataset)
        if dataset in schemas.DATED:
            if file_date is None:
                raise ValueError(f"{dataset} is delivered by date; pass file_date")
            df = df.where(F.col("file_date") == F.lit(file_date)).drop("file_date")
        return df

    def file_dates(self, dataset: str = "results") -> list[str]:
        # One value per delivery: a handful of rows reach the driver.
        rows = self.table(dataset).select("file_date").distinct().collect()
        return sorted(r.file_date for r in rows)


class FileDeliveries(DeliveryStore):
    """Deliveries landed as CSV and JSON files, one folder per ``file_date``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def pattern(self, dataset: str) -> str:
        return self.path(dataset, "*" if dataset in schemas.DATED else None)

    def path(self, dataset: str, file_date: str | None = None) -> str:
        names = {
            "circuits": "circuits.csv",
            "races": "races.csv",
            "constructors": "constructors.json",
            "drivers": "drivers.json",
            "results": "results.json",
            "pit_stops": "pit_stops.json",
            "lap_times": "lap_times",
            "qualifying": "qualifying",
        }
        if dataset in schemas.DATED:
            if file_date is None:
                raise ValueError(f"{dataset} is delivered by date; pass file_date")
            return f"{self.root}/{file_date}/{names[dataset]}"
        return f"{self.root}/{names[dataset]}"

    def read(self, dataset: str, file_date: str | None = None) -> DataFrame:
        spark, path = self.spark, self.path(dataset, file_date)
        if dataset in ("circuits", "races"):
            return readers.scan_csv_header(spark, path, schemas.RAW[dataset])
        if dataset == "constructors":
            return readers.scan_json_ddl(spark, path, schemas.CONSTRUCTORS_DDL)
        if dataset == "drivers":
            return readers.scan_json_nested(spark, path, schemas.DRIVERS)
        if dataset == "results":
            return readers.scan_json_typed(spark, path, schemas.RESULTS)
        if dataset == "pit_stops":
            # Some feeds spell the duration column ``millisecond``; read both spellings.
            wide = StructType(
                list(schemas.PIT_STOPS.fields) + [StructField("millisecond", IntegerType())]
            )
            df = readers.scan_json_multiline(spark, path, wide)
            return df.withColumn(
                "milliseconds", F.coalesce("milliseconds", "millisecond")
            ).drop("millisecond")
        if dataset == "lap_times":
            return readers.scan_csv_folder(spark, path, schemas.LAP_TIMES)
        if dataset == "qualifying":
            return readers.scan_json_multiline_folder(spark, path, schemas.QUALIFYING)
        raise KeyError(dataset)

    def file_dates(self, dataset: str = "results") -> list[str]:
        # The dates are the names of the folders that hold the dataset's file (which
        # may itself be a folder of part files).
        pattern = self.path(dataset, "*")
        name = self.path(dataset, "x").rsplit("/", 1)[-1].replace(".", "[.]")
        found = (
            self.spark.read.format("binaryFile")
            .load(pattern)
            .select(F.col("path"))
            .select(F.regexp_extract("path", r"/(\d{4}-\d{2}-\d{2})/" + name + "(/|$)", 1).alias("d"))
            .distinct()
            .collect()
        )
        return sorted(r.d for r in found if r.d)
