"""Reading raw landing files: one reader per landing format, plus dirty-input recovery.

These are the readers a landing zone needs: a dated CSV delivery with a header, a
folder of headerless CSV splits, JSON lines typed by a DDL string, by a flat or by a
nested schema, multi-line JSON documents (one file or a folder of them), JSON with
an inferred schema, and a header CSV read with no schema at all.

``scan_results_dirty`` reads results JSON lines that may hold malformed values:
numbers arrive as text first and are converted with ``try_cast``, so a quoted number
("5") is recovered instead of becoming NULL, a null marker or bad value gives NULL,
and a broken line is kept as an all-NULL row flagged in ``corrupt_line``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from . import readers, schemas


def circuits_csv(spark: SparkSession, landing: str, file_date: str) -> DataFrame:
    """The circuits of one delivery: ``<landing>/<file_date>/circuits.csv``, typed."""
    return readers.scan_csv_header(spark, f"{landing}/{file_date}/circuits.csv", schemas.CIRCUITS)


def circuits_csv_untyped(spark: SparkSession, landing: str, file_date: str) -> DataFrame:
    """The same file read with no schema and no header handling."""
    return readers.scan_csv_untyped(spark, f"{landing}/{file_date}/circuits.csv")


def lap_times_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every headerless lap-time split in ``folder`` as one typed table."""
    return readers.scan_csv_folder(spark, folder, schemas.LAP_TIMES)


def constructors_json(spark: SparkSession, path: str) -> DataFrame:
    """Teams from JSON lines typed by a DDL string."""
    return readers.scan_json_ddl(spark, path, schemas.CONSTRUCTORS_DDL)


def results_json(spark: SparkSession, path: str) -> DataFrame:
    """Results from flat JSON lines, fields bound by exact name."""
    return readers.scan_json_typed(spark, path, schemas.RESULTS)


def drivers_json(spark: SparkSession, path: str) -> DataFrame:
    """Drivers from JSON lines holding a nested name object."""
    return readers.scan_json_nested(spark, path, schemas.DRIVERS)


def pit_stops_document(spark: SparkSession, path: str) -> DataFrame:
    """All pit stops from one multi-line JSON document."""
    return readers.scan_json_multiline(spark, path, schemas.PIT_STOPS)


def qualifying_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Qualifying from a folder of multi-line JSON documents."""
    return readers.scan_json_multiline_folder(spark, folder, schemas.QUALIFYING)


def driver_updates_inferred(spark: SparkSession, path: str) -> DataFrame:
    """The daily driver change files as JSON lines with an inferred schema."""
    return readers.scan_json_inferred(spark, path)


def scan_results_dirty(spark: SparkSession, path: str) -> DataFrame:
    """Results JSON lines with malformed values, converted leniently.

    Every field is read as text and converted with ``try_cast`` to its raw type: a
    quoted number becomes the number, a marker such as ``\\N`` or a bad value becomes
    NULL, and no value fails the job. A line that is not JSON at all is kept as an
    all-NULL row with its text in ``corrupt_line``.
    """
    text_schema = StructType(
        [StructField(f.name, StringType()) for f in schemas.RESULTS.fields]
        + [StructField("corrupt_line", StringType())]
    )
    raw = (
        spark.read.schema(text_schema)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "corrupt_line")
        .option("primitivesAsString", True)
        .json(path)
    )
    typed = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schemas.RESULTS.fields]
    return raw.select(*typed, "corrupt_line")


def races_csv_dirty(spark: SparkSession, path: str) -> DataFrame:
    """A races CSV delivery read with the typed schema and Spark's permissive defaults:
    short rows and bad dates give NULL fields and keep the row."""
    return readers.scan_csv_header(spark, path, schemas.RACES)
