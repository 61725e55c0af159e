"""Column functions on edge-case text."""

from __future__ import annotations

import calendar
from datetime import date, datetime

from pyspark.sql import functions as F

from paddock.functions import columns


def test_start_timestamp_accepts_only_valid_hh_mm_ss(spark):
    rows = [
        (date(2020, 7, 5), "13:10:00"),
        (date(2020, 7, 5), "\\N"),
        (date(2020, 7, 5), "15:00"),
        (date(2020, 7, 5), "TBC"),
        (date(2020, 7, 5), "24:75:00"),
        (date(2020, 7, 5), "12:00:60"),
        (date(2020, 7, 5), " 13:10:00"),
        (date(2020, 7, 5), None),
        (None, "13:10:00"),
    ]
    df = spark.createDataFrame(rows, "d DATE, t STRING")
    got = [r.ts for r in df.select(columns.combine_date_time("d", "t").alias("ts")).collect()]
    assert got[0] == datetime(2020, 7, 5, 13, 10, 0)
    assert got[1:] == [None] * 8


def test_start_timestamp_ignores_the_session_time_zone(spark):
    df = spark.createDataFrame([(date(2020, 7, 5), "13:10:00")], "d DATE, t STRING")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        epoch = df.select(F.unix_timestamp(columns.combine_date_time("d", "t")).alias("e")).first().e
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert epoch == calendar.timegm((2020, 7, 5, 13, 10, 0))


def test_lap_time_parsing(spark):
    rows = [("1:23.456",), ("12:03.004",), ("",), ("\\N",), ("83.456",), ("1:2.345",), (None,), ("999999999:00.000",)]
    got = [r.ms for r in spark.createDataFrame(rows, "t STRING").select(columns.lap_time_ms("t").alias("ms")).collect()]
    assert got == [83456, 723004, None, None, None, None, None, None]


def test_full_name_is_null_when_a_part_is_null(spark):
    rows = [(" Ana ", "Ruiz"), (None, "Ruiz"), ("Ana", None), ("Ñoño", "Ütz")]
    got = [r.n for r in spark.createDataFrame(rows, "a STRING, b STRING").select(columns.full_name("a", "b").alias("n")).collect()]
    assert got == [" Ana  Ruiz", None, None, "Ñoño Ütz"]


def test_conform_types_casts_leniently(spark):
    from pyspark.sql.types import DateType, IntegerType, StructField, StructType

    df = spark.createDataFrame([("5", "2024-01-02"), ("x", "bad")], "a STRING, b STRING")
    schema = StructType([StructField("b", DateType()), StructField("a", IntegerType()), StructField("c", IntegerType())])
    got = [tuple(r) for r in columns.conform_types(df, schema).collect()]
    assert got == [(date(2024, 1, 2), 5, None), (None, None, None)]
