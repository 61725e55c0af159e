"""Incremental loads, table kinds, views and readers on small made-up inputs."""

from __future__ import annotations

import dataclasses
import json
import os
import uuid
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from conftest import data_dir
from fixtures import golden_season, write_tables
from paddock import jobs
from paddock.config import Batch, new_lake, session_conf, utc
from paddock.plans import ingest as ing
from paddock.plans.backfill import load_new_delivery, rebuild_lake
from paddock.plans import publishing
from paddock.sinks import tables
from paddock.sources import raw_scans, schemas
from paddock.sources.deliveries import FileDeliveries, TableDeliveries


def _results_rows(spark, lake):
    return sorted(tuple(r) for r in spark.table(lake.processed("results")).drop("ingestion_date").collect())


def test_replace_partitions_is_idempotent_and_leaves_other_races(spark):
    lake = new_lake(spark)
    lake.create_layers(spark)
    name, path = lake.processed("r"), lake.processed_folder("r")
    first = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, None)], "v INT, race_id BIGINT")
    tables.replace_partitions(first, name, "race_id", path)
    redelivery = spark.createDataFrame([(5, 1)], "v INT, race_id BIGINT")
    tables.replace_partitions(redelivery, name, "race_id", path)
    once = sorted(tuple(r) for r in spark.table(name).collect())
    tables.replace_partitions(redelivery, name, "race_id", path)
    tables.replace_partitions(spark.createDataFrame([], "v INT, race_id BIGINT"), name, "race_id", path)
    assert sorted(tuple(r) for r in spark.table(name).collect()) == once == [(3, 2), (4, None), (5, 1)]
    assert spark.conf.get(tables.OVERWRITE_MODE).lower() == "static"


def test_ranges_of_races_are_stored_together_and_replaced_race_by_race(spark):
    lake = new_lake(spark)
    lake.create_layers(spark)
    name, path = lake.processed("r"), lake.processed_folder("r")
    first = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, None), (6, 25)], "v INT, race_id BIGINT")
    tables.replace_partitions(first, name, "race_id", path, span=10)
    untouched = {r.file for r in spark.table(name).where("v = 6").select(F.input_file_name().alias("file")).collect()}
    redelivery = spark.createDataFrame([(5, 1), (5, 1), (7, None)], "v INT, race_id BIGINT")
    for _ in range(2):
        tables.replace_partitions(redelivery, name, "race_id", path, span=10)
        assert sorted(tuple(r) for r in spark.table(name).collect()) == [(3, 2), (5, 1), (5, 1), (6, 25), (7, None)]
    assert {r.file for r in spark.table(name).where("v = 6").select(F.input_file_name().alias("file")).collect()} == untouched
    # A later process finds the files by their folder.
    other = lake.processed("r_next")
    tables.replace_partitions(spark.createDataFrame([(8, 2)], "v INT, race_id BIGINT"), other, "race_id", path, span=10)
    assert sorted(r.v for r in spark.table(other).collect()) == [5, 5, 6, 7, 8]
    assert spark.table(other).columns == ["v", "race_id"]


def test_reports_share_a_lake_with_few_files(spark, tmp_path):
    root = write_tables(spark, str(tmp_path), golden_season())
    lake = jobs._reporting(spark, root)
    for table in (lake.processed("results"), lake.presentation("race_results")):
        rows = spark.table(table)
        assert rows.select("race_id").distinct().count() > rows.select(F.input_file_name()).distinct().count()


def test_new_process_registers_existing_files(spark):
    lake = new_lake(spark)
    lake.create_layers(spark)
    path = lake.processed_folder("results_elsewhere")
    spark.createDataFrame([(1, 1), (2, 2)], "v INT, race_id BIGINT").write.partitionBy("race_id").parquet(path)
    name = lake.processed("results_elsewhere")
    tables.replace_partitions(spark.createDataFrame([(9, 2)], "v INT, race_id BIGINT"), name, "race_id", path)
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [(1, 1), (9, 2)]


def test_drop_then_append_equals_replace(spark, tmp_path):
    season = golden_season()
    store = TableDeliveries(spark, write_tables(spark, str(tmp_path), season))
    raw = store.read("results", "2021-03-21")
    replace, drop = new_lake(spark), new_lake(spark)
    for lake in (replace, drop):
        lake.create_layers(spark)
    batch = Batch("s", "2021-03-21", utc(2024, 5, 1))
    redelivered = raw.where("raceId = 2 AND resultId IN (5, 6)")
    for df in (raw, redelivered):
        out = ing.transform(df, "results", batch)
        tables.replace_partitions(out, replace.processed("results"), "race_id", replace.processed_folder("results"))
        tables.reload_partitions(out, drop.processed("results"), "race_id", drop.processed_folder("results"))
    assert _results_rows(spark, replace) == _results_rows(spark, drop)
    assert spark.table(replace.processed("results")).count() == 8


def test_file_deliveries_read_the_landing_layout(spark, tmp_path):
    landing = str(tmp_path / "raw")
    season = golden_season()
    d = "2021-03-21"
    spark.createDataFrame([r[:-1] for r in season["circuits"]], schemas.CIRCUITS).write.option("header", True).csv(f"{landing}/{d}/circuits.csv")
    spark.createDataFrame([r[:-1] for r in season["results"]], schemas.RESULTS).write.json(f"{landing}/{d}/results.json")
    # A pit-stop feed that spells the duration column "millisecond" (made up for the test).
    with open(os.path.join(str(tmp_path), "pit.json"), "w") as fh:
        fh.write('[\n {"raceId": 1, "driverId": 2, "stop": "1", "lap": 3, "time": "13:00:00",\n  "duration": "22.1", "millisecond": 22100}\n]\n')
    os.makedirs(landing, exist_ok=True)
    os.replace(os.path.join(str(tmp_path), "pit.json"), f"{landing}/pit_stops.json")
    files = FileDeliveries(spark, landing)
    assert files.file_dates("results") == [d]
    assert files.read("circuits", d).count() == 1
    assert files.read("results", d).count() == 11
    assert files.read("pit_stops").first().milliseconds == 22100


def test_many_tasks_read_one_json_document(spark, tmp_path):
    # Texts made up for the test that look like the ends of objects.
    texts = ["},", "},\n{", '"', "\\", "[]", "}]", "\\N", " é"]
    stops = [{"raceId": i % 7, "driverId": i, "stop": texts[i % 8], "duration": texts[i % 5]} for i in range(2000)]
    stops += [stops[0], {}, {"raceId": "no number", "driverId": 1}]
    documents = {
        "many": json.dumps(stops, indent=2),
        "rows": "[\n" + ",\n".join(map(json.dumps, stops)) + "\n]",
        "line": json.dumps(stops),
        "empty": "[\n]",
        "object": json.dumps(stops[1], indent=2),
    }
    with session_conf(spark, "spark.sql.files.maxPartitionBytes", "20000"):
        for name, text in documents.items():
            path = tmp_path / f"{name}.json"
            path.write_text(text)
            found = raw_scans.pit_stops_document(spark, str(path))
            whole = spark.read.schema(schemas.PIT_STOPS).option("multiLine", True).json(str(path))
            assert found.schema == whole.schema and Counter(found.collect()) == Counter(whole.collect())
            if name in ("many", "rows"):
                tasks = found.groupBy(F.spark_partition_id()).count().collect()
                assert len(tasks) > 4 and max(r["count"] for r in tasks) < 500


def test_csv_marker_and_bad_values(spark, tmp_path):
    path = str(tmp_path / "races.csv")
    # A made-up calendar with a null marker, a bad date and a short row.
    with open(path, "w") as fh:
        fh.write("raceId,year,round,circuitId,name,date,time,url\n")
        fh.write("1,2020,1,\\N,A,2020-07-05,\\N,u\n")
        fh.write("2,2020,2,1,B,notadate,10:00:00,u\n")
        fh.write("3,2020\n")
    rows = {r.raceId: r for r in raw_scans.races_csv_dirty(spark, path).collect()}
    assert len(rows) == 3
    assert rows[1].circuitId is None and rows[1].time == "\\N"
    assert rows[2].date is None and rows[3].round is None


def test_managed_and_external_tables(spark, tmp_path):
    lake = new_lake(spark)
    lake.create_layers(spark)
    df = spark.createDataFrame([(1, "a")], "id INT, v STRING")
    managed = lake.presentation("managed_t")
    publishing.save_managed(spark, df, managed)
    with pytest.raises(AnalysisException):
        publishing.save_managed(spark, df, managed)
    managed_path = lake.presentation_folder("managed_t")
    spark.sql(f"DROP TABLE {managed}")
    with pytest.raises(AnalysisException):
        spark.read.parquet(managed_path).count()
    ext_path = str(tmp_path / "ext")
    external = lake.presentation("external_t")
    publishing.save_external(spark, df, external, ext_path)
    spark.sql(f"DROP TABLE {external}")
    assert spark.read.parquet(ext_path).count() == 1


def test_archive_appends_by_name(spark):
    lake = new_lake(spark)
    lake.create_layers(spark)
    fields = [f.name for f in publishing.ARCHIVE_SCHEMA.fields]
    row = spark.range(1).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in publishing.ARCHIVE_SCHEMA.fields],
        F.lit("2021-03-21").alias("file_date"),
        F.lit(7).cast("bigint").alias("race_id"),
    ).withColumn("race_name", F.lit("Race")).withColumn("grid", F.lit(3))
    shuffled = row.select(*reversed(row.columns))
    name = lake.presentation("archive")
    out = publishing.archive_insert(spark, shuffled, name)
    assert out.columns == fields and out.first().race_name == "Race" and out.first().grid == 3
    from paddock.sinks.tables import append_rows

    append_rows(shuffled, name)
    assert spark.table(name).count() == 2


def test_view_scopes(spark):
    df = spark.createDataFrame([(2020, "a"), (2019, "b")], "race_year INT, v STRING")
    temp = publishing.season_via_temp_view(spark, df, "tv_scope", 2020)
    assert temp.count() == 1
    with pytest.raises(AnalysisException):
        spark.newSession().table("tv_scope").count()
    glob = publishing.season_via_global_view(spark, df, "gv_scope", 2020)
    assert glob.count() == 1 and spark.newSession().table("global_temp.gv_scope").count() == 2
    assert publishing.season_via_param_query(spark, df, "unused", 2019).first().v == "b"


def test_permanent_view_over_a_stored_table(spark):
    lake = new_lake(spark)
    lake.create_layers(spark)
    df = spark.createDataFrame([(2000, "a"), (2019, "b")], "race_year INT, v STRING")
    df.write.format("parquet").saveAsTable(lake.presentation("rr"))
    view = publishing.season_permanent_view(spark, lake.presentation("pv"), lake.presentation("rr"), 2000)
    assert view.count() == 1
    assert spark.newSession().table(lake.presentation("pv")).count() == 1


def test_create_table_as_fails_if_it_exists(spark):
    lake = new_lake(spark)
    lake.create_layers(spark)
    spark.createDataFrame([(2020, "a")], "race_year INT, v STRING").write.saveAsTable(lake.presentation("rr2"))
    name = lake.presentation("season_2020")
    assert publishing.create_season_table(spark, name, lake.presentation("rr2"), 2020).count() == 1
    with pytest.raises(AnalysisException):
        publishing.create_season_table(spark, name, lake.presentation("rr2"), 2020)


def test_landing_dates_are_listed_in_order(spark, tmp_path):
    landing = str(tmp_path / "raw")
    rows = [r[:-1] for r in golden_season()["results"]][:2]
    for d in ("2021-04-18", "2021-03-21", "2021-03-28"):
        spark.createDataFrame(rows, schemas.RESULTS).write.json(f"{landing}/{d}/results.json")
    assert FileDeliveries(spark, landing).file_dates("results") == ["2021-03-21", "2021-03-28", "2021-04-18"]


def as_next_process(spark, lake):
    """The same folders under names that the catalog doesn't know, as a new process finds them."""
    return dataclasses.replace(lake, processed_db=f"{lake.processed_db}_next", presentation_db=f"{lake.presentation_db}_next")


def rows_of(table):
    return Counter(map(tuple, table.drop("created_date").select(sorted(set(table.columns) - {"created_date"})).collect()))


def test_second_process_loads_a_delivery_and_rebuilds(spark):
    store = TableDeliveries(spark, data_dir("sf0.001"))
    latest = store.file_dates("results")[-1]
    lake = new_lake(spark)
    rebuild_lake(store, lake, "s", before=latest)
    daily = as_next_process(spark, lake)
    batch = Batch("s", latest, utc(2024, 5, 1))
    loaded = rows_of(load_new_delivery(store, daily, batch))
    assert rows_of(load_new_delivery(store, daily, batch)) == loaded
    assert rows_of(rebuild_lake(store, new_lake(spark), "s")) == loaded
    assert rows_of(rebuild_lake(store, as_next_process(spark, daily), "s")) == loaded


def test_reload_by_drop_leaves_no_old_rows_in_outside_folders(spark, tmp_path):
    path, name = str(tmp_path / "t"), f"reload_{uuid.uuid4().hex[:8]}"
    old = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, None)], "x int, race_id int")
    tables.write_partitioned(old, name, "race_id", path)
    for _ in range(2):
        tables.reload_partitions(spark.createDataFrame([(9, 1), (8, None)], "x int, race_id int"), name, "race_id", path)
        assert {(r.x, r.race_id) for r in spark.table(name).collect()} == {(9, 1), (8, None), (3, 2)}
    spark.sql(f"DROP TABLE {name}")


def test_rows_without_a_race_are_spread_over_tasks(spark):
    df = spark.range(8000).select("id", F.when(F.col("id") % 2 == 0, F.col("id") % 50).alias("race_id"))
    parts = tables._balanced(df, ["race_id"], small_groups=True).withColumn("task", F.spark_partition_id())
    unkeyed = [r["count"] for r in parts.where("race_id is null").groupBy("task").count().collect()]
    assert len(unkeyed) > 4 and max(unkeyed) < 2 * 4000 / len(unkeyed)
    assert parts.where("race_id is not null").groupBy("race_id").agg(F.countDistinct("task").alias("n")).where("n > 1").count() == 0


def test_a_backfill_keeps_many_races_in_a_file(spark, tmp_path):
    found = jobs.rebuild_lake_job(spark, write_tables(spark, str(tmp_path), golden_season()))
    assert found.select("race_id").distinct().count() == 3 and len(found.inputFiles()) == 1
