"""Update, delete, upsert and versioned history on small made-up tables."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from paddock import jobs
from paddock.operators import changes, history
from paddock.plans import driver_master

RESULTS = [(1, 1, 10.0), (2, 2, 6.0), (3, 3, 4.0), (4, None, 0.0), (5, 1, 12.5), (6, 2, 6.0),
           (7, 3, 4.0), (8, None, 0.0), (9, 4, 3.0), (10, 1, 10.0), (11, None, None)]


@pytest.fixture
def results(spark):
    return spark.createDataFrame(RESULTS, "result_id BIGINT, position INT, points FLOAT")


def test_update_sets_only_rows_where_condition_is_true(results):
    out = changes.update_where(results, F.col("position") <= 10, {"points": F.lit(21) - F.col("position")})
    got = {r.result_id: r.points for r in out.collect()}
    assert out.schema["points"].dataType.simpleString() == "float"
    assert got[1] == 20.0 and got[9] == 17.0
    assert got[4] == 0.0 and got[8] == 0.0 and got[11] is None


def test_delete_keeps_rows_where_condition_is_null(results):
    assert changes.delete_where(results, F.col("position") > 10).count() == 11
    kept = {r.result_id for r in changes.delete_where(results, F.col("points") == 0).collect()}
    assert kept == set(range(1, 12)) - {4, 8}


def test_upsert_matched_inserted_and_untouched(spark):
    target = spark.createDataFrame(
        [(1, "a", date(2024, 1, 1), None), (2, "b", date(2024, 1, 1), None)],
        "id BIGINT, name STRING, created DATE, updated DATE",
    )
    source = spark.createDataFrame([(2, None), (3, "c"), (None, "n1"), (None, "n2")], "id BIGINT, name STRING")
    d = F.lit(date(2024, 1, 2))
    out = changes.upsert(
        target, source, ["id"],
        on_match={"name": F.col("src.name"), "updated": d},
        on_insert={"name": F.col("src.name"), "created": d},
    )
    rows = sorted(out.collect(), key=lambda r: (r.id is None, r.id or 0, r.name or ""))
    assert [tuple(r) for r in rows] == [
        (1, "a", date(2024, 1, 1), None),
        (2, None, date(2024, 1, 1), date(2024, 1, 2)),  # a source NULL overwrites
        (3, "c", date(2024, 1, 2), None),
        (None, "n1", date(2024, 1, 2), None),  # NULL keys never match
        (None, "n2", date(2024, 1, 2), None),
    ]


def test_upsert_fails_on_two_source_rows_for_one_key(spark):
    target = spark.createDataFrame([(1, "a")], "id BIGINT, name STRING")
    source = spark.createDataFrame([(1, "x"), (1, "y")], "id BIGINT, name STRING")
    out = changes.upsert(target, source, ["id"], {"name": F.col("src.name")}, {"name": F.col("src.name")})
    with pytest.raises(Exception, match="several source rows"):
        out.collect()


def _feed(spark):
    """Three days of a made-up driver feed: ids 1-10, then 6-15 upper-cased, then 1-5 and 16-20."""
    rows = []
    for i in range(1, 11):
        rows.append((date(2024, 5, 1), i, date(1990, 1, i), (f"f{i}", f"s{i}")))
    for i in range(6, 16):
        rows.append((date(2024, 5, 2), i, date(1990, 1, i), (f"F{i}", f"S{i}")))
    for i in list(range(1, 6)) + list(range(16, 21)):
        rows.append((date(2024, 5, 3), i, date(1990, 1, i), (f"F{i}", f"S{i}")))
    rows.append(rows[0])  # an exact repeat counts once
    return spark.createDataFrame(rows, "update_date DATE, driverId BIGINT, dob DATE, name STRUCT<forename: STRING, surname: STRING>")


@pytest.fixture(scope="module")
def master(spark, tmp_path_factory):
    ws = str(tmp_path_factory.mktemp("master"))
    return driver_master.build_driver_master(spark, _feed(spark), ws, "drivers_merge_test")


def test_three_day_upsert(spark, master):
    rows = {r.driverId: r for r in master.current(spark).collect()}
    assert len(rows) == 20
    d1, d2, d3 = date(2024, 5, 1), date(2024, 5, 2), date(2024, 5, 3)
    for i in range(1, 6):
        assert (rows[i].createdDate, rows[i].updatedDate) == (d1, d3)
    for i in range(6, 11):
        assert (rows[i].createdDate, rows[i].updatedDate) == (d1, d2)
    for i in range(11, 16):
        assert (rows[i].createdDate, rows[i].updatedDate) == (d2, None)
    for i in range(16, 21):
        assert (rows[i].createdDate, rows[i].updatedDate) == (d3, None)
    assert all(r.forename == r.forename.upper() and r.dob == date(1990, 1, r.driverId) for r in rows.values())


def test_history_and_versions(spark, master):
    h = master.history(spark)
    assert h.count() == 30 and h.where("valid_to_version IS NULL").count() == 20
    assert driver_master.as_of_version(spark, master, 0).count() == 0
    assert driver_master.as_of_version(spark, master, 1).count() == 10
    assert driver_master.as_of_version(spark, master, 2).count() == 15
    v2 = {r.driverId: r.forename for r in driver_master.as_of_version(spark, master, 2).collect()}
    assert v2[3] == "f3" and v2[7] == "F7"
    with pytest.raises(ValueError):
        driver_master.as_of_version(spark, master, 4)
    ts = datetime(2024, 5, 2, 6, tzinfo=timezone.utc)
    assert driver_master.as_of_time(spark, master, ts).count() == 15
    with pytest.raises(ValueError):
        driver_master.as_of_time(spark, master, datetime(2024, 4, 30, tzinfo=timezone.utc))
    changes_ = {r.version: (r.operation, r.rows_opened, r.rows_closed) for r in driver_master.change_history(spark, master).collect()}
    assert changes_ == {0: ("CREATE TABLE", 0, 0), 1: ("MERGE", 10, 0), 2: ("MERGE", 10, 5), 3: ("MERGE", 10, 5)}


def test_expiry_keeps_current_state_and_versions(spark, master, tmp_path):
    now = datetime(2024, 6, 1, tzinfo=timezone.utc)
    expired = driver_master.expire(spark, master, 0, now, str(tmp_path / "exp"))
    h = expired.history(spark)
    assert h.count() == 20 and h.where("valid_to_version IS NOT NULL").count() == 0
    assert sorted(driver_master.as_of_version(spark, expired, 3).collect()) == sorted(master.current(spark).collect())
    for v in (1, 2):
        with pytest.raises(ValueError):
            driver_master.as_of_version(spark, expired, v)
    assert expired.batches(spark).count() == 4


def test_record_version_closes_changed_and_missing_rows(spark):
    empty = history.empty_history(spark.createDataFrame([], "k BIGINT, v STRING"))
    s1 = spark.createDataFrame([(1, "a"), (2, None)], "k BIGINT, v STRING")
    h1 = history.record_version(empty, s1, ["k"], 1)
    s2 = spark.createDataFrame([(2, None), (3, "c")], "k BIGINT, v STRING")
    h2 = history.record_version(h1, s2, ["k"], 2)
    got = sorted((r.k, r.v, r.valid_from_version, r.valid_to_version) for r in h2.collect())
    assert got == [(1, "a", 1, 2), (2, None, 1, None), (3, "c", 2, None)]


def test_one_pass_backfill_equals_the_daily_replay(spark, master, tmp_path):
    one_pass = driver_master.backfill_driver_master(spark, _feed(spark), str(tmp_path / "bf"), "drivers_merge_backfill")
    assert sorted(one_pass.history(spark).collect()) == sorted(master.history(spark).collect())
    assert sorted(one_pass.current(spark).collect()) == sorted(master.current(spark).collect())
    assert sorted(one_pass.batches(spark).collect()) == sorted(master.batches(spark).collect())


def test_backfill_fails_on_two_rows_for_a_driver_in_one_day(spark, tmp_path):
    rows = [(date(2024, 5, 1), 1, None, ("a", "b")), (date(2024, 5, 1), 1, None, ("c", "d"))]
    feed = spark.createDataFrame(rows, "update_date DATE, driverId BIGINT, dob DATE, name STRUCT<forename: STRING, surname: STRING>")
    with pytest.raises(Exception, match="several source rows"):
        driver_master.backfill_driver_master(spark, feed, str(tmp_path / "dup"), "drivers_merge_dup")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backfill_matches_expected_result_sql(spark, tmp_path, scale):
    from conftest import data_dir
    from oracle import assert_same, duck
    from paddock.sources.deliveries import TableDeliveries

    folder = data_dir(scale)
    feed = TableDeliveries(spark, folder).table("driver_updates")
    m = driver_master.backfill_driver_master(spark, feed, str(tmp_path / scale), f"drivers_merge_bf_{scale.replace('.', '_')}")
    assert_same(m.history(spark), duck(folder), driver_master.DRIVER_MERGE_HISTORY_SQL)
    assert_same(m.current(spark), duck(folder), driver_master.UPSERT_DRIVER_UPDATES_SQL)


def test_expired_versions_fail_through_the_jobs(spark):
    folder = data_dir("sf0.001")
    expired = jobs.expired_driver_master(spark, folder, retain_hours=0)
    with pytest.raises(ValueError):
        jobs.drivers_as_of_version(spark, folder, 1, expired)
    assert jobs.drivers_as_of_version(spark, folder, 1).count() > 0


def test_a_new_day_after_a_backfill_writes_only_the_rows_it_changes(spark, master, tmp_path):
    feed, day = _feed(spark), date(2024, 5, 3)
    before = driver_master.backfill_driver_master(spark, feed.where(F.col("update_date") < day), str(tmp_path), "drivers_merge_new_day")
    rows = driver_master.feed_rows(feed).where(F.col("update_date") == day).drop("update_date")
    after = driver_master.merge_day(spark, before, rows, day)
    assert spark.read.parquet(f"{after.history_path}/v3").count() == 15  # 10 opened, 5 closed
    assert sorted(after.history(spark).collect()) == sorted(master.history(spark).collect())
    assert sorted(after.current(spark).collect()) == sorted(master.current(spark).collect())


def test_rows_without_a_key_stay_as_they_were_inserted(spark, tmp_path):
    schema = "driverId BIGINT, dob DATE, forename STRING, surname STRING"
    master = driver_master.backfill_driver_master(spark, _feed(spark).where("false"), str(tmp_path), "drivers_merge_no_key")
    for day in (date(2024, 5, 1), date(2024, 5, 2)):
        master = driver_master.merge_day(spark, master, spark.createDataFrame([(None, None, None, None)], schema), day)
    assert [r.createdDate for r in master.current(spark).orderBy("createdDate").collect()] == [date(2024, 5, 1), date(2024, 5, 2)]
