"""Properties of incremental loads and versioned history, on generated inputs."""

from __future__ import annotations

from datetime import date

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paddock.config import new_lake
from paddock.operators import aggregates, history
from paddock.operators.changes import upsert
from paddock.sinks import tables

SLOW = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

# A delivery: rows of (value, race) with races drawn from a small set, NULL included.
delivery = st.lists(st.tuples(st.integers(0, 50), st.sampled_from([1, 2, 3, None])), max_size=6)


@SLOW
@given(st.lists(delivery, min_size=1, max_size=4))
def test_replaying_deliveries_keeps_the_latest_rows_of_each_race(spark, deliveries):
    lake = new_lake(spark)
    lake.create_layers(spark)
    name, path = lake.processed("t"), lake.processed_folder("t")
    expected: dict = {}
    for rows in deliveries:
        df = spark.createDataFrame(rows, "v INT, race_id BIGINT")
        tables.replace_partitions(df, name, "race_id", path)
        touched = {r for _, r in rows}
        expected = {r: vs for r, vs in expected.items() if r not in touched}
        for v, r in rows:
            expected.setdefault(r, []).append(v)
        got = {}
        for row in spark.table(name).collect():
            got.setdefault(row.race_id, []).append(row.v)
        assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in expected.items()}


days = st.lists(
    st.dictionaries(st.integers(1, 6), st.sampled_from(["a", "b", None]), max_size=4), min_size=1, max_size=3
)


@SLOW
@given(days)
def test_every_version_reads_back_as_recorded(spark, feed):
    state = spark.createDataFrame([], "k BIGINT, v STRING, d DATE")
    hist = history.empty_history(state)
    snapshots = [[]]
    for i, day in enumerate(feed, start=1):
        src = spark.createDataFrame(list(day.items()), "k BIGINT, v STRING")
        d = F.lit(date(2024, 5, i))
        state = upsert(state, src, ["k"], {"v": F.col("src.v"), "d": d}, {"v": F.col("src.v"), "d": d})
        state = spark.createDataFrame(state.collect(), state.schema)
        hist = history.record_version(hist, state, ["k"], i)
        hist = spark.createDataFrame(hist.collect(), hist.schema)
        snapshots.append(sorted(tuple(r) for r in state.collect()))
    batches = spark.createDataFrame(
        [(v, None, "MERGE", True) for v in range(len(snapshots))], history.BATCHES_DDL
    )
    for v, snap in enumerate(snapshots):
        assert sorted(tuple(r) for r in history.as_of_version(hist, batches, v).collect()) == snap


def test_descending_sort_puts_nulls_last(spark):
    df = spark.createDataFrame([(1,), (None,), (3,), (2,)], "race_id BIGINT")
    assert [r.race_id for r in aggregates.sort_descending(df, "race_id").collect()] == [3, 2, 1, None]
