"""Physical plans: filters reach the scan, columns are pruned, no Python or cartesian steps."""

from __future__ import annotations

import contextlib
import io

import pytest

from conftest import data_dir
from paddock import jobs

BAD = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

JOBS = [
    jobs.lap_time_summary,
    jobs.fastest_laps_per_race,
    jobs.driver_career_summary,
    jobs.cumulative_points_progression,
    jobs.driver_standings_by_id,
    jobs.teammate_head_to_head,
    jobs.orphan_results,
    jobs.results_lap_reconciliation,
    jobs.redelivery_changes,
    jobs.driver_dimension_history,
    jobs.delivery_quality_report,
    jobs.qualifying_best_times,
    jobs.race_start_timestamps,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_or_cartesian_steps(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    assert not [b for b in BAD if b in text]


def test_latest_delivery_filter_reaches_the_scan(spark):
    text = plan_text(jobs.race_start_timestamps(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(file_date), EqualTo(file_date," in text


def test_standings_by_id_reads_only_needed_columns(spark):
    text = plan_text(jobs.driver_standings_by_id(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<raceId:bigint,driverId:bigint,position:int,points:float,file_date:string>" in text
