"""Phases of steady pace in each driver's race, by optimal segmentation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .analytics import distinct_by_driver

CUT_COST_MS = 10_000
# Numbers sorted at once, which bounds the memory for races of equal length.
SORTED_AT_ONCE = 2_000_000


def cheapest_phases(times: np.ndarray, cut_cost: int) -> np.ndarray:
    """For races of equal length (one row of lap times each), the length of the best first phase from each lap on.

    From the last lap backwards, each lap tries all lengths of a phase that starts there. Its
    laps cost their distance from the median: what the upper half adds up to less the lower
    half. Of equally cheap cuttings that with the fewest phases counts, then the shorter phase.
    """
    races, n = times.shape
    spread = np.zeros((races, n + 1, n), np.int64)  # by length and first lap
    for length in range(2, n + 1):
        windows = np.sort(np.lib.stride_tricks.sliding_window_view(times, length, axis=1), axis=2)
        spread[:, length, : n - length + 1] = windows[..., (length + 1) // 2 :].sum(axis=2) - windows[..., : length // 2].sum(axis=2)
    # Cost and number of phases in one number, so that both are compared at once.
    best, chosen = np.zeros((races, n + 1), np.int64), np.zeros((races, n), np.int64)
    for first in range(n - 1, -1, -1):
        lengths = np.arange(1, n - first + 1)
        cost = (spread[:, lengths, first] + cut_cost * (first + lengths < n)) * (n + 1) + 1 + best[:, first + lengths]
        chosen[:, first] = cost.argmin(axis=1)
        best[:, first] = cost[np.arange(races), chosen[:, first]]
    return chosen + 1


def _phases(cut_cost: int):
    names = ("race_id", "driver_id", "phase", "first_lap", "last_lap", "laps", "median_ms", "shift_ms")
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.float64(), pa.float64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            races, by_length, rows = batch.to_pylist(), {}, []
            for i, race in enumerate(races):
                by_length.setdefault(len(race["laps"]), []).append(i)
            for n, own in by_length.items():
                at_once = max(1, SORTED_AT_ONCE // (n * n))
                for start in range(0, len(own), at_once):
                    some = [races[i] for i in own[start : start + at_once]]
                    times = np.array([[lap["milliseconds"] for lap in race["laps"]] for race in some], np.int64)
                    for race, time, lengths in zip(some, times, cheapest_phases(times, cut_cost)):
                        first, phase, before = 0, 1, None
                        while first < n:
                            end = first + int(lengths[first])
                            median = float(np.median(time[first:end]))
                            shift = None if before is None else median - before
                            rows.append((race["raceId"], race["driverId"], phase, race["laps"][first]["lap"], race["laps"][end - 1]["lap"], end - first, median, shift))
                            first, phase, before = end, phase + 1, median
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], list(names))

    return run


def lap_pace_shifts(lap_times: DataFrame, cut_cost: int = CUT_COST_MS) -> DataFrame:
    """The phases of steady pace in each driver's race, and how much the pace changed from one to the next.

    A race is cut where that saves more than ``cut_cost`` milliseconds of distance between the
    laps and the medians of their phases. Laps without a time are left out and leave no gap.
    """
    laps = distinct_by_driver(lap_times.where("milliseconds is not null")).groupBy("raceId", "driverId").agg(
        F.sort_array(F.collect_list(F.struct("lap", "milliseconds"))).alias("laps")
    )
    return laps.mapInArrow(_phases(cut_cost), "race_id long, driver_id long, phase int, first_lap int, last_lap int, laps long, median_ms double, shift_ms double")
