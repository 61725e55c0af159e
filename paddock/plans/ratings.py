"""Driver ratings from finishing order: a pairwise (Elo) rating and a link-analysis score.

Both start from the same input: current results (exact repeats once) with one place
per driver and race, the smallest positionOrder of the driver's rows there.

**Elo.** Ratings change race by race in date order, and every race depends on the
ones before it, so the work is a sequential chain. The chain is cut into chunks of
consecutive race dates holding at most ``chunk_races`` races. The places are written
once in order of date, so a chunk reads its own dates only. For each chunk one
task receives only that chunk's results and the current ratings of the drivers in
it, replays the chunk race by race, and returns the drivers' new ratings, which are
merged into the ratings table and written to the checkpoint folder. No task ever
holds more than a chunk, and a lost executor costs one chunk.

**Head-to-head score.** A PageRank over the graph with an edge from each driver to
every driver who finished ahead of them in a race (weight: number of such races).
The edges are never built: in one iteration a driver's incoming score is the sum,
over the races they ran, of ``score / out-weight`` of the drivers who finished
behind them, which is a suffix sum over places within the race, computed with a
window over the race. Places are dealt out by race once; in each iteration only the
scores, one row per driver, travel to them and back. Ranks are checkpointed every iteration
to keep the plan and the lineage short.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import ensure_checkpoint_dir, new_workspace
from ..operators.snapshots import current_results, latest_snapshot

START_RATING = 1500.0
K_FACTOR = 32.0


def race_places(results: DataFrame, races: DataFrame | None = None) -> DataFrame:
    """One row per (race, driver): the driver's best place; with the race date if
    ``races`` is given (then undated or unknown races drop)."""
    cur = current_results(results).distinct().where(F.col("raceId").isNotNull())
    places = cur.groupBy("raceId", "driverId").agg(F.min("positionOrder").alias("pos"))
    if races is None:
        return places
    r = latest_snapshot(races).where(F.col("date").isNotNull()).select("raceId", "date")
    return places.join(r, "raceId", "inner")


# --- Elo -------------------------------------------------------------------------


def _elo_functions(k: float, start: float):
    """The per-chunk replay, built as closures so Spark ships them to executors by
    value, with nothing but numpy and pandas to import there."""

    def update(frame: pd.DataFrame, ratings: dict, counts: dict) -> None:
        """Apply races in (date, raceId) order to ``ratings`` and ``counts`` in place.

        Each driver gains ``k / (n - 1)`` times the sum over the other drivers of the
        actual score (1, 0.5 or 0 as they finished ahead, level or behind) minus the
        expected score ``1 / (1 + 10 ** ((Rj - Ri) / 400))``, with pre-race ratings.
        """
        frame = frame.sort_values(["date", "raceId", "driverId"])
        for _, race in frame.groupby(["date", "raceId"], sort=False):
            n = len(race)
            if n < 2:
                continue
            ids = race["driverId"].to_numpy()
            pos = race["pos"].to_numpy(dtype=float)
            r = np.array([ratings.get(int(i), start) for i in ids])
            expected = 1.0 / (1.0 + 10.0 ** ((r[None, :] - r[:, None]) / 400.0))
            np.fill_diagonal(expected, 0.0)
            order = np.sort(pos)
            right = np.searchsorted(order, pos, side="right")
            left = np.searchsorted(order, pos, side="left")
            actual = (n - right) + 0.5 * (right - left - 1)
            gain = (k / (n - 1)) * (actual - expected.sum(axis=1))
            for i, g in zip(ids, gain):
                ratings[int(i)] = ratings.get(int(i), start) + float(g)
                counts[int(i)] = counts.get(int(i), 0) + 1

    def replay(rows: pd.DataFrame, prior: pd.DataFrame) -> pd.DataFrame:
        rate = dict(zip(prior["driverId"].astype("int64"), prior["rating"].astype(float)))
        seen = dict(zip(prior["driverId"].astype("int64"), prior["races"].astype("int64")))
        update(rows, rate, seen)
        out = [(int(d), rate.get(int(d), start), seen.get(int(d), 0)) for d in set(rows["driverId"])]
        return pd.DataFrame(out, columns=["driverId", "rating", "races"])

    return update, replay


def _chunk_dates(per_date: list[tuple], chunk_races: int) -> list[tuple]:
    """Consecutive date ranges holding at most ``chunk_races`` races (a busier single
    date forms a chunk of its own)."""
    chunks, lo, hi, n = [], None, None, 0
    for d, c in per_date:
        if lo is not None and n + c > chunk_races:
            chunks.append((lo, hi))
            lo, n = None, 0
        if lo is None:
            lo = d
        hi, n = d, n + c
    if lo is not None:
        chunks.append((lo, hi))
    return chunks


RATINGS_SCHEMA = "driverId BIGINT, rating DOUBLE, races BIGINT"


def elo_ratings(results: DataFrame, races: DataFrame, chunk_races: int = 5000, k: float = K_FACTOR) -> DataFrame:
    """Elo rating and rated-race count per driver, replayed in (date, raceId) order."""
    spark: SparkSession = results.sparkSession
    ensure_checkpoint_dir(spark)
    workspace = new_workspace(spark, "elo")
    ordered = race_places(results, races).repartitionByRange("date").sortWithinPartitions("date")
    ordered.write.parquet(f"{workspace}/places")
    places = spark.read.parquet(f"{workspace}/places")
    # One row per race date reaches the driver: the calendar, not the data, sets its size.
    per_date = [
        (r["date"], r["n"])
        for r in places.groupBy("date").agg(F.countDistinct("raceId").alias("n")).orderBy("date").collect()
    ]
    ratings = spark.createDataFrame([], RATINGS_SCHEMA)
    replay = _elo_functions(k, START_RATING)[1]
    for step, (lo, hi) in enumerate(_chunk_dates(per_date, chunk_races)):
        chunk = places.where(F.col("date").between(F.lit(lo), F.lit(hi)))
        known = ratings.join(chunk.select("driverId").distinct(), "driverId", "left_semi")

        updated = (
            chunk.groupBy(F.lit(step).alias("_chunk"))
            .cogroup(known.groupBy(F.lit(step).alias("_chunk")))
            .applyInPandas(replay, RATINGS_SCHEMA)
        )
        merged = ratings.join(updated.select("driverId"), "driverId", "left_anti").unionByName(updated)
        path = f"{workspace}/step_{step}"
        merged.write.mode("errorifexists").parquet(path)
        ratings = spark.read.parquet(path)
    return ratings.select(
        F.col("driverId").alias("driver_id"), "rating", F.col("races").cast("bigint").alias("races")
    )


# --- head-to-head score -------------------------------------------------------------


def head_to_head_rank(
    results: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-9,
    max_iter: int = 200,
) -> DataFrame:
    """Link-analysis score of every driver over the "finished behind" graph."""
    spark: SparkSession = results.sparkSession
    ensure_checkpoint_dir(spark)
    cores = spark.sparkContext.defaultParallelism
    partitions = max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    places = race_places(results).where("pos is not null").repartition(partitions, "raceId").cache()
    # Out-weight of a driver: over their races, how many drivers finished strictly ahead.
    faster = Window.partitionBy("raceId").orderBy("pos").rangeBetween(Window.unboundedPreceding, -1)
    ahead = places.select("driverId", F.count(F.lit(1)).over(faster).alias("ahead"))
    out_weight = ahead.groupBy("driverId").agg(F.sum("ahead").cast("double").alias("w")).cache()
    n = out_weight.count()
    if n == 0:
        return spark.createDataFrame([], "driver_id BIGINT, score DOUBLE")
    ranks = out_weight.select("driverId", "w", F.lit(1.0 / n).alias("r"))
    dangling = ranks.where(F.col("w") == 0).agg(F.sum("r")).first()[0] or 0.0
    slower = Window.partitionBy("raceId").orderBy(F.col("pos").desc()).rangeBetween(Window.unboundedPreceding, -1)
    for _ in range(max_iter):
        share = ranks.where(F.col("w") > 0).select("driverId", (F.col("r") / F.col("w")).alias("x"))
        # Two numbers per driver: small enough for every task, so the places stay where they are.
        shared = places.join(F.broadcast(share), "driverId", "left")
        incoming = shared.select("driverId", F.sum("x").over(slower).alias("inc")).groupBy("driverId").agg(F.sum("inc").alias("inc"))
        base = (1.0 - damping) / n + damping * dangling / n
        new = ranks.select("driverId", "w").join(incoming, "driverId", "left").select(
            "driverId", "w", (F.lit(base) + damping * F.coalesce("inc", F.lit(0.0))).alias("r")
        )
        # Each iteration reads the previous ranks twice, so the plan would double
        # every iteration; a reliable checkpoint cuts it back to a scan. One row per
        # driver: kept in as many partitions as the cluster has cores.
        new = new.coalesce(cores).checkpoint()
        # Two numbers per iteration reach the driver: the change, and the next
        # iteration's dangling mass.
        stats = (
            new.join(ranks.select("driverId", F.col("r").alias("old")), "driverId")
            .agg(
                F.sum(F.abs(F.col("r") - F.col("old"))).alias("delta"),
                F.sum(F.when(F.col("w") == 0, F.col("r"))).alias("dangling"),
            )
            .first()
        )
        ranks = new
        dangling = stats["dangling"] or 0.0
        if stats["delta"] is not None and stats["delta"] < tol:
            return ranks.select(F.col("driverId").alias("driver_id"), F.col("r").alias("score"))
    raise RuntimeError(f"the scores still change by more than {tol} after {max_iter} rounds")


def brute_force_head_to_head(places: pd.DataFrame, damping: float = 0.85, iters: int = 1000) -> dict[int, float]:
    """Dense power iteration over explicitly built edges, for checking small inputs."""
    ids = sorted(set(int(i) for i in places["driverId"]))
    index = {d: i for i, d in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for _, race in places.groupby("raceId"):
        rows = list(zip(race["driverId"], race["pos"]))
        for a, pa in rows:
            for b, pb in rows:
                if pa > pb:
                    w[index[int(a)], index[int(b)]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        dangling = r[out == 0].sum()
        flow = np.zeros(n)
        nz = out > 0
        flow += (r[nz] / out[nz]) @ w[nz]
        r = (1 - damping) / n + damping * (flow + dangling / n)
    return {d: float(r[index[d]]) for d in ids}


def brute_force_elo(places: pd.DataFrame, k: float = K_FACTOR) -> dict[int, tuple[float, int]]:
    """Direct race-by-race Elo over all rows with explicit pairs, for checking."""
    rating: dict[int, float] = {}
    count: dict[int, int] = {}
    for _, race in places.sort_values(["date", "raceId"]).groupby(["date", "raceId"], sort=False):
        rows = list(zip(race["driverId"].astype(int), race["pos"]))
        n = len(rows)
        if n < 2:
            continue
        pre = {d: rating.get(d, START_RATING) for d, _ in rows}
        for d, p in rows:
            total = 0.0
            for e, q in rows:
                if e == d:
                    continue
                s = 1.0 if p < q else (0.5 if p == q else 0.0)
                total += s - 1.0 / (1.0 + math.pow(10.0, (pre[e] - pre[d]) / 400.0))
            rating[d] = pre[d] + k / (n - 1) * total
            count[d] = count.get(d, 0) + 1
    for d in places["driverId"].astype(int):
        rating.setdefault(int(d), START_RATING)
        count.setdefault(int(d), 0)
    return {d: (rating[d], count[d]) for d in rating}
