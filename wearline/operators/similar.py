"""Remaining life of open tool runs, forecast from the failed runs whose wear went the same way."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearline.operators.registry import end_reason_key

SIMILAR_RUNS = 10
READINGS_PER_BLOCK = 1 << 19
STRETCH = 64
RUNS_AT_ONCE = 256


def _stretches(readings: pd.DataFrame) -> tuple[pd.DataFrame, dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """The runs in order of their last cycle, and for every ``STRETCH`` cycles the places of the runs measured there,
    their wear (0 where missing) and where it was measured."""
    runs = readings.groupby(["last", "run"], as_index=False).size()
    place = pd.Series(runs.index, runs["run"])[readings["run"]].to_numpy()
    cycle, wear, found = readings["cycle"].to_numpy(), readings["wear"].to_numpy(), {}
    order = np.argsort(cycle // STRETCH, kind="stable")
    stretches, starts = np.unique(cycle[order] // STRETCH, return_index=True)
    for stretch, own in zip(stretches.tolist(), np.split(order, starts[1:])):
        members, row = np.unique(place[own], return_inverse=True)
        values, measured = np.zeros((len(members), STRETCH)), np.zeros((len(members), STRETCH), bool)
        values[row, cycle[own] % STRETCH], measured[row, cycle[own] % STRETCH] = wear[own], True
        found[stretch] = members, values, measured
    return runs, found


def _mean_squares(i: np.ndarray, j: np.ndarray, asked: dict, known: dict) -> np.ndarray:
    """Mean square difference of each pair of an asked run ``i`` and a known run ``j``, over the cycles both measured."""
    total, shared = np.zeros(len(i)), np.zeros(len(i))
    for stretch in asked.keys() & known.keys():
        (a_runs, a, a_has), (b_runs, b, b_has) = asked[stretch], known[stretch]
        pair = np.flatnonzero(np.isin(i, a_runs) & np.isin(j, b_runs))
        at, to = np.searchsorted(a_runs, i[pair]), np.searchsorted(b_runs, j[pair])
        both = a_has[at] & b_has[to]
        total[pair] += np.where(both, (a[at] - b[to]) ** 2, 0.0).sum(axis=1)
        shared[pair] += both.sum(axis=1)
    return total / shared


def nearest_in_block(asked: pd.DataFrame, known: pd.DataFrame, most: int) -> pd.DataFrame:
    """For every asked run the known runs that can be among its ``most`` nearest, with their exact distance.

    Both have run, last (cycle), cycle and wear. Matrix products give every pair's distance up to a rounding
    error; the pairs that it leaves in question are measured again, reading by reading.
    """
    (a_runs, a_wear), (b_runs, b_wear) = _stretches(asked), _stretches(known)
    lasts, lives, found = a_runs["last"].to_numpy(), b_runs["last"].to_numpy(), []
    for start in range(0, len(a_runs), RUNS_AT_ONCE):
        stop, first = min(start + RUNS_AT_ONCE, len(a_runs)), np.searchsorted(lives, lasts[start], "right")
        size = stop - start, len(b_runs) - first
        if not size[1]:
            break
        squares, shared, a_size, b_size = np.zeros(size), np.zeros(size), np.zeros((size[0], 1)), np.zeros(size[1])
        for stretch in a_wear.keys() & b_wear.keys():
            (at, a, a_has), (to, b, b_has) = a_wear[stretch], b_wear[stretch]
            own, other = slice(*np.searchsorted(at, [start, stop])), slice(np.searchsorted(to, first), None)
            at, a, a_has, to, b, b_has = at[own] - start, a[own], a_has[own] * 1.0, to[other] - first, b[other], b_has[other] * 1.0
            pairs = np.ix_(at, to)
            with np.errstate(invalid="ignore", over="ignore"):
                squares[pairs] += np.hstack([a**2, a_has, -2 * a]) @ np.hstack([b_has, b**2, b]).T
                a_size[at, 0] += (a**2).sum(axis=1)
                b_size[to] += (b**2).sum(axis=1)
            shared[pairs] += a_has @ b_has.T
        enough = (shared > 0) & (2 * shared >= a_runs["size"].to_numpy()[start:stop, None]) & (lives[first:] > lasts[start:stop, None])
        with np.errstate(invalid="ignore", divide="ignore", over="ignore"):
            error = 1e-15 * (shared + 16) * (a_size + b_size)
            unsure = ~np.isfinite(squares + error)
            high = np.where(enough & ~unsure, (squares + error) / shared, np.inf)
            limit = np.partition(high, most - 1, axis=1)[:, most - 1 : most] if size[1] > most else np.full((size[0], 1), np.inf)
            # Distances are compared to nine decimals, so a little more than the limit can still be a tie.
            i, j = np.nonzero(enough & (unsure | ((squares - error) / shared <= (np.sqrt(np.maximum(limit, 0)) + 2e-9) ** 2 * (1 + 1e-12))))
        for some in np.array_split(np.arange(len(i)), len(i) // 100_000 + 1):
            own, other = i[some] + start, j[some] + first
            found.append(pd.DataFrame({
                "unit_id": a_runs["run"].to_numpy()[own], "last_cycle": lasts[own], "_similar": b_runs["run"].to_numpy()[other],
                "_life": lives[other], "_square": _mean_squares(own, other, a_wear, b_wear),
            }))
    if not found:
        return pd.DataFrame({c: [] for c in ("unit_id", "last_cycle", "_similar", "_life", "_square")})
    pairs = pd.concat(found).sort_values(["_square", "_similar"])
    # Of runs that are equally far to the last bit, only the first can be chosen.
    return pairs[pairs.groupby(["unit_id", "_square"], dropna=False).cumcount() < most]


def similar_run_forecast(clean: DataFrame, current_runs: DataFrame, most: int = SIMILAR_RUNS) -> DataFrame:
    """Cycles left of every open run, from the ``most`` failed runs with the least distance in wear.

    The distance is the root mean square difference of flank wear over the cycles that both runs
    measured, up to the open run's last one. A failed run counts if it lasted longer and shares at
    least half of the open run's measured cycles. A run without such evidence has no forecast.

    Open and failed runs are dealt into blocks of about ``READINGS_PER_BLOCK`` readings, and every block
    of the ones meets every block of the others in a task that hands on only the nearest runs. So the
    comparisons grow with open times failed runs, but what is shuffled does not. Failed runs are cut at
    the last cycle that an open run could be compared at, and open runs that outlasted every failure are
    left out before, so a run that never ends adds nothing.
    """
    runs = current_runs.select("unit_id", "is_open", (end_reason_key() == "failure").alias("_failed"))
    spans = clean.groupBy("unit_id").agg(F.max("cycle").alias("last")).join(runs, "unit_id")
    open_runs, failed = spans.filter("is_open").select("unit_id", "last"), spans.filter("_failed").select("unit_id", "last")
    comparable = open_runs.filter(F.col("last") < failed.select(F.max("last")).scalar())
    reach = comparable.select(F.max("last")).scalar()

    wear = clean.filter("flank_wear_VB_mm is not null").select("unit_id", "cycle", F.col("flank_wear_VB_mm").alias("wear"))
    asked = wear.join(comparable, "unit_id")
    known = wear.filter(F.col("cycle") <= reach).join(failed, "unit_id")
    rows, columns = (table.count() // READINGS_PER_BLOCK + 1 for table in (asked, known))

    def dealt(table: DataFrame, own: int, others: int, cell) -> DataFrame:
        """The readings, once for every block of the other side."""
        block = F.pmod(F.xxhash64("unit_id"), F.lit(own))
        met = table.withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
        cells = met.select(cell(block, F.col("_other")).cast("long"), "unit_id", "last", "cycle", "wear")
        return cells.toDF("_cell", "run", "last", "cycle", "wear").repartition(2 * rows * columns, "_cell")

    pairs = (
        dealt(asked, rows, columns, lambda own, other: own * columns + other).groupBy("_cell")
        .cogroup(dealt(known, columns, rows, lambda own, other: other * columns + own).groupBy("_cell"))
        .applyInPandas(lambda a, b: nearest_in_block(a, b, most), "unit_id long, last_cycle int, _similar long, _life int, _square double")
        .withColumn("_distance", F.round(F.sqrt("_square"), 9))
    )
    nearest = Window.partitionBy("unit_id").orderBy("_distance", "_similar")
    remainder = F.col("_life") - F.col("last_cycle")
    evidence = pairs.withColumn("_rank", F.row_number().over(nearest)).filter(F.col("_rank") <= most).groupBy("unit_id").agg(
        F.sort_array(F.collect_list(F.struct("_rank", "_similar")))["_similar"].alias("similar_units"),
        F.min("_distance").alias("nearest_distance_mm"),
        F.avg(remainder).alias("cycles_left"), F.min(remainder).alias("cycles_left_min"), F.max(remainder).alias("cycles_left_max"),
    )
    return open_runs.withColumnRenamed("last", "last_cycle").join(evidence, "unit_id", "left").select(
        "unit_id", "last_cycle", F.coalesce("similar_units", F.array().cast("array<bigint>")).alias("similar_units"),
        "nearest_distance_mm", "cycles_left", "cycles_left_min", "cycles_left_max",
    )


def _similar_sql() -> str:
    from wearline.operators.ingest import CLEAN_READINGS_SQL
    from wearline.operators.registry import TOOL_RUNS_MERGE_SQL

    return f"""
WITH clean AS ({CLEAN_READINGS_SQL}), current_runs AS ({TOOL_RUNS_MERGE_SQL}),
spans AS (
  SELECT unit_id, is_open, lower(trim(end_reason)) = 'failure' AS failed, max(cycle) AS last, count(flank_wear_VB_mm) AS measured
  FROM clean JOIN current_runs USING (unit_id) GROUP BY ALL
),
pairs AS (
  SELECT o.unit_id, f.unit_id AS other, f.last - o.last AS remainder,
    round(sqrt(avg((a.flank_wear_VB_mm - b.flank_wear_VB_mm) ** 2)), 9) AS distance
  FROM spans o JOIN spans f ON o.is_open AND f.failed AND f.last > o.last
  JOIN clean a ON a.unit_id = o.unit_id JOIN clean b ON b.unit_id = f.unit_id AND b.cycle = a.cycle
  WHERE a.flank_wear_VB_mm IS NOT NULL AND b.flank_wear_VB_mm IS NOT NULL
  GROUP BY o.unit_id, f.unit_id, f.last, o.last, o.measured HAVING 2 * count(*) >= o.measured
),
best AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY unit_id ORDER BY distance, other) <= {SIMILAR_RUNS})
SELECT s.unit_id, s.last AS last_cycle, coalesce(list(other ORDER BY distance, other) FILTER (WHERE other IS NOT NULL), []) AS similar_units,
  min(distance) AS nearest_distance_mm, avg(remainder) AS cycles_left,
  CAST(min(remainder) AS INT) AS cycles_left_min, CAST(max(remainder) AS INT) AS cycles_left_max
FROM spans s LEFT JOIN best b ON b.unit_id = s.unit_id WHERE s.is_open GROUP BY s.unit_id, s.last"""


# Reference SQL (DuckDB) over raw ``telemetry`` and ``tool_runs``.
SIMILAR_RUN_FORECAST_SQL = _similar_sql()
