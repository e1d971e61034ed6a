"""The extended Taylor tool-life equation fitted to the lives that a plant observed.

The logarithm of life is linear in the logarithms of cutting speed, feed and depth, with normal scatter.
Runs that had not failed count as longer than observed. In terms of the coefficients divided by the
scatter, and of its inverse, the likelihood is concave, so Newton's method finds its one maximum.

Each step adds up the likelihood and its derivatives over the runs, wherever they lie, for all
materials at once. The driver sees 21 sums per material, however many runs there are.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.operators.physics import MINUTES_PER_CYCLE, cutting_speed
from wearline.operators.registry import end_reason_key

LEAST_FAILURES, MOST_STEPS = 10, 100
SETTINGS = ["speed", "feed", "depth"]
EFFECTS = ["intercept", *(f"{s}_effect" for s in SETTINGS), "scatter"]
_UPPER = np.triu_indices(5)
_erfc = np.frompyfunc(math.erfc, 1, 1)


def lives_by_setup(last: DataFrame, current_runs: DataFrame) -> DataFrame:
    """material, failed, and the logarithms of life in minutes, speed, feed and depth of runs with a valid set-up."""
    runs = current_runs.select(
        "unit_id", "material", F.coalesce(end_reason_key() == "failure", F.lit(False)).alias("failed"),
        cutting_speed(F.col("tool_diameter_mm"), F.col("rpm")).alias("speed"),
        F.col("feed_rate_mm_rev").alias("feed"), F.col("depth_of_cut_mm").alias("depth"),
    ).filter("speed > 0 and feed > 0 and depth > 0 and not isnan(speed + feed + depth)")
    life = F.log(F.col("_last") * F.lit(MINUTES_PER_CYCLE))
    return last.filter("_last > 0").join(runs, "unit_id").select("material", "failed", life.alias("life"), *[F.log(s).alias(s) for s in SETTINGS])


def _beyond(r: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logarithm of the chance that a standard normal exceeds ``r``, and its negative slope."""
    far = r > 30  # the chance itself would underflow
    chance = 0.5 * _erfc(np.where(far, 0, r) / math.sqrt(2)).astype(float)
    density = -r * r / 2 - math.log(math.sqrt(2 * math.pi))
    tail = np.where(far, r, 1) / (1 - np.where(far, r, 10.0) ** -2 + 3 * np.where(far, r, 10.0) ** -4)
    log = np.where(far, density - np.log(tail), np.log(chance))
    return log, np.exp(density - log)


def _sums(runs: pd.DataFrame, point: np.ndarray, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Log-likelihood, its slope and its upper triangle of second derivatives, but for the terms in the scatter alone."""
    scaled = (runs[["life", *SETTINGS]].to_numpy() - centre) / spread
    u = np.column_stack([np.ones(len(runs)), scaled[:, 1:], -scaled[:, 0]])
    r, failed = -u @ point, runs["failed"].to_numpy(bool)
    log, slope = _beyond(r)
    weight = np.where(failed, 1.0, slope * (slope - r))
    second = -(u * weight[:, None]).T @ u
    return np.concatenate([[np.where(failed, -r * r / 2, log).sum()], np.where(failed, r, slope) @ u, second[_UPPER]])


@dataclass
class _Climb:
    """Newton's method for one material: where it stands, its next step, and the result once found."""

    failures: int
    centre: np.ndarray
    spread: np.ndarray
    point: np.ndarray
    step: np.ndarray
    height: float = -math.inf
    done: bool = False
    found: bool = False

    @property
    def asked(self) -> np.ndarray:
        return self.point + self.step

    def advance(self, sums: np.ndarray) -> None:
        """Take the step if it led upwards, and choose the next one; else halve it."""
        inverse = self.asked[4]
        height = sums[0] + self.failures * math.log(inverse)
        if not height >= self.height - 1e-10 * abs(self.height):
            self.step = self.step / 2
            return
        self.point, self.height = self.asked, height
        slope, second = sums[1:6].copy(), np.zeros((5, 5))
        second[_UPPER] = sums[6:]
        second += np.triu(second, 1).T
        slope[4] += self.failures / inverse
        second[4, 4] -= self.failures / inverse**2
        bends = np.linalg.eigvalsh(-second)
        if not bends[0] > 1e-11 * bends[-1] or inverse > 1e7:  # flat in some direction, or without scatter
            self.done = True
            return
        self.step = np.linalg.solve(-second, slope)
        self.done = self.found = bool(slope @ self.step < 1e-16 * self.failures)
        while self.asked[4] <= 0:
            self.step = self.step / 2

    def effects(self) -> list[float | None]:
        if not self.found:
            return [None] * 5
        scatter = self.spread[0] / self.point[4]
        slopes = self.point[1:4] * scatter / self.spread[1:]
        intercept = self.centre[0] + self.point[0] * scatter - slopes @ self.centre[1:]
        return [float(v) for v in (intercept, *slopes, scatter)]


def taylor_life_calibration(lives: DataFrame) -> DataFrame:
    """Per material: runs, failures, and the effects of speed, feed and depth on the logarithm of tool life.

    ``lives`` is :func:`lives_by_setup`, stored as a table, since every step reads it. The effects are
    null with fewer than ten failures, or where the runs do not determine them: settings that never
    vary, or vary only together. Runs without a material form a group of their own.
    """
    columns = ["life", *SETTINGS]
    groups = lives.groupBy("material").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if("failed").alias("failures"),
        F.array(*[F.avg(c) for c in columns]).alias("centre"), F.array(*[F.stddev_pop(c) for c in columns]).alias("spread"),
    ).collect()
    start = np.array([0, 0, 0, 0, 1.0])
    climbs = {
        r["material"]: _Climb(r["failures"], np.array(r["centre"]), np.array(r["spread"]), np.zeros(5), start)
        for r in groups if r["failures"] >= LEAST_FAILURES and min(r["spread"]) > 1e-9
    }
    names = [f"s{i}" for i in range(21)]
    for _ in range(MOST_STEPS):
        asked = {m: (c.asked, c.centre, c.spread) for m, c in climbs.items() if not c.done}
        if not asked:
            break

        def add_up(batches, asked=asked):
            for batch in batches:
                for material, runs in batch.groupby("material", dropna=False):
                    material = None if pd.isna(material) else material
                    if material in asked:
                        yield pd.DataFrame([[material, *_sums(runs, *asked[material])]], columns=["material", *names])

        parts = lives.mapInPandas(add_up, "material string, " + ", ".join(f"{n} double" for n in names))
        for r in parts.groupBy("material").agg(*[F.sum(n) for n in names]).collect():
            climbs[r[0]].advance(np.array(r[1:]))
    rows = [(r["material"], r["runs"], r["failures"], *(climbs[r["material"]].effects() if r["material"] in climbs else [None] * 5)) for r in groups]
    return lives.sparkSession.createDataFrame(rows, "material string, runs long, failures long, " + ", ".join(f"{e} double" for e in EFFECTS))
