"""Tool life across the fleet: survival curves by material, and fitted wear curves of failed runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline.functions.columns import safe_div
from wearline.operators.lifecycle import with_life_fraction
from wearline.operators.registry import end_reason_key

# Share of the nominal wear curve's break-in, steady and runaway stages, in mm.
NOMINAL_STAGES = (0.05, 0.10, 0.18)


def tool_survival_curve(last: DataFrame, current_runs: DataFrame) -> DataFrame:
    """Share of tools still cutting after each cycle at which one failed, per workpiece material.

    The product-limit estimate. Runs swapped by plan or still open have not failed at their last
    cycle: they count among the tools at risk up to it. Runs are first counted per material and
    cycle; the running sums then pass over these counts only, at most one per cycle of the longest life.
    """
    failed = F.coalesce(end_reason_key() == "failure", F.lit(False))
    runs = last.join(current_runs.select("unit_id", "material", failed.alias("_failed")), "unit_id")
    counts = runs.groupBy("material", F.col("_last").alias("cycle")).agg(
        F.count_if("_failed").alias("failures"), F.count(F.lit(1)).alias("_runs")
    )
    material, first = Window.partitionBy("material"), Window.unboundedPreceding
    at_risk = F.sum("_runs").over(material.orderBy(F.col("cycle").desc()).rowsBetween(first, 0))
    steps = counts.withColumn("at_risk", at_risk).filter("failures > 0")
    left = F.lit(1.0) - F.col("failures") / F.col("at_risk")
    survival = F.product(left).over(material.orderBy("cycle").rowsBetween(first, 0))
    return steps.select("material", "cycle", "failures", "at_risk", survival.alias("survival"))


def wear_stages(p: Column) -> list[Column]:
    """The three stages of a wear curve at life fraction ``p``: break-in, steady wear and runaway."""
    return [F.lit(1.0) - F.exp(F.lit(-6.0) * p), p, F.pow(p, F.lit(8.0))]


def _quadratic(matrix: dict[tuple[int, int], Column], c: list[Column]) -> Column:
    return sum((c[i] * c[j] * matrix[min(i, j), max(i, j)] for i in range(3) for j in range(3)), F.lit(0.0))


def _solution(m: dict[tuple[int, int], Column], y: list[Column]) -> list[Column]:
    """The solution of a symmetric system of three equations; null if it has no unique one."""
    a, b, c, d, e, f = m[0, 0], m[0, 1], m[0, 2], m[1, 1], m[1, 2], m[2, 2]
    minors = [[d * f - e * e, c * e - b * f, b * e - c * d], [c * e - b * f, a * f - c * c, b * c - a * e], [b * e - c * d, b * c - a * e, a * d - b * b]]
    determinant = a * minors[0][0] + b * minors[0][1] + c * minors[0][2]
    return [safe_div(row[0] * y[0] + row[1] * y[1] + row[2] * y[2], determinant) for row in minors]


def tool_wear_curve_fit(clean: DataFrame, current_runs: DataFrame, last: DataFrame) -> DataFrame:
    """Least-squares wear curve of every failed run, and how far it lies from the nominal one.

    All results follow from sums over a run's readings, which Spark adds up in parts before it
    shuffles, so a run of any length needs no task of its own.
    """
    failed = current_runs.filter(end_reason_key() == "failure").select("unit_id")
    rows = with_life_fraction(clean.select("unit_id", "cycle", "flank_wear_VB_mm"), last=last.join(failed, "unit_id"))
    wear, p = F.col("flank_wear_VB_mm"), F.col("life_fraction")
    third = F.ceil(F.col("cycle") * 3 / F.col("_last"))
    x, used, early = wear_stages(p), wear.isNotNull(), wear.isNotNull() & (third == 1)
    pairs = [(i, j) for i in range(3) for j in range(i, 3)]
    sums = rows.groupBy("unit_id").agg(
        F.count(wear).alias("readings"),
        F.count_if(early).alias("_early"),
        F.count_if(used & (third == 2)).alias("_middle"),
        F.count_if(used & (third == 3)).alias("_late"),
        F.sum(wear * wear).alias("_yy"),
        *[F.sum(x[i] * wear).alias(f"_y{i}") for i in range(3)],
        *[F.sum(F.when(early, x[i])).alias(f"_e{i}") for i in range(3)],
        *[F.sum(F.when(used, x[i] * x[j])).alias(f"_x{i}{j}") for i, j in pairs],
    )
    matrix, y = {(i, j): F.col(f"_x{i}{j}") for i, j in pairs}, [F.col(f"_y{i}") for i in range(3)]
    enough = (F.col("_early") > 0) & (F.col("_middle") > 0) & (F.col("_late") > 0)
    names = ["break_in", "steady", "runaway"]
    fitted = sums.withColumns({n: F.when(enough, c) for n, c in zip(names, _solution(matrix, y))})
    fit = [F.col(n) for n in names]
    squares = F.col("_yy") - F.lit(2.0) * sum((c * v for c, v in zip(fit, y)), F.lit(0.0)) + _quadratic(matrix, fit)
    off = [c - F.lit(n) for c, n in zip(fit, NOMINAL_STAGES)]
    root = lambda total: F.sqrt(F.when(total < 0, 0.0).otherwise(total) / F.col("readings"))
    return fitted.select(
        "unit_id", "readings", *names,
        root(squares).alias("fit_rmse_mm"),
        root(_quadratic(matrix, off)).alias("deviation_rms_mm"),
        (sum((c * F.col(f"_e{i}") for i, c in enumerate(off)), F.lit(0.0)) / F.col("_early")).alias("early_deviation_mm"),
    )


def _survival_sql() -> str:
    from wearline.operators.ingest import CLEAN_READINGS_SQL
    from wearline.operators.registry import TOOL_RUNS_MERGE_SQL

    return f"""
WITH clean AS ({CLEAN_READINGS_SQL}), current_runs AS ({TOOL_RUNS_MERGE_SQL}),
lives AS (
  SELECT r.material, max(c.cycle) AS t, coalesce(lower(trim(any_value(r.end_reason))) = 'failure', false) AS failed
  FROM clean c JOIN current_runs r ON r.unit_id = c.unit_id GROUP BY c.unit_id, r.material
),
steps AS (
  SELECT f.material, f.t AS cycle, count(*) AS failures,
    (SELECT count(*) FROM lives l WHERE l.material IS NOT DISTINCT FROM f.material AND l.t >= f.t) AS at_risk
  FROM lives f WHERE f.failed GROUP BY f.material, f.t
)
SELECT *, product(1 - failures / at_risk) OVER (PARTITION BY material ORDER BY cycle) AS survival FROM steps"""


# Reference SQL (DuckDB) over raw ``telemetry`` and ``tool_runs``.
TOOL_SURVIVAL_CURVE_SQL = _survival_sql()
