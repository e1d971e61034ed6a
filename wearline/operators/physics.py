"""Machining physics: cutting speed, Taylor tool life, planned cycle budgets and nominal responses.

These are closed-form formulas applied as column expressions, either to the
run registry (one row per run) or beside each reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.functions.columns import nan_to_null

# Extended Taylor equation defaults: V * T^n * f^a * d^b = C.
TAYLOR_C, TAYLOR_N, TAYLOR_A, TAYLOR_B = 380.0, 0.28, 0.15, 0.10
MINUTES_PER_CYCLE = 3.2
MIN_PLANNED_CYCLES, MAX_PLANNED_CYCLES = 90.0, 260.0


def cutting_speed(diameter: Column, rpm: Column) -> Column:
    """Surface speed in m/min: pi * diameter(mm) * rpm / 1000."""
    return F.pi() * diameter * rpm / F.lit(1000.0)


def taylor_tool_life(
    speed: Column,
    feed: Column,
    depth: Column,
    C: float = TAYLOR_C,
    n: float = TAYLOR_N,
    a: float = TAYLOR_A,
    b: float = TAYLOR_B,
) -> Column:
    """Tool life in minutes, ``(C / (v * f^a * d^b))^(1/n)``; null unless v, f and d are all positive."""
    ok = (speed > 0) & (feed > 0) & (depth > 0)
    life = F.pow(F.lit(C) / (speed * F.pow(feed, F.lit(a)) * F.pow(depth, F.lit(b))), F.lit(1.0 / n))
    return F.when(F.coalesce(ok, F.lit(False)), life)


def planned_cycles(life_minutes: Column) -> Column:
    """Cycle budget: life / 3.2 minutes per cycle, clamped to [90, 260], then truncated."""
    per_cycle = life_minutes / F.lit(MINUTES_PER_CYCLE)
    clamped = (
        F.when(per_cycle < F.lit(MIN_PLANNED_CYCLES), F.lit(MIN_PLANNED_CYCLES))
        .when(per_cycle > F.lit(MAX_PLANNED_CYCLES), F.lit(MAX_PLANNED_CYCLES))
        .otherwise(per_cycle)
    )
    return F.when(life_minutes.isNotNull(), F.floor(clamped).cast("int"))


def run_physics(current_runs: DataFrame, **taylor) -> DataFrame:
    """Per run: cutting speed, Taylor tool life and planned cycles from its current set-up."""
    v = cutting_speed(F.col("tool_diameter_mm"), F.col("rpm"))
    life = taylor_tool_life(v, F.col("feed_rate_mm_rev"), F.col("depth_of_cut_mm"), **taylor)
    return current_runs.select(
        "unit_id",
        v.alias("cutting_speed_m_min"),
        life.alias("tool_life_min"),
        planned_cycles(life).alias("planned_cycles"),
    )


def expected_wear(p: Column) -> Column:
    """Three-stage flank wear (mm) at life fraction p: break-in, steady and runaway wear."""
    return (
        F.lit(0.05) * (F.lit(1.0) - F.exp(F.lit(-6.0) * p))
        + F.lit(0.10) * p
        + F.lit(0.18) * F.pow(p, F.lit(8.0))
    )


def _fpow(x: Column, e: float) -> Column:
    """``x ** e`` with null (not NaN) for a negative base under a fractional power."""
    return nan_to_null(F.pow(x, F.lit(e)))


def expected_signals(vb: Column, p: Column, nominal_flow: Column, depth: Column, feed: Column, speed: Column) -> dict:
    """Expected value of the seven process and condition signals at wear VB and life fraction p."""
    force = F.lit(2200.0) * depth * feed * (F.lit(1.0) + F.lit(1.4) * vb)
    return {
        "exp_vibration": F.lit(0.8) + F.lit(4.2) * vb + F.lit(0.9) * F.pow(p, F.lit(10.0)),
        "exp_kurtosis": F.lit(3.0) + F.lit(9.0) * _fpow(vb, 1.6),
        "exp_temp_rise": F.lit(8.0) + F.lit(55.0) * vb + F.lit(6.0) * F.pow(p, F.lit(6.0)),
        "exp_acoustic": F.lit(0.15) + F.lit(1.8) * _fpow(vb, 1.3),
        "exp_coolant": nominal_flow * (F.lit(1.0) - F.lit(0.05) * p),
        "exp_force": force,
        "exp_power": force * speed / F.lit(60000.0) * (F.lit(1.0) + F.lit(0.35) * vb),
    }


# Observed signal behind each expected value.
OBSERVED = {
    "vibration": "vibration_rms_ms2",
    "kurtosis": "spectral_kurtosis",
    "temp_rise": "spindle_temp_rise_C",
    "acoustic": "acoustic_emission_V",
    "coolant": "coolant_flow_Lmin",
    "force": "cutting_force_N",
    "power": "motor_power_kW",
}


def _runs_sql(select: str) -> str:
    from wearline.operators.registry import CURRENT_RUNS_SQL

    return f"""
WITH runs AS ({CURRENT_RUNS_SQL}),
v AS (SELECT unit_id, feed_rate_mm_rev AS f, depth_of_cut_mm AS d, pi() * tool_diameter_mm * rpm / 1000.0e0 AS v FROM runs),
t AS (SELECT *, CASE WHEN v > 0 AND f > 0 AND d > 0 THEN
  pow(380.0e0 / (v * pow(f, 0.15e0) * pow(d, 0.10e0)), 1.0e0 / 0.28e0) END AS tool_life_min FROM v)
SELECT {select} FROM t"""


# Reference SQL (DuckDB) over raw ``tool_runs``.
CUTTING_SPEED_SQL = _runs_sql("unit_id, v AS cutting_speed_m_min")
TAYLOR_TOOL_LIFE_SQL = _runs_sql("unit_id, v AS cutting_speed_m_min, tool_life_min")
PLANNED_LIFE_CYCLES_SQL = _runs_sql(
    "unit_id, tool_life_min, CAST(floor(CASE WHEN tool_life_min / 3.2e0 < 90 THEN 90.0e0 "
    "WHEN tool_life_min / 3.2e0 > 260 THEN 260.0e0 ELSE tool_life_min / 3.2e0 END) AS INTEGER) AS planned_cycles"
)
