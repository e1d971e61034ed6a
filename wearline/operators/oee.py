"""Overall equipment effectiveness and savings under time-based versus condition-based maintenance.

One row per plant scenario (a production line, period or what-if). A null
assumption takes the plant default. Everything is a projection: no shuffle.

``scrap_rate_reduction_pct`` is a fraction (0.35 means 35 %), and planned tool
swaps are costed at the unplanned downtime rate, as in the plant's own model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.functions.columns import safe_div
from wearline.schemas import SCENARIO_DEFAULTS

KPI_COLUMNS = [
    "oee_tbm_pct",
    "oee_cbm_pct",
    "oee_uplift_pct_points",
    "availability_tbm_pct",
    "availability_cbm_pct",
    "quality_tbm_pct",
    "quality_cbm_pct",
    "performance_tbm_pct",
    "performance_cbm_pct",
    "downtime_hours_avoided_per_month",
    "monthly_downtime_savings_inr",
    "monthly_scrap_savings_inr",
    "total_monthly_savings_inr",
    "annual_savings_inr",
]


def resolve_assumptions(scenarios: DataFrame, defaults: dict[str, float] | None = None) -> DataFrame:
    """Scenario rows with every null assumption replaced by its default."""
    defaults = defaults or SCENARIO_DEFAULTS
    return scenarios.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def oee_kpis(scenarios: DataFrame, defaults: dict[str, float] | None = None) -> DataFrame:
    """Unrounded availability, quality, OEE and savings per scenario (resolved assumptions kept)."""
    s = resolve_assumptions(scenarios, defaults)
    c = F.col
    minutes = c("shift_hours_per_day") * c("shifts_per_day") * F.lit(60.0) * c("days_per_month")
    failures, residual = c("current_unplanned_failures_per_month_TBM"), c("residual_failures_per_month_CBM")
    hours_tbm = failures * c("avg_unplanned_stoppage_hours_TBM")
    hours_cbm = residual * c("avg_unplanned_stoppage_hours_CBM") + (failures - residual) * c("planned_swap_hours")
    s = s.withColumns(
        {
            "_minutes": minutes,
            "_hours_tbm": hours_tbm,
            "_hours_cbm": hours_cbm,
            "_parts": safe_div(minutes * F.lit(60.0), c("planned_cycle_time_sec")),
            "_scrap_tbm": c("baseline_scrap_parts_per_month"),
            "_scrap_cbm": c("baseline_scrap_parts_per_month") * (F.lit(1.0) - c("scrap_rate_reduction_pct")),
        }
    )
    s = s.withColumns(
        {
            "_avail_tbm": F.lit(1.0) - safe_div(c("_hours_tbm") * F.lit(60.0), c("_minutes")),
            "_avail_cbm": F.lit(1.0) - safe_div(c("_hours_cbm") * F.lit(60.0), c("_minutes")),
            "_qual_tbm": F.lit(1.0) - safe_div(c("_scrap_tbm"), c("_parts")),
            "_qual_cbm": F.lit(1.0) - safe_div(c("_scrap_cbm"), c("_parts")),
        }
    )
    s = s.withColumns(
        {
            "_oee_tbm": c("_avail_tbm") * c("performance_TBM") * c("_qual_tbm"),
            "_oee_cbm": c("_avail_cbm") * c("performance_CBM") * c("_qual_cbm"),
            "_hours_avoided": c("_hours_tbm") - c("_hours_cbm"),
        }
    )
    s = s.withColumns(
        {
            "_downtime_savings": c("_hours_avoided") * c("unplanned_downtime_cost_per_hour_INR"),
            "_scrap_savings": (c("_scrap_tbm") - c("_scrap_cbm")) * c("scrap_cost_per_part_INR"),
        }
    )
    return s.withColumn("_total_savings", c("_downtime_savings") + c("_scrap_savings"))


def oee_impact_report(scenarios: DataFrame, defaults: dict[str, float] | None = None) -> DataFrame:
    """KPI report per scenario: percentages and hours to 2 decimals, money to 0; uplift before rounding."""
    s = oee_kpis(scenarios, defaults)
    c = F.col

    def pct(x):
        return F.round(x * F.lit(100.0), 2)

    return s.select(
        "scenario_id",
        pct(c("_oee_tbm")).alias("oee_tbm_pct"),
        pct(c("_oee_cbm")).alias("oee_cbm_pct"),
        pct(c("_oee_cbm") - c("_oee_tbm")).alias("oee_uplift_pct_points"),
        pct(c("_avail_tbm")).alias("availability_tbm_pct"),
        pct(c("_avail_cbm")).alias("availability_cbm_pct"),
        pct(c("_qual_tbm")).alias("quality_tbm_pct"),
        pct(c("_qual_cbm")).alias("quality_cbm_pct"),
        pct(c("performance_TBM")).alias("performance_tbm_pct"),
        pct(c("performance_CBM")).alias("performance_cbm_pct"),
        F.round(c("_hours_avoided"), 2).alias("downtime_hours_avoided_per_month"),
        F.round(c("_downtime_savings"), 0).alias("monthly_downtime_savings_inr"),
        F.round(c("_scrap_savings"), 0).alias("monthly_scrap_savings_inr"),
        F.round(c("_total_savings"), 0).alias("total_monthly_savings_inr"),
        F.round(F.lit(12.0) * c("_total_savings"), 0).alias("annual_savings_inr"),
    )


ASSUMPTION_COLUMNS = list(SCENARIO_DEFAULTS)


def oee_report_records(scenarios: DataFrame, defaults: dict[str, float] | None = None) -> DataFrame:
    """The KPI report with each scenario's resolved assumptions nested as a struct."""
    report = oee_impact_report(scenarios, defaults)
    assumptions = resolve_assumptions(scenarios, defaults).select(
        "scenario_id", "line_id", "scenario_name", F.struct(*ASSUMPTION_COLUMNS).alias("assumptions")
    )
    return report.join(assumptions, "scenario_id", "inner")


def write_oee_report(scenarios: DataFrame, path: str, defaults: dict[str, float] | None = None) -> None:
    """Write one JSON record per scenario, replacing earlier output."""
    oee_report_records(scenarios, defaults).write.mode("overwrite").json(path)


BRIDGE_COMPONENTS = [
    ("Availability", "availability_tbm_pct", "availability_cbm_pct"),
    ("Performance", "performance_tbm_pct", "performance_cbm_pct"),
    ("Quality", "quality_tbm_pct", "quality_cbm_pct"),
    ("OEE", "oee_tbm_pct", "oee_cbm_pct"),
]


def oee_bridge(report: DataFrame) -> DataFrame:
    """Availability, performance, quality and OEE side by side for both maintenance modes."""
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(name).alias("component"),
                F.col(t).alias("tbm_pct"),
                F.col(cb).alias("cbm_pct"),
            )
            for i, (name, t, cb) in enumerate(BRIDGE_COMPONENTS)
        ]
    )
    return report.select("scenario_id", F.inline(rows)).withColumn(
        "delta_pct", F.round(F.col("cbm_pct") - F.col("tbm_pct"), 2)
    )


def _oee_sql() -> str:
    d = {k: f"coalesce({k}, {v!r}e0)" for k, v in SCENARIO_DEFAULTS.items()}
    return f"""
WITH s AS (SELECT scenario_id, {", ".join(f"{e} AS {k}" for k, e in d.items())} FROM plant_scenarios),
a AS (
  SELECT *, shift_hours_per_day * shifts_per_day * 60 * days_per_month AS minutes,
    current_unplanned_failures_per_month_TBM * avg_unplanned_stoppage_hours_TBM AS h_tbm,
    residual_failures_per_month_CBM * avg_unplanned_stoppage_hours_CBM
      + (current_unplanned_failures_per_month_TBM - residual_failures_per_month_CBM) * planned_swap_hours AS h_cbm,
    baseline_scrap_parts_per_month AS scrap_tbm,
    baseline_scrap_parts_per_month * (1 - scrap_rate_reduction_pct) AS scrap_cbm
  FROM s
),
b AS (
  SELECT *, minutes * 60 / nullif(planned_cycle_time_sec, 0) AS parts,
    1 - h_tbm * 60 / nullif(minutes, 0) AS av_tbm, 1 - h_cbm * 60 / nullif(minutes, 0) AS av_cbm
  FROM a
),
c AS (
  SELECT *, 1 - scrap_tbm / nullif(parts, 0) AS q_tbm, 1 - scrap_cbm / nullif(parts, 0) AS q_cbm FROM b
),
e AS (
  SELECT *, av_tbm * performance_TBM * q_tbm AS oee_tbm, av_cbm * performance_CBM * q_cbm AS oee_cbm,
    (h_tbm - h_cbm) * unplanned_downtime_cost_per_hour_INR AS dsav, (scrap_tbm - scrap_cbm) * scrap_cost_per_part_INR AS ssav
  FROM c
)
SELECT scenario_id, round(oee_tbm * 100, 2) AS oee_tbm_pct, round(oee_cbm * 100, 2) AS oee_cbm_pct,
  round((oee_cbm - oee_tbm) * 100, 2) AS oee_uplift_pct_points,
  round(av_tbm * 100, 2) AS availability_tbm_pct, round(av_cbm * 100, 2) AS availability_cbm_pct,
  round(q_tbm * 100, 2) AS quality_tbm_pct, round(q_cbm * 100, 2) AS quality_cbm_pct,
  round(performance_TBM * 100, 2) AS performance_tbm_pct, round(performance_CBM * 100, 2) AS performance_cbm_pct,
  round(h_tbm - h_cbm, 2) AS downtime_hours_avoided_per_month, round(dsav, 0) AS monthly_downtime_savings_inr,
  round(ssav, 0) AS monthly_scrap_savings_inr, round(dsav + ssav, 0) AS total_monthly_savings_inr,
  round(12 * (dsav + ssav), 0) AS annual_savings_inr
FROM e"""


# Reference SQL (DuckDB) over raw ``plant_scenarios``.
OEE_IMPACT_REPORT_SQL = _oee_sql()

OEE_BRIDGE_SQL = f"""
WITH r AS ({OEE_IMPACT_REPORT_SQL}),
b AS (
  SELECT scenario_id, 1 AS position, 'Availability' AS component, availability_tbm_pct AS tbm_pct,
    availability_cbm_pct AS cbm_pct FROM r
  UNION ALL SELECT scenario_id, 2, 'Performance', performance_tbm_pct, performance_cbm_pct FROM r
  UNION ALL SELECT scenario_id, 3, 'Quality', quality_tbm_pct, quality_cbm_pct FROM r
  UNION ALL SELECT scenario_id, 4, 'OEE', oee_tbm_pct, oee_cbm_pct FROM r
)
SELECT scenario_id, CAST(position AS INTEGER) AS position, component, tbm_pct, cbm_pct,
  round(cbm_pct - tbm_pct, 2) AS delta_pct FROM b
"""
