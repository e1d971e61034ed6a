"""Current condition of every tool run and every machine, for the shop-floor overview.

"Latest" values are ``max_by`` aggregates, which reduce map-side, so the long
run costs one partial-aggregate row per task rather than a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.functions.columns import utc_day, wear_state


def latest_unit_status(health: DataFrame, forecasts: DataFrame, current_runs: DataFrame) -> DataFrame:
    """Per run: latest reading, health index and band, wear state, latest forecast, open flag.

    ``health`` is :func:`wearline.operators.health.health_readings` output.
    """
    latest = health.groupBy("unit_id").agg(
        F.max("cycle").alias("last_cycle"),
        F.max_by(
            F.struct("reading_ts", "health_index", "health_band", "flank_wear_VB_mm"), F.col("cycle")
        ).alias("_r"),
    )
    fc = forecasts.groupBy("unit_id").agg(
        F.max_by(F.struct("predicted_rul", "model_version"), F.struct("issued_at", "forecast_id")).alias("_f")
    )
    return (
        latest.join(fc, "unit_id", "left")
        .join(current_runs.select("unit_id", "is_open"), "unit_id", "left")
        .select(
            "unit_id",
            "last_cycle",
            F.col("_r.reading_ts").alias("reading_ts"),
            F.col("_r.health_index").alias("health_index"),
            F.col("_r.health_band").alias("health_band"),
            wear_state(F.col("_r.flank_wear_VB_mm")).alias("wear_state"),
            F.col("_f.predicted_rul").alias("forecast_rul"),
            F.col("_f.model_version").alias("forecast_model_version"),
            "is_open",
        )
    )


def machine_health_summary(status: DataFrame, current_runs: DataFrame) -> DataFrame:
    """Per machine: registered runs, open runs, open runs in the Critical band, mean open health."""
    j = current_runs.select("unit_id", "machine_code", "line_id", "started_at", "is_open").join(
        status.select("unit_id", "health_index", "health_band"), "unit_id", "left"
    )
    is_open = F.col("is_open")
    return j.groupBy("machine_code").agg(
        F.max_by("line_id", F.struct("started_at", "unit_id")).alias("line_id"),
        F.count(F.lit(1)).alias("runs"),
        F.count_if(is_open).alias("open_runs"),
        F.count_if(is_open & (F.col("health_band") == "Critical")).alias("open_critical"),
        F.avg(F.when(is_open, F.col("health_index"))).alias("mean_open_health"),
    ).select("machine_code", "line_id", "runs", "open_runs", "open_critical", "mean_open_health")


def _status_sql() -> str:
    from wearline.operators.health import HEALTH_READINGS_SQL
    from wearline.operators.registry import CURRENT_RUNS_SQL

    return HEALTH_READINGS_SQL + f""",
runs AS ({CURRENT_RUNS_SQL}),
lastrow AS (SELECT * FROM health QUALIFY row_number() OVER (PARTITION BY unit_id ORDER BY cycle DESC) = 1),
lastfc AS (
  SELECT unit_id, predicted_rul, model_version FROM rul_forecasts
  QUALIFY row_number() OVER (PARTITION BY unit_id ORDER BY issued_at DESC, forecast_id DESC) = 1
),
status AS (
  SELECT l.unit_id, l.cycle AS last_cycle, l.reading_ts, l.health_index, l.health_band,
    CASE WHEN l.flank_wear_VB_mm IS NULL THEN NULL WHEN l.flank_wear_VB_mm < 0.15e0 THEN 'Healthy'
      WHEN l.flank_wear_VB_mm < 0.30e0 THEN 'Degraded' ELSE 'Critical' END AS wear_state,
    f.predicted_rul AS forecast_rul, f.model_version AS forecast_model_version, r.is_open
  FROM lastrow l LEFT JOIN lastfc f USING (unit_id) LEFT JOIN runs r USING (unit_id)
)"""


# Reference SQL (DuckDB) over raw ``telemetry``, ``tool_runs`` and ``rul_forecasts``.
LATEST_UNIT_STATUS_SQL = _status_sql() + " SELECT * FROM status"

MACHINE_HEALTH_SUMMARY_SQL = _status_sql() + """
SELECT r.machine_code, arg_max(r.line_id, (r.started_at, r.unit_id)) AS line_id, count(*) AS runs,
  count(*) FILTER (WHERE r.is_open) AS open_runs,
  count(*) FILTER (WHERE r.is_open AND s.health_band = 'Critical') AS open_critical,
  avg(s.health_index) FILTER (WHERE r.is_open) AS mean_open_health
FROM runs r LEFT JOIN status s USING (unit_id) GROUP BY r.machine_code
"""


def line_daily_health(health: DataFrame, current_runs: DataFrame) -> DataFrame:
    """Per production line and UTC day: readings, active runs, mean health and Critical-band share.

    ``health`` is :func:`wearline.operators.health.health_readings` output; runs
    missing from the registry form the null line. Readings are summed per run and day
    before the registry is joined, so a long run joins as one row a day.
    """
    days = health.groupBy("unit_id", utc_day("reading_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("_readings"),
        F.sum("health_index").alias("_health"),
        F.count("health_index").alias("_scored"),
        F.count("health_band").alias("_banded"),
        F.count_if(F.col("health_band") == "Critical").alias("_critical"),
    )
    j = days.join(current_runs.select("unit_id", "line_id"), "unit_id", "left")
    return j.groupBy("line_id", "day").agg(
        F.sum("_readings").alias("readings"),
        F.count(F.lit(1)).alias("runs"),
        F.try_divide(F.sum("_health"), F.sum("_scored")).alias("mean_health"),
        F.try_divide(F.sum("_critical"), F.sum("_banded")).alias("critical_share"),
        F.count_if(F.col("_critical") > 0).alias("critical_runs"),
    )


LINE_DAILY_HEALTH_SQL = _status_sql() + """
SELECT r.line_id, CAST(h.reading_ts AS DATE) AS day, count(*) AS readings, count(DISTINCT h.unit_id) AS runs,
  avg(h.health_index) AS mean_health,
  avg(CASE WHEN h.health_band = 'Critical' THEN 1.0e0 WHEN h.health_band IS NOT NULL THEN 0.0e0 END) AS critical_share,
  count(DISTINCT CASE WHEN h.health_band = 'Critical' THEN h.unit_id END) AS critical_runs
FROM health h LEFT JOIN runs r USING (unit_id) GROUP BY ALL
"""
