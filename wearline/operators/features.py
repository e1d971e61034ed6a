"""The 31-column feature table: readings plus cutting-mechanics and per-run window features.

Row features (specific cutting energy, material removal rate, mechanical
efficiency) are plain projections. Per-run features (rolling means and standard
deviations over the last 5 and 15 readings, first differences, wear
acceleration and the vibration signal-to-noise ratio) are window functions over
one exchange on ``(unit_id, segment)``; see :mod:`wearline.operators.sequence`.

'Previous' and 'last w rows' go by reading within a run in cycle order, so cycle
gaps do not widen a frame. The signal-to-noise ratio looks ahead: where it is
undefined it takes the run's next defined value, which makes it a retrospective
feature.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.functions.columns import clamp, safe_div
from wearline.operators.sequence import (
    HALO_MARGIN,
    SEGMENT_CYCLES,
    backfill_within,
    next_segment_values,
    segment_rows,
)
from wearline.schemas import DERIVED_FEATURES, FEATURE_BASE_COLUMNS, FEATURE_TABLE_COLUMNS

EPS = 1e-6  # added to denominators of the cutting-mechanics ratios
SNR_WINDOW = 5
ROLLING_WINDOWS = (5, 15)
HISTORY = max(ROLLING_WINDOWS) - 1  # preceding readings any feature needs


def cutting_mechanics(df: DataFrame) -> DataFrame:
    """Specific cutting energy (J/mm^3), material removal rate proxy and mechanical efficiency."""
    force, feed, depth = F.col("cutting_force_N"), F.col("feed_rate_mm_rev"), F.col("depth_of_cut_mm")
    useful_kw = force * F.col("cutting_speed_m_min") / F.lit(60000.0)
    return df.withColumns(
        {
            "specific_cutting_energy_Jmm3": safe_div(force, feed * depth + F.lit(EPS)),
            "material_removal_rate_mm3min": feed * depth * F.col("rpm"),
            "mechanical_efficiency_ratio": clamp(safe_div(useful_kw, F.col("motor_power_kW") + F.lit(EPS)), 0.0, 1.2),
        }
    )


def build_feature_table(
    clean: DataFrame, segment_cycles: int = SEGMENT_CYCLES, margin: int = HALO_MARGIN, keep: tuple[str, ...] = (),
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Feature table of clean readings: one row per reading, 31 columns in table order, then those to ``keep``.

    With ``store``, which writes a small table and returns it, the readings are shuffled only once.
    """
    base = cutting_mechanics(clean.select(*FEATURE_BASE_COLUMNS, *keep))
    seg = segment_rows(base, history=HISTORY, segment_cycles=segment_cycles, margin=margin, store=store)
    w = seg.window()

    def last(n: int):
        return w.rowsBetween(-(n - 1), 0)

    vib, kurt, temp, wear = (
        F.col("vibration_rms_ms2"),
        F.col("spectral_kurtosis"),
        F.col("spindle_temp_rise_C"),
        F.col("flank_wear_VB_mm"),
    )
    n_snr = F.count(vib).over(last(SNR_WINDOW))
    mean_snr = F.avg(vib).over(last(SNR_WINDOW))
    std_snr = F.stddev_samp(vib).over(last(SNR_WINDOW))
    snr = F.lit(20.0) * F.log10(F.abs(mean_snr) / std_snr)
    snr_raw = F.when(
        (n_snr >= 2) & (std_snr > 0) & (mean_snr != 0) & (F.abs(snr) < F.lit(float("inf"))), snr
    )

    prev_wear, prev2_wear = F.lag(wear, 1).over(w), F.lag(wear, 2).over(w)
    has_prev = F.lag("cycle", 1).over(w).isNotNull()
    wear_rate = F.coalesce(wear - prev_wear, F.lit(0.0))
    prev_rate = F.coalesce(prev_wear - prev2_wear, F.lit(0.0))

    rolled = {
        "_snr_raw": snr_raw,
        "thermal_growth_rate": F.coalesce(temp - F.lag(temp, 1).over(w), F.lit(0.0)),
        "wear_rate_VB_per_cycle": wear_rate,
        "wear_acceleration": F.when(has_prev, wear_rate - prev_rate).otherwise(F.lit(0.0)),
    }
    for n in ROLLING_WINDOWS:
        rolled[f"vib_rms_roll_mean_{n}"] = F.avg(vib).over(last(n))
        rolled[f"vib_rms_roll_std_{n}"] = F.coalesce(F.stddev_samp(vib).over(last(n)), F.lit(0.0))
        rolled[f"kurtosis_roll_mean_{n}"] = F.avg(kurt).over(last(n))
        rolled[f"temp_roll_mean_{n}"] = F.avg(temp).over(last(n))

    windowed = seg.rows.withColumns(rolled)
    windowed = windowed.withColumn("_snr_fill", backfill_within(seg, F.col("_snr_raw"))).filter(~F.col("_halo"))

    # Look-ahead across segments: only runs cut into several segments need it, so
    # the ratio is recomputed for their rows alone, from the vibration column only.
    hot = seg.rows.select("unit_id", "cycle", "vibration_rms_ms2", "_seg", "_halo").join(
        seg.segments, ["unit_id", "_seg"], "left_semi"
    )
    hot_snr = hot.withColumn("_snr_raw", snr_raw).filter(~F.col("_halo"))
    later = next_segment_values(seg, hot_snr, "_snr_raw")
    out = windowed.join(later, ["unit_id", "_seg"], "left").withColumn(
        "vibration_snr_dB", F.coalesce(F.col("_snr_fill"), F.col("_next"), F.lit(0.0))
    )
    return out.select(*FEATURE_TABLE_COLUMNS, *keep)


def feature_report(raw_columns: list[str], features: DataFrame) -> dict:
    """Row, run and column counts of a feature table and the columns it adds."""
    counts = features.select(F.count(F.lit(1)).alias("rows"), F.count_distinct("unit_id").alias("units")).first()
    return {
        "rows": int(counts["rows"]),
        "units": int(counts["units"]),
        "columns": len(features.columns),
        "added_columns": [c for c in features.columns if c not in raw_columns],
    }




def _feature_table_sql() -> str:
    from wearline.operators.ingest import CLEAN_READINGS_SQL

    def frame(n):
        return f"(PARTITION BY unit_id ORDER BY cycle ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"

    rolling = []
    for n in ROLLING_WINDOWS:
        rolling += [
            f"avg(vibration_rms_ms2) OVER {frame(n)} AS vib_rms_roll_mean_{n}",
            f"coalesce(stddev_samp(vibration_rms_ms2) OVER {frame(n)}, 0.0e0) AS vib_rms_roll_std_{n}",
            f"avg(spectral_kurtosis) OVER {frame(n)} AS kurtosis_roll_mean_{n}",
            f"avg(spindle_temp_rise_C) OVER {frame(n)} AS temp_roll_mean_{n}",
        ]
    w = "(PARTITION BY unit_id ORDER BY cycle)"
    base = ", ".join(FEATURE_BASE_COLUMNS)
    return f"""
WITH clean AS ({CLEAN_READINGS_SQL}),
b AS (
  SELECT {base},
    cutting_force_N / nullif(feed_rate_mm_rev * depth_of_cut_mm + 1e-6, 0.0e0) AS specific_cutting_energy_Jmm3,
    feed_rate_mm_rev * depth_of_cut_mm * rpm AS material_removal_rate_mm3min,
    (cutting_force_N * cutting_speed_m_min / 60000.0e0) / nullif(motor_power_kW + 1e-6, 0.0e0) AS _eff
  FROM clean
),
w AS (
  SELECT *,
    CASE WHEN _eff < 0.0e0 THEN 0.0e0 WHEN _eff > 1.2e0 THEN 1.2e0 ELSE _eff END AS mechanical_efficiency_ratio,
    count(vibration_rms_ms2) OVER {frame(SNR_WINDOW)} AS _n5,
    avg(vibration_rms_ms2) OVER {frame(SNR_WINDOW)} AS _m5,
    stddev_samp(vibration_rms_ms2) OVER {frame(SNR_WINDOW)} AS _s5,
    coalesce(spindle_temp_rise_C - lag(spindle_temp_rise_C) OVER {w}, 0.0e0) AS thermal_growth_rate,
    coalesce(flank_wear_VB_mm - lag(flank_wear_VB_mm) OVER {w}, 0.0e0) AS wear_rate_VB_per_cycle,
    coalesce(lag(flank_wear_VB_mm) OVER {w} - lag(flank_wear_VB_mm, 2) OVER {w}, 0.0e0) AS _prev_rate,
    lag(cycle) OVER {w} IS NOT NULL AS _has_prev,
    {", ".join(rolling)}
  FROM b
),
s AS (
  SELECT *,
    CASE WHEN _n5 >= 2 AND _s5 > 0 AND _m5 <> 0 THEN 20.0e0 * log10(abs(_m5) / _s5) END AS _snr_raw,
    CASE WHEN _has_prev THEN wear_rate_VB_per_cycle - _prev_rate ELSE 0.0e0 END AS wear_acceleration
  FROM w
)
SELECT {", ".join(FEATURE_TABLE_COLUMNS).replace("vibration_snr_dB", "coalesce(first_value(_snr_raw IGNORE NULLS) OVER (PARTITION BY unit_id ORDER BY cycle ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING), 0.0e0) AS vibration_snr_dB")}
FROM s
"""


# Reference SQL (DuckDB) of the feature table over raw ``telemetry``.
BUILD_FEATURE_TABLE_SQL = _feature_table_sql()
