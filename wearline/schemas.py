"""Declared schemas of the input tables and the column lists derived from them."""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _D, _S, _TS = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.TimestampType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The eight condition and process signals, in table order.
SIGNALS = [
    "vibration_rms_ms2",
    "spectral_kurtosis",
    "spindle_temp_rise_C",
    "acoustic_emission_V",
    "coolant_flow_Lmin",
    "cutting_force_N",
    "motor_power_kW",
    "flank_wear_VB_mm",
]

# Operating conditions, constant within a tool run.
CONDITIONS = ["rpm", "feed_rate_mm_rev", "depth_of_cut_mm", "cutting_speed_m_min"]

# Physical lower bounds of the signals; readings below them are sensor glitches.
SIGNAL_FLOORS = {
    "vibration_rms_ms2": 0.0,
    "spectral_kurtosis": 2.5,
    "spindle_temp_rise_C": 0.0,
    "acoustic_emission_V": 0.0,
    "coolant_flow_Lmin": 0.0,
    "cutting_force_N": 0.0,
    "motor_power_kW": 0.0,
    "flank_wear_VB_mm": 0.0,
}

TELEMETRY = _struct(
    [("unit_id", _L), ("cycle", _I), ("reading_ts", _TS), ("ingest_ts", _TS)]
    + [(c, _D) for c in CONDITIONS]
    + [(c, _D) for c in SIGNALS]
    + [("RUL", _I), ("tool_state", _S)]
)
TELEMETRY_COLUMNS = TELEMETRY.fieldNames()

TOOL_RUNS = _struct(
    [
        ("unit_id", _L),
        ("machine_code", _S),
        ("line_id", _L),
        ("material", _S),
        ("tool_diameter_mm", _D),
        ("rpm", _D),
        ("feed_rate_mm_rev", _D),
        ("depth_of_cut_mm", _D),
        ("coolant_nominal_Lmin", _D),
        ("started_at", _TS),
        ("ended_at", _TS),
        ("end_reason", _S),
        ("updated_at", _TS),
        ("notes", _S),
    ]
)

RUL_FORECASTS = _struct(
    [
        ("forecast_id", _L),
        ("unit_id", _L),
        ("cycle", _I),
        ("issued_at", _TS),
        ("model_version", _S),
        ("predicted_rul", _D),
        ("predicted_state", _S),
    ]
)

MACHINE_STOPS = _struct(
    [
        ("stop_id", _L),
        ("machine_code", _S),
        ("line_id", _L),
        ("unit_id", _L),
        ("stopped_at", _TS),
        ("resumed_at", _TS),
        ("cause", _S),
    ]
)

# Plant assumptions in table order, with the defaults a null value stands for.
SCENARIO_DEFAULTS = {
    "shift_hours_per_day": 8.0,
    "shifts_per_day": 3.0,
    "days_per_month": 26.0,
    "planned_cycle_time_sec": 42.0,
    "unplanned_downtime_cost_per_hour_INR": 45000.0,
    "avg_unplanned_stoppage_hours_TBM": 4.5,
    "avg_unplanned_stoppage_hours_CBM": 0.75,
    "current_unplanned_failures_per_month_TBM": 6.0,
    "residual_failures_per_month_CBM": 1.0,
    "scrap_cost_per_part_INR": 850.0,
    "scrap_rate_reduction_pct": 0.35,
    "baseline_scrap_parts_per_month": 340.0,
    "planned_swap_hours": 0.4,
    "performance_TBM": 0.87,
    "performance_CBM": 0.91,
}

PLANT_SCENARIOS = _struct(
    [("scenario_id", _L), ("line_id", _L), ("scenario_name", _S)] + [(c, _D) for c in SCENARIO_DEFAULTS]
)

MODEL_TREES = _struct(
    [
        ("node_key", _L),
        ("model_version", _S),
        ("target", _S),
        ("tree_id", _I),
        ("tree_weight", _D),
        ("node_id", _I),
        ("feature", _S),
        ("threshold", _D),
        ("left_child", _I),
        ("right_child", _I),
        ("leaf_value", _D),
        ("cover", _D),
    ]
)

TABLE_SCHEMAS = {
    "telemetry": TELEMETRY,
    "tool_runs": TOOL_RUNS,
    "rul_forecasts": RUL_FORECASTS,
    "machine_stops": MACHINE_STOPS,
    "plant_scenarios": PLANT_SCENARIOS,
    "model_trees": MODEL_TREES,
}

# Wear states in alphabetical order, which is also their class-code order.
STATES = ["Critical", "Degraded", "Healthy"]

# Columns the feature table adds to the readings, in table order.
DERIVED_FEATURES = [
    "specific_cutting_energy_Jmm3",
    "material_removal_rate_mm3min",
    "mechanical_efficiency_ratio",
    "vibration_snr_dB",
    "thermal_growth_rate",
    "wear_rate_VB_per_cycle",
    "wear_acceleration",
    "vib_rms_roll_mean_5",
    "vib_rms_roll_std_5",
    "kurtosis_roll_mean_5",
    "temp_roll_mean_5",
    "vib_rms_roll_mean_15",
    "vib_rms_roll_std_15",
    "kurtosis_roll_mean_15",
    "temp_roll_mean_15",
]

# Reading columns kept in the feature table, in table order.
FEATURE_BASE_COLUMNS = ["unit_id", "cycle"] + CONDITIONS + SIGNALS + ["RUL", "tool_state"]
FEATURE_TABLE_COLUMNS = FEATURE_BASE_COLUMNS + DERIVED_FEATURES

# Keys and labels are not model inputs; every other feature-table column is.
NON_FEATURES = ["unit_id", "cycle", "RUL", "tool_state"]
MODEL_FEATURES = [c for c in FEATURE_TABLE_COLUMNS if c not in NON_FEATURES]
