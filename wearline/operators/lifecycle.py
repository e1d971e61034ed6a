"""Per-run labels, life summaries and registry cross-checks over the clean readings.

Whole-run quantities (last observed cycle, peaks, counts) are hash aggregates
with partial aggregation, so a run of any size reduces map-side before the
shuffle. They are joined back to readings on the run and a chunk of its cycles:
a long run's row is repeated once per chunk, so its readings spread over as many
tasks as it has chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearline.functions.columns import safe_div, utc_day, wear_state
from wearline.operators.physics import OBSERVED, expected_signals, expected_wear, run_physics
from wearline.operators.registry import end_reason_key


# A chunk of a run spans 65,536 cycles.
CHUNK_BITS = 16


def last_cycles(readings: DataFrame) -> DataFrame:
    """unit_id and its highest observed cycle.

    Repeats and corrections keep their cycle, so valid raw readings give the same as clean ones
    without deduplicating them first.
    """
    return readings.groupBy("unit_id").agg(F.max("cycle").alias("_last"))


def with_life_fraction(
    clean: DataFrame, runs: DataFrame | None = None, last: DataFrame | None = None, chunk_bits: int = CHUNK_BITS
) -> DataFrame:
    """Readings with ``_last`` (the run's highest observed cycle) and ``life_fraction``.

    ``runs`` adds its columns, one row per unit_id, null where it lacks the run; ``last`` is
    :func:`last_cycles` output when the caller has a cheaper source than ``clean``.
    """
    per_run = last_cycles(clean) if last is None else last
    if runs is not None:
        per_run = per_run.join(runs, "unit_id", "left")
    chunks = F.sequence(F.lit(0), F.shiftright("_last", chunk_bits))
    return (
        clean.withColumn("_chunk", F.shiftright("cycle", chunk_bits))
        .join(per_run.withColumn("_chunk", F.explode(chunks)), ["unit_id", "_chunk"])
        .drop("_chunk")
        .withColumn("life_fraction", F.col("cycle").cast("double") / F.col("_last"))
    )


def rul_labels(clean: DataFrame, current_runs: DataFrame, last: DataFrame | None = None) -> DataFrame:
    """Remaining useful life from observed trajectories of failed runs.

    ``rul = last - cycle`` (cycle numbers, so gaps count) when the run's current
    end reason is failure; null for open, swapped or unregistered runs. The
    label is retrospective: it needs the run's final cycle.
    """
    failed = current_runs.filter(end_reason_key() == "failure").select("unit_id", F.lit(True).alias("_failed"))
    rows = with_life_fraction(clean.select("unit_id", "cycle"), failed, last)
    return rows.select(
        "unit_id",
        "cycle",
        "life_fraction",
        F.when(F.col("_failed"), (F.col("_last") - F.col("cycle")).cast("int")).alias("rul"),
    )


def rul_label_audit(clean: DataFrame, labels: DataFrame) -> DataFrame:
    """Per run: agreement between the delivered RUL and the derived label."""
    derived = labels.select("unit_id", "cycle", F.col("rul").alias("_derived"))
    j = clean.select("unit_id", "cycle", F.col("RUL").alias("_source")).join(derived, ["unit_id", "cycle"])
    src, der = F.col("_source"), F.col("_derived")
    both = src.isNotNull() & der.isNotNull()
    return j.groupBy("unit_id").agg(
        F.count_if(both).alias("both"),
        F.count_if(both & (src != der)).alias("differ"),
        F.count_if(src.isNotNull() & der.isNull()).alias("source_only"),
        F.count_if(src.isNull() & der.isNotNull()).alias("derived_only"),
        F.max(F.when(both, F.abs(src - der))).cast("int").alias("max_abs_diff"),
    )


def nominal_wear_curve(clean: DataFrame, last: DataFrame | None = None) -> DataFrame:
    """Expected three-stage wear for each reading's life fraction, and the wear residual."""
    rows = with_life_fraction(clean.select("unit_id", "cycle", "flank_wear_VB_mm"), last=last)
    exp = expected_wear(F.col("life_fraction"))
    return rows.select(
        "unit_id",
        "cycle",
        "life_fraction",
        exp.alias("expected_wear_mm"),
        (F.col("flank_wear_VB_mm") - exp).alias("wear_residual_mm"),
    )


def nominal_sensor_response(clean: DataFrame, current_runs: DataFrame, last: DataFrame | None = None) -> DataFrame:
    """Expected value and residual of seven signals from measured wear, life fraction and set-up."""
    cols = ["unit_id", "cycle", "flank_wear_VB_mm", "depth_of_cut_mm", "feed_rate_mm_rev", "cutting_speed_m_min"]
    coolant = current_runs.select("unit_id", "coolant_nominal_Lmin")
    rows = with_life_fraction(clean.select(*cols, *OBSERVED.values()), coolant, last)
    exp = expected_signals(
        F.col("flank_wear_VB_mm"),
        F.col("life_fraction"),
        F.col("coolant_nominal_Lmin"),
        F.col("depth_of_cut_mm"),
        F.col("feed_rate_mm_rev"),
        F.col("cutting_speed_m_min"),
    )
    res = {f"res_{k}": F.col(obs) - exp[f"exp_{k}"] for k, obs in OBSERVED.items()}
    return rows.select("unit_id", "cycle", *[e.alias(n) for n, e in exp.items()], *[e.alias(n) for n, e in res.items()])


def wear_state_labels(clean: DataFrame) -> DataFrame:
    """Wear state from measured flank wear, and whether it agrees with the inspection label."""
    ws = wear_state("flank_wear_VB_mm")
    return clean.select("unit_id", "cycle", ws.alias("wear_state"), (ws == F.col("tool_state")).alias("agrees"))


def state_label_codes(clean: DataFrame) -> DataFrame:
    """Distinct wear states with their alphabetical class code and row counts.

    The window runs over the aggregated table (at most a few rows), never over readings.
    """
    counts = clean.filter(F.col("tool_state").isNotNull()).groupBy(F.col("tool_state").alias("state")).count()
    return counts.select(
        "state",
        (F.row_number().over(Window.orderBy("state")) - 1).cast("int").alias("code"),
        F.col("count").alias("rows"),
    )


TRAJECTORY_COLUMNS = [
    "unit_id",
    "cycle",
    "reading_ts",
    "vibration_rms_ms2",
    "spectral_kurtosis",
    "spindle_temp_rise_C",
    "acoustic_emission_V",
    "flank_wear_VB_mm",
    "RUL",
    "tool_state",
]


def unit_trajectory(clean: DataFrame, unit_id: int | None = None) -> DataFrame:
    """One run's readings in cycle order; by default the run with the smallest id.

    With an id the filter is pushed through deduplication into the Parquet scan.
    The default is a semi join to the one-row minimum.
    """
    rows = clean.select(*TRAJECTORY_COLUMNS)
    if unit_id is not None:
        rows = rows.filter(F.col("unit_id") == F.lit(unit_id).cast("long"))
    else:
        first = clean.agg(F.min("unit_id").alias("unit_id"))
        rows = rows.join(F.broadcast(first), "unit_id", "left_semi")
    return rows.orderBy("cycle")


def unit_life_summary(clean: DataFrame, current_runs: DataFrame) -> DataFrame:
    """Per run: readings, cycle span, missing cycles, time span, peaks and how it ended."""
    agg = clean.groupBy("unit_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("cycle").alias("first_cycle"),
        F.max("cycle").alias("last_cycle"),
        F.min("reading_ts").alias("first_ts"),
        F.max("reading_ts").alias("last_ts"),
        F.max("flank_wear_VB_mm").alias("max_wear"),
        F.max("vibration_rms_ms2").alias("max_vibration"),
    )
    runs = current_runs.select(
        "unit_id", "machine_code", F.when(~F.col("is_open"), F.col("end_reason")).alias("end_reason")
    )
    return agg.join(runs, "unit_id", "left").select(
        "unit_id",
        "readings",
        "first_cycle",
        "last_cycle",
        (F.col("last_cycle") - F.col("first_cycle") + 1 - F.col("readings")).cast("long").alias("missing_cycles"),
        "first_ts",
        "last_ts",
        "max_wear",
        "max_vibration",
        "machine_code",
        "end_reason",
    )


def tool_life_vs_taylor(clean: DataFrame, current_runs: DataFrame, **taylor) -> DataFrame:
    """Failed runs: observed life in cycles against the Taylor-planned cycle budget."""
    failed = current_runs.filter(end_reason_key() == "failure")
    plan = run_physics(failed, **taylor).select("unit_id", "planned_cycles")
    observed = last_cycles(clean).withColumnRenamed("_last", "observed_cycles")
    return observed.join(plan, "unit_id", "inner").select(
        "unit_id",
        "observed_cycles",
        "planned_cycles",
        safe_div(F.col("observed_cycles").cast("double"), F.col("planned_cycles").cast("double")).alias("life_ratio"),
    )


def tool_life_by_material(life: DataFrame, current_runs: DataFrame) -> DataFrame:
    """Observed life and Taylor planning accuracy of failed runs per workpiece material."""
    j = life.join(current_runs.select("unit_id", "material"), "unit_id", "left")
    return j.groupBy("material").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("observed_cycles").alias("mean_observed"),
        F.min("observed_cycles").alias("min_observed"),
        F.max("observed_cycles").alias("max_observed"),
        F.avg("life_ratio").alias("mean_ratio"),
    )


def line_failure_counts(current_runs: DataFrame) -> DataFrame:
    """Closed runs per production line and UTC month of their end: failures, planned swaps, share."""
    closed = current_runs.filter(F.col("ended_at").isNotNull())
    reason = end_reason_key()
    agg = closed.groupBy("line_id", F.trunc(utc_day("ended_at"), "month").alias("month")).agg(
        F.count_if(reason == "failure").alias("failures"),
        F.count_if(reason == "planned_swap").alias("planned_swaps"),
    )
    return agg.withColumn(
        "failure_share",
        safe_div(F.col("failures").cast("double"), (F.col("failures") + F.col("planned_swaps")).cast("double")),
    )


SETTINGS = ["rpm", "feed_rate_mm_rev", "depth_of_cut_mm"]


def setup_mismatch_report(clean: DataFrame, current_runs: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Runs whose readings disagree with their registered set-up, and runs not registered.

    Readings are first reduced to distinct (run, setting, value) counts, so the
    join with the registry sees one row per distinct value, not per reading.
    """
    stacked = clean.select(
        "unit_id",
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("setting"), F.col(s).alias("telemetry_value")) for s in SETTINGS])
        ).alias("_s"),
    ).select("unit_id", "_s.setting", "_s.telemetry_value")
    values = stacked.groupBy("unit_id", "setting", "telemetry_value").agg(F.count(F.lit(1)).alias("readings"))
    reg = current_runs.select(
        "unit_id",
        F.explode(F.array(*[F.struct(F.lit(s).alias("setting"), F.col(s).alias("registry_value")) for s in SETTINGS])).alias(
            "_r"
        ),
    ).select("unit_id", "_r.setting", "_r.registry_value")
    j = values.join(reg, ["unit_id", "setting"], "inner")
    diff = F.abs(F.col("telemetry_value") - F.col("registry_value"))
    tol = F.lit(rel_tol) * F.greatest(F.lit(1.0), F.abs(F.col("registry_value")))
    mismatched = j.filter(diff > tol).select("unit_id", "setting", "telemetry_value", "registry_value", "readings")
    unregistered = (
        clean.groupBy("unit_id")
        .agg(F.count(F.lit(1)).alias("readings"))
        .join(current_runs.select("unit_id"), "unit_id", "left_anti")
        .select(
            "unit_id",
            F.lit("unregistered").alias("setting"),
            F.lit(None).cast("double").alias("telemetry_value"),
            F.lit(None).cast("double").alias("registry_value"),
            "readings",
        )
    )
    return mismatched.unionByName(unregistered)


# Reference SQL (DuckDB) over raw ``telemetry`` and ``tool_runs``.
def _with(ctes: str) -> str:
    from wearline.operators.ingest import CLEAN_READINGS_SQL
    from wearline.operators.registry import CURRENT_RUNS_SQL

    return f"WITH clean AS ({CLEAN_READINGS_SQL}), runs AS ({CURRENT_RUNS_SQL}){ctes}"


_LIFE = ", last AS (SELECT unit_id, max(cycle) AS _last FROM clean GROUP BY unit_id)"

RUL_LABEL_SQL = _with(_LIFE) + """
SELECT c.unit_id, c.cycle, c.cycle / last._last AS life_fraction,
  CASE WHEN lower(trim(r.end_reason)) = 'failure' THEN CAST(last._last - c.cycle AS INTEGER) END AS rul
FROM clean c JOIN last USING (unit_id) LEFT JOIN runs r USING (unit_id)
"""

RUL_LABEL_AUDIT_SQL = _with(_LIFE + """,
lab AS (
  SELECT c.unit_id, c.cycle, c.RUL AS src,
    CASE WHEN lower(trim(r.end_reason)) = 'failure' THEN last._last - c.cycle END AS der
  FROM clean c JOIN last USING (unit_id) LEFT JOIN runs r USING (unit_id)
)""") + """
SELECT unit_id,
  count(*) FILTER (WHERE src IS NOT NULL AND der IS NOT NULL) AS both,
  count(*) FILTER (WHERE src IS NOT NULL AND der IS NOT NULL AND src <> der) AS differ,
  count(*) FILTER (WHERE src IS NOT NULL AND der IS NULL) AS source_only,
  count(*) FILTER (WHERE src IS NULL AND der IS NOT NULL) AS derived_only,
  CAST(max(abs(src - der)) FILTER (WHERE src IS NOT NULL AND der IS NOT NULL) AS INTEGER) AS max_abs_diff
FROM lab GROUP BY unit_id
"""

NOMINAL_WEAR_CURVE_SQL = _with(_LIFE) + """,
p AS (SELECT c.unit_id, c.cycle, c.flank_wear_VB_mm, c.cycle / last._last AS life_fraction FROM clean c JOIN last USING (unit_id))
SELECT unit_id, cycle, life_fraction,
  0.05e0 * (1 - exp(-6.0e0 * life_fraction)) + 0.10e0 * life_fraction + 0.18e0 * pow(life_fraction, 8) AS expected_wear_mm,
  flank_wear_VB_mm - (0.05e0 * (1 - exp(-6.0e0 * life_fraction)) + 0.10e0 * life_fraction
    + 0.18e0 * pow(life_fraction, 8)) AS wear_residual_mm
FROM p
"""

NOMINAL_SENSOR_RESPONSE_SQL = _with(_LIFE) + """,
p AS (
  SELECT c.*, c.cycle / last._last AS p, r.coolant_nominal_Lmin AS nom, c.flank_wear_VB_mm AS vb
  FROM clean c JOIN last USING (unit_id) LEFT JOIN runs r USING (unit_id)
),
e AS (
  SELECT *,
    0.8e0 + 4.2e0 * vb + 0.9e0 * pow(p, 10) AS exp_vibration,
    3.0e0 + 9.0e0 * CASE WHEN vb < 0 THEN NULL ELSE pow(vb, 1.6e0) END AS exp_kurtosis,
    8.0e0 + 55.0e0 * vb + 6.0e0 * pow(p, 6) AS exp_temp_rise,
    0.15e0 + 1.8e0 * CASE WHEN vb < 0 THEN NULL ELSE pow(vb, 1.3e0) END AS exp_acoustic,
    nom * (1.0e0 - 0.05e0 * p) AS exp_coolant,
    2200.0e0 * depth_of_cut_mm * feed_rate_mm_rev * (1.0e0 + 1.4e0 * vb) AS exp_force
  FROM p
),
e2 AS (SELECT *, exp_force * cutting_speed_m_min / 60000.0e0 * (1.0e0 + 0.35e0 * vb) AS exp_power FROM e)
SELECT unit_id, cycle, exp_vibration, exp_kurtosis, exp_temp_rise, exp_acoustic, exp_coolant, exp_force, exp_power,
  vibration_rms_ms2 - exp_vibration AS res_vibration, spectral_kurtosis - exp_kurtosis AS res_kurtosis,
  spindle_temp_rise_C - exp_temp_rise AS res_temp_rise, acoustic_emission_V - exp_acoustic AS res_acoustic,
  coolant_flow_Lmin - exp_coolant AS res_coolant, cutting_force_N - exp_force AS res_force,
  motor_power_kW - exp_power AS res_power
FROM e2
"""

_WEAR_STATE = (
    "CASE WHEN flank_wear_VB_mm IS NULL THEN NULL WHEN flank_wear_VB_mm < 0.15e0 THEN 'Healthy' "
    "WHEN flank_wear_VB_mm < 0.30e0 THEN 'Degraded' ELSE 'Critical' END"
)

WEAR_STATE_LABEL_SQL = _with("") + f"""
SELECT unit_id, cycle, {_WEAR_STATE} AS wear_state, ({_WEAR_STATE}) = tool_state AS agrees FROM clean
"""

STATE_LABEL_CODES_SQL = _with("") + """
SELECT tool_state AS state, CAST(row_number() OVER (ORDER BY tool_state) - 1 AS INTEGER) AS code, count(*) AS rows
FROM clean WHERE tool_state IS NOT NULL GROUP BY tool_state
"""

UNIT_TRAJECTORY_SQL = _with("") + """
SELECT unit_id, cycle, reading_ts, vibration_rms_ms2, spectral_kurtosis, spindle_temp_rise_C, acoustic_emission_V,
  flank_wear_VB_mm, RUL, tool_state
FROM clean WHERE unit_id = (SELECT min(unit_id) FROM clean) ORDER BY cycle
"""

UNIT_LIFE_SUMMARY_SQL = _with("") + """
SELECT c.unit_id, count(*) AS readings, min(c.cycle) AS first_cycle, max(c.cycle) AS last_cycle,
  max(c.cycle) - min(c.cycle) + 1 - count(*) AS missing_cycles, min(c.reading_ts) AS first_ts,
  max(c.reading_ts) AS last_ts, max(c.flank_wear_VB_mm) AS max_wear, max(c.vibration_rms_ms2) AS max_vibration,
  any_value(r.machine_code) AS machine_code,
  any_value(CASE WHEN NOT r.is_open THEN r.end_reason END) AS end_reason
FROM clean c LEFT JOIN runs r USING (unit_id) GROUP BY c.unit_id
"""

_PLAN = """,
plan AS (
  SELECT unit_id, material,
    CASE WHEN v > 0 AND feed_rate_mm_rev > 0 AND depth_of_cut_mm > 0 THEN
      pow(380.0e0 / (v * pow(feed_rate_mm_rev, 0.15e0) * pow(depth_of_cut_mm, 0.10e0)), 1.0e0 / 0.28e0) END AS life
  FROM (SELECT *, pi() * tool_diameter_mm * rpm / 1000.0e0 AS v FROM runs WHERE lower(trim(end_reason)) = 'failure')
),
tl AS (
  SELECT l.unit_id, l._last AS observed_cycles,
    CAST(floor(CASE WHEN p.life / 3.2e0 < 90 THEN 90.0e0 WHEN p.life / 3.2e0 > 260 THEN 260.0e0
      ELSE p.life / 3.2e0 END) AS INTEGER) AS planned_cycles,
    p.material
  FROM last l JOIN plan p USING (unit_id)
)"""

TOOL_LIFE_VS_TAYLOR_SQL = _with(_LIFE + _PLAN) + """
SELECT unit_id, observed_cycles, planned_cycles, observed_cycles / planned_cycles AS life_ratio FROM tl
"""

TOOL_LIFE_BY_MATERIAL_SQL = _with(_LIFE + _PLAN) + """
SELECT material, count(*) AS runs, avg(observed_cycles) AS mean_observed, min(observed_cycles) AS min_observed,
  max(observed_cycles) AS max_observed, avg(observed_cycles / planned_cycles) AS mean_ratio
FROM tl GROUP BY material
"""

LINE_FAILURE_COUNTS_SQL = _with("") + """
SELECT line_id, CAST(date_trunc('month', ended_at) AS DATE) AS month,
  count(*) FILTER (WHERE lower(trim(end_reason)) = 'failure') AS failures,
  count(*) FILTER (WHERE lower(trim(end_reason)) = 'planned_swap') AS planned_swaps,
  count(*) FILTER (WHERE lower(trim(end_reason)) = 'failure') / nullif(count(*) FILTER (
    WHERE lower(trim(end_reason)) IN ('failure', 'planned_swap')), 0) AS failure_share
FROM runs WHERE ended_at IS NOT NULL GROUP BY ALL
"""

SETUP_MISMATCH_REPORT_SQL = _with("") + """,
t AS (
  SELECT unit_id, 'rpm' AS setting, rpm AS v FROM clean
  UNION ALL SELECT unit_id, 'feed_rate_mm_rev', feed_rate_mm_rev FROM clean
  UNION ALL SELECT unit_id, 'depth_of_cut_mm', depth_of_cut_mm FROM clean
),
g AS (SELECT unit_id, setting, v, count(*) AS readings FROM t GROUP BY ALL),
reg AS (
  SELECT unit_id, 'rpm' AS setting, rpm AS rv FROM runs
  UNION ALL SELECT unit_id, 'feed_rate_mm_rev', feed_rate_mm_rev FROM runs
  UNION ALL SELECT unit_id, 'depth_of_cut_mm', depth_of_cut_mm FROM runs
)
SELECT g.unit_id, g.setting, g.v AS telemetry_value, reg.rv AS registry_value, g.readings
FROM g JOIN reg USING (unit_id, setting)
WHERE abs(g.v - reg.rv) > 1e-9 * greatest(1.0e0, abs(reg.rv))
UNION ALL
SELECT unit_id, 'unregistered', NULL::DOUBLE, NULL::DOUBLE, count(*) FROM clean
WHERE unit_id NOT IN (SELECT unit_id FROM runs) GROUP BY unit_id
"""
