"""Fleet health index: a 0-100 score per reading from life-normalised signals.

Each of wear, vibration, temperature rise and acoustic emission is min-max
normalised over the run's whole observed life (a retrospective measure), and
the index is ``100 * (1 - weighted sum)``. Per-run minima and maxima are a hash
aggregate with partial aggregation, so a huge run costs no more than a small
one; they are joined back on ``(unit_id, segment)`` so the join reuses the
window exchange instead of shuffling the readings a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.functions.columns import health_band, safe_div
from wearline.operators.sequence import HALO_MARGIN, SEGMENT_CYCLES, segment_rows

# Signals of the index and their weights.
HEALTH_WEIGHTS = {
    "flank_wear_VB_mm": 0.40,
    "vibration_rms_ms2": 0.25,
    "spindle_temp_rise_C": 0.20,
    "acoustic_emission_V": 0.15,
}


def health_readings(
    clean: DataFrame,
    weights: dict[str, float] | None = None,
    segment_cycles: int = SEGMENT_CYCLES,
    margin: int = HALO_MARGIN,
) -> DataFrame:
    """Per reading: wear rate, health index and band, plus reading time and wear.

    Columns: unit_id, cycle, reading_ts, flank_wear_VB_mm, wear_rate_VB_per_cycle,
    health_index, health_band.
    """
    weights = weights or HEALTH_WEIGHTS
    signals = list(weights)
    keep = ["unit_id", "cycle", "reading_ts"] + signals
    base = clean.select(*keep)

    stats = base.groupBy("unit_id").agg(
        *[F.min(s).alias(f"_min_{s}") for s in signals], *[F.max(s).alias(f"_max_{s}") for s in signals]
    )
    seg = segment_rows(base, history=1, segment_cycles=segment_cycles, margin=margin)
    w = seg.window()
    wear = F.col("flank_wear_VB_mm")
    rows = seg.rows.withColumn(
        "wear_rate_VB_per_cycle", F.coalesce(wear - F.lag(wear, 1).over(w), F.lit(0.0))
    ).filter(~F.col("_halo"))

    stats_by_seg = stats.join(seg.segments, "unit_id", "left").withColumn("_seg", F.coalesce("_seg", F.lit(0)))
    joined = rows.join(stats_by_seg, ["unit_id", "_seg"], "inner")

    penalty = None
    for s, wgt in weights.items():
        norm = safe_div(F.col(s) - F.col(f"_min_{s}"), F.col(f"_max_{s}") - F.col(f"_min_{s}"))
        term = F.lit(wgt) * norm
        penalty = term if penalty is None else penalty + term
    index = F.lit(100.0) * (F.lit(1.0) - penalty)
    return joined.select(
        "unit_id",
        "cycle",
        "reading_ts",
        "flank_wear_VB_mm",
        "wear_rate_VB_per_cycle",
        index.alias("health_index"),
        health_band(index).alias("health_band"),
    )


def fleet_health_index(clean: DataFrame, **kwargs) -> DataFrame:
    """Health table: unit_id, cycle, wear_rate_VB_per_cycle, health_index, health_band."""
    return health_readings(clean, **kwargs).select(
        "unit_id", "cycle", "wear_rate_VB_per_cycle", "health_index", "health_band"
    )


# Band order from least to most healthy, used to recognise recoveries.
BAND_RANK = {"Critical": 0, "Degraded": 1, "Healthy": 2}


def band_transitions(health: DataFrame, segment_cycles: int = SEGMENT_CYCLES, margin: int = HALO_MARGIN) -> DataFrame:
    """Per run: band changes between consecutive banded readings, recoveries, and the final band."""
    banded = health.filter(F.col("health_band").isNotNull()).select("unit_id", "cycle", "health_band")
    rank = F.create_map(*[x for k, v in BAND_RANK.items() for x in (F.lit(k), F.lit(v))])
    seg = segment_rows(banded, history=1, segment_cycles=segment_cycles, margin=margin)
    w = seg.window()
    prev = F.lag("health_band", 1).over(w)
    pairs = seg.rows.withColumns(
        {
            "_changed": (prev.isNotNull() & (prev != F.col("health_band"))).cast("long"),
            "_recovered": (prev.isNotNull() & (rank[F.col("health_band")] > rank[prev])).cast("long"),
        }
    ).filter(~F.col("_halo"))
    return pairs.groupBy("unit_id").agg(
        F.sum("_changed").alias("changes"),
        F.sum("_recovered").alias("recoveries"),
        F.max_by("health_band", "cycle").alias("final_band"),
    )


def degradation_onset(clean: DataFrame, health: DataFrame, degraded: float = 0.15, critical: float = 0.30) -> DataFrame:
    """First cycles at which wear reaches the degraded and critical thresholds, and first Critical band."""
    wear = F.col("flank_wear_VB_mm")
    onsets = clean.groupBy("unit_id").agg(
        F.min(F.when(wear >= F.lit(degraded), F.col("cycle"))).alias("degraded_onset"),
        F.min(F.when(wear >= F.lit(critical), F.col("cycle"))).alias("critical_onset"),
        F.max("cycle").alias("last_cycle"),
    )
    band = health.groupBy("unit_id").agg(
        F.min(F.when(F.col("health_band") == "Critical", F.col("cycle"))).alias("health_critical_onset")
    )
    return onsets.join(band, "unit_id", "left").select(
        "unit_id", "degraded_onset", "critical_onset", "health_critical_onset", "last_cycle"
    )




def _health_sql() -> str:
    from wearline.operators.ingest import CLEAN_READINGS_SQL

    norm = " + ".join(
        f"{w!r}e0 * ((c.{s} - st.lo_{s}) / nullif(st.hi_{s} - st.lo_{s}, 0.0e0))" for s, w in HEALTH_WEIGHTS.items()
    )
    bounds = ", ".join(f"min({s}) AS lo_{s}, max({s}) AS hi_{s}" for s in HEALTH_WEIGHTS)
    return f"""
WITH clean AS ({CLEAN_READINGS_SQL}),
st AS (SELECT unit_id, {bounds} FROM clean GROUP BY unit_id),
h AS (
  SELECT c.unit_id, c.cycle, c.reading_ts, c.flank_wear_VB_mm,
    coalesce(c.flank_wear_VB_mm - lag(c.flank_wear_VB_mm) OVER (PARTITION BY c.unit_id ORDER BY c.cycle), 0.0e0)
      AS wear_rate_VB_per_cycle,
    100.0e0 * (1.0e0 - ({norm})) AS health_index
  FROM clean c JOIN st USING (unit_id)
),
health AS (
  SELECT *, CASE WHEN health_index IS NULL THEN NULL WHEN health_index > 70 THEN 'Healthy'
    WHEN health_index >= 40 THEN 'Degraded' ELSE 'Critical' END AS health_band
  FROM h
)"""


# Reference SQL (DuckDB) CTEs ``clean``, ``st``, ``h`` and ``health`` over raw ``telemetry``.
HEALTH_READINGS_SQL = _health_sql()

FLEET_HEALTH_INDEX_SQL = (
    HEALTH_READINGS_SQL + " SELECT unit_id, cycle, wear_rate_VB_per_cycle, health_index, health_band FROM health"
)

HEALTH_BAND_TRANSITIONS_SQL = (
    HEALTH_READINGS_SQL
    + """,
b AS (
  SELECT unit_id, cycle, health_band,
    lag(health_band) OVER (PARTITION BY unit_id ORDER BY cycle) AS prev
  FROM health WHERE health_band IS NOT NULL
),
r AS (SELECT *, CASE health_band WHEN 'Critical' THEN 0 WHEN 'Degraded' THEN 1 ELSE 2 END AS rk,
  CASE prev WHEN 'Critical' THEN 0 WHEN 'Degraded' THEN 1 WHEN 'Healthy' THEN 2 END AS prk FROM b)
SELECT unit_id,
  count(*) FILTER (WHERE prev IS NOT NULL AND prev <> health_band) AS changes,
  count(*) FILTER (WHERE prev IS NOT NULL AND rk > prk) AS recoveries,
  arg_max(health_band, cycle) AS final_band
FROM r GROUP BY unit_id
"""
)

DEGRADATION_ONSET_SQL = (
    HEALTH_READINGS_SQL
    + """
SELECT c.unit_id,
  min(c.cycle) FILTER (WHERE c.flank_wear_VB_mm >= 0.15e0) AS degraded_onset,
  min(c.cycle) FILTER (WHERE c.flank_wear_VB_mm >= 0.30e0) AS critical_onset,
  min(c.cycle) FILTER (WHERE hh.health_band = 'Critical') AS health_critical_onset,
  max(c.cycle) AS last_cycle
FROM clean c JOIN health hh USING (unit_id, cycle)
GROUP BY c.unit_id
"""
)
