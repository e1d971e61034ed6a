"""What was known of a tool run when a forecast was issued, beside what happened later.

An as-of join on two axes: a reading counts if its cycle is not after the forecast's and it had
arrived by the time of issue; of several versions of a cycle, the last to arrive until then counts.
Corrections and late readings that arrived afterwards therefore change nothing but the outcome.

Forecasts meet readings on the run and a chunk of its cycles, so a long run spreads over many tasks
and a forecast reads only the few readings before it. The rare forecast with too few known readings
nearby, after an outage say, is asked again over chunks 64 times as long, until it has enough or its
run has no earlier cycle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearline.operators.ingest import clean_columns, conform, validation_reason
from wearline.session import checkpoint_dir

FIRST_CHUNK, CHUNK_GROWTH = 16, 64
MEAN_OVER = 5


def _known(asked: DataFrame, readings: DataFrame, chunk: int, most: int) -> DataFrame:
    """``asked`` with its last known reading within this and the previous chunk of cycles.

    ``_n`` counts the known cycles found, up to ``most``, over which ``vib_mean_5`` is taken.
    """
    number = F.floor(F.col("cycle") / chunk)
    near = asked.select("forecast_id", "unit_id", "issued_at", F.col("cycle").alias("_until"), F.explode(F.array(number, number - 1)).alias("_chunk"))
    versions = (
        near.join(readings.withColumn("_chunk", number), ["unit_id", "_chunk"])
        .filter((F.col("cycle") <= F.col("_until")) & (F.col("ingest_ts") <= F.col("issued_at")))
        .groupBy("forecast_id", "cycle")
        .agg(F.max_by(F.struct("ingest_ts", "flank_wear_VB_mm", "vibration_rms_ms2"), "ingest_ts").alias("_v"))
    )
    last = F.row_number().over(Window.partitionBy("forecast_id").orderBy(F.col("cycle").desc()))
    found = (
        versions.withColumn("_place", last)
        .filter(F.col("_place") <= most)
        .groupBy("forecast_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg("_v.vibration_rms_ms2").alias("vib_mean_5"),
            F.max("cycle").alias("known_cycle"),
            F.max_by("_v", "cycle").alias("_v"),
        )
        .select("forecast_id", "_n", "known_cycle", "_v.*", "vib_mean_5")
    )
    return asked.join(found, "forecast_id", "left")


def point_in_time_inputs(
    forecasts: DataFrame, raw: DataFrame, clean: DataFrame, first_chunk: int = FIRST_CHUNK, most: int = MEAN_OVER
) -> DataFrame:
    """One row per forecast: the run's state as known at issue, and the remaining life that came true.

    ``revised`` says that the last known reading was corrected later; ``rul_actual`` is the final label
    of the forecast's own cycle. Both come from the clean readings; all else only from raw readings
    that had arrived.
    """
    raw = conform(raw)
    readings = clean_columns(raw.filter(validation_reason(raw).isNull())).select(
        "unit_id", "cycle", "ingest_ts", "flank_wear_VB_mm", "vibration_rms_ms2"
    )
    checkpoint_dir(forecasts.sparkSession)
    left, chunk, parts = forecasts.select("forecast_id", "unit_id", "cycle", "issued_at"), first_chunk, []
    while True:
        known = _known(left, readings, chunk, most).checkpoint()
        enough = (F.coalesce("_n", F.lit(0)) >= most) | (F.col("cycle") < 2 * chunk)
        parts.append(known.filter(enough))
        left = known.filter(~enough).select(*left.columns)
        if left.isEmpty():
            break
        chunk *= CHUNK_GROWTH
    known = reduce(DataFrame.unionByName, parts)
    later = clean.select("unit_id", F.col("cycle").alias("known_cycle"), F.col("ingest_ts").alias("_final"))
    outcome = clean.select("unit_id", "cycle", F.col("RUL").alias("rul_actual"))
    return (
        known.join(later, ["unit_id", "known_cycle"], "left")
        .join(outcome, ["unit_id", "cycle"], "left")
        .select(
            "forecast_id", "unit_id", "cycle", "known_cycle", F.col("ingest_ts").alias("known_ingest_ts"), "flank_wear_VB_mm",
            "vibration_rms_ms2", "vib_mean_5", (F.col("cycle") - F.col("known_cycle")).alias("lag_cycles"),
            (F.col("_final") > F.col("ingest_ts")).alias("revised"), "rul_actual",
        )
    )


def _inputs_sql() -> str:
    from wearline.operators.ingest import CLEAN_READINGS_SQL

    value = "CASE WHEN isnan({0}) THEN NULL WHEN {0} < 0 THEN 0 ELSE {0} END AS {0}"
    return f"""
WITH clean AS ({CLEAN_READINGS_SQL}),
versions AS (
  SELECT f.forecast_id, t.cycle, t.ingest_ts, {value.format("flank_wear_VB_mm")}, {value.format("vibration_rms_ms2")}
  FROM rul_forecasts f JOIN telemetry t
    ON t.unit_id = f.unit_id AND t.cycle BETWEEN 1 AND f.cycle AND t.ingest_ts <= f.issued_at
  QUALIFY row_number() OVER (PARTITION BY f.forecast_id, t.cycle ORDER BY t.ingest_ts DESC) = 1
),
placed AS (SELECT *, row_number() OVER (PARTITION BY forecast_id ORDER BY cycle DESC) AS place FROM versions),
known AS (SELECT * FROM placed WHERE place = 1),
means AS (SELECT forecast_id, avg(vibration_rms_ms2) AS vib_mean_5 FROM placed WHERE place <= {MEAN_OVER} GROUP BY forecast_id)
SELECT f.forecast_id, f.unit_id, f.cycle, k.cycle AS known_cycle, k.ingest_ts AS known_ingest_ts, k.flank_wear_VB_mm,
  k.vibration_rms_ms2, m.vib_mean_5, f.cycle - k.cycle AS lag_cycles, l.ingest_ts > k.ingest_ts AS revised, o.RUL AS rul_actual
FROM rul_forecasts f
LEFT JOIN known k ON k.forecast_id = f.forecast_id
LEFT JOIN means m ON m.forecast_id = f.forecast_id
LEFT JOIN clean l ON l.unit_id = f.unit_id AND l.cycle = k.cycle
LEFT JOIN clean o ON o.unit_id = f.unit_id AND o.cycle = f.cycle"""


# Reference SQL (DuckDB) over raw ``telemetry`` and ``rul_forecasts``.
POINT_IN_TIME_INPUTS_SQL = _inputs_sql()
