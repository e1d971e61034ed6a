"""Data profiles and quality reports over raw and clean telemetry.

All are aggregates with map-side partial aggregation. Exact quartiles use the
brackets of :mod:`wearline.operators.quantiles`; dashboard
quantiles and distinct counts use mergeable sketches (``percentile_approx``,
HyperLogLog) so their state per group stays small at any volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.functions.columns import seconds_between, utc_day
from wearline.operators.quantiles import exact_quantiles
from wearline.schemas import SIGNAL_FLOORS, SIGNALS

PROFILE_COLUMNS = ["vibration_rms_ms2", "spindle_temp_rise_C", "flank_wear_VB_mm", "RUL"]
PROFILE_QUARTILES = [0.25, 0.5, 0.75]


def _stack(df: DataFrame, columns: list[str], keep: list[str] | None = None, name: str = "column_name") -> DataFrame:
    keep = keep or []
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias("value")) for c in columns])
    return df.select(*keep, F.inline(pairs))


def fleet_data_profile(clean: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Summary statistics of key signals and RUL, readings per wear state, row and run counts."""
    cols = columns or PROFILE_COLUMNS
    basic = clean.agg(
        *[F.count(c).cast("double").alias(f"count|{c}") for c in cols],
        *[F.avg(c).alias(f"mean|{c}") for c in cols],
        *[F.stddev_samp(c).alias(f"std|{c}") for c in cols],
        *[F.min(c).cast("double").alias(f"min|{c}") for c in cols],
        *[F.max(c).cast("double").alias(f"max|{c}") for c in cols],
    )
    stat_rows = basic.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(s).alias("statistic"), *[F.col(f"`{s}|{c}`").alias(c) for c in cols])
                    for s in ["count", "mean", "std", "min", "max"]
                ]
            )
        )
    )
    quart = exact_quantiles(_stack(clean, cols), ["column_name"], "value", PROFILE_QUARTILES)
    label = F.concat((F.col("q") * 100).cast("int").cast("string"), F.lit("%"))
    quart_rows = quart.withColumn("statistic", label).groupBy("statistic").pivot("column_name", cols).agg(F.first("value"))
    state_rows = (
        clean.groupBy("tool_state")
        .agg(F.count(F.lit(1)).cast("double").alias("_n"))
        .select(
            F.concat(F.lit("state:"), F.coalesce(F.col("tool_state"), F.lit("null"))).alias("statistic"),
            *[F.col("_n").alias(c) for c in cols],
        )
    )
    totals = clean.select(F.struct(F.count(F.lit(1)).alias("rows"), F.count_distinct("unit_id").alias("units"))).scalar()
    return (
        stat_rows.unionByName(quart_rows.select("statistic", *cols))
        .unionByName(state_rows)
        .withColumns({"rows": totals["rows"], "units": totals["units"]})
    )


QUALITY_COLUMNS = SIGNALS + ["cutting_speed_m_min"]


def sensor_quality_report(raw: DataFrame) -> DataFrame:
    """Per signal: nulls, NaN and below-floor values over the raw feed, plus repeats and corrections."""
    tallies = []
    for c in QUALITY_COLUMNS:
        x = F.col(c)
        floor = SIGNAL_FLOORS.get(c, 0.0)
        tallies += [
            F.count_if(x.isNull()).alias(f"nulls|{c}"),
            F.count_if(F.isnan(x)).alias(f"nans|{c}"),
            F.count_if(~F.isnan(x) & (x < F.lit(floor))).alias(f"below|{c}"),
        ]
    counts = raw.agg(F.count(F.lit(1)).alias("rows"), *tallies)
    per_key = raw.groupBy("unit_id", "cycle").agg(
        F.count(F.lit(1)).alias("_n"), F.count_distinct("ingest_ts").alias("_versions")
    )
    repeats = per_key.select(
        F.struct(
            (F.sum("_n") - F.sum("_versions")).alias("repeated_rows"),
            F.count_if(F.col("_versions") > 1).alias("corrected_keys"),
        )
    ).scalar()
    repeated, corrected = repeats["repeated_rows"], repeats["corrected_keys"]
    rows = counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col("rows").alias("rows"),
                        F.col(f"`nulls|{c}`").alias("nulls"),
                        F.col(f"`nans|{c}`").alias("nans"),
                        F.col(f"`below|{c}`").alias("below_floor"),
                    )
                    for c in QUALITY_COLUMNS
                ]
            )
        )
    )
    return rows.withColumns(
        {"repeated_rows": F.coalesce(repeated, F.lit(0)).cast("long"), "corrected_keys": corrected.cast("long")}
    )


def late_arrival_report(raw: DataFrame, lateness_seconds: float = 3600.0) -> DataFrame:
    """Per UTC day of reading: readings, late readings, largest delay and readings arriving on a later day."""
    distinct = raw.dropDuplicates(["unit_id", "cycle", "ingest_ts"])
    delay = seconds_between("ingest_ts", "reading_ts")
    return distinct.groupBy(utc_day("reading_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > F.lit(lateness_seconds)).alias("late_rows"),
        F.max(delay).alias("max_delay_s"),
        F.count_if(utc_day("ingest_ts") > utc_day("reading_ts")).alias("after_day_rows"),
    )


SIGNAL_QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def approx_signal_quantiles(clean: DataFrame, probs: list[float] | None = None, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles and quartiles of every signal per wear state (rank error <= n / accuracy).

    A signal without values in a state has null quantiles and n = 0.
    """
    probs = probs or SIGNAL_QUANTILES
    by_state = clean.groupBy("tool_state").agg(
        *[F.struct(F.percentile_approx(c, probs, accuracy).alias("values"), F.count(c).alias("n")).alias(c) for c in SIGNALS]
    )
    rows = [
        F.struct(
            F.lit(c).alias("signal"), F.lit(float(q)).alias("q"), F.col(c)["values"][i].alias("value"), F.col(c)["n"].alias("n")
        )
        for c in SIGNALS
        for i, q in enumerate(probs)
    ]
    return by_state.select("tool_state", F.inline(F.array(*rows)))


def approx_active_units_per_day(clean: DataFrame, current_runs: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct runs and machines per line and UTC day, with exact reading counts.

    Readings are counted per run and day before the registry is joined, so a long run joins as
    one row a day.
    """
    days = clean.groupBy("unit_id", utc_day("reading_ts").alias("day")).agg(F.count(F.lit(1)).alias("_readings"))
    j = days.join(current_runs.select("unit_id", "line_id", "machine_code"), "unit_id", "left")
    return j.groupBy("line_id", "day").agg(
        F.approx_count_distinct("unit_id", rsd).alias("units"),
        F.approx_count_distinct("machine_code", rsd).alias("machines"),
        F.sum("_readings").alias("readings"),
    )




def _clean_with(ctes: str = "") -> str:
    from wearline.operators.ingest import CLEAN_READINGS_SQL

    return f"WITH clean AS ({CLEAN_READINGS_SQL}){ctes}"


def _profile_sql() -> str:
    stats = {
        "count": "CAST(count({c}) AS DOUBLE)",
        "mean": "avg({c})",
        "std": "stddev_samp({c})",
        "min": "CAST(min({c}) AS DOUBLE)",
        "25%": "quantile_cont({c}, 0.25)",
        "50%": "quantile_cont({c}, 0.5)",
        "75%": "quantile_cont({c}, 0.75)",
        "max": "CAST(max({c}) AS DOUBLE)",
    }
    cols = PROFILE_COLUMNS
    parts = [
        f"SELECT '{s}' AS statistic, " + ", ".join(f"{e.format(c=c)} AS {c}" for c in cols) + " FROM clean"
        for s, e in stats.items()
    ]
    parts.append(
        "SELECT 'state:' || coalesce(tool_state, 'null'), "
        + ", ".join("CAST(count(*) AS DOUBLE)" for _ in cols)
        + " FROM clean GROUP BY tool_state"
    )
    body = " UNION ALL ".join(parts)
    return _clean_with() + f"""
SELECT s.*, (SELECT count(*) FROM clean) AS rows, (SELECT count(DISTINCT unit_id) FROM clean) AS units
FROM ({body}) s"""


# Reference SQL (DuckDB) over raw ``telemetry``.
FLEET_DATA_PROFILE_SQL = _profile_sql()


def _quality_sql() -> str:
    parts = []
    for c in QUALITY_COLUMNS:
        lo = f"{SIGNAL_FLOORS.get(c, 0.0)!r}e0"
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
            f"count(*) FILTER (WHERE isnan({c})) AS nans, "
            f"count(*) FILTER (WHERE NOT isnan({c}) AND {c} < {lo}) AS below_floor FROM telemetry"
        )
    return f"""
WITH k AS (SELECT unit_id, cycle, count(*) AS n, count(DISTINCT ingest_ts) AS versions FROM telemetry GROUP BY ALL)
SELECT q.*, (SELECT sum(n) - sum(versions) FROM k) AS repeated_rows,
  (SELECT count(*) FILTER (WHERE versions > 1) FROM k) AS corrected_keys
FROM ({" UNION ALL ".join(parts)}) q"""


SENSOR_QUALITY_REPORT_SQL = _quality_sql()

LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (SELECT DISTINCT ON (unit_id, cycle, ingest_ts) * FROM telemetry),
x AS (SELECT *, (epoch_us(ingest_ts) - epoch_us(reading_ts)) / 1e6 AS delay FROM d)
SELECT CAST(reading_ts AS DATE) AS day, count(*) AS rows, count(*) FILTER (WHERE delay > 3600) AS late_rows,
  max(delay) AS max_delay_s, count(*) FILTER (WHERE CAST(ingest_ts AS DATE) > CAST(reading_ts AS DATE)) AS after_day_rows
FROM x GROUP BY ALL
"""
