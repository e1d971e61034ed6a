"""Planning of tool changes: what is due, which alerts to trust, and what each policy would have cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline.functions.columns import safe_div, seconds_between
from wearline.operators.physics import run_physics
from wearline.operators.registry import end_reason_key

CRITICAL_WEAR_MM = 0.30
LEAD_CYCLES = (0, 1, 2, 3, 5, 10, 20)
# Hours of standstill for a failure, a failure under condition-based maintenance, and a planned swap.
FAILURE_HOURS, WATCHED_FAILURE_HOURS, SWAP_HOURS = 4.5, 0.75, 0.4


def first_alerts(clean: DataFrame, forecasts: DataFrame, wear_limit: float = CRITICAL_WEAR_MM) -> DataFrame:
    """Per run with readings: its last cycle, and the first cycle with critical wear and with a Critical forecast."""
    wear = clean.groupBy("unit_id").agg(
        F.max("cycle").alias("last_cycle"), F.min(F.when(F.col("flank_wear_VB_mm") >= wear_limit, F.col("cycle"))).alias("wear_alert")
    )
    critical = forecasts.filter(F.lower(F.trim("predicted_state")) == "critical")
    return wear.join(critical.groupBy("unit_id").agg(F.min("cycle").alias("forecast_alert")), "unit_id", "left")


def tool_change_schedule(clean: DataFrame, forecasts: DataFrame, current_runs: DataFrame) -> DataFrame:
    """When every open run will reach the end of its tool's life, ranked by urgency within its line.

    The run's newest forecast is carried on to its last reading and turned into hours by the run's own
    pace. Hours count from the fleet's latest reading; a negative number is overdue.
    """
    now = clean.select(F.max("reading_ts")).scalar()
    spans = clean.groupBy("unit_id").agg(
        F.min("cycle").alias("_first"), F.max("cycle").alias("last_cycle"),
        F.min_by("reading_ts", "cycle").alias("_from"), F.max_by("reading_ts", "cycle").alias("_to"),
    )
    usable = forecasts.filter(F.col("predicted_rul").isNotNull() & ~F.isnan("predicted_rul"))
    newest = usable.groupBy("unit_id").agg(F.max_by(F.struct("predicted_rul", "cycle"), F.struct("issued_at", "forecast_id")).alias("_f"))
    left = F.col("_f.predicted_rul") - (F.col("last_cycle") - F.col("_f.cycle"))
    pace = safe_div(seconds_between("_to", "_from"), (F.col("last_cycle") - F.col("_first")).cast("double"))
    open_runs = current_runs.filter("is_open").select("unit_id", "machine_code", "line_id")
    due = (
        open_runs.join(spans, "unit_id")
        .join(newest, "unit_id", "left")
        .withColumns({"cycles_left": F.when(left < 0, 0.0).otherwise(left), "seconds_per_cycle": pace})
        .withColumn("hours_left", (F.col("cycles_left") * F.col("seconds_per_cycle") - seconds_between(now, F.col("_to"))) / 3600)
    )
    rank = F.row_number().over(Window.partitionBy("line_id").orderBy(F.col("hours_left").asc_nulls_last(), "unit_id"))
    return due.select(
        "unit_id", "machine_code", "line_id", "last_cycle", "cycles_left", "seconds_per_cycle", "hours_left",
        F.when(F.col("hours_left").isNotNull(), rank).alias("due_rank"),
    )


def alert_precision(alerts: DataFrame, current_runs: DataFrame, leads: tuple[int, ...] = LEAD_CYCLES) -> DataFrame:
    """How often an alert meant a failure, and how many failures it announced, per source and required lead time.

    ``alerts`` comes from :func:`first_alerts`. A run swapped by plan counts against its alert: no
    failure was observed. Everything is one aggregate over the ended runs.
    """
    reason = end_reason_key()
    ended = current_runs.filter(reason.isin("failure", "planned_swap")).select("unit_id", (reason == "failure").alias("_failed"))
    runs = alerts.join(ended, "unit_id").withColumnsRenamed({"wear_alert": "wear", "forecast_alert": "forecast"})
    runs, failed = runs.withColumn("either", F.least("wear", "forecast")), F.col("_failed")
    counts, rows = [F.count_if(failed).alias("failed")], []
    for source in ("forecast", "wear", "either"):
        lead = F.col("last_cycle") - F.col(source)
        counts += [F.count(source).alias(source), F.count_if(lead.isNotNull() & ~failed).alias(f"{source}_swapped")]
        for n in leads:
            counts.append(F.count_if(failed & (lead >= n)).alias(f"{source}_{n}"))
            useful = F.col(f"{source}_{n}")
            rows.append(F.struct(
                F.lit(source).alias("source"), F.lit(n).alias("min_lead_cycles"), F.col("failed").alias("failed_runs"),
                F.col(source).alias("alerts"), F.col(f"{source}_swapped").alias("swapped_alerts"), useful.alias("useful_alerts"),
                safe_div(useful.cast("double"), F.col(source).cast("double")).alias("precision"),
                safe_div(useful.cast("double"), F.col("failed").cast("double")).alias("recall"),
            ))
    return runs.agg(*counts).select(F.inline(F.array(*rows)))


def maintenance_policy_backtest(alerts: DataFrame, current_runs: DataFrame) -> DataFrame:
    """Failures, swaps, used and wasted tool life and downtime per line, had every failed run followed each policy.

    A tool is swapped at its planned cycle if that comes before its failure: never when run to failure,
    at the Taylor budget when time-based, at the first alert when condition-based.
    """
    failed = current_runs.filter(end_reason_key() == "failure")
    budget = run_physics(failed).select("unit_id", "planned_cycles")
    runs = alerts.join(failed.select("unit_id", "line_id"), "unit_id").join(budget, "unit_id", "left")

    def policy(name: str, planned: Column, hours: float) -> Column:
        return F.struct(F.lit(name).alias("policy"), planned.cast("long").alias("_planned"), F.lit(hours).alias("_hours"))

    policies = F.array(
        policy("run_to_failure", F.lit(None), FAILURE_HOURS),
        policy("time_based", F.col("planned_cycles"), FAILURE_HOURS),
        policy("condition_based", F.least("forecast_alert", "wear_alert"), WATCHED_FAILURE_HOURS),
    )
    end, swapped = F.col("last_cycle"), F.coalesce(F.col("_planned") < F.col("last_cycle"), F.lit(False))
    used = F.when(swapped, F.col("_planned")).otherwise(end).cast("long")
    return runs.select("line_id", "last_cycle", F.inline(policies)).groupBy("line_id", "policy").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(~swapped).alias("failures"),
        F.count_if(swapped).alias("swaps"),
        F.sum(used).alias("cycles_used"),
        F.sum(end - used).alias("cycles_unused"),
        (F.count_if(~swapped) * F.max("_hours") + F.count_if(swapped) * F.lit(SWAP_HOURS)).alias("downtime_hours"),
    )
