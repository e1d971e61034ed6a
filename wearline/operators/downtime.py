"""Observed machine downtime, failures and tool swaps as inputs of equipment effectiveness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline.functions.columns import safe_div, utc_day
from wearline.operators.lifecycle import line_failure_counts
from wearline.operators.oee import oee_kpis

DAY_US = 86_400_000_000


def _per_line_and_plant(rows: DataFrame) -> DataFrame:
    """Every row once for its line and once for the whole plant, whose ``line_id`` is null."""
    both = rows.withColumn("_plant", F.explode(F.array(F.lit(False), F.lit(True)))).filter("_plant or line_id is not null")
    return both.withColumn("line_id", F.when(~F.col("_plant"), F.col("line_id"))).drop("_plant")


def _month(ts: Column | str) -> Column:
    return F.trunc(utc_day(ts), "month")


def ended_stops(stops: DataFrame) -> DataFrame:
    """Stops with an end after their start."""
    return stops.filter(F.col("resumed_at") > F.col("stopped_at"))


def machine_downtime(stops: DataFrame) -> DataFrame:
    """line_id, month and downtime_hours: time that machines stood, per UTC month.

    Stops are cut at month ends. A stop adds only the time after the machine's earlier stops have
    ended, so overlapping stops count once. A window sees one machine's stops of one month.
    """
    us = lambda day: F.unix_date(day).cast("long") * DAY_US
    cut = (
        _per_line_and_plant(ended_stops(stops).select("line_id", "machine_code", "stopped_at", "resumed_at"))
        .withColumn("month", F.explode(F.sequence(_month("stopped_at"), _month("resumed_at"), F.expr("interval 1 month"))))
        .withColumn("_from", F.greatest(F.unix_micros("stopped_at"), us(F.col("month"))))
        .withColumn("_to", F.least(F.unix_micros("resumed_at"), us(F.add_months("month", 1))))
    )
    earlier = Window.partitionBy("line_id", "machine_code", "month").orderBy("_from", "_to").rowsBetween(Window.unboundedPreceding, -1)
    stood = F.greatest(F.lit(0).cast("long"), F.col("_to") - F.greatest("_from", F.coalesce(F.max("_to").over(earlier), "_from")))
    added = cut.withColumn("_stood", stood)
    return added.groupBy("line_id", "month").agg((F.sum("_stood") / F.lit(3_600_000_000.0)).alias("downtime_hours"))


def stop_lengths(stops: DataFrame) -> DataFrame:
    """line_id, month of begin, and the mean full length of stops for tool failures and for swaps."""
    hours = (F.unix_micros("resumed_at") - F.unix_micros("stopped_at")) / F.lit(3_600_000_000.0)
    cause = F.lower(F.trim("cause"))
    return _per_line_and_plant(ended_stops(stops)).groupBy("line_id", _month("stopped_at").alias("month")).agg(
        F.avg(F.when(cause == "tool_failure", hours)).alias("mean_failure_stop_hours"),
        F.avg(F.when(cause == "tool_swap", hours)).alias("mean_swap_stop_hours"),
    )


def machine_oee_observed(scenarios: DataFrame, current_runs: DataFrame, stops: DataFrame) -> DataFrame:
    """Each scenario and month of its line: observed failures, swaps, downtime and effectiveness.

    A scenario without a line stands for the whole plant. Performance and quality are the scenario's
    own under time-based maintenance, as is the effectiveness it assumes.
    """
    by_line = line_failure_counts(current_runs).select("line_id", "month", "failures", "planned_swaps")
    months = _per_line_and_plant(by_line).groupBy("line_id", "month").agg(
        F.sum("failures").alias("failures"), F.sum("planned_swaps").alias("planned_swaps")
    )
    machines = _per_line_and_plant(current_runs.select("line_id", "machine_code")).distinct().groupBy("line_id").agg(
        F.count("machine_code").alias("machines")
    )
    observed = months
    for table, keys in ((machines, ["line_id"]), (machine_downtime(stops), ["line_id", "month"]), (stop_lengths(stops), ["line_id", "month"])):
        other = table.withColumnsRenamed({k: f"_{k}" for k in keys})
        same = [observed[k].eqNullSafe(other[f"_{k}"]) for k in keys]
        observed = observed.join(other, same, "left").drop(*[f"_{k}" for k in keys])
    plants = oee_kpis(scenarios).select(
        "scenario_id", F.col("line_id").alias("_line"), "_minutes", "performance_TBM", "_qual_tbm", F.col("_oee_tbm").alias("oee_assumed")
    )
    down = F.coalesce("downtime_hours", F.lit(0.0))
    available = F.lit(1.0) - safe_div(down * 60, F.col("_minutes") * F.col("machines"))
    return observed.join(plants, observed["line_id"].eqNullSafe(plants["_line"])).select(
        "scenario_id", "month", "failures", "planned_swaps", "machines", down.alias("downtime_hours"),
        "mean_failure_stop_hours", "mean_swap_stop_hours", available.alias("availability"),
        (available * F.col("performance_TBM") * F.col("_qual_tbm")).alias("oee_observed"), "oee_assumed",
    )
