"""Readings joined to per-run tables, daily counts, quantiles and importances on small hand-worked rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from rows import frame, reading
from wearline.operators.lifecycle import last_cycles, with_life_fraction
from wearline.operators.profile import approx_active_units_per_day, approx_signal_quantiles
from wearline.operators.status import line_daily_health


def test_life_fraction_is_the_same_for_any_chunk(spark):
    readings = frame(spark, [reading(1, c) for c in (1, 2, 7, 8, 40)] + [reading(2, 5)]).select("unit_id", "cycle")
    runs = spark.createDataFrame([(1, "steel")], "unit_id long, material string")
    for bits in (1, 3, 16):
        got = with_life_fraction(readings, runs, last_cycles(readings), chunk_bits=bits).collect()
        assert sorted((r["unit_id"], r["cycle"], r["life_fraction"], r["material"]) for r in got) == [
            (1, 1, 1 / 40, "steel"), (1, 2, 2 / 40, "steel"), (1, 7, 7 / 40, "steel"), (1, 8, 8 / 40, "steel"),
            (1, 40, 1.0, "steel"), (2, 5, 1.0, None),
        ]


def test_long_run_joins_in_several_tasks(spark):
    readings = spark.range(1, 4001).select(F.lit(1).cast("long").alias("unit_id"), F.col("id").cast("int").alias("cycle"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = with_life_fraction(readings, chunk_bits=6)
        assert joined.select(F.spark_partition_id()).distinct().count() > 4
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_signal_without_values_keeps_null_quantiles(spark):
    rows = [reading(1, c, vib=float(c), ae=None) for c in range(1, 6)] + [reading(1, 9, vib=None, tool_state=None)]
    got = {(r["tool_state"], r["signal"], r["q"]): (r["value"], r["n"]) for r in approx_signal_quantiles(frame(spark, rows)).collect()}
    assert len(got) == 2 * 8 * 5
    assert got["Healthy", "vibration_rms_ms2", 0.5] == (3.0, 5)
    assert got["Healthy", "acoustic_emission_V", 0.5] == (None, 0)
    assert got[None, "vibration_rms_ms2", 0.9] == (None, 0)


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_days_are_utc_in_any_session(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    late = dt.datetime(2026, 1, 5, 23, 30, tzinfo=dt.timezone.utc)
    rows = frame(spark, [reading(1, 1, reading_ts=late), reading(1, 2, reading_ts=late), reading(2, 1, reading_ts=late)])
    runs = spark.createDataFrame([(1, 7, "A")], "unit_id long, line_id long, machine_code string")
    health = rows.select("unit_id", "reading_ts", (F.col("cycle") * 20.0).alias("health_index"),
                         F.when(F.col("cycle") == 1, "Critical").otherwise("Healthy").alias("health_band"))
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        daily = sorted(map(tuple, line_daily_health(health, runs).collect()), key=str)
        active = sorted(map(tuple, approx_active_units_per_day(rows, runs).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    day = dt.date(2026, 1, 5)
    assert daily == [(7, day, 2, 1, 30.0, 0.5, 1), (None, day, 1, 1, 20.0, 1.0, 1)]
    assert active == [(7, day, 1, 1, 2), (None, day, 1, 0, 1)]
