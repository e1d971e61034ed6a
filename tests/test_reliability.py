"""Survival curves, wear-curve fits, downtime and as-of inputs on small made-up fleets."""

import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pytest
from rows import T0, frame, reading

from wearline.operators.downtime import machine_downtime, machine_oee_observed
from wearline.operators.hindsight import point_in_time_inputs
from wearline.operators.ingest import ingest_telemetry
from wearline.operators.lifecycle import last_cycles
from wearline.operators.reliability import tool_survival_curve, tool_wear_curve_fit
from wearline.plans import jobs
from wearline.schemas import MACHINE_STOPS, PLANT_SCENARIOS, RUL_FORECASTS

RUN = "unit_id long, machine_code string, line_id long, material string, ended_at timestamp, end_reason string"


def runs(spark, rows):
    return spark.createDataFrame(rows, RUN)


def test_survival_with_ties_and_censored_runs(spark):
    """Worked by hand: lives 2f 3f 3f 3c 5c 6f, where c marks a run that had not failed."""
    lives = [(1, 2, "failure"), (2, 3, "failure"), (3, 3, " Failure "), (4, 3, "planned_swap"), (5, 5, None), (6, 6, "failure"), (7, 9, None)]
    last = spark.createDataFrame([(u, t) for u, t, _ in lives], "unit_id long, _last int")
    materials = {7: None}
    table = runs(spark, [(u, "m", 1, materials.get(u, "steel"), None, why) for u, _, why in lives])
    got = [tuple(r) for r in tool_survival_curve(last, table).orderBy("cycle").collect()]
    assert [r[:4] for r in got] == [("steel", 2, 1, 6), ("steel", 3, 2, 5), ("steel", 6, 1, 1)]
    assert [r[4] for r in got] == pytest.approx([5 / 6, 5 / 6 * 3 / 5, 0.0])


def test_wear_fit_recovers_known_coefficients(spark):
    stages = lambda p: np.array([1 - np.exp(-6 * p), p, p**8])
    known = {1: (0.05, 0.10, 0.18), 2: (0.09, -0.02, 0.3)}
    rows = [reading(u, c, wear=float(stages(c / 60) @ k)) for u, k in known.items() for c in range(1, 61) if c % 7]
    rows += [reading(u, 60, wear=float(stages(1.0) @ k)) for u, k in known.items()]
    rows += [reading(3, c, wear=0.1 if c < 20 else None) for c in range(1, 61)]  # no wear in the last two thirds
    rows += [reading(4, c) for c in range(1, 9)]  # swapped by plan
    clean = frame(spark, rows)
    table = runs(spark, [(u, "m", 1, None, None, "planned_swap" if u == 4 else "failure") for u in (1, 2, 3, 4)])
    got = {r["unit_id"]: r for r in tool_wear_curve_fit(clean, table, last_cycles(clean)).collect()}
    assert set(got) == {1, 2, 3}
    for u, k in known.items():
        assert tuple(got[u])[2:5] == pytest.approx(k, abs=1e-8) and got[u]["fit_rmse_mm"] == pytest.approx(0, abs=1e-7)
    assert got[1]["deviation_rms_mm"] == pytest.approx(0, abs=1e-7) and got[2]["early_deviation_mm"] > 0
    assert got[3]["readings"] == 19 and all(v is None for v in tuple(got[3])[2:])


def test_wear_fit_equals_least_squares(spark, sf001):
    got = {r["unit_id"]: r for r in jobs.tool_wear_curve_fit_job(spark, sf001).collect()}
    wear = defaultdict(list)
    last = {r["unit_id"]: r["_last"] for r in jobs.last_cycles(spark, sf001).collect()}
    for r in jobs.clean(spark, sf001).filter("flank_wear_VB_mm is not null").select("unit_id", "cycle", "flank_wear_VB_mm").collect():
        wear[r[0]].append((r[1] / last[r[0]], r[2]))
    fitted = [u for u, r in got.items() if r["steady"] is not None]
    assert len(fitted) > 10
    for u in fitted:
        p, y = np.array(wear[u]).T
        x = np.column_stack([1 - np.exp(-6 * p), p, p**8])
        best = np.linalg.lstsq(x, y, rcond=None)[0]
        assert tuple(got[u])[2:5] == pytest.approx(best, rel=1e-6, abs=1e-8)
        off = x @ (best - np.array([0.05, 0.10, 0.18]))
        want = [np.sqrt(np.mean((x @ best - y) ** 2)), np.sqrt(np.mean(off**2)), off[p <= 1 / 3].mean()]
        assert tuple(got[u])[5:] == pytest.approx(want, rel=1e-6, abs=1e-8)


def at(day, hour, month=1):
    return dt.datetime(2026, month, day, hour, tzinfo=dt.timezone.utc)


def test_overlapping_stops_count_once_across_a_month_end(spark):
    rows = [
        (1, "a", 1, None, at(31, 20), at(1, 4, 2), "tool_failure"),
        (2, "a", 1, None, at(31, 22), at(1, 2, 2), " Tool_Swap "),  # within the first
        (3, "a", 1, None, at(31, 23), at(1, 6, 2), None),  # adds two hours in February
        (4, "b", 1, None, at(31, 20), at(31, 21), "setup"),  # another machine at the same time
        (5, "a", 2, None, at(31, 19), at(31, 21), "coolant"),  # same machine, logged for another line
        (6, "b", 1, None, at(5, 5), None, "tool_failure"),
        (7, "b", 1, None, at(5, 5), at(5, 4), "tool_failure"),
    ]
    stops = spark.createDataFrame(rows, MACHINE_STOPS)
    january, february = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
    got = {(r[0], r[1]): r[2] for r in machine_downtime(stops).collect()}
    assert got == {(1, january): 5, (1, february): 6, (2, january): 2, (None, january): 6, (None, february): 6}

    blank = [None] * (len(PLANT_SCENARIOS) - 3)
    scenarios = spark.createDataFrame([(10, 1, "line", *blank), (11, None, "plant", *blank), (12, 9, "no runs", *blank)], PLANT_SCENARIOS)
    table = runs(spark, [(1, "a", 1, None, at(3, 1), "failure"), (2, "b", 1, None, at(4, 1), "planned_swap"), (3, "a", 2, None, at(4, 1), "failure")])
    observed = {r["scenario_id"]: r for r in machine_oee_observed(scenarios, table, stops).collect()}
    assert set(observed) == {10, 11}
    line, plant = observed[10], observed[11]
    assert (line["failures"], line["planned_swaps"], line["machines"], line["downtime_hours"]) == (1, 1, 2, 5)
    assert (line["mean_failure_stop_hours"], line["mean_swap_stop_hours"]) == (8, 4)
    assert (plant["failures"], plant["machines"], plant["downtime_hours"]) == (2, 2, 6)
    minutes = 8 * 3 * 60 * 26
    assert line["availability"] == pytest.approx(1 - 5 * 60 / (minutes * 2))
    quality = 1 - 340 / (minutes * 60 / 42)
    assert line["oee_observed"] == pytest.approx(line["availability"] * 0.87 * quality)
    assert line["oee_assumed"] == pytest.approx((1 - 27 * 60 / minutes) * 0.87 * quality)


def test_later_arrivals_change_only_the_outcome(spark):
    rows = [reading(1, c, vib=float(c), wear=c / 100, RUL=200 - c) for c in range(1, 151) if not 60 <= c < 100]
    issued = T0 + dt.timedelta(minutes=120)
    asked = [(1, 1, 120, issued, "m", 1.0, None), (2, 1, 103, issued, "m", 1.0, None), (3, 2, 5, issued, "m", 1.0, None), (4, 1, 2, T0, "m", 1.0, None)]
    forecasts = spark.createDataFrame(asked, RUL_FORECASTS)
    late = [
        reading(1, 119, vib=9999.0, wear=0.5, RUL=7, ingest_s=90 * 60),  # corrections that arrive after the issue
        reading(1, 120, vib=9999.0, wear=0.5, RUL=7, ingest_s=90 * 60),
        reading(1, 101, vib=9999.0, ingest_s=60 * 60),
        reading(2, 4, vib=1.0, ingest_s=300 * 60),
    ]

    def inputs(readings):
        raw = frame(spark, readings)
        return {r["forecast_id"]: r for r in point_in_time_inputs(forecasts, raw, ingest_telemetry(raw).clean, first_chunk=4).collect()}

    before, after = inputs(rows), inputs(rows + late)
    outcome = {"revised", "rul_actual"}
    for i in before:
        assert {k: v for k, v in before[i].asDict().items() if k not in outcome} == {k: v for k, v in after[i].asDict().items() if k not in outcome}
    assert (before[1]["known_cycle"], before[1]["lag_cycles"], before[1]["vib_mean_5"]) == (120, 0, 118)
    assert (before[1]["revised"], before[1]["rul_actual"]) == (False, 80) and (after[1]["revised"], after[1]["rul_actual"]) == (True, 7)
    assert before[2]["vib_mean_5"] == pytest.approx((103 + 102 + 101 + 100 + 59) / 5)  # reaches back over the gap
    assert all(before[i]["known_cycle"] is None and before[i]["revised"] is None for i in (3, 4)) and before[4]["rul_actual"] == 198
