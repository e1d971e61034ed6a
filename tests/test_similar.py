"""Forecasts from similar runs on a small made-up fleet, worked by hand."""

import random

import pandas as pd
import pytest
from rows import frame, reading

from wearline.operators import similar
from wearline.operators.similar import similar_run_forecast

RUN = "unit_id long, end_reason string, is_open boolean"


def forecasts(spark, lives, wear, most=2):
    """Runs below 10 failed, run 10 was swapped, the others are open."""
    clean = frame(spark, [reading(u, c, wear=wear(u, c)) for u, n in lives.items() for c in range(1, n + 1)])
    ends = [(u, None if u > 10 else "planned_swap" if u == 10 else " Failure", u > 10) for u in [*lives, 99]]
    return {r["unit_id"]: tuple(r)[1:] for r in similar_run_forecast(clean, spark.createDataFrame(ends, RUN), most).collect()}


def test_nearest_failed_runs_tell_what_is_left(spark):
    # Runs 2 and 3 tie; run 4 is as near but measured too little, run 5 ended too early, run 10 did not fail.
    level = {1: 0.5, 2: 0.2, 3: 0.2, 5: 0.1, 10: 0.1, 11: 0.1, 13: 0.1}
    lives = {1: 30, 2: 12, 3: 17, 4: 40, 5: 10, 10: 50, 11: 10, 12: 90, 13: 11}
    wear = lambda u, c: (0.1 if c <= 4 else None) if u == 4 else level.get(u, 0.1)
    got = forecasts(spark, lives, wear)
    assert set(got) == {11, 12, 13}  # run 99 is open but sent no reading
    assert got[11] == (10, [2, 3], pytest.approx(0.1), 4.5, 2, 7)
    assert got[12] == (90, [], None, None, None, None)
    assert got[13] == (11, [2, 3], pytest.approx(0.1), 3.5, 1, 6)
    alone = forecasts(spark, {u: n for u, n in lives.items() if u not in (12, 13)}, wear)
    assert alone == {11: got[11]}


def test_runs_without_wear_or_failures_have_no_forecast(spark):
    assert forecasts(spark, {1: 9, 11: 3}, lambda u, c: None if u == 11 else 0.1) == {11: (3, [], None, None, None, None)}
    assert forecasts(spark, {11: 3}, lambda u, c: 0.1) == {11: (3, [], None, None, None, None)}


def test_blocks_hand_on_few_runs_and_find_the_nearest(spark, monkeypatch):
    """Wear in coarse steps, so that many distances tie; every run has a gap."""
    rng = random.Random(4)
    lives = {u: rng.randint(60, 150) for u in range(1, 10)} | {u: rng.randint(20, 140) for u in range(11, 31)}
    worn = {(u, c): None if c % 17 == u % 17 else rng.randint(0, 2) / 10 + 0.1 for u, n in lives.items() for c in range(1, n + 1)}
    expected = {}
    for u, n in lives.items():
        near = []
        for f, life in lives.items():
            both = [(worn[u, c] - worn[f, c]) ** 2 for c in range(1, n + 1) if f < 10 and life > n and None not in (worn[u, c], worn[f, c])]
            near += [(round((sum(both) / len(both)) ** 0.5, 9), f)] if both else []
        expected[u] = [f for _, f in sorted(near)[:3]]
    monkeypatch.setattr(similar, "READINGS_PER_BLOCK", 300)
    monkeypatch.setattr(similar, "RUNS_AT_ONCE", 4)
    got = forecasts(spark, lives, lambda u, c: worn[u, c], most=3)
    assert {u: r[1] for u, r in got.items()} == {u: expected[u] for u in range(11, 31)}

    table = lambda units, last: pd.DataFrame([(u, last, c, 0.1 + (u % 50) / 100) for u in units for c in range(1, last + 1)], columns=["run", "last", "cycle", "wear"])
    assert len(similar.nearest_in_block(table(range(20), 5), table(range(1000), 6), 3)) == 20 * 3
