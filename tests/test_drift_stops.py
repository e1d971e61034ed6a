"""Drift of features and sensor shifts before stops, on small made-up readings, against plain Python."""

import datetime as dt
import random
import re
import statistics

import pytest

from wearline.operators.drift import feature_drift, ranged_values, value_counts

RUN = "unit_id long, machine_code string, started_at timestamp"


def test_distance_in_many_ranges_equals_the_definition(spark):
    rng = random.Random(3)
    value = {1: lambda: rng.choice([0.0, 0.0, rng.gauss(0, 1)]), 2: lambda: rng.gauss(0.5, 1), 3: lambda: -0.0, 4: lambda: None}
    rows = [(dt.datetime(2026, m, 3, tzinfo=dt.timezone.utc), value[m](), None if m == 1 else 1.0) for m in value for _ in range(200)]
    table = spark.createDataFrame(rows, "reading_ts timestamp, a double, b double")
    got = {(r["month"].month, r["feature"]): r for r in feature_drift(table, ["a", "b"], rows_per_range=20).collect()}
    assert len(got) == 8 and all(r["rows"] == 200 for r in got.values())
    held = {m: [round(a, 9) for t, a, _ in rows if t.month == m and a is not None] for m in value}
    share = lambda m, x: sum(v <= x for v in held[m]) / len(held[m])
    points = {x for values in held.values() for x in values}
    for m in (1, 2, 3):
        assert got[m, "a"]["ks_distance"] == pytest.approx(max(abs(share(m, x) - share(1, x)) for x in points), abs=1e-12)
    assert (got[4, "a"]["ks_distance"], got[4, "a"]["missing_share"]) == (None, 1.0)
    assert all(got[m, "b"]["ks_distance"] is None for m in value)  # the first month has no value to compare with
    assert feature_drift(table.limit(0), ["a", "b"]).collect() == []


def test_only_values_often_met_are_shuffled_twice(spark):
    rows = [(dt.date(2026, 1 + k % 2, 1), 0.0 if k % 2 else k / 8) for k in range(400)]
    values = ranged_values(spark.createDataFrame(rows, "month date, a double"), ["a"], rows_per_range=40)
    assert [r["_v"] for r in values.filter("_often").select("_v").distinct().collect()] == [0.0]
    counts = value_counts(values)
    assert sorted((r["_v"], r["_c"]) for r in counts.collect()) == sorted([(0.0, 200), *((k / 8, 1) for k in range(2, 400, 2)), (0.0, 1)])
    plan = value_counts(values)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*_v#", plan)) == 1
