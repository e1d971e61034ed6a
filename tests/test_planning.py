"""Tool-change planning on a small made-up fleet, worked by hand."""

import datetime as dt
import os

import pytest
from rows import T0, frame, reading

from wearline.operators.planning import alert_precision, first_alerts, maintenance_policy_backtest, tool_change_schedule
from wearline.plans import jobs
from wearline.schemas import RUL_FORECASTS

RUN = (
    "unit_id long, machine_code string, line_id long, end_reason string, is_open boolean, tool_diameter_mm double, rpm double, "
    "feed_rate_mm_rev double, depth_of_cut_mm double"
)


@pytest.fixture(scope="module")
def fleet(spark):
    """Readings come once a minute. Runs 1 and 2 failed, 3 was swapped, 4 to 7 are open."""
    wear = lambda u, c: {1: 0.35 if c >= 15 else 0.1, 3: 0.31 if c == 10 else 0.1}.get(u, 0.2)
    lives = {1: 20, 2: 10, 3: 10, 4: 30, 5: 60, 6: 1, 7: 30}
    clean = frame(spark, [reading(u, c, wear=wear(u, c)) for u, n in lives.items() for c in range(1, n + 1)])
    at = lambda m: T0 + dt.timedelta(minutes=m)
    asked = [
        (1, 1, 12, at(12), "m", 8.0, " CRITICAL "), (2, 2, 10, at(10), "m", 1.0, "Critical"), (3, 4, 20, at(20), "m", 90.0, None),
        (4, 4, 25, at(25), "m", 65.0, "Healthy"), (5, 4, 26, at(26), "m", float("nan"), None), (6, 5, 50, at(50), "m", 4.0, None),
        (7, 6, 1, at(1), "m", 9.0, None),
    ]
    ends = {1: "failure", 2: " Failure", 3: "planned_swap"}
    runs = spark.createDataFrame([(u, f"m{u}", 1 + u // 7, ends.get(u), u > 3, 10.0, 3000.0, 0.1, 1.0) for u in range(1, 8)], RUN)
    return clean, spark.createDataFrame(asked, RUL_FORECASTS), runs


def test_schedule(fleet):
    got = {r["unit_id"]: tuple(r)[3:] for r in tool_change_schedule(*fleet).collect()}
    assert set(got) == {4, 5, 6, 7}
    assert got[4] == pytest.approx((30, 60.0, 60.0, 0.5, 2))  # 60 cycles from minute 30, seen from minute 60
    assert got[5] == pytest.approx((60, 0.0, 60.0, 0.0, 1))
    assert got[6] == (1, 9.0, None, None, None) and got[7] == (30, None, 60.0, None, None)


def test_alert_precision(fleet):
    clean, forecasts, runs = fleet
    got = {(r[0], r[1]): tuple(r)[2:] for r in alert_precision(first_alerts(clean, forecasts), runs).collect()}
    assert len(got) == 21
    assert got["forecast", 0] == (2, 2, 0, 2, 1.0, 1.0) and got["forecast", 1] == (2, 2, 0, 1, 0.5, 0.5)
    assert got["wear", 5] == (2, 2, 1, 1, 0.5, 0.5) and got["wear", 10][3] == 0
    assert got["either", 0] == (2, 3, 1, 2, pytest.approx(2 / 3), 1.0)
    nothing = alert_precision(first_alerts(clean, forecasts), runs.filter("is_open")).collect()
    assert len(nothing) == 21 and all(r["precision"] is None and r["recall"] is None for r in nothing)


def test_policies(fleet):
    clean, forecasts, runs = fleet
    got = {r["policy"]: tuple(r)[2:] for r in maintenance_policy_backtest(first_alerts(clean, forecasts), runs).collect()}
    assert got["run_to_failure"] == (2, 2, 0, 30, 0, 9.0)
    assert got["condition_based"] == pytest.approx((2, 1, 1, 22, 8, 1.15))


def test_laws_on_delivered_tables(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    policies = jobs.maintenance_policy_backtest_job(spark, data_dir).collect()
    assert policies and all(r["failures"] + r["swaps"] == r["runs"] for r in policies)
    total = {}
    for r in policies:
        total.setdefault(r["line_id"], set()).add(r["cycles_used"] + r["cycles_unused"])
    assert all(len(t) == 1 for t in total.values())
    rows = jobs.alert_precision_by_threshold_job(spark, data_dir).orderBy("source", "min_lead_cycles").collect()
    assert all(a["source"] != b["source"] or a["useful_alerts"] >= b["useful_alerts"] for a, b in zip(rows, rows[1:]))
    assert jobs.tool_change_schedule_job(spark, data_dir).count() > 0
