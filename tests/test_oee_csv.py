"""OEE against the published default-assumption figures, and CSV round trips."""

import datetime as dt
import math

import pytest

from wearline.operators.oee import oee_impact_report
from wearline.schemas import PLANT_SCENARIOS, SCENARIO_DEFAULTS
from wearline.sources.csv import read_csv, write_csv


def _scenario(sid, **kw):
    row = {f.name: None for f in PLANT_SCENARIOS.fields}
    row.update(scenario_id=sid, scenario_name=f"s{sid}", **kw)
    return tuple(row[f.name] for f in PLANT_SCENARIOS.fields)


def test_defaults_reproduce_published_kpis(spark):
    df = spark.createDataFrame([_scenario(1), _scenario(2, days_per_month=0.0, planned_cycle_time_sec=0.0)], PLANT_SCENARIOS)
    got = {r["scenario_id"]: r for r in oee_impact_report(df).collect()}
    d = got[1]
    assert (d["oee_tbm_pct"], d["oee_cbm_pct"], d["oee_uplift_pct_points"]) == (82.71, 90.22, 7.52)
    assert (d["availability_tbm_pct"], d["availability_cbm_pct"]) == (95.67, 99.56)
    assert (d["quality_tbm_pct"], d["quality_cbm_pct"]) == (99.36, 99.59)
    assert d["downtime_hours_avoided_per_month"] == 24.25
    assert (d["monthly_downtime_savings_inr"], d["monthly_scrap_savings_inr"]) == (1091250, 101150)
    assert (d["total_monthly_savings_inr"], d["annual_savings_inr"]) == (1192400, 14308800)
    z = got[2]
    assert z["availability_tbm_pct"] is None and z["oee_cbm_pct"] is None and z["total_monthly_savings_inr"] == 1192400
    assert set(SCENARIO_DEFAULTS) <= set(df.columns)


def test_csv_round_trip_keeps_text_nulls_and_doubles(spark, tmp_path):
    schema = "id long, note string, x double, t timestamp"
    t = dt.datetime(2026, 3, 1, 12, 0, 0, 123456, tzinfo=dt.timezone.utc)
    rows = [
        (1, 'comma, "quote" and\nnewline', 0.1 + 0.2, t),  # made-up note text for the test
        (2, None, None, None),
        (3, "", float("nan"), t),
        (3, "", float("nan"), t),
        (4, "  padded  ", 1e-300, t),
    ]
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "out")
    write_csv(df, path, files=2)
    write_csv(df, path, files=3)  # overwrite replaces the first output
    back = read_csv(spark, path, schema=df.schema)
    got = sorted(back.table.collect(), key=lambda r: (r["id"], r["note"] or ""))
    want = sorted(df.collect(), key=lambda r: (r["id"], r["note"] or ""))
    assert len(got) == len(want) == 5
    for a, b in zip(got, want):
        assert a["id"] == b["id"] and a["note"] == b["note"] and a["t"] == b["t"]
        assert (a["x"] is None and b["x"] is None) or (math.isnan(a["x"]) and math.isnan(b["x"])) or a["x"] == b["x"]
    assert back.quarantine.count() == 0


def test_unparseable_rows_go_to_quarantine(spark, tmp_path):
    path = tmp_path / "bad"
    path.mkdir()
    (path / "part-0.csv").write_text("id,x\n1,2.5\nnot-a-number,3\n2,oops\n")
    scan = read_csv(spark, str(path), schema=spark.createDataFrame([], "id long, x double").schema)
    assert [r["id"] for r in scan.table.collect()] == [1]
    assert scan.quarantine.count() == 2
    pytest.importorskip("pyarrow")


def test_oee_report_json_nests_resolved_assumptions(spark, tmp_path):
    from wearline.operators.oee import write_oee_report

    df = spark.createDataFrame([_scenario(1), _scenario(2, shifts_per_day=2.0)], PLANT_SCENARIOS)
    path = str(tmp_path / "oee")
    write_oee_report(df, path)
    back = {r["scenario_id"]: r for r in spark.read.json(path).collect()}
    assert sorted(back) == [1, 2]
    assert back[1]["assumptions"]["shifts_per_day"] == 3.0 and back[2]["assumptions"]["shifts_per_day"] == 2.0
    assert back[1]["total_monthly_savings_inr"] == 1192400
