"""Ingest rules on made-up rows: repeats, corrections, NaN, floors, labels, quarantine."""

from rows import frame, reading

from wearline.operators.ingest import ingest_telemetry


def test_ingest_rules(spark):
    rows = [
        reading(1, 1, vib=-1.0, kurt=1.0, tool_state=" healthy "),
        reading(1, 1, vib=-1.0, kurt=1.0, tool_state=" healthy "),  # exact repeat
        reading(1, 2, vib=1.0, tool_state="DEGRADED"),
        reading(1, 2, vib=5.0, ingest_s=3600, tool_state="critical"),  # later correction wins
        reading(1, 3, vib=float("nan"), wear=None, tool_state="worn"),
        reading(1, 0),  # cycle below 1
        reading(None, 4),
    ]
    res = ingest_telemetry(frame(spark, rows))
    got = {r["cycle"]: r for r in res.clean.collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[1]["vibration_rms_ms2"] == 0.0 and got[1]["spectral_kurtosis"] == 2.5
    assert got[1]["tool_state"] == "Healthy"
    assert got[2]["vibration_rms_ms2"] == 5.0 and got[2]["tool_state"] == "Critical"
    assert got[3]["vibration_rms_ms2"] is None and got[3]["flank_wear_VB_mm"] is None and got[3]["tool_state"] is None
    assert res.counts() == {"rows_read": 7, "quarantined": 2, "dropped_as_repeats": 2, "clean_rows": 3}
    assert sorted(r["reason"] for r in res.quarantine.collect()) == ["cycle_below_1", "null_unit_id"]
