"""Small telemetry frames built inside tests (values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from wearline.schemas import TELEMETRY

T0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def reading(unit, cycle, vib=1.0, temp=10.0, wear=0.1, ae=0.2, kurt=3.0, ingest_s=0, **kw):
    row = {f.name: None for f in TELEMETRY.fields}
    row.update(
        unit_id=unit,
        cycle=cycle,
        reading_ts=T0 + dt.timedelta(minutes=cycle),
        ingest_ts=T0 + dt.timedelta(minutes=cycle, seconds=ingest_s),
        rpm=3000.0,
        feed_rate_mm_rev=0.1,
        depth_of_cut_mm=1.0,
        cutting_speed_m_min=100.0,
        vibration_rms_ms2=vib,
        spectral_kurtosis=kurt,
        spindle_temp_rise_C=temp,
        acoustic_emission_V=ae,
        coolant_flow_Lmin=20.0,
        cutting_force_N=300.0,
        motor_power_kW=1.0,
        flank_wear_VB_mm=wear,
        RUL=None,
        tool_state="Healthy",
    )
    row.update(kw)
    for f in TELEMETRY.fields:
        if f.dataType.typeName() == "double" and isinstance(row[f.name], int):
            row[f.name] = float(row[f.name])
    return tuple(row[f.name] for f in TELEMETRY.fields)


def frame(spark, rows):
    return spark.createDataFrame(rows, TELEMETRY)
