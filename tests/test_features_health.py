"""Feature table and health index on hand-worked and edge-case runs."""

import math
import random

import pytest
from rows import frame, reading

from wearline.operators.features import build_feature_table
from wearline.operators.health import fleet_health_index
from wearline.operators.sequence import segment_rows
from wearline.streaming.incremental import readings_of_runs
from wearline.streaming.logs import write_batch
from wearline.streaming.telemetry import Paths


def _by_cycle(df, unit=1):
    return {r["cycle"]: r for r in df.filter(f"unit_id = {unit}").collect()}


@pytest.fixture(scope="module")
def four_rows(spark):
    vib, temp, wear, ae = [1, 1, 1, 2], [10, 12, 11, 15], [0.10, 0.15, 0.25, 0.30], [0.2, 0.3, 0.4, 0.6]
    return frame(spark, [reading(1, c + 1, vib[c], temp[c], wear[c], ae[c]) for c in range(4)])


def test_hand_worked_unit_features(four_rows):
    f = _by_cycle(build_feature_table(four_rows))
    assert [f[c]["vib_rms_roll_mean_5"] for c in (1, 2, 3, 4)] == [1, 1, 1, 1.25]
    assert [f[c]["vib_rms_roll_std_5"] for c in (1, 2, 3, 4)] == [0, 0, 0, 0.5]
    for c in (1, 2, 3, 4):
        assert f[c]["vibration_snr_dB"] == pytest.approx(7.9588, abs=1e-4)
    assert [f[c]["thermal_growth_rate"] for c in (1, 2, 3, 4)] == [0, 2, -1, 4]
    assert [f[c]["wear_rate_VB_per_cycle"] for c in (1, 2, 3, 4)] == pytest.approx([0, 0.05, 0.10, 0.05])
    assert [f[c]["wear_acceleration"] for c in (1, 2, 3, 4)] == pytest.approx([0, 0.05, 0.05, -0.05])


def test_hand_worked_unit_health(four_rows):
    h = _by_cycle(fleet_health_index(four_rows))
    assert [h[c]["health_index"] for c in (1, 2, 3, 4)] == pytest.approx([100, 78.25, 58.5, 0])
    assert [h[c]["health_band"] for c in (1, 2, 3, 4)] == ["Healthy", "Healthy", "Degraded", "Critical"]


def test_single_row_and_constant_vibration(spark):
    rows = [reading(1, 1)] + [reading(2, c, vib=2.0, wear=0.01 * c) for c in range(1, 6)]
    f, h = build_feature_table(frame(spark, rows)), fleet_health_index(frame(spark, rows))
    one = _by_cycle(f, 1)[1]
    assert one["vibration_snr_dB"] == 0 and one["vib_rms_roll_std_5"] == 0 and one["thermal_growth_rate"] == 0
    assert _by_cycle(h, 1)[1]["health_index"] is None
    assert all(r["vibration_snr_dB"] == 0 for r in _by_cycle(f, 2).values())
    assert all(r["health_index"] is None and r["health_band"] is None for r in _by_cycle(h, 2).values())


def test_snr_not_carried_forward_into_constant_tail(spark):
    vib = [1.0, 2.0, 1.5, 1.0, 3.0] + [2.0] * 5
    f = _by_cycle(build_feature_table(frame(spark, [reading(1, i + 1, vib=v) for i, v in enumerate(vib)])))
    assert f[10]["vibration_snr_dB"] == 0
    assert f[9]["vibration_snr_dB"] != 0


def test_null_vibration_and_efficiency_clamp(spark):
    rows = [reading(1, 1, vib=None, motor_power_kW=0.0), reading(1, 2, vib=None), reading(1, 3, vib=1.0)]
    f = _by_cycle(build_feature_table(frame(spark, rows)))
    assert f[1]["vib_rms_roll_mean_5"] is None and f[1]["vib_rms_roll_std_5"] == 0
    assert f[1]["mechanical_efficiency_ratio"] == 1.2


def test_two_shuffled_units_equal_each_alone(spark):
    a = [reading(1, c, vib=1 + 0.1 * (c % 3), wear=0.01 * c) for c in range(1, 30)]
    b = [reading(2, c, vib=2 - 0.1 * (c % 4), wear=0.02 * c) for c in range(1, 25)]
    mixed = a + b
    random.Random(7).shuffle(mixed)
    together = build_feature_table(frame(spark, mixed))
    alone = build_feature_table(frame(spark, a)).unionByName(build_feature_table(frame(spark, b)))
    assert together.exceptAll(alone).count() == 0 and alone.exceptAll(together).count() == 0


def test_segments_with_gaps_match_unsegmented(spark):
    rnd = random.Random(3)
    cycles = sorted(rnd.sample(range(1, 900), 500))  # sparse stretches force merged segments
    rows = [
        reading(9, c, vib=None if rnd.random() < 0.05 else rnd.uniform(0.5, 3), temp=rnd.uniform(5, 30),
                wear=rnd.uniform(0, 0.4))
        for c in cycles
    ]
    df = frame(spark, rows)
    whole = build_feature_table(df)
    for seg, margin in ((32, 16), (64, 20), (128, 64)):
        cut = build_feature_table(df, segment_cycles=seg, margin=margin)
        assert whole.exceptAll(cut).count() == 0 and cut.exceptAll(whole).count() == 0
        hw, hc = fleet_health_index(df), fleet_health_index(df, segment_cycles=seg, margin=margin)
        assert hw.exceptAll(hc).count() == 0


def test_long_run_of_sparse_cycles_is_cut(spark):
    cycles = [c for c in range(1, 40_000, 100) if not 8192 <= c < 16_384]  # a pause of two chunks
    df = frame(spark, [reading(1, c, vib=1 + c % 7, temp=c % 11, wear=c / 40_000) for c in cycles])
    rows = segment_rows(df, history=14, segment_cycles=4096, margin=512).rows
    assert max(r["count"] for r in rows.groupBy("_seg").count().collect()) <= 70
    whole, cut = build_feature_table(df), build_feature_table(df, segment_cycles=4096, margin=512)
    assert cut.exceptAll(whole).count() == 0 and whole.exceptAll(cut).count() == 0


def test_readings_of_a_long_run_spread_over_tasks(spark, tmp_path):
    out = Paths(str(tmp_path))
    rows = [reading(1, c) for c in range(1, 2_000_000, 50_000)] + [reading(2, 1), reading(3, 1)]
    write_batch(frame(spark, rows), out.table("clean"), 0)
    plain = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in plain}
    try:
        for k, v in plain.items():
            spark.conf.set(k, v)
        found = readings_of_runs(spark, out, spark.createDataFrame([(1,), (3,)], "unit_id long"))
        tasks = [[(r["unit_id"], r["cycle"]) for r in task] for task in found.rdd.glom().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(r for task in tasks for r in task) == [(1, c) for c in range(1, 2_000_000, 50_000)] + [(3, 1)]
    assert max(map(len, tasks)) < 30


def test_health_index_within_bounds(spark, odd):
    from wearline.plans import jobs

    h = jobs.fleet_health_index_job(spark, odd)
    lo, hi = h.selectExpr("min(health_index)", "max(health_index)").first()
    assert 0 - 1e-9 <= lo and hi <= 100 + 1e-9 and not math.isnan(hi)
