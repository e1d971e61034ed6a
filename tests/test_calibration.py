"""Tool-life calibration on made-up runs, against least squares and the likelihood written out."""

import math

import numpy as np
import pytest

from wearline.operators.calibration import lives_by_setup, taylor_life_calibration

RUN = "unit_id long, material string, tool_diameter_mm double, rpm double, feed_rate_mm_rev double, depth_of_cut_mm double, end_reason string"
LIFE = "material string, failed boolean, life double, speed double, feed double, depth double"


def made_runs(material, n, censored, seed):
    """Lives with known effects; those beyond a limit are cut off there as not yet failed."""
    rng = np.random.default_rng(seed)
    x = rng.normal([5, -2, 0.5], [0.3, 0.4, 0.2], (n, 3))
    y = 20 + x @ [-3.0, -0.5, -0.3] + 0.2 * rng.normal(size=n)
    limit = np.quantile(y, 1 - censored) if censored else np.inf
    return [(material, bool(v < limit), float(min(v, limit)), *map(float, s)) for v, s in zip(y, x)]


def likelihood(rows, effects):
    *b, scatter = effects
    total = 0.0
    for _, failed, y, *x in rows:
        r = (y - b[0] - np.dot(b[1:], x)) / scatter
        total += -r * r / 2 - math.log(scatter * math.sqrt(2 * math.pi)) if failed else math.log(0.5 * math.erfc(r / math.sqrt(2)))
    return total


def test_fit_is_the_maximum_of_the_likelihood(spark):
    steel, blank = made_runs("steel", 300, 0.3, 1), made_runs(None, 40, 0, 2)
    few = made_runs("brass", 9, 0, 3)
    together = [(*r[:4], r[3] * 2, r[5]) for r in made_runs("iron", 50, 0.2, 4)]  # feed follows speed
    fixed = [(*r[:5], 1.0) for r in made_runs("bronze", 50, 0.2, 5)]
    exact = [("wax", True, float(7 - 2 * r[3] + r[4] + r[5]), *r[3:]) for r in made_runs("wax", 50, 0, 6)]  # no scatter
    table = spark.createDataFrame(steel + blank + few + together + fixed + exact, LIFE).repartition(5)
    got = {r["material"]: tuple(r)[1:] for r in taylor_life_calibration(table).collect()}
    assert {m: r[:2] for m, r in got.items()} == {"steel": (300, 210), None: (40, 40), "brass": (9, 9), "iron": (50, 40), "bronze": (50, 40), "wax": (50, 50)}
    assert all(v is None for m in ("brass", "iron", "bronze", "wax") for v in got[m][2:])

    x = np.array([[1, *r[3:]] for r in blank])
    y = np.array([r[2] for r in blank])
    best = np.linalg.lstsq(x, y, rcond=None)[0]
    assert got[None][2:] == pytest.approx([*best, np.sqrt(np.mean((y - x @ best) ** 2))], rel=1e-6)

    effects = np.array(got["steel"][2:])
    assert effects[1:] == pytest.approx([-3, -0.5, -0.3, 0.2], abs=0.12)
    top = likelihood(steel, effects)
    for i in range(5):
        for by in (-1e-4, 1e-4):
            assert likelihood(steel, effects + by * np.eye(5)[i]) < top


def test_lives_take_valid_setups_with_readings(spark):
    rows = [(1, "steel", 10.0, 3000.0, 0.1, 1.0, " Failure"), (2, None, 10.0, 3000.0, 0.1, 1.0, None),
            (3, "steel", 10.0, 3000.0, 0.0, 1.0, "failure"), (4, "steel", 10.0, 3000.0, 0.1, 1.0, "failure")]
    last = spark.createDataFrame([(1, 50), (2, 60), (3, 70)], "unit_id long, _last int")
    got = {r["material"]: r for r in lives_by_setup(last, spark.createDataFrame(rows, RUN)).collect()}
    assert set(got) == {"steel", None} and (got["steel"]["failed"], got[None]["failed"]) == (True, False)
    assert got["steel"]["life"] == pytest.approx(math.log(160)) and got["steel"]["speed"] == pytest.approx(math.log(math.pi * 30))


def test_empty_table(spark):
    assert taylor_life_calibration(spark.createDataFrame([], LIFE)).collect() == []
