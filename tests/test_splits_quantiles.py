"""Unit-grouped splits, the fold deal and exact distributed ranking."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wearline.operators.quantiles import exact_quantiles
from wearline.operators.ranking import bucketed_ranks
from wearline.plans import jobs


def _greedy(sizes, k):
    totals = [0] * k
    for s in sorted(sizes, reverse=True):
        f = min(range(k), key=lambda i: (totals[i], i))
        totals[f] += s
    return sorted(totals)


@pytest.mark.parametrize("accuracy", [20, 200, 10_000])
def test_exact_quantiles_match_numpy(spark, accuracy):
    rnd = np.random.default_rng(5)
    values = {"a": rnd.normal(size=9970), "b": rnd.normal(size=10), "ties": rnd.integers(0, 4, 5000), "one": np.array([7.0])}
    rows = [(g, float(v)) for g, vs in values.items() for v in vs]
    df = spark.createDataFrame([*rows, ("a", None), ("none", None)], "g string, v double").repartition(7)
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = {(r["g"], r["q"]): r["value"] for r in exact_quantiles(df, ["g"], "v", probs, accuracy).collect()}
    assert got == {(g, q): pytest.approx(np.quantile(vs, q)) for g, vs in values.items() for q in probs}


def test_fleet_profile_stays_in_the_jvm(spark, sf0001):
    plan = jobs.fleet_data_profile_job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Pandas" not in plan and "Arrow" not in plan


def test_ranks_are_a_permutation(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    ranks = bucketed_ranks(df, [], F.floor(F.col("k") / 700), ["k"])
    assert ranks.filter(F.col("_rank") != F.col("k")).count() == 0 and ranks.filter("_n = 5000").count() == 5000
