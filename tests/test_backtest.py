"""The walk-forward backtest on made-up rows whose remaining life follows one feature."""

import datetime as dt
import random
import threading

import pytest
from wearline.plans import jobs


def test_retraining_beats_the_mean(spark, sf001):
    found = [r for r in jobs.walk_forward_backtest_job(spark, sf001).collect() if r["train_units"] >= 20]
    total = lambda c: sum(r[c] * r["test_rows"] for r in found)
    assert found and total("mae_retrained") < total("mae_mean")
