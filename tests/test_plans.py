"""Plan shape of the per-run window jobs: one shuffle of the readings, no Python evaluation."""

import os
import re

from wearline.operators.features import build_feature_table
from wearline.operators.health import fleet_health_index
from wearline.operators.ingest import clean_readings
from wearline.plans import jobs
from wearline.schemas import FEATURE_BASE_COLUMNS, TELEMETRY


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()  # let adaptive execution settle the final plan
    return df._jdf.queryExecution().executedPlan().toString()


def _segment_exchanges(plan: str) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\(unit_id#\d+L, _seg#\d+L", plan)


def test_feature_table_shuffles_readings_once(spark, sf0001):
    clean = spark.read.schema(TELEMETRY).parquet(os.path.join(sf0001, "telemetry.parquet"))
    plan = _plan(build_feature_table(clean))
    assert "Python" not in plan
    # One exchange of all readings, plus one of the three columns the look-ahead of
    # multi-segment runs reads.
    assert len(_segment_exchanges(plan)) <= 2


def test_feature_jobs_shuffle_stored_readings_only_for_their_windows(spark, sf0001):
    """The segments are stored first, so their small size is known and no reading is shuffled to find its own."""
    plan = _plan(jobs.features(spark, sf0001)).split("Initial Plan")[0]
    signals = re.findall(r"Exchange hashpartitioning\(([^)]*)\).*", plan)
    assert not [keys for keys in signals if "_chunk" in keys]


def test_health_joins_back_without_reshuffling_readings(spark, sf0001):
    clean = spark.read.schema(TELEMETRY).parquet(os.path.join(sf0001, "telemetry.parquet"))
    plan = _plan(fleet_health_index(clean))
    assert "Python" not in plan
    assert len(_segment_exchanges(plan)) == 1


def test_columns_not_asked_for_are_not_shuffled(spark, sf0001):
    raw = spark.read.schema(TELEMETRY).parquet(os.path.join(sf0001, "telemetry.parquet"))
    some = clean_readings(raw, FEATURE_BASE_COLUMNS)
    assert "reading_ts" not in _plan(some)
    whole = clean_readings(raw).select(*FEATURE_BASE_COLUMNS)
    assert some.columns == whole.columns and some.exceptAll(whole).isEmpty() and whole.exceptAll(some).isEmpty()
