"""Stacking of separately delivered tables."""

import pytest
from rows import frame, reading

from wearline.schemas import TELEMETRY
from wearline.sources.tables import stack_deliveries


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_deliveries_match_by_name(spark):
    first = frame(spark, [reading(1, 1), reading(1, 1), reading(1, 2, vib=float("nan"), tool_state=" healthy ")])
    second = frame(spark, [reading(2, 1, ae=0.7)])
    turned, short = second.select(*reversed(second.columns)), second.drop("acoustic_emission_V").withColumnRenamed("RUL", "rul")
    assert rows_of(stack_deliveries([first], TELEMETRY)) == rows_of(first)
    both = stack_deliveries([first, turned, frame(spark, [])], TELEMETRY)
    assert both.schema == TELEMETRY and rows_of(both) == rows_of(first.union(second)) == rows_of(stack_deliveries([turned, first], TELEMETRY))
    got = stack_deliveries([short], TELEMETRY).first()
    assert got["acoustic_emission_V"] is None and got["unit_id"] == 2
    with pytest.raises(ValueError, match="no deliveries"):
        stack_deliveries([], TELEMETRY)
