"""Forecasts and readings that arrive late or are corrected, delivered as made-up files, against a join over all of them."""

import datetime as dt

from rows import T0, frame, reading

from wearline.schemas import RUL_FORECASTS
from wearline.streaming import joins
from wearline.streaming.telemetry import Paths, hourly_stats_table, start_hourly_line_stats


def test_late_and_corrected_arrivals_amend_written_pairs(spark, tmp_path):
    day = lambda d, h=0: T0 + dt.timedelta(days=d, hours=h)
    seen = lambda unit, at, arrived, wear: reading(unit, 1, wear=wear, reading_ts=at, ingest_ts=arrived)
    issued = lambda i, unit, at: (i, unit, 1, at, "m", float(i), None)
    deliveries = [
        ([seen(1, day(0), day(0), 0.1), seen(2, day(0), day(0), 0.1), seen(6, day(0), day(0), 0.1)],
         [issued(1, 1, day(0, 1)), issued(2, 2, day(0, 1)), issued(3, 3, day(0, 1)), issued(6, 6, day(0, 1))]),
        ([seen(9, day(30), day(30), 0.1)], [issued(9, 9, day(30, 2))]),
        ([seen(9, day(31), day(31), 0.3)], [issued(10, 9, day(31, 2))]),  # corrected to a later time: ends one pair, makes another
        ([seen(1, day(0), day(32), 0.2),  # corrected long after the join forgot it
          seen(2, day(5), day(32), 0.2),  # corrected to a time after its forecast
          seen(3, day(0), day(32), 0.3),  # arrives a month late
          seen(4, day(0), day(32), 0.4)],  # arrives late, and its forecast later still
         [issued(7, 6, day(0, 3))]),  # a forecast that comes a month late
        ([], [issued(4, 4, day(0, 2))]),
    ]
    out, folders = Paths(f"{tmp_path}/out"), (f"{tmp_path}/forecasts", f"{tmp_path}/telemetry")
    for readings, forecasts in deliveries:
        spark.createDataFrame(forecasts, RUL_FORECASTS).coalesce(1).write.mode("append").parquet(folders[0])
        frame(spark, readings).coalesce(1).write.mode("append").parquet(folders[1])
        for start in (joins.start_pair_amendments, joins.start_forecast_reading_join):
            start(spark, *folders, out).awaitTermination()
    got = {r["forecast_id"]: (r["flank_wear_VB_mm"], r["delay_s"]) for r in joins.forecast_reading_table(spark, out).collect()}
    assert got == {1: (0.2, 3600), 3: (0.3, 3600), 4: (0.4, 7200), 6: (0.1, 3600), 7: (0.1, 10800), 10: (0.3, 7200)}


def test_corrections_move_readings_between_hours_and_days(spark, tmp_path):
    at = lambda d, h: T0 + dt.timedelta(days=d, hours=h)
    seen = lambda cycle, when, arrived, vib: reading(1, cycle, vib=vib, reading_ts=when, ingest_ts=arrived)
    deliveries = [
        [seen(1, at(0, 5), at(0, 5), 1.0), seen(2, at(0, 5), at(0, 5), 3.0), seen(3, at(0, 7), at(0, 7), 5.0)],
        [seen(1, at(1, 2), at(1, 3), 7.0), seen(3, at(1, 2), at(1, 3), 9.0)],  # both now on the next day; hour 7 is left empty
        [seen(4, at(0, 5), at(1, 4), 5.0)],  # the first day is counted again
        [seen(2, at(2, 0), at(1, 1), 99.0), seen(2, at(0, 6), at(2, 1), 4.0)],  # a version that was already replaced
        [seen(4, at(1, 9), at(0, 9), 99.0)],  # an older version that arrives after the newer one
    ]
    runs = spark.createDataFrame([(1, 8)], "unit_id long, line_id long")
    out = Paths(f"{tmp_path}/out")
    for rows in deliveries:
        frame(spark, rows).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        start_hourly_line_stats(spark, f"{tmp_path}/in", out, runs).awaitTermination()
    got = {r["window_start"].astimezone(dt.timezone.utc): tuple(r)[2:4] for r in hourly_stats_table(spark, out).collect()}
    assert got == {at(0, 5): (1, 5.0), at(0, 6): (1, 4.0), at(1, 2): (2, 8.0)}
