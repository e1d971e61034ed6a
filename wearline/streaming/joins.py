"""Stream-stream join of live forecasts with the telemetry they were made at.

Both feeds are streams with watermarks on their event times; the join pairs a
forecast with a reading of the same run and cycle when the forecast was
issued at or after the reading and less than a day later. The time bounds let
Spark drop join state older than a day plus the lateness allowance, so state
stays bounded however long the streams run.

What the running join can't see is amended by a second query over the same
feeds: arrivals later than the allowance, which the join drops, and corrected
readings, which may end a pairing. It keeps all arrivals in a log and pairs
the forecasts of such readings again. Its results take the place of the
join's, so the table equals the same join over everything that has arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wearline.functions.columns import seconds_between
from wearline.schemas import RUL_FORECASTS
from wearline.streaming.logs import read_log, latest_by, write_batch
from wearline.streaming.telemetry import Paths, _clean_rows, _run, telemetry_stream

PAIR_WINDOW = "1 day"
LATENESS = "7 days"

JOIN_SCHEMA = T.StructType(
    [
        T.StructField("forecast_id", T.LongType()),
        T.StructField("unit_id", T.LongType()),
        T.StructField("cycle", T.IntegerType()),
        T.StructField("predicted_rul", T.DoubleType()),
        T.StructField("flank_wear_VB_mm", T.DoubleType()),
        T.StructField("vibration_rms_ms2", T.DoubleType()),
        T.StructField("delay_s", T.DoubleType()),
        T.StructField("reading_ingest_ts", T.TimestampType()),
    ]
)


def forecast_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RUL_FORECASTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_forecast_reading_join(
    spark: SparkSession,
    forecast_source: str,
    telemetry_source: str,
    out: Paths,
    lateness: str = LATENESS,
    available_now: bool = True,
    max_files: int | None = 1,
) -> StreamingQuery:
    """Pair each forecast with the clean reading it was made at, within a day."""
    readings = (
        _clean_rows(telemetry_stream(spark, telemetry_source, max_files))
        .select(
            F.col("unit_id").alias("r_unit"),
            F.col("cycle").alias("r_cycle"),
            "reading_ts",
            F.col("ingest_ts").alias("reading_ingest_ts"),
            "flank_wear_VB_mm",
            "vibration_rms_ms2",
        )
        .withWatermark("reading_ts", lateness)
    )
    fc = forecast_stream(spark, forecast_source, max_files).withWatermark("issued_at", lateness)
    cond = (
        (fc["unit_id"] == readings["r_unit"])
        & (fc["cycle"] == readings["r_cycle"])
        & (fc["issued_at"] >= readings["reading_ts"])
        & (fc["issued_at"] < readings["reading_ts"] + F.expr(f"INTERVAL {PAIR_WINDOW}"))
    )
    pairs = fc.join(readings, cond, "inner").select(
        "forecast_id",
        "unit_id",
        "cycle",
        "predicted_rul",
        "flank_wear_VB_mm",
        "vibration_rms_ms2",
        seconds_between("issued_at", "reading_ts").alias("delay_s"),
        "reading_ingest_ts",
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out.table("pairs"), batch_id)

    writer = (
        pairs.writeStream.outputMode("append")
        .foreachBatch(append)
        .option("checkpointLocation", out.checkpoint)
        .queryName("forecast_reading_join")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


READING = T.StructType(
    [
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("reading_ts", T.TimestampType()),
        T.StructField("flank_wear_VB_mm", T.DoubleType()),
        T.StructField("vibration_rms_ms2", T.DoubleType()),
    ]
)
FORECAST = T.StructType(
    [
        T.StructField("forecast_id", T.LongType()),
        T.StructField("issued_at", T.TimestampType()),
        T.StructField("predicted_rul", T.DoubleType()),
    ]
)
ARRIVALS = T.StructType(
    [
        T.StructField("unit_id", T.LongType()),
        T.StructField("cycle", T.IntegerType()),
        T.StructField("reading", READING),
        T.StructField("forecast", FORECAST),
        T.StructField("late", T.BooleanType()),
    ]
)
NEWEST = T.StructType([T.StructField("reading_ts", T.TimestampType()), T.StructField("issued_at", T.TimestampType())])


def start_pair_amendments(
    spark: SparkSession,
    forecast_source: str,
    telemetry_source: str,
    out: Paths,
    lateness: str = LATENESS,
    available_now: bool = True,
    max_files: int | None = 1,
) -> StreamingQuery:
    """Pair forecasts again whose reading was corrected, or where either side came later than the join allows.

    A row counts as late if it lies more than ``lateness`` behind the newest one of its feed up to and
    including its own batch. Files are read in the order of their arrival, so that covers every row
    that the join can have dropped, wherever the two queries stand. Each batch looks up the earlier
    arrivals of its own runs and cycles only.
    """
    readings = _clean_rows(telemetry_stream(spark, telemetry_source, max_files)).select(
        "unit_id", "cycle", F.struct(*READING.names).alias("reading"), F.lit(None).cast(FORECAST).alias("forecast")
    )
    forecasts = forecast_stream(spark, forecast_source, max_files).select(
        "unit_id", "cycle", F.lit(None).cast(READING).alias("reading"), F.struct(*FORECAST.names).alias("forecast")
    )
    key, allowed = ["unit_id", "cycle"], F.expr(f"INTERVAL {lateness}")

    def amend(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.agg(F.max("reading.reading_ts").alias("reading_ts"), F.max("forecast.issued_at").alias("issued_at")), out.table("newest"), batch_id)
        newest = read_log(spark, out.table("newest"), NEWEST).agg(F.max("reading_ts"), F.max("issued_at")).first()
        behind = [F.coalesce(F.col(c) < F.lit(t).cast("timestamp") - allowed, F.lit(False)) for c, t in zip(("reading.reading_ts", "forecast.issued_at"), newest)]
        write_batch(batch.withColumn("late", behind[0] | behind[1]), out.table("arrivals"), batch_id)

        arrivals = read_log(spark, out.table("arrivals"), ARRIVALS)
        known = arrivals.join(arrivals.filter(F.col("batch_id") == batch_id).select(*key).distinct(), key, "left_semi")
        amended = known.groupBy(*key).agg(
            F.max_by("reading", "reading.ingest_ts").alias("reading"),
            (F.max("late") | (F.min("reading.ingest_ts") < F.max("reading.ingest_ts"))).alias("_again"),
        ).filter("_again and reading is not null")
        issued, taken = F.col("forecast.issued_at"), F.col("reading.reading_ts")
        paired = (issued >= taken) & (issued < taken + F.expr(f"INTERVAL {PAIR_WINDOW}"))
        again = known.filter("forecast is not null").select(*key, "forecast").join(amended, key).select(
            "forecast.forecast_id", *key, "forecast.predicted_rul", "reading.flank_wear_VB_mm", "reading.vibration_rms_ms2",
            F.when(paired, seconds_between(issued, taken)).alias("delay_s"), F.col("reading.ingest_ts").alias("reading_ingest_ts"),
        )
        write_batch(again, out.table("amended-pairs"), batch_id)

    return _run(readings.unionByName(forecasts), amend, f"{out.checkpoint}-amendments", "pair_amendments", available_now)


def forecast_reading_table(spark: SparkSession, out: Paths) -> DataFrame:
    """Per forecast, its pairing with the latest version of the reading, amended where that came late."""
    pairs = latest_by(read_log(spark, out.table("pairs"), JOIN_SCHEMA).drop("batch_id"), ["forecast_id"], ["reading_ingest_ts"])
    amended = latest_by(read_log(spark, out.table("amended-pairs"), JOIN_SCHEMA), ["forecast_id"], ["batch_id"]).drop("batch_id")
    current = pairs.join(amended, "forecast_id", "left_anti").unionByName(amended.filter("delay_s is not null"))
    return current.drop("reading_ingest_ts")
