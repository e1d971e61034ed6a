"""Keep the feature table current as telemetry arrives, touching only runs with new rows.

Per batch of arrivals (a ``foreachBatch`` of the telemetry stream):

1. the batch's clean rows are appended to a reading log;
2. the runs that received rows are listed;
3. for those runs only, the feature table is rebuilt from their resolved clean
   readings (corrections and late rows included) and written as that batch's
   version of those runs.

The current feature table takes, per run, the rows of the latest batch that
touched it, so it always equals a full rebuild on everything arrived so far,
and re-applying a batch rewrites the same version. A late or corrected
reading changes its run's later rolling and difference values and, through
the look-ahead of the signal-to-noise ratio, earlier backfilled values; the
whole run is rebuilt, so all of them are updated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wearline.operators.features import build_feature_table
from wearline.operators.ingest import ingest_telemetry
from wearline.operators.sequence import SEGMENT_CYCLES
from wearline.schemas import FEATURE_TABLE_COLUMNS, TELEMETRY
from wearline.streaming.logs import BATCH, read_log, write_batch
from wearline.streaming.telemetry import Paths, _run, clean_table, telemetry_stream


def readings_of_runs(spark: SparkSession, out: Paths, runs: DataFrame) -> DataFrame:
    """Current clean readings of the given runs.

    They are matched by run and stretch of cycles, so a long run spreads over many tasks.
    """
    stretch = F.floor(F.col("cycle") / F.lit(SEGMENT_CYCLES))
    log = read_log(spark, out.table("clean"), TELEMETRY)
    wanted = log.select("unit_id", stretch.alias("_stretch")).distinct().join(runs, "unit_id", "left_semi")
    readings = clean_table(spark, out).withColumn("_stretch", stretch)
    return readings.join(wanted, ["unit_id", "_stretch"], "left_semi").drop("_stretch")


def apply_batch(spark: SparkSession, out: Paths, batch: DataFrame, batch_id: int, **feature_kwargs) -> None:
    """Merge one batch of raw telemetry into the feature table (see module docstring)."""
    fresh = ingest_telemetry(batch).clean
    write_batch(fresh, out.table("clean"), batch_id)
    touched = fresh.select("unit_id").distinct()
    features = build_feature_table(readings_of_runs(spark, out, touched), **feature_kwargs)
    write_batch(features, out.table("features"), batch_id)


def start_feature_maintenance(
    spark: SparkSession, source: str, out: Paths, available_now: bool = True, max_files: int | None = 1
) -> StreamingQuery:
    def process(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, out, batch, batch_id)

    return _run(telemetry_stream(spark, source, max_files), process, out.checkpoint, "feature_maintenance", available_now)


def feature_schema(spark: SparkSession) -> T.StructType:
    empty = spark.createDataFrame([], TELEMETRY)
    return build_feature_table(empty).schema


def feature_table(spark: SparkSession, out: Paths) -> DataFrame:
    """The current feature table: each run's rows from the latest batch that rebuilt it."""
    log = read_log(spark, out.table("features"), feature_schema(spark))
    newest = log.groupBy("unit_id").agg(F.max(BATCH).alias(BATCH))
    return log.join(newest, ["unit_id", BATCH], "left_semi").select(*FEATURE_TABLE_COLUMNS)

