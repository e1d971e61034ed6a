"""Streaming jobs over the live telemetry feed.

The feed is read with ``readStream`` in arrival (``ingest_ts``) order. Every
job survives stops and restarts: source offsets, operator state and commits
live in the job's checkpoint location, and sinks are batch-keyed logs whose
per-batch writes are idempotent (:mod:`wearline.streaming.logs`).

* :func:`start_ingest` - validate and clean each batch and upsert it into the
  clean reading table (latest ``ingest_ts`` per reading wins on read).
* :func:`start_latest_state` - a stateful aggregation keeping each run's
  highest-cycle reading; state is one row per run.
* :func:`start_critical_alerts` - one alert per run at its first critical wear
  reading, moved when a correction changes that reading.
* :func:`start_hourly_line_stats` - per line and hour statistics of clean
  readings, recomputed only for the hours a batch touches, with a lateness
  allowance.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wearline.functions.columns import utc_day
from wearline.operators.ingest import clean_columns, conform, ingest_telemetry, validation_reason
from wearline.schemas import TELEMETRY, TELEMETRY_COLUMNS
from wearline.streaming.logs import BATCH, latest_by, read_log, write_batch

CRITICAL_WEAR = 0.30
LATENESS = "7 days"


def telemetry_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw telemetry files in ``source`` as a stream, with the declared schema."""
    reader = spark.readStream.schema(TELEMETRY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(stream: DataFrame, handler, checkpoint: str, name: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# --- clean reading table ------------------------------------------------------------


@dataclass
class Paths:
    """Where a streaming job keeps its tables and its checkpoint."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def checkpoint(self) -> str:
        return self.table("_checkpoint")


def start_ingest(spark, source: str, out: Paths, available_now: bool = True, max_files: int | None = 1) -> StreamingQuery:
    """Upsert each micro-batch of raw telemetry into the clean reading table; quarantine the rest."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        result = ingest_telemetry(batch)
        write_batch(result.clean, out.table("clean"), batch_id)
        write_batch(result.quarantine, out.table("quarantine"), batch_id)

    return _run(telemetry_stream(spark, source, max_files), upsert, out.checkpoint, "telemetry_ingest", available_now)


def clean_table(spark: SparkSession, out: Paths) -> DataFrame:
    """The current clean reading table: per reading, the version with the greatest ingest_ts."""
    log = read_log(spark, out.table("clean"), TELEMETRY)
    return latest_by(log.drop(BATCH), ["unit_id", "cycle"], ["ingest_ts"]).select(*TELEMETRY_COLUMNS)


# --- latest state per run -------------------------------------------------------------

LATEST_COLUMNS = ["unit_id", "cycle", "reading_ts", "ingest_ts", "flank_wear_VB_mm", "vibration_rms_ms2", "tool_state"]


def _clean_rows(stream: DataFrame) -> DataFrame:
    """Row-wise validation and cleaning of a raw stream (no cross-row state)."""
    raw = conform(stream)
    return clean_columns(raw.filter(validation_reason(raw).isNull()))


def start_latest_state(
    spark, source: str, out: Paths, available_now: bool = True, max_files: int | None = 1
) -> StreamingQuery:
    """Keep each run's highest-cycle clean reading (a correction of that cycle replaces it)."""
    rows = _clean_rows(telemetry_stream(spark, source, max_files))
    value = F.struct(*LATEST_COLUMNS[1:])
    state = rows.groupBy("unit_id").agg(F.max_by(value, F.struct("cycle", "ingest_ts")).alias("_v"))
    state = state.select("unit_id", *[F.col(f"_v.{c}").alias(c) for c in LATEST_COLUMNS[1:]])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out.table("latest"), batch_id)

    writer = (
        state.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", out.checkpoint)
        .queryName("latest_unit_state")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


LATEST_SCHEMA = T.StructType([TELEMETRY[c] for c in LATEST_COLUMNS])


def latest_state_table(spark: SparkSession, out: Paths) -> DataFrame:
    log = read_log(spark, out.table("latest"), LATEST_SCHEMA)
    return latest_by(log, ["unit_id"], [BATCH]).select(*LATEST_COLUMNS)


# --- critical wear alerts ---------------------------------------------------------------

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("unit_id", T.LongType()),
        T.StructField("critical_cycle", T.IntegerType()),
        T.StructField("alert_ingest_ts", T.TimestampType()),
        T.StructField("wear", T.DoubleType()),
    ]
)


def _first_critical(readings: DataFrame, threshold: float) -> DataFrame:
    crit = readings.filter(F.col("flank_wear_VB_mm") >= F.lit(threshold))
    return crit.groupBy("unit_id").agg(
        F.min_by(F.struct("cycle", "ingest_ts", "flank_wear_VB_mm"), F.col("cycle")).alias("_a")
    ).select(
        "unit_id",
        F.col("_a.cycle").alias("critical_cycle"),
        F.col("_a.ingest_ts").alias("alert_ingest_ts"),
        F.col("_a.flank_wear_VB_mm").alias("wear"),
    )


def current_alerts(
    spark: SparkSession, out: Paths, keep_cleared: bool = False, before: int | None = None
) -> DataFrame:
    """Current alert per run; with ``before``, as of the end of the batches preceding it."""
    log = read_log(spark, out.table("alerts"), ALERT_SCHEMA)
    if before is not None:
        log = log.filter(F.col(BATCH) < before)
    cur = latest_by(log, ["unit_id"], [BATCH]).select(*ALERT_SCHEMA.fieldNames())
    return cur if keep_cleared else cur.filter(F.col("critical_cycle").isNotNull())


def start_critical_alerts(
    spark, source: str, out: Paths, threshold: float = CRITICAL_WEAR, available_now: bool = True,
    max_files: int | None = 1,
) -> StreamingQuery:
    """One alert per run at its first clean reading with wear at or above ``threshold``.

    Per batch, only runs with new readings are touched. A new critical reading
    below the current alert cycle moves the alert earlier; a newer version of
    the alert reading itself updates it, and if that correction is no longer
    critical the run's alert is recomputed from its clean readings (rare, and
    limited to those runs). Changed alerts are appended to the alert log;
    cleared alerts are written with a null cycle.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = ingest_telemetry(batch).clean
        write_batch(fresh, out.table("clean"), batch_id)
        fresh = fresh.select("unit_id", "cycle", "ingest_ts", "flank_wear_VB_mm").persist()
        cur = current_alerts(spark, out, before=batch_id)
        touched = fresh.select("unit_id").distinct()
        cur_t = cur.join(touched, "unit_id", "left_semi")
        # Newer versions of the reading each current alert stands on.
        hit = fresh.join(
            cur_t.select("unit_id", F.col("critical_cycle").alias("cycle"), "alert_ingest_ts"), ["unit_id", "cycle"]
        ).filter(F.col("ingest_ts") > F.col("alert_ingest_ts"))
        cleared = hit.filter(~F.coalesce(F.col("flank_wear_VB_mm") >= F.lit(threshold), F.lit(False))).select(
            "unit_id"
        ).distinct()
        still = cur_t.join(cleared, "unit_id", "left_anti")
        updated = hit.join(cleared, "unit_id", "left_anti").select(
            "unit_id", F.col("cycle").alias("critical_cycle"), F.col("ingest_ts").alias("alert_ingest_ts"),
            F.col("flank_wear_VB_mm").alias("wear"),
        )
        still = still.join(updated.select("unit_id"), "unit_id", "left_anti").unionByName(updated)
        candidates = _first_critical(fresh, threshold)
        recomputed = _first_critical(
            clean_table(spark, out).join(cleared, "unit_id", "left_semi"), threshold
        )
        merged = latest_by(
            still.unionByName(candidates).unionByName(recomputed).withColumn("_neg", -F.col("critical_cycle")),
            ["unit_id"],
            ["_neg", "alert_ingest_ts"],
        ).drop("_neg")
        gone = cleared.join(merged, "unit_id", "left_anti").select(
            "unit_id",
            F.lit(None).cast("int").alias("critical_cycle"),
            F.lit(None).cast("timestamp").alias("alert_ingest_ts"),
            F.lit(None).cast("double").alias("wear"),
        )
        changed = merged.join(cur_t, ["unit_id", "critical_cycle", "alert_ingest_ts", "wear"], "left_anti")
        write_batch(changed.unionByName(gone).select(*ALERT_SCHEMA.fieldNames()), out.table("alerts"), batch_id)
        fresh.unpersist()

    return _run(telemetry_stream(spark, source, max_files), process, out.checkpoint, "critical_alerts", available_now)


# --- hourly statistics per line ----------------------------------------------------------

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("readings", T.LongType()),
        T.StructField("mean_vibration", T.DoubleType()),
        T.StructField("max_temp_rise", T.DoubleType()),
    ]
)


def _hour(c: str = "reading_ts"):
    micros = F.unix_micros(c)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def start_hourly_line_stats(
    spark, source: str, out: Paths, registry: DataFrame, lateness_seconds: float = 7 * 86400.0,
    available_now: bool = True, max_files: int | None = 1,
) -> StreamingQuery:
    """Per production line and hour of reading time: clean readings, mean vibration, peak temperature.

    Readings are kept in a log partitioned by reading day. Each batch
    recomputes only the (line, hour) windows its readings fall in, from the
    resolved clean readings of those days (partition pruning), so corrections
    and late readings are counted exactly. A correction may move a reading to
    another day: its latest version is then also filed under the days it has left,
    where it takes the place of the earlier one, and the hours it has left are
    recomputed. Readings older than the allowance behind the latest reading time
    of earlier batches are set aside as too late; that horizon is kept in a
    one-row-per-batch log, and earlier versions are looked up no further back.
    """
    runs = registry.select("unit_id", "line_id")

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = ingest_telemetry(batch).clean.withColumn("day", utc_day("reading_ts"))
        marks = read_log(spark, out.table("horizon"), T.StructType([T.StructField("max_ts", T.TimestampType())]))
        horizon = marks.filter(F.col(BATCH) < batch_id).select(F.max("max_ts")).first()[0]
        write_batch(fresh.select(F.max("reading_ts").alias("max_ts")), out.table("horizon"), batch_id)
        if horizon is not None:
            limit = F.lit(horizon) - F.expr(f"INTERVAL {int(lateness_seconds)} SECONDS")
            write_batch(fresh.filter(F.col("reading_ts") < limit).drop("day"), out.table("too_late"), batch_id)
            fresh = fresh.filter(F.col("reading_ts") >= limit)
        day_field = [T.StructField("day", T.DateType())]
        held = read_log(spark, out.table("clean"), TELEMETRY, day_field).filter(F.col(BATCH) < batch_id).drop(BATCH)
        if horizon is not None:
            held = held.filter(F.col("day") >= utc_day(limit))
        versions = held.join(fresh, ["unit_id", "cycle"], "left_semi").unionByName(fresh)
        latest = latest_by(versions.drop("day"), ["unit_id", "cycle"], ["ingest_ts"])
        moved = latest.join(versions.select("unit_id", "cycle", "day").distinct(), ["unit_id", "cycle"]).filter(utc_day("reading_ts") != F.col("day"))
        write_batch(fresh.unionByName(moved), out.table("clean"), batch_id, partition_by=["day"])
        touched = (
            versions.join(runs, "unit_id", "left").select("line_id", _hour().alias("window_start")).distinct()
            .withColumn("day", utc_day("window_start"))
        ).persist()
        days = [r["day"] for r in touched.select("day").distinct().collect()]
        readings = read_log(spark, out.table("clean"), TELEMETRY, day_field)
        current = latest_by(readings.filter(F.col("day").isin(days)).drop(BATCH), ["unit_id", "cycle"], ["ingest_ts"])
        windows = touched.drop("day").withColumnsRenamed({"line_id": "_l", "window_start": "_w"})
        in_touched = F.col("line_id").eqNullSafe(F.col("_l")) & (F.col("window_start") == F.col("_w"))
        stats = (
            current.join(runs, "unit_id", "left")
            .withColumn("window_start", _hour())
            .join(windows, in_touched, "left_semi")
            .groupBy("line_id", "window_start")
            .agg(
                F.count(F.lit(1)).alias("readings"),
                F.avg("vibration_rms_ms2").alias("mean_vibration"),
                F.max("spindle_temp_rise_C").alias("max_temp_rise"),
            )
        )
        same = stats["line_id"].eqNullSafe(windows["_l"]) & (stats["window_start"] == windows["_w"])
        emptied = windows.join(stats, same, "left_anti").select(F.col("_l").alias("line_id"), F.col("_w").alias("window_start"), F.lit(0).cast("long").alias("readings"))
        changed = stats.unionByName(emptied, allowMissingColumns=True)
        write_batch(changed.select(*HOURLY_SCHEMA.fieldNames()), out.table("hourly"), batch_id)
        touched.unpersist()

    return _run(telemetry_stream(spark, source, max_files), process, out.checkpoint, "hourly_line_stats", available_now)


def hourly_stats_table(spark: SparkSession, out: Paths) -> DataFrame:
    log = read_log(spark, out.table("hourly"), HOURLY_SCHEMA)
    return latest_by(log, ["line_id", "window_start"], [BATCH]).filter("readings > 0").select(*HOURLY_SCHEMA.fieldNames())
