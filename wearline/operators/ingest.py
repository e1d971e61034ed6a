"""Telemetry ingest: validate, quarantine, deduplicate and clean raw readings.

The clean reading table has one row per ``(unit_id, cycle)``: the delivered
version with the greatest ``ingest_ts`` (identical re-deliveries collapse),
NaN turned into null, glitches below a signal's physical floor raised to the
floor, and ``tool_state`` normalised. Every other job reads this table.

Deduplication is a hash aggregate on ``(unit_id, cycle)``. The key includes the
cycle, so even a tool run holding a large share of all rows spreads evenly over
the shuffle, and partial aggregation collapses repeats before they are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.functions.columns import floor_at, nan_to_null, normalise_state
from wearline.schemas import SIGNAL_FLOORS, TELEMETRY, TELEMETRY_COLUMNS

KEY = ["unit_id", "cycle"]


def validation_reason(df: DataFrame) -> Column:
    """Why a raw reading is rejected, or null when it is valid."""
    return (
        F.when(F.col("unit_id").isNull(), F.lit("null_unit_id"))
        .when(F.col("cycle").isNull(), F.lit("null_cycle"))
        .when(F.col("cycle") < 1, F.lit("cycle_below_1"))
    )


def clean_columns(df: DataFrame) -> DataFrame:
    """Row-wise cleaning of the columns ``df`` has: NaN to null in every double, signal floors, state labels."""
    exprs = []
    for field in TELEMETRY.fields:
        name = field.name
        if name not in df.columns:
            continue
        c = F.col(name)
        if field.dataType.typeName() == "double":
            c = nan_to_null(c)
            if name in SIGNAL_FLOORS:
                c = floor_at(c, SIGNAL_FLOORS[name])
        elif name == "tool_state":
            c = normalise_state(c)
        exprs.append(c.alias(name))
    return df.select(*exprs)


def latest_versions(df: DataFrame, key: list[str] = KEY, version: str = "ingest_ts", columns: list[str] | None = None) -> DataFrame:
    """One row per key: the version with the greatest ``version`` value.

    Rows equal in key and version are identical, so the choice is deterministic. Only the given
    ``columns`` are shuffled and returned; by default all.
    """
    columns = columns or df.columns
    others = [c for c in columns if c not in key]
    return (
        df.groupBy(*key)
        .agg(F.max_by(F.struct(*others), F.col(version)).alias("_v"))
        .select(*key, *[F.col(f"_v.{c}").alias(c) for c in others])
        .select(*columns)
    )


@dataclass
class IngestResult:
    """The clean readings, the quarantined raw rows, and the raw input."""

    clean: DataFrame
    quarantine: DataFrame
    raw: DataFrame

    def counts(self, kept: int | None = None) -> dict[str, int]:
        """Rows read, quarantined, dropped as repeats or superseded versions, and kept.

        Pass ``kept`` (for example the row count of the published table) to avoid
        deduplicating the feed a second time just to count it.
        """
        tallies = self.raw.select(
            F.count(F.lit(1)).alias("rows_read"),
            F.count(validation_reason(self.raw)).alias("quarantined"),
        ).first()
        kept = self.clean.count() if kept is None else kept
        read, quarantined = int(tallies["rows_read"]), int(tallies["quarantined"])
        return {
            "rows_read": read,
            "quarantined": quarantined,
            "dropped_as_repeats": read - quarantined - kept,
            "clean_rows": kept,
        }

    def write(self, clean_path: str, quarantine_path: str | None = None) -> None:
        """Publish the clean reading table (and the quarantine) as Parquet, replacing earlier output."""
        self.clean.write.mode("overwrite").parquet(clean_path)
        if quarantine_path:
            self.quarantine.write.mode("overwrite").parquet(quarantine_path)


def conform(raw: DataFrame) -> DataFrame:
    """Cast a raw telemetry frame to the declared column order and types."""
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TELEMETRY.fields])


def ingest_telemetry(raw: DataFrame, columns: list[str] = TELEMETRY_COLUMNS) -> IngestResult:
    """Validate, deduplicate and clean raw telemetry (see module docstring); clean readings have the given columns."""
    raw = conform(raw)
    reason = validation_reason(raw)
    quarantine = raw.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    valid = raw.filter(reason.isNull())
    clean = clean_columns(latest_versions(valid, columns=columns))
    return IngestResult(clean=clean.select(*columns), quarantine=quarantine, raw=raw)


def clean_readings(raw: DataFrame, columns: list[str] = TELEMETRY_COLUMNS) -> DataFrame:
    """The clean reading table of ``raw`` telemetry, or some of its columns."""
    return ingest_telemetry(raw, columns).clean


def _clean_column_sql(name: str, type_name: str) -> str:
    if type_name == "double":
        nan_free = f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END"
        if name in SIGNAL_FLOORS:
            lo = f"{SIGNAL_FLOORS[name]!r}e0"
            return f"CASE WHEN isnan({name}) THEN NULL WHEN {name} < {lo} THEN {lo} ELSE {name} END AS {name}"
        return f"{nan_free} AS {name}"
    if name == "tool_state":
        return (
            "CASE lower(trim(tool_state)) WHEN 'critical' THEN 'Critical' WHEN 'degraded' THEN 'Degraded' "
            "WHEN 'healthy' THEN 'Healthy' END AS tool_state"
        )
    return name


# Reference SQL (DuckDB) of the clean reading table, as the body of a CTE over raw ``telemetry``.
CLEAN_READINGS_SQL = (
    "SELECT "
    + ", ".join(_clean_column_sql(f.name, f.dataType.typeName()) for f in TELEMETRY.fields)
    + " FROM (SELECT *, row_number() OVER (PARTITION BY unit_id, cycle ORDER BY ingest_ts DESC) AS _rn"
    + " FROM telemetry WHERE unit_id IS NOT NULL AND cycle IS NOT NULL AND cycle >= 1) WHERE _rn = 1"
)

TELEMETRY_INGEST_SQL = f"WITH clean AS ({CLEAN_READINGS_SQL}) SELECT * FROM clean"
