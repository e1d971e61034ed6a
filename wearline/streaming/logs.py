"""Batch-keyed change logs: the tables streaming jobs upsert into.

Each micro-batch's output is written to ``<table>/batch_id=<n>`` with an
overwrite of that one folder. When a query restarts, Structured Streaming
replays the last uncommitted batch with the same id, so the replay replaces
its own earlier partial output and nothing is counted twice. Readers resolve
the current table by version (latest ``batch_id`` or event order per key),
as merge-on-read tables do; :func:`compact` rewrites a resolved snapshot when
the log grows long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows to the log, replacing any earlier attempt of the same batch."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table.rstrip('/')}/{BATCH}={int(batch_id)}")


def read_log(spark: SparkSession, table: str, schema: T.StructType, partition_cols: list[T.StructField] | None = None) -> DataFrame:
    """All batches of a log, with ``batch_id``; empty when nothing has been written yet."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())] + list(partition_cols or []))
    try:
        return spark.read.schema(full).option("basePath", table).parquet(table)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err).lower():
            return spark.createDataFrame([], full)
        raise


def latest_by(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per key: the one greatest in ``order`` (a hash aggregate, reduced map-side)."""
    others = [c for c in df.columns if c not in key]
    return df.groupBy(*key).agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_v")).select(
        *key, *[F.col(f"_v.{c}").alias(c) for c in others]
    )


def compact(df: DataFrame, path: str) -> None:
    """Write a resolved snapshot of a log table to a new location."""
    df.write.mode("overwrite").parquet(path)
