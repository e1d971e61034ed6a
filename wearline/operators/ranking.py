"""Exact positions within groups of any size, without a group ever meeting in one task.

The caller names a fixed bucket for every row, a pure function of the ordering columns (leading
digits of a hash, say). Rows are ranked inside their bucket only; the counts of the buckets
before it give the offset. Buckets depend on the row alone, so every evaluation of the plan
agrees, whatever the partitioning, the columns read or the session's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucketed_ranks(df: DataFrame, group_cols: list[str], bucket: Column, order_cols: list[str]) -> DataFrame:
    """``df`` with ``_rank`` (0-based position within the group) and ``_n`` (rows of the group).

    ``bucket`` must not decrease along ``order_cols``. Rows equal in every ordering column may
    take their positions in any order. Null group values form a group of their own. The offsets
    hold one row per group and bucket.
    """
    keys = [f"_g{i}" for i in range(len(group_cols))]
    marked = df.withColumns({"_b": bucket, **{k: F.struct(F.col(c)) for k, c in zip(keys, group_cols)}})
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        marked.groupBy(*keys, "_b")
        .agg(F.count(F.lit(1)).alias("_c"))
        .select(
            *keys,
            "_b",
            F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"),
            F.sum("_c").over(Window.partitionBy(*keys)).alias("_n"),
        )
    )
    local = F.row_number().over(Window.partitionBy(*keys, "_b").orderBy(*order_cols)) - 1
    return (
        marked.withColumn("_local", local.cast("long"))
        .join(offsets, [*keys, "_b"])
        .withColumn("_rank", F.col("_off") + F.col("_local"))
        .drop("_b", "_local", "_off", *keys)
    )
