"""Exact quantiles without gathering a column into one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one aggregation buffer, which
does not survive a fleet-wide column. Here the approximate quantiles, whose error in rank is bounded,
bracket each wanted value. Values below the bracket are only counted; the few inside are counted per
value and put in order. At the default accuracy a bracket holds about one in 2,500 values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str, probs: list[float], accuracy: int = ACCURACY) -> DataFrame:
    """Quantiles by linear interpolation between order statistics, per group.

    Returns (group..., q, value) for every group with a non-null value. Group columns must be
    non-null; there is one broadcast row per group and quantile.
    """
    long = df.select(*group_cols, F.col(value_col).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    slack = 2.0 / accuracy
    below, above = [max(0.0, q - slack) for q in probs], [min(1.0, q + slack) for q in probs]
    found = long.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"),
        F.percentile_approx("_v", below, accuracy).alias("_below"), F.percentile_approx("_v", above, accuracy).alias("_above"),
    )
    wide = F.col("_n") * slack < 8  # in a small group a rank's neighbour could lie outside
    brackets = found.select(*group_cols, F.inline(F.array(*[
        F.struct(
            F.lit(float(q)).alias("q"), (F.lit(float(q)) * (F.col("_n") - 1)).alias("_at"),
            F.when(wide, F.col("_min")).otherwise(F.col("_below")[i]).alias("_low"),
            F.when(wide, F.col("_max")).otherwise(F.col("_above")[i]).alias("_high"),
        )
        for i, q in enumerate(probs)
    ])))
    keys = [*group_cols, "q"]
    value = F.when(F.col("_v") >= F.col("_low"), F.col("_v"))  # null: below the bracket
    counts = long.join(F.broadcast(brackets), group_cols).filter("_v <= _high").groupBy(*keys, "_at", value.alias("_v")).agg(
        F.count(F.lit(1)).alias("_c")
    )
    in_order = Window.partitionBy(*keys).orderBy(F.col("_v").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("_end", F.sum("_c").over(in_order))
    holds = lambda rank: (F.col("_end") > rank) & (F.col("_end") - F.col("_c") <= rank)
    low, high = F.floor("_at"), F.ceil("_at")
    at_low, at_high = F.max(F.when(holds(low), F.col("_v"))), F.max(F.when(holds(high), F.col("_v")))
    ends = ranked.groupBy(*keys, "_at").agg(at_low.alias("_lo"), at_high.alias("_hi"))
    return ends.select(*keys, (F.col("_lo") + (F.col("_at") - low) * (F.col("_hi") - F.col("_lo"))).alias("value"))
