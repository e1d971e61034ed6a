"""How far each month's model inputs lie from those of the first month.

The distance of two samples is the largest gap between their cumulative shares (Kolmogorov-Smirnov).
A value's cumulative count is its place in the order of a whole column, so values are dealt to ranges
of about equal size: counts per range give the offsets, and only values of one range meet in a task.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearline.functions.columns import safe_div, utc_day
from wearline.schemas import MODEL_FEATURES

ROWS_PER_RANGE, MOST_RANGES = 200_000, 4_000
DECIMALS = 9  # values are compared after rounding, so that the order of a sum makes no difference


def ranged_values(rows: DataFrame, features: list[str], rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """month, _f, _range and _v of every value, and whether it is ``_often`` met. Ranges ascend with the values.

    ``_f`` is the feature's place in ``features``: every value is shuffled, its feature's name need not be.
    A value that fills a range alone is one of several equal cuts.
    """
    rounded = rows.select("month", *[F.round(F.col(f).cast("double"), DECIMALS).alias(f) for f in features])
    ranges = min(MOST_RANGES, max(2, -(-rows.count() // rows_per_range)))
    shares = [k / ranges for k in range(1, ranges)]
    cuts = rounded.agg(*[F.percentile_approx(f, shares, 10 * ranges).alias(f) for f in features]).first()
    splits = [[-math.inf, *sorted(set(cuts[f] or [0.0])), math.inf] for f in features]
    often = [sorted({v for v in cuts[f] or [] if cuts[f].count(v) > 1}) for f in features]
    dealt = Bucketizer(splitsArray=splits, inputCols=features, outputCols=[f"_r{i}" for i in range(len(features))], handleInvalid="keep")
    values = F.array(*[F.struct(F.lit(i).alias("_f"), F.col(f"_r{i}").cast("int").alias("_range"), F.col(f).alias("_v"), F.col(f).isin(often[i]).alias("_often")) for i, f in enumerate(features)])
    return dealt.transform(rounded).select("month", F.inline(values)).filter("_v is not null")


def value_counts(values: DataFrame) -> DataFrame:
    """_f, _range, _v, month and _c: how often each of the :func:`ranged_values` occurs per month.

    Values often met are counted before they are shuffled, so none of them fills a task. For the others
    that would save nothing: they are shuffled once, to the task of their range.
    """
    keys = ["_f", "_range", "_v", "month"]
    often = values.filter("_often").groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
    seldom = values.filter("not _often").select(*keys, F.lit(1).cast("long").alias("_c"))
    return seldom.unionByName(often).repartition("_f", "_range").groupBy(*keys).agg(F.sum("_c").alias("_c"))


def feature_drift(dated: DataFrame, features: list[str] = MODEL_FEATURES, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Per feature and month: readings, share of missing values, and distance from the first month with readings.

    ``dated`` is a stored feature table with ``reading_ts``; it is read several times. The distance is
    null where the month or the first one has no value of the feature.

    Between two values of a month only the first month's share grows, so the gap is largest at a value
    or just before it: no pairs of months and values are needed.
    """
    rows = dated.select(F.trunc(utc_day("reading_ts"), "month").alias("month"), *features)
    present = rows.groupBy("month").agg(F.count(F.lit(1)).alias("rows"), *[F.count(f).alias(f) for f in features])
    months = present.select("month", "rows", F.inline(F.array(*[F.struct(F.lit(i).alias("_f"), F.col(f).alias("_n")) for i, f in enumerate(features)])))
    first = F.col("month") == F.lit(rows.agg(F.min("month")).first()[0])

    values = ranged_values(rows, features, rows_per_range)
    counts = value_counts(values)
    based = F.when(first, F.col("_c")).otherwise(0)
    before = Window.unboundedPreceding
    of_month, of_all = Window.partitionBy("_f", "month").orderBy("_range"), Window.partitionBy("_f").orderBy("_range")
    offsets = (
        values.groupBy("_f", "_range", "month").agg(F.count(F.lit(1)).alias("_c")).withColumn("_b", based)
        .select(
            "_f", "_range", "month",
            F.coalesce(F.sum("_c").over(of_month.rowsBetween(before, -1)), F.lit(0)).alias("_own_off"),
            F.coalesce(F.sum("_b").over(of_all.rangeBetween(before, -1)), F.lit(0)).alias("_base_off"),
            F.sum("_c").over(Window.partitionBy("_f", "month")).alias("_own_n"),
            F.sum("_b").over(Window.partitionBy("_f")).alias("_base_n"),
        )
    )
    inside = Window.partitionBy("_f", "_range")
    # The first month's sums come first: both need the same order, so the rows are sorted twice, not three times.
    placed = counts.withColumns({
        "_base": F.sum(based).over(inside.orderBy("_v").rangeBetween(before, 0)),
        "_base_here": F.sum(based).over(Window.partitionBy("_f", "_range", "_v")),
    }).withColumn(
        "_own", F.sum("_c").over(Window.partitionBy("_f", "_range", "month").orderBy("_v").rowsBetween(before, 0))
    ).join(offsets, ["_f", "_range", "month"])
    own, base = F.col("_own_off") + F.col("_own"), F.col("_base_off") + F.col("_base")
    gap = lambda a, b: F.abs(safe_div(a, F.col("_own_n")) - safe_div(b, F.col("_base_n")))
    largest = F.greatest(gap(own, base), gap(own - F.col("_c"), base - F.col("_base_here")))
    distances = placed.groupBy("_f", "month").agg(F.max(largest).alias("ks_distance"))
    return months.join(distances, ["_f", "month"], "left").select(
        "month", F.array(*map(F.lit, features))[F.col("_f")].alias("feature"), "rows", (F.lit(1.0) - F.col("_n") / F.col("rows")).alias("missing_share"), "ks_distance"
    )


def _drift_sql() -> str:
    from wearline.operators.features import BUILD_FEATURE_TABLE_SQL
    from wearline.operators.ingest import CLEAN_READINGS_SQL

    values = " UNION ALL ".join(f"SELECT m, '{f}' AS feature, round(CAST({f} AS DOUBLE), {DECIMALS}) AS v FROM dated" for f in MODEL_FEATURES)
    return f"""
WITH clean AS ({CLEAN_READINGS_SQL}), features AS ({BUILD_FEATURE_TABLE_SQL}),
dated AS (
  SELECT f.*, CAST(date_trunc('month', c.reading_ts) AS DATE) AS m FROM features f JOIN clean c ON f.unit_id = c.unit_id AND f.cycle = c.cycle
),
long AS ({values}),
totals AS (SELECT m, feature, count(*) AS n_rows, count(v) AS n FROM long GROUP BY ALL),
points AS (SELECT DISTINCT feature, v FROM long WHERE v IS NOT NULL),
counts AS (SELECT feature, m, v, count(*) AS c FROM long WHERE v IS NOT NULL GROUP BY ALL),
grid AS (
  SELECT p.feature, t.m, t.n, sum(coalesce(c.c, 0)) OVER (PARTITION BY p.feature, t.m ORDER BY p.v) / t.n AS share, p.v
  FROM points p JOIN totals t ON t.feature = p.feature AND t.n > 0
  LEFT JOIN counts c ON c.feature = p.feature AND c.m = t.m AND c.v = p.v
),
gaps AS (
  SELECT g.feature, g.m, max(abs(g.share - b.share)) AS ks FROM grid g
  JOIN grid b ON b.feature = g.feature AND b.v = g.v AND b.m = (SELECT min(m) FROM totals) GROUP BY ALL
)
SELECT t.m AS month, t.feature, n_rows AS rows, 1 - n / n_rows AS missing_share, ks AS ks_distance
FROM totals t LEFT JOIN gaps USING (feature, m)"""


# Reference SQL (DuckDB) over raw ``telemetry``.
FEATURE_DRIFT_SQL = _drift_sql()
