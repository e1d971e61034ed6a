"""Column expressions shared by the operators. All stay inside Spark's codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wearline.schemas import STATES


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; Spark aggregates skip nulls but not NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def floor_at(c: Column | str, lo: float) -> Column:
    """Raise values below ``lo`` to ``lo``; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c < F.lit(lo), F.lit(lo)).otherwise(c)


def clamp(c: Column, lo: float, hi: float) -> Column:
    """Clamp into [lo, hi] keeping null; ``greatest``/``least`` would turn null into a bound."""
    return F.when(c < F.lit(lo), F.lit(lo)).when(c > F.lit(hi), F.lit(hi)).otherwise(c)


def safe_div(num: Column, den: Column) -> Column:
    """Division that gives null on a zero divisor instead of failing under ANSI mode."""
    return F.try_divide(num, den)


def normalise_state(c: Column | str) -> Column:
    """Trim and case-fold a wear-state label onto Critical, Degraded or Healthy; else null."""
    c = F.col(c) if isinstance(c, str) else c
    key = F.lower(F.trim(c))
    out = F.lit(None).cast("string")
    for s in reversed(STATES):
        out = F.when(key == F.lit(s.lower()), F.lit(s)).otherwise(out)
    return out


def normalise_text(c: Column | str) -> Column:
    """Trim, collapse inner runs of white space to one space and lower-case; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(F.regexp_replace(c, r"\s+", " ")))


def wear_state(vb: Column | str, degraded: float = 0.15, critical: float = 0.30) -> Column:
    """Wear state from measured flank wear: Healthy, Degraded or Critical; null wear gives null."""
    vb = F.col(vb) if isinstance(vb, str) else vb
    return (
        F.when(vb.isNull(), F.lit(None).cast("string"))
        .when(vb < F.lit(degraded), F.lit("Healthy"))
        .when(vb < F.lit(critical), F.lit("Degraded"))
        .otherwise(F.lit("Critical"))
    )


def health_band(index: Column | str, healthy_above: float = 70.0, critical_below: float = 40.0) -> Column:
    """Band of a health index: Healthy above 70, Degraded 40 to 70 inclusive, Critical below 40."""
    index = F.col(index) if isinstance(index, str) else index
    return (
        F.when(index.isNull(), F.lit(None).cast("string"))
        .when(index > F.lit(healthy_above), F.lit("Healthy"))
        .when(index >= F.lit(critical_below), F.lit("Degraded"))
        .otherwise(F.lit("Critical"))
    )


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Difference of two timestamps in seconds, with the microsecond fraction."""
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1e6)


def utc_day(ts: Column | str) -> Column:
    """UTC date of a timestamp, whatever the session's time zone."""
    micros, day = F.unix_micros(ts), F.lit(86_400_000_000)
    return F.date_from_unix_date(((micros - F.pmod(micros, day)) / day).cast("int"))


def seeded_order(seed: int | str, *keys: Column | str) -> Column:
    """Deterministic pseudo-random order: md5 of the seed and the keys.

    Independent of row order and partitioning, and reproducible in any engine
    that has md5, so seeded choices (splits, samples) can be checked in SQL.
    """
    parts = [F.lit(str(seed))] + [F.col(k).cast("string") if isinstance(k, str) else k.cast("string") for k in keys]
    return F.md5(F.concat_ws(":", *parts))
