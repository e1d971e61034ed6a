"""Skew-safe ordered windows over a tool run's readings.

Windows partitioned by ``unit_id`` alone put a whole tool run into one task, and
a single long-running run can hold a large share of all readings. Here each
run's cycles are cut into fixed-width chunks, and a new window partition (segment)
starts after every chunk with at least ``history`` readings. That chunk's last
readings are copied into the next segment as *halo* rows, so every row still sees
exactly its ``history`` preceding readings. They are taken from the chunk's last
``margin`` cycles or, where cycles are sparse, from the last 2, 4, 8 ... times as many.
Chunks with fewer readings stay together with the next one, so results are exact in
every case and a segment holds little more than one chunk, however long the run.

Only runs spanning more than one chunk need a segment lookup; that table is tiny
for ordinary runs and, being a shuffle-stage output, is broadcast by adaptive
execution only when its measured size is below the broadcast threshold. By then the
readings have been shuffled for the join; a job that stores the table first (``store``)
lets Spark know its size beforehand and saves that shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Chunk width in cycles: runs shorter than this are never split.
SEGMENT_CYCLES = 65536
# Cycles at the end of a chunk whose readings are copied into the next segment, if there are enough.
HALO_MARGIN = 512


@dataclass
class Segmented:
    """Rows tagged with ``_seg`` and ``_halo``, and the segments of multi-chunk runs."""

    rows: DataFrame
    segments: DataFrame
    key: str
    order: str

    def window(self) -> Window:
        return Window.partitionBy(self.key, "_seg").orderBy(self.order)

    def reverse_window(self) -> Window:
        return Window.partitionBy(self.key, "_seg").orderBy(F.col(self.order).desc())


def segment_rows(
    df: DataFrame,
    history: int,
    key: str = "unit_id",
    order: str = "cycle",
    segment_cycles: int = SEGMENT_CYCLES,
    margin: int = HALO_MARGIN,
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> Segmented:
    """Tag rows with window segments and add halo copies (see module docstring).

    ``order`` must be a non-negative integer column, unique within ``key``. ``store`` writes the
    segment lookup and returns the written table.
    """
    if margin < history or segment_cycles < margin:
        raise ValueError("need history <= margin <= segment_cycles")
    chunk = F.floor(F.col(order) / F.lit(segment_cycles)).cast("long")
    d = df.withColumn("_chunk", chunk)
    to_end = (F.col("_chunk") + 1) * F.lit(segment_cycles) - F.col(order)
    reaches = [margin]
    while reaches[-1] < segment_cycles:
        reaches.append(min(2 * reaches[-1], segment_cycles))

    enough = [F.when(F.count_if(to_end <= reach) >= history, F.lit(reach)) for reach in reaches]
    stats = d.groupBy(key, "_chunk").agg(F.coalesce(*enough).alias("_reach"))
    per_key = Window.partitionBy(key)
    by_chunk = Window.partitionBy(key).orderBy("_chunk")
    stats = stats.withColumn("_chunks", F.count(F.lit(1)).over(per_key)).filter(F.col("_chunks") > 1)
    stats = stats.withColumn("_split", F.lag("_reach").over(by_chunk).isNotNull())
    stats = stats.withColumn(
        "_seg", F.sum(F.col("_split").cast("int")).over(by_chunk.rowsBetween(Window.unboundedPreceding, 0))
    )
    halo_to = F.when(F.col("_reach").isNotNull(), F.lead("_seg").over(by_chunk))
    lookup = stats.withColumn("_halo_to", halo_to).select(key, "_chunk", "_seg", "_halo_to", "_reach")
    if store:
        lookup = store(lookup)

    joined = d.join(lookup, [key, "_chunk"], "left")
    own = F.coalesce(F.col("_seg"), F.lit(0))
    copies = F.when(
        F.col("_halo_to").isNotNull() & (to_end <= F.col("_reach")),
        F.array(
            F.struct(own.alias("s"), F.lit(False).alias("h")),
            F.struct(F.col("_halo_to").alias("s"), F.lit(True).alias("h")),
        ),
    ).otherwise(F.array(F.struct(own.alias("s"), F.lit(False).alias("h"))))
    rows = joined.withColumn("_copy", F.explode(copies)).select(
        *df.columns, F.col("_copy.s").alias("_seg"), F.col("_copy.h").alias("_halo")
    )
    segments = lookup.select(key, "_seg").distinct()
    return Segmented(rows=rows, segments=segments, key=key, order=order)


def backfill_within(seg: Segmented, value: Column) -> Column:
    """The first non-null ``value`` at or after each row within its segment.

    Written as a growing frame over the reversed order: a frame ending at
    unbounded following would be recomputed for every row.
    """
    frame = seg.reverse_window().rowsBetween(Window.unboundedPreceding, 0)
    return F.last(value, ignorenulls=True).over(frame)


def next_segment_values(seg: Segmented, windowed: DataFrame, value: str) -> DataFrame:
    """Per segment of a multi-chunk run: the first non-null ``value`` in any later segment.

    ``windowed`` holds the non-halo rows of multi-chunk runs with ``value`` computed.
    """
    k, o = seg.key, seg.order
    firsts = (
        windowed.filter(F.col(value).isNotNull())
        .groupBy(k, "_seg")
        .agg(F.min_by(F.col(value), F.col(o)).alias("_first"))
    )
    later = Window.partitionBy(k).orderBy(F.col("_seg").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return (
        seg.segments.join(firsts, [k, "_seg"], "left")
        .withColumn("_next", F.last("_first", ignorenulls=True).over(later))
        .select(k, "_seg", "_next")
    )
