"""Shards of nearly equal bytes that keep equal texts together."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.llm.staging import small_side, staged
from wearline.operators.ranking import bucketed_ranks

SHARDS = 24
ROW_BYTES = 8
GROUPS_PER_TASK = 4_000_000
BUNDLES_PER_TASK = 96
# The shortest groups that stay single in all, to even out the shards at the end.
LOOSE_GROUPS = 4096


def longest_first(sizes: np.ndarray, bins: int) -> np.ndarray:
    """The bin of each item when the largest goes first, always to the least-loaded bin."""
    heap = [(0, b) for b in range(bins)]
    out = np.zeros(len(sizes), np.int64)
    for i in np.argsort(-sizes, kind="stable").tolist():
        load, b = heap[0]
        out[i] = b
        heapq.heapreplace(heap, (load + int(sizes[i]), b))
    return out


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """doc_id, size, text_crc32, law, shard, slot and grown_shard of every row.

    A row weighs its text's UTF-8 bytes plus 8; a null text weighs 8 and belongs with the empty
    ones. Rows with equal texts form a group that is never split. Largest groups first, each group
    goes to the least-loaded shard. To keep any heap small the rule runs twice: tasks pack their
    share of the groups into bundles, 96 for every four million groups, then the bundles and a few
    thousand of the shortest groups are packed into the shards. The law is 'bytes', so ``grown_shard`` is null. Slots number a
    shard's rows from 0 without gaps.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = staged(
        docs.select(
            "doc_id",
            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("_text"),
        ),
        "shard-rows",
    )
    groups = staged(rows.groupBy("_text").agg(F.sum("size").alias("_size")), "shard-groups")
    tasks = max(1, -(-groups.count() // GROUPS_PER_TASK))

    loose = max(1, LOOSE_GROUPS // tasks)

    def bundle(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["_size", "_text"])
        single = np.arange(min(loose, len(group))) + BUNDLES_PER_TASK
        where = np.concatenate((single, longest_first(group["_size"].to_numpy()[loose:], BUNDLES_PER_TASK)))
        return group.assign(_bundle=group["_task"] * (BUNDLES_PER_TASK + loose) + where)[["_text", "_size", "_bundle"]]

    bundled = staged(
        groups.withColumn("_task", F.pmod("_text", F.lit(tasks)))
        .groupBy("_task")
        .applyInPandas(bundle, "_text long, _size long, _bundle long"),
        "shard-bundles",
    )
    loads = bundled.groupBy("_bundle").agg(F.sum("_size").alias("n")).orderBy("_bundle").toPandas()
    loads["_shard"] = longest_first(loads["n"].to_numpy(np.int64), shards)
    shard_of = docs.sparkSession.createDataFrame(
        loads[["_bundle", "_shard"]].astype("int64"), "_bundle long, _shard long"
    )
    placed = rows.join(small_side(bundled.select("_text", "_bundle"), 16), "_text").join(
        F.broadcast(shard_of), "_bundle"
    )
    order = F.xxhash64("doc_id", "text_crc32")
    numbered = bucketed_ranks(
        placed.withColumn("_order", order), ["_shard"], F.shiftright("_order", 56), ["_order", "doc_id", "size"]
    )
    return numbered.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        F.col("_shard").cast("int").alias("shard"),
        F.col("_rank").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
