"""Mixing sources to target weights, in words, with whole documents."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.llm.staging import staged
from wearline.operators.ranking import bucketed_ranks

WEIGHTS = (3, 1, 2)
SHARE, MOST_REPEATS, SEED = 1.5, 2.0, 17
# Budget left to the exact fit, in multiples of the source's longest document.
FIT_SPAN = 3


def words_of(text: Column) -> Column:
    """Number of words; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: list[int], weights: list[float], share: float, most: float) -> list[float]:
    """Words wanted of each source: shares by weight, none above ``most`` times its own size.

    What a full source cannot take is shared again by weight among the others.
    """
    out, open_, left = [0.0] * len(sizes), list(range(len(sizes))), share * sum(sizes)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] >= most * sizes[i]]
        for i in full or open_:
            out[i] = most * sizes[i] if full else unit * weights[i]
        if not full:
            break
        left = max(0.0, left - sum(out[i] for i in full))
        open_ = [i for i in open_ if i not in full]
    return out


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come nearest below ``budget``.

    Every length first gives its proportional part, so the choice keeps the source's shape. Longer
    documents then bring the rest down to a few times the longest one, and a bounded knapsack over
    the documents still free fits that rest exactly where a sum allows it.
    """
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    taken = np.floor(counts * (budget / max(total, 1))).astype(np.int64)
    left = budget - int((lengths * taken).sum())
    order = np.argsort(-lengths, kind="stable").tolist()
    reserve = FIT_SPAN * int(lengths.max(initial=0))
    for i in order:
        if lengths[i] and left > reserve:
            more = min(int(counts[i] - taken[i]), (left - reserve) // int(lengths[i]))
            taken[i] += more
            left -= more * int(lengths[i])
    mask, reach, steps = (1 << (left + 1)) - 1, 1, []
    for i in order:
        free, part = min(int(counts[i] - taken[i]), left // max(int(lengths[i]), 1)), 1
        while lengths[i] and free and not reach >> left & 1:
            part = min(part, free)
            steps.append((i, part, reach))
            reach |= reach << part * int(lengths[i]) & mask
            free, part = free - part, part * 2
    at = reach.bit_length() - 1
    for i, part, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += part
            at -= part * int(lengths[i])
    return taken


def mix_sources(
    sized: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """``sized`` (doc_id, source, size and any others) with source_size, target and taken.

    Sources in code-point order, null last, take the weights in turn. ``taken`` is a whole multiple
    of the document's size, so a document is left out, used, or repeated, never cut. Up to one
    source size, a part of the documents is used once; beyond it, all are used and a part again.
    Documents of one length are chosen by a seeded hash of doc_id, so reruns agree. One row per
    source reaches the driver; a source's lengths and their counts meet in one task, its rows never.
    """
    table = staged(sized, "mix-sizes")
    sums = table.groupBy("source").agg(F.sum("size").alias("n")).collect()
    found = sorted(((r["source"], int(r["n"])) for r in sums), key=lambda r: (r[0] is None, r[0] or ""))
    wanted = targets([n for _, n in found], [weights[i % len(weights)] for i in range(len(found))], share, most)
    plan = table.sparkSession.createDataFrame(
        [(s, n, t) for (s, n), t in zip(found, wanted)], "source string, source_size long, target double"
    )
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    lengths = table.groupBy("source", "size").agg(F.count(F.lit(1)).alias("_count"))
    plan = F.broadcast(plan)

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("size")
        whole, rest = divmod(round(group["target"].iloc[0]), max(int(group["source_size"].iloc[0]), 1))
        more = fit_budget(group["size"].to_numpy(np.int64), group["_count"].to_numpy(np.int64), int(rest))
        return pd.DataFrame({"_source": group["source"], "_size": group["size"], "_whole": whole, "_more": more})

    quota = staged(
        lengths.join(plan, same(lengths, plan)).drop(plan["source"])
        .groupBy("source")
        .applyInPandas(choose, "_source string, _size long, _whole long, _more long"),
        "mix-quota",
    )
    order = F.xxhash64(F.lit(seed), "doc_id")
    ranked = bucketed_ranks(
        table.withColumn("_order", order), ["source", "size"], F.shiftright("_order", 58), ["_order", "doc_id"]
    )
    chosen = ranked.join(quota, ranked["source"].eqNullSafe(quota["_source"]) & (ranked["size"] == quota["_size"]))
    times = F.col("_whole") + F.when(F.col("_rank") < F.col("_more"), 1).otherwise(0)
    return chosen.join(plan, same(chosen, plan)).select(
        *[chosen[c] for c in table.columns], "source_size", "target", (times * F.col("size")).alias("taken")
    )
