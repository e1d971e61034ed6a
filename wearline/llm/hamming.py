"""Exact nearest neighbours among binary codes by incremental multi-index hashing."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline.llm.staging import staged

SEGMENT = 16
CODES_PER_BLOCK = 250_000
# Flip masks of a 16-bit segment by number of bits.
RINGS = [np.array([sum(1 << b for b in c) for c in combinations(range(SEGMENT), r)], np.int64) for r in range(SEGMENT + 1)]


def _bits(signs: np.ndarray) -> bytes:
    return np.packbits(np.pad(signs, (0, -len(signs) % SEGMENT))).tobytes()


def sign_code(embedding: Column) -> Column:
    """The signs of a vector's components as bits, in whole 16-bit segments; null for a null or empty vector."""

    @F.arrow_udf("binary")
    def code(vectors: pa.Array) -> pa.Array:
        rows = (v.as_py() for v in vectors)
        return pa.array([_bits(np.array(v, float) > 0) if v else None for v in rows], pa.binary())

    return code(embedding)


class SegmentIndex:
    """Distinct codes of one width, listed under the value of each of their segments."""

    def __init__(self, codes: np.ndarray):
        self.codes, self.parts = codes, codes.view(">u2").astype(np.int64)
        self.order = np.argsort(self.parts, axis=0, kind="stable")
        self.start = [np.searchsorted(np.sort(p), np.arange((1 << SEGMENT) + 1)) for p in self.parts.T]

    def nearest(self, code: np.ndarray, k: int, holds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(places, distances) of all codes that can be among the ``k`` nearest rows; ``holds`` counts a code's rows.

        Looks up segments within radius 0, 1, 2 and so on. A code not met after radius r differs by
        more than r bits in each of the m segments, so by m * (r + 1) at least: once ``k`` rows
        are verified closer than that, none can be missing.
        """
        parts, m = code.view(">u2").astype(np.int64), self.parts.shape[1]
        seen, places, distance = np.zeros(len(self.codes), bool), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for radius, ring in enumerate(RINGS):
            for s in range(m):
                value = parts[s] ^ ring
                a, n = self.start[s][value], self.start[s][value + 1] - self.start[s][value]
                hit = self.order[np.repeat(a - np.cumsum(n) + n, n) + np.arange(int(n.sum())), s]
                hit = hit[~seen[hit]]
                seen[hit] = True
                places = np.concatenate((places, hit))
                distance = np.concatenate((distance, np.bitwise_count(self.codes[hit] ^ code).sum(axis=1, dtype=np.int64)))
            if holds[places[distance < m * (radius + 1)]].sum() >= k:
                break
        order = np.argsort(distance, kind="stable")
        needed = np.searchsorted(np.cumsum(holds[places[order]]), k)
        last = distance[order[min(needed, len(order) - 1)]] if len(order) else 0
        return places[distance <= last], distance[distance <= last]


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The exact ``k`` nearest rows of ``codes`` for each row of ``queries``; both have id and code.

    Returns query_id, rank from 1, id and distance; ties go to the smaller id, and a row is not its own
    neighbour. Rows with a null id or code are left out; only codes of the query's width compare.

    Of equal codes only the ``k`` + 1 smallest ids can matter, so a large group of copies shrinks
    before it is shuffled. The distinct codes lie in hashed blocks; every block answers all queries.
    """
    same = Window.partitionBy("code").orderBy("id")
    rows = codes.select(F.col("id").cast("long"), "code").filter("id is not null and code is not null")
    table = staged(rows.withColumn("_n", F.row_number().over(same)).filter(F.col("_n") <= k + 1).drop("_n"), "codes")
    blocks = max(1, -(-table.count() // CODES_PER_BLOCK)) * 4
    asked = staged(queries.select(F.col("id").cast("long").alias("query_id"), "code").filter("query_id is not null and code is not null").distinct(), "code-queries")
    spread = asked.withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(held: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "id": [], "distance": []}, dtype="int64")]
        for width, part in held.groupby(held["code"].map(len)):
            asked_here = wanted[wanted["code"].map(len) == width]
            part = part.sort_values(["code", "id"])
            start = np.flatnonzero(~part["code"].duplicated())
            holds, ids = np.diff(np.append(start, len(part))), part["id"].to_numpy()
            index = SegmentIndex(np.frombuffer(b"".join(part["code"].iloc[start]), np.uint8).reshape(-1, width))
            for query, code in zip(asked_here["query_id"], asked_here["code"]):
                places, distance = index.nearest(np.frombuffer(code, np.uint8), k + 1, holds)
                rows = np.concatenate([np.arange(start[p], start[p] + holds[p]) for p in places])
                found = pd.DataFrame({"query_id": query, "id": ids[rows], "distance": np.repeat(distance, holds[places])})
                out.append(found[found["id"] != query].sort_values(["distance", "id"]).head(k))
        return pd.concat(out)

    found = (
        table.withColumn("_block", F.pmod(F.xxhash64("code"), F.lit(blocks)).cast("int")).groupBy("_block")
        .cogroup(spread.groupBy("_block"))
        .applyInPandas(search, "query_id long, id long, distance long")
    )
    best = Window.partitionBy("query_id").orderBy("distance", "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", F.col("distance").cast("int").alias("distance"))
