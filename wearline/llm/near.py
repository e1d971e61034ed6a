"""Near duplicates on word shingles: MinHash candidates, links confirmed on the full shingle sets."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.llm.components import components
from wearline.llm.staging import small_side, staged
from wearline.llm.words import mix, portions, shingle_sets
from wearline.operators.ranking import bucketed_ranks

WIDTH, PERCENT = 5, 80
ROWS, MISSED = 5, 1e-6
CLOSE, LOOSE = 0.8, 0.3
CELL = 512


def bands_for(percent: int, rows: int = ROWS, missed: float = MISSED) -> int:
    """Bands needed so that a pair just at the threshold shares no band with probability ``missed`` at most."""
    return math.ceil(math.log(missed) / math.log(1 - (percent / 100) ** rows))


def _minima(sets: np.ndarray, at: np.ndarray, hashes: int) -> np.ndarray:
    """Per text the least value of each of ``hashes`` universal hash functions over its set."""
    factors = np.random.default_rng(8).integers(1, 2**63, (2, hashes), dtype=np.uint64) | np.uint64(1)
    out = np.full((len(at) - 1, hashes), np.iinfo(np.uint32).max, np.uint32)
    filled = np.flatnonzero(np.diff(at))
    begin = 0
    while begin < len(filled):
        stop = begin + 1
        while stop < len(filled) and at[filled[stop] + 1] - at[filled[begin]] <= 1 << 17:
            stop += 1
        rows = filled[begin:stop]
        part = sets[at[rows[0]] : at[rows[-1] + 1]]
        for k in range(hashes):
            value = ((part * factors[0, k] + factors[1, k]) >> np.uint64(32)).astype(np.uint32)
            out[rows, k] = np.minimum.reduceat(value, at[rows] - at[rows[0]])
        begin = stop
    return out


def _sketches(width: int, bands: int):
    def run(batches):
        for batch in portions(batches, 2):
            sets, at = shingle_sets(batch.column(2), width)
            least = _minima(sets, at, bands * ROWS)
            node = np.zeros(len(batch), np.uint64)
            filled = np.diff(at) > 0
            node[filled] = np.add.reduceat(mix(sets), at[:-1][filled]) if len(sets) else 0
            node = mix(node + np.diff(at).astype(np.uint64)).view(np.int64)
            keys = np.zeros((len(batch), bands), np.uint64) + np.arange(bands, dtype=np.uint64)
            for k in range(ROWS):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + least[:, k::ROWS])
            offsets = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * bands)
            tops = (least & 0xFF).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(at)), pa.array(node),
                 pa.ListArray.from_arrays(offsets, pa.array(keys.ravel().view(np.int64))), pa.array([r.tobytes() for r in tops], pa.binary())],
                ["doc_id", "_text", "n_shingles", "_node", "_bands", "_minima"],
            )

    return run


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Starts of the runs of equal keys in sorted columns, and their end."""
    change = np.zeros(len(columns[0]) - 1, bool)
    for c in columns:
        change |= c[1:] != c[:-1]
    return np.concatenate(([0], np.flatnonzero(change) + 1, [len(columns[0])]))


def _families(batches):
    """Links that hold together all sets of one bucket that might be near each other.

    Reads rows sorted by bucket. A set joins the first leader whose minima agree with its own in
    most places, else it becomes a leader. Two sets within the threshold may follow different
    leaders, but these then agree in part themselves, by the triangle inequality of the Jaccard
    distance, so such leaders are joined too, by one link for each group of leaders that was apart.
    Only leaders are kept, whatever a bucket's size.
    """
    bucket, leaders, leader_ids, group = None, np.zeros((0, 0), np.uint8), [], np.zeros(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        key, node = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        minima = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(len(key), -1)
        links = []
        edges = _runs(key)
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if bucket is None or key[a] != bucket:
                bucket, leaders, leader_ids, group = key[a], minima[a : a + 1], [node[a]], np.zeros(1, np.int64)
                a += 1
            rest = np.arange(a, b)
            for k in range(len(leader_ids)):
                near = (minima[rest] == leaders[k]).mean(axis=1) >= CLOSE
                links += [(leader_ids[k], n) for n in node[rest[near]]]
                rest = rest[~near]
            while len(rest):
                lead, rest = rest[0], rest[1:]
                related = (leaders == minima[lead]).mean(axis=1) >= LOOSE
                joined, first = np.unique(group[related], return_index=True)
                links += [(leader_ids[k], node[lead]) for k in np.flatnonzero(related)[first]]
                group = np.append(np.where(np.isin(group, joined), len(group), group), len(group))
                leaders, leader_ids = np.vstack((leaders, minima[lead])), [*leader_ids, node[lead]]
                near = (minima[rest] == minima[lead]).mean(axis=1) >= CLOSE
                links += [(node[lead], n) for n in node[rest[near]]]
                rest = rest[~near]
        pairs = np.array(links, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _sets(width: int):
    def run(batches):
        for batch in portions(batches, 4):
            sets, at = shingle_sets(batch.column(4), width)
            parts = [sets[a:b].tobytes() for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(parts, pa.binary())], [*batch.schema.names[:-1], "_set"])

    return run


def confirmed(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (as positions) that join all sets connected by 100 * intersection >= percent * union.

    Shingles found in one set only cannot intersect; over the others a product of incidence
    matrices gives all intersections of a cell at once.
    """
    size = np.array([len(s) for s in sets], np.int64)
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), size)
    shared = times[column] > 1
    row, column = row[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    both = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 8192):
        a, b = np.searchsorted(column, (low, low + 8192))
        held = np.zeros((len(sets), min(8192, int(column[-1]) + 1 - low)), np.float32)
        held[row[a:b], column[a:b] - low] = 1
        both += held @ held.T
    both = both.astype(np.int64)
    near = 100 * both >= percent * (size[:, None] + size[None, :] - both)
    links, left = [], np.ones(len(sets), bool)
    for start in range(len(sets)):
        if not left[start]:
            continue
        left[start], front = False, [start]
        while front:
            reached = np.flatnonzero(near[front].any(axis=0) & left)
            left[reached] = False
            links += [(start, int(k)) for k in reached]
            front = reached.tolist()
    return links


def _cells(percent: int):
    def check(held: dict[int, bytes]) -> pa.RecordBatch:
        nodes = list(held)
        links = confirmed([np.frombuffer(held[n], np.uint64) for n in nodes], percent) if len(nodes) > 1 else []
        pairs = np.array([(nodes[a], nodes[b]) for a, b in links], np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    def run(batches):
        cell, held = None, {}
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = [c.to_numpy() for c in batch.columns[:3]]
            nodes, sets = batch.column(3).to_pylist(), batch.column(4)
            edges = _runs(*keys).tolist()
            for a, b in zip(edges[:-1], edges[1:]):
                if (now := tuple(int(k[a]) for k in keys)) != cell:
                    if len(held) > 1:
                        yield check(held)
                    cell, held = now, {}
                held.update(zip(nodes[a:b], sets.slice(a, b - a).to_pylist()))
        if len(held) > 1:
            yield check(held)

    return run


def near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id, kept and the text's 64-bit hash for every row.

    Documents link when their sets of ``width``-word shingles have 100 * intersection >= percent *
    union; component_id is the least doc_id reachable, and that document is kept. Texts without
    words link with nothing, not even each other. If several texts have the least doc_id, or none has
    any, the one with the least hash is kept; rows that repeat both its id and its text are all marked.

    1. Equal sets collapse into one node; all later work is on distinct sets.
    2. Universal hash minima in bands give buckets; inside a bucket the signatures gather sets that
       might be near into families, through leaders and without comparing all pairs.
    3. Each family's full sets meet once, in cells of two blocks of at most 512 sets, where all
       links are confirmed and only a spanning forest leaves the task.
    4. Components of the confirmed links come from alternating large-star and small-star steps.
    """
    bands = bands_for(percent)
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("_text"), text.cast("binary").alias("_data"))
    schema = "doc_id long, _text long, n_shingles long, _node long, _bands array<long>, _minima binary"
    sketched = staged(rows.mapInArrow(_sketches(width, bands), schema), "near-sketches")
    filled = sketched.filter("n_shingles > 0")
    nodes = staged(
        filled.groupBy("_node").agg(
            F.min(F.struct(F.col("doc_id").isNull().alias("_none"), F.col("doc_id").alias("_id"), F.col("_text").alias("_hash"))).alias("_least"),
            F.min(F.struct(F.col("_text").alias("_hash"), F.col("doc_id").alias("_from"))).alias("_sample"),
            F.min("_minima").alias("_minima"),
        ),
        "near-nodes",
    )
    keys = filled.select("_node", F.explode("_bands").alias("_key")).distinct()
    crowded = keys.groupBy("_key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("_key")
    crowded = staged(crowded, "near-buckets")
    members = staged(keys.join(small_side(crowded, 16), "_key"), "near-members")
    families = components(
        members.join(nodes.select("_node", "_minima"), "_node")
        .select("_key", "_node", "_minima")
        .repartition("_key")
        .sortWithinPartitions("_key", "_node")
        .mapInArrow(_families, "a long, b long")
    )
    families = staged(families.select(F.col("node").alias("_node"), F.col("root").alias("_family")), "near-families")
    order = F.xxhash64("_node")
    placed = bucketed_ranks(
        families.withColumn("_order", order), ["_family"], F.shiftright("_order", 56), ["_order"]
    ).select("_node", "_family", F.floor(F.col("_rank") / CELL).alias("_i"), F.ceil(F.col("_n") / CELL).alias("_blocks"))
    wanted = staged(placed.join(nodes.select("_node", "_sample.*"), "_node"), "near-wanted")
    texts = docs.select(F.col("doc_id").cast("long").alias("_id"), text.alias("text")).withColumn("_hash", F.xxhash64("text"))
    fetched = texts.join(small_side(wanted, 56), "_hash").filter(F.col("_id").eqNullSafe(F.col("_from")))
    sets = fetched.select("_family", "_i", "_blocks", "_node", F.col("text").cast("binary")).mapInArrow(
        _sets(width), "_family long, _i long, _blocks long, _node long, _set binary"
    )
    cells = sets.withColumn("_j", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))).select(
        "_family", F.least("_i", "_j").alias("_low"), F.greatest("_i", "_j").alias("_high"), "_node", "_set"
    )
    links = (
        cells.repartition("_family", "_low", "_high")
        .sortWithinPartitions("_family", "_low", "_high")
        .mapInArrow(_cells(percent), "a long, b long")
    )
    roots = components(links)
    joined = nodes.join(roots, nodes["_node"] == roots["node"], "left").select(
        "_node", F.coalesce("root", "_node").alias("_root"), "_least"
    )
    joined = staged(joined, "near-roots")
    least = joined.groupBy("_root").agg(F.min("_least").alias("_keep"))
    class_of = staged(joined.join(least, "_root").select("_node", F.col("_keep._id").alias("component_id"), F.col("_keep._hash").alias("_kept_text")), "near-classes")
    kept = F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("_text") == F.col("_kept_text"))
    linked = filled.join(small_side(class_of, 32), "_node").select("doc_id", "n_shingles", "component_id", kept.alias("kept"), "_text")
    empty = sketched.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("kept"), "_text")
    return linked.unionByName(empty)
