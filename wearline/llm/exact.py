"""Exact duplicates found by exchanging compressed fingerprints instead of texts."""

from __future__ import annotations

import math
import uuid

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline.llm.staging import small_side, staged

BLOCK_ROWS = 1 << 18
LEAST_OWNERS = 32
PRINTS_PER_OWNER = 4_000_000


def golomb_encode(values: np.ndarray, span: int) -> bytes:
    """Sorted distinct integers below ``span`` as Golomb-Rice coded gaps.

    The quotients' unary codes stand before the remainders' fixed-width bits, so both can be read
    without a loop over the values.
    """
    if not len(values):
        return b""
    bits = max(0, int(math.log2(max(1.0, span / len(values) * math.log(2)))))
    gaps = np.diff(values.astype(np.uint64), prepend=np.uint64(0))
    stops = np.cumsum((gaps >> np.uint64(bits)).astype(np.int64) + 1) - 1
    unary = np.zeros(int(stops[-1]) + 1, np.uint8)
    unary[stops] = 1
    shifts = np.arange(bits, dtype=np.uint64)
    rest = ((gaps[:, None] >> shifts) & np.uint64(1)).astype(np.uint8).ravel()
    head = np.array([len(values), bits, len(unary)], "<i8").tobytes()
    return head + np.packbits(unary).tobytes() + np.packbits(rest).tobytes()


def golomb_decode(code: bytes) -> np.ndarray:
    """The integers that :func:`golomb_encode` wrote."""
    if not code:
        return np.zeros(0, np.uint64)
    n, bits, length = np.frombuffer(code[:24], "<i8").tolist()
    middle = 24 + -(-length // 8)
    unary = np.unpackbits(np.frombuffer(code[24:middle], np.uint8), count=length)
    quotients = np.diff(np.flatnonzero(unary), prepend=-1) - 1
    rest = np.unpackbits(np.frombuffer(code[middle:], np.uint8), count=n * bits).reshape(n, bits).astype(np.uint64)
    remainders = (rest << np.arange(bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return np.cumsum((quotients.astype(np.uint64) << np.uint64(bits)) + remainders, dtype=np.uint64)


def _blocks(owners: int, span: int):
    """Rows (doc_id, _text, text_sha256) with their place in a block, and each block's lists for the owners."""
    names = ["doc_id", "_text", "text_sha256", "_block", "_owner", "_at", "_code", "_again"]

    def whole(column: pa.ChunkedArray) -> pa.Array:
        return pa.concat_arrays(column.chunks)

    def emit(batches: list[pa.RecordBatch]):
        table = pa.Table.from_batches(batches).combine_chunks()
        prints = table.column("_text").to_numpy().view(np.uint64)
        short = (prints >> np.uint64(1)) % np.uint64(owners * span)
        values, where, times = np.unique(short, return_inverse=True, return_counts=True)
        owner, n, block = (values // np.uint64(span)).astype(np.int64), len(table), uuid.uuid4().int >> 65
        start = np.searchsorted(owner, np.arange(owners + 1))
        rows = [whole(table.column(c)) for c in names[:3]]
        places = [pa.array(np.full(n, block)), pa.array(owner[where]), pa.array(where - start[owner[where]])]
        yield pa.RecordBatch.from_arrays([*rows, *places, pa.nulls(n, pa.binary()), pa.nulls(n, pa.binary())], names)
        sent = [o for o in range(owners) if start[o] < start[o + 1]]
        lists = [slice(start[o], start[o + 1]) for o in sent]
        codes = [golomb_encode(values[s] - np.uint64(o * span), span) for o, s in zip(sent, lists)]
        again = [np.packbits(times[s] > 1).tobytes() for s in lists]
        n = len(sent)
        none = [pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.string())]
        places = [pa.array(np.full(n, block)), pa.array(sent, pa.int64()), pa.nulls(n, pa.int64())]
        yield pa.RecordBatch.from_arrays([*none, *places, pa.array(codes, pa.binary()), pa.array(again, pa.binary())], names)

    def run(batches):
        held, rows = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                rows += batch.num_rows
            if rows >= BLOCK_ROWS:
                yield from emit(held)
                held, rows = [], 0
        if rows:
            yield from emit(held)

    return run


def _find_repeats(lists: pd.DataFrame) -> pd.DataFrame:
    """An owner's answer to every block: a bit for each fingerprint sent, set if it occurs again anywhere."""
    sent = [golomb_decode(c) for c in lists["_code"]]
    values, times = np.unique(np.concatenate(sent), return_counts=True)
    repeated = values[times > 1]
    local = [np.unpackbits(np.frombuffer(a, np.uint8), count=len(s)).astype(bool) for a, s in zip(lists["_again"], sent)]
    own = np.unique(np.concatenate([s[x] for s, x in zip(sent, local)] + [repeated]))
    return lists.assign(_bits=[np.packbits(np.isin(s, own)).tobytes() for s in sent])[["_block", "_owner", "_bits"]]


def _bit(bits: Column, at: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, (F.shiftright(at, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return byte.bitwiseAND(F.element_at(F.array(*[F.lit(128 >> k) for k in range(8)]), (at % 8 + 1).cast("int"))) > 0


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, keep_id, group_size, kept, text_sha256 and the text's 64-bit hash for every row.

    Texts are equal when their bytes are; null counts as empty. The largest doc_id of a group is
    kept; of rows that repeat both doc_id and text, one is.

    Tasks hash their rows and send each fingerprint owner one sorted, Golomb-coded list per block of
    rows. Owners answer with a bitmap of the fingerprints that occur again. Only rows so marked are
    suspects: their texts are shuffled and grouped by their bytes, copies first within a task, so
    neither unique texts nor a large group's copies travel.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("_text"), F.sha2(text.cast("binary"), 256).alias("text_sha256"))
    total = docs.count()
    owners = max(LEAST_OWNERS, -(-total // PRINTS_PER_OWNER))
    span = 1 << min(56 - owners.bit_length(), max(20, (total // owners).bit_length() + 12))
    schema = "doc_id long, _text long, text_sha256 string, _block long, _owner long, _at long, _code binary, _again binary"
    blocks = staged(rows.mapInArrow(_blocks(owners, span), schema), "dedup-blocks")
    lists = blocks.filter(F.col("_code").isNotNull()).select("_block", "_owner", "_code", "_again")
    answers = staged(
        lists.groupBy("_owner").applyInPandas(_find_repeats, "_block long, _owner long, _bits binary"), "dedup-answers"
    )
    sent = blocks.filter(F.col("_at").isNotNull()).drop("_code", "_again")
    marked = staged(
        sent.join(small_side(answers, 24 + 2 * BLOCK_ROWS // 8 // owners), ["_block", "_owner"])
        .select("doc_id", "_text", "text_sha256", _bit(F.col("_bits"), F.col("_at")).alias("_suspect")),
        "dedup-marked",
    )
    suspects = marked.filter("_suspect")
    prints = staged(suspects.select("_text").distinct(), "dedup-suspects")
    verified = staged(
        docs.select(F.col("doc_id").cast("long"), text.alias("text"))
        .withColumn("_text", F.xxhash64("text"))
        .join(small_side(prints, 16), "_text", "left_semi")
        .groupBy("text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"), "keep_id", "group_size"),
        "dedup-groups",
    )
    grouped = suspects.join(small_side(verified, 112), "text_sha256")
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    turn = F.row_number().over(Window.partitionBy("text_sha256", "doc_id").orderBy("_text"))
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256", "_text"]
    first = grouped.filter(is_kept).withColumn("kept", turn == 1).select(*columns)
    others = grouped.filter(~is_kept).withColumn("kept", F.lit(False)).select(*columns)
    single = marked.filter(~F.col("_suspect")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256", "_text"
    )
    return single.unionByName(first).unionByName(others)
