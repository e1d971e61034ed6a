"""Packing tokenized documents into as few sequences as possible."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.llm.staging import staged
from wearline.llm.transducer import compiled
from wearline.llm.words import portions
from wearline.operators.ranking import bucketed_ranks

LENGTH, END_ID = 1024, 2
CLASSES = 256
SMALL_PART = 8


def pieces(docs: DataFrame, tokenizer_json: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of each document's pieces.

    A document is its token ids and ``end_id``; a null text is empty. Only one longer than
    ``length`` is cut: full pieces, before them the remainder if there is one.
    """

    def cut(batches):
        for batch in portions(batches, 1, 1 << 20):
            ids, at = compiled(tokenizer_json).token_ids(batch.column(1))
            out = ([], [], [], [], [])
            for row, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
                data = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                stops = list(range(len(data) % length or length, len(data) + 1, length)) if len(data) > length else [len(data)]
                for k, (start, stop) in enumerate(zip([0, *stops], stops)):
                    for column, value in zip(out, (row, k, start, stop - start, zlib.crc32(data[start:stop]))):
                        column.append(value)
            doc = batch.column(0).take(pa.array(out[0], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [doc, pa.array(out[1], pa.int32()), *(pa.array(c, pa.int64()) for c in out[2:])],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def _fullest(sizes: list[int], free: list[int], room: int) -> dict[int, int]:
    """Classes, and how many of each, whose sizes fill ``room`` best; larger ones first."""
    reach, steps, mask = 1, [], (1 << (room + 1)) - 1
    for g, size in enumerate(sizes):
        for _ in range(min(free[g], room // size)):
            if reach >> room & 1:
                break
            steps.append((g, reach))
            reach |= reach << size & mask
    at, use = reach.bit_length() - 1, defaultdict(int)
    for g, before in reversed(steps):
        if not before >> at & 1:
            use[g] += 1
            at -= sizes[g]
    return use


def _configurations(classes: list[list[list[int]]], length: int):
    """(class numbers, times): what each sequence holds when every class counts as its largest size."""
    sizes, free = [c[0][0] for c in classes], [sum(n for _, n in c) for c in classes]
    for g in range(len(classes)):
        while free[g]:
            free[g] -= 1
            use = _fullest(sizes, free, length - sizes[g])
            free[g] += 1
            use[g] += 1
            times = min(free[k] // n for k, n in use.items())
            for k, n in use.items():
                free[k] -= n * times
            yield [k for k in sorted(use) for _ in range(use[k])], times


def plan_sequences(counts: dict[int, int], length: int = LENGTH, classes: int = CLASSES) -> list[tuple[tuple[int, ...], int]]:
    """(lengths of the pieces in a sequence, number of such sequences) for a histogram of lengths.

    Linear grouping: lengths from an eighth of the room up are sorted and split into classes of
    equally many pieces, each rounded up to its largest. Configurations of these few sizes fill the
    sequences; actual lengths then replace the rounded ones, and the short pieces go, longest
    first, where the least room that suffices is left. Everything works on counts, so the effort
    depends on the sequence length and not on the number of documents.
    """
    whole = counts.get(length, 0)
    done = [((length,), whole)] if whole else []
    small = max(2, length // SMALL_PART)
    large = [[n, counts[n]] for n in sorted(counts, reverse=True) if small <= n < length and counts[n]]
    per, grouped, room = -(-sum(c for _, c in large) // classes), [], 0
    for n, c in large:
        while c:
            if not room:
                grouped.append([])
                room = per
            part = min(c, room)
            grouped[-1].append([n, part])
            c, room = c - part, room - part
    stock = [[list(r) for r in g] for g in grouped]
    open_: dict[int, list[list]] = defaultdict(list)
    for slots, times in _configurations(grouped, length):
        columns = []
        for g in slots:
            need, column = times, []
            while need:
                run = stock[g][0]
                part = min(need, run[1])
                column.append([run[0], part])
                run[1], need = run[1] - part, need - part
                if not run[1]:
                    stock[g].pop(0)
            columns.append(column)
        while times:
            part = min(c[0][1] for c in columns)
            content = tuple(c[0][0] for c in columns)
            open_[length - sum(content)].append([content, part])
            times -= part
            for c in columns:
                c[0][1] -= part
                if not c[0][1]:
                    c.pop(0)
    for n in sorted((n for n in counts if n < small and counts[n]), reverse=True):
        left = counts[n]
        while left:
            fits = min((r for r in open_ if r >= n and open_[r]), default=None)
            if fits is None:
                per_new = length // n
                full, rest = divmod(left, per_new)
                for k, times in ((per_new, full), (rest, 1)):
                    if k and times:
                        open_[length - k * n].append([(n,) * k, times])
                break
            content, times = open_[fits].pop()
            part = min(times, left)
            if times > part:
                open_[fits].append([content, times - part])
            open_[fits - n].append([(*content, n), part])
            left -= part
    return done + [(content, times) for runs in open_.values() for content, times in runs]


def pack(docs: DataFrame, tokenizer_json: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Every piece of every document with its sequence_id and its offset there.

    Only the histogram of piece lengths, at most ``length`` rows, reaches the driver. The plan made
    from it names, for each length, which positions in the order of equal-length pieces go where;
    each piece finds its place from its own position.
    """
    table = staged(pieces(docs, tokenizer_json, length, end_id), "pack-pieces")
    counts = {int(r["length"]): int(r["n"]) for r in table.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    used: dict[int, int] = defaultdict(int)
    places, first = [], 0
    for content, times in plan_sequences(counts, length):
        offset = 0
        for n in content:
            places.append((n << 44 | used[n], first, offset))
            used[n] += times
            offset += n
        first += times
    places.sort()
    keys, firsts, offsets = np.array(places, np.int64).reshape(-1, 3).T

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        want = lengths.to_numpy(zero_copy_only=False) << 44 | ranks.to_numpy(zero_copy_only=False)
        at = np.searchsorted(keys, want, side="right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(firsts[at] + want - keys[at]), pa.array(offsets[at])], ["sequence_id", "offset"]
        )

    order = F.xxhash64("doc_id", "piece", "ids_crc32")
    ranked = bucketed_ranks(
        table.withColumn("_order", order), ["length"], F.shiftright("_order", 54), ["_order", "doc_id", "piece"]
    )
    return ranked.withColumn("_place", place("length", "_rank")).select(*table.columns, "_place.*")
