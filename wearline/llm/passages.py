"""Removal of passages that repeat an earlier document, word for word.

Every run of ``width`` consecutive words is a window. Most windows occur once, so a count-min sketch
sorts them out before anything is grouped: blocks of documents send the cells that their windows hit,
sorted and compressed, to the owners of the sketch's slices; the owners add up the blocks' counts and
answer with a bit per cell. A sketch can only count too much, so no repeated window is lost. Only the
windows counted twice or more in every row of the sketch are then grouped exactly, by 128-bit digests
of their words.

The sketch grows with the corpus (a cell per byte of text in each row) and lies in slices, so no task
and no broadcast ever holds all of it. A block names each of its windows once, with its least and
greatest document, so a passage that stands in very many documents makes as many rows as there are
blocks, not documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearline.llm.exact import golomb_decode, golomb_encode
from wearline.llm.staging import staged
from wearline.llm.words import SPACE, buffers, mix, span_hashes, windows

WIDTH = 13
BLOCK_BYTES = 4 << 20
SLICE = 1 << 22
_STEP = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))
_NO_ID = np.iinfo(np.int64).max


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, start and end of every word, and the texts' n + 1 offsets into the words)."""
    data, offsets = buffers(column)
    hashes, starts, ends = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for a, b in windows(data, offsets):
        word = ~SPACE[data[a:b]]
        edge = np.zeros(b - a + 1, bool)
        edge[offsets[(offsets >= a) & (offsets <= b)] - a] = True
        first = np.flatnonzero(word & (edge[:-1] | np.concatenate(([True], ~word[:-1]))))
        last = np.flatnonzero(word & (edge[1:] | np.concatenate((~word[1:], [True])))) + 1
        hashes.append(span_hashes(data[a:b], first, last))
        starts.append(first + a)
        ends.append(last + a)
    start = np.concatenate(starts)
    return np.concatenate(hashes), start, np.concatenate(ends), np.searchsorted(start, offsets)


def _digests(words: np.ndarray, at: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(two 64-bit hashes, the first word and the text of every window)."""
    n = max(0, len(words) - width + 1)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    whole = np.flatnonzero(text[:n] == text[len(text) - n :])
    found = []
    for step in _STEP:
        h = np.zeros(n, np.uint64)
        for k in range(width):
            h = h * step + words[k : n + k]
        found.append(mix(h[whole]))
    return found[0], found[1], whole, text[whole]


def _order(ids: pa.ChunkedArray) -> np.ndarray:
    """The documents' ids; without one, a document comes after all others."""
    return ids.fill_null(_NO_ID).to_numpy()


def _column(table: pa.Table, name: str) -> pa.Array:
    return pa.concat_arrays(table.column(name).chunks) if table.num_rows else pa.nulls(0, pa.string())


def _cells(column: pa.Array, width: int, cells: int):
    """For each row of the sketch the distinct cells that the windows hit, with the windows' places among them."""
    words, _, _, at = _words(column)
    first, second, _, text = _digests(words, at, width)
    for hashes in (first, second):
        yield np.unique(hashes % np.uint64(cells), return_inverse=True, return_counts=True)
    yield first, second, text


def _sketch(width: int, slices: int, span: int):
    """What a block sends to each slice of ``span`` cells: the cells that its windows hit, and which of them twice."""

    def parts(block: pa.Table) -> pa.Table:
        rows = []
        *sketch, _ = _cells(_column(block, "text"), width, slices * span)
        for row, (cells, _, times) in enumerate(sketch):
            start = np.searchsorted(cells, np.arange(slices + 1, dtype=np.uint64) * np.uint64(span))
            for s in np.flatnonzero(np.diff(start)).tolist():
                part = slice(start[s], start[s + 1])
                code = golomb_encode(cells[part] - np.uint64(s * span), span)
                rows.append((row * slices + s, code, np.packbits(times[part] > 1).tobytes()))
        number = pa.array([block.column("_block")[0].as_py()] * len(rows), pa.int64())
        columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.binary(), pa.binary()))]
        return pa.table([number, *columns], ["_block", "_slice", "_cells", "_again"])

    return parts


def _counted(span: int):
    """A slice's answer to each block: for each cell it sent, whether all blocks together hit it twice."""

    def answers(parts: pa.Table) -> pa.Table:
        count = np.zeros(span, np.uint8)
        sent = [golomb_decode(c).astype(np.int64) for c in parts.column("_cells").to_pylist()]
        for cells, again in zip(sent, parts.column("_again").to_pylist()):
            count[cells] = np.minimum(count[cells] + 1 + np.unpackbits(np.frombuffer(again, np.uint8), count=len(cells)), 2)
        bits = [np.packbits(count[cells] > 1).tobytes() for cells in sent]
        return pa.table([parts.column("_block"), parts.column("_slice"), pa.array(bits, pa.binary())], ["_block", "_slice", "_bits"])

    return answers


def _suspects(width: int, slices: int, span: int):
    """A block's windows that may be repeated, each once, with the least and greatest document that has it."""

    def found(block: pa.Table, answers: pa.Table) -> pa.Table:
        *sketch, (first, second, text) = _cells(_column(block, "text"), width, slices * span)
        suspect = np.full(len(first), True)
        said = dict(zip(answers.column("_slice").to_pylist(), answers.column("_bits").to_pylist())) if answers.num_rows else {}
        for row, (cells, place, _) in enumerate(sketch):
            start = np.searchsorted(cells, np.arange(slices + 1, dtype=np.uint64) * np.uint64(span))
            repeated = np.zeros(len(cells), bool)
            for s in np.flatnonzero(np.diff(start)).tolist():
                bits = np.frombuffer(said[row * slices + s], np.uint8)
                repeated[start[s] : start[s + 1]] = np.unpackbits(bits, count=int(start[s + 1] - start[s]))
            suspect &= repeated[place]
        first, second, ids = first[suspect], second[suspect], _order(block.column("doc_id"))[text[suspect]]
        order = np.lexsort((ids, second, first))
        first, second, ids = first[order], second[order], ids[order]
        new = np.concatenate(([True], (first[1:] != first[:-1]) | (second[1:] != second[:-1]))) if len(first) else np.zeros(0, bool)
        start = np.flatnonzero(new)
        end = np.concatenate((start[1:], [len(first)]))[: len(start)] - 1
        number = np.full(len(start), block.column("_block")[0].as_py(), np.int64)
        columns = [number, first[start].view(np.int64), second[start].view(np.int64), ids[start], ids[end]]
        return pa.table([pa.array(c) for c in columns], ["_block", "_first", "_second", "_least", "_most"])

    return found


def _without(width: int):
    """A block's texts without the words that repeated windows of earlier documents cover."""

    def kept(block: pa.Table, repeats: pa.Table) -> pa.Table:
        column = _column(block, "text")
        words, starts, ends, at = _words(column)
        covered = np.zeros(len(words), bool)
        if repeats.num_rows:
            first, second, where, text = _digests(words, at, width)
            keys = repeats.column("_first").to_numpy().view(np.uint64)
            order = np.argsort(keys)
            keys, other = keys[order], repeats.column("_second").to_numpy().view(np.uint64)[order]
            place = np.minimum(np.searchsorted(keys, first), len(keys) - 1)
            earlier = repeats.column("_earliest").to_numpy()[order][place] < _order(block.column("doc_id"))[text]
            hit = where[(keys[place] == first) & (other[place] == second) & earlier]
            steps = np.bincount(hit, minlength=len(words) + 1) - np.bincount(hit + width, minlength=len(words) + 1)
            covered = np.cumsum(steps)[:-1] > 0
        data, _ = buffers(column)
        removed = np.concatenate(([0], np.cumsum(covered)))[at]
        texts = _joined(data, starts[~covered], ends[~covered], at - removed)
        counts = [pa.array(np.diff(x)) for x in (at, removed)]
        return pa.table([block.column("doc_id"), *counts, texts], ["doc_id", "n_words", "n_removed", "text"])

    return kept


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, at: np.ndarray) -> pa.Array:
    """Texts of the given words, one space between two; ``at`` has the texts' n + 1 offsets into the words."""
    size = ends - starts + 1
    size[at[1:][np.diff(at) > 0] - 1] -= 1  # no space after a text's last word
    to = np.concatenate(([0], np.cumsum(size)))
    flat = np.full(int(to[-1]), 32, np.uint8)
    length = ends - starts
    before = np.concatenate(([0], np.cumsum(length)))
    run = np.arange(int(before[-1]))
    flat[run + np.repeat(to[:-1] - before[:-1], length)] = data[run + np.repeat(starts - before[:-1], length)]
    return pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(to[at].astype(np.int64)), pa.py_buffer(flat)).cast(pa.string())


def remove_repeated_passages(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """doc_id, n_words, n_removed and the remaining text (words joined by one space) of every row.

    A word goes if a window of ``width`` words that covers it also starts in a document with a smaller
    doc_id; all windows are judged on the texts as given. Null texts have no words. Rows that repeat a
    doc_id count as one document; rows without one come after all others and keep what only they share.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, slices = -(-size // BLOCK_BYTES) + 1, -(-size // SLICE) + 1
    texts = texts.withColumn("_block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
    by_block = texts.groupBy("_block")
    parts = by_block.applyInArrow(_sketch(width, slices, SLICE), "_block long, _slice long, _cells binary, _again binary")
    answers = staged(parts.groupBy("_slice").applyInArrow(_counted(SLICE), "_block long, _slice long, _bits binary"), "sketch-answers")
    suspects = by_block.cogroup(answers.groupBy("_block")).applyInArrow(
        _suspects(width, slices, SLICE), "_block long, _first long, _second long, _least long, _most long"
    )
    earliest = F.min("_least").over(Window.partitionBy("_first", "_second"))
    # Not written in between: both steps over the blocks then read one shuffle of the texts.
    repeats = suspects.withColumn("_earliest", earliest).filter("_most > _earliest").select("_block", "_first", "_second", "_earliest")
    return by_block.cogroup(repeats.groupBy("_block")).applyInArrow(
        _without(width), "doc_id long, n_words long, n_removed long, text string"
    )
