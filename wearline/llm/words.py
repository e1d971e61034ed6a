"""Words of whole texts as 64-bit hashes, for a batch of texts at a time.

A word is a run of bytes other than space and the controls 9 to 13; A to Z count as a to z.
Everything works on the UTF-8 bytes of the batch with array operations, in windows of bounded
size, so neither many nor very long texts need memory beyond a few copies of one window.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

WINDOW = 1 << 18
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 2**64)
    up, down = np.full(n + 1, _BASE, np.uint64), np.full(n + 1, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary or string column, null as empty, and the n + 1 offsets of its rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def portions(batches, column: int, most: int = 4 << 20):
    """The record batches cut into runs of rows whose texts take about ``most`` bytes, one row at least.

    Between them Arrow's spare memory goes back to the system: Python workers outlive their tasks, and
    what each keeps would add up.
    """
    for batch in batches:
        _, offsets = buffers(batch.column(column))
        start = 0
        while start < len(batch):
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1)
            yield batch.slice(start, stop - start)
            pa.default_memory_pool().release_unused()
            start = stop


def windows(data: np.ndarray, offsets: np.ndarray, blank: np.ndarray = SPACE):
    """Cut positions that fall between rows or before white space, about WINDOW bytes apart."""
    start, end = 0, len(data)
    while start < end:
        stop = min(start + WINDOW, end)
        if stop < end:
            row = int(offsets[np.searchsorted(offsets, stop, side="right") - 1])
            if row > start:
                stop = row
            else:
                row_end = int(offsets[np.searchsorted(offsets, stop, side="right")])
                stop = next_blank(data, stop, row_end, blank)
        yield start, stop
        start = stop


def next_blank(data: np.ndarray, at: int, end: int, blank: np.ndarray) -> int:
    """First position from ``at`` on that holds white space, or ``end``."""
    while at < end:
        found = np.flatnonzero(blank[data[at : min(at + 4096, end)]])
        if len(found):
            return at + int(found[0])
        at += 4096
    return end


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the given spans of ``data``: equal bytes give equal hashes wherever they stand."""
    up, down = _powers(1 << max(18, int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(column: pa.Array, spans: bool = False) -> tuple[np.ndarray, ...]:
    """(hashes of all words in order, n + 1 offsets of the rows into them).

    With ``spans`` also the words' first positions and their sizes in bytes.
    """
    data, offsets = buffers(column)
    found, where, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for a, b in windows(data, offsets):
        part = LOWER[data[a:b]]
        word = ~SPACE[part]
        first = np.zeros(b - a + 1, bool)
        inner = offsets[(offsets >= a) & (offsets <= b)] - a
        first[inner] = True
        first[0] = first[-1] = True
        starts = np.flatnonzero(word & (first[:-1] | np.concatenate(([True], ~word[:-1]))))
        ends = np.flatnonzero(word & (first[1:] | np.concatenate((~word[1:], [True])))) + 1
        found.append(span_hashes(part, starts, ends))
        where.append(starts + a)
        sizes.append(ends - starts)
    starts = np.concatenate(where)
    at = np.searchsorted(starts, offsets)
    return (np.concatenate(found), at, starts, np.concatenate(sizes)) if spans else (np.concatenate(found), at)


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``width`` words, and the rows' offsets.

    A text with fewer words has its whole sequence as one run; one without words has none.
    """
    words, at = word_hashes(column)
    sets = []
    for a, b in zip(at[:-1], at[1:]):
        n = int(b - a)
        if not n:
            sets.append(words[:0])
            continue
        w = min(width, n)
        run = np.full(n - w + 1, w, np.uint64)
        for k in range(w):
            run = mix(run * np.uint64(0x9E3779B97F4A7C15) + words[a + k : b - w + 1 + k])
        sets.append(np.unique(run))
    offsets = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int64)
    return (np.concatenate(sets) if sets else words[:0]), offsets


def word_texts(column: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of a batch and where they stand.

    Returns their sorted hashes, their lower-case bytes, how often each occurs, for every word in
    order its place among the distinct ones, and the n + 1 offsets of the rows.
    """
    data, _ = buffers(column)
    hashes, at, starts, sizes = word_hashes(column, spans=True)
    keys, first, back, times = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    begin, sizes = starts[first], sizes[first]
    ends = np.concatenate(([0], np.cumsum(sizes)))
    flat = LOWER[data[np.repeat(begin - ends[:-1], sizes) + np.arange(int(ends[-1]))]]
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(keys), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(flat)])
    return keys, words.cast(pa.binary()), times, back, at
