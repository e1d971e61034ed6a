"""A byte-level BPE tokenizer as a counting transducer over segments of text.

Such a tokenizer never joins a visible character to white space that follows it, so after every
visible character before white space it is back in its start state. These positions cut a text
into segments (white space, then visible characters). Reading one segment takes the transducer
from its start state to its start state and emits that segment's tokens: the segment's state map
is the pair (start, tokens emitted). State maps compose by adding their counts, which is
associative, so the counts of all prefixes of a batch are one prefix sum, and a text's count is the
difference of two of them.

There are no states inside a segment: its tokens come from the tokenizer library on first use. The
distinct segments of a batch are looked up by hash, and only those not met before are tokenized. The table starts afresh when it
holds ``MOST_SEGMENTS``, which bounds memory and changes no result.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa

from wearline.llm.words import SPACE, buffers, span_hashes, windows

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MOST_SEGMENTS = 250_000


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _ends_in_white(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character that ends before each position is white space, Unicode's included."""
    last, second, third = (np.where(at >= k, data[at - k], 0).astype(np.int64) for k in (1, 2, 3))
    two, three = second << 8 | last, third << 16 | second << 8 | last
    odd = np.isin(two, [0xC285, 0xC2A0]) | np.isin(three, [0xE19A80, 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080])
    return SPACE[data[at - 1]] | odd | ((three >= 0xE28080) & (three <= 0xE2808A))


class Transducer:
    """Counts and ids of the tokens of whole texts, as the vocabulary file's own library gives them."""

    def __init__(self, tokenizer_json: str, most_segments: int = MOST_SEGMENTS):
        import tiktoken

        spec = json.loads(tokenizer_json)
        if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
            raise ValueError("only byte-level BPE without a normalizer can be compiled")
        symbol = byte_symbols()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(symbol[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.coder = tiktoken.Encoding("compiled", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.special, self.most = [s.encode() for s in special], most_segments
        self.length = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        self.length[list(ranks.values())] = [len(t) for t in ranks]
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.row = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)
        self.first = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _emit(self, segment: bytes) -> list[int]:
        text = segment.decode("utf-8", "replace")
        if any(s in segment for s in self.special):
            return self.coder.encode(text, allowed_special="all")
        return self.coder.encode_ordinary(text)

    def _emit_all(self, segments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(tokens of each segment, their ids in order).

        Segments that begin with white space, end visibly and hold no special token are read as one
        text, which the transducer leaves in its start state between them; others one by one.
        """
        joined = b"".join(segments)
        size = np.fromiter(map(len, segments), np.int64, len(segments))
        end = np.cumsum(size)
        data = np.frombuffer(joined, np.uint8)
        plain = SPACE[data[end - size]] & ~_ends_in_white(data, end)
        if any(s in joined for s in self.special):
            plain &= ~np.fromiter((any(s in x for s in self.special) for x in segments), bool, len(segments))
        text = b"".join([x for x, ok in zip(segments, plain.tolist()) if ok]).decode("utf-8", "replace")
        ids = np.array(self.coder.encode_ordinary(text), np.uint32)
        stop = np.searchsorted(np.cumsum(self.length[ids]), np.cumsum(size[plain]), side="left") + 1
        counts = np.zeros(len(segments), np.int64)
        counts[plain] = np.diff(stop, prepend=0)
        alone = [(i, self._emit(segments[i])) for i in np.flatnonzero(~plain).tolist()]
        if not alone:
            return counts, ids
        counts[[i for i, _ in alone]] = [len(made) for _, made in alone]
        flat, at = np.zeros(int(counts.sum()), np.uint32), np.cumsum(counts) - counts
        flat[np.repeat(plain, counts)] = ids
        for i, made in alone:
            flat[at[i] : at[i] + len(made)] = made
        return counts, flat

    def _transitions(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The table rows of the given segments; compiles those that are new."""
        keys, sample, back = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > self.most and len(self.keys):
            self._forget()
        place = np.searchsorted(self.keys, keys)
        known = place < len(self.keys)
        known[known] = self.keys[place[known]] == keys[known]
        new = np.flatnonzero(~known)
        if len(new):
            raw = data.tobytes()
            spans = zip(starts[sample[new]].tolist(), ends[sample[new]].tolist())
            counts, flat = self._emit_all([raw[a:b] for a, b in spans])
            rows = len(self.counts) + np.arange(len(new))
            self.first = np.concatenate((self.first, len(self.ids) + np.cumsum(counts) - counts))
            self.counts, self.ids = np.concatenate((self.counts, counts)), np.concatenate((self.ids, flat))
            self.keys, self.row = np.insert(self.keys, place[new], keys[new]), np.insert(self.row, place[new], rows)
            place = np.searchsorted(self.keys, keys)
        return self.row[place][back]

    def _read(self, column: pa.Array):
        """For each window of a batch: its first segments' positions and their table rows."""
        data, offsets = buffers(column)
        for a, b in windows(data, offsets):
            part = data[a:b]
            cut = np.zeros(b - a + 1, bool)
            cut[offsets[(offsets >= a) & (offsets <= b)] - a] = True
            cut[0] = cut[-1] = True
            at = np.flatnonzero(SPACE[part[1:]] & ~SPACE[part[:-1]]) + 1
            cut[at[~_ends_in_white(part, at)]] = True
            edges = np.flatnonzero(cut)
            yield edges[:-1] + a, self._transitions(part, edges[:-1], edges[1:]), offsets

    def token_counts(self, column: pa.Array) -> np.ndarray:
        """Tokens of each text; null is empty. Composes the segments' state maps by a prefix sum."""
        starts, emitted, offsets = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], np.zeros(len(column) + 1, np.int64)
        for where, rows, offsets in self._read(column):
            starts.append(where)
            emitted.append(self.counts[rows])
        scan = np.concatenate(([0], np.cumsum(np.concatenate(emitted))))
        return np.diff(scan[np.searchsorted(np.concatenate(starts), offsets)])

    def token_ids(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in order, n + 1 offsets of the rows into them)."""
        ids, starts, emitted = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        offsets = np.zeros(len(column) + 1, np.int64)
        for where, rows, offsets in self._read(column):
            counts = self.counts[rows]
            begin = np.cumsum(counts) - counts
            ids.append(self.ids[np.repeat(self.first[rows] - begin, counts) + np.arange(int(counts.sum()))])
            starts.append(where)
            emitted.append(counts)
        scan = np.concatenate(([0], np.cumsum(np.concatenate(emitted))))
        return np.concatenate(ids), scan[np.searchsorted(np.concatenate(starts), offsets)]


_compiled: dict[int, Transducer] = {}


def compiled(source: str) -> Transducer:
    """The transducer of this Python process for a vocabulary file's text; kept from task to task."""
    key = hash(source)
    if key not in _compiled:
        _compiled.clear()
        _compiled[key] = Transducer(source)
    return _compiled[key]
