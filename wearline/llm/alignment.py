"""How the tokens of two tokenizers correspond, over every text of a corpus.

Equal texts are tokenized and aligned once: the documents are shuffled by their full text, and what
is counted over the corpus is weighted by how many documents hold the text. The measures are then
joined back to all documents.

The first tokenizer is a byte-level BPE vocabulary, the second a sentence-piece model. Neither joins
a visible character to a space that follows it, so both end a token there. These positions cut a text
into segments whose alignments are independent, and each distinct segment is aligned once in a task.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.llm.staging import staged
from wearline.llm.transducer import SPLIT, byte_symbols
from wearline.llm.words import portions

SEGMENT = re.compile(r" [^ ]*(?:(?<=\s) [^ ]*)*")
MOST_SEGMENTS = 500_000
# A link is one number: the first token's id times this, plus the second token's id.
PIECES = 1 << 15
# The table of linked pairs is broadcast in parts of at most so many rows.
BROADCAST_PAIRS = 4_000_000

Segment = tuple[str | None, bytes, int, int]


class Aligner:
    """Aligned tokens of texts; remembers the segments it has met, up to ``MOST_SEGMENTS``."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        spec, symbol = json.loads(tokenizer_json), byte_symbols()
        special = {t["content"] for t in spec["added_tokens"]}
        vocab = {bytes(symbol[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.first = tiktoken.Encoding("first", pat_str=SPLIT, mergeable_ranks=vocab, special_tokens={})
        self.first_size = {i: len(t) for t, i in vocab.items()}
        self.second = SentencePieceProcessor(model_proto=piece_model)
        n = self.second.get_piece_size()
        if n > PIECES or (max(vocab.values()) + 1) * PIECES > 1 << 31:
            raise ValueError("a pair of ids must fit into 31 bits")
        self.second_bytes = [self._piece_bytes(i) for i in range(n)]
        self.blank = self.second.piece_to_id("▁")
        self.known: dict[str, Segment] = {}

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()

    def _align(self, segment: str) -> Segment:
        """(groups as text, links, tokens of the first, tokens of the second); groups are None if the
        second tokenizer does not give the segment back byte for byte."""
        a = self.first.encode_ordinary(segment)
        b = self.second.encode(segment[1:]) if len(segment) > 1 else [self.blank]  # the model puts a space first
        if b"".join([self.second_bytes[i] for i in b]) != segment.encode():
            return None, b"", 0, 0
        groups, links = [], []
        i = j = from_i = from_j = end_a = end_b = 0
        while i < len(a):
            links.append(a[i] * PIECES + b[j])
            stop_a, stop_b = end_a + self.first_size[a[i]], end_b + len(self.second_bytes[b[j]])
            if stop_a <= stop_b:
                i, end_a = i + 1, stop_a
            if stop_b <= stop_a:
                j, end_b = j + 1, stop_b
            if stop_a == stop_b:
                groups.append(",".join(map(str, a[from_i:i])) + "|" + ",".join(map(str, b[from_j:j])))
                from_i, from_j = i, j
        return ";".join(groups), np.array(links, np.int32).tobytes(), len(a), len(b)

    def _learn(self, segment: str) -> Segment:
        made = self._align(segment)
        if len(segment) <= 64:
            if len(self.known) >= MOST_SEGMENTS:
                self.known.clear()
            self.known[segment] = made
        return made

    def read(self, text: str) -> tuple[str, bytes, int, int]:
        """Like :meth:`_align` for a whole text with a space before it; without tokens if empty or not given back."""
        get, learn = self.known.get, self._learn
        found = [get(s) or learn(s) for s in SEGMENT.findall(" " + text)] if text else []
        groups = [f[0] for f in found]
        if not found or None in groups:
            return "", b"", 0, 0
        return ";".join(groups), b"".join([f[1] for f in found]), sum([f[2] for f in found]), sum([f[3] for f in found])


_aligners: dict[int, Aligner] = {}


def _aligner(tokenizer_json: str, piece_model: bytes) -> Aligner:
    key = hash((tokenizer_json, piece_model))
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(tokenizer_json, piece_model)
    return _aligners[key]


def aligned_texts(
    docs: DataFrame, tokenizer_json: str, piece_model: bytes, keep: Callable[[Column], Column] = lambda groups: groups
) -> DataFrame:
    """One row per distinct text: its digest ``_text``, copies, n_a, n_b, n_groups, groups and links.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: ids of both tokenizers between positions where both end a
    token; ``keep`` says what to store of it. ``links`` holds one number per pair of overlapping
    tokens. A null text is empty; empty texts, and texts that a tokenizer does not give back byte for
    byte after a leading space, have no tokens.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(tokenizer_json, piece_model)
        for batch in portions(batches, 2, 1 << 20):
            read = [aligner.read(t) for t in batch.column(2).to_pylist()]
            at = np.concatenate(([0], np.cumsum([len(r[1]) // 4 for r in read]))).astype(np.int32)
            links = pa.ListArray.from_arrays(pa.array(at), pa.array(np.frombuffer(b"".join([r[1] for r in read]), np.int32)))
            counts = [pa.array([r[k] for r in read], pa.int64()) for k in (2, 3)]
            groups = pa.array([r[0].count("|") for r in read], pa.int64())
            columns = [batch.column(0), batch.column(1), *counts, groups, pa.array([r[0] for r in read], pa.string()), links]
            yield pa.RecordBatch.from_arrays(columns, ["_text", "copies", "n_a", "n_b", "n_groups", "groups", "links"])

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text")).groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    schema = "_text binary, copies long, n_a long, n_b long, n_groups long, groups string, links array<int>"
    aligned = texts.select(_digest("text"), "copies", "text").mapInArrow(align, schema)
    return staged(aligned.withColumn("groups", keep(F.col("groups"))), "aligned-texts")


def _digest(text: Column | str) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)).alias("_text")


def pair_counts(texts: DataFrame) -> DataFrame:
    """Every pair of linked ids: a_id, b_id, the documents that link them, and whether none of the
    first id's other pairs has more."""
    held = texts.select("copies", F.explode(F.array_distinct("links")).alias("pair"))
    counted = held.groupBy("pair").agg(F.sum("copies").alias("documents"))
    pairs = staged(counted.withColumns({"a_id": F.shiftright("pair", 15), "b_id": F.col("pair").bitwiseAND(PIECES - 1)}), "linked-pairs")
    most = pairs.groupBy("a_id").agg(F.max("documents").alias("_most"))
    return pairs.join(most, "a_id").select("pair", "a_id", "b_id", "documents", (F.col("documents") == F.col("_most")).alias("best"))


def align_documents(
    docs: DataFrame, tokenizer_json: str, piece_model: bytes, keep: Callable[[Column], Column] = lambda groups: groups
) -> DataFrame:
    """The alignment of every document with its measures; repeated rows come out as often as they come in.

    n_best counts the links whose pair is the most widespread one of its first id, count_sum adds up
    the links' document counts. The linked pairs are bounded by the two vocabularies, not by the
    corpus; they are broadcast in parts, so the links themselves are never shuffled.
    """
    texts = aligned_texts(docs, tokenizer_json, piece_model, keep)
    pairs = staged(pair_counts(texts).select("pair", "a_id", "documents", "best"), "pair-counts")
    parts = max(1, -(-pairs.count() // BROADCAST_PAIRS))
    links = texts.select("_text", F.explode("links").alias("pair"))
    measured = None
    for part in range(parts):
        some = F.broadcast(pairs.filter(F.col("a_id") % parts == part).select("pair", "documents", "best"))
        sums = links.join(some, "pair").groupBy("_text").agg(F.sum("documents").alias("count_sum"), F.count_if("best").alias("n_best"))
        measured = sums if measured is None else measured.unionByName(sums)
    if parts > 1:
        measured = measured.groupBy("_text").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    per_text = texts.select("_text", "n_a", "n_b", "n_groups", F.size("links").cast("long").alias("n_links"), "groups")
    per_text = staged(per_text.join(measured, "_text", "left"), "text-measures")
    none = F.lit(0).cast("long")
    return docs.select(F.col("doc_id").cast("long"), _digest("text")).join(per_text, "_text").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"), "groups",
    )
