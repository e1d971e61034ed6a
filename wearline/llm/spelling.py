"""Spelling variants: rare words one letter away from a far more frequent one.

Near words are found with a bit-sliced index: for every position and letter, a set of the words that
have this letter there, one bit a word. Reading a word letter by letter, four such sets follow all
words at once: those equal so far, and those with one letter replaced, one more or one less, the last
two read at shifted positions.

Two near words share their first three letters or, since they have at least seven, their last four.
The vocabulary is dealt to buckets by both, so near words always meet and no task holds all words. A
bucket that grows too large for a task is cut into parts, and every two parts meet.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.llm.staging import small_side, staged
from wearline.llm.words import portions

LEAST_LETTERS = 7
BUCKET_WORDS = 1 << 13
PART_WORDS = 1 << 15
HELD_WORDS = 300_000
# Letters are a to z and U+00C0 to U+00FF, here in UTF-8.
RUN = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf]){%d,}" % LEAST_LETTERS)


def word_counts(docs: DataFrame) -> DataFrame:
    """word and n: runs of letters in all texts, A to Z as a to z, with at least seven letters.

    Each task counts its own texts first, in tables of bounded size. Null texts have no words.
    """

    def rows(counts: Counter) -> pa.RecordBatch:
        words = pa.array(list(counts), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in portions(batches, 0):
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                counts.update(RUN.findall((text or b"").lower()))
            if len(counts) >= HELD_WORDS:
                yield rows(counts)
                counts.clear()
        yield rows(counts)

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Index:
    """A set of words for every position and letter, as bits; the words keep their order."""

    def __init__(self, words: list[bytes]):
        self.size = np.fromiter(map(len, words), np.int64, len(words))
        longest = int(self.size.max())
        self.width = -(-len(words) // 64)
        end = np.cumsum(self.size)
        self.start, self.letters = end - self.size, np.frombuffer(b"".join(words), np.uint8)
        word = np.repeat(np.arange(len(words)), self.size)
        key = (np.arange(len(self.letters)) - self.start[word]) * 256 + self.letters
        keys, row = np.unique(key, return_inverse=True)
        self.row = np.zeros((longest + 2) * 256, np.int32)  # 0: no word has this letter there
        self.row[keys] = np.arange(1, len(keys) + 1)
        self.bits = np.zeros((len(keys) + 1, self.width), np.uint64)
        np.bitwise_or.at(self.bits, (row + 1, word >> 6), np.uint64(1) << (word & 63).astype(np.uint64))

    def mask(self, chosen: np.ndarray) -> np.ndarray:
        """The words for which ``chosen`` holds, as a set."""
        return np.packbits(np.pad(chosen, (0, self.width * 64 - len(chosen))), bitorder="little").view(np.uint64)

    def near(self, queries: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """For queries of ``size`` letters: the sets of words one letter away, and those that share the first three."""
        same = np.broadcast_to(self.mask(np.ones(len(self.size), bool)), (len(queries), self.width))
        replaced = more = less = np.zeros((len(queries), self.width), np.uint64)
        begin = same
        for i in range(size):
            letter = self.letters[self.start[queries] + i].astype(np.int64)
            here, after = self.bits[self.row[i * 256 + letter]], self.bits[self.row[(i + 1) * 256 + letter]]
            less = same | (less & self.bits[self.row[(i - 1) * 256 + letter]]) if i else same
            more = (more | same) & after
            replaced = (replaced & here) | (same & ~here)
            same = same & here
            if i == 2:
                begin = same
        equal, longer, shorter = (self.mask(self.size == size + k) for k in (0, 1, -1))
        return (replaced & equal) | ((more | same) & longer) | (less & shorter), begin


def _near_words(bucket: pd.DataFrame) -> pd.DataFrame:
    """word, n, how many words of the bucket are near, and the most frequent of them, the first in order on ties.

    Buckets of first letters count the near words that share them, buckets of last letters all others.
    """
    bucket = bucket.assign(_letters=[w.encode("latin-1") for w in bucket["word"]])
    bucket = bucket.sort_values(["n", "_letters"], ascending=[False, True], ignore_index=True)
    index, part, by_end = Index(bucket["_letters"].tolist()), bucket["_part"].to_numpy(), bool(bucket["_by_end"].iloc[0])
    two_parts = bucket["_i"].iloc[0] != bucket["_j"].iloc[0]
    of_part = {p: index.mask(part != p) for p in np.unique(part).tolist()} if two_parts else {}
    count, best = np.zeros(len(bucket), np.int64), np.full(len(bucket), -1)
    most = max(1, (1 << 16) // index.width)
    for size in np.unique(index.size).tolist():
        alike = np.flatnonzero(index.size == size)
        for queries in np.split(alike, range(most, len(alike), most)):
            found, begin = index.near(queries, size)
            found &= ~begin if by_end else begin
            if two_parts:
                found &= np.stack([of_part[p] for p in part[queries].tolist()])
            count[queries] = np.bitwise_count(found).sum(axis=1)
            any_near = np.flatnonzero(count[queries])
            word = (found[any_near] != 0).argmax(axis=1)
            bits = found[any_near, word]
            lowest = np.bitwise_count((bits & (~bits + np.uint64(1))) - np.uint64(1))
            best[queries[any_near]] = word * 64 + lowest
    has = best >= 0
    return pd.DataFrame({
        "word": bucket["word"],
        "n": bucket["n"],
        "n_near": count,
        "near_n": pd.Series(bucket["n"].to_numpy()[best]).where(has).astype("Int64"),
        "near": pd.Series(bucket["word"].to_numpy()[best]).where(has, None),
    })


def _dealt(words: DataFrame) -> DataFrame:
    """Words once for each bucket and pair of parts they belong to."""
    buckets = -(-words.count() // BUCKET_WORDS) or 1
    ends = F.array(F.substring("word", 1, 3), F.substring("word", -4, 4))
    keyed = words.select("word", "n", F.posexplode(ends).alias("_kind", "_key")).select(
        "word", "n", (F.col("_kind") == 1).alias("_by_end"), F.pmod(F.xxhash64("_key"), F.lit(buckets)).alias("_bucket")
    )
    sizes = keyed.groupBy("_by_end", "_bucket").agg(F.ceil(F.count(F.lit(1)) / PART_WORDS).cast("int").alias("_parts"))
    sizes = staged(sizes, "spelling-buckets")
    parted = keyed.join(small_side(sizes, 24), ["_by_end", "_bucket"]).withColumn("_part", F.pmod(F.xxhash64("word"), "_parts"))
    met = parted.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts").cast("long") - 1)))
    return met.select("word", "n", "_by_end", "_bucket", "_part", F.least("_part", "_other").alias("_i"), F.greatest("_part", "_other").alias("_j"))


def _roots(forms: DataFrame) -> DataFrame:
    """word and the last of the forms that follow from it; each round doubles the steps taken.

    A form is many times as frequent as its word, so chains are short and have no cycles.
    """
    links = staged(forms.filter("form is not null").select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        on = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        further = staged(links.join(on, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")), "spelling-roots")
        if further.filter("_moved").isEmpty():
            return links
        links = further.drop("_moved")


def spelling_variants(counts: DataFrame, least: int = 2, ratio: int = 10) -> DataFrame:
    """word, form, root, n, n_near and form_n of every word that occurs ``least`` times.

    Two words are near if one letter replaced, added or left out turns one into the other. A word's
    form is its most frequent near word, the first in code-point order on ties, if that is ``ratio``
    times as frequent; else null. Its root is the last word reached from form to form, or the word
    itself. ``counts`` has distinct words of at least seven letters a to z and U+00C0 to U+00FF.
    """
    words = staged(counts.filter(F.col("n") >= least).select("word", "n"), "spelling-words")
    near = _dealt(words).groupBy("_by_end", "_bucket", "_i", "_j").applyInPandas(
        _near_words, "word string, n long, n_near long, near_n long, near string"
    )
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word"))))
    found = near.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("_best"))
    is_form = -F.col("_best.less") >= F.col("n") * ratio
    forms = staged(
        found.select("word", "n", "n_near", F.when(is_form, F.col("_best.word")).alias("form"), F.when(is_form, -F.col("_best.less")).alias("form_n")),
        "spelling-forms",
    )
    return forms.join(_roots(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
