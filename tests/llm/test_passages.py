"""Removal of repeated passages against brute force."""

import hashlib
import random
import re

import pytest

from wearline.llm import passages, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_windows(rows, width):
    """(doc_id, words, words removed, kept text) of every row, from all windows in a dictionary."""
    last = float("inf")
    split = [(i, last if i is None else i, WORD.findall(t or "")) for i, t in rows]
    earliest = {}
    for _, order, words in split:
        for k in range(len(words) - width + 1):
            window = tuple(words[k : k + width])
            earliest[window] = min(order, earliest.get(window, last))
    for i, order, words in split:
        gone = set()
        for k in range(len(words) - width + 1):
            if earliest[tuple(words[k : k + width])] < order:
                gone.update(range(k, k + width))
        yield i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)


def made_up_rows():
    """Made-up texts that share passages, with copies, repeated ids, a missing id, null, empty and long ones."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcAé", k=rng.randint(1, 5))) for _ in range(400)]
    shared = [rng.choices(words, k=rng.randint(8, 40)) for _ in range(12)]
    texts = []
    for _ in range(120):
        parts = [rng.choices(words, k=rng.randint(0, 60)), rng.choice(shared), rng.choices(words, k=rng.randint(0, 30))]
        texts.append(rng.choice([" ", "\n", " \t "]).join(w for p in parts for w in p))
    texts += [*texts[:10], None, "", "  ", "same " * 40, "same " * 13, "same " * 12, "long " + " ".join(rng.choices(words, k=60_000))]
    rows = [(i, t) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return [*rows, rows[0], (rows[1][0], rows[2][1]), (None, rows[3][1]), (None, "only here " * 20), (None, "only here " * 20)]


@pytest.mark.parametrize(("width", "slice_cells"), [(13, 1 << 22), (5, 1 << 12)])
def test_removal_equals_brute_force(spark, monkeypatch, width, slice_cells):
    monkeypatch.setattr(passages, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(passages, "SLICE", slice_cells)
    rows = made_up_rows()
    schema = "doc_id long, text string, _block string, n_words string"
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], schema).repartition(4)
    got = passages.remove_repeated_passages(docs, width)
    assert got.columns == ["doc_id", "n_words", "n_removed", "text"]
    order = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted(map(tuple, got.collect()), key=order) == sorted(by_windows(rows, width), key=order)


def test_removal_query_gives_digests(spark, tmp_path):
    rows = [(i, t) for i, t in made_up_rows()[:60] if i is not None]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    want = sorted((i, n, gone, hashlib.sha256(t.encode()).hexdigest()) for i, n, gone, t in by_windows(rows, 13))
    assert sorted(map(tuple, queries.unrepeated_passages(spark, str(tmp_path)).collect())) == want


def test_nothing_to_remove_from(spark):
    assert passages.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
