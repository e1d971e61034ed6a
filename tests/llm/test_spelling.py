"""Spelling variants against brute force."""

import random
import re
from collections import Counter

import pytest

from wearline.llm import spelling

LETTERS = "abcdéøÀ"


def one_apart(a, b):
    """Whether one replaced, added or left-out letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def variants(counts, ratio=10):
    form, near = {}, {}
    for w in counts:
        near[w] = [x for x in counts if one_apart(w, x)]
        best = min(near[w], key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best is not None and counts[best] >= ratio * counts[w] else None
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        yield w, form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] else None


def made_up_counts():
    """Made-up words in families that differ by one letter or two, at frequencies far apart, and one very long word."""
    rng = random.Random(2)
    counts = {}
    for _ in range(60):
        word = "".join(rng.choices(LETTERS, k=rng.randint(7, 11)))
        counts[word] = rng.choice([1, 50, 3000])
        for _ in range(12):
            k, c = rng.randrange(len(word)), rng.choice(LETTERS)
            changed = rng.choice([word[:k] + c + word[k + 1 :], word[:k] + word[k + 1 :], word[:k] + c + word[k:]])
            if len(changed) >= 7:
                counts.setdefault(changed, rng.choice([2, 3, 3, 40, 500]))
                word = rng.choice([word, changed])
    return counts | {"a" * 3000: 2, "a" * 2999: 30}


@pytest.mark.parametrize(("bucket", "part"), [(1 << 13, 1 << 15), (64, 10)])
def test_variants_equal_brute_force(spark, monkeypatch, bucket, part):
    monkeypatch.setattr(spelling, "BUCKET_WORDS", bucket)
    monkeypatch.setattr(spelling, "PART_WORDS", part)
    counts = made_up_counts()
    table = spark.createDataFrame([(w, n, "clash") for w, n in counts.items()], "word string, n long, form string")
    got = spelling.spelling_variants(table)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect())) == sorted(variants({w: n for w, n in counts.items() if n >= 2}))


def test_word_counts_of_whole_texts(spark):
    texts = ["Letters LETTERS letters_letters", "naïveté×÷ naïvetÉ", "shorts", None, "", "Élégance" * 9000 + " İstanbul", "straße1straßen"]
    want = Counter()
    for text in texts:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        want.update(r for r in re.findall("[a-zÀ-ÿ]+", lowered) if len(r) >= 7)
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    assert {r["word"]: r["n"] for r in spelling.word_counts(docs).collect()} == want


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []
