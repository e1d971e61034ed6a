"""Alignment of two tokenizers against whole texts read by their own libraries."""

import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from wearline.llm import alignment, queries

SCHEMA = "doc_id long, text string, groups string, _text string, copies string"


def made_up_texts():
    """Made-up texts: letters of several scripts, runs of spaces, special strings, null, empty and long ones."""
    rng = random.Random(3)
    parts = ["the", "Straße", " ", "\n", "\t", "你好", "don't", "<|endoftext|>", "é", "🙂", "12345", "...", "<0x41>", " ", "ﬁ", "x" * 90]
    texts = [" ".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(60)]
    return [*texts, *texts[:20], None, "", " ", "  ", "a ", "a  ", " a", "\n", "low▁line", "word " * 20_000, "a" * 30_000]


def by_libraries(texts):
    """(n_a, n_b, groups text, links) of every text, from its tokens' byte ranges."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    from wearline.llm.transducer import byte_symbols

    first, second = Tokenizer.from_str(queries.tokenizer_json()), SentencePieceProcessor(model_proto=queries.piece_model())
    first.encode_special_tokens = True
    symbol = byte_symbols()
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(symbol[c] for c in first.id_to_token(i)) for i in a]
        pieces = [second.id_to_piece(i) for i in b]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if not text or b"".join(bytes_a) != f" {text}".encode() or b"".join(bytes_b) != f" {text}".encode():
            yield 0, 0, "", []
            continue
        spans = []
        for parts in (bytes_a, bytes_b):
            end, found = 0, []
            for p in parts:
                found.append((end, end := end + len(p)))
            spans.append(found)
        both = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups, i, j = [], 0, 0
        for stop in both:
            i2, j2 = i, j
            while i2 < len(a) and spans[0][i2][1] <= stop:
                i2 += 1
            while j2 < len(b) and spans[1][j2][1] <= stop:
                j2 += 1
            groups.append((a[i:i2], b[j:j2], spans[0][i:i2], spans[1][j:j2]))
            i, j = i2, j2
        links = [(x, y) for ga, gb, sa, sb in groups for x, (s, e) in zip(ga, sa) for y, (t, u) in zip(gb, sb) if s < u and t < e]
        yield len(a), len(b), ";".join(",".join(map(str, g[0])) + "|" + ",".join(map(str, g[1])) for g in groups), links


def expected(texts):
    read = list(by_libraries(texts))
    documents = Counter(pair for *_, links in read for pair in set(links))
    most = {}
    for (a, _), n in documents.items():
        most[a] = max(n, most.get(a, 0))
    for i, (n_a, n_b, groups, links) in enumerate(read):
        best = sum(documents[p] == most[p[0]] for p in links)
        yield i, n_a, n_b, groups.count("|"), len(links), best, sum(documents[p] for p in links), groups


def test_alignment_equals_the_libraries(spark, monkeypatch):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "clash", "clash", "clash") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    want = sorted(expected(texts))
    got = alignment.align_documents(docs, queries.tokenizer_json(), queries.piece_model())
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    assert sorted(map(tuple, got.collect())) == want
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", 50)
    again = alignment.align_documents(docs, queries.tokenizer_json(), queries.piece_model())
    assert sorted(map(tuple, again.collect())) == want


def test_alignment_query_gives_digests(spark, tmp_path):
    texts = ["one two", None, "one two", "three"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    want = [(*row[:-1], hashlib.sha256(row[-1].encode()).hexdigest() if row[-1] else "") for row in expected(texts)]
    assert sorted(map(tuple, queries.token_alignment(spark, str(tmp_path)).collect())) == want


def test_alignment_of_nothing(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert alignment.align_documents(none, queries.tokenizer_json(), queries.piece_model(), F.upper).collect() == []
