"""Corpus operators against brute force, round trips and held-out rows, on small made-up texts."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wearline.llm import archives, exact, hamming, mixing, near, packing, scoring, sharding, tokens, toxicity
from wearline.llm.components import components
from wearline.llm.queries import tokenizer_json
from wearline.llm.transducer import Transducer
from wearline.llm.words import word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, size string, _text string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with nulls, empty and long ones, exact and near copies, and repeated rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 8))) for _ in range(300)]
    base = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(40)]
    changed = [" ".join("new" if rng.random() < 0.02 else w for w in t.split()) for t in base for _ in range(2)]
    texts = [*base, *base[:15], *changed, None, "", " \n", "x" * 50_000, "Word " * 9_000, "don't  <|endoftext|> stop　now"]
    made = [(i, t, rng.choice(["en", None]), rng.choice(["a", "b", None]), "clash", "clash") for i, t in enumerate(texts)]
    return [*made, made[3], (None, "no id", "en", "a", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_remembered_segments_take_little_memory():
    """A worker keeps them from task to task; the words are made up for the test."""
    reader = Transducer(tokenizer_json())
    for start in range(0, 400_000, 50_000):
        reader.token_counts(pa.array([" ".join(f"w{i}" for i in range(start, start + 50_000))]))
    assert sum(table.nbytes for table in (reader.keys, reader.row, reader.counts, reader.first, reader.ids)) < 16 << 20


def test_word_hashes_agree_with_words():
    texts = ["Hello  wörld\thello", None, "", " x ", "a" * 1_200_000 + " b", "hello"]
    hashes, at = word_hashes(pa.array(texts))
    split = [(t or "").encode().lower().split() for t in texts]
    assert np.diff(at).tolist() == [len(w) for w in split]
    assert len(set(hashes.tolist())) == len({w for t in split for w in t}) and hashes[0] == hashes[2] == hashes[-1]


def test_token_counts_equal_the_library(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer_json())
    count = lambda t: len(library.encode(t or "", add_special_tokens=False).ids)
    assert tokens.count_tokens(docs, tokenizer_json()).columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    pairs = docs.select("text", tokens.token_count(F.col("text"), tokenizer_json()).alias("n")).collect()
    assert all(r["n"] == count(r["text"]) for r in pairs)


def test_shards_keep_copies_together_and_are_even(docs, rows):
    got = sharding.assign_shards(docs, 4).collect()
    assert len(got) == len(rows)
    slots, groups = defaultdict(list), defaultdict(set)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        groups[r["text_crc32"], r["size"]].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in groups.values())
    load = sharding.longest_first(np.arange(1, 400), 4)
    sums = np.bincount(load, weights=np.arange(1, 400))
    assert sums.max() - sums.min() <= 2


def test_exact_duplicates(docs, rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r[1] or ""].append(r[0])
    want = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        want.update((i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids)
    got = exact.exact_duplicates(docs).collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got) == want
    assert sum(r["kept"] for r in got) == len(groups)


@pytest.mark.parametrize("n", [0, 1, 1000])
def test_golomb_round_trip(n):
    values = np.sort(np.random.default_rng(n).choice(1 << 24, n, replace=False)).astype(np.uint64)
    assert (exact.golomb_decode(exact.golomb_encode(values, 1 << 24)) == values).all()


def test_near_duplicates_equal_brute_force(docs, rows):
    known = [r for r in rows if r[0] is not None]
    sets = []
    for r in known:
        w = (r[1] or "").encode().lower().split()
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    root = {r[0]: r[0] for r in known}
    for _ in known:
        for a, x in zip(known, sets):
            for b, y in zip(known, sets):
                if x and y and root[a[0]] > root[b[0]] and 100 * len(x & y) >= 80 * len(x | y):
                    root[a[0]] = root[b[0]]
        if all(root[root[i]] == root[i] for i in root):
            break
    got = near.near_duplicates(docs.filter("doc_id is not null")).collect()
    assert Counter((r["doc_id"], r["component_id"]) for r in got) == Counter((r[0], root[r[0]]) for r in known)


def test_components_of_a_path_and_a_star(spark):
    links = [(k, k + 1) for k in range(10, 30)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {k: 10 for k in range(10, 31)} | {k: 100 for k in range(100, 140)}


def test_mix_meets_targets_with_whole_documents(docs, rows):
    sized = docs.select("doc_id", "source", mixing.words_of(F.col("text")).alias("size"))
    got = mixing.mix_sources(sized).collect()
    assert len(got) == len(rows) and all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in got)
    for source in ("a", "b", None):
        own = [r for r in got if r["source"] == source]
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        rest = round(own[0]["target"]) % own[0]["source_size"]
        sums = {0}
        for r in own:
            sums |= {s + r["size"] for s in sums}
        assert sum(r["taken"] for r in own) % own[0]["source_size"] == max(s for s in sums if s <= rest)
    assert mixing.targets([100, 10, 50], [3, 1, 2], 1.5, 2) == [132, 20, 88]


def test_packing_places_every_token_once(docs):
    got = packing.pack(docs, tokenizer_json()).collect()
    bins = defaultdict(list)
    for r in got:
        bins[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in bins.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024
    counts = {n: 50 for n in range(1, 1025)}
    plan = packing.plan_sequences(counts)
    assert sum((Counter({n: c.count(n) * t for n in c}) for c, t in plan), Counter()) == counts
    assert sum(t for _, t in plan) <= 1.02 * sum(n * c for n, c in counts.items()) / 1024


def test_nearest_codes_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    made = [bytes(rng.integers(0, 256, 4, dtype=np.uint8)) for _ in range(200)]
    table = [(i, made[i % 150] if i < 300 else made[0]) for i in range(400)] + [(None, made[1]), (900, None)]
    codes = spark.createDataFrame([(i, bytearray(c) if c else None) for i, c in table], "id long, code binary")
    got = hamming.nearest_codes(codes, codes.filter("id % 50 = 0"), 5).collect()
    held = [(i, int.from_bytes(c)) for i, c in table if i is not None and c]
    for q, code in held:
        if q % 50 == 0:
            want = sorted(((code ^ c).bit_count(), i) for i, c in held if i != q)[:5]
            assert [(r["distance"], r["id"]) for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q] == want


def test_grammar_reads_clauses():
    find = toxicity.Grammar(["idiot"]).findings
    name = lambda text: {n for n, k in zip(toxicity.FINDINGS, find(text)) if k}
    assert name("You are an Idiot.") == {"insult_at_target"} and name("What an idiot") == {"insult"}
    assert name("That is not an idiot.") == {"negated"} and name("You left. Somebody said idiot") == {"reported"}
    assert name("I will hurt you") == {"threat"} and not name(None) and not name("unidiotic")


def test_one_near_copy_stays_without_ids_or_with_repeated_ones(spark):
    """Two made-up texts in copies that differ in the last word: without ids, and all with one id."""
    texts = [[" ".join(f"{a}{k}" for k in range(60)) + f" end{n}" for n in range(3)] for a in "xy"]
    made = [(None, t) for t in texts[0]] + [(4, t) for t in texts[1]]
    got = near.near_duplicates(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["kept"]) for r in got) == [(i, k) for i in (0, 4) for k in (False, False, True)]


def test_toxicity_on_held_out_rows(spark):
    """Insults here are made-up words; clean texts hold none."""
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    text = lambda bad: " ".join([*rng.choices(words, k=30), *(["zorgen" + rng.choice("abc")] if bad else []), *rng.choices(words, k=9)])
    docs = spark.createDataFrame([(i, text(i % 4 == 0)) for i in range(800)] + [(800, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(500)] + [(501, None)], "doc_id long, toxic int")
    scores = dict(docs.select("doc_id", toxicity.toxicity(F.col("text"), toxicity.learn(docs, labels))).collect())
    assert all((scores[i] >= toxicity.THRESHOLD) == (i % 4 == 0) for i in range(500, 801) if i != 800) and scores[800] < 0.5


def test_long_clauses_are_read_from_their_start():
    """The insult is a made-up word; it is meant for somebody named 4,000 letters before."""
    found = toxicity.Grammar(["zorgen"]).findings("they left. you " + "and so on " * 400 + "zorgen. zorgen")
    assert dict(zip(toxicity.FINDINGS, found)) == dict.fromkeys(toxicity.FINDINGS, 0) | {"insult_at_target": 1, "insult": 1}


def test_language_scores(docs, rows):
    got = scoring.score_documents(docs, F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False))).collect()
    held = lambda r: r[0] is not None and r[0] % 5 == 0
    counts = Counter(w for r in rows if not held(r) for w in [*(r[1] or "").encode().lower().split(), None])
    total = sum(counts.values())
    below = total + 0.1 * (len(counts) + 1)
    want = []
    for r in rows:
        seen = [counts[w] for w in [*(r[1] or "").encode().lower().split(), None]]
        want.append((r[0] or -1, len(seen), sum(c > 0 for c in seen), sum(np.log10((c + 0.1) / below) for c in seen)))
    mine = sorted((r["doc_id"] or -1, r["n_tokens"], r["n_known"], r["base_score"]) for r in got)
    assert np.allclose(np.array(mine), np.array(sorted(want)))
    assert all(r["score"] < 0 and r["train_tokens"] == total for r in got)
    coded = sorted((r[0] or -1, len((r[1] or "").encode())) for r in rows)
    rates = sorted((r["doc_id"] or -1, -r["score"] * np.log2(10) / r["bits_per_byte"] - 1) for r in got)
    assert np.allclose(np.array(rates), np.array(coded))


def test_language_scores_do_not_depend_on_which_words_every_task_holds(docs, monkeypatch):
    """Words that are looked up by the join tell as much about the kind of text as the frequent ones."""
    held = F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False))
    scores = lambda: sorted((r["doc_id"] or -1, r["n_known"], r["base_score"], r["score"]) for r in scoring.score_documents(docs, held).collect())
    all_frequent = scores()
    monkeypatch.setattr(scoring, "FREQUENT_WORDS", 20)
    assert np.allclose(np.array(all_frequent), np.array(scores()), rtol=1e-5)


def _vocabulary(seed=3):
    """Made-up words, some longer than a row of letters, and their counts, sorted with their closing blank."""
    rng = random.Random(seed)
    words = {"".join(rng.choices("abcdef\x01é", k=rng.randint(1, 9))) for _ in range(3000)} | {"a" * n for n in (63, 64, 65, 200)} | {""}
    return [(w, rng.randint(0, 5)) for w in sorted((w.encode() for w in words), key=lambda w: w + b" ")]


def test_spelling_counts_every_beginning_exactly():
    """However the sorted words are cut into groups, each sees the counts of its beginnings in all of them."""
    made = _vocabulary()
    flat = np.zeros((scoring.ALL_SLOTS, 512))

    def odds(cuts):
        tables = []
        for g, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            words, counts = zip(*made[a:b])
            tables.append(pa.table({"_group": [g] * (b - a), "_sorted": [w + b" " for w in words], "_word": words, "_count": counts}))
        edges = [e for t in tables for e in scoring._group_edges(t).to_pylist()]
        everywhere = Counter()
        for e in edges:
            everywhere[e["_node"]] += e["_here"]
        found = defaultdict(list)
        for g, table in enumerate(tables):
            mine = [e | {"_beyond": everywhere[e["_node"]] - e["_here"]} for e in edges if e["_group"] == g]
            bits = scoring.predictions(table["_word"].combine_chunks(), table["_count"].to_numpy(), scoring._beyond(pa.Table.from_pylist(mine)), flat)
            for word, value, _ in bits:
                for w, v in zip(word, value[:, :, -1]):
                    found[cuts[g] + w].append(v)
        return found

    whole = odds([0, len(made)])
    for cuts in ([0, 1, 2, 700, 701, 1500, len(made)], [0, 1000, len(made)]):
        parts = odds(cuts)
        assert all(np.allclose(whole[w], parts[w]) for w in range(len(made)))
    # The first bit after "a" by brute force, with the half counts that stand for an unseen context.
    at = next(k for k, (w, _) in enumerate(made) if w[:1] == b"a" and len(w) > 1)
    bit = made[at][0][1] >> 7
    after = [((w + b" ")[1] >> 7, n) for w, n in made if w[:1] == b"a"]
    same, other = (sum(n for b, n in after if (b == bit) == equal) for equal in (True, False))
    assert np.isclose(whole[at][1][0], np.log((same + 0.1) / (other + 0.1)), atol=1e-3)


def test_spelled_words_are_probabilities_in_any_grouping(spark, monkeypatch):
    made = [(k, bytearray(w), n) for k, (w, n) in enumerate(_vocabulary())]
    vocabulary = spark.createDataFrame(made, "_key long, _word binary, _count long")
    scores = lambda: np.array([r["_spelled"] for r in scoring.spelled_words(vocabulary).orderBy("_key").collect()])
    one = scores()
    monkeypatch.setattr(scoring, "GROUP_WORDS", 700)
    several = scores()
    assert all(len(s) == len(made) and s.max() < 0 and (10 ** s).sum() <= 1 + 1e-6 for s in (one, several))
    # Weights are learned within each group and averaged, so they differ a little.
    assert np.abs(one - several).mean() < 0.2


def test_echoes_know_only_what_was_read():
    rng = np.random.default_rng(4)
    texts = [rng.integers(2, 30, n).astype(np.uint64) for n in (0, 1, 2, 400, 0, 90)]
    at = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
    hit, cost = scoring.echoes(np.concatenate(texts), at)
    assert (cost <= 0).all() and len(hit) == at[-1]
    for k, text in enumerate(texts):
        alone, own = scoring.echoes(text, np.array([0, len(text)]))
        assert np.array_equal(alone, hit[at[k] : at[k + 1]]) and np.isclose(own[0], cost[k])
        begun, _ = scoring.echoes(text[: len(text) // 2], np.array([0, len(text) // 2]))
        assert np.array_equal(begun, alone[: len(text) // 2])
    want, last = [], [{}, {}]
    for i, word in enumerate(texts[3].tolist()):
        one, two = (texts[3][i - 1] if i else 0), (texts[3][i - 2] if i > 1 else 1)
        want.append(last[1].get((one, two), last[0].get(one)) == word)
        last[0][one] = last[1][one, two] = word
    assert hit[at[3] : at[4]].tolist() == want
    passage = np.arange(2, 402, dtype=np.uint64)
    repeated, cost = scoring.echoes(np.tile(passage, 3), np.array([0, 1200]))
    assert not repeated[:401].any() and repeated[401:800].all() and repeated[801:].all() and cost[0] > -20


def test_language_scores_depend_on_the_order_of_words(spark):
    """Made-up texts of equal words: in one they repeat in order, in the other they are shuffled."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(60)]
    shuffled = words * 5
    rng.shuffle(shuffled)
    rows = [(0, " ".join(words * 5), "en"), (1, " ".join(shuffled), "en"), *((k, " ".join(rng.choices(words, k=50)), "en") for k in range(2, 40))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in scoring.score_documents(docs, F.col("doc_id") < 2).collect()}
    assert np.isclose(got[0]["base_score"], got[1]["base_score"])
    assert got[0]["score"] > got[1]["score"] + 100 and got[0]["bits_per_byte"] < got[1]["bits_per_byte"] / 1.5


def test_offsets_when_one_id_or_none_has_most_pages(spark):
    page = F.when(F.col("id") % 3 == 0, F.col("id")).when(F.col("id") % 3 == 1, 7)
    pages = spark.range(2000).select(page.alias("page_id"), F.lit("http://a.example/").alias("url"), F.col("id").cast("string").alias("html"))
    got = archives.archived(pages)
    at = defaultdict(int)
    for r in sorted(got.collect(), key=lambda r: (r["archive"], r["page_id"] or 0, r["digest"])):
        assert r["offset"] == at[r["archive"]]
        at[r["archive"]] += r["length"]
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    over_records = [line for line in plan.splitlines() if "Window [" in line and "digest" in line]
    assert len(over_records) == 1 and "_part" in over_records[0]


def test_audit_finds_exactly_the_damage(spark):
    pages = spark.range(3000).select(F.col("id").alias("page_id"), F.lit("http://a.example/").alias("url"), F.repeat(F.lit("é"), (F.col("id") % 900).cast("int")).alias("html"))
    primary = archives.archived(pages)
    replica = primary.withColumn("digest", F.when(F.col("page_id") == 7, "bad").otherwise(F.col("digest"))).filter("page_id != 2500")
    got = archives.audit(primary, replica).select("page_id", "problem").collect()
    assert sorted(map(tuple, got)) == [(7, "corrupt"), (2500, "missing")]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    sized = none.select("doc_id", "source", mixing.words_of(F.col("text")).alias("size"))
    held = F.lit(False)
    results = [exact.exact_duplicates(none), near.near_duplicates(none), sharding.assign_shards(none), mixing.mix_sources(sized),
               packing.pack(none, tokenizer_json()), scoring.score_documents(none, held)]
    assert all(r.count() == 0 for r in results)
