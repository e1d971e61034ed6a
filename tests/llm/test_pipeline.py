"""Every stage of the corpus pipeline on small made-up documents with odd rows and clashing columns."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, key string, row string, _key string, _times string, _text string, size string"
CLASH = ("k", "r", "a", "b", "c", "d")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: insults, exact and near copies, repeated rows, null ids, null and empty texts."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(3, 9))) for _ in range(500)]
    texts = [" ".join(rng.choices(words, k=rng.randint(60, 120))) for _ in range(60)]
    toxic = [f"{' '.join(rng.choices(words, k=20))}. You are a worthless zilchhead. {' '.join(rng.choices(words, k=20))}" for _ in range(30)]
    rows = [(i, t) for i, t in enumerate([*texts, *toxic, texts[0], texts[0], texts[1] + " more", None, ""])]
    rows += [rows[5], (None, texts[6] + " x"), (None, "no id " * 30)]
    made = str(tmp_path_factory.mktemp("corpus"))
    full = [(i, t, "en", rng.choice(["a", "b", None]), *CLASH) for i, t in rows]
    spark.createDataFrame(full, SCHEMA).repartition(3).write.parquet(f"{made}/documents.parquet")
    labels = [(i, 1, int(60 <= i < 90)) for i in range(90)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{made}/labels.parquet")
    return made


def stage(spark, folder, name, docs=None):
    docs = spark.read.parquet(f"{folder}/documents.parquet") if docs is None else docs
    got = dict(pipeline.STAGES)[name](spark, docs, folder)
    if name != "packing":
        assert got.columns == docs.columns
        kept = [tuple(r) for r in got.collect()]
        assert set(kept) <= {tuple(r) for r in docs.collect()}  # no column is changed, whatever its name
        return kept
    return got.collect()


def test_toxic_documents_go_and_clean_ones_stay(spark, folder):
    ids = [r[0] for r in stage(spark, folder, "toxicity")]
    assert not set(range(60, 90)) & set(ids) and set(range(60)) <= set(ids) and ids.count(None) == 2


def test_one_of_equal_texts_stays(spark, folder):
    kept = stage(spark, folder, "exact duplicates")
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    texts = [r[1] or "" for r in kept]
    assert sorted(texts) == sorted({r["text"] or "" for r in docs})
    assert 91 in [r[0] for r in kept] and 0 not in [r[0] for r in kept]


def test_one_of_near_copies_stays(spark, folder):
    ids = [r[0] for r in stage(spark, folder, "near duplicates")]
    assert 1 in ids and 92 not in ids and 0 in ids and not {90, 91} & set(ids) and set(range(7, 60)) <= set(ids)


def test_mix_takes_whole_documents(spark, folder):
    kept = stage(spark, folder, "source mix")
    assert kept and all((r[1] or "").split() for r in kept)
    distinct = spark.read.parquet(f"{folder}/documents.parquet").distinct()
    assert max(kept.count(r) for r in kept) <= 2 * distinct.count()


def test_all_stages_and_an_empty_table(spark, folder, tmp_path):
    packed = pipeline.run(spark, folder).collect()
    assert packed and all(0 < r["length"] <= 1024 for r in packed)
    empty = spark.createDataFrame([], SCHEMA)
    for name, _ in pipeline.STAGES:
        assert stage(spark, folder, name, empty) == []
