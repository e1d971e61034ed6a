"""From raw documents to packed training sequences, in stages that each read and return a table.

A null text counts as empty, a null id as an id of its own, and an empty table stays empty. Columns
beyond those a stage reads pass through it, whatever their names; only packing returns its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.llm import exact, mixing, near, packing, toxicity
from wearline.llm.queries import tokenizer_json
from wearline.llm.staging import small_side, staged


def _keyed(docs: DataFrame) -> DataFrame:
    """``key``, a hash of a document's id and text, and ``row``, all its columns.

    Kept whole in ``row``, the columns cannot clash with names used here. Rows that repeat both id and
    text have one key and are interchangeable.
    """
    key = F.xxhash64(F.col("doc_id").cast("long"), F.xxhash64(F.coalesce("text", F.lit(""))))
    return docs.select(key.alias("key"), F.struct("*").alias("row"))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows named by doc_id and text hash."""
    keys = staged(dropped.select(F.xxhash64("doc_id", "_text").alias("key")).distinct(), "dropped-rows")
    return _keyed(docs).join(small_side(keys, 16), "key", "left_anti").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity grammar does not reject; it learns from the labelled ones."""
    model = toxicity.learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.filter(toxicity.toxicity(F.col("text"), model) < toxicity.THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, that with the largest doc_id.

    Rows that repeat both id and text become one; which of their other columns stay is open.
    """
    found = staged(exact.exact_duplicates(docs), "exact-copies")
    single = _without(docs, found.filter(~F.col("doc_id").eqNullSafe(F.col("keep_id"))))
    again = found.filter(~F.col("kept") & F.col("doc_id").eqNullSafe(F.col("keep_id")))
    if again.isEmpty():
        return single
    keys = staged(again.select(F.xxhash64("doc_id", "_text").alias("key")).distinct(), "repeated-rows")
    marked = _keyed(single)
    repeated = marked.join(small_side(keys, 16), "key", "left_semi").dropDuplicates(["key"])
    return marked.join(small_side(keys, 16), "key", "left_anti").unionByName(repeated).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each component of near duplicates, that with the least doc_id."""
    return _without(docs, near.near_duplicates(docs).filter(~F.col("kept")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; those without words are not taken."""
    keyed = _keyed(docs)
    size = mixing.words_of(F.col("row.text")).alias("size")
    taken = mixing.mix_sources(keyed.select("row.doc_id", "row.source", size, F.col("key").alias("_key"))).filter("taken > 0")
    times = taken.groupBy(F.col("_key").alias("key")).agg(F.max(F.col("taken") / F.col("size")).cast("int").alias("times"))
    chosen = keyed.join(small_side(staged(times, "mix-times"), 20), "key")
    return chosen.select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its place in sequences of 1,024 tokens."""
    return packing.pack(docs, tokenizer_json())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents of a folder; each one's result is written and read by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), "stage")
    return docs
