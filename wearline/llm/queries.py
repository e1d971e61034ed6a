"""Each operator on the tables of a folder: documents, labels and embeddings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.llm import alignment, exact, hamming, mixing, near, packing, passages, scoring, sharding, tokens, toxicity

TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_json(path: str | None = None) -> str:
    """The text of a tokenizer file; by default TOKENIZER in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def piece_model(path: str | None = None) -> bytes:
    """A sentence-piece model file; by default PIECE_MODEL in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        return file.read()


def _hex_digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def remainder(doc_id: Column, n: int) -> Column:
    """crc32 of the id as text, modulo ``n``; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % n


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens and bytes of every document, and whether it exceeds 1,024 tokens."""
    return tokens.count_tokens(_documents(spark, sf_dir), tokenizer_json())


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes."""
    return sharding.assign_shards(_documents(spark, sf_dir))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs, labels = _documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = remainder(F.col("doc_id"), 3) == 1
    model = toxicity.learn(docs, labels.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten vectors nearest in sign bits to every hundredth one, among all."""
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    codes = table.select(F.col("vec_id").alias("id"), hamming.sign_code(F.col("embedding")).alias("code"))
    return hamming.nearest_codes(codes, codes.filter(F.col("id") % 100 == 0), 10)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    docs = _documents(spark, sf_dir).select("doc_id", "source", mixing.words_of(F.col("text")).alias("size"))
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def language_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unigram and mixing-model scores of every document, learned from nine tenths of them."""
    return scoring.score_documents(_documents(spark, sf_dir), remainder(F.col("doc_id"), 10) == 0)


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document its group of equal texts and the document that stays."""
    return exact.exact_duplicates(_documents(spark, sf_dir)).drop("_text")


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of documents that share 85 of 100 three-word shingles."""
    return near.near_duplicates(_documents(spark, sf_dir), width=3, percent=85).drop("_text")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every document's pieces in sequences of 1,024 tokens."""
    return packing.pack(_documents(spark, sf_dir), tokenizer_json())


def token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document, and how usual that is."""
    digest = lambda groups: F.when(groups == "", "").otherwise(_hex_digest(groups))
    aligned = alignment.align_documents(_documents(spark, sf_dir), tokenizer_json(), piece_model(), digest)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def unrepeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that every document loses because 13 of them in a row stand in an earlier one."""
    kept = passages.remove_repeated_passages(_documents(spark, sf_dir))
    return kept.select("doc_id", "n_words", "n_removed", _hex_digest(F.col("text")).alias("kept_sha256"))
