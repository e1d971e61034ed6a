"""Token counts of whole documents."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.llm.transducer import compiled

TOKEN_LIMIT = 1024


def token_count(text: Column, tokenizer_json: str) -> Column:
    """Tokens of a text under the vocabulary whose JSON text is given; null counts as empty."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(compiled(tokenizer_json).token_counts(texts))

    return count(text)


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of every row, repeated rows included.

    Begin, end and added tokens are not counted; the strings of special tokens inside a text count
    as one token each. A null text is empty. No shuffle: each text is read once where it lies.
    """
    tokens = token_count(F.col("text"), tokenizer_json)
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
