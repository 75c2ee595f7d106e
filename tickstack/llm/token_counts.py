"""Token counts of whole documents, without storing or moving any token.

Each task looks words up in two tiers: a broadcast table of the frequent words' token
counts, then a cache of its own, which encodes a word on first sight.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstack.llm.words import encode, encoded_words, frequent_words, load, split, tokenizer_file
from tickstack.sources.tables import table_path

# Words in the broadcast table, and at most in a worker's cache.
FREQUENT_WORDS = 100_000
CACHED_WORDS = 500_000


class Lengths(dict):
    """Token counts of words by word, encoding those that are missing."""

    def __init__(self, frequent: dict[str, int], definition: str):
        super().__init__(frequent)
        self.frequent, self.tokenizer = frequent, load(definition)

    def __missing__(self, word: str) -> int:
        if len(self) >= len(self.frequent) + CACHED_WORDS:
            self.clear()
            self.update(self.frequent)
        self[word] = length = len(encode(self.tokenizer, word))
        return length


# The worker's table, kept from task to task: the key says which job it belongs to.
_lengths: dict[str, Lengths] = {}


def token_count(text: Column, frequent: dict[str, int], definition: str, job: str) -> Column:
    """Number of tokens of a text; 0 for a null one. ``job`` names the frequent words' table."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        if job not in _lengths:
            _lengths.clear()
            _lengths[job] = Lengths(frequent, definition)
        length = _lengths[job].__getitem__
        return pa.array([sum(map(length, split(text.as_py()))) for text in texts], pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, definition: str, limit: int = 2048) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) of every
    row of ``docs`` (doc_id, text); a null text counts as empty. The tokenizer is given as
    the content of its JSON file."""
    table = {word: len(ids) for word, ids in encoded_words(frequent_words(docs, FREQUENT_WORDS), definition).items()}
    job = f"{docs.sparkSession.sparkContext.applicationId}-{id(table)}-{hash(definition)}"
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), table, definition, job).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, and which have more than 2,048 tokens."""
    return count_tokens(spark.read.parquet(table_path(tables_dir, "documents")), tokenizer_file())
