"""Clean a corpus step by step and turn it into tokens.

Each stage works on all that the one before it kept: toxic documents go, repeated lines go,
one document of each group of near-duplicates stays, documents with benchmark items go, and
the rest is encoded. Every stage is written as Parquet before the next one reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tickstack.llm.bpe import tokenized
from tickstack.llm.decontamination import without_leaks
from tickstack.llm.line_dedup import without_repeated_lines
from tickstack.llm.simhash import without_similar
from tickstack.llm.toxicity import without_toxic
from tickstack.session import shared_dir
from tickstack.sources.tables import table_path

STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("simhash_near_dedup", without_similar),
    ("benchmark_decontamination", without_leaks),
    ("bpe_encoding", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the last one's rows."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
