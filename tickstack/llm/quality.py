"""Sample good documents by importance resampling.

Two models of hashed word n-grams describe the target text (examples of good quality) and
the raw text (all documents). A document's importance is how much more likely the first
makes it; documents are drawn without replacement in proportion to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstack.llm import hashing
from tickstack.llm.graph import saved
from tickstack.sources.tables import table_path

BUCKET_BITS = 14


def _buckets(run: tuple[int, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every word and pair of neighbouring words of a run."""
    first, offsets, data = run
    words, counts = hashing.words(offsets, data)
    rows = np.repeat(np.arange(first, first + len(counts)), counts)
    pairs = hashing.mixed(words[:-1] * np.uint64(3) + words[1:])[rows[:-1] == rows[1:]]
    grams = np.concatenate([words, pairs]) >> np.uint64(64 - BUCKET_BITS)
    return np.concatenate([rows, rows[:-1][rows[:-1] == rows[1:]]]), grams.astype(np.int64)


def gram_counts(docs: DataFrame) -> DataFrame:
    """Columns ``bucket``, ``raw`` and ``target``: n-grams of all texts, and of those with
    ``good``. Each task sums up its own texts first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            good = batch.column("good").to_numpy(zero_copy_only=False)
            for run in hashing.runs(batch.column("text")):
                rows, buckets = _buckets(run)
                raw += np.bincount(buckets, minlength=len(raw))
                target += np.bincount(buckets[good[rows]], minlength=len(raw))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(raw))), pa.array(raw), pa.array(target)], ["bucket", "raw", "target"])

    counts = docs.select("text", "good").mapInArrow(count, "bucket long, raw long, target long")
    return counts.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))


def log_ratios(counts: DataFrame) -> np.ndarray:
    """Per bucket, the logarithm of its share of the target text over that of the raw text."""
    raw, target = np.ones((2, 1 << BUCKET_BITS))
    for row in counts.collect():
        raw[row["bucket"]] += row["raw"]
        target[row["bucket"]] += row["target"]
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def importance(text: Column, ratios: np.ndarray) -> Column:
    """Logarithm of a text's importance weight; 0 for a null or empty text."""

    @F.arrow_udf("double")
    def log_weight(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts))
        for run in hashing.runs(texts):
            rows, buckets = _buckets(run)
            out += np.bincount(rows, ratios[buckets], len(texts))
        return pa.array(out)

    return log_weight(text)


def nth_largest(df: DataFrame, column: str, n: int) -> float | None:
    """The ``n``-th largest value of a double column, or the smallest if there are fewer.

    Values are counted in 1,024 intervals; the one that holds the value sought is divided
    again, until it holds a single value. The driver sees the counts only.
    """
    low, high = df.agg(F.min(column), F.max(column)).first()
    while low is not None and low < high:
        part = df.where(F.col(column).between(low, high))
        slot = F.least(F.lit(1023), F.floor((F.col(column) - low) / (high - low) * 1024))
        slots = part.groupBy(slot.alias("slot")).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for row in sorted(slots.collect(), key=lambda row: -row["slot"]):
            low, high = row["low"], row["high"]
            if n <= row["n"]:
                break
            n -= row["n"]
        else:
            return low
    return low


def resample(docs: DataFrame, labels: DataFrame, share: float | None = None, max_examples: int = 20_000) -> DataFrame:
    """A sample of ``docs`` (doc_id, text): doc_id, log_weight and draw (weight plus noise).

    ``labels`` has doc_id and quality (0 or 1); at most ``max_examples`` good ones, chosen by
    a hash of their id, make up the target text. Gumbel noise is added to each weight's
    logarithm and the largest sums are kept: ``share`` of all rows, by default the share of
    good rows among all labels. The noise follows from the id, so a repeated run draws the
    same sample; rows that tie at the limit are all kept.
    """
    if share is None:
        share = labels.agg(F.avg(F.when(F.col("quality") > 0, 1.0).when(F.col("quality").isNotNull(), 0.0))).first()[0] or 0.0
    good = labels.where("quality > 0 AND doc_id IS NOT NULL").select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(max_examples)
    marked = docs.select("doc_id", "text").join(F.broadcast(good.withColumn("good", F.lit(True))), "doc_id", "left")
    ratios = log_ratios(gram_counts(marked.select("text", F.coalesce("good", F.lit(False)).alias("good"))))
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("draw")), 11) + 0.5) / F.lit(float(1 << 53))
    weighed = docs.select("doc_id", importance(F.col("text"), ratios).alias("log_weight"))
    drawn = saved(weighed.withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform))))
    wanted = round(share * drawn.count())
    limit = nth_largest(drawn, "draw", wanted) if wanted else None
    return drawn.where(F.col("draw") >= F.lit(limit).cast("double"))


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sampled documents: as large a share of all as the labels call good."""
    return resample(spark.read.parquet(table_path(tables_dir, "documents")), spark.read.parquet(table_path(tables_dir, "labels")))
