"""Severity of toxic language by cumulative-link ordinal regression.

One weight per text feature and one threshold between each pair of neighbouring grades
give the chance of every grade; the expected grade is the severity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstack.llm import hashing
from tickstack.llm.graph import saved
from tickstack.sources.tables import table_path

# Features are hashed into this many bits: words, and the words' first four bytes, which
# inflected forms share.
FEATURE_BITS = 20
STEM_BYTES = 4


@dataclass(frozen=True)
class SeverityModel:
    """Weights of hashed features and rising thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def severity(self, signal: np.ndarray) -> np.ndarray:
        """Expected grade for the summed weights ``signal``."""
        return _logistic(signal[:, None] - self.thresholds[None, :]).sum(axis=1)

    @property
    def limit(self) -> float:
        """Severity at which a text is as likely toxic (grade 1 or more) as not."""
        return float(self.severity(self.thresholds[:1])[0])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def _features(run: tuple[int, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hashed feature of every word and stem of a run of texts."""
    first, offsets, data = run
    words, counts, stems = hashing.words(offsets, data, punctuation=False, stem=STEM_BYTES)
    rows = np.repeat(np.arange(first, first + len(counts)), counts)
    return np.concatenate([rows, rows]), (np.concatenate([words, stems]) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def text_features(text: Column) -> Column:
    """Distinct hashed features of a text; none for a null or empty one."""

    @F.arrow_udf("array<int>")
    def features_of(texts: pa.Array) -> pa.Array:
        pairs = [np.zeros(0, np.int64)]
        for run in hashing.runs(texts):
            rows, features = _features(run)
            pairs.append(np.unique(rows << FEATURE_BITS | features))
        pairs = np.concatenate(pairs)
        offsets = np.searchsorted(pairs >> FEATURE_BITS, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), (pairs & (1 << FEATURE_BITS) - 1).astype(np.int32))

    return features_of(text)


def fit_thresholds(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, width: int, steps: int = 400, decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the cumulative-link model, by gradient descent (Adam).

    ``rows`` and ``columns`` name the features that each example has; ``grades`` run from 0.
    The chance of a grade up to k is logistic(threshold k - summed weights).
    """
    top = int(grades.max())
    # The first threshold, then the logarithms of the gaps, which keeps them in order.
    state = np.concatenate([np.zeros(width), [2.0], np.zeros(top - 1)])
    mean, square = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, steps + 1):
        weights, gaps = state[:width], np.exp(state[width + 1 :])
        thresholds = state[width] + np.concatenate([[0.0], np.cumsum(gaps)])
        signal = np.bincount(rows, weights[columns], len(grades))
        upper = _logistic(np.append(thresholds, np.inf)[grades] - signal)
        lower = _logistic(np.append(-np.inf, thresholds)[grades] - signal)
        chance = np.maximum(upper - lower, 1e-12)
        up, down = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_threshold = (np.bincount(grades, -up, top + 1)[:top] + np.bincount(grades, down, top + 1)[1:]) / len(grades)
        tail = np.cumsum(by_threshold[::-1])[::-1]
        slope = np.concatenate(
            [np.bincount(columns, (up - down)[rows], width) / len(grades) + decay * weights, tail[:1], tail[1:] * gaps]
        )
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        state = state - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return state[:width], state[width] + np.concatenate([[0.0], np.cumsum(np.exp(state[width + 1 :]))])


def fit(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, max_features: int = 4096, grades: int = 3) -> SeverityModel:
    """Model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    At most ``max_examples`` labelled rows are used, chosen by a hash of their id, and the
    features that toxic examples have significantly more often than others. The labels know
    no severity, so toxic examples are graded by how many of those features they have, in
    ``grades`` groups of about equal size; grade 0 is the rest. Without toxic examples the
    model finds nothing toxic.
    """
    chosen = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", (F.col("toxic") > 0).alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "toxic").limit(max_examples)
    examples = saved(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", text_features(F.col("text")).alias("features")))
    toxic, clean = (examples.where(F.col("toxic") == kind).count() for kind in (True, False))
    expected = F.lit(toxic / max(1, toxic + clean))
    having = F.col("yes") + F.col("no")
    # Log-likelihood ratio of the feature's share of toxic examples against the overall one.
    surprise = F.col("yes") * F.log(F.greatest("yes", F.lit(1)) / having / expected) + F.col("no") * F.log(F.greatest("no", F.lit(1)) / having / (1 - expected))
    best = (
        examples.select("toxic", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(F.count_if("toxic").alias("yes"), F.count_if(~F.col("toxic")).alias("no"))
        .where((F.col("yes") > having * expected) & (surprise > 12))
        .orderBy(F.desc(surprise), "feature")
        .limit(max_features)
    ) if toxic and clean else None
    features = np.sort([row["feature"] for row in best.select("feature").collect()]).astype(np.int64) if best is not None else np.zeros(0, np.int64)
    if not len(features):
        return SeverityModel(features, np.zeros(0), np.full(grades, 50.0))
    known = F.array_intersect("features", F.lit(features.tolist()).cast("array<int>"))
    table = examples.select("toxic", known.alias("features")).toArrow()
    found = table["features"].combine_chunks()
    sizes = np.diff(np.asarray(found.offsets))
    columns = np.searchsorted(features, np.asarray(found.values))
    positive = np.flatnonzero(table["toxic"].to_numpy())
    target = np.zeros(len(sizes), np.int64)
    target[positive] = 1 + np.argsort(np.argsort(sizes[positive], kind="stable")) * min(grades, len(positive)) // len(positive)
    weights, thresholds = fit_thresholds(np.repeat(np.arange(len(sizes)), sizes), columns, target, len(features))
    return SeverityModel(features, weights, thresholds)


def severity(text: Column, model: SeverityModel) -> Column:
    """Expected severity grade of a text; a null or empty text has that of no features."""

    @F.arrow_udf("double")
    def expected_grade(texts: pa.Array) -> pa.Array:
        weights = np.zeros(1 << FEATURE_BITS)
        weights[model.features] = model.weights
        signal = np.zeros(len(texts))
        for run in hashing.runs(texts):
            rows, features = _features(run)
            hit = np.flatnonzero(weights[features])
            pairs = np.unique(rows[hit] << FEATURE_BITS | features[hit])
            signal += np.bincount(pairs >> FEATURE_BITS, weights[pairs & (1 << FEATURE_BITS) - 1], len(texts))
        return pa.array(model.severity(signal))

    return expected_grade(text)


def _model(spark: SparkSession, tables_dir: str) -> SeverityModel:
    return fit(spark.read.parquet(table_path(tables_dir, "documents")), spark.read.parquet(table_path(tables_dir, "labels")))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its expected severity (0 to 3) and whether it is toxic."""
    model = _model(spark, tables_dir)
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return docs.select("doc_id", severity(F.col("text"), model).alias("severity")).withColumn("toxic", F.col("severity") >= model.limit)


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` without those that are toxic."""
    model = _model(spark, tables_dir)
    return docs.where(severity(F.col("text"), model) < model.limit)
