"""Find documents that contain items of a benchmark.

The test items are indexed by their words. Every passage of every document is a query to
that index; items that score high enough by BM25 are retrieved, with the upper bounds of
block-max WAND to skip the rest. A match counts if the words in and around the passage have
both the item's question and its answer.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstack.llm import hashing
from tickstack.sources.tables import table_path

# Share of an item's highest possible score that a passage must reach.
LEAST_SCORE = 0.75

# Word shingles, and the share of them that a passage must have.
SHINGLE_WORDS = 5
LEAST_OVERLAP = 0.8

# Shorter items, such as a mere "Yes", are not looked for: ordinary texts hold them by chance.
LEAST_WORDS = 4

# Items in one index, and in one of its blocks.
INDEX_ITEMS = 20_000
BLOCK = 16

K1, B = 1.2, 0.75


def _words(text: str) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *(hashing.words(offsets, data, punctuation=False)[0] for _, offsets, data in hashing.runs(pa.array([text])))])


def _shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Distinct hashes of all rows of ``size`` words; if there are fewer, of the whole."""
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1 if size else 0, np.uint64)
    for at in range(size):
        out = hashing.mixed(out + words[at : at + len(out)])
    return np.unique(out)


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's text up to its last sentence or line, and that last part; the answer is empty
    if there is only one."""
    *question, answer = [part for part in re.split(r"(?<=[.?!])\s+|\n+", text) if part.strip()] or [""]
    return (" ".join(question), answer) if question else (answer, "")


class Frequencies:
    """In how many items each word occurs, and their mean length, over all parts of a benchmark."""

    def __init__(self, parts: Iterable[list[tuple[int, str]]]):
        self.terms, self.spread, self.items, length = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0, 0
        for part in parts:
            texts = [words for _, text in part if len(words := _words(text)) >= LEAST_WORDS]
            self.items, length = self.items + len(texts), length + sum(map(len, texts))
            terms, spread = np.unique(np.concatenate([self.terms[:0], *map(np.unique, texts)]), return_counts=True)
            merged, places = np.unique(np.concatenate([self.terms, terms]), return_inverse=True)
            self.terms, self.spread = merged, np.bincount(places, np.concatenate([self.spread, spread]), len(merged)).astype(np.int64)
        self.mean_length = length / max(1, self.items)

    def rarity(self, terms: np.ndarray) -> np.ndarray:
        """BM25 weight of each of ``terms``, which all occur."""
        spread = self.spread[np.searchsorted(self.terms, terms)]
        return np.log(1 + (self.items - spread + 0.5) / (spread + 0.5))


class ItemIndex:
    """Inverted index of benchmark items, with BM25 impacts as shares of each item's best score.

    Items are ordered by length and dealt into blocks. A block keeps the largest impact of each
    term, so that one short item, where every word weighs much, does not loosen the bounds of
    the long ones.
    """

    def __init__(self, items: list[tuple[int, str]], whole: Frequencies | None = None):
        """``whole`` has the word counts of the whole benchmark, if ``items`` are only a part of it."""
        whole = whole or Frequencies([items])
        items = sorted(((len(words), item, text, words) for item, text in items if len(words := _words(text)) >= LEAST_WORDS), key=lambda row: row[:3])
        self.items = [item for _, item, *_ in items]
        self.parts = [[(len(w), _shingles(w)) for w in map(_words, question_and_answer(text))] for *_, text, _ in items]
        self.lengths = [length for length, *_ in items]
        counts = [np.unique(words, return_counts=True) for *_, words in items]
        self.terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *(terms for terms, _ in counts)]))
        rarity = whole.rarity(self.terms)
        # For each block, the impacts of its terms on each item; the row after the last term is
        # for words that are no term.
        self.blocks = []
        for start in range(0, len(items), BLOCK):
            impacts = np.zeros((len(self.terms) + 1, min(BLOCK, len(items) - start)), np.float32)
            for column, (terms, found) in enumerate(counts[start : start + BLOCK]):
                at = np.searchsorted(self.terms, terms)
                relative = self.lengths[start + column] / whole.mean_length
                impact = rarity[at] * found * (K1 + 1) / (found + K1 * (1 - B + B * relative))
                impacts[at, column] = impact / impact.sum()
            self.blocks.append((start, impacts, impacts.max(axis=1)))

    def lookup(self, words: np.ndarray) -> np.ndarray:
        """Number of each word in the index, or the number of terms for others."""
        at = np.searchsorted(self.terms, words)
        at[at == len(self.terms)] = 0
        return np.where(self.terms[at] == words, at, len(self.terms)) if len(self.terms) else at

    def matches(self, words: np.ndarray, counts: np.ndarray) -> dict[tuple[int, int], tuple[int, float, float, float]]:
        """Items in a row of texts of ``counts`` words each, by number of text and item: item id,
        score, and overlap of question and answer.

        Passages are counted from each text's first word. They are three times as long as the
        block's longest item and start one such length apart, so any stretch of two lengths lies
        in one passage: other words may stand between question and answer. Both are looked for up
        to one length beyond the passage. As in block-max WAND, a passage passes by a block unless
        the largest impacts of its terms there could add up to the least score."""
        terms, ends, best = self.lookup(words), np.cumsum(counts), {}
        for first, impacts, ceilings in self.blocks:
            length = self.lengths[min(first + BLOCK, len(self.items)) - 1]
            sums = np.concatenate([[0.0], np.cumsum(ceilings[terms], dtype=float)])
            passages = np.where(counts > 0, np.maximum(1, -(-counts // length) - 2), 0)
            texts = np.repeat(np.arange(len(counts)), passages)
            places = np.arange(len(texts)) - np.repeat(np.cumsum(passages) - passages, passages)
            starts = (ends - counts)[texts] + places * length
            stops = np.minimum(starts + 3 * length, ends[texts])
            for passage in np.flatnonzero(sums[stops] - sums[starts] >= LEAST_SCORE - 1e-4):
                known = np.unique(terms[starts[passage] : stops[passage]])
                if ceilings[known].sum() < LEAST_SCORE - 1e-4:
                    continue
                scores, text = impacts[known].sum(axis=0), int(texts[passage])
                around = words[max(starts[passage] - length, ends[text] - counts[text]) : min(stops[passage] + length, ends[text])]
                for column in np.flatnonzero(scores >= LEAST_SCORE - 1e-4):
                    self._verify(first + column, text, around, float(scores[column]), best)
        return best

    def _verify(self, number: int, text: int, around: np.ndarray, score: float, best: dict) -> None:
        """Add the item to ``best`` if the words around a passage of the text have enough of it."""
        if (text, number) in best and score <= best[text, number][1]:
            return
        overlaps = [self._overlap(wanted, around) for wanted in self.parts[number]]
        if min(overlaps) >= LEAST_OVERLAP:
            best[text, number] = (self.items[number], score, *overlaps)

    @staticmethod
    def _overlap(part: tuple[int, np.ndarray], passage: np.ndarray) -> float:
        length, wanted = part
        if not length:
            return 1.0
        return float(np.isin(wanted, _shingles(passage, min(SHINGLE_WORDS, length))).mean())


MATCHES = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"


def leaks(text: Column, index: ItemIndex) -> Column:
    """The benchmark items that a text contains; none for a null or empty text."""

    @F.arrow_udf(MATCHES)
    def find(texts: pa.Array) -> pa.Array:
        out = [[] for _ in range(len(texts))]
        for first, offsets, data in hashing.runs(texts):
            found = index.matches(*hashing.words(offsets, data, punctuation=False))
            for (text, _), match in sorted(found.items()):
                out[first + text].append(dict(zip(("item_id", "score", "question_overlap", "answer_overlap"), match)))
        kind = pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())])
        return pa.array(out, pa.list_(kind))

    return find(text)


def indexes(benchmark: DataFrame) -> list[ItemIndex]:
    """Indexes of all items of ``LEAST_WORDS`` words or more. Each is small enough for every task to hold; a larger
    benchmark gives more of them, and each reads the documents once."""
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct()
    parts = -(-items.count() // INDEX_ITEMS)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, parts)))
    dealt = [sorted(map(tuple, items.where(part == number).collect())) for number in range(parts)]
    whole = Frequencies(dealt)
    return [ItemIndex(group, whole) for group in dealt]


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document and benchmark item found in it: doc_id, item_id, score (share of the
    item's best), question_overlap and answer_overlap."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    found = spark.createDataFrame([], f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, match {MATCHES[6:-1]}")
    for index in indexes(spark.read.parquet(table_path(tables_dir, "benchmark"))):
        found = found.union(docs.select("doc_id", F.explode(leaks(F.col("text"), index))))
    return found.select("doc_id", "match.*")


def without_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` without those that contain a benchmark item."""
    for index in indexes(spark.read.parquet(table_path(tables_dir, "benchmark"))):
        docs = docs.where(F.size(leaks(F.col("text"), index)) == 0)
    return docs
