"""Near-duplicate documents by SimHash fingerprints and anchor points.

Two texts are linked if their 64-bit fingerprints differ in few bits. To find such pairs
without comparing all, fingerprints meet at anchors: the code words of a covering code.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstack.llm.graph import components, saved
from tickstack.sources.tables import table_path

SEED = 42

# Anchors with more fingerprints than this are compared through a finer code.
CROWD = 256


def fingerprint(text: Column, words_per_shingle: int) -> Column:
    """64-bit SimHash of a text's word shingles, as a long.

    Words are rows of bytes other than ASCII white space, A-Z lower-cased. Every
    occurrence of a shingle counts; a text with fewer words is one shingle. A bit is set if
    more than half of the shingles' XXH64 hashes have it. Null and blank texts give 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts), np.uint64)
        digest = xxhash.xxh64_intdigest
        for row, raw in enumerate(texts.cast(pa.binary())):
            words = (raw.as_py() or b"").lower().split()
            if not words:
                continue
            joined = b" ".join(words)
            ends = list(accumulate(len(word) + 1 for word in words))
            spans = zip([0, *ends], ends[words_per_shingle - 1 :] or ends[-1:])
            hashes = np.array([digest(joined[start : end - 1], SEED) for start, end in spans], "<u8")
            out[row] = majority(hashes)
        return pa.array(out.view(np.int64))

    return simhash(text)


def majority(hashes: np.ndarray) -> np.uint64:
    """The bits that more than half of ``hashes`` have."""
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0]


def _nearest_code_words() -> np.ndarray:
    """For each 7-bit value the code word of the (7,4) Hamming code within one bit of it."""
    values = np.arange(128, dtype=np.uint64)
    syndrome = np.zeros(128, np.uint64)
    for place in range(1, 8):
        syndrome ^= np.where(values >> np.uint64(place - 1) & np.uint64(1), place, 0).astype(np.uint64)
    return np.where(syndrome > 0, values ^ (np.uint64(1) << (np.maximum(syndrome, 1) - np.uint64(1))), values)


def _flips(bits: int) -> np.ndarray:
    """All 64-bit masks of at most ``bits`` bits."""
    return np.array([sum(1 << at for at in places) for n in range(bits + 1) for places in combinations(range(64), n)], np.uint64)


def anchors(fingerprints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows (place in ``fingerprints``, anchor) that bring any two fingerprints within
    ``max_bits`` bits together at one anchor at least.

    The code covers the 64 bits in nine blocks of 7, each with the perfect Hamming code of
    covering radius 1; the last bit is itself. Two fingerprints have a point between them
    within half the threshold of either. Each is therefore copied to every anchor that
    covers a point so near: those within the covering radius plus half the threshold.
    """
    nearest, seven = _nearest_code_words(), np.uint64(127)
    points = fingerprints[:, None] ^ _flips((max_bits + 1) // 2)[None, :]
    found = points & np.uint64(1 << 63)
    for shift in range(0, 63, 7):
        found |= nearest[points >> np.uint64(shift) & seven] << np.uint64(shift)
    found.sort(axis=1)
    new = np.ones(found.shape, bool)
    new[:, 1:] = found[:, 1:] != found[:, :-1]
    return np.nonzero(new)[0], found[new]


def _linked(fingerprints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges, one less than there are members, that join each group of ``fingerprints``
    connected by steps of at most ``max_bits`` bits."""
    near = np.bitwise_count(fingerprints[:, None] ^ fingerprints[None, :]) <= max_bits
    roots, before = np.arange(len(fingerprints)), None
    while before is None or (roots != before).any():
        before, roots = roots, np.where(near, roots[None, :], len(fingerprints)).min(axis=1)
    members = np.flatnonzero(roots != np.arange(len(roots)))
    return fingerprints[members], fingerprints[roots[members]]


def links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect the distinct longs in ``fingerprint`` just as all pairs
    within ``max_bits`` bits would.

    Fingerprints are compared per anchor. Where more than ``CROWD`` of them share one, they
    meet instead at the points within half the threshold of each, so that no group, however
    dense, is compared as a whole in one task: members of one point are within the
    threshold of each other, and only links to the smallest of them are made.
    """

    def meet(batches: Iterator[pa.RecordBatch], spread: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.asarray(batch.column(0)).view(np.uint64)
            for start in range(0, len(values), 4096):
                part = values[start : start + 4096]
                if spread:
                    points = part[:, None] ^ _flips(max_bits // 2)[None, :]
                    rows, at = np.repeat(np.arange(len(part)), points.shape[1]), points.ravel()
                else:
                    rows, at = anchors(part, max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(at.view(np.int64)), pa.array(part[rows].view(np.int64))], ["anchor", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [_linked(np.asarray(group.values).view(np.uint64), max_bits) for group in batch.column(0)]
            a, b = (np.concatenate([np.zeros(0, np.uint64), *side]).view(np.int64) for side in ([x for x, _ in edges], [x for _, x in edges]))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    met = fingerprints.select("fingerprint").mapInArrow(lambda batches: meet(batches, False), "anchor long, fingerprint long")
    sizes = saved(met.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"))
    shared = saved(met.join(sizes, "anchor"))
    groups = shared.where(F.col("n") <= CROWD).groupBy("anchor").agg(F.collect_list("fingerprint").alias("group"))
    crowded = shared.where(F.col("n") > CROWD).select("fingerprint").distinct()
    points = crowded.mapInArrow(lambda batches: meet(batches, True), "point long, fingerprint long")
    stars = points.groupBy("point").agg(F.min("fingerprint").alias("a"), F.collect_list("fingerprint").alias("members"))
    return groups.select("group").mapInArrow(compare, "a long, b long").union(
        stars.where(F.size("members") > 1).select("a", F.explode("members").alias("b")).where("a != b").distinct()
    )


def near_duplicates(df: DataFrame, key: str, text: str, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row: the smallest
    key that a chain of fingerprints, each within ``max_bits`` (an even number) bits of the
    next, connects with the row.

    Equal fingerprints are merged before any comparison, so a text with very many copies
    costs no more than one. Rows with a null key have a component, but give it no name.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    rows = saved(df.select(F.col(key).alias("key"), fingerprint(F.col(text), words_per_shingle).alias("fingerprint")))
    distinct = saved(rows.groupBy("fingerprint").agg(F.min("key").alias("first")))
    roots = components(links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    named = saved(distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")))
    names = named.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = saved(named.join(names, "root").select("fingerprint", "component_id"))
    return rows.join(classes, "fingerprint").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")), "doc_id", "text")


def without_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate component of ``docs``: the one of smallest doc_id.

    Rows without an id stay, as nothing tells them apart; so do rows that share an id."""
    kept = near_duplicates(docs, "doc_id", "text").where("doc_id = component_id").select("doc_id").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"))
    joined = rows.join(kept.withColumn("kept", F.lit(True)), F.col("id") == F.col("doc_id"), "left")
    return joined.where("kept OR id IS NULL").select("row.*")
