"""Show what each quality filter removes, alone and after the others, in every order.

For each filter and part of the corpus there is a posting list of the documents that fail it,
cut into ranges of ids. What a row of filters removes is the size of the union of their lists,
so the lists are merged once for each set of filters, and every order follows from the sizes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstack.llm.graph import saved
from tickstack.sources.tables import table_path

# A: few words. B: few distinct words. C: many capitals. D: symbols of markup or code.
# E: a copy of a document with a smaller id.
FILTERS = "ABCDE"

# A posting list covers 2 to the power of this many ids, which bounds its length.
RANGE_BITS = 14

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_CONTINUATION = bytes(range(0x80, 0xC0))

_SIZES = "part string, filters int, documents long, failing long, good long, toxic long"


def failed_filters(text: Column) -> Column:
    """Which of the filters A to D a text fails; a null text counts as empty.

    Words are rows of bytes other than ASCII white space."""

    @F.arrow_udf("array<string>")
    def failed(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.cast(pa.binary()):
            raw = text.as_py() or b""
            words = raw.split()
            capitals, characters = (len(raw) - len(raw.translate(None, _CAPITALS)), len(raw.translate(None, _CONTINUATION)))
            fails = (len(words) < 200, 2 * len(set(words)) < len(words), 50 * capitals > characters, len(raw.translate(None, b"#$%&*|")) < len(raw))
            out.append([name for name, fail in zip(FILTERS, fails) if fail])
        return pa.array(out, pa.list_(pa.string()))

    return failed(text)


def posting_lists(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Sorted lists ``ids`` of documents by ``range`` of ids, ``part`` and ``name``.

    Each source is a part; documents without one are the part named by an empty string. Its
    lists are ``all`` and one for each filter from A to D. The lists ``first`` (the first
    document with its text), ``good`` and ``toxic`` have a null part and cover all sources.

    Rows that share a doc_id are one document, which fails a filter if one of them does. A row
    without an id is a document by itself and a copy of none.
    """
    text = F.coalesce("text", F.lit(""))
    number = F.monotonically_increasing_id() + F.lit(-(2**63))
    rows = saved(docs.select(
        "doc_id", F.coalesce("doc_id", number).alias("id"), F.coalesce("source", F.lit("")).alias("part"),
        failed_filters(F.col("text")).alias("failed"), F.xxhash64(text).alias("hash"), F.xxhash64(F.lit("text"), text).alias("check"),
    ))
    first = rows.groupBy("hash", "check").agg(F.min("doc_id").alias("id")).select("id").union(rows.where("doc_id IS NULL").select("id"))
    marked = labels.select(F.explode(F.array(F.when(F.col("quality") == 1, "good"), F.when(F.col("toxic") == 1, "toxic"))).alias("name"), F.col("doc_id").alias("id"))
    entries = rows.select("part", F.explode(F.array_append("failed", F.lit("all"))).alias("name"), "id").union(
        first.select(F.lit("first").alias("name"), "id").union(marked).select(F.lit(None), "name", "id")
    )
    places = F.shiftright("id", RANGE_BITS).alias("range")
    return entries.where("id IS NOT NULL AND name IS NOT NULL").groupBy(places, "part", "name").agg(F.sort_array(F.collect_set("id")).alias("ids"))


def lacking(ids: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``ids`` that ``others`` lacks, and their places there; both lists are sorted.

    The search for each id goes on from where the one before it ended."""
    places = np.searchsorted(others, ids)
    found = np.zeros(len(ids), bool)
    inside = places < len(others)
    found[inside] = others[places[inside]] == ids[inside]
    return ids[~found], places[~found]


def unions(lists: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Each set of ``lists``, as a sum of powers of two, with the union of its lists."""
    merged = {0: np.zeros(0, np.int64)}
    for chosen in range(1 << len(lists)):
        if chosen:
            last = chosen.bit_length() - 1
            before = merged[chosen ^ 1 << last]
            new, places = lacking(lists[last], before)
            merged[chosen] = np.insert(before, places, new)
        yield chosen, merged[chosen]


def union_sizes(postings: DataFrame) -> DataFrame:
    """For each part and set of filters: documents, those that fail one of the set (``failing``),
    and the ``good`` and ``toxic`` ones among these."""

    def sizes(table: pa.Table) -> pa.Table:
        none = np.zeros(0, np.int64)
        lists = {(part, name): np.asarray(ids.values) for part, name, ids in zip(table["part"].to_pylist(), table["name"].to_pylist(), table["ids"].combine_chunks())}
        first, good, toxic = (lists.get((None, name), none) for name in ("first", "good", "toxic"))
        rows = []
        for part, name in lists:
            if name != "all":
                continue
            everything = lists[part, "all"]
            failing = [*(lists.get((part, name), none) for name in FILTERS[:-1]), lacking(everything, first)[0]]
            for chosen, ids in unions(failing):
                rows.append((part, chosen, len(everything), len(ids), len(ids) - len(lacking(ids, good)[0]), len(ids) - len(lacking(ids, toxic)[0])))
        names = [field.split()[0] for field in _SIZES.split(", ")]
        types = [pa.string(), pa.int32(), *[pa.int64()] * 4]
        return pa.table([pa.array(column, kind) for column, kind in zip(list(zip(*rows)) or [[]] * 6, types)], names)

    ranges = postings.groupBy("range").applyInArrow(sizes, _SIZES)
    return ranges.groupBy("part", "filters").agg(*[F.sum(name).alias(name) for name in ("documents", "failing", "good", "toxic")])


def filter_effects(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each source (``part``), order of the filters and step in it.

    Columns: ``kept`` documents after the step; those ``removed`` by its filter, and those that
    fail it but had been removed already (``redundant``); ``unique_fails``, which fail no other
    filter; ``good_lost`` and ``toxic_lost``, the removed ones so labelled; and ``shapley``,
    what the filter removes summed over all orders. An empty table of documents gives no rows.
    """
    steps = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, at in enumerate(order, 1):
            steps.append(("".join(FILTERS[n] for n in order), step, 1 << at, before))
            before |= 1 << at
    table = pa.table([pa.array(column) for column in zip(*steps)], ["filter_order", "step", "filter", "before"])
    steps = docs.sparkSession.createDataFrame(table).withColumns({name: F.col(name).cast("int") for name in ("step", "filter", "before")})

    sizes = union_sizes(saved(posting_lists(docs, labels)))
    counts = F.struct("documents", "failing", "good", "toxic")
    parts = sizes.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("filters", counts))).alias("sizes"))
    rows = parts.select("*", F.explode(F.map_keys("sizes")).alias("before")).join(F.broadcast(steps), "before")

    def size(filters: Column, of: str = "failing") -> Column:
        return F.col("sizes")[filters][of]

    before, after, one, every = F.col("before"), F.col("before") + F.col("filter"), F.col("filter"), F.lit((1 << len(FILTERS)) - 1)
    removed = size(after) - size(before)
    return rows.select(
        "part", "filter_order", "step", (size(after, "documents") - size(after)).alias("kept"), removed.alias("removed"),
        (size(one) - removed).alias("redundant"), (size(every) - size(every - one)).alias("unique_fails"),
        (size(after, "good") - size(before, "good")).alias("good_lost"), (size(after, "toxic") - size(before, "toxic")).alias("toxic_lost"),
        F.sum(removed).over(Window.partitionBy("part", "filter")).alias("shapley"),
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effects of all filters on all documents, by source and order."""
    return filter_effects(*(spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "labels")))
