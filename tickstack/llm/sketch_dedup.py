"""Near-duplicate documents by bottom-k sketches.

A sketch holds the smallest hashes, by one hash function, of a text's word shingles. Inverted
lists of these values bring together documents whose sketches overlap; the sketch of their union
estimates their similarity, and the exact Jaccard similarity of the whole sets decides.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstack.llm import hashing
from tickstack.llm.graph import components, saved
from tickstack.sources.tables import table_path

# Sets are linked if they share at least this many hundredths of their union.
SIMILARITY = 80

# Two sets just that similar have fewer than LEAST_SHARED of the SKETCH smallest values of their
# union in common with a chance of 2 in 10 million.
SKETCH, LEAST_SHARED = 32, 13

# All sets of a list no longer than this are compared pair by pair, those of longer ones in
# blocks of up to 256 sets and about so many values.
SHORT_LIST, BLOCK_VALUES = 8, 1 << 20

# Up to this many texts (16 MB of hashes) are looked up through a broadcast, more through a shuffle.
BROADCAST_TEXTS = 1_000_000

_ORDER = np.uint64(0x9E3779B97F4A7C15)


def _sets(texts: pa.Array):
    """Place and sorted distinct shingle hashes of each text that has words.

    A shingle is two words in a row, or the only word of a text."""
    for first, offsets, data in hashing.runs(texts):
        words, counts = hashing.spaced_words(offsets, data)
        pairs = hashing.mixed(words[:-1] * _ORDER + words[1:]).view(np.int64)
        ends = np.cumsum(counts)
        for row in np.flatnonzero(counts):
            start, end = ends[row] - counts[row], ends[row]
            hashes = np.sort(pairs[start : end - 1] if end - start > 1 else words[start:end].view(np.int64))
            yield first + row, hashes[np.append(True, hashes[1:] != hashes[:-1])]


def shingle_sets(text: Column) -> Column:
    """All shingle hashes of a text, in order."""

    @F.arrow_udf("array<long>")
    def hashed(texts: pa.Array) -> pa.Array:
        sizes, found = np.zeros(len(texts) + 1, np.int32), [np.zeros(0, np.int64)]
        for row, hashes in _sets(texts):
            sizes[row + 1] = len(hashes)
            found.append(hashes)
        return pa.ListArray.from_arrays(np.cumsum(sizes, dtype=np.int32), np.concatenate(found))

    return hashed(text)


def sketches(text: Column) -> Column:
    """Number of distinct shingles, two hashes of their set, and the smallest of their hashes."""

    @F.arrow_udf("struct<n: long, set: long, check: long, sketch: array<long>>")
    def sketched(texts: pa.Array) -> pa.Array:
        numbers, sizes, found = np.zeros((3, len(texts)), np.int64), np.zeros(len(texts) + 1, np.int32), [np.zeros(0, np.int64)]
        for row, hashes in _sets(texts):
            other = hashing.mixed(hashes.view(np.uint64) + np.uint64(1)).view(np.int64)
            numbers[:, row] = len(hashes), hashes.sum(), other.sum()
            found.append(hashes[:SKETCH])
            sizes[row + 1] = len(found[-1])
        lists = pa.ListArray.from_arrays(np.cumsum(sizes, dtype=np.int32), np.concatenate(found))
        return pa.StructArray.from_arrays([*map(pa.array, numbers), lists], ["n", "set", "check", "sketch"])

    return sketched(text)


def inverted_lists(sets: DataFrame) -> DataFrame:
    """Lists (``value``, ``node``, ``n``, ``rank``, ``size``) in which any two ``sets`` (node, n, values,
    required) meet that have at least as many values in common as both require.

    Values are sorted by how many sets have them. If two sets share r values, each has one of
    these among all but its r - 1 most frequent ones. So only those enter lists, and a value that
    very many documents have brings few of them together. The first in rank are the sets with most
    values that others have too, such as the original of many copies."""
    entries = sets.select("node", "n", "required", F.explode("values").alias("value"))
    counts = entries.groupBy("value").agg(F.count("*").alias("copies")).where("copies > 1")
    known = entries.join(counts, "value").groupBy("node", "n", "required").agg(F.sort_array(F.collect_list(F.struct("copies", "value"))).alias("values"))
    rare = F.slice("values", 1, F.size("values") - F.col("required") + 1)
    listed = known.where(F.size("values") >= F.col("required")).select("node", "n", F.size("values").alias("weight"), F.explode(rare).alias("entry"))
    ranked = listed.select("entry.value", "node", "n", F.row_number().over(Window.partitionBy("entry.value").orderBy(F.desc("weight"), "node")).alias("rank"))
    return ranked.withColumn("size", F.max("rank").over(Window.partitionBy("value"))).where("size > 1")


def _pairs(lists: DataFrame, centres: int) -> DataFrame:
    """Pairs (``a``, ``b``) of each of the first ``centres`` sets of a list with all others there
    whose size does not rule out a link."""
    chosen = lists.where(F.col("rank") <= centres).select("value", F.col("node").alias("centre"), F.col("n").alias("n_centre"))
    fits = 100 * F.least("n", "n_centre") >= SIMILARITY * F.greatest("n", "n_centre")
    return lists.join(chosen, "value").where((F.col("node") != F.col("centre")) & fits).select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b"))


def _with_both(pairs: DataFrame, table: DataFrame, values: str) -> DataFrame:
    sides = [table.select(F.col("node").alias(side), F.col(values).alias(f"of_{side}")) for side in "ab"]
    return reduce(lambda rows, side: rows.join(side, side.columns[0]), sides, pairs)


def _likely(pairs: DataFrame, sketched: DataFrame) -> DataFrame:
    """The ``pairs`` that are not ruled out by the sketch of their union."""
    union = F.slice(F.sort_array(F.array_union("of_a", "of_b")), 1, SKETCH)
    shared = F.size(F.array_intersect(F.array_intersect("of_a", "of_b"), union))
    return _with_both(pairs, sketched, "sketch").where(shared >= F.least(F.lit(LEAST_SHARED), F.ceil(F.size(union) * SIMILARITY / 100))).select("a", "b")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` whose whole sets are similar."""
    both = F.size(F.array_intersect("of_a", "of_b"))
    return _with_both(pairs, sets, "values").where(100 * both >= SIMILARITY * (F.size("of_a") + F.size("of_b") - both)).select("a", "b")


def split(lists: DataFrame, roots: DataFrame) -> DataFrame:
    """The lists whose sets are in different components, with the ``root`` of each set."""
    members = lists.join(roots, "node")
    split = members.groupBy("value").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return saved(members.join(split.select("value"), "value"))


def merged(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` after joining the components that ``links`` (a, b) between any of their nodes connect."""
    for side in "ab":
        links = links.join(roots.toDF(side, f"root_{side}"), side)
    moved = components(links.select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))).toDF("root", "new")
    return saved(roots.join(moved, "root", "left").select("node", F.coalesce("new", "root").alias("root")))


def families(members: DataFrame) -> DataFrame:
    """Lists whose first sets are in one component make a family: ``family``, ``node``, and
    ``outside`` for sets that are not in this component."""
    first = members.where("rank = 1").select("value", F.col("root").alias("family"))
    return saved(members.join(first, "value").select("family", "node", (F.col("root") != F.col("family")).alias("outside")).distinct())


def _listed(values: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.asarray(row.values) for row in values]


def compared_in_blocks(
    family: DataFrame, sets: DataFrame, whole: bool, size: str = "size(values)", read: Callable[[pa.ChunkedArray], list[np.ndarray]] = _listed
) -> DataFrame:
    """Edges that connect the sets of each family just as the links of its outsiders would.

    Outsiders and members are dealt into blocks of bounded size, and each task compares two
    blocks. Unless ``whole``, the sets are sketches, and all pairs count that these do not rule out.
    ``values`` of ``sets`` may have any form of which ``size`` (SQL) gives the number of distinct values,
    or more, and ``read`` these values."""
    sized = sets.withColumn("load", F.greatest(F.expr(size), F.lit(BLOCK_VALUES // 256)))

    def blocks(load: Column, limit: int) -> Column:
        return F.greatest(F.ceil(F.sum(load) / limit), F.lit(1)).cast("long")

    numbers = family.join(sized.select("node", "load"), "node").groupBy("family").agg(
        blocks(F.when(F.col("outside"), F.col("load")), BLOCK_VALUES).alias("left"), blocks(F.col("load"), 4 * BLOCK_VALUES).alias("right")
    )
    rows = family.join(numbers, "family").withColumn("hash", F.xxhash64("node"))
    outsiders = rows.where("outside").select("family", "node", F.pmod("hash", "left").alias("left"), F.explode(F.expr("sequence(0L, right - 1)")).alias("right"), "outside")
    others = rows.select("family", "node", F.explode(F.expr("sequence(0L, left - 1)")).alias("left"), F.pmod("hash", "right").alias("right"), F.lit(False))
    dealt = outsiders.union(others).join(sets.select("node", "values"), "node").groupBy("family", "left", "right")
    return dealt.applyInArrow(lambda block: _block_links(block, read, None if whole else LEAST_SHARED), "a long, b long")


def _block_links(block: pa.Table, read: Callable[[pa.ChunkedArray], list[np.ndarray]], enough: int | None) -> pa.Table:
    """Edges that connect the sets of a block just as all links of its outsiders would. Two sets
    are linked if they are similar, or have ``enough`` values in common."""
    nodes, outside = np.asarray(block["node"]), block["outside"].to_numpy()
    sets = read(block["values"])
    left, right = np.flatnonzero(outside), np.flatnonzero(~outside)
    sizes = np.array([len(values) for values in sets])
    values, places = np.unique(np.concatenate([np.zeros(0, np.int64), *(sets[row] for row in left)]), return_inverse=True)
    # For each value one bit for every outsider that has it.
    has = np.zeros((len(values) + 1, (len(left) + 7) // 8), np.uint8)
    column = np.repeat(np.arange(len(left)), sizes[left])
    np.bitwise_or.at(has, (places, column // 8), np.uint8(128) >> (column % 8).astype(np.uint8))
    ends, roots = np.append(values, 0), np.arange(len(nodes))

    def root(row: int) -> int:
        while roots[row] != row:
            roots[row] = row = roots[roots[row]]
        return row

    at = {nodes[row]: row for row in left}
    for row in right:
        found = np.searchsorted(values, sets[row])
        found = found[ends[found] == sets[row]]
        shared = np.unpackbits(has[found], axis=1, count=len(left)).sum(axis=0, dtype=np.int32)
        near = 100 * shared >= SIMILARITY * (sizes[left] + sizes[row] - shared)
        for other in left[near if enough is None else near | (shared >= enough)]:
            roots[root(other)] = root(at.get(nodes[row], row))
    edges = [(nodes[row], nodes[root(row)]) for row in range(len(nodes)) if root(row) != row]
    return pa.table({"a": pa.array([a for a, _ in edges], pa.int64()), "b": pa.array([b for _, b in edges], pa.int64())})


def near_duplicates(df: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` of every row.

    The component is named by the smallest key that a chain of links connects with the row, and
    the row of that name is kept. A null text or one without words has no shingles and no links.
    Rows that share a key are named and kept together. A row without a key gives its component no
    name; it is kept if no row with one is linked to it.
    """
    texts = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    rows = saved(texts.select("key", F.xxhash64("text").alias("hash"), F.monotonically_increasing_id().alias("node"), sketches(F.col("text")).alias("s")).select("key", "hash", "node", "s.*"))
    # Equal sets are one node, however many documents have them.
    nodes = saved(rows.where("n > 0").groupBy("n", "set", "check").agg(F.min("node").alias("node"), F.min("key").alias("first")))
    sketched = saved(rows.select("node", "n", "hash", "sketch").join(nodes.select("node"), "node"))
    whole = F.ceil(F.col("n") * SIMILARITY / 100)
    # The partner of a small set has a sketch that holds all of it, so its overlap is known.
    required = F.when(F.col("n") * 100 <= SKETCH * SIMILARITY, whole).otherwise(LEAST_SHARED).cast("int")
    lists = saved(inverted_lists(sketched.select("node", "n", F.col("sketch").alias("values"), required.alias("required"))))

    # The first in a long list, often the original of many copies, is soon linked with most of it.
    long = lists.where(F.col("size") > SHORT_LIST)
    pairs = _pairs(lists.where(F.col("size") <= SHORT_LIST), SHORT_LIST).union(_pairs(long, 1)).distinct()
    likely = saved(_likely(pairs, sketched))

    def whole_sets(links: DataFrame) -> DataFrame:
        wanted = saved(sketched.join(links.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node").select("node", "hash"))
        found = texts.withColumn("hash", F.xxhash64("text")).join(F.broadcast(wanted) if wanted.count() <= BROADCAST_TEXTS else wanted, "hash")
        return saved(found.groupBy("node").agg(F.min("text").alias("text")).select("node", shingle_sets(F.col("text")).alias("values")))

    roots = lists.select("node", F.col("node").alias("root")).distinct()
    roots = merged(roots, _linked(likely, whole_sets(likely)))
    family = families(split(long, roots))
    likely = saved(compared_in_blocks(family, sketched.withColumnRenamed("sketch", "values"), whole=False))
    sets = whole_sets(likely)
    roots = merged(roots, compared_in_blocks(family.join(sets.select("node"), "node"), sets, whole=True))

    named = saved(nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    names = named.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = named.join(names, "root").select("n", "set", "check", "component_id")
    component = F.when(F.col("n") == 0, F.col("key")).otherwise(F.col("component_id"))
    return rows.join(classes, ["n", "set", "check"], "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"), F.col("key").eqNullSafe(component).alias("kept")
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document, and whether the document is kept."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")), "doc_id", "text")
