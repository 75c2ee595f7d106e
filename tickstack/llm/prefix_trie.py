"""A trie of conversations: which of them begin alike, and what sharing the beginnings saves.

A node stands for a distinct row of first turns and is known by a digest of it. The trie is cut
into shards of bounded size. Each task gives its nodes slots by a minimal perfect hash, keeps
their numbers in flat arrays, and adds them up from the deepest nodes to the top.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstack.llm.graph import saved
from tickstack.llm.hashing import mixed

# Subtrees of more conversations than this, or than the square root of all turns, are cut further.
SUBTREE = 1_000

# Nodes that one task should hold.
SHARD = 200_000

NODE = ["depth", "digest", "check"]
_COUNTS = ["conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
_RESULT = ", ".join(f"{name} long" for name in [*NODE, "parent_digest", "parent_check", *_COUNTS])


def prefixes(turns: DataFrame) -> DataFrame:
    """The node (depth, digest, check) that each turn of a conversation leads to, and its parent.

    Turns are ordered by number, null first, and equal numbers by a hash. A null role or text
    counts as empty. Turns without a conversation are left out. A digest adds up a hash of each
    turn and its place, so it comes from one running sum along the conversation."""
    content = [F.coalesce(name, F.lit("")) for name in ("role", "text")]
    hashed = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(*content).alias("hash"), F.xxhash64(F.lit("turn"), *content).alias("other"),
        F.regexp_count(content[1], F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "hash", "other")
    numbered = hashed.select("conv_id", "hash", "other", "words", F.row_number().over(order).cast("long").alias("depth"), F.lead("words").over(order).isNull().alias("last"))
    placed = numbered.withColumns({"hash": F.xxhash64("depth", "hash"), "other": F.xxhash64("depth", "other")})
    along = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.withColumns({"digest": F.bit_xor("hash").over(along), "check": F.bit_xor("other").over(along)})
    return summed.select(
        "conv_id", *NODE, "words", "last", F.col("digest").bitwiseXOR(F.col("hash")).alias("parent_digest"), F.col("check").bitwiseXOR(F.col("other")).alias("parent_check")
    )


class Slots:
    """A minimal perfect hash: gives each of n distinct keys its own slot from 0 to n - 1.

    A key takes its place in the first of several tables where no other key falls on the same
    place. Its slot is the number of places taken before it."""

    def __init__(self, digests: np.ndarray, checks: np.ndarray):
        self.taken: list[np.ndarray] = []
        left = np.arange(len(digests))
        while len(left):
            self.taken.append(np.zeros(2 * len(left), bool))
            places = self._places(digests[left], checks[left], len(self.taken) - 1)
            self.taken[-1][:] = np.bincount(places, minlength=2 * len(left)) == 1
            left = left[~self.taken[-1][places]]
        self.first = np.cumsum([0, *(table.sum() for table in self.taken)])
        self.ranks = [np.cumsum(table) - 1 for table in self.taken]
        slots = self._find(digests, checks)
        self.digests, self.checks = np.empty_like(digests), np.empty_like(checks)
        self.digests[slots], self.checks[slots] = digests, checks

    def _places(self, digests: np.ndarray, checks: np.ndarray, table: int) -> np.ndarray:
        seed = np.uint64(2 * table + 1)
        keys = mixed(digests.view(np.uint64) * seed + mixed(checks.view(np.uint64) + seed))
        return (keys % np.uint64(len(self.taken[table]))).astype(np.int64)

    def _find(self, digests: np.ndarray, checks: np.ndarray) -> np.ndarray:
        slots, left = np.full(len(digests), -1), np.arange(len(digests))
        for table, taken in enumerate(self.taken):
            places = self._places(digests[left], checks[left], table)
            hit = taken[places]
            slots[left[hit]] = self.first[table] + self.ranks[table][places[hit]]
            left = left[~hit]
        return slots

    def __call__(self, digests: np.ndarray, checks: np.ndarray) -> np.ndarray:
        """Slot of each key, or -1 if the table does not hold that very key."""
        slots = self._find(digests, checks)
        return np.where((slots >= 0) & (self.digests[slots] == digests) & (self.checks[slots] == checks), slots, -1)


def _added_up(nodes: pa.Table) -> pa.Table:
    """Children, leaves and saved tokens of each node of a shard, with those of its subtree.

    ``below`` columns hold what subtrees in other shards bring."""
    column = {name: nodes[name].to_numpy() for name in nodes.column_names}
    slot = Slots(column["digest"], column["check"])
    own, size = slot(column["digest"], column["check"]), len(nodes)

    def table(values: np.ndarray) -> np.ndarray:
        placed = np.empty(size, np.int64)
        placed[own] = values
        return placed

    # The last place stands for a parent in another shard.
    parent = np.append(table(slot(column["parent_digest"], column["parent_check"])), -1)
    depth, conv_id = table(column["depth"]), np.append(table(column["conv_id"]), 0)
    parent[:-1][depth == 0] = -1
    children = table(column["children_below"]) + np.bincount(parent[:-1][parent[:-1] >= 0], minlength=size)
    leaves = np.append(table(column["leaves_below"]) + (children == 0), 0)
    tokens = np.append(table((column["n_convs"] - 1) * column["words"] + column["saved_below"]), 0)
    deepest_first = np.argsort(-depth, kind="stable")
    for level in np.split(deepest_first, np.flatnonzero(np.diff(depth[deepest_first])) + 1):
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(tokens, parent[level], tokens[level])
    above = parent[own]
    results = [column["conv_id"], pa.array(conv_id[above], mask=above < 0), column["n_convs"], children[own], leaves[own], tokens[own]]
    return pa.table([*(nodes[name] for name in [*NODE, "parent_digest", "parent_check"]), *map(pa.array, results)], [*NODE, "parent_digest", "parent_check", *_COUNTS])


def trie(paths: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each node of the trie that ``paths`` (see :func:`prefixes`) make.

    ``conversations`` (conv_id) has every conversation once, also those without turns. Columns:
    the node; ``conv_id``, its smallest conversation, and ``parent_conv_id``, its parent's (null
    for the root, the node of depth 0); ``n_convs``, the conversations that begin so;
    ``n_children``; ``n_leaves``, the childless nodes of its subtree; and ``saved_tokens``, the
    words of the subtree's turns that need not be read again by conversations after the first.
    Without conversations there are no nodes.
    """
    turns = paths.count()
    limit = max(SUBTREE, int(turns**0.5))
    # Each has more than ``limit`` of all turns, so there are at most as many as the square root.
    heavy = saved(paths.groupBy(*NODE).count().where(F.col("count") > limit).select(*NODE, F.lit(True).alias("heavy")))
    along = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    marked = paths.join(F.broadcast(heavy), NODE, "left")
    marked = marked.withColumn("top", F.first(F.when(F.col("heavy").isNull(), F.col("digest")), ignorenulls=True).over(along))
    nodes = saved(marked.groupBy(*NODE).agg(
        *[F.min(name).alias(name) for name in ("parent_digest", "parent_check", "top", "conv_id", "words")], F.count("*").alias("n_convs")
    ))
    nothing = [F.lit(0).cast("long").alias(name) for name in ("children_below", "leaves_below", "saved_below")]
    shards = turns // SHARD + 8
    light = nodes.where("top IS NOT NULL").select("*", *nothing).groupBy(F.pmod(F.xxhash64("top"), F.lit(shards)))
    light = saved(light.applyInArrow(_added_up, _RESULT))

    # The nodes above the shards are few, and make a last one.
    below = light.where("parent_conv_id IS NULL").groupBy("parent_digest", "parent_check").agg(
        F.count("*").alias("children_below"), F.sum("n_leaves").alias("leaves_below"), F.sum("saved_tokens").alias("saved_below")
    ).withColumnsRenamed({"parent_digest": "digest", "parent_check": "check"})
    zero = F.lit(0).cast("long")
    root = conversations.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        *[zero.alias(name) for name in [*NODE, "parent_digest", "parent_check"]], "conv_id", zero.alias("words"), "n_convs"
    )
    upper = nodes.where("top IS NULL").drop("top").unionByName(root).join(below, ["digest", "check"], "left").fillna(0)
    upper = saved(upper.groupBy().applyInArrow(_added_up, _RESULT))
    parents = upper.select(F.col("digest").alias("parent_digest"), F.col("check").alias("parent_check"), F.col("conv_id").alias("upper_conv_id"))
    lower = light.join(F.broadcast(parents), ["parent_digest", "parent_check"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "upper_conv_id"))
    return lower.select(*NODE, *_COUNTS).union(upper.select(*NODE, *_COUNTS))


def endings(paths: DataFrame, conversations: DataFrame) -> DataFrame:
    """The node at which each conversation ends (``conv_id`` and the node); the root for one
    without turns."""
    last = paths.where("last").select("conv_id", *NODE)
    return conversations.select("conv_id").join(last, "conv_id", "left").fillna(0, NODE)


def list_digests(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys`` and ``sha256``: hex digest of the group's values in order, joined by commas.

    Values are read one after the other in their order, so a group may be of any length."""
    names = [*keys, "sha256"]
    schema = ", ".join([*(f"{name} long" for name in keys), "sha256 string"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, state, done = None, None, []
        for batch in batches:
            table = np.column_stack([np.asarray(batch[name]) for name in keys])
            starts = np.flatnonzero(np.append(True, (table[1:] != table[:-1]).any(axis=1)))
            values = batch[value].cast(pa.string()).to_pylist()
            for start, end in zip(starts, [*starts[1:], len(values)]):
                text = ",".join(values[start:end]).encode()
                if tuple(table[start]) == group:
                    state.update(b"," + text)
                    continue
                if state:
                    done.append((*group, state.hexdigest()))
                group, state = tuple(table[start]), hashlib.sha256(text)
            yield _batch(done, names)
            done = []
        if state:
            yield _batch([(*group, state.hexdigest())], names)

    ordered = rows.select(*keys, value).repartition(*keys).sortWithinPartitions(*keys, value)
    return ordered.mapInArrow(digest, schema)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(names)
    return pa.RecordBatch.from_arrays([*(pa.array(column, pa.int64()) for column in columns[:-1]), pa.array(columns[-1], pa.string())], names)
