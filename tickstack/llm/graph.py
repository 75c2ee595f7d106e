"""Connected components of a large graph, by distributed union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstack.session import shared_dir


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that lost executors
    cost no recomputation and later steps read one and the same result."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` (smallest node of the component) for all nodes of
    ``edges``, which has the columns ``a`` and ``b``; loops and repeated edges are allowed.

    Each round hangs every node's larger neighbours, then its smaller ones, below the
    smallest of them, until every component is a star around its root. The smallest
    neighbour is an aggregate, so a node with very many neighbours is never collected; the
    number of rounds grows with the logarithm of the longest path. Null nodes are left out.
    """
    parents = saved(
        edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .where("a IS NOT NULL AND b IS NOT NULL AND node > root")
        .distinct()
    )
    before = None
    while True:
        state = parents.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return parents.union(parents.select("root", "root")).distinct()
        before = state
        both = parents.union(parents.select("root", "node")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        larger = both.join(smallest, "node").where("other > node").select(F.col("other").alias("node"), "root").distinct()
        smallest = larger.groupBy("node").agg(F.min("root").alias("least"))
        parents = saved(
            larger.join(smallest, "node")
            .select(F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(F.col("root")).alias("node"), F.col("least").alias("root"))
            .distinct()
        )
