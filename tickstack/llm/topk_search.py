"""Exact search for the vectors with the largest inner products.

Vectors are indexed in blocks. In a block, components are dealt into segments by the size
of their values, largest first. A search adds up one segment after another for all of its
queries. It stops once the rest cannot change who is among the best, and scores the
possible members exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstack.llm.graph import saved
from tickstack.sources.tables import table_path

BLOCK_VECTORS = 8192
BLOCK_QUERIES = 16384

# Queries scored at once within a task, and share of pairs worth scoring one by one.
STEP_QUERIES = 256
FEW = 0.02


def whole_components(vector: Column, scale: int) -> Column:
    """floor(``scale`` * x) of each component; null for a vector that is null or has null or
    non-finite components."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column; shorter ones are filled up with zeros."""
    lists = column.combine_chunks()
    sizes, out = np.diff(np.asarray(lists.offsets)), np.zeros((len(lists), width), np.int64)
    out[np.arange(width)[None, :] < sizes[:, None]] = np.asarray(lists.flatten())
    return out


def _without_spare_copies(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Places of the rows that can be among a query's best ``k``: of equal vectors, only those
    with the ``k`` + 1 smallest ids (one may be the query itself)."""
    order = np.lexsort([ids, *vectors.T])
    same = np.zeros(len(ids), bool)
    same[1:] = (vectors[order][1:] == vectors[order][:-1]).all(axis=1)
    place = np.arange(len(ids))
    first = np.maximum.accumulate(np.where(same, 0, place))
    return np.sort(order[place - first <= k])


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query id, vector id and score of each query's ``k`` best vectors of a block."""
    usable = _without_spare_copies(ids, vectors, k)
    usable = usable[np.argsort(ids[usable], kind="stable")]
    ids, vectors = ids[usable], vectors[usable]
    # Segments hold the components of 16 and more, 8 to 15, 4 to 7, and less.
    level = np.minimum(np.frexp(np.abs(vectors).astype(float))[1], 5)
    segments = [np.where(keep, vectors, 0).astype(float).T.copy() for keep in (level == 5, level == 4, level == 3, level < 3)]
    rest = [np.sqrt(sum((part**2).sum(axis=0) for part in segments[n + 1 :]) + np.zeros(len(ids))) for n in range(len(segments))]
    found = []
    for start in range(0, len(queries), STEP_QUERIES):
        own_ids, part = query_ids[start : start + STEP_QUERIES], queries[start : start + STEP_QUERIES].astype(float)
        itself = own_ids[:, None] == ids[None, :] if len(np.intersect1d(own_ids, ids)) else None
        scores, size = np.zeros((len(part), len(ids))), np.sqrt((part**2).sum(axis=1))
        for segment, left in zip(segments, rest):
            scores += part @ segment
            if itself is not None:
                scores[itself] = -np.inf
            doubt = size[:, None] * left[None, :] * (1 + 1e-9)
            if len(ids) > k:
                certain = np.partition(scores - doubt, len(ids) - k, axis=1)[:, len(ids) - k]
                possible = scores + doubt >= certain[:, None]
            else:
                possible = np.ones(scores.shape, bool)
            if possible.mean() <= FEW:
                break
        rows, columns = np.nonzero(possible & (scores > -np.inf))
        exact = np.zeros(len(rows), np.int64)
        for at in range(0, len(rows), 1 << 16):
            here = slice(at, at + (1 << 16))
            exact[here] = np.einsum("ij,ij->i", queries[start + rows[here]], vectors[columns[here]])
        order = np.lexsort([ids[columns], -exact, rows])
        place = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        best = order[place < k]
        found.append((own_ids[rows[best]], ids[columns[best]], exact[best]))
    return tuple(np.concatenate([np.zeros(0, np.int64), *column]) for column in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def search(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` best other rows for each query row.

    ``vectors`` has vec_id and ``components`` (whole numbers, null to leave the row out).
    Scores are inner products, which must fit 64 bits; ties go to the smaller vec_id.
    Every block of queries meets every block of the index, each pair in a task of its own
    with bounded memory; only the ``k`` best of each pair are passed on.
    """
    rows = saved(
        vectors.where("vec_id IS NOT NULL AND components IS NOT NULL").select(
            "vec_id", "components", is_query.alias("is_query"), F.monotonically_increasing_id().alias("place")
        )
    )
    total, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    blocks, query_blocks = -(-total // BLOCK_VECTORS) or 1, -(-asked // BLOCK_QUERIES) or 1
    block = F.pmod(F.xxhash64("place"), F.lit(blocks)).cast("int")
    query_block = F.pmod(F.xxhash64("place"), F.lit(query_blocks)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = rows.select("vec_id", "components", block.alias("block"), every(query_blocks).alias("query_block"))
    queries = rows.where("is_query").select("vec_id", "components", query_block.alias("query_block"), every(blocks).alias("block"))

    def meet(asking: pa.Table, held: pa.Table) -> pa.Table:
        width = max([0, *(int(np.diff(np.asarray(t["components"].combine_chunks().offsets)).max()) for t in (asking, held) if len(t))])
        ids = [t["vec_id"].to_numpy() for t in (asking, held)]
        columns = search_block(ids[0], _matrix(asking["components"], width), ids[1], _matrix(held["components"], width), k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    keys = ["query_block", "block"]
    best = queries.groupBy(*keys).cogroup(index.groupBy(*keys)).applyInArrow(meet, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every embedding whose id is divisible by 20."""
    table = spark.read.parquet(table_path(tables_dir, "embeddings"))
    vectors = table.select("vec_id", whole_components(F.col("embedding"), 64).alias("components"))
    return search(vectors, F.col("vec_id") % 20 == 0, 20)
