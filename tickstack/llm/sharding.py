"""Spread documents over numbered shards by jump consistent hashing.

A document's shard follows from its key and the number of shards alone. With one more
shard, only the rows that the new shard takes over move; no ring or table is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstack.llm.graph import saved
from tickstack.sources.tables import table_path

# Bytes that a stored row takes besides its text.
ROW_OVERHEAD = 16


def jump_hash(key: Column, shards: int) -> Column:
    """Shard of ``key``, from 0 to ``shards`` - 1, by the jump method of Lamping and Veach.

    The key's random numbers are hashes of the key and a counter. From shard b the key jumps
    to floor((b + 1) / r) as long as that shard exists; each jump goes forward, so
    ``shards`` - 1 draws are always enough. All null keys share one shard.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def jump(at: Column, draw: Column) -> Column:
        # A key that has come to rest is kept as -1 - shard.
        uniform = (F.shiftrightunsigned(F.xxhash64(key, draw), 11) + 1) / F.lit(float(1 << 53))
        target = (at + 1) / uniform
        return F.when(at < 0, at).when(target < shards, F.floor(target)).otherwise(-1 - at)

    if shards == 1:
        return F.lit(0)
    end = F.aggregate(F.sequence(F.lit(1), F.lit(shards - 1)), F.lit(0).cast("long"), jump)
    return F.when(end < 0, -1 - end).otherwise(end).cast("int")


def shard_rows(df: DataFrame, key: str, shards: int, columns: dict[str, Column]) -> DataFrame:
    """``key``, the given ``columns``, each row's ``shard``, its ``slot`` (place in the shard,
    without gaps from 0) and ``grown_shard`` (its shard if there were one more).

    Rows are numbered per input split and shard, then each split's numbers start where
    the previous split's end. So no task holds a whole shard, however the keys repeat.
    An empty table gives no rows; repeated keys share a shard and get slots of their own.
    """
    placed = saved(
        df.select(
            F.col(key),
            *[column.alias(name) for name, column in columns.items()],
            jump_hash(F.col(key), shards).alias("shard"),
            jump_hash(F.col(key), shards + 1).alias("grown_shard"),
            F.spark_partition_id().alias("_split"),
            F.monotonically_increasing_id().alias("_row"),
        )
    )
    counts = placed.groupBy("shard", "_split").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_split", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("shard", "_split").orderBy("_row")
    return (
        placed.withColumn("_place", F.row_number().over(within) - 1)
        .join(starts, ["shard", "_split"])
        .select(key, *columns, "shard", (F.col("_start") + F.col("_place")).alias("slot"), "grown_shard")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards: doc_id, size (bytes stored), text_crc32, law (``key``:
    document id and shard count decide), shard, slot and grown_shard. A null text has no
    bytes."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return shard_rows(
        spark.read.parquet(table_path(tables_dir, "documents")),
        "doc_id",
        40,
        {"size": F.octet_length(text).cast("long") + ROW_OVERHEAD, "text_crc32": F.crc32(text)},
    ).withColumn("law", F.lit("key"))
