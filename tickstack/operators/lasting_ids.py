"""Serial ids of messages that stay the same when the topic grows.

Each run gives every partition of the topic one block of ids for its new range of offsets, and
keeps the blocks in a small table. A message's id follows from the block it falls in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstack.sinks.tables import read_or_empty

BLOCKS_SCHEMA = "topic string, partition int, first_offset bigint, last_offset bigint, first_id bigint, run int"
PARTITION = ["topic", "partition"]


def extend_blocks(spark: SparkSession, messages: DataFrame, path: str) -> DataFrame:
    """Add blocks for the offsets of ``messages`` above all recorded at ``path``, and return the table.

    New ids are larger than all earlier ones. Blocks are written as one file, so a run that broke
    off has either recorded all of its blocks, and finds nothing new when repeated, or none."""
    known = read_or_empty(spark, path, BLOCKS_SCHEMA)
    last_run, last_id = known.agg(F.max("run"), F.max(F.col("first_id") + F.col("last_offset") - F.col("first_offset"))).first()
    seen = known.groupBy(*PARTITION).agg(F.max("last_offset").alias("seen"))
    fresh = messages.select(*PARTITION, "offset").join(F.broadcast(seen), PARTITION, "left").filter(F.col("seen").isNull() | (F.col("offset") > F.col("seen")))
    spans = fresh.groupBy(*PARTITION).agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
    before = Window.orderBy(*PARTITION).rowsBetween(Window.unboundedPreceding, -1)
    width = F.col("last_offset") - F.col("first_offset") + 1
    blocks = spans.withColumn("first_id", F.coalesce(F.sum(width).over(before), F.lit(0)) + (last_id or 0) + 1).checkpoint()
    if not blocks.isEmpty():
        blocks.coalesce(1).write.mode("overwrite").parquet(f"{path}/run={(last_run or 0) + 1}")
    return read_or_empty(spark, path, BLOCKS_SCHEMA)


def with_lasting_ids(messages: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add the ``run`` that found each message first, and its ``id``.

    There is one row of blocks per partition of the topic, so they are broadcast, and messages
    are neither shuffled nor multiplied however many runs there were."""
    block = F.struct("first_offset", "last_offset", "first_id", "run")
    per_partition = blocks.groupBy(*PARTITION).agg(F.collect_list(block).alias("blocks"))
    own = F.filter("blocks", lambda b: F.col("offset").between(b["first_offset"], b["last_offset"]))[0]
    found = messages.join(F.broadcast(per_partition), PARTITION).withColumn("block", own).drop("blocks")
    return found.select("*", F.col("block.run").alias("run"), (F.col("block.first_id") + F.col("offset") - F.col("block.first_offset")).alias("id")).drop("block")
