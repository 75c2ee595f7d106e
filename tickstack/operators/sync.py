"""Keeping a copy of a table up to date by digests of ranges of ids.

The copy is partitioned by ranges of ids, with a digest of each range beside it. Ranges whose
digest equals the source's are neither read nor written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstack.sinks.tables import TableRef, overwrite, refuse_same_target, replace_partitions, without_markers

RANGE = "id_range"


def _in_ranges(rows: DataFrame, width: int) -> DataFrame:
    return rows.withColumn(RANGE, F.floor(F.col("id") / width).cast("bigint"))


def _digests(ranged: DataFrame) -> DataFrame:
    """Rows and two order-free hashes of each range. Nulls are hashed apart from all values."""
    columns = [name for name in ranged.columns if name != RANGE]
    values = [*columns, *[F.col(name).isNull() for name in columns]]
    digest = F.struct(F.count(F.lit(1)).alias("rows"), F.bit_xor(F.xxhash64(*values)).alias("hash"), F.bit_xor(F.xxhash64(F.lit("row"), *values)).alias("check"))
    return ranged.groupBy(RANGE).agg(digest.alias("digest"))


def write_copy(rows: DataFrame, target: str, width: int = 1_000_000) -> None:
    """Write a first copy of ``rows`` (with a unique ``id``) to the folder ``target``."""
    ranged = _in_ranges(rows, width)
    overwrite(ranged, f"{target}/rows", partition_by=(RANGE,))
    overwrite(_digests(ranged), f"{target}/digests")


def read_copy(spark: SparkSession, target: str) -> DataFrame:
    """The rows of the copy at ``target``."""
    return without_markers(spark.read.parquet(f"{target}/rows"), "id").drop(RANGE)


def sync_copy(spark: SparkSession, rows: DataFrame, target: str, sources: tuple[TableRef | str, ...], width: int = 1_000_000) -> DataFrame:
    """Make the copy at ``target`` equal to ``rows``, which come from ``sources``, and return the
    differences there were: the source's row of each id, and ``action``, which is 'insert', 'update'
    or 'delete' (all other columns null). ``width`` must be the one that the copy was written with.

    A sync that broke off leaves old digests, so its ranges are compared again by the next one."""
    refuse_same_target(TableRef(path=target), sources)
    ranged = _in_ranges(rows, width)
    current, stored = _digests(ranged).checkpoint(), spark.read.parquet(f"{target}/digests")
    both = current.join(stored.withColumnRenamed("digest", "stored"), RANGE, "full")
    touched = [row[RANGE] for row in both.filter(~F.col("digest").eqNullSafe(F.col("stored"))).select(RANGE).collect()]
    columns = [name for name in rows.columns if name != "id"]

    def part(table: DataFrame, name: str) -> DataFrame:
        return table.filter(F.col(RANGE).isin(touched)).select("id", F.struct(*columns).alias(name))

    # The outermost ids let the scan of the source skip what lies beyond them.
    near = ranged.filter(F.col("id") >= min(touched) * width).filter(F.col("id") < (max(touched) + 1) * width) if touched else ranged
    copy = without_markers(spark.read.parquet(f"{target}/rows"), "id")
    compared = part(near, "new").join(part(copy, "old"), "id", "full").filter(~F.col("new").eqNullSafe(F.col("old")))
    action = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    differences = compared.select("id", action.alias("action"), "new.*").checkpoint()
    if touched:
        replace_partitions(near.filter(F.col(RANGE).isin(touched)), f"{target}/rows", RANGE, touched)
        overwrite(current, f"{target}/digests")
    return differences
