"""The id-keyed wide-column table: last-write-wins merges, snapshots and the by-time view."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYED_COLUMNS = ["id", "kafka_key", "kafka_value", "ingested_at", "created_at", "write_seq"]
VIEW_COLUMNS = ["ingest_date", "ingested_at", "id", "kafka_key", "kafka_value", "created_at"]
# Stored layout of the view: data columns, then the partition column.
VIEW_SCHEMA = ("ingested_at timestamp, id string, kafka_key string, kafka_value string, created_at timestamp, "
               "ingest_date date")


def merge_writes(writes: DataFrame) -> DataFrame:
    """One row per id: the write with the latest ``ingested_at``, ties to the larger
    ``write_seq``, all columns from it (NULLs included). Combining is associative and
    idempotent, so merging a merged table with later writes equals merging everything
    at once. ``max_by`` combines partially before the shuffle on id."""
    row = F.struct(*[c for c in KEYED_COLUMNS if c != "id"])
    return writes.groupBy("id").agg(F.max_by(row, F.struct("ingested_at", "write_seq")).alias("w")).select("id", "w.*")


def as_of(writes: DataFrame, at: dt.datetime | str) -> DataFrame:
    """The keyed table as it stood at ``at``: only writes at or before it count."""
    return merge_writes(writes.filter(F.col("ingested_at") <= F.lit(at).cast("timestamp")))


def by_time_view(state: DataFrame) -> DataFrame:
    """View rows: state rows with both ``ingested_at`` and ``id``, with the UTC
    ``ingest_date``."""
    return state.filter(F.col("ingested_at").isNotNull() & F.col("id").isNotNull()).withColumn(
        "ingest_date", F.to_date("ingested_at")).select(*VIEW_COLUMNS)


def view_layout(view: DataFrame, partitions: int | None = None) -> DataFrame:
    """Order the view for writing: ranges of (ingested_at, id) per task, sorted inside,
    so each date folder holds files in key order without sending a whole date to one
    task. Without ``partitions`` adaptive execution sizes the ranges."""
    ranged = (view.repartitionByRange(partitions, "ingested_at", "id") if partitions
              else view.repartitionByRange("ingested_at", "id"))
    return ranged.sortWithinPartitions("ingest_date", "ingested_at", "id")


def in_range(view: DataFrame, lo: dt.datetime | str, hi: dt.datetime | str) -> DataFrame:
    """View rows with ``lo <= ingested_at < hi``. The matching ``ingest_date`` predicate
    lets the scan read only the date folders that can hold the range."""
    lo_c, hi_c = F.lit(lo).cast("timestamp"), F.lit(hi).cast("timestamp")
    dates = (F.col("ingest_date") >= F.to_date(lo_c)) & (F.col("ingest_date") <= F.to_date(hi_c))
    return view.filter(dates & (F.col("ingested_at") >= lo_c) & (F.col("ingested_at") < hi_c))


def view_changes(view: DataFrame, fresh: DataFrame) -> DataFrame:
    """What ``fresh`` writes change in the by-time ``view`` (kept with ``write_seq``): one row per id
    that is new or whose last write is now another, with its ``old_ingested_at`` in the view.

    A late write that loses to the one in the view changes nothing. Of the view, only ids and
    order columns are read. An id that the view holds twice, as after a refresh that broke off,
    counts with its older row."""
    order = F.struct("ingested_at", "write_seq")
    latest = merge_writes(fresh).filter(F.col("ingested_at").isNotNull() & F.col("id").isNotNull())
    held = view.select("id", order.alias("held")).join(latest.select("id"), "id", "left_semi").groupBy("id").agg(
        F.min("held").alias("oldest"), F.max("held").alias("newest"))
    changed = latest.join(held, "id", "left").filter(F.col("newest").isNull() | ((F.col("newest") <= order) & (F.col("oldest") < order)))
    return changed.select("id", F.col("oldest.ingested_at").alias("old_ingested_at"), F.to_date("ingested_at").alias("ingest_date"), "ingested_at",
                          "kafka_key", "kafka_value", "created_at", "write_seq")
