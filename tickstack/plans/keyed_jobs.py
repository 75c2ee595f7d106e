"""Jobs over the id-keyed table's write log, the archive contracts and feature records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstack.operators import contracts as c
from tickstack.operators import keyed as k
from tickstack.session import configure, run_dir
from tickstack.sinks.tables import overwrite, replace_partitions, without_markers
from tickstack.sources.tables import TABLE_COLUMNS, read_table, table_path
from tickstack.streaming.state import VersionedTable

# Defaults for point-in-time and range reads; callers pass their own.
DEFAULT_AS_OF = "2025-04-01 00:00:00"
DEFAULT_RANGE = ("2025-03-10 00:00:00", "2025-03-17 00:00:00")


def writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed table's write log."""
    return read_table(spark, tables_dir, "keyed_writes", TABLE_COLUMNS["keyed_writes"])


def keyed_upsert_merge(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Apply the write log so each id keeps its last write; the merged state is written
    as a new table version (never over the write log itself)."""
    configure(spark)
    target = target or f"{run_dir(spark, 'keyed_upsert_merge')}/keyed/v=0"
    merged = k.merge_writes(writes(spark, tables_dir))
    return overwrite(merged, target, sources=(table_path(tables_dir, "keyed_writes"),)).read(spark)


def keyed_snapshot_as_of(spark: SparkSession, tables_dir: str, at: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Each id's last write at or before ``at``."""
    configure(spark)
    return k.as_of(writes(spark, tables_dir), at)


def refresh_view(spark: SparkSession, tables_dir: str, view_dir: str, partitions: int | None = None) -> DataFrame:
    """Write the by-time view as the next version under ``view_dir``: partitioned by
    ``ingest_date``, rows ordered by (ingested_at, id) within each date. Readers switch to
    it only once it is complete."""
    configure(spark)
    table = VersionedTable(spark, view_dir)
    version = (table.latest() or 0) + 1
    view = k.by_time_view(k.merge_writes(writes(spark, tables_dir)))
    k.view_layout(view, partitions).write.mode("overwrite").partitionBy("ingest_date").parquet(f"{view_dir}/v={version}")
    return spark.read.schema(k.VIEW_SCHEMA).parquet(f"{view_dir}/v={version}").select(*k.VIEW_COLUMNS)


def by_time_view_refresh(spark: SparkSession, tables_dir: str, view_dir: str | None = None) -> DataFrame:
    """Refresh the by-ingest-time view of the keyed table and return it."""
    return refresh_view(spark, tables_dir, view_dir or f"{run_dir(spark, 'by_time_view_refresh')}/view")


def view_range_scan(spark: SparkSession, tables_dir: str, lo: str | dt.datetime = DEFAULT_RANGE[0],
                    hi: str | dt.datetime = DEFAULT_RANGE[1], view_dir: str | None = None) -> DataFrame:
    """Keyed rows ingested in ``[lo, hi)`` read from the by-time view; only the date
    folders that can hold the range are read. The view is refreshed first when
    ``view_dir`` holds none."""
    configure(spark)
    view_dir = view_dir or f"{run_dir(spark, 'view_range_scan')}/view"
    table = VersionedTable(spark, view_dir)
    if table.latest() is None:
        refresh_view(spark, tables_dir, view_dir)
    view = spark.read.schema(k.VIEW_SCHEMA).parquet(f"{view_dir}/v={table.latest()}")
    return k.in_range(view, lo, hi).select(*k.VIEW_COLUMNS)


def write_view(writes: DataFrame, path: str) -> None:
    """Write the by-time view of ``writes`` in the form that :func:`update_view` keeps up to date."""
    state = k.merge_writes(writes)
    view = k.by_time_view(state).join(state.select("id", "write_seq"), "id")
    k.view_layout(view).write.mode("overwrite").partitionBy("ingest_date").parquet(path)


def read_view(spark: SparkSession, path: str) -> DataFrame:
    """The by-time view at ``path``, with the ``write_seq`` of each row."""
    return without_markers(spark.read.schema(f"write_seq bigint, {k.VIEW_SCHEMA}").parquet(path), "id")


def update_view(spark: SparkSession, fresh: DataFrame, path: str) -> DataFrame:
    """Bring the by-time view at ``path`` up to date with the writes that arrived since its last
    refresh, and return what changed. Only dates that lose or gain a row are rewritten, and
    applying the same writes again alters nothing."""
    configure(spark)
    view = read_view(spark, path)
    changes = k.view_changes(view, fresh).checkpoint()
    dates = changes.select(F.explode(F.array(F.to_date("old_ingested_at"), "ingest_date")).alias("date")).distinct()
    touched = [row["date"] for row in dates.filter(F.col("date").isNotNull()).collect()]
    if touched:
        stay = view.filter(F.col("ingest_date").isin(touched)).join(changes.select("id"), "id", "left_anti")
        replace_partitions(stay.unionByName(changes.drop("old_ingested_at")), path, "ingest_date", touched)
    return changes.drop("write_seq")


def contract_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, missing and retyped members of archived bars and feature records, and since which day."""
    configure(spark)
    features = read_table(spark, tables_dir, "feature_records").dropDuplicates(["record_id"])
    reports = {
        "stock": c.contract_drift(read_table(spark, tables_dir, "archive_rows"), "kafka_value", "ingested_at", c.STOCK_CONTRACT),
        "feature": c.contract_drift(features, "payload", "received_at", c.FEATURE_CONTRACT),
    }
    named = [report.select(F.lit(name).alias("contract"), "*") for name, report in reports.items()]
    return named[0].unionByName(named[1])


def conform_stock_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived payloads checked against the six-string stock record; valid rows and
    rejects are written to separate tables and returned together."""
    configure(spark)
    checked = c.conform_stock(read_table(spark, tables_dir, "archive_rows", ["id", "kafka_value"])).checkpoint()
    out_dir = run_dir(spark, "conform_stock_records")
    valid = overwrite(checked.filter(F.col("reject_reason").isNull()), f"{out_dir}/valid").read(spark)
    rejects = overwrite(checked.filter(F.col("reject_reason").isNotNull()), f"{out_dir}/rejects").read(spark)
    return valid.unionByName(rejects)


def conform_feature_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature records validated against the feature contract; valid records and
    rejects are written to separate tables and returned together."""
    configure(spark)
    checked = c.conform_features(read_table(spark, tables_dir, "feature_records")).checkpoint()
    out_dir = run_dir(spark, "conform_feature_records")
    valid = overwrite(checked.filter(F.col("reject_reason").isNull()), f"{out_dir}/valid").read(spark)
    rejects = overwrite(checked.filter(F.col("reject_reason").isNotNull()), f"{out_dir}/rejects").read(spark)
    return valid.unionByName(rejects)


def feature_latest_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The online view of the feature store: the latest valid value per feature."""
    configure(spark)
    return c.latest_feature_values(read_table(spark, tables_dir, "feature_records"))


# DuckDB statements stating some results in plain SQL, over views named like the tables.

# Each id's last write (latest ingested_at, then larger write_seq).
LAST_WRITE_PER_ID_SQL = """
SELECT id, kafka_key, kafka_value, CAST(ingested_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS ingested_at,
       CAST(created_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS created_at, write_seq
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC, write_seq DESC) AS n FROM keyed_writes)
WHERE n = 1
"""

# Each id's last write at or before the default instant.
LAST_WRITE_PER_ID_AS_OF_SQL = """
SELECT id, kafka_key, kafka_value, CAST(ingested_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS ingested_at,
       CAST(created_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS created_at, write_seq
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC, write_seq DESC) AS n
      FROM keyed_writes WHERE ingested_at <= TIMESTAMPTZ '2025-04-01 00:00:00+00')
WHERE n = 1
"""
