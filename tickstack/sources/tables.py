"""Parquet tables of the quote pipeline.

``tables_dir`` holds one ``<name>.parquet`` per table. Readers select only the
columns a job needs, so scans read only those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Envelope columns of each table, in table order.
TABLE_COLUMNS = {
    "quote_requests": ["request_id", "symbol", "interval", "requested_at"],
    "quote_responses": ["response_id", "request_id", "symbol", "interval", "status", "body", "error", "fetched_at"],
    "quote_messages": ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"],
    "landing_rows": ["id", "kafka_key", "kafka_value", "ingested_at", "created_at"],
    "archive_rows": ["id", "kafka_key", "kafka_value", "ingested_at"],
    "keyed_writes": ["id", "kafka_key", "kafka_value", "ingested_at", "created_at", "write_seq"],
    "feature_records": ["record_id", "payload", "received_at"],
}

LANDING_COLUMNS = TABLE_COLUMNS["landing_rows"]


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``tables_dir``, optionally only ``columns``."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df
