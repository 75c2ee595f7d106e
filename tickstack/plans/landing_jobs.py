"""Jobs over the relational landing table (``landing_rows``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstack.functions.dates import day_of_text, key_date
from tickstack.functions.jsontext import canonical_json, kind_of_schema, last_member_text, strict_json, text_kind, with_members
from tickstack.functions.numbers import number_of_kind, string_of_kind
from tickstack.functions.planning import filter_computed
from tickstack.operators import landing as ops
from tickstack.operators.bars import landing_typed_bars as typed_landing_bars
from tickstack.operators.lookups import by_key_list, by_keys, contains_fragment, has_key, in_time_range
from tickstack.operators.quotes import accepted_typed_bars
from tickstack.plans.incremental import IncrementalRefresh
from tickstack.operators.sync import sync_copy
from tickstack.session import configure, run_dir
from tickstack.sinks.tables import TableRef, overwrite
from tickstack.sources.relational import read_ranges
from tickstack.sources.tables import LANDING_COLUMNS, read_table, table_path


def landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing table's five columns."""
    return read_table(spark, tables_dir, "landing_rows", LANDING_COLUMNS)


def daily_avg_volume_frame(landing_df: DataFrame) -> DataFrame:
    """Average ``volume`` per calendar date of the message key. NULL volumes are
    ignored, NULL dates form one group, repeated rows count each time and symbols
    are pooled. Partial averages are combined after a shuffle on the date only."""
    return (
        ops.with_volume_and_date(landing_df.select("kafka_key", "kafka_value"))
        .groupBy("date")
        .agg(F.avg("volume").alias("avg_volume"))
    )


def daily_avg_volume(spark: SparkSession, tables_dir: str, target: TableRef | str | None = None) -> DataFrame:
    """The flagship result: daily average volume, written over its own result table
    (separate from the processed rows) and returned as read back."""
    configure(spark)
    result = daily_avg_volume_frame(landing(spark, tables_dir))
    target = target or f"{run_dir(spark, 'daily_avg_volume')}/daily_avg_volume"
    ref = overwrite(result, target, sources=(table_path(tables_dir, "landing_rows"),))
    return ref.read(spark)


def drop_null_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing rows whose payload is not SQL NULL, unchanged."""
    configure(spark)
    return ops.drop_null_payloads(landing(spark, tables_dir))


def stamp_processed(spark: SparkSession, tables_dir: str, at: dt.datetime | str | None = None) -> DataFrame:
    """Landing rows plus ``processed_at``, one clock value for the whole run."""
    configure(spark)
    return ops.stamp_processed(landing(spark, tables_dir), at)


def stamp_ingested(spark: SparkSession, tables_dir: str, at: dt.datetime | str | None = None) -> DataFrame:
    """``id``, ``ingested_at`` and ``created_at`` with absent columns set to the batch
    clock; the landing table has both columns, so its values (NULLs too) are kept."""
    configure(spark)
    return ops.stamp_ingested(landing(spark, tables_dir), at).select("id", "ingested_at", "created_at")


# Default lookup parameters: the first full trading week of the data set and a bar
# fragment. Callers pass their own.
DEFAULT_RANGE = ("2025-03-10 00:00:00", "2025-03-17 00:00:00")
DEFAULT_FRAGMENT = '{"interval": "5min"}'


def lookup_by_key(spark: SparkSession, tables_dir: str, keys: DataFrame | list[str] | None = None) -> DataFrame:
    """Landing rows whose key is in ``keys`` (a DataFrame with ``kafka_key`` or a list).
    By default the key set is every key of the archive, so the lookup reconciles the
    two stores by key."""
    configure(spark)
    land = landing(spark, tables_dir)
    if isinstance(keys, list):
        return by_key_list(land, keys)
    if keys is None:
        keys = read_table(spark, tables_dir, "archive_rows", ["kafka_key"])
    return by_keys(land, keys)


def lookup_by_ingest_time(spark: SparkSession, tables_dir: str, lo: str | dt.datetime | None = None,
                          hi: str | dt.datetime | None = None) -> DataFrame:
    """Landing rows with ``lo <= ingested_at < hi`` (UTC)."""

    configure(spark)
    lo = lo if lo is not None else DEFAULT_RANGE[0]
    hi = hi if hi is not None else DEFAULT_RANGE[1]
    return in_time_range(landing(spark, tables_dir), lo, hi)


def lookup_by_payload(spark: SparkSession, tables_dir: str, fragment: str | None = None, key: str | None = None) -> DataFrame:
    """Landing rows whose payload has top-level member ``key``, or contains the JSON
    ``fragment`` (default: 5-minute bars)."""
    configure(spark)
    land = landing(spark, tables_dir)
    if key is not None:
        return has_key(land, key)
    return contains_fragment(land, fragment if fragment is not None else DEFAULT_FRAGMENT)


def preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` landing rows with the smallest id: a repeatable sample. Each partition
    keeps its own top ``n`` before one small merge."""
    configure(spark)
    return landing(spark, tables_dir).orderBy("id").limit(n)


def daily_avg_volume_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average volume and number of bars with a volume per symbol and key date."""

    configure(spark)
    staged = ops.with_payload_members(landing(spark, tables_dir).select("kafka_key", "kafka_value"),
                                      {"m_symbol": "symbol", "m_volume": "volume"})
    staged = staged.select(
        string_of_kind(F.col("m_symbol"), F.col("m_symbol_kind")).alias("symbol"),
        key_date(F.col("kafka_key")).alias("date"),
        number_of_kind(F.col("m_volume"), F.col("m_volume_kind")).alias("volume"),
    )
    return staged.groupBy("symbol", "date").agg(F.avg("volume").alias("avg_volume"), F.count("volume").alias("bars"))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key date: rows, rows ingested more than a day after the date, and the
    largest delay in days."""
    configure(spark)
    staged = landing(spark, tables_dir).select(
        key_date(F.col("kafka_key")).alias("date"), F.to_date("ingested_at").alias("ingest_date"))
    staged = staged.withColumn("delay", F.date_diff("ingest_date", "date"))
    return staged.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("delay") > 1).alias("late_rows"),
        F.max("delay").cast("int").alias("max_delay_days"),
    )


def dedup_bars_natural_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One landing row per bar (symbol, interval, bar time), the latest insert, with the
    number of copies; written as a table and returned as read back."""
    configure(spark)
    result = ops.latest_per_natural_key(landing(spark, tables_dir))
    target = f"{run_dir(spark, 'dedup_bars_natural_key')}/bars"
    return overwrite(result, target).read(spark)


def daily_avg_volume_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average volume per series and trading date, each bar counted once, with the volume of
    its latest row. Only keys, ids and volumes are shuffled, not payloads."""
    configure(spark)
    rows = ops.natural_key(landing(spark, tables_dir).select("id", "kafka_value"))
    bars = rows.groupBy(*ops.NATURAL_KEY).agg(F.max_by("volume", "id").alias("volume"))
    staged = bars.select("symbol", "interval", day_of_text(F.col("timestamp")).alias("date"), "volume")
    return staged.groupBy("symbol", "interval", "date").agg(
        F.avg("volume").alias("avg_volume"), F.count(F.lit(1)).alias("bars"))


def payload_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which top-level members occur in object payloads, with which JSON types and how
    often. Each object is exploded once into its members (an empty object into one
    NULL member) and the members are typed in ordinary projections; the first entry
    of each object also counts the object, so the total comes from the same counts.

    A VARIANT does not tell a long integer from a number with a fraction of zeros, so
    payloads with that many digits are typed by the numbers' text."""
    configure(spark)
    objects = landing(spark, tables_dir).select("kafka_value").filter(
        text_kind(F.col("kafka_value")) == "object"
    ).select(F.try_variant_get(strict_json(F.col("kafka_value")), "$", "map<string,variant>").alias("members"),
             F.when(F.col("kafka_value").rlike(r"\d{19}"), F.col("kafka_value")).alias("digits"))
    objects = filter_computed(objects, F.col("members").isNotNull())
    entries = objects.select("digits", F.posexplode_outer("members").alias("pos", "member", "value"))
    entries = entries.select("digits", "member", "value", F.schema_of_variant("value").alias("schema"),
                             (F.col("pos").isNull() | (F.col("pos") == 0)).cast("int").alias("first"))
    typed = entries.select("digits", "member", kind_of_schema(F.col("value"), F.col("schema")).alias("json_type"), "first")
    written = F.when(last_member_text(F.col("digits"), F.col("member")).rlike(r"^-?\d+$"), "integer").otherwise("number")
    long = F.col("digits").isNotNull() & F.col("json_type").isin("integer", "number")
    typed = typed.withColumn("json_type", F.when(long, written).otherwise(F.col("json_type")))
    counts = typed.groupBy("member", "json_type").agg(F.count(F.lit(1)).alias("rows"), F.sum("first").alias("objects"))
    total = counts.select(F.sum("objects")).scalar()
    return counts.withColumn("share", F.col("rows") / total).filter(F.col("member").isNotNull()).select(
        "member", "json_type", "rows", "share")


def landing_typed_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed bar payloads as typed bars; accepted bars and rejects are written to
    separate tables and returned together."""
    configure(spark)
    out_dir = run_dir(spark, "landing_typed_bars")
    result = typed_landing_bars(landing(spark, tables_dir)).checkpoint()
    accepted = overwrite(result.filter(F.col("reject_reason").isNull()), f"{out_dir}/bars").read(spark)
    rejects = overwrite(result.filter(F.col("reject_reason").isNotNull()), f"{out_dir}/rejects").read(spark)
    return accepted.unionByName(rejects)


def structured_response_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed bars of whole quote documents that landed in the relational store, tagged
    with the symbol and interval named in their ``Meta Data``."""
    configure(spark)
    docs = ops.with_payload_members(landing(spark, tables_dir).select("id", "kafka_value"), {"m_meta": "Meta Data"})
    docs = with_members(docs.select("id", "kafka_value", "m_meta"), "m_meta",
                        {"m_symbol": "2. Symbol", "m_interval": "4. Interval"})
    docs = docs.select(
        F.col("id").alias("response_id"),
        F.when(F.col("m_symbol_kind") == "string", F.try_variant_get("m_symbol", "$", "string")).alias("symbol"),
        F.when(F.col("m_interval_kind") == "string", F.try_variant_get("m_interval", "$", "string")).alias("interval"),
        F.lit(200).alias("status"),
        F.col("kafka_value").alias("body"),
    )
    docs = filter_computed(docs, F.col("symbol").isNotNull() & F.col("interval").isNotNull())
    bars = accepted_typed_bars(docs, keep=("symbol", "interval"), strings_only=True)
    return bars.select(F.col("response_id").alias("id"), "symbol", "interval", "timestamp",
                       "open", "high", "low", "close", "volume")


def landing_table_scan(spark: SparkSession, tables_dir: str, source: TableRef | None = None, partitions: int = 8,
                       lower: int | None = None, upper: int | None = None) -> DataFrame:
    """The whole landing table read in parallel ranges of id (all five columns).
    Rows outside the bounds land in the first and last ranges."""
    configure(spark)
    source = source or TableRef(path=table_path(tables_dir, "landing_rows"))
    return read_ranges(spark, source, "id", partitions, lower, upper).select(*LANDING_COLUMNS)


def processed_frame(landing_df: DataFrame, at: dt.datetime | str | None = None) -> DataFrame:
    """Processed rows: landing rows with a payload, stamped with one run time."""
    return ops.stamp_processed(ops.drop_null_payloads(landing_df), at)


def refresh_processed_table(spark: SparkSession, tables_dir: str, target: TableRef | str | None = None,
                            wide_target: TableRef | str | None = None) -> DataFrame:
    """Rebuild the processed table (overwrite, schema included, refusing its own source),
    then copy it to the wide-column store. Errors propagate and fail the run."""
    configure(spark)
    out_dir = run_dir(spark, "refresh_processed_table")
    source = table_path(tables_dir, "landing_rows")
    target = target or f"{out_dir}/processed_data"
    written = overwrite(processed_frame(landing(spark, tables_dir)), target, sources=(source,))
    copy_table(spark, written, wide_target or f"{out_dir}/wide/processed_data")
    return written.read(spark)


def copy_table(spark: SparkSession, source: TableRef, target: TableRef | str, fmt: str = "parquet") -> TableRef:
    """Copy ``source`` to ``target`` (overwrite, so copying twice equals copying once);
    the source is left as it was and may not be the target."""
    target = target if isinstance(target, TableRef) else TableRef(path=target, fmt=fmt)
    return overwrite(source.read(spark), target, sources=(source,))


def copy_processed_to_wide_store(spark: SparkSession, tables_dir: str, wide_target: TableRef | str | None = None) -> DataFrame:
    """Build the processed table, copy it to the wide-column store and return the copy."""
    configure(spark)
    out_dir = run_dir(spark, "copy_processed_to_wide_store")
    processed = overwrite(processed_frame(landing(spark, tables_dir)), f"{out_dir}/processed_data",
                          sources=(table_path(tables_dir, "landing_rows"),))
    return copy_table(spark, processed, wide_target or f"{out_dir}/wide/processed_data").read(spark)


def table_overwrite(spark: SparkSession, tables_dir: str, target: TableRef | str | None = None) -> DataFrame:
    """Write the daily average volume over ``target`` (whatever it held before, schema
    included) and return the table as read back: only the new rows and columns remain.
    A target that is the landing table itself is refused before anything is written."""
    configure(spark)
    source = table_path(tables_dir, "landing_rows")
    target = target or f"{run_dir(spark, 'table_overwrite')}/result"
    return overwrite(daily_avg_volume_frame(landing(spark, tables_dir)), target, sources=(source,)).read(spark)


def sync_processed_to_wide_store(spark: SparkSession, tables_dir: str, target: str, width: int = 1_000_000) -> DataFrame:
    """Bring the copy of the landing rows with a payload at ``target`` up to date and return the
    differences found. A second run finds none."""
    configure(spark)
    rows = ops.drop_null_payloads(landing(spark, tables_dir))
    return sync_copy(spark, rows, target, (table_path(tables_dir, "landing_rows"),), width)


def landing_incremental_refresh(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Append only landing rows above the stored high-water mark of id to the processed
    table, then store the new mark. Runs twice: the second run finds nothing new and
    leaves the table as it is."""
    configure(spark)
    job = IncrementalRefresh(spark, state_dir or run_dir(spark, "landing_incremental_refresh"))
    land = landing(spark, tables_dir)
    job.run(land)
    job.run(land)
    return job.table()


def landing_archive_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries (key, payload compared as JSON) with their occurrence counts in the
    landing table and the archive. One aggregation over the union of both stores: no
    join, and a hot key is combined partially before the shuffle."""
    configure(spark)
    land = landing(spark, tables_dir).filter(F.col("kafka_value").isNotNull()).select(
        "kafka_key", "kafka_value", F.lit(0).alias("store"), F.col("id").alias("landing_id"),
        F.lit(None).cast("string").alias("archive_id"))
    arch = read_table(spark, tables_dir, "archive_rows", ["id", "kafka_key", "kafka_value"]).select(
        "kafka_key", "kafka_value", F.lit(1).alias("store"), F.lit(None).cast("bigint").alias("landing_id"),
        F.col("id").alias("archive_id"))
    canonical = F.coalesce(canonical_json(F.col("kafka_value")), F.col("kafka_value"))
    # 128 bits of SHA-256 stand for the canonical text, which would be shuffled beside the payload.
    both = land.unionByName(arch).withColumn("digest", F.substring(F.unhex(F.sha2(canonical, 256)), 1, 16))
    return both.groupBy("kafka_key", "digest").agg(
        F.min_by("kafka_value", F.struct("store", "landing_id", "archive_id")).alias("payload"),
        F.count_if(F.col("store") == 0).alias("landing_rows"),
        F.count_if(F.col("store") == 1).alias("archive_rows"),
    ).drop("digest")


# DuckDB statements stating some results in plain SQL, over views named like the tables.

# Landing rows whose payload is not SQL NULL.
NON_NULL_PAYLOADS_SQL = """
SELECT id, kafka_key, kafka_value,
       CAST(ingested_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS ingested_at,
       CAST(created_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS created_at
FROM landing_rows WHERE kafka_value IS NOT NULL
"""

# The five landing rows with the smallest id.
FIRST_LANDING_ROWS_SQL = """
SELECT id, kafka_key, kafka_value,
       CAST(ingested_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS ingested_at,
       CAST(created_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS created_at
FROM landing_rows ORDER BY id LIMIT 5
"""

# Landing rows ingested in the default week.
LANDING_ROWS_IN_DEFAULT_WEEK_SQL = """
SELECT id, kafka_key, kafka_value,
       CAST(ingested_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS ingested_at,
       CAST(created_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS created_at
FROM landing_rows
WHERE ingested_at >= TIMESTAMPTZ '2025-03-10 00:00:00+00' AND ingested_at < TIMESTAMPTZ '2025-03-17 00:00:00+00'
"""

# Landing rows whose key is a key of the archive.
LANDING_ROWS_WITH_ARCHIVED_KEYS_SQL = """
SELECT id, kafka_key, kafka_value,
       CAST(ingested_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS ingested_at,
       CAST(created_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS created_at
FROM landing_rows WHERE kafka_key IN (SELECT kafka_key FROM archive_rows WHERE kafka_key IS NOT NULL)
"""

# Rows, late rows and the largest delay per key date.
LATE_ARRIVALS_BY_KEY_DATE_SQL = """
WITH keyed AS (
  SELECT TRY_CAST(regexp_extract(regexp_replace(kafka_key, '^\\s+|\\s+$', '', 'g'),
                                 '^([0-9]{4}-[0-9]{2}-[0-9]{2})($|[ T])', 1) AS DATE) AS date,
         CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS ingest_date
  FROM landing_rows)
SELECT date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE date_diff('day', date, ingest_date) > 1) AS BIGINT) AS late_rows,
       CAST(max(date_diff('day', date, ingest_date)) AS INTEGER) AS max_delay_days
FROM keyed GROUP BY date
"""
