"""Landing-table transforms: payload filters, clocks, volumes and natural keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstack.functions.dates import key_date
from tickstack.functions.jsontext import strict_json, text_kind, with_members
from tickstack.functions.numbers import number_of_kind, string_of_kind
from tickstack.functions.planning import filter_computed


def clock(at: dt.datetime | str | None = None) -> Column:
    """One instant for a whole run: ``at`` when given, else the query's start time
    (``current_timestamp`` is fixed once per query)."""
    if at is None:
        return F.current_timestamp()
    return F.lit(at).cast("timestamp")


def drop_null_payloads(landing: DataFrame, column: str = "kafka_value") -> DataFrame:
    """Rows whose payload is not SQL NULL; the JSON text ``null`` is kept."""
    return landing.filter(F.col(column).isNotNull())


def stamp_processed(df: DataFrame, at: dt.datetime | str | None = None, column: str = "processed_at") -> DataFrame:
    """Add ``processed_at``: one clock value on every row."""
    return df.withColumn(column, clock(at))


def stamp_ingested(df: DataFrame, at: dt.datetime | str | None = None) -> DataFrame:
    """Fill ``ingested_at`` and ``created_at`` with the batch clock when the columns are
    absent; present columns are kept as they are, explicit NULLs included."""
    now = clock(at)
    fills = {c: now for c in ("ingested_at", "created_at") if c not in df.columns}
    return df.withColumns(fills) if fills else df


def payload(text: Column) -> Column:
    """Strict JSON VARIANT of a landing payload, NULL when unparsable."""
    return strict_json(text)


def with_payload_members(df: DataFrame, members: dict[str, str], text: str = "kafka_value") -> DataFrame:
    """Add ``payload`` (strict JSON of ``text`` when it is an object) and, per
    ``column -> member``, the member and its JSON type (``column + "_kind"``)."""
    staged = df.withColumn("payload", F.when(text_kind(F.col(text)) == "object", strict_json(F.col(text))))
    return with_members(staged, "payload", members)


def with_volume(df: DataFrame, text: str = "kafka_value") -> DataFrame:
    """Add ``volume``: the payload's ``volume`` member as a double, from a JSON number or a
    string holding a decimal number; anything else NULL."""
    staged = with_payload_members(df, {"m_volume": "volume"}, text)
    return staged.withColumn("volume", number_of_kind(F.col("m_volume"), F.col("m_volume_kind"))).drop(
        "payload", "m_volume", "m_volume_kind")


def with_volume_and_date(landing: DataFrame) -> DataFrame:
    """Add ``date`` (from the message key) and ``volume`` (from the payload)."""
    return with_volume(landing.withColumn("date", key_date(F.col("kafka_key"))))


NATURAL_KEY = ("symbol", "interval", "timestamp")


def natural_key(landing: DataFrame) -> DataFrame:
    """Add ``symbol``, ``interval`` and ``timestamp`` (the bar's natural key: all three
    top-level members are JSON strings) and ``volume`` (see :func:`with_volume`), and keep
    rows that have a key."""
    staged = with_payload_members(landing, {"m_" + n: n for n in (*NATURAL_KEY, "volume")})
    staged = staged.select(
        *landing.columns, *[string_of_kind(F.col("m_" + n), F.col("m_" + n + "_kind")).alias(n) for n in NATURAL_KEY],
        number_of_kind(F.col("m_volume"), F.col("m_volume_kind")).alias("volume"))
    keyed = F.col("symbol").isNotNull() & F.col("interval").isNotNull() & F.col("timestamp").isNotNull()
    return filter_computed(staged, keyed)


def latest_per_natural_key(landing: DataFrame) -> DataFrame:
    """One row per natural key: the row with the largest id, with ``copies`` counting
    the rows sharing the key. Aggregates partially before the shuffle, so a hot
    symbol costs no more than its number of distinct bars."""
    keyed = natural_key(landing.select("id", "kafka_key", "kafka_value"))
    row = F.struct("id", "kafka_key", "kafka_value")
    return (
        keyed.groupBy(*NATURAL_KEY)
        .agg(F.max_by(row, F.col("id")).alias("r"), F.count(F.lit(1)).alias("copies"))
        .select(*NATURAL_KEY, "r.id", "r.kafka_key", "r.kafka_value", "copies")
    )
