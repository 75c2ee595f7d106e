"""Bar fields from JSON payloads: raw text, typed values and reasons for rejects.

Members are extracted with :func:`tickstack.functions.jsontext.with_members`, so each
member is looked up and typed once per row, and validity filters go through
:func:`tickstack.functions.planning.filter_computed`, so payloads are parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstack.functions.dates import bar_time
from tickstack.functions.jsontext import exact_text, strict_json, string_or_literal, text_kind, with_members
from tickstack.functions.numbers import (decimal_text_to_double, finite, integer_of_kind, integer_text_to_long,
                                         number_of_kind, string_of_kind)
from tickstack.functions.planning import filter_computed

# Field names of a bar inside a quote document, in order, and their message names.
QUOTE_FIELDS = ("1. open", "2. high", "3. low", "4. close", "5. volume")
BAR_FIELDS = ("open", "high", "low", "close", "volume")
PRICES = ("open", "high", "low", "close")


def _m(name: str) -> Column:
    return F.col("m_" + name)


def _k(name: str) -> Column:
    return F.col("m_" + name + "_kind")


def _drop_members(df: DataFrame, names) -> DataFrame:
    return df.drop(*[c for n in names for c in ("m_" + n, "m_" + n + "_kind")])


def quote_bar_columns(exploded: DataFrame, bar: str = "bar") -> DataFrame:
    """For exploded quote bars (VARIANT column ``bar``) add ``reject_reason``
    ('not_object', 'missing_field', 'bad_price', 'bad_volume' or NULL), the five fields
    as text (``raw_<field>``, NULL for non-objects and missing fields) and typed
    (``open`` .. ``volume``, NULL unless the whole bar converts).

    Prices convert from trimmed finite decimal strings (exponent allowed) or finite JSON
    numbers; volume from a trimmed optional sign and digits within 64 bits, or a JSON
    integer. Text keeps strings as they are and JSON null as NULL. Numbers that the series was
    read with as marked strings (``exact``) keep their spelling and do not convert."""
    staged = exploded.select("*", F.schema_of_variant(F.col(bar)).alias("_bar_schema"))
    staged = with_members(staged, bar, {"m_" + b: q for q, b in zip(QUOTE_FIELDS, BAR_FIELDS)})
    is_object = F.col("_bar_schema").startswith("OBJECT")
    present = F.lit(True)
    for b in BAR_FIELDS:
        present = present & _m(b).isNotNull()
    typed = {p: F.when(_k(p) == "string", decimal_text_to_double(F.try_variant_get(_m(p), "$", "string")))
             .when(_k(p).isin("integer", "number"), finite(F.try_variant_get(_m(p), "$", "double"))) for p in PRICES}
    typed["volume"] = (F.when(_k("volume") == "string", integer_text_to_long(F.try_variant_get(_m("volume"), "$", "string")))
                       .when(_k("volume") == "integer", F.try_variant_get(_m("volume"), "$", "bigint")))
    raw = {b: F.when(_k(b) == "string", string_or_literal(_m(b)))
           .when(_k(b) != "null", exact_text(_m(b))) for b in BAR_FIELDS}
    staged = staged.select("*", *[typed[b].alias("_t_" + b) for b in BAR_FIELDS], *[raw[b].alias("_r_" + b) for b in BAR_FIELDS],
                           is_object.alias("_is_object"), present.alias("_present"))
    prices_ok = F.col("_t_open").isNotNull() & F.col("_t_high").isNotNull() & F.col("_t_low").isNotNull() & F.col("_t_close").isNotNull()
    reason = (F.when(~F.col("_is_object"), F.lit("not_object")).when(~F.col("_present"), F.lit("missing_field"))
              .when(~prices_ok, F.lit("bad_price")).when(F.col("_t_volume").isNull(), F.lit("bad_volume")))
    staged = staged.withColumn("reject_reason", reason)
    readable = F.col("_is_object") & F.col("_present")
    ok = F.col("reject_reason").isNull()
    out = staged.select(
        "*", *[F.when(readable, F.col("_r_" + b)).alias("raw_" + b) for b in BAR_FIELDS],
        *[F.when(ok, F.col("_t_" + b)).alias(b) for b in BAR_FIELDS])
    return _drop_members(out, BAR_FIELDS).drop(
        "_bar_schema", "_is_object", "_present", *["_t_" + b for b in BAR_FIELDS], *["_r_" + b for b in BAR_FIELDS])


def message_fields(parsed: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``symbol``, ``interval``, ``timestamp`` (JSON strings, else NULL), prices (JSON
    numbers or numeric text, finite) and ``volume`` (JSON integer or integer text) from a
    bar message payload."""
    names = ("symbol", "interval", "timestamp", *BAR_FIELDS)
    staged = with_members(parsed, payload, {"m_" + n: n for n in names})
    return _drop_members(staged.select(
        "*",
        *[string_of_kind(_m(n), _k(n)).alias(n) for n in ("symbol", "interval", "timestamp")],
        *[number_of_kind(_m(p), _k(p)).alias(p) for p in PRICES],
        integer_of_kind(_m("volume"), _k("volume")).alias("volume"),
    ), names)


def parse_payload(text: Column) -> Column:
    """Strict JSON VARIANT of a UTF-8 payload when it is an object, else NULL."""
    return F.when(F.is_valid_utf8(text) & (text_kind(text) == "object"), strict_json(text))


def usable_bars(messages: DataFrame) -> DataFrame:
    """Usable bars of topic messages (any topic): value valid UTF-8 strict JSON forming
    an object with string ``symbol``, ``interval`` and ``timestamp`` (a
    ``yyyy-MM-dd HH:mm:ss`` time), finite prices and an integer volume, each a JSON
    number or a trimmed numeric string. Keeps ``msg_ts``, ``topic``, ``partition`` and
    ``offset`` for choosing among copies."""
    parsed = messages.select(
        F.col("timestamp").alias("msg_ts"), "topic", "partition", "offset",
        parse_payload(F.col("value").cast("string")).alias("payload"))
    fields = message_fields(parsed).drop("payload")
    ok = F.col("symbol").isNotNull() & F.col("interval").isNotNull() & bar_time(F.col("timestamp")).isNotNull()
    for c in BAR_FIELDS:
        ok = ok & F.col(c).isNotNull()
    return filter_computed(fields, ok)


def latest_copies(bars: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per bar (symbol, interval, timestamp): the copy with the latest message
    timestamp, ties to the larger partition, then offset (then topic). ``max_by`` runs
    as a partial aggregate before the shuffle, so repeated copies are combined where
    they are read; the shuffle key includes the bar time, so a hot symbol spreads."""
    value = F.struct(*BAR_FIELDS, F.col("msg_ts").alias("updated_at"), *extra)
    order = F.struct("msg_ts", "partition", "offset", "topic")
    return (
        bars.groupBy("symbol", "interval", "timestamp")
        .agg(F.max_by(value, order).alias("b"))
        .select("symbol", "interval", "timestamp", "b.*")
    )


def kept_bars(messages: DataFrame) -> DataFrame:
    """Usable bars reduced to their winning copies."""
    return latest_copies(usable_bars(messages))


def landing_typed_bars(landing: DataFrame) -> DataFrame:
    """One row per landing id: typed bar columns for valid bar payloads, or NULLs and a
    ``reject_reason`` ('no_payload', 'not_object', 'missing_field', 'bad_price',
    'bad_volume'). A price is a finite JSON number or finite decimal text; the volume a
    JSON integer or integer text within 64 bits. ``symbol`` is the payload's string
    ``symbol`` member, if any."""
    text = F.col("kafka_value")
    staged = landing.select("id", "kafka_value", F.when(text_kind(text) == "object", strict_json(text)).alias("payload"))
    names = ("symbol", "timestamp", *BAR_FIELDS)
    staged = with_members(staged, "payload", {"m_" + n: n for n in names})
    required = ("timestamp", *BAR_FIELDS)
    staged = staged.select(
        "id", "kafka_value", "payload",
        *[_m(n).isNotNull().alias("_has_" + n) for n in required],
        string_of_kind(_m("symbol"), _k("symbol")).alias("_symbol"),
        string_of_kind(_m("timestamp"), _k("timestamp")).alias("_timestamp"),
        *[number_of_kind(_m(p), _k(p)).alias("_" + p) for p in PRICES],
        integer_of_kind(_m("volume"), _k("volume")).alias("_volume"),
    )
    present = F.lit(True)
    for n in required:
        present = present & F.col("_has_" + n)
    prices_ok = F.col("_open").isNotNull() & F.col("_high").isNotNull() & F.col("_low").isNotNull() & F.col("_close").isNotNull()
    reason = (F.when(F.col("kafka_value").isNull(), F.lit("no_payload"))
              .when(F.col("payload").isNull(), F.lit("not_object"))
              .when(~present | F.col("_timestamp").isNull(), F.lit("missing_field"))
              .when(~prices_ok, F.lit("bad_price"))
              .when(F.col("_volume").isNull(), F.lit("bad_volume")))
    staged = staged.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    return staged.select(
        "id", *[F.when(ok, F.col("_" + c)).alias(c) for c in ("symbol", "timestamp", *BAR_FIELDS)], "reject_reason")
