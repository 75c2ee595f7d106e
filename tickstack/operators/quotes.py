"""Quote documents: pick the series, stop unusable answers, explode and convert bars.

A response qualifies when its status is 200 and its body is a JSON object whose
member named exactly ``Time Series (<interval>)`` (the interval column as given) is a
non-empty object. Each bar time of that series gives one row; a bar time repeated in
one body keeps its last value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstack.functions.jsontext import exact_text, last_member_text, member_by, strict_json, text_kind, with_exact_numbers
from tickstack.functions.planning import filter_computed
from tickstack.operators.bars import BAR_FIELDS, PRICES, quote_bar_columns

HTTP_STATUS = "http_status"
NOT_JSON = "not_json"
NO_SERIES = "no_series"
EMPTY_SERIES = "empty_series"


def series_label(interval: Column) -> Column:
    """``Time Series (<interval>)``; NULL when the interval is NULL."""
    return F.concat(F.lit("Time Series ("), interval, F.lit(")"))


def with_series(responses: DataFrame, exact: bool = False) -> DataFrame:
    """Add ``label``, ``body_is_object``, ``series`` (VARIANT of the labelled member, NULL
    when absent) and ``series_map`` (its members when it is an object). With ``exact``, numbers
    in it are marked strings of their spelling (:func:`with_exact_numbers`)."""
    body = F.col("body")
    staged = responses.withColumn("label", series_label(F.col("interval"))).withColumn(
        "doc", F.when(text_kind(body) == "object", strict_json(body))
    )
    if exact:
        staged = staged.withColumn("doc", with_exact_numbers(F.col("doc"), body))
    staged = staged.withColumn("body_is_object", F.col("doc").isNotNull()).withColumn(
        "series", member_by(F.col("doc"), F.col("label"))
    )
    return staged.withColumn("series_map", F.try_variant_get(F.col("series"), "$", "map<string,variant>")).drop("doc")


def reject_reason() -> Column:
    """First failing check of a response with :func:`with_series` columns."""
    return (
        F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit(HTTP_STATUS))
        .when(~F.col("body_is_object"), F.lit(NOT_JSON))
        .when(F.col("series_map").isNull(), F.lit(NO_SERIES))
        .when(F.size("series_map") == 0, F.lit(EMPTY_SERIES))
    )


def extract_series(responses: DataFrame) -> DataFrame:
    """``response_id``, ``label``, ``series`` (JSON text of the labelled member of an object
    body) and ``bars`` (its member count when it is an object)."""
    staged = with_series(responses, exact=True)
    return staged.select(
        "response_id",
        "label",
        exact_text(F.col("series")).alias("series"),
        F.size("series_map").cast("int").alias("bars"),
    ).withColumn("bars", F.when(F.col("series").isNotNull() & (F.col("bars") >= 0), F.col("bars")))


def filter_responses(responses: DataFrame) -> DataFrame:
    """Every response with ``passed`` and its ``reject_reason``."""
    staged = with_series(responses).withColumn("reject_reason", reject_reason())
    return staged.select("response_id", F.col("reject_reason").isNull().alias("passed"), "reject_reason")


def qualifying(responses: DataFrame, exact: bool = False) -> DataFrame:
    """Responses that pass :func:`filter_responses`, with their series."""
    return filter_computed(with_series(responses, exact), reject_reason().isNull())


def explode_series(responses: DataFrame, keep: tuple[str, ...] = (), exact: bool = False) -> DataFrame:
    """One row per (response, bar time) of each qualifying response: ``timestamp`` and
    ``bar`` (VARIANT). No shuffle: each document is exploded where it is read."""
    return qualifying(responses, exact).select(
        "response_id", *keep, F.explode("series_map").alias("timestamp", "bar")
    )


def written_positions(responses: DataFrame) -> DataFrame:
    """Like :func:`explode_series` plus ``position``: the bar time's 0-based place in the
    series as written, counting a repeated bar time once at its first place. ``bar`` is its JSON
    text, numbers spelt as they were."""
    keys = F.array_distinct(F.json_object_keys(last_member_text(F.col("body"), series_label(F.col("interval")))))
    positions = F.map_from_entries(F.transform(keys, lambda key, place: F.struct(key, place)))
    # Found before the series is exploded: a document is read once, not for each of its bars.
    bars = explode_series(responses.withColumn("positions", positions), ("positions",), exact=True)
    return bars.select("response_id", "timestamp", F.element_at("positions", F.col("timestamp")).alias("position"), exact_text(F.col("bar")).alias("bar"))


def raw_bars(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Exploded bars renamed to open..volume as text; bars that are not objects or lack
    a field get ``reject_reason`` and NULL fields."""
    staged = quote_bar_columns(explode_series(responses, keep, exact=True))
    reason = F.when(F.col("reject_reason").isin("not_object", "missing_field"), F.col("reject_reason"))
    return staged.select("response_id", *keep, "timestamp", *[F.col("raw_" + b).alias(b) for b in BAR_FIELDS],
                         reason.alias("reject_reason"))


def typed_bars(responses: DataFrame, keep: tuple[str, ...] = (), strings_only: bool = False) -> DataFrame:
    """Exploded bars converted to float prices and integer volume; a bar with any field
    missing or not converting gets ``reject_reason`` and NULL values. With ``strings_only``,
    JSON numbers do not convert."""
    staged = quote_bar_columns(explode_series(responses, keep, exact=strings_only))
    return staged.select("response_id", *keep, "timestamp", *BAR_FIELDS, "reject_reason")


def accepted_typed_bars(responses: DataFrame, keep: tuple[str, ...] = (), strings_only: bool = False) -> DataFrame:
    """Typed bars whose five fields all convert."""
    return filter_computed(typed_bars(responses, keep, strings_only), F.col("reject_reason").isNull()).drop("reject_reason")


def encode_messages(typed: DataFrame) -> DataFrame:
    """Topic messages of typed bars: ``key`` the bar time and ``value`` a JSON object of
    timestamp, open, high, low, close and volume (NULLs written as null), as UTF-8."""
    body = F.struct("timestamp", *PRICES, "volume")
    return typed.withColumn("key", F.encode(F.col("timestamp"), "UTF-8")).withColumn(
        "value", F.encode(F.to_json(body, {"ignoreNullFields": "false"}), "UTF-8")
    )


def encode_raw_messages(raw: DataFrame) -> DataFrame:
    """Topic messages of raw bars: six string fields."""
    body = F.struct("timestamp", *BAR_FIELDS)
    return raw.withColumn("key", F.encode(F.col("timestamp"), "UTF-8")).withColumn(
        "value", F.encode(F.to_json(body, {"ignoreNullFields": "false"}), "UTF-8")
    )


SANITY_CHECKS = (
    ("non_positive_price", "least(open, high, low, close) <= 0"),
    ("low_above_high", "low > high"),
    ("open_outside_range", "open < low OR open > high"),
    ("close_outside_range", "close < low OR close > high"),
    ("negative_volume", "volume < 0"),
)


def sanity_reason() -> Column:
    """First failing consistency check of a typed bar, NULL when all pass."""
    out = None
    for name, predicate in SANITY_CHECKS:
        out = F.when(F.expr(predicate), F.lit(name)) if out is None else out.when(F.expr(predicate), F.lit(name))
    return out


def revisions(accepted: DataFrame) -> DataFrame:
    """Bars (symbol, interval, bar time) whose values differ between the responses that
    carry them. Accepted bars need ``symbol``, ``interval`` and ``fetched_at``."""
    first_order = F.struct(F.col("fetched_at"), (-F.col("response_id")).alias("neg_id"))
    last_order = F.struct("fetched_at", "response_id")
    return (
        accepted.groupBy("symbol", "interval", "timestamp")
        .agg(
            F.count_distinct(*BAR_FIELDS).cast("int").alias("versions"),
            F.count(F.lit(1)).cast("int").alias("responses"),
            F.min_by("volume", first_order).alias("first_volume"),
            F.max_by("volume", last_order).alias("last_volume"),
        )
        .filter(F.col("versions") > 1)
    )
