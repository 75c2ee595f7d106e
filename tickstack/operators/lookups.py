"""Lookups on the landing table by key, ingest time and JSON payload."""

from __future__ import annotations

import datetime as dt
import json
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstack.functions.jsontext import NUMBER_MARK, kind, member, number_by_value, strict_json, text_kind, with_exact_numbers
from tickstack.functions.planning import filter_computed


def by_keys(landing: DataFrame, keys: DataFrame, key_column: str = "kafka_key") -> DataFrame:
    """Landing rows whose key equals one of ``keys`` exactly; each row at most once.

    A left semi join: the key set is reduced to distinct keys before the shuffle, and
    adaptive execution broadcasts it when it turns out small or splits a skewed key.
    """
    wanted = keys.select(F.col(key_column).alias("kafka_key")).filter(F.col("kafka_key").isNotNull()).distinct()
    return landing.join(wanted, "kafka_key", "left_semi").select(*landing.columns)


def by_key_list(landing: DataFrame, keys: list[str]) -> DataFrame:
    """Landing rows whose key is in a short literal list."""
    return landing.filter(F.col("kafka_key").isin(list(dict.fromkeys(keys))))


def in_time_range(df: DataFrame, lo: dt.datetime | str, hi: dt.datetime | str, column: str = "ingested_at") -> DataFrame:
    """Rows with ``lo <= column < hi``; NULL never matches. The predicate is pushed to
    the Parquet scan."""
    lo_c = F.lit(lo).cast("timestamp")
    hi_c = F.lit(hi).cast("timestamp")
    return df.filter((F.col(column) >= lo_c) & (F.col(column) < hi_c))


def at_instant(df: DataFrame, t: dt.datetime, column: str = "ingested_at") -> DataFrame:
    """Rows ingested exactly at ``t``: the range from ``t`` to one microsecond later."""
    return in_time_range(df, t, t + dt.timedelta(microseconds=1), column)


def _matcher(fragment: Any, exact: bool):
    """One-argument predicate for ``exists``: an array element contains ``fragment``."""
    return lambda element: _contains(element, fragment, exact)


def _has_long_number(fragment: Any) -> bool:
    """Whether a number in ``fragment`` has more than 38 digits, which a VARIANT would round."""
    if isinstance(fragment, (dict, list)):
        return any(map(_has_long_number, fragment.values() if isinstance(fragment, dict) else fragment))
    return isinstance(fragment, (int, float)) and abs(fragment) >= 10**38


def _contains(value: Column, fragment: Any, exact: bool = False) -> Column:
    """Condition that the VARIANT ``value`` contains the JSON ``fragment``. With ``exact``, numbers in
    ``value`` are marked strings of their spelling (:func:`with_exact_numbers`)."""
    k = kind(value)
    if isinstance(fragment, dict):
        cond = k == "object"
        for name, sub in fragment.items():
            cond = cond & _contains(member(value, name), sub, exact)
        return cond
    if isinstance(fragment, list):
        cond = k == "array"
        items = F.try_variant_get(value, "$", "array<variant>")
        for sub in fragment:
            cond = cond & F.exists(items, _matcher(sub, exact))
        return cond
    if fragment is None:
        return F.coalesce(k == "null", F.lit(False))
    if isinstance(fragment, bool):
        return (k == "boolean") & (F.try_variant_get(value, "$", "boolean") == F.lit(fragment))
    if isinstance(fragment, (int, float)) and exact:
        text = F.try_variant_get(value, "$", "string")
        same = number_by_value(F.substring(text, 2, 2**31 - 1)) == number_by_value(F.lit(str(fragment)))
        return (k == "string") & text.startswith(NUMBER_MARK) & same
    if isinstance(fragment, (int, float)):
        # Two integers are compared digit by digit, all other numbers as doubles.
        whole = isinstance(fragment, int) & (k == "integer")
        exact = F.try_variant_get(value, "$", "decimal(38,0)") == F.lit(str(fragment)).try_cast("decimal(38,0)")
        as_double = F.try_variant_get(value, "$", "double") == F.lit(float(fragment))
        return k.isin("integer", "number") & F.coalesce(F.when(whole, exact), as_double)
    return (k == "string") & (F.try_variant_get(value, "$", "string") == F.lit(str(fragment)))


def _with_payload(landing: DataFrame) -> DataFrame:
    text = F.col("kafka_value")
    return landing.withColumn("_payload", F.when(text_kind(text).isin("object", "array"), strict_json(text)))


def has_key(landing: DataFrame, key: str) -> DataFrame:
    """Rows whose payload is a JSON object with top-level member ``key``."""
    staged = _with_payload(landing)
    cond = (text_kind(F.col("kafka_value")) == "object") & member(F.col("_payload"), key).isNotNull()
    return filter_computed(staged, F.coalesce(cond, F.lit(False))).drop("_payload")


def contains_fragment(landing: DataFrame, fragment: str | Any) -> DataFrame:
    """Rows whose payload contains ``fragment`` (JSON text or a parsed value):
    objects contain each member, arrays each element in some element, numbers compare
    by value and never equal strings. Unparsable and NULL payloads never match.
    The payload is parsed once into a column that the containment test reads."""
    frag = json.loads(fragment) if isinstance(fragment, str) else fragment
    staged, exact = landing.withColumn("_payload", strict_json(F.col("kafka_value"))), _has_long_number(frag)
    if exact:
        staged = staged.withColumn("_payload", with_exact_numbers(F.col("_payload"), F.col("kafka_value")))
    cond = _contains(F.col("_payload"), frag, exact)
    return filter_computed(staged, F.coalesce(cond, F.lit(False))).drop("_payload")
