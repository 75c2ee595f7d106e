"""Record contracts checked on JSON payloads: the six-string stock record and the
feature record with its union-typed value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstack.functions.jsontext import kind, strict_json, text_kind, with_members
from tickstack.functions.planning import filter_computed

STOCK_FIELDS = ("timestamp", "open", "high", "low", "close", "volume")
FEATURE_VALUE_TYPE = "struct<member0: double, member1: string, member2: int>"


def conform_stock(records: DataFrame, column: str = "kafka_value") -> DataFrame:
    """Add ``reject_reason`` ('not_object', 'missing_field', 'not_string') and the six
    string fields (NULL for rejects)."""
    text = F.col(column)
    staged = records.withColumn("_p", F.when(text_kind(text) == "object", strict_json(text)))
    staged = with_members(staged, "_p", {"m_" + f: f for f in STOCK_FIELDS})
    present = F.lit(True)
    strings = F.lit(True)
    for f in STOCK_FIELDS:
        present = present & F.col("m_" + f).isNotNull()
        strings = strings & (F.col("m_" + f + "_kind") == "string")
    reason = (F.when(F.col("_p").isNull(), F.lit("not_object")).when(~present, F.lit("missing_field"))
              .when(~strings, F.lit("not_string")))
    staged = staged.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    fields = [F.when(ok, F.try_variant_get(F.col("m_" + f), "$", "string")).alias(f) for f in STOCK_FIELDS]
    return staged.select(*[c for c in records.columns if c != column], *fields, "reject_reason")


def feature_value(value: Column, k: Column) -> Column:
    """The union member for a feature value of JSON type ``k``: NULL struct for absent or
    null, member1 for strings, member2 for integers within 32 bits, member0 for other
    numbers."""
    as_int = F.try_variant_get(value, "$", "int")
    return (
        F.when(value.isNull() | (k == "null"), F.lit(None).cast(FEATURE_VALUE_TYPE))
        .when(k == "string", F.struct(F.lit(None).cast("double").alias("member0"),
                                      F.try_variant_get(value, "$", "string").alias("member1"),
                                      F.lit(None).cast("int").alias("member2")))
        .when((k == "integer") & as_int.isNotNull(), F.struct(F.lit(None).cast("double").alias("member0"),
                                                               F.lit(None).cast("string").alias("member1"),
                                                               as_int.alias("member2")))
        .when(k.isin("integer", "number"), F.struct(F.try_variant_get(value, "$", "double").alias("member0"),
                                                    F.lit(None).cast("string").alias("member1"),
                                                    F.lit(None).cast("int").alias("member2")))
    )


FEATURE_MEMBERS = {"m_id": "feature_id", "m_name": "feature_name", "m_ts": "timestamp", "_value": "feature_value"}


def parse_features(records: DataFrame) -> DataFrame:
    """Add ``_p`` (the payload), its members (``m_id``, ``m_name``, ``m_ts`` and ``_value``,
    each with ``_kind``) and ``reject_reason`` ('bad_json', 'missing_field', 'bad_type' or
    NULL)."""
    text = F.col("payload")
    staged = records.withColumn("_p", F.when(text_kind(text) == "object", strict_json(text)))
    staged = with_members(staged, "_p", FEATURE_MEMBERS)
    present = F.col("m_id").isNotNull() & F.col("m_name").isNotNull() & F.col("m_ts").isNotNull()
    types_ok = ((F.col("m_id_kind") == "string") & (F.col("m_name_kind") == "string")
                & (F.col("m_ts_kind") == "integer") & F.try_variant_get(F.col("m_ts"), "$", "bigint").isNotNull()
                & (F.col("_value").isNull() | F.col("_value_kind").isin("null", "string", "integer", "number")))
    reason = (F.when(F.col("_p").isNull(), F.lit("bad_json")).when(~present, F.lit("missing_field"))
              .when(~types_ok, F.lit("bad_type")))
    return staged.withColumn("reject_reason", reason)


# Milliseconds that still fit a TIMESTAMP, which counts microseconds in 64 bits.
MAX_MILLIS = (2**63 - 1) // 1000


def conform_features(records: DataFrame) -> DataFrame:
    """One row per record_id with the resolved feature fields or a ``reject_reason``. A
    timestamp beyond what a TIMESTAMP can hold leaves ``event_time`` NULL."""
    staged = parse_features(records.dropDuplicates(["record_id"]))
    ok = F.col("reject_reason").isNull()
    ts = F.try_variant_get(F.col("m_ts"), "$", "bigint")
    return staged.select(
        "record_id",
        F.when(ok, F.try_variant_get(F.col("m_id"), "$", "string")).alias("feature_id"),
        F.when(ok, F.try_variant_get(F.col("m_name"), "$", "string")).alias("feature_name"),
        F.when(ok, feature_value(F.col("_value"), F.col("_value_kind"))).alias("feature_value"),
        F.when(ok, ts).alias("timestamp"),
        F.when(ok & ts.between(-MAX_MILLIS, MAX_MILLIS), F.timestamp_millis(ts)).alias("event_time"),
        "reject_reason",
    )


def latest_feature_values(records: DataFrame) -> DataFrame:
    """Per (feature_id, feature_name) of valid records: the value with the largest
    timestamp, ties to the latest ``received_at``, then the larger record_id."""
    staged = filter_computed(parse_features(records), F.col("reject_reason").isNull())
    value_text = F.when(F.col("_value").isNotNull() & (F.col("_value_kind") != "null"), F.to_json(F.col("_value")))
    ts = F.try_variant_get(F.col("m_ts"), "$", "bigint")
    rows = staged.select(
        F.try_variant_get(F.col("m_id"), "$", "string").alias("feature_id"),
        F.try_variant_get(F.col("m_name"), "$", "string").alias("feature_name"),
        value_text.alias("value_text"), ts.alias("timestamp"), "record_id", "received_at")
    winner = F.max_by(F.struct("value_text", "timestamp", "record_id"), F.struct("timestamp", "received_at", "record_id"))
    return rows.groupBy("feature_id", "feature_name").agg(winner.alias("w")).select(
        "feature_id", "feature_name", "w.value_text", "w.timestamp", "w.record_id")


# Members of each record contract with the JSON types they may have; an optional one may be absent.
STOCK_CONTRACT = {name: ("string",) for name in STOCK_FIELDS}
FEATURE_CONTRACT = {"feature_id": ("string",), "feature_name": ("string",), "timestamp": ("integer",),
                    "feature_value": ("null", "string", "integer", "number")}
OPTIONAL = ("feature_value",)


def contract_drift(records: DataFrame, payload: str, received: str, contract: dict[str, tuple[str, ...]]) -> DataFrame:
    """Where JSON objects in ``payload`` depart from ``contract``: one row per ``member``, ``issue`` and
    ``json_type``, with the number of ``payloads`` and the first and last UTC day in ``received``.

    A member that the contract lacks is ``new``, one of another type ``retyped``, and a required
    one that is absent ``missing`` (without a type). Payloads that are no objects do not count."""
    text = F.col(payload)
    parsed = records.select(F.to_date(received).alias("day"), F.when(text_kind(text) == "object", strict_json(text)).alias("object"))
    members = parsed.select("day", F.try_variant_get("object", "$", "map<string,variant>").alias("members"))
    required = F.array(*[F.lit(name) for name in contract if name not in OPTIONAL])
    absent = F.filter(required, lambda name: ~F.map_contains_key("members", name))
    entries = F.concat(F.map_entries("members"), F.transform(absent, lambda name: F.struct(name.alias("key"), F.lit(None).cast("variant").alias("value"))))
    typed = members.select("day", F.explode(entries).alias("entry")).select("day", F.col("entry.key").alias("member"), kind(F.col("entry.value")).alias("json_type"))
    allowed = F.lit(False)
    for name, types in contract.items():
        allowed = allowed | ((F.col("member") == name) & F.col("json_type").isin(*types))
    issue = F.when(F.col("json_type").isNull(), "missing").when(~F.col("member").isin(*contract), "new").when(~allowed, "retyped")
    # The counts are few, so the contract is held against them rather than against every member.
    counts = typed.groupBy("member", "json_type").agg(F.count(F.lit(1)).alias("payloads"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    return counts.withColumn("issue", issue).filter(F.col("issue").isNotNull()).select("member", "issue", "json_type", "payloads", "first_day", "last_day")
