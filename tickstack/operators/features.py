"""Features of bars, and the feature values that were known at a given moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstack.functions.dates import bar_time
from tickstack.functions.jsontext import exact_text, member, with_exact_numbers, with_members
from tickstack.functions.numbers import string_of_kind
from tickstack.functions.planning import filter_computed
from tickstack.operators.bars import parse_payload
from tickstack.operators.contracts import MAX_MILLIS, parse_features
from tickstack.operators.series import with_halo

# Bars before the current one whose volumes it is compared with.
VOLUME_WINDOW = 20


def latest_known(events: DataFrame, records: DataFrame, bucket: str = "hour") -> DataFrame:
    """The records known at each event: ``events`` (series, at and others) once for each ``name``
    with a record of the same series whose ``known_at`` is not after ``at``, with the greatest of
    these ``record`` values.

    Time is cut into buckets. What was known before a bucket is carried into it by a running
    maximum over one row per bucket. Events before the first record of a bucket or after its last
    have their answer from that row; only those between are merged with the records by time. So
    no series, however busy, is sorted as a whole.
    """
    events = events.withColumn("bucket", F.date_trunc(bucket, "at"))
    records = records.select("series", "name", "known_at", "record", F.date_trunc(bucket, "known_at").alias("bucket"))
    ends = records.groupBy("series", "name", "bucket").agg(
        F.max("record").alias("best"), F.min("known_at").alias("first"), F.max("known_at").alias("last"))
    asked = events.select("series", "bucket").distinct().join(ends.select("series", "name").distinct(), "series")
    # Dealt out as the running maximum needs them, so that one shuffle serves the grouping too.
    rows = ends.unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True).repartition("series", "name")
    timeline = rows.groupBy("series", "name", "bucket").agg(
        *[F.max(name).alias(name) for name in ("best", "first", "last", "asked")])
    earlier = Window.partitionBy("series", "name").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = timeline.withColumn("record", F.max("best").over(earlier)).filter(
        F.col("asked") & (F.col("record").isNotNull() | F.col("best").isNotNull())).drop("asked")

    columns = [name for name in events.columns if name not in ("series", "bucket", "at")]
    questions = events.join(carried, ["series", "bucket"])
    better = F.coalesce(F.col("record") < F.col("best"), F.lit(True))
    # False, not NULL, for buckets without records.
    between = F.coalesce((F.col("at") >= F.col("first")) & (F.col("at") < F.col("last")) & better, F.lit(False))
    settled = questions.filter(~between).withColumn("record", F.when(F.col("at") >= F.col("last"), F.greatest("record", "best")).otherwise(F.col("record")))

    unsettled = questions.filter(between).select("series", "name", "bucket", "at", F.lit(1).alias("is_event"), "record", *columns)
    merged = unsettled.unionByName(records.withColumnRenamed("known_at", "at").withColumn("is_event", F.lit(0)), allowMissingColumns=True)
    so_far = Window.partitionBy("series", "name", "bucket").orderBy("at", "is_event").rowsBetween(Window.unboundedPreceding, 0)
    known = merged.withColumn("record", F.max("record").over(so_far)).filter(F.col("is_event") == 1)
    result = ["series", "at", *columns, "name", "record"]
    return settled.select(*result).unionByName(known.select(*result)).filter(F.col("record").isNotNull())


def known_records(records: DataFrame) -> DataFrame:
    """Valid feature records as :func:`latest_known` takes them. ``series`` is the feature id up to
    its last colon. A record is known once its timestamp has come and it has been received; the
    one of latest timestamp counts, then of latest receipt, then of larger id."""
    valid = filter_computed(parse_features(records), F.col("reject_reason").isNull())
    value = member(with_exact_numbers(F.col("_p"), F.col("payload")), "feature_value")
    millis = F.try_variant_get("m_ts", "$", "bigint")
    staged = valid.select(
        F.try_variant_get("m_id", "$", "string").alias("id"), F.try_variant_get("m_name", "$", "string").alias("name"),
        F.when(~F.col("_value_kind").isin("null"), exact_text(value)).alias("value"), millis.alias("timestamp"), "received_at", "record_id")
    # Nothing happens after the last moment that a TIMESTAMP can hold.
    staged = filter_computed(staged, F.col("timestamp") <= MAX_MILLIS)
    written_at = F.when(F.col("timestamp") >= -MAX_MILLIS, F.timestamp_millis("timestamp"))
    last = F.substring_index("id", ":", -1)
    return staged.select(
        F.when(F.col("id").contains(":"), F.substring("id", F.lit(1), F.length("id") - F.length(last) - 1)).alias("series"), "name",
        F.greatest(written_at, "received_at").alias("known_at"), F.struct("timestamp", "received_at", "record_id", "value").alias("record"))


def messages_of_series(messages: DataFrame) -> DataFrame:
    """``topic``, ``partition``, ``offset``, ``series`` and ``at`` (publish time) of the messages whose
    value is a JSON object with strings ``symbol`` and ``interval``."""
    parsed = messages.select("topic", "partition", "offset", F.col("timestamp").alias("at"), parse_payload(F.col("value").cast("string")).alias("payload"))
    staged = with_members(parsed, "payload", {"m_symbol": "symbol", "m_interval": "interval"})
    symbol, interval = (string_of_kind(F.col(name), F.col(f"{name}_kind")) for name in ("m_symbol", "m_interval"))
    return filter_computed(staged.select("topic", "partition", "offset", "at", F.concat(symbol, F.lit(":"), interval).alias("series")), F.col("series").isNotNull())


def _ratio_in_bp(value: str, base: str) -> Column:
    return (F.try_divide(value, base) - 1) * 10_000


def bar_features(bars: DataFrame) -> DataFrame:
    """Feature records of ``bars`` (with their ``ordinal`` in the series): ``bar_return_bp`` and
    ``spread_bp``, close over open and high over low less 1 in hundredths of a percent, and
    ``volume_zscore``, the volume's distance from the mean of the 20 bars before it in standard
    deviations. A value is NULL if its divisor is 0, or if fewer than 20 bars precede."""
    staged = with_halo(bars, 4096, VOLUME_WINDOW)
    before = Window.partitionBy("symbol", "interval", "_bucket").orderBy("ordinal").rowsBetween(-VOLUME_WINDOW, -1)
    staged = staged.withColumns({"_mean": F.avg("volume").over(before), "_deviation": F.stddev_samp("volume").over(before)}).filter(~F.col("_halo"))
    score = F.when(F.col("ordinal") > VOLUME_WINDOW, F.try_divide(F.col("volume") - F.col("_mean"), "_deviation"))
    values = {"bar_return_bp": _ratio_in_bp("close", "open"), "spread_bp": _ratio_in_bp("high", "low"), "volume_zscore": score}
    time = bar_time(F.col("timestamp"))
    millis = F.unix_millis(time.cast("timestamp"))
    named = F.explode(F.array(*[F.struct(F.lit(name).alias("feature_name"), value.alias("feature_value")) for name, value in values.items()]))
    return staged.select(
        F.concat_ws(":", "symbol", "interval", millis).alias("feature_id"), named.alias("f"), F.unix_millis("updated_at").alias("timestamp"),
        F.to_date(time).alias("bar_date"),
    ).select("feature_id", "f.*", "timestamp", "bar_date")
