"""Analytics over the bars carried by the topic.

All jobs start from the kept bars: usable bar messages of either topic reduced to one
copy per (symbol, interval, bar time), the one with the latest message timestamp
(ties: larger partition, then offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstack.functions.dates import bar_time
from tickstack.operators.bars import kept_bars
from tickstack.operators.correlation import return_correlations
from tickstack.operators.forecast import forecast_volume
from tickstack.operators.series import ewma, rolling_return_volatility, with_ordinals
from tickstack.session import configure, run_dir
from tickstack.sinks.tables import upsert_partitions
from tickstack.sources.tables import read_table
from tickstack.streaming.aggregates import latest_bar_copies, merge_bar_copies, with_bar_date

SERIES = ["symbol", "interval"]


def bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kept bars of the topic (see the module docstring)."""
    configure(spark)
    return kept_bars(read_table(spark, tables_dir, "quote_messages"))


def bar_date() -> F.Column:
    """The date of a bar's time."""
    return F.to_date(bar_time(F.col("timestamp")))


def daily_closes(kept: DataFrame, interval: str = "5min") -> DataFrame:
    """Per symbol and date, the close of the day's latest ``interval`` bar, with the
    previous date and close-to-close return. The window runs over the per-symbol daily
    table (one row per trading day), not over bars."""
    daily = kept.filter(F.col("interval") == interval).groupBy("symbol", bar_date().alias("date")).agg(
        F.max_by("close", "timestamp").alias("close"))
    w = Window.partitionBy("symbol").orderBy("date")
    return daily.withColumn("prev_date", F.lag("date").over(w)).withColumn(
        "ret", F.try_divide(F.col("close"), F.lag("close").over(w)) - 1)


def daily_close_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily close and close-to-close return per symbol (5-minute bars)."""
    return daily_closes(bars(spark, tables_dir)).select("symbol", "date", "close", "prev_date", "ret")


def with_series_ordinals(kept: DataFrame) -> DataFrame:
    """Kept bars numbered along their series. The bars feed both the per-day counts and
    the numbering, and the numbered bars feed several windows and joins, so both are
    checkpointed to the shared folder instead of being recomputed from the topic."""
    return with_ordinals(kept.checkpoint(), SERIES, "timestamp", bar_date()).checkpoint()


def rolling_volatility(spark: SparkSession, tables_dir: str, window: int = 20) -> DataFrame:
    """Bar-to-bar return and its rolling sample standard deviation over the last
    ``window`` bars of each series."""
    ordered = with_series_ordinals(bars(spark, tables_dir).select(*SERIES, "timestamp", "close"))
    out = rolling_return_volatility(ordered, SERIES, window)
    return out.select(*SERIES, "timestamp", "ret", F.col("vol").alias("vol20"))


def top_volume_bars(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` highest-volume bars per symbol and trading date. The rank filter is
    applied per partition before the shuffle as well as after it."""
    kept = bars(spark, tables_dir).withColumn("date", bar_date())
    w = Window.partitionBy("symbol", "date").orderBy(F.desc("volume"), "interval", "timestamp")
    ranked = kept.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select("symbol", "date", F.col("rank").cast("int"), "interval", "timestamp", "volume")


def ewma_volume(spark: SparkSession, tables_dir: str, alpha: float = 0.1) -> DataFrame:
    """Exponentially weighted moving average of volume along each series."""
    ordered = with_series_ordinals(bars(spark, tables_dir).select(*SERIES, "timestamp", "volume"))
    return ewma(ordered, SERIES, "volume", alpha).select(*SERIES, "timestamp", "volume", "ewma")


def latest_bar_per_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest kept bar of every series and the number of kept bars."""
    kept = bars(spark, tables_dir)
    newest = F.max_by(F.struct("timestamp", "open", "high", "low", "close", "volume"), "timestamp")
    return kept.groupBy(*SERIES).agg(newest.alias("b"), F.count(F.lit(1)).alias("bars")).select(
        *SERIES, "b.*", "bars")


def daily_ohlcv(kept: DataFrame) -> DataFrame:
    """One open-high-low-close-volume bar per series and date from kept bars."""
    return kept.groupBy(*SERIES, bar_date().alias("date")).agg(
        F.min_by("open", "timestamp").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "timestamp").alias("close"), F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bars"))


def ohlcv_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One daily open-high-low-close-volume bar per symbol and source interval."""
    return daily_ohlcv(bars(spark, tables_dir))


def daily_vwap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume and volume-weighted average close per symbol, interval and date."""
    kept = bars(spark, tables_dir)
    agg = kept.groupBy(*SERIES, bar_date().alias("date")).agg(
        F.sum("volume").alias("volume"), F.sum(F.col("close") * F.col("volume")).alias("_notional"),
        F.count(F.lit(1)).alias("bars"))
    vwap = F.when(F.col("volume") != 0, F.col("_notional") / F.col("volume"))
    return agg.select(*SERIES, "date", "volume", vwap.alias("vwap"), "bars")


def approx_volume_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Exact bar count and approximate median and 95th percentile volume per series
    (rank error at most ``1/accuracy`` of the count); sketches merge before the shuffle."""
    kept = bars(spark, tables_dir)
    agg = kept.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("bars"),
        F.percentile_approx("volume", [0.5, 0.95], accuracy).alias("q"))
    return agg.select(*SERIES, "bars", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


# Intervals whose bar slots are known: n minutes apart.
SLOT_MINUTES = {"1min": 1, "5min": 5, "15min": 15, "30min": 30, "60min": 60}


def missing_bar_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series day: first and last bar, bars present, and slots between them with no
    bar. Bars are grouped by their offset within the slot grid first, so the bars on
    the grid of the day's first bar are counted without a second pass or a join."""
    kept = bars(spark, tables_dir).filter(F.col("interval").isin(list(SLOT_MINUTES)))
    minutes = F.regexp_extract("interval", r"^([0-9]+)min$", 1).cast("int")
    staged = kept.select(*SERIES, "timestamp", bar_date().alias("date"),
                         F.unix_timestamp(bar_time(F.col("timestamp")).cast("timestamp")).alias("sec"),
                         (minutes * 60).alias("step"))
    by_residue = staged.groupBy(*SERIES, "date", "step", (F.col("sec") % F.col("step")).alias("residue")).agg(
        F.count(F.lit(1)).alias("n"), F.min("sec").alias("lo"), F.max("sec").alias("hi"),
        F.min("timestamp").alias("first_bar"), F.max("timestamp").alias("last_bar"))
    day = by_residue.groupBy(*SERIES, "date", "step").agg(
        F.min("first_bar").alias("first_bar"), F.max("last_bar").alias("last_bar"), F.sum("n").alias("present"),
        F.min_by("n", "lo").alias("on_grid"), F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    slots = F.floor((F.col("hi") - F.col("lo")) / F.col("step")) + 1
    return day.select(*SERIES, "date", "first_bar", "last_bar", F.col("present").cast("bigint"),
                      (slots - F.col("on_grid")).cast("bigint").alias("missing"))


def return_correlation_matrix(spark: SparkSession, tables_dir: str, min_days: int = 10) -> DataFrame:
    """Pearson correlation of daily close-to-close returns for every symbol pair with at
    least ``min_days`` common return dates."""
    return return_correlations(daily_closes(bars(spark, tables_dir)), min_days)


def bar_table_upsert(spark: SparkSession, tables_dir: str, target: str | None = None,
                     topic: str | None = None) -> DataFrame:
    """Merge the bar messages of ``topic`` (every topic when None) into the bar table at
    ``target`` (created when absent), keyed by (symbol, interval, bar time): a bar's row
    is replaced when the batch has a later copy, and new bars are inserted. Merging is
    order-free and idempotent, and rewrites only the bar-date partitions it touches.
    Returns the table."""
    configure(spark)
    path = target or f"{run_dir(spark, 'bar_table_upsert')}/bars"
    messages = read_table(spark, tables_dir, "quote_messages")
    if topic is not None:
        messages = messages.filter(F.col("topic") == topic)
    fresh = with_bar_date(latest_bar_copies(messages))
    table = upsert_partitions(spark, fresh, path, ["symbol", "interval", "timestamp"], "bar_date",
                              combine=lambda rows: with_bar_date(merge_bar_copies(rows.drop("bar_date"))))
    return table.select("symbol", "interval", "timestamp", "open", "high", "low", "close", "volume", "updated_at")


def next_bar_volume_forecast(spark: SparkSession, tables_dir: str, holdout_days: int = 8) -> DataFrame:
    """Forecast each held-out 5-minute bar's volume from a model trained on earlier days."""

    configure(spark)
    kept = bars(spark, tables_dir).filter(F.col("interval") == "5min")
    return forecast_volume(spark, kept, holdout_days, f"{run_dir(spark, 'next_bar_volume_forecast')}/model")


def intraday_volume_profile(spark: SparkSession, tables_dir: str, interval: str = "5min") -> DataFrame:
    """Per symbol and time-of-day slot of its ``interval`` bars: the mean share of the
    day's volume traded in that slot over the days with a non-zero total, the number of
    such days with a bar in the slot, and the slot's mean volume. Days where the slot has
    no bar count as a zero share. Two aggregations, each combined before its shuffle;
    the per-day totals are one row per symbol and day."""
    # The bars feed the day totals and the shares: checkpoint them instead of re-reading the topic.
    kept = bars(spark, tables_dir).filter(F.col("interval") == interval).select(
        "symbol", bar_date().alias("date"), F.substring("timestamp", 12, 5).alias("slot"), "volume").checkpoint()
    slots = kept.groupBy("symbol", "date", "slot").agg(F.sum("volume").alias("volume"))
    totals = slots.groupBy("symbol", "date").agg(F.sum("volume").alias("day_volume")).filter(F.col("day_volume") > 0)
    days = totals.groupBy("symbol").agg(F.count(F.lit(1)).alias("trading_days"))
    shares = slots.join(totals, ["symbol", "date"]).withColumn("share", F.col("volume") / F.col("day_volume"))
    per_slot = shares.groupBy("symbol", "slot").agg(
        F.sum("share").alias("share_sum"), F.count(F.lit(1)).alias("days"), F.avg("volume").alias("mean_volume"))
    return per_slot.join(days, "symbol").select(
        "symbol", "slot", (F.col("share_sum") / F.col("trading_days")).alias("mean_share"),
        F.col("days").cast("bigint"), "mean_volume")


def symbol_coverage_by_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series (symbol, interval) that was requested or delivered: distinct fetch
    orders and the last request time, days with kept bars, the first and last bar
    date, and how many days the last bar trails the last request, to find series that
    stop arriving. Request symbols are trimmed and upper-cased and intervals trimmed,
    lower-cased and stripped of spaces before matching the bars; orders without a
    symbol or interval are left out. Both sides are aggregated to one row per series
    before they are joined."""
    requests = read_table(spark, tables_dir, "quote_requests", ["request_id", "symbol", "interval", "requested_at"])
    requested = requests.select(
        "request_id", "requested_at",
        F.upper(F.trim("symbol")).alias("symbol"),
        F.lower(F.regexp_replace("interval", r"\s+", "")).alias("interval"),
    ).filter(F.col("symbol").isNotNull() & (F.col("symbol") != "") & F.col("interval").isNotNull() & (F.col("interval") != ""))
    asked = requested.groupBy(*SERIES).agg(
        F.count_distinct("request_id").alias("requests"), F.max("requested_at").alias("last_requested_at"))
    delivered = bars(spark, tables_dir).groupBy(*SERIES).agg(
        F.count_distinct(bar_date()).alias("bar_days"), F.min(bar_date()).alias("first_bar_date"),
        F.max(bar_date()).alias("last_bar_date"))
    both = asked.join(delivered, SERIES, "full_outer")
    return both.select(
        *SERIES, F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"), "last_requested_at",
        F.coalesce("bar_days", F.lit(0)).cast("bigint").alias("bar_days"), "first_bar_date", "last_bar_date",
        F.date_diff(F.to_date("last_requested_at"), F.col("last_bar_date")).alias("days_behind"))
