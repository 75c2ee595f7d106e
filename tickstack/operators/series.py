"""Ordered computations along bar series that stay balanced when one series is huge.

A window partitioned by series would send a series holding a third of all bars to one
task. Instead each bar gets its ordinal in the series from per-day counts (a table
of series x days, small whatever the data size), and windows run over fixed-size
buckets of ordinals:

* look-back windows (lags, rolling frames) copy the last ``halo`` rows of each bucket
  into the next one;
* the exponentially weighted average, a linear recurrence, is computed inside each
  bucket from zero and then corrected by the carried value of the previous buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_ordinals(df: DataFrame, keys: list[str], order: str, day: Column) -> DataFrame:
    """Add ``ordinal``: 1, 2, ... along each series ``keys`` in ``order``. Rows of one
    series day are numbered by a window over that day (bounded by the bar slots of a
    day); days are offset by a running count over the per-day counts."""
    staged = df.withColumn("_day", day)
    daily = staged.groupBy(*keys, "_day").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    daily = daily.withColumn("_base", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    within = F.row_number().over(Window.partitionBy(*keys, "_day").orderBy(order))
    return staged.join(daily, [*keys, "_day"]).withColumn("ordinal", F.col("_base") + within).drop("_base", "_day")


def with_halo(df: DataFrame, size: int, halo: int) -> DataFrame:
    """Add ``_bucket`` (ordinals in blocks of ``size``) and ``_halo``: the last ``halo``
    rows of every bucket are repeated, flagged, at the start of the next bucket."""
    if halo > size:
        raise ValueError("halo must not exceed the bucket size")
    bucket = F.floor((F.col("ordinal") - 1) / size).cast("bigint")
    core = df.withColumn("_bucket", bucket).withColumn("_halo", F.lit(False))
    tail = df.filter(((F.col("ordinal") - 1) % size) >= size - halo).withColumn("_bucket", bucket + 1).withColumn(
        "_halo", F.lit(True))
    return core.unionByName(tail)


def rolling_return_volatility(bars: DataFrame, keys: list[str], window: int = 20, size: int = 4096) -> DataFrame:
    """Add ``ret`` (close over the previous bar's close, minus 1) and ``vol``: the sample
    standard deviation of the non-NULL ``ret`` of the current bar and the ``window - 1``
    before it. Bars need ``ordinal``."""
    staged = with_halo(bars, size, window)
    w = Window.partitionBy(*keys, "_bucket").orderBy("ordinal")
    staged = staged.withColumn("ret", F.try_divide(F.col("close"), F.lag("close").over(w)) - 1)
    staged = staged.withColumn("vol", F.stddev_samp("ret").over(w.rowsBetween(-(window - 1), 0)))
    return staged.filter(~F.col("_halo")).drop("_bucket", "_halo")


def ewma(bars: DataFrame, keys: list[str], value: str, alpha: float = 0.1, size: int = 256) -> DataFrame:
    """Add ``ewma``: e(1) = x(1), e(t) = alpha * x(t) + (1 - alpha) * e(t - 1) along each
    series (bars need ``ordinal``).

    e(n) is the sum over k <= n of c(k) * (1 - alpha)^(n - k) * x(k), with c(1) = 1 and
    c(k) = alpha otherwise. Inside a bucket the partial sum is a running window sum;
    the value carried in from earlier buckets is the sum of their end values weighted
    by (1 - alpha)^(size * j), which underflows to exactly zero after a few dozen
    buckets, so only that many are combined.
    """
    decay = 1.0 - alpha
    pos = (F.col("ordinal") - 1) % size
    bucket = F.floor((F.col("ordinal") - 1) / size).cast("bigint")
    coef = F.when(F.col("ordinal") == 1, F.lit(1.0)).otherwise(F.lit(alpha))
    staged = bars.withColumn("_bucket", bucket).withColumn("_pos", pos)
    running = Window.partitionBy(*keys, "_bucket").orderBy("ordinal").rowsBetween(Window.unboundedPreceding, 0)
    term = coef * F.col(value) * F.pow(F.lit(decay), -F.col("_pos"))
    staged = staged.withColumn("_local", F.pow(F.lit(decay), F.col("_pos")) * F.sum(term).over(running))
    ends = staged.groupBy(*keys, "_bucket").agg(F.max_by("_local", "ordinal").alias("_end"))
    reach = 1
    while decay ** (size * reach) > 0.0:
        reach += 1
    spread = ends.select(*keys, F.explode(F.sequence(F.lit(0), F.lit(reach))).alias("_j"), "_bucket", "_end").select(
        *keys, (F.col("_bucket") + F.col("_j") + 1).alias("_bucket"),
        (F.col("_end") * F.pow(F.lit(decay), F.col("_j") * size)).alias("_part"))
    carried = spread.groupBy(*keys, "_bucket").agg(F.sum("_part").alias("_carry"))
    out = staged.join(carried, [*keys, "_bucket"], "left")
    result = F.col("_local") + F.pow(F.lit(decay), F.col("_pos") + 1) * F.coalesce(F.col("_carry"), F.lit(0.0))
    return out.withColumn("ewma", result).drop("_bucket", "_pos", "_local", "_carry")


def with_previous(df: DataFrame, keys: list[str], cols: list[str], prefix: str = "prev_") -> DataFrame:
    """Add the previous bar's ``cols`` (by ``ordinal``) as ``prev_<col>``: an equi-join on
    (series, ordinal - 1), which spreads evenly however large a series is."""
    prev = df.select(*keys, (F.col("ordinal") + 1).alias("ordinal"), *[F.col(c).alias(prefix + c) for c in cols])
    return df.join(prev, [*keys, "ordinal"], "left")
