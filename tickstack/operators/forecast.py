"""Next-bar volume forecast for 5-minute series.

Held-out bars are those on the last ``holdout_days`` dates. Features of a bar use only
earlier information: the previous bar's volume in its series, and per-symbol and
per-(symbol, time of day) mean log volumes of the training days. A linear regression
in log space (Spark ML) is trained on bars before the held-out dates and saved. Its
training error, and that of repeating the previous bar's volume, are saved beside it, so
that a poor model shows.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstack.functions.dates import bar_time
from tickstack.operators.series import with_ordinals, with_previous

FEATURES = ["f_prev", "f_slot", "f_symbol"]


def _log1p(c: F.Column) -> F.Column:
    return F.log1p(F.greatest(c.cast("double"), F.lit(0.0)))


def forecast_volume(spark: SparkSession, kept: DataFrame, holdout_days: int, model_path: str,
                    previous_bar: bool = False) -> DataFrame:
    """Forecasts for the held-out bars of ``kept`` (5-minute bars: symbol, timestamp,
    volume); the trained model is saved to ``model_path``. With ``previous_bar`` no model
    is trained, and each forecast is the previous bar's volume."""
    # The bars feed the held-out dates, the numbering and the previous-bar join: read them once.
    staged = kept.select("symbol", "timestamp", "volume", F.to_date(bar_time(F.col("timestamp"))).alias("date")).checkpoint()
    dates = staged.select("date").distinct()
    dates = dates.withColumn("_rank", F.dense_rank().over(Window.orderBy(F.desc("date"))))
    staged = staged.join(dates, "date").withColumn("holdout", F.col("_rank") <= holdout_days).drop("_rank")
    ordered = with_ordinals(staged, ["symbol"], "timestamp", F.col("date")).checkpoint()
    rows = with_previous(ordered, ["symbol"], ["volume"]).filter(F.col("prev_volume").isNotNull())
    rows = rows.withColumn("slot", F.substring("timestamp", 12, 5)).withColumn("label", _log1p(F.col("volume")))

    training = rows.filter(~F.col("holdout"))
    by_slot = training.groupBy("symbol", "slot").agg(F.avg("label").alias("f_slot"))
    by_symbol = training.groupBy("symbol").agg(F.avg("label").alias("f_symbol"))
    overall = F.lit(0.0)
    featured = (rows.join(by_slot, ["symbol", "slot"], "left").join(by_symbol, ["symbol"], "left")
                .withColumn("f_prev", _log1p(F.col("prev_volume"))))
    featured = featured.withColumn("f_symbol", F.coalesce("f_symbol", F.col("f_prev"), overall)).withColumn(
        "f_slot", F.coalesce("f_slot", F.col("f_symbol")))
    # Training, scoring and the fallback check all read the same features: cut lineage once.
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(featured).checkpoint()
    train = assembled.filter(~F.col("holdout"))
    held = assembled.filter(F.col("holdout"))

    def error(df: DataFrame, guess: F.Column) -> float:
        return df.select(F.avg(F.abs(guess - F.col("label")))).first()[0] or 0.0

    model_error = baseline_error = None
    # With no earlier days to learn from, the previous bar's volume is the forecast.
    use_model = not previous_bar and not train.isEmpty()
    if use_model:
        model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.0).fit(train)
        model.write().overwrite().save(model_path)
        scored_train = model.transform(train)
        model_error = error(scored_train, F.greatest(F.col("prediction"), F.lit(0.0)))
        baseline_error = error(train, F.col("f_prev"))
    # Training errors (mean absolute error of log volume) beside the model, and whether it was used.
    spark.createDataFrame([(model_error, baseline_error, use_model)],
                          "model_error double, previous_bar_error double, uses_model boolean").write.mode(
        "overwrite").json(f"{model_path}_metrics")
    if use_model:
        predicted = F.greatest(F.expm1(F.col("prediction")), F.lit(0.0))
        held = model.transform(held)
    else:
        predicted = F.greatest(F.col("prev_volume").cast("double"), F.lit(0.0))
    return held.select("symbol", "timestamp", "volume", predicted.alias("predicted"))
