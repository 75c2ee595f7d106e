"""Jobs that compute feature records and look them up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstack.operators import features as f
from tickstack.plans.bar_jobs import bars, with_series_ordinals
from tickstack.session import configure, run_dir
from tickstack.sinks.tables import append_new
from tickstack.sources.tables import read_table


def feature_values_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature values of its series that were known when each message was published; records
    received later never change a row."""
    configure(spark)
    events = f.messages_of_series(read_table(spark, tables_dir, "quote_messages"))
    records = f.known_records(read_table(spark, tables_dir, "feature_records"))
    # Both feed the bucket ends and the merge, and parsing them costs most.
    known = f.latest_known(events.checkpoint(), records.checkpoint())
    return known.select(
        "topic", "partition", "offset", F.col("name").alias("feature_name"), F.col("record.value").alias("feature_value"),
        F.col("record.timestamp").alias("feature_timestamp"), "record.record_id")


def build_bar_features(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Compute the features of all kept bars and add those to the feature table at ``target``
    (created when absent) that it lacks, by feature id and name. Returns the table."""
    configure(spark)
    target = target or f"{run_dir(spark, 'build_bar_features')}/features"
    records = f.bar_features(with_series_ordinals(bars(spark, tables_dir)))
    table = append_new(spark, records, target, ["feature_id", "feature_name"], "bar_date")
    return table.select("feature_id", "feature_name", "feature_value", "timestamp")
