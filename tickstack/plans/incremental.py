"""Incremental refresh of the processed table with a high-water mark on id.

Each run appends the landing rows above the stored mark (those with a payload) as
one batch folder named for the run's starting mark, then records the new mark. A
rerun after a failure overwrites the same batch folder, and readers only see rows up
to the recorded mark, so a failed run leaves the table and mark as they were.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstack.operators.landing import drop_null_payloads, stamp_processed
from tickstack.sinks.tables import TableRef

TABLE_COLUMNS = ["id", "kafka_key", "kafka_value", "ingested_at", "created_at", "processed_at"]
TABLE_SCHEMA = ("id bigint, kafka_key string, kafka_value string, ingested_at timestamp, created_at timestamp, "
                "processed_at timestamp")


class IncrementalRefresh:
    """The processed table and its high-water mark, kept in ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.table_path = f"{state_dir}/processed"
        self.marks_path = f"{state_dir}/marks"

    def mark(self) -> int | None:
        """The highest landing id already processed, or None before the first run."""
        if not TableRef(path=self.marks_path).exists(self.spark):
            return None
        return self.spark.read.parquet(self.marks_path).agg(F.max("high_water")).first()[0]

    def run(self, landing: DataFrame, at: dt.datetime | None = None) -> int:
        """Process the rows added since the last run; returns how many ids were new."""
        start = self.mark()
        fresh = landing if start is None else landing.filter(F.col("id") > start)
        top = fresh.agg(F.max("id")).first()[0]
        if top is None:
            return 0
        at = at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        batch = stamp_processed(drop_null_payloads(fresh.filter(F.col("id") <= top)), at)
        first = 0 if start is None else start + 1
        batch.select(*TABLE_COLUMNS).write.mode("overwrite").parquet(f"{self.table_path}/batch_from={first}")
        self.spark.createDataFrame([(int(top), at)], "high_water bigint, run_at timestamp").write.mode(
            "append").parquet(self.marks_path)
        return 1

    def table(self) -> DataFrame:
        """The processed table up to the recorded mark."""
        top = self.mark()
        if top is None:
            return self.spark.createDataFrame([], TABLE_SCHEMA)
        df = self.spark.read.option("basePath", self.table_path).parquet(self.table_path).drop("batch_from")
        return df.filter(F.col("id") <= F.lit(top)).select(*TABLE_COLUMNS)
