"""The bar topic as a batch or streaming source.

With ``fmt="kafka"`` the topic is read from a broker (``kafka.*`` options pass
through); any other format reads a folder or file of messages with the Kafka
source's columns, which is how the topic is replayed offline.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns delivered by Spark's Kafka source.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

BAR_TOPIC = "intraday_bars"


@dataclass(frozen=True)
class TopicRef:
    """A topic: its name plus a broker (``fmt="kafka"``) or a message table at ``path``.

    Kafka options pass through, e.g. ``kafka.bootstrap.servers``; ``minPartitions``
    splits large topic partitions over more tasks when a topic has fewer partitions
    than the cluster has cores."""

    name: str = BAR_TOPIC
    fmt: str = "parquet"
    path: str | None = None
    options: dict = field(default_factory=dict, hash=False, compare=False)


def read_topic(spark: SparkSession, topic: TopicRef) -> DataFrame:
    """All messages of the topic from the earliest offset, as a batch. Broker errors
    fail the read (``failOnDataLoss``)."""
    if topic.fmt == "kafka":
        return (
            spark.read.format("kafka").option("subscribe", topic.name).option("startingOffsets", "earliest")
            .option("failOnDataLoss", "true").options(**topic.options).load()
        )
    df = spark.read.format(topic.fmt).schema(MESSAGE_SCHEMA).options(**topic.options).load(topic.path)
    return df.filter(F.col("topic") == topic.name)


def stream_topic(spark: SparkSession, topic: TopicRef, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream from the earliest offset. Progress is kept by the query's
    checkpoint, so each subscriber resumes from its own position."""
    if topic.fmt == "kafka":
        return (
            spark.readStream.format("kafka").option("subscribe", topic.name).option("startingOffsets", "earliest")
            .option("failOnDataLoss", "true").options(**topic.options).load()
        )
    reader = spark.readStream.format(topic.fmt).schema(MESSAGE_SCHEMA).options(**topic.options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(topic.path).filter(F.col("topic") == topic.name)
