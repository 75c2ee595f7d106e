"""Publishing keyed messages to a topic.

With a broker, Spark's Kafka sink sends ``key`` and ``value``; the producer partitions
by key and a failed send fails the task and the run. Offline, messages are appended
to a message table with the same columns: the partition is a hash of the key (equal
keys share a partition) and offsets continue after the table's current maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstack.sinks.tables import TableRef
from tickstack.sources.topic import TopicRef

DEFAULT_PARTITIONS = 8


def publish(spark: SparkSession, messages: DataFrame, topic: TopicRef, partitions: int = DEFAULT_PARTITIONS) -> None:
    """Publish ``messages`` (``key``, ``value``) to ``topic``."""
    if topic.fmt == "kafka":
        (messages.select("key", "value").write.format("kafka").option("topic", topic.name)
         .options(**topic.options).save())
        return
    ref = TableRef(path=topic.path, fmt=topic.fmt)
    start = 0
    if ref.exists(spark):
        top = ref.read(spark).agg(F.max("offset")).first()[0]
        start = 0 if top is None else top + 1
    out = messages.select(
        "key",
        "value",
        F.lit(topic.name).alias("topic"),
        F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int").alias("partition"),
        (F.monotonically_increasing_id() + F.lit(start)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    out.write.mode("append").format(topic.fmt).save(topic.path)
