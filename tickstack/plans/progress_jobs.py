"""Jobs that watch how far the topic's subscribers have come."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstack.session import configure
from tickstack.sources.tables import read_table


def subscriber_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """How far each subscriber's saved progress trails each partition of its topics.

    ``commits`` has subscriber, topic, partition, next_offset and commit_seq; the commit of
    largest commit_seq counts, even if it steps back. ``messages`` has topic, partition and
    offset. Without saved progress, next_offset is NULL and the subscriber will start at the
    partition's first message. ``lag`` is the distance in offsets, ``unread`` the number of
    messages, which is smaller where offsets have gaps.
    """
    progress = commits.groupBy("subscriber", "topic", "partition").agg(F.max_by("next_offset", "commit_seq").alias("next_offset"))
    ends = messages.groupBy("topic", "partition").agg(F.min("offset").alias("_first"), F.max("offset").alias("latest_offset"))
    state = (
        commits.select("subscriber", "topic").distinct()
        .join(ends, "topic")
        .join(progress, ["subscriber", "topic", "partition"], "left")
        .withColumn("_start", F.coalesce("next_offset", "_first"))
    )
    # One row per topic partition holds all starts, so each message is looked up once and
    # counted under the number of starts it has reached.
    starts = state.groupBy("topic", "partition").agg(F.array_sort(F.collect_set("_start")).alias("_starts"))
    reached = messages.join(F.broadcast(starts), ["topic", "partition"]).select(
        "topic", "partition", F.size(F.filter("_starts", lambda start: start <= F.col("offset"))).alias("_reached"))
    counts = reached.groupBy("topic", "partition", "_reached").agg(F.count(F.lit(1)).alias("_messages"))
    unread = (
        counts.join(starts, ["topic", "partition"])
        .select("topic", "partition", "_messages", F.explode(F.slice("_starts", F.lit(1), F.col("_reached"))).alias("_start"))
        .groupBy("topic", "partition", "_start").agg(F.sum("_messages").alias("unread"))
    )
    return state.join(unread, ["topic", "partition", "_start"], "left").select(
        "subscriber", "topic", "partition", "next_offset", "latest_offset",
        F.greatest(F.col("latest_offset") + 1 - F.col("_start"), F.lit(0)).alias("lag"),
        F.coalesce("unread", F.lit(0)).alias("unread"),
    )


def consumer_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subscriber and partition, how far its saved progress trails the topic."""
    configure(spark)
    return subscriber_lag(read_table(spark, tables_dir, "consumer_offsets"),
                          read_table(spark, tables_dir, "quote_messages", ["topic", "partition", "offset"]))
