"""Jobs over the bar topic (``quote_messages``) and the stores it feeds."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstack.functions.dates import day_of_text
from tickstack.functions.jsontext import member, string_value, strict_json, text_kind
from tickstack.functions.planning import filter_computed
from tickstack.operators import messages as m
from tickstack.operators.bars import parse_payload
from tickstack.operators.lasting_ids import extend_blocks, with_lasting_ids
from tickstack.session import configure, run_dir
from tickstack.sinks.tables import TableRef, append
from tickstack.sinks.topic import publish
from tickstack.sources.tables import read_table
from tickstack.sources.topic import BAR_TOPIC, TopicRef, read_topic
from tickstack.streaming.ingest import drain_topic


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic's messages with their envelope."""
    return read_table(spark, tables_dir, "quote_messages")


def bar_topic(tables_dir: str) -> TopicRef:
    """The bar topic replayed from the message table (the folder filtered to that file,
    since a file stream watches a folder)."""
    return TopicRef(name=BAR_TOPIC, path=tables_dir, options={"pathGlobFilter": "quote_messages.parquet"})


def message_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message with its decoded key and value, or the reason it was rejected."""
    configure(spark)
    return m.decode(messages(spark, tables_dir)).select(
        "topic", "partition", "offset", "kafka_key", "kafka_value", "reject_reason")


def reject_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per topic and decode outcome, with their share of the topic."""
    configure(spark)
    counts = m.outcome(messages(spark, tables_dir)).groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("messages"))
    return counts.withColumn("share", F.col("messages") / F.sum("messages").over(Window.partitionBy("topic")))


def is_structured(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived payloads flagged as whole quote documents."""
    configure(spark)
    archive = read_table(spark, tables_dir, "archive_rows", ["id", "kafka_value"])
    return archive.select("id", m.is_structured(F.col("kafka_value")).alias("structured"))


def decodable(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    """Decodable messages (of ``topic`` when given) with their decoded payload."""
    source = messages(spark, tables_dir)
    if topic is not None:
        source = source.filter(F.col("topic") == topic)
    return filter_computed(m.decode(source, keep_payload=True), F.col("reject_reason").isNull())


def route_by_structure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages of the bar topic split by structure, as a batch: whole quote
    documents (objects with a top-level ``Meta Data``) are ``structured``, everything else
    ``unstructured``; JSON null payloads are dropped."""
    configure(spark)
    source = messages(spark, tables_dir).filter(F.col("topic") == BAR_TOPIC)
    return m.route(m.decode(source, keep_payload=True)).select("partition", "offset", "route", "kafka_key", "kafka_value")


def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A replay-stable 64-bit id for each decodable message, rising with offset."""
    configure(spark)
    envelope = read_table(spark, tables_dir, "quote_messages", ["topic", "partition", "offset"])
    return m.offset_ids(decodable(spark, tables_dir), spans_from=envelope).select("topic", "partition", "offset", "id")


def lasting_message_ids(spark: SparkSession, source: DataFrame, blocks: str) -> DataFrame:
    """Serial ids for the decodable messages of ``source``. Those that an earlier run with the same
    table ``blocks`` has met keep their ids; new ones get larger ids."""
    configure(spark)
    kept = filter_computed(m.decode(source), F.col("reject_reason").isNull())
    return with_lasting_ids(kept.select("topic", "partition", "offset"), extend_blocks(spark, source, blocks))


def delivery_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and partition: message count, offset range, time range and tombstones."""
    configure(spark)
    return messages(spark, tables_dir).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
    )


def hourly_ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, value bytes, tombstones and partitions per topic and UTC hour."""
    configure(spark)
    return messages(spark, tables_dir).groupBy("topic", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("bigint").alias("value_bytes"),
        F.count_if(F.col("value").isNull()).alias("tombstones"),
        F.count_distinct("partition").cast("int").alias("partitions"),
    )


def duplicate_payload_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages published more than once with identical key and value bytes.

    Topics are few, so their set is kept within the one aggregation; a distinct count would
    shuffle the payloads twice."""
    configure(spark)
    return messages(spark, tables_dir).groupBy("key", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
        F.size(F.collect_set("topic")).alias("topics"),
    ).filter(F.col("copies") >= 2)


def with_symbol(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``symbol`` (the value's top-level string ``symbol`` when the value is a valid UTF-8
    strict JSON object, else NULL) plus the columns in ``keep``. The payload and its
    member are separate projections, so each message is parsed once."""
    staged = df.select(*keep, parse_payload(F.col("value").cast("string")).alias("_p"))
    staged = staged.select(*keep, member(F.col("_p"), "symbol").alias("_s"))
    return staged.select(*keep, string_value(F.col("_s")).alias("symbol"))


def key_skew_report(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` symbols by messages, with their share of all messages and the number
    of partitions they use. Counts are partial aggregates, each task passes on only its
    ``top`` symbols, and the total is a count of the topic that reads no payload."""
    configure(spark)
    source = messages(spark, tables_dir)
    counts = with_symbol(source, ("partition",)).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("partition").cast("int").alias("partitions"))
    highest = counts.orderBy(F.desc("messages"), F.asc_nulls_last("symbol")).limit(top)
    total = source.select(F.count(F.lit(1))).scalar()
    return highest.select("symbol", "messages", (F.col("messages") / total).alias("share"), "partitions")


def approx_top_symbols(spark: SparkSession, tables_dir: str, report: float = 0.05, floor: float = 0.04) -> DataFrame:
    """Heavy-hitter symbols with bounded memory.

    A frequent-items sketch (support ``floor``) keeps at most ``1/floor`` candidates per
    partition and finds every symbol above ``floor`` of all messages. The candidates
    (a list of bounded size, so it is broadcast) are then counted exactly, and symbols
    at or above the midpoint of ``floor`` and ``report`` are returned.
    """
    configure(spark)
    # The symbols feed the sketch and the exact count of its candidates: parse once.
    tagged = with_symbol(messages(spark, tables_dir)).checkpoint()
    candidates = tagged.stat.freqItems(["symbol"], support=floor).select(
        F.explode("symbol_freqItems").alias("symbol")).filter(F.col("symbol").isNotNull()).distinct()
    hits = tagged.join(F.broadcast(candidates.withColumn("candidate", F.lit(True))), "symbol", "left")
    counts = hits.groupBy(F.when(F.col("candidate"), F.col("symbol")).alias("symbol")).agg(
        F.count(F.lit(1)).alias("messages"))
    total = F.sum("messages").over(Window.partitionBy())
    cut = (report + floor) / 2
    return counts.withColumn("share", F.col("messages") / total).filter(
        F.col("symbol").isNotNull() & (F.col("share") >= cut)).select("symbol", "messages")


def approx_distinct_bars_per_day(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct bars per bar date and the exact number of bar messages.

    Each bar's key is hashed into an HLL sketch (Apache DataSketches, ``2**lg_k``
    buckets) per date; sketches merge before the shuffle, so no bar key crosses the
    network. A sketch lists its hashes exactly while it holds few, so small days are
    counted exactly; large days are estimated with a relative error of about
    ``1.04 / sqrt(2**lg_k)`` (0.8% at the default), in a sketch of at most a few KB."""
    configure(spark)
    text = F.col("value").cast("string")
    obj = F.when(F.is_valid_utf8(text) & (text_kind(text) == "object"), strict_json(text))
    bars = filter_computed(messages(spark, tables_dir).select(obj.alias("p")).select(
        string_value(member(F.col("p"), "symbol")).alias("symbol"),
        string_value(member(F.col("p"), "interval")).alias("interval"),
        string_value(member(F.col("p"), "timestamp")).alias("timestamp"),
    ), F.col("symbol").isNotNull() & F.col("interval").isNotNull() & F.col("timestamp").isNotNull())
    return bars.groupBy(day_of_text(F.col("timestamp")).alias("date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("symbol", "interval", "timestamp"), lg_k)).alias("distinct_bars"),
        F.count(F.lit(1)).alias("messages"),
    )


# Two messages are in one publishing session when they are at most this far apart.
SESSION_GAP_SECONDS = 15 * 60


def publish_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each symbol's messages grouped into sessions separated by quiet gaps longer than
    ``gap_seconds``."""
    configure(spark)
    tagged = filter_computed(with_symbol(messages(spark, tables_dir), ("timestamp",)), F.col("symbol").isNotNull())
    return sessions(tagged, gap_seconds)


def sessions(tagged: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of ``symbol``/``timestamp`` rows: maximal runs whose consecutive
    timestamps are at most ``gap_seconds`` apart.

    Time is cut into buckets ``gap_seconds`` wide. Two messages in one bucket are less
    than a gap apart, so a session can only end between consecutive non-empty buckets:
    where the next bucket's first message comes more than a gap after the previous
    bucket's last. Messages are first reduced to one row per (symbol, bucket) with a
    partial aggregation, so however many messages a symbol has, the ordered pass runs
    over its buckets, whose number is bounded by the time span and not by the data.
    """
    micros = F.unix_micros(F.col("timestamp"))
    step = gap_seconds * 1_000_000
    buckets = tagged.groupBy("symbol", F.floor(micros / step).alias("bucket")).agg(
        F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at"), F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("symbol").orderBy("bucket")
    gap = F.unix_micros(F.col("first_at")) - F.unix_micros(F.lag("last_at").over(order))
    starts = buckets.withColumn("_new", F.coalesce(gap > step, F.lit(True)).cast("int"))
    numbered = starts.withColumn("_session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("symbol", "_session").agg(
        F.min("first_at").alias("session_start"), F.max("last_at").alias("session_end"),
        F.sum("n").alias("messages")).select("symbol", "session_start", "session_end", "messages")


def topic_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bar topic read as a stream from the earliest offset into a table, returned
    as read back: every message of the topic once, envelope unchanged."""
    configure(spark)
    out_dir = run_dir(spark, "topic_source")
    return drain_topic(spark, bar_topic(tables_dir), out_dir)


def topic_sink(spark: SparkSession, tables_dir: str, topic: TopicRef | None = None) -> DataFrame:
    """Publish each keyed write with a payload as one message and read the topic back."""
    configure(spark)
    topic = topic or TopicRef(name="keyed_bars", path=f"{run_dir(spark, 'topic_sink')}/topic")
    writes = read_table(spark, tables_dir, "keyed_writes", ["kafka_key", "kafka_value"]).filter(
        F.col("kafka_value").isNotNull())
    publish(spark, writes.select(F.encode("kafka_key", "UTF-8").alias("key"), F.encode("kafka_value", "UTF-8").alias("value")), topic)
    return read_topic(spark, topic).select("key", "value", "partition", "offset")


def landing_append(spark: SparkSession, tables_dir: str, target: str | TableRef | None = None) -> DataFrame:
    """Append the decodable messages of the bar topic to the landing table at ``target``
    (created when absent), with ids above every existing id; undecodable messages are
    set aside with their reason. Returns the table after the append."""
    configure(spark)
    out_dir = run_dir(spark, "landing_append")
    target = target or f"{out_dir}/landing"
    source = messages(spark, tables_dir).filter(F.col("topic") == BAR_TOPIC)
    return append_to_landing(spark, m.decode(source), target, f"{out_dir}/quarantine",
                             offsets=source.select("topic", "partition", "offset"))


def append_to_landing(spark: SparkSession, decoded: DataFrame, target: str | TableRef, quarantine: str,
                      offsets: DataFrame | None = None) -> DataFrame:
    """Append decoded messages to the landing table at ``target`` (created if absent),
    with the batch clock as ingest and creation time; undecodable messages go to
    ``quarantine`` with their reason. A file table gets ids above its current maximum,
    rising with offset (block sizes from ``offsets`` when given, the raw messages the
    batch was decoded from); a JDBC table assigns ids itself (a serial column)."""
    ref = target if isinstance(target, TableRef) else TableRef(path=target)
    # Both parts and their ids come from one decoding.
    decoded = decoded.select("topic", "partition", "offset", "kafka_key", "kafka_value", "reject_reason").checkpoint()
    append(filter_computed(decoded, F.col("reject_reason").isNotNull()).select(
        "topic", "partition", "offset", "reject_reason", F.current_timestamp().alias("quarantined_at")), quarantine)
    kept = filter_computed(decoded, F.col("reject_reason").isNull())
    stamps = [F.current_timestamp().alias("ingested_at"), F.current_timestamp().alias("created_at")]
    if ref.fmt == "jdbc":
        append(kept.select("kafka_key", "kafka_value", *stamps), ref)
        return ref.read(spark)
    top = ref.read(spark).agg(F.max("id")).first()[0] if ref.exists(spark) else None
    rows = m.offset_ids(kept, start=(top or 0) + 1, spans_from=offsets).select("id", "kafka_key", "kafka_value", *stamps)
    append(rows, ref)
    return ref.read(spark)


def archive_append(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Append every decodable message of the bar topic to the raw archive at ``target``
    (created when absent) as text under an id that is new in each append. Returns the archive after the append."""
    configure(spark)
    target = target or f"{run_dir(spark, 'archive_append')}/archive"
    kept = decodable(spark, tables_dir, BAR_TOPIC)
    rows = kept.select(
        m.stable_uuid(F.lit(uuid.uuid4().hex), F.col("topic"), F.col("partition"), F.col("offset")).alias("id"), "kafka_key", "kafka_value",
        F.current_timestamp().alias("ingested_at"))
    append(rows, target)
    return spark.read.parquet(target)


# DuckDB statements stating some results in plain SQL, over views named like the tables.

# Message count, offset range, time range and tombstones per topic and partition.
DELIVERY_BY_PARTITION_SQL = """
SELECT topic, "partition", CAST(count(*) AS BIGINT) AS messages, min("offset") AS min_offset,
       max("offset") AS max_offset, CAST(min("timestamp") AT TIME ZONE 'UTC' AS TIMESTAMP) AS first_at,
       CAST(max("timestamp") AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_at,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS null_values
FROM quote_messages GROUP BY topic, "partition"
"""

# Messages, value bytes, tombstones and partitions per topic and UTC hour.
INGEST_BY_HOUR_SQL = """
SELECT topic, date_trunc('hour', CAST("timestamp" AT TIME ZONE 'UTC' AS TIMESTAMP)) AS hour,
       CAST(count(*) AS BIGINT) AS messages, CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS value_bytes,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS tombstones,
       CAST(count(DISTINCT "partition") AS INTEGER) AS partitions
FROM quote_messages GROUP BY 1, 2
"""

# Key and value byte strings published more than once.
REPEATED_MESSAGES_SQL = """
SELECT key, value, CAST(count(*) AS BIGINT) AS copies,
       CAST(min("timestamp") AT TIME ZONE 'UTC' AS TIMESTAMP) AS first_at,
       CAST(max("timestamp") AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_at,
       CAST(count(DISTINCT topic) AS INTEGER) AS topics
FROM quote_messages GROUP BY key, value HAVING count(*) >= 2
"""
