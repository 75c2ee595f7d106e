"""Running results kept current as rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from tickstack.functions.dates import bar_time, day_of_text
from tickstack.functions.jsontext import member, string_value, strict_json, text_kind
from tickstack.functions.planning import filter_computed
from tickstack.operators.bars import BAR_FIELDS, usable_bars
from tickstack.operators.landing import with_volume_and_date
from tickstack.streaming.ingest import run_available, state_partitions
from tickstack.sinks.tables import read_or_empty, upsert_partitions


def daily_avg_volume_stream(spark: SparkSession, landing_stream: DataFrame, out_dir: str) -> DataFrame:
    """Daily average volume kept current: a streaming aggregation whose state (sum and
    count per date) lives in the checkpoint. Each batch overwrites the result table with
    the complete result, so late rows update their date and a replayed batch changes
    nothing. The state holds one row per date."""
    staged = with_volume_and_date(landing_stream.select("kafka_key", "kafka_value"))
    agg = staged.groupBy("date").agg(F.sum("volume").alias("volume_sum"), F.count("volume").alias("volumes"))
    result_path = f"{out_dir}/daily_avg_volume"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select("date", (F.col("volume_sum") / F.nullif(F.col("volumes"), F.lit(0))).alias("avg_volume")).write.mode(
            "overwrite").parquet(result_path)

    with state_partitions(spark):
        query = (agg.writeStream.outputMode("complete").foreachBatch(write_batch)
                 .option("checkpointLocation", f"{out_dir}/_checkpoint/daily_avg_volume").trigger(availableNow=True).start())
        run_available(query)
    return read_or_empty(spark, result_path, "date date, avg_volume double")


BAR_KEY = ["symbol", "interval", "timestamp"]
HOURLY_SCHEMA = ("symbol string, interval string, hour timestamp_ntz, open double, high double, low double, "
                 "close double, volume bigint, bars bigint, date date")
FIRST_COPY_SCHEMA = ("symbol string, interval string, timestamp string, msg_ts timestamp, partition int, "
                     "offset bigint, copies bigint, bar_date date")
COPY_ORDER = ["updated_at", "_partition", "_offset", "_topic"]


def latest_bar_copies(messages: DataFrame) -> DataFrame:
    """Usable bars of ``messages`` reduced to the winning copy per bar, with the message
    coordinates used to break ties kept as hidden columns."""
    bars = usable_bars(messages).select(
        *BAR_KEY, *BAR_FIELDS, F.col("msg_ts").alias("updated_at"), F.col("partition").alias("_partition"),
        F.col("offset").alias("_offset"), F.col("topic").alias("_topic"))
    return merge_bar_copies(bars)


def merge_bar_copies(bars: DataFrame) -> DataFrame:
    """One row per bar: the copy with the latest ``updated_at``, then larger partition,
    offset and topic. Associative, commutative and idempotent, so merging batches in any
    order or twice gives the same table."""
    value = F.struct(*BAR_FIELDS, *COPY_ORDER)
    return bars.groupBy(*BAR_KEY).agg(F.max_by(value, F.struct(*COPY_ORDER)).alias("b")).select(*BAR_KEY, "b.*")


def merge_bar_batch(table: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The bar table after merging ``batch`` (raw messages) into ``table``."""
    fresh = latest_bar_copies(batch)
    return fresh if table is None else merge_bar_copies(table.unionByName(fresh))


def hour_of(bar_time: F.Column) -> F.Column:
    """The hour window of a ``yyyy-MM-dd HH:mm:ss`` bar time, as zone-less TIMESTAMP_NTZ."""
    return F.concat(F.substring(bar_time, 1, 13), F.lit(":00:00")).try_cast("timestamp_ntz")


def hourly_bars(bars: DataFrame) -> DataFrame:
    """Hourly open-high-low-close-volume per symbol and interval from kept bars; the hour
    is the bar time truncated to the hour, without any zone shift."""
    staged = bars.withColumn("hour", hour_of(F.col("timestamp")))
    return staged.groupBy("symbol", "interval", "hour").agg(
        F.min_by("open", "timestamp").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "timestamp").alias("close"), F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bars"))


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, which holds state larger than executor memory.
    Applies to queries started afterwards with a new checkpoint."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def bar_state_updates(message_stream: DataFrame, max_lateness: str | None = None) -> DataFrame:
    """Streaming aggregation holding the winning copy of every bar in the state store;
    in update mode each micro-batch emits the bars whose winner it changed.

    Without ``max_lateness`` every bar stays in the state, so a copy arriving at any
    time still counts. With it (such as ``"7 days"``), the bar time is watermarked:
    bars older than the newest bar time seen minus ``max_lateness`` leave the state and
    later copies of them are ignored, which bounds the state on an endless stream."""
    bars = usable_bars(message_stream).select(
        *BAR_KEY, *BAR_FIELDS, F.col("msg_ts").alias("updated_at"), F.col("partition").alias("_partition"),
        F.col("offset").alias("_offset"), F.col("topic").alias("_topic"),
        bar_time(F.col("timestamp")).cast("timestamp").alias("_bar_ts"))
    keys = [*BAR_KEY]
    if max_lateness:
        # The watermark can only evict state whose key carries the event time.
        bars = bars.withWatermark("_bar_ts", max_lateness)
        keys.append("_bar_ts")
    value = F.struct(*BAR_FIELDS, *COPY_ORDER)
    return bars.groupBy(*keys).agg(F.max_by(value, F.struct(*COPY_ORDER)).alias("b")).select(*BAR_KEY, "b.*")


def with_bar_date(df: DataFrame) -> DataFrame:
    """Add ``bar_date``, the date of the bar time, used to partition bar tables."""
    return df.withColumn("bar_date", F.to_date(F.col("timestamp").try_cast("timestamp_ntz")))


def hourly_ohlcv_stream(spark: SparkSession, message_stream: DataFrame, out_dir: str,
                        max_lateness: str | None = None) -> DataFrame:
    """Hourly bars kept current from the message stream.

    The winning copy of each bar lives in the streaming state store. Each micro-batch
    upserts the bars it changed into the bar table (partitioned by bar date), rebuilds
    the hours those bars fall in from the bar table, and upserts them into the hourly
    table; only the touched date partitions are read and rewritten, and replaying a
    batch gives the same tables."""
    bars_path, hours_path = f"{out_dir}/bars", f"{out_dir}/hourly"
    use_rocksdb_state(spark)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        changed = with_bar_date(batch).persist()
        bars = upsert_partitions(spark, changed, bars_path, BAR_KEY, "bar_date")
        touched = changed.select("symbol", "interval", hour_of(F.col("timestamp")).alias("hour"), "bar_date").distinct()
        dates = [r[0] for r in touched.select("bar_date").distinct().collect()]
        scope = bars.filter(F.col("bar_date").isin([d for d in dates if d is not None]))
        fresh = hourly_bars(scope.withColumn("hour", hour_of(F.col("timestamp"))).join(
            touched.drop("bar_date"), ["symbol", "interval", "hour"], "left_semi").drop("hour"))
        upsert_partitions(spark, fresh.withColumn("date", F.to_date("hour")), hours_path,
                          ["symbol", "interval", "hour"], "date")
        changed.unpersist()

    with state_partitions(spark):
        query = (bar_state_updates(message_stream, max_lateness).writeStream.outputMode("update")
                 .foreachBatch(write_batch).option("checkpointLocation", f"{out_dir}/_checkpoint/hourly")
                 .trigger(availableNow=True).start())
        run_available(query)
    return read_or_empty(spark, hours_path, HOURLY_SCHEMA).drop("date")


FIRST_ORDER = ["msg_ts", "partition", "offset"]


def first_copies(messages: DataFrame, max_lateness: str | None = None) -> DataFrame:
    """Per bar key (string symbol, interval, timestamp of an object value): the copy with
    the earliest message timestamp, then smaller partition and offset, and the number
    of copies. ``max_lateness`` (streams only) watermarks the bar time so old bars leave
    the state, as in :func:`bar_state_updates`; bars whose time does not parse stay."""
    text = F.col("value").cast("string")
    obj = F.when(F.is_valid_utf8(text) & (text_kind(text) == "object"), strict_json(text))
    keyed = messages.select(
        obj.alias("p"), F.col("timestamp").alias("msg_ts"), "partition", "offset").select(
        string_value(member(F.col("p"), "symbol")).alias("symbol"),
        string_value(member(F.col("p"), "interval")).alias("interval"),
        string_value(member(F.col("p"), "timestamp")).alias("timestamp"), *FIRST_ORDER)
    keyed = filter_computed(keyed, F.col("symbol").isNotNull() & F.col("interval").isNotNull() & F.col("timestamp").isNotNull())
    keys = [*BAR_KEY]
    if max_lateness:
        keyed = keyed.withColumn("_bar_ts", bar_time(F.col("timestamp")).cast("timestamp")).withWatermark(
            "_bar_ts", max_lateness)
        keys.append("_bar_ts")
    return keyed.groupBy(*keys).agg(
        F.min_by(F.struct(*FIRST_ORDER), F.struct(*FIRST_ORDER)).alias("f"), F.count(F.lit(1)).alias("copies")
    ).select(*BAR_KEY, "f.*", "copies")


def dedup_stream(spark: SparkSession, message_stream: DataFrame, out_dir: str,
                 max_lateness: str | None = None) -> DataFrame:
    """Each bar once: a streaming aggregation keeps, per bar, its earliest copy and the
    number of copies in the state store; each micro-batch upserts the bars it changed
    into the output table (one row per bar, partitioned by bar date), so a replayed
    batch or a restart never writes a bar twice."""
    table_path = f"{out_dir}/first_copies"
    use_rocksdb_state(spark)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        changed = batch.withColumn("bar_date", day_of_text(F.col("timestamp")))
        upsert_partitions(spark, changed, table_path, BAR_KEY, "bar_date")

    with state_partitions(spark):
        query = (first_copies(message_stream, max_lateness).writeStream.outputMode("update")
                 .foreachBatch(write_batch).option("checkpointLocation", f"{out_dir}/_checkpoint/dedup")
                 .trigger(availableNow=True).start())
        run_available(query)
    return read_or_empty(spark, table_path, FIRST_COPY_SCHEMA).select(*BAR_KEY, "partition", "offset", "copies")
