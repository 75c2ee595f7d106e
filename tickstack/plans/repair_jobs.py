"""Jobs that restore what the pipeline lost on the way: symbols of bars, and landing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstack.functions.dates import strip_space
from tickstack.functions.jsontext import canonical_json, has_member, strict_json, text_kind, with_members
from tickstack.functions.numbers import string_of_kind
from tickstack.functions.planning import filter_computed
from tickstack.operators import messages as m
from tickstack.operators.bars import BAR_FIELDS, QUOTE_FIELDS, parse_payload
from tickstack.operators.quotes import explode_series
from tickstack.session import configure, run_dir
from tickstack.sinks.tables import TableRef, append, as_ref
from tickstack.sources.tables import read_table
from tickstack.sources.topic import BAR_TOPIC

CONTENT = ["bar_time", *BAR_FIELDS]

# Equal rows to append are made in runs of at most this many.
COPIES = 10_000


def _strings(df: DataFrame, payload: str, members: dict[str, str]) -> DataFrame:
    """Add each of ``members`` (column to member name) of an object that is a JSON string, else NULL."""
    staged = with_members(df, payload, {f"m_{column}": name for column, name in members.items()})
    staged = staged.select("*", *[string_of_kind(F.col(f"m_{column}"), F.col(f"m_{column}_kind")).alias(column) for column in members])
    return staged.drop(*[f"m_{column}{end}" for column in members for end in ("", "_kind")])


def _all_present(columns: list[str]):
    return F.forall(F.array(*columns), lambda value: value.isNotNull())


def raw_bar_messages(messages: DataFrame) -> DataFrame:
    """``topic``, ``partition``, ``offset``, ``timestamp`` and bar fields of the messages that carry a
    bar of six strings and no symbol."""
    parsed = messages.select("topic", "partition", "offset", parse_payload(F.col("value").cast("string")).alias("payload"))
    staged = _strings(parsed.withColumn("named", has_member(F.col("payload"), "symbol")), "payload", {name: name for name in ("timestamp", *BAR_FIELDS)})
    return filter_computed(staged, ~F.col("named") & _all_present(["timestamp", *BAR_FIELDS])).drop("payload", "named")


def series_by_content(responses: DataFrame) -> DataFrame:
    """An index of fetched bars by what they say: bar time and five fields, trimmed, to the number of
    series (``candidates``) that have such a bar and the first of them (``owner``).

    A document's series is the one its ``Meta Data`` names. However many documents share a bar,
    each series counts once, and copies are merged before the index is shuffled."""
    body = F.when(F.col("status") == 200, F.col("body"))
    docs = responses.select("response_id", "status", "body", F.when(text_kind(body) == "object", strict_json(body)).alias("doc"))
    docs = with_members(docs, "doc", {"meta": m.STRUCTURED_MEMBER}).drop("meta_kind", "doc")
    docs = filter_computed(_strings(docs, "meta", {"symbol": "2. Symbol", "interval": "4. Interval"}), _all_present(["symbol", "interval"]))
    bars = _strings(explode_series(docs.drop("meta"), ("symbol", "interval")), "bar", dict(zip(BAR_FIELDS, QUOTE_FIELDS)))
    bars = filter_computed(bars, _all_present(list(BAR_FIELDS)))
    content = [strip_space(F.col("timestamp")).alias("bar_time"), *[strip_space(F.col(name)).alias(name) for name in BAR_FIELDS]]
    return bars.select(*content, "symbol", "interval").distinct().groupBy(*CONTENT).agg(
        F.count(F.lit(1)).alias("candidates"), F.min(F.struct("symbol", "interval")).alias("owner"))


def recover_raw_bar_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw bar messages with the symbol and interval of the one series whose fetched documents hold
    the same bar; NULL where none or several do."""
    configure(spark)
    raw = raw_bar_messages(read_table(spark, tables_dir, "quote_messages"))
    raw = raw.select("topic", "partition", "offset", "timestamp", strip_space(F.col("timestamp")).alias("bar_time"),
                     *[strip_space(F.col(name)).alias(name) for name in BAR_FIELDS])
    found = raw.join(series_by_content(read_table(spark, tables_dir, "quote_responses")), CONTENT, "left")
    owner = F.when(F.col("candidates") == 1, F.col("owner"))
    return found.select("topic", "partition", "offset", "timestamp", owner["symbol"].alias("symbol"), owner["interval"].alias("interval"),
                        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"))


def missing_entries(decoded: DataFrame, landing: DataFrame) -> DataFrame:
    """Entries, key and JSON value, that ``decoded`` messages hold more often than ``landing`` rows:
    ``kafka_key``, ``kafka_value`` as first written, ``in_topic``, ``in_landing`` and ``added``, the
    difference.

    Only keys, digests of values and counts are shuffled; the text of an entry is fetched once it
    is known to be missing."""
    def entry(df: DataFrame) -> DataFrame:
        return df.withColumn("entry", F.sha2(canonical_json(F.col("kafka_value")), 256))

    place = F.struct("partition", "offset")
    sent = entry(decoded).select("kafka_key", "entry", place.alias("place"), F.lit(1).alias("sent"), F.lit(0).alias("landed"))
    kept = filter_computed(entry(landing), F.col("entry").isNotNull()).select("kafka_key", "entry", F.lit(None).alias("place"), F.lit(0), F.lit(1))
    counts = sent.union(kept).groupBy("kafka_key", "entry").agg(
        F.min("place").alias("place"), F.sum("sent").alias("in_topic"), F.sum("landed").alias("in_landing"))
    short = counts.filter("in_topic > in_landing").select("place.*", "in_topic", "in_landing", (F.col("in_topic") - F.col("in_landing")).alias("added"))
    return decoded.join(short, ["partition", "offset"]).select("kafka_key", "kafka_value", "in_topic", "in_landing", "added")


def repair_landing_from_topic(spark: SparkSession, tables_dir: str, target: TableRef | str) -> DataFrame:
    """Append to the landing table at ``target`` what the bar topic holds more often than the table,
    under new ids, and return one row per entry added. A second repair adds nothing."""
    configure(spark)
    target = as_ref(target)
    topic = read_table(spark, tables_dir, "quote_messages").filter(F.col("topic") == BAR_TOPIC)
    decoded = filter_computed(m.decode(topic), F.col("reject_reason").isNull()).select("partition", "offset", "kafka_key", "kafka_value")
    # The report is written first: it reads the table that is then appended to.
    report = f"{run_dir(spark, 'repair_landing_from_topic')}/report"
    missing_entries(decoded, target.read(spark).select("kafka_key", "kafka_value")).write.mode("overwrite").parquet(report)
    entries = spark.read.parquet(report)
    runs = entries.select("*", F.explode(F.sequence(F.lit(0), F.col("added") - 1, F.lit(COPIES))).alias("start"))
    copies = runs.select("kafka_key", "kafka_value", F.explode(F.sequence(F.lit(1), F.least(F.lit(COPIES), F.col("added") - F.col("start")))))
    rows = copies.select("kafka_key", "kafka_value", F.current_timestamp().alias("ingested_at"), F.current_timestamp().alias("created_at"))
    if target.fmt != "jdbc":
        last = target.read(spark).agg(F.max("id")).first()[0] or 0
        rows = rows.select((F.monotonically_increasing_id() + last + 1).alias("id"), "*")
    append(rows, target)
    return entries
