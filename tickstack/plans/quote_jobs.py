"""Jobs over fetch orders and quote documents (``quote_requests``, ``quote_responses``)."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickstack.operators import quotes as q
from tickstack.operators.fetch import Transport, fetch_until_closed, live_provider, recorded_provider, replay_attempts, replay_fetch
from tickstack.session import configure, run_dir
from tickstack.sinks.tables import overwrite
from tickstack.sinks.topic import publish
from tickstack.sources.tables import read_table
from tickstack.sources.topic import TopicRef


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recorded provider answers."""
    return read_table(spark, tables_dir, "quote_responses")


def series_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The series named for each response's interval, with its bar count."""
    configure(spark)
    return q.extract_series(responses(spark, tables_dir))


def empty_response_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every response with whether it passed and why not."""
    configure(spark)
    return q.filter_responses(responses(spark, tables_dir))


def series_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per bar time of each qualifying document, with its written position and
    the bar's JSON."""
    configure(spark)
    return q.written_positions(responses(spark, tables_dir))


def bars_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exploded bars as text fields, with a reason for bars that cannot be read."""
    configure(spark)
    return q.raw_bars(responses(spark, tables_dir))


def bars_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exploded bars as float prices and integer volume, with a reason for rejects."""
    configure(spark)
    return q.typed_bars(responses(spark, tables_dir))


def message_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted typed bars encoded as keyed UTF-8 JSON messages."""
    configure(spark)
    encoded = q.encode_messages(q.accepted_typed_bars(responses(spark, tables_dir)))
    return encoded.select("response_id", "timestamp", "key", "value")


def _publish_bars(spark: SparkSession, tables_dir: str, typed: bool, topic: TopicRef | None) -> DataFrame:
    resp = responses(spark, tables_dir)
    out_dir = run_dir(spark, "publish_quotes_typed" if typed else "publish_quotes_raw")
    topic = topic or TopicRef(path=f"{out_dir}/topic")
    # Counts are observed while the job's own actions run: no extra passes.
    bar_counts, response_counts = Observation("bars"), Observation("responses")
    bars = q.typed_bars(resp, strings_only=True) if typed else q.raw_bars(resp)
    bars = bars.observe(bar_counts, F.count_if(F.col("reject_reason").isNull()).alias("published"),
                        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected_bars"))
    # The exploded bars feed the topic and the rejects; checkpointing reads the documents once.
    bars = bars.checkpoint()
    kept = bars.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    messages = q.encode_messages(kept) if typed else q.encode_raw_messages(kept)
    publish(spark, messages, topic)
    rejected_bars = bars.filter(F.col("reject_reason").isNotNull()).select("response_id", "timestamp", "reject_reason")
    checked = q.filter_responses(resp).observe(response_counts, F.count(F.lit(1)).alias("fetched"),
                                               F.count_if(~F.col("passed")).alias("stopped"))
    stopped = checked.filter(~F.col("passed")).select(
        "response_id", F.lit(None).cast("string").alias("timestamp"), "reject_reason")
    overwrite(rejected_bars.unionByName(stopped), f"{out_dir}/rejects")
    b, r = bar_counts.get, response_counts.get
    counts = {"fetched": r["fetched"], "rejected": r["stopped"] + b["rejected_bars"], "published": b["published"]}
    spark.createDataFrame([(json.dumps(counts),)], "report string").write.mode("overwrite").text(f"{out_dir}/report")
    return kept


def publish_quotes_raw(spark: SparkSession, tables_dir: str, topic: TopicRef | None = None) -> DataFrame:
    """Publish one message per readable bar, fields as text; rejects and counts are kept
    beside the topic. Returns the published bars."""
    configure(spark)
    return _publish_bars(spark, tables_dir, typed=False, topic=topic)


def publish_quotes_typed(spark: SparkSession, tables_dir: str, topic: TopicRef | None = None) -> DataFrame:
    """Publish one message per bar whose fields all convert; rejects and counts are kept
    beside the topic. Returns the published bars."""
    configure(spark)
    return _publish_bars(spark, tables_dir, typed=True, topic=topic)


def publish_fetched(spark: SparkSession, fetched: DataFrame, topic: TopicRef, out_dir: str, on_error: str = "skip") -> DataFrame:
    """Publish the bars of ``fetched`` documents (request_id, interval, attempt, status, body;
    attempt is NULL for an order that got none) and return them.

    ``out_dir`` gets the documents, so that no order is fetched again by a later step, the
    rejected bars, and the orders that published nothing, each with a reason. With
    ``on_error="fail"`` an order without a document fails the run before anything is
    published; with "skip" it is set aside like the others."""
    if on_error not in ("skip", "fail"):
        raise ValueError("on_error must be 'skip' or 'fail'")
    docs = overwrite(fetched, f"{out_dir}/fetched").read(spark).withColumn("response_id", F.col("request_id"))
    if on_error == "fail" and not docs.filter(F.col("attempt").isNull()).isEmpty():
        raise RuntimeError("some orders got no document")
    bars = overwrite(q.typed_bars(docs, ("request_id", "attempt")).drop("response_id"), f"{out_dir}/bars").read(spark)
    kept = bars.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    publish(spark, q.encode_messages(kept), topic)
    overwrite(bars.filter(F.col("reject_reason").isNotNull()).select("request_id", "timestamp", "reject_reason"), f"{out_dir}/rejected_bars")
    silent = q.filter_responses(docs).join(kept.select(F.col("request_id").alias("response_id")).distinct(), "response_id", "left_anti")
    reason = F.coalesce("reject_reason", F.lit("no_valid_bar"))
    overwrite(silent.select(F.col("response_id").alias("request_id"), reason.alias("reason")), f"{out_dir}/silent_orders")
    return kept


def fetch_and_publish_quotes(spark: SparkSession, tables_dir: str, topic: TopicRef | None = None, on_error: str = "skip") -> DataFrame:
    """Fetch a document for every order, trying up to three times, and publish its bars. The
    recorded answers stand in for the provider. Returns the published bars."""
    configure(spark)
    out_dir = run_dir(spark, "fetch_and_publish_quotes")
    fetched = replay_attempts(read_table(spark, tables_dir, "quote_requests"), responses(spark, tables_dir))
    kept = publish_fetched(spark, fetched, topic or TopicRef(path=f"{out_dir}/topic"), out_dir, on_error)
    return kept.select("request_id", "attempt", "timestamp", *q.PRICES, "volume")


def resume_quote_fetch(spark: SparkSession, tables_dir: str, state_dir: str | None = None, wait_seconds: float = 0) -> DataFrame:
    """Fetch the documents of all orders, over any number of runs with the same ``state_dir``, and
    return the log of attempts. The recorded answers stand in for the provider, so by default
    nothing waits. Orders that failed for good are listed in ``state_dir/failed_orders``."""
    configure(spark)
    state_dir = state_dir or run_dir(spark, "resume_quote_fetch")
    provider = recorded_provider(responses(spark, tables_dir))
    log = fetch_until_closed(spark, read_table(spark, tables_dir, "quote_requests"), provider, f"{state_dir}/attempts", wait_seconds=wait_seconds)
    overwrite(failed_orders(log), f"{state_dir}/failed_orders")
    return log.select("request_id", "attempt", "response_id", "status", "body", "succeeded")


def failed_orders(log: DataFrame) -> DataFrame:
    """Orders of a log of attempts that were closed without success, with the last status and error."""
    last = F.max_by(F.struct("status", "error"), "attempt").alias("last")
    closed = log.groupBy("request_id").agg(F.count(F.lit(1)).alias("attempts"), F.max("succeeded").alias("succeeded"), last)
    return closed.filter(~F.col("succeeded")).select("request_id", "attempts", "last.*")


def fetch_live_and_publish(spark: SparkSession, requests: DataFrame, transport: Transport, topic: TopicRef, state_dir: str,
                           wait_seconds: float = 300, on_error: str = "skip") -> DataFrame:
    """Fetch the documents of ``requests`` through ``transport``, trying each order up to three times,
    and publish their bars once no order is open. Returns the published bars.

    A job that broke off while fetching goes on with the same ``state_dir``, where the log of
    attempts is kept; see :func:`publish_fetched` for what else is written there."""
    configure(spark)
    log = fetch_until_closed(spark, requests, live_provider(transport), f"{state_dir}/attempts", wait_seconds=wait_seconds)
    orders = requests.dropDuplicates(["request_id"]).select("request_id", "symbol", "interval")
    documents = log.filter("succeeded").select("request_id", "attempt", "status", "body")
    return publish_fetched(spark, orders.join(documents, "request_id", "left"), topic, state_dir, on_error)


def quote_source_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct fetch order with the document it got (the recorded answers stand
    in for the provider). The documents are stored so later steps do not fetch again."""
    configure(spark)
    requests = read_table(spark, tables_dir, "quote_requests")
    fetched = replay_fetch(requests, responses(spark, tables_dir))
    target = f"{run_dir(spark, 'quote_source_fetch')}/fetched"
    return overwrite(fetched, target).read(spark)


def bar_revision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars whose values changed between overlapping fetches."""
    configure(spark)
    accepted = q.accepted_typed_bars(responses(spark, tables_dir), keep=("symbol", "interval", "fetched_at"))
    return q.revisions(accepted)


def bar_sanity_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted typed bars checked for consistent prices and volume; passing and
    quarantined bars are written to separate tables."""
    configure(spark)
    checked = q.accepted_typed_bars(responses(spark, tables_dir), strings_only=True).withColumn("reason", q.sanity_reason())
    out_dir = run_dir(spark, "bar_sanity_quarantine")
    checked = checked.checkpoint()
    passing = overwrite(checked.filter(F.col("reason").isNull()), f"{out_dir}/passing").read(spark)
    quarantined = overwrite(checked.filter(F.col("reason").isNotNull()), f"{out_dir}/quarantine").read(spark)
    return passing.unionByName(quarantined).select("response_id", "timestamp", "reason")


def fetch_outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested symbol and interval: orders, unanswered orders, answers, failed
    answers and usable documents."""
    configure(spark)
    requests = read_table(spark, tables_dir, "quote_requests", ["request_id", "symbol", "interval"])
    requests = requests.dropDuplicates(["request_id"])
    resp = q.with_series(responses(spark, tables_dir))
    per_request = resp.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status").isNull() | (F.col("status") != 200)).alias("n_failed"),
        F.count_if(q.reject_reason().isNull()).alias("n_usable"),
    )
    joined = requests.join(per_request, "request_id", "left")
    return joined.groupBy("symbol", "interval").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("n").isNull()).alias("unanswered"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("responses"),
        F.coalesce(F.sum("n_failed"), F.lit(0)).cast("bigint").alias("failed"),
        F.coalesce(F.sum("n_usable"), F.lit(0)).cast("bigint").alias("usable"),
    )


# DuckDB statement for the fetch outcome of each distinct order: its latest answer.
LATEST_ANSWER_PER_ORDER_SQL = """
WITH orders AS (SELECT request_id, any_value(symbol) AS symbol, any_value("interval") AS "interval"
                FROM quote_requests GROUP BY request_id),
     answers AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, response_id DESC) AS n
                 FROM quote_responses)
SELECT o.request_id, o.symbol, o."interval", a.request_id IS NOT NULL AS answered, a.status, a.body, a.error
FROM orders o LEFT JOIN answers a ON a.request_id = o.request_id AND a.n = 1
"""
