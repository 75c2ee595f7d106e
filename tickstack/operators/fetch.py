"""Fetching quote documents.

:func:`fetch` spreads fetch orders over executors and calls an HTTP transport for each
one inside ``mapInPandas``; this is the only per-row Python in the library, and its
cost is the network call. :func:`replay_fetch` answers orders from recorded
responses instead, as a join.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickstack.functions.jsontext import strict_json, text_kind
from tickstack.sinks.tables import append, read_or_empty

FETCH_SCHEMA = "request_id bigint, symbol string, interval string, answered boolean, status int, body string, error string"

# A transport takes (symbol, interval) and returns (status, body); it raises on
# transport failures such as timeouts.
Transport = Callable[[str, str], tuple[int, str]]


def fetch(requests: DataFrame, transport: Transport, on_error: str = "skip", partitions: int | None = None,
          attempts: int = 1) -> DataFrame:
    """Fetch one document per distinct ``request_id``, trying each up to ``attempts``
    times. Orders are spread over ``partitions`` tasks, by default one per core of the cluster,
    and each answer leaves its task before the next order is sent. A request whose every attempt fails is kept as an unanswered row with the
    last error (``on_error="skip"``) or fails the run (``"fail"``)."""
    if on_error not in ("skip", "fail"):
        raise ValueError("on_error must be 'skip' or 'fail'")
    if attempts < 1:
        raise ValueError("attempts must be at least 1")
    orders = requests.dropDuplicates(["request_id"]).select("request_id", "symbol", "interval")
    orders = orders.repartition(partitions or requests.sparkSession.sparkContext.defaultParallelism)
    columns = ["request_id", "symbol", "interval", "answered", "status", "body", "error"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rid, symbol, interval in zip(batch["request_id"], batch["symbol"], batch["interval"]):
                for attempt in range(attempts):
                    try:
                        status, body = transport(symbol, interval)
                        answer = (rid, symbol, interval, True, status, body, None)
                        break
                    except Exception as exc:
                        if attempt + 1 < attempts:
                            continue
                        if on_error == "fail":
                            raise
                        answer = (rid, symbol, interval, False, None, None, str(exc))
                yield pd.DataFrame([answer], columns=columns).astype({"status": "Int32"})

    return orders.mapInPandas(run, FETCH_SCHEMA)


def replay_fetch(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Answer each distinct order with its latest recorded response (ties: larger
    ``response_id``); orders without one are unanswered with NULL status, body and
    error. The latest answer is chosen by a partial aggregate, then joined."""
    orders = requests.dropDuplicates(["request_id"]).select("request_id", "symbol", "interval")
    latest = responses.groupBy("request_id").agg(
        F.max_by(F.struct("status", "body", "error"), F.struct("fetched_at", "response_id")).alias("r")
    )
    return orders.join(latest, "request_id", "left").select(
        "request_id", "symbol", "interval", F.col("r").isNotNull().alias("answered"), "r.status", "r.body", "r.error"
    )


def replay_attempts(requests: DataFrame, responses: DataFrame, attempts: int = 3) -> DataFrame:
    """Try each distinct order up to ``attempts`` times against its recorded responses, in the
    order they were fetched (ties: smaller ``response_id``), until one is a document: status
    200 and a JSON object as body. ``attempt`` is the number of that try; it is NULL, like
    ``status`` and ``body``, if there was none."""
    orders = requests.dropDuplicates(["request_id"]).select("request_id", "symbol", "interval")
    tries = Window.partitionBy("request_id").orderBy("fetched_at", "response_id")
    body = F.when(F.col("status") == 200, F.col("body"))
    usable = (text_kind(body) == "object") & strict_json(body).isNotNull()
    # Only numbers and flags are sorted; the body of the one chosen answer is joined afterwards.
    tried = responses.select("request_id", "response_id", "fetched_at", usable.alias("usable"))
    tried = tried.withColumn("attempt", F.row_number().over(tries)).filter(F.col("usable") & (F.col("attempt") <= attempts))
    first = tried.groupBy("request_id").agg(F.min(F.struct("attempt", "response_id")).alias("first"))
    chosen = first.select("request_id", "first.*").join(responses.select("request_id", "response_id", "status", "body"), ["request_id", "response_id"])
    return orders.join(chosen.drop("response_id"), "request_id", "left")


# Takes orders (request_id, symbol, interval, attempt) and returns what each attempt brought:
# request_id, attempt, response_id, status, body and error.
Provider = Callable[[DataFrame], DataFrame]


def live_provider(transport: Transport, attempts: int = 3) -> Provider:
    """Sends each order once through ``transport``; answers have no ``response_id``."""
    def ask(orders: DataFrame) -> DataFrame:
        # Orders with the same number of earlier attempts go together, so the number stays known.
        rounds = [fetch(orders.filter(F.col("attempt") == n), transport).withColumn("attempt", F.lit(n)) for n in range(1, attempts + 1)]
        return reduce(DataFrame.unionByName, rounds).select(
            "request_id", "attempt", F.lit(None).cast("bigint").alias("response_id"), "status", "body", "error")

    return ask


def recorded_provider(responses: DataFrame) -> Provider:
    """Answers an order's n-th attempt with its n-th recorded response, by ``fetched_at``, then
    ``response_id``; once they are used up, an attempt gets no answer."""
    order = Window.partitionBy("request_id").orderBy("fetched_at", "response_id")
    numbers = responses.select("request_id", "response_id", F.row_number().over(order).alias("attempt"))

    def ask(orders: DataFrame) -> DataFrame:
        chosen = orders.select("request_id", "attempt").join(numbers, ["request_id", "attempt"], "left")
        return chosen.join(responses.select("response_id", "status", "body", "error"), "response_id", "left").select(
            "request_id", "attempt", "response_id", "status", "body", "error")

    return ask


ATTEMPTS_SCHEMA = ("request_id bigint, attempt int, response_id bigint, status int, body string, error string, "
                   "succeeded boolean, tried_at timestamp")


def fetch_until_closed(spark: SparkSession, requests: DataFrame, ask: Provider, log: str, attempts: int = 3,
                       wait_seconds: float = 300, sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Send each distinct order of ``requests`` until an attempt succeeds (status 200 and a JSON
    object) or ``attempts`` have failed, and return the log of all attempts, documents included.

    The log is a table at ``log`` that every round of attempts is added to. It is all that the job
    remembers: started again, it asks only for orders that the log leaves open, and no order is
    sent after its success. Between two attempts at an order it waits ``wait_seconds``."""
    orders = requests.dropDuplicates(["request_id"]).select("request_id", "symbol", "interval")
    while True:
        tried = read_or_empty(spark, log, ATTEMPTS_SCHEMA).groupBy("request_id").agg(
            F.count(F.lit(1)).alias("tries"), F.max("succeeded").alias("succeeded"), F.max("tried_at").alias("tried_at"))
        left = orders.join(tried, "request_id", "left").fillna({"tries": 0, "succeeded": False})
        left = left.filter(~F.col("succeeded") & (F.col("tries") < attempts))
        waited = F.unix_micros(F.current_timestamp()) / 1e6 - F.unix_micros("tried_at") / 1e6
        rest = F.greatest(F.lit(0.0), wait_seconds - F.coalesce(waited, F.lit(float("inf"))))
        pause = left.agg(F.min(rest)).first()[0]
        if pause is None:
            return read_or_empty(spark, log, ATTEMPTS_SCHEMA)
        if pause > 0:
            sleep(pause)
            continue
        due = left.filter(rest == 0).select("request_id", "symbol", "interval", (F.col("tries") + 1).cast("int").alias("attempt"))
        body = F.when(F.col("status") == 200, F.col("body"))
        succeeded = F.coalesce((text_kind(body) == "object") & strict_json(body).isNotNull(), F.lit(False))
        append(ask(due).select("request_id", "attempt", "response_id", "status", "body", "error", succeeded.alias("succeeded"),
                               F.current_timestamp().alias("tried_at")), log)


def http_transport(url_template: str, timeout: float = 10.0, headers: dict[str, str] | None = None) -> Transport:
    """A transport that GETs ``url_template.format(symbol=..., interval=...)`` and returns
    the status and body text. Credentials belong in the template or headers supplied
    by the caller. HTTP error statuses are returned as answers (the response filter
    rejects them); timeouts and connection errors raise, so :func:`fetch` skips or
    fails as configured."""
    import urllib.error
    import urllib.parse
    import urllib.request

    def get(symbol: str, interval: str) -> tuple[int, str]:
        url = url_template.format(symbol=urllib.parse.quote(symbol or ""), interval=urllib.parse.quote(interval or ""))
        request = urllib.request.Request(url, headers=headers or {})
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return response.status, response.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as error:
            return error.code, error.read().decode("utf-8", errors="replace")

    return get
