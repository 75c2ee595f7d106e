"""Fetching with retries and publishing in one job, against a plain version of its rules."""

import json
import math
import re

import pytest
from pyspark.sql import functions as F

from tickstack.plans import quote_jobs
from tickstack.sources.topic import TopicRef

PRICE_FIELDS = ("1. open", "2. high", "3. low", "4. close")


def document(answer):
    try:
        body = json.loads(answer["body"]) if answer["status"] == 200 and answer["body"] else None
    except ValueError:
        return None
    return body if isinstance(body, dict) else None


def price(value):
    if isinstance(value, str) and re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value.strip()):
        value = float(value)
    ok = isinstance(value, (int, float)) and not isinstance(value, bool) and math.isfinite(value)
    return float(value) if ok else None


def volume(value):
    if isinstance(value, str) and re.fullmatch(r"[+-]?\d+", value.strip()):
        value = int(value)
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def plain_bars(requests, responses):
    out = set()
    for request_id, interval in {(r["request_id"], r["interval"]) for r in requests}:
        answers = sorted((a for a in responses if a["request_id"] == request_id), key=lambda a: (a["fetched_at"], a["response_id"]))
        attempt, body = next(((n, d) for n, a in enumerate(answers[:3], 1) if (d := document(a)) is not None), (None, {}))
        series = body.get(f"Time Series ({interval})") if interval else None
        for time, bar in series.items() if isinstance(series, dict) else ():
            if isinstance(bar, dict):
                values = [*(price(bar.get(name)) for name in PRICE_FIELDS), volume(bar.get("5. volume"))]
                if None not in values:
                    out.add((request_id, attempt, time, *values))
    return out


def test_published_bars(spark, small_dir, scratch):
    topic = TopicRef(path=f"{scratch}/topic")
    rows = [tuple(r) for r in quote_jobs.fetch_and_publish_quotes(spark, small_dir, topic).collect()]
    requests, responses = (spark.read.parquet(f"{small_dir}/{name}.parquet").collect() for name in ("quote_requests", "quote_responses"))
    assert len(rows) == len(set(rows)) > 0 and set(rows) == plain_bars(requests, responses)
    assert spark.read.parquet(topic.path).count() == len(rows)


def test_retries_end_with_the_first_document_or_the_third_try(spark, scratch):
    # Made-up answers: order 1 succeeds at the second try, order 2 only at the fourth.
    good = '{"Time Series (5min)": {"t": {"1. open": "1", "2. high": "2", "3. low": "1", "4. close": "1", "5. volume": "%d"}}}'
    answers = [(1, 500, None), (1, 200, good % 1), (1, 200, good % 2), (2, 500, None), (2, 200, "[]"), (2, None, None), (2, 200, good % 3)]
    orders = spark.createDataFrame([(1, "A", "5min"), (1, "A", "5min"), (2, "B", "5min"), (3, "C", "5min")], "request_id long, symbol string, interval string")
    responses = spark.createDataFrame([(n, *answer) for n, answer in enumerate(answers)], "response_id long, request_id long, status int, body string")
    fetched = quote_jobs.replay_attempts(orders, responses.withColumn("fetched_at", F.lit("2025-03-03").cast("timestamp")))
    kept = quote_jobs.publish_fetched(spark, fetched, TopicRef(path=f"{scratch}/topic"), f"{scratch}/out")
    assert [(r["request_id"], r["attempt"], r["volume"]) for r in kept.collect()] == [(1, 2, 1)]
    with pytest.raises(RuntimeError):
        quote_jobs.publish_fetched(spark, fetched, TopicRef(path=f"{scratch}/other"), f"{scratch}/failed", on_error="fail")
