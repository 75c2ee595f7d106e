"""Fetching with a log of attempts: restarts ask only for open orders."""

import json
import os
from collections import Counter, defaultdict

import pytest

import brute
from tickstack.operators import fetch
from tickstack.plans import quote_jobs
from tickstack.sources.topic import TopicRef, read_topic


def table(spark, folder, name):
    return [row.asDict() for row in spark.read.parquet(os.path.join(folder, f"{name}.parquet")).collect()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_log_is_the_same_however_often_the_job_stops(spark, data_root, scratch, monkeypatch, folder):
    folder = os.path.join(data_root, folder)
    answers = defaultdict(list)
    for row in sorted(table(spark, folder, "quote_responses"), key=lambda row: (row["fetched_at"], row["response_id"])):
        answers[row["request_id"]].append(row)
    expected = set()
    for order in {row["request_id"] for row in table(spark, folder, "quote_requests")}:
        for attempt in (1, 2, 3):
            answer = answers[order][attempt - 1] if attempt <= len(answers[order]) else {}
            ok, body = brute.strict(answer.get("body"))
            succeeded = answer.get("status") == 200 and ok and isinstance(body, dict)
            expected.add((order, attempt, answer.get("response_id"), answer.get("status"), answer.get("body"), succeeded))
            if succeeded:
                break

    rounds, append = [], fetch.append

    def stopping(rows, log):
        append(rows, log)
        rounds.append(log)
        if len(rounds) == 1:
            raise KeyboardInterrupt

    monkeypatch.setattr(fetch, "append", stopping)
    with pytest.raises(KeyboardInterrupt):
        quote_jobs.resume_quote_fetch(spark, folder, scratch)
    rows = [tuple(row) for row in quote_jobs.resume_quote_fetch(spark, folder, scratch).collect()]
    assert len(rows) == len(expected) and set(rows) == expected
    done = len(rounds)
    assert quote_jobs.resume_quote_fetch(spark, folder, scratch).count() == len(rows) and len(rounds) == done
    failed = {row["request_id"] for row in spark.read.parquet(f"{scratch}/failed_orders").collect()}
    assert failed == {row[0] for row in expected} - {row[0] for row in expected if row[5]}


def test_live_fetch_retries_bad_answers_and_publishes(spark, scratch):
    calls = f"{scratch}/calls"
    os.mkdir(calls)
    bar = {"1. open": "1", "2. high": "2", "3. low": "1", "4. close": "2", "5. volume": "7"}
    document = json.dumps({"Time Series (5min)": {"2025-03-03 09:30:00": bar}})

    def transport(symbol, interval):
        """An invented provider: A answers at once, B after a busy and a broken answer, C never."""
        number = sum(name.startswith(symbol) for name in os.listdir(calls)) + 1
        with open(f"{calls}/{symbol}{number}", "w"):
            pass
        if symbol == "C":
            raise TimeoutError("no answer")
        return (200, document) if symbol == "A" or number == 3 else [(503, "busy"), (200, "<html>")][number - 1]

    requests = spark.createDataFrame([(1, "A", "5min"), (1, "A", "5min"), (2, "B", "5min"), (3, "C", "5min")], "request_id long, symbol string, interval string")
    topic = TopicRef(path=f"{scratch}/topic")
    published = quote_jobs.fetch_live_and_publish(spark, requests, transport, topic, scratch, wait_seconds=0).collect()
    assert sorted((row["request_id"], row["attempt"]) for row in published) == [(1, 1), (2, 3)]
    assert read_topic(spark, topic).count() == 2
    assert Counter(name[0] for name in os.listdir(calls)) == {"A": 1, "B": 3, "C": 3}
    failed = quote_jobs.failed_orders(spark.read.parquet(f"{scratch}/attempts")).collect()
    assert [(row["request_id"], row["attempts"], row["error"]) for row in failed] == [(3, 3, "no answer")]


def test_waits_before_a_retry(spark, scratch):
    requests = spark.createDataFrame([(1, "A", "5min")], "request_id long, symbol string, interval string")
    waits = []

    class Enough(Exception):
        pass

    def sleep(seconds):
        waits.append(seconds)
        raise Enough

    with pytest.raises(Enough):
        fetch.fetch_until_closed(spark, requests, fetch.live_provider(lambda symbol, interval: (503, "")), f"{scratch}/log", sleep=sleep)
    assert 200 < waits[0] <= 300
    assert spark.read.parquet(f"{scratch}/log").count() == 1
