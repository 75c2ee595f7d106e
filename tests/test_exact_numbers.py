"""Numbers in quote documents keep their spelling, however long or odd they are."""

import json

import pytest

from tickstack.operators import quotes as q
from tickstack.plans import landing_jobs, quote_jobs

LONG = "1" * 41
# An invented document: numbers in place of strings, and strings that look like numbers in JSON.
BAR = f'{{"1. open": 1.50, "2. high": 1e3, "3. low": "0.50 ", "4. close": -0.0, "5. volume": {LONG}, "x": [1.0, "a, 2.50"]}}'
SERIES = f'{{"2025-03-03 09:30:00": {BAR}, "2025-03-03 09:35:00": 1E400}}'
FIELDS = ["1.50", "1e3", "0.50 ", "-0.0", LONG]


@pytest.fixture()
def responses(spark):
    rows = [(1, "5min", 200, f'{{"Time Series (5min)": {SERIES}}}'), (2, "5min", 200, f'{{"Time Series (5min)": {SERIES}, "bad": 01}}')]
    return spark.createDataFrame(rows, "response_id long, interval string, status int, body string")


def spelt(text):
    return json.loads(text, parse_int=lambda n: ("number", n), parse_float=lambda n: ("number", n))


def test_series_and_bars_keep_the_spelling(responses):
    series = {row["response_id"]: row["series"] for row in q.extract_series(responses).collect()}
    assert spelt(series[1]) == spelt(SERIES) and series[2] is None
    bars = {row["timestamp"]: row["bar"] for row in q.written_positions(responses).collect()}
    assert spelt(bars["2025-03-03 09:30:00"]) == spelt(BAR) and bars["2025-03-03 09:35:00"] == "1E400"


def test_raw_fields_keep_the_spelling(responses):
    rows = {row["timestamp"]: row for row in q.raw_bars(responses).collect()}
    assert [rows["2025-03-03 09:30:00"][name] for name in ("open", "high", "low", "close", "volume")] == FIELDS
    assert rows["2025-03-03 09:35:00"]["reject_reason"] == "not_object"


def test_numbers_convert_only_where_allowed(spark, scratch):
    bar = {"1. open": "1", "2. high": "2", "3. low": "1", "4. close": "2", "5. volume": "7"}
    series = {"2025-03-03 09:30:00": bar, "2025-03-03 09:35:00": {**bar, "1. open": 1.5}, "2025-03-03 09:40:00": {**bar, "5. volume": 7}}
    body = json.dumps({"Meta Data": {"2. Symbol": "A", "4. Interval": "5min"}, "Time Series (5min)": series})
    schema = "response_id long, request_id long, symbol string, interval string, status int, body string, error string, fetched_at timestamp"
    spark.createDataFrame([(1, 1, "A", "5min", 200, body, None, None)], schema).write.parquet(f"{scratch}/quote_responses.parquet")
    landed = [(1, "k", body, None, None)]
    spark.createDataFrame(landed, "id long, kafka_key string, kafka_value string, ingested_at timestamp, created_at timestamp").write.parquet(f"{scratch}/landing_rows.parquet")
    assert quote_jobs.bars_typed(spark, scratch).where("reject_reason IS NULL").count() == 3
    for job in (quote_jobs.publish_quotes_typed, quote_jobs.bar_sanity_quarantine, landing_jobs.structured_response_bars):
        assert [row["timestamp"] for row in job(spark, scratch).collect()] == ["2025-03-03 09:30:00"]
    assert quote_jobs.publish_quotes_raw(spark, scratch).count() == 3
