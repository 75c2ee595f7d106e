"""Quote documents: series selection, response filter, explode, raw and typed bars."""

import datetime as dt
import json

import brute
from pyspark.sql import functions as F

from tickstack.operators import quotes as q

T0 = dt.datetime(2025, 3, 3, 12, 0)

# Made-up provider answers for the test, one per edge case.
GOOD = {
    "Meta Data": {"2. Symbol": "AAA", "4. Interval": "5min"},
    "Time Series (5min)": {
        "2024-01-03 09:30:00": {"1. open": "11.00", "2. high": "11.50", "3. low": "10.75", "4. close": "11.25", "5. volume": "50"},
        "2024-01-02 09:35:00": {"1. open": "10.25", "2. high": "11.00", "3. low": "10.00", "4. close": "10.75", "5. volume": "300"},
        "2024-01-02 09:30:00": {"1. open": "10.00", "2. high": "10.50", "3. low": "9.75", "4. close": "10.25", "5. volume": "100"},
    },
}
ODD_BARS = {
    "t01": {"1. open": "1", "2. high": "2", "4. close": "1", "5. volume": "1"},
    "t02": "not a bar",
    "t03": {"1. open": None, "2. high": "2", "3. low": "1", "4. close": "1", "5. volume": "1"},
    "t04": {"1. open": "abc", "2. high": "2", "3. low": "1", "4. close": "1", "5. volume": "1"},
    "t05": {"1. open": "1d", "2. high": "2", "3. low": "1", "4. close": "1", "5. volume": "1"},
    "t06": {"1. open": "1e3", "2. high": "2", "3. low": "1", "4. close": "1", "5. volume": " 12 "},
    "t07": {"1. open": "1", "2. high": "2", "3. low": "1", "4. close": "1", "5. volume": "12.0"},
    "t08": {"1. open": "1", "2. high": "2", "3. low": "1", "4. close": "1", "5. volume": "1_000"},
    "t09": {"1. open": "1", "2. high": "2", "3. low": "1", "4. close": "1", "5. volume": "99999999999999999999"},
    "t10": {"1. open": "nan", "2. high": "2", "3. low": "1", "4. close": "1", "5. volume": "1"},
    "t11": {"1. open": "", "2. high": "2", "3. low": "1", "4. close": "1", "5. volume": "1"},
    "t12": {"1. open": "1", "2. high": "2", "3. low": "1", "4. close": "1", "5. volume": "1", "6. trade count": "3"},
    "t13": {"1. open": 1.5, "2. high": "2", "3. low": "1", "4. close": "1", "5. volume": 7},
}
DUP_BODY = '{"Time Series (5min)": {"b": {"1. open": "1"}, "a": "x", "b": {"1. open": "1", "2. high": "2", "3. low": "1", "4. close": "1", "5. volume": "9"}}}'


def responses(spark):
    rows = [
        (1, "AAA", "5min", 200, json.dumps(GOOD)),
        (2, "AAA", "5min", 500, json.dumps(GOOD)),
        (3, "AAA", "5min", 200, "{}"),
        (4, "AAA", "5min", 200, '{"Note": "rate limited"}'),
        (5, "AAA", "5min", 200, '{"Time Series (5min)": {}}'),
        (6, "AAA", "5MIN", 200, json.dumps(GOOD)),
        (7, "AAA", "15min", 200, json.dumps({"Time Series (15min)": ODD_BARS})),
        (8, "AAA", None, 200, json.dumps(GOOD)),
        (9, "AAA", "5min", None, None),
        (10, "AAA", "5min", 200, "<html>busy</html>"),
        (11, "AAA", "5min", 200, '{"Time Series (5min)": "x"}'),
        (12, "AAA", "5min", 200, DUP_BODY),
    ]
    return spark.createDataFrame(rows, "response_id long, symbol string, interval string, status int, body string").withColumn(
        "fetched_at", F.lit(T0))


def as_dict(row):
    return dict(status=row["status"], body=row["body"], interval=row["interval"])


def test_filter_reasons(spark):
    df = responses(spark)
    got = {r["response_id"]: r["reject_reason"] for r in q.filter_responses(df).collect()}
    for row in df.collect():
        assert got[row["response_id"]] == brute.quote_series(as_dict(row))[0], row["response_id"]


def test_series_extract(spark):
    got = {r["response_id"]: r for r in q.extract_series(responses(spark)).collect()}
    assert got[1]["bars"] == 3 and got[1]["label"] == "Time Series (5min)"
    assert json.loads(got[1]["series"]) == GOOD["Time Series (5min)"]
    assert got[8]["label"] is None and got[8]["series"] is None
    assert got[11]["series"] == '"x"' and got[11]["bars"] is None
    assert got[3]["series"] is None


def test_explode_positions_and_last_duplicate(spark):
    got = {(r["response_id"], r["timestamp"]): r for r in q.written_positions(responses(spark)).collect()}
    assert got[(1, "2024-01-03 09:30:00")]["position"] == 0
    assert got[(1, "2024-01-02 09:30:00")]["position"] == 2
    dup = got[(12, "b")]
    assert dup["position"] == 0 and got[(12, "a")]["position"] == 1
    assert json.loads(json.dumps(json.loads(DUP_BODY)["Time Series (5min)"]["b"])) == {
        "1. open": "1", "2. high": "2", "3. low": "1", "4. close": "1", "5. volume": "9"}


def test_typed_and_raw_match_python(spark):
    df = responses(spark)
    typed = {(r["response_id"], r["timestamp"]): r for r in q.typed_bars(df).collect()}
    raw = {(r["response_id"], r["timestamp"]): r for r in q.raw_bars(df).collect()}
    expected = {}
    for row in df.collect():
        reason, series = brute.quote_series(as_dict(row))
        if series:
            for ts, bar in series.items():
                expected[(row["response_id"], ts)] = bar
    assert set(typed) == set(expected) == set(raw)
    for key, bar in expected.items():
        why, values = brute.typed_bar(bar)
        assert typed[key]["reject_reason"] == why, key
        if values:
            assert tuple(typed[key][c] for c in ("open", "high", "low", "close", "volume")) == values
        raw_why = why if why in ("not_object", "missing_field") else None
        assert raw[key]["reject_reason"] == raw_why, key
        if raw_why is None:
            assert raw[key]["open"] == brute.raw_text(bar["1. open"]), key
    assert typed[(7, "t06")]["open"] == 1000.0 and typed[(7, "t06")]["volume"] == 12
    assert raw[(7, "t03")]["open"] is None and raw[(7, "t03")]["reject_reason"] is None


def test_encode_round_trip(spark):
    typed = q.accepted_typed_bars(responses(spark))
    rows = q.encode_messages(typed).collect()
    assert rows
    for r in rows:
        value = json.loads(bytes(r["value"]).decode("utf-8"))
        assert set(value) == {"timestamp", "open", "high", "low", "close", "volume"}
        assert bytes(r["key"]).decode("utf-8") == r["timestamp"] == value["timestamp"]
        assert (value["open"], value["high"], value["low"], value["close"], value["volume"]) == (
            r["open"], r["high"], r["low"], r["close"], r["volume"])


def test_sanity_reasons(spark):
    rows = [(1.0, 2.0, 0.5, 1.5, 10), (0.0, 2.0, 0.5, 1.5, 10), (1.0, 1.0, 2.0, 1.5, 10), (3.0, 2.0, 0.5, 1.5, 10),
            (1.0, 2.0, 0.5, 2.5, 10), (1.0, 2.0, 0.5, 1.5, -1)]
    df = spark.createDataFrame(rows, "open double, high double, low double, close double, volume long")
    got = [r[0] for r in df.select(q.sanity_reason()).collect()]
    assert got == [None, "non_positive_price", "low_above_high", "open_outside_range", "close_outside_range", "negative_volume"]


def test_fetch_with_transport(spark):
    from tickstack.operators.fetch import fetch

    requests = spark.createDataFrame([(1, "AAA", "5min"), (1, "AAA", "5min"), (2, "BBB", "1min")],
                                     "request_id long, symbol string, interval string")

    def transport(symbol, interval):
        if symbol == "BBB":
            raise TimeoutError("read timed out")
        return 200, '{"Time Series (%s)": {}}' % interval

    got = {r["request_id"]: r for r in fetch(requests, transport).collect()}
    assert got[1]["answered"] and got[1]["status"] == 200
    assert not got[2]["answered"] and "timed out" in got[2]["error"]


def test_fetch_retries_and_fails_as_configured(spark):
    import pytest

    from tickstack.operators.fetch import fetch

    requests = spark.createDataFrame([(1, "AAA", "5min")], "request_id long, symbol string, interval string")
    calls = {"n": 0}

    def flaky(symbol, interval):
        # Made-up transport for the test: fails on its first call in each task.
        calls["n"] += 1
        if calls["n"] == 1:
            raise ConnectionError("reset")
        return 200, "{}"

    assert fetch(requests, flaky, attempts=2).first()["answered"]

    def down(symbol, interval):
        raise TimeoutError("read timed out")

    assert not fetch(requests, down, attempts=3).first()["answered"]
    with pytest.raises(Exception):
        fetch(requests, down, on_error="fail").collect()


def test_positions_of_odd_series(spark):
    # Made-up bodies: odd bar times and values, a response id that comes twice, missing texts.
    odd = '{"Time Series (5min)": {"b": null, "": [2.50, {"y": 1, "x": "1"}], "\\u00e9": "s", "b": 1.0}}'
    rows = [(1, "5min", 200, odd), (1, "5min", 200, '{"Time Series (5min)": {"b": {}}}'), (2, "5min", 200, None), (3, None, 200, odd),
            (4, "5min", None, odd), (5, "5min", 200, '{"Time Series (5min)": {}}'), (6, "5min", 200, "")]
    df = spark.createDataFrame(rows, "response_id long, interval string, status int, body string")
    got = sorted(tuple(row) for row in q.written_positions(df).select("response_id", "timestamp", "position", "bar").collect())
    assert got == [(1, "", 1, '[2.50,{"x":"1","y":1}]'), (1, "b", 0, "1.0"), (1, "b", 0, "{}"), (1, "\u00e9", 2, '"s"')]


def test_positions_with_repeated_series_and_quoted_interval(spark):
    # Made-up answers: a series written twice, of which the last counts, and an odd interval.
    rows = [(1, "5min", '{"Time Series (5min)": {"x": 1}, "Time Series (5min)": {"b": 1, "a": 2}}'),
            (2, "5'min", '{"Time Series (5\'min)": {"d": {"k": 1}, "c": "y"}}')]
    df = spark.createDataFrame(rows, "response_id long, interval string, body string").withColumn("status", F.lit(200))
    got = {(r["response_id"], r["timestamp"], r["position"]) for r in q.written_positions(df).collect()}
    assert got == {(1, "b", 0), (1, "a", 1), (2, "d", 0), (2, "c", 1)}
