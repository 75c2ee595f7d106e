"""Number text rules agree with their plain-Python statement on random texts."""

import random

import brute
from pyspark.sql import functions as F

from tickstack.functions.dates import key_date
from tickstack.functions.numbers import decimal_text_to_double, integer_text_to_long

PIECES = list("0123456789+-.eE _") + [" ", "\t", "\n", " ", " ", "٣", "nan", "inf", "1d", "0x1", "9" * 20]


def test_random_number_texts(spark):
    # Made-up number texts for the test, most of them malformed on purpose.
    rng = random.Random(5)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randrange(1, 8))) for _ in range(5000)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r for r in df.select("i", decimal_text_to_double(F.col("t")).alias("d"),
                                        integer_text_to_long(F.col("t")).alias("n")).collect()}
    bad = [(t, got[i]["d"], brute.dec_text(t), got[i]["n"], brute.int_text(t)) for i, t in enumerate(texts)
           if got[i]["d"] != brute.dec_text(t) or got[i]["n"] != brute.int_text(t)]
    assert not bad, bad[:5]


def test_random_key_dates(spark):
    # Made-up message keys for the test.
    rng = random.Random(9)
    pieces = ["2025-03-03", "2025-02-30", "2025-3-3", " ", " ", "T", "09:30:00", "x", "\t", "2024-02-29"]
    keys = ["".join(rng.choice(pieces) for _ in range(rng.randrange(1, 5))) for _ in range(3000)]
    df = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "i int, k string")
    got = {r["i"]: r["d"] for r in df.select("i", key_date(F.col("k")).alias("d")).collect()}
    bad = [(k, got[i], brute.key_date(k)) for i, k in enumerate(keys) if got[i] != brute.key_date(k)]
    assert not bad, bad[:5]


def test_random_quote_bars(spark):
    import datetime as dt
    import json

    from tickstack.operators.quotes import raw_bars, typed_bars

    # Made-up quote documents for the test with random, often invalid, bar fields.
    rng = random.Random(17)
    fields = ("1. open", "2. high", "3. low", "4. close", "5. volume")
    pool = ["12", " 12 ", "1e3", "abc", "", "1_000", "12.0", "-5", "99999999999999999999", "nan", "1d", "+7",
            12, 12.5, 1e3, -3, 12.0, 10 ** 20, None, True, {"x": 1}, [1]]

    def bar():
        if rng.random() < 0.05:
            return rng.choice(["text", 5, None, [1]])
        return {f: rng.choice(pool) for f in fields if rng.random() < 0.95}

    rows = []
    for rid in range(300):
        series = {f"2025-03-03 09:{m:02d}:00": bar() for m in range(rng.randrange(0, 8))}
        body = json.dumps({"Meta Data": {}, "Time Series (5min)": series})
        if series and rng.random() < 0.2:
            first = next(iter(series))
            body = body.replace('"Time Series (5min)": {', '"Time Series (5min)": {"%s": "dup", ' % first, 1)
        rows.append((rid, "AAA", "5min", 200, body, dt.datetime(2025, 3, 3)))
    df = spark.createDataFrame(rows, "response_id long, symbol string, interval string, status int, body string, fetched_at timestamp")
    typed = {(r["response_id"], r["timestamp"]): r for r in typed_bars(df).collect()}
    raw = {(r["response_id"], r["timestamp"]): r for r in raw_bars(df).collect()}
    expected = {}
    for rid, _s, interval, status, body, _t in rows:
        reason, series = brute.quote_series({"status": status, "body": body, "interval": interval})
        for ts, b in (series or {}).items():
            expected[(rid, ts)] = b
    assert set(typed) == set(expected) == set(raw)
    for key, b in expected.items():
        why, values = brute.typed_bar(b)
        assert typed[key]["reject_reason"] == why, (b, typed[key])
        if values:
            assert tuple(typed[key][c] for c in ("open", "high", "low", "close", "volume")) == values
        if why not in ("not_object", "missing_field"):
            for f, c in zip(fields, ("open", "high", "low", "close", "volume")):
                if isinstance(b[f], str) or b[f] is None:
                    assert raw[key][c] == b[f], (b, raw[key])


def test_random_bar_messages(spark):
    import datetime as dt
    import json

    from tickstack.operators.bars import kept_bars
    from tickstack.sources.topic import MESSAGE_SCHEMA

    # Made-up bar messages for the test with random, often invalid, members.
    rng = random.Random(23)
    prices = [1.5, "2.5", " 3 ", "1e3", "abc", None, True, "1e999", 7, "nan"]
    volumes = [10, "11", " 12 ", 12.0, "12.0", -4, "1_000", 10 ** 20, None, "+5"]
    times = ["2025-03-03 09:30:00", "2025-03-03 09:35:00", "2025-03-03 9:40:00", "2025-02-30 09:30:00", 5]
    rows = []
    for i in range(3000):
        body = {"symbol": rng.choice(["A", "B", 1]), "interval": rng.choice(["5min", "1min"]),
                "timestamp": rng.choice(times), "volume": rng.choice(volumes)}
        for p in ("open", "high", "low", "close"):
            if rng.random() < 0.97:
                body[p] = rng.choice(prices)
        ts = dt.datetime(2025, 3, 3, 12) + dt.timedelta(seconds=rng.randrange(5))
        rows.append((b"k", json.dumps(body).encode(), rng.choice(["intraday_bars", "intraday_bars_backfill"]),
                     rng.randrange(3), i, ts, 0))
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    got = {(r["symbol"], r["interval"], r["timestamp"]): r for r in kept_bars(df).collect()}
    expected = brute.kept_bars([r.asDict() for r in df.collect()])
    assert set(got) == set(expected)
    for key, b in expected.items():
        g = got[key]
        assert (g["open"], g["high"], g["low"], g["close"], g["volume"]) == (b["open"], b["high"], b["low"], b["close"], b["volume"])


def test_random_landing_bars(spark):
    import datetime as dt
    import json

    from tickstack.operators.bars import landing_typed_bars

    # Made-up landing payloads for the test with random, often invalid, members.
    rng = random.Random(29)
    pool = [1.5, "2.5", " 3 ", "1e3", "abc", None, True, 7, "12.0", 12.0, "+4", 10 ** 20, {"x": 1}]
    rows = []
    for i in range(2000):
        body = {k: rng.choice(pool) for k in ("open", "high", "low", "close", "volume") if rng.random() < 0.95}
        if rng.random() < 0.9:
            body["timestamp"] = rng.choice(["2025-03-03 09:30:00", 5, None])
        if rng.random() < 0.5:
            body["symbol"] = rng.choice(["A", 3])
        text = json.dumps(body) if rng.random() < 0.95 else rng.choice(["[1]", "{bad", "null", None])
        rows.append((i, "k", text, dt.datetime(2025, 3, 3), dt.datetime(2025, 3, 3)))
    df = spark.createDataFrame(rows, "id long, kafka_key string, kafka_value string, ingested_at timestamp, created_at timestamp")
    got = {r["id"]: r for r in landing_typed_bars(df).collect()}
    for rid, _k, text, *_ in rows:
        ok, v = brute.strict(text)
        if text is None:
            reason = "no_payload"
        elif not ok or not isinstance(v, dict):
            reason = "not_object"
        elif any(f not in v for f in ("timestamp", "open", "high", "low", "close", "volume")) or not isinstance(v["timestamp"], str):
            reason = "missing_field"
        elif any(brute.json_number(v[p]) is None for p in ("open", "high", "low", "close")):
            reason = "bad_price"
        elif isinstance(v["volume"], float) or brute.json_int(v["volume"]) is None:
            reason = "bad_volume"
        else:
            reason = None
        assert got[rid]["reject_reason"] == reason, (text, got[rid])
        if reason is None:
            assert got[rid]["volume"] == brute.json_int(v["volume"])
            assert got[rid]["symbol"] == (v["symbol"] if isinstance(v.get("symbol"), str) else None)
