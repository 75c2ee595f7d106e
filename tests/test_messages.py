"""Decoding, classification, routing and ids of topic messages."""

import datetime as dt
import json

import brute
from tickstack.sources.topic import MESSAGE_SCHEMA

T0 = dt.datetime(2025, 3, 3, 12, 0)


def message_rows(spark, items):
    """items: (key bytes or None, value bytes or None); made-up messages for the test."""
    rows = [(k, v, "intraday_bars", i % 3, 10 + i, T0 + dt.timedelta(seconds=i), 0) for i, (k, v) in enumerate(items)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


# Made-up messages for the test, with deliberately corrupted keys and values.
ITEMS = [
    (b"2025-03-03 09:30:00", b'{"timestamp": "2025-03-03 09:30:00", "volume": 7}'),
    (b"", b'{"Meta Data": null}'),
    (None, b"null"),
    (b" k ", b'{"volume":1,"volume":2}'),
    (b"k", None),
    (b"\xff", b"{}"),
    (b"k", b"\xff"),
    (b"k", b"{bad"),
    (b"k", b"{'volume':1}"),
    (b"k", b'{"volume":1} x'),
    (b"k", b""),
    (b"k", b'{"volume":NaN}'),
    (b"k", b'{"meta data":1}'),
    (b"k", b'{"a":{"Meta Data":1}}'),
    (b"k", b'["Meta Data"]'),
    (b"k", b"42"),
]

def test_session_gap_boundary(spark):
    from tickstack.plans.message_jobs import sessions

    rows = [("a", T0), ("a", T0 + dt.timedelta(minutes=15)), ("a", T0 + dt.timedelta(minutes=30, microseconds=1)),
            ("b", T0), ("b", T0 + dt.timedelta(minutes=15, microseconds=1))]
    df = spark.createDataFrame(rows, "symbol string, timestamp timestamp")
    got = sorted((r["symbol"], r["messages"]) for r in sessions(df).collect())
    assert got == [("a", 1), ("a", 2), ("b", 1), ("b", 1)]
