"""Jobs over the sample tables compared with the row-by-row versions."""

import datetime as dt
import json
import math
import os
from collections import Counter, defaultdict

import brute
import pyarrow.parquet as pq
import pytest

from tickstack.plans import bar_jobs, landing_jobs, message_jobs, quote_jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if request.param == "odd" and not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def rows(tables, name):
    return pq.read_table(os.path.join(tables, f"{name}.parquet")).to_pylist()


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def compare(got, expected, key):
    got = {key(r): r for r in got}
    assert set(got) == set(expected)
    for k, want in expected.items():
        for col, value in want.items():
            assert same(got[k][col], value), (k, col, got[k][col], value)


def test_daily_avg_volume(spark, tables):
    acc = defaultdict(list)
    for r in rows(tables, "landing_rows"):
        ok, v = brute.strict(r["kafka_value"])
        vol = brute.json_number(v["volume"]) if ok and isinstance(v, dict) and "volume" in v else None
        acc[brute.key_date(r["kafka_key"])].append(vol)
    expected = {d: {"avg_volume": (sum(x for x in vs if x is not None) / len([x for x in vs if x is not None]))
                    if any(x is not None for x in vs) else None} for d, vs in acc.items()}
    compare(landing_jobs.daily_avg_volume(spark, tables).collect(), expected, lambda r: r["date"])


def test_decode_and_summary(spark, tables):
    msgs = rows(tables, "quote_messages")
    expected = {(m["topic"], m["partition"], m["offset"]): {"reject_reason": brute.decode(m)[0], "kafka_key": brute.decode(m)[1]}
                for m in msgs}
    compare(message_jobs.message_decode(spark, tables).collect(), expected, lambda r: (r["topic"], r["partition"], r["offset"]))
    counts = Counter((m["topic"], brute.decode(m)[0] or "ok") for m in msgs)
    totals = Counter(m["topic"] for m in msgs)
    compare(message_jobs.reject_reason_summary(spark, tables).collect(),
            {k: {"messages": n, "share": n / totals[k[0]]} for k, n in counts.items()}, lambda r: (r["topic"], r["reason"]))


def test_kept_bar_aggregates(spark, tables):
    kept = brute.kept_bars(rows(tables, "quote_messages"))
    groups = defaultdict(list)
    for (s, i, t), b in kept.items():
        groups[(s, i, dt.date.fromisoformat(t[:10]))].append(b)
    expected = {}
    for k, bs in groups.items():
        bs.sort(key=lambda b: b["timestamp"])
        expected[k] = dict(open=bs[0]["open"], close=bs[-1]["close"], high=max(b["high"] for b in bs),
                           low=min(b["low"] for b in bs), volume=sum(b["volume"] for b in bs), bars=len(bs))
    compare(bar_jobs.ohlcv_resample(spark, tables).collect(), expected, lambda r: (r["symbol"], r["interval"], r["date"]))
    vol = brute.rolling_volatility(kept)
    compare(bar_jobs.rolling_volatility(spark, tables).collect(), {k: {"ret": v[0], "vol20": v[1]} for k, v in vol.items()},
            lambda r: (r["symbol"], r["interval"], r["timestamp"]))
    ew = brute.ewma(kept)
    compare(bar_jobs.ewma_volume(spark, tables).collect(), {k: {"volume": v[0], "ewma": v[1]} for k, v in ew.items()},
            lambda r: (r["symbol"], r["interval"], r["timestamp"]))


def test_quote_bars(spark, tables):
    resp = rows(tables, "quote_responses")
    expected = {}
    for r in resp:
        reason, series = brute.quote_series(r)
        for ts, bar in (series or {}).items():
            why, values = brute.typed_bar(bar)
            expected[(r["response_id"], ts)] = {"reject_reason": why, **(dict(zip(("open", "high", "low", "close", "volume"), values)) if values else {})}
    compare(quote_jobs.bars_typed(spark, tables).collect(), expected, lambda r: (r["response_id"], r["timestamp"]))
    filt = {r["response_id"]: {"reject_reason": brute.quote_series(r)[0]} for r in resp}
    compare(quote_jobs.empty_response_filter(spark, tables).collect(), filt, lambda r: r["response_id"])


def test_payload_profile_and_skew(spark, tables):
    cnt, n = Counter(), 0
    for r in rows(tables, "landing_rows"):
        ok, v = brute.strict(r["kafka_value"])
        if ok and isinstance(v, dict):
            n += 1
            for key, x in v.items():
                cnt[(key, brute.json_type(x))] += 1
    compare(landing_jobs.payload_key_profile(spark, tables).collect(), {k: {"rows": c, "share": c / n} for k, c in cnt.items()},
            lambda r: (r["member"], r["json_type"]))


def test_delivery_and_duplicates(spark, tables):
    msgs = rows(tables, "quote_messages")
    per = defaultdict(list)
    for m in msgs:
        per[(m["topic"], m["partition"])].append(m)
    expected = {k: {"messages": len(v), "min_offset": min(m["offset"] for m in v), "max_offset": max(m["offset"] for m in v),
                    "null_values": sum(1 for m in v if m["value"] is None)} for k, v in per.items()}
    compare(message_jobs.delivery_summary(spark, tables).collect(), expected, lambda r: (r["topic"], r["partition"]))
    groups = Counter((m["key"], m["value"]) for m in msgs)
    dup = {k: {"copies": c} for k, c in groups.items() if c >= 2}
    compare(message_jobs.duplicate_payload_report(spark, tables).collect(), dup,
            lambda r: (None if r["key"] is None else bytes(r["key"]), None if r["value"] is None else bytes(r["value"])))
