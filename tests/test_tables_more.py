"""More jobs over the sample tables compared with row-by-row versions of their rules."""

import datetime as dt
import json
import math
import os
from collections import Counter, defaultdict

import brute
import numpy as np
import pyarrow.parquet as pq
import pytest

from tickstack.plans import bar_jobs, keyed_jobs, landing_jobs, message_jobs, quote_jobs

UTC = dt.timezone.utc
F6 = ("timestamp", "open", "high", "low", "close", "volume")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    return path


def rows(tables, name):
    out = pq.read_table(os.path.join(tables, f"{name}.parquet")).to_pylist()
    for r in out:
        for k, v in r.items():
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                r[k] = v.astimezone(UTC).replace(tzinfo=None)
    return out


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


def last_writes(writes):
    best = {}
    for w in writes:
        if w["id"] not in best or (w["ingested_at"], w["write_seq"]) > (best[w["id"]]["ingested_at"], best[w["id"]]["write_seq"]):
            best[w["id"]] = w
    return best


def test_keyed_table(spark, tables):
    writes = rows(tables, "keyed_writes")
    state = last_writes(writes)
    compare(keyed_jobs.keyed_upsert_merge(spark, tables).collect(),
            {k: dict(kafka_value=w["kafka_value"], created_at=w["created_at"], write_seq=w["write_seq"]) for k, w in state.items()},
            lambda r: r["id"])
    at = dt.datetime(2025, 4, 1)
    snap = last_writes([w for w in writes if w["ingested_at"] <= at])
    compare(keyed_jobs.keyed_snapshot_as_of(spark, tables).collect(), {k: dict(write_seq=w["write_seq"]) for k, w in snap.items()},
            lambda r: r["id"])
    view = {(w["ingested_at"], k): dict(ingest_date=w["ingested_at"].date()) for k, w in state.items()}
    compare(keyed_jobs.by_time_view_refresh(spark, tables).collect(), view, lambda r: (r["ingested_at"], r["id"]))
    lo, hi = dt.datetime(2025, 3, 10), dt.datetime(2025, 3, 17)
    compare(keyed_jobs.view_range_scan(spark, tables).collect(), {k: v for k, v in view.items() if lo <= k[0] < hi},
            lambda r: (r["ingested_at"], r["id"]))


def test_stock_records(spark, tables):
    expected = {}
    for r in rows(tables, "archive_rows"):
        ok, v = brute.strict(r["kafka_value"])
        why = ("not_object" if not ok or not isinstance(v, dict) else "missing_field" if any(f not in v for f in F6)
               else "not_string" if any(not isinstance(v[f], str) for f in F6) else None)
        expected[r["id"]] = dict(reject_reason=why, open=v["open"] if why is None else None)
    compare(keyed_jobs.conform_stock_records(spark, tables).collect(), expected, lambda r: r["id"])


def feature(payload):
    ok, v = brute.strict(payload)
    if not ok or not isinstance(v, dict):
        return "bad_json", None
    if any(f not in v for f in ("feature_id", "feature_name", "timestamp")):
        return "missing_field", None
    ts, value = v["timestamp"], v.get("feature_value")
    if (not isinstance(v["feature_id"], str) or not isinstance(v["feature_name"], str)
            or not (isinstance(ts, int) and not isinstance(ts, bool) and -2**63 <= ts < 2**63)
            or isinstance(value, (bool, dict, list))):
        return "bad_type", None
    return None, v


def test_feature_records(spark, tables):
    records = rows(tables, "feature_records")
    first = {}
    for r in records:
        first.setdefault(r["record_id"], r)
    expected = {}
    for rid, r in first.items():
        why, v = feature(r["payload"])
        expected[rid] = dict(reject_reason=why, timestamp=v["timestamp"] if v else None)
    compare(keyed_jobs.conform_feature_records(spark, tables).collect(), expected, lambda r: r["record_id"])
    best = {}
    for r in records:
        why, v = feature(r["payload"])
        if why is None:
            key, order = (v["feature_id"], v["feature_name"]), (v["timestamp"], r["received_at"], r["record_id"])
            if key not in best or order > best[key][0]:
                best[key] = (order, v)
    got = keyed_jobs.feature_latest_values(spark, tables).collect()
    compare(got, {k: dict(timestamp=o[0], record_id=o[2]) for k, (o, v) in best.items()}, lambda r: (r["feature_id"], r["feature_name"]))
    for r in got:
        value = best[(r["feature_id"], r["feature_name"])][1].get("feature_value")
        assert (None if r["value_text"] is None else json.loads(r["value_text"])) == value


def test_fetch_outcomes(spark, tables):
    orders = {}
    for r in rows(tables, "quote_requests"):
        orders.setdefault(r["request_id"], r)
    answers = defaultdict(list)
    for r in rows(tables, "quote_responses"):
        answers[r["request_id"]].append(r)
    groups = defaultdict(Counter)
    for rid, q in orders.items():
        c = groups[(q["symbol"], q["interval"])]
        c["requests"] += 1
        c["unanswered"] += not answers.get(rid)
        for a in answers.get(rid, []):
            c["responses"] += 1
            c["failed"] += a["status"] is None or a["status"] != 200
            c["usable"] += brute.quote_series(a)[0] is None
    compare(quote_jobs.fetch_outcome_summary(spark, tables).collect(),
            {k: {f: c[f] for f in ("requests", "unanswered", "responses", "failed", "usable")} for k, c in groups.items()},
            lambda r: (r["symbol"], r["interval"]))
    latest = {rid: max(answers[rid], key=lambda a: (a["fetched_at"], a["response_id"])) if answers.get(rid) else None
              for rid in orders}
    compare(quote_jobs.quote_source_fetch(spark, tables).collect(),
            {rid: dict(answered=a is not None, status=a and a["status"], body=a and a["body"]) for rid, a in latest.items()},
            lambda r: r["request_id"])


def test_revisions_and_sanity(spark, tables):
    copies, sanity = defaultdict(list), {}
    for r in rows(tables, "quote_responses"):
        for ts, bar in (brute.quote_series(r)[1] or {}).items():
            why, vals = brute.typed_bar(bar)
            if why:
                continue
            copies[(r["symbol"], r["interval"], ts)].append((r["fetched_at"], r["response_id"], vals))
            o, h, lo, c, v = vals
            sanity[(r["response_id"], ts)] = dict(reason="non_positive_price" if min(o, h, lo, c) <= 0 else "low_above_high" if lo > h
                                                   else "open_outside_range" if not lo <= o <= h else "close_outside_range" if not lo <= c <= h
                                                   else "negative_volume" if v < 0 else None)
    expected = {}
    for k, cs in copies.items():
        if len({x[2] for x in cs}) > 1:
            first = min(cs, key=lambda x: (x[0], -x[1]))
            last = max(cs, key=lambda x: (x[0], x[1]))
            expected[k] = dict(versions=len({x[2] for x in cs}), responses=len(cs), first_volume=first[2][4], last_volume=last[2][4])
    compare(quote_jobs.bar_revision_report(spark, tables).collect(), expected, lambda r: (r["symbol"], r["interval"], r["timestamp"]))
    compare(quote_jobs.bar_sanity_quarantine(spark, tables).collect(), sanity, lambda r: (r["response_id"], r["timestamp"]))


def symbol_of(m):
    ok, text = brute.utf8(m["value"])
    if m["value"] is None or not ok:
        return None
    parsed, v = brute.strict(text)
    return v["symbol"] if parsed and isinstance(v, dict) and isinstance(v.get("symbol"), str) else None


def test_sessions_and_sketches(spark, tables):
    msgs = rows(tables, "quote_messages")
    times = defaultdict(list)
    for m in msgs:
        s = symbol_of(m)
        if s is not None:
            times[s].append(m["timestamp"])
    expected = {}
    for s, ts in times.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev > dt.timedelta(minutes=15):
                expected[(s, start)] = dict(session_end=prev, messages=n)
                start, n = t, 0
            prev, n = t, n + 1
        expected[(s, start)] = dict(session_end=prev, messages=n)
    compare(message_jobs.publish_sessions(spark, tables).collect(), expected, lambda r: (r["symbol"], r["session_start"]))
    counts = Counter(symbol_of(m) for m in msgs)
    got = {r["symbol"]: r["messages"] for r in message_jobs.approx_top_symbols(spark, tables).collect()}
    n = len(msgs)
    assert {s for s, c in counts.items() if s is not None and c >= 0.05 * n} <= set(got)
    assert all(counts[s] >= 0.04 * n and abs(got[s] - counts[s]) <= 0.01 * n for s in got)
    bars, per_day = defaultdict(set), Counter()
    for m in msgs:
        ok, text = brute.utf8(m["value"])
        parsed, v = brute.strict(text) if m["value"] is not None and ok else (False, None)
        if parsed and isinstance(v, dict) and all(isinstance(v.get(f), str) for f in ("symbol", "interval", "timestamp")):
            day = brute.day_of(v["timestamp"])
            bars[day].add((v["symbol"], v["interval"], v["timestamp"]))
            per_day[day] += 1
    for r in message_jobs.approx_distinct_bars_per_day(spark, tables).collect():
        assert r["messages"] == per_day[r["date"]]
        assert abs(r["distinct_bars"] - len(bars[r["date"]])) <= 0.05 * len(bars[r["date"]])


def test_landing_reports(spark, tables):
    land = rows(tables, "landing_rows")
    best, copies = {}, Counter()
    for r in land:
        ok, v = brute.strict(r["kafka_value"])
        if ok and isinstance(v, dict) and all(isinstance(v.get(f), str) for f in ("symbol", "interval", "timestamp")):
            k = (v["symbol"], v["interval"], v["timestamp"])
            copies[k] += 1
            if k not in best or r["id"] > best[k]["id"]:
                best[k] = r
    compare(landing_jobs.dedup_bars_natural_key(spark, tables).collect(), {k: dict(id=r["id"], copies=copies[k]) for k, r in best.items()},
            lambda r: (r["symbol"], r["interval"], r["timestamp"]))
    late = defaultdict(list)
    for r in land:
        d = brute.key_date(r["kafka_key"])
        late[d].append((r["ingested_at"].date() - d).days if d and r["ingested_at"] else None)
    compare(landing_jobs.late_arrival_report(spark, tables).collect(),
            {d: dict(rows=len(v), late_rows=sum(1 for x in v if x is not None and x > 1),
                     max_delay_days=max((x for x in v if x is not None), default=None)) for d, v in late.items()},
            lambda r: r["date"])


def test_correlations_on_tables(spark, tables):
    closes = {}
    for (s, i, t), b in brute.kept_bars(rows(tables, "quote_messages")).items():
        if i == "5min":
            d = dt.date.fromisoformat(t[:10])
            if (s, d) not in closes or t > closes[(s, d)][0]:
                closes[(s, d)] = (t, b["close"])
    by_symbol = defaultdict(list)
    for (s, d), (t, c) in closes.items():
        by_symbol[s].append((d, c))
    rets = defaultdict(dict)
    for s, days in by_symbol.items():
        days.sort()
        for (d0, c0), (d, c) in zip(days, days[1:]):
            if c0 != 0:
                rets[s][d] = c / c0 - 1
    got = {(r["symbol_a"], r["symbol_b"]): r for r in bar_jobs.return_correlation_matrix(spark, tables).collect()}
    for a in rets:
        for b in rets:
            common = sorted(set(rets[a]) & set(rets[b]))
            if a >= b or len(common) < 10:
                assert (a, b) not in got
                continue
            x, y = np.array([rets[a][d] for d in common]), np.array([rets[b][d] for d in common])
            assert got[(a, b)]["days"] == len(common)
            if x.std() and y.std():
                assert math.isclose(got[(a, b)]["corr"], float(np.corrcoef(x, y)[0, 1]), rel_tol=1e-9, abs_tol=1e-12)


def test_route_by_structure(spark, tables):
    expected = {}
    for m in rows(tables, "quote_messages"):
        if m["topic"] != "intraday_bars":
            continue
        reason, key, value = brute.decode(m)
        if reason is None and value is not None:
            structured = isinstance(value, dict) and "Meta Data" in value
            expected[(m["partition"], m["offset"])] = dict(route="structured" if structured else "unstructured", kafka_key=key)
    compare(message_jobs.route_by_structure(spark, tables).collect(), expected, lambda r: (r["partition"], r["offset"]))


def test_intraday_volume_profile(spark, tables):
    kept = brute.kept_bars(rows(tables, "quote_messages"))
    per_day = defaultdict(dict)
    for (s, i, t), b in kept.items():
        if i == "5min":
            per_day[(s, t[:10])][t[11:16]] = b["volume"]
    trading_days, share_sum, days, volumes = Counter(), Counter(), Counter(), defaultdict(list)
    for (s, d), slots in per_day.items():
        total = sum(slots.values())
        if total <= 0:
            continue
        trading_days[s] += 1
        for slot, v in slots.items():
            share_sum[(s, slot)] += v / total
            days[(s, slot)] += 1
            volumes[(s, slot)].append(v)
    expected = {k: dict(mean_share=share_sum[k] / trading_days[k[0]], days=days[k], mean_volume=sum(volumes[k]) / len(volumes[k]))
                for k in days}
    compare(bar_jobs.intraday_volume_profile(spark, tables).collect(), expected, lambda r: (r["symbol"], r["slot"]))


def test_symbol_coverage(spark, tables):
    import re

    asked = defaultdict(lambda: [set(), None])
    for r in rows(tables, "quote_requests"):
        if r["symbol"] is None or r["interval"] is None:
            continue
        key = (r["symbol"].strip().upper(), re.sub(r"\s+", "", r["interval"]).lower())
        if not key[0] or not key[1]:
            continue
        asked[key][0].add(r["request_id"])
        asked[key][1] = r["requested_at"] if asked[key][1] is None else max(asked[key][1], r["requested_at"])
    days = defaultdict(set)
    for (s, i, t), b in brute.kept_bars(rows(tables, "quote_messages")).items():
        days[(s, i)].add(dt.date.fromisoformat(t[:10]))
    expected = {}
    for key in set(asked) | set(days):
        ids, last = asked.get(key, (set(), None))
        d = days.get(key, set())
        expected[key] = dict(requests=len(ids), last_requested_at=last, bar_days=len(d),
                             first_bar_date=min(d) if d else None, last_bar_date=max(d) if d else None,
                             days_behind=(last.date() - max(d)).days if last and d else None)
    compare(bar_jobs.symbol_coverage_by_interval(spark, tables).collect(), expected, lambda r: (r["symbol"], r["interval"]))


def test_daily_volume_variants(spark, tables):
    land = rows(tables, "landing_rows")
    by_symbol = defaultdict(list)
    best = {}
    for r in land:
        ok, v = brute.strict(r["kafka_value"])
        obj = ok and isinstance(v, dict)
        symbol = v.get("symbol") if obj and isinstance(v.get("symbol"), str) else None
        volume = brute.json_number(v["volume"]) if obj and "volume" in v else None
        by_symbol[(symbol, brute.key_date(r["kafka_key"]))].append(volume)
        if obj and all(isinstance(v.get(f), str) for f in ("symbol", "interval", "timestamp")):
            key = (v["symbol"], v["interval"], v["timestamp"])
            if key not in best or r["id"] > best[key][0]:
                best[key] = (r["id"], volume)

    def mean(values):
        present = [x for x in values if x is not None]
        return sum(present) / len(present) if present else None

    compare(landing_jobs.daily_avg_volume_by_symbol(spark, tables).collect(),
            {k: dict(avg_volume=mean(vs), bars=sum(1 for x in vs if x is not None)) for k, vs in by_symbol.items()},
            lambda r: (r["symbol"], r["date"]))
    per_day = defaultdict(list)
    for (s, i, t), (_id, volume) in best.items():
        per_day[(s, i, brute.day_of(t))].append(volume)
    compare(landing_jobs.daily_avg_volume_dedup(spark, tables).collect(),
            {k: dict(avg_volume=mean(vs), bars=len(vs)) for k, vs in per_day.items()},
            lambda r: (r["symbol"], r["interval"], r["date"]))
