"""Plain-Python versions of the queries, row by row, for checking the Spark jobs on
small inputs. Slow by design: every rule is spelled out directly."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict

DEC = re.compile(r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$")
INT = re.compile(r"^\s*([+-]?[0-9]+)\s*$")
BAR_TIME = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
MISSING = object()


def _reject_constant(name):
    raise ValueError(name)


def strict(text):
    """(ok, value) for a strict JSON text; duplicate members keep the last value."""
    if text is None:
        return False, None
    try:
        return True, json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return False, None


def utf8(b):
    if b is None:
        return True, None
    try:
        return True, bytes(b).decode("utf-8")
    except UnicodeDecodeError:
        return False, None


def is_num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def finite(x):
    return x if x is not None and math.isfinite(x) else None


def dec_text(s):
    if not isinstance(s, str):
        return None
    m = DEC.match(s)
    return finite(float(m.group(1))) if m else None


def int_text(s):
    if not isinstance(s, str):
        return None
    m = INT.match(s)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**63) <= v < 2**63 else None


def json_number(x):
    if is_num(x):
        return finite(float(x))
    return dec_text(x)


def json_int(x):
    if isinstance(x, int) and not isinstance(x, bool):
        return x if -(2**63) <= x < 2**63 else None
    return int_text(x)


def key_date(k):
    if k is None:
        return None
    m = re.match(r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:$|[ T])", k.strip())
    if not m:
        return None
    try:
        return dt.date.fromisoformat(m.group(1))
    except ValueError:
        return None


def day_of(s):
    try:
        return dt.date.fromisoformat(s[:10]) if re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", s[:10]) else None
    except ValueError:
        return None


def decode(msg):
    """(reason, kafka_key, value) for one message row."""
    if msg["value"] is None:
        return "null_value", None, None
    ok_v, text = utf8(msg["value"])
    ok_k, key = utf8(msg["key"])
    if not (ok_v and ok_k):
        return "bad_utf8", None, None
    ok, value = strict(text)
    if not ok:
        return "bad_json", None, None
    return None, (key if key else None), value


def usable_bar(msg):
    ok_v, text = utf8(msg["value"])
    if msg["value"] is None or not ok_v:
        return None
    ok, v = strict(text)
    if not ok or not isinstance(v, dict):
        return None
    sym, itv, ts = v.get("symbol"), v.get("interval"), v.get("timestamp")
    if not (isinstance(sym, str) and isinstance(itv, str) and isinstance(ts, str) and BAR_TIME.match(ts)):
        return None
    try:
        dt.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    prices = [json_number(v.get(p, MISSING)) if p in v else None for p in ("open", "high", "low", "close")]
    vol = json_int(v["volume"]) if "volume" in v else None
    if any(p is None for p in prices) or vol is None:
        return None
    return dict(symbol=sym, interval=itv, timestamp=ts, open=prices[0], high=prices[1], low=prices[2],
                close=prices[3], volume=vol, order=(msg["timestamp"], msg["partition"], msg["offset"], msg["topic"]))


def kept_bars(messages):
    best = {}
    for msg in messages:
        b = usable_bar(msg)
        if b is None:
            continue
        k = (b["symbol"], b["interval"], b["timestamp"])
        if k not in best or b["order"] > best[k]["order"]:
            best[k] = b
    return best


def series(kept):
    out = defaultdict(list)
    for (s, i, t), b in kept.items():
        out[(s, i)].append(b)
    for v in out.values():
        v.sort(key=lambda b: b["timestamp"])
    return out


def rolling_volatility(kept, window=20):
    out = {}
    for (s, i), bars in series(kept).items():
        rets = []
        for n, b in enumerate(bars):
            r = None
            if n > 0 and bars[n - 1]["close"] != 0:
                r = b["close"] / bars[n - 1]["close"] - 1
            rets.append(r)
            vals = [x for x in rets[max(0, n - window + 1): n + 1] if x is not None]
            vol = None
            if len(vals) >= 2:
                mean = sum(vals) / len(vals)
                vol = math.sqrt(sum((x - mean) ** 2 for x in vals) / (len(vals) - 1))
            out[(s, i, b["timestamp"])] = (r, vol)
    return out


def ewma(kept, alpha=0.1):
    out = {}
    for (s, i), bars in series(kept).items():
        e = None
        for b in bars:
            e = b["volume"] if e is None else alpha * b["volume"] + (1 - alpha) * e
            out[(s, i, b["timestamp"])] = (b["volume"], e)
    return out


def quote_series(resp):
    """(reason, series dict or None) of a response."""
    if resp["status"] is None or resp["status"] != 200:
        return "http_status", None
    ok, body = strict(resp["body"])
    if not ok or not isinstance(body, dict):
        return "not_json", None
    label = None if resp["interval"] is None else f"Time Series ({resp['interval']})"
    s = body.get(label, MISSING) if label is not None else MISSING
    if s is MISSING or not isinstance(s, dict):
        return "no_series", None
    if not s:
        return "empty_series", None
    return None, s


QUOTE_FIELDS = ("1. open", "2. high", "3. low", "4. close", "5. volume")


def raw_text(x):
    if x is None:
        return None
    if isinstance(x, str):
        return x
    return json.dumps(x)


def typed_bar(bar):
    """(reason, (open, high, low, close, volume))."""
    if not isinstance(bar, dict):
        return "not_object", None
    if any(f not in bar for f in QUOTE_FIELDS):
        return "missing_field", None
    prices = []
    for f in QUOTE_FIELDS[:4]:
        x = bar[f]
        p = dec_text(x) if isinstance(x, str) else (finite(float(x)) if is_num(x) else None)
        if p is None:
            return "bad_price", None
        prices.append(p)
    x = bar["5. volume"]
    v = int_text(x) if isinstance(x, str) else (x if isinstance(x, int) and not isinstance(x, bool) and -(2**63) <= x < 2**63 else None)
    if v is None:
        return "bad_volume", None
    return None, (*prices, v)


def json_type(x):
    if x is None:
        return "null"
    if isinstance(x, bool):
        return "boolean"
    if isinstance(x, int):
        return "integer"
    if isinstance(x, float):
        return "number"
    if isinstance(x, str):
        return "string"
    if isinstance(x, dict):
        return "object"
    return "array"
