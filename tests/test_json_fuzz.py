"""Strict JSON decoding agrees with Python's json module on mutated texts."""

import json
import math
import random

import brute
from pyspark.sql import functions as F

from tickstack.functions.jsontext import strict_json

# Characters that make mutations land near JSON's own syntax.
ALPHABET = list('{}[]:,"\\ \t\n01-+.eEtrufalsn') + ["NaN", "Infinity", "'", "x", "]]", "}}", ",1", " // c"]


def random_value(rng, depth=0):
    kind = rng.randrange(7 if depth < 3 else 4)
    if kind == 0:
        return rng.choice([0, -1, 7, 12345678901234567890, 1.5, -0.25, 1e3, 2.5e-7])
    if kind == 1:
        return rng.choice(["", "a", "volume", "Meta Data", "é", "tab\t", 'q"uote'])
    if kind == 2:
        return rng.choice([True, False])
    if kind == 3:
        return None
    if kind == 4:
        return [random_value(rng, depth + 1) for _ in range(rng.randrange(4))]
    return {rng.choice(["a", "b", "volume", "Meta Data", "1. open"]): random_value(rng, depth + 1)
            for _ in range(rng.randrange(4))}


def mutate(rng, text):
    for _ in range(rng.randrange(3)):
        op = rng.randrange(4)
        i = rng.randrange(len(text) + 1)
        if op == 0:
            text = text[:i] + rng.choice(ALPHABET) + text[i:]
        elif op == 1 and text:
            text = text[:i] + text[i + 1:]
        elif op == 2 and text:
            text = text[:i] + rng.choice(ALPHABET) + text[i + 1:]
        else:
            text = text + rng.choice(ALPHABET)
    return text


def finite(value):
    """Whether a decoded value holds no number beyond the double range."""
    if isinstance(value, float):
        return value == value and abs(value) != float("inf")
    if isinstance(value, list):
        return all(finite(v) for v in value)
    if isinstance(value, dict):
        return all(finite(v) for v in value.values())
    return True


def same(a, b):
    """JSON values equal, numbers compared by value (Python reads long decimals as
    rounded floats, while the VARIANT keeps them exact)."""
    if isinstance(a, bool) or isinstance(b, bool):
        return a is b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return a == b or math.isclose(a, b, rel_tol=1e-15)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(same(a[k], b[k]) for k in a)
    return a == b


def test_mutated_texts_match_python(spark):
    # Made-up JSON texts for the test, most of them deliberately broken.
    rng = random.Random(20250303)
    texts = []
    for _ in range(3000):
        text = json.dumps(random_value(rng), ensure_ascii=rng.random() < 0.5)
        if rng.random() < 0.3:
            text = text.replace('"volume"', '"volume": 1, "volume"', 1) if text.startswith("{") else text
        texts.append(mutate(rng, text) if rng.random() < 0.8 else text)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["v"] for r in df.select("i", F.to_json(strict_json(F.col("t"))).alias("v")).collect()}
    mismatches = []
    for i, text in enumerate(texts):
        ok, value = brute.strict(text)
        # Numbers beyond the double range are accepted by both; their value has no JSON form.
        if ok != (got[i] is not None) or (ok and finite(value) and not same(json.loads(got[i]), value)):
            mismatches.append((text, got[i]))
    assert not mismatches, mismatches[:5]


def contains(value, fragment):
    """Row-by-row JSON containment: objects hold each member, arrays hold each element
    in some element, numbers by value, never a number for a string."""
    if isinstance(fragment, dict):
        return isinstance(value, dict) and all(k in value and contains(value[k], f) for k, f in fragment.items())
    if isinstance(fragment, list):
        return isinstance(value, list) and all(any(contains(e, f) for e in value) for f in fragment)
    if isinstance(fragment, bool) or fragment is None:
        return type(value) is type(fragment) and value == fragment
    if isinstance(fragment, (int, float)):
        return isinstance(value, (int, float)) and not isinstance(value, bool) and value == fragment
    return isinstance(value, str) and value == fragment


def test_fragment_containment_matches_python(spark):
    import datetime as dt

    from tickstack.operators.lookups import contains_fragment

    # Made-up payloads and fragments for the test.
    rng = random.Random(31)
    payloads = [random_value(rng) for _ in range(400)] + [{"volume": 7}, {"volume": 7.0}, {"volume": "7"}]
    texts = [json.dumps(p) for p in payloads] + ["{bad", None]
    rows = [(i + 1, "k", t, dt.datetime(2025, 3, 3), dt.datetime(2025, 3, 3)) for i, t in enumerate(texts)]
    landing = spark.createDataFrame(rows, "id long, kafka_key string, kafka_value string, ingested_at timestamp, created_at timestamp")
    fragments = [{"volume": 7}, {"a": None}, {"b": []}, {"Meta Data": {}}, [True], {"a": [1]}, {"volume": "7"}]
    fragments += [rng.choice(payloads) for _ in range(8)]
    for fragment in fragments:
        got = sorted(r["id"] for r in contains_fragment(landing, json.dumps(fragment)).collect())
        want = sorted(i + 1 for i, p in enumerate(payloads) if contains(p, fragment))
        assert got == want, fragment


def test_feature_records_match_python(spark):
    import datetime as dt

    from tickstack.operators.contracts import conform_features

    # Made-up feature records for the test with random member types.
    rng = random.Random(41)
    pool = ["A:5min:1", "spread_bp", 1741000000000, "1741000000000", 1741000000000.0, 2.5, 7, 3000000000, 10 ** 20,
            True, None, {"x": 1}, [1], ""]
    rows = []
    for i in range(2000):
        payload = {k: rng.choice(pool) for k in ("feature_id", "feature_name", "timestamp", "feature_value")
                   if rng.random() < 0.9}
        text = json.dumps(payload) if rng.random() < 0.95 else rng.choice(["[]", '""', "{bad", "null"])
        rows.append((i, text, dt.datetime(2025, 3, 3)))
    df = spark.createDataFrame(rows, "record_id long, payload string, received_at timestamp")
    got = {r["record_id"]: r for r in conform_features(df).collect()}
    for rid, text, _ in rows:
        ok, v = brute.strict(text)
        if not ok or not isinstance(v, dict):
            reason = "bad_json"
        elif any(k not in v for k in ("feature_id", "feature_name", "timestamp")):
            reason = "missing_field"
        elif (not isinstance(v["feature_id"], str) or not isinstance(v["feature_name"], str)
              or not (isinstance(v["timestamp"], int) and not isinstance(v["timestamp"], bool) and -2**63 <= v["timestamp"] < 2**63)
              or isinstance(v.get("feature_value"), (bool, dict, list))):
            reason = "bad_type"
        else:
            reason = None
        assert got[rid]["reject_reason"] == reason, (text, got[rid])
        if reason is None:
            fv = v.get("feature_value")
            member = got[rid]["feature_value"]
            if fv is None:
                assert member is None
            elif isinstance(fv, str):
                assert member["member1"] == fv
            elif isinstance(fv, int) and -2**31 <= fv < 2**31:
                assert member["member2"] == fv
            else:
                assert member["member0"] == float(fv)
