"""Feature jobs against plain versions of their rules."""

import datetime as dt
import json
import math
import os
import random
import re
import statistics

import pytest

import brute
from tickstack.operators import features
from tickstack.plans import feature_jobs

UTC = dt.timezone.utc


def table(spark, folder, name):
    return [row.asDict() for row in spark.read.parquet(os.path.join(folder, f"{name}.parquet")).collect()]


def parsed(text):
    ok, value = brute.strict(text)
    return value if ok and isinstance(value, dict) else {}


def plain_values_as_of(messages, records):
    known = {}
    for record in {row["record_id"]: row for row in records}.values():
        body = parsed(record["payload"])
        name, time, value = body.get("feature_name"), body.get("timestamp"), body.get("feature_value")
        fits = type(time) is int and -(2**63) <= time < 2**63 and isinstance(value, (str, int, float, type(None))) and not isinstance(value, bool)
        if fits and isinstance(body.get("feature_id"), str) and isinstance(name, str):
            series = body["feature_id"].rpartition(":")[0]
            known.setdefault(series, []).append((name, time, record["received_at"], record["record_id"], value))
    out = {}
    for message in messages:
        body = parsed(brute.utf8(message["value"])[1])
        if not (isinstance(body.get("symbol"), str) and isinstance(body.get("interval"), str)):
            continue
        at = message["timestamp"]
        micros = (at.replace(tzinfo=UTC) - dt.datetime(1970, 1, 1, tzinfo=UTC)) // dt.timedelta(microseconds=1)
        best = {}
        for name, *record in known.get(f"{body['symbol']}:{body['interval']}", []):
            if record[0] * 1000 <= micros and record[1] <= at:
                best[name] = max(best.get(name, record), record, key=lambda r: r[:3])
        for name, (time, _, record_id, value) in best.items():
            out[message["topic"], message["partition"], message["offset"], name] = (value, time, record_id)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_values_as_of_match_a_plain_search(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    rows = feature_jobs.feature_values_as_of(spark, folder).collect()
    got = {tuple(row[:4]): (None if row[4] is None else json.loads(row[4]), row[5], row[6]) for row in rows}
    assert len(got) == len(rows) > 0
    assert got == plain_values_as_of(table(spark, folder, "quote_messages"), table(spark, folder, "feature_records"))


def test_latest_known_around_the_records_of_an_hour(spark):
    # Events before, at, between and after the records of their hour, some twice; missing series
    # and times; a record that is no better than an earlier one; names with and without records.
    start = dt.datetime(2025, 3, 3, 9, 0)
    chance = random.Random(5)
    minute = lambda: None if chance.random() < 0.05 else start + dt.timedelta(minutes=chance.randrange(0, 240, 5))
    series = lambda: chance.choice(["a", "a", "b", "c", None])
    events = [(series(), minute(), number // 2) for number in range(300)]
    records = [(series(), chance.choice("xyz"), minute(), (chance.randrange(9), chance.choice([None, "v"]))) for _ in range(40)]
    got = features.latest_known(
        spark.createDataFrame(events, "series string, at timestamp, id int"),
        spark.createDataFrame(records, "series string, name string, known_at timestamp, record struct<rank: int, value: string>"))

    expected = []
    rank = lambda record: (record[0], record[1] or "")
    for key, at, number in events:
        for name in "xyz":
            # A record without a time counts as known from the start.
            known = [r for s, n, t, r in records if None not in (key, at) and (s, n) == (key, name) and (t is None or t <= at)]
            if known:
                expected.append((key, at, number, name, max(known, key=rank)))
    rows = [(*row[:4], tuple(row["record"])) for row in got.select("series", "at", "id", "name", "record").collect()]
    assert sorted(rows, key=repr) == sorted(expected, key=repr) and len(rows) > 300


def test_answers_known_from_the_hour_alone_are_not_sorted(spark, small_dir):
    plan = feature_jobs.feature_values_as_of(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    joined, _, merged = plan.partition("Window")
    assert "Union" in joined and merged


def test_grouping_and_running_maximum_share_a_shuffle(spark, small_dir):
    plan = feature_jobs.feature_values_as_of(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    carried = plan.partition("Window [max(best")[2]
    dealt = re.search(r"Exchange hashpartitioning\((.*?), [0-9]+\), (\w+)", carried)
    assert "bucket" not in dealt[1] and dealt[2] == "REPARTITION_BY_COL"


def plain_features(messages):
    out = {}
    for (symbol, interval), bars in brute.series(brute.kept_bars(messages)).items():
        for at, bar in enumerate(bars):
            start = dt.datetime.fromisoformat(bar["timestamp"]).replace(tzinfo=UTC)
            key = f"{symbol}:{interval}:{int(start.timestamp() * 1000)}"
            before = [b["volume"] for b in bars[max(0, at - 20) : at]]
            spread = statistics.stdev(before) if len(before) == 20 else 0
            values = {
                "bar_return_bp": (bar["close"] / bar["open"] - 1) * 10_000 if bar["open"] else None,
                "spread_bp": (bar["high"] / bar["low"] - 1) * 10_000 if bar["low"] else None,
                "volume_zscore": (bar["volume"] - statistics.fmean(before)) / spread if spread else None,
            }
            stamp = math.floor(bar["order"][0].replace(tzinfo=UTC).timestamp() * 1000)
            out.update({(key, name): (value, stamp) for name, value in values.items()})
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_bar_features_match_and_are_added_once(spark, data_root, scratch, folder):
    folder = os.path.join(data_root, folder)
    expected = plain_features(table(spark, folder, "quote_messages"))
    for _ in range(2):
        rows = feature_jobs.build_bar_features(spark, folder, f"{scratch}/features").collect()
        got = {(row["feature_id"], row["feature_name"]): (row["feature_value"], row["timestamp"]) for row in rows}
        assert len(rows) == len(got) and got.keys() == expected.keys()
        for key, (value, stamp) in expected.items():
            assert got[key] == (value if value is None else pytest.approx(value, rel=1e-6, abs=1e-6), stamp), key
