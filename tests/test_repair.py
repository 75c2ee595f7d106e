"""Recovered symbols and repaired landing rows against plain versions of their rules."""

import json
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import brute
from tickstack.functions.jsontext import canonical_json
from tickstack.plans import repair_jobs

FIELDS = ("open", "high", "low", "close", "volume")


def table(spark, folder, name):
    return [row.asDict() for row in spark.read.parquet(os.path.join(folder, f"{name}.parquet")).collect()]


def plain_owners(responses):
    owners = defaultdict(set)
    for response in responses:
        ok, body = brute.strict(response["body"] if response["status"] == 200 else None)
        meta = body.get("Meta Data") if ok and isinstance(body, dict) else None
        names = [meta.get(name) for name in ("2. Symbol", "4. Interval")] if isinstance(meta, dict) else [None]
        if not all(isinstance(name, str) for name in names):
            continue
        series = body.get(f"Time Series ({names[1]})")
        for time, bar in (series.items() if isinstance(series, dict) else ()):
            values = [bar.get(name) for name in brute.QUOTE_FIELDS] if isinstance(bar, dict) else [None]
            if all(isinstance(value, str) for value in values):
                owners[tuple(value.strip() for value in (time, *values))].add(tuple(names))
    return owners


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_recovered_symbols_match_a_plain_search(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    owners = plain_owners(table(spark, folder, "quote_responses"))
    expected = {}
    for message in table(spark, folder, "quote_messages"):
        ok, body = brute.strict(brute.utf8(message["value"])[1])
        values = [body.get(name) for name in ("timestamp", *FIELDS)] if ok and isinstance(body, dict) and "symbol" not in body else [None]
        if all(isinstance(value, str) for value in values):
            found = owners.get(tuple(value.strip() for value in values), set())
            pair = next(iter(found)) if len(found) == 1 else (None, None)
            expected[message["topic"], message["partition"], message["offset"]] = (values[0], *pair, len(found))
    rows = repair_jobs.recover_raw_bar_symbols(spark, folder).collect()
    assert len(rows) == len(expected) > 0 and {tuple(row[:3]): tuple(row[3:]) for row in rows} == expected


def by_value(text):
    """A JSON text as a value that is equal for equal content, numbers by value; None if it is not strict."""
    def frozen(value):
        if isinstance(value, dict):
            return ("object", frozenset((name, frozen(item)) for name, item in value.items()))
        return ("array", *map(frozen, value)) if isinstance(value, list) else (type(value).__name__, value)

    if not brute.strict(text)[0]:
        return None
    return frozen(json.loads(text, parse_int=Decimal, parse_float=Decimal))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repair_adds_what_is_missing_once(spark, data_root, scratch, folder):
    folder = os.path.join(data_root, folder)
    landing = table(spark, folder, "landing_rows")
    target = f"{scratch}/landing"
    spark.read.parquet(f"{folder}/landing_rows.parquet").write.parquet(target)
    landed = Counter((row["kafka_key"], by_value(row["kafka_value"])) for row in landing if row["kafka_value"] is not None)
    sent, first = Counter(), {}
    for message in sorted(table(spark, folder, "quote_messages"), key=lambda row: (row["partition"], row["offset"])):
        reason, key, _ = brute.decode(message)
        if message["topic"] == "intraday_bars" and reason is None:
            entry = (key, by_value(brute.utf8(message["value"])[1]))
            sent[entry] += 1
            first.setdefault(entry, brute.utf8(message["value"])[1])
    expected = {(entry[0], first[entry]): (n, landed[entry], n - landed[entry]) for entry, n in sent.items() if n > landed[entry]}
    rows = repair_jobs.repair_landing_from_topic(spark, folder, target).collect()
    assert len(rows) == len(expected) > 0 and {tuple(row[:2]): tuple(row[2:]) for row in rows} == expected
    after = spark.read.parquet(target).collect()
    assert len(after) == len(landing) + sum(row["added"] for row in rows) == len({row["id"] for row in after})
    kept = {row["id"]: row.asDict() for row in after}
    assert all(kept[row["id"]] == row for row in landing)
    assert repair_jobs.repair_landing_from_topic(spark, folder, target).count() == 0


def test_numbers_of_equal_value_are_spelt_alike(spark):
    one = "1" * 41
    groups = [["1000", "1e3", "1000.0", "10.00e2", "0.1e4"], ["1.5", "1.50", "15e-1"], ["0", "-0", "0e9", "-0.00"], ["1e400", "10e399"], [one, f"{one}.0"],
              [one[:-1] + "2"], ["-0.001", "-1e-3"], ["1e50", "1" + "0" * 50], ["1e-9", "0.0000000010"], ["0." + "0" * 46 + "1", "1e-47"]]
    rows = [(number, f'{{"b": [{text}, "1e3, 2"], "a": 1}}') for number, group in enumerate(groups) for text in group]
    found = spark.createDataFrame(rows, "n int, text string").select("n", canonical_json(F.col("text")).alias("text")).distinct().collect()
    assert len(found) == len({row["text"] for row in found}) == len(groups)
