"""The id-keyed table: merges, snapshots, the by-time view, and record contracts."""

import datetime as dt
import json

import brute
from pyspark.sql import functions as F

from tickstack.operators import contracts as c
from tickstack.operators import keyed as k

T0 = dt.datetime(2025, 3, 3, 12, 0)
SCHEMA = "id string, kafka_key string, kafka_value string, ingested_at timestamp, created_at timestamp, write_seq long"


def writes(spark):
    """Made-up writes to the keyed table for the test."""
    rows = [
        ("a", "k", '{"v":1}', T0, T0, 1),
        ("a", "k", '{"v":2}', T0 + dt.timedelta(minutes=5), None, 2),
        ("a", "k", '{"v":3}', T0 + dt.timedelta(minutes=5), T0, 3),
        ("a", "k", '{"v":3}', T0 + dt.timedelta(minutes=5), T0, 3),
        ("b", "k", None, T0 + dt.timedelta(days=1), T0, 4),
        ("b", "k", '{"v":9}', T0, T0, 5),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_last_write_wins_and_merges_compose(spark):
    all_writes = writes(spark)
    merged = {r["id"]: r for r in k.merge_writes(all_writes).collect()}
    assert merged["a"]["write_seq"] == 3 and merged["b"]["kafka_value"] is None
    early = all_writes.filter(F.col("write_seq") <= 2)
    late = all_writes.filter(F.col("write_seq") > 2)
    stepwise = k.merge_writes(k.merge_writes(early).unionByName(late))
    twice = k.merge_writes(k.merge_writes(all_writes))
    assert sorted(map(tuple, stepwise.collect())) == sorted(map(tuple, k.merge_writes(all_writes).collect()))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, k.merge_writes(all_writes).collect()))


def test_as_of(spark):
    snap = {r["id"]: r["write_seq"] for r in k.as_of(writes(spark), T0 + dt.timedelta(minutes=1)).collect()}
    assert snap == {"a": 1, "b": 5}


def test_view_rows_and_range(spark, scratch):
    state = k.merge_writes(writes(spark)).unionByName(
        spark.createDataFrame([("c", "k", "1", None, None, 7)], SCHEMA))
    view = k.by_time_view(state)
    assert sorted(r["id"] for r in view.collect()) == ["a", "b"]
    k.view_layout(view, 2).write.partitionBy("ingest_date").parquet(scratch + "/view")
    stored = spark.read.parquet(scratch + "/view")
    ranged = k.in_range(stored, T0, T0 + dt.timedelta(minutes=5))
    assert [r["id"] for r in ranged.collect()] == []
    ranged = k.in_range(stored, T0 + dt.timedelta(minutes=5), T0 + dt.timedelta(days=2))
    assert sorted(r["id"] for r in ranged.collect()) == ["a", "b"]
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "ingest_date" in plan


def test_stock_contract(spark):
    # Made-up archived payloads for the test.
    texts = {
        "raw": '{"timestamp": "t", "open": "1", "high": "2", "low": "0", "close": "1", "volume": "", "x": 1}',
        "typed": '{"timestamp": "t", "open": 1, "high": "2", "low": "0", "close": "1", "volume": "1"}',
        "missing": '{"timestamp": "t", "open": "1"}',
        "array": "[1]", "bad": "{bad", "null": "null", "nullfield": '{"timestamp": null, "open": "1", "high": "2", "low": "0", "close": "1", "volume": "1"}',
    }
    df = spark.createDataFrame(list(texts.items()), "id string, kafka_value string")
    got = {r["id"]: r for r in c.conform_stock(df).collect()}
    assert got["raw"]["reject_reason"] is None and got["raw"]["volume"] == ""
    assert [got[x]["reject_reason"] for x in ("typed", "missing", "array", "bad", "null", "nullfield")] == [
        "not_string", "missing_field", "not_object", "not_object", "not_object", "not_string"]
    assert got["typed"]["open"] is None


def test_feature_contract(spark):
    # Made-up feature records for the test.
    base = {"feature_id": "A:5min:1", "feature_name": "spread_bp", "timestamp": 1741000000000}
    payloads = [dict(base, feature_value=1.5), dict(base, feature_value="a"), dict(base, feature_value=7), dict(base),
                dict(base, feature_value=True), {"feature_name": "x", "timestamp": 1}, dict(base, timestamp="1"),
                dict(base, feature_value=3000000000), dict(base, timestamp=1.0)]
    rows = [(i, json.dumps(p), T0) for i, p in enumerate(payloads)] + [(99, "{bad", T0), (98, "[]", T0)]
    df = spark.createDataFrame(rows, "record_id long, payload string, received_at timestamp")
    got = {r["record_id"]: r for r in c.conform_features(df).collect()}
    assert got[0]["feature_value"]["member0"] == 1.5
    assert got[1]["feature_value"]["member1"] == "a"
    assert got[2]["feature_value"]["member2"] == 7
    assert got[3]["feature_value"] is None and got[3]["reject_reason"] is None
    assert got[7]["feature_value"]["member0"] == 3000000000.0
    assert [got[i]["reject_reason"] for i in (4, 5, 6, 8, 99, 98)] == [
        "bad_type", "missing_field", "bad_type", "bad_type", "bad_json", "bad_json"]
    assert got[0]["event_time"] == dt.datetime(2025, 3, 3, 11, 6, 40)


def test_view_files_are_in_key_order(spark, small_dir, scratch):
    import glob
    import os

    import pyarrow.parquet as pq

    from tickstack.plans.keyed_jobs import refresh_view

    view_dir = os.path.join(scratch, "view")
    refresh_view(spark, small_dir, view_dir, partitions=3)
    dates = glob.glob(os.path.join(view_dir, "v=1", "ingest_date=*"))
    assert dates
    for folder in dates:
        ranges = []
        for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
            rows = pq.read_table(path).to_pylist()
            keys = [(r["ingested_at"], r["id"]) for r in rows]
            assert keys == sorted(keys)
            if keys:
                ranges.append((keys[0], keys[-1]))
        ranges.sort()
        for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
            assert hi1 < lo2


def test_jobs_refuse_their_source_as_target(spark, small_dir, scratch):
    import os

    import pytest

    from tickstack.plans import keyed_jobs, landing_jobs

    for table in ("keyed_writes", "landing_rows"):
        spark.read.parquet(os.path.join(small_dir, f"{table}.parquet")).write.parquet(os.path.join(scratch, f"{table}.parquet"))
    with pytest.raises(ValueError):
        keyed_jobs.keyed_upsert_merge(spark, scratch, os.path.join(scratch, "keyed_writes.parquet"))
    with pytest.raises(ValueError):
        landing_jobs.refresh_processed_table(spark, scratch, os.path.join(scratch, "landing_rows.parquet"))
    assert spark.read.parquet(os.path.join(scratch, "landing_rows.parquet")).count() == 500
