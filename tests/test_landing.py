"""Landing-table jobs: volumes, payload filters, lookups, typed bars and table writes."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tickstack.functions.jsontext import canonical_json
from tickstack.operators import landing as ops
from tickstack.operators import lookups
from tickstack.operators.bars import landing_typed_bars
from tickstack.plans import landing_jobs
from tickstack.plans.landing_jobs import daily_avg_volume_frame, processed_frame
from tickstack.sinks.tables import overwrite

T0 = dt.datetime(2025, 3, 3, 12, 0)
SCHEMA = "id long, kafka_key string, kafka_value string, ingested_at timestamp, created_at timestamp"


def landing_rows(spark, items):
    """Made-up landing rows for the test (keys and payloads, odd ones included)."""
    rows = [(i + 1, k, v, T0 + dt.timedelta(hours=i), T0) for i, (k, v) in enumerate(items)]
    return spark.createDataFrame(rows, SCHEMA)


def test_daily_avg_volume_rules(spark):
    df = landing_rows(spark, [
        ("2024-01-02 09:30:00", '{"volume": "100"}'), ("2024-01-02 09:35:00", '{"volume": 300}'),
        ("2024-01-02 09:40:00", '{"volume": "x"}'), ("2024-01-02 09:45:00", '{"open": 1}'),
        ("2024-01-03 09:30:00", '{"volume": 100}'), ("2024-01-03 09:30:00", '{"volume": 100}'),
        ("2024-01-03 09:35:00", '{"volume": 400}'), ("2024-01-04 09:30:00", '{"volume": true}'),
        (None, '{"volume": 5}'), ("abc", '{"volume": 7}'), ("2024-01-05T10:00:00", '{"volume": " 1e3 "}'),
        ("2024-01-06 10:00:00", '{"volume": 1, "volume": 3}'), ("2024-01-06 10:05:00", None),
    ])
    got = {r["date"]: r["avg_volume"] for r in daily_avg_volume_frame(df).collect()}
    assert got == {dt.date(2024, 1, 2): 200.0, dt.date(2024, 1, 3): 200.0, dt.date(2024, 1, 4): None, None: 6.0,
                   dt.date(2024, 1, 5): 1000.0, dt.date(2024, 1, 6): 3.0}


def test_drop_null_payloads_keeps_json_null(spark):
    df = landing_rows(spark, [("k", None), ("k", "null"), ("k", "{bad")])
    assert sorted(r["kafka_value"] for r in ops.drop_null_payloads(df).collect()) == ["null", "{bad"]


def test_stamps(spark):
    df = landing_rows(spark, [("k", "1"), ("k", "2")])
    at = dt.datetime(2025, 1, 1, 0, 0)
    assert {r["processed_at"] for r in ops.stamp_processed(df, at).collect()} == {at}
    assert len({r["processed_at"] for r in ops.stamp_processed(df).collect()}) == 1
    bare = df.drop("ingested_at", "created_at")
    filled = ops.stamp_ingested(bare, at).collect()
    assert all(r["ingested_at"] == at and r["created_at"] == at for r in filled)
    with_null = df.withColumn("created_at", F.lit(None).cast("timestamp"))
    assert all(r["created_at"] is None for r in ops.stamp_ingested(with_null, at).collect())


def test_time_range_bounds(spark):
    df = landing_rows(spark, [("a", "1"), ("b", "2"), ("c", "3")])
    lo, hi = T0, T0 + dt.timedelta(hours=2)
    assert [r["id"] for r in lookups.in_time_range(df, lo, hi).orderBy("id").collect()] == [1, 2]
    assert [r["id"] for r in lookups.at_instant(df, T0 + dt.timedelta(hours=1)).collect()] == [2]


def test_key_lookup_exact_and_once(spark):
    df = landing_rows(spark, [("2025-03-03 09:30:00", "1"), ("2025-03-03T09:30:00", "2"), (None, "3"), (" 2025-03-03 09:30:00", "4")])
    keys = spark.createDataFrame([("2025-03-03 09:30:00",), ("2025-03-03 09:30:00",), (None,)], "kafka_key string")
    assert [r["id"] for r in lookups.by_keys(df, keys).collect()] == [1]


def test_payload_lookups(spark):
    df = landing_rows(spark, [
        ("k", '{"volume": 7}'), ("k", '{"volume": 7.0}'), ("k", '{"volume": "7"}'), ("k", '{"volume": 8}'),
        ("k", '{"tags": [1, {"a": 2}], "volume": 7}'), ("k", "{bad"), ("k", None), ("k", '{"Meta Data": null}'),
    ])
    ids = lambda d: sorted(r["id"] for r in d.collect())
    assert ids(lookups.contains_fragment(df, '{"volume": 7}')) == [1, 2, 5]
    assert ids(lookups.contains_fragment(df, '{"tags": [{"a": 2}]}')) == [5]
    assert ids(lookups.contains_fragment(df, '{"volume": "7"}')) == [3]
    assert ids(lookups.has_key(df, "Meta Data")) == [8]


def test_typed_landing_bars(spark):
    df = landing_rows(spark, [
        ("k", None), ("k", "[1]"), ("k", '{"timestamp": "t", "open": 1, "high": 2, "low": 1, "close": 1}'),
        ("k", '{"timestamp": "t", "open": "x", "high": 2, "low": 1, "close": 1, "volume": 1}'),
        ("k", '{"timestamp": "t", "open": 1, "high": 2, "low": 1, "close": 1, "volume": 1.5}'),
        ("k", '{"timestamp": "t", "open": "1.5", "high": 2, "low": 1, "close": 1, "volume": " 12 ", "symbol": "QXR"}'),
        ("k", '{"timestamp": 5, "open": 1, "high": 2, "low": 1, "close": 1, "volume": 1}'),
    ])
    got = {r["id"]: r for r in landing_typed_bars(df).collect()}
    assert [got[i]["reject_reason"] for i in range(1, 8)] == [
        "no_payload", "not_object", "missing_field", "bad_price", "bad_volume", None, "missing_field"]
    assert got[6]["symbol"] == "QXR" and got[6]["open"] == 1.5 and got[6]["volume"] == 12


def test_natural_key_latest_insert(spark):
    bar = '{"symbol": "A", "interval": "5min", "timestamp": "2025-03-03 09:30:00", "volume": %d}'
    df = landing_rows(spark, [("k", bar % 1), ("k", bar % 2), ("k", '{"symbol": "A", "interval": 5}'), ("k", "{bad")])
    rows = ops.latest_per_natural_key(df).collect()
    assert len(rows) == 1 and rows[0]["id"] == 2 and rows[0]["copies"] == 2


def test_table_overwrite_job(spark, small_dir, scratch):
    from tickstack.plans import landing_jobs

    target = os.path.join(scratch, "result")
    overwrite(processed_frame(landing_jobs.landing(spark, small_dir)), target)
    out = landing_jobs.table_overwrite(spark, small_dir, target)
    assert out.columns == ["date", "avg_volume"]
    spark.read.parquet(os.path.join(small_dir, "landing_rows.parquet")).write.parquet(os.path.join(scratch, "landing_rows.parquet"))
    with pytest.raises(ValueError):
        landing_jobs.table_overwrite(spark, scratch, os.path.join(scratch, "landing_rows.parquet"))


def test_overwrite_replaces_schema_and_refuses_its_source(spark, scratch):
    df = landing_rows(spark, [("2024-01-02 09:30:00", '{"volume": 4}')])
    target = os.path.join(scratch, "t")
    overwrite(processed_frame(df), target)
    out = overwrite(daily_avg_volume_frame(df), target).read(spark)
    assert out.columns == ["date", "avg_volume"] and out.count() == 1
    with pytest.raises(ValueError):
        overwrite(spark.read.parquet(target), target, sources=(target,))
    assert spark.read.parquet(target).count() == 1


def test_incremental_refresh_runs(spark, scratch):
    from tickstack.plans.incremental import IncrementalRefresh

    df = landing_rows(spark, [("k", "1"), ("k", None), ("k", "3"), ("k", "4")])
    job = IncrementalRefresh(spark, scratch)
    job.run(df.filter("id <= 2"))
    assert sorted(r["id"] for r in job.table().collect()) == [1]
    job.run(df)
    job.run(df)
    rows = job.table().collect()
    assert sorted(r["id"] for r in rows) == [1, 3, 4]
    assert job.mark() == 4


def test_same_table_is_recognised_however_written(tmp_path):
    from tickstack.sinks.tables import TableRef, refuse_same_target

    path = str(tmp_path / "t")
    for alias in (path + "/", "file:" + path, os.path.relpath(path)):
        with pytest.raises(ValueError):
            refuse_same_target(TableRef(path=path), (alias,))
    refuse_same_target(TableRef(path=path), (path + "x",))
    jdbc = TableRef.jdbc("jdbc:postgresql://db/feature_store", "processed_data")
    with pytest.raises(ValueError):
        refuse_same_target(jdbc, (TableRef.jdbc("jdbc:postgresql://db/feature_store", "PROCESSED_DATA"),))


def test_payload_profile_counts_empty_objects(spark, scratch):
    from tickstack.plans import landing_jobs

    df = landing_rows(spark, [("k", '{"a": 1}'), ("k", "{}"), ("k", '{"a": "x", "b": null}'), ("k", "[1]"),
                              ("k", '"s"'), ("k", None), ("k", "{bad")])
    df.write.parquet(os.path.join(scratch, "landing_rows.parquet"))
    got = {(r["member"], r["json_type"]): (r["rows"], r["share"]) for r in landing_jobs.payload_key_profile(spark, scratch).collect()}
    assert got == {("a", "integer"): (1, 1 / 3), ("a", "string"): (1, 1 / 3), ("b", "null"): (1, 1 / 3)}


def test_incremental_refresh_survives_a_failed_run(spark, scratch):
    from tickstack.plans.incremental import IncrementalRefresh

    df = landing_rows(spark, [("k", "1"), ("k", "2"), ("k", "3"), ("k", "4")])
    job = IncrementalRefresh(spark, scratch)
    job.run(df.filter("id <= 2"))
    # A run that wrote its batch but failed before recording the new mark.
    partial = ops.stamp_processed(df.filter("id > 2"), dt.datetime(2025, 1, 1)).select(
        "id", "kafka_key", "kafka_value", "ingested_at", "created_at", "processed_at")
    partial.write.parquet(os.path.join(scratch, "processed", "batch_from=3"))
    assert sorted(r["id"] for r in job.table().collect()) == [1, 2]
    assert job.mark() == 2
    job.run(df)
    assert sorted(r["id"] for r in job.table().collect()) == [1, 2, 3, 4]


def test_payload_profile_tells_long_numbers_apart(spark, scratch):
    from tickstack.plans import landing_jobs

    rows = [("k", '{"a": 100000000000000000000.0}'), ("k", '{"a": %s}' % ("7" * 40)), ("k", '{"a": "%s"}' % ("7" * 20)),
            ("k", '{"a": 1, "b": 9223372036854775807, "a": 0.50000000000000000000}')]
    landing_rows(spark, rows).write.parquet(os.path.join(scratch, "landing_rows.parquet"))
    found = {(r["member"], r["json_type"]): (r["rows"], r["share"]) for r in landing_jobs.payload_key_profile(spark, scratch).collect()}
    assert found == {("a", "number"): (2, 0.5), ("a", "integer"): (1, 0.25), ("a", "string"): (1, 0.25), ("b", "integer"): (1, 0.25)}


def test_canonical_json_compares_numbers_by_value(spark):
    same = [('{"volume":1e3}', '{ "volume" : 1000}'), ('{"b":1.50,"a":15E-8}', '{"a":0.00000015,"b":1.5}'), ("[-2e0,1]", "[-2,1.0]")]
    other = [('{"a":"1e3"}', '{"a":"1000"}'), ('{"a":"x\\"1e3"}', '{"a":"x\\"1000"}'), ("1e-30", "0"), ("1e300", "1e301")]
    df = spark.createDataFrame([(*pair, True) for pair in same] + [(*pair, False) for pair in other], "a string, b string, same boolean")
    assert df.filter((canonical_json(F.col("a")) == canonical_json(F.col("b"))) != F.col("same")).collect() == []


def test_reconcile_compares_payloads_as_json(spark, scratch):
    # Made-up payloads: other spellings of one value, texts that are no JSON, missing keys and texts.
    landing = [(3, "k", '{"a": 1.50, "b": "x"}'), (2, "k", '{"b":"x","a":1.5}'), (1, "k", None), (4, None, "[1]"), (5, "k", "{"),
               (6, "j", '{"a": 1.5, "b": "x"}'), (7, "k", '{"a": "1.5", "b": "x"}'), (8, "k", "")]
    archive = [("b", "k", '{"a": 15e-1, "b": "x"}'), ("a", "k", "{ "), ("d", None, "[1.0]"), ("c", None, "[ 1 ]"), ("f", "m", "[2]"), ("e", "m", "[2.0]"),
               ("g", "k", None), ("h", "k", None)]
    spark.createDataFrame(landing, "id long, kafka_key string, kafka_value string").withColumns(
        {"ingested_at": F.current_timestamp(), "created_at": F.current_timestamp()}).write.parquet(f"{scratch}/landing_rows.parquet")
    spark.createDataFrame(archive, "id string, kafka_key string, kafka_value string").write.parquet(f"{scratch}/archive_rows.parquet")
    got = {tuple(row) for row in landing_jobs.landing_archive_reconcile(spark, scratch).collect()}
    assert got == {
        ("k", '{"b":"x","a":1.5}', 2, 1), (None, "[1]", 1, 2), ("k", "{", 1, 0), ("j", '{"a": 1.5, "b": "x"}', 1, 0),
        ("k", '{"a": "1.5", "b": "x"}', 1, 0), ("k", "", 1, 0), ("k", "{ ", 0, 1), ("m", "[2.0]", 0, 2), ("k", None, 0, 2)}
