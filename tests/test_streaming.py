"""Streams equal their batch results, and restarts neither repeat nor skip input."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tickstack.plans.landing_jobs import daily_avg_volume_frame
from tickstack.sources.topic import MESSAGE_SCHEMA
from tickstack.streaming import aggregates as agg

T0 = dt.datetime(2025, 3, 3, 12, 0)


def write_messages(spark, folder, first, count):
    """Made-up bar messages with offsets first..first+count-1 in partition 0."""
    rows = []
    for i in range(first, first + count):
        body = {"timestamp": f"2025-03-03 09:{30 + i % 20:02d}:00", "open": 1, "high": 2, "low": 0.5, "close": 1.5,
                "volume": i, "symbol": "A" if i % 3 else "B", "interval": "5min"}
        value = json.dumps(body).encode() if i % 7 else b"{bad"
        rows.append((b"k", value, "intraday_bars", 0, i, T0 + dt.timedelta(minutes=i), 0))
    rows.append((b"k", b"{}", "other_topic", 0, first, T0, 0))
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_stream_daily_average_equals_batch(spark, scratch):
    schema = "id long, kafka_key string, kafka_value string, ingested_at timestamp, created_at timestamp"
    folder = os.path.join(scratch, "landing")
    batches = [[(1, "2025-03-03 09:30:00", '{"volume": 10}'), (2, None, '{"volume": "4"}')],
               [(3, "2025-03-03 10:30:00", '{"volume": 20}'), (4, "2025-03-01 10:30:00", '{"volume": 1}')]]
    result = None
    for rows in batches:
        spark.createDataFrame([(i, k, v, T0, T0) for i, k, v in rows], schema).coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(schema).parquet(folder)
        result = agg.daily_avg_volume_stream(spark, stream, os.path.join(scratch, "out"))
    batch = daily_avg_volume_frame(spark.read.parquet(folder))
    assert sorted(map(tuple, result.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)


def test_dedup_stream_keeps_earliest_copy(spark, scratch):
    folder = os.path.join(scratch, "topic")
    out = os.path.join(scratch, "out")
    bar = b'{"symbol": "A", "interval": "5min", "timestamp": "2025-03-03 09:30:00"}'
    first = [(b"k", bar, "intraday_bars", 1, 5, T0 + dt.timedelta(minutes=5), 0)]
    late_but_earlier = [(b"k", bar, "intraday_bars", 0, 9, T0, 0), (b"k", bar, "intraday_bars", 2, 1, T0, 0)]
    for rows in (first, late_but_earlier):
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        result = agg.dedup_stream(spark, spark.readStream.schema(MESSAGE_SCHEMA).parquet(folder), out)
    rows = result.collect()
    assert len(rows) == 1 and (rows[0]["partition"], rows[0]["offset"], rows[0]["copies"]) == (0, 9, 3)


def test_bar_merge_is_order_free_and_idempotent(spark):
    rows = []
    for i, (close, part, ts) in enumerate([(1.0, 0, T0), (2.0, 1, T0), (3.0, 0, T0 + dt.timedelta(days=2))]):
        body = {"symbol": "A", "interval": "5min", "timestamp": "2025-03-03 09:30:00", "open": 1, "high": 3, "low": 1,
                "close": close, "volume": 1}
        rows.append((b"k", json.dumps(body).encode(), "intraday_bars", part, i, ts, 0))
    msgs = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    a, b = msgs.filter(F.col("offset") < 2), msgs.filter(F.col("offset") >= 2)
    one = agg.merge_bar_batch(agg.merge_bar_batch(None, a), b).collect()
    two = agg.merge_bar_batch(agg.merge_bar_batch(agg.merge_bar_batch(None, b), a), a).collect()
    assert [r["close"] for r in one] == [r["close"] for r in two] == [3.0]


def test_upsert_rewrites_only_touched_partitions(spark, scratch):
    import glob

    from tickstack.sinks.tables import upsert_partitions

    path = os.path.join(scratch, "t")
    schema = "k string, v long, day date"
    d1, d2 = dt.date(2025, 3, 3), dt.date(2025, 3, 4)
    upsert_partitions(spark, spark.createDataFrame([("a", 1, d1), ("b", 1, d2)], schema), path, ["k"], "day")
    before = sorted(glob.glob(os.path.join(path, "day=2025-03-04", "*.parquet")))
    update = spark.createDataFrame([("a", 2, d1), ("c", 3, d1)], schema)
    upsert_partitions(spark, update, path, ["k"], "day")
    table = upsert_partitions(spark, update, path, ["k"], "day")
    assert sorted((r["k"], r["v"]) for r in table.collect()) == [("a", 2), ("b", 1), ("c", 3)]
    assert sorted(glob.glob(os.path.join(path, "day=2025-03-04", "*.parquet"))) == before


def forget_last_commit(checkpoint):
    """Make the next start replay the last batch, as after a failure between the
    batch's writes and its commit (the test removes a file it created itself)."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_replayed_stateful_batches(spark, scratch):
    folder = os.path.join(scratch, "topic")
    out = os.path.join(scratch, "out")
    write_messages(spark, folder, 0, 12)
    stream = lambda: spark.readStream.schema(MESSAGE_SCHEMA).parquet(folder)
    first = sorted(map(tuple, agg.dedup_stream(spark, stream(), out).collect()))
    hourly = sorted(map(tuple, agg.hourly_ohlcv_stream(spark, stream(), out).collect()))
    forget_last_commit(os.path.join(out, "_checkpoint", "dedup"))
    forget_last_commit(os.path.join(out, "_checkpoint", "hourly"))
    assert sorted(map(tuple, agg.dedup_stream(spark, stream(), out).collect())) == first
    assert sorted(map(tuple, agg.hourly_ohlcv_stream(spark, stream(), out).collect())) == hourly


def test_hourly_stream_with_bounded_state(spark, scratch):
    folder = os.path.join(scratch, "topic")
    write_messages(spark, folder, 0, 12)
    stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(folder)
    bounded = agg.hourly_ohlcv_stream(spark, stream, os.path.join(scratch, "bounded"), max_lateness="7 days")
    exact = agg.hourly_ohlcv_stream(spark, spark.readStream.schema(MESSAGE_SCHEMA).parquet(folder),
                                    os.path.join(scratch, "exact"))
    assert sorted(map(tuple, bounded.collect())) == sorted(map(tuple, exact.collect()))
    plan = agg.bar_state_updates(stream, "7 days")._jdf.queryExecution().logical().toString()
    assert "EventTimeWatermark" in plan


def test_dedup_stream_with_bounded_state(spark, scratch):
    folder = os.path.join(scratch, "topic")
    write_messages(spark, folder, 0, 12)
    bounded = agg.dedup_stream(spark, spark.readStream.schema(MESSAGE_SCHEMA).parquet(folder),
                               os.path.join(scratch, "bounded"), max_lateness="7 days")
    exact = agg.dedup_stream(spark, spark.readStream.schema(MESSAGE_SCHEMA).parquet(folder), os.path.join(scratch, "exact"))
    assert sorted(map(tuple, bounded.collect())) == sorted(map(tuple, exact.collect()))


def test_stateful_streams_leave_session_partitions_alone(spark, scratch):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    folder = os.path.join(scratch, "topic")
    write_messages(spark, folder, 0, 4)
    agg.dedup_stream(spark, spark.readStream.schema(MESSAGE_SCHEMA).parquet(folder), os.path.join(scratch, "out"))
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
