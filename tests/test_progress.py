"""Lag of the topic's subscribers against plain Python."""

from tickstack.plans.progress_jobs import consumer_lag_report, subscriber_lag


def expected_lag(commits, messages):
    last = {}
    for row in sorted(set(commits), key=lambda row: row[4]):
        last[row[:3]] = row[3]
    out = {}
    for subscriber, topic in {row[:2] for row in commits}:
        for partition in {p for t, p, _ in messages if t == topic}:
            offsets = [o for t, p, o in messages if (t, p) == (topic, partition)]
            saved = last.get((subscriber, topic, partition))
            start = min(offsets) if saved is None else saved
            unread = sum(offset >= start for offset in offsets)
            out[subscriber, topic, partition] = (saved, max(offsets), max(0, max(offsets) + 1 - start), unread)
    return out


def by_key(df):
    return {(r["subscriber"], r["topic"], r["partition"]): (r["next_offset"], r["latest_offset"], r["lag"], r["unread"])
            for r in df.collect()}


def test_lag_of_odd_progress(spark):
    # Made up: a step back, deleted progress, a repeated commit, progress past the end, no commit.
    commits = [("a", "t", 0, 9, 1), ("a", "t", 0, 4, 2), ("a", "t", 1, 3, 3), ("a", "t", 1, None, 4), ("b", "t", 0, 50, 5),
               ("b", "t", 0, 50, 5), ("c", "unseen", 0, 1, 6)]
    messages = [("t", 0, 2), ("t", 0, 4), ("t", 0, 9), ("t", 1, 7), ("other", 0, 1)]
    got = by_key(subscriber_lag(
        spark.createDataFrame(commits, "subscriber string, topic string, partition int, next_offset long, commit_seq long"),
        spark.createDataFrame(messages, "topic string, partition int, offset long")))
    assert got == expected_lag(commits, messages)
    assert got["a", "t", 0] == (4, 9, 6, 2) and got["b", "t", 1] == (None, 7, 1, 1) and got["b", "t", 0] == (50, 9, 0, 0)


def test_lag_report(spark, small_dir):
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{small_dir}/{name}.parquet").select(*columns).collect()]
    commits = read("consumer_offsets", "subscriber", "topic", "partition", "next_offset", "commit_seq")
    assert by_key(consumer_lag_report(spark, small_dir)) == expected_lag(commits, read("quote_messages", "topic", "partition", "offset"))
