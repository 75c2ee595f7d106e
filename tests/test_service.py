"""The service that delivers a topic to two stores: nothing is lost or repeated."""

import datetime as dt
import json

import pytest

from tickstack.sinks.tables import TableRef, says_table_is_missing
from tickstack.sources.topic import MESSAGE_SCHEMA

T0 = dt.datetime(2025, 3, 3, 12, 0)


def send(spark, folder, offsets):
    """Made-up messages of two partitions; every seventh is not JSON."""
    rows = [(b"" if n % 5 else b"k", b"{bad" if n % 7 == 0 else json.dumps({"n": n}).encode(), "intraday_bars", n % 2, n, T0, 0) for n in offsets]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_only_a_missing_table_counts_as_missing(spark):
    class Failure(Exception):
        def __init__(self, state):
            self.java_exception = spark._jvm.java.lang.RuntimeException(spark._jvm.java.sql.SQLException("no", state))

    assert says_table_is_missing(spark, Failure("42P01"))
    assert not says_table_is_missing(spark, Failure("08001"))
    assert not says_table_is_missing(spark, ValueError("other"))
    with pytest.raises(Exception, match="(?i)driver"):
        TableRef.jdbc("jdbc:nowhere://host/db", "rows").exists(spark)
