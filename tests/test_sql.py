"""Jobs compared with DuckDB statements of the same results."""

import datetime as dt
import math
import os

import duckdb
import pytest

from tickstack.plans import keyed_jobs, landing_jobs, message_jobs, quote_jobs

TABLES = ("quote_requests", "quote_responses", "quote_messages", "landing_rows", "archive_rows", "keyed_writes",
          "feature_records")

CASES = [
    (landing_jobs.drop_null_payloads, landing_jobs.NON_NULL_PAYLOADS_SQL),
    (landing_jobs.preview, landing_jobs.FIRST_LANDING_ROWS_SQL),
    (landing_jobs.lookup_by_ingest_time, landing_jobs.LANDING_ROWS_IN_DEFAULT_WEEK_SQL),
    (landing_jobs.lookup_by_key, landing_jobs.LANDING_ROWS_WITH_ARCHIVED_KEYS_SQL),
    (landing_jobs.late_arrival_report, landing_jobs.LATE_ARRIVALS_BY_KEY_DATE_SQL),
    (message_jobs.delivery_summary, message_jobs.DELIVERY_BY_PARTITION_SQL),
    (message_jobs.hourly_ingest_counts, message_jobs.INGEST_BY_HOUR_SQL),
    (message_jobs.duplicate_payload_report, message_jobs.REPEATED_MESSAGES_SQL),
    (keyed_jobs.keyed_upsert_merge, keyed_jobs.LAST_WRITE_PER_ID_SQL),
    (keyed_jobs.keyed_snapshot_as_of, keyed_jobs.LAST_WRITE_PER_ID_AS_OF_SQL),
    (quote_jobs.quote_source_fetch, quote_jobs.LATEST_ANSWER_PER_ORDER_SQL),
]


def normal(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, float):
        return round(value, 9)
    return value


@pytest.fixture(scope="module")
def duck(data_root):
    folder = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con, folder


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, duck, job, sql):
    con, folder = duck
    expected = sorted((tuple(normal(v) for v in row) for row in con.execute(sql).fetchall()), key=repr)
    got = sorted((tuple(normal(v) for v in row) for row in job(spark, folder).collect()), key=repr)
    assert got == expected
