"""Physical plans: pushdown, pruning, no Python on the hot paths."""

from tickstack.plans import bar_jobs, landing_jobs, message_jobs, quote_jobs


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_range_is_pushed_to_the_scan(spark, small_dir):
    plan = plan_of(landing_jobs.lookup_by_ingest_time(spark, small_dir))
    assert "PushedFilters: [IsNotNull(ingested_at), GreaterThanOrEqual(ingested_at" in plan


def test_flagship_reads_two_columns(spark, small_dir):
    plan = plan_of(landing_jobs.daily_avg_volume_frame(landing_jobs.landing(spark, small_dir)))
    assert "ReadSchema: struct<kafka_key:string,kafka_value:string>" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_bars_parse_each_payload_once(spark, small_dir):
    plan = plan_of(bar_jobs.bars(spark, small_dir))
    assert plan.count("parseJson(concat([") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_decode_parses_once(spark, small_dir):
    plan = plan_of(message_jobs.decodable(spark, small_dir))
    assert plan.count("parseJson(concat([") == 1


def test_documents_are_not_read_again_for_each_bar(spark, small_dir):
    per_bar, generate, per_document = plan_of(quote_jobs.series_explode(spark, small_dir)).partition("Generate explode")
    assert "jsonObjectKeys" not in per_bar and "body" not in per_bar
    assert generate and per_document.count("jsonObjectKeys") == 1


def test_reconcile_shuffles_each_payload_once(spark, small_dir):
    plan = plan_of(landing_jobs.landing_archive_reconcile(spark, small_dir))
    assert plan.count("Exchange hashpartitioning(") == plan.count("Exchange") == 1
    assert "digest#" in plan.partition("Exchange hashpartitioning(")[2].partition("ENSURE_REQUIREMENTS")[0]


PURE_JOBS = [
    landing_jobs.daily_avg_volume_by_symbol, landing_jobs.late_arrival_report, landing_jobs.payload_key_profile,
    landing_jobs.lookup_by_payload, landing_jobs.landing_archive_reconcile, landing_jobs.daily_avg_volume_dedup,
    message_jobs.message_decode, message_jobs.reject_reason_summary, message_jobs.key_skew_report,
    message_jobs.hourly_ingest_counts, message_jobs.publish_sessions, message_jobs.approx_distinct_bars_per_day,
    bar_jobs.daily_close_returns, bar_jobs.rolling_volatility, bar_jobs.ewma_volume, bar_jobs.top_volume_bars,
    bar_jobs.ohlcv_resample, bar_jobs.daily_vwap, bar_jobs.missing_bar_slots, bar_jobs.approx_volume_quantiles,
    bar_jobs.latest_bar_per_series, bar_jobs.intraday_volume_profile,
]


def test_no_python_rows_in_plans(spark, small_dir):
    for job in PURE_JOBS:
        plan = plan_of(job(spark, small_dir))
        for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "CartesianProduct",
                       "BroadcastNestedLoopJoin"):
            assert marker not in plan, (job.__name__, marker)


def test_correlation_python_is_per_block_pair(spark, small_dir):
    plan = plan_of(bar_jobs.return_correlation_matrix(spark, small_dir))
    assert "FlatMapGroupsInPandas" in plan and "BatchEvalPython" not in plan


def test_top_k_is_limited_before_the_shuffle(spark, small_dir):
    plan = plan_of(bar_jobs.top_volume_bars(spark, small_dir))
    assert plan.count("WindowGroupLimit") == 2
