"""The physical plans are the ones wanted at scale."""

import re

from spanfold.plans import messages, span_stream, span_table, traces


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning", plan))


def test_rollups_shuffle_once(spark, sf001):
    for job in (span_table.window_sum_job, span_table.multi_dimension_rollup_job, span_table.events_rate_rollup_job,
                traces.shipped_spec_backfill_job, traces.window_count_job):
        plan = plan_of(job(spark, sf001))
        assert exchanges(plan) == 1, (job.__name__, plan)
        assert "HashAggregate" in plan and "partial_" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(span_table.window_sum_job(spark, sf001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(re.findall(r"(\w+):", schema)) == {"service_name", "start_time_unix_nano", "attributes"}
    plan = plan_of(span_table.events_rate_rollup_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(ts), IsNotNull(event_type)]" in plan
    assert "value" not in re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)


def test_python_only_in_the_decoder(spark, sf001):
    python_ops = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")
    for job in (span_table.window_first_job, span_stream.late_drop_job, traces.span_record_job,
                span_stream.watermark_stream_job):
        plan = plan_of(job(spark, sf001))
        assert not any(op in plan for op in python_ops), job.__name__
    records = spark.read.parquet(f"{sf001}/span_messages.parquet")
    plan = plan_of(messages.quarantine_rows(messages.decode_queue(records)))
    assert plan.count("MapInArrow") == 1
    # The lateness rollup decodes once, into checkpointed partial rows, then runs JVM-side only.
    plan = plan_of(messages.closed_window_series_job(spark, sf001))
    assert "MapInArrow" not in plan


def test_lateness_joins_do_not_gather_rows_by_window_or_arrival(spark, sf001):
    for job in (span_stream.late_drop_job, span_stream.watermark_stream_job):
        plan = plan_of(job(spark, sf001))
        assert plan.count("FileScan parquet") == 1, job.__name__  # the first reading is stored as one row per time
        assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan, job.__name__


def test_flatten_keeps_whole_stage_codegen(spark, sf001):
    df = traces.span_flatten_job(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().treeString()
    assert text.count("Generate posexplode") == 3
    assert text.startswith("*(1)")  # one whole-stage codegen span, no exchange
    assert "Exchange" not in text
