"""Jobs over decoded trace batches (``trace_batches``).

Each row is one received ``TracesData`` in nested form. These jobs flatten it
to spans, resolve each resource's service, build the span record, and run the
shipped five-second rate series as a batch backfill.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanfold.operators.flatten import (
    RECORD_COUNT,
    flatten_spans,
    resources_with_service,
    span_record_json,
    span_rows,
)
from spanfold.operators.rollup import window_rollup
from spanfold.operators.spec_rollup import spec_rollup
from spanfold.functions.time import wall_clock
from spanfold.session import read_table
from spanfold.spec import RollupSpec, shipped_spec


def batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trace_batches")


def span_flatten_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per span with its positions and ids, copies kept."""
    spans = flatten_spans(batches(spark, tables_dir), ["batch_id"], with_service=False)
    return spans.select(
        "batch_id", "resource_index", "scope_index", "span_index",
        F.col("span.trace_id").alias("trace_id"), F.col("span.span_id").alias("span_id"),
        F.col("span.name").alias("name"), F.col("span.start_time_unix_nano").alias("start_time_unix_nano"))


def service_name_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The resolved service of every resource, whatever its spans."""
    return resources_with_service(batches(spark, tables_dir), ["batch_id"])


def span_record_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each span as the record {service, count: 2}, typed and as JSON text."""
    spans = flatten_spans(batches(spark, tables_dir), ["batch_id"])
    return spans.select(
        "batch_id", "resource_index", "scope_index", "span_index", "service",
        F.lit(RECORD_COUNT).cast("bigint").alias("count"),
        span_record_json(F.col("service")).alias("record"))


def trace_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of ``trace_batches`` with service, event_ms and arrival position."""
    return span_rows(batches(spark, tables_dir), ["batch_id", "received_at"])


def window_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans per service and five-second window (the empty-path sum)."""
    out = window_rollup(trace_spans(spark, tables_dir), event_ms="event_ms", window_seconds=5,
                        dims=["service"], measure=None, method="sum", value_name="n")
    return out.select("service", "window_start", F.col("n").alias("spans"))


def backfill(spans: DataFrame, spec: RollupSpec | None = None) -> DataFrame:
    """The spec's series over span records, named by its declared columns."""
    from spanfold.sinks.conform import conform

    spec = spec or shipped_spec()
    return conform(spec_rollup(spans, spec), spec)


def shipped_spec_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shipped per-service 5 s rate series, (2 x spans) div 5, as one batch."""
    return backfill(trace_spans(spark, tables_dir))


def log_line(service: Column, earliest_ms: Column, total: Column) -> Column:
    """``<record>, time: <UTC yyyy-MM-dd HH:mm:ss>, count: <total>``."""
    return F.concat(span_record_json(service), F.lit(", time: "), wall_clock(earliest_ms, 0).cast("string"),
                    F.lit(", count: "), total.cast("string"))


def log_lines(spans: DataFrame, spec: RollupSpec | None = None) -> DataFrame:
    """One line per result: '<record>, time: <UTC yyyy-MM-dd HH:mm:ss>, count: <sum>'.

    The count is the aggregate before the rate division, as the service logs it.
    """
    spec = spec or shipped_spec()
    if spec.method in ("avg", "rate"):
        spec = replace(spec, measure=replace(spec.measure, method="sum"))
    r = spec_rollup(spans, spec)
    return r.select(log_line(F.col("dim0"), F.col("earliest_ms"), F.col("value")).alias("line"))


def log_lines_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the log lines of the shipped backfill to a text sink and read them back."""
    from spanfold.session import work_dir

    lines = log_lines(trace_spans(spark, tables_dir))
    path = out_dir or work_dir(spark, "log-lines")
    lines.write.mode("errorifexists").text(path + "/lines")
    return spark.read.text(path + "/lines").select(F.col("value").alias("line"))


# --- expected results as DuckDB SQL over the same tables --------------------

_RESOURCES_SQL = """
  SELECT batch_id, received_at, rs, ri - 1 AS resource_index,
         CASE WHEN rs.resource IS NULL
                OR coalesce(len(list_filter(rs.resource.attributes, lambda a: a.key = 'service.name')), 0) = 0
              THEN '_unknown'
              ELSE coalesce(list_filter(rs.resource.attributes, lambda a: a.key = 'service.name')[-1].value.string_value, '')
         END AS service
  FROM (SELECT batch_id, received_at, unnest(resource_spans) AS rs,
               generate_subscripts(resource_spans, 1) AS ri FROM trace_batches)"""

_SPANS_SQL = f"""
  SELECT batch_id, received_at, resource_index, service, scope_index, si - 1 AS span_index, sp,
         sp.start_time_unix_nano // 1000000 AS ms
  FROM (SELECT batch_id, received_at, resource_index, service, scope_index,
               unnest(ss.spans) AS sp, generate_subscripts(ss.spans, 1) AS si
        FROM (SELECT batch_id, received_at, resource_index, service,
                     unnest(rs.scope_spans) AS ss, generate_subscripts(rs.scope_spans, 1) - 1 AS scope_index
              FROM ({_RESOURCES_SQL}) r) s) t"""

SERVICE_NAME_SQL = f"SELECT batch_id, resource_index, service FROM ({_RESOURCES_SQL}) r"

SPAN_FLATTEN_SQL = f"""
SELECT batch_id, resource_index, scope_index, span_index, sp.trace_id AS trace_id, sp.span_id AS span_id,
       sp.name AS name, sp.start_time_unix_nano AS start_time_unix_nano
FROM ({_SPANS_SQL}) x"""

SPAN_RECORD_SQL = f"""
SELECT batch_id, resource_index, scope_index, span_index, service, CAST(2 AS BIGINT) AS "count",
       CAST(json_object('service', service, 'count', 2) AS VARCHAR) AS record
FROM ({_SPANS_SQL}) x"""

WINDOW_COUNT_SQL = f"""
SELECT service, to_timestamp((ms // 5000) * 5) AS window_start, count(*) AS spans
FROM ({_SPANS_SQL}) x GROUP BY service, ms // 5000"""

SHIPPED_SPEC_BACKFILL_SQL = f"""
SELECT make_timestamp((min(ms) // 1000 + 28800) * 1000000) AS "timestamp", service,
       CAST((2 * count(*)) // 5 AS BIGINT) AS "count"
FROM ({_SPANS_SQL}) x GROUP BY service, ms // 5000"""

LOG_LINES_SQL = f"""
SELECT CAST(json_object('service', service, 'count', 2) AS VARCHAR) || ', time: '
       || strftime(make_timestamp((min(ms) // 1000) * 1000000), '%Y-%m-%d %H:%M:%S')
       || ', count: ' || CAST(2 * count(*) AS VARCHAR) AS line
FROM ({_SPANS_SQL}) x GROUP BY service, ms // 5000"""
