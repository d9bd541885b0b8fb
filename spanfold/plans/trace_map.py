"""What single spans say together: one row per trace, and which service calls which.

Ids compare without regard to ASCII letter case. Re-sent copies of a span count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanfold.functions.time import event_ms, wall_clock
from spanfold.plans.span_table import service_of
from spanfold.session import read_table

ERROR = 2  # the status code of a failed span
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _id(name: str) -> Column:
    return F.translate(name, _UPPER, _LOWER)


def trace_index(spans: DataFrame) -> DataFrame:
    """One row per trace: its time, spans, errors, services, and how many parents of its spans are missing.

    Each span gives a row for its own id and one for its parent's. They are grouped by trace and id first, so that
    a trace of any size is spread over many tasks; what is then left of it to group is a few numbers per task.
    """
    none = F.lit(None)
    failed = F.coalesce(F.col("status_code") == ERROR, F.lit(False))
    entry = F.when(F.col("parent_span_id").isNull(), service_of())

    def mention(span_id: Column, **of_span: Column) -> Column:
        values = {"start": none.cast("bigint"), "end": none.cast("bigint"), "failed": F.lit(False), "service": none.cast("string"),
                  "entry": none.cast("string")} | of_span
        return F.struct(span_id.alias("id"), F.lit(bool(of_span)).alias("present"), *(v.alias(n) for n, v in values.items()))

    own = mention(_id("span_id"), start=F.nullif("start_time_unix_nano", F.lit(0)), end=F.nullif("end_time_unix_nano", F.lit(0)),
                  failed=failed, service=service_of(), entry=entry)
    ids = spans.select(_id("trace_id").alias("trace_id"), F.inline(F.array(own, mention(_id("parent_span_id"))))).where(
        "id IS NOT NULL")
    by_id = ids.groupBy("trace_id", "id").agg(
        F.max("present").alias("present"), F.max("failed").alias("failed"), F.min("start").alias("start"),
        F.max("end").alias("end"), F.collect_set("service").alias("services"), F.collect_set("entry").alias("entries"))

    def names(column: str) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.array_sort(column)))))

    return by_id.groupBy("trace_id").agg(
        F.min("start").alias("start_ns"), (F.max("end") - F.min("start")).alias("duration_ns"),
        F.count_if("present").alias("spans"), F.count_if("failed").alias("errors"), names("services").alias("services"),
        names("entries").alias("entry_services"), F.count_if(~F.col("present")).alias("missing_parents"))


def service_dependencies(spans: DataFrame) -> DataFrame:
    """Calls and failed calls between services for each wall-clock day of the called span."""
    trace = _id("trace_id").alias("trace_id")
    callers = spans.select(trace, _id("span_id").alias("parent"), service_of().alias("caller")).distinct()
    called = spans.where("parent_span_id IS NOT NULL").select(
        trace, _id("parent_span_id").alias("parent"), _id("span_id").alias("span_id"), service_of().alias("callee"),
        F.to_date(wall_clock(event_ms("start_time_unix_nano"))).alias("day"),
        F.coalesce(F.col("status_code") == ERROR, F.lit(False)).alias("failed"))
    calls = called.join(callers, ["trace_id", "parent"]).where("caller != callee")
    link = ["day", "caller", "callee"]
    return calls.groupBy(*link, "trace_id", "span_id").agg(F.max("failed").alias("failed")).groupBy(*link).agg(
        F.count("*").alias("calls"), F.count_if("failed").alias("errors"))


def trace_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trace of the span export in one row, to find slow, failed or incomplete requests."""
    return trace_index(read_table(spark, tables_dir, "span_events"))


def service_dependencies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily map of which service calls which, from the span export."""
    return service_dependencies(read_table(spark, tables_dir, "span_events"))


TRACE_INDEX_SQL = """
WITH s AS (
  SELECT lower(trace_id) AS trace_id, lower(span_id) AS span_id, lower(parent_span_id) AS parent,
         coalesce(service_name, '_unknown') AS service, status_code,
         nullif(start_time_unix_nano, 0) AS started, nullif(end_time_unix_nano, 0) AS ended
  FROM span_events),
lost AS (
  SELECT trace_id, count(DISTINCT parent) AS n FROM s
  WHERE parent IS NOT NULL AND (trace_id, parent) NOT IN (SELECT (trace_id, span_id) FROM s) GROUP BY 1)
SELECT s.trace_id, min(started) AS start_ns, max(ended) - min(started) AS duration_ns, count(DISTINCT span_id) AS spans,
       count(DISTINCT span_id) FILTER (status_code = 2) AS errors, list_sort(list(DISTINCT service)) AS services,
       coalesce(list_sort(list(DISTINCT service) FILTER (parent IS NULL)), []) AS entry_services,
       coalesce(any_value(lost.n), 0) AS missing_parents
FROM s LEFT JOIN lost USING (trace_id) GROUP BY 1"""

SERVICE_DEPENDENCIES_SQL = """
WITH s AS (
  SELECT lower(trace_id) AS trace_id, lower(span_id) AS span_id, lower(parent_span_id) AS parent,
         coalesce(service_name, '_unknown') AS service, status_code,
         CAST(make_timestamp(start_time_unix_nano // 1000) + INTERVAL 8 HOURS AS DATE) AS "day"
  FROM span_events)
SELECT c."day", p.service AS caller, c.service AS callee, count(DISTINCT (c.trace_id, c.span_id)) AS calls,
       count(DISTINCT (c.trace_id, c.span_id)) FILTER (c.status_code = 2) AS errors
FROM s c JOIN s p ON c.trace_id = p.trace_id AND c.parent = p.span_id AND c.service <> p.service
GROUP BY 1, 2, 3"""
