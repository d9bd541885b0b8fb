"""Jobs over a flat span export (``span_events``).

Each row of the export is one span: service, name, kind, start/end in ns,
status, and the span record as JSON text in ``attributes``. These jobs are the
per-span projections (event time, wall clock, window, dimensions, measure) and
the per-service rollups over one-minute or five-second windows.

Rules shared by all of them:

* ``service`` is ``service_name`` with null read as ``_unknown``; text compares
  exactly (case, blanks and Unicode form all distinguish services).
* ``event_ms`` is ``start_time_unix_nano div 1,000,000``; an unset start is 0.
* A measure is read from the JSON record strictly as a 64-bit integer; rows
  without one are left out of measure rollups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanfold.functions.json_paths import json_object_text, json_path_text, numbers_as_text, strict_long
from spanfold.functions.time import (
    event_ms,
    ms_to_timestamp,
    truncating_div,
    wall_clock,
    window_start_ms,
)
from spanfold.operators.rollup import window_rollup
from spanfold.session import read_table

UNKNOWN_SERVICE = "_unknown"

# Paths into the span record used by the jobs below.
DB_ROWS_PATH = "$['db.rows']"
PAYLOAD_BYTES_PATH = "$['payload.bytes']"
DIMENSION_PATHS = (("method", "$['http.method']"), ("status", "$['http.status_code']"), ("port", "$.peer.port"))


def spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "span_events")


def service_of(col: str = "service_name") -> Column:
    return F.coalesce(F.col(col), F.lit(UNKNOWN_SERVICE))


def with_event_ms(df: DataFrame) -> DataFrame:
    return df.withColumn("event_ms", event_ms("start_time_unix_nano"))


def measure_column(doc: str, path: str) -> Column:
    """The strict integer at ``path`` of the JSON object in ``doc``; the empty path is 1."""
    if path == "":
        return F.lit(1).cast("bigint")
    return strict_long(json_path_text(doc, path))


# --- per-span projections ---------------------------------------------------

def event_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span start in ns -> event_ms (truncated) and the UTC instant event_time."""
    ms = event_ms("start_time_unix_nano")
    return spans(spark, tables_dir).select(
        "trace_id", "span_id", ms.alias("event_ms"), ms_to_timestamp(ms).alias("event_time"))


def wall_clock_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time as the stored UTC+8 wall clock in whole seconds, and its day."""
    wc = wall_clock(event_ms("start_time_unix_nano"))
    return spans(spark, tables_dir).select(
        "trace_id", "span_id", wc.alias("wall_clock"), F.to_date(wc).alias("day"))


def tumbling_window_job(spark: SparkSession, tables_dir: str, window_seconds: int = 5) -> DataFrame:
    """Bounds of each span's epoch-aligned window; the end is excluded."""
    width = window_seconds * 1000
    start = window_start_ms(event_ms("start_time_unix_nano"), width)
    return spans(spark, tables_dir).select(
        "trace_id", "span_id",
        ms_to_timestamp(start).alias("window_start"),
        ms_to_timestamp(start + F.lit(width)).alias("window_end"))


def dimension_extract_job(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Grouping dimensions read by path from each span's JSON record, as text.

    ``ok`` is false when any path is missing or null, or the record is not a
    JSON object; ``strict`` fails the job on such a row instead.
    """
    df = spans(spark, tables_dir)
    obj = numbers_as_text(json_object_text("attributes"))
    cols = [F.get_json_object(obj, p).alias(name) for name, p in DIMENSION_PATHS]
    out = df.select("trace_id", "span_id", *cols)
    ok = F.lit(True)
    for name, _ in DIMENSION_PATHS:
        ok = ok & F.col(name).isNotNull()
    out = out.withColumn("ok", ok)
    if strict:
        out = out.withColumn("ok", F.when(F.col("ok"), F.col("ok")).otherwise(
            F.raise_error(F.lit("a grouping path is missing or null in a span record"))))
    return out


def measure_extract_job(spark: SparkSession, tables_dir: str, strict: bool = False,
                        path: str = PAYLOAD_BYTES_PATH) -> DataFrame:
    """The measure read by path, strictly as a 64-bit integer; ``ok`` marks success."""
    v = measure_column("attributes", path)
    out = spans(spark, tables_dir).select("trace_id", "span_id", v.alias("bytes"))
    out = out.withColumn("ok", F.col("bytes").isNotNull())
    if strict:
        out = out.withColumn("ok", F.when(F.col("ok"), F.col("ok")).otherwise(
            F.raise_error(F.lit("the measure is not a 64-bit integer in a span record"))))
    return out


def reject_reason(doc: str, path: str) -> Column:
    """Why the measure at ``path`` of a record cannot be read; null if it can."""
    text = json_path_text(doc, path)
    return (F.when(F.col(doc).isNull(), F.lit("null record"))
            .when(json_object_text(doc).isNull(), F.lit("not a JSON object"))
            .when(text.isNull(), F.lit("missing or null value"))
            .when(strict_long(text).isNull(), F.lit("not a 64-bit integer")))


# --- rollups ---------------------------------------------------------------

def _measured(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Spans with ``service``, ``event_ms`` and the measure ``v`` (rows without one are kept, v null)."""
    df = with_event_ms(spans(spark, tables_dir)).withColumn("service", service_of())
    return df.withColumn("v", measure_column("attributes", path))


def _service_window_value(df: DataFrame, method: str, window_seconds: int = 60,
                          arrival: Column | None = None) -> DataFrame:
    out = window_rollup(df, event_ms="event_ms", window_seconds=window_seconds, dims=["service"],
                        measure="v", method=method, arrival=arrival, require_measure=True)
    return out.select("service", "window_start", "value")


def window_sum_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of the integer measure ``db.rows`` per service and one-minute window."""
    return _service_window_value(_measured(spark, tables_dir, DB_ROWS_PATH), "sum")


def window_min_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest ``db.rows`` per service and one-minute window."""
    return _service_window_value(_measured(spark, tables_dir, DB_ROWS_PATH), "min")


def window_max_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest ``db.rows`` per service and one-minute window."""
    return _service_window_value(_measured(spark, tables_dir, DB_ROWS_PATH), "max")


def window_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-second rate of ``db.rows``: window sum div 60, truncated toward zero."""
    return _service_window_value(_measured(spark, tables_dir, DB_ROWS_PATH), "rate")


def window_first_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``db.rows`` of the first span to arrive (by ``ingested_at``) per service and minute."""
    df = _measured(spark, tables_dir, DB_ROWS_PATH)
    return _service_window_value(df, "first", arrival=F.col("ingested_at"))


def window_earliest_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest event time per service and five-second window, and its wall clock."""
    df = with_event_ms(spans(spark, tables_dir)).withColumn("service", service_of())
    out = window_rollup(df, event_ms="event_ms", window_seconds=5, dims=["service"], method="count")
    return out.select("service", "window_start", "earliest_ms", "timestamp")


def group_by_dimensions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """With no dimensions every span of a one-minute window is one group: count them."""
    df = with_event_ms(spans(spark, tables_dir))
    out = window_rollup(df, event_ms="event_ms", window_seconds=60, dims=[], method="count",
                        value_name="n")
    return out.select("window_start", "timestamp", "spans")


def span_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans per second over all services: the empty-path measure with the rate method."""
    df = with_event_ms(spans(spark, tables_dir))
    out = window_rollup(df, event_ms="event_ms", window_seconds=60, dims=[], measure=None,
                        method="rate", value_name="per_second")
    return out.select("timestamp", "per_second")


def multi_dimension_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans per service, operation and status per minute, as separate group columns."""
    df = with_event_ms(spans(spark, tables_dir)).withColumn("service", service_of())
    out = window_rollup(df, event_ms="event_ms", window_seconds=60,
                        dims=["service", "span_name", "status_code"], method="count", value_name="n")
    return out.select("timestamp", "service", "span_name", "status_code", "spans")


def event_table_rollup_job(spark: SparkSession, tables_dir: str, reject_dir: str | None = None) -> DataFrame:
    """Payload bytes per service and minute, the measure read strictly by path.

    The spans left out are written, with the reason, to a reject report. Records are read and parsed once: one
    grouping gives the windows and, each in a group of its own, the spans left out.
    """
    from spanfold.session import checkpoint_dir, work_dir

    report = reject_dir or f"{work_dir(spark, 'event-table')}/rejects"
    checkpoint_dir(spark)
    left_out = F.when(F.col("v").isNull(), F.struct(
        "trace_id", "span_id", "service_name", "attributes", reject_reason("attributes", PAYLOAD_BYTES_PATH).alias("reason")))
    groups = (_measured(spark, tables_dir, PAYLOAD_BYTES_PATH)
              .groupBy("service", window_start_ms("event_ms", 60_000).alias("window_ms"), left_out.alias("left_out"))
              .agg(F.min("event_ms").alias("earliest_ms"), F.sum("v").alias("bytes"), F.count("*").alias("spans"))
              .checkpoint())
    rejects = groups.where("left_out IS NOT NULL").select("left_out.*", F.explode(F.sequence(F.lit(1), "spans")).alias("copy"))
    rejects.drop("copy").write.mode("errorifexists").parquet(report)
    return groups.where("left_out IS NULL").select(wall_clock("earliest_ms").alias("timestamp"), "service", "bytes")


# --- the same rollup over a generic event table ----------------------------

def events_rate_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-second rate of ``props.k`` by event type in five-second windows over ``events``.

    ``ts`` is a zone-less timestamp read as UTC. This is the shipped spec's
    ``avg`` applied to any table of timestamped events.
    """
    from spanfold.functions.time import epoch_ms_of_ntz

    ev = read_table(spark, tables_dir, "events")
    df = ev.select(
        F.col("event_type").alias("service"),
        epoch_ms_of_ntz("ts").alias("event_ms"),
        strict_long(json_path_text("props", "$.k")).alias("v"),
    ).where(F.col("service").isNotNull() & F.col("event_ms").isNotNull())
    out = window_rollup(df, event_ms="event_ms", window_seconds=5, dims=["service"],
                        measure="v", method="avg", value_name="count", require_measure=True)
    return out.select("timestamp", "service", "count")


# --- expected results as DuckDB SQL over the same tables --------------------

_SPANS_SQL = """
  SELECT *, start_time_unix_nano // 1000000 AS ms,
         coalesce(service_name, '_unknown') AS service,
         CASE WHEN json_valid(attributes) AND json_type(attributes) = 'OBJECT'
              THEN json_extract_string(attributes, '$."db.rows"') END AS rows_text,
         CASE WHEN json_valid(attributes) AND json_type(attributes) = 'OBJECT'
              THEN json_extract_string(attributes, '$."payload.bytes"') END AS bytes_text
  FROM span_events"""

_MEASURED_SQL = f"""
  SELECT *, TRY_CAST(rows_text AS BIGINT) AS v FROM ({_SPANS_SQL}) s
  WHERE regexp_full_match(rows_text, '[+-]?[0-9]+') AND TRY_CAST(rows_text AS BIGINT) IS NOT NULL"""

EVENT_TIME_SQL = f"""
SELECT trace_id, span_id, ms AS event_ms, make_timestamp(ms * 1000)::TIMESTAMPTZ AS event_time
FROM ({_SPANS_SQL}) s"""

WALL_CLOCK_SQL = f"""
SELECT trace_id, span_id, make_timestamp((ms // 1000 + 28800) * 1000000) AS wall_clock,
       CAST(make_timestamp((ms // 1000 + 28800) * 1000000) AS DATE) AS day
FROM ({_SPANS_SQL}) s"""

TUMBLING_WINDOW_SQL = f"""
SELECT trace_id, span_id, to_timestamp((ms // 5000) * 5) AS window_start,
       to_timestamp((ms // 5000) * 5 + 5) AS window_end
FROM ({_SPANS_SQL}) s"""

DIMENSION_EXTRACT_SQL = """
WITH o AS (
  SELECT trace_id, span_id,
         CASE WHEN json_valid(attributes) AND json_type(attributes) = 'OBJECT' THEN attributes END AS a
  FROM span_events)
SELECT trace_id, span_id,
       json_extract_string(a, '$."http.method"') AS method,
       json_extract_string(a, '$."http.status_code"') AS status,
       json_extract_string(a, '$.peer.port') AS port,
       coalesce(json_extract_string(a, '$."http.method"') IS NOT NULL
            AND json_extract_string(a, '$."http.status_code"') IS NOT NULL
            AND json_extract_string(a, '$.peer.port') IS NOT NULL, false) AS ok
FROM o"""

MEASURE_EXTRACT_SQL = f"""
SELECT trace_id, span_id,
       CASE WHEN regexp_full_match(bytes_text, '[+-]?[0-9]+') THEN TRY_CAST(bytes_text AS BIGINT) END AS bytes,
       coalesce(regexp_full_match(bytes_text, '[+-]?[0-9]+') AND TRY_CAST(bytes_text AS BIGINT) IS NOT NULL, false) AS ok
FROM ({_SPANS_SQL}) s"""


def _value_sql(agg: str) -> str:
    return f"""
SELECT service, to_timestamp((ms // 60000) * 60) AS window_start, {agg} AS value
FROM ({_MEASURED_SQL}) m
GROUP BY service, ms // 60000"""


WINDOW_SUM_SQL = _value_sql("CAST(sum(v) AS BIGINT)")
WINDOW_MIN_SQL = _value_sql("min(v)")
WINDOW_MAX_SQL = _value_sql("max(v)")
WINDOW_RATE_SQL = _value_sql("CAST(sum(v) // 60 AS BIGINT)")

WINDOW_EARLIEST_TIME_SQL = f"""
SELECT service, to_timestamp((ms // 5000) * 5) AS window_start, min(ms) AS earliest_ms,
       make_timestamp((min(ms) // 1000 + 28800) * 1000000) AS "timestamp"
FROM ({_SPANS_SQL}) s
GROUP BY service, ms // 5000"""

GROUP_BY_DIMENSIONS_SQL = f"""
SELECT to_timestamp((ms // 60000) * 60) AS window_start,
       make_timestamp((min(ms) // 1000 + 28800) * 1000000) AS "timestamp",
       count(*) AS spans
FROM ({_SPANS_SQL}) s
GROUP BY ms // 60000"""

SPAN_RATE_SQL = f"""
SELECT make_timestamp((min(ms) // 1000 + 28800) * 1000000) AS "timestamp",
       CAST(count(*) // 60 AS BIGINT) AS per_second
FROM ({_SPANS_SQL}) s
GROUP BY ms // 60000"""

MULTI_DIMENSION_ROLLUP_SQL = f"""
SELECT make_timestamp((min(ms) // 1000 + 28800) * 1000000) AS "timestamp",
       service, span_name, status_code, count(*) AS spans
FROM ({_SPANS_SQL}) s
GROUP BY service, span_name, status_code, ms // 60000"""

EVENT_TABLE_ROLLUP_SQL = f"""
SELECT make_timestamp((min(ms) // 1000 + 28800) * 1000000) AS "timestamp", service,
       CAST(sum(TRY_CAST(bytes_text AS BIGINT)) AS BIGINT) AS bytes
FROM ({_SPANS_SQL}) s
WHERE regexp_full_match(bytes_text, '[+-]?[0-9]+') AND TRY_CAST(bytes_text AS BIGINT) IS NOT NULL
GROUP BY service, ms // 60000"""

EVENTS_RATE_ROLLUP_SQL = """
WITH e AS (
  SELECT event_type AS service, epoch_us(ts) // 1000 AS ms,
         CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT'
              THEN json_extract_string(props, '$.k') END AS k_text
  FROM events)
SELECT make_timestamp((min(ms) // 1000 + 28800) * 1000000) AS "timestamp", service,
       CAST(sum(TRY_CAST(k_text AS BIGINT)) // 5 AS BIGINT) AS "count"
FROM e
WHERE service IS NOT NULL AND ms IS NOT NULL
  AND regexp_full_match(k_text, '[+-]?[0-9]+') AND TRY_CAST(k_text AS BIGINT) IS NOT NULL
GROUP BY service, ms // 5000"""
