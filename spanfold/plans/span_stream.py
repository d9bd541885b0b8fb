"""The span export read as a stream in arrival (``ingested_at``) order.

Rows with equal ``ingested_at`` arrive together. These jobs apply the
ten-second lateness rule exactly, over the whole table: the watermark each row
sees, the rows it drops, when each five-second window closes, and the
closed-window rollup of payload bytes per minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanfold.functions.time import ms_to_timestamp, wall_clock
from spanfold.operators.lateness import apply_closing, with_watermark
from spanfold.plans.span_table import PAYLOAD_BYTES_PATH, measure_column, service_of, spans, with_event_ms

LATENESS_MS = 10_000


def watermark_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The watermark each span sees: newest earlier event time minus ten seconds."""
    df = with_event_ms(spans(spark, tables_dir)).select("trace_id", "span_id", "ingested_at", "event_ms")
    return with_watermark(df, event_ms="event_ms", arrival="ingested_at", lateness_ms=LATENESS_MS).select(
        "trace_id", "span_id", "ingested_at", "event_ms", "watermark_ms")


def late_drop_job(spark: SparkSession, tables_dir: str, window_seconds: int = 5) -> DataFrame:
    """Spans dropped because their window had closed before they arrived."""
    df = with_event_ms(spans(spark, tables_dir)).select(
        "trace_id", "span_id", "service_name", "event_ms", "ingested_at")
    w = window_seconds * 1000
    out = apply_closing(df, event_ms="event_ms", arrival="ingested_at", window_ms=w, lateness_ms=LATENESS_MS)
    return out.where("late").select("trace_id", "span_id", "service_name", "event_ms", "ingested_at",
                                    ms_to_timestamp(F.col("_window") * F.lit(w)).alias("window_start"))


def emit_on_close_job(spark: SparkSession, tables_dir: str, window_seconds: int = 5) -> DataFrame:
    """Each per-service window once, when it closes: its kept spans and closing arrival."""
    df = with_event_ms(spans(spark, tables_dir)).withColumn("service", service_of()).select(
        "service", "event_ms", "ingested_at")
    w = window_seconds * 1000
    out = apply_closing(df, event_ms="event_ms", arrival="ingested_at", window_ms=w, lateness_ms=LATENESS_MS)
    kept = out.where(~F.col("late") & F.col("closed_at").isNotNull())
    return (kept.groupBy("service", "_window")
            .agg(F.count(F.lit(1)).alias("spans"), F.min("closed_at").alias("closed_at"))
            .select("service", ms_to_timestamp(F.col("_window") * F.lit(w)).alias("window_start"),
                    "spans", "closed_at"))


def closed_window_rollup(df: DataFrame, *, window_seconds: int, dims: list[str], measure: str,
                         value_name: str, arrival: str) -> DataFrame:
    """Sum of ``measure`` per dims and window over kept rows of windows that close."""
    w = window_seconds * 1000
    out = apply_closing(df, event_ms="event_ms", arrival=arrival, window_ms=w, lateness_ms=LATENESS_MS)
    kept = out.where(~F.col("late") & F.col("closed_at").isNotNull())
    return (kept.groupBy(*dims, "_window")
            .agg(F.min("event_ms").alias("earliest_ms"), F.sum(measure).alias(value_name))
            .select(wall_clock("earliest_ms").alias("timestamp"), *dims, value_name))


def event_stream_rollup_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The closed-window payload-bytes rollup of the span stream, over the whole table."""
    df = (with_event_ms(spans(spark, tables_dir)).withColumn("service", service_of())
          .withColumn("v", measure_column("attributes", PAYLOAD_BYTES_PATH)).where(F.col("v").isNotNull())
          .select("service", "event_ms", "ingested_at", "v"))
    return closed_window_rollup(df, window_seconds=60, dims=["service"], measure="v", value_name="bytes",
                                arrival="ingested_at")


_S = """
  SELECT *, start_time_unix_nano // 1000000 AS ms, coalesce(service_name, '_unknown') AS service
  FROM span_events"""

_MARKS = f"""
  SELECT ingested_at, max(m) OVER (ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM (SELECT ingested_at, max(ms) AS m FROM ({_S}) s GROUP BY ingested_at) g"""

WATERMARK_STREAM_SQL = f"""
SELECT trace_id, span_id, s.ingested_at, ms AS event_ms, wm - 10000 AS watermark_ms
FROM ({_S}) s JOIN ({_MARKS}) w ON s.ingested_at = w.ingested_at"""

LATE_DROP_SQL = f"""
SELECT trace_id, span_id, service_name, ms AS event_ms, s.ingested_at, to_timestamp((ms // 5000) * 5) AS window_start
FROM ({_S}) s JOIN ({_MARKS}) w ON s.ingested_at = w.ingested_at
WHERE wm >= (ms // 5000) * 5000 + 5000 + 10000"""


def _closes_sql(rows: str, width_ms: int) -> str:
    return f"""
  SELECT k, (SELECT min(r2.ingested_at) FROM ({rows}) r2 WHERE r2.ms >= (k + 1) * {width_ms} + 10000) AS closed_at
  FROM (SELECT DISTINCT ms // {width_ms} AS k FROM ({rows}) r1) ks"""


EMIT_ON_CLOSE_SQL = f"""
SELECT service, to_timestamp(s.ms // 5000 * 5) AS window_start, count(*) AS spans, min(c.closed_at) AS closed_at
FROM ({_S}) s JOIN ({_closes_sql(_S, 5000)}) c ON s.ms // 5000 = c.k
WHERE c.closed_at IS NOT NULL AND s.ingested_at <= c.closed_at
GROUP BY service, s.ms // 5000"""

_BYTES = f"""
  SELECT * FROM (SELECT *, CASE WHEN json_valid(attributes) AND json_type(attributes) = 'OBJECT'
              THEN json_extract_string(attributes, '$."payload.bytes"') END AS bytes_text FROM ({_S}) s0) s1
  WHERE regexp_full_match(bytes_text, '[+-]?[0-9]+') AND TRY_CAST(bytes_text AS BIGINT) IS NOT NULL"""

EVENT_STREAM_ROLLUP_SQL = f"""
SELECT make_timestamp((min(s.ms) // 1000 + 28800) * 1000000) AS "timestamp", service,
       CAST(sum(TRY_CAST(bytes_text AS BIGINT)) AS BIGINT) AS bytes
FROM ({_BYTES}) s JOIN ({_closes_sql(_BYTES, 60000)}) c ON s.ms // 60000 = c.k
WHERE c.closed_at IS NOT NULL AND s.ingested_at <= c.closed_at
GROUP BY service, s.ms // 60000"""
