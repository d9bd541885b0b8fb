"""Jobs over the queued trace records (``span_messages``).

Each record is one OTLP ``TracesData`` payload with its queue position
(topic, partition, offset) and append time. A redelivered record repeats its
position with identical content and counts once. Null or undecodable payloads
are set aside in a quarantine table with their position and reason; the rest
of the job carries on.

For the rollup, spans are reduced per record before anything is shuffled: one
row per (record, service, event-time unit) with the span count and event-time
bounds. Copies of a record give identical rows, so redeliveries are removed on
these small rows rather than by shuffling payloads.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanfold.functions.time import epoch_ms_of_ntz, event_ms, floor_div, ms_to_timestamp, truncating_div, wall_clock
from spanfold.operators.partials import identical_copies, merged_partials, method_value, partial_aggregates
from spanfold.operators.spec_rollup import dimension_names, record_measure, record_text
from spanfold.plans.traces import log_line
from spanfold.session import read_table, unique_name, work_dir
from spanfold.sinks import tables
from spanfold.sinks.conform import conform
from spanfold.sources.otlp import decode_payloads, decode_spans, undecodable_payloads
from spanfold.spec import RollupSpec, shipped_spec

QUEUE_KEY = ["topic", "kafka_partition", "kafka_offset"]
QUARANTINE_COLUMNS = (("topic", "string"), ("kafka_partition", "int"), ("kafka_offset", "bigint"),
                      ("kafka_timestamp", "timestamp"), ("payload", "binary"), ("reason", "string"))
SHIPPED_WINDOW_MS = 5_000
LATENESS_MS = 10_000


QUEUE_COLUMNS = [*QUEUE_KEY, "kafka_timestamp", "value"]


def decode_queue(records: DataFrame) -> DataFrame:
    """Decode the payloads of queue records (batch or stream) into nested trace rows."""
    return decode_payloads(records.select(*QUEUE_COLUMNS), "value")


def queue_spans(records: DataFrame, fields: Sequence[str] = ("start_time_unix_nano",)) -> DataFrame:
    """One row per span of the queue records, and one per record that cannot be decoded.

    ``_copy`` tells the records apart, as a record may have been read several times.
    """
    return decode_spans(records.select(*QUEUE_COLUMNS, F.monotonically_increasing_id().alias("_copy")), fields)


def timed_spans(decoded: DataFrame) -> DataFrame:
    """The span rows of :func:`queue_spans`, with ``event_ms``."""
    return decoded.where("decode_error IS NULL").withColumn("event_ms", event_ms("start_time_unix_nano"))


def quarantine_rows(decoded: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Records that could not be decoded, once per queue position, with the reason."""
    bad = decoded.where(F.col("decode_error").isNotNull())
    rows = bad.select(*QUEUE_KEY, "kafka_timestamp", "payload", F.col("decode_error").alias("reason"))
    return rows if deduplicated else rows.dropDuplicates(QUEUE_KEY)


def span_values(spans: DataFrame, spec: RollupSpec, strict: bool = True) -> DataFrame:
    """Add the spec's dimension texts (``dim0``...) and measure ``_m`` to span rows.

    With ``strict`` a span whose path cannot be read fails the job.
    """
    service = F.col("service")
    dims = dimension_names(spec)
    cols = [record_text(f.path, service).alias(n) for f, n in zip(spec.dimensions, dims)]
    out = spans.select("*", *cols, record_measure(spec.measure.path, service).alias("_m"))
    if strict:
        bad = F.col("_m").isNull()
        for n in dims:
            bad = bad | F.col(n).isNull()
        out = out.withColumn("_m", F.when(~bad, F.col("_m")).otherwise(
            F.raise_error(F.lit("a spec path cannot be read from a span record"))))
    return out


def record_partials(decoded: DataFrame, unit_ms: int, spec: RollupSpec | None = None,
                    deduplicated: bool = False) -> DataFrame:
    """Partial rows per record, spec dimensions and event-time unit, from the rows of :func:`queue_spans`.

    Spans are reduced inside each record before anything moves. Redelivered
    copies of a record give identical partial rows and are collapsed on them,
    unless the input is ``deduplicated`` already (as a stream is, upstream);
    then records sharing an append time, dimensions and unit fold together.
    ``first`` follows (append time, partition, offset, resource, scope, span).
    """
    spec = spec or shipped_spec()
    dims = dimension_names(spec)
    spans = span_values(timed_spans(decoded), spec)
    order = F.struct("kafka_timestamp", "kafka_partition", "kafka_offset", "resource_index", "scope_index",
                     "span_index")
    unit = floor_div("event_ms", unit_ms).alias("_unit")
    aggs = partial_aggregates(F.col("_m"), order if spec.method == "first" else None, F.col("event_ms"))
    if deduplicated:
        return spans.groupBy("kafka_timestamp", *dims, unit).agg(*aggs)
    per_copy = spans.groupBy(*QUEUE_KEY, "_copy", "kafka_timestamp", *dims, unit).agg(*aggs)
    return (per_copy.groupBy(*QUEUE_KEY, "kafka_timestamp", *dims, "_unit").agg(*identical_copies()))


def spec_series(windows: DataFrame, spec: RollupSpec | None = None) -> DataFrame:
    """Finish folded per-(dimensions, window) partials as the spec's declared columns."""
    spec = spec or shipped_spec()
    dims = dimension_names(spec)
    out = windows.select(wall_clock("min_ms").alias("timestamp"), *dims,
                         method_value(spec.method, spec.window_seconds).alias("value"))
    return conform(out, spec)


def result_log_lines(windows: DataFrame, spec: RollupSpec | None = None) -> DataFrame:
    """One log line per folded window, with the aggregate before any rate division."""
    spec = spec or shipped_spec()
    total = F.col("sum_v") if spec.method in ("avg", "rate") else method_value(spec.method, spec.window_seconds)
    return windows.select(log_line(F.col("dim0"), F.col("min_ms"), total).alias("line"))


def result_columns(spec: RollupSpec | None = None) -> tuple[tuple[str, str], ...]:
    spec = spec or shipped_spec()
    return tuple((d.name, d.spark_type) for d in spec.db_fields)


def decode_quarantine(spark: SparkSession, records: DataFrame, name: str | None = None) -> DataFrame:
    """Append the undecodable records to their own table and return that table."""
    name = name or unique_name("quarantine")
    rows = quarantine_rows(undecodable_payloads(records.select(*QUEUE_COLUMNS)))
    location = work_dir(spark, "quarantine")
    cols = ", ".join(f"`{n}` {t}" for n, t in QUARANTINE_COLUMNS)
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{name}` ({cols}) USING parquet LOCATION '{location}'")
    rows.select(*[n for n, _ in QUARANTINE_COLUMNS]).write.insertInto(name)
    return spark.table(name)


def decode_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the null or undecodable queued records, once per queue position."""
    return decode_quarantine(spark, read_table(spark, tables_dir, "span_messages"))


def span_rollup_backfill(spark: SparkSession, records: DataFrame, table: str,
                         quarantine_table: str | None = None, spec: RollupSpec | None = None) -> DataFrame:
    """The spec's series from all records in one batch, every span counted however late.

    Undecodable records go to the quarantine table; results are appended to the
    day-partitioned result table ``table``.
    """
    spec = spec or shipped_spec()
    decoded = queue_spans(records).persist()
    q = quarantine_table or unique_name("quarantine")
    location = work_dir(spark, "quarantine")
    cols = ", ".join(f"`{n}` {t}" for n, t in QUARANTINE_COLUMNS)
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{q}` ({cols}) USING parquet LOCATION '{location}'")
    quarantine_rows(decoded).select(*[n for n, _ in QUARANTINE_COLUMNS]).write.insertInto(q)
    w = spec.window_seconds * 1000
    parts = record_partials(decoded, math.gcd(w, LATENESS_MS), spec)
    dims = dimension_names(spec)
    windows = parts.groupBy(*dims, floor_div("min_ms", w).alias("_window")).agg(*merged_partials())
    tables.append(spec_series(windows, spec), table, spec.order_by or tables.SHIPPED_ORDER,
                  time_col=spec.db_fields[0].name)
    decoded.unpersist()
    return spark.table(table).select(*[n for n, _ in result_columns(spec)])


def span_rollup_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute the shipped series from every queued payload into a new result table."""
    name = unique_name("backfill")
    tables.ensure_table(spark, name, work_dir(spark, "backfill"))
    return span_rollup_backfill(spark, read_table(spark, tables_dir, "span_messages"), name)


# --- expected results as DuckDB SQL over the same tables --------------------
# Payload decoding has no SQL form; the quarantine check lists the null records
# only, so tests compare it on the subset DuckDB can state.

NULL_PAYLOADS_SQL = """
SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_timestamp, value AS payload, 'null' AS reason
FROM span_messages WHERE value IS NULL"""


def judged_partials(spark: SparkSession, records: DataFrame, spec: RollupSpec) -> DataFrame:
    """Partial rows of all records with their ``_window``, when it closed, and whether they came too ``late``."""
    from spanfold.operators.lateness import apply_closing
    from spanfold.session import checkpoint_dir

    w = spec.window_seconds * 1000
    checkpoint_dir(spark)
    # The partials feed both the close times and the row join: decode once, keep the small rows.
    parts = record_partials(queue_spans(records), math.gcd(w, LATENESS_MS), spec).checkpoint(eager=True)
    return apply_closing(parts, event_ms="min_ms", arrival="kafka_timestamp", window_ms=w, lateness_ms=LATENESS_MS)


def kept_series(judged: DataFrame, spec: RollupSpec) -> DataFrame:
    """The spec's series over the rows in time, for windows that closed."""
    kept = judged.where(~F.col("late") & F.col("closed_at").isNotNull())
    return spec_series(kept.groupBy(*dimension_names(spec), "_window").agg(*merged_partials()), spec)


def closed_window_series(spark: SparkSession, records: DataFrame, spec: RollupSpec | None = None) -> DataFrame:
    """The spec's series with the lateness rule, over records in append-time order.

    The batch form of the streaming job: a span is dropped when a span appended
    strictly earlier reached its window end plus ten seconds, and only windows
    that close within the records are returned.
    """
    spec = spec or shipped_spec()
    return kept_series(judged_partials(spark, records, spec), spec)


def closed_window_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shipped series with the ten-second lateness rule, as one batch over the queue."""
    return closed_window_series(spark, read_table(spark, tables_dir, "span_messages"))


def late_repairs(judged: DataFrame) -> DataFrame:
    """Windows of the shipped series that late spans belong to: the row stored for each, and the right one.

    ``stored_timestamp`` and ``stored_count`` are null where all spans of the window were late.
    """
    seconds = SHIPPED_WINDOW_MS // 1000
    in_time = ~F.col("late")
    found = judged.groupBy(F.col("dim0").alias("service"), "_window").agg(
        F.min(F.when(in_time, F.col("min_ms"))).alias("stored_ms"), F.sum(F.when(in_time, F.col("sum_v"))).alias("stored_v"),
        F.min("min_ms").alias("ms"), F.sum("sum_v").alias("v"), F.sum(F.when(~in_time, F.col("n"))).alias("late_spans"))
    return found.where("late_spans > 0").select(
        "service", ms_to_timestamp(F.col("_window") * F.lit(SHIPPED_WINDOW_MS)).alias("window_start"),
        wall_clock("stored_ms").alias("stored_timestamp"), truncating_div("stored_v", seconds).alias("stored_count"),
        wall_clock("ms").alias("timestamp"), truncating_div("v", seconds).alias("count"), "late_spans")


def repair_late_windows(repairs: DataFrame, table: str) -> None:
    """Put the right rows in place of those stored for the same service and window; running it again changes nothing."""
    window = floor_div(epoch_ms_of_ntz("timestamp"), SHIPPED_WINDOW_MS)  # the fixed offset is whole windows
    tables.upsert(repairs.select("timestamp", "service", "count"), table, [F.col("service"), window])


def late_span_repair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the shipped series as the stream leaves it, then correct the windows that miss late spans."""
    name = unique_name("repaired")
    tables.ensure_table(spark, name, work_dir(spark, "repaired"))
    judged = judged_partials(spark, read_table(spark, tables_dir, "span_messages"), shipped_spec())
    tables.append(kept_series(judged, shipped_spec()), name)
    repairs = late_repairs(judged).checkpoint()
    repair_late_windows(repairs, name)
    return repairs


def otlp_decode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each queued record once, decoded into nested trace rows (null when undecodable), with its
    resource and span counts."""
    records = read_table(spark, tables_dir, "span_messages").dropDuplicates(QUEUE_KEY)
    decoded = decode_queue(records)
    spans = F.aggregate(F.coalesce(F.col("resource_spans"), F.array()), F.lit(0),
                        lambda acc, rs: acc + F.aggregate(F.coalesce(rs.getField("scope_spans"), F.array()),
                                                          F.lit(0), lambda a, ss: a + F.size(ss.getField("spans"))))
    ok = F.col("resource_spans").isNotNull()
    return decoded.select(*QUEUE_KEY, "kafka_timestamp", "decode_error",
                          F.when(ok, F.size("resource_spans")).alias("resources"),
                          F.when(ok, spans).alias("spans"), "resource_spans")
