"""The continuous span rollup: queue -> decode -> closed windows -> result table.

This is the service's main job. Records are decoded on the executors,
undecodable ones are appended to a quarantine table, spans are reduced per
record and unit, and the closed-window handler emits each (service, window)
once, when the stream's event time passes its end by ten seconds. Results go
to the day-partitioned result table, each batch's files sorted by service
then newest time first. Optionally each emitted window is also written as a log
line, and rows older than the retention are expired against a given ``as_of``
after each batch.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanfold.operators.spec_rollup import dimension_names
from spanfold.plans.messages import (
    LATENESS_MS,
    QUARANTINE_COLUMNS,
    quarantine_rows,
    queue_spans,
    record_partials,
    result_log_lines,
    result_columns,
    spec_series,
)
from spanfold.sinks.tables import SHIPPED_ORDER
from spanfold.spec import RollupSpec, shipped_spec
from spanfold.streaming.batch_tables import ensure_batch_table, upkeep, write_batch
from spanfold.streaming.closed_windows import ClosedWindowRollup
from spanfold.streaming.queue import each_record_once


@dataclass
class SpanRollupStream:
    """Wiring of the streaming rollup; ``start`` launches it on a queue stream."""

    spark: SparkSession
    checkpoint: str
    table: str
    table_location: str
    quarantine_table: str
    quarantine_location: str
    as_of: str | None = None
    spec: RollupSpec | None = None
    log_table: str | None = None
    log_location: str | None = None

    def _spec(self) -> RollupSpec:
        return self.spec or shipped_spec()

    def _prepare(self, batch: DataFrame, batch_id: int) -> DataFrame:
        decoded = queue_spans(batch).persist()
        self._decoded = decoded
        write_batch(quarantine_rows(decoded, deduplicated=True), self.quarantine_table, batch_id, by_day=False)
        unit = math.gcd(self._spec().window_seconds * 1000, LATENESS_MS)
        return record_partials(decoded, unit, self._spec(), deduplicated=True)

    def _emit(self, closed: DataFrame, batch_id: int) -> None:
        spec = self._spec()
        write_batch(spec_series(closed, spec), self.table, batch_id, by_day=True,
                    order_by=spec.order_by or SHIPPED_ORDER, time_col=spec.db_fields[0].name)
        if self.log_table:
            write_batch(result_log_lines(closed, spec), self.log_table, batch_id, by_day=False)
        decoded = getattr(self, "_decoded", None)
        if decoded is not None:
            decoded.unpersist()
            self._decoded = None
        if self.as_of is not None:
            self.upkeep(self.as_of, compact=False)

    def upkeep(self, as_of: str | None = None, compact: bool = True) -> list[str]:
        """Drop result rows past the spec's retention at ``as_of`` and compact the days of the result table."""
        spec = self._spec()
        return upkeep(self.spark, self.table, spec.order_by or SHIPPED_ORDER, time_col=spec.db_fields[0].name,
                      as_of=as_of, ttl_days=spec.ttl_days, compact=compact)

    def handler(self) -> ClosedWindowRollup:
        spec = self._spec()
        return ClosedWindowRollup(
            state_dir=f"{self.checkpoint.rstrip('/')}/window_state", window_ms=spec.window_seconds * 1000,
            dims=dimension_names(spec), arrival="kafka_timestamp", prepare=self._prepare, emit=self._emit,
            lateness_ms=LATENESS_MS)

    def start(self, queue: DataFrame, available_now: bool = True,
              processing_time: str | None = None) -> StreamingQuery:
        ensure_batch_table(self.spark, self.table, self.table_location, result_columns(self._spec()), by_day=True)
        ensure_batch_table(self.spark, self.quarantine_table, self.quarantine_location,
                           QUARANTINE_COLUMNS, by_day=False)
        if self.log_table:
            ensure_batch_table(self.spark, self.log_table, self.log_location, (("line", "string"),), by_day=False)
        writer = each_record_once(queue, self.checkpoint, self.handler())
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime=processing_time or "30 seconds")
        return writer.start()

    def results(self) -> DataFrame:
        return self.spark.table(self.table).select(*[n for n, _ in result_columns(self._spec())])

    def quarantine(self) -> DataFrame:
        return self.spark.table(self.quarantine_table).select(*[n for n, _ in QUARANTINE_COLUMNS])


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def span_events_stream_rollup(spark: SparkSession, stream: DataFrame, *, checkpoint: str, table: str,
                              table_location: str, window_seconds: int = 60) -> StreamingQuery:
    """Flat spans as a stream -> payload bytes per service and closed minute window."""
    from spanfold.functions.time import event_ms, floor_div, wall_clock
    from spanfold.operators.partials import partial_aggregates
    from spanfold.plans.span_table import PAYLOAD_BYTES_PATH, measure_column, service_of

    w = window_seconds * 1000

    # Measures are read before the handler keeps a batch: once for each span, and the batch stays small.
    measured = stream.select(service_of().alias("service"), event_ms("start_time_unix_nano").alias("event_ms"), "ingested_at",
                             measure_column("attributes", PAYLOAD_BYTES_PATH).alias("v"))

    def prepare(batch: DataFrame, batch_id: int) -> DataFrame:
        return (batch.where(F.col("v").isNotNull())
                .groupBy("service", "ingested_at", floor_div("event_ms", math.gcd(w, LATENESS_MS)).alias("_unit"))
                .agg(*partial_aggregates(F.col("v"), None, F.col("event_ms"))))

    def emit(closed: DataFrame, batch_id: int) -> None:
        out = closed.select(wall_clock("min_ms").alias("timestamp"), "service", F.col("sum_v").alias("bytes"))
        write_batch(out, table, batch_id, by_day=True, order_by=SHIPPED_ORDER)

    columns = (("timestamp", "timestamp_ntz"), ("service", "string"), ("bytes", "bigint"))
    ensure_batch_table(spark, table, table_location, columns, by_day=True)
    handler = ClosedWindowRollup(state_dir=f"{checkpoint.rstrip('/')}/window_state", window_ms=w,
                                 dims=["service"], arrival="ingested_at", prepare=prepare, emit=emit,
                                 lateness_ms=LATENESS_MS)
    return (measured.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def span_events_window_closes(spark: SparkSession, stream: DataFrame, *, checkpoint: str, table: str,
                              table_location: str, window_seconds: int = 5) -> StreamingQuery:
    """Flat spans as a stream -> each per-service window once, when it closes.

    Emits ``service, window_start, spans, closed_at`` in append mode; a window's
    state is dropped as soon as it is emitted.
    """
    from spanfold.functions.time import event_ms, floor_div, ms_to_timestamp
    from spanfold.operators.partials import partial_aggregates
    from spanfold.plans.span_table import service_of

    w = window_seconds * 1000

    timed = stream.select(service_of().alias("service"), event_ms("start_time_unix_nano").alias("event_ms"), "ingested_at")

    def prepare(batch: DataFrame, batch_id: int) -> DataFrame:
        return (batch.groupBy("service", "ingested_at", floor_div("event_ms", math.gcd(w, LATENESS_MS)).alias("_unit"))
                .agg(*partial_aggregates(F.lit(1).cast("bigint"), None, F.col("event_ms"))))

    def emit(closed: DataFrame, batch_id: int) -> None:
        out = closed.select("service", ms_to_timestamp(F.col("_window") * F.lit(w)).alias("window_start"),
                            F.col("n").alias("spans"), "closed_at")
        write_batch(out, table, batch_id, by_day=False)

    columns = (("service", "string"), ("window_start", "timestamp"), ("spans", "bigint"),
               ("closed_at", "timestamp"))
    ensure_batch_table(spark, table, table_location, columns, by_day=False)
    handler = ClosedWindowRollup(state_dir=f"{checkpoint.rstrip('/')}/window_state", window_ms=w,
                                 dims=["service"], arrival="ingested_at", prepare=prepare, emit=emit,
                                 lateness_ms=LATENESS_MS)
    return (timed.writeStream.outputMode("append").foreachBatch(handler)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
