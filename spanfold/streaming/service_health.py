"""How healthy each service is, minute by minute: spans, errors and latency percentiles from the queue.

Percentiles cannot be added up, so each window carries a quantile sketch of its spans' durations. Sketches of one
record, one micro-batch and one open window fold into each other and stay small however many spans they stand for.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanfold.functions.time import floor_div, wall_clock
from spanfold.operators.partials import partial_aggregates
from spanfold.plans.messages import LATENESS_MS, queue_spans, span_values, timed_spans
from spanfold.plans.trace_map import ERROR
from spanfold.sinks.tables import SHIPPED_ORDER
from spanfold.spec import shipped_spec
from spanfold.streaming.batch_tables import ensure_batch_table, write_batch
from spanfold.streaming.closed_windows import ClosedWindowRollup
from spanfold.streaming.queue import each_record_once

PERCENTILES = (50, 95, 99)
#: Durations that a sketch holds before it thins them out. Ranks are then off by about 0.2 percent.
SKETCH_SIZE = 2_000
HEALTH_COLUMNS = (("timestamp", "timestamp_ntz"), ("service", "string"), ("spans", "bigint"), ("errors", "bigint"),
                  *((f"p{p}_ns", "bigint") for p in PERCENTILES))


def span_durations(records: DataFrame) -> DataFrame:
    """The spans of queue records with ``service``, ``event_ms``, ``failed`` (1 or 0) and ``duration_ns``.

    An unset time is 0, so a duration may be negative; one beyond 64 bits counts as 0. Records that cannot be
    decoded give no rows.
    """
    decoded = queue_spans(records, ("start_time_unix_nano", "end_time_unix_nano", "status_code"))
    duration = F.coalesce(F.try_subtract("end_time_unix_nano", "start_time_unix_nano"), F.lit(0))
    return span_values(timed_spans(decoded), shipped_spec()).select(
        "kafka_timestamp", F.col("dim0").alias("service"), "event_ms",
        (F.col("status_code") == ERROR).cast("bigint").alias("failed"), duration.alias("duration_ns"))


def service_health(queue: DataFrame, *, checkpoint: str, table: str, location: str,
                   window_seconds: int = 60) -> StreamingQuery:
    """Append one row per service and closed window to ``table``; start it again to go on from the checkpoint.

    Spans that come ten seconds or more after their window's end are left out, as in the rollup of the same queue.
    """
    ensure_batch_table(queue.sparkSession, table, location, HEALTH_COLUMNS, by_day=True)
    window_ms = window_seconds * 1000

    def prepare(batch: DataFrame, batch_id: int) -> DataFrame:
        unit = floor_div("event_ms", math.gcd(window_ms, LATENESS_MS)).alias("_unit")
        return span_durations(batch).groupBy("service", "kafka_timestamp", unit).agg(
            *partial_aggregates(F.col("failed"), None, F.col("event_ms")),
            F.kll_sketch_agg_bigint("duration_ns", SKETCH_SIZE).alias("durations"))

    def emit(closed: DataFrame, batch_id: int) -> None:
        quantiles = [F.kll_sketch_get_quantile_bigint("durations", F.lit(p / 100)).alias(f"p{p}_ns") for p in PERCENTILES]
        rows = closed.select(wall_clock("min_ms").alias("timestamp"), "service", F.col("n").alias("spans"),
                             F.col("sum_v").alias("errors"), *quantiles)
        write_batch(rows, table, batch_id, by_day=True, order_by=SHIPPED_ORDER)

    handler = ClosedWindowRollup(
        state_dir=f"{checkpoint.rstrip('/')}/window_state", window_ms=window_ms, dims=["service"], arrival="kafka_timestamp",
        prepare=prepare, emit=emit, lateness_ms=LATENESS_MS, merges={"durations": F.kll_merge_agg_bigint("durations")})
    return each_record_once(queue, checkpoint, handler).trigger(availableNow=True).start()
