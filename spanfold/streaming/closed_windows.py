"""Closed-window rollups over a stream, with the lateness rule applied exactly.

A ``foreachBatch`` handler keeps, in durable state, one partial aggregate per
open (dimensions, window) and the largest event time seen so far. For each
micro-batch it:

1. drops rows whose window closed in an earlier batch;
2. finds, within the batch, when each window (new or held open) closes: the
   first arrival of a row reaching ``end + lateness``, and drops rows arriving
   after that (``spanfold.operators.lateness``);
3. folds the kept rows into the open partials, stores the windows, and emits
   those that closed.

State lives under the checkpoint folder, one folder per batch and attempt.
Spark replays an uncommitted batch with the same data; the replay reads the
previous batch's state and rewrites the same output, so results are exactly
once. Partial rows and windows are stored and read back before they are used:
each query of a batch is then planned from a few files, and not from all steps
before it, which the driver would plan and remember over again. Partial rows carry the columns of
``spanfold.operators.partials`` so that any input can be pre-aggregated before
the handler sees it and any spec method can be finished from them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanfold.functions.time import floor_div
from spanfold.operators.lateness import BROADCAST_WINDOWS, DEFAULT_LATENESS_MS, closing_times
from spanfold.operators.partials import PARTIAL_COLUMNS, merged_partials
from spanfold.streaming.batch_state import BatchState


class ClosedWindowRollup:
    """``foreachBatch`` handler emitting each (dimensions, window) once, when it closes.

    ``prepare`` turns a micro-batch into partial rows with ``dims``,
    ``arrival`` and the partial columns; every row of a partial must lie in
    one event-time unit (``gcd(window, lateness)``) and share one arrival.
    ``emit`` receives the closed windows (``dims``, ``_window``, the partial
    columns and ``closed_at``, the arrival that closed the window) with the
    batch id and must be idempotent per batch id. ``merges`` names further
    columns of the partial rows, each with the aggregate that folds it.
    """

    def __init__(self, *, state_dir: str, window_ms: int, dims: Sequence[str], arrival: str,
                 prepare: Callable[[DataFrame, int], DataFrame],
                 emit: Callable[[DataFrame, int], None],
                 lateness_ms: int = DEFAULT_LATENESS_MS, merges: Mapping[str, Column] | None = None) -> None:
        self.state = BatchState(state_dir)
        self.partials = BatchState(f"{state_dir.rstrip('/')}_rows")
        self.window_ms = window_ms
        self.lateness_ms = lateness_ms
        self.dims = list(dims)
        self.arrival = arrival
        self.prepare = prepare
        self.emit = emit
        self.columns = [*PARTIAL_COLUMNS, *(merges or {})]
        self.folds = [*merged_partials(), *(fold.alias(name) for name, fold in (merges or {}).items())]

    def _unit_span(self, lo: int | None, hi: int | None, max_prev: int | None) -> int | None:
        """Bound on the event-time units the close-time scan covers, for rows from ``lo`` to ``hi``.

        Keys are the rows' units and their windows' thresholds; a window held
        open has its threshold past the largest event time so far.
        """
        if lo is None:
            return None
        if max_prev is not None:
            lo, hi = min(lo, max_prev), max(hi, max_prev)
        w, lat = self.window_ms, self.lateness_ms
        unit = math.gcd(w, lat)
        return ((hi // w + 1) * w + lat) // unit - lo // unit + 1

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # What the caller has persisted stays so: another handler may read the same batch.
        shared = batch.is_cached
        batch = batch if shared else batch.persist()
        # Without rows there is no new event time: state and output stay as they are.
        if not batch.isEmpty():
            self._close_windows(self.partials.store(self.prepare(batch, batch_id), batch_id), spark, batch_id)
        if not shared:
            batch.unpersist()

    def _close_windows(self, rows: DataFrame, spark: SparkSession, batch_id: int) -> None:
        w, lat = self.window_ms, self.lateness_ms
        max_prev = open_prev = None
        prev = self.state.before(spark, batch_id)
        if prev is not None:
            meta = prev.where(F.col("_kind") == "meta").select("max_ms").first()
            max_prev = meta["max_ms"] if meta else None
            open_prev = prev.where(F.col("_kind") == "open").select(*self.dims, "_window", *self.columns)
        lo, hi = rows.agg(F.min("min_ms"), F.max("max_ms")).first()

        closes = closing_times(rows, event_ms="min_ms", arrival=self.arrival, window_ms=w, lateness_ms=lat,
                               extra_windows=open_prev, unit_span=self._unit_span(lo, hi, max_prev)).persist()
        few = closes.count() <= BROADCAST_WINDOWS  # one row per window; live traffic has few, each with many rows
        arrival_type = rows.schema[self.arrival].dataType
        fresh = rows.select(*self.dims, floor_div("min_ms", w).alias("_window"), self.arrival,
                            *self.columns, F.lit(False).alias("_held"))
        if open_prev is not None:
            fresh = fresh.unionByName(open_prev.select(
                *self.dims, "_window", F.lit(None).cast(arrival_type).alias(self.arrival), *self.columns,
                F.lit(True).alias("_held")))
        judged = fresh.join(F.broadcast(closes) if few else closes, "_window", "left")
        on_time = F.col("closed_at").isNull() | (F.col(self.arrival) <= F.col("closed_at"))
        if max_prev is not None:
            on_time = on_time & ((F.col("_window") + 1) * F.lit(w) + F.lit(lat) > F.lit(max_prev))
        merged = (judged.where(F.col("_held") | on_time).groupBy(*self.dims, "_window")
                  .agg(*self.folds, F.min("closed_at").alias("closed_at"))
                  .withColumn("_kind", F.when(F.col("closed_at").isNull(), "open").otherwise("closed")))

        newest = max((ms for ms in (hi, max_prev) if ms is not None), default=None)
        meta = spark.range(1).select(F.lit("meta").alias("_kind"), F.lit(newest).cast("bigint").alias("max_ms"))
        windows = self.state.store(merged.unionByName(meta, allowMissingColumns=True), batch_id)
        closes.unpersist()
        self.emit(windows.where(F.col("_kind") == "closed").drop("_kind"), batch_id)
