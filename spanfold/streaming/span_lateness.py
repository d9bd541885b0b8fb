"""The watermark of a running span stream, and the spans that it drops.

The watermark is carried from one micro-batch to the next as the largest event time so far. Within a batch it
follows the spans in arrival order, so results don't depend on how the stream is cut, as long as spans that
arrive together come in one batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanfold.functions.time import event_ms, floor_div, ms_to_timestamp
from spanfold.operators.lateness import DEFAULT_LATENESS_MS, with_watermark
from spanfold.streaming.batch_state import BatchState
from spanfold.streaming.batch_tables import ensure_batch_table, write_batch


def _watermarked(stream: DataFrame, choose: Callable[[DataFrame], DataFrame], columns: Sequence[tuple[str, str]], *,
                 checkpoint: str, table: str, location: str) -> StreamingQuery:
    """Append what ``choose`` makes of each batch's spans, with ``event_ms`` and ``watermark_ms``, to ``table``."""
    state = BatchState(f"{checkpoint.rstrip('/')}/watermark")
    ensure_batch_table(stream.sparkSession, table, location, columns, by_day=False)

    def run(batch: DataFrame, batch_id: int) -> None:
        spans = batch.persist()
        newest = spans.agg(F.max("event_ms")).first()[0]
        if newest is not None:
            before = state.before(batch.sparkSession, batch_id)
            so_far = before.first()["event_ms"] if before is not None else None
            marked = with_watermark(spans, event_ms="event_ms", arrival="ingested_at")
            carried = F.lit(None if so_far is None else so_far - DEFAULT_LATENESS_MS).cast("bigint")
            write_batch(choose(marked.withColumn("watermark_ms", F.greatest("watermark_ms", carried))), table, batch_id,
                        by_day=False)
            state.store(batch.sparkSession.createDataFrame([(max(newest, so_far or newest),)], "event_ms bigint").coalesce(1),
                        batch_id)
        spans.unpersist()

    # A batch is kept while it is judged, so it holds only what is asked for.
    stored = [n for n, _ in columns if n in stream.columns]
    timed = stream.select(*stored, event_ms("start_time_unix_nano").alias("event_ms"))
    return timed.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def span_watermarks(stream: DataFrame, **places: str) -> StreamingQuery:
    """Store the watermark that each span of the stream saw when it arrived."""
    columns = (("trace_id", "string"), ("span_id", "string"), ("ingested_at", "timestamp"), ("event_ms", "bigint"),
               ("watermark_ms", "bigint"))
    return _watermarked(stream, lambda spans: spans.select(*(n for n, _ in columns)), columns, **places)


def late_spans(stream: DataFrame, window_seconds: int = 5, **places: str) -> StreamingQuery:
    """Store the spans that came after the watermark had passed the end of their window."""
    columns = (("trace_id", "string"), ("span_id", "string"), ("service_name", "string"), ("event_ms", "bigint"),
               ("ingested_at", "timestamp"), ("window_start", "timestamp"))
    start = floor_div("event_ms", window_seconds * 1000) * window_seconds * 1000

    def late(spans: DataFrame) -> DataFrame:
        found = spans.withColumn("window_start", ms_to_timestamp(start))
        return found.where(F.col("watermark_ms") >= start + window_seconds * 1000).select(*(n for n, _ in columns))

    return _watermarked(stream, late, columns, **places)
