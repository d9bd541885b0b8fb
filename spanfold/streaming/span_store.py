"""Every span of the queue in a flat table by day, to be queried after the queue has expired.

Spans are stored however late they come, each once: a record that the stream has read before is left out, and a
repeated micro-batch takes the place of its first attempt. Records that cannot be decoded go to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanfold.functions.time import event_ms, wall_clock
from spanfold.plans.messages import QUARANTINE_COLUMNS, quarantine_rows, queue_spans
from spanfold.sources.otlp import PLACES, SPAN_FIELDS
from spanfold.streaming.batch_tables import ensure_batch_table, write_batch
from spanfold.streaming.queue import each_record_once

STORED_FIELDS = ("trace_id", "span_id", "parent_span_id", "name", "kind", "start_time_unix_nano", "end_time_unix_nano",
                 "status_code", "attributes")
_FIELDS = [(f, SPAN_FIELDS[f][1]) for f in STORED_FIELDS]
SPAN_COLUMNS = (("topic", "string"), ("kafka_partition", "int"), ("kafka_offset", "bigint"), *((p, "int") for p in PLACES),
                *_FIELDS[:3], ("service", "string"), *_FIELDS[3:])
#: A trace's spans of a day lie together, so a reader of one trace skips most of the day's files.
SPAN_ORDER = ("trace_id", "start_time_unix_nano", "span_id")


def store_spans(queue: DataFrame, *, checkpoint: str, table: str, location: str, quarantine_table: str,
                quarantine_location: str) -> StreamingQuery:
    """Append the spans of all records not read yet to ``table``; start it again to go on from the checkpoint.

    ``day`` is the wall-clock day on which a span started; a span without a start time counts as of the epoch.
    """
    spark = queue.sparkSession
    ensure_batch_table(spark, table, location, SPAN_COLUMNS, by_day=True)
    ensure_batch_table(spark, quarantine_table, quarantine_location, QUARANTINE_COLUMNS, by_day=False)

    def run(batch: DataFrame, batch_id: int) -> None:
        decoded = queue_spans(batch, STORED_FIELDS).persist()
        write_batch(quarantine_rows(decoded, deduplicated=True), quarantine_table, batch_id, by_day=False)
        day = F.to_date(wall_clock(event_ms("start_time_unix_nano")))
        spans = decoded.where("decode_error IS NULL").select(*(n for n, _ in SPAN_COLUMNS), day.alias("day"))
        write_batch(spans, table, batch_id, by_day=True, order_by=SPAN_ORDER)
        decoded.unpersist()

    return each_record_once(queue, checkpoint, run).trigger(availableNow=True).start()
