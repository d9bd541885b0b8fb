"""Health of services over a queue read in two runs of the stream."""

import datetime as dt
import random

from spanfold.session import unique_name, work_dir
from spanfold.sources.otlp import traces_data_class
from spanfold.streaming import queue as q
from spanfold.streaming.service_health import service_health
from spanfold.streaming.span_rollup import run_until_caught_up

MINUTE = 60_000_000_000
NOON = 1709640000_000_000_000  # 2024-03-05 12:00 UTC
APPENDED = dt.datetime(2024, 3, 5, 12, tzinfo=dt.timezone.utc)


def payload(service, spans) -> bytes:
    """Spans of one service, each given by its start, duration and status code."""
    traces = traces_data_class()()
    resource = traces.resource_spans.add()
    resource.resource.attributes.add(key="service.name").value.string_value = service
    scope = resource.scope_spans.add()
    for start, duration, status in spans:
        scope.spans.add(start_time_unix_nano=start, end_time_unix_nano=start + duration).status.code = status
    return traces.SerializeToString()


def test_windows_give_counts_and_percentiles_once(spark):
    many = list(range(20_000))
    random.Random(3).shuffle(many)
    queued = [
        [payload("shop", [(NOON + 1_000_000, d, 2 if d < 30 else 1) for d in many[:12_000]]), b"\xff", None,
         payload("till", [(NOON + 2_000_000_000, -5, 0), (NOON, 40, 2)])],
        # The window is still open when the stream is stopped; the last span closes it.
        [payload("shop", [(NOON + 30_000_000_000, d, 2 if d < 30 else 0) for d in many[12_000:]]),
         payload("till", [(NOON + MINUTE + 10_000_000_000, 1, 0)]), payload("till", [(NOON + 5, 99, 2)])]]
    base, table, offset = work_dir(spark, "health"), unique_name("health"), 0
    for run, payloads in enumerate(queued):
        rows = []
        for value in payloads:
            rows += [(0, offset, "traces", APPENDED + dt.timedelta(seconds=offset), None, value)] * 2  # delivered twice
            offset += 1
        spark.createDataFrame(rows, q.QUEUE_SCHEMA).coalesce(1).write.parquet(f"{base}/queue/{run}")
        stream = q.file_queue(spark, f"{base}/queue/*/*.parquet", checkpoint=f"{base}/checkpoint")
        run_until_caught_up(service_health(stream, checkpoint=f"{base}/checkpoint", table=table, location=f"{base}/out"))
    shop, till = spark.table(table).orderBy("service").collect()
    assert (till.timestamp, till.spans, till.errors) == (dt.datetime(2024, 3, 5, 20), 2, 1)
    assert (till.p50_ns, till.p95_ns, till.p99_ns) == (-5, 40, 40)
    assert (shop.timestamp, shop.spans, shop.errors) == (dt.datetime(2024, 3, 5, 20), 20_000, 30)
    for value, share in ((shop.p50_ns, 0.5), (shop.p95_ns, 0.95), (shop.p99_ns, 0.99)):
        assert abs(value / 20_000 - share) < 0.01
