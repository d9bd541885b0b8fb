"""Spans of a queue stored one by one, over two runs of the stream."""

import datetime as dt

from spanfold.session import unique_name, work_dir
from spanfold.sources.otlp import traces_data_class
from spanfold.streaming import queue as q
from spanfold.streaming.span_rollup import run_until_caught_up
from spanfold.streaming.span_store import store_spans

APPENDED = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)
EVENING = 1709654400_000_000_000  # 2024-03-05 16:00 UTC, the start of the next wall-clock day


def payload() -> bytes:
    """Two equal spans with attributes of every kind, and a bare one of another resource."""
    traces = traces_data_class()()
    resource = traces.resource_spans.add()
    resource.resource.attributes.add(key="service.name").value.string_value = "shop"
    spans = resource.scope_spans.add().spans
    for _ in range(2):
        span = spans.add(trace_id=b"\xab\x01", span_id=b"\x02", parent_span_id=b"\x03", name="pay", kind=2,
                         start_time_unix_nano=EVENING, end_time_unix_nano=EVENING + 5)
        span.status.code = 2
        span.attributes.add(key="n").value.int_value = 7
        span.attributes.add(key="n").value.bool_value = False
        span.attributes.add(key="list").value.array_value.values.add().int_value = 1
        span.attributes.add(key="none")
    traces.resource_spans.add().scope_spans.add().spans.add()
    return traces.SerializeToString()


def test_spans_are_stored_once_with_all_their_values(spark):
    base, table, bad = work_dir(spark, "span-store"), unique_name("spans"), unique_name("bad")
    good = (0, 1, "traces", APPENDED, None, payload())
    later = APPENDED + dt.timedelta(days=9)
    for run, rows in enumerate(([good, good, (0, 2, "traces", APPENDED, None, None)],
                                [good, (0, 3, "traces", later, None, b"\xff"), (0, 4, "traces", later, None, b"")])):
        spark.createDataFrame(rows, q.QUEUE_SCHEMA).coalesce(1).write.parquet(f"{base}/queue/{run}")
        stream = q.file_queue(spark, f"{base}/queue/*/*.parquet", checkpoint=f"{base}/checkpoint")
        run_until_caught_up(store_spans(stream, checkpoint=f"{base}/checkpoint", table=table, location=f"{base}/spans",
                                        quarantine_table=bad, quarantine_location=f"{base}/bad"))
    found = [r.asDict(recursive=True) for r in spark.table(table).orderBy("resource_index", "span_index").collect()]
    assert [(r["kafka_offset"], r["resource_index"], r["scope_index"], r["span_index"]) for r in found] == [
        (1, 0, 0, 0), (1, 0, 0, 1), (1, 1, 0, 0)]
    none = dict.fromkeys(("string_value", "bool_value", "int_value", "double_value"))
    full = {"trace_id": "ab01", "span_id": "02", "parent_span_id": "03", "name": "pay", "kind": 2, "service": "shop",
            "start_time_unix_nano": EVENING, "end_time_unix_nano": EVENING + 5, "status_code": 2, "day": dt.date(2024, 3, 6),
            "attributes": [{"key": "n", "value": none | {"int_value": 7}}, {"key": "n", "value": none | {"bool_value": False}},
                           {"key": "list", "value": none}, {"key": "none", "value": none}]}
    bare = {"trace_id": "", "span_id": "", "parent_span_id": None, "name": "", "kind": 0, "service": "_unknown",
            "start_time_unix_nano": 0, "end_time_unix_nano": 0, "status_code": 0, "day": dt.date(1970, 1, 1), "attributes": []}
    assert [{k: r[k] for k in full} for r in found] == [full, full, bare]
    assert {(r.kafka_offset, r.reason) for r in spark.table(bad).collect()} == {(2, "null"), (3, "undecodable")}
