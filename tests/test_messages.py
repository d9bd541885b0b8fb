"""Queue jobs against a brute-force evaluation in plain Python."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from spanfold.plans import messages
from spanfold.sources.otlp import decode_one
from tests.compare import spark_rows


def _records(tables):
    t = pq.read_table(f"{tables}/span_messages.parquet").to_pylist()
    seen, out = set(), []
    for r in t:
        key = (r["topic"], r["kafka_partition"], r["kafka_offset"])
        if key not in seen:
            seen.add(key)
            out.append(r)
    return out


def _service(resource):
    if resource is None:
        return "_unknown"
    names = [a for a in resource["attributes"] if a["key"] == "service.name"]
    if not names:
        return "_unknown"
    v = names[-1]["value"]
    return v["string_value"] if v and v["string_value"] is not None else ""


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_backfill_and_quarantine(spark, request, which):
    import datetime as dt

    tables = request.getfixturevalue(which)
    groups = defaultdict(lambda: [0, None])
    bad = {}
    for r in _records(tables):
        status, rows = decode_one(r["value"])
        if status is not None:
            bad[(r["topic"], r["kafka_partition"], r["kafka_offset"])] = status
            continue
        for res in rows:
            svc = _service(res["resource"])
            for scope in res["scope_spans"]:
                for span in scope["spans"]:
                    ms = int(span["start_time_unix_nano"] / 1) // 1_000_000
                    g = groups[(svc, ms // 5000)]
                    g[0] += 1
                    g[1] = ms if g[1] is None else min(g[1], ms)
    want = {(dt.datetime(1970, 1, 1) + dt.timedelta(seconds=mn // 1000 + 8 * 3600), svc, (2 * n) // 5)
            for (svc, _), (n, mn) in groups.items()}
    got = spark_rows(messages.span_rollup_backfill_job(spark, tables))
    assert sum(got.values()) == len(want)
    assert set(got) == want
    q = messages.decode_quarantine_job(spark, tables).collect()
    assert {(r.topic, r.kafka_partition, r.kafka_offset): r.reason for r in q} == bad
    assert all((r.payload is None) == (r.reason == "null") for r in q)


def test_otlp_decode_counts(spark, sf001):
    want = {}
    for r in _records(sf001):
        status, rows = decode_one(r["value"])
        n = None if rows is None else sum(len(s["spans"]) for res in rows for s in res["scope_spans"])
        want[(r["topic"], r["kafka_partition"], r["kafka_offset"])] = (status, n)
    got = {(r.topic, r.kafka_partition, r.kafka_offset): (r.decode_error, r.spans)
           for r in messages.otlp_decode_job(spark, sf001).collect()}
    assert got == want


def test_repaired_table_holds_every_span_of_closed_windows(spark, sf0001):
    """After the repair, closed windows are as in a backfill without a lateness limit."""
    from spanfold.plans import messages
    from spanfold.session import read_table, unique_name, work_dir
    from spanfold.sinks import tables
    from tests.compare import spark_rows

    spec = messages.shipped_spec()
    judged = messages.judged_partials(spark, read_table(spark, sf0001, "span_messages"), spec)
    name = unique_name("t")
    tables.ensure_table(spark, name, work_dir(spark, "t"))
    tables.append(messages.kept_series(judged, spec), name)
    repairs = messages.late_repairs(judged).checkpoint()
    assert repairs.count() > 0
    every = judged.where("closed_at IS NOT NULL").groupBy("dim0", "_window").agg(*messages.merged_partials())
    want = spark_rows(messages.spec_series(every, spec))
    for _ in range(2):
        messages.repair_late_windows(repairs, name)
        assert spark_rows(spark.table(name).drop("day")) == want
