"""The streaming rollup on a file queue: one file per arrival step."""

import datetime as dt
import os
import tempfile

import pytest

from spanfold.streaming import batch_tables
from spanfold.streaming import queue as q
from spanfold.streaming.span_rollup import SpanRollupStream, run_until_caught_up
from spanfold.session import unique_name
from tests.test_traces_unit import encode

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
T0_NS = 1704067200000 * 1_000_000
# (arrival step, ms after T0, spans): steps 3 and 4 arrive after window 0-5 has closed.
STEPS = [(0, 1000, 1), (0, 14999, 2), (1, 2000, 4), (2, 15000, 8), (3, 3000, 16), (4, 4000, 32), (5, 60000, 1)]
EXPECTED = {("k", "2024-01-01 08:00:01", 2), ("k", "2024-01-01 08:00:14", 0), ("k", "2024-01-01 08:00:15", 3)}


def write_step(spark, queue_dir, step, offset_start, bad=False):
    rows, off = [], offset_start
    for s, ms, n in STEPS:
        if s != step:
            continue
        payload = encode([([("service.name", "k")], [[T0_NS + ms * 1_000_000] * n])])
        ts = T0 + dt.timedelta(minutes=step)
        rows.append((0, off, "trace-ingest", ts, None, payload))
        rows.append((0, off, "trace-ingest", ts, None, payload))  # a redelivered copy
        off += 1
    if bad:
        rows.append((0, off, "trace-ingest", T0 + dt.timedelta(minutes=step), None, b"\xff\x01"))
        off += 1
    spark.createDataFrame(rows, q.QUEUE_SCHEMA).coalesce(1).write.parquet(f"{queue_dir}/step{step}")
    return off


def job_in(spark, base):
    return SpanRollupStream(spark=spark, checkpoint=f"{base}/ckpt", table=unique_name("t"),
                            table_location=f"{base}/table", quarantine_table=unique_name("q"),
                            quarantine_location=f"{base}/quarantine")


def run(spark, job, base):
    stream = q.file_queue(spark, f"{base}/queue/*/*.parquet", checkpoint=job.checkpoint, files_per_batch=1)
    run_until_caught_up(job.start(stream))


def results(job):
    return {(r.service, str(r.timestamp), r["count"]) for r in job.results().collect()}


def test_stream_emits_closed_windows_once(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    off = 0
    for step in range(6):
        off = write_step(spark, f"{base}/queue", step, off, bad=(step == 2))
    job = job_in(spark, base)
    run(spark, job, base)
    assert results(job) == EXPECTED
    assert job.results().count() == 3
    bad = job.quarantine().collect()
    assert [(r.kafka_offset, r.reason) for r in bad] == [(4, "undecodable")]


def test_restart_and_replay_keep_rows_once(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    off = 0
    for step in range(3):
        off = write_step(spark, f"{base}/queue", step, off)
    job = job_in(spark, base)
    run(spark, job, base)

    class Crashing(SpanRollupStream):
        crashed = False

        def _emit(self, closed, batch_id):
            super()._emit(closed, batch_id)
            if not Crashing.crashed:
                Crashing.crashed = True
                raise RuntimeError("made-up crash after the batch's rows were written")

    for step in range(3, 6):
        off = write_step(spark, f"{base}/queue", step, off)
    crashing = Crashing(**{k: getattr(job, k) for k in job.__dataclass_fields__})
    with pytest.raises(Exception):
        run(spark, crashing, base)
    run(spark, crashing, base)
    assert results(crashing) == EXPECTED
    assert crashing.results().count() == 3


def test_latest_offsets_skip_existing_records(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    off = write_step(spark, f"{base}/queue", 0, 0)
    job = job_in(spark, base)
    stream = q.file_queue(spark, f"{base}/queue/*/*.parquet", checkpoint=job.checkpoint, starting="latest",
                          files_per_batch=1)
    run_until_caught_up(job.start(stream))
    for step in range(1, 6):
        off = write_step(spark, f"{base}/queue", step, off)
    stream = q.file_queue(spark, f"{base}/queue/*/*.parquet", checkpoint=job.checkpoint, starting="latest",
                          files_per_batch=1)
    run_until_caught_up(job.start(stream))
    # Without step 0, window 0-5 holds 4 spans and closes at step 2; 10-15 has no spans.
    assert results(job) == {("k", "2024-01-01 08:00:02", 1), ("k", "2024-01-01 08:00:15", 3)}
    assert os.path.isdir(f"{base}/ckpt/start_offsets")


@pytest.mark.parametrize("method,path", [("sum", ""), ("first", "$.count"), ("max", "")])
def test_any_spec_streams_as_its_batch_form(spark, method, path):
    from spanfold.plans.messages import closed_window_series
    from spanfold.spec import parse_spec
    from tests.compare import spark_rows

    spec = parse_spec({
        "fields": [{"path": path, "alias": "v", "type": "aggregating", "aggregateMethod": method}],
        "dbFields": [{"field": "ts", "type": "DateTime"}, {"field": "v", "type": "Int64"}],
        "windowSeconds": 10, "db": {"orderBy": ["-toUnixTimestamp(ts)"]}})
    base = tempfile.mkdtemp(prefix="stream-")
    off = 0
    for step in range(6):
        off = write_step(spark, f"{base}/queue", step, off)
    job = SpanRollupStream(spark=spark, checkpoint=f"{base}/ckpt", table=unique_name("t"),
                           table_location=f"{base}/table", quarantine_table=unique_name("q"),
                           quarantine_location=f"{base}/quarantine", spec=spec)
    run(spark, job, base)
    records = spark.read.parquet(f"{base}/queue/*/*.parquet")
    want = spark_rows(closed_window_series(spark, records, spec))
    assert sum(want.values()) > 0
    assert spark_rows(job.results()) == want


def _queue_rows(spark, appended):
    return spark.createDataFrame([(p, o, "t", t, None, bytearray(b"x")) for p, o, t in appended],
                                 "kafka_partition int, kafka_offset long, topic string, t string, msg_key binary, "
                                 "value binary").selectExpr("kafka_partition", "kafka_offset", "topic",
                                                            "timestamp(t) kafka_timestamp", "msg_key", "value")


def test_records_of_a_lagging_partition_are_delivered_once(spark, tmp_path):
    """Partition 1 is half an hour behind; a copy is redelivered after a restart."""
    batches = [[(0, 1, "2024-03-04 10:00:00"), (0, 2, "2024-03-04 10:30:00")],
               [(1, 1, "2024-03-04 10:00:00"), (0, 2, "2024-03-04 10:30:00"), (1, 2, "2024-03-04 10:01:00")],
               [(1, 2, "2024-03-04 10:01:00"), (1, 3, "2024-03-04 10:02:00"), (0, 3, "2024-03-04 11:00:00")]]
    for i, rows in enumerate(batches):
        _queue_rows(spark, rows).coalesce(1).write.parquet(f"{tmp_path}/queue/{i}")
        stream = q.file_queue(spark, f"{tmp_path}/queue/*", checkpoint=f"{tmp_path}/ckpt", files_per_batch=1)
        run_until_caught_up(q.store_positions(stream, checkpoint=f"{tmp_path}/ckpt", table="lagging", location=f"{tmp_path}/out"))
    got = sorted((r[0], r[1]) for r in spark.table("lagging").select("kafka_partition", "kafka_offset").collect())
    assert got == [(0, 1), (0, 2), (0, 3), (1, 1), (1, 2), (1, 3)]
    held = q.UnreadRecords(f"{tmp_path}/ckpt").state.before(spark, 99)
    assert sorted((r.kafka_partition, r.first_offset, r.last_offset) for r in held.collect()) == [(0, 1, 3), (1, 1, 3)]


def test_offsets_join_to_ranges_across_stretches(spark, monkeypatch):
    monkeypatch.setattr(q, "STRETCH", 4)
    read = [(0, 0, 9), (0, 3, 5), (0, 10, 10), (0, 12, 12), (0, 13, 30), (1, 11, 11), (1, 11, 11)]
    rows = spark.createDataFrame([("t", *r) for r in read], "topic string, kafka_partition int, first_offset long, last_offset long")
    got = sorted((r.kafka_partition, r.first_offset, r.last_offset) for r in q.offset_ranges(rows).collect())
    assert got == [(0, 0, 10), (0, 12, 30), (1, 11, 11)]


def test_unread_records_are_found_without_shuffling_payloads(spark, tmp_path):
    unread = q.UnreadRecords(str(tmp_path))
    first = _queue_rows(spark, [(0, i, "2024-03-04 10:00:00") for i in range(5)])
    unread.remember(first, 0)
    batch = _queue_rows(spark, [(0, i, "2024-03-04 10:00:00") for i in (3, 5, 5, 6)])
    found = unread.of(batch, 1)
    assert sorted(r.kafka_offset for r in found.collect()) == [5, 6]
    plan = found._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges
    assert not any("value" in line for line in exchanges)


def test_payloads_stay_in_place_however_large_the_batch(spark, tmp_path, capsys):
    """Spark broadcasts nothing by itself here, as with a batch whose size it cannot tell to be small."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        unread = q.UnreadRecords(str(tmp_path))
        unread.remember(_queue_rows(spark, [(0, i, "2024-03-04 10:00:00") for i in range(5)]), 0)
        found = unread.of(_queue_rows(spark, [(0, i, "2024-03-04 10:00:00") for i in (3, 5, 5, 6)]), 1)
        found.explain("formatted")
        assert sorted(r.kafka_offset for r in found.collect()) == [5, 6]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    shuffles = [step for step in capsys.readouterr().out.split("\n\n") if ") Exchange\n" in step]
    assert shuffles
    assert not any("value#" in step for step in shuffles)


def test_batch_table_reopens_and_expires(spark, tmp_path):
    columns, location = (("timestamp", "timestamp_ntz"), ("service", "string"), ("count", "bigint")), f"{tmp_path}/t"
    batch_tables.ensure_batch_table(spark, "first_open", location, columns, by_day=True)
    rows = spark.sql("SELECT CAST(d AS timestamp_ntz) timestamp, 's' service, 1L count FROM VALUES ('2024-03-01 10:00:00'), "
                     "('2024-03-02 10:00:00'), ('2024-03-02 20:00:00'), ('2024-03-05 10:00:00') AS t(d)")
    batch_tables.write_batch(rows, "first_open", 0, by_day=True, order_by=["service", "timestamp desc"])
    batch_tables.write_batch(rows, "first_open", 0, by_day=True, order_by=["service", "timestamp desc"])
    batch_tables.ensure_batch_table(spark, "reopened", location, columns, by_day=True)
    assert spark.table("first_open").count() == spark.table("reopened").count() == 4
    batch_tables.upkeep(spark, "reopened", ["service"], as_of="2024-03-09 10:00:00", ttl_days=7)
    batch_tables.write_batch(rows, "reopened", 0, by_day=True, order_by=["service"])  # a replay brings nothing back
    batch_tables.ensure_batch_table(spark, "after_upkeep", location, columns, by_day=True)
    for name in ("reopened", "after_upkeep"):
        assert [str(r[0]) for r in spark.table(name).select("timestamp").orderBy("timestamp").collect()] == [
            "2024-03-02 20:00:00", "2024-03-05 10:00:00"]


def test_upkeep_between_two_runs_compacts_and_keeps_rows(spark, tmp_path):
    base, off = str(tmp_path), 0
    job = job_in(spark, base)
    job.log_table, job.log_location = unique_name("log"), f"{base}/log"
    for steps in (range(3), range(3, 6)):
        for step in steps:
            off = write_step(spark, f"{base}/queue", step, off)
        run(spark, job, base)
        job.upkeep()
    assert results(job) == EXPECTED
    assert job.results().count() == 3
    assert len(job.results().inputFiles()) == 1
    assert job.upkeep() == []
    lines = sorted(r.line for r in spark.table(job.log_table).select("line").collect())
    assert lines == [f'{{"service":"k","count":2}}, time: 2024-01-01 00:00:{t}, count: {n}'
                     for t, n in (("01", 10), ("14", 4), ("15", 16))]
