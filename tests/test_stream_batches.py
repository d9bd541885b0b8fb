"""What the streaming jobs keep of a micro-batch while they work on it."""

import pytest
from pyspark.sql import functions as F

from spanfold.operators.partials import partial_aggregates
from spanfold.streaming import span_lateness, span_rollup
from spanfold.streaming.batch_state import BatchState
from spanfold.streaming.closed_windows import ClosedWindowRollup
from spanfold.streaming.span_rollup import run_until_caught_up

SPANS = ("trace_id string, span_id string, service_name string, start_time_unix_nano bigint, attributes string, "
         "ingested_at timestamp")


def kept_columns(spark, path, start, monkeypatch) -> set[str]:
    """Columns of the batches that the stream made by ``start`` persists."""
    spark.sql("SELECT '1' AS trace_id, '2' AS span_id, 'a' AS service_name, 1000000000 AS start_time_unix_nano, "
              "'{\"payload.bytes\": 3}' AS attributes, TIMESTAMP'2024-03-04' AS ingested_at").write.parquet(f"{path}/in")
    kept = set()
    frame = type(spark.range(1))
    persist = frame.persist

    def noted(df, *level):
        kept.update(df.columns)
        return persist(df, *level)

    monkeypatch.setattr(frame, "persist", noted)
    run_until_caught_up(start(spark.readStream.schema(SPANS).parquet(f"{path}/in")))
    return kept


@pytest.mark.parametrize("job", ["span_watermarks", "late_spans"])
def test_lateness_keeps_only_columns_asked_for(spark, tmp_path, monkeypatch, job):
    kept = kept_columns(spark, tmp_path, lambda stream: getattr(span_lateness, job)(
        stream, checkpoint=f"{tmp_path}/ckpt", table=f"kept_{job}", location=f"{tmp_path}/out"), monkeypatch)
    assert "event_ms" in kept and "attributes" not in kept


@pytest.mark.parametrize("job", ["span_events_stream_rollup", "span_events_window_closes"])
def test_span_streams_keep_no_json(spark, tmp_path, monkeypatch, job):
    kept = kept_columns(spark, tmp_path, lambda stream: getattr(span_rollup, job)(
        spark, stream, checkpoint=f"{tmp_path}/ckpt", table=f"kept_{job}", table_location=f"{tmp_path}/out"), monkeypatch)
    assert "event_ms" in kept and "attributes" not in kept


def test_handlers_share_a_persisted_batch(spark, tmp_path):
    batch = spark.range(3).select(F.lit("a").alias("service"), F.current_timestamp().alias("at"), F.col("id").alias("ms")).groupBy(
        "service", "at").agg(*partial_aggregates(F.lit(1).cast("bigint"), None, F.col("ms"))).persist()
    for seconds in (5, 60):
        ClosedWindowRollup(state_dir=f"{tmp_path}/{seconds}", window_ms=seconds * 1000, dims=["service"], arrival="at",
                           prepare=lambda rows, _: rows, emit=lambda closed, _: closed.count())(batch, 0)
        assert batch.storageLevel.useMemory
    batch.unpersist()


def test_closed_windows_are_planned_from_stored_files(spark, tmp_path):
    """The plans of a batch's last steps don't hold those of its first ones."""
    rows = spark.range(40).select(F.lit("a").alias("service"), F.timestamp_seconds("id").alias("at"), (F.col("id") * 1000).alias("ms"))
    emitted = []
    ClosedWindowRollup(
        state_dir=f"{tmp_path}/state", window_ms=5000, dims=["service"], arrival="at", emit=lambda closed, _: emitted.append(closed),
        prepare=lambda batch, _: batch.groupBy("service", "at").agg(
            *partial_aggregates(F.lit(1).cast("bigint"), None, F.col("ms"))))(rows, 0)
    assert sorted((r._window, r.n) for r in emitted[0].collect()) == [(w, 5) for w in range(5)]
    plan = emitted[0]._jdf.queryExecution().executedPlan().toString()
    assert "InMemoryTableScan" not in plan and "Exchange" not in plan


def test_state_is_left_for_a_replay_after_an_empty_batch(spark, tmp_path):
    state = BatchState(f"{tmp_path}/state")
    for batch_id in (0, 2):  # batch 1 had no rows
        stored = state.store(spark.range(1).select(F.lit(batch_id).alias("b")), batch_id)
        assert stored.first()["b"] == batch_id
    assert BatchState(f"{tmp_path}/state").before(spark, 2).first()["b"] == 0
