"""The running watermark and the spans it drops, against the rule applied span by span."""

import datetime as dt
import random

from spanfold.streaming.span_lateness import late_spans, span_watermarks
from spanfold.streaming.span_rollup import run_until_caught_up

SCHEMA = "trace_id string, span_id string, service_name string, start_time_unix_nano bigint, ingested_at timestamp"


def test_watermark_carries_over_restarts(spark, tmp_path):
    rng, start = random.Random(4), dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    steps = [sorted(rng.choices(range(a, a + 40), k=30)) for a in (0, 40)]
    spans = [[(f"{i}", f"{n}", None, (s * 1000 + rng.randint(-60_000, 3000)) * 1_000_000, start + dt.timedelta(seconds=s))
              for n, s in enumerate(step)] for i, step in enumerate(steps)]
    for i, rows in enumerate(spans):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/in/{i}")
        for job, name in ((span_watermarks, "marks"), (late_spans, "late")):
            stream = spark.readStream.schema(SCHEMA).parquet(f"{tmp_path}/in/*")
            run_until_caught_up(job(stream, checkpoint=f"{tmp_path}/ckpt-{name}", table=f"seen_{name}", location=f"{tmp_path}/{name}"))
    every = [r for rows in spans for r in rows]
    want, late = {}, set()
    for trace, span, _, ns, at in every:
        earlier = [o[3] // 1_000_000 for o in every if o[4] < at]
        want[trace, span] = max(earlier) - 10_000 if earlier else None
        if earlier and want[trace, span] >= (ns // 5_000_000_000 + 1) * 5000:
            late.add((trace, span))
    assert {(r.trace_id, r.span_id): r.watermark_ms for r in spark.table("seen_marks").collect()} == want
    assert {(r.trace_id, r.span_id) for r in spark.table("seen_late").collect()} == late
    assert late
