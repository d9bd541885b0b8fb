"""The lateness operators against a direct evaluation of the rule, on random inputs."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from spanfold.operators import lateness
from spanfold.operators.lateness import apply_closing, with_watermark

T0 = dt.datetime(2024, 1, 1)

rows_strategy = st.lists(
    st.tuples(st.integers(0, 12),                        # arrival group
              st.one_of(st.integers(0, 60_000),          # event ms, dense
                        st.integers(0, 40_000_000))),    # sparse: spans many scan buckets
    min_size=1, max_size=40)


def brute(rows, window_ms, lateness_ms):
    late, closes, marks = [], {}, []
    for i, (a, ms) in enumerate(rows):
        earlier = [m for (b, m) in rows if b < a]
        wm = max(earlier) - lateness_ms if earlier else None
        marks.append(wm)
        end = (ms // window_ms + 1) * window_ms
        late.append(any(m >= end + lateness_ms for m in earlier))
        reach = [b for (b, m) in rows if m >= end + lateness_ms]
        closes[ms // window_ms] = min(reach) if reach else None
    return late, closes, marks


@settings(max_examples=15, deadline=None)
@given(rows_strategy, st.sampled_from([(5_000, 10_000), (60_000, 10_000), (7_000, 3_000)]))
def test_rule_matches_brute_force(spark, rows, sizes):
    window_ms, lateness_ms = sizes
    old = lateness.BUCKET_UNITS, lateness.TOP_LEVEL_ROWS
    # Small buckets and a small top level, so the scan crosses buckets and recurses.
    lateness.BUCKET_UNITS, lateness.TOP_LEVEL_ROWS = 16, 64
    try:
        data = [(i, T0 + dt.timedelta(seconds=a), ms) for i, (a, ms) in enumerate(rows)]
        df = spark.createDataFrame(data, "id long, arrival timestamp, event_ms long").repartition(3)
        judged = {r.id: (r.late, r._window, r.closed_at) for r in
                  apply_closing(df, event_ms="event_ms", arrival="arrival", window_ms=window_ms,
                                lateness_ms=lateness_ms).collect()}
        marks = {r.id: r.watermark_ms for r in
                 with_watermark(df, event_ms="event_ms", arrival="arrival", lateness_ms=lateness_ms,
                                ranges=3).collect()}
    finally:
        lateness.BUCKET_UNITS, lateness.TOP_LEVEL_ROWS = old
    late, closes, wms = brute(rows, window_ms, lateness_ms)
    for i, (a, ms) in enumerate(rows):
        got_late, window, closed_at = judged[i]
        assert got_late == late[i]
        want = closes[ms // window_ms]
        assert closed_at == (None if want is None else T0 + dt.timedelta(seconds=want))
        assert marks[i] == wms[i]
