"""Aggregates over the literal inputs: six events, one five-second window size."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spanfold.operators.rollup import window_rollup

T0 = 1704067200000  # 2024-01-01 00:00:00 UTC in ms

EVENTS = [  # seq, service, ms after T0, v
    (1, "api", 1200, 7), (2, "api", 300, 3), (3, "api", 4999, 4),
    (4, "api", 5000, 9), (5, "db", 2500, -7), (6, "_unknown", 4000, 1),
]
EXPECTED = {  # (service, window) -> timestamp, count, sum, min, max, rate, first, shipped
    ("api", 0): ("08:00:00", 3, 14, 3, 7, 2, 7, 1),
    ("db", 0): ("08:00:02", 1, -7, -7, -7, -1, -7, 0),
    ("_unknown", 0): ("08:00:04", 1, 1, 1, 1, 0, 1, 0),
    ("api", 5): ("08:00:05", 1, 9, 9, 9, 1, 9, 0),
}


@pytest.fixture(scope="module")
def events(spark):
    rows = [(s, svc, T0 + off, v) for s, svc, off, v in EVENTS]
    return spark.createDataFrame(rows, "seq long, service string, event_ms long, v long").repartition(3)


@pytest.mark.parametrize("method,pos", [("count", 1), ("sum", 2), ("min", 3), ("max", 4), ("rate", 5),
                                        ("avg", 5), ("first", 6)])
def test_methods(spark, events, method, pos):
    out = window_rollup(events, event_ms="event_ms", window_seconds=5, dims=["service"], measure="v",
                        method=method, arrival=F.col("seq"))
    got = {(r.service, int((r.window_start - dt.datetime(2024, 1, 1)).total_seconds())):
           (r.timestamp.strftime("%H:%M:%S"), r.value) for r in out.collect()}
    assert got == {k: (v[0], v[pos]) for k, v in EXPECTED.items()}


def test_shipped_measure_is_two_per_span(spark, events):
    out = window_rollup(events, event_ms="event_ms", window_seconds=5, dims=["service"],
                        measure=F.lit(2).cast("bigint"), method="avg")
    got = {(r.service, r.spans): r.value for r in out.collect()}
    assert got == {("api", 3): 1, ("db", 1): 0, ("_unknown", 1): 0, ("api", 1): 0}


def test_no_dimensions(spark, events):
    out = window_rollup(events, event_ms="event_ms", window_seconds=5, dims=[], measure="v", method="sum")
    assert sorted(r.value for r in out.collect()) == [8, 9]


def test_input_order_does_not_matter(spark, events):
    a = window_rollup(events, event_ms="event_ms", window_seconds=5, dims=["service"], measure="v",
                      method="first", arrival=F.col("seq"))
    b = window_rollup(events.orderBy(F.desc("seq")).repartition(5), event_ms="event_ms", window_seconds=5,
                      dims=["service"], measure="v", method="first", arrival=F.col("seq"))
    assert sorted(a.collect()) == sorted(b.collect())


def test_sum_overflow_raises(spark):
    big = 9223372036854775807
    df = spark.createDataFrame([("a", 0, big), ("a", 1, 1)], "service string, event_ms long, v long")
    with pytest.raises(Exception):
        window_rollup(df, event_ms="event_ms", window_seconds=5, dims=["service"], measure="v",
                      method="sum").collect()


def test_zero_window_rejected(spark, events):
    with pytest.raises(ValueError):
        window_rollup(events, event_ms="event_ms", window_seconds=0, dims=[], method="count")


@pytest.mark.parametrize("method", ["sum", "min", "max", "rate", "first", "count"])
def test_rows_without_a_measure_are_left_out(spark, events, method):
    nulls = spark.createDataFrame([(7, "api", T0 + 100, None), (8, "cache", T0 + 200, None)],
                                  "seq long, service string, event_ms long, v long")
    with_nulls = events.unionByName(nulls)
    got = window_rollup(with_nulls, event_ms="event_ms", window_seconds=5, dims=["service"], measure="v",
                        method=method, arrival=F.col("seq"), require_measure=True)
    want = window_rollup(events, event_ms="event_ms", window_seconds=5, dims=["service"], measure="v",
                         method=method, arrival=F.col("seq"))
    assert sorted(got.collect()) == sorted(want.collect())
