"""The lateness rule on the literal step inputs: one key, sum, five-second windows, ten-second bound."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spanfold.operators.lateness import apply_closing, with_watermark

T0 = dt.datetime(2024, 1, 1)
T0_MS = 1704067200000
STEPS = [  # arrival step, ms after T0, v
    (0, 1000, 1), (0, 14999, 2), (1, 2000, 4), (2, 15000, 8), (3, 3000, 16), (4, 4000, 32), (5, 60000, 0),
]


def rows(spark):
    data = [(T0 + dt.timedelta(minutes=step), T0_MS + ms, v) for step, ms, v in STEPS]
    return spark.createDataFrame(data, "arrival timestamp, event_ms long, v long")


def test_emitted_windows(spark):
    judged = apply_closing(rows(spark), event_ms="event_ms", arrival="arrival", window_ms=5000, lateness_ms=10000)
    kept = judged.where(~F.col("late") & F.col("closed_at").isNotNull())
    got = {(r._window * 5000 - T0_MS) // 1000: r.s for r in kept.groupBy("_window").agg(F.sum("v").alias("s")).collect()}
    assert got == {0: 5, 10: 2, 15: 8}
    dropped = sorted(r.v for r in judged.where("late").collect())
    assert dropped == [16, 32]
    still_open = judged.where(F.col("closed_at").isNull()).select("v").collect()
    assert [r.v for r in still_open] == [0]


def test_watermark_per_row(spark):
    out = with_watermark(rows(spark), event_ms="event_ms", arrival="arrival", lateness_ms=10000, ranges=3)
    got = sorted((r.arrival, r.v, r.watermark_ms) for r in out.collect())
    marks = {v: (None if wm is None else wm - T0_MS) for _, v, wm in got}
    assert marks == {1: None, 2: None, 4: 4999, 8: 4999, 16: 5000, 32: 5000, 0: 5000}


@pytest.mark.parametrize("arrivals", [1000, 300_000])
def test_many_arrival_times_are_not_held_by_every_task(spark, arrivals):
    df = spark.range(arrivals).select(F.timestamp_millis("id").alias("arrival"), F.col("id").alias("event_ms"))
    out = with_watermark(df, event_ms="event_ms", arrival="arrival")
    assert out.where("watermark_ms = event_ms - 10001").count() == arrivals - 1
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = with_watermark(df, event_ms="event_ms", arrival="arrival")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert ("BroadcastHashJoin [arrival" in plan) == (arrivals == 1000)
