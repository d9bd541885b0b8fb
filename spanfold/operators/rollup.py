"""Keyed rollups over tumbling, epoch-aligned event-time windows.

One rollup is one ``groupBy(window, *dimensions).agg(...)``: Spark plans a
partial aggregate on every input partition, a single hash exchange on the
group key, and a final aggregate, so a hot service is absorbed map-side before
anything is shuffled. The same transform serves batch and streaming input.

Methods (the spec's ``aggregateMethod``):

* ``sum``, ``min``, ``max`` of the measure; sums raise on 64-bit overflow (ANSI).
* ``count``: rows per group (the spec spells it ``sum`` over the empty path).
* ``avg`` / ``rate``: ``sum div windowSeconds``, truncated toward zero. It is a
  per-second rate, not a mean.
* ``first``: the measure of the earliest-arriving row, by an explicit arrival
  order (``min_by``), never Spark's non-deterministic ``first``.

Every group also carries ``earliest_ms``, the smallest event time in it, which
becomes the row time ``timestamp`` as a UTC+8 wall clock.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanfold.functions.time import (
    WALL_CLOCK_OFFSET_SECONDS,
    ms_to_timestamp,
    truncating_div,
    wall_clock,
    window_index,
)

METHODS = ("sum", "count", "min", "max", "avg", "rate", "first")


def method_aggregate(method: str, measure: Column, window_seconds: int,
                     arrival: Column | None = None, require_measure: bool = False) -> Column:
    """The aggregate expression for one spec method over ``measure``."""
    if method == "sum":
        return F.sum(measure)
    if method == "count":
        return F.count(measure) if require_measure else F.count(F.lit(1))
    if method == "min":
        return F.min(measure)
    if method == "max":
        return F.max(measure)
    if method in ("avg", "rate"):
        return truncating_div(F.sum(measure), F.lit(window_seconds).cast("bigint"))
    if method == "first":
        if arrival is None:
            raise ValueError("method 'first' needs an explicit arrival order")
        if require_measure:
            # min_by skips rows whose ordering is null: rows without a measure never win.
            return F.min_by(measure, F.when(measure.isNotNull(), arrival))
        return F.min_by(measure, arrival)
    raise ValueError(f"unknown aggregate method {method!r}; expected one of {METHODS}")


def window_rollup(
    df: DataFrame,
    *,
    event_ms: str,
    window_seconds: int,
    dims: Sequence[str] = (),
    measure: Column | str | None = None,
    method: str = "count",
    arrival: Column | None = None,
    value_name: str = "value",
    offset_seconds: int = WALL_CLOCK_OFFSET_SECONDS,
    require_measure: bool = False,
) -> DataFrame:
    """Roll ``df`` up per dimensions and window of ``window_seconds``.

    ``event_ms`` names a bigint column of epoch milliseconds. ``measure`` is the
    bigint measure (``None`` means the constant 1 of the empty path). Returns
    ``window_start`` (timestamp), ``earliest_ms``, ``timestamp`` (wall clock),
    the dimensions, ``spans`` (rows in the group) and ``value_name``.

    With ``require_measure`` rows whose measure is null are left out, inside the
    aggregation rather than by a filter in front of it: the measure (often a
    JSON parse) is then computed once per row, and groups without a measure
    give no row.
    """
    if window_seconds <= 0:
        raise ValueError("windowSeconds must be a positive integer")
    width_ms = window_seconds * 1000
    m = F.lit(1).cast("bigint") if measure is None else (
        F.col(measure) if isinstance(measure, str) else measure)
    grouped = df.groupBy(window_index(event_ms, width_ms).alias("_window"), *[F.col(d) for d in dims])
    if require_measure and measure is not None:
        out = grouped.agg(
            F.min(F.when(m.isNotNull(), F.col(event_ms))).alias("earliest_ms"),
            F.count(m).alias("spans"),
            method_aggregate(method, m, window_seconds, arrival, True).alias(value_name),
        ).where(F.col("spans") > 0)
    else:
        out = grouped.agg(
            F.min(F.col(event_ms)).alias("earliest_ms"),
            F.count(F.lit(1)).alias("spans"),
            method_aggregate(method, m, window_seconds, arrival).alias(value_name),
        )
    return out.select(
        ms_to_timestamp(F.col("_window") * F.lit(width_ms)).alias("window_start"),
        "earliest_ms",
        wall_clock("earliest_ms", offset_seconds).alias("timestamp"),
        *dims,
        "spans",
        value_name,
    )
