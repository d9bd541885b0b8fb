"""Partial aggregates that can be folded again: the unit of pre-aggregation and stream state.

Rows are reduced early (per record, event-time unit and group) to one partial
row holding everything any spec method needs; partials of the same group merge
exactly, in any order and any number of steps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spanfold.functions.time import truncating_div

PARTIAL_COLUMNS = ("n", "sum_v", "min_v", "max_v", "first_v", "first_at", "min_ms", "max_ms")


def partial_aggregates(measure: Column, order: Column | None, event_ms: Column) -> list[Column]:
    """Row-level aggregates: count, sum/min/max of the measure, the measure of the
    earliest row by ``order``, and the event-time bounds.

    Only the ``first`` method needs an order. Without one every aggregate is a number, so
    rows are aggregated by hash and not sorted.
    """
    order = F.lit(None).cast("bigint") if order is None else order
    return [
        F.count(F.lit(1)).alias("n"),
        F.sum(measure).alias("sum_v"),
        F.min(measure).alias("min_v"),
        F.max(measure).alias("max_v"),
        F.min_by(measure, order).alias("first_v"),
        F.min(order).alias("first_at"),
        F.min(event_ms).alias("min_ms"),
        F.max(event_ms).alias("max_ms"),
    ]


def merged_partials() -> list[Column]:
    """Fold partial rows of one group."""
    return [
        F.sum("n").alias("n"),
        F.sum("sum_v").alias("sum_v"),
        F.min("min_v").alias("min_v"),
        F.max("max_v").alias("max_v"),
        F.min_by("first_v", "first_at").alias("first_v"),
        F.min("first_at").alias("first_at"),
        F.min("min_ms").alias("min_ms"),
        F.max("max_ms").alias("max_ms"),
    ]


def identical_copies() -> list[Column]:
    """Collapse partial rows of identical copies of one record (not a fold: copies count once)."""
    return [
        F.max("n").alias("n"),
        F.max("sum_v").alias("sum_v"),
        F.min("min_v").alias("min_v"),
        F.max("max_v").alias("max_v"),
        F.min_by("first_v", "first_at").alias("first_v"),
        F.min("first_at").alias("first_at"),
        F.min("min_ms").alias("min_ms"),
        F.max("max_ms").alias("max_ms"),
    ]


def method_value(method: str, window_seconds: int) -> Column:
    """The result value of a spec method from folded partials."""
    if method == "sum":
        return F.col("sum_v")
    if method in ("avg", "rate"):
        return truncating_div(F.col("sum_v"), F.lit(window_seconds).cast("bigint"))
    if method == "min":
        return F.col("min_v")
    if method == "max":
        return F.col("max_v")
    if method == "first":
        return F.col("first_v")
    if method == "count":
        return F.col("n")
    raise ValueError(f"unknown aggregate method {method!r}")
