"""Trace batches -> one row per span, and the span record.

A decoded trace batch nests ``resource_spans[r].scope_spans[s].spans[i]``.
Flattening is three ``posexplode`` calls (not the outer form), so an empty or
null level yields no rows for its branch, while repeated spans each keep a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanfold.functions.time import event_ms

UNKNOWN_SERVICE = "_unknown"
SERVICE_KEY = "service.name"
# The span record carries the constant count 2 for every span.
RECORD_COUNT = 2


def resource_service(resource: Column) -> Column:
    """``service.name`` of a resource: the last matching attribute wins.

    No match, or a null resource, gives ``_unknown``; a match whose value is not
    a string gives ``""``. Keys compare exactly; the value is kept unchanged.
    """
    matches = F.filter(resource.getField("attributes"), lambda a: a.getField("key") == F.lit(SERVICE_KEY))
    last = F.try_element_at(matches, F.lit(-1))
    return (F.when(resource.isNull() | last.isNull(), F.lit(UNKNOWN_SERVICE))
            .otherwise(F.coalesce(last.getField("value").getField("string_value"), F.lit(""))))


def explode_resources(df: DataFrame, keep: list[str], column: str = "resource_spans") -> DataFrame:
    """One row per element of the ``resource_spans`` array, with its position."""
    return df.select(*keep, F.posexplode(column).alias("resource_index", "_rs"))


def resources_with_service(df: DataFrame, keep: list[str], column: str = "resource_spans") -> DataFrame:
    """One row per resource: ``resource_index`` and its resolved ``service``."""
    rs = explode_resources(df, keep, column)
    return rs.select(*keep, "resource_index", resource_service(F.col("_rs.resource")).alias("service"))


def flatten_spans(df: DataFrame, keep: list[str], column: str = "resource_spans",
                  with_service: bool = True) -> DataFrame:
    """One row per span: positions ``resource_index, scope_index, span_index`` and ``span``.

    With ``with_service`` the resource's service is resolved once per resource,
    before the spans are generated.
    """
    rs = explode_resources(df, keep, column)
    extra = [resource_service(F.col("_rs.resource")).alias("service")] if with_service else []
    svc = ["service"] if with_service else []
    ss = rs.select(*keep, "resource_index", *extra,
                   F.posexplode("_rs.scope_spans").alias("scope_index", "_ss"))
    return ss.select(*keep, "resource_index", *svc, "scope_index",
                     F.posexplode("_ss.spans").alias("span_index", "span"))


def span_rows(df: DataFrame, keep: list[str], column: str = "resource_spans") -> DataFrame:
    """Spans with ``service`` and ``event_ms``: the input of every span rollup."""
    spans = flatten_spans(df, keep, column)
    return spans.select(*keep, "resource_index", "scope_index", "span_index", "service",
                        event_ms(F.col("span.start_time_unix_nano")).alias("event_ms"))


def span_record_json(service: Column) -> Column:
    """The span record ``{"service":S,"count":2}`` as compact JSON text."""
    return F.to_json(F.struct(service.alias("service"), F.lit(RECORD_COUNT).cast("bigint").alias("count")))
