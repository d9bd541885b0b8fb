"""Run a :class:`~spanfold.spec.RollupSpec` over span records.

A span record is ``{"service": S, "count": 2}``, held as typed columns
(``service`` string, ``count`` bigint) rather than JSON text. Spec paths are
resolved once, while the plan is built: ``$.service`` reads the column,
``$.count`` the constant, and the empty measure path is the constant 1. Any
other path is evaluated by ``get_json_object`` on the record's JSON text.

A dimension is the value as text (a number as written, so ``$.count`` is
``"2"``). A measure must be an integer or a string of sign and digits.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanfold.functions.json_paths import strict_long
from spanfold.operators.flatten import RECORD_COUNT, span_record_json
from spanfold.operators.rollup import window_rollup
from spanfold.spec import RollupSpec

_SERVICE = re.compile(r"""^\$(\.service|\[\s*['"]service['"]\s*\])$""")
_COUNT = re.compile(r"""^\$(\.count|\[\s*['"]count['"]\s*\])$""")


def record_text(path: str, service: Column) -> Column:
    """Text at ``path`` of the span record with this service."""
    if _SERVICE.match(path):
        return service
    if _COUNT.match(path):
        return F.lit(str(RECORD_COUNT))
    return F.get_json_object(span_record_json(service), path)


def record_measure(path: str, service: Column) -> Column:
    """The strict 64-bit measure at ``path`` of the span record; ``""`` is 1."""
    if path == "":
        return F.lit(1).cast("bigint")
    if _COUNT.match(path):
        return F.lit(RECORD_COUNT).cast("bigint")
    return strict_long(record_text(path, service))


def dimension_names(spec: RollupSpec) -> list[str]:
    return [f"dim{i}" for i in range(len(spec.dimensions))]


def spec_rollup(spans: DataFrame, spec: RollupSpec, *, arrival: Column | None = None,
                strict: bool = True) -> DataFrame:
    """Roll span records up by the spec.

    ``spans`` has ``service`` and ``event_ms``. Returns ``timestamp``, one column
    per dimension (``dim0``...), ``value`` and ``spans``. With ``strict`` a span
    whose path cannot be read fails the job, as the service does.
    """
    service = F.col("service")
    dims = dimension_names(spec)
    cols = [record_text(f.path, service).alias(n) for f, n in zip(spec.dimensions, dims)]
    measure = record_measure(spec.measure.path, service).alias("_v")
    df = spans.select("*", *cols, measure)
    if strict:
        bad = F.col("_v").isNull()
        for n in dims:
            bad = bad | F.col(n).isNull()
        df = df.withColumn("_v", F.when(~bad, F.col("_v")).otherwise(
            F.raise_error(F.lit("a spec path cannot be read from a span record"))))
    out = window_rollup(df, event_ms="event_ms", window_seconds=spec.window_seconds, dims=dims,
                        measure="_v", method=spec.method, arrival=arrival)
    return out.select("timestamp", *dims, "value", "spans", "earliest_ms")
