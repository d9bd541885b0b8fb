"""Jobs over stored rollup specifications (``rollup_specs``).

``spec_validate_job`` reports which specs can run. ``multi_spec_rollup_job``
runs every valid spec over the spans of ``trace_batches`` in one plan: the
spans are pre-aggregated once per service and base unit (the greatest common
divisor of all spec windows) and every spec rolls that small table up to its
own window. The span record holds only the service and the constant count, so
each spec's dimensions and measure are functions of the service, and the
pre-aggregate is exact for sum, min, max, rate and first.
"""

from __future__ import annotations

import math
import re
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanfold.functions.json_paths import strict_long
from spanfold.functions.time import event_ms, floor_div, truncating_div, wall_clock
from spanfold.operators.flatten import RECORD_COUNT, flatten_spans, span_rows
from spanfold.operators.spec_rollup import dimension_names, record_measure, record_text
from spanfold.session import checkpoint_dir, read_table, work_dir
from spanfold.sinks.conform import conform
from spanfold.sinks.tables import order_columns
from spanfold.spec import RollupSpec, SpecError, parse_spec

VALIDATE_SCHEMA = "spec_id bigint, valid boolean, error string"
SERIES_SCHEMA = "spec_id bigint, timestamp timestamp_ntz, dims array<string>, value bigint"
#: Shard tables that a series is spread over when its spec names a cluster.
SHARDS = 4


def validate_specs(specs: DataFrame) -> DataFrame:
    """One row per spec: whether it can run and, if not, why."""

    def check(batches):
        for pdf in batches:
            errors = []
            for doc in pdf["spec_json"]:
                try:
                    parse_spec(doc)
                    errors.append(None)
                except SpecError as e:
                    errors.append(str(e))
            yield pd.DataFrame({"spec_id": pdf["spec_id"].astype("int64"),
                                "valid": [e is None for e in errors], "error": errors})

    from spanfold.session import ship_package

    ship_package(specs.sparkSession)
    return specs.select("spec_id", "spec_json").mapInPandas(check, VALIDATE_SCHEMA)


def spec_validate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each stored spec can run, with the reason when it cannot."""
    return validate_specs(read_table(spark, tables_dir, "rollup_specs"))


def valid_specs(specs: DataFrame) -> list[tuple[int, RollupSpec]]:
    """All specs are validated before any runs; returns the valid ones in id order."""
    valid = validate_specs(specs).where("valid").select("spec_id")
    docs = specs.join(valid, "spec_id", "left_semi").select("spec_id", "spec_json").orderBy("spec_id")
    return [(int(r.spec_id), parse_spec(r.spec_json)) for r in docs.toLocalIterator()]


def base_units(spans: DataFrame, unit_ms: int) -> DataFrame:
    """Spans pre-aggregated per service and base unit of ``unit_ms``.

    Keeps the span count, the earliest event time and the earliest arrival in
    each group; the arrival is (received_at, batch_id, resource, scope, span).
    """
    arrival = F.struct("received_at", "batch_id", "resource_index", "scope_index", "span_index")
    unit = truncating_div(F.col("event_ms") - F.pmod("event_ms", F.lit(unit_ms)), unit_ms)
    return (spans.groupBy("service", unit.alias("unit"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("event_ms").alias("min_ms"),
                 F.min(arrival).alias("first_arrival")))


def spec_series(units: DataFrame, spec_id: int, spec: RollupSpec, unit_ms: int) -> DataFrame:
    """One spec's series from the base-unit table; empty if any span fails a path."""
    service = F.col("service")
    dims = [record_text(f.path, service) for f in spec.dimensions]
    m = record_measure(spec.measure.path, service)
    ratio = spec.window_seconds * 1000 // unit_ms
    df = units.select("*", F.array(*dims).cast("array<string>").alias("dims"), m.alias("m"),
                      F.floor(F.col("unit") / F.lit(ratio)).cast("bigint").alias("window"))
    failed = F.col("m").isNull()
    for d in dims:
        failed = failed | d.isNull()
    method = spec.method
    if method == "sum":
        value = F.sum(F.col("m") * F.col("n"))
    elif method in ("avg", "rate"):
        value = truncating_div(F.sum(F.col("m") * F.col("n")), F.lit(spec.window_seconds).cast("bigint"))
    elif method == "min":
        value = F.min("m")
    elif method == "max":
        value = F.max("m")
    else:
        value = F.min_by("m", "first_arrival")
    series = (df.groupBy("dims", "window")
              .agg(F.min("min_ms").alias("earliest_ms"), value.alias("value"),
                   F.max(failed.cast("int")).alias("_failed")))
    # A failing span anywhere voids the spec: keep its rows only if no group failed.
    keyed = series.withColumn("spec_id", F.lit(spec_id).cast("bigint"))
    status = keyed.groupBy("spec_id").agg(F.max("_failed").alias("_any_failed")).where("_any_failed = 0")
    keyed = keyed.join(F.broadcast(status.select("spec_id")), "spec_id", "left_semi")
    return keyed.select("spec_id", wall_clock("earliest_ms").alias("timestamp"), "dims",
                        F.col("value").cast("bigint").alias("value"))


def declared_rows(series: DataFrame, spec: RollupSpec) -> DataFrame:
    """One spec's series (timestamp, dims, value) in the columns that the spec declares."""
    dims = [F.col("dims")[i].alias(n) for i, n in enumerate(dimension_names(spec))]
    return conform(series.select("timestamp", *dims, "value"), spec)


def store_series(series: DataFrame, spec: RollupSpec, path: str, shards: int = SHARDS) -> None:
    """Write one spec's series as a table of its own, with the columns and the order that the spec declares.

    If the spec names a cluster, the rows are spread over the shard tables ``<path>/_shard=1`` and on.
    """
    rows = declared_rows(series, spec)
    order = order_columns(spec.order_by, rows.columns)
    if spec.cluster:
        shard = (F.pmod(F.xxhash64(*rows.columns), F.lit(shards)) + 1).cast("int")
        rows.withColumn("_shard", shard).sortWithinPartitions("_shard", *order).write.partitionBy("_shard").parquet(path)
    else:
        (rows.sortWithinPartitions(*order) if order else rows).write.parquet(path)


def multi_spec_rollup(specs: DataFrame, spans: DataFrame, out_dir: str) -> DataFrame:
    """Run every valid spec, write each series to its own table ``<out_dir>/spec-<id>``, and return all as one."""
    runnable = valid_specs(specs)
    spark = specs.sparkSession
    if not runnable:
        return spark.createDataFrame([], SERIES_SCHEMA)
    unit_ms = reduce(math.gcd, [s.window_seconds * 1000 for _, s in runnable])
    # Every spec reads the same pre-aggregate; store it once instead of rescanning the spans.
    checkpoint_dir(spark)
    units = base_units(spans, unit_ms).checkpoint(eager=True)
    series = [spec_series(units, spec_id, spec, unit_ms) for spec_id, spec in runnable]
    target = f"{out_dir.rstrip('/')}/series"
    reduce(DataFrame.unionByName, series).write.partitionBy("spec_id").parquet(target)
    stored = spark.read.schema(SERIES_SCHEMA).parquet(target)
    for spec_id, spec in runnable:
        store_series(stored.where(F.col("spec_id") == spec_id), spec, f"{out_dir.rstrip('/')}/spec-{spec_id}")
    return stored.select("spec_id", "timestamp", "dims", "value")


def multi_spec_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid stored spec as a batch over decoded trace batches, one series each."""
    spans = span_rows(read_table(spark, tables_dir, "trace_batches"), ["batch_id", "received_at"])
    return multi_spec_rollup(read_table(spark, tables_dir, "rollup_specs"), spans,
                             work_dir(spark, "multi-spec"))


#: Keys of the wide span record, which has more to group by and to measure than the shipped one.
WIDE_RECORD = ("service", "count", "name", "kind", "duration_ns")
_WIDE_KEY = re.compile(rf"""\$(?:\.|\[\s*['"])({'|'.join(WIDE_RECORD)})(?:['"]\s*\])?""")


def wide_spans(batches: DataFrame) -> DataFrame:
    """Spans with the columns of WIDE_RECORD, ``event_ms`` and ``arrival``; unset texts are empty, unset numbers 0."""
    def number(field: str) -> Column:
        return F.coalesce(F.col(f"span.{field}").cast("bigint"), F.lit(0))

    start = number("start_time_unix_nano")
    return flatten_spans(batches, ["batch_id", "received_at"]).select(
        "service", F.lit(RECORD_COUNT).cast("bigint").alias("count"), F.coalesce("span.name", F.lit("")).alias("name"),
        number("kind").alias("kind"), (number("end_time_unix_nano") - start).alias("duration_ns"),
        event_ms(start).alias("event_ms"),
        F.struct("received_at", "batch_id", "resource_index", "scope_index", "span_index").alias("arrival"))


def wide_text(path: str) -> Column:
    """Text at ``path`` of the wide span record."""
    key = _WIDE_KEY.fullmatch(path)
    return F.col(key[1]).cast("string") if key else F.get_json_object(F.to_json(F.struct(*WIDE_RECORD)), path)


def first_measures(spans: DataFrame, specs: list[tuple[int, RollupSpec]]) -> DataFrame:
    """For each spec, the measure of the first span to arrive by its dimensions and window.

    All specs share one pass over ``spans`` and one shuffle, whose grouped rows are checkpointed. A spec that any
    span fails has no rows.
    """
    def values(spec_id: int, spec: RollupSpec) -> Column:
        path = spec.measure.path
        return F.struct(F.lit(spec_id).cast("bigint").alias("spec_id"),
                        F.array(*(wide_text(f.path) for f in spec.dimensions)).cast("array<string>").alias("dims"),
                        (strict_long(wide_text(path)) if path else F.lit(1).cast("bigint")).alias("m"),
                        floor_div("event_ms", spec.window_seconds * 1000).alias("window"))

    rows = spans.select("event_ms", "arrival", F.explode(F.array(*(values(*s) for s in specs))).alias("r"))
    failed = F.col("m").isNull() | F.exists("dims", lambda d: d.isNull())
    checkpoint_dir(spans.sparkSession)
    series = rows.select("event_ms", "arrival", "r.*").groupBy("spec_id", "dims", "window").agg(
        F.min("event_ms").alias("ms"), F.min_by("m", "arrival").alias("value"), F.max(failed).alias("failed")).checkpoint()
    void = series.where("failed").select("spec_id").distinct()
    return series.join(F.broadcast(void), "spec_id", "left_anti").select(
        "spec_id", wall_clock("ms").alias("timestamp"), "dims", "value")


def multi_spec_first_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid stored spec over the wide span record whose method is ``first``, as one series each."""
    specs = [s for s in valid_specs(read_table(spark, tables_dir, "wide_specs")) if s[1].method == "first"]
    if not specs:
        return spark.createDataFrame([], SERIES_SCHEMA)
    return first_measures(wide_spans(read_table(spark, tables_dir, "trace_batches")), specs)
