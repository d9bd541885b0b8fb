"""Bind rollup results to the spec's declared output columns, by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanfold.operators.spec_rollup import dimension_names
from spanfold.spec import RollupSpec, SpecError, parse_spec


def conform(result: DataFrame, spec: RollupSpec) -> DataFrame:
    """Order a result as time, dimensions, aggregate and cast each to its declared column."""
    positional = ["timestamp", *dimension_names(spec), "value"]
    if len(positional) != len(spec.db_fields):
        raise SpecError(f"{len(positional)} result columns for {len(spec.db_fields)} declared columns")
    return result.select(*[F.col(src).cast(db.spark_type).alias(db.name)
                           for src, db in zip(positional, spec.db_fields)])


def column_plan(spec_id: int, spec: RollupSpec) -> list[tuple]:
    """Rows of (spec_id, position, column, role, spark_type, nullable) for one spec."""
    n = len(spec.db_fields)
    rows = []
    for i, db in enumerate(spec.db_fields, start=1):
        role = "time" if i == 1 else ("aggregate" if i == n else "dimension")
        rows.append((spec_id, i, db.name, role, db.spark_type, db.nullable))
    return rows


CONFORM_SCHEMA = ("spec_id bigint, position int, column string, role string, "
                  "spark_type string, nullable boolean")


def conform_output(specs: DataFrame) -> DataFrame:
    """Declared output columns of every valid spec in a ``(spec_id, spec_json)`` table."""
    import pandas as pd

    def plan(batches):
        for pdf in batches:
            rows = []
            for sid, doc in zip(pdf["spec_id"], pdf["spec_json"]):
                try:
                    rows.extend(column_plan(int(sid), parse_spec(doc)))
                except SpecError:
                    continue
            yield pd.DataFrame(rows, columns=["spec_id", "position", "column", "role",
                                              "spark_type", "nullable"])

    from spanfold.session import ship_package

    ship_package(specs.sparkSession)
    return specs.select("spec_id", "spec_json").mapInPandas(plan, CONFORM_SCHEMA)


def conform_output_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared result columns of each valid stored spec, in time/dimension/aggregate order."""
    from spanfold.session import read_table

    return conform_output(read_table(spark, tables_dir, "rollup_specs"))
