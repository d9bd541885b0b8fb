"""Append results to a relational table over JDBC.

Spark's JDBC writer creates the table from the declared columns when it is
absent (``createTableColumnTypes``), writes each partition over one connection
in batches of ``batchsize`` rows, and fails the job on any database error.
Rows are appended, never updated or merged; a streaming job that restarts
after a crash may repeat the rows of its last batch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

# Declared result column types and the JDBC column types they are created with.
JDBC_TYPES = {
    "string": "VARCHAR(1024)",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "smallint": "SMALLINT",
    "tinyint": "SMALLINT",
    "double": "DOUBLE",
    "float": "REAL",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def create_column_types(columns: Sequence[tuple[str, str]]) -> str:
    return ", ".join(f"{name} {JDBC_TYPES[t]}" for name, t in columns)


def jdbc_append(df: DataFrame, url: str, table: str, columns: Sequence[tuple[str, str]],
                properties: Mapping[str, str] | None = None, batch_size: int = 10_000) -> None:
    """Append ``df`` (already in declared column order) to ``table``; create it if absent."""
    writer = (df.select(*[n for n, _ in columns]).write.format("jdbc").mode("append")
              .option("url", url).option("dbtable", table).option("batchsize", batch_size)
              .option("createTableColumnTypes", create_column_types(columns)))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def jdbc_batch_sink(url: str, table: str, columns: Sequence[tuple[str, str]],
                    properties: Mapping[str, str] | None = None,
                    batch_size: int = 10_000) -> Callable[[DataFrame, int], None]:
    """An emit callback for the streaming job: each micro-batch's rows in one JDBC append."""

    def emit(rows: DataFrame, batch_id: int) -> None:
        jdbc_append(rows, url, table, columns, properties, batch_size)

    return emit
