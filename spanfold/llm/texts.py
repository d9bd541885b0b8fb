"""Shared pieces of the corpus operators: Arrow-batched text functions and word splitting.

Operators read only the columns they are told to (an id and a text), under names of their own, so
that further columns of the input never clash with theirs. Texts travel as UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from spanfold.session import checkpoint_dir, ship_package

#: Texts are handed on in groups of about this many bytes, so that no step holds a whole Arrow batch at once.
GROUP_BYTES = 2_000_000
#: Spark's setting to remove a query's shuffle files when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_UPPER = bytes(range(0x41, 0x5B))
_SPACED = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_WORDS = bytes.maketrans(_UPPER + _SPACED, _UPPER.lower() + b" " * len(_SPACED))
#: Byte translation of A-Z to lower case.
LOWER_CASE = bytes.maketrans(_UPPER, _UPPER.lower())


def alnum_words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of non-ASCII characters, with A-Z in lower case."""
    return text.translate(_WORDS).split() if text else []


def spaced_words(text: bytes | None, lower: bool = False) -> list[bytes]:
    """Runs of characters other than ASCII white space, with A-Z in lower case if asked for."""
    return (text.translate(LOWER_CASE) if lower else text).split() if text else []


def checkpointed(df: DataFrame) -> DataFrame:
    """df, written once to the cluster's shared checkpoint folder and read from there.

    The shuffle files behind it are removed as soon as it is written, so they don't add up with later ones.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return df.select("*").checkpoint()  # a query of its own, made under the setting
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def text_groups(texts: list[bytes | None]) -> Iterator[list[bytes | None]]:
    """texts in order, in groups of about GROUP_BYTES."""
    for start, end in _groups(texts):
        yield texts[start:end]


def _groups(texts: list[bytes | None]) -> Iterator[tuple[int, int]]:
    start, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text or b"")
        if held >= GROUP_BYTES:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def map_texts(docs: DataFrame, key: Column, text: Column, fields: Iterable[StructField],
              open_task: Callable[[], Callable[[list[bytes | None]], list[Any]]]) -> DataFrame:
    """One row for each row of docs: ``key`` unchanged, then ``fields`` made from its text.

    ``open_task`` runs once per task; what it returns takes a list of texts (UTF-8 bytes or None) and
    gives one list of values per field.
    """
    ship_package(docs.sparkSession)
    data = docs.select(key.alias("key"), text.cast("binary").alias("text"))
    fields = list(fields)
    schema = StructType([data.schema["key"], *fields])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in fields]
        work = open_task()
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, end in _groups(texts):
                made = work(texts[start:end])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start),
                     *(pa.array(values, kind) for values, kind in zip(made, types, strict=True))],
                    names=["key", *(f.name for f in fields)])

    return data.mapInArrow(run, schema)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")
