"""Which paths the spans' JSON records have, to choose dimensions and measures for a new specification."""

from __future__ import annotations

import json
import re
from json.decoder import scanstring

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from spanfold.functions.json_paths import strict_long
from spanfold.session import read_table, ship_package

_BETWEEN = re.compile(r"[ \t\r\n:,]*")


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


# Numbers keep their text, so that they may have any length.
_JSON = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=_no_constant)


def _members(text: str, at: int) -> tuple[dict, int]:
    """The object at ``text[at]``, valid JSON, with its values as texts or inner objects, and the place after it."""
    found, at = {}, _BETWEEN.match(text, at + 1).end()
    while text[at] != "}":
        key, at = scanstring(text, at + 1)
        at = _BETWEEN.match(text, at).end()
        if text[at] == "{":
            found[key], end = _members(text, at)
        else:
            value, end = _JSON.raw_decode(text, at)
            found[key] = value if value is None or isinstance(value, str) else text[at:end]
        at = _BETWEEN.match(text, end).end()
    return found, at + 1


def _encodable(text: str) -> str:
    return text.encode("utf-8", "replace").decode()


def record_values(record: str | None) -> list[dict]:
    """Each path of a record that leads to a string, number, boolean or list, with the value's text as written.

    Objects are entered, lists are not, and null counts as absent. Of a repeated key the last value counts.
    Anything but a valid JSON object has no paths, nor has one nested deeper than the interpreter can follow.
    """
    try:
        members = None if record is None else _JSON.decode(record)
        if not isinstance(members, dict):
            return []
        if "[" in record:  # lists are read again, for their text
            members = _members(record, record.index("{"))[0]
        todo = [([], members)]
    except (ValueError, RecursionError):
        return []
    values = []
    while todo:
        above, members = todo.pop()
        for key, value in members.items():
            path = [*above, _encodable(key)]
            if isinstance(value, dict):
                todo.append((path, value))
            elif value is not None:
                text = str(value).lower() if isinstance(value, bool) else _encodable(value)
                values.append({"path": path, "value": text})
    return values


@F.pandas_udf(ArrayType(StructType().add("path", ArrayType(StringType())).add("value", StringType())))
def _record_values(records: pd.Series) -> pd.Series:
    return records.map(record_values)


def record_path_catalog(spans: DataFrame, record: str = "attributes") -> DataFrame:
    """One row per path: the spans that have it, those whose value is a measure, and its number of different values.

    Equal values are counted together first, so that a path of every span is spread over many tasks, and what is
    left of it to count is one number for each task.
    """
    ship_package(spans.sparkSession)
    values = spans.select(F.inline(_record_values(record)))
    by_value = values.groupBy("path", "value").agg(F.count("*").alias("n"))
    measured = F.when(strict_long(F.col("value")).isNotNull(), F.col("n")).otherwise(0)
    return by_value.groupBy("path").agg(F.sum("n").alias("spans"), F.sum(measured).alias("measures"),
                                        F.count("*").alias("distinct_values"))


def record_path_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The paths in the records of the span export."""
    return record_path_catalog(read_table(spark, tables_dir, "span_events"))


RECORD_PATH_CATALOG_SQL = """
WITH RECURSIVE found AS (
  SELECT CAST([] AS VARCHAR[]) AS path, CAST(attributes AS JSON) AS value FROM span_events
  WHERE json_valid(attributes) AND json_type(attributes) = 'OBJECT'
  UNION ALL
  SELECT list_append(f.path, e.key), e.value FROM found f, json_each(f.value) e WHERE json_type(f.value) = 'OBJECT')
SELECT path, count(*) AS spans,
       count(*) FILTER (regexp_full_match(value ->> '$', '[+-]?[0-9]+') AND TRY_CAST(value ->> '$' AS BIGINT) IS NOT NULL)
         AS measures,
       count(DISTINCT value ->> '$') AS distinct_values
FROM found WHERE json_type(value) NOT IN ('OBJECT', 'NULL') GROUP BY path"""
