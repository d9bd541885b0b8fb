"""The rollup job specification.

A spec is a JSON document:

* ``fields``: each with ``path`` (JSONPath into the span record; ``""`` is the
  constant 1), ``alias``, ``type`` (``grouping`` or ``aggregating``; other types
  are ignored) and, for the measure, ``aggregateMethod``.
* ``windowSeconds``: tumbling window size, also the divisor of ``avg``/``rate``.
* ``dbFields``: declared output columns in order: time, dimensions, aggregate.
* ``db``: ``table``, ``cluster`` (shards), ``ttl`` in days, ``orderBy``.

:func:`parse_spec` returns a :class:`RollupSpec` or raises :class:`SpecError`
with the reason the spec cannot run.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field

from spanfold.functions.json_paths import is_supported_path, normalize_path

METHODS = ("sum", "avg", "rate", "min", "max", "first")

# Declared column types the result table accepts, and their Spark types.
DB_TYPES = {
    "String": "string",
    "Int8": "tinyint",
    "Int16": "smallint",
    "Int32": "int",
    "Int64": "bigint",
    "Float32": "float",
    "Float64": "double",
    "Date": "date",
    "DateTime": "timestamp_ntz",
}

_IDENT = r"[A-Za-z_][A-Za-z0-9_]*"
_ORDER_ENTRY = re.compile(rf"^\s*(?:{_IDENT}|-toUnixTimestamp\(\s*{_IDENT}\s*\))\s*$")


class SpecError(ValueError):
    """A spec that cannot run."""


@dataclass(frozen=True)
class Field:
    path: str
    alias: str | None
    type: str
    method: str | None = None


@dataclass(frozen=True)
class DbField:
    name: str
    declared: str
    spark_type: str
    nullable: bool


@dataclass(frozen=True)
class RollupSpec:
    dimensions: tuple[Field, ...]
    measure: Field
    window_seconds: int
    db_fields: tuple[DbField, ...]
    table: str | None = None
    cluster: str | None = None
    ttl_days: int | None = None
    order_by: tuple[str, ...] = field(default_factory=tuple)

    @property
    def method(self) -> str:
        return self.measure.method or ""


def declared_type(declared: str) -> tuple[str, bool]:
    """Map a declared column type to ``(spark_type, nullable)``; raise on others.

    ``LowCardinality(X)`` maps as ``X``; ``Nullable(X)`` maps as ``X``, nullable.
    """
    t = declared.strip() if isinstance(declared, str) else None
    if t is None:
        raise SpecError(f"column type {declared!r} is not a string")
    nullable = False
    wrappers = 0
    while True:
        m = re.fullmatch(r"(LowCardinality|Nullable)\((.*)\)", t)
        if not m:
            break
        wrappers += 1
        if wrappers > 2:
            raise SpecError(f"unsupported column type {declared!r}")
        if m.group(1) == "Nullable":
            nullable = True
        t = m.group(2).strip()
    if t not in DB_TYPES:
        raise SpecError(f"unsupported column type {declared!r}")
    return DB_TYPES[t], nullable


def _check_path(path, what: str) -> str:
    if path is None:
        path = ""
    if not isinstance(path, str):
        raise SpecError(f"{what} path is not a string")
    if not is_supported_path(path):
        raise SpecError(f"{what} path {path!r} uses a form that is not supported")
    return normalize_path(path)


def parse_spec(doc: str | dict) -> RollupSpec:
    """Validate a spec document and return it in typed form."""
    if isinstance(doc, str):
        try:
            obj = json.loads(doc)
        except (ValueError, TypeError) as e:
            raise SpecError(f"spec is not valid JSON: {e}") from None
    else:
        obj = doc
    if not isinstance(obj, dict):
        raise SpecError("spec is not a JSON object")

    fields = obj.get("fields")
    if not isinstance(fields, list):
        raise SpecError("fields is missing")
    dims: list[Field] = []
    measure: Field | None = None
    for f in fields:
        if not isinstance(f, dict):
            continue
        ftype = f.get("type")
        if ftype == "grouping":
            path = f.get("path")
            if path is None or (isinstance(path, str) and path.strip() == ""):
                raise SpecError("a grouping path is empty")
            dims.append(Field(_check_path(path, "grouping"), f.get("alias"), "grouping"))
        elif ftype == "aggregating":
            measure = Field(f.get("path", ""), f.get("alias"), "aggregating", f.get("aggregateMethod"))
    if measure is None:
        raise SpecError("no field has type 'aggregating'")
    if measure.method not in METHODS:
        raise SpecError(f"aggregateMethod {measure.method!r} is not one of {', '.join(METHODS)}")
    measure = Field(_check_path(measure.path, "aggregating"), measure.alias, "aggregating", measure.method)

    window = obj.get("windowSeconds")
    if isinstance(window, bool) or not isinstance(window, int) or window <= 0:
        raise SpecError(f"windowSeconds {window!r} is not a positive integer")

    db_fields = obj.get("dbFields")
    if not isinstance(db_fields, list):
        raise SpecError("dbFields is missing")
    expected = 1 + len(dims) + 1
    if len(db_fields) != expected:
        raise SpecError(f"dbFields has {len(db_fields)} columns, expected {expected}")
    typed = []
    for d in db_fields:
        if not isinstance(d, dict) or not isinstance(d.get("field"), str) or not d.get("field"):
            raise SpecError("a dbFields entry has no field name")
        spark_type, nullable = declared_type(d.get("type"))
        typed.append(DbField(d["field"], d.get("type"), spark_type, nullable))

    db = obj.get("db") or {}
    if not isinstance(db, dict):
        raise SpecError("db is not an object")
    order_by = db.get("orderBy") or []
    if not isinstance(order_by, list):
        raise SpecError("orderBy is not a list")
    for entry in order_by:
        if not isinstance(entry, str) or not _ORDER_ENTRY.match(entry):
            raise SpecError(f"orderBy entry {entry!r} is not a column or -toUnixTimestamp(column)")
    ttl = db.get("ttl")
    if ttl is not None and (isinstance(ttl, bool) or not isinstance(ttl, int) or ttl < 0):
        raise SpecError(f"ttl {ttl!r} is not a whole number of days")
    cluster = db.get("cluster")
    return RollupSpec(
        dimensions=tuple(dims),
        measure=measure,
        window_seconds=window,
        db_fields=tuple(typed),
        table=db.get("table"),
        cluster=cluster if cluster else None,
        ttl_days=ttl,
        order_by=tuple(s.strip() for s in order_by),
    )


def validate(doc: str | dict) -> str | None:
    """None when the spec can run, else the reason it cannot."""
    try:
        parse_spec(doc)
    except SpecError as e:
        return str(e)
    return None


# The spec the service ships with: per-service avg of the constant count field
# over five-second windows, stored with seven-day retention, newest first per service.
SHIPPED_SPEC = {
    "fields": [
        {"path": "$.service", "alias": "service", "type": "grouping"},
        {"path": "$.count", "alias": "count", "type": "aggregating", "aggregateMethod": "avg"},
    ],
    "dbFields": [
        {"field": "timestamp", "type": "DateTime"},
        {"field": "service", "type": "LowCardinality(String)"},
        {"field": "count", "type": "Int64"},
    ],
    "db": {"table": "aggregate", "ttl": 7, "orderBy": ["service", "-toUnixTimestamp(timestamp)"]},
    "windowSeconds": 5,
}


def shipped_spec() -> RollupSpec:
    return parse_spec(SHIPPED_SPEC)
