"""Decode OTLP ``TracesData`` protobuf payloads into flat span rows, or into nested trace rows.

Spark has no built-in protobuf reader here, so payloads are decoded on the
executors, in Arrow batches, with the protobuf runtime and a message
description of the public OTLP trace schema (declared below; no generated code
or ``protoc`` is needed). :func:`decode_spans` gives one row per span with only the fields
asked for; jobs over the queue use it. :func:`decode_payloads` gives the nested shape of a
decoded trace batch.

Every field of the trace schema is declared, so the parser checks the whole
payload: a truncated or corrupt payload, a broken nested message or a string
that is not UTF-8 all make the record undecodable. Unknown fields are allowed.
An empty payload is a valid ``TracesData`` with no spans.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spanfold.operators.flatten import SERVICE_KEY, UNKNOWN_SERVICE

# Public OTLP field numbers (opentelemetry/proto common/v1, resource/v1, trace/v1).
# Each entry: (name, number, type, label, message type name or None).
_T = {
    "double": 1, "int64": 3, "uint64": 4, "int32": 5, "fixed64": 6, "fixed32": 7, "bool": 8,
    "string": 9, "message": 11, "bytes": 12, "uint32": 13, "enum": 14,
}
_OPT, _REP = 1, 3
_SCHEMA = {
    "AnyValue": [("string_value", 1, "string", _OPT, None), ("bool_value", 2, "bool", _OPT, None),
                 ("int_value", 3, "int64", _OPT, None), ("double_value", 4, "double", _OPT, None),
                 ("array_value", 5, "message", _OPT, "ArrayValue"),
                 ("kvlist_value", 6, "message", _OPT, "KeyValueList"),
                 ("bytes_value", 7, "bytes", _OPT, None)],
    "ArrayValue": [("values", 1, "message", _REP, "AnyValue")],
    "KeyValueList": [("values", 1, "message", _REP, "KeyValue")],
    "KeyValue": [("key", 1, "string", _OPT, None), ("value", 2, "message", _OPT, "AnyValue")],
    "InstrumentationScope": [("name", 1, "string", _OPT, None), ("version", 2, "string", _OPT, None),
                             ("attributes", 3, "message", _REP, "KeyValue"),
                             ("dropped_attributes_count", 4, "uint32", _OPT, None)],
    "Resource": [("attributes", 1, "message", _REP, "KeyValue"),
                 ("dropped_attributes_count", 2, "uint32", _OPT, None)],
    "TracesData": [("resource_spans", 1, "message", _REP, "ResourceSpans")],
    "ResourceSpans": [("resource", 1, "message", _OPT, "Resource"),
                      ("scope_spans", 2, "message", _REP, "ScopeSpans"),
                      ("schema_url", 3, "string", _OPT, None)],
    "ScopeSpans": [("scope", 1, "message", _OPT, "InstrumentationScope"),
                   ("spans", 2, "message", _REP, "Span"), ("schema_url", 3, "string", _OPT, None)],
    "Span": [("trace_id", 1, "bytes", _OPT, None), ("span_id", 2, "bytes", _OPT, None),
             ("trace_state", 3, "string", _OPT, None), ("parent_span_id", 4, "bytes", _OPT, None),
             ("name", 5, "string", _OPT, None), ("kind", 6, "int32", _OPT, None),
             ("start_time_unix_nano", 7, "fixed64", _OPT, None),
             ("end_time_unix_nano", 8, "fixed64", _OPT, None),
             ("attributes", 9, "message", _REP, "KeyValue"),
             ("dropped_attributes_count", 10, "uint32", _OPT, None),
             ("events", 11, "message", _REP, "Event"), ("dropped_events_count", 12, "uint32", _OPT, None),
             ("links", 13, "message", _REP, "Link"), ("dropped_links_count", 14, "uint32", _OPT, None),
             ("status", 15, "message", _OPT, "Status"), ("flags", 16, "fixed32", _OPT, None)],
    "Event": [("time_unix_nano", 1, "fixed64", _OPT, None), ("name", 2, "string", _OPT, None),
              ("attributes", 3, "message", _REP, "KeyValue"),
              ("dropped_attributes_count", 4, "uint32", _OPT, None)],
    "Link": [("trace_id", 1, "bytes", _OPT, None), ("span_id", 2, "bytes", _OPT, None),
             ("trace_state", 3, "string", _OPT, None), ("attributes", 4, "message", _REP, "KeyValue"),
             ("dropped_attributes_count", 5, "uint32", _OPT, None), ("flags", 6, "fixed32", _OPT, None)],
    "Status": [("message", 2, "string", _OPT, None), ("code", 3, "int32", _OPT, None)],
}
_PACKAGE = "spanfold.otlp"
_ONEOF = {"AnyValue": "value"}

_TRACES_DATA = None


def traces_data_class():
    """The message class for ``TracesData`` (built once per process)."""
    global _TRACES_DATA
    if _TRACES_DATA is not None:
        return _TRACES_DATA
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    fdp = descriptor_pb2.FileDescriptorProto(name="spanfold_otlp_trace.proto", package=_PACKAGE,
                                             syntax="proto3")
    for msg_name, fields in _SCHEMA.items():
        m = fdp.message_type.add(name=msg_name)
        if msg_name in _ONEOF:
            m.oneof_decl.add(name=_ONEOF[msg_name])
        for fname, number, ftype, label, type_name in fields:
            f = m.field.add(name=fname, number=number, type=_T[ftype], label=label)
            if type_name:
                f.type_name = f".{_PACKAGE}.{type_name}"
            if msg_name in _ONEOF:
                f.oneof_index = 0
    pool = descriptor_pool.DescriptorPool()
    pool.Add(fdp)
    desc = pool.FindMessageTypeByName(f"{_PACKAGE}.TracesData")
    _TRACES_DATA = message_factory.GetMessageClass(desc)
    return _TRACES_DATA


# The nested shape produced, as in a decoded trace batch.
_KV = pa.struct([("key", pa.string()),
                 ("value", pa.struct([("string_value", pa.string()), ("bool_value", pa.bool_()),
                                      ("int_value", pa.int64()), ("double_value", pa.float64())]))])
_SPAN = pa.struct([("trace_id", pa.string()), ("span_id", pa.string()), ("parent_span_id", pa.string()),
                   ("name", pa.string()), ("kind", pa.int32()), ("start_time_unix_nano", pa.int64()),
                   ("end_time_unix_nano", pa.int64()), ("status_code", pa.int32())])
RESOURCE_SPANS = pa.list_(pa.struct([
    ("resource", pa.struct([("attributes", pa.list_(_KV))])),
    ("scope_spans", pa.list_(pa.struct([("scope", pa.struct([("name", pa.string()), ("version", pa.string())])),
                                        ("spans", pa.list_(_SPAN))]))),
]))
RESOURCE_SPANS_DDL = (
    "array<struct<resource: struct<attributes: array<struct<key: string, value: struct<string_value: string, "
    "bool_value: boolean, int_value: bigint, double_value: double>>>>, scope_spans: array<struct<scope: "
    "struct<name: string, version: string>, spans: array<struct<trace_id: string, span_id: string, "
    "parent_span_id: string, name: string, kind: int, start_time_unix_nano: bigint, end_time_unix_nano: "
    "bigint, status_code: int>>>>>>")

NULL_VALUE = "null"
UNDECODABLE = "undecodable"


def _any_value(v):
    kind = v.WhichOneof("value")
    return {
        "string_value": v.string_value if kind == "string_value" else None,
        "bool_value": v.bool_value if kind == "bool_value" else None,
        "int_value": v.int_value if kind == "int_value" else None,
        "double_value": v.double_value if kind == "double_value" else None,
    }


def _to_signed64(x: int) -> int:
    return x - (1 << 64) if x >= (1 << 63) else x


def _traces_to_rows(msg) -> list:
    out = []
    for rs in msg.resource_spans:
        resource = None
        if rs.HasField("resource"):
            resource = {"attributes": [{"key": kv.key, "value": _any_value(kv.value) if kv.HasField("value")
                                        else None} for kv in rs.resource.attributes]}
        scopes = []
        for ss in rs.scope_spans:
            scope = {"name": ss.scope.name, "version": ss.scope.version} if ss.HasField("scope") else None
            spans = [{
                "trace_id": sp.trace_id.hex(), "span_id": sp.span_id.hex(),
                "parent_span_id": sp.parent_span_id.hex() or None, "name": sp.name, "kind": sp.kind,
                "start_time_unix_nano": _to_signed64(sp.start_time_unix_nano),
                "end_time_unix_nano": _to_signed64(sp.end_time_unix_nano),
                "status_code": sp.status.code if sp.HasField("status") else 0,
            } for sp in ss.spans]
            scopes.append({"scope": scope, "spans": spans})
        out.append({"resource": resource, "scope_spans": scopes})
    return out


def decode_one(payload: bytes | None):
    """``(status, resource_spans)`` for one payload: status is None when decoded."""
    if payload is None:
        return NULL_VALUE, None
    cls = traces_data_class()
    msg = cls()
    try:
        msg.ParseFromString(payload)
    except Exception:
        return UNDECODABLE, None
    return None, _traces_to_rows(msg)


#: What :func:`decode_spans` can give of a span: Arrow type, Spark type, and how it is read.
_ATTRIBUTES_DDL = ("array<struct<key: string, value: struct<string_value: string, bool_value: boolean, int_value: bigint, "
                   "double_value: double>>>")
SPAN_FIELDS = {
    "trace_id": (pa.string(), "string", lambda sp: sp.trace_id.hex()),
    "span_id": (pa.string(), "string", lambda sp: sp.span_id.hex()),
    "parent_span_id": (pa.string(), "string", lambda sp: sp.parent_span_id.hex() or None),
    "name": (pa.string(), "string", lambda sp: sp.name),
    "kind": (pa.int32(), "int", lambda sp: sp.kind),
    "start_time_unix_nano": (pa.int64(), "bigint", lambda sp: _to_signed64(sp.start_time_unix_nano)),
    "end_time_unix_nano": (pa.int64(), "bigint", lambda sp: _to_signed64(sp.end_time_unix_nano)),
    "status_code": (pa.int32(), "int", lambda sp: sp.status.code),
    "attributes": (pa.list_(_KV), _ATTRIBUTES_DDL,
                   lambda sp: [{"key": kv.key, "value": _any_value(kv.value)} for kv in sp.attributes]),
}
PLACES = ("resource_index", "scope_index", "span_index")
#: Spans that a task holds in Python before it hands them on, or those of one payload if it has more.
BATCH_SPANS = 50_000


def _service(resource_spans) -> str:
    """The service that the last ``service.name`` attribute of a resource names."""
    named = [kv.value for kv in resource_spans.resource.attributes if kv.key == SERVICE_KEY]
    return named[-1].string_value if named else UNKNOWN_SERVICE


def _span_batches(value_col: str, keep: list[str], fields: Sequence[str]):
    names = [*PLACES, "service", *fields, "payload", "decode_error"]
    types = [pa.int32()] * len(PLACES) + [pa.string()] + [SPAN_FIELDS[f][0] for f in fields] + [pa.binary(), pa.string()]
    readers = [SPAN_FIELDS[f][2] for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        message = traces_data_class()
        for batch in batches:
            record: list[int] = []
            columns: list[list] = [[] for _ in names]

            def filled() -> pa.RecordBatch:
                kept = [batch.column(k).take(pa.array(record, pa.int64())) for k in keep]
                values = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
                return pa.RecordBatch.from_arrays([*kept, *values], names=[*keep, *names])

            def add(i: int, *values) -> None:
                record.append(i)
                for column, value in zip(columns, values, strict=True):
                    column.append(value)

            blank = [None] * (len(names) - 2)
            for i, value in enumerate(batch.column(value_col)):
                payload = value.as_py()
                if payload is None:
                    add(i, *blank, None, NULL_VALUE)
                    continue
                try:
                    traces = message.FromString(payload)
                except Exception:
                    add(i, *blank, payload, UNDECODABLE)
                    continue
                for r, resource in enumerate(traces.resource_spans):
                    service = _service(resource)
                    for s, scope in enumerate(resource.scope_spans):
                        for n, span in enumerate(scope.spans):
                            add(i, r, s, n, service, *(read(span) for read in readers), None, None)
                if len(record) >= BATCH_SPANS:
                    yield filled()
                    record, columns = [], [[] for _ in names]
            yield filled()

    return run


def _schema(df: DataFrame, keep: list[str], added: str) -> str:
    return ", ".join([f"{StructType([df.schema[c]]).toDDL()}" for c in keep] + [added])


def decode_spans(df: DataFrame, fields: Sequence[str], value_col: str = "value") -> DataFrame:
    """One row per span of each payload: its place in the payload, ``service`` and the ``fields`` asked for.

    A null or undecodable payload gives one row with ``decode_error`` and ``payload``, and null for the rest;
    a payload without spans gives none. The other columns of ``df`` are repeated in each row.
    """
    df = _on_all_cores(df)
    keep = [c for c in df.columns if c != value_col]
    added = ", ".join([*(f"{p} int" for p in PLACES), "service string", *(f"{f} {SPAN_FIELDS[f][1]}" for f in fields),
                       "payload binary", "decode_error string"])
    return df.mapInArrow(_span_batches(value_col, keep, fields), _schema(df, keep, added))


def undecodable_payloads(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Only the rows whose payload is null or undecodable, with ``payload`` and ``decode_error`` in place of the value."""
    df = _on_all_cores(df)
    keep = [c for c in df.columns if c != value_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        message = traces_data_class()

        def error(payload: bytes | None) -> str | None:
            if payload is None:
                return NULL_VALUE
            try:
                message.FromString(payload)
            except Exception:
                return UNDECODABLE
            return None

        for batch in batches:
            errors = pa.array([error(v.as_py()) for v in batch.column(value_col)], pa.string())
            columns = [*(batch.column(k) for k in keep), batch.column(value_col).cast(pa.binary()), errors]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, "payload", "decode_error"]).filter(errors.is_valid())

    return df.mapInArrow(run, _schema(df, keep, "payload binary, decode_error string"))


def _decode_batches(value_col: str, keep: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            statuses, nested, kept_payloads = [], [], []
            for payload in batch.column(value_col).to_pylist():
                s, rows = decode_one(payload)
                statuses.append(s)
                nested.append(rows)
                kept_payloads.append(payload if s is not None else None)
            cols = [batch.column(k) for k in keep]
            cols += [pa.array(kept_payloads, pa.binary()), pa.array(statuses, pa.string()),
                     pa.array(nested, RESOURCE_SPANS)]
            yield pa.RecordBatch.from_arrays(cols, names=[*keep, "payload", "decode_error", "resource_spans"])
    return run


def _on_all_cores(df: DataFrame) -> DataFrame:
    """Spread rows that are held in few files, as decoding is CPU-bound; large inputs are not moved."""
    from spanfold.session import ship_package

    ship_package(df.sparkSession)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if not df.isStreaming and df.rdd.getNumPartitions() < cores else df


def decode_payloads(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Decode each payload. Replaces ``value`` with ``payload`` (kept only for records
    that failed), ``decode_error`` (null, ``null`` or ``undecodable``) and
    ``resource_spans`` (null unless decoded). Works on batch and streaming input."""
    df = _on_all_cores(df)
    keep = [c for c in df.columns if c != value_col]
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name != value_col]
    schema = ", ".join([*fields, "payload binary", "decode_error string",
                        f"resource_spans {RESOURCE_SPANS_DDL}"])
    return df.mapInArrow(_decode_batches(value_col, keep), schema)


def decoded(df: DataFrame) -> DataFrame:
    """Only the records that decoded."""
    return df.where(F.col("decode_error").isNull())


def quarantined(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Records whose payload is null or undecodable, with the reason; the payload is kept."""
    return df.where(F.col("decode_error").isNotNull())
