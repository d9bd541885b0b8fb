import copy
import json

import pytest

from spanfold.sinks.conform import column_plan
from spanfold.spec import SHIPPED_SPEC, SpecError, parse_spec, validate


def variant(**changes):
    spec = copy.deepcopy(SHIPPED_SPEC)
    for path, value in changes.items():
        spec[path] = value
    return spec


def test_shipped_spec():
    s = parse_spec(SHIPPED_SPEC)
    assert s.method == "avg" and s.window_seconds == 5 and s.ttl_days == 7
    assert [d.path for d in s.dimensions] == ["$.service"]
    assert column_plan(1, s) == [(1, 1, "timestamp", "time", "timestamp_ntz", False),
                                 (1, 2, "service", "dimension", "string", False),
                                 (1, 3, "count", "aggregate", "bigint", False)]


@pytest.mark.parametrize("spec", [
    "not json {", "[]", {"windowSeconds": 5},
    variant(fields=[{"path": "$.service", "type": "grouping"}]),
    variant(fields=[{"path": "$.service", "type": "grouping"},
                    {"path": "$.count", "type": "aggregating", "aggregateMethod": "median"}]),
    variant(fields=[{"path": "", "type": "grouping"},
                    {"path": "$.count", "type": "aggregating", "aggregateMethod": "sum"}]),
    variant(fields=[{"path": "$..service", "type": "grouping"},
                    {"path": "$.count", "type": "aggregating", "aggregateMethod": "sum"}]),
    variant(windowSeconds=0), variant(windowSeconds="5"), variant(windowSeconds=2.5),
    variant(dbFields=[{"field": "timestamp", "type": "DateTime"}, {"field": "count", "type": "Int64"}]),
    variant(dbFields=[{"field": "timestamp", "type": "DateTime"}, {"field": "s", "type": "Array(String)"},
                      {"field": "count", "type": "Int64"}]),
    variant(dbFields=[{"field": "timestamp", "type": "DateTime"}, {"field": "s", "type": "String"},
                      {"field": "count", "type": "UInt64"}]),
    variant(db={"orderBy": ["service", "timestamp DESC"]}),
])
def test_invalid(spec):
    doc = spec if isinstance(spec, str) else json.dumps(spec)
    assert validate(doc) is not None
    with pytest.raises(SpecError):
        parse_spec(doc)


def test_valid_variants():
    assert validate(variant(fields=[{"path": "service", "type": "grouping"},
                                    {"path": "$.count", "type": "aggregating", "aggregateMethod": "rate"}])) is None
    two = variant(fields=[{"path": "$.service", "type": "grouping"},
                          {"path": "$.count", "type": "aggregating", "aggregateMethod": "sum"},
                          {"path": "", "type": "aggregating", "aggregateMethod": "max"}])
    s = parse_spec(two)
    assert s.method == "max" and s.measure.path == ""
    ignored = variant(fields=[{"path": "$.service", "type": "Grouping"},
                              {"path": "$.count", "type": "aggregating", "aggregateMethod": "avg"}],
                      dbFields=[{"field": "timestamp", "type": "DateTime"}, {"field": "c", "type": "Int64"}])
    assert validate(ignored) is None
    nullable = variant(dbFields=[{"field": "timestamp", "type": "DateTime"},
                                 {"field": "service", "type": "LowCardinality(Nullable(String))"},
                                 {"field": "count", "type": "Nullable(Int64)"}])
    plan = column_plan(7, parse_spec(nullable))
    assert [(p[4], p[5]) for p in plan] == [("timestamp_ntz", False), ("string", True), ("bigint", True)]
    no_db = copy.deepcopy(SHIPPED_SPEC)
    no_db["db"] = {"table": "t", "orderBy": ["timestamp", "service"]}
    s = parse_spec(no_db)
    assert s.ttl_days is None and s.cluster is None
