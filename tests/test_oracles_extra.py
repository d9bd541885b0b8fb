"""Checks that a single SQL statement cannot state: ties and per-spec series."""

import json
from collections import Counter

from spanfold.plans import span_table, specs, traces
from spanfold.spec import parse_spec
from tests.compare import duckdb_over, spark_rows


def test_window_first_is_an_earliest_arrival(spark, sf001):
    got = {(r.service, r.window_start): r.value for r in span_table.window_first_job(spark, sf001).collect()}
    con = duckdb_over(sf001)
    allowed = con.execute("""
        WITH s AS (
          SELECT coalesce(service_name, '_unknown') AS service, start_time_unix_nano // 1000000 AS ms, ingested_at,
                 CASE WHEN json_valid(attributes) AND json_type(attributes) = 'OBJECT'
                      THEN json_extract_string(attributes, '$."db.rows"') END AS t
          FROM span_events),
        k AS (SELECT service, ms // 60000 AS w, ingested_at, TRY_CAST(t AS BIGINT) AS v FROM s
              WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL),
        f AS (SELECT service, w, min(ingested_at) AS a FROM k GROUP BY 1, 2)
        SELECT k.service, to_timestamp(k.w * 60) AS window_start, list(DISTINCT k.v) AS vs
        FROM k JOIN f ON k.service = f.service AND k.w = f.w AND k.ingested_at = f.a
        GROUP BY 1, 2""").fetchall()
    assert len(allowed) == len(got)
    for service, start, vs in allowed:
        key = (service, start.replace(tzinfo=None))
        assert got[key] in vs


def _spec_sql(spec, spans_sql):
    dims = []
    for d in spec.dimensions:
        if d.path in ("$.service", "$['service']"):
            dims.append("service")
        elif d.path in ("$.count", "$['count']"):
            dims.append("'2'")
        else:
            return None
    m = spec.measure.path
    value = {"": "1", "$.count": "2"}.get(m)
    if value is None:
        return None
    w = spec.window_seconds * 1000
    agg = {"sum": f"sum({value})", "avg": f"sum({value}) // {spec.window_seconds}",
           "rate": f"sum({value}) // {spec.window_seconds}", "min": f"min({value})", "max": f"max({value})",
           "first": value}[spec.method]
    dim_list = ", ".join(dims)
    arr = f"[{dim_list}]" if dims else "CAST([] AS VARCHAR[])"
    group = ", ".join([*dims, f"ms // {w}"]) if dims else f"ms // {w}"
    return (f"SELECT make_timestamp((min(ms) // 1000 + 28800) * 1000000) AS ts, {arr} AS dims, "
            f"CAST({agg} AS BIGINT) AS value FROM ({spans_sql}) x GROUP BY {group}")


def test_multi_spec_series(spark, sf001):
    out = specs.multi_spec_rollup_job(spark, sf001)
    got = Counter()
    for r in out.collect():
        got[(r.spec_id, str(r.timestamp), tuple(r.dims), r.value)] += 1
    con = duckdb_over(sf001)
    docs = con.execute("SELECT spec_id, spec_json FROM rollup_specs").fetchall()
    want = Counter()
    checked = 0
    for sid, doc in docs:
        try:
            spec = parse_spec(doc)
        except Exception:
            continue
        sql = _spec_sql(spec, traces._SPANS_SQL)
        if sql is None:
            # A path the record does not hold: the spec yields no rows.
            assert not any(k[0] == sid for k in got), sid
            continue
        checked += 1
        for ts, dims, value in con.execute(sql).fetchall():
            want[(sid, str(ts), tuple(dims), value)] += 1
    assert checked >= 8
    assert got == want


def test_each_spec_has_a_table_with_its_declared_columns(spark, tmp_path):
    def spec(**db):
        return json.dumps({
            "fields": [{"path": "$.service", "alias": "s", "type": "grouping"},
                       {"path": "", "alias": "n", "type": "aggregating", "aggregateMethod": "sum"}],
            "dbFields": [{"field": "at", "type": "DateTime"}, {"field": "app", "type": "String"},
                         {"field": "spans", "type": "Int64"}],
            "windowSeconds": 5, "db": {"host": "db.invalid:1", "database": "d", "username": "u", "password": "",
                                       "table": "t", "orderBy": ["app"], **db}})

    stored = spark.createDataFrame([(1, spec()), (2, spec(cluster="ring"))], "spec_id bigint, spec_json string")
    spans = spark.createDataFrame([(f"app{i % 9}", 5000 * i, i) for i in range(90)], "service string, event_ms bigint, i int")
    spans = spans.selectExpr("*", "current_timestamp() AS received_at", "i AS batch_id", "0 AS resource_index",
                             "0 AS scope_index", "0 AS span_index")
    out = specs.multi_spec_rollup(stored, spans, str(tmp_path))
    assert out.count() == 180
    alone = spark.read.parquet(f"{tmp_path}/spec-1")
    assert [f.simpleString() for f in alone.schema] == ["at:timestamp_ntz", "app:string", "spans:bigint"]
    parts = [spark.read.parquet(f"{tmp_path}/spec-2/_shard={k}") for k in range(1, 5)]
    assert all(p.schema == alone.schema and p.count() for p in parts)
    union = parts[0].unionAll(parts[1]).unionAll(parts[2]).unionAll(parts[3])
    assert sorted(map(tuple, union.collect())) == sorted(map(tuple, alone.collect()))


def test_event_table_rejects_have_reasons(spark, sf001, tmp_path):
    span_table.event_table_rollup_job(spark, sf001, f"{tmp_path}/rejects")
    rej = spark.read.parquet(f"{tmp_path}/rejects")
    assert rej.columns == ["trace_id", "span_id", "service_name", "attributes", "reason"]
    reasons = {r.reason for r in rej.select("reason").distinct().collect()}
    assert reasons <= {"null record", "not a JSON object", "missing or null value", "not a 64-bit integer"}
    kept = span_table._measured(spark, sf001, span_table.PAYLOAD_BYTES_PATH).where("v IS NOT NULL").count()
    assert kept + rej.count() == spark.read.parquet(f"{sf001}/span_events.parquet").count()


def test_event_table_counts_copies_in_both_outputs(spark, tmp_path):
    good, bad = '{"payload.bytes": "+7"}', '{"payload.bytes": 7.5}'
    rows = [("t", "a", None, 60_000_000_000, good), ("t", "a", None, 60_000_000_000, good),
            ("t", "b", None, 61_000_000_000, bad), ("t", "b", None, 61_000_000_000, bad), (None, None, "x", 0, None)]
    spark.createDataFrame(rows, "trace_id string, span_id string, service_name string, start_time_unix_nano bigint, "
                                "attributes string").write.parquet(f"{tmp_path}/span_events.parquet")
    kept = span_table.event_table_rollup_job(spark, str(tmp_path), f"{tmp_path}/rejects").collect()
    assert [(r.service, r.bytes) for r in kept] == [("_unknown", 14)]
    assert Counter(map(tuple, spark.read.parquet(f"{tmp_path}/rejects").collect())) == {
        ("t", "b", None, bad, "not a 64-bit integer"): 2, (None, None, "x", None, "null record"): 1}
