import pytest

from spanfold.plans import result_table, trace_map
from tests.compare import assert_same_rows, duckdb_over

CASES = [
    (trace_map.trace_index_job, trace_map.TRACE_INDEX_SQL),
    (trace_map.service_dependencies_job, trace_map.SERVICE_DEPENDENCIES_SQL),
    (result_table.shard_retry_cleanup_job, result_table.SHARD_RETRY_CLEANUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), duckdb_over(tables), sql)


def test_trace_with_copies_and_a_missing_parent(spark):
    columns = ("trace_id string, span_id string, parent_span_id string, service_name string, status_code int, "
               "start_time_unix_nano bigint, end_time_unix_nano bigint")
    spans = spark.createDataFrame([
        ("AB", "01", None, "front", 0, 10, 90), ("ab", "0a", "01", None, 2, 0, 95), ("ab", "0A", "01", None, 1, 20, 0),
        ("ab", "0c", "ff", "", 0, 30, 40), ("cd", "01", "02", "front", 2, 0, 0)], columns)
    got = {r.trace_id: tuple(r)[1:] for r in trace_map.trace_index(spans).collect()}
    assert got == {"ab": (10, 85, 3, 1, ["", "_unknown", "front"], ["front"], 1),
                   "cd": (None, None, 1, 1, ["front"], [], 1)}
    calls = [tuple(r)[1:] for r in trace_map.service_dependencies(spans).collect()]
    assert calls == [("front", "_unknown", 1, 1)]
