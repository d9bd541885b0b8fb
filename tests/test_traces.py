import pytest

from spanfold.plans import traces as tr
from tests.compare import assert_same_rows, duckdb_over

CASES = [
    (tr.span_flatten_job, tr.SPAN_FLATTEN_SQL),
    (tr.service_name_job, tr.SERVICE_NAME_SQL),
    (tr.span_record_job, tr.SPAN_RECORD_SQL),
    (tr.window_count_job, tr.WINDOW_COUNT_SQL),
    (tr.shipped_spec_backfill_job, tr.SHIPPED_SPEC_BACKFILL_SQL),
    (tr.log_lines_job, tr.LOG_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), duckdb_over(tables), sql)
