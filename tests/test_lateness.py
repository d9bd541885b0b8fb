import pytest

from spanfold.plans import span_stream as ss
from tests.compare import assert_same_rows, duckdb_over

CASES = [
    (ss.watermark_stream_job, ss.WATERMARK_STREAM_SQL),
    (ss.late_drop_job, ss.LATE_DROP_SQL),
    (ss.emit_on_close_job, ss.EMIT_ON_CLOSE_SQL),
    (ss.event_stream_rollup_batch, ss.EVENT_STREAM_ROLLUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), duckdb_over(tables), sql)
