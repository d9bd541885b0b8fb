import pytest

from spanfold.plans import span_table as st
from tests.compare import assert_same_rows, duckdb_over

CASES = [
    (st.event_time_job, st.EVENT_TIME_SQL),
    (st.wall_clock_job, st.WALL_CLOCK_SQL),
    (st.tumbling_window_job, st.TUMBLING_WINDOW_SQL),
    (st.dimension_extract_job, st.DIMENSION_EXTRACT_SQL),
    (st.measure_extract_job, st.MEASURE_EXTRACT_SQL),
    (st.window_sum_job, st.WINDOW_SUM_SQL),
    (st.window_min_job, st.WINDOW_MIN_SQL),
    (st.window_max_job, st.WINDOW_MAX_SQL),
    (st.window_rate_job, st.WINDOW_RATE_SQL),
    (st.window_earliest_time_job, st.WINDOW_EARLIEST_TIME_SQL),
    (st.group_by_dimensions_job, st.GROUP_BY_DIMENSIONS_SQL),
    (st.span_rate_job, st.SPAN_RATE_SQL),
    (st.multi_dimension_rollup_job, st.MULTI_DIMENSION_ROLLUP_SQL),
    (st.event_table_rollup_job, st.EVENT_TABLE_ROLLUP_SQL),
    (st.events_rate_rollup_job, st.EVENTS_RATE_ROLLUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), duckdb_over(tables), sql)
