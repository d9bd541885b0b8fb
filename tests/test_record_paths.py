import pytest

from spanfold.plans.record_paths import RECORD_PATH_CATALOG_SQL, record_path_catalog, record_path_catalog_job
from tests.compare import assert_same_rows, duckdb_over


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(record_path_catalog_job(spark, tables), duckdb_over(tables), RECORD_PATH_CATALOG_SQL)


def test_values_count_as_they_are_written(spark):
    records = [
        '{"peer": {"port": 1, "deep": {"x": [1,  2.50]}}, "peer.port": "1", "empty": {}}',
        '{"peer": {"port": "1", "deep": {"x": [1, 2.50]}}, "n": 2.0, "gone": null}',
        ' {"n": 2, "peer": "text", "\\u00e9": true} ', '{"n": "+2", "é": "true"}', '{"n": 9223372036854775808}',
        '{"n": "\\ud800"}', '{"n": ' + "7" * 5000 + "}", '{"n": NaN}', '{"n": 1', '{"n": 1} 2', '[{"n": 1}]', "5", "", None]
    found = record_path_catalog(spark.createDataFrame([(r,) for r in records], "attributes string")).collect()
    assert {tuple(r.path): (r.spans, r.measures, r.distinct_values) for r in found} == {
        ("peer", "port"): (2, 2, 1), ("peer", "deep", "x"): (2, 0, 2), ("peer.port",): (1, 1, 1), ("peer",): (1, 0, 1),
        ("n",): (6, 2, 6), ("é",): (2, 0, 1)}
    assert len(found) == 6


def test_no_records_have_no_paths(spark):
    assert record_path_catalog(spark.createDataFrame([], "attributes string")).count() == 0
